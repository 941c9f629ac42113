"""The corpus jobs: each reads its tables from a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsni.llm.collocations import collocations
from flowsni.llm.decontamination import contained_items
from flowsni.llm.exact_dedup import exact_duplicates
from flowsni.llm.jaccard_join import jaccard_components
from flowsni.llm.language import fit_language_model, language_of
from flowsni.llm.lexical_search import ranked_documents
from flowsni.llm.line_dedup import repeated_lines
from flowsni.llm.near_dedup import near_duplicates
from flowsni.llm.packing import pack_documents
from flowsni.llm.page_text import page_text, train_block_tree
from flowsni.llm.secrets import FORMS, find_secrets
from flowsni.llm.sharding import hilbert_shards
from flowsni.llm.substring_dedup import without_repeated_passages
from flowsni.sources.tables import read_table

#: The token that ends a document in packed sequences.
END_OF_DOCUMENT = 2


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """A shard and slot for every document, along a curve through language, source and length, with
    the size and checksum of its text. Shards differ by at most one row, so a further shard moves rows
    between all of them and ``grown_shard`` is null."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    placed = hilbert_shards(docs, ["lang", "source", "n_chars"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_training_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, with a checksum of their token ids."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"),
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_OF_DOCUMENT,
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts by form, all spans, and a checksum of the spans by form."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k, *_ in FORMS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    text = pages.select("page_id", "url", page_text(train_block_tree(spark)).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(docs, model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat a passage of an earlier one, and a checksum of the rest."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and how much of it they contain."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier line of the corpus, exactly or but for two characters."""
    return repeated_lines(read_table(spark, folder, "documents"))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to look for leaks that share its words only."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, such as names and boilerplate."""
    return collocations(read_table(spark, folder, "documents"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents joined by links between those that share 85 % of their sequences of four words."""
    return jaccard_components(read_table(spark, folder, "documents"))
