"""Ranked search: the documents of a corpus that match each of a set of short texts best.

The texts searched for share a compact vocabulary. Every task turns its documents into tiles of term
impacts, documents by vocabulary, and multiplies them with the weights of the terms in each item. All numbers
are whole and every partial sum stays below 2**53, so the floating-point products are exact. A task keeps
only the best documents for each item, and those of all tasks are ranked in the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters and digits of ASCII, letters in lower case, and all bytes of other characters; the rest separates.
TERM_BYTES = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256)).lower()
#: The parts in which a text is split into terms, in bytes.
PART = 1 << 20
#: Terms in a tile, and cells of a tile of documents by terms.
TILE_TERMS, TILE_CELLS = 2048, 1 << 21
IMPACT, SATURATION = 1_000_000_000, 1000


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists that together hold the whole text."""
    rest = (text or b"").translate(TERM_BYTES)
    at = 0
    while at < len(rest):
        end = rest.find(b" ", at + PART)
        end = len(rest) if end < 0 else end
        yield rest[at:end].split()
        at = end


def _counted(texts: list[bytes | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each term of the vocabulary (texts by terms), and its number of terms."""
    width = len(vocabulary)
    found, lengths = np.zeros((len(texts), width), np.int64), np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        for part in terms(text):
            at = np.fromiter(map(vocabulary.get, part, repeat(width)), np.int64, len(part))
            found[row] += np.bincount(at, minlength=width + 1)[:width]
            lengths[row] += len(part)
    return found, lengths


def _tiles(weights: np.ndarray) -> list[slice]:
    """Runs of terms within which no item's score can reach 2**53."""
    limit = 2**53 // (IMPACT // SATURATION)
    tiles, start, held = [], 0, np.zeros(weights.shape[1], np.int64)
    for i, row in enumerate(weights):
        if i - start == TILE_TERMS or (i > start and (held + row).max() >= limit):
            tiles.append(slice(start, i))
            start, held = i, np.zeros_like(held)
        held = held + row
    return [*tiles, slice(start, len(weights))]


def _best(found: list[tuple[int, object]], k: int) -> list[tuple[int, object]]:
    """The k highest scores; equal ones by id, null ids last."""
    return sorted(found, key=lambda x: (-x[0], x[1] is None, x[1] if x[1] is not None else 0))[:k]


def _searched(docs: DataFrame, queries: list[tuple[object, bytes | None]], k: int) -> DataFrame:
    """For each query, by its place in the list, the k best documents of every task."""
    spark = docs.sparkSession
    wanted = [Counter(t for part in terms(text) for t in part) for _, text in queries]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    shared = spark.sparkContext.broadcast(vocabulary)
    rows_at_once = max(1, min(2000, TILE_CELLS // max(1, len(vocabulary))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        holding, with_terms, total = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for at in range(0, len(texts), rows_at_once):
                found, lengths = _counted(texts[at : at + rows_at_once], known)
                holding += (found > 0).sum(0)
                with_terms += int((lengths > 0).sum())
                total += int(lengths.sum())
        numbers = np.concatenate([[with_terms, total], holding])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(numbers)) - 2), pa.array(numbers)], names=["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    numbers = {r["term"]: r["n"] for r in counts.collect()}  # one row per term of the queries
    n_docs, n_terms = numbers.get(-2, 0), numbers.get(-1, 0)
    weights = np.zeros((len(vocabulary), len(queries)), np.int64)
    for q, found in enumerate(wanted):
        for term, times in found.items():
            at = vocabulary[term]
            weights[at, q] = times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * numbers.get(at, 0) + 1)))
    weighted = spark.sparkContext.broadcast(weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value, weighted.value
        tiles = [(t, weights[t].astype(float)) for t in _tiles(weights)]
        best: list[list[tuple[int, object]]] = [[] for _ in range(weights.shape[1])]
        least = np.ones(weights.shape[1], np.int64)  # the score that a document needs
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            ids, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
            for at in range(0, len(texts), rows_at_once):
                found, lengths = _counted(texts[at : at + rows_at_once], known)
                norm = np.array([75 + 25 * n * n_docs // max(1, n_terms) for n in lengths.tolist()], np.int64)
                row, term = np.nonzero(found)
                times = found[row, term]
                impacts = np.zeros(found.shape)
                impacts[row, term] = IMPACT * times // (SATURATION * times + 12 * norm[row])
                scores = np.zeros((len(found), weights.shape[1]), np.int64)
                for tile, part in tiles:
                    scores += (impacts[:, tile] @ part).astype(np.int64)
                enough = least
                if len(scores) > k:  # all that equal the k-th stay, whatever their order
                    enough = np.maximum(least, np.partition(scores, len(scores) - k, axis=0)[len(scores) - k])
                changed = set()
                for r, q in np.argwhere(scores >= enough).tolist():
                    best[q].append((int(scores[r, q]), ids[at + r]))
                    changed.add(q)
                for q in changed:
                    best[q] = _best(best[q], k)
                    if len(best[q]) == k:
                        least[q] = best[q][-1][0]
        if kind is not None:
            rows = [(q, i, s) for q, found in enumerate(best) for s, i in found]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], kind), pa.array(columns[2], pa.int64())],
                names=["query", "id", "score"],
            )

    found = docs.mapInArrow(search, f"query int, id {docs.schema['id'].dataType.simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
    k: int = 20, block_bytes: int = 8 << 20,
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    Terms are runs of letters and digits, ASCII letters in lower case, and of all characters beyond ASCII. A
    term weighs more the fewer documents have it, and counts less the more often a document repeats it and the
    longer the document is. Only scores above 0 are ranked, equal ones by ascending id, null ids last. Null and
    empty texts have no terms: such documents are never found and such items find nothing. Repeated rows are
    documents, or items, of their own.

    Items are searched for in blocks of about ``block_bytes`` of text, each of which reads the documents
    twice, so what is sent to the tasks is bounded however many items there are.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(text_col).cast("binary").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    item_type = asked.schema["item"].dataType.simpleString()
    results = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        queries = [(r["item"], r["text"] and bytes(r["text"])) for r in own.collect()]
        names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(queries)], f"query int, item {item_type}")
        found = _searched(texts, queries, k).join(F.broadcast(names), "query")
        results.append(found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.union, results)
