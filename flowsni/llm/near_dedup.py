"""Near-duplicate documents by order MinHash and banded alignment.

Shingles of five words are told apart by how often they occurred before in their text. Each sketch of a
text holds the few smallest of them under one random order, hashed in the order in which they stand in the
text, so that two texts agree on a sketch only if they share those shingles in the same order. Short texts also
meet by what is left of them without a few shingles. Texts that agree on a sketch, directly or by way of others, form
a group; inside it, all texts are compared by aligning their shingles, in blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsni.llm.components import components
from flowsni.llm.jaccard_join import links_in_groups
from flowsni.llm.texts import plain_words, saved, shingles
from flowsni.llm.word_hashes import bitmap_of, in_bitmap

#: Sketches per text, and shingles in each. Two texts with 80 % of their shingles in common agree on one
#: sketch with a chance of about 0.8 ** 6 = 0.26, and on none of 40 with one of about 5 in a million (one in
#: ten thousand for texts of fewer than 30 shingles, since none is drawn twice). Texts
#: that merely share a passage of a third of their length agree on one in a thousand.
SKETCHES, PARTS = 40, 6
_ODD = np.random.default_rng(11).integers(1, 2**63, (SKETCHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles up to which texts are also found by their parts, which misses none.
SHORT = 14


def labelled(found: np.ndarray) -> np.ndarray:
    """Shingle hashes with every repetition turned into a value of its own."""
    found = np.asarray(found).astype(np.uint64)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.ones(len(found), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return found
    at = np.arange(len(found))
    earlier = np.empty(len(found), np.uint64)
    earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return found + earlier * _MIX


def _folded(rows: np.ndarray) -> np.ndarray:
    """A hash of the values of each row, in their order."""
    out = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        out = (out ^ column) * _MIX
        out ^= out >> np.uint64(29)
    return out


def order_sketches(found: np.ndarray) -> np.ndarray:
    """The order MinHash sketches of more than PARTS labelled shingles."""
    mixed = found * _ODD
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
    places = np.sort(np.argpartition(mixed, PARTS, axis=1)[:, :PARTS], axis=1)
    return (_folded(found[places]) + np.arange(1, SKETCHES + 1, dtype=np.uint64)) * _MIX


def bucket_keys(found: np.ndarray) -> np.ndarray:
    """The keys under which a text of these labelled shingles meets similar ones: its sketches and, if it is
    short, hashes of all its shingles but a fifth at most. Two texts with 80 % of their shingles in common
    each have no more than a fifth that the other lacks."""
    keys = [order_sketches(found)] if len(found) > PARTS else []
    if len(found) <= SHORT:
        for lacking in range(len(found) // 5 + 1):
            places = np.array(list(combinations(range(len(found)), len(found) - lacking)))
            keys.append(_folded(found[places]))
    return np.concatenate(keys).view(np.int64)


def aligned_shares(a: np.ndarray, others: list[np.ndarray], least: float) -> np.ndarray:
    """Labelled shingles that a text shares with each of ``others`` in the same order, as a share of all shingles of both.

    If a result is at least ``least``, no more than ``(1 - least) / (1 + least)`` of both texts' shingles
    lie outside the alignment, so only pairs in a band of that width count.
    """
    sizes = np.array([len(b) for b in others])
    band = (len(a) + sizes) * (1 - least) / (1 + least)
    found, owner = np.concatenate(others), np.repeat(np.arange(len(others)), sizes)
    place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(a)
    at = order[np.minimum(np.searchsorted(a, found, sorter=order), len(a) - 1)]
    ok = (a[at] == found) & (np.abs(at - place) <= band[owner] + 1)
    at, owner = at[ok], owner[ok]

    def share(together: np.ndarray) -> np.ndarray:
        return together / np.maximum(1, len(a) + sizes - together)

    together = np.bincount(owner, minlength=len(others))
    moved = np.unique(owner[1:][(np.diff(at) < 0) & (np.diff(owner) == 0)])
    for k in moved[share(together)[moved] >= least]:  # the longest increasing run of places
        ends: list[int] = []
        for x in at[owner == k].tolist():
            i = bisect_left(ends, x)
            ends[i : i + 1] = [x]
        together[k] = len(ends)
    return share(together)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that two texts share in the same order, as a share of all their shingles."""
    return float(aligned_shares(labelled(a), [labelled(b)], least)[0])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """The class of near-duplicates of every row: ``id_col``, ``class_id`` (the smallest id in it),
    ``class_size`` and ``links``, the different texts that are similar to the row's text.

    Two texts are similar if they share ``similarity`` of their shingles in the same order; a class holds all
    texts joined by a chain of similar ones, and their exact copies. Texts without words are copies of each
    other. Copies are joined by the hash of their shingles and take part once. Rows with equal ids are
    treated as one document per different text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every row, and its buckets for the first copy of each text here."""
        known: set[int] = set()
        for rows in batches:
            found = []
            for copy, shingled in zip(rows["copy"], rows["shingles"], strict=True):
                found.append(bucket_keys(labelled(shingled)) if len(shingled) and copy not in known else None)
                known.add(copy)
            yield pd.DataFrame({"id": rows["id"], "copy": rows["copy"], "buckets": found})

    hashed = shingles(texts, "text", split=plain_words).withColumn("copy", F.xxhash64("shingles", F.size("shingles")))
    kind = texts.schema["id"].dataType.simpleString()
    sketched = saved(hashed.mapInPandas(sketch, f"id {kind}, copy long, buckets array<long>"), "near_duplicates")

    # Each text is linked with one other of its bucket, so that a large bucket makes no more rows than small ones.
    buckets = sketched.select("copy", F.explode("buckets").alias("bucket"))
    first = F.first("copy").over(Window.partitionBy("bucket").orderBy("copy"))
    groups = components(buckets.select("copy", first.alias("first")).where("copy != first").distinct()).toDF("copy", "root")
    groups = saved(groups.union(groups.select("root", "root").distinct()), "near_duplicates")
    grouped = docs.sparkSession.sparkContext.broadcast(bitmap_of(groups, "copy"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of texts in groups, so that no others are moved."""
        known: set[int] = set()
        for batch in batches:
            copies = batch.column("copy").to_numpy()
            wanted = []
            for place in np.flatnonzero(in_bitmap(grouped.value, copies.view(np.uint64))).tolist():
                if copies[place] not in known:
                    known.add(copies[place])
                    wanted.append(place)
            found = [labelled(x) for x in batch.column("shingles").take(pa.array(wanted, pa.int64())).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(copies[np.array(wanted, int)], pa.int64()), pa.array([len(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                names=["copy", "n", "features"],
            )

    members = hashed.select("copy", "shingles").mapInArrow(describe, "copy long, n long, features binary")
    members = saved(members.join(groups, "copy").dropDuplicates(["copy"]), "near_duplicates")

    def aligned(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs are similar with their order; pairs of one ``a`` follow each other."""
        edges = np.flatnonzero(np.diff(a, prepend=-1, append=-1)) if len(a) else a
        shares = [
            aligned_shares(sets[a[start]], [sets[k] for k in b[start:end]], similarity)
            for start, end in zip(edges[:-1], edges[1:], strict=True)
        ]
        return np.concatenate([np.zeros(0), *shares]) >= similarity - 1e-9

    compared = saved(links_in_groups(members, similarity, aligned), "near_duplicates")
    roots = components(compared.select("copy", "joined")).toDF("copy", "root")
    links = compared.groupBy("copy").agg(F.sum("links").alias("links"))
    classed = sketched.groupBy("copy").agg(F.min("id").alias("original"), F.count("*").alias("copies"))
    classed = classed.join(roots, "copy", "left").join(links, "copy", "left").withColumn("root", F.coalesce("root", "copy"))
    sizes = classed.groupBy("root").agg(F.min("original").alias("class_id"), F.sum("copies").alias("class_size"))
    found = classed.join(sizes, "root").select("copy", "class_id", "class_size", F.coalesce("links", F.lit(0)).alias("links"))
    return sketched.select("id", "copy").join(found, "copy").select(F.col("id").alias(id_col), "class_id", "class_size", "links")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the row of the smallest id of each class of near-duplicates. Rows without an id cannot be
    told apart and all stay."""
    classes = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    kept = docs.join(classes.select(F.col("class_id").alias(id_col)).distinct(), id_col, "left_semi")
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
