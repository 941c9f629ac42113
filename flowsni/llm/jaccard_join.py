"""Joining documents whose sets of word sequences have a high Jaccard similarity, by partition signatures.

Similar sets of about one size differ in few features. If the features are dealt to enough partitions, two similar
sets agree on most parts of at least one of them, so each set is sent out under hashes of what it has there. Sets that
share a hash, directly or by way of others, form a group; inside it, all sets are compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsni.llm.components import components
from flowsni.llm.texts import saved
from flowsni.llm.word_hashes import bitmap_of, hashed_words, in_bitmap, mixed

#: Sizes of a band differ by this factor at most.
BAND = 1.6
#: Parts of each partition, of which one is left out in turn.
PARTS = 3
#: Orders of the features tried for sets that leave many parts empty.
TRIES = 6
#: Bytes of text taken together, signatures a task holds before it passes them on.
CHUNK, HELD = 1 << 22, 1 << 20
#: Sets in a block, and features of all its sets.
BLOCK_SETS, BLOCK_FEATURES = 1024, 1 << 21
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes | None], length: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every ``length`` words in a row of each UTF-8 text, ASCII letters in lower case.
    Fewer words give one hash of them all, no words none."""
    whole = [(t or b"").lower() for t in texts]
    hashes, starts, _ = hashed_words(b"\n".join(whole), b" \t\n\x0b\x0c\r")
    begins = np.cumsum([0, *(len(t) + 1 for t in whole)])
    edges = np.searchsorted(starts, begins)
    grams = hashes
    for n in range(1, length):
        grams = mixed(grams[: len(hashes) - n] * _ODD + hashes[n:])
    out = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if end - start >= length:
            own = np.sort(grams[start : end - length + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            few = np.zeros(min(1, end - start), np.uint64)
            for h in hashes[start:end]:
                few = mixed(few * _ODD + h)
            out.append(few)
    return out


def _bands(size: int, similarity: float) -> list[tuple[int, int]]:
    """Number and largest size of the bands in which a set of this size can be the smaller or larger of a pair."""
    band = 0
    while int(BAND**band) < size:
        band += 1
    top = int(BAND**band)
    out = [(band, top)]
    if size >= similarity * (top + 1) - 1e-9:
        out.append((band + 1, int(BAND ** (band + 1))))
    return out


def signatures(features: np.ndarray, similarity: float, frequent: np.ndarray) -> np.ndarray:
    """Hashes of which any two sets of at least this Jaccard similarity share one.

    Sets of a band differ in ``k`` features at most. These are dealt to more than ``k / 2`` partitions, so at
    least one partition holds no more than one difference, which lies in one of its parts: without that part
    the two sets agree there. Parts without features say nothing, so there are spare partitions for them, and sets
    that leave more of them empty are also dealt out in another order. At first, features in the bitmap ``frequent``
    are left out, so that sets do not meet for a passage that many have.
    """
    found = []
    for band, top in _bands(len(features), similarity):
        k = int((1 - similarity) / (1 + similarity) * 2 * top + 1e-9)
        if not k:
            continue  # only equal sets are similar
        spare = 1 + k // 16
        partitions = k // 2 + 1 + spare
        parts = partitions * PARTS
        places = np.arange(partitions, dtype=np.uint64) * _ODD
        for attempt in range(TRIES):
            order = np.sort(mixed(features + np.uint64(attempt))) if attempt else features[~in_bitmap(frequent, features)]
            part = ((order >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(order))])[edges]
            sums, sizes = (sums[1:] - sums[:-1]).reshape(-1, PARTS), np.diff(edges).reshape(-1, PARTS)
            empty = np.zeros(partitions, bool)
            for left_out in range(PARTS):
                kept = [i for i in range(PARTS) if i != left_out]
                filled = sizes[:, kept].sum(1) > 0
                empty |= ~filled
                value = places + np.uint64((band * TRIES + attempt) * PARTS + left_out)
                for i in kept:
                    value = mixed(value * _ODD + sums[:, i])
                found.append(value[filled] if attempt < TRIES - 1 else value)
            if empty.sum() <= spare:
                break
    return np.concatenate([np.zeros(0, np.uint64), *found])


def _in_chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of the rows, for texts of about CHUNK bytes at once."""
    ids, texts, size, kind = [], [], 0, None
    for batch in batches:
        kind = batch.schema.field("id").type
        for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids.append(i)
            texts.append(text)
            size += len(text or b"")
            if size >= CHUNK:
                yield pa.array(ids, kind), shingle_sets(texts, length)
                ids, texts, size = [], [], 0
    if ids:
        yield pa.array(ids, kind), shingle_sets(texts, length)


def _copy(features: np.ndarray) -> int:
    """One hash for the whole set."""
    return int(mixed(np.array([mixed(features).sum() + np.uint64(len(features))], np.uint64)).view(np.int64)[0])


def _shared_signatures(texts: DataFrame, length: int, similarity: float, frequent: np.ndarray) -> DataFrame:
    """Pairs of sets, ``a`` and ``b``, that link all sets which share signatures."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}

        def passed_on() -> pa.RecordBatch:
            """Each signature once. Sets that share one here are linked by a signature of their own instead, so that
            a large group sends no more rows than others."""
            found = np.concatenate(list(held.values()))
            copies = np.repeat(np.array(list(held), np.int64), [len(x) for x in held.values()])
            order = np.argsort(found, kind="stable")
            found, copies = found[order], copies[order]
            new = np.append(True, found[1:] != found[:-1])[: len(found)]
            links = np.unique(np.stack([copies[np.flatnonzero(new)[np.cumsum(new) - 1]], copies])[:, ~new], axis=1)
            links = links[:, links[0] != links[1]]
            own = mixed(links[0].view(np.uint64) * _ODD + links[1].view(np.uint64))
            keys = np.concatenate([found[new], own, own]).view(np.int64)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate([copies[new], *links]))], names=["key", "copy"])

        size = 0
        for _, sets in _in_chunks(batches, length):
            for features in sets:
                if len(features) and (copy := _copy(features)) not in held:
                    held[copy] = signatures(features, similarity, shared.value)
                    size += len(held[copy])
            if size > HELD:
                yield passed_on()
                size = 0
        if held:
            yield passed_on()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links each set with the first one of the same key, for rows in order of their keys."""
        key, first = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, copies = batch.column("key").to_numpy(), batch.column("copy").to_numpy()
            new = np.append(keys[0] != key if key is not None else True, keys[1:] != keys[:-1])
            places = np.cumsum(new)
            firsts = np.append(first, copies[new])[places]
            key, first = keys[-1], firsts[-1]
            other = firsts != copies
            yield pa.RecordBatch.from_arrays([pa.array(firsts[other]), pa.array(copies[other])], names=["a", "b"])

    keys = texts.mapInArrow(sign, "key long, copy long").repartition("key").sortWithinPartitions("key")
    return keys.mapInArrow(link, "a long, b long").distinct()


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of places in ``left`` and ``right`` whose sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    features, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(features)
    features, owner = features[order], owner[order]
    new = np.append(True, features[1:] != features[:-1])
    column = np.cumsum(new) - 1
    several = np.bincount(column)[column] > 1  # only features of several sets can be common
    column, owner = np.cumsum((new & several)[several]) - 1, owner[several]
    common = np.zeros((len(left), len(right)), np.int32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        begin, end = np.searchsorted(column, [at, at + 2048])
        tile = np.zeros((len(sets), 2048), np.float32)
        tile[owner[begin:end], column[begin:end] - at] = 1
        common += (tile[left] @ tile[right].T).astype(np.int32)
    together = sizes[left][:, None] + sizes[right] - common
    found = np.nonzero(common >= similarity * together - 1e-9)
    return left[found[0]], right[found[1]]


def links_in_groups(
    members: DataFrame, similarity: float,
    confirmed: Callable[[list[np.ndarray], np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Exact links inside groups: for each set that has any, ``copy``, the smallest set it is joined with in its pair of
    blocks (``joined``), and ``links``, the sets it is similar to there. ``members`` has ``root``, ``copy``, ``n`` and
    ``features``; large groups are dealt out in blocks, each of which meets each block once. ``confirmed`` tells which
    pairs of similar sets, given by their places, count as links; by default all do."""
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_FEATURES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("copy"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "root").select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "copy", "features")

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        own, copies = group.column("own").to_numpy(), group.column("copy").to_numpy()
        sets = [np.frombuffer(f, "<u8") for f in group.column("features").to_pylist()]
        i, j = key[1].as_py(), key[2].as_py()
        a, b = similar_pairs(sets, np.flatnonzero(own == i), np.flatnonzero(own == j), similarity)
        if i == j:
            a, b = a[a < b], b[a < b]
        if confirmed is not None:
            linked = confirmed(sets, a, b)
            a, b = a[linked], b[linked]
        links = np.bincount(np.concatenate([a, b]), minlength=len(sets))
        root = copies.copy()
        while len(a):  # the smallest number reaches all that are joined
            least = np.minimum(root[a], root[b])
            if (root[a] == least).all() and (root[b] == least).all():
                break
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
        linked = links > 0
        return pa.table({"copy": copies[linked], "joined": root[linked], "links": links[linked]})

    return dealt.groupBy("root", "i", "j").applyInArrow(compare, "copy long, joined long, links long")


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4, similarity: float = 0.85,
    sampled: float = 0.02, many: int = 8,
) -> DataFrame:
    """Which documents are joined by links between similar ones: ``id_col``, ``n_shingles``, ``component_id`` and ``links``.

    A document is the set of its sequences of ``length`` words (all its words, if it has fewer), ASCII letters in lower
    case. Two documents are linked if their sets have at least this Jaccard ``similarity``. ``component_id`` is the
    smallest id that can be reached by links, the own one included; ``links`` counts the different sets that a document's
    set is similar to, without its equals. No link is missed, and sets are told apart by 64-bit hashes.

    Documents without words or text have no shingles and no links. Rows with a null id take part like others; the
    component of rows without any other id is null. Repeated rows are documents of their own. Shingles found ``many``
    times in the share ``sampled`` of the documents count as frequent, which has no influence on the result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _in_chunks(batches, length):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["key"])

    sample = texts.sample(sampled, seed=1).mapInArrow(shingled, "key long").groupBy("key").count()
    frequent = bitmap_of(sample.where(F.col("count") >= many), "key")
    groups = components(_shared_signatures(texts, length, similarity, frequent)).toDF("copy", "root")
    groups = saved(groups.union(groups.select("root", "root").distinct()), "jaccard")
    grouped = texts.sparkSession.sparkContext.broadcast(bitmap_of(groups, "copy"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document with its size; sets only for documents in groups, once per chunk."""
        for ids, sets in _in_chunks(batches, length):
            copies = np.array([_copy(s) for s in sets], np.int64)
            wanted = in_bitmap(grouped.value, copies.view(np.uint64))
            _, first = np.unique(copies, return_index=True)
            wanted &= np.isin(np.arange(len(copies)), first)
            features = [s.tobytes() if w and len(s) else None for s, w in zip(sets, wanted, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(copies), pa.array([len(s) for s in sets], pa.int64()), pa.array(features, pa.binary())],
                names=["id", "copy", "n", "features"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    described = saved(texts.mapInArrow(describe, f"id {id_type}, copy long, n long, features binary"), "jaccard")
    members = described.where("features IS NOT NULL").dropDuplicates(["copy"]).join(groups, "copy")
    compared = saved(links_in_groups(members, similarity), "jaccard")
    roots = components(compared.select("copy", "joined")).toDF("copy", "root")
    links = compared.groupBy("copy").agg(F.sum("links").alias("links"))

    sized = described.where("n > 0").groupBy("copy").agg(F.min("id").alias("least"))
    placed = sized.join(roots, "copy", "left").join(links, "copy", "left").withColumn("root", F.coalesce("root", "copy"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    placed = placed.join(least, "root").select("copy", "component_id", F.coalesce("links", F.lit(0)).alias("links"))
    found = described.select("id", "copy", "n").where("n > 0").join(placed, "copy").select("id", "n", "component_id", "links")
    alone = described.where("n = 0").select("id", "n", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("links"))
    return found.union(alone).toDF(id_col, "n_shingles", "component_id", "links")
