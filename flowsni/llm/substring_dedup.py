"""Removing passages that an earlier document of the corpus already has, to the word.

A passage repeats if a window of 13 words does. Counting all windows would send every word 13 times, so
consecutive windows that share a minimiser, the smallest hash of three words in a row, travel together as one
packed string to the minimiser's bucket, where they are told apart in order of their documents. Two equal
windows have equal minimisers, so only minimisers found in several documents have to travel with their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsni.llm.texts import plain_words

WINDOW, GRAM = 13, 3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def window_runs(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser, for word hashes of several texts laid end to end.

    ``ends`` holds where each text ends. Returns for each run its minimiser, text, first window (as a word's
    place in its text) and number of windows.
    """
    texts, starts = len(ends), np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    if len(hashes) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    h = hashes.view(np.uint64)
    grams = _mixed(_mixed(_mixed(h[:-2]) + h[1:-1]) + h[2:])
    least = grams
    reach, wanted = 1, WINDOW - GRAM + 1
    while reach < wanted:  # the minimum over twice as many, at most as many as a window has
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = np.arange(len(least))
    text = np.repeat(np.arange(texts), ends - starts)[: len(least)]
    whole = at + WINDOW <= ends[text]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    at, text, least, new = at[whole], text[whole], least[whole], new[whole]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    return least[first].view(np.int64), text[first], at[first] - starts[text[first]], count


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ids = batch.column("words"), batch.column("id")
        offsets = words.offsets.to_numpy()
        hashes = words.values.to_numpy()[offsets[0] : offsets[-1]]
        minimiser, text, start, count = window_runs(hashes, (offsets[1:] - offsets[0]).astype(np.int64))
        # A minimiser of several texts is shared whatever other tasks hold. Its first and last run tell them;
        # the others are spread, so that no task receives all runs of a frequent one.
        order = np.lexsort((text, minimiser))
        edge = np.ones(len(order), bool)
        edge[1:] = minimiser[order][1:] != minimiser[order][:-1]
        last = np.append(edge[1:], True) if len(order) else edge
        known = np.zeros(len(order), bool)
        known[order] = ~(edge | last)
        group = np.cumsum(edge) - 1
        several = text[order][edge][group] != text[order][last][group]
        known[order] &= several
        key = np.where(known, _mixed((np.arange(len(known)) + len(known) * (text + 1)).view(np.uint64)).view(np.int64), minimiser)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(known), pa.array(minimiser, mask=~known), ids.take(pa.array(text)), pa.array(start.astype(np.int32)),
             pa.array(count.astype(np.int32))],
            names=["key", "known", "minimiser", "id", "start", "count"],
        )


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of each shared run. Documents come in order of their ids, so a string seen before stands in
    an earlier document: such runs are repeated as a whole and need no comparison."""
    seen: dict[bytes, int] = {}
    for rows in batches:
        out = []
        for doc, text, runs in zip(rows["id"], rows["text"], rows["runs"], strict=True):
            if text is None:  # beside another row with the same id
                continue
            words = text.encode().split()
            for run in runs:
                start, count = run["start"], run["count"]
                packed = b" ".join(words[start : start + count + WINDOW - 1])
                if seen.setdefault(packed, doc) < doc:
                    out.append((hash((doc, start)), doc, start, count, None))
                else:
                    out.append((run["minimiser"], doc, start, count, packed))
        if len(seen) > 500_000:
            seen = {}
        yield pd.DataFrame(out, columns=["minimiser", "id", "start", "count", "packed"])


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows that an earlier document has, for runs in order of minimiser and document."""
    bucket, seen = None, {}
    for rows in batches:
        out = []
        for minimiser, doc, start, count, packed in rows.itertuples(index=False, name=None):
            if packed is None:
                out.append((doc, start, count))
                continue
            if minimiser != bucket:
                bucket, seen = minimiser, {}
            words = packed.split()
            for i in range(count):
                if seen.setdefault(b" ".join(words[i : i + WINDOW]), doc) < doc:
                    out.append((doc, start + i, 1))
        yield pd.DataFrame(out, columns=["id", "start", "count"])


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for doc, text, runs in zip(rows["id"], rows["text"], rows["runs"], strict=True):
            words = (text or "").encode().split()
            change = np.zeros(len(words) + 1, np.int32)
            for run in runs if runs is not None else ():
                change[run["start"]] += 1
                change[run["start"] + run["count"] + WINDOW - 1] -= 1
            removed = np.cumsum(change[:-1]) > 0
            left = [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone] if removed.any() else words
            out.append((doc, len(words), len(words) - len(left), b" ".join(left).decode()))
        yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages of 13 words or more that a document with a smaller id has.

    Words are separated by blanks, tabs and line ends, and compared as they stand. A word is removed if any
    window over it also starts in a document with a smaller id; windows are judged as they stand in the input.
    Returns ``id_col``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one blank. Null texts
    have no words. Ids are whole numbers, never null; rows that repeat an id count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hashes = texts.select("id", F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    runs = hashes.mapInArrow(_runs, "key long, known boolean, minimiser long, id long, start int, count int")
    bucket = Window.partitionBy("key")
    shared = runs.withColumn("several", F.min("id").over(bucket) != F.max("id").over(bucket)).where("known OR several")
    # Where it is the key, the minimiser is not sent twice.
    run = F.struct(F.coalesce("minimiser", "key").alias("minimiser"), "start", "count")
    by_text = shared.groupBy("id").agg(F.collect_list(run).alias("runs"))
    # The texts are joined twice in the same way, so that Spark deals them out once.
    same = F.col("id").eqNullSafe(F.col("of"))
    packed = texts.join(by_text.withColumnRenamed("id", "of"), same).sortWithinPartitions("id")
    packed = packed.select("id", "text", "runs").mapInPandas(
        _packed, "minimiser long, id long, start int, count int, packed binary"
    )
    buckets = packed.repartition("minimiser").sortWithinPartitions("minimiser", "id", "start")
    found = buckets.mapInPandas(_repeated, "id long, start int, count int")
    found = found.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    kept = texts.join(found, same, "left").select("id", "text", "runs")
    return kept.mapInPandas(_kept, "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
