"""Mining the phrases of a corpus whose words stand together more often than apart.

A sample of the documents proposes frequent phrases. One pass over all documents then counts exactly the proposed
phrases and their negative border: every phrase that was not proposed although the phrases it consists of were.
If a phrase of the border turns out to be frequent, longer ones that hold it may be too. An expansion pass counts
those, and at once all that could follow from them, after which nothing is missing. The sample therefore decides
how much work is done, never the result.

Tasks know phrases by a bitmap of fixed size. Phrases that share a bit with a proposed one are counted for
nothing; none is missed. Up to there, phrases travel as hashes; a last pass counts the frequent ones by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsni.llm.texts import saved
from flowsni.llm.word_hashes import bitmap_of, hashed_words, in_bitmap, mixed

#: What separates pieces of a text; phrases lie within one. 255 occurs in no UTF-8 text.
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d", b"\xff" * 10)
#: Bytes of text taken together, words handled at once, phrases a task holds before it passes them on.
CHUNK, STEP, HELD = 1 << 21, 1 << 19, 1 << 21
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of several texts, end to end, with the group and the piece of each."""

    def __init__(self, texts: list[bytes | None], groups: list[int]):
        whole = [(t or b"").lower().translate(PIECE_ENDS) for t in texts]
        self._text = b"\xff".join(whole)
        self.hashes, self._starts, self._ends = hashed_words(self._text, b" \t\xff")
        self.pieces = np.cumsum(np.frombuffer(self._text, np.uint8) == 255, dtype=np.int64)[self._starts]
        begins = np.cumsum([0, *(len(t) + 1 for t in whole[:-1])])
        self.groups = np.array(groups, np.int64)[np.searchsorted(begins, self._starts, "right") - 1]

    def phrase(self, start: int, length: int) -> str:
        return b" ".join(self._text[self._starts[start] : self._ends[start + length - 1]].split()).decode()

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Place, and for each length from 1 the keys of the phrases that start from there on and whether they
        lie in one piece. Later lengths have one phrase less."""
        seeds = mixed((self.groups + 1).astype(np.uint64) * _ODD)
        for at in range(0, len(self.hashes), STEP):
            here = slice(at, at + STEP + longest - 1)
            hashes, pieces = self.hashes[here], self.pieces[here]
            keys = mixed(hashes + seeds[here])
            rows = [(keys, np.ones(len(keys), bool))]
            for n in range(2, min(longest, len(hashes)) + 1):
                keys = mixed(keys[:-1] * _ODD + hashes[n - 1 :])
                rows.append((keys, pieces[n - 1 :] == pieces[: len(keys)]))
            yield at, rows


def border(rows: list[tuple[np.ndarray, np.ndarray]], known: np.ndarray | None, before: np.ndarray | None) -> np.ndarray:
    """The keys of the phrases to count: single words, and phrases that are ``known`` but for their first word and
    but for their last. Without ``known``, all phrases. If ``before`` is given, only what it did not let through,
    and whatever may follow from that: phrases whose parts are known or counted in the same pass."""
    found = [rows[0][0][:STEP]] if before is None else []
    counted = np.zeros(len(rows[0][0]), bool)
    for (shorter, _), (keys, whole) in zip(rows, rows[1:], strict=False):
        wanted = whole
        if known is not None:
            ok = in_bitmap(known, shorter) | counted
            wanted = wanted & ok[:-1] & ok[1:]
        if before is not None:
            ok = in_bitmap(before, shorter)
            wanted = counted = wanted & ~(ok[:-1] & ok[1:])
        else:
            counted = np.zeros(len(keys), bool)
        found.append(keys[:STEP][wanted[:STEP]])
    return np.concatenate([np.zeros(0, np.uint64), *found])


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys once each, with the sum of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _in_words(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[Words]:
    """The words of all texts in chunks; groups are their places in ``names``."""
    places = {name: i for i, name in enumerate(names)}
    texts, groups, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            texts.append(text)
            groups.append(places[lang])
            size += len(text or b"")
            if size >= CHUNK:
                yield Words(texts, groups)
                texts, groups, size = [], [], 0
    if texts:
        yield Words(texts, groups)


def _border_counts(docs: DataFrame, names: list[str], longest: int, known: np.ndarray | None, before: np.ndarray | None = None) -> DataFrame:
    """How often the phrases that are to be counted occur: ``key`` and ``n``."""
    shared = docs.sparkSession.sparkContext.broadcast((known, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            keys, counts = held.pop()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

        for words in _in_words(batches, names):
            for _, rows in words.phrases(longest):
                held.append(np.unique(border(rows, *shared.value), return_counts=True))
                if sum(len(k) for k, _ in held) > HELD:
                    held[:] = [_summed(held)]
                    if len(held[0][0]) > HELD // 2:
                        yield passed_on()
        if held:
            held[:] = [_summed(held)]
            yield passed_on()

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _named_counts(docs: DataFrame, names: list[str], longest: int, frequent: np.ndarray) -> DataFrame:
    """How often each phrase in the bitmap ``frequent`` occurs in its group: ``lang``, ``phrase`` and ``n``. The row
    without a phrase has the group's number of words."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(names), np.int64)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        texts: dict[int, tuple[str, str | None]] = {}  # language and phrase of each key
        known = np.zeros(0, np.uint64)

        def passed_on() -> pa.RecordBatch:
            keys, counts = _summed(held)
            found = [texts[k] for k in keys.tolist()] + [(name, None) for name in names]
            counts = np.concatenate([counts, totals])
            totals[:] = 0
            return pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.string()), pa.array(counts)],
                names=["lang", "phrase", "n"],
            )

        for words in _in_words(batches, names):
            totals += np.bincount(words.groups, minlength=len(names))
            for at, rows in words.phrases(longest):
                for n, (keys, whole) in enumerate(rows, 1):
                    starts = np.flatnonzero(whole[:STEP] & in_bitmap(shared.value, keys[:STEP]))
                    keys, first, counts = np.unique(keys[starts], return_index=True, return_counts=True)
                    held.append((keys, counts))
                    near = np.searchsorted(known, keys)
                    new = np.flatnonzero(np.append(known, np.uint64(0))[near] != keys)
                    for key, start in zip(keys[new].tolist(), (starts[first[new]] + at).tolist(), strict=True):
                        texts[key] = names[words.groups[start]], words.phrase(start, n)
                    known = np.sort(np.concatenate([known, keys[new]]))
            if sum(len(k) for k, _ in held) > HELD:
                held[:] = [_summed(held)]
            if len(texts) > HELD // 4:
                yield passed_on()
                held, texts, known = [], {}, known[:0]
        if held:
            yield passed_on()

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, fewest: int, longest: int, sampled: float) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``fewest`` times in their group, counted exactly,
    as ``lang``, ``phrase`` and ``n``, and for each group a row without a phrase that has its number of words."""
    names = sorted(r["lang"] for r in docs.select("lang").distinct().collect())  # one per language
    proposed = _border_counts(docs.sample(sampled, seed=1), names, longest, None)
    known = bitmap_of(proposed.where(F.col("n") >= max(2, fewest * sampled / 2)), "key")
    frequent = bitmap_of(_border_counts(docs, names, longest, known).where(F.col("n") >= fewest), "key")
    if (frequent & ~known).any():
        more = _border_counts(docs, names, longest, known | frequent, known)
        frequent |= bitmap_of(more.where(F.col("n") >= fewest), "key")
    return _named_counts(docs, names, longest, frequent).where(F.col("phrase").isNull() | (F.col("n") >= fewest))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", fewest: int = 30, longest: int = 4, top: int = 2000,
    sampled: float = 0.05,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together, best first.

    Words are separated by blanks and tabs, ASCII letters count in lower case, and phrases do not reach across
    ``. , ; : ! ?`` or line ends. Candidates have 2 to ``longest`` words and occur ``a >= fewest`` times. Cut in
    two where that gives the lowest score, the first on ties, a candidate's parts occur ``l`` and ``r`` times, and
    its score is ``2000000 * a / (l + r)``, rounded down. A candidate of which four fifths or more stand in one
    longer candidate is left out. Equal scores are ranked by ``a``, then by the phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in that language) and ``score``. Texts
    without a language are taken as in ``und``; null and empty texts have no words. Repeated rows count each time.
    ``sampled`` is the share of documents that proposes phrases and has no influence on the result.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    found = saved(frequent_phrases(texts, fewest, longest, sampled), "phrases")
    phrases = found.where("phrase IS NOT NULL").select("lang", "phrase", F.col("n").alias("a"), F.size(F.split("phrase", " ")).alias("words"))
    candidates = phrases.where("words > 1")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).select(
        "lang", "phrase", "a", "k", "first", F.expr("substring(phrase, length(first) + 2)").alias("rest")
    )
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(30, 0))) div (CAST(l AS DECIMAL(30, 0)) + r)").cast("long")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # What stands in a longer candidate stands at least as often in one that is longer by a word.
    words = F.split("phrase", " ")
    shorter = F.array(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1))
    longer = candidates.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", F.array_join("phrase", " ").alias("phrase")).agg(F.max("longer").alias("longer"))
    held = (F.lit(100).cast("decimal(20,0)") * F.col("longer")) >= (F.lit(80).cast("decimal(20,0)") * F.col("a"))
    left = lowest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~held)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = found.where("phrase IS NULL").select("lang", "n")
    return ranked.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
