"""Phrase mining against a plain count of all phrases, on rows built here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsni.llm import collocations as module
from flowsni.llm.collocations import collocations

DOCS = "lang string, text string"


def brute(rows: list, fewest: int, longest: int = 4, top: int = 2000) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= fewest}
        ranked = []
        for p, a in candidates.items():
            inside = any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in candidates.items()
            )
            if not inside:
                score, _, left, right = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def rows_with_phrases() -> list:
    """Words drawn at random with fixed phrases among them, odd blanks and signs, nulls and repeated rows."""
    rng = random.Random(1)
    words = ["Über", "über", "ÜBER", "New", "york", "of", "the", "a\x00b", "x", "en", "de", *(f"w{i}" for i in range(12))]
    phrases = ["New York city hall", "once upon a time", "x x x x x", "new\tYork"]
    rows: list = []
    for _ in range(400):
        parts = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(40))]
        rows.append((rng.choice(["en"] * 5 + ["de", None, "und"]), "".join(p + rng.choice([" "] * 8 + [", ", "\n", "\t", ".\r", "  "]) for p in parts)))
    return rows + rows[:3] + [("en", None), ("en", ""), (None, None), ("fr", "?!"), ("en", "long text " * 300_000)]


@pytest.mark.parametrize("sampled,held", [(0.05, 1 << 21), (0.9, 500)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, sampled, held):
    """With a sample that misses much and one that misses little, and with tasks that hold few phrases at once."""
    monkeypatch.setattr(module, "HELD", held)
    rows = rows_with_phrases()
    docs = spark.createDataFrame(rows, DOCS).withColumn("phrase", F.lit("clash")).repartition(4)
    found = collocations(docs, fewest=12, top=60, sampled=sampled)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = brute(rows, 12, top=60)
    assert len(expected) > 60
    assert sorted(map(tuple, found.collect())) == expected


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
