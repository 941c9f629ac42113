"""Ranked search against a plain version of the formula, on rows built here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from flowsni.llm.lexical_search import PART, _tiles, ranked_documents, terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs: list, items: list, k: int = 20) -> list[tuple]:
    found = [(i, Counter(plain_terms(t))) for i, t in docs]
    sizes = [c.total() for _, c in found]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for (i, c), size in zip(found, sizes, strict=True):
            m = 75 + 25 * size * n // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in plain_terms(text) if c[t]
            )
            if score:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranking_equals_the_plain_formula(spark):
    """Ties, repeated rows and terms, null and empty texts and ids, words beyond ASCII, one very long text."""
    rng = random.Random(1)
    words = ["Straße", "ÉTÉ", "été", "x1", "B", "b", "日本", *(f"w{i}" for i in range(40))]
    docs: list = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    docs += [docs[5], docs[5], (None, docs[7][1]), (900, None), (901, ""), (902, "?!"), (903, docs[9][1])]
    docs += [(904, " ".join(rng.choices(words, k=PART // 3)))]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "absent"), (53, "w1 W1 w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(brute(docs, items), key=str)
    found = ranked_documents(table, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected
    in_blocks = ranked_documents(table, asked, block_bytes=500)
    assert sorted(map(tuple, in_blocks.collect()), key=str) == expected


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []


def test_long_texts_are_split_between_terms():
    text = b"ab cd" * PART
    assert b" ".join(t for part in terms(text) for t in part) == text


def test_tiles_keep_sums_exact():
    import numpy as np

    weights = np.full((10, 2), 2**31, np.int64)
    tiles = _tiles(weights)
    assert len(tiles) > 1 and sum(t.stop - t.start for t in tiles) == 10
    assert all(int(weights[t].sum(0).max()) * 10**6 < 2**53 for t in tiles)
