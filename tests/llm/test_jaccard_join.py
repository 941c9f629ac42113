"""The similarity join against a comparison of all pairs, on rows built here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsni.llm import jaccard_join as module
from flowsni.llm.jaccard_join import jaccard_components, shingle_sets, signatures

DOCS = "doc_id long, text string"


def plain_set(text: str | None) -> set:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute(rows: list) -> list[tuple]:
    sets = [plain_set(t) for _, t in rows]
    root, links = list(range(len(rows))), [set() for _ in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                if a != b:
                    links[i].add(frozenset(b))
                    links[j].add(frozenset(a))
                x, y = root[i], root[j]
                if x != y:
                    root = [x if r == y else r for r in root]
    least = {r: min((i for (i, _), s in zip(rows, root, strict=True) if s == r and i is not None), default=None) for r in set(root)}
    return sorted(((i, len(s), least[r], len(x)) for (i, _), s, r, x in zip(rows, sets, root, links, strict=True)), key=str)


def rows_near_the_limit() -> list:
    """Texts of all sizes with few changed words, a passage that most share, nulls and repeated rows."""
    rng = random.Random(1)
    common = " ".join(f"Common{i}" for i in range(30))
    rows: list = []
    for group in range(45):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 3, 5, 8, 9, 10, 14, 25, 60, 200]))]
        for copy in range(rng.randrange(1, 9)):
            own = list(words)
            for _ in range(rng.randrange(1 + len(own) // 40 + copy % 2)):
                at = rng.randrange(len(own))
                own[at : at + rng.randrange(2)] = [f"New{rng.randrange(10**6)}"]
            rows.append((group * 10 + copy, rng.choice([" ", "\n", " \t"]).join(own) + (f"\n{common}" if group % 3 else "")))
    rows += [rows[3], rows[3], (None, rows[9][1]), (None, "only here, without an id"), (2000, None), (2001, ""), (2002, " \n")]
    return rows + [(2003, "WORD"), (2004, "word"), (2005, "long text " * 200_000)]


@pytest.mark.parametrize("block,many,held", [(1024, 8, 1 << 20), (3, 1, 100)])
def test_components_equal_all_pairs(spark, monkeypatch, block, many, held):
    """Also with blocks and tasks that hold little, and with almost all shingles taken as frequent."""
    monkeypatch.setattr(module, "BLOCK_SETS", block)
    monkeypatch.setattr(module, "HELD", held)
    rows = rows_near_the_limit()
    docs = spark.createDataFrame(rows, DOCS).withColumn("copy", F.lit("clash")).repartition(4)
    found = jaccard_components(docs, sampled=0.5, many=many)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "links"]
    expected = brute(rows)
    assert sum(r[3] > 0 for r in expected) > 50
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_an_empty_table_has_no_components(spark):
    assert jaccard_components(spark.createDataFrame([], DOCS)).collect() == []


def test_similar_sets_share_a_signature():
    """Sets at the limit of the similarity, of every size, with few or all features taken as frequent."""
    rng = np.random.default_rng(1)
    for frequent in (np.zeros(1 << 24, np.uint8), np.full(1 << 24, 255, np.uint8)):
        for size in [*range(6, 60), *range(60, 3000, 97)]:
            for more in {0, int(size * 0.15 / 0.85), int(size * 0.07)}:  # of the larger set alone
                a = np.sort(rng.integers(0, 2**64, size, np.uint64))
                lacking = int((size - 0.85 * (size + more)) / 1.85 + 1e-9) if more < size * 0.17 else 0
                b = np.sort(np.concatenate([a[rng.permutation(size)[max(0, lacking) :]], rng.integers(0, 2**64, more, np.uint64)]))
                common, together = len(np.intersect1d(a, b)), len(np.union1d(a, b))
                if common >= 0.85 * together and len(a) and common < together:
                    assert len(np.intersect1d(signatures(a, 0.85, frequent), signatures(b, 0.85, frequent))), (size, more)


def test_shingles_of_texts_laid_end_to_end_stay_apart():
    sets = shingle_sets([b"a b c d e", None, b"A  b\nC d", b"", b"a", b"e"], 4)
    assert [len(s) for s in sets] == [2, 0, 1, 0, 1, 1]
    assert sets[2][0] in sets[0] and sets[4][0] != sets[5][0]
