"""De-duplication of documents, passages and lines, against brute-force versions on rows built here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsni.llm import near_dedup
from flowsni.llm.exact_dedup import exact_duplicates
from flowsni.llm.line_dedup import _sharing, edit_distance, repeated_lines, without_repeated_lines
from flowsni.llm.near_dedup import aligned_share, near_duplicates, without_near_duplicates
from flowsni.llm.substring_dedup import WINDOW, without_repeated_passages

DOCS = "doc_id long, text string"
VOCABULARY = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "si", "to") for b in ("dan", "fel", "gor", "hin", "jup")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


# Exact duplicates


@pytest.mark.parametrize("support", [0.001, 0.2])
def test_exact_duplicates_equal_brute_force(spark, support):
    """Ties, blanks of every kind, null and empty texts, one very frequent text and repeated rows."""
    rng = random.Random(1)
    base = ["same text", "same  text", " same\ttext\n", "sametext", "other", "oth er", " other", "", None, " \r\n", "x" * 50_000]
    rows = [(i, rng.choice(base)) for i in range(200)] + [(i, "very frequent") for i in range(200, 300)]
    rows += [(7, rows[7][1]), (7, rows[7][1])]
    groups: dict[str, list[tuple[int, int]]] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = []
    for text, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(members), i == keep, digest) for _, i in members]
    docs = spark.createDataFrame(rows, DOCS).withColumn("digest", F.lit(0)).withColumn("keep_id", F.lit("clash"))
    found = exact_duplicates(docs, support=support)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_exact_duplicates_of_an_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS)).collect() == []


# Repeated passages


def brute_passages(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    words = {i: [w for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w] for i, t in rows}
    first: dict[tuple[str, ...], int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - WINDOW + 1):
            first.setdefault(tuple(words[i][at : at + WINDOW]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - WINDOW + 1):
            if first[tuple(w[at : at + WINDOW])] < i:
                gone.update(range(at, at + WINDOW))
        left = [x for k, x in enumerate(w) if k not in gone]
        out[i] = (len(w), len(gone), " ".join(left))
    return out


def test_repeated_passages_equal_brute_force(spark):
    """Shared passages at every offset, texts that repeat themselves, one word over and over, and odd blanks."""
    rng = random.Random(2)
    passages = [prose(rng, n) for n in (12, 13, 14, 40, 200)]
    rows: list[tuple[int, str | None]] = []
    for i in range(150):
        parts = [prose(rng, rng.randrange(0, 30)), rng.choice(passages), prose(rng, rng.randrange(0, 5))]
        rows.append((i * 3 - 50, rng.choice([" ", "\n", "\t \x0b"]).join(parts)))
    rows += [(1000, "word " * 60), (1001, "word " * 30), (1002, None), (1003, ""), (1004, " \n"), (1005, "a b   c")]
    rows += [(i, passages[4]) for i in range(2000, 2060)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("id", F.lit("clash")).withColumn("runs", F.lit(1)).repartition(5)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in without_repeated_passages(docs).collect()}
    assert found == brute_passages(rows)


def test_texts_are_dealt_out_once_to_remove_passages(spark):
    """Two joins need the texts by id. Broadcasts are off, as they are too large for real tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        passage = " ".join(f"w{i}" for i in range(20))
        kept = without_repeated_passages(spark.createDataFrame([(1, passage), (2, f"{passage} end"), (3, None)], DOCS))
        assert sorted(r["n_removed"] for r in kept.collect()) == [0, 0, 20]
        assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_passages_of_an_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], DOCS)).collect() == []


# Repeated lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "q", "é", "\U0001f600"]) + text[at + rng.randrange(2) :]
    return text


def test_edit_distance_in_a_band_equals_the_full_table(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(600):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(4, 30)))
        b = edited(rng, a, rng.randrange(5))
        if len(b) > 2 and abs(len(a) - len(b)) <= 2:
            pairs.append((a, b))
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("found", edit_distance("a", "b", 2)).collect()
    assert len(rows) > 300
    for r in rows:
        expected = distance(r["a"], r["b"])
        assert r["found"] == expected if expected <= 2 else r["found"] > 2, r


def test_repeated_lines_equal_brute_force(spark):
    """Lines equal or within one edit in ten characters, two at most, of an earlier one; short lines, null texts and repeated rows."""
    rng = random.Random(4)
    originals = [prose(rng, rng.randrange(1, 12)) for _ in range(40)] + ["x" * 19 + "y", "x" * 19, "x" * 18 + "yz", "x" * 21]
    rows: list[tuple[int, str | None]] = []
    for i in range(60):
        lines = [edited(rng, rng.choice(originals), rng.choice([0, 0, 1, 2, 3])) for _ in range(rng.randrange(6))]
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "short\nshort\n \n "), (106, "shore\n}\n}"), (104, rows[0][1]), (105, f"{'g' * 25}\n{'g' * 24}e")]
    lines = [(i, k, x) for i, t in rows for k, x in enumerate((t or "").split("\n")) if x.strip()]
    texts = sorted({x for *_, x in lines})
    near = {x: {y for y in texts if x != y and distance(x, y) <= min(2, len(x) // 10, len(y) // 10)} for x in texts}
    assert any(near[x] for x in texts if len(x) < 20)
    expected = []
    for i, k, x in lines:
        first = min((j, m) for j, m, y in lines if y == x or y in near[x])
        if (i, k) > first:
            expected.append((i, k, *first, len(near[x])))
    docs = spark.createDataFrame(rows, DOCS).withColumn("line", F.lit("clash")).withColumn("hash", F.lit(1))
    found = repeated_lines(docs)
    assert found.columns == ["doc_id", "line", "first_id", "first_line", "links"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_lines_are_moved_once_and_only_those_that_share_a_key_are_kept(spark):
    alike = ["A line of the page that ends in one", "A line of the page that ends in two"]
    texts = [*alike, alike[0], "Nothing else on any page reads like this"]
    lines = spark.createDataFrame([(x, len(x)) for x in texts], "text string, size int")
    found = _sharing(lines, 2, 10)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    expected = {r["h"] for r in lines.where(F.col("text").isin(alike)).select(F.xxhash64("text").alias("h")).collect()}
    assert {r["hash"] for r in found.collect()} == expected


def test_documents_without_repeated_lines(spark):
    a, b = "The first line of the page, which is long", "Another line that is long enough to count"
    rows = [(1, f"{a}\n{b}"), (2, f"{a}\nSomething that only this page says"), (3, f"{b}.\n"), (4, None), (5, "hi"), (6, "")]
    rows += [(7, "hi\nho"), (8, "hi\n\n")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("_lines", F.lit("clash"))
    left = without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {
        1: rows[0][1], 2: "Something that only this page says", 4: None, 5: "hi", 6: "", 7: "ho",
    }
    assert without_repeated_lines(docs.limit(0)).collect() == []


# Near-duplicates


def test_near_duplicates_equal_all_pairs(spark):
    """Every pair with four fifths of its shingles in common ends in one class, and no other pair does."""
    rng = random.Random(5)
    rows: list[tuple[int, str | None]] = []
    for group in range(25):
        original = prose(rng, rng.randrange(60, 300)).split()
        for copy in range(rng.randrange(1, 7)):
            words = list(original)
            for _ in range(len(words) * copy // 100):
                words[rng.randrange(len(words))] = "changed"
            rows.append((group * 10 + copy, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "few words"), (1004, "few words"), (1005, "few other words")]
    hashes = spark.createDataFrame(rows, DOCS).withColumn("doc_id", F.col("doc_id"))
    found = {r["doc_id"]: r for r in near_duplicates(hashes.withColumn("copy", F.lit("clash"))).collect()}
    assert set(found) == {i for i, _ in rows}

    def grams(text: str | None) -> list[int]:
        words = (text or "").split()
        return [hash(tuple(words[i : i + 5])) & (2**63 - 1) for i in range(max(1, len(words) - 4))] if words else []

    known = [(i, np.array(grams(t), np.int64)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(known):
        for j, b in known[:k]:
            if (not len(a) and not len(b)) or (len(a) and len(b) and aligned_share(a, b, 0.8) >= 0.8):
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    assert {i: r["class_id"] for i, r in found.items()} == {i: top(i) for i, _ in rows}
    for r in found.values():
        assert r["class_size"] == sum(s["class_id"] == r["class_id"] for s in found.values())


def test_similar_texts_in_a_large_group_of_less_similar_ones_share_a_class(spark):
    """Copies of one text with five changed words each: few pairs are similar, and all texts share sketches."""
    rng = random.Random(8)
    original = prose(rng, 300).split()
    rows = []
    for i in range(400):
        words = list(original)
        for at in rng.sample(range(300), 5):
            words[at] = f"changed{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    grams = [np.array([hash(tuple(t.split()[k : k + 5])) for k in range(296)], np.int64) for _, t in rows]
    sets = [set(g.tolist()) for g in grams]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and aligned_share(grams[i], grams[j], 0.8) >= 0.8:
                x, y = root[i], root[j]
                root = [min(x, y) if r in (x, y) else r for r in root]
    assert 100 < len(set(root)) < 395
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(root))


def test_a_large_group_of_less_similar_texts_makes_no_row_for_each_pair(spark, monkeypatch):
    """200 texts that share sketches but are not similar, and 30 similar ones, which all count as links of each other."""
    rng = random.Random(10)
    original, rows = prose(rng, 300).split(), []
    for i in range(230):
        words = list(original)
        for at in rng.sample(range(300), 8) if i < 200 else [i]:
            words[at] = f"changed{i}"
        rows.append((i, " ".join(words)))
    tables, saved = [], near_dedup.saved

    def counted(table, name):
        tables.append(saved(table, name))
        return tables[-1]

    monkeypatch.setattr(near_dedup, "saved", counted)
    found = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i]["links"] >= 29 and found[i]["class_id"] == found[200]["class_id"] for i in range(200, 230))
    assert max(t.count() for t in tables) <= len(rows)


def test_short_texts_that_differ_by_a_word_at_an_end_share_a_class(spark):
    """From 8 and 9 words on, four fifths of the shingles are in both texts."""
    rng = random.Random(9)
    rows, expected = [], {}
    for n in range(5, 20):
        for k, more in enumerate(("{} end", "start {}")):
            text, i = " ".join(f"{w}{rng.randrange(10**6)}" for w in prose(rng, n).split()), 4 * n + 2 * k
            rows += [(i, text), (i + 1, more.format(text))]
            expected |= {i: i, i + 1: i if n >= 8 else i + 1}
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == expected


def test_one_document_of_each_class_of_near_duplicates_stays(spark):
    text = prose(random.Random(6), 100)
    rows = [(5, text), (3, text + " end"), (9, text), (4, prose(random.Random(7), 100)), (8, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("class_id", F.lit("clash"))
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 8]
    unknown = docs.union(spark.createDataFrame([(None, text), (None, text)], DOCS).withColumn("class_id", F.lit("x")))
    assert sorted(str(r["doc_id"]) for r in without_near_duplicates(unknown).collect()) == ["3", "4", "8", "None", "None"]
    assert near_duplicates(docs.limit(0)).collect() == []
