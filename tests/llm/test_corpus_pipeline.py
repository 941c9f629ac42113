"""The corpus pipeline, stage by stage, on documents built here and on the odd tables."""

from __future__ import annotations

import random

import corpus_pipeline
from flowsni.llm.texts import saved

LANGUAGES = {
    "en": "the of and to in is that it was for on are with as his they at be this from have by one had not but what".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus".split(),
}


def test_each_stage_takes_out_what_it_is_for(spark, tmp_path):
    rng = random.Random(1)
    items = [" ".join(f"item{rng.randrange(500)}" for _ in range(30))]
    spark.createDataFrame([(1, items[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def prose(lang: str, n: int = 120) -> str:
        return " ".join(rng.choice(LANGUAGES[lang]) for _ in range(n))

    rows = [(i, prose(lang), lang, "web") for i, lang in enumerate(["en", "de"] * 40)]
    changed = rows[0][1].split()
    changed[60] = "altered"
    changed[61] = "words"
    rows += [
        (100, "12345 67890", None, "junk"),
        (101, " ".join(changed), "en", "copy"),
        (102, f"{prose('en')} {items[0]} {prose('en')}", "en", "leak"),
        (103, f"{prose('en')}\n{rows[2][1]}", "en", "line"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source"], name
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean = set(range(80))
    assert set(left[0]) == clean | {101, 102, 103}
    assert set(left[1]) == clean | {101, 102, 103} and left[1][103] == rows[-1][1].split("\n")[0]
    assert set(left[2]) == clean | {102, 103}
    assert set(left[3]) == clean | {103}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == clean | {103}


def test_the_whole_pipeline_runs_on_odd_tables(spark, odd):
    packed = corpus_pipeline.run(spark, odd).collect()
    assert packed
    assert all(p["start"] + p["length"] <= p["doc_tokens"] for p in packed)
