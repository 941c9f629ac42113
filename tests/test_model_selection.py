"""Promotion of models, network sizes and the weight of each counter."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from flowsni.operators.dealing import deal_out_each, numbered
from flowsni.plans import log_jobs
from flowsni.sources.flow_logs import classified_lines
from flowsni.sources.records import add_record, newest_record
from flowsni.sources.profiles import read_profile
from flowsni.sources.tables import read_table


def test_one_model_is_in_use_whatever_happens(spark, tmp_path):
    folder = str(tmp_path / "registry")
    assert newest_record(spark, folder) == (0, None)
    assert add_record(spark, folder, {"model_id": 1}, replaces=0)
    assert not add_record(spark, folder, {"model_id": 2}, replaces=0), "another run was faster"
    (tmp_path / "registry/draft-of-a-run-that-died").write_text('{"model')
    assert newest_record(spark, folder) == (1, {"model_id": 1})
    assert add_record(spark, folder, {"path": "a model"}, replaces=1)
    assert newest_record(spark, folder) == (2, {"path": "a model"})


def test_two_runs_at_once_cannot_both_replace_a_version(spark, tmp_path, monkeypatch):
    """Both see version 0 as the newest one; the second finds the name of version 1 taken."""
    folder = str(tmp_path / "registry")
    assert add_record(spark, folder, {"model_id": 1}, replaces=0)
    with monkeypatch.context() as late:
        late.setattr("flowsni.sources.records.newest_record", lambda *_: (0, None))
        assert not add_record(spark, folder, {"model_id": 2}, replaces=0)
    assert newest_record(spark, folder) == (1, {"model_id": 1})
    assert not [p for p in (tmp_path / "registry").iterdir() if p.name.startswith("draft")]


def test_values_are_dealt_out_among_all_rows(spark):
    rng = random.Random(1)
    rows = [(i, float(i), rng.choice([0.0, 1.0])) for i in range(997)]
    table = spark.createDataFrame(rows, "flow_id long, a double, b double").repartition(5)
    placed, total = numbered(table, ["flow_id"], part_rows=50)
    assert total == 997 and sorted(r.place for r in placed.collect()) == list(range(997))
    found = deal_out_each(table, ["a", "b"], ["flow_id"]).collect()
    before = {i: (a, b) for i, a, b in rows}
    for k, other in ((0, 1), (1, 0)):
        own = [(r.flow_id, (r.a, r.b)) for r in found if r.dealt == k]
        assert sorted(i for i, _ in own) == list(range(997))
        assert all(v[other] == before[i][other] for i, v in own)
        assert Counter(v[k] for _, v in own) == Counter(v[k] for v in before.values())
    moved = [r.a - r.flow_id for r in found if r.dealt == 0]
    assert 0 not in moved and len(set(moved)) > 500
    assert deal_out_each(table.limit(0), ["a"], ["flow_id"]).collect() == []


def test_a_profile_of_logs_names_the_fields_of_a_file_without_a_header(spark, small, tmp_path):
    log_jobs.profile_flow_logs(spark, small, output=str(tmp_path / "profile"))
    columns = [raw for _, raw, _ in read_profile(spark, str(tmp_path / "profile")).columns]
    lines = read_table(spark, small, "flow_log_lines")
    usual = lines.where(F.col("line") == ",".join(columns)).select("file_name").distinct()
    named = lines.join(usual, "file_name")
    expected = classified_lines(named).drop("columns_from")
    found = classified_lines(named.where(~F.col("line").startswith("c_ack_cnt")), stored_columns=columns).drop("columns_from")
    assert found.count() > 0 and found.exceptAll(expected).count() == 0
