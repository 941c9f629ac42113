"""Streams and restartable conversion on rows built here: copies arriving in different
batches, late rows, whole files arriving in any order, and interrupted or orphaned writes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsni.operators.scoring import DenseNetwork
from flowsni.operators.profiling import label_profile
from flowsni.plans.log_jobs import convert_flow_logs_resumable, read_converted
from flowsni.plans.model_reports import score_frame
from flowsni.schema import FEATURES
from flowsni.sources.flow_logs import classified_lines, good_flows
from flowsni.streaming.jobs import ingest_stream, label_counts_stream, latest_counts, score_stream

FLOW_SCHEMA = "flow_id bigint, c_tls_sni string, " + ", ".join(f"{c} double" for c in FEATURES) + ", logged_at timestamp"


def _flow_rows():
    rows = []
    names = ["a.example", "b.example", None, "", "-", "A.example"]
    for i in range(300):
        feats = [float((i * (j + 3)) % 17) for j in range(6)]
        if i % 50 == 7:
            feats[2] = float("nan")
        rows.append((i, names[i % len(names)], *feats, None))
    return rows


def _waves(rows):
    # Wave 1 holds most flows; wave 2 holds late flows and copies of wave-1 flows.
    first = [r for r in rows if r[0] % 5 != 0]
    second = [r for r in rows if r[0] % 5 == 0] + [r for r in rows if r[0] % 7 == 1]
    return first, second


def test_label_counts_stream_counts_each_flow_once_across_restarts(spark, tmp_path):
    rows = _flow_rows()
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    schema = spark.createDataFrame([], FLOW_SCHEMA).schema
    for wave in _waves(rows):
        spark.createDataFrame(wave, FLOW_SCHEMA).repartition(3).write.mode("append").parquet(landing)
        label_counts_stream(spark, landing, schema, ckpt, out, max_files=1)
    got = {r.label: r.n for r in latest_counts(spark, out).collect()}
    expected = {}
    for r in rows:
        expected[r[1]] = expected.get(r[1], 0) + 1
    assert got == expected


def test_score_stream_scores_each_valid_flow_once(spark, tmp_path):
    rows = _flow_rows()
    flows = spark.createDataFrame(rows, FLOW_SCHEMA)
    profile = label_profile(flows.where(F.col("c_pkts_all") >= 0), top_n=2)
    rng = np.random.default_rng(0)
    net = DenseNetwork((rng.normal(size=(4, 6)), rng.normal(size=(3, 4))), (rng.normal(size=4), rng.normal(size=3)))
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    for wave in _waves(rows):
        spark.createDataFrame(wave, FLOW_SCHEMA).write.mode("append").parquet(landing)
        score_stream(spark, landing, flows.schema, net, profile, ckpt, out, max_files=1)
    got = spark.read.parquet(out)
    valid = [r for r in rows if not np.isnan(r[4])]
    assert got.count() == got.select("flow_id").distinct().count() == len(valid)
    batch = score_frame(flows.where(~F.isnan("c_bytes_uniq")), net, profile).select("flow_id", "prediction")
    assert {tuple(r) for r in got.select("flow_id", "prediction").collect()} == {tuple(r) for r in batch.collect()}


# Made-up log files: three files, two column orders, bad lines among good ones.
HEAD_1 = "c_ack_cnt:5,c_pkts_all:3,s_pkts_all:17,c_bytes_uniq:7,s_bytes_uniq:21,c_pkts_data:8,s_pkts_data:22,first:29,last:30,c_tls_SNI:116"
HEAD_2 = "c_ack_cnt:5,c_tls_SNI:116,s_pkts_data:22,c_pkts_data:8,s_bytes_uniq:21,c_bytes_uniq:7,s_pkts_all:17,c_pkts_all:3,first:29,last:30"


def _log_lines():
    rows = []
    for f, head in (("f1.csv", HEAD_1), ("f2.csv", HEAD_2), ("f3.csv", HEAD_1)):
        rows.append((1, f, 1, head))
        for n in range(2, 40):
            if n % 13 == 0:
                line = "1,2,3"
            elif head == HEAD_1:
                line = f"1,{n},{n + 1},{n * 10},{n * 20},{n % 3},{n % 5},{n}000,{n}001,s{n % 4}.example"
            else:
                line = f"1,s{n % 4}.example,{n % 5},{n % 3},{n * 20},{n * 10},{n + 1},{n},{n}000,{n}001"
            rows.append((1, f, n, line))
    return rows


LINE_SCHEMA = "capture_id bigint, file_name string, line_no bigint, line string"


def _expected(spark, rows):
    flows = good_flows(classified_lines(spark.createDataFrame(rows, LINE_SCHEMA)))
    return sorted(tuple(r) for r in flows.collect())


def test_ingest_stream_equals_the_batch_conversion(spark, tmp_path):
    rows = _log_lines()
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    # Whole files arrive in reverse order, one wave at a time, with a restart between waves.
    for f in ("f3.csv", "f1.csv", "f2.csv"):
        spark.createDataFrame([r for r in rows if r[1] == f], LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        ingest_stream(spark, landing, schema, ckpt, out, max_files=1)
    got = spark.read.parquet(f"{out}/flows").drop("batch")
    cols = good_flows(classified_lines(spark.createDataFrame(rows, LINE_SCHEMA))).columns
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == _expected(spark, rows)


@pytest.mark.parametrize("stop_after", ["flows", "quarantine", "files", "log", "log begun"])
def test_conversion_stopped_at_any_step_has_each_line_once_after_a_restart(spark, tmp_path, stop_after):
    rows = _log_lines()
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    out = str(tmp_path / "conv")

    class Stopped(Exception):
        pass

    def stop(step: str) -> None:
        if step == stop_after.removesuffix(" begun"):
            raise Stopped

    if stop_after == "log begun":  # the log's folder is there, but its row is not
        (tmp_path / "conv" / "_log" / "_temporary").mkdir(parents=True)
    else:
        with pytest.raises(Stopped):
            convert_flow_logs_resumable(spark, lines, out, commits=2, on_step=stop)
    final = convert_flow_logs_resumable(spark, lines, out, commits=2)
    assert sorted(tuple(r) for r in final.collect()) == _expected(spark, rows)
    assert convert_flow_logs_resumable(spark, lines, out, commits=2).count() == final.count()
    bad = read_converted(spark, out, "quarantine")
    assert bad.count() == bad.select("file_name", "line_no").distinct().count() == 3 * 3


def test_the_number_of_scans_does_not_grow_with_the_number_of_files(spark, tmp_path):
    rows = [(1, f"{i:02}-{f}", n, line) for i in range(6) for _, f, n, line in _log_lines()]
    steps: list[str] = []
    convert_flow_logs_resumable(spark, spark.createDataFrame(rows, LINE_SCHEMA), str(tmp_path), 2, on_step=steps.append)
    assert steps.count("log") == 2
