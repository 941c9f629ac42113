"""Operators on small rows built here, with odd values, checked against hand-derived answers or
brute-force Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from flowsni.functions import counter_from_text, draw, ms_text_to_timestamp, valid_counter
from flowsni.operators.encoding import assemble_examples, encode_labels, one_hot, scale_features
from flowsni.operators.profiling import label_profile
from flowsni.operators.sampling import assign_split, balance_exact
from flowsni.schema import FEATURES
from flowsni.sources.flow_csv import read_flow_csv
from flowsni.sources.flow_logs import (
    check_required,
    check_single_layout,
    classified_lines,
    first_headers,
    select_features,
)


def py_draw(purpose: str, key, seed: int = 42) -> float:
    return int(hashlib.md5(f"{purpose}:{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_draw_is_the_md5_prefix_of_purpose_seed_and_key(spark):
    df = spark.createDataFrame([(k,) for k in (0, 1, 17, 123456789, -5)], "flow_id bigint")
    got = {r.flow_id: r.u for r in df.select("flow_id", draw("balance", ["flow_id"]).alias("u")).collect()}
    assert got == {k: py_draw("balance", k) for k in got}
    assert all(0.0 <= u < 1.0 for u in got.values())


def test_valid_counter_rejects_null_nan_infinite_and_negative(spark):
    vals = [0.0, 1.5, None, float("nan"), float("inf"), float("-inf"), -1.0, -0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, x double")
    got = [r.ok for r in df.orderBy("i").select(valid_counter("x").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False, True]


def test_counter_and_time_text_parsing(spark):
    texts = ["5", "-", "", "nan", "inf", "-1", "abc", "1e3", "0"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.orderBy("i").select(counter_from_text("t").alias("v")).collect()]
    assert got == [5.0, None, None, None, None, None, None, 1000.0, 0.0]
    ts = spark.createDataFrame([("1700000000123.456",), ("x",)], "t string").select(ms_text_to_timestamp("t").alias("ts"))
    rows = [r.ts for r in ts.collect()]
    assert rows[0] == dt.datetime(2023, 11, 14, 22, 13, 20, 123456)
    assert rows[1] is None


def test_balance_exact_keeps_the_k_smallest_draws_per_class(spark):
    # One dominant class, one mid-size, one smaller than k (kept whole), one of exactly k.
    sizes = {0: 3000, 1: 400, 2: 7, 3: 50}
    rows, fid = [], 0
    for cls, n in sizes.items():
        for _ in range(n):
            rows.append((fid, cls))
            fid += 1
    df = spark.createDataFrame(rows, "flow_id bigint, class_id int").repartition(5)
    k = 50
    got = {(r.flow_id, r.class_id) for r in balance_exact(df, k, ["flow_id"]).collect()}
    expected = set()
    for cls in sizes:
        members = sorted((int(py_draw("balance", f) * 2**32), f) for f, c in rows if c == cls)
        expected |= {(f, cls) for _, f in members[:k]}
    assert got == expected
    assert len(got) == 50 + 50 + 7 + 50


def test_balance_exact_with_zero_k_keeps_nothing(spark):
    df = spark.createDataFrame([(1, 0), (2, 1)], "flow_id bigint, class_id int")
    assert balance_exact(df, 0, ["flow_id"]).count() == 0


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(2000)], "flow_id bigint")
    a = {r.flow_id: r.split for r in assign_split(df.repartition(3), 0.8, ["flow_id"]).collect()}
    b = {r.flow_id: r.split for r in assign_split(df.repartition(11), 0.8, ["flow_id"]).collect()}
    assert a == b
    assert set(a.values()) == {"train", "test"}
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85
    assert all((py_draw("split", f) < 0.8) == (s == "train") for f, s in a.items())


def _flows(spark, labels):
    rows = [(i, lbl, *[float(i % 7 + j) for j in range(6)]) for i, lbl in enumerate(labels)]
    schema = "flow_id bigint, c_tls_sni string, " + ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_profile_ties_unlabelled_rows_and_fewer_names_than_asked(spark):
    labels = ["b"] * 3 + ["a"] * 3 + ["c"] * 2 + ["-"] * 1 + [None] * 2 + [""] * 1
    profile = label_profile(_flows(spark, labels), top_n=10)
    named = [(c.class_id, c.label, c.n) for c in profile.classes if c.class_id > 0]
    # Ties by label ascending; '-' is a label; null and empty are not.
    assert named == [(1, "a", 3), (2, "b", 3), (3, "c", 2), (4, "-", 1)]
    other = profile.classes[0]
    assert (other.class_id, other.label, other.n) == (0, None, 3)
    assert profile.k == 1
    assert other.fraction == pytest.approx(1 / 3)
    assert [s.max_value for s in profile.scales] == [6.0 + j for j in range(6)]


def test_profile_without_other_rows_keeps_an_empty_other_class(spark):
    profile = label_profile(_flows(spark, ["x", "x", "y"]), top_n=5)
    other = profile.classes[0]
    assert (other.n, other.fraction) == (0, 1.0)


def test_profile_without_any_label_fails(spark):
    with pytest.raises(ValueError):
        label_profile(_flows(spark, [None, ""]), top_n=3)


def test_encoding_keeps_every_row_and_one_hot_sums_to_one(spark):
    labels = ["a", "a", "b", None, "", "zzz", "A"]
    flows = _flows(spark, labels)
    profile = label_profile(flows.where(F.col("c_tls_sni") != "zzz"), top_n=1)
    enc = encode_labels(flows, profile)
    got = {r.flow_id: r.class_id for r in enc.collect()}
    assert got == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}
    hot = enc.select(one_hot("class_id", profile.n_classes).alias("y"), "class_id").collect()
    assert all(len(r.y) == profile.n_classes and sum(r.y) == 1.0 and r.y[r.class_id] == 1.0 for r in hot)
    scaled = scale_features(flows, profile).select("f0", "c_pkts_all").collect()
    assert all(math.isclose(r.f0, math.sqrt(r.c_pkts_all / 6.0)) for r in scaled)


# Made-up flow log lines for the tests below: two files with different column orders, an extra
# column, a repeated header, an empty line, a line cut short and one with a comma in the name.
HEADER_A = "c_ack_cnt:5,c_pkts_all:3,s_pkts_all:17,c_bytes_uniq:7,s_bytes_uniq:21,c_pkts_data:8,s_pkts_data:22,first:29,last:30,c_tls_SNI:116"
HEADER_B = "c_ack_cnt:5,c_tls_SNI:116,c_tls_ALPN:117,s_pkts_data:22,c_pkts_data:8,s_bytes_uniq:21,c_bytes_uniq:7,s_pkts_all:17,c_pkts_all:3,first:29,last:30"
LINES = [
    (1, "a.csv", 1, HEADER_A),
    (1, "a.csv", 2, "3,10,9,500,900,4,5,1700000000000.000,1700000001000.500,svc.example"),
    (1, "a.csv", 3, HEADER_A),
    (1, "a.csv", 4, "3,11,-,nan,,4,5,1700000000000,1700000000001,-"),
    (1, "a.csv", 5, ""),
    (1, "a.csv", 6, "3,12,9"),
    (1, "a.csv", 7, "3,13,9,500,900,4,5,1,2,we,ird.example"),
    (2, "b.csv", 1, HEADER_B),
    (2, "b.csv", 2, "7,Svc.Example.,h2,1,2,3,4,5,6,1700000000000,1700000000002"),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "capture_id bigint, file_name string, line_no bigint, line string")


def test_log_lines_are_read_by_each_files_own_header(spark):
    out = {(r.file_name, r.line_no): r for r in classified_lines(_lines(spark)).collect()}
    assert set(out) == {("a.csv", n) for n in (2, 4, 5, 6, 7)} | {("b.csv", 2)}
    good = out[("a.csv", 2)]
    assert good.reason is None
    assert [good[c] for c in FEATURES] == [10.0, 9.0, 500.0, 900.0, 4.0, 5.0]
    assert good.sni == "svc.example"
    assert good.last_ts == dt.datetime(2023, 11, 14, 22, 13, 21, 500)
    missing = out[("a.csv", 4)]
    assert missing.reason is None and missing.s_pkts_all is None and missing.c_bytes_uniq is None
    assert missing.s_bytes_uniq is None and missing.sni == "-"
    assert (out[("a.csv", 5)].reason, out[("a.csv", 5)].n_fields) == ("empty", 0)
    assert out[("a.csv", 6)].reason == "field_count"
    assert out[("a.csv", 7)].reason == "field_count"
    other = out[("b.csv", 2)]
    assert [other[c] for c in FEATURES] == [6.0, 5.0, 4.0, 3.0, 2.0, 1.0]
    assert other.sni == "Svc.Example."


def test_log_checks_name_the_bad_file(spark):
    no_sni = [(1, "c.csv", 1, HEADER_A.replace(",c_tls_SNI:116", "")), (1, "c.csv", 2, "1,2,3,4,5,6,7,8,9")]
    with pytest.raises(ValueError, match="c.csv"):
        check_required(first_headers(_lines(spark, no_sni)))
    two = [(1, "d.csv", 1, HEADER_A), (1, "d.csv", 5, HEADER_B)]
    with pytest.raises(ValueError, match="d.csv"):
        check_single_layout(first_headers(_lines(spark, two)))


def test_flow_csv_names_and_counters(spark, tmp_path):
    # Made-up flow CSV: one header with the meter's name suffixes, one odd value per row.
    path = tmp_path / "flows.csv"
    path.write_text(HEADER_A + "\n" + "3,10,9,500,900,4,5,1,2,svc.example\n" + "3,-,9,nan,900,4,-1,1,2,\n")
    df = read_flow_csv(spark, str(path))
    assert df.columns[:3] == ["c_ack_cnt", "c_pkts_all", "s_pkts_all"] and df.columns[-2:] == ["c_tls_SNI", "flow_id"]
    feats = [tuple(r) for r in select_features(df).collect()]
    assert feats == [(10.0, 9.0, 500.0, 900.0, 4.0, 5.0), (None, 9.0, None, 900.0, 4.0, None)]
    ex = assemble_examples(spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 2)],
                                                 "f0 double, f1 double, f2 double, f3 double, f4 double, f5 double, class_id int"))
    assert ex.first().features == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_calibration_bins_edges_and_brute_force(spark):
    from flowsni.operators.scoring import calibration_bins

    # (probability, prediction, class_id): edges 0, 0.1, 0.5 and 1, and a one-row bin.
    rows = [(0.0, 1, 1), (0.1, 2, 0), (0.1, 3, 3), (0.5, 0, 0), (0.55, 1, 2), (0.999, 4, 4), (1.0, 5, 5), (1.0, 5, 0)]
    df = spark.createDataFrame(rows, "probability double, prediction int, class_id int")
    got = {r.bin: r for r in calibration_bins(df, 10).collect()}
    want: dict[int, list] = {}
    for p, pred, cls in rows:
        want.setdefault(min(math.floor(p * 10), 9), []).append((p, pred == cls))
    assert set(got) == set(want) == {0, 1, 5, 9}
    for b, members in want.items():
        r = got[b]
        assert r.n_flows == len(members)
        assert r.mean_top_probability == pytest.approx(sum(p for p, _ in members) / len(members))
        assert r.accuracy == pytest.approx(sum(ok for _, ok in members) / len(members))
        assert (r.p_low, r.p_high) == pytest.approx((b / 10, (b + 1) / 10))
    one = calibration_bins(df, 1).collect()
    assert len(one) == 1 and one[0].n_flows == len(rows) and one[0].accuracy == pytest.approx(5 / 8)
    with pytest.raises(ValueError):
        calibration_bins(df, 0)
