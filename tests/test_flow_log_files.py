"""Raw flow logs: text files by path, files without a header, two headers, and odd numbers. All lines are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsni.functions import counter_from_text
from flowsni.plans import log_jobs
from flowsni.sources.flow_logs import classified_lines, good_flows, read_log_files

HEADER = "c_ack_cnt:5,c_pkts_all:3,s_pkts_all:17,c_bytes_uniq:7,s_bytes_uniq:21,c_pkts_data:8,s_pkts_data:22,first:29,last:30,c_tls_SNI:116"
LINES = "capture_id bigint, file_name string, line_no bigint, line string"


def line(n: int) -> str:
    return f"1,{n},{n},{n},{n},{n},{n},{n}000,{n}001,s{n % 3}.example"


def test_only_decimal_numbers_are_counters(spark):
    texts = {"12": 12.0, " 1.5 ": 1.5, "1e3": 1000.0, ".5": 0.5, "12d": None, "5f": None, "7D": None, "0x1p3": None,
             "-": None, "": None, "nan": None, "Infinity": None, "-1": None, "1e999": None, "1,5": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", counter_from_text("t").alias("v")).collect()
    assert {r["t"]: r["v"] for r in rows} == texts


def test_text_files_are_numbered_by_line_even_when_read_in_parts(spark, tmp_path):
    for name, n in (("a.log", 3000), ("b.log", 10)):
        (tmp_path / name).write_bytes("\n".join([HEADER, *map(line, range(n)), "a\rb", ""]).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_log_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    found = {(r["file_name"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in rows}
    expected = {(name, i): x for name, n in (("a.log", 3000), ("b.log", 10))
                for i, x in enumerate([HEADER, *map(line, range(n)), "a\rb"], 1)}
    assert len(rows) == len(found) and found == expected


def _table(spark, folder, rows):
    spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/flow_log_lines.parquet")


def test_reports_show_files_with_two_headers_and_conversion_refuses_them(spark, tmp_path):
    other = ",".join(reversed(HEADER.split(",")[1:]))
    rows = [(1, "f", 1, HEADER), (1, "f", 2, line(1)), (1, "f", 3, f"c_ack_cnt:5,{other}"), (1, "f", 4, "1,2")]
    _table(spark, tmp_path, rows)
    spark.createDataFrame([(1, "text")], "capture_id bigint, log_format string").write.parquet(f"{tmp_path}/captures.parquet")
    flows = "flow_id bigint, capture_id bigint, c_tls_sni string, " + ", ".join(
        f"{c} double" for c in ("c_pkts_all", "s_pkts_all", "c_bytes_uniq", "s_bytes_uniq", "c_pkts_data", "s_pkts_data"))
    spark.createDataFrame([], flows).write.parquet(f"{tmp_path}/tcp_flows.parquet")
    bad = log_jobs.quarantine_flow_lines(spark, str(tmp_path)).collect()
    assert [(r["line_no"], r["reason"], r["n_fields"]) for r in bad] == [(4, "field_count", 2)]
    summary = log_jobs.capture_quality_summary(spark, str(tmp_path)).first()
    assert (summary["n_flows"], summary["n_bad_lines"]) == (1, 1)
    with pytest.raises(ValueError, match="two different headers"):
        log_jobs.ingest_flow_logs(spark, str(tmp_path))


def test_files_without_a_header_take_the_stored_columns(spark):
    swapped = ",".join([HEADER.split(",")[0], *reversed(HEADER.split(",")[1:])])
    text = "1," + ",".join(reversed(line(7).split(",")[1:]))
    rows = [(1, "with", 1, swapped), (1, "with", 2, text), (1, "without", 1, line(7)), (1, "without", 2, "1,2")]
    lines = classified_lines(spark.createDataFrame(rows, LINES), stored_columns=HEADER.split(","))
    assert {r["file_name"]: r["columns_from"] for r in lines.collect()} == {"with": "header", "without": "stored"}
    flows = good_flows(lines).drop("file_name", "line_no").distinct()
    assert flows.count() == 1 and flows.select(F.col("sni")).first()[0] == "s1.example"
