"""Jobs over raw flow log text: conversion, quarantine, header maps, profiles and datasets."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsni.functions import all_valid, is_labelled
from flowsni.operators.encoding import encode_labels as encode_with, scale_features
from flowsni.operators.profiling import label_profile
from flowsni.plans.common import load_stored_profile
from flowsni.plans.datasets import balanced_rows
from flowsni.schema import FEATURES, LABEL, RAW_FEATURES, RAW_FIRST, RAW_LABEL, RAW_LAST
from flowsni.sources.datasets import read_dataset, write_dataset
from flowsni.sources.flow_logs import (
    FLOW_COLUMNS,
    check_required,
    classified_lines,
    first_headers,
    good_flows,
    header_columns,
    quarantined,
    usual_columns,
)
from flowsni.sources.profiles import write_profile
from flowsni.sources.tables import new_run_folder, read_table

SCALED = [f"f{i}" for i in range(len(FEATURES))]
LINE_KEY = ["file_name", "line_no"]


def flow_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_log_lines")


def convert_flow_logs(spark: SparkSession, lines: DataFrame, output: str, mode: str = "errorifexists") -> str:
    """Write the typed flow table (``output/flows``, partitioned by the day of the first packet) and
    the quarantine (``output/quarantine``). The text is read once for each, which costs less than
    keeping all parsed lines."""
    classified = classified_lines(lines)
    by_day = good_flows(classified).withColumn("day", F.to_date("first_ts"))
    by_day.write.mode(mode).partitionBy("day").parquet(f"{output}/flows")
    quarantined(classified).write.mode(mode).parquet(f"{output}/quarantine")
    return output


def ingest_flow_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Convert raw flow log text into the typed flow table; malformed lines go to quarantine."""
    path = convert_flow_logs(spark, flow_log_lines(spark, folder), output or new_run_folder(spark, "ingest_flow_logs"))
    return spark.read.parquet(f"{path}/flows").select(*FLOW_COLUMNS)


def ingest_rotated_logs(
    spark: SparkSession, folder: str, profile_id: int = 102, output: str | None = None
) -> DataFrame:
    """Convert log files that rotation may have left without a header: those take their field names
    from the column list stored with a profile. Bad lines go to quarantine."""
    columns = read_table(spark, folder, "profile_columns").where(F.col("profile_id") == profile_id)
    names = [r["raw_name"] for r in columns.orderBy("position").collect()]  # one row per field of a log line
    classified = classified_lines(read_table(spark, folder, "rotated_log_lines"), stored_columns=names)
    path = output or new_run_folder(spark, "ingest_rotated_logs")
    good = classified.where(F.col("reason").isNull()).select("columns_from", *FLOW_COLUMNS)
    good.write.parquet(f"{path}/flows")
    quarantined(classified).write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/flows").select(*FLOW_COLUMNS[:3], "columns_from", *FLOW_COLUMNS[3:])


def quarantine_flow_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The raw lines that cannot be read as flows, with the reason. A file with two different headers
    is judged by its first one, since this is the report that should show such files."""
    path = output or new_run_folder(spark, "quarantine")
    quarantined(classified_lines(flow_log_lines(spark, folder), check=False)).write.parquet(path)
    return spark.read.parquet(path)


def flow_log_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's first header as a column map (position, raw name, name); fails naming a
    file and column when a required column is absent."""
    headers = first_headers(flow_log_lines(spark, folder)).checkpoint()
    check_required(headers)
    return header_columns(headers)


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture, the header layouts its files use, with file counts and a sample file."""
    lines = flow_log_lines(spark, folder)
    # Only header lines are sorted to find each file's first; files are told apart by hash.
    headers = first_headers(lines).select("file_name", F.col("header").alias("layout"))
    files = lines.select("file_name", "capture_id").distinct().join(headers, "file_name", "left")
    return files.groupBy("capture_id", "layout").agg(
        F.size(F.split(F.any_value("layout"), ",", -1)).alias("_n"),
        F.count(F.lit(1)).alias("n_files"),
        F.min("file_name").alias("first_file"),
    ).select(
        "capture_id",
        "layout",
        F.when(F.col("layout").isNotNull(), F.col("_n")).cast("int").alias("n_columns"),
        "n_files",
        "first_file",
    )


def valid_log_flows(lines: DataFrame) -> DataFrame:
    """The good lines whose six counters are valid, as typed flows."""
    return good_flows(classified_lines(lines)).where(all_valid())


def apply_stored_profile_to_logs(spark: SparkSession, folder: str, profile_id: int = 102) -> DataFrame:
    """Encode and scale valid flows of raw log text with a stored profile, columns by header."""
    profile = load_stored_profile(spark, folder, profile_id)
    flows = encode_with(valid_log_flows(flow_log_lines(spark, folder)), profile, label_col="sni")
    return scale_features(flows, profile).select(*LINE_KEY, "class_id", *SCALED)


def profile_flow_logs(spark: SparkSession, folder: str, top_n: int = 20, output: str | None = None) -> DataFrame:
    """Profile raw log text directly (top N names, counts, fractions, maxima) and store it."""
    lines = flow_log_lines(spark, folder)
    profile = replace(label_profile(valid_log_flows(lines), top_n, label_col="sni"), columns=usual_columns(lines))
    path = write_profile(spark, profile, output or new_run_folder(spark, "profile_flow_logs"))
    return spark.read.parquet(f"{path}/classes")


def prepare_dataset_from_logs(
    spark: SparkSession, folder: str, top_n: int = 10, output: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Build the balanced, scaled, split training set straight from raw log text; malformed
    lines are quarantined, the dataset and its profile are written."""
    path = output or new_run_folder(spark, "prepare_dataset_from_logs")
    lines = flow_log_lines(spark, folder)
    classified = classified_lines(lines)
    quarantined(classified).write.mode(mode).parquet(f"{path}/quarantine")
    flows = good_flows(classified).where(all_valid()).select(*LINE_KEY, "sni", *FEATURES).checkpoint()
    rows, profile = balanced_rows(flows, top_n, LINE_KEY, label_col="sni")
    write_dataset(spark, rows, replace(profile, columns=usual_columns(lines)), path, mode)
    return read_dataset(spark, path).select(*LINE_KEY, *SCALED, "class_id", "split")


def capture_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture: flows, unlabelled flows, invalid counters, repeated rows, unreadable lines.

    Typed captures are measured on the typed export, text captures on their raw lines.
    """
    captures = read_table(spark, folder, "captures").select("capture_id", "log_format")

    def unlabelled(c: str):
        return ~is_labelled(c) | (F.col(c) == "-")

    per_flow = read_table(spark, folder, "tcp_flows").groupBy("flow_id").agg(
        F.any_value("capture_id").alias("capture_id"),
        F.any_value(unlabelled(LABEL)).alias("unlabelled"),
        F.any_value(~all_valid()).alias("invalid"),
        F.count(F.lit(1)).alias("copies"),
    )
    typed = per_flow.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("t_flows"),
        F.count_if("unlabelled").alias("t_unlabelled"),
        F.count_if("invalid").alias("t_invalid"),
        F.sum(F.col("copies") - 1).alias("t_repeated"),
    )
    classified = classified_lines(flow_log_lines(spark, folder), check=False)
    good = F.col("reason").isNull()
    text = classified.groupBy("capture_id").agg(
        F.count_if(good).alias("x_flows"),
        F.count_if(good & unlabelled("sni")).alias("x_unlabelled"),
        F.count_if(good & ~all_valid()).alias("x_invalid"),
        F.count_if(~good).alias("x_bad"),
    )
    j = captures.join(typed, "capture_id", "left").join(text, "capture_id", "left")
    is_text = F.col("log_format") == "text"

    def pick(t: str, x: str):
        return F.coalesce(F.when(is_text, F.col(x)).otherwise(F.col(t)), F.lit(0)).cast("long")

    return j.select(
        "capture_id",
        "log_format",
        pick("t_flows", "x_flows").alias("n_flows"),
        pick("t_unlabelled", "x_unlabelled").alias("n_unlabelled"),
        pick("t_invalid", "x_invalid").alias("n_invalid"),
        F.coalesce(F.when(~is_text, F.col("t_repeated")), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce(F.when(is_text, F.col("x_bad")), F.lit(0)).cast("long").alias("n_bad_lines"),
    )


def convert_flow_logs_resumable(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    commits: int = 4,
    max_commits: int | None = None,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Convert raw lines into the typed flow table in ``commits`` commits of whole files, resuming
    where an earlier, interrupted run stopped. Returns the finished flow table.

    ``flows``, ``quarantine`` and ``files`` hold one folder ``commit=<id>`` per commit: its rows, its
    bad lines and the names of its files. The commit counts once its id stands in ``_log``: one row in
    one file, written last, so a commit is there as a whole or not at all and what an interrupted one
    left behind is never read. Each commit takes a range of file names, a filter that reaches the scan.
    ``max_commits`` stops early; ``on_step`` is called with the name of each finished write.
    """
    files = lines.select("file_name").distinct()
    pending = files.join(_converted(spark, output, "files", "file_name string"), "file_name", "left_anti")
    ranged = pending.repartitionByRange(commits, "file_name").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("part").agg(F.min("file_name").alias("low"), F.max("file_name").alias("high"))
    for part in parts.orderBy("part").limit(max_commits or commits).collect():
        commit = uuid.uuid4().hex
        names = ranged.where(F.col("part") == part["part"]).select("file_name")
        within = lines.where(F.col("file_name").between(part["low"], part["high"]))
        classified = classified_lines(within.join(names, "file_name", "left_semi"))
        log = spark.createDataFrame([(commit,)], "commit string").coalesce(1)
        for step, rows in (("flows", good_flows(classified)), ("quarantine", quarantined(classified)), ("files", names)):
            rows.write.parquet(f"{output}/{step}/commit={commit}")
            if on_step:
                on_step(step)
        log.write.mode("append").parquet(f"{output}/_log")
        if on_step:
            on_step("log")
    return read_converted(spark, output)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _converted(spark: SparkSession, output: str, table: str, schema: StructType | str) -> DataFrame:
    """A table's rows of the logged commits. There are a few commits per run, however many files."""
    log = f"{output}/_log"
    logged = spark.read.schema("commit string").parquet(log).collect() if _path_exists(spark, log) else []
    paths = [f"{output}/{table}/commit={r['commit']}" for r in logged]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_converted(spark: SparkSession, output: str, table: str = "flows") -> DataFrame:
    """The logged commits of a resumable conversion (``flows`` or ``quarantine``)."""
    return _converted(spark, output, table, classified_lines_schema(spark, table))


def classified_lines_schema(spark: SparkSession, table: str):
    empty = spark.createDataFrame([], "capture_id bigint, file_name string, line_no bigint, line string")
    c = classified_lines(empty, check=False)
    return (good_flows(c) if table == "flows" else quarantined(c)).schema


def ingest_flow_logs_restart(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Resumable conversion: the first run is cut off after one commit, as a crash would leave
    it; the second run converts only the files not yet logged. The finished table holds every
    good line exactly once."""
    path = output or new_run_folder(spark, "ingest_flow_logs_restart")
    lines = flow_log_lines(spark, folder)
    convert_flow_logs_resumable(spark, lines, path, max_commits=1)
    return convert_flow_logs_resumable(spark, lines, path)


# Reference SQL (DuckDB over the tables as views) stating what the jobs above return.

_FEATURE_SQL = ", ".join(
    f"CASE WHEN reason IS NULL THEN (SELECT CASE WHEN v >= 0 AND NOT isnan(v) AND NOT isinf(v) THEN v END "
    f"FROM (SELECT TRY_CAST(fields[list_position(hf, '{raw}')] AS DOUBLE) AS v)) END AS {name}"
    for raw, name in zip(RAW_FEATURES, FEATURES)
)


def _field_sql(raw: str) -> str:
    return f"CASE WHEN reason IS NULL THEN fields[list_position(hf, '{raw}')] END"


def _ts_sql(raw: str) -> str:
    return f"make_timestamp(CAST(TRY_CAST({_field_sql(raw)} AS DECIMAL(23,3)) * 1000 AS BIGINT))"


CLASSIFIED_LINES_SQL = f"""
WITH h AS (SELECT file_name, arg_min(line, line_no) AS header FROM flow_log_lines
           WHERE starts_with(line, 'c_ack_cnt') GROUP BY file_name),
l AS (SELECT l.*, string_split(l.line, ',') AS fields, string_split(h.header, ',') AS hf
      FROM flow_log_lines l LEFT JOIN h USING (file_name) WHERE NOT starts_with(l.line, 'c_ack_cnt')),
c AS (SELECT *, CASE WHEN regexp_full_match(line, '\\s*') THEN 'empty'
                     WHEN hf IS NULL OR len(fields) <> len(hf) THEN 'field_count' END AS reason FROM l)
SELECT file_name, line_no, capture_id, reason,
       CAST(CASE WHEN reason = 'empty' THEN 0 ELSE len(fields) END AS INTEGER) AS n_fields,
       {_FEATURE_SQL},
       nullif({_field_sql(RAW_LABEL)}, '') AS sni,
       {_ts_sql(RAW_FIRST)} AS first_ts, {_ts_sql(RAW_LAST)} AS last_ts
FROM c"""

_VALID_LOG_FLOWS_SQL = f"SELECT * FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL AND " + " AND ".join(
    f"{c} IS NOT NULL" for c in FEATURES
)

INGEST_FLOW_LOGS_SQL = f"SELECT {', '.join(FLOW_COLUMNS)} FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL"

QUARANTINE_FLOW_LINES_SQL = f"""
SELECT file_name, line_no, capture_id, reason, n_fields FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL"""

FLOW_LOG_HEADERS_SQL = """
WITH h AS (SELECT file_name, arg_min(line, line_no) AS header FROM flow_log_lines
           WHERE starts_with(line, 'c_ack_cnt') GROUP BY file_name)
SELECT file_name, CAST(pos - 1 AS INTEGER) AS position, raw_name, regexp_replace(raw_name, ':[0-9]+$', '') AS name
FROM (SELECT file_name, unnest(string_split(header, ',')) AS raw_name,
             unnest(range(1, len(string_split(header, ',')) + 1)) AS pos FROM h)"""

HEADER_DRIFT_SQL = """
WITH f AS (SELECT file_name, any_value(capture_id) AS capture_id,
                  arg_min(line, line_no) FILTER (WHERE starts_with(line, 'c_ack_cnt')) AS layout
           FROM flow_log_lines GROUP BY file_name)
SELECT capture_id, layout, CAST(len(string_split(layout, ',')) AS INTEGER) AS n_columns,
       count(*) AS n_files, min(file_name) AS first_file
FROM f GROUP BY capture_id, layout"""


def _log_stored_sql(profile_id: int) -> str:
    scaled = ", ".join(
        f"sqrt({c} / (SELECT CASE WHEN max_value = 0 THEN 1.0 ELSE max_value END FROM profile_scales "
        f"WHERE profile_id = {profile_id} AND slot = {i} LIMIT 1)) AS f{i}"
        for i, c in enumerate(FEATURES)
    )
    return f"""
SELECT f.file_name, f.line_no, CAST(coalesce(v.class_id, 0) AS INTEGER) AS class_id, {scaled}
FROM ({_VALID_LOG_FLOWS_SQL}) f
LEFT JOIN (SELECT DISTINCT class_id, label FROM profile_classes WHERE profile_id = {profile_id} AND class_id > 0) v
  ON v.label = f.sni"""


APPLY_STORED_PROFILE_TO_LOGS_SQL = _log_stored_sql(102)

PROFILE_FLOW_LOGS_SQL = f"""
WITH valid AS ({_VALID_LOG_FLOWS_SQL}),
top AS (SELECT sni AS label, count(*) AS n,
               CAST(row_number() OVER (ORDER BY count(*) DESC, sni) AS INTEGER) AS class_id
        FROM valid WHERE sni IS NOT NULL GROUP BY sni QUALIFY class_id <= 20),
k AS (SELECT n AS k FROM top ORDER BY class_id DESC LIMIT 1),
classes AS (SELECT 0 AS class_id, NULL AS label, (SELECT count(*) FROM valid) - (SELECT sum(n) FROM top) AS n
            UNION ALL SELECT class_id, label, n FROM top)
SELECT CAST(class_id AS INTEGER) AS class_id, label, CAST(n AS BIGINT) AS n,
       CASE WHEN n = 0 THEN 1.0 ELSE least(1.0, (SELECT k FROM k) / n) END AS fraction
FROM classes"""

_LINE_DRAW = (
    "CAST(concat('0x', substr(md5(concat('{purpose}:42:', file_name, ':', CAST(line_no AS VARCHAR))), 1, 8)) "
    "AS BIGINT) / 4294967296"
)

PREPARE_DATASET_FROM_LOGS_SQL = f"""
WITH valid AS ({_VALID_LOG_FLOWS_SQL}),
top AS (SELECT sni AS label, count(*) AS n,
               CAST(row_number() OVER (ORDER BY count(*) DESC, sni) AS INTEGER) AS class_id
        FROM valid WHERE sni IS NOT NULL GROUP BY sni QUALIFY class_id <= 10),
k AS (SELECT n AS k FROM top ORDER BY class_id DESC LIMIT 1),
m AS (SELECT {", ".join(f"CASE WHEN max({c}) = 0 THEN 1.0 ELSE max({c}) END AS s{i}" for i, c in enumerate(FEATURES))}
      FROM valid),
e AS (SELECT v.*, coalesce(t.class_id, 0) AS class_id FROM valid v LEFT JOIN top t ON t.label = v.sni),
r AS (SELECT *, row_number() OVER (PARTITION BY class_id
                                   ORDER BY {_LINE_DRAW.format(purpose="balance")}, file_name, line_no) AS rn FROM e)
SELECT file_name, line_no, {", ".join(f"sqrt({c} / m.s{i}) AS f{i}" for i, c in enumerate(FEATURES))},
       CAST(class_id AS INTEGER) AS class_id,
       CASE WHEN {_LINE_DRAW.format(purpose="split")} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM r, m WHERE rn <= (SELECT k FROM k)"""

_TYPED_VALID = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}) AND {c} >= 0" for c in FEATURES)

CAPTURE_QUALITY_SUMMARY_SQL = f"""
WITH pf AS (SELECT flow_id, any_value(capture_id) AS capture_id,
                   any_value(c_tls_sni IS NULL OR c_tls_sni IN ('', '-')) AS unl,
                   any_value(NOT ({_TYPED_VALID})) AS inv, count(*) AS copies
            FROM tcp_flows GROUP BY flow_id),
t AS (SELECT capture_id, count(*) AS nf, count(*) FILTER (WHERE unl) AS nu, count(*) FILTER (WHERE inv) AS ni,
             sum(copies - 1) AS nr FROM pf GROUP BY capture_id),
cl AS ({CLASSIFIED_LINES_SQL}),
x AS (SELECT capture_id, count(*) FILTER (WHERE reason IS NULL) AS nf,
             count(*) FILTER (WHERE reason IS NULL AND (sni IS NULL OR sni = '-')) AS nu,
             count(*) FILTER (WHERE reason IS NULL AND NOT ({" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)})) AS ni,
             count(*) FILTER (WHERE reason IS NOT NULL) AS nb FROM cl GROUP BY capture_id)
SELECT c.capture_id, c.log_format,
       CAST(coalesce(CASE WHEN c.log_format = 'text' THEN x.nf ELSE t.nf END, 0) AS BIGINT) AS n_flows,
       CAST(coalesce(CASE WHEN c.log_format = 'text' THEN x.nu ELSE t.nu END, 0) AS BIGINT) AS n_unlabelled,
       CAST(coalesce(CASE WHEN c.log_format = 'text' THEN x.ni ELSE t.ni END, 0) AS BIGINT) AS n_invalid,
       CAST(coalesce(CASE WHEN c.log_format = 'text' THEN 0 ELSE t.nr END, 0) AS BIGINT) AS n_repeated,
       CAST(coalesce(CASE WHEN c.log_format = 'text' THEN x.nb ELSE 0 END, 0) AS BIGINT) AS n_bad_lines
FROM captures c LEFT JOIN t USING (capture_id) LEFT JOIN x USING (capture_id)"""

INGEST_FLOW_LOGS_RESTART_SQL = INGEST_FLOW_LOGS_SQL
