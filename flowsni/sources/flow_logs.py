"""Raw flow log text: header discovery, column resolution by name, typed conversion, quarantine.

Input is a table of physical lines ``(capture_id, file_name, line_no, line)``. Every line that
starts with the header prefix is a header, wherever it stands. A file's first header names its
fields; lines are split on every comma (no quoting) and a data line is good when it has exactly
as many fields as that header. Columns are always found by name, never by stored position,
because files of one capture may use different column orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsni.functions import counter_from_text, ms_text_to_timestamp
from flowsni.schema import FEATURES, HEADER_PREFIX, RAW_FEATURES, RAW_FIRST, RAW_LABEL, RAW_LAST

# Columns every flow log must carry: the label and the six counters.
REQUIRED = (RAW_LABEL, *RAW_FEATURES)

# Per-file header maps up to this many files are broadcast to the line scan; beyond it the
# lines and the (file-level) header table are joined by a shuffle on file_name.
BROADCAST_FILES = 200_000

FLOW_COLUMNS = [
    "file_name",
    "line_no",
    "capture_id",
    *FEATURES,
    "sni",
    "first_ts",
    "last_ts",
]


def is_header(line: str = "line"):
    return F.col(line).startswith(HEADER_PREFIX)


def first_headers(lines: DataFrame) -> DataFrame:
    """One row per file that has a header: its first header line and how many distinct
    header texts it holds. A small file-level aggregation (header lines only)."""
    return (
        lines.where(is_header())
        .groupBy("file_name")
        .agg(
            F.min(F.struct("line_no", "line"))["line"].alias("header"),
            F.count_distinct("line").alias("n_header_texts"),
        )
    )


def check_single_layout(headers: DataFrame) -> None:
    """Fail when a file holds two different header lines: its rows cannot be named safely."""
    bad = headers.where(F.col("n_header_texts") > 1).select("file_name").orderBy("file_name").limit(5).collect()
    if bad:
        raise ValueError(f"file holds two different headers: {', '.join(r.file_name for r in bad)}")


def header_columns(headers: DataFrame) -> DataFrame:
    """(file_name, position, raw_name, name) for each field of each file's first header;
    ``name`` drops a trailing ':<digits>' suffix."""
    return headers.select("file_name", F.posexplode(F.split("header", ",", -1)).alias("position", "raw_name")).select(
        "file_name",
        F.col("position").cast("int"),
        "raw_name",
        F.regexp_replace("raw_name", r":\d+$", "").alias("name"),
    )


def usual_columns(lines: DataFrame) -> tuple[tuple[int, str, str], ...]:
    """Position, raw name and name of every column of the header that most files have; of equally frequent ones the first.
    A profile keeps them to name the fields of files without a header."""
    layouts = first_headers(lines).groupBy("header").count().orderBy(F.desc("count"), "header").limit(1)
    columns = header_columns(layouts.withColumn("file_name", F.lit(None).cast("string")))
    return tuple((r.position, r.raw_name, r.name) for r in columns.orderBy("position").collect())


def check_required(headers: DataFrame, required=REQUIRED) -> None:
    """Fail naming the first file and column when a required column is missing from a header."""
    fields = F.split("header", ",", -1)
    missing = F.filter(
        F.array(*[F.when(~F.array_contains(fields, F.lit(r)), F.lit(r)) for r in required]), lambda x: x.isNotNull()
    )
    bad = (
        headers.select("file_name", missing.alias("missing"))
        .where(F.size("missing") > 0)
        .orderBy("file_name")
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"file {bad[0].file_name} lacks required column {bad[0].missing[0]}")


#: The column that holds the position of each needed field, and the field's raw name.
POSITIONS = {
    "_pos_label": RAW_LABEL, "_pos_first": RAW_FIRST, "_pos_last": RAW_LAST,
    **{f"_pos_{i}": raw for i, raw in enumerate(RAW_FEATURES)},
}


def layout_map(headers: DataFrame) -> DataFrame:
    """File-level column map: field count and the position of every needed column."""
    fields = F.split("header", ",", -1)
    return headers.select(
        F.col("file_name").alias("_hdr_file"),
        F.size(fields).alias("_hdr_fields"),
        *[(F.array_position(fields, F.lit(raw)).cast("int") - 1).alias(alias) for alias, raw in POSITIONS.items()],
    )


def _small_enough(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def classified_lines(
    lines: DataFrame, headers: DataFrame | None = None, check: bool = True, stored_columns: Sequence[str] | None = None
) -> DataFrame:
    """Every non-header line with its fields resolved by its file's first header.

    Adds ``n_fields``, ``reason`` (null for a good line, 'empty' or 'field_count') and the
    typed columns of ``FLOW_COLUMNS`` (null on quarantined lines). Fails on a file with two
    different headers or without a required column, unless ``check`` is off. A file without a
    header takes its fields' raw names from ``stored_columns``; ``columns_from`` says which
    ('header' or 'stored', else null).
    """
    if headers is None:
        headers = first_headers(lines)
    headers = headers.checkpoint()  # a row per file, read several times below
    if check:
        check_single_layout(headers)
        check_required(headers)
    layouts = layout_map(headers)
    if _small_enough(layouts, BROADCAST_FILES):
        layouts = F.broadcast(layouts)
    data = lines.where(~is_header())
    j = data.join(layouts, F.col("file_name") == F.col("_hdr_file"), "left")
    source = F.when(F.col("_hdr_file").isNotNull(), "header")
    if stored_columns is not None:
        names = list(stored_columns)
        stored = {"_hdr_fields": len(names), **{alias: names.index(raw) for alias, raw in POSITIONS.items()}}
        source = source.otherwise("stored")
        j = j.withColumns({c: F.coalesce(c, F.lit(v)) for c, v in stored.items()})
    fields = F.split("line", ",", -1)
    empty = F.col("line").rlike(r"^\s*$")
    n_fields = F.when(empty, F.lit(0)).otherwise(F.size(fields))
    reason = (
        F.when(empty, F.lit("empty"))
        .when(F.col("_hdr_fields").isNull() | (F.size(fields) != F.col("_hdr_fields")), F.lit("field_count"))
    )
    j = j.select("*", fields.alias("_fields"), n_fields.cast("int").alias("n_fields"), reason.alias("reason"))

    def field(pos: str):
        # Out-of-range and negative positions give null; typed columns are only read from
        # good lines, so quarantined lines never need them.
        return F.get("_fields", F.col(pos))

    sni = F.col("_sni_text")
    j = j.withColumn("_sni_text", field("_pos_label"))
    typed = [counter_from_text(field(f"_pos_{i}")).alias(f) for i, f in enumerate(FEATURES)]
    out = j.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        F.col("capture_id").cast("long").alias("capture_id"),
        "line",
        "n_fields",
        "reason",
        source.alias("columns_from"),
        *typed,
        F.when(sni != "", sni).alias("sni"),
        ms_text_to_timestamp(field("_pos_first")).alias("first_ts"),
        ms_text_to_timestamp(field("_pos_last")).alias("last_ts"),
    )
    return out


def good_flows(classified: DataFrame) -> DataFrame:
    """Good data lines as typed flows; counters may be null."""
    return classified.where(F.col("reason").isNull()).select(*FLOW_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Lines that cannot be read as flows, with the reason and the field count."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "capture_id", "reason", "n_fields"
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of flow log text files as (capture_id, file_name, line_no, line).

    Only line feeds end lines; ``capture_id`` is null. Spark reads large files in parts, so the
    lines before each part are counted first and lines are numbered from there.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    text = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    parts = text.groupBy("file_name", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return text.join(parts, ["file_name", "part"]).select(
        F.lit(None).cast("long").alias("capture_id"),
        "file_name",
        (F.col("before") + F.col("row") - F.col("first") + 1).alias("line_no"),
        "line",
    )


def select_features(df: DataFrame, features=FEATURES) -> DataFrame:
    """The six counters in slot order as doubles; unreadable, NaN, infinite or negative
    values become null."""
    return df.select(*[counter_from_text(F.col(c).cast("string")).alias(c) for c in features])
