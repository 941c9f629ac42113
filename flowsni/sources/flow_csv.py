"""Flow CSV files with quoted fields, read in parallel even where a server name holds line breaks.

A part of a large file may start inside a quoted field. Whether it does follows from the quotes before it: an odd number
leaves a field open. Quotes are counted for every part first, then each task joins lines to records from where its part
stands. Only records that reach over the end of a part have to be put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Doubled quotes stand for one; blanks belong to their field.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}

_PIECES = "file_name string, part long, row long, continued boolean, open boolean, record string"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files below ``path`` as ``file_name``, ``part`` and ``row`` (which together order a file's
    records and are unique) and ``record``, the text up to the line feed that ends it. Blank lines are left out."""
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    lines = files.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line")
    )
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    parts = lines.groupBy("file_name", "part").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = parts.withColumn("before", F.sum("quotes").over(before)).where("before % 2 = 1")
    # Only parts that start inside a field: few, and never more than the parts that the driver schedules.
    starts_inside = spark.sparkContext.broadcast({(r["file_name"], r["part"]) for r in inside.collect()})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, row, held, continued = None, 0, [], False
        for batch in batches:
            out = []
            for file_name, part, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (file_name, part) != at:
                    if held:
                        out.append((*at, row, continued, True, "\n".join(held)))
                    at, row, held = (file_name, part), 0, []
                    continued = is_open = at in starts_inside.value
                held.append(line)
                is_open ^= line.count('"') % 2 == 1
                if not is_open:
                    out.append((*at, row, continued, False, "\n".join(held)))
                    row, held, continued = row + 1, [], False
            yield _batch(out)
        if held:
            yield _batch([(*at, row, continued, True, "\n".join(held))])

    pieces = lines.mapInArrow(join, _PIECES)
    whole = pieces.where("NOT continued AND NOT open").select("file_name", "part", "row", "record")
    order = Window.partitionBy("file_name").orderBy("part", "row")
    cut = pieces.where("continued OR open").withColumn("of", F.sum((~F.col("continued")).cast("int")).over(order))
    cut = cut.groupBy("file_name", "of").agg(F.array_sort(F.collect_list(F.struct("part", "row", "record"))).alias("pieces"))
    cut = cut.select(
        "file_name", F.col("pieces")[0]["part"].alias("part"), F.col("pieces")[0]["row"].alias("row"),
        F.array_join(F.col("pieces.record"), "\n").alias("record"),
    )
    return whole.union(cut).where(F.trim("record") != "")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    names = [c.split()[0] for c in _PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def read_flow_csv(spark: SparkSession, path: str) -> DataFrame:
    """Flow CSV files, each with one header line, as text columns found by the header's names, whatever their order.

    Column names drop the meter's ':<digits>' suffix. Fields keep every character, blanks and line breaks included;
    only fields without any text or quotes are null, and a column that a file lacks is null in its rows. Files without
    a ``flow_id`` column get one made of each record's place.
    """
    records = csv_records(spark, path)
    first = F.row_number().over(Window.partitionBy("file_name").orderBy("part", "row"))
    headers = records.where("part = 0 AND row = 0").withColumn("first", first).where("first = 1")
    headers = headers.select("file_name", F.col("record").alias("header")).checkpoint()  # one row per file, read twice
    longest = headers.select(F.max(F.size(F.split("header", ",")))).first()[0]
    if longest is None:
        raise ValueError(f"no header line in the files of {path}")

    def fields(text: str):
        """An array that holds the array of fields: as the variable of a lambda, it is made once per record."""
        parsed = F.from_csv(text, ", ".join(f"_{i} string" for i in range(longest)), CSV_OPTIONS)
        return F.transform(F.array(parsed), lambda p: F.array(*(p.getField(f"_{i}") for i in range(longest))))

    headers = headers.select("file_name", F.transform(fields("header")[0], lambda c: F.regexp_replace(c, r":\d+$", "")).alias("names"))
    names = headers.select(F.posexplode("names").alias("at", "name")).where("name IS NOT NULL").groupBy("name").agg(F.min("at").alias("at"))
    columns = [r["name"] for r in names.orderBy("at", "name").collect()]
    places = F.array(*(F.array_position("names", F.lit(c)).cast("int") - 1 for c in columns)).alias("places")
    rows = records.where("part > 0 OR row > 0").join(headers.select("file_name", places), "file_name")
    own_id = [] if "flow_id" in columns else [F.concat_ws(":", "file_name", "part", "row").alias("flow_id")]
    found = F.transform(
        fields("record"), lambda f: F.struct(*(F.get(f, F.col("places")[i]).alias(c) for i, c in enumerate(columns)), *own_id)
    )
    return rows.select(F.inline(found))
