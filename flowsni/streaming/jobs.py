"""Structured Streaming jobs over flow records and raw log files as they arrive.

Each job reads a folder of Parquet files as a stream (new files are new input), keeps its
progress and state in a checkpoint folder, and writes to an output folder so that a restarted
query neither loses nor repeats input:

* ``label_counts_stream``: distinct flows per server name. Copies of a flow may arrive days
  apart and nothing may be dropped as late, so de-duplication keeps every flow id in state
  (no watermark); the counts are one row per name and are rewritten in full each batch.
* ``score_stream``: every valid flow scored once with a stored model. De-duplication as above;
  scoring is a stateless projection (the network unrolled into column expressions); the file
  sink commits each batch exactly once.
* ``ingest_stream``: raw log lines, arriving as whole log files, converted batch by batch.
  Each batch resolves columns by its files' own headers and writes flows and quarantined
  lines under a folder named by the batch id, so a replayed batch overwrites itself.

Large de-duplication state belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), set on the session by the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsni.functions import all_valid
from flowsni.operators.scoring import DenseNetwork, label_lookup
from flowsni.plans.model_reports import score_frame
from flowsni.schema import FEATURES, LABEL
from flowsni.sources.flow_logs import classified_lines, good_flows, quarantined
from flowsni.sources.profiles import Profile


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def label_counts_stream(
    spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, output: str,
    max_files: int | None = None,
) -> None:
    """Process every flow file now in ``source`` (``availableNow``) and keep ``output``
    holding the current (label, n) table, n being distinct flow ids per exact name."""
    flows = _source(spark, source, schema, max_files).select("flow_id", LABEL)
    counts = flows.dropDuplicates(["flow_id"]).groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete counts written by ``label_counts_stream``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [
        st.getPath().getName()
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS"))
    ]
    if not done:
        return spark.createDataFrame([], "label string, n bigint")
    return spark.read.parquet(f"{output}/{max(done)}").select("label", F.col("n").cast("long"))


def score_stream(
    spark: SparkSession, source: str, schema: T.StructType, net: DenseNetwork, profile: Profile,
    checkpoint: str, output: str, max_files: int | None = None,
) -> None:
    """Score every valid flow in ``source`` once, appending to the Parquet table ``output``."""
    flows = _source(spark, source, schema, max_files).select("flow_id", LABEL, *FEATURES)
    once = flows.where(all_valid()).dropDuplicates(["flow_id"])
    scored = score_frame(once, net, profile).select(
        "flow_id",
        "class_id",
        "prediction",
        "probability",
        label_lookup(profile.label_of(), "prediction").alias("predicted_label"),
    )
    q = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def ingest_stream(
    spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, output: str,
    max_files: int | None = None,
) -> None:
    """Convert raw log lines in ``source``; every arriving file holds whole log files, so a
    batch carries each of its log files' headers."""
    lines = _source(spark, source, schema, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classified_lines(batch)
        good_flows(classified).write.mode("overwrite").parquet(f"{output}/flows/batch={batch_id:012d}")
        quarantined(classified).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id:012d}")

    q = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
