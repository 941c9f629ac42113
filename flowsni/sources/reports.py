"""Run reports of training and evaluation jobs, written as one-row Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = (
    "action string, train_fraction double, accuracy double, n_evaluated bigint, n_classes int, "
    "k bigint, run_at timestamp, profile_path string, data_path string"
)


def report_frame(
    spark: SparkSession,
    metrics: DataFrame,
    action: str,
    n_classes: int,
    k: int,
    profile_path: str | None,
    data_path: str | None,
    train_fraction: float | None = None,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """One report row from a one-row ``metrics(accuracy, n_evaluated)`` frame."""
    stamp = F.lit(run_at).cast("timestamp") if run_at is not None else F.current_timestamp()
    return metrics.select(
        F.lit(action).alias("action"),
        F.lit(train_fraction).cast("double").alias("train_fraction"),
        F.col("accuracy").cast("double"),
        F.col("n_evaluated").cast("long"),
        F.lit(n_classes).cast("int").alias("n_classes"),
        F.lit(k).cast("long").alias("k"),
        stamp.alias("run_at"),
        F.lit(profile_path).cast("string").alias("profile_path"),
        F.lit(data_path).cast("string").alias("data_path"),
    )


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the report (Parquet and a one-line text form) and return the stored row."""
    report.coalesce(1).write.mode(mode).parquet(f"{path}/report")
    stored = report.sparkSession.read.parquet(f"{path}/report")
    stored.select(
        F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in stored.columns]).alias("value")
    ).coalesce(1).write.mode(mode).text(f"{path}/report_text")
    return stored
