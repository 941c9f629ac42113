"""Prepared datasets: balanced, scaled rows partitioned by split, with their profile alongside.

A dataset consists of several tables. They are written to a folder of their own, which becomes the dataset by a
record written last, so readers find the former dataset or the new one as a whole, wherever a run breaks off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsni.sources.profiles import Profile, read_profile, write_profile
from flowsni.sources.records import add_record, newest_record


def write_dataset(
    spark: SparkSession, rows: DataFrame, profile: Profile, path: str, mode: str = "errorifexists"
) -> str:
    """Write ``rows``, partitioned by ``split``, and their profile as the dataset at ``path``.

    An existing dataset is refused unless ``mode`` is 'overwrite'. Its files stay, so jobs that are reading it can
    finish. Fails if another run has replaced the dataset meanwhile.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError("mode must be 'errorifexists' or 'overwrite'")
    version, _ = newest_record(spark, f"{path}/versions")
    if version and mode == "errorifexists":
        raise FileExistsError(f"there is a dataset at {path}")
    data = f"data-{uuid.uuid4().hex}"
    rows.write.partitionBy("split").parquet(f"{path}/{data}/rows")
    write_profile(spark, profile, f"{path}/{data}/profile")
    if not add_record(spark, f"{path}/versions", {"data": data}, replaces=version):
        raise RuntimeError(f"another run has replaced the dataset at {path}")
    return path


def _data_folder(spark: SparkSession, path: str) -> str:
    _, record = newest_record(spark, f"{path}/versions")
    if record is None:
        raise FileNotFoundError(f"there is no finished dataset at {path}")
    return f"{path}/{record['data']}"


def read_dataset(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Rows of a prepared dataset; a split filter prunes the other partition directory."""
    rows = spark.read.parquet(f"{_data_folder(spark, path)}/rows")
    return rows if split is None else rows.where(F.col("split") == split)


def read_dataset_profile(spark: SparkSession, path: str) -> Profile:
    return read_profile(spark, f"{_data_folder(spark, path)}/profile")
