"""Readers for the typed tables a flow meter deployment keeps in one folder, one Parquet each."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Jobs write their outputs and lineage-cutting tables there, never to a machine-local
    temporary folder. Fails when the session names none.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_folder(spark)}/flowsni/{job}/{uuid.uuid4().hex}"
