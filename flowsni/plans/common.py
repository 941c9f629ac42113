"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsni.sources.profiles import Profile, stored_profile
from flowsni.sources.tables import read_table


def tcp_flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tcp_flows")


def load_stored_profile(spark: SparkSession, folder: str, profile_id: int) -> Profile:
    """A stored profile from the folder's ``profile_classes`` and ``profile_scales`` tables."""
    return stored_profile(
        read_table(spark, folder, "profile_classes"), read_table(spark, folder, "profile_scales"), profile_id
    )
