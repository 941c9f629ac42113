"""Cleaning typed flow tables: one row per flow, valid counters, missing-value audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsni.functions import all_valid, invalid_slots
from flowsni.schema import FEATURES


def one_per_flow(flows: DataFrame, columns: Sequence[str], key: str = "flow_id") -> DataFrame:
    """Project to ``columns`` and keep one row per flow id.

    Export retries write identical copies of a flow, so the distinct projected rows are one per
    flow. Grouping on the row itself keeps the aggregation hash-based (no string aggregation
    buffers, so no sort of the whole table); the projection comes first so the shuffle carries
    only the needed columns, and copies sharing a map task are dropped before the exchange.
    """
    cols = list(dict.fromkeys([key, *columns]))
    return flows.select(*cols).distinct()


def valid_flows(flows: DataFrame, columns: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per flow id, only flows whose six counters are all valid.

    Copies of a flow are identical, so filtering before removing copies gives the same rows
    and shrinks the shuffle.
    """
    cols = list(dict.fromkeys([*columns, *features]))
    return one_per_flow(flows.where(all_valid(features)), cols)


def copies_per_flow(flows: DataFrame, key: str = "flow_id") -> DataFrame:
    """One row per flow id with the full original row and ``n_copies``.

    Copies are identical rows, so grouping on every column removes and counts them in one
    hash aggregation (only a count buffer; partial counts are combined map-side).
    """
    cols = [key, *[c for c in flows.columns if c != key]]
    return flows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))


def audit_missing(flows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Flows with at least one invalid counter: ``n_missing`` and ascending ``missing_slots``.

    Nothing is dropped from the input; zero is a valid counter.
    """
    return (
        one_per_flow(flows.where(~all_valid(features)), ["capture_id", *features])
        .withColumn("missing_slots", invalid_slots(features))
        .select(
            "flow_id",
            "capture_id",
            F.size("missing_slots").cast("int").alias("n_missing"),
            "missing_slots",
        )
    )
