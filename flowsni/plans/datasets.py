"""Building stored training sets: profile, encode, scale, balance exactly, split, write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsni.operators.encoding import encode_labels as encode_with, scale_features
from flowsni.operators.flows import valid_flows
from flowsni.operators.profiling import label_profile
from flowsni.operators.sampling import assign_split, balance_exact
from flowsni.plans.common import tcp_flows
from flowsni.plans.flow_reports import SPLIT_DRAW_SQL, _VALID_FLOWS, _balanced_sql
from flowsni.schema import DEFAULT_SEED, FEATURES, LABEL
from flowsni.sources.datasets import read_dataset, write_dataset
from flowsni.sources.profiles import Profile
from flowsni.sources.tables import new_run_folder

SCALED = [f"f{i}" for i in range(len(FEATURES))]


def balanced_rows(
    flows: DataFrame,
    top_n: int,
    keys: Sequence[str],
    label_col: str = LABEL,
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, Profile]:
    """From valid flows (one row per key): fit the profile, encode, scale, keep exactly
    min(k, size) rows per class and assign the split. Returns the rows and the profile."""
    profile = label_profile(flows, top_n, label_col=label_col)
    encoded = scale_features(encode_with(flows, profile, label_col=label_col), profile)
    kept = balance_exact(encoded, profile.k, keys, seed=seed)
    split = assign_split(kept, train_fraction, keys, seed=seed)
    return split.select(*keys, *SCALED, "class_id", "split"), profile


def prepare_dataset(
    spark: SparkSession,
    folder: str,
    top_n: int = 10,
    train_fraction: float = 0.8,
    output: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Build and store a balanced, scaled, split training set from the typed flow export;
    returns the stored rows (flow_id, f0..f5, class_id, split)."""
    flows = valid_flows(tcp_flows(spark, folder), [LABEL])
    rows, profile = balanced_rows(flows, top_n, ["flow_id"], train_fraction=train_fraction)
    path = output or new_run_folder(spark, "prepare_dataset")
    write_dataset(spark, rows, profile, path, mode)
    return read_dataset(spark, path).select("flow_id", *SCALED, "class_id", "split")


def split_class_balance(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Flows per split and class of a freshly prepared dataset, to confirm exact balance."""
    ds = prepare_dataset(spark, folder, top_n=top_n)
    return ds.groupBy("split", "class_id").agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB over the tables as views) stating what the jobs above return.

def _dataset_sql(top_n: int) -> str:
    maxima = ", ".join(
        f"CASE WHEN max({c}) = 0 THEN 1.0 ELSE max({c}) END AS s{i}" for i, c in enumerate(FEATURES)
    )
    scaled = ", ".join(f"sqrt({c} / m.s{i}) AS f{i}" for i, c in enumerate(FEATURES))
    return f"""
WITH b AS ({_balanced_sql(top_n)}), m AS (SELECT {maxima} FROM ({_VALID_FLOWS}))
SELECT flow_id, {scaled}, CAST(class_id AS INTEGER) AS class_id,
       CASE WHEN {SPLIT_DRAW_SQL} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM b, m"""


PREPARE_DATASET_SQL = _dataset_sql(10)

SPLIT_CLASS_BALANCE_SQL = f"SELECT split, class_id, count(*) AS n FROM ({PREPARE_DATASET_SQL}) GROUP BY ALL"
