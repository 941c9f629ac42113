"""Reproducible class balancing and train/test splitting.

Every draw is a hash of the row key (see ``flowsni.functions.draw``), so results do not depend
on partitioning, retries or cluster size, and a lost executor recomputes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsni.functions import draw, draw_bits
from flowsni.schema import DEFAULT_SEED

# The 32-bit draw is cut into 2^16 buckets of its top bits for exact selection.
_BUCKET_SHIFT = 16


def assign_split(
    df: DataFrame, train_fraction: float, keys: Sequence[str], seed: int = DEFAULT_SEED, col: str = "split"
) -> DataFrame:
    """Add ``split``: 'train' when draw('split') < train_fraction, else 'test'.

    Independent per row: disjoint and complete, not stratified; a narrow projection.
    """
    return df.withColumn(
        col, F.when(draw("split", keys, seed) < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test"))
    )


def balance_bernoulli(
    df: DataFrame, fraction_col: str, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each row when draw('balance') < min(1, its class fraction): k per class in
    expectation. A narrow filter; the fractions arrive through the broadcast vocabulary."""
    p = F.least(F.lit(1.0), F.col(fraction_col))
    return df.where(draw("balance", keys, seed) < p)


def balance_exact(
    df: DataFrame, k: int, keys: Sequence[str], class_col: str = "class_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep, in every class, the min(k, size) rows of smallest draw('balance'), ties by key.

    A window ranking each whole class in one task would send the largest class (possibly a
    third of all rows) to one executor. Instead the exact cut is found from a histogram:

    1. count rows per (class, top 16 bits of the draw) with map-side partial counts;
    2. a running sum per class finds the bucket holding the k-th row and how many rows of it
       are still needed (at most one row per class, so the cut table is broadcast);
    3. rows in earlier buckets are kept by a narrow filter; only the boundary bucket of each
       class (about size / 65536 rows) is ranked by a window.

    Classes no larger than k have no cut and are kept whole.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    bits = draw_bits("balance", keys, seed)
    d = df.withColumn("_bal_bits", bits).withColumn("_bal_bucket", F.shiftright("_bal_bits", _BUCKET_SHIFT))
    hist = d.groupBy(class_col, "_bal_bucket").agg(F.count(F.lit(1)).alias("_bal_cnt"))
    running = Window.partitionBy(class_col).orderBy("_bal_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_bal_cum", F.sum("_bal_cnt").over(running))
    cut = hist.where((F.col("_bal_cum") >= k) & (F.col("_bal_cum") - F.col("_bal_cnt") < k)).select(
        F.col(class_col).alias("_bal_class"),
        F.col("_bal_bucket").alias("_bal_cut"),
        (F.lit(k) - (F.col("_bal_cum") - F.col("_bal_cnt"))).alias("_bal_need"),
    )
    if k == 0:
        return df.limit(0)
    j = d.join(F.broadcast(cut), F.col(class_col) == F.col("_bal_class"), "left")
    whole = j.where(F.col("_bal_cut").isNull() | (F.col("_bal_bucket") < F.col("_bal_cut")))
    edge = j.where(F.col("_bal_bucket") == F.col("_bal_cut"))
    rank = Window.partitionBy(class_col).orderBy("_bal_bits", *keys)
    edge = edge.withColumn("_bal_rank", F.row_number().over(rank)).where(F.col("_bal_rank") <= F.col("_bal_need"))
    helper = ["_bal_bits", "_bal_bucket", "_bal_class", "_bal_cut", "_bal_need", "_bal_rank"]
    return whole.drop(*helper).unionByName(edge.drop(*helper))
