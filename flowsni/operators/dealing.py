"""Dealing the values of a column out anew among all rows, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsni.schema import DEFAULT_SEED


def numbered(rows: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED, part_rows: int = 100_000) -> tuple[DataFrame, int]:
    """``rows`` with ``place``, a random order from 0 without gaps, and their number.

    Rows are thrown into parts of about ``part_rows`` by a hash of their keys and ranked there; a part starts where those
    before it end.
    """
    parts = 1 + rows.count() // part_rows
    thrown = rows.withColumn("part", F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(parts)))
    within = Window.partitionBy("part").orderBy(F.xxhash64(*keys, F.lit(seed + 1)), *keys)
    ranked = thrown.withColumn("place", F.row_number().over(within) - 1).checkpoint()
    sizes = ranked.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    starts = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    total = sizes.agg(F.sum("count")).first()[0] or 0
    return ranked.join(starts, "part").withColumn("place", F.col("start") + F.col("place")).drop("part", "start"), total


def deal_out_each(rows: DataFrame, columns: Sequence[str], keys: Sequence[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Every row once for each of ``columns``, named by ``dealt`` (its index), in which that column's values were dealt
    out anew among all rows while the others stay.

    In a random order of the rows, each value moves on by a random number of places, so all of them are given out again
    exactly once, and none to its own row.
    """
    placed, total = numbered(rows, keys, seed)
    moves = np.random.default_rng(seed).integers(1, max(2, total), len(columns)).tolist()
    given = [
        F.struct(F.lit(i).alias("dealt"), F.col(c).alias("given"), ((F.col("place") + move) % max(1, total)).alias("place"))
        for i, (c, move) in enumerate(zip(columns, moves, strict=True))
    ]
    values = placed.select(F.inline(F.array(*given)))
    changed = {c: F.when(F.col("dealt") == i, F.col("given")).otherwise(F.col(c)) for i, c in enumerate(columns)}
    return placed.join(values, "place").withColumns(changed).drop("place", "given")
