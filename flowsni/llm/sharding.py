"""Even shards laid along a Hilbert curve through several metadata columns.

Rows that are close in all the chosen columns get close places on the curve, so each shard, and each
file in it, covers a small box of every column, and readers that filter on any of them can skip most
files by their minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hilbert_index(point: Sequence[int], bits: int) -> int:
    """The place of a grid point on the Hilbert curve through a cube of ``2 ** bits`` per side."""
    x, last = list(point), len(point) - 1
    side = 1 << (bits - 1)
    while side > 1:  # undo the rotations of the subcubes, the largest first
        for i in range(len(x)):
            if x[i] & side:
                x[0] ^= side - 1
            else:
                swap = (x[0] ^ x[i]) & (side - 1)
                x[0] ^= swap
                x[i] ^= swap
        side >>= 1
    for i in range(last):  # Gray code across the axes
        x[i + 1] ^= x[i]
    flip = 0
    for b in range(1, bits):
        if x[last] >> b & 1:
            flip ^= (1 << b) - 1
    index = 0
    for b in reversed(range(bits)):
        for value in x:
            index = index << 1 | (value ^ flip) >> b & 1
    return index


def _as_number(docs: DataFrame, name: str) -> Column:
    """A number in the order of the column's values; of strings the first seven bytes count."""
    if dict(docs.dtypes)[name] == "string":
        return F.conv(F.rpad(F.substring(F.hex(name), 1, 14), 14, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def hilbert_shards(
    docs: DataFrame, dimensions: Sequence[str], shards: int, id_col: str = "doc_id", bits: int = 4
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place in the shard, from 0).

    Each dimension is cut into ``2 ** bits`` steps at its quantiles (null lies in the first), cells
    are ordered along the curve, and the sequence is cut into runs whose row counts differ by at most
    one. Rows of one cell are ordered by a hash of their id, so a cell may span shards. Repeated
    rows each get a slot of their own. Input columns called ``shard`` or ``slot`` are replaced.
    """
    steps = 1 << bits
    numbers = [_as_number(docs, d) for d in dimensions]
    shares = [i / steps for i in range(1, steps)]
    stats = docs.agg(
        F.count("*").alias("n"), *(F.percentile_approx(x, shares).alias(f"cuts{i}") for i, x in enumerate(numbers))
    ).first()
    total = stats["n"]
    cell = F.lit(0)
    for i, x in enumerate(numbers):
        step = sum((F.coalesce(x > cut, F.lit(False)).cast("int") for cut in stats[f"cuts{i}"] or []), F.lit(0))
        cell = cell * steps + step
    # The curve is a lookup table with one row per cell, whatever the size of the corpus.
    places = [0] * steps ** len(numbers)
    for code in range(len(places)):
        point = [code // steps**k % steps for k in reversed(range(len(numbers)))]
        places[code] = hilbert_index(point, bits)
    curve = F.get(F.split(F.lit(",".join(map(str, places))), ",").cast("array<int>"), F.col("cell"))

    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    # ``row`` keeps the columns of ``docs`` apart from those added here.
    placed = docs.select(F.struct(*columns).alias("row"), cell.alias("cell")).withColumn("curve", curve)
    key = F.col("row").getField(id_col)
    # Crowded cells are split by a hash of the id, so that no task ranks much more than its share:
    # there are never more than two parts per cell on average.
    share = max(1, -(-total // len(places)))
    cells = placed.groupBy("curve").agg(F.ceil(F.count("*") / share).alias("parts"))
    split = placed.join(F.broadcast(cells), "curve").withColumn("part", F.pmod(F.xxhash64(key), "parts"))
    before = Window.orderBy("curve", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        split.groupBy("curve", "part")
        .agg(F.count("*").alias("n"))
        .select("curve", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("curve", "part").orderBy(F.xxhash64(key, F.lit(1)), key)
    rank = F.col("before") + F.row_number().over(within) - 1
    return (
        split.join(F.broadcast(parts), ["curve", "part"])
        .withColumn("rank", rank)
        .withColumn("shard", F.expr(f"rank * {shards} div {max(total, 1)}").cast("int"))
        .withColumn("slot", F.col("rank") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
        .select("row.*", "shard", "slot")
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in curve order."""
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
