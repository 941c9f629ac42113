"""Exact de-duplication that survives texts repeated across a large share of the corpus.

Digests of equal texts meet in one shuffle partition, so one very frequent text would overload a
task. A Misra-Gries pass first finds every digest above a fixed share of the rows. Those groups are
counted exactly with map-side aggregation and their winners, at most ``1 / support`` rows, are
broadcast, so their copies are resolved where they are read. Only the rest is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsni.llm.texts import saved, without_blanks


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001
) -> DataFrame:
    """For every row of ``docs``, the row that stays of its group of equal texts.

    Texts are equal when they agree after removing all blanks, tabs and line ends; null counts as
    empty. The row with the longest original text stays, then the smallest id; null ids come last.
    Rows repeated with the same id and text share one decision. Returns ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without blanks); an empty table gives
    an empty result. ``support`` is the share of rows from which a text counts as frequent.
    """
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
            F.sha2(without_blanks(F.col(text_col)), 256).alias("digest"),
        ),
        "exact_duplicates",
    )
    best = F.struct(F.col("chars"), (-F.col("id")).alias("order"), F.col("id").alias("id"))
    frequent = rows.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    # Misra-Gries also returns some rare digests; the exact counts below are right for those too.
    winners = (
        rows.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max(best).getField("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    hot = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (
        rows.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("keep_id", F.max(best).over(group).getField("id"))
        .withColumn("group_size", F.count("*").over(group))
    )
    return hot.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )
