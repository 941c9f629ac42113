"""Finding benchmark items inside documents that may be thousands of times longer.

The similarity of a short item and a long document says nothing, so the search asks for containment:
the share of the item's shingles of five words that the document has. Items are partitioned by size. The
sketch of an item is its smallest shingle hashes, one more than an item of its size class may lack, so a
document that contains the item has at least one of them. Documents that share a hash with a sketch are
verified with all shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsni.llm.texts import saved, shingles


def contained_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
    containment: float = 0.8,
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment``.

    Returns ``id_col``, ``item_col`` and ``containment``, once per pair. Texts of fewer than five words are
    one shingle of their own and so only match each other; those without words match nothing. Whether the
    sketches are broadcast or shuffled follows from their stored size and the session's limit.
    """
    sized = shingles(items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")), "text")
    sized = sized.select("item", F.array_distinct("shingles").alias("shingles")).where(F.size("shingles") > 0)
    sized = saved(sized.withColumn("n", F.size("shingles")), "decontamination")
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1  # of the item's size class
    lacking = F.floor(largest * (1 - containment) + 1e-9).cast("int")
    sketch = F.slice(F.sort_array("shingles"), F.lit(1), lacking + 1)
    sketches = saved(sized.select("item", F.explode(sketch).alias("shingle")), "decontamination")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    own = shingles(texts, "text").select("id", F.explode_outer("shingles").alias("shingle"))
    candidates = saved(own.join(sketches, "shingle").select("id", "item").distinct(), "decontamination")
    share = F.size(F.array_intersect("theirs", "shingles")) / F.col("n")
    both = shingles(texts.join(candidates, "id"), "text").withColumnRenamed("shingles", "theirs").join(sized, "item")
    return (
        both.select(F.col("id").alias(id_col), F.col("item").alias(item_col), share.alias("containment"))
        .where(F.col("containment") >= containment - 1e-9)
        .dropDuplicates([id_col, item_col])
    )
