"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsni.sources.tables import new_run_folder

#: The characters that separate words: blank and the ASCII controls tab to carriage return.
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back, so that later steps neither
    repeat the work before them nor depend on one executor's disk."""
    spark = rows.sparkSession
    path = new_run_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def without_blanks(text: Column) -> Column:
    """The text without any of the separating characters; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def words(text: Column) -> Column:
    """The lower-case words of a text: its runs of letters and digits. Null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def plain_words(text: Column) -> Column:
    """The words of a text as they stand, separated by blanks, tabs and line ends. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def shingles(
    docs: DataFrame, text_col: str, length: int = 5, split: Callable[[Column], Column] = words
) -> DataFrame:
    """``docs`` with ``text_col`` replaced by ``shingles``: a hash of every ``length`` words in a row,
    in text order. A text of fewer words has one shingle of them all, one without words has none."""
    kept = [c for c in docs.columns if c != text_col]

    def hashed(found: Column) -> Column:
        # Past the last word get() is null, which the hash skips: those at the end are cut off.
        every = F.transform(found, lambda _, i: F.xxhash64(*(F.get(found, i + k) for k in range(length))))
        return F.slice(every, F.lit(1), F.greatest(F.size(found) - length + 1, F.lit(1)))

    # As a lambda's variable, the words are split once per text, wherever the optimiser moves this.
    once = F.transform(F.array(F.transform(split(F.col(text_col)), lambda w: F.xxhash64(w))), hashed)
    return docs.select(*kept, F.get(once, F.lit(0)).alias("shingles"))
