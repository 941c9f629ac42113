"""Applying a profile: class ids from the vocabulary, scaled features, one-hot targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsni.functions import scaled
from flowsni.schema import FEATURES, OTHER
from flowsni.sources.profiles import Profile


def encode_labels(df: DataFrame, profile: Profile, label_col: str = "c_tls_sni", keep_fraction: bool = False) -> DataFrame:
    """Add ``class_id``: the class whose stored label equals the name exactly, else 0.

    The vocabulary has at most N + 1 rows (bounded when the profile is built), so it is
    broadcast and the lookup is a map-side hash join: the flow table is never shuffled.
    Null, empty and unknown names all fall to class 0; no flow is dropped.
    """
    spark = SparkSession.getActiveSession() or df.sparkSession
    vocab = profile.vocabulary_frame(spark)
    joined = df.join(F.broadcast(vocab), F.col(label_col) == F.col("vocab_label"), "left")
    out = joined.withColumn("class_id", F.coalesce(F.col("vocab_class_id"), F.lit(OTHER)).cast("int"))
    if keep_fraction:
        other_fraction = next(c.fraction for c in profile.classes if c.class_id == OTHER)
        out = out.withColumn("class_fraction", F.coalesce(F.col("vocab_fraction"), F.lit(float(other_fraction))))
    return out.drop("vocab_label", "vocab_class_id", "vocab_fraction")


def scale_features(
    df: DataFrame, profile: Profile, features: Sequence[str] = FEATURES, prefix: str = "f"
) -> DataFrame:
    """Add ``f0``..``f5`` = sqrt(x / scale) with the profile's scales as literals (no join)."""
    scales = profile.scale_values()
    return df.select("*", *[scaled(f, s).alias(f"{prefix}{i}") for i, (f, s) in enumerate(zip(features, scales))])


def one_hot(class_id: str, n_classes: int):
    """Dense indicator of width ``n_classes`` with 1.0 at the class id (slot 0 is "other")."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda i: (i == F.col(class_id)).cast("double")
    )


def assemble_examples(df: DataFrame, features: Sequence[str] = ("f0", "f1", "f2", "f3", "f4", "f5"),
                      label: str = "class_id") -> DataFrame:
    """Labelled examples: ``features`` as one array column in slot order, with the class id."""
    return df.select(F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
                     F.col(label).cast("int").alias(label))
