"""The profile: vocabulary, balancing fractions, feature scales and log column map.

A profile is small by construction (N + 1 classes, six slots, one row per header column), so
it is held on the driver as plain rows and turned into broadcast lookups when applied. It is
stored as three Parquet tables so later runs reuse it without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsni.schema import FEATURES, RAW_FEATURES

CLASSES_SCHEMA = T.StructType(
    [
        T.StructField("class_id", T.IntegerType(), False),
        T.StructField("label", T.StringType(), True),
        T.StructField("n", T.LongType(), False),
        T.StructField("fraction", T.DoubleType(), False),
    ]
)
SCALES_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("max_value", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), False),
        T.StructField("degenerate", T.BooleanType(), False),
    ]
)
COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("raw_name", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
    ]
)

# Largest vocabulary held on the driver and broadcast; larger ones are refused.
MAX_CLASSES = 100_000


@dataclass(frozen=True)
class ClassRow:
    class_id: int
    label: str | None
    n: int
    fraction: float


@dataclass(frozen=True)
class ScaleRow:
    slot: int
    feature: str
    max_value: float | None

    @property
    def degenerate(self) -> bool:
        return self.max_value is None or self.max_value == 0.0

    @property
    def scale(self) -> float:
        """The divisor of the slot: its maximum, or 1 for a degenerate column."""
        return 1.0 if self.degenerate else float(self.max_value)


@dataclass(frozen=True)
class Profile:
    """Classes 0..N (0 is "other", label None) and the six feature scales."""

    classes: tuple[ClassRow, ...]
    scales: tuple[ScaleRow, ...]
    columns: tuple[tuple[int, str, str], ...] = field(default=())

    @property
    def n_classes(self) -> int:
        return len(self.classes)

    @property
    def k(self) -> int:
        """Balance target: the n of the highest class id."""
        return max(self.classes, key=lambda c: c.class_id).n

    def label_of(self) -> dict[int, str | None]:
        return {c.class_id: c.label for c in self.classes}

    def scale_values(self) -> list[float]:
        by_slot = {s.slot: s.scale for s in self.scales}
        return [by_slot[i] for i in range(len(FEATURES))]

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        """(label, class_id, fraction) of the named classes, for a broadcast lookup."""
        rows = [(c.label, c.class_id, c.fraction) for c in self.classes if c.label not in (None, "")]
        schema = "vocab_label string, vocab_class_id int, vocab_fraction double"
        return spark.createDataFrame(rows, schema)

    def classes_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c.class_id, c.label, c.n, c.fraction) for c in sorted(self.classes, key=lambda c: c.class_id)]
        return spark.createDataFrame(rows, CLASSES_SCHEMA)

    def scales_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(s.slot, s.feature, s.max_value, s.scale, s.degenerate) for s in self.scales]
        return spark.createDataFrame(rows, SCALES_SCHEMA)

    def columns_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.columns), COLUMNS_SCHEMA)


def default_columns() -> tuple[tuple[int, str, str], ...]:
    """Column map of a typed export: the six features by slot and the label after them."""
    rows = [(i, raw, name) for i, (raw, name) in enumerate(zip(RAW_FEATURES, FEATURES))]
    rows.append((len(rows), "c_tls_SNI:116", "c_tls_SNI"))
    return tuple(rows)


def write_profile(spark: SparkSession, profile: Profile, path: str, mode: str = "errorifexists") -> str:
    """Store the profile as ``classes``, ``scales`` and ``columns`` Parquet tables under path."""
    profile.classes_frame(spark).coalesce(1).write.mode(mode).parquet(f"{path}/classes")
    profile.scales_frame(spark).coalesce(1).write.mode(mode).parquet(f"{path}/scales")
    profile.columns_frame(spark).coalesce(1).write.mode(mode).parquet(f"{path}/columns")
    return path


def read_profile(spark: SparkSession, path: str) -> Profile:
    """Load a profile written by ``write_profile``."""
    classes = spark.read.parquet(f"{path}/classes")
    scales = spark.read.parquet(f"{path}/scales")
    columns = spark.read.parquet(f"{path}/columns")
    return Profile(
        classes=_class_rows(classes),
        scales=tuple(
            ScaleRow(r.slot, r.feature, r.max_value) for r in scales.orderBy("slot").collect()
        ),
        columns=tuple((r.position, r.raw_name, r.name) for r in columns.orderBy("position").collect()),
    )


def _class_rows(classes: DataFrame) -> tuple[ClassRow, ...]:
    rows = classes.select("class_id", "label", "n", "fraction").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"profile has more than {MAX_CLASSES} classes")
    return tuple(
        ClassRow(int(r.class_id), r.label, int(r.n), float(r.fraction)) for r in sorted(rows, key=lambda r: r.class_id)
    )


def stored_profile(profile_classes: DataFrame, profile_scales: DataFrame, profile_id: int) -> Profile:
    """One profile out of the shared ``profile_classes`` / ``profile_scales`` tables.

    Stored fractions are kept as stored (they may exceed 1); sampling clamps them.
    """
    classes = profile_classes.where(F.col("profile_id") == profile_id).dropDuplicates(["class_id"])
    scales = profile_scales.where(F.col("profile_id") == profile_id).dropDuplicates(["slot"])
    class_rows = _class_rows(classes)
    if not class_rows:
        raise ValueError(f"profile {profile_id} has no classes")
    scale_rows = tuple(
        ScaleRow(int(r.slot), r.feature, r.max_value)
        for r in scales.select("slot", "feature", "max_value", "raw_name", "position").orderBy("slot").collect()
    )
    if sorted(s.slot for s in scale_rows) != list(range(len(FEATURES))):
        raise ValueError(f"profile {profile_id} does not have exactly the slots 0..5")
    cols = tuple(
        (int(r.position), r.raw_name, r.feature)
        for r in scales.select("position", "raw_name", "feature").orderBy("slot").collect()
    )
    return Profile(classes=class_rows, scales=scale_rows, columns=cols)
