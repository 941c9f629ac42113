"""Jobs over typed flow exports: label statistics, profiles, encoding, sampling, data quality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsni.functions import all_valid, draw, is_labelled, scaled
from flowsni.operators.encoding import encode_labels as encode_with, one_hot, scale_features
from flowsni.operators.flows import audit_missing, copies_per_flow, one_per_flow, valid_flows
from flowsni.operators.profiling import feature_maxima, label_counts as count_labels, label_profile, ranked_labels
from flowsni.operators.sampling import assign_split, balance_bernoulli, balance_exact
from flowsni.plans.common import load_stored_profile, tcp_flows
from flowsni.schema import FEATURES, LABEL
from flowsni.sources.profiles import Profile, write_profile
from flowsni.sources.tables import new_run_folder, read_table

SCALED = [f"f{i}" for i in range(len(FEATURES))]


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flows per server name as written (null is one group), copies of a flow counted once."""
    return count_labels(one_per_flow(tcp_flows(spark, folder), [LABEL]))


def encode_labels(spark: SparkSession, folder: str, profile_id: int = 102) -> DataFrame:
    """Class id of every flow under a stored vocabulary; names outside it are class 0."""
    profile = load_stored_profile(spark, folder, profile_id)
    flows = one_per_flow(tcp_flows(spark, folder), [LABEL])
    return encode_with(flows, profile).select("flow_id", "class_id")


def apply_stored_profile(spark: SparkSession, folder: str, profile_id: int = 101) -> DataFrame:
    """Encode and scale valid flows with a stored vocabulary and stored maxima, without refitting."""
    profile = load_stored_profile(spark, folder, profile_id)
    flows = valid_flows(tcp_flows(spark, folder), [LABEL])
    return scale_features(encode_with(flows, profile), profile).select("flow_id", "class_id", *SCALED)


def class_sizes(spark: SparkSession, folder: str, profile_id: int = 102) -> DataFrame:
    """Valid flows per class under a stored vocabulary; empty classes give no row."""
    profile = load_stored_profile(spark, folder, profile_id)
    flows = valid_flows(tcp_flows(spark, folder), [LABEL])
    return encode_with(flows, profile).groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))


def fit_flow_profile(spark: SparkSession, folder: str, top_n: int, train_only: bool = False) -> Profile:
    """Profile the valid flows (optionally only the training share) of the folder's typed export."""
    flows = valid_flows(tcp_flows(spark, folder), [LABEL])
    if train_only:
        flows = flows.where(draw("split", ["flow_id"]) < F.lit(0.8))
    return label_profile(flows, top_n)


def profile_flows(spark: SparkSession, folder: str, top_n: int = 20, output: str | None = None) -> DataFrame:
    """Fit and store a profile (classes, scales, columns); returns the stored classes table.

    Fails when no valid flow carries a label.
    """
    profile = fit_flow_profile(spark, folder, top_n)
    path = write_profile(spark, profile, output or new_run_folder(spark, "profile_flows"))
    return spark.read.parquet(f"{path}/classes")


def profile_train_only(spark: SparkSession, folder: str, top_n: int = 20, output: str | None = None) -> DataFrame:
    """Profile only the flows that the reproducible split sends to train, so no statistic
    sees test rows; stores the profile and returns its classes."""
    profile = fit_flow_profile(spark, folder, top_n, train_only=True)
    path = write_profile(spark, profile, output or new_run_folder(spark, "profile_train_only"))
    return spark.read.parquet(f"{path}/classes")


def profile_feature_scales(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's maximum over valid flows, its divisor, and whether the column is degenerate."""
    flows = tcp_flows(spark, folder).where(all_valid())
    rows = feature_maxima(flows)
    profile = Profile(classes=(), scales=rows)
    return profile.scales_frame(spark)


def print_profile(spark: SparkSession, folder: str, profile_id: int = 102) -> DataFrame:
    """A stored profile's classes as stored, with its class count and balance target k."""
    classes = (
        read_table(spark, folder, "profile_classes")
        .where(F.col("profile_id") == profile_id)
        .dropDuplicates(["class_id"])
    )
    whole = Window.partitionBy("profile_id")
    return classes.select(
        F.col("class_id").cast("int").alias("class_id"),
        "label",
        F.col("n").cast("long").alias("n"),
        F.col("fraction").cast("double").alias("fraction"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n_classes"),
        F.max_by("n", "class_id").over(whole).cast("long").alias("k"),
    )


def label_coverage(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    """Total valid flows, flows in the top N names, the remainder and the top-N share."""
    profile = fit_flow_profile(spark, folder, top_n)
    total = sum(c.n for c in profile.classes)
    top = sum(c.n for c in profile.classes if c.class_id != 0)
    return spark.createDataFrame(
        [(total, top, total - top, top / total if total else None)],
        "n_total bigint, n_top bigint, n_other bigint, share_top double",
    )


def top_labels_per_capture(spark: SparkSession, folder: str, per_capture: int = 5) -> DataFrame:
    """Each capture's most frequent server names (labelled flows only) with their counts.

    Counts are aggregated before ranking, so the window sees one row per (capture, name)
    even when one capture holds most of the flows.
    """
    flows = one_per_flow(tcp_flows(spark, folder), ["capture_id", LABEL]).where(is_labelled(LABEL))
    counts = flows.groupBy("capture_id", F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("capture_id").orderBy(F.desc("n"), F.asc("label"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= per_capture)
        .select("capture_id", F.col("rank").cast("int"), "label", "n")
    )


def normal_label(c: str):
    """Trim Unicode white space, drop one trailing dot, lower-case by Unicode rules."""
    trimmed = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\.$", ""))


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Server names written in several spellings differing only in case, outer blanks or a
    trailing dot: spellings, flows, and the most used spelling."""
    flows = one_per_flow(tcp_flows(spark, folder), [LABEL]).where(is_labelled(LABEL) & (F.col(LABEL) != "-"))
    spelled = flows.groupBy(F.col(LABEL).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    spelled = spelled.withColumn("norm_label", normal_label("raw")).where(F.col("norm_label") != "")
    return (
        spelled.groupBy("norm_label")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_spellings"),
            F.sum("n").alias("n_flows"),
            F.min_by("raw", F.struct((-F.col("n")).alias("neg_n"), F.col("raw"))).alias("top_spelling"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def vocabulary_drift(spark: SparkSession, folder: str, profile_id: int = 101, top_n: int = 10) -> DataFrame:
    """Stored versus current top-N vocabulary: which names entered, left or moved, with counts."""
    stored = load_stored_profile(spark, folder, profile_id)
    flows = valid_flows(tcp_flows(spark, folder), [LABEL]).where(is_labelled(LABEL))
    counts = count_labels(flows).persist()
    try:
        current = ranked_labels(counts, top_n).collect()
        rows: dict[str, list] = {}
        for c in stored.classes:
            if c.class_id != 0 and c.label is not None:
                rows[c.label] = [c.class_id, None, c.n]
        for i, r in enumerate(current):
            rows.setdefault(r["label"], [None, None, None])[1] = i + 1
        names = spark.createDataFrame(
            [(lbl, v[0], v[1], v[2]) for lbl, v in rows.items()],
            "label string, stored_class_id int, current_class_id int, stored_n bigint",
        )
        out = names.join(counts.withColumnRenamed("n", "current_n"), "label", "left")
        return out.select(
            "label",
            "stored_class_id",
            "current_class_id",
            "stored_n",
            F.coalesce("current_n", F.lit(0)).cast("long").alias("current_n"),
        ).checkpoint()
    finally:
        counts.unpersist()


def per_site_vocabulary_drift(
    spark: SparkSession, folder: str, profile_id: int = 101, per_site: int = 10
) -> DataFrame:
    """Each site's most frequent names among valid labelled flows, against a stored vocabulary.

    Per site and rank: the name, its flows, its stored class id (0 when the stored vocabulary
    lacks it), the site's labelled flows and the share of them whose name the stored
    vocabulary knows. Captures differ by site and vantage, so a vocabulary fitted on one mix
    of sites may cover another poorly. Flows are counted per (capture, name) before the
    capture lookup, so the join and the per-site steps see aggregates, not flows; site totals
    are a separate map-side-combined aggregation, so only the top rows are ranked per site.
    Flows of captures without a recorded site form their own group (site null).
    """
    stored = load_stored_profile(spark, folder, profile_id)
    flows = valid_flows(tcp_flows(spark, folder), ["capture_id", LABEL]).where(is_labelled(LABEL))
    per_capture = flows.groupBy("capture_id", F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    captures = read_table(spark, folder, "captures").select("capture_id", "site").dropDuplicates(["capture_id"])
    per_name = per_capture.join(captures, "capture_id", "left").groupBy("site", "label").agg(F.sum("n").alias("n"))
    coded = encode_with(per_name, stored, label_col="label").withColumnRenamed("class_id", "stored_class_id")
    totals = coded.groupBy(F.col("site").alias("t_site")).agg(
        F.sum("n").alias("site_flows"),
        F.sum(F.when(F.col("stored_class_id") > 0, F.col("n")).otherwise(F.lit(0))).alias("n_known"),
    )
    w = Window.partitionBy("site").orderBy(F.desc("n"), F.asc("label"))
    top = coded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_site)
    return top.join(totals, top["site"].eqNullSafe(totals["t_site"])).select(
        "site",
        F.col("rank").cast("int"),
        "label",
        "n",
        "stored_class_id",
        F.col("site_flows").cast("long"),
        (F.col("n_known") / F.col("site_flows")).alias("vocabulary_share"),
    )


def profile_scales_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored (profile, slot): stored maximum, current maximum over valid flows, and how
    many valid flows exceed the stored scale.

    Tasks count the flows between neighbouring stored scales of a slot, and the counts are summed from the
    top, so neither the plan nor the pass over the flows grows with the number of profiles.
    """
    stored = read_table(spark, folder, "profile_scales").dropDuplicates(["profile_id", "slot"])
    scale = F.when(F.col("max_value") == 0, 1.0).otherwise(F.col("max_value"))
    stored = stored.select("profile_id", F.col("slot").cast("int").alias("slot"), "max_value", scale.alias("scale"))
    levels: list[list[float]] = [[] for _ in FEATURES]  # profiles have a row for each slot
    for r in stored.select("slot", "scale").distinct().orderBy("slot", "scale").collect():
        levels[r["slot"]].append(r["scale"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, highest = [np.zeros(len(x) + 1, np.int64) for x in levels], [None] * len(levels)
        for batch in batches:
            for slot, values in enumerate(c.to_numpy() for c in batch.columns):
                if len(values):
                    counts[slot] += np.bincount(np.searchsorted(levels[slot], values), minlength=len(counts[slot]))
                    highest[slot] = max(float(values.max()), highest[slot] or 0.0)
        for slot, n in enumerate(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array([slot] * len(n), pa.int32()), pa.array([*levels[slot], None], pa.float64()), pa.array(n),
                 pa.array([highest[slot]] * len(n), pa.float64())],
                names=["slot", "up_to", "n", "highest"],
            )

    counted = valid_flows(tcp_flows(spark, folder), []).select(*(F.col(f).cast("double") for f in FEATURES))
    counted = counted.mapInArrow(count, "slot int, up_to double, n long, highest double")
    counted = counted.groupBy("slot", "up_to").agg(F.sum("n").alias("n"), F.max("highest").alias("highest"))
    higher = Window.partitionBy("slot").orderBy(F.desc_nulls_first("up_to")).rowsBetween(Window.unboundedPreceding, -1)
    above = counted.select("slot", F.col("up_to").alias("scale"), F.sum("n").over(higher).alias("above"), "highest")
    return stored.join(above, ["slot", "scale"], "left").select(
        F.col("profile_id").cast("long").alias("profile_id"),
        "slot",
        F.col("max_value").cast("double").alias("stored_max"),
        F.col("highest").alias("current_max"),
        F.coalesce("above", F.lit(0)).cast("long").alias("n_above"),
    )


def dedupe_tcp_flows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the flow table with one row per flow id and its number of copies; returns the
    written table's key columns."""
    path = output or new_run_folder(spark, "dedupe_tcp_flows")
    copies_per_flow(tcp_flows(spark, folder)).write.parquet(path)
    return spark.read.parquet(path).select("flow_id", "capture_id", LABEL, "n_copies")


def audit_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flows with an invalid counter and which slots are affected; nothing is dropped."""
    return audit_missing(tcp_flows(spark, folder))


def scale_overflow(spark: SparkSession, folder: str, profile_id: int = 103) -> DataFrame:
    """Valid flows whose counter exceeds the stored scale of its slot, one row per flow and slot."""
    profile = load_stored_profile(spark, folder, profile_id)
    scales = profile.scale_values()
    flows = valid_flows(tcp_flows(spark, folder), [])
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("slot"),
                F.col(f).alias("value"),
                F.lit(scales[i]).alias("scale"),
                scaled(f, scales[i]).alias("scaled"),
            )
            for i, f in enumerate(FEATURES)
        ]
    )
    return flows.select("flow_id", F.inline(F.filter(cells, lambda c: c["value"] > c["scale"])))


def one_hot_targets(spark: SparkSession, folder: str, profile_id: int = 101) -> DataFrame:
    """Each valid flow's class under a stored vocabulary as a one-hot vector of width N + 1."""
    profile = load_stored_profile(spark, folder, profile_id)
    flows = encode_with(valid_flows(tcp_flows(spark, folder), [LABEL]), profile)
    return flows.select("flow_id", "class_id", one_hot("class_id", profile.n_classes).alias("target"))


def train_test_split(spark: SparkSession, folder: str, train_fraction: float = 0.8) -> DataFrame:
    """Reproducible train/test assignment of every valid flow."""
    flows = valid_flows(tcp_flows(spark, folder), [])
    return assign_split(flows, train_fraction, ["flow_id"]).select("flow_id", "split")


def balanced_sample_bernoulli(spark: SparkSession, folder: str, profile_id: int = 102) -> DataFrame:
    """Keep each valid flow with its class's stored balancing probability (clamped to 1)."""
    profile = load_stored_profile(spark, folder, profile_id)
    flows = encode_with(valid_flows(tcp_flows(spark, folder), [LABEL]), profile, keep_fraction=True)
    return balance_bernoulli(flows, "class_fraction", ["flow_id"]).select("flow_id", "class_id")


def balance_exact_sample(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Exactly min(k, size) flows per class, k the size of the N-th name, by smallest draw."""
    flows = valid_flows(tcp_flows(spark, folder), [LABEL])
    profile = label_profile(flows, top_n, with_maxima=False)
    encoded = encode_with(flows, profile)
    return balance_exact(encoded, profile.k, ["flow_id"]).select("flow_id", "class_id")


def sample_balanced_random(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    """Unseeded Bernoulli balancing by fresh fractions, as a cluster job samples; flows kept
    per class. Every class with flows gets a row, even if no flow was drawn."""
    flows = valid_flows(tcp_flows(spark, folder), [LABEL])
    profile = label_profile(flows, top_n, with_maxima=False)
    kept = encode_with(flows, profile, keep_fraction=True).where(F.rand() < F.least(F.lit(1.0), "class_fraction"))
    counts = kept.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_kept"))
    present = spark.createDataFrame([(c.class_id,) for c in profile.classes if c.n > 0], "class_id int")
    return present.join(F.broadcast(counts), "class_id", "left").select(
        "class_id", F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept")
    )


def validate_stored_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of every stored profile before use: class count, contiguous ids 0..N, a single
    unlabelled class 0, unique labels, the balance target k, fractions above 1, scale slots
    and degenerate (zero) maxima. A profile missing from one table gets nulls for its checks."""
    classes = read_table(spark, folder, "profile_classes").dropDuplicates(["profile_id", "class_id"])
    c = classes.groupBy("profile_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.min("class_id").alias("_min"),
        F.max("class_id").alias("_max"),
        F.count_if((F.col("class_id") == 0) & F.col("label").isNull()).alias("_other"),
        F.count_if(F.col("label").isNull()).alias("_nulls"),
        F.count("label").alias("_labels"),
        F.count_distinct("label").alias("_distinct"),
        F.max_by("n", "class_id").cast("long").alias("k"),
        F.count_if(F.col("fraction") > 1).cast("int").alias("n_fraction_above_1"),
    )
    scales = read_table(spark, folder, "profile_scales").dropDuplicates(["profile_id", "slot"])
    s = scales.groupBy("profile_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_slots"),
        F.count_if(F.col("max_value") == 0).cast("int").alias("n_degenerate"),
    )
    j = c.join(s, "profile_id", "full")
    has = F.col("n_classes").isNotNull()
    return j.select(
        "profile_id",
        "n_classes",
        F.when(has, (F.col("_min") == 0) & (F.col("_max") == F.col("n_classes") - 1)).alias("contiguous"),
        F.when(has, (F.col("_other") == 1) & (F.col("_nulls") == 1)).alias("other_ok"),
        F.when(has, F.col("_labels") == F.col("_distinct")).alias("labels_unique"),
        "k",
        "n_fraction_above_1",
        "n_slots",
        "n_degenerate",
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating what each job
# above returns; the tests compare the jobs with them.

_VALID = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}) AND {c} >= 0" for c in FEATURES
)
_ONE_PER_FLOW = "SELECT * FROM tcp_flows QUALIFY row_number() OVER (PARTITION BY flow_id) = 1"
_VALID_FLOWS = f"SELECT * FROM ({_ONE_PER_FLOW}) WHERE {_VALID}"
_DRAW = "CAST(concat('0x', substr(md5(concat('{purpose}:42:', CAST({key} AS VARCHAR))), 1, 8)) AS BIGINT) / 4294967296"
BALANCE_DRAW_SQL = _DRAW.format(purpose="balance", key="flow_id")
SPLIT_DRAW_SQL = _DRAW.format(purpose="split", key="flow_id")


def _top_classes_sql(top_n: int, source: str = "valid") -> str:
    return (
        f"SELECT c_tls_sni AS label, count(*) AS n, "
        f"CAST(row_number() OVER (ORDER BY count(*) DESC, c_tls_sni) AS INTEGER) AS class_id "
        f"FROM {source} WHERE c_tls_sni IS NOT NULL AND c_tls_sni <> '' "
        f"GROUP BY c_tls_sni QUALIFY class_id <= {top_n}"
    )


def _stored_classes_sql(profile_id: int) -> str:
    return (
        f"SELECT DISTINCT class_id, label, n, fraction FROM profile_classes "
        f"WHERE profile_id = {profile_id}"
    )


def _stored_scale_sql(profile_id: int) -> str:
    return (
        f"SELECT DISTINCT slot, CASE WHEN max_value = 0 THEN 1.0 ELSE max_value END AS s "
        f"FROM profile_scales WHERE profile_id = {profile_id}"
    )


def _scaled_sql(scales: str) -> str:
    return ", ".join(
        f"sqrt({c} / (SELECT s FROM {scales} WHERE slot = {i})) AS f{i}" for i, c in enumerate(FEATURES)
    )


def _profile_sql(top_n: int, source: str) -> str:
    return f"""
WITH valid AS ({source}),
top AS ({_top_classes_sql(top_n)}),
k AS (SELECT n AS k FROM top ORDER BY class_id DESC LIMIT 1),
total AS (SELECT count(*) AS total FROM valid),
classes AS (
  SELECT 0 AS class_id, NULL AS label, (SELECT total FROM total) - (SELECT sum(n) FROM top) AS n
  UNION ALL SELECT class_id, label, n FROM top)
SELECT CAST(class_id AS INTEGER) AS class_id, label, CAST(n AS BIGINT) AS n,
       CASE WHEN n = 0 THEN 1.0 ELSE least(1.0, (SELECT k FROM k) / n) END AS fraction
FROM classes"""


LABEL_COUNTS_SQL = f"SELECT c_tls_sni AS label, count(*) AS n FROM ({_ONE_PER_FLOW}) GROUP BY c_tls_sni"

ENCODE_LABELS_SQL = f"""
SELECT f.flow_id, CAST(coalesce(v.class_id, 0) AS INTEGER) AS class_id
FROM ({_ONE_PER_FLOW}) f
LEFT JOIN ({_stored_classes_sql(102)}) v ON v.class_id > 0 AND v.label <> '' AND v.label = f.c_tls_sni"""

APPLY_STORED_PROFILE_SQL = f"""
WITH s AS ({_stored_scale_sql(101)})
SELECT f.flow_id, CAST(coalesce(v.class_id, 0) AS INTEGER) AS class_id, {_scaled_sql('s')}
FROM ({_VALID_FLOWS}) f
LEFT JOIN ({_stored_classes_sql(101)}) v ON v.class_id > 0 AND v.label <> '' AND v.label = f.c_tls_sni"""

CLASS_SIZES_SQL = f"""
SELECT CAST(coalesce(v.class_id, 0) AS INTEGER) AS class_id, count(*) AS n
FROM ({_VALID_FLOWS}) f
LEFT JOIN ({_stored_classes_sql(102)}) v ON v.class_id > 0 AND v.label <> '' AND v.label = f.c_tls_sni
GROUP BY 1"""

PROFILE_FLOWS_SQL = _profile_sql(20, _VALID_FLOWS)

PROFILE_TRAIN_ONLY_SQL = _profile_sql(20, f"SELECT * FROM ({_VALID_FLOWS}) WHERE {SPLIT_DRAW_SQL} < 0.8")

PROFILE_FEATURE_SCALES_SQL = " UNION ALL ".join(
    f"SELECT {i} AS slot, '{c}' AS feature, max({c}) AS max_value, "
    f"CASE WHEN max({c}) = 0 THEN 1.0 ELSE max({c}) END AS scale, max({c}) = 0 AS degenerate "
    f"FROM tcp_flows WHERE {_VALID}"
    for i, c in enumerate(FEATURES)
)

PRINT_PROFILE_SQL = f"""
WITH c AS ({_stored_classes_sql(102)})
SELECT CAST(class_id AS INTEGER) AS class_id, label, n, fraction,
       CAST((SELECT count(*) FROM c) AS INTEGER) AS n_classes,
       (SELECT n FROM c ORDER BY class_id DESC LIMIT 1) AS k
FROM c"""

LABEL_COVERAGE_SQL = f"""
WITH valid AS ({_VALID_FLOWS}), top AS ({_top_classes_sql(20)})
SELECT (SELECT count(*) FROM valid) AS n_total, (SELECT sum(n) FROM top) AS n_top,
       (SELECT count(*) FROM valid) - (SELECT sum(n) FROM top) AS n_other,
       (SELECT sum(n) FROM top) / (SELECT count(*) FROM valid) AS share_top"""

TOP_LABELS_PER_CAPTURE_SQL = f"""
SELECT capture_id, CAST(rank AS INTEGER) AS rank, label, n FROM (
  SELECT capture_id, c_tls_sni AS label, count(*) AS n,
         row_number() OVER (PARTITION BY capture_id ORDER BY count(*) DESC, c_tls_sni) AS rank
  FROM ({_ONE_PER_FLOW}) WHERE c_tls_sni IS NOT NULL AND c_tls_sni <> ''
  GROUP BY capture_id, c_tls_sni)
WHERE rank <= 5"""

LABEL_SPELLING_VARIANTS_SQL = f"""
WITH spelled AS (
  SELECT c_tls_sni AS raw, count(*) AS n,
         lower(regexp_replace(regexp_replace(c_tls_sni, '^\\s+|\\s+$', '', 'g'), '\\.$', '')) AS norm_label
  FROM ({_ONE_PER_FLOW}) WHERE c_tls_sni IS NOT NULL AND c_tls_sni NOT IN ('', '-')
  GROUP BY c_tls_sni)
SELECT norm_label, CAST(count(*) AS INTEGER) AS n_spellings, sum(n) AS n_flows,
       arg_min(raw, (-n, raw)) AS top_spelling
FROM spelled WHERE norm_label <> '' GROUP BY norm_label HAVING count(*) >= 2"""

VOCABULARY_DRIFT_SQL = f"""
WITH valid AS ({_VALID_FLOWS}),
counts AS (SELECT c_tls_sni AS label, count(*) AS n FROM valid
           WHERE c_tls_sni IS NOT NULL AND c_tls_sni <> '' GROUP BY c_tls_sni),
cur AS ({_top_classes_sql(10)}),
st AS (SELECT label, class_id, n FROM ({_stored_classes_sql(101)}) WHERE class_id > 0),
names AS (SELECT label FROM st UNION SELECT label FROM cur)
SELECT names.label, CAST(st.class_id AS INTEGER) AS stored_class_id,
       CAST(cur.class_id AS INTEGER) AS current_class_id, st.n AS stored_n,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS current_n
FROM names LEFT JOIN st USING (label) LEFT JOIN cur USING (label) LEFT JOIN counts USING (label)"""

PER_SITE_VOCABULARY_DRIFT_SQL = f"""
WITH valid AS ({_VALID_FLOWS}),
c AS (SELECT DISTINCT capture_id, site FROM captures),
v AS (SELECT DISTINCT class_id, label FROM profile_classes WHERE profile_id = 101 AND class_id > 0),
sl AS (SELECT c.site, f.c_tls_sni AS label, count(*) AS n FROM valid f LEFT JOIN c USING (capture_id)
       WHERE f.c_tls_sni IS NOT NULL AND f.c_tls_sni <> '' GROUP BY ALL),
coded AS (SELECT sl.*, CAST(coalesce(v.class_id, 0) AS INTEGER) AS stored_class_id FROM sl LEFT JOIN v USING (label)),
tot AS (SELECT site, sum(n) AS site_flows, sum(CASE WHEN stored_class_id > 0 THEN n ELSE 0 END) AS n_known
        FROM coded GROUP BY site),
top AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY n DESC, label) AS rank FROM coded QUALIFY rank <= 10)
SELECT top.site, CAST(top.rank AS INTEGER) AS rank, top.label, top.n, top.stored_class_id,
       CAST(tot.site_flows AS BIGINT) AS site_flows, tot.n_known / tot.site_flows AS vocabulary_share
FROM top JOIN tot ON top.site IS NOT DISTINCT FROM tot.site"""

PROFILE_SCALES_DRIFT_SQL = f"""
WITH valid AS ({_VALID_FLOWS}),
cells AS ({" UNION ALL ".join(f"SELECT {i} AS slot, {c} AS v FROM valid" for i, c in enumerate(FEATURES))}),
s AS (SELECT DISTINCT profile_id, slot, max_value FROM profile_scales)
SELECT s.profile_id, CAST(s.slot AS INTEGER) AS slot, s.max_value AS stored_max,
       (SELECT max(v) FROM cells WHERE cells.slot = s.slot) AS current_max,
       (SELECT count(*) FROM cells WHERE cells.slot = s.slot
          AND v > CASE WHEN s.max_value = 0 THEN 1.0 ELSE s.max_value END) AS n_above
FROM s"""

DEDUPE_TCP_FLOWS_SQL = """
SELECT flow_id, any_value(capture_id) AS capture_id, any_value(c_tls_sni) AS c_tls_sni, count(*) AS n_copies
FROM tcp_flows GROUP BY flow_id"""

_INVALID_SLOTS = ", ".join(
    f"CASE WHEN NOT ({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}) AND {c} >= 0) THEN {i} END"
    for i, c in enumerate(FEATURES)
)
AUDIT_MISSING_FEATURES_SQL = f"""
SELECT flow_id, capture_id, CAST(len(slots) AS INTEGER) AS n_missing, slots AS missing_slots FROM (
  SELECT flow_id, capture_id, CAST(list_filter([{_INVALID_SLOTS}], lambda x: x IS NOT NULL) AS INTEGER[]) AS slots
  FROM ({_ONE_PER_FLOW}))
WHERE len(slots) > 0"""

SCALE_OVERFLOW_SQL = f"""
WITH valid AS ({_VALID_FLOWS}), s AS ({_stored_scale_sql(103)}),
cells AS ({" UNION ALL ".join(f"SELECT flow_id, {i} AS slot, {c} AS value FROM valid" for i, c in enumerate(FEATURES))})
SELECT flow_id, CAST(cells.slot AS INTEGER) AS slot, value, s.s AS scale, sqrt(value / s.s) AS scaled
FROM cells JOIN s ON s.slot = cells.slot WHERE value > s.s"""

ONE_HOT_TARGETS_SQL = f"""
WITH c AS ({_stored_classes_sql(101)}),
e AS (SELECT f.flow_id, CAST(coalesce(v.class_id, 0) AS INTEGER) AS class_id FROM ({_VALID_FLOWS}) f
      LEFT JOIN c v ON v.class_id > 0 AND v.label <> '' AND v.label = f.c_tls_sni)
SELECT flow_id, class_id,
       list_transform(range(0, (SELECT count(*) FROM c)), lambda i: CASE WHEN i = class_id THEN 1.0 ELSE 0.0 END) AS target
FROM e"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT flow_id, CASE WHEN {SPLIT_DRAW_SQL} < 0.8 THEN 'train' ELSE 'test' END AS split FROM ({_VALID_FLOWS})"""

BALANCED_SAMPLE_BERNOULLI_SQL = f"""
WITH c AS ({_stored_classes_sql(102)}),
e AS (SELECT f.flow_id, coalesce(v.class_id, 0) AS class_id FROM ({_VALID_FLOWS}) f
      LEFT JOIN c v ON v.class_id > 0 AND v.label <> '' AND v.label = f.c_tls_sni)
SELECT flow_id, CAST(e.class_id AS INTEGER) AS class_id FROM e JOIN c ON c.class_id = e.class_id
WHERE {BALANCE_DRAW_SQL} < least(1.0, c.fraction)"""


def _balanced_sql(top_n: int) -> str:
    return f"""
WITH valid AS ({_VALID_FLOWS}), top AS ({_top_classes_sql(top_n)}),
k AS (SELECT n AS k FROM top ORDER BY class_id DESC LIMIT 1),
e AS (SELECT v.*, coalesce(t.class_id, 0) AS class_id FROM valid v LEFT JOIN top t ON t.label = v.c_tls_sni),
ranked AS (SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY {BALANCE_DRAW_SQL}, flow_id) AS r FROM e)
SELECT * FROM ranked WHERE r <= (SELECT k FROM k)"""


BALANCE_EXACT_SAMPLE_SQL = f"SELECT flow_id, CAST(class_id AS INTEGER) AS class_id FROM ({_balanced_sql(10)})"

VALIDATE_STORED_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT ON (profile_id, class_id) * FROM profile_classes),
s AS (SELECT DISTINCT ON (profile_id, slot) * FROM profile_scales),
ca AS (SELECT profile_id, CAST(count(*) AS INTEGER) AS n_classes, min(class_id) AS mn, max(class_id) AS mx,
              count(*) FILTER (WHERE class_id = 0 AND label IS NULL) AS other, count(*) FILTER (WHERE label IS NULL) AS nulls,
              count(label) AS labels, count(DISTINCT label) AS dl, CAST(arg_max(n, class_id) AS BIGINT) AS k,
              CAST(count(*) FILTER (WHERE fraction > 1) AS INTEGER) AS n_fraction_above_1 FROM c GROUP BY profile_id),
sa AS (SELECT profile_id, CAST(count(*) AS INTEGER) AS n_slots,
              CAST(count(*) FILTER (WHERE max_value = 0) AS INTEGER) AS n_degenerate FROM s GROUP BY profile_id)
SELECT coalesce(ca.profile_id, sa.profile_id) AS profile_id, n_classes,
       CASE WHEN n_classes IS NOT NULL THEN mn = 0 AND mx = n_classes - 1 END AS contiguous,
       CASE WHEN n_classes IS NOT NULL THEN other = 1 AND nulls = 1 END AS other_ok,
       CASE WHEN n_classes IS NOT NULL THEN labels = dl END AS labels_unique,
       k, n_fraction_above_1, n_slots, n_degenerate
FROM ca FULL JOIN sa ON ca.profile_id = sa.profile_id"""
