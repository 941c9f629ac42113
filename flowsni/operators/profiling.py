"""Fitting a profile: label counts, top-N vocabulary, balance target, fractions, maxima."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsni.functions import is_labelled
from flowsni.schema import FEATURES
from flowsni.sources.profiles import ClassRow, Profile, ScaleRow, default_columns


def label_counts(flows: DataFrame, label_col: str = "c_tls_sni") -> DataFrame:
    """Flows per server name exactly as written; null names form one group.

    The partial aggregation combines map-side, so a name carrying a third of all rows costs
    one row per map task in the shuffle.
    """
    return flows.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def ranked_labels(counts: DataFrame, top_n: int) -> DataFrame:
    """The ``top_n`` labelled rows of ``counts(label, n)`` by count descending, ties by label
    in UTF-8 byte order, with ``class_id`` 1..N. Planned as a bounded top-k (no full sort)."""
    top = counts.where(is_labelled("label")).orderBy(F.desc("n"), F.asc("label")).limit(top_n)
    return top


def fraction_for(n: int, k: int) -> float:
    """Keep probability of a class of size n for balance target k: min(1, k / n), 1 when empty."""
    return 1.0 if n == 0 else min(1.0, k / n)


def label_profile(
    flows: DataFrame,
    top_n: int,
    label_col: str = "c_tls_sni",
    features: Sequence[str] = FEATURES,
    with_maxima: bool = True,
) -> Profile:
    """Profile flows that are already one per flow and valid.

    One aggregation by label yields counts and per-label maxima together (a single scan and
    one shuffle of at most one row per label and map task); the vocabulary, the "other"
    remainder and the column maxima are then read off that small table.
    """
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    key = F.when(is_labelled(label_col), F.col(label_col))
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_maxima:
        aggs += [F.max(f).alias(f"max_{i}") for i, f in enumerate(features)]
    per_label = flows.groupBy(key.alias("label")).agg(*aggs).persist()
    try:
        top = ranked_labels(per_label.select("label", "n"), top_n).collect()
        if not top:
            raise ValueError("no labelled valid flow: cannot build a vocabulary")
        totals = per_label.agg(
            F.sum("n").alias("total"),
            *([F.max(f"max_{i}").alias(f"max_{i}") for i in range(len(features))] if with_maxima else []),
        ).first()
    finally:
        per_label.unpersist()
    k = int(top[-1]["n"])
    named = [ClassRow(i + 1, r["label"], int(r["n"]), fraction_for(int(r["n"]), k)) for i, r in enumerate(top)]
    n_other = int(totals["total"]) - sum(c.n for c in named)
    classes = (ClassRow(0, None, n_other, fraction_for(n_other, k)), *named)
    scales = ()
    if with_maxima:
        scales = tuple(
            ScaleRow(i, f, None if totals[f"max_{i}"] is None else float(totals[f"max_{i}"]))
            for i, f in enumerate(features)
        )
    return Profile(classes=classes, scales=scales, columns=default_columns())


def feature_maxima(flows: DataFrame, features: Sequence[str] = FEATURES) -> tuple[ScaleRow, ...]:
    """Maximum of each valid feature; copies of a flow do not change a maximum, so no
    de-duplication is needed. One global aggregation with map-side partial maxima."""
    row = flows.agg(*[F.max(f).alias(f"m{i}") for i, f in enumerate(features)]).first()
    return tuple(ScaleRow(i, f, None if row[f"m{i}"] is None else float(row[f"m{i}"])) for i, f in enumerate(features))
