"""Scoring flows with a feed-forward classifier: ReLU hidden layers, softmax output.

Small networks (such as the stored ones) are compiled into built-in column expressions, so
scoring stays inside whole-stage codegen with no Python worker. Large networks, too big to
unroll into expressions, are scored in Arrow batches with NumPy; their
weights are bounded by the model size and shipped once per task via a broadcast variable.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Networks up to this many weights are unrolled into column expressions.
MAX_INLINE_WEIGHTS = 2_000
# Largest stored network read onto the driver.
MAX_STORED_WEIGHTS = 5_000_000


@dataclass(frozen=True)
class DenseNetwork:
    """Weights ``W[l]`` (outputs x inputs) and biases ``b[l]`` per layer; every layer but the
    last is ReLU, the last is softmax over the classes."""

    weights: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]

    @property
    def n_inputs(self) -> int:
        return int(self.weights[0].shape[1])

    @property
    def n_outputs(self) -> int:
        return int(self.weights[-1].shape[0])

    @property
    def n_weights(self) -> int:
        return int(sum(w.size + b.size for w, b in zip(self.weights, self.biases)))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        a = x
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            a = a @ w.T + b
            if i < len(self.weights) - 1:
                a = np.maximum(a, 0.0)
        a = a - a.max(axis=1, keepdims=True)
        e = np.exp(a)
        return e / e.sum(axis=1, keepdims=True)


def network_from_rows(rows: Sequence) -> DenseNetwork:
    """Build a network from (layer, out_unit, in_unit, weight) rows; in_unit -1 is the bias.
    Every unit must have a bias and one weight per input unit."""
    by_layer: dict[int, list] = {}
    for r in rows:
        by_layer.setdefault(int(r[0]), []).append((int(r[1]), int(r[2]), float(r[3])))
    weights, biases = [], []
    for layer in sorted(by_layer):
        cells = by_layer[layer]
        outs = sorted({o for o, _, _ in cells})
        ins = sorted({i for _, i, _ in cells if i >= 0})
        oi = {o: n for n, o in enumerate(outs)}
        ii = {i: n for n, i in enumerate(ins)}
        w = np.full((len(outs), len(ins)), np.nan)
        b = np.full(len(outs), np.nan)
        for o, i, v in cells:
            if i < 0:
                b[oi[o]] = v
            else:
                w[oi[o], ii[i]] = v
        if np.isnan(w).any() or np.isnan(b).any():
            raise ValueError(f"layer {layer} is missing weights or biases")
        weights.append(w)
        biases.append(b)
    for prev, nxt in zip(weights, weights[1:]):
        if nxt.shape[1] != prev.shape[0]:
            raise ValueError("layer widths do not chain")
    return DenseNetwork(tuple(weights), tuple(biases))


def stored_network(model_weights: DataFrame, model_id: int) -> tuple[DenseNetwork, int]:
    """A stored model and the id of the profile it was trained with."""
    m = model_weights.where(F.col("model_id") == model_id).dropDuplicates(["layer", "out_unit", "in_unit"])
    rows = m.select("layer", "out_unit", "in_unit", "weight", "profile_id").limit(MAX_STORED_WEIGHTS + 1).collect()
    if not rows:
        raise ValueError(f"model {model_id} has no weights")
    if len(rows) > MAX_STORED_WEIGHTS:
        raise ValueError(f"model {model_id} is too large to load")
    profile_ids = {int(r[4]) for r in rows}
    if len(profile_ids) != 1:
        raise ValueError(f"model {model_id} names several profiles")
    return network_from_rows(rows), profile_ids.pop()


def _inline_logits(df: DataFrame, net: DenseNetwork, features: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Unroll the layers into one projection per layer; returns the logit column names."""
    cols = [F.col(c) for c in features]
    names: list[str] = []
    for li, (w, b) in enumerate(zip(net.weights, net.biases)):
        last = li == len(net.weights) - 1
        outs = []
        for o in range(w.shape[0]):
            expr = F.lit(float(b[o]))
            for i, c in enumerate(cols):
                expr = expr + F.lit(float(w[o, i])) * c
            outs.append(expr if last else F.greatest(F.lit(0.0), expr))
        names = [f"{prefix}{li}_{o}" for o in range(len(outs))]
        df = df.select("*", *[e.alias(n) for e, n in zip(outs, names)])
        cols = [F.col(n) for n in names]
    return df, names


def score(
    df: DataFrame,
    net: DenseNetwork,
    features: Sequence[str],
    true_class: str | None = None,
) -> DataFrame:
    """Add ``prediction`` (most probable class, ties to the lower id), ``probability`` (its
    probability) and, given the true class column, ``p_true`` (probability of the true class)."""
    if len(features) != net.n_inputs:
        raise ValueError(f"network reads {net.n_inputs} inputs, {len(features)} given")
    if net.n_weights > MAX_INLINE_WEIGHTS:
        return _arrow_scores(df, net, features, true_class)
    p = "_sc_"
    d, logits = _inline_logits(df, net, features, p)
    d = d.withColumn(f"{p}m", F.greatest(*[F.col(c) for c in logits]))
    m = F.col(f"{p}m")
    total = F.lit(0.0)
    for c in logits:
        total = total + F.exp(F.col(c) - m)
    d = d.withColumn(f"{p}s", total)
    z = F.array(*[F.col(c) for c in logits])
    d = d.withColumn("prediction", (F.array_position(z, m) - 1).cast("int")).withColumn(
        "probability", F.lit(1.0) / F.col(f"{p}s")
    )
    if true_class is not None:
        d = d.withColumn("p_true", F.exp(F.get(z, F.col(true_class)) - m) / F.col(f"{p}s"))
    return d.drop(*[c for c in d.columns if c.startswith(p)])


def _arrow_scores(df: DataFrame, net: DenseNetwork, features: Sequence[str], true_class: str | None) -> DataFrame:
    """Scores by NumPy. Only the features and the true class go to Python; all other columns stay in the JVM."""
    spark = SparkSession.getActiveSession() or df.sparkSession
    shipped = spark.sparkContext.broadcast(net)
    found = ["prediction", "probability"] + (["p_true"] if true_class is not None else [])

    @F.pandas_udf("prediction int, probability double, p_true double")
    def scores(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for *inputs, true in batches:
            p = shipped.value.probabilities(np.column_stack(inputs).astype(np.float64))
            rows, best = np.arange(len(p)), p.argmax(axis=1)
            yield pd.DataFrame({"prediction": best, "probability": p[rows, best], "p_true": p[rows, true.to_numpy(np.int64)]})

    # Marked as non-deterministic, it is not repeated for each filter on its results.
    inputs = [*features, F.lit(0) if true_class is None else true_class]
    scored = df.withColumn("_sc_found", scores.asNondeterministic()(*inputs))
    return scored.select("*", *(F.col(f"_sc_found.{c}").alias(c) for c in found)).drop("_sc_found")


def class_probabilities(df: DataFrame, net: DenseNetwork, features: Sequence[str], col: str = "probabilities") -> DataFrame:
    """Add the probabilities of all classes as an array in the order of their ids."""
    spark = SparkSession.getActiveSession() or df.sparkSession
    shipped = spark.sparkContext.broadcast(net)

    @F.pandas_udf("array<double>")
    def probabilities(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for inputs in batches:
            yield pd.Series(list(shipped.value.probabilities(np.column_stack(inputs).astype(np.float64))), dtype=object)

    return df.withColumn(col, probabilities.asNondeterministic()(*features))


def label_lookup(labels: dict[int, str | None], class_col: str):
    """The stored label of a class id, as a literal map lookup (the map has N + 1 entries)."""
    pairs = [x for cid, lbl in sorted(labels.items()) if lbl is not None for x in (F.lit(cid), F.lit(lbl))]
    if not pairs:
        return F.lit(None).cast("string")
    return F.try_element_at(F.create_map(*pairs), F.col(class_col))


def calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Reliability table of scored rows (``probability``, ``prediction``, ``class_id``).

    Bin b holds top probabilities in [b / n_bins, (b + 1) / n_bins); probability 1 goes to the
    last bin. Per bin: rows, mean top probability and observed top-1 accuracy. Only bins that
    hold rows appear. The grouping key has at most ``n_bins`` values, so partial aggregates
    combine map-side and the shuffle carries a few rows per task.
    """
    if n_bins < 1:
        raise ValueError("n_bins must be at least 1")
    b = F.least(F.floor(F.col("probability") * F.lit(n_bins)), F.lit(n_bins - 1)).cast("int")
    return (
        scored.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n_flows"),
            F.avg("probability").alias("mean_top_probability"),
            F.avg((F.col("prediction") == F.col("class_id")).cast("double")).alias("accuracy"),
        )
        .select(
            "bin",
            (F.col("bin") / F.lit(float(n_bins))).alias("p_low"),
            ((F.col("bin") + 1) / F.lit(float(n_bins))).alias("p_high"),
            "n_flows",
            "mean_top_probability",
            "accuracy",
        )
    )
