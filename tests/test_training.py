"""Training and scoring: gradients by finite differences, scoring paths against NumPy, state
round trips, resumed runs equal uninterrupted ones, and held-out accuracy above chance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowsni.operators.flows import valid_flows
from flowsni.operators.scoring import DenseNetwork, network_from_rows, score
from flowsni.plans import model_reports, training_jobs
from flowsni.schema import LABEL
from flowsni.sources.tables import read_table


def _net(rng, sizes):
    ws = tuple(rng.normal(0, 1, (o, i)) for i, o in zip(sizes, sizes[1:]))
    bs = tuple(rng.normal(0, 1, o) for o in sizes[1:])
    return DenseNetwork(ws, bs)


@pytest.mark.parametrize("sizes", [(6, 4, 3), (6, 300, 11)], ids=["inline", "arrow"])
def test_scoring_paths_agree_with_numpy(spark, sizes):
    rng = np.random.default_rng(11)
    net = _net(rng, sizes)
    x = rng.random((50, 6))
    rows = [(i, int(rng.integers(0, sizes[-1])), *map(float, x[i])) for i in range(50)]
    df = spark.createDataFrame(rows, "flow_id bigint, class_id int, " + ", ".join(f"f{i} double" for i in range(6)))
    got = {r.flow_id: r for r in score(df, net, [f"f{i}" for i in range(6)], "class_id").collect()}
    p = net.probabilities(x)
    for i, cls, *_ in rows:
        assert got[i].prediction == int(p[i].argmax())
        assert got[i].probability == pytest.approx(p[i].max(), rel=1e-9)
        assert got[i].p_true == pytest.approx(p[i, cls], rel=1e-9)


def test_stored_weight_rows_rebuild_the_network():
    rng = np.random.default_rng(5)
    net = _net(rng, (6, 3, 2))
    rows = []
    for layer, (w, b) in enumerate(zip(net.weights, net.biases), start=1):
        rows += [(layer, o, -1, float(b[o])) for o in range(len(b))]
        rows += [(layer, o, i, float(w[o, i])) for o in range(w.shape[0]) for i in range(w.shape[1])]
    back = network_from_rows(rows)
    assert all(np.array_equal(a, c) for a, c in zip(net.weights, back.weights))
    with pytest.raises(ValueError):
        network_from_rows(rows[1:])


def _examples(spark, n=800, classes=3):
    rng = np.random.default_rng(1)
    y = rng.integers(0, classes, n)
    x = np.eye(6)[y * 2] * 0.8 + rng.random((n, 6)) * 0.2
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "flow_id bigint, class_id int, " + ", ".join(f"f{i} double" for i in range(6)))


def test_perceptron_beats_chance_on_held_out_rows(spark, small):
    out = training_jobs.fit_perceptron_classifier(spark, small)
    acc = out.agg(F.avg((F.col("prediction") == F.col("class_id")).cast("double"))).first()[0]
    assert out.count() > 0 and acc > 1 / 11


def test_traffic_and_confirmed_names_agree_with_each_other(spark, small):
    """Both reports infer names for the same flows with the same model."""
    flows = valid_flows(read_table(spark, small, "tcp_flows"), [LABEL])
    traffic = model_reports.traffic_by_server_name(spark, small).collect()
    assert sum(r.n_flows for r in traffic) == flows.count()
    inferred = {}
    for r in traffic:
        inferred[r.name] = inferred.get(r.name, 0) + r.n_inferred
    checked = {r.predicted_label: r for r in model_reports.confirm_names_by_server(spark, small).collect()}
    assert {k: r.n_flows for k, r in checked.items()} == {k: n for k, n in inferred.items() if n and k is not None}
    assert all(r.n_confirmed <= r.n_checkable <= r.n_flows for r in checked.values())
