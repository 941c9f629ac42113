"""Models on later traffic, other sites and other sources, and names from all flows of an address."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsni.functions import has_name
from flowsni.operators.encoding import scale_features
from flowsni.operators.flows import valid_flows
from flowsni.operators.scoring import DenseNetwork, score
from flowsni.plans import model_reports, model_transfer
from flowsni.plans.common import load_stored_profile
from flowsni.sources.datasets import read_dataset, read_dataset_profile, write_dataset
from flowsni.sources.tables import read_table


def test_the_value_at_a_place_is_exact(spark):
    rng = random.Random(3)
    values = [rng.choice([5, 1 << 33, rng.randrange(1 << 50)]) for _ in range(400)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for place in (1, 137, 200, 400):
        assert model_transfer.value_at(rows, "v", place) == sorted(values)[place - 1]


def test_addresses_are_named_by_all_their_flows(spark, small):
    found = {r.s_ip: r for r in model_reports.name_server_addresses(spark, small).collect()}
    net, profile = model_reports.load_stored_model(spark, small, 503, "wide_model_weights")
    flows = valid_flows(read_table(spark, small, "tcp_flows"), ["s_ip", "c_tls_sni"]).where(~has_name("c_tls_sni"))
    per_address = defaultdict(list)
    for r in scale_features(flows, profile).collect():
        per_address[r.s_ip].append(net.probabilities(np.array([[r[f"f{i}"] for i in range(6)]]))[0])
    assert found.keys() == per_address.keys() and max(map(len, per_address.values())) > 1
    for address, p in per_address.items():
        hints = np.log(np.maximum(p, 1e-15)).sum(axis=0)
        r, best = found[address], int(hints.argmax())
        assert (r.n_flows, r.prediction, r.predicted_label) == (len(p), best, profile.label_of()[best])
        assert r.n_agree == sum(int(x.argmax()) == best for x in p)
        assert math.isclose(r.probability, 1 / np.exp(hints - hints.max()).sum(), rel_tol=1e-6)


def test_only_features_of_a_large_network_go_to_python(spark):
    rng = np.random.default_rng(4)
    net = DenseNetwork((rng.normal(size=(300, 6)), rng.normal(size=(9, 300))), (rng.normal(size=300), rng.normal(size=9)))
    x = rng.random((50, 6))
    columns = [f"f{i}" for i in range(6)]
    rows = spark.createDataFrame(
        [(f"note {i}", i % 9, *map(float, v)) for i, v in enumerate(x)], "note string, class_id int, " + ", ".join(f"{c} double" for c in columns)
    )
    scored = score(rows, net, columns, "class_id")
    assert scored.columns == [*rows.columns, "prediction", "probability", "p_true"]
    p = net.probabilities(x)
    for r in scored.where("prediction >= 0").collect():
        i = int(r.note.split()[1])
        assert r.prediction == p[i].argmax() and np.allclose([r.probability, r.p_true], [p[i].max(), p[i][i % 9]])
    plan = scored.where("prediction > 3")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "MapInPandas" not in plan


def test_a_dataset_is_replaced_as_a_whole(spark, small, tmp_path, monkeypatch):
    path, profile = str(tmp_path / "dataset"), load_stored_profile(spark, small, 102)
    rows = spark.createDataFrame([(1, "train"), (2, "test")], "flow_id long, split string")
    write_dataset(spark, rows, profile, path)
    with pytest.raises(FileExistsError):
        write_dataset(spark, rows, profile, path)
    with monkeypatch.context() as broken:
        broken.setattr("flowsni.sources.datasets.write_profile", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write_dataset(spark, rows.limit(0), profile, path, "overwrite")
    assert read_dataset(spark, path).count() == 2 and read_dataset_profile(spark, path).n_classes == profile.n_classes
    write_dataset(spark, rows.where("flow_id = 1").withColumn("flow_id", F.lit(7)), profile, path, "overwrite")
    assert [r.flow_id for r in read_dataset(spark, path).collect()] == [7]
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, str(tmp_path / "nothing"))
