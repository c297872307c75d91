import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from fleetpulse.operators.learn import Neural, hidden_signals
from fleetpulse.plans import modeling


def test_hidden_signals_lead_to_the_networks_probabilities(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((80, 3))
    rows = spark.createDataFrame([(float(i % 5), row) for i, row in enumerate(x.tolist())], "label double, x array<double>")
    rows = rows.select("label", "x", array_to_vector("x").alias("features"))
    model = Neural(hidden=6, iters=15).fit(rows)
    saved = np.array(model.weights.toArray())[4 * 6:]
    logits = hidden_signals(model, x) @ saved[:30].reshape(6, 5) + saved[30:]
    p = np.exp(logits) / np.exp(logits).sum(1, keepdims=True)
    got = {tuple(r["x"]): r["p"] for r in model.transform(rows).select("x", vector_to_array("probability").alias("p")).collect()}
    assert np.allclose([got[tuple(row)] for row in x.tolist()], p, atol=1e-9)


def test_signals_of_a_fold_do_not_depend_on_its_other_vehicles(spark):
    rng = np.random.default_rng(1)
    rows = [(f"v{i}", i % 3, i % 2, *map(float, rng.standard_normal(2))) for i in range(60)]
    changed = [(v, f, 1 - y if f == 0 and v != "v0" else y, a + 9 if f == 0 and v != "v0" else a, b) for v, f, y, a, b in rows]
    schema, network = "vehicle_id string, fold int, label_idx int, a double, b double", Neural(hidden=5, iters=10)
    got = [{r["vehicle_id"]: r["interactions"] for r in modeling.interactions_of(
        spark.createDataFrame(part, schema).coalesce(1), ["a", "b"], 0, 4, network).collect()} for part in (rows, changed)]
    assert set(got[0]) == {f"v{i}" for i in range(0, 60, 3)} and got[0]["v0"] == pytest.approx(got[1]["v0"], abs=1e-6)
    assert all(len(s) == 4 and all(0 <= x <= 1 for x in s) for s in got[0].values())
