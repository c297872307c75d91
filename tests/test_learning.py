"""Laws of the learned operators (folds, oversampling, models, calibration, blends, metrics)."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import learn as lr
from fleetpulse.operators.learn import oversample, stratified_folds
from fleetpulse.plans import ensemble as en
from fleetpulse.plans import modeling as md


@pytest.fixture(scope="module")
def oof(spark, sf001):
    return md.health_model_training(spark, sf001).collect()


def test_probabilities_are_distributions(oof):
    assert {r["model"] for r in oof} == set(md.MODELS)
    for r in oof:
        assert len(r["p"]) == 5 and abs(sum(r["p"]) - 1) < 1e-9 and all(0 <= x <= 1 for x in r["p"])


def test_one_row_per_vehicle_and_model(oof):
    keys = [(r["vehicle_id"], r["model"]) for r in oof]
    assert len(keys) == len(set(keys))


def test_models_beat_chance(spark, sf001, oof):
    for m in md.MODELS:
        f1 = md.macro_f1_of(spark.createDataFrame([r for r in oof if r["model"] == m]))
        assert f1 > 0.2, m


def test_stratified_fold_sizes(spark):
    df = spark.range(0, 503).select(F.col("id").cast("string").alias("k"), (F.col("id") % 4).alias("lab"))
    rows = stratified_folds(df.repartition(6), "k", "lab", 5, 42).collect()
    for lab in range(4):
        sizes = [sum(1 for r in rows if r["lab"] == lab and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = {r["k"]: r["fold"] for r in stratified_folds(df.repartition(2), "k", "lab", 5, 42).collect()}
    assert again == {r["k"]: r["fold"] for r in rows}


def test_rows_read_at_every_step_lie_in_few_parts(spark):
    rows = spark.range(0, 1000, 1, 40)
    for most, parts in ((lr.PART, 1), (100, 11)):
        held = lr.in_large_parts(rows, most)
        assert held.rdd.getNumPartitions() == parts and held.count() == 1000


def test_oversampling_balances_and_interpolates(spark):
    # made-up feature rows: label 0 has 6 rows, label 1 has 2, label 2 has 1
    pts = [("a%d" % i, 0, [float(i), 0.0]) for i in range(6)] + [("b0", 1, [0.0, 5.0]), ("b1", 1, [2.0, 5.0]),
                                                               ("c0", 2, [9.0, 9.0])]
    df = spark.createDataFrame(pts, "k string, lab int, x array<double>")
    out = oversample(df, "k", "lab", "x", k=5, seed=3).collect()
    counts = {}
    for r in out:
        counts[r["lab"]] = counts.get(r["lab"], 0) + 1
    assert counts == {0: 6, 1: 6, 2: 6}
    for r in out:
        if r["synthetic"] and r["lab"] == 1:
            assert r["features"][1] == 5.0 and 0.0 <= r["features"][0] <= 2.0
        if r["synthetic"] and r["lab"] == 2:
            assert r["features"] == [9.0, 9.0]
    assert sorted(map(tuple, (r["features"] for r in out))) == sorted(
        map(tuple, (r["features"] for r in oversample(df.repartition(3), "k", "lab", "x", k=5, seed=3).collect())))


def test_temperature_fit_laws(spark, sf001, oof):
    temps = en.temperature_fit(spark, sf001).collect()
    for t in temps:
        assert 0.1 <= t["temperature"] <= 10
        rows = [r for r in oof if r["model"] == t["model"]]

        def nll(T):
            tot = 0.0
            for r in rows:
                logits = [math.log(max(p, 1e-10)) / T for p in r["p"]]
                m = max(logits)
                z = sum(math.exp(v - m) for v in logits)
                tot += -(logits[r["y"]] - m - math.log(z))
            return tot / len(rows)
        assert t["nll"] <= nll(1.0) + 1e-9
        assert abs(t["nll"] - nll(t["temperature"])) < 1e-6


def test_blend_weights_and_tournament(spark, sf001):
    w = en.blend_weight_search(spark, sf001).collect()
    assert abs(sum(r["weight"] for r in w) - 1) <= 0.0003 and all(r["weight"] >= 0 for r in w)
    board = en.champion_tournament(spark, sf001).collect()
    assert [r["strategy"] for r in board] == en.STRATEGIES
    assert sum(r["champion"] for r in board) == 1
    best = max(r["macro_f1"] for r in board)
    assert [r for r in board if r["champion"]][0]["macro_f1"] == best
    simple = [r for r in board if r["strategy"] == "simple_average"][0]["macro_f1"]
    assert w[0]["macro_f1"] >= simple - 1e-12


def test_pca_variances_descend(spark, sf001):
    rows = md.pca_latent_features(spark, sf001).collect()
    n = len(rows)
    var = []
    for i in range(10):
        xs = [r["latent"][i] for r in rows]
        m = sum(xs) / n
        var.append(sum((x - m) ** 2 for x in xs) / n)
    assert all(var[i] >= var[i + 1] - 1e-9 for i in range(9))


def test_bootstrap_uncertainty_bounds(spark, sf001):
    rows = md.bootstrap_uncertainty(spark, sf001, members=4).collect()
    assert rows and all(0 <= r["uncertainty"] <= 0.5 for r in rows)


def test_untrainable_family_gives_uniform_rows(spark):
    df = spark.createDataFrame([("v1",), ("v2",)], "vehicle_id string")
    rows = lr.predict(lr.Uniform(), lr.Uniform().fit(df), df, ["vehicle_id"]).collect()
    assert all(r["p"] == [0.2] * 5 for r in rows)


def test_five_probabilities_without_the_last_label(spark):
    """Training rows made up for the test, none of them labelled 4."""
    df = spark.createDataFrame([(f"v{i}", float(i % 4), [float(i % 4), float(i % 3)]) for i in range(60)], "vehicle_id string, label double, x array<double>")
    df = df.select("vehicle_id", "label", lr.to_vector("x").alias("features"))
    for est in (lr.Forest(trees=5, depth=3), lr.Linear(), lr.Neural(hidden=4, iters=5), lr.Boosted(rounds=2, depth=2)):
        rows = lr.predict(est, est.fit(df), df, ["vehicle_id"]).collect()
        assert all(len(r["p"]) == 5 and abs(sum(r["p"]) - 1) < 1e-9 for r in rows)


def test_every_labelled_vehicle_is_trained_on_in_its_own_fold(spark, sf001):
    folds = {r["vehicle_id"]: r["fold"] for r in md.stratified_folds_of_vehicles(spark, sf001).collect()}
    registry = {r["vehicle_id"] for r in spark.read.parquet(f"{sf001}/vehicles.parquet").select("vehicle_id").collect()}
    assert set(folds) - registry
    for model in md.MODELS:
        assert {r["vehicle_id"]: r["fold"] for r in md.model_oof(spark, sf001, model).collect()} == folds


def test_null_stays_null_between_bounds_and_means_round_to_fewer_places(spark):
    from fleetpulse.functions.columns import clip, mean_half_up
    df = spark.createDataFrame([(None, Decimal("1.2345")), (2.0, Decimal("1.2355"))], "x double, d decimal(8,4)")
    assert [r[0] for r in df.select(clip("x", 0.0, 1.0)).collect()] == [None, 1.0]
    assert df.select(mean_half_up("d", 4, 2)).first()[0] == 1.24
