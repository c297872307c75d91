import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from fleetpulse.operators import trees

GROWTH = trees.Growth(classes=3, rounds=12, depth=3, step=0.3, row_share=0.8, feature_share=0.9, least_gain=0.0, least_weight=1.0,
                      penalty=0.0, shrink=1.0, bins=16, seed=4)


@pytest.fixture(scope="module")
def rows():
    # Made-up rows: the label follows the first two features, the third is noise and the fourth constant.
    rng = random.Random(3)
    out = []
    for _ in range(600):
        x = [rng.gauss(0, 1), rng.uniform(-1, 1), rng.random(), 7.0]
        out.append(((x[0] > 0) + (x[0] > 0 and x[1] > 0), x))
    return out


@pytest.fixture(scope="module")
def table(spark, rows):
    df = spark.createDataFrame(rows, "label int, x array<double>").repartition(4)
    return df.select("label", "x", array_to_vector("x").alias("features")).cache()


def test_trees_learn_and_do_not_depend_on_how_rows_are_dealt(table):
    model = trees.fit(table, GROWTH)
    scored = model.transform(table).select("label", "scores").collect()
    assert np.mean([np.argmax(r["scores"]) == r["label"] for r in scored]) > 0.95
    again = trees.fit(table.repartition(7), GROWTH)
    assert (again.feature == model.feature).all() and (again.value == model.value).all()
    blocks = trees.fit(table, GROWTH, block=150)
    assert (blocks.feature == model.feature).all() and np.allclose(blocks.value, model.value, atol=1e-9)


def test_blocks_of_rows_give_exactly_the_same_trees(table):
    model, blocks = trees.fit(table, GROWTH), trees.fit(table, GROWTH, block=150)
    assert (blocks.feature == model.feature).all() and (blocks.value == model.value).all()


def test_fewer_numbers_are_counted_than_there_are_rows_features_and_levels(monkeypatch):
    rng = np.random.default_rng(2)
    bins, label = rng.integers(0, 4, (6000, 8)).astype(np.uint8), rng.integers(0, 3, 6000).astype(np.int8)   # made-up rows
    g = trees.Growth(**{**GROWTH.__dict__, "rounds": 2, "depth": 4, "row_share": 1.0, "bins": 4})
    together = trees.joined([4] * 8, 16)
    block = trees.Block(bins, together, trees.codes_of(bins, together), label, np.arange(6000, dtype=np.uint64), np.zeros((3, 6000)), 2.0 ** -39)
    counted, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *rest: (counted.append(len(x)), count(x, *rest))[1])
    grown = trees.grown_in_task(block, g)
    assert (grown[0].feature >= 0).sum() > 30
    assert sum(counted) < 2 * g.rounds * g.depth * 3 * bins.size / 3


def test_contributions_add_up_to_the_score(table, rows):
    model = trees.fit(table, GROWTH)
    x = np.array([x for _, x in rows])
    parts = model.contributions(x)
    assert np.allclose(parts.sum(2) + model.constant, model.followed(x), atol=1e-9)
    assert (parts[:, :, 3] == 0).all() and np.abs(parts[:, :, 0]).mean() > 5 * np.abs(parts[:, :, 2]).mean()
    for r in model.explained(table).collect()[:20]:
        assert np.allclose(r["contributions"], model.contributions(np.array([r["x"]]))[0])


def test_saved_trees_score_alike(table, rows, tmp_path):
    model = trees.fit(table, GROWTH)
    model.save(f"{tmp_path}/m")
    x = np.array([x for _, x in rows])
    assert (trees.BoostedTrees.load(f"{tmp_path}/m").followed(x) == model.followed(x)).all()


def test_first_split_equals_a_search_of_all_cuts(table, rows):
    g = trees.Growth(**{**GROWTH.__dict__, "rounds": 1, "depth": 1, "row_share": 1.0, "feature_share": 1.0})
    model = trees.fit(table, g)
    x, y = np.array([x for _, x in rows]), np.array([y for y, _ in rows])
    for cls in range(3):
        slope = 1 / 3 - (y == cls)

        def worth(rows):
            return slope[rows].sum() ** 2 / (4 / 9 * rows.sum() + 1)

        got = x[:, model.feature[0, cls, 0]] <= model.threshold[0, cls, 0]
        most = max(worth(x[:, f] <= c) + worth(x[:, f] > c) for f in range(3) for c in np.quantile(x[:, f], np.arange(1, 16) / 16, method="inverted_cdf"))
        assert np.isclose(worth(got) + worth(~got), most)


def test_no_rows_and_one_class(spark):
    empty = spark.createDataFrame([], "label int, x array<double>").select("label", array_to_vector("x").alias("features"))
    assert trees.fit(empty, GROWTH).followed(np.zeros((2, 1))).shape == (2, 3)
    one = spark.createDataFrame([(1, [1.0]), (1, [2.0])], "label int, x array<double>").select("label", array_to_vector("x").alias("features"))
    assert trees.fit(one, GROWTH).followed(np.zeros((2, 1))).argmax(1).tolist() == [1, 1]


def test_joined_sums_are_taken_apart_by_feature():
    sums = np.arange(2 * 3 * 24, dtype=float).reshape(2, 3, 24)   # made-up sums of two kinds for three nodes
    out = np.zeros((2, 4, 3, 5))
    trees.apart(sums, [3, 0, 2], [2, 3, 4], out)
    cells = sums.reshape(2, 3, 2, 3, 4)
    assert (out[:, 3, :, :2] == cells.sum((3, 4))).all() and (out[:, 0, :, :3] == cells.sum((2, 4))).all()
    assert (out[:, 2, :, :4] == cells.sum((2, 3))).all() and not out[:, 1].any()
