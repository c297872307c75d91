import math
import random

from fleetpulse.operators.neighbours import nearest_neighbours


def brute(rows, k, only=None):
    out = {}
    for key, g, x in rows:
        if only is not None and key not in only:
            continue
        cand = sorted((sum((a - b) ** 2 for a, b in zip(x, y)), nk) for nk, h, y in rows if h == g and nk != key)
        out[key] = [nk for _, nk in cand[:k]]
    return out


def made_up_points():
    # made-up points: a wide cloud, a tight cluster, exact duplicates, a lone row and a group smaller than k
    rnd = random.Random(11)
    rows = [("w%03d" % i, 0, [rnd.gauss(0, 10), rnd.gauss(0, 1), rnd.gauss(0, 3)]) for i in range(150)]
    rows += [("t%03d" % i, 1, [rnd.gauss(5, 0.01), 0.0, rnd.gauss(0, 0.01)]) for i in range(60)]
    rows += [("d%03d" % i, 1, [1.0, 2.0, 3.0]) for i in range(8)]
    rows += [("lone", 2, [0.0, 0.0, 0.0])]
    rows += [("s%d" % i, 3, [float(i), -float(i), 0.5]) for i in range(3)]
    rows += [("g%02d" % i, 4, [float(i % 4), float(i // 4), 0.0]) for i in range(16)]
    return rows


def test_neighbours_match_brute_force(spark):
    rows = made_up_points()
    df = spark.createDataFrame(rows, "k string, g int, x array<double>").repartition(5)
    got = {r["k"]: [n["key"] for n in r["neighbours"]] for r in nearest_neighbours(df, "k", "g", "x", 5).collect()}
    assert got == brute(rows, 5)


def test_neighbours_for_queries_only_and_ranked(spark):
    rows = made_up_points()
    df = spark.createDataFrame(rows, "k string, g int, x array<double>")
    only = {"w000", "w017", "t005", "d003", "lone", "s1", "g05"}
    qs = spark.createDataFrame([(q,) for q in sorted(only)], "k string")
    res = nearest_neighbours(df, "k", "g", "x", 3, queries=qs, seed=4).collect()
    assert {r["k"] for r in res} == only
    want = brute(rows, 3, only)
    for r in res:
        nb = r["neighbours"]
        assert [n["key"] for n in nb] == want[r["k"]]
        assert [n["rank"] for n in nb] == list(range(1, len(nb) + 1))
        x = dict((kk, xx) for kk, _, xx in rows)[r["k"]]
        for n in nb:
            assert math.isclose(n["sq_dist"], sum((a - b) ** 2 for a, b in zip(x, n["vec"])), abs_tol=1e-12)


def test_rows_without_a_distance_sit_out(spark):
    # made-up rows: one with NaN, one with a null coordinate, among ordinary ones
    rows = [("a", 0, [0.0, 0.0]), ("b", 0, [1.0, 0.0]), ("c", 0, [0.0, 2.0]),
            ("n", 0, [float("nan"), 0.0]), ("z", 0, [None, 1.0]), ("u", None, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "k string, g int, x array<double>")
    qs = spark.createDataFrame([("a",), ("n",), ("z",), ("u",)], "k string")
    got = {r["k"]: [n["key"] for n in r["neighbours"]] for r in nearest_neighbours(df, "k", "g", "x", 5, queries=qs).collect()}
    assert got == {"a": ["b", "c"], "n": [], "z": [], "u": []}


def test_a_vector_copied_over_many_rows(spark):
    # made-up rows: a third of the group is one vector copied, next to a tight cluster and a wide cloud
    rnd = random.Random(5)
    rows = [("h%04d" % i, 0, [0.5, -0.5]) for i in range(120)]
    rows += [("t%03d" % i, 0, [0.5 + rnd.gauss(0, 1e-6), -0.5 + rnd.gauss(0, 1e-6)]) for i in range(60)]
    rows += [("w%03d" % i, 0, [rnd.gauss(0, 50), rnd.gauss(0, 50)]) for i in range(180)]
    df = spark.createDataFrame(rows, "k string, g int, x array<double>").repartition(6)
    got = {r["k"]: [n["key"] for n in r["neighbours"]] for r in nearest_neighbours(df, "k", "g", "x", 5).collect()}
    assert got == brute(rows, 5)
