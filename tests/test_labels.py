import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.labels import global_position, quintile_label, running_totals, trailing_count
from fleetpulse.plans import labels as lb
from tests.oracle import assert_same, duck

CASES = [
    (lb.decayed_fault_score, lb.DECAYED_FAULT_SCORE_SQL, ["vehicle_id"]),
    (lb.recent_corrective_count, lb.RECENT_CORRECTIVE_COUNT_SQL, ["maintenance_id"]),
    (lb.record_health_score, lb.RECORD_HEALTH_SCORE_SQL, ["maintenance_id"]),
    (lb.service_status_labels, lb.SERVICE_STATUS_LABELS_SQL, ["maintenance_id"]),
    (lb.latest_vehicle_label, lb.LATEST_VEHICLE_LABEL_SQL, ["vehicle_id"]),
    (lb.class_anchors, lb.CLASS_ANCHORS_SQL, ["class_idx"]),
    (lb.label_balance_check, lb.LABEL_BALANCE_CHECK_SQL, ["vehicle_status"]),
    (lb.label_verification_report, lb.LABEL_VERIFICATION_REPORT_SQL, ["vehicle_status"]),
    (lb.status_action_mapping, lb.STATUS_ACTION_MAPPING_SQL, ["vehicle_id"]),
    (lb.vehicle_type_status_counts, lb.VEHICLE_TYPE_STATUS_COUNTS_SQL, ["vehicle_type", "vehicle_status"]),
    (lb.maintenance_label_merge, lb.MAINTENANCE_LABEL_MERGE_SQL, ["maintenance_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql, key):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), duck(base), sql, key, tol=1e-9)


def test_quintile_sizes_of_seven(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(7)], "id int, s double")
    p = global_position(df.repartition(3), ["s", "id"], out="i", total="n")
    got = p.withColumn("lab", quintile_label("i", "n", ["A", "B", "C", "D", "E"])).groupBy("lab").count()
    sizes = {r["lab"]: r["count"] for r in got.collect()}
    assert sizes == {"A": 2, "B": 1, "C": 2, "D": 1, "E": 1}


def test_global_position_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    p = global_position(df.repartition(7), ["k", "id"], out="i", total="n").collect()
    ordered = sorted(p, key=lambda r: (r["k"], r["id"]))
    assert [r["i"] for r in ordered] == list(range(5000))
    assert {r["n"] for r in p} == {5000}


def test_global_position_within_groups(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id"))
    p = global_position(df.repartition(5), ["id"], group="g", out="i", total="n").collect()
    for g in range(3):
        rows = sorted((r for r in p if r["g"] == g), key=lambda r: r["id"])
        assert [r["i"] for r in rows] == list(range(len(rows)))


def test_recency_bounds(spark):
    d = dt.date(2024, 6, 30)
    rows = [(1, "V", d, "corrective"), (2, "V", d - dt.timedelta(days=180), "corrective"),
            (3, "V", d - dt.timedelta(days=181), "corrective"), (4, "V", d, None), (5, "W", d, "preventive")]
    df = spark.createDataFrame(rows, "id int, v string, d date, t string")
    got = {r["id"]: r["recent"] for r in trailing_count(df, "v", "d", F.col("t") == "corrective", 180).collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 2, 5: 0}


def test_running_totals_match_python_over_many_partitions(spark):
    # made-up rows: group 0 holds most of them, spread over several sorted partitions
    rows = [(0 if i % 4 else 1 + i % 3, i, (i * 37) % 11) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, o int, v int").repartition(7)
    got = {(r["g"], r["o"]): r["v_cum"] for r in running_totals(df, "g", ["o"], ["v"]).collect()}
    want, acc = {}, {}
    for g, o, v in sorted(rows):
        acc[g] = acc.get(g, 0) + v
        want[(g, o)] = acc[g]
    assert got == want
