import time

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import features as fx
from tests.oracle import assert_same, duck

CASES = [
    (fx.telemetry_vehicle_stats, fx.TELEMETRY_VEHICLE_STATS_SQL, ["vehicle_id"]),
    (fx.telemetry_percentiles, fx.TELEMETRY_PERCENTILES_SQL, ["vehicle_id"]),
    (fx.trailing_window_stats, fx.TRAILING_WINDOW_STATS_SQL, ["vehicle_id"]),
    (fx.weekly_fuel_slope, fx.WEEKLY_FUEL_SLOPE_SQL, ["vehicle_id"]),
    (fx.fuel_efficiency_features, fx.FUEL_EFFICIENCY_FEATURES_SQL, ["vehicle_id"]),
    (fx.operations_features, fx.OPERATIONS_FEATURES_SQL, ["vehicle_id"]),
    (fx.fault_severity_counts, fx.FAULT_SEVERITY_COUNTS_SQL, ["vehicle_id"]),
    (fx.vehicle_profile_features, fx.VEHICLE_PROFILE_FEATURES_SQL, ["vehicle_id"]),
    (fx.last_n_readings, fx.LAST_N_READINGS_SQL, ["vehicle_id"]),
    (fx.sequence_summary_features, fx.SEQUENCE_SUMMARY_FEATURES_SQL, ["vehicle_id", "channel"]),
    (fx.sensor_out_of_range, fx.SENSOR_OUT_OF_RANGE_SQL, ["vehicle_id"]),
    (fx.component_failure_probability, fx.COMPONENT_FAILURE_PROBABILITY_SQL, ["vehicle_id", "category"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql, key):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), duck(base), sql, key, tol=1e-7)


def test_long_sequences_are_summarised_in_one_go(spark):
    # Made-up readings 0, 1, 2, ...: work in proportion to their square would take minutes.
    n = 20_000
    seqs = spark.range(1).select(F.lit("v").alias("vehicle_id"), F.lit(n).alias("n_real"), F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.array(i.cast("double"))).alias("seq"))
    start = time.monotonic()
    row = fx.sequence_summary_of(seqs, ["made_up"]).first()
    assert time.monotonic() - start < 20
    assert (row["mean"], row["delta"]) == ((n - 1) / 2, n - 1) and row["slope"] == pytest.approx(1)
