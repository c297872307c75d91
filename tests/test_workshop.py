import pytest

from fleetpulse.plans import workshop as ws
from tests.oracle import assert_same, duck

CASES = [
    (ws.fleet_health_trend, ws.FLEET_HEALTH_TREND_SQL, ["vehicle_id", "assessment_date"]),
    (ws.parts_demand_forecast, ws.PARTS_DEMAND_FORECAST_SQL, ["category", "month"]),
    (ws.fault_service_response, ws.FAULT_SERVICE_RESPONSE_SQL, ["dtc_id", "maintenance_id"]),
    (ws.maintenance_priority_queue, ws.MAINTENANCE_PRIORITY_QUEUE_SQL, ["vehicle_id", "priority"]),
    (ws.service_due_forecast, ws.SERVICE_DUE_FORECAST_SQL, ["vehicle_id"]),
    (ws.scoring_run_summary, ws.SCORING_RUN_SUMMARY_SQL, ["assessment_date"]),
    (ws.fleet_data_cleaning, ws.FLEET_DATA_CLEANING_SQL, ["table_name"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql, key):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), duck(base), sql, key, tol=1e-9)


def test_cleaning_twice_sets_nothing_more_aside(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = {r["table_name"]: r for r in ws.fleet_data_cleaning(spark, sf001, out).collect()}
    again = {r["table_name"]: r for r in ws.fleet_data_cleaning(spark, sf001, out).collect()}
    assert first == again
    for table, counts in first.items():
        clean, bad = (spark.read.parquet(f"{out}/{k}/{table}") for k in ("clean", "quarantine"))
        assert (clean.count(), bad.count()) == (counts["clean_rows"], counts["quarantined_rows"])
        assert bad.drop("reasons").columns == clean.columns
    assert spark.read.parquet(f"{out}/clean/telemetry_data").groupBy("telemetry_id").count().filter("count > 1").count() == 0


def test_scoring_log_keeps_earlier_entries(spark, sf001, tmp_path):
    log = f"{tmp_path}/log"
    rows = ws.scoring_run_summary(spark, sf001, log).count()
    assert ws.scoring_run_summary(spark, sf001, log).count() == rows
    kept = spark.read.parquet(log)
    assert kept.count() == 2 * rows and kept.select("run_id").distinct().count() == 2
