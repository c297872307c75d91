import pytest

from fleetpulse.plans import audits, parts, sensors
from tests.oracle import assert_same, duck

CASES = [
    (audits.fleet_readiness_history, audits.FLEET_READINESS_HISTORY_SQL, ["base", "date"]),
    (audits.fuel_reconciliation, audits.FUEL_RECONCILIATION_SQL, ["vehicle_id"]),
    (audits.service_timing_audit, audits.SERVICE_TIMING_AUDIT_SQL, ["maintenance_id"]),
    (audits.health_score_backtest, audits.HEALTH_SCORE_BACKTEST_SQL, ["model_version"]),
    (parts.open_fault_parts_demand, parts.OPEN_FAULT_PARTS_DEMAND_SQL, ["category"]),
    (sensors.sensor_drift_report, sensors.SENSOR_DRIFT_REPORT_SQL, ["sensor", "month"]),
    (sensors.fault_precursor_signals, sensors.FAULT_PRECURSOR_SIGNALS_SQL, ["code", "sensor"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql, key):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), duck(base), sql, key, tol=1e-7)
