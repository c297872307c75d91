import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import risk
from tests.oracle import duck

AS_OF = "2025-03-31"


@pytest.fixture(scope="module")
def changed(spark, sf001, tmp_path_factory):
    """A copy of the tables in which everything known after the date is gone or wrong, and some readings are sent again."""
    out, after = tmp_path_factory.mktemp("changed"), lambda c: F.coalesce(F.to_date(c) > AS_OF, F.lit(False))
    read = lambda t: spark.read.parquet(f"{sf001}/{t}.parquet")
    write = lambda df, t: df.write.parquet(f"{out}/{t}.parquet")
    write(read("vehicles"), "vehicles")
    write(read("fuel_records").filter(~after("refuel_date")), "fuel_records")
    write(read("maintenance_records").filter(~after("service_date")), "maintenance_records")
    faults = read("diagnostic_codes").filter(~after("detected_timestamp"))
    write(faults.withColumn("resolved_timestamp", F.when(~after("resolved_timestamp"), F.col("resolved_timestamp"))), "diagnostic_codes")
    write(read("operational_logs").withColumn("trip_distance_km", F.when(after(F.greatest("trip_start", "trip_end")), 9999)
                                              .otherwise(F.col("trip_distance_km")).cast("decimal(8,2)")), "operational_logs")
    sent = read("telemetry_data").filter(~after("received_at"))
    write(sent.unionByName(sent.filter("telemetry_id % 7 = 0")).repartition(5), "telemetry_data")
    return str(out)


def test_only_what_was_known_counts(spark, sf001, changed, tmp_path):
    first = {r["vehicle_id"]: r["p"] for r in risk.emergency_service_risk(spark, sf001, AS_OF, out_dir=f"{tmp_path}/a").collect()}
    rows = risk.emergency_service_risk(spark, changed, AS_OF, out_dir=f"{tmp_path}/b").collect()
    assert {r["vehicle_id"]: r["p"] for r in rows} == first and not any(r["needed"] for r in rows)
    assert len(first) == spark.read.parquet(f"{sf001}/vehicles.parquet").count() and all(0 <= p <= 1 for p in first.values())
    assert spark.read.parquet(f"{tmp_path}/a/run_log").filter("name = 'auc'").count() == 1


def test_states_at_past_dates_equal_sql(spark, sf001):
    got = {(r["vehicle_id"], r["ago"]): r["x"] for r in risk.states(spark, sf001, AS_OF, 30, 6).collect()}
    first = {c: i for i, c in enumerate(risk.COUNTS)}
    coolant = 2 * len(risk.COUNTS)
    for ago in (0, 5):
        sql = f"""WITH d AS (SELECT DATE '{AS_OF}' - {30 * ago} AS day)
            SELECT vehicle_id,
              (SELECT count(*) FROM diagnostic_codes f, d WHERE f.vehicle_id = v.vehicle_id AND detected_timestamp::date <= day AND detected_timestamp::date > day - 90),
              (SELECT count(*) FROM maintenance_records m, d WHERE m.vehicle_id = v.vehicle_id AND service_date <= day AND service_date > day - 360 AND service_type = 'emergency'),
              (SELECT avg(engine_coolant_temp_celsius) FROM (SELECT DISTINCT * FROM telemetry_data) t, d
               WHERE t.vehicle_id = v.vehicle_id AND received_at::date <= day AND received_at::date > day - 90)
            FROM vehicles v"""
        for vehicle, faults, emergencies, heat in duck(sf001).sql(sql).fetchall():
            x = got[vehicle, ago]
            assert (x[first["faults"]], x[len(risk.COUNTS) + first["emergencies"]]) == (faults, emergencies)
            assert x[coolant] == pytest.approx(-1 if heat is None else float(heat), abs=1e-3)
