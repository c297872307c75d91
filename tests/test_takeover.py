import os

import pytest

from fleetpulse.plans.takeover import renamed_source_import
from fleetpulse.sources.schema import VEHICLE_TABLES
from fleetpulse.sources.tables import read_table, table_path

NAMES = {"telemetry_data": {"volt": "battery_voltage", "reading_time": "timestamp"}}


def source(spark, base, out, other):
    for table in VEHICLE_TABLES:
        df = read_table(spark, base, table)
        names = other if table == "telemetry_data" else {}
        df.toDF(*[names.get(c, c) for c in df.columns]).select(*reversed([names.get(c, c) for c in df.columns])).write.parquet(table_path(out, table))


def test_written_tables_hold_the_same_rows(spark, odd, tmp_path):
    source(spark, odd, f"{tmp_path}/in", {"battery_voltage": "volt", "timestamp": "reading_time"})
    counts = renamed_source_import(spark, f"{tmp_path}/in", NAMES, f"{tmp_path}/out")
    assert {r["column_name"]: r["source_column"] for r in counts.collect() if r["column_name"] != r["source_column"]} == {
        "battery_voltage": "volt", "timestamp": "reading_time"}
    for table in VEHICLE_TABLES:
        want, got = read_table(spark, odd, table), read_table(spark, f"{tmp_path}/out", table)
        got = got.select(*want.columns)
        assert got.dtypes == want.dtypes and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize("other,named", [({"battery_voltage": "Battery_Voltage"}, "battery_voltage is missing"),
                                         ({"alternator_voltage": "volt"}, "battery_voltage comes from more than one")])
def test_wrong_names_write_nothing(spark, odd, tmp_path, other, named):
    source(spark, odd, f"{tmp_path}/in", other)
    with pytest.raises(ValueError, match=named):
        renamed_source_import(spark, f"{tmp_path}/in", NAMES, f"{tmp_path}/out")
    assert not os.path.exists(f"{tmp_path}/out")
