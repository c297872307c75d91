import pytest

from fleetpulse.plans import reports as rp
from tests.oracle import assert_same, duck

CASES = [
    (rp.service_type_distribution, rp.SERVICE_TYPE_DISTRIBUTION_SQL, ["service_type"]),
    (rp.severity_distribution, rp.SEVERITY_DISTRIBUTION_SQL, ["severity"]),
    (rp.pre_service_score_summary, rp.PRE_SERVICE_SCORE_SUMMARY_SQL, []),
    (rp.top_fault_codes, rp.TOP_FAULT_CODES_SQL, ["rank"]),
    (rp.system_affected_counts, rp.SYSTEM_AFFECTED_COUNTS_SQL, ["system_affected"]),
    (rp.fault_resolution_split, rp.FAULT_RESOLUTION_SPLIT_SQL, []),
    (rp.service_cost_by_type, rp.SERVICE_COST_BY_TYPE_SQL, ["service_type"]),
    (rp.distinct_vehicle_counts, rp.DISTINCT_VEHICLE_COUNTS_SQL, ["table_name"]),
    (rp.table_row_counts, rp.TABLE_ROW_COUNTS_SQL, ["table_name"]),
    (rp.column_null_audit, rp.COLUMN_NULL_AUDIT_SQL, ["table_name", "column_name"]),
    (rp.parts_reorder_list, rp.PARTS_REORDER_LIST_SQL, ["part_id"]),
    (rp.parts_by_vehicle_type, rp.PARTS_BY_VEHICLE_TYPE_SQL, ["vehicle_type"]),
    (rp.enum_domain_violations, rp.ENUM_DOMAIN_VIOLATIONS_SQL, ["table_name", "column_name", "value"]),
    (rp.orphan_fact_rows, rp.ORPHAN_FACT_ROWS_SQL, ["table_name"]),
    (rp.database_snapshot_export, rp.DATABASE_SNAPSHOT_EXPORT_SQL, ["table_name"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql, key):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), duck(base), sql, key, tol=1e-9)


def test_required_columns_all_present(spark, sf001):
    rows = rp.required_column_check(spark, sf001).collect()
    assert len(rows) == sum(len(c) for c in rp.TABLE_COLUMNS.values())
    assert all(r["present"] and r["type_ok"] for r in rows)


def test_required_columns_flag_missing_and_mistyped(spark, sf001, tmp_path):
    import shutil
    base = str(tmp_path)
    for t in rp.SOURCE_TABLES:
        shutil.copytree(f"{sf001}/{t}.parquet", f"{base}/{t}.parquet") if __import__("os").path.isdir(
            f"{sf001}/{t}.parquet") else shutil.copy(f"{sf001}/{t}.parquet", f"{base}/{t}.parquet")
    p = spark.read.parquet(f"{sf001}/personnel.parquet").drop("phone").withColumn("user_id", __import__(
        "pyspark.sql.functions", fromlist=["col"]).col("user_id").cast("string"))
    p.write.mode("overwrite").parquet(f"{base}/personnel_new.parquet")
    __import__("os").remove(f"{base}/personnel.parquet") if not __import__("os").path.isdir(
        f"{base}/personnel.parquet") else shutil.rmtree(f"{base}/personnel.parquet")
    __import__("os").rename(f"{base}/personnel_new.parquet", f"{base}/personnel.parquet")
    got = {(r["column_name"]): (r["present"], r["type_ok"])
           for r in rp.required_column_check(spark, base).filter("table_name = 'personnel'").collect()}
    assert got["phone"] == (False, False)
    assert got["user_id"] == (True, False)
    assert got["username"] == (True, True)
