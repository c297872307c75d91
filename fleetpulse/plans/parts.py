"""Spare parts: what waiting faults will need, and how long parts of each category last."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.plans.workshop import FAULT_SERVICE_RESPONSE_SQL, answered_faults
from fleetpulse.session import cut
from fleetpulse.sources.tables import read_table

#: Shapes between which the likeliest one is searched, shapes tried in one pass over the lives, and passes.
SHAPES, TRIED, PASSES = (1e-3, 1e6), 32, 7


def replaced_parts(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """One row per part that a service replaced: ``columns`` of its record and the part's ``category``."""
    parts = read_table(spark, base, "spare_parts_inventory", ["part_number", "category"]).distinct()
    services = read_table(spark, base, "maintenance_records", [*columns, "parts_replaced"])
    return services.select(*columns, F.explode("parts_replaced").alias("part_number")).join(parts, "part_number").drop("part_number")


def open_fault_parts_demand(spark: SparkSession, base: str) -> DataFrame:
    """Parts that faults still waiting for a service will need, by what earlier faults of their code needed, against stock."""
    faults = answered_faults(spark, base, ["code", "is_active"]).select(
        F.upper(F.trim("code")).alias("code"), "is_active", "s.maintenance_id")
    answered = faults.filter("maintenance_id is not null").groupBy("code", "maintenance_id").agg(F.count("*").alias("faults"))
    used = replaced_parts(spark, base, ["maintenance_id"]).groupBy("maintenance_id", "category").agg(F.count("*").alias("parts"))
    by_code = answered.join(used, "maintenance_id").groupBy("code", "category").agg(F.sum(F.col("faults") * F.col("parts")).alias("parts"))
    codes = faults.groupBy("code").agg(F.count("maintenance_id").alias("answered"),
                                       F.count_if(F.col("maintenance_id").isNull() & F.col("is_active")).alias("waiting"))
    expected = by_code.join(codes, "code").groupBy("category").agg(F.sum(F.col("waiting") * F.col("parts") / F.col("answered")).alias("expected"))
    stock = read_table(spark, base, "spare_parts_inventory", ["category", "stock_quantity"]).groupBy("category").agg(
        F.sum(F.col("stock_quantity").cast("long")).alias("stock"))
    need = F.coalesce("expected", F.lit(0.0))
    return stock.join(expected, "category", "left").select(
        "category", need.alias("expected_parts"), "stock", F.greatest(need - F.col("stock"), F.lit(0.0)).alias("missing"))


def part_lives(spark: SparkSession, base: str) -> DataFrame:
    """Kilometres between replacements of a category in a vehicle (``ended``), and since the last one."""
    fitted = (replaced_parts(spark, base, ["vehicle_id", "odometer_at_service"]).filter("odometer_at_service is not null")
              .select("vehicle_id", "category", F.col("odometer_at_service").alias("km")).distinct())
    seen = [read_table(spark, base, t, ["vehicle_id", c]).groupBy("vehicle_id").agg(F.max(c).alias("reached"))
            for t, c in (("maintenance_records", "odometer_at_service"), ("telemetry_data", "odometer_km"))]
    reached = seen[0].unionByName(seen[1]).groupBy("vehicle_id").agg(F.max("reached").alias("reached"))
    following = F.lead("km").over(Window.partitionBy("vehicle_id", "category").orderBy("km"))
    return (fitted.withColumn("following", following).join(reached, "vehicle_id")
            .select("category", (F.coalesce("following", "reached") - F.col("km")).cast("double").alias("km"), F.col("following").isNotNull().alias("ended"))
            .filter("km > 0"))


def wear_fit(lives: DataFrame) -> DataFrame:
    """Likeliest Weibull ``scale`` and ``shape`` per category of lives, those that haven't ended included.

    The slope of the likelihood falls as the shape grows, so the best shape lies
    where it changes sign.  Each pass over the lives tries many shapes at once
    for every category and keeps the interval with the change.
    """
    lives = cut(lives)
    longest = lives.groupBy("category").agg(F.max("km").alias("longest"))
    logs = cut(lives.join(F.broadcast(longest), "category").select("category", "ended", "longest", F.log(F.col("km") / F.col("longest")).alias("x")))
    low, high = F.lit(math.log(SHAPES[0])), F.lit(math.log(SHAPES[1]))
    found = logs.groupBy("category", "longest").agg(
        F.count_if("ended").alias("completed"), F.count_if(~F.col("ended")).alias("unfinished"),
        F.avg(F.when(F.col("ended"), F.col("x"))).alias("mean")).select("*", low.alias("low"), high.alias("high"))
    known = found.columns
    at = lambda i: F.col("low") + (F.col("high") - F.col("low")) * i / (TRIED + 1)
    for _ in range(PASSES):
        tried = (logs.select("category", "x").join(F.broadcast(found), "category")
                 .select(*known, "x", F.explode(F.sequence(F.lit(1), F.lit(TRIED))).alias("i"))
                 .withColumn("weight", F.exp(F.exp(at(F.col("i"))) * F.col("x"))))
        slopes = tried.groupBy(*known, "i").agg((F.sum(F.col("weight") * F.col("x")) / F.sum("weight")).alias("pull"))
        below = slopes.groupBy(*known).agg(F.count_if(F.exp(-at(F.col("i"))) + F.col("mean") > F.col("pull")).alias("below"))
        found = cut(below.select(*known[:-2], at(F.col("below")).alias("low"), at(F.col("below") + 1).alias("high")))
    shape = F.exp((F.col("low") + F.col("high")) / 2)
    fits = F.col("mean") < 0
    total = (logs.select("category", "x").join(F.broadcast(found), "category").groupBy(*found.columns)
             .agg(F.sum(F.exp(shape * F.col("x"))).alias("total")))
    return total.select("category", "completed", "unfinished",
                        F.when(fits, F.col("longest") * F.pow(F.col("total") / F.col("completed"), 1 / shape)).alias("scale"),
                        F.when(fits, shape).alias("shape"))


def wear_parameter_fit(spark: SparkSession, base: str) -> DataFrame:
    """Wear-out scale (km) and shape of every part category, from the fleet's own replacements."""
    categories = read_table(spark, base, "spare_parts_inventory", ["category"]).distinct()
    return categories.join(wear_fit(part_lives(spark, base)), "category", "left").fillna(0, ["completed", "unfinished"])


# ---- the same results in SQL -------------------------------------------------------------------------------

OPEN_FAULT_PARTS_DEMAND_SQL = f"""
WITH r AS ({FAULT_SERVICE_RESPONSE_SQL}),
f AS (SELECT upper(trim(code)) AS code, r.maintenance_id, is_active FROM diagnostic_codes JOIN r USING (dtc_id)),
c AS (SELECT category, sum(stock_quantity) AS stock FROM spare_parts_inventory GROUP BY 1),
p AS (SELECT maintenance_id, category FROM (SELECT maintenance_id, unnest(parts_replaced) AS part_number FROM maintenance_records)
      JOIN (SELECT DISTINCT part_number, category FROM spare_parts_inventory) USING (part_number)),
n AS (SELECT code, c.category, (SELECT count(*) FROM f a JOIN p USING (maintenance_id) WHERE a.code = k.code AND p.category = c.category)
             / (SELECT count(*) FROM f a WHERE a.code = k.code AND a.maintenance_id IS NOT NULL) AS need
      FROM (SELECT DISTINCT code FROM f WHERE maintenance_id IS NOT NULL) k CROSS JOIN c),
e AS (SELECT n.category, sum(need) AS parts FROM f JOIN n USING (code) WHERE f.maintenance_id IS NULL AND is_active GROUP BY 1)
SELECT category, coalesce(parts, 0) AS expected_parts, stock, greatest(coalesce(parts, 0) - stock, 0) AS missing FROM c LEFT JOIN e USING (category)
"""
