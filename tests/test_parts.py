import math

import pytest

from fleetpulse.plans.parts import part_lives, wear_fit, wear_parameter_fit
from tests.oracle import duck

LIVES_SQL = """
WITH p AS (SELECT DISTINCT vehicle_id, category, odometer_at_service AS km
           FROM (SELECT *, unnest(parts_replaced) AS part_number FROM maintenance_records) JOIN spare_parts_inventory USING (part_number)
           WHERE odometer_at_service IS NOT NULL),
o AS (SELECT vehicle_id, max(km) AS reached FROM (SELECT vehicle_id, odometer_at_service AS km FROM maintenance_records
      UNION ALL SELECT vehicle_id, odometer_km FROM telemetry_data) GROUP BY 1),
n AS (SELECT a.*, (SELECT min(km) FROM p b WHERE b.vehicle_id = a.vehicle_id AND b.category = a.category AND b.km > a.km) AS following FROM p a)
SELECT category, CAST(coalesce(following, reached) - km AS DOUBLE) AS km, following IS NOT NULL AS ended
FROM n JOIN o USING (vehicle_id) WHERE coalesce(following, reached) > km
"""


def likelihood(lives, scale, shape):
    return sum((math.log(shape / scale) + (shape - 1) * math.log(km / scale) if ended else 0) - (km / scale) ** shape for km, ended in lives)


def test_fit_is_the_likeliest(spark, sf001):
    lives = duck(sf001).sql(LIVES_SQL).fetchall()
    assert sorted(map(tuple, part_lives(spark, sf001).collect())) == sorted(lives)
    for fit in wear_parameter_fit(spark, sf001).collect():
        own = [(km, ended) for c, km, ended in lives if c == fit["category"]]
        assert (fit["completed"], fit["unfinished"]) == (sum(e for _, e in own), sum(not e for _, e in own))
        best = likelihood(own, fit["scale"], fit["shape"])
        for a, b in ((1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999)):
            assert likelihood(own, fit["scale"] * a, fit["shape"] * b) < best


def test_fit_of_few_lives(spark):
    rows = [("one life", 10.0, True), ("none ended", 5.0, False), ("equal", 7.0, True), ("equal", 7.0, True),
            ("two", 1.0, True), ("two", 3.0, True), ("doubled", 2.0, True), ("doubled", 6.0, True)]
    fits = {r["category"]: r for r in wear_fit(spark.createDataFrame(rows, "category string, km double, ended boolean")).collect()}
    assert all(fits[c]["scale"] is None and fits[c]["shape"] is None for c in ("one life", "none ended", "equal"))
    assert fits["doubled"]["shape"] == pytest.approx(fits["two"]["shape"]) and fits["doubled"]["scale"] == pytest.approx(2 * fits["two"]["scale"])
