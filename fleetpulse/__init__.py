"""fleetpulse: fleet health analytics as Spark DataFrame jobs.

Turns operational tables of a monitored fleet (sensor readings, service
records, fault codes, trips, refuelling) into per-vehicle features, service
labels, cross-validated class probabilities, calibrated blends and one health
row per vehicle and day.  Every operator is a DataFrame -> DataFrame function
with explicit column names, thresholds and an ``as_of`` date.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
