"""Sensor time-series jobs over the telemetry table of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators import timeseries as tsops
from fleetcast.operators.ranks import numbered_keys
from fleetcast.plans.sqltext import BUCKETS_CTE, CLEAN_CTE, FEATURES_CTE, INSTANT_CTE
from fleetcast.session import run_folder
from fleetcast.sources.tables import FleetTables


def average_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One reading per machine and instant; repeated or conflicting readings averaged."""
    return tsops.average_readings(FleetTables(spark, source_dir).telemetry)


AVERAGE_READINGS_SQL = "WITH" + CLEAN_CTE + """
SELECT datetime, machineID, avg(volt) AS volt, avg(rotate) AS rotate,
       avg(pressure) AS pressure, avg(vibration) AS vibration
FROM clean GROUP BY machineID, datetime"""


def resample_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """3-hour buckets labelled by their end with each field's first non-null value."""
    return tsops.resample_first(FleetTables(spark, source_dir).telemetry)


RESAMPLE_FIRST_SQL = "WITH" + BUCKETS_CTE + """
SELECT bend AS datetime, machineID, volt, rotate, pressure, vibration FROM buckets"""


def densify_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every machine at every bucket end between the fleet's first and last."""
    return tsops.densify_grid(FleetTables(spark, source_dir).telemetry)


_DENSE_CTE = BUCKETS_CTE + """,
bounds AS (SELECT min(bend) AS lo, max(bend) AS hi FROM buckets),
dense AS (
  SELECT g.datetime, m.machineID, b.volt, b.rotate, b.pressure, b.vibration
  FROM (SELECT DISTINCT machineID FROM telemetry) m
  CROSS JOIN (SELECT unnest(generate_series(lo, hi, INTERVAL 3 HOUR)) AS datetime FROM bounds) g
  LEFT JOIN buckets b ON b.machineID = m.machineID AND b.bend = g.datetime)"""

DENSIFY_GRID_SQL = "WITH" + _DENSE_CTE + """
SELECT * FROM dense"""


def forward_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Densified buckets with nulls carried forward from the machine's last value."""
    return tsops.forward_fill(densify_grid(spark, source_dir))


FORWARD_FILL_SQL = "WITH" + _DENSE_CTE + """
SELECT datetime, machineID,
  last_value(volt IGNORE NULLS) OVER w AS volt,
  last_value(rotate IGNORE NULLS) OVER w AS rotate,
  last_value(pressure IGNORE NULLS) OVER w AS pressure,
  last_value(vibration IGNORE NULLS) OVER w AS vibration
FROM dense
WINDOW w AS (PARTITION BY machineID ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def bounded_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Densified buckets with nulls taken from the nearest value at most 7 buckets ahead."""
    return tsops.bounded_backfill(densify_grid(spark, source_dir))


BOUNDED_BACKFILL_SQL = "WITH" + _DENSE_CTE + """
SELECT datetime, machineID,
  first_value(volt IGNORE NULLS) OVER w AS volt,
  first_value(rotate IGNORE NULLS) OVER w AS rotate,
  first_value(pressure IGNORE NULLS) OVER w AS pressure,
  first_value(vibration IGNORE NULLS) OVER w AS vibration
FROM dense
WINDOW w AS (PARTITION BY machineID ORDER BY datetime ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)"""


def unpivot_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sensor's time x machine matrix as one long series, numbered by sensor, machine and time."""
    telemetry = FleetTables(spark, source_dir).telemetry
    machines = numbered_keys(telemetry, "machineID", run_folder(spark, "machine-places"))
    return tsops.numbered_cells(telemetry, machines)


UNPIVOT_READINGS_SQL = "WITH" + _DENSE_CTE + """
SELECT row_number() OVER (ORDER BY field, machineID, datetime) AS position, field, machineID, datetime, value
FROM (SELECT 'volt' AS field, machineID, datetime, volt AS value FROM dense
      UNION ALL SELECT 'rotate', machineID, datetime, rotate FROM dense
      UNION ALL SELECT 'pressure', machineID, datetime, pressure FROM dense
      UNION ALL SELECT 'vibration', machineID, datetime, vibration FROM dense)"""


def telemetry_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 72-hour mean and sample deviation of every sensor per machine, complete windows only."""
    return tsops.telemetry_features(FleetTables(spark, source_dir).telemetry)


TELEMETRY_FEATURES_SQL = "WITH" + FEATURES_CTE + """
SELECT * FROM tf"""


def short_window_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """3-hour mean of every sensor per machine and bucket."""
    return tsops.short_window_mean(FleetTables(spark, source_dir).telemetry)


SHORT_WINDOW_MEAN_SQL = "WITH" + INSTANT_CTE + """
SELECT bend AS datetime, machineID, avg(volt) AS volt_mean_3h, avg(rotate) AS rotate_mean_3h,
       avg(pressure) AS pressure_mean_3h, avg(vibration) AS vibration_mean_3h
FROM inst GROUP BY machineID, bend"""


def rolling_custom(spark: SparkSession, source_dir: str) -> DataFrame:
    """A caller-chosen rolling aggregate: here the 72-hour maximum of each sensor."""
    return tsops.rolling_custom(FleetTables(spark, source_dir).telemetry, "max", F.max)


ROLLING_CUSTOM_SQL = "WITH" + BUCKETS_CTE + """,
rolled AS (
  SELECT bend AS datetime, machineID,
         max(volt) OVER w AS volt_max_72h, max(rotate) OVER w AS rotate_max_72h,
         max(pressure) OVER w AS pressure_max_72h, max(vibration) OVER w AS vibration_max_72h,
         count(volt) OVER w AS n1, count(rotate) OVER w AS n2, count(pressure) OVER w AS n3,
         count(vibration) OVER w AS n4
  FROM buckets
  WINDOW w AS (PARTITION BY machineID ORDER BY bend
               RANGE BETWEEN INTERVAL 69 HOUR PRECEDING AND CURRENT ROW))
SELECT * EXCLUDE (n1, n2, n3, n4) FROM rolled
WHERE n1 = 24 AND n2 = 24 AND n3 = 24 AND n4 = 24"""


def sensor_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Telemetry gaps longer than 3 hours per machine, with their start, end and length in hours."""
    return tsops.sensor_outages(FleetTables(spark, source_dir).raw("telemetry"))


SENSOR_OUTAGES_SQL = """
WITH i AS (SELECT DISTINCT machineID, datetime FROM telemetry),
g AS (SELECT machineID, datetime AS gap_start,
             lead(datetime) OVER (PARTITION BY machineID ORDER BY datetime) AS gap_end FROM i)
SELECT machineID, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 3600000000.0 AS hours
FROM g WHERE gap_end IS NOT NULL AND gap_end - gap_start > INTERVAL 3 HOUR"""
