"""Shared fragments of the equivalent SQL (DuckDB dialect) that states what jobs return.

Each job module keeps its full statement beside its code as a constant
named for what it computes; the fragments here are the common steps:
cleaned readings, per-instant averages, 3-hour buckets and the feature grid.
"""

FOLD = "lower(replace(trim({c}), ' ', ''))"


def fold(c: str) -> str:
    """SQL for category text trimmed, lower-cased and with spaces removed."""
    return FOLD.format(c=c)


CLEAN_CTE = """
clean AS (
  SELECT machineID, datetime,
         CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
         CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
         CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry)"""

INSTANT_CTE = CLEAN_CTE + """,
inst AS (
  SELECT machineID, datetime, avg(volt) AS volt, avg(rotate) AS rotate,
         avg(pressure) AS pressure, avg(vibration) AS vibration,
         time_bucket(INTERVAL 3 HOUR, datetime) + INTERVAL 3 HOUR AS bend
  FROM clean GROUP BY machineID, datetime)"""

BUCKETS_CTE = INSTANT_CTE + """,
buckets AS (
  SELECT machineID, bend,
         arg_min(volt, datetime) FILTER (WHERE volt IS NOT NULL) AS volt,
         arg_min(rotate, datetime) FILTER (WHERE rotate IS NOT NULL) AS rotate,
         arg_min(pressure, datetime) FILTER (WHERE pressure IS NOT NULL) AS pressure,
         arg_min(vibration, datetime) FILTER (WHERE vibration IS NOT NULL) AS vibration
  FROM inst GROUP BY machineID, bend)"""

FEATURES_CTE = BUCKETS_CTE + """,
rolled AS (
  SELECT bend AS datetime, machineID,
         avg(volt) OVER w AS volt_mean_72h, avg(rotate) OVER w AS rotate_mean_72h,
         avg(pressure) OVER w AS pressure_mean_72h, avg(vibration) OVER w AS vibration_mean_72h,
         stddev_samp(volt) OVER w AS volt_sd_72h, stddev_samp(rotate) OVER w AS rotate_sd_72h,
         stddev_samp(pressure) OVER w AS pressure_sd_72h, stddev_samp(vibration) OVER w AS vibration_sd_72h,
         count(volt) OVER w AS n1, count(rotate) OVER w AS n2, count(pressure) OVER w AS n3,
         count(vibration) OVER w AS n4
  FROM buckets
  WINDOW w AS (PARTITION BY machineID ORDER BY bend
               RANGE BETWEEN INTERVAL 69 HOUR PRECEDING AND CURRENT ROW)),
tf AS (
  SELECT * EXCLUDE (n1, n2, n3, n4) FROM rolled
  WHERE n1 = 24 AND n2 = 24 AND n3 = 24 AND n4 = 24)"""

GRID_CTE = """
bounds AS (
  SELECT min(time_bucket(INTERVAL 3 HOUR, datetime) + INTERVAL 3 HOUR) AS lo,
         max(time_bucket(INTERVAL 3 HOUR, datetime) + INTERVAL 3 HOUR) AS hi
  FROM telemetry),
grid AS (
  SELECT m.machineID, g.datetime
  FROM (SELECT DISTINCT machineID FROM telemetry) m,
       (SELECT unnest(generate_series(lo, hi, INTERVAL 3 HOUR)) AS datetime FROM bounds) g)"""
