"""Event-log jobs: indicators, alignment to the timeline, rolling counts, recency, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast import schemas as S
from fleetcast.operators import events as evops
from fleetcast.operators import timeseries as tsops
from fleetcast.plans.sqltext import FEATURES_CTE, GRID_CTE, fold
from fleetcast.sources.tables import FleetTables


def event_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """One 0/1 column per error type for every logged error."""
    return evops.event_indicators(FleetTables(spark, source_dir).errors)


EVENT_INDICATORS_SQL = f"""
SELECT datetime, machineID,
  {", ".join(f"CAST(coalesce({fold('errorID')} = '{e}', false) AS INTEGER) AS {e}" for e in S.ERROR_TYPES)}
FROM errors"""


def align_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error counts per type at each distinct telemetry instant, 0 where none."""
    t = FleetTables(spark, source_dir)
    return evops.align_errors(t.telemetry, t.errors)


ALIGN_ERRORS_SQL = f"""
WITH tl AS (SELECT DISTINCT machineID, datetime FROM telemetry),
e AS (SELECT machineID, datetime, {fold('errorID')} AS k FROM errors)
SELECT tl.datetime, tl.machineID,
  {", ".join(f"count(e.k) FILTER (WHERE e.k = '{v}') AS {v}" for v in S.ERROR_TYPES)}
FROM tl LEFT JOIN e ON e.machineID = tl.machineID AND e.datetime = tl.datetime
GROUP BY tl.machineID, tl.datetime"""


def align_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replacement flags on the union of telemetry and maintenance instants."""
    t = FleetTables(spark, source_dir)
    return evops.align_repairs(t.telemetry, t.maint)


ALIGN_REPAIRS_SQL = f"""
WITH keys AS (SELECT machineID, datetime FROM telemetry UNION SELECT machineID, datetime FROM maint),
m AS (SELECT machineID, datetime, {fold('comp')} AS k FROM maint)
SELECT keys.datetime, keys.machineID,
  {", ".join(f"CAST(count(m.k) FILTER (WHERE m.k = '{c}') > 0 AS INTEGER) AS {c}" for c in S.COMPONENTS)}
FROM keys LEFT JOIN m ON m.machineID = keys.machineID AND m.datetime = keys.datetime
GROUP BY keys.machineID, keys.datetime"""


def rolling_error_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of each type in the previous 72 hours at every grid point of every machine."""
    t = FleetTables(spark, source_dir)
    return evops.rolling_error_count(t.telemetry, t.errors)


ROLLING_ERROR_COUNT_SQL = "WITH" + GRID_CTE + f""",
g AS (SELECT * FROM grid WHERE datetime >= (SELECT lo FROM bounds) + INTERVAL 69 HOUR),
e AS (SELECT machineID, datetime, {fold('errorID')} AS k FROM errors)
SELECT g.datetime, g.machineID,
  {", ".join(f"count(e.k) FILTER (WHERE e.k = '{v}') AS {v}_count_72h" for v in S.ERROR_TYPES)}
FROM g LEFT JOIN e ON e.machineID = g.machineID
  AND e.datetime >= g.datetime - INTERVAL 72 HOUR AND e.datetime < g.datetime
GROUP BY g.machineID, g.datetime"""


def rolling_error_sampled(spark: SparkSession, source_dir: str) -> DataFrame:
    """72-hour error sums that see only each bucket's first telemetry instant."""
    t = FleetTables(spark, source_dir)
    return evops.rolling_error_sampled(t.telemetry, t.errors)


ROLLING_ERROR_SAMPLED_SQL = f"""
WITH inst AS (SELECT DISTINCT machineID, datetime FROM telemetry),
e AS (SELECT machineID, datetime, {fold('errorID')} AS k FROM errors),
shares AS (
  SELECT machineID, datetime,
    {", ".join(f"count(*) FILTER (WHERE k = '{v}') / count(*) AS {v}" for v in S.ERROR_TYPES)}
  FROM e GROUP BY machineID, datetime),
firsts AS (
  SELECT machineID, time_bucket(INTERVAL 3 HOUR, datetime) + INTERVAL 3 HOUR AS bend, min(datetime) AS first_at
  FROM inst GROUP BY 1, 2),
b AS (
  SELECT f.machineID, f.bend,
    {", ".join(f"coalesce(s.{v}, 0.0) AS {v}" for v in S.ERROR_TYPES)}
  FROM firsts f LEFT JOIN shares s ON s.machineID = f.machineID AND s.datetime = f.first_at),
r AS (
  SELECT bend AS datetime, machineID, count(*) OVER w AS n,
    {", ".join(f"sum({v}) OVER w AS {v}_count_72h" for v in S.ERROR_TYPES)}
  FROM b WINDOW w AS (PARTITION BY machineID ORDER BY bend
                      RANGE BETWEEN INTERVAL 69 HOUR PRECEDING AND CURRENT ROW))
SELECT * EXCLUDE (n) FROM r WHERE n = 24"""


def days_since_replacement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fractional days since each component's latest replacement, after the start date."""
    t = FleetTables(spark, source_dir)
    return evops.days_since_replacement(t.telemetry, t.maint)


DAYS_SINCE_REPLACEMENT_SQL = f"""
WITH keys AS (SELECT machineID, datetime FROM telemetry UNION SELECT machineID, datetime FROM maint),
m AS (SELECT machineID, datetime, {fold('comp')} AS k FROM maint)
SELECT keys.datetime, keys.machineID,
  {", ".join(f"date_diff('microsecond', max(m.datetime) FILTER (WHERE m.k = '{c}'), keys.datetime) / 86400000000.0 AS {c}_days" for c in S.COMPONENTS)}
FROM keys LEFT JOIN m ON m.machineID = keys.machineID AND m.datetime <= keys.datetime
WHERE keys.datetime > TIMESTAMP '{S.RECENCY_START}'
GROUP BY keys.machineID, keys.datetime"""


def failure_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure label of every feature row: the component failing within the next 7 rows, else none."""
    t = FleetTables(spark, source_dir)
    return evops.label_ahead(tsops.telemetry_features(t.telemetry), t.failures)


def failure_labels_snapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure labels with off-grid failure times moved back to the previous 3-hour boundary."""
    t = FleetTables(spark, source_dir)
    return evops.label_ahead(tsops.telemetry_features(t.telemetry), t.failures, snap_hours=S.BUCKET_HOURS)


def _labels_sql(failure_time: str) -> str:
    return "WITH" + FEATURES_CTE + f""",
fl AS (
  SELECT machineID, {failure_time} AS datetime, min(k) AS k
  FROM (SELECT machineID, datetime, {fold('failure')} AS k FROM failures)
  WHERE k IN ('comp1', 'comp2', 'comp3', 'comp4') GROUP BY 1, 2),
numbered AS (
  SELECT tf.machineID, tf.datetime, fl.k,
         row_number() OVER (PARTITION BY tf.machineID ORDER BY tf.datetime) AS rn
  FROM tf LEFT JOIN fl ON fl.machineID = tf.machineID AND fl.datetime = tf.datetime)
SELECT a.datetime, a.machineID,
       coalesce(arg_min(b.k, b.rn) FILTER (WHERE b.k IS NOT NULL), 'none') AS failure
FROM numbered a JOIN numbered b ON b.machineID = a.machineID AND b.rn BETWEEN a.rn AND a.rn + 7
GROUP BY a.machineID, a.datetime"""


FAILURE_LABELS_SQL = _labels_sql("datetime")
FAILURE_LABELS_SNAPPED_SQL = _labels_sql("time_bucket(INTERVAL 3 HOUR, datetime)")


def maintenance_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures within 30 days after replacements logged with and without a failure, per component."""
    t = FleetTables(spark, source_dir)
    return evops.maintenance_effect(t.maint, t.failures)


MAINTENANCE_EFFECT_SQL = f"""
WITH r AS (SELECT DISTINCT machineID, datetime AS replaced_at, {fold('comp')} AS component FROM maint
           WHERE {fold('comp')} IN ('comp1', 'comp2', 'comp3', 'comp4')),
f AS (SELECT DISTINCT machineID, datetime, {fold('failure')} AS component FROM failures
      WHERE {fold('failure')} IN ('comp1', 'comp2', 'comp3', 'comp4')),
per AS (
  SELECT r.machineID, r.replaced_at, r.component,
         EXISTS (SELECT 1 FROM f WHERE f.machineID = r.machineID AND f.datetime = r.replaced_at
                 AND f.component = r.component) AS after_failure,
         (SELECT count(*) FROM f WHERE f.machineID = r.machineID AND f.component = r.component
            AND f.datetime > r.replaced_at AND f.datetime <= r.replaced_at + INTERVAL 30 DAY) AS n
  FROM r)
SELECT component, after_failure, count(*) AS replacements, CAST(sum(n) AS BIGINT) AS failures_within,
       sum(n) / count(*) AS failures_per_replacement
FROM per GROUP BY 1, 2"""
