"""The labelled training table: five raw inputs to one row per machine and 3-hour grid point.

Plan shape (one shuffle of raw readings, one of bucket-level rows):

1. readings are shuffled by (machine, bucket); per-instant averages and each
   bucket's first value are computed in that stage;
2. bucket rows, error counts per bucket, replacement events and failure
   events are unioned into one per-machine timeline and shuffled by machine;
3. one window pass over that timeline yields the 72-hour sensor statistics,
   the 72-hour error counts, the as-of replacement recency and each row's
   own failure; a second pass over the complete feature rows reaches seven
   rows ahead for the label;
4. machine attributes are joined by key (Spark broadcasts them when small).

Timeline order key: microseconds * 4 + rank, with ranks error bucket (0) <
replacement (1) < sensor bucket (2) < failure (3) at one instant. Error
buckets then fall inside a sensor row's 72-hour frame exactly when their
bucket does, replacements count at their own instant, and a failure is
matched to the sensor row at exactly its instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.functions.text import code_to_name, fold_text
from fleetcast.functions.timekeys import MICROS_PER_HOUR, elapsed_days, micros
from fleetcast.operators import events as ev
from fleetcast.operators import timeseries as tsops
from fleetcast.plans.sqltext import FEATURES_CTE, fold
from fleetcast.session import run_folder
from fleetcast.sources.tables import FleetTables

E, TS = S.ENTITY, S.TIME
_ERR, _MAINT, _SENSOR, _FAIL = 0, 1, 2, 3

FEATURE_COLUMNS = (
    [f"{f}_mean_72h" for f in S.SENSOR_FIELDS]
    + [f"{f}_sd_72h" for f in S.SENSOR_FIELDS]
    + [f"{e}_count_72h" for e in S.ERROR_TYPES]
    + [f"{c}_days" for c in S.COMPONENTS]
)
LABELED_COLUMNS = [TS, E, *FEATURE_COLUMNS, "model", "age", "failure"]


def machine_attributes(machines: DataFrame) -> DataFrame:
    """Registered machines with folded model text and age."""
    return machines.select(E, fold_text("model").alias("model"), F.col("age").cast("int").alias("age"))


def build_labeled_features(telemetry: DataFrame, errors: DataFrame, maint: DataFrame,
                           failures: DataFrame, machines: DataFrame,
                           bucket_hours: int = S.BUCKET_HOURS, window: int = S.WINDOW_BUCKETS,
                           reach: int = S.LABEL_REACH_ROWS, snap_failures: bool = False) -> DataFrame:
    """Sensor, error, recency, machine and label columns per machine and grid point.

    ``telemetry`` must have NaN readings already turned into nulls.
    """
    fields = list(S.SENSOR_FIELDS)
    errs, comps = list(S.ERROR_TYPES), list(S.COMPONENTS)
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("long")
    null_t = F.lit(None).cast("timestamp_ntz")
    null_i = F.lit(None).cast("int")

    def shaped(df, rank, values=None, counts=None, lasts=None, code=None):
        values = values or {}
        counts = counts or {}
        lasts = lasts or {}
        return df.select(
            E, TS, F.lit(rank).alias("_rank"),
            *[values.get(f, null_d).alias(f) for f in fields],
            *[counts.get(e, null_l).alias(e) for e in errs],
            *[lasts.get(c, null_t).alias(f"_last_{c}") for c in comps],
            (code if code is not None else null_i).alias("_code"))

    sensor = shaped(tsops.resample_first(telemetry, fields, bucket_hours), _SENSOR,
                    values={f: F.col(f) for f in fields})
    err = shaped(ev.error_bucket_counts(errors, errs, bucket_hours), _ERR,
                 counts={e: F.col(e).cast("long") for e in errs})
    flags = ev.indicator_columns(F.col("comp"), comps)
    rep = shaped(maint, _MAINT, lasts={c: F.when(flag == 1, F.col(TS)) for c, flag in zip(comps, flags)})
    fail = ev.failure_events(failures, comps, bucket_hours if snap_failures else None)
    fl = shaped(fail, _FAIL, code=F.col("_code"))

    timeline = (sensor.unionByName(err).unionByName(rep).unionByName(fl)
                .withColumn("_key", micros(TS) * 4 + F.col("_rank")))
    by_time = Window.partitionBy(E).orderBy("_key")
    span_us = (window - 1) * bucket_hours * MICROS_PER_HOUR
    trailing = by_time.rangeBetween(-(4 * span_us + 2), 0)
    history = by_time.rangeBetween(Window.unboundedPreceding, 0)
    same_instant = by_time.rangeBetween(0, 1)
    span = window * bucket_hours
    # The window holds one sensor row per bucket, so it is complete if all of them know every field.
    known = F.lit(True)
    for f in fields:
        known = known & F.col(f).isNotNull()

    stats = timeline.select(
        TS, E, "_rank", "_key",
        *[F.avg(f).over(trailing).alias(f"{f}_mean_{span}h") for f in fields],
        *[F.stddev_samp(f).over(trailing).alias(f"{f}_sd_{span}h") for f in fields],
        *[F.coalesce(F.sum(e).over(trailing), F.lit(0).cast("long")).alias(f"{e}_count_{span}h") for e in errs],
        *[elapsed_days(F.col(TS), F.max(f"_last_{c}").over(history)).alias(f"{c}_days") for c in comps],
        F.count(F.when(known, 1)).over(trailing).alias("_n"),
        F.min("_code").over(same_instant).alias("_own"),
    )
    rows = stats.where((F.col("_rank") == _SENSOR) & (F.col("_n") == window))
    ahead = by_time.rowsBetween(0, reach)
    nearest = F.min(F.when(F.col("_own").isNotNull(), F.struct("_key", "_own"))).over(ahead)
    label = code_to_name(nearest["_own"], comps, S.NO_FAILURE)
    feats = rows.select(TS, E, *FEATURE_COLUMNS, label.alias("failure"))
    attrs = machine_attributes(machines)
    return feats.join(attrs, E, "left").select(*LABELED_COLUMNS)


def labeled_features_from(tables: FleetTables, snap_failures: bool = False) -> DataFrame:
    return build_labeled_features(tables.telemetry, tables.errors, tables.maint,
                                  tables.failures, tables.machines, snap_failures=snap_failures)


def write_labeled_features(df: DataFrame, path: str) -> DataFrame:
    """Writes the labelled table (one row per machine and time) and returns it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labeled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship job: builds the 22-column labelled feature table of a source folder,
    writes it below the session's storage root and returns the written table."""
    df = labeled_features_from(FleetTables(spark, source_dir))
    return write_labeled_features(df, f"{run_folder(spark, 'labeled-features')}/table")


LABELED_FEATURES_SQL = "WITH" + FEATURES_CTE + f""",
e AS (SELECT machineID, datetime, {fold('errorID')} AS k FROM errors),
ec AS (
  SELECT tf.machineID, tf.datetime,
    {", ".join(f"count(e.k) FILTER (WHERE e.k = '{v}') AS {v}_count_72h" for v in S.ERROR_TYPES)}
  FROM tf LEFT JOIN e ON e.machineID = tf.machineID
    AND e.datetime >= tf.datetime - INTERVAL 72 HOUR AND e.datetime < tf.datetime
  GROUP BY tf.machineID, tf.datetime),
m AS (SELECT machineID, datetime, {fold('comp')} AS k FROM maint),
rec AS (
  SELECT tf.machineID, tf.datetime,
    {", ".join(f"date_diff('microsecond', max(m.datetime) FILTER (WHERE m.k = '{c}'), tf.datetime) / 86400000000.0 AS {c}_days" for c in S.COMPONENTS)}
  FROM tf LEFT JOIN m ON m.machineID = tf.machineID AND m.datetime <= tf.datetime
  GROUP BY tf.machineID, tf.datetime),
fl AS (
  SELECT machineID, datetime, min(k) AS k
  FROM (SELECT machineID, datetime, {fold('failure')} AS k FROM failures)
  WHERE k IN ('comp1', 'comp2', 'comp3', 'comp4') GROUP BY 1, 2),
numbered AS (
  SELECT tf.machineID, tf.datetime, fl.k,
         row_number() OVER (PARTITION BY tf.machineID ORDER BY tf.datetime) AS rn
  FROM tf LEFT JOIN fl ON fl.machineID = tf.machineID AND fl.datetime = tf.datetime),
lab AS (
  SELECT a.machineID, a.datetime,
         coalesce(arg_min(b.k, b.rn) FILTER (WHERE b.k IS NOT NULL), 'none') AS failure
  FROM numbered a JOIN numbered b ON b.machineID = a.machineID AND b.rn BETWEEN a.rn AND a.rn + 7
  GROUP BY a.machineID, a.datetime)
SELECT tf.datetime, tf.machineID,
  {", ".join(FEATURE_COLUMNS[:8])},
  {", ".join(f"ec.{v}_count_72h" for v in S.ERROR_TYPES)},
  {", ".join(f"rec.{c}_days" for c in S.COMPONENTS)},
  {fold('mc.model')} AS model, mc.age, lab.failure
FROM tf
JOIN ec USING (machineID, datetime)
JOIN rec USING (machineID, datetime)
JOIN lab USING (machineID, datetime)
LEFT JOIN machines mc ON mc.machineID = tf.machineID"""
