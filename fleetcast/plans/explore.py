"""Exploration jobs: row counts, summaries, category counts and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.functions.literals import ntz
from fleetcast.functions.text import fold_text
from fleetcast.operators import profile as prof
from fleetcast.plans.sqltext import CLEAN_CTE, fold
from fleetcast.sources.tables import FleetTables

E, TS = S.ENTITY, S.TIME


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw input table, repeated rows included."""
    t = FleetTables(spark, source_dir)
    parts = [t.raw(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in S.RAW_INPUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in S.RAW_INPUTS)


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each sensor reading."""
    return prof.describe_numeric(FleetTables(spark, source_dir).telemetry, S.SENSOR_FIELDS)


DESCRIBE_NUMERIC_SQL = "WITH" + CLEAN_CTE + "\n" + "\nUNION ALL\n".join(f"""
SELECT '{f}' AS field, count({f}) AS n, avg({f}) AS mean, stddev_samp({f}) AS sd, min({f}) AS min,
       quantile_cont({f}, 0.25) AS q25, quantile_cont({f}, 0.5) AS q50, quantile_cont({f}, 0.75) AS q75,
       max({f}) AS max FROM clean""" for f in S.SENSOR_FIELDS)


def category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each folded error type, replaced component and failed component occurs."""
    t = FleetTables(spark, source_dir)
    parts = [t.errors.select(F.lit("errors").alias("source"), fold_text("errorID").alias("value")),
             t.maint.select(F.lit("maint").alias("source"), fold_text("comp").alias("value")),
             t.failures.select(F.lit("failures").alias("source"), fold_text("failure").alias("value"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("source", "value").agg(
        F.count(F.lit(1)).alias("events"))


CATEGORY_COUNTS_SQL = f"""
SELECT source, value, count(*) AS events FROM (
  SELECT 'errors' AS source, {fold('errorID')} AS value FROM errors
  UNION ALL SELECT 'maint', {fold('comp')} FROM maint
  UNION ALL SELECT 'failures', {fold('failure')} FROM failures)
GROUP BY source, value"""


def age_histogram(spark: SparkSession, source_dir: str, width: int = 5) -> DataFrame:
    """Machines per folded model and fixed-width age bin."""
    m = FleetTables(spark, source_dir).machines
    bin_start = (F.floor(F.col("age") / width) * width).cast("int")
    return m.groupBy(fold_text("model").alias("model"), bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("machines"))


AGE_HISTOGRAM_SQL = f"""
SELECT {fold('model')} AS model, CAST(5 * floor(age / 5) AS INTEGER) AS bin_start, count(*) AS machines
FROM machines GROUP BY 1, 2"""


def value_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of every sensor reading and of machine age, in bins whose width follows from the values."""
    t = FleetTables(spark, source_dir)
    return prof.value_histograms(t.telemetry, dict.fromkeys(S.SENSOR_FIELDS)).unionByName(
        prof.value_histograms(t.machines, {"age": 1.0}))


def _histogram_sql(field: str, table: str, least: str) -> str:
    return f"""
SELECT '{field}' AS field, floor(v / width) * width AS bin_start, width, count(*) AS n
FROM (SELECT v, greatest(CASE WHEN q75 = q25 THEN 1.0 ELSE pow(2.0, floor(log2(2 * (q75 - q25) / cbrt(n)))) END, {least}) AS width
      FROM (SELECT {field}::DOUBLE AS v FROM {table} WHERE {field} IS NOT NULL AND isfinite({field}::DOUBLE)),
           (SELECT quantile_cont({field}::DOUBLE, 0.25) AS q25, quantile_cont({field}::DOUBLE, 0.75) AS q75, count(*) AS n
            FROM {table} WHERE {field} IS NOT NULL AND isfinite({field}::DOUBLE)))
GROUP BY ALL"""


VALUE_HISTOGRAMS_SQL = "\nUNION ALL".join(
    [_histogram_sql(f, "telemetry", "0.0") for f in S.SENSOR_FIELDS] + [_histogram_sql("age", "machines", "1.0")])


def failure_rate_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per registered machine for each folded machine model."""
    t = FleetTables(spark, source_dir)
    per_machine = t.failures.groupBy(E).agg(F.count(F.lit(1)).alias("_f"))
    m = t.machines.select(E, fold_text("model").alias("model"))
    joined = m.join(per_machine, E, "left")
    return (joined.groupBy("model")
            .agg(F.count(F.lit(1)).alias("machines"), F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("failures"))
            .withColumn("failures_per_machine", F.col("failures") / F.col("machines")))


FAILURE_RATE_BY_MODEL_SQL = f"""
WITH f AS (SELECT machineID, count(*) AS n FROM failures GROUP BY 1)
SELECT {fold('m.model')} AS model, count(*) AS machines, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS failures,
       coalesce(sum(f.n), 0) / count(*) AS failures_per_machine
FROM machines m LEFT JOIN f ON f.machineID = m.machineID GROUP BY 1"""


def sensor_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 500) -> DataFrame:
    """Approximate median and 95th percentile of every sensor per machine.

    One grouped aggregate with mergeable quantile sketches: partial sketches
    are built before the shuffle, so one machine holding a large share of
    the rows never lands whole in one task. ``accuracy`` 500 bounds the rank
    error by 0.2% of a machine's values.
    """
    tel = FleetTables(spark, source_dir).telemetry
    aggs = []
    for f in S.SENSOR_FIELDS:
        aggs += [F.count(f).alias(f"{f}__n"), F.percentile_approx(f, [0.5, 0.95], accuracy).alias(f"{f}__q")]
    wide = tel.groupBy(E).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__n").alias("n"),
                 F.col(f"{f}__q")[0].alias("p50"), F.col(f"{f}__q")[1].alias("p95"))
        for f in S.SENSOR_FIELDS]))
    return wide.select(E, stacked.alias("_s")).select(E, "_s.field", "_s.n", "_s.p50", "_s.p95")


def preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` telemetry rows in machine and time order, with their position."""
    tel = FleetTables(spark, source_dir).telemetry
    order = [F.col(c).asc_nulls_first() for c in (E, TS, *S.SENSOR_FIELDS)]
    top = tel.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), TS, E, *S.SENSOR_FIELDS)


PREVIEW_SQL = "WITH" + CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY machineID NULLS FIRST, datetime NULLS FIRST, volt NULLS FIRST,
         rotate NULLS FIRST, pressure NULLS FIRST, vibration NULLS FIRST) AS INTEGER) AS position,
       datetime, machineID, volt, rotate, pressure, vibration
FROM clean
ORDER BY machineID NULLS FIRST, datetime NULLS FIRST, volt NULLS FIRST, rotate NULLS FIRST,
         pressure NULLS FIRST, vibration NULLS FIRST
LIMIT 10"""

RIG_MACHINE = 40000000000
SLICE_FROM = "2015-03-01 00:00:00"
SLICE_TO = "2015-03-08 00:00:00"


def series_slice(spark: SparkSession, source_dir: str, machine: int = RIG_MACHINE,
                 after: str = SLICE_FROM, before: str = SLICE_TO) -> DataFrame:
    """One machine's raw readings strictly between two instants; the filter reaches the scan."""
    tel = FleetTables(spark, source_dir).telemetry
    cond = (F.col(E) == F.lit(machine)) & (F.col(TS) > ntz(after)) & (F.col(TS) < ntz(before))
    return tel.where(cond).select(TS, *S.SENSOR_FIELDS)


SERIES_SLICE_SQL = "WITH" + CLEAN_CTE + f"""
SELECT datetime, volt, rotate, pressure, vibration FROM clean
WHERE machineID = {RIG_MACHINE} AND datetime > TIMESTAMP '{SLICE_FROM}' AND datetime < TIMESTAMP '{SLICE_TO}'"""


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact profile of every telemetry column."""
    return prof.profile_columns(FleetTables(spark, source_dir).raw("telemetry"), exact=True)


def profile_columns_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Telemetry column profile with sketch-based distinct counts and medians."""
    return prof.profile_columns(FleetTables(spark, source_dir).raw("telemetry"), exact=False)


def _profile_sql() -> str:
    parts = ["SELECT 'datetime' AS column_name, count(*) AS rows, count(*) - count(datetime) AS missing, "
             "count(DISTINCT datetime) AS distinct, NULL::DOUBLE AS mean, NULL::DOUBLE AS sd, NULL::BIGINT AS zeros, "
             "NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS median, NULL::BIGINT[] AS histogram FROM clean"]
    for c in (E, *S.SENSOR_FIELDS):
        x = f"CAST({c} AS DOUBLE)"
        b = (f"CASE WHEN max({x}) OVER () = min({x}) OVER () THEN 0 ELSE "
             f"least(floor(({x} - min({x}) OVER ()) / (max({x}) OVER () - min({x}) OVER ()) * 10), 9) END")
        shift = f"(SELECT min(CAST({c} AS DOUBLE)) FROM clean)"
        parts.append(f"""SELECT '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}),
  {shift} + avg({x} - {shift}), stddev_samp({x} - {shift}),
  count(*) FILTER (WHERE {x} = 0), min({x}), max({x}), quantile_cont({x}, 0.5),
  CASE WHEN count({c}) = 0 THEN []::BIGINT[] ELSE
    [{", ".join(f"count(*) FILTER (WHERE b = {k})" for k in range(10))}] END
FROM (SELECT *, CASE WHEN {c} IS NULL THEN NULL ELSE {b} END AS b FROM clean)""")
    return "WITH" + CLEAN_CTE + "\n" + "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()


def infer_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, required-ness and text domain of each column of machines, errors, maint and failures."""
    t = FleetTables(spark, source_dir)
    return prof.infer_schema(spark, {n: t.raw(n) for n in ("machines", "errors", "maint", "failures")})


def _infer_schema_sql() -> str:
    from pyspark.sql import types as T

    parts = []
    for table in ("machines", "errors", "maint", "failures"):
        for f in S.TABLES[table].fields:
            c = f.name
            if isinstance(f.dataType, T.StringType):
                domain = (f"CASE WHEN count(DISTINCT {c}) <= 50 THEN list_sort(list(DISTINCT {c}) "
                          f"FILTER (WHERE {c} IS NOT NULL)) END")
            else:
                domain = "NULL::VARCHAR[]"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"'{S.sql_type_name(f.dataType)}' AS data_type, count(*) = count({c}) AS required, "
                         f"{domain} AS domain FROM {table}")
    return "\nUNION ALL\n".join(parts)


INFER_SCHEMA_SQL = _infer_schema_sql()
