"""Ingestion and validation jobs: CSV loading, type inference, versioned datasets,
timestamp parsing, telemetry upserts, schema anomalies and drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast import schemas as S
from fleetcast.functions.literals import ntz
from fleetcast.functions.text import fold_text
from fleetcast.functions.timekeys import parse_ntz
from fleetcast.operators import splits as sp
from fleetcast.operators import validate as va
from fleetcast.operators.baseline import check_delivery, store_baseline
from fleetcast.plans.features import LABELED_COLUMNS, LABELED_FEATURES_SQL, labeled_features_from
from fleetcast.plans.sqltext import CLEAN_CTE, fold
from fleetcast.session import job_folder, run_folder
from fleetcast.sources import csvio
from fleetcast.sources.stores import read_store, upsert_partitions
from fleetcast.sources.tables import FleetTables
from fleetcast.sources.telemetry_store import TelemetryStore

E, TS = S.ENTITY, S.TIME


def _raw_inputs(t: FleetTables) -> dict[str, DataFrame]:
    return {"telemetry": t.telemetry, "errors": t.errors, "maint": t.maint,
            "failures": t.failures, "machines": t.machines}


def load_fleet_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Reads the five raw tables from CSV folders with their declared schemas."""
    return {n: csvio.read_csv(spark, f"{folder}/{n}", S.TABLES[n]) for n in S.RAW_INPUTS}


class CsvTables(FleetTables):
    """Fleet tables whose five raw inputs are read from the CSV folders in ``csv_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, csv_dir: str):
        super().__init__(spark, source_dir)
        self.csv_dir = csv_dir

    def raw(self, name: str) -> DataFrame:
        if name in S.RAW_INPUTS:
            return csvio.read_csv(self.spark, f"{self.csv_dir}/{name}", S.TABLES[name])
        return super().raw(name)


def ingest_csv(tables: FleetTables, folder: str) -> CsvTables:
    """Delivers the raw inputs as CSV files below ``folder`` and returns the tables read from there."""
    for name, df in _raw_inputs(tables).items():
        csvio.write_csv(df, f"{folder}/{name}")
    return CsvTables(tables.spark, tables.source_dir, folder)


def _column_counts(name: str, df: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """One row per column: its type (or kind), all rows and non-missing values."""
    def present(f):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType) and kinds is not None:
            return c.isNotNull() & (c != "")
        return c.isNotNull()

    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(present(f)).alias(f"_{i}")
                                                 for i, f in enumerate(df.schema.fields)]
    label = "kind" if kinds is not None else "data_type"
    cols = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(kinds[f.name] if kinds is not None else S.sql_type_name(f.dataType)).alias(label),
                 F.col(f"_{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)]))
    return (df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), cols.alias("_c"))
            .select("table_name", "_c.column_name", f"_c.{label}", "rows", "_c.non_null"))


def csv_fleet_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round trip of the five raw tables through header CSV files read back with declared types."""
    folder = run_folder(spark, "csv-scan")
    for n, df in _raw_inputs(FleetTables(spark, source_dir)).items():
        csvio.write_csv(df, f"{folder}/{n}")
    parts = [_column_counts(n, df) for n, df in load_fleet_csv(spark, folder).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts_sql(kind_of) -> str:
    parts = []
    for n in S.RAW_INPUTS:
        for f in S.TABLES[n].fields:
            c = f.name
            if isinstance(f.dataType, T.DoubleType):
                nn = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))"
            else:
                nn = f"count({c})"
            parts.append(f"SELECT '{n}' AS table_name, '{c}' AS column_name, '{kind_of(f)}' AS k, "
                         f"count(*) AS rows, {nn} AS non_null FROM {n}")
    return "\nUNION ALL\n".join(parts)


CSV_FLEET_SCAN_SQL = ("SELECT table_name, column_name, k AS data_type, rows, non_null FROM (\n"
                      + _counts_sql(lambda f: S.sql_type_name(f.dataType)) + ")")


def infer_csv(spark: SparkSession, folder: str, names) -> dict[str, tuple[DataFrame, dict[str, str]]]:
    """Reads each CSV folder as text, infers column kinds and returns typed frames with their kinds."""
    out = {}
    for n in names:
        text = csvio.read_csv_text(spark, f"{folder}/{n}")
        kinds = csvio.infer_kinds(text)
        out[n] = (csvio.apply_kinds(text, kinds), kinds)
    return out


def csv_infer_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingests a folder of CSV files, inferring each column's kind from its text."""
    folder = run_folder(spark, "csv-infer")
    for n, df in _raw_inputs(FleetTables(spark, source_dir)).items():
        csvio.write_csv(df, f"{folder}/{n}")
    parts = []
    for n in S.RAW_INPUTS:
        text = csvio.read_csv_text(spark, f"{folder}/{n}")
        parts.append(_column_counts(n, text, csvio.infer_kinds(text)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _kind(f) -> str:
    t = f.dataType
    if isinstance(t, T.TimestampNTZType):
        return "time"
    if isinstance(t, (T.LongType, T.IntegerType)):
        return "integer"
    if isinstance(t, T.DoubleType):
        return "decimal"
    return "text"


def _infer_sql() -> str:
    parts = []
    for n in S.RAW_INPUTS:
        for f in S.TABLES[n].fields:
            c = f.name
            if isinstance(f.dataType, T.DoubleType):
                nn = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))"
            elif isinstance(f.dataType, T.StringType):
                nn = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '')"
            else:
                nn = f"count({c})"
            parts.append(f"SELECT '{n}' AS table_name, '{c}' AS column_name, '{_kind(f)}' AS kind, "
                         f"count(*) AS rows, {nn} AS non_null FROM {n}")
    return "\nUNION ALL\n".join(parts)


CSV_INFER_INGEST_SQL = _infer_sql()

DATASET_VERSION = "v_20160101"
_DATASET_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampNTZType() if c == TS else T.LongType() if c == E else
                   T.IntegerType() if c == "age" else
                   T.StringType() if c in ("model", "failure") else T.DoubleType())
     for c in LABELED_COLUMNS]
    + [T.StructField("version", T.StringType()), T.StructField("split", T.StringType())])
for _f in _DATASET_SCHEMA.fields:
    if _f.name.endswith("_count_72h"):
        _f.dataType = T.LongType()


def store_dataset(labeled: DataFrame, path: str, version: str) -> DataFrame:
    """Stores labelled rows under ``version`` split by key hash; rewriting a version replaces only it."""
    rows = sp.hash_split(labeled).drop("bucket").withColumn("version", F.lit(version))
    # A static overwrite of the version's folder also clears splits that the new rows lack.
    (rows.select(*LABELED_COLUMNS, "split").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("split").parquet(f"{path}/version={version}"))
    return read_store(labeled.sparkSession, path, _DATASET_SCHEMA).where(F.col("version") == version)


def versioned_dataset(spark: SparkSession, source_dir: str, version: str = DATASET_VERSION) -> DataFrame:
    """Stores the labelled feature rows under a dataset version and reads that version back."""
    lab = labeled_features_from(FleetTables(spark, source_dir))
    stored = store_dataset(lab, job_folder(spark, "datasets", source_dir), version)
    return stored.select("version", "split", *LABELED_COLUMNS)


def _versioned_sql() -> str:
    head, tail = LABELED_FEATURES_SQL.rsplit("\nSELECT tf.datetime", 1)
    return head + ",\nlab_all AS (SELECT tf.datetime" + tail + f""")
SELECT '{DATASET_VERSION}' AS version,
  CASE WHEN CAST(CAST(('0x' || substr(md5(CAST(machineID AS VARCHAR) || '|' || strftime(datetime, '%Y-%m-%d %H:%M:%S')), 1, 8)) AS UBIGINT) % 3 AS INTEGER) = 2
       THEN 'eval' ELSE 'train' END AS split, *
FROM lab_all"""


VERSIONED_DATASET_SQL = _versioned_sql()


def parse_batch_times(batch: DataFrame) -> DataFrame:
    """Raw time text, parsed zone-less time (null when malformed) and a parsed flag, per row."""
    return batch.select(F.col(TS).alias("datetime_text"), "*").withColumn(TS, parse_ntz("datetime_text")) \
        .withColumn("parsed", F.col(TS).isNotNull())


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parses arrived telemetry times; rows whose text does not parse are quarantined."""
    parsed = parse_batch_times(FleetTables(spark, source_dir).telemetry_batch)
    quarantine = parsed.where(F.col("datetime_text").isNotNull() & ~F.col("parsed"))
    quarantine.write.mode("overwrite").parquet(run_folder(spark, "quarantine"))
    return parsed.select("datetime_text", E, TS, "parsed")


_STRIPPED = "regexp_replace(datetime, '^\\s+|\\s+$', '', 'g')"
_PARSE = (f"CASE WHEN regexp_full_match({_STRIPPED}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
          f"THEN try_strptime({_STRIPPED}, '%Y-%m-%d %H:%M:%S') END")

PARSE_TIMESTAMPS_SQL = f"""
SELECT datetime AS datetime_text, machineID, {_PARSE} AS datetime, ({_PARSE}) IS NOT NULL AS parsed
FROM telemetry_batch"""


def telemetry_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the arrived telemetry batch into a telemetry store and returns the merged store."""
    t = FleetTables(spark, source_dir)
    root = run_folder(spark, "telemetry-store")
    store = TelemetryStore(spark, f"{root}/store")
    store.create(t.telemetry)
    parsed = parse_batch_times(t.telemetry_batch)
    parsed.where(F.col("datetime_text").isNotNull() & ~F.col("parsed")).write.mode("overwrite").parquet(
        f"{root}/quarantine")
    store.upsert(parsed.where("parsed").select(TS, E, "volt", "rotate", "vibration", "humidity"))
    return store.read().select(TS, E, *S.SENSOR_FIELDS, "humidity")


TELEMETRY_UPSERT_SQL = "WITH" + CLEAN_CTE + f""",
b AS (
  SELECT {_PARSE} AS datetime, machineID,
         CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
         CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
         CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity
  FROM telemetry_batch),
u AS (
  SELECT datetime, machineID, volt, rotate, pressure, vibration, NULL::DOUBLE AS humidity, 0 AS src FROM clean
  UNION ALL
  SELECT datetime, machineID, volt, rotate, NULL, vibration, humidity, 1 FROM b WHERE datetime IS NOT NULL)
SELECT datetime, machineID,
  coalesce(avg(volt) FILTER (WHERE src = 1), avg(volt) FILTER (WHERE src = 0)) AS volt,
  coalesce(avg(rotate) FILTER (WHERE src = 1), avg(rotate) FILTER (WHERE src = 0)) AS rotate,
  coalesce(avg(pressure) FILTER (WHERE src = 1), avg(pressure) FILTER (WHERE src = 0)) AS pressure,
  coalesce(avg(vibration) FILTER (WHERE src = 1), avg(vibration) FILTER (WHERE src = 0)) AS vibration,
  avg(humidity) FILTER (WHERE src = 1) AS humidity
FROM u GROUP BY machineID, datetime"""


def detect_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema anomalies of the arrived telemetry batch against the telemetry baseline."""
    t = FleetTables(spark, source_dir)
    return va.detect_anomalies(t.raw("telemetry"), t.raw("telemetry_batch"))


def detect_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jensen-Shannon drift of each sensor shared by the baseline telemetry and the arrived batch."""
    t = FleetTables(spark, source_dir)
    return va.detect_drift(t.raw("telemetry"), t.raw("telemetry_batch"))


#: The column of categories of each table of events.
CATEGORIES = {"errors": "errorID", "maint": "comp", "failures": "failure"}


def category_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the mix of errors, repairs and failures moved since the first training date, spelling variants folded."""
    t = FleetTables(spark, source_dir)
    cutoff, found = ntz(min(f.train_end for f in sp.read_folds(t.backtest_folds))), []
    for name, column in CATEGORIES.items():
        rows = t.raw(name).select(TS, fold_text(column).alias(column))
        drift = va.category_drift(rows.where(F.col(TS) < cutoff), rows.where(F.col(TS) >= cutoff), column)
        found.append(drift.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.union, found)


CATEGORY_DRIFT_SQL = "WITH cutoff AS (SELECT min(train_end) AS cut FROM backtest_folds)" + "\nUNION ALL".join(f"""
SELECT '{name}' AS table_name, '{column}' AS column_name, coalesce(sum(old), 0)::BIGINT AS baseline_rows,
       coalesce(sum(new), 0)::BIGINT AS delivery_rows, max(abs(old / old_rows - new / new_rows)) AS linf,
       coalesce(list(value ORDER BY value) FILTER (WHERE old = 0 AND value IS NOT NULL), []) AS appeared,
       coalesce(list(value ORDER BY value) FILTER (WHERE new = 0 AND value IS NOT NULL), []) AS vanished
FROM (SELECT *, nullif(sum(old) OVER (), 0) AS old_rows, nullif(sum(new) OVER (), 0) AS new_rows FROM (
        SELECT {fold(column)} AS value, count(*) FILTER (WHERE datetime < cut) AS old, count(*) FILTER (WHERE datetime >= cut) AS new
        FROM {name}, cutoff GROUP BY 1))""" for name, column in CATEGORIES.items())

DELIVERED = ("telemetry", "errors", "maint", "failures")


def baseline_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates everything since the first training date against a baseline stored from the rows before it.

    Both parts arrive as CSV files. Pass the report to ``require_valid``
    before training on the delivery.
    """
    t = FleetTables(spark, source_dir)
    cutoff = ntz(min(f.train_end for f in sp.read_folds(t.backtest_folds)))
    root, reports = run_folder(spark, "baseline-validation"), []
    for name in DELIVERED:
        rows = getattr(t, name)
        for part, chosen in (("baseline", F.col("datetime") < cutoff), ("delivery", F.col("datetime") >= cutoff)):
            csvio.write_csv(rows.where(chosen), f"{root}/{part}/{name}")
        baseline, delivery = (csvio.read_csv(spark, f"{root}/{part}/{name}", S.TABLES[name]) for part in ("baseline", "delivery"))
        store_baseline(baseline, f"{root}/schema/{name}")
        reports.append(check_delivery(delivery, f"{root}/schema/{name}").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, reports)


def _baseline_sql() -> str:
    parts = []
    for name in DELIVERED:
        for f in S.TABLES[name].fields:
            lacks = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if isinstance(f.dataType, T.DoubleType) else "")
            unknown = (f"count(*) FILTER (WHERE late AND {f.name} NOT IN (SELECT {f.name} FROM {name}, cutoff "
                       f"WHERE datetime < cut AND {f.name} IS NOT NULL))" if isinstance(f.dataType, T.StringType) else "NULL")
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE NOT late AND ({lacks})) = 0 AS required, "
                         f"count(*) FILTER (WHERE late AND ({lacks})) AS missing, {unknown} AS unknown "
                         f"FROM (SELECT *, datetime >= cut AS late FROM {name}, cutoff)")
    return ("WITH cutoff AS (SELECT min(train_end) AS cut FROM backtest_folds)\n"
            "SELECT *, NOT (required AND missing > 0 OR coalesce(unknown, 0) > 0) AS valid FROM (\n"
            + "\nUNION ALL\n".join(parts) + ")")


BASELINE_VALIDATION_SQL = _baseline_sql()
