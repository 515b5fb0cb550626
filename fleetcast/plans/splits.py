"""Splitting and encoding jobs over the labelled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.operators import splits as sp
from fleetcast.operators.encoding import fit_vocabulary, sparse_features
from fleetcast.operators.transforms import apply_transform, fit_transform
from fleetcast.plans.features import LABELED_FEATURES_SQL, labeled_features_from
from fleetcast.session import run_folder
from fleetcast.sources.tables import FleetTables

E, TS = S.ENTITY, S.TIME


def _labeled(spark: SparkSession, source_dir: str):
    t = FleetTables(spark, source_dir)
    return t, labeled_features_from(t)


def first_fold(t: FleetTables) -> sp.Fold:
    """The configured fold with the smallest train end."""
    return sp.read_folds(t.backtest_folds)[0]


def encode_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure classes mapped to indices in code-point order, fitted on all labelled rows."""
    _, lab = _labeled(spark, source_dir)
    return sp.class_index(lab)


def _over_labeled(body: str) -> str:
    """Wraps a statement over the labelled table ``lab``."""
    head, tail = LABELED_FEATURES_SQL.rsplit("\nSELECT tf.datetime", 1)
    return head + ",\nlab_all AS (SELECT tf.datetime" + tail + ")\n" + body


ENCODE_LABELS_SQL = _over_labeled("""
SELECT failure, CAST(row_number() OVER (ORDER BY failure) - 1 AS INTEGER) AS class_index, count(*) AS rows
FROM lab_all GROUP BY failure""")


def time_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled rows split at the first fold's dates."""
    t, lab = _labeled(spark, source_dir)
    return sp.time_split(lab, first_fold(t)).select(E, TS, "split", "failure")


_FIRST_FOLD = "(SELECT * FROM backtest_folds ORDER BY train_end LIMIT 1)"

TIME_SPLIT_SQL = _over_labeled(f"""
SELECT machineID, datetime,
  CASE WHEN datetime < f.train_end THEN 'train' ELSE 'test' END AS split, failure
FROM lab_all, {_FIRST_FOLD} f
WHERE datetime < f.train_end OR (datetime >= f.test_start AND datetime < f.test_end)""")


def design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-ready rows of the first fold: zero-filled numerics and model indicators."""
    t, lab = _labeled(spark, source_dir)
    return sp.design_matrix(sp.time_split(lab, first_fold(t)))


def _design_sql() -> str:
    nums = ", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in sp.NUMERIC_FEATURES)
    inds = ", ".join(f"CAST(coalesce(model = '{m}', false) AS INTEGER) AS model_{m}" for m in S.MACHINE_MODELS)
    return _over_labeled(f"""
SELECT CASE WHEN datetime < f.train_end THEN 'train' ELSE 'test' END AS split, machineID, datetime,
  {nums}, {inds}, failure
FROM lab_all, {_FIRST_FOLD} f
WHERE datetime < f.train_end OR (datetime >= f.test_start AND datetime < f.test_end)""")


DESIGN_MATRIX_SQL = _design_sql()

CALENDAR_LAST_TRAIN = "2015-07-31 01:00:00"
CALENDAR_FIRST_TEST = "2015-08-01 01:00:00"


def calendar_split(spark: SparkSession, source_dir: str, last_train: str = CALENDAR_LAST_TRAIN,
                   first_test: str = CALENDAR_FIRST_TEST) -> DataFrame:
    """Train before ``last_train``; test from ``first_test`` to the next month boundary."""
    _, lab = _labeled(spark, source_dir)
    return sp.calendar_split(lab, last_train, first_test).select(E, TS, "split", "failure")


CALENDAR_SPLIT_SQL = _over_labeled(f"""
SELECT machineID, datetime,
  CASE WHEN datetime < TIMESTAMP '{CALENDAR_LAST_TRAIN}' THEN 'train' ELSE 'test' END AS split, failure
FROM lab_all
WHERE datetime < TIMESTAMP '{CALENDAR_LAST_TRAIN}'
   OR (datetime >= TIMESTAMP '{CALENDAR_FIRST_TEST}'
       AND datetime < date_trunc('month', TIMESTAMP '{CALENDAR_FIRST_TEST}') + INTERVAL 1 MONTH
                      + (TIMESTAMP '{CALENDAR_FIRST_TEST}' - date_trunc('day', TIMESTAMP '{CALENDAR_FIRST_TEST}')))""")


def expanding_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every labelled row once per fold that trains or tests on it."""
    t, lab = _labeled(spark, source_dir)
    return sp.expanding_folds(lab, sp.read_folds(t.backtest_folds)).select(
        "version", "split", E, TS, "failure")


EXPANDING_FOLDS_SQL = _over_labeled("""
SELECT f.version, CASE WHEN l.datetime < f.train_end THEN 'train' ELSE 'test' END AS split,
       l.machineID, l.datetime, l.failure
FROM lab_all l JOIN backtest_folds f
  ON l.datetime < f.train_end OR (l.datetime >= f.test_start AND l.datetime < f.test_end)""")


def fold_class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per class in each fold's train and test split."""
    return expanding_folds(spark, source_dir).groupBy("version", "split", "failure").agg(
        F.count(F.lit(1)).alias("rows"))


FOLD_CLASS_COUNTS_SQL = _over_labeled("""
SELECT f.version, CASE WHEN l.datetime < f.train_end THEN 'train' ELSE 'test' END AS split,
       l.failure, count(*) AS rows
FROM lab_all l JOIN backtest_folds f
  ON l.datetime < f.train_end OR (l.datetime >= f.test_start AND l.datetime < f.test_end)
GROUP BY 1, 2, 3""")


def random_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled rows, stable across runs and partitionings."""
    _, lab = _labeled(spark, source_dir)
    return sp.random_holdout(lab).select(E, TS, "split")


def hash_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable 2:1 train/eval split of labelled rows by an MD5 hash of their key."""
    _, lab = _labeled(spark, source_dir)
    return sp.hash_split(lab).select(E, TS, "bucket", "split")


HASH_SPLIT_SQL = _over_labeled("""
SELECT machineID, datetime, b AS bucket, CASE WHEN b = 2 THEN 'eval' ELSE 'train' END AS split
FROM (SELECT machineID, datetime,
        CAST(CAST(('0x' || substr(md5(CAST(machineID AS VARCHAR) || '|' || strftime(datetime, '%Y-%m-%d %H:%M:%S')), 1, 8)) AS UBIGINT) % 3 AS INTEGER) AS b
      FROM lab_all)""")


def align_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-fold train and test rows, one-hot encoded separately, then given the same columns."""
    t, lab = _labeled(spark, source_dir)
    path = f"{run_folder(spark, 'align-columns')}/rows"
    sp.time_split(lab, first_fold(t)).select("split", E, TS, "failure", "model").write.parquet(path)
    rows = spark.read.parquet(path)
    train, test = (sp.one_hot_own(rows.where(F.col("split") == s)).drop("model") for s in ("train", "test"))
    train, test = sp.align_columns(train, test)
    both = train.unionByName(test)
    return both.select("split", E, TS, "failure", *[
        F.col(c).cast("int").alias(c) if c in both.columns else F.lit(0).alias(c) for c in sp.MODEL_INDICATORS])


ALIGN_COLUMNS_SQL = _over_labeled(f"""
SELECT CASE WHEN datetime < f.train_end THEN 'train' ELSE 'test' END AS split, machineID, datetime, failure,
  {", ".join(f"CAST(coalesce(model = '{m}', false) AS INTEGER) AS model_{m}" for m in S.MACHINE_MODELS)}
FROM lab_all, {_FIRST_FOLD} f
WHERE datetime < f.train_end OR (datetime >= f.test_start AND datetime < f.test_end)""")


def transform_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-fold rows scaled, indexed and bucketed by the stored statistics of the training rows."""
    t, lab = _labeled(spark, source_dir)
    root = run_folder(spark, "feature-transform")
    sp.time_split(lab, first_fold(t)).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    fit_transform(rows.where("split = 'train'"), f"{root}/transform")
    return apply_transform(spark, rows, f"{root}/transform", ["split", E, TS, "failure"])


TRANSFORM_FEATURES_SQL = _over_labeled(f"""
, rows AS (
  SELECT CASE WHEN datetime < f.train_end THEN 'train' ELSE 'test' END AS split, l.*
  FROM lab_all l, {_FIRST_FOLD} f
  WHERE datetime < f.train_end OR (datetime >= f.test_start AND datetime < f.test_end)),
train AS (SELECT * FROM rows WHERE split = 'train'),
fitted AS (
  SELECT {", ".join(f"avg({c}) AS {c}_m, stddev_samp({c}) AS {c}_s" for c in sp.NUMERIC_FEATURES)},
         quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS q2, quantile_cont(age, 0.75) AS q3 FROM train),
models AS (
  SELECT model, CAST(row_number() OVER (ORDER BY count(*) DESC, model) - 1 AS INTEGER) AS place
  FROM train WHERE model IS NOT NULL GROUP BY model)
SELECT split, machineID, datetime, failure,
  {", ".join(f"CASE WHEN {c} IS NOT NULL THEN CASE WHEN {c}_s > 0 THEN ({c} - {c}_m) / {c}_s ELSE 0 END END AS {c}_z" for c in sp.NUMERIC_FEATURES)},
  coalesce(place, -1) AS model_index,
  CAST(CAST(age >= q1 AS INTEGER) + CAST(age >= q2 AS INTEGER) + CAST(age >= q3 AS INTEGER) AS INTEGER) AS age_bucket
FROM rows CROSS JOIN fitted LEFT JOIN models USING (model)""")


def sparse_design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-fold rows as sparse model inputs, in which each machine and machine model known from training has a place.

    A place for every machine lets a model learn what is normal for it,
    however large the fleet. Machines that training lacks have no entry.
    """
    t, lab = _labeled(spark, source_dir)
    root = run_folder(spark, "sparse-design")
    sp.time_split(lab, first_fold(t)).write.parquet(f"{root}/rows")
    rows, texts = spark.read.parquet(f"{root}/rows"), ["model", E]
    fit_vocabulary(rows.where("split = 'train'"), texts, root)
    return sparse_features(rows, texts, root, sp.NUMERIC_FEATURES).select(
        "split", E, TS, "failure", "features.size", "features.indices", "features.values")


SPARSE_DESIGN_MATRIX_SQL = _over_labeled(f"""
, rows AS (
  SELECT CASE WHEN datetime < f.train_end THEN 'train' ELSE 'test' END AS split, l.*
  FROM lab_all l, {_FIRST_FOLD} f
  WHERE datetime < f.train_end OR (datetime >= f.test_start AND datetime < f.test_end)),
vocabulary AS (
  SELECT field, value, {len(sp.NUMERIC_FEATURES)} + row_number() OVER (ORDER BY field, value) - 1 AS place
  FROM (SELECT DISTINCT 0 AS field, model AS value FROM rows WHERE split = 'train' AND model IS NOT NULL
        UNION ALL SELECT DISTINCT 1, CAST(machineID AS VARCHAR) FROM rows WHERE split = 'train' AND machineID IS NOT NULL)),
listed AS (
  SELECT r.*, list_filter([
    {", ".join(f"{{'i': {i}, 'v': coalesce(CAST({c} AS DOUBLE), 0)}}" for i, c in enumerate(sp.NUMERIC_FEATURES))},
    {{'i': m.place, 'v': CAST(m.place IS NOT NULL AS DOUBLE)}}, {{'i': e.place, 'v': CAST(e.place IS NOT NULL AS DOUBLE)}}], lambda x: x.v <> 0) AS entries
  FROM rows r LEFT JOIN vocabulary m ON m.field = 0 AND m.value = r.model
  LEFT JOIN vocabulary e ON e.field = 1 AND e.value = CAST(r.machineID AS VARCHAR))
SELECT split, machineID, datetime, failure, {len(sp.NUMERIC_FEATURES)} + (SELECT count(*) FROM vocabulary) AS size,
  list_transform(entries, lambda x: x.i) AS indices, list_transform(entries, lambda x: x.v) AS "values"
FROM listed""")
