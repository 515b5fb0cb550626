"""Declared schemas and fixed vocabularies of the fleet tables."""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = "machineID"
TIME = "datetime"

# Sensor fields of the telemetry table, in table order.
SENSOR_FIELDS = ("volt", "rotate", "pressure", "vibration")
# Error types, replaced components, failure classes and machine models.
ERROR_TYPES = ("error1", "error2", "error3", "error4", "error5")
COMPONENTS = ("comp1", "comp2", "comp3", "comp4")
FAILURE_CLASSES = ("comp1", "comp2", "comp3", "comp4", "none")
NO_FAILURE = "none"
MACHINE_MODELS = ("model1", "model2", "model3", "model4")

# Recency features are reported for instants strictly after this date.
RECENCY_START = "2015-01-01 00:00:00"

# Feature grid: 3-hour buckets, 24 of them in a trailing window (72 hours),
# labels reach 7 feature rows ahead (21 hours on an unbroken grid).
BUCKET_HOURS = 3
WINDOW_BUCKETS = 24
LABEL_REACH_ROWS = 7

TELEMETRY = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("volt", T.DoubleType()),
    T.StructField("rotate", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
])
ERRORS = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("errorID", T.StringType()),
])
MAINT = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("comp", T.StringType()),
])
FAILURES = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("failure", T.StringType()),
])
MACHINES = T.StructType([
    T.StructField("machineID", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("age", T.IntegerType()),
])
TELEMETRY_BATCH = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("volt", T.DoubleType()),
    T.StructField("rotate", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])
PREDICTION_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("machineID", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("predicted", T.StringType()),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("actual", T.StringType()),
])
BACKTEST_FOLDS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("train_end", T.TimestampNTZType()),
    T.StructField("test_start", T.TimestampNTZType()),
    T.StructField("test_end", T.TimestampNTZType()),
])
APPROVAL_THRESHOLDS = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
])

TABLES = {
    "telemetry": TELEMETRY,
    "errors": ERRORS,
    "maint": MAINT,
    "failures": FAILURES,
    "machines": MACHINES,
    "telemetry_batch": TELEMETRY_BATCH,
    "prediction_log": PREDICTION_LOG,
    "backtest_folds": BACKTEST_FOLDS,
    "approval_thresholds": APPROVAL_THRESHOLDS,
}

RAW_INPUTS = ("telemetry", "errors", "maint", "failures", "machines")


def sql_type_name(dtype: T.DataType) -> str:
    """SQL name of a column type: TIMESTAMP_NTZ, BIGINT, INT, DOUBLE, STRING, ..."""
    return dtype.simpleString().upper()
