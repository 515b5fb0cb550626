"""fleetcast: predictive-maintenance analytics as Spark DataFrame jobs.

The package turns raw fleet inputs (sensor telemetry, error logs, maintenance
records, failures and machine attributes) into labelled per-machine features,
profiles and validates incoming data, and trains, backtests, evaluates and
publishes failure classifiers with Spark MLlib.

Layout
------
functions/  column-level helpers (text folding, time keys, parsing)
sources/    table readers and writers (Parquet, CSV, versioned stores)
operators/  DataFrame -> DataFrame building blocks
plans/      composed jobs taking (spark, source_dir)
streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
