"""Parquet inputs with declared schemas.

Every table is read with its declared ``StructType`` (no inference), so a
file whose layout changed fails loudly instead of silently changing types.
Readings are cleaned once at the source: NaN becomes null, because Spark
aggregates would otherwise let a NaN poison means and deviations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetcast import schemas as S
from fleetcast.functions.text import nan_to_null


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table, read with its declared schema."""
    return spark.read.schema(S.TABLES[name]).parquet(table_path(source_dir, name))


def clean_readings(df: DataFrame, fields=S.SENSOR_FIELDS) -> DataFrame:
    """Replaces NaN readings with null in the given double columns."""
    present = [f for f in fields if f in df.columns]
    return df.withColumns({f: nan_to_null(f) for f in present})


@dataclass
class FleetTables:
    """Lazy handles on the fleet tables of one source folder."""

    spark: SparkSession
    source_dir: str

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def telemetry(self) -> DataFrame:
        return clean_readings(self.raw("telemetry"))

    @property
    def errors(self) -> DataFrame:
        return self.raw("errors")

    @property
    def maint(self) -> DataFrame:
        return self.raw("maint")

    @property
    def failures(self) -> DataFrame:
        return self.raw("failures")

    @property
    def machines(self) -> DataFrame:
        return self.raw("machines")

    @property
    def telemetry_batch(self) -> DataFrame:
        return clean_readings(self.raw("telemetry_batch"), ("volt", "rotate", "vibration", "humidity"))

    @property
    def prediction_log(self) -> DataFrame:
        return self.raw("prediction_log")

    @property
    def backtest_folds(self) -> DataFrame:
        return self.raw("backtest_folds")

    @property
    def approval_thresholds(self) -> DataFrame:
        return self.raw("approval_thresholds")


def collect_small(df: DataFrame, limit: int = 10_000) -> list:
    """Collects a configuration table whose size is bounded by design.

    Raises if the table holds more than ``limit`` rows, so a mis-pointed
    path can never pull a large table through the driver.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} configuration rows, found more")
    return rows


__all__ = ["FleetTables", "clean_readings", "collect_small", "read_table", "table_path"]
