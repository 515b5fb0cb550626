"""A telemetry store partitioned by calendar day, merged in place by (machine, instant).

A batch touches few days, so an upsert reads only those day partitions
(partition pruning), merges the batch into them, cuts the lineage with a
checkpoint and overwrites just those partitions. New batch columns extend
the store schema; days a batch never touched read the new columns as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast import schemas as S
from fleetcast.session import cut_lineage
from fleetcast.sources.stores import store_exists, upsert_partitions

E, TS = S.ENTITY, S.TIME
DAY = "day"


def merge_readings(store_rows: DataFrame, batch_rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per key; each field is the batch's mean there if it has one, else the store's.

    Merging the same batch twice gives the same rows.
    """
    def shaped(df, src):
        return df.select(TS, E, F.lit(src).alias("_src"),
                         *[(F.col(f) if f in df.columns else F.lit(None)).cast("double").alias(f) for f in fields])

    both = shaped(store_rows, 0).unionByName(shaped(batch_rows, 1))
    merged = [F.coalesce(F.avg(F.when(F.col("_src") == 1, F.col(f))),
                         F.avg(F.when(F.col("_src") == 0, F.col(f)))).alias(f) for f in fields]
    return both.groupBy(E, TS).agg(*merged)


class TelemetryStore:
    """Readings keyed by (machineID, datetime), stored as Parquet partitioned by day."""

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[str] = S.SENSOR_FIELDS):
        self.spark = spark
        self.path = path
        self.fields = list(fields)

    def schema(self, fields: Sequence[str] | None = None) -> T.StructType:
        cols = [T.StructField(TS, T.TimestampNTZType()), T.StructField(E, T.LongType())]
        cols += [T.StructField(f, T.DoubleType()) for f in (fields or self.fields)]
        return T.StructType(cols + [T.StructField(DAY, T.DateType())])

    def _schema_path(self) -> str:
        return f"{self.path}/_fields"

    def _saved_fields(self) -> list[str]:
        if store_exists(self.spark, self._schema_path()):
            return [r["field"] for r in self.spark.read.parquet(self._schema_path()).orderBy("pos").collect()]
        return self.fields

    def _save_fields(self, fields: Sequence[str]) -> None:
        rows = [(i, f) for i, f in enumerate(fields)]
        self.spark.createDataFrame(rows, "pos int, field string").coalesce(1).write.mode("overwrite").parquet(
            self._schema_path())

    def read(self) -> DataFrame:
        fields = self._saved_fields()
        df = self.spark.read.schema(self.schema(fields)).option("basePath", f"{self.path}/data").parquet(
            f"{self.path}/data")
        return df.select(TS, E, *fields)

    def create(self, readings: DataFrame) -> None:
        """Writes the initial store: one averaged row per key."""
        keyed = readings.groupBy(E, TS).agg(*[F.avg(f).alias(f) for f in self.fields])
        self._write(keyed, self.fields)
        self._save_fields(self.fields)

    def _write(self, rows: DataFrame, fields: Sequence[str]) -> None:
        out = rows.select(TS, E, *[F.col(f).cast("double") for f in fields], F.to_date(TS).alias(DAY))
        upsert_partitions(out, f"{self.path}/data", [DAY], cluster_by=[E, TS])

    def upsert(self, batch: DataFrame) -> None:
        """Merges parsed batch rows (datetime not null) into the days they touch."""
        fields = list(dict.fromkeys(self._saved_fields() + [c for c in batch.columns if c not in (TS, E)]))
        days = [r[0] for r in batch.select(F.to_date(TS)).distinct().collect()]
        if not days:
            return
        current = self.read().where(F.to_date(TS).isin(days))
        merged = cut_lineage(merge_readings(current, batch, fields))
        self._save_fields(fields)
        self._write(merged, fields)
