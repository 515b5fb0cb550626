"""Numbering distinct keys in order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_keys(df: DataFrame, key: str, path: str) -> DataFrame:
    """The distinct values of ``key`` with their 0-based ``place`` in ascending order.

    Keys are dealt to tasks by range and written to the new folder ``path``
    with the number of their range, so a recomputed task cannot move them.
    Each range is numbered by itself and shifted by the sizes of those before.
    """
    (df.select(key).distinct().repartitionByRange(key)
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    keys = df.sparkSession.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keys.groupBy("part").agg(F.count("*").alias("n"))  # one row per task
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    return keys.withColumn("inside", inside).join(starts, "part").select(key, (F.col("start") + F.col("inside")).alias("place"))
