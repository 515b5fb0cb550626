"""Keyed Parquet stores that rewrite only the keys they are given.

A store is a Parquet folder partitioned by a key column. Writing uses
dynamic partition overwrite, so a batch replaces exactly the partitions it
holds: rerunning a job replaces its own records and leaves all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def upsert_partitions(df: DataFrame, path: str, keys: Sequence[str], cluster_by: Sequence[str] = ()) -> None:
    """Writes ``df`` partitioned by ``keys``, replacing only the partitions present in it.

    With ``cluster_by``, rows are first range-partitioned by the keys and
    those columns: each task then holds a contiguous slice of partitions,
    so a partition gets one or a few files instead of one per task, and a
    very large partition is still split across tasks by the extra columns.
    """
    if cluster_by:
        df = df.repartitionByRange(*keys, *cluster_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*keys).parquet(path))


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a store with its declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def store_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written Parquet store."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
