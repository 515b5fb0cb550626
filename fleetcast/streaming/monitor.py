"""Daily serving statistics kept up to date as prediction records stream in.

A streaming aggregation keeps per (day, version, class) counts and score
sums in Spark's state store; every micro-batch emits the complete, small
result, which is written as a new snapshot. Readers take the latest
snapshot, so a failed write never exposes a partial table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.text import fold_text
from fleetcast.streaming.sources import run_available, state_folder, table_stream


def stats_state(log: DataFrame) -> DataFrame:
    """Mergeable daily statistics: requests, and sum and count of top scores."""
    top = F.array_max("scores")
    return (log.groupBy(F.to_date("scored_at").alias("day"), "model_version", fold_text("predicted").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum(top).alias("top_sum"), F.count(top).alias("top_n")))


def run_monitor(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Runs the monitor over everything available; results go to ``out_path``."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/snapshot={batch_id:012d}")

    writer = (stats_state(stream).writeStream.outputMode("complete").foreachBatch(commit)
              .option("checkpointLocation", checkpoint))
    run_available(writer)


def read_monitor(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest snapshot of the daily statistics."""
    snaps = spark.read.parquet(out_path)
    latest = snaps.agg(F.max("snapshot")).first()[0]
    cur = snaps.where(F.col("snapshot") == latest)
    mean = F.try_divide(F.col("top_sum"), F.col("top_n"))
    return cur.select("day", "model_version", "predicted", "requests", mean.alias("mean_top_score"))


def prediction_monitor_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the prediction log and returns the continuously maintained daily statistics."""
    root = state_folder(spark, "prediction-monitor", source_dir, "prediction_log")
    run_monitor(table_stream(spark, source_dir, "prediction_log"), f"{root}/stats", f"{root}/checkpoint")
    return read_monitor(spark, f"{root}/stats")
