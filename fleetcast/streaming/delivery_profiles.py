"""Statistics of every monthly delivery, profiled once as it arrives.

A stream per table reads only files it has not seen, profiles their rows by
month and stores the profiles under the number of the micro-batch, so that a
repeated batch replaces itself. Statistics up to any month are merged from
the stored profiles; rows that came earlier are never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.operators.sketches import PROFILE, column_profiles, merged_statistics
from fleetcast.streaming.sources import run_available, state_folder, table_stream

DELIVERED = ("telemetry", "errors", "maint", "failures")


def run_profiler(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Profiles everything that has arrived since the last run."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        by_month = batch.where(F.col(S.TIME).isNotNull()).withColumn("month", F.trunc(S.TIME, "month"))
        column_profiles(by_month, ["month"], S.SENSOR_FIELDS).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint))


def statistics_by_month(profiles: DataFrame) -> DataFrame:
    """Per column and month, the statistics of all rows up to the end of that month."""
    so_far = Window.partitionBy("column_name").orderBy("month")
    merged = merged_statistics(lambda c: c.over(so_far))
    # Several deliveries may hold rows of one month; all its profiles see the same running statistics.
    return profiles.select("column_name", "month", *[c.alias(name) for name, c in merged.items()]).dropDuplicates(
        ["column_name", "month"])


def delivery_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running statistics of every column of the delivered tables, month by month."""
    found = []
    for name in DELIVERED:
        root = state_folder(spark, "delivery-profiles", source_dir, name)
        run_profiler(table_stream(spark, source_dir, name), f"{root}/{name}/profiles", f"{root}/{name}/checkpoint")
        profiles = spark.read.schema(f"month date, {PROFILE}").parquet(f"{root}/{name}/profiles")
        found.append(statistics_by_month(profiles).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, found)
