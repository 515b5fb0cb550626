"""The 72-hour sensor features maintained continuously as telemetry arrives, late readings included.

Each micro-batch

1. stores its per-instant partial sums, partitioned by bucket day and batch
   id (a replayed batch overwrites its own partition, so replays are
   idempotent);
2. rebuilds only the buckets it touched, from the partials of every batch;
3. recomputes, per touched machine, the feature rows whose 72-hour window
   covers a touched bucket, and replaces them in the day-partitioned
   feature table.

Only the days a batch touches are read and rewritten, whatever the size of
the history; a reading that arrives after later ones simply touches an
older bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast import schemas as S
from fleetcast.functions.literals import hours
from fleetcast.functions.timekeys import bucket_end
from fleetcast.operators import timeseries as tsops
from fleetcast.session import cut_lineage
from fleetcast.sources.stores import store_exists, upsert_partitions
from fleetcast.sources.tables import clean_readings
from fleetcast.streaming.sources import run_available, state_folder, table_stream

E, TS = S.ENTITY, S.TIME
FIELDS = list(S.SENSOR_FIELDS)
SPAN = (S.WINDOW_BUCKETS - 1) * S.BUCKET_HOURS  # hours from the first to the last bucket of a window
_END = "_end"

FEATURE_COLUMNS = [f"{f}_mean_72h" for f in FIELDS] + [f"{f}_sd_72h" for f in FIELDS]


def _schema(cols) -> T.StructType:
    return T.StructType([T.StructField(TS, T.TimestampNTZType()), T.StructField(E, T.LongType())]
                        + [T.StructField(c, T.DoubleType()) for c in cols] + [T.StructField("day", T.DateType())])


class FeatureStreamState:
    """The folders a feature stream keeps: partial sums, buckets and features."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.partials = f"{root}/partials"
        self.buckets = f"{root}/buckets"
        self.features = f"{root}/features"

    def _read(self, path: str, schema: T.StructType, days) -> DataFrame:
        if not store_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return df.where(F.col("day").isin(days)) if days is not None else df

    def read_features(self) -> DataFrame:
        return self._read(self.features, _schema(FEATURE_COLUMNS), None).select(TS, E, *FEATURE_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        clean = clean_readings(batch).withColumn(_END, bucket_end(TS))
        sums = [F.sum(f).alias(f"{f}_sum") for f in FIELDS] + [F.count(f).alias(f"{f}_n") for f in FIELDS]
        partial = (clean.groupBy(E, _END, TS).agg(*sums)
                   .withColumn("day", F.to_date(_END)).withColumn("batch", F.lit(batch_id)))
        upsert_partitions(partial, self.partials, ["day", "batch"], cluster_by=[E])

        touched = cut_lineage(partial.select(E, _END, "day").distinct())
        days = [r[0] for r in touched.select("day").distinct().collect()]
        if not days:
            return
        # 2. Rebuild touched buckets from the partials of all batches.
        pschema = T.StructType([T.StructField(E, T.LongType()), T.StructField(_END, T.TimestampNTZType()),
                                T.StructField(TS, T.TimestampNTZType())]
                               + [T.StructField(f"{f}_sum", T.DoubleType()) for f in FIELDS]
                               + [T.StructField(f"{f}_n", T.LongType()) for f in FIELDS]
                               + [T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])
        parts = (spark.read.schema(pschema).option("basePath", self.partials).parquet(self.partials)
                 .where(F.col("day").isin(days)).join(touched.select(E, _END), [E, _END], "left_semi"))
        inst = parts.groupBy(E, _END, TS).agg(
            *[F.try_divide(F.sum(f"{f}_sum"), F.sum(f"{f}_n")).alias(f) for f in FIELDS])
        first = [F.min_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(TS))).alias(f) for f in FIELDS]
        rebuilt = inst.groupBy(E, _END).agg(*first).select(F.col(_END).alias(TS), E, *FIELDS)
        old = self._read(self.buckets, _schema(FIELDS), days).select(TS, E, *FIELDS)
        kept = old.join(touched.select(E, F.col(_END).alias(TS)), [E, TS], "left_anti")
        new_buckets = cut_lineage(kept.unionByName(rebuilt).withColumn("day", F.to_date(TS)))
        upsert_partitions(new_buckets, self.buckets, ["day"], cluster_by=[E])

        # 3. Recompute the feature rows whose window covers a touched bucket.
        ranges = cut_lineage(touched.groupBy(E).agg(F.min(_END).alias("lo"), F.max(_END).alias("hi"))
                             .withColumn("hi", F.col("hi") + hours(SPAN)))
        fdays = [r[0] for r in ranges.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))))
                 .distinct().collect()]
        bdays = [r[0] for r in ranges.select(F.explode(F.sequence(F.to_date(F.col("lo") - hours(SPAN)),
                                                                 F.to_date("hi")))).distinct().collect()]
        window_rows = (self._read(self.buckets, _schema(FIELDS), bdays).join(ranges, E)
                       .where((F.col(TS) >= F.col("lo") - hours(SPAN)) & (F.col(TS) <= F.col("hi")))
                       .select(TS, E, *FIELDS))
        fresh = (tsops.rolling_stats(window_rows).join(ranges, E)
                 .where((F.col(TS) >= F.col("lo")) & (F.col(TS) <= F.col("hi"))).select(TS, E, *FEATURE_COLUMNS))
        cur = self._read(self.features, _schema(FEATURE_COLUMNS), fdays).select(TS, E, *FEATURE_COLUMNS)
        stale = cur.join(ranges, E).where((F.col(TS) >= F.col("lo")) & (F.col(TS) <= F.col("hi"))).select(E, TS)
        result = cur.join(stale, [E, TS], "left_anti").unionByName(fresh)
        out = cut_lineage(result.withColumn("day", F.to_date(TS)))
        upsert_partitions(out, self.features, ["day"], cluster_by=[E])


def run_feature_stream(stream: DataFrame, state: FeatureStreamState, checkpoint: str) -> None:
    """Processes everything available on ``stream`` into the feature state."""
    writer = stream.writeStream.foreachBatch(state.apply).option("checkpointLocation", checkpoint)
    run_available(writer)


def telemetry_features_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the telemetry of a source folder and returns the maintained 72-hour features."""
    root = state_folder(spark, "feature-stream", source_dir, "telemetry")
    state = FeatureStreamState(spark, f"{root}/state")
    run_feature_stream(table_stream(spark, source_dir, "telemetry"), state, f"{root}/checkpoint")
    return state.read_features()
