"""Retraining on arrival: each arriving telemetry file is validated before anything else.

The stream watches a folder for new files and carries only their paths. The
files of one folder are one arrival. Each arrival is then read with its own schema, so a
file whose columns or types drifted is seen as it is. The job counts its
rows and its schema anomalies against the telemetry baseline; only a clean
arrival is merged into the telemetry store, followed by a refit of the
exported model on the rebuilt labelled table and its publication. One
record per arrival is written keyed by name, with the size and time of its
files, so a restart never reprocesses one, and a file that is delivered again
with other contents is a new arrival that replaces the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast import schemas as S
from fleetcast.operators import models as md
from fleetcast.operators import validate as va
from fleetcast.plans.features import build_labeled_features
from fleetcast.session import job_folder
from fleetcast.sources.stores import read_store, store_exists, upsert_partitions
from fleetcast.sources.tables import FleetTables, clean_readings
from fleetcast.sources.telemetry_store import TelemetryStore
from fleetcast.streaming.sources import arriving, run_available, state_folder

E, TS = S.ENTITY, S.TIME
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("rows", T.LongType()), T.StructField("anomalies", T.LongType()),
    T.StructField("retrained", T.BooleanType()), T.StructField("model_path", T.StringType()),
    T.StructField("bytes", T.LongType()), T.StructField("changed", T.TimestampType()), T.StructField("arrival", T.StringType()),
])


class ArrivalHandler:
    """Validates, merges, retrains and publishes one arrival at a time."""

    def __init__(self, tables: FleetTables, root: str, params: md.BoostingParams = md.BoostingParams()):
        self.tables, self.root, self.params = tables, root, params
        self.spark = tables.spark
        self.store = TelemetryStore(self.spark, f"{root}/telemetry")
        self.log = f"{root}/arrivals"

    def _ensure_store(self) -> None:
        if not store_exists(self.spark, f"{self.store.path}/data"):
            self.store.create(self.tables.telemetry)

    def handle(self, files: DataFrame, batch_id: int) -> None:
        """Processes each arrival of one micro-batch: a single file, or all files of a folder."""
        name = F.regexp_extract("path", r"([^/]+\.parquet)(?:/.*)?$", 1)
        folder = F.regexp_extract("path", r"^(.*?[^/]+\.parquet)(?:/.*)?$", 1)
        arrivals = files.groupBy(name.alias("arrival"), folder.alias("folder")).agg(
            F.sum("length").alias("bytes"), F.max("modificationTime").alias("changed"))
        new = arrivals.join(self.read_log(), ["arrival", "bytes", "changed"], "left_anti")
        for row in new.orderBy("arrival").collect():
            self.handle_arrival(self.spark.read.parquet(row["folder"]), row)

    def handle_arrival(self, batch: DataFrame, arrival: Row) -> None:
        rows = batch.count()
        anomalies = va.detect_anomalies(self.tables.raw("telemetry"), batch).count()
        model_path = None
        if anomalies == 0:
            # Clean means the baseline's columns and types: times are already zone-less.
            self._ensure_store()
            readings = [c for c in batch.columns if c not in (TS, E)]
            clean = clean_readings(batch, readings).select(TS, E, *readings)
            self.store.upsert(clean.where(clean[TS].isNotNull()))
            telemetry = self.store.read().select(TS, E, *S.SENSOR_FIELDS)
            t = self.tables
            labeled = build_labeled_features(telemetry, t.errors, t.maint, t.failures, t.machines)
            model = md.fit_multiclass(labeled, self.params)
            model_path = md.save_model(model, f"{self.root}/serving/arrival-{arrival['changed']:%Y%m%d%H%M%S}-{arrival['arrival']}")
        record = self.spark.createDataFrame([(rows, anomalies, anomalies == 0, model_path, arrival["bytes"], arrival["changed"],
                                              arrival["arrival"])], ARRIVALS_SCHEMA)
        upsert_partitions(record, self.log, ["arrival"])

    def read_log(self) -> DataFrame:
        if not store_exists(self.spark, self.log):
            return self.spark.createDataFrame([], ARRIVALS_SCHEMA)
        return read_store(self.spark, self.log, ARRIVALS_SCHEMA)


def arrival_paths(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Paths, sizes and times of ``<name>.parquet`` / ``<name>-<part>.parquet`` files arriving in ``folder``, each a file or a folder.

    File contents are not read by the stream.
    """
    listing = "path string, modificationTime timestamp, length bigint, content binary"
    return (spark.readStream.format("binaryFile").schema(listing)
            .load(arriving(folder, name)).drop("content"))


def run_arrivals(paths: DataFrame, handler: ArrivalHandler, checkpoint: str) -> None:
    writer = paths.writeStream.foreachBatch(handler.handle).option("checkpointLocation", checkpoint)
    run_available(writer)


def retrain_on_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watches for arriving telemetry files; validates each and retrains only on clean ones."""
    tables = FleetTables(spark, source_dir)
    root = job_folder(spark, "arrivals", source_dir)
    handler = ArrivalHandler(tables, root)
    # Progress starts anew when a known file has changed; finished arrivals are told by their records.
    progress = state_folder(spark, "arrivals-progress", source_dir, "telemetry_batch")
    run_arrivals(arrival_paths(spark, source_dir, "telemetry_batch"), handler, f"{progress}/checkpoint")
    return handler.read_log().orderBy("arrival").select("rows", "anomalies", "retrained")
