"""Stores replace only their own keys: versions, metric records, registry rows, telemetry days."""

from __future__ import annotations

from pyspark.sql import functions as F

from sqlcheck import assert_same
from fleetcast.plans import ingest
from fleetcast.plans.features import labeled_features_from
from fleetcast.sources.tables import FleetTables
from fleetcast.sources.telemetry_store import TelemetryStore


def test_dataset_versions_are_replaced_one_at_a_time(spark, sf0001, tmp_folder):
    lab = labeled_features_from(FleetTables(spark, sf0001)).cache()
    path = f"{tmp_folder}/datasets"
    ingest.store_dataset(lab, path, "v_a")
    ingest.store_dataset(lab.limit(5), path, "v_b")
    again = ingest.store_dataset(lab, path, "v_a")
    assert again.count() == lab.count()
    all_rows = spark.read.parquet(path)
    assert all_rows.where("version = 'v_b'").count() == 5
    assert all_rows.groupBy("version", "machineID", "datetime").count().where("count > 1").count() == 0


def test_telemetry_upsert_is_idempotent(spark, sf0001, tmp_folder):
    t = FleetTables(spark, sf0001)
    store = TelemetryStore(spark, f"{tmp_folder}/store")
    store.create(t.telemetry)
    parsed = ingest.parse_batch_times(t.telemetry_batch).where("parsed").select(
        "datetime", "machineID", "volt", "rotate", "vibration", "humidity")
    store.upsert(parsed)
    once = store.read().toPandas()
    store.upsert(parsed)
    assert_same(store.read(), once)
    assert "humidity" in store.read().columns
    assert store.read().where(F.col("humidity").isNotNull()).count() > 0
