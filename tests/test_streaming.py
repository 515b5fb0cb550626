"""Streaming jobs equal their batch counterparts whatever the arrival order,
and a restart neither loses nor repeats an arrival. Arrival files are made
up from the test tables by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from sqlcheck import assert_same
from fleetcast.operators import timeseries as ts
from fleetcast.sources.tables import FleetTables, read_table
from fleetcast.streaming.sources import table_stream
from fleetcast.streaming.stream_features import FeatureStreamState, run_feature_stream, telemetry_features_stream


def _drop(df, folder, name, part):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage_{part}")
    import glob
    import shutil

    src = glob.glob(f"{folder}/_stage_{part}/part-*.parquet")[0]
    shutil.copy(src, f"{folder}/{name}-{part:03d}.parquet")


def test_feature_stream_handles_late_readings(spark, sf0001, tmp_folder):
    tel = read_table(spark, sf0001, "telemetry")
    landing = f"{tmp_folder}/landing"
    # Three arrivals: the second half of the year, then the first half, then a few
    # rows of the second half again (repeated, late readings).
    cut = F.col("datetime") >= F.lit("2015-07-01").cast("timestamp_ntz")
    _drop(tel.where(cut), landing, "telemetry", 1)
    state = FeatureStreamState(spark, f"{tmp_folder}/state")
    run_feature_stream(table_stream(spark, landing, "telemetry", 1), state, f"{tmp_folder}/cp")
    _drop(tel.where(~cut), landing, "telemetry", 2)
    late = tel.where(cut).orderBy("datetime").limit(200)
    _drop(late, landing, "telemetry", 3)
    run_feature_stream(table_stream(spark, landing, "telemetry", 1), state, f"{tmp_folder}/cp")
    expected = ts.telemetry_features(FleetTables(spark, sf0001).telemetry.unionByName(
        FleetTables(spark, sf0001).telemetry.where(cut).orderBy("datetime").limit(200)))
    assert_same(state.read_features(), expected.toPandas())
    # A restart with nothing new changes nothing.
    run_feature_stream(table_stream(spark, landing, "telemetry", 1), state, f"{tmp_folder}/cp")
    assert state.read_features().count() == expected.count()
