"""Stored column profiles against exact statistics, and deliveries that arrive one by one."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from fleetcast.streaming import delivery_profiles as dp
from fleetcast.streaming.sources import table_stream


def check(found: pd.DataFrame, source_dir: str, tables=dp.DELIVERED) -> None:
    """Compares every row with an exact count over all rows up to the end of its month."""
    checked = 0
    for name in tables:
        rows = pd.read_parquet(f"{source_dir}/{name}.parquet")
        months = rows["datetime"].dt.to_period("M")
        own = found[found["table_name"] == name].set_index(["column_name", "month"])
        assert len(own) == len(rows.columns) * months.nunique()
        for (column, month), r in own.iterrows():
            values = rows[column][months <= pd.Period(month, "M")]
            present = values.dropna()
            assert (r["rows"], r["missing"]) == (len(values), len(values) - len(present))
            assert abs(r["distinct"] - present.nunique()) <= 0.05 * present.nunique()
            if column in ("volt", "rotate", "pressure", "vibration") and len(present):
                assert abs(r["mean"] - present.mean()) < 1e-9 * abs(present.mean()) and (present == r["median"]).any()
                below, upto = (present < r["median"]).sum(), (present <= r["median"]).sum()
                assert below - 0.01 * len(present) <= len(present) / 2 <= upto + 0.01 * len(present)
            elif column in ("errorID", "comp", "failure") and len(present):
                counts = sorted((-n, t) for t, n in present.value_counts().items())
                assert abs(r["mean_length"] - present.str.len().mean()) < 1e-9 and list(r["top_values"]) == [t for _, t in counts[:10]]
            else:
                assert pd.isna(r["mean"]) and pd.isna(r["median"]) and pd.isna(r["mean_length"]) and r["top_values"] is None
            checked += 1
    assert checked


def test_statistics_of_all_deliveries(spark, sf001, odd):
    for folder in (sf001, odd):
        check(dp.delivery_statistics(spark, folder).toPandas(), folder)


def test_a_new_month_is_merged_without_reading_old_files(spark, sf0001, tmp_folder):
    rows = spark.read.parquet(f"{sf0001}/errors.parquet")
    late = F.col("datetime") >= F.lit("2015-06-10").cast("timestamp_ntz")
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    rows.where(~late).coalesce(1).write.parquet(f"{landing}/errors-1.parquet")
    for _ in range(2):  # a run without arrivals changes nothing
        dp.run_profiler(table_stream(spark, landing, "errors"), f"{state}/profiles", f"{state}/checkpoint")
    assert spark.read.parquet(f"{state}/profiles").select("batch").distinct().count() == 1
    old = spark.read.parquet(f"{landing}/errors-1.parquet").inputFiles()
    rows.where(late).coalesce(1).write.parquet(f"{landing}/errors-2.parquet")
    dp.run_profiler(table_stream(spark, landing, "errors"), f"{state}/profiles", f"{state}/checkpoint")
    profiles = spark.read.parquet(f"{state}/profiles")
    newest = profiles.where("batch = 1 and column_name = 'errorID'").agg(F.sum("rows")).first()[0]
    assert old and newest == rows.where(late).count()
    found = dp.statistics_by_month(profiles).withColumn("table_name", F.lit("errors")).toPandas()
    check(found, sf0001, ["errors"])
