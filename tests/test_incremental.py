"""The refreshed labelled table equals a full rebuild, including late rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sqlcheck import assert_same

from fleetcast.plans.features import build_labeled_features
from fleetcast.plans.incremental import FleetInputs, LabeledFeatureStore
from fleetcast.sources.tables import FleetTables


def test_refresh_equals_rebuild(spark, odd, tmp_folder):
    t = FleetTables(spark, odd)
    full = FleetInputs(t.telemetry, t.errors, t.maint, t.failures, t.machines)
    # New arrivals: everything from September, plus scattered late rows from earlier months.
    late = (F.col("datetime") >= F.lit("2015-09-01").cast("timestamp_ntz")) | (F.dayofmonth("datetime") == 13)
    first = FleetInputs(*(df.where(~late) for df in (t.telemetry, t.errors, t.maint, t.failures)),
                        t.machines.where(F.col("machineID") % 2 == 0))
    changes = FleetInputs(*(df.where(late) for df in (t.telemetry, t.errors, t.maint, t.failures)),
                          t.machines.where(F.col("machineID") % 2 == 1))
    store = LabeledFeatureStore(spark, f"{tmp_folder}/table")
    store.build(first)
    store.refresh(full, changes)
    expected = build_labeled_features(full.telemetry, full.errors, full.maint, full.failures, full.machines)
    assert_same(store.read(), expected.toPandas())
