"""Properties of the feature path: isolation between machines, order independence,
no look-ahead in features, unique keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sqlcheck import assert_same

from fleetcast.functions.literals import ntz
from fleetcast.plans.features import FEATURE_COLUMNS, build_labeled_features
from fleetcast.sources.tables import FleetTables


def _inputs(t: FleetTables):
    return [t.telemetry, t.errors, t.maint, t.failures, t.machines]


def test_keys_are_unique(spark, sf001):
    lab = build_labeled_features(*_inputs(FleetTables(spark, sf001)))
    assert lab.groupBy("machineID", "datetime").count().where("count > 1").count() == 0


def test_removing_a_machine_leaves_others_unchanged(spark, sf0001):
    t = FleetTables(spark, sf0001)
    full = build_labeled_features(*_inputs(t))
    victim = full.select("machineID").first()[0]
    without = build_labeled_features(*[df.where(F.col("machineID") != victim) for df in _inputs(t)])
    assert_same(without, full.where(F.col("machineID") != victim).toPandas())


def test_input_order_and_partitioning_do_not_matter(spark, sf0001):
    t = FleetTables(spark, sf0001)
    base = build_labeled_features(*_inputs(t))
    shuffled = [df.orderBy(F.rand(7)).repartition(5) for df in _inputs(t)]
    assert_same(build_labeled_features(*shuffled), base.toPandas())


def test_features_never_look_ahead(spark, odd):
    t = FleetTables(spark, odd)
    cut = dt.datetime(2015, 6, 1)
    full = build_labeled_features(*_inputs(t)).where(F.col("datetime") <= ntz(cut))
    def keep(df):
        return df.where(F.col("datetime") <= ntz(cut))

    ins = _inputs(t)
    early = build_labeled_features(keep(ins[0]), keep(ins[1]), keep(ins[2]), keep(ins[3]), ins[4])
    early = keep(early)
    cols = ["datetime", "machineID", *FEATURE_COLUMNS, "model", "age"]
    assert_same(early.select(*cols), full.select(*cols).toPandas())
