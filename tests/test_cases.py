"""Hand-worked cases for each boundary rule. Inputs are small invented frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import T0, at, events, ramp, telemetry

from fleetcast import schemas as S
from fleetcast.functions.literals import ntz
from fleetcast.functions.timekeys import next_month_start, parse_ntz
from fleetcast.operators import events as ev
from fleetcast.operators import splits as sp
from fleetcast.operators import timeseries as ts


def _by_key(df, *cols):
    return {(r["machineID"], r["datetime"]): r for r in df.collect()}


def test_ramp_gives_one_full_window(spark):
    out = ts.telemetry_features(ramp(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["datetime"] == dt.datetime(2015, 1, 4)
    assert r["volt_mean_72h"] == pytest.approx(34.5)
    assert r["volt_sd_72h"] == pytest.approx(21.213203, abs=1e-6)


def test_buckets_take_first_value(spark):
    b = ts.resample_first(ramp(spark)).orderBy("datetime").collect()
    assert [r["volt"] for r in b] == [float(v) for v in range(0, 72, 3)]
    assert b[0]["datetime"] == at(3)


def test_machines_never_mix(spark):
    df = ramp(spark).unionByName(ramp(spark, machine=2, extra=()).withColumn("volt", F.lit(1000.0))
                                 .withColumns({c: F.lit(1000.0) for c in S.SENSOR_FIELDS}))
    out = {r["machineID"]: r for r in ts.telemetry_features(df).collect()}
    assert set(out) == {1, 2}
    assert out[2]["volt_mean_72h"] == pytest.approx(1000.0)
    assert out[2]["volt_sd_72h"] == pytest.approx(0.0)


def test_null_reading_takes_next_instant(spark):
    tel = ramp(spark).withColumn("volt", F.when(F.col("datetime") == ntz(at(30)), None).otherwise(F.col("volt")))
    r = ts.telemetry_features(tel).first()
    assert r["volt_mean_72h"] == pytest.approx(34.541667, abs=1e-6)


def test_gap_removes_incomplete_windows(spark):
    assert ts.telemetry_features(ramp(spark, skip=(30, 31, 32))).count() == 0


def test_conflicting_readings_are_averaged(spark):
    r = ts.telemetry_features(ramp(spark, extra=[(0, 1, 24.0)])).first()
    assert r["volt_mean_72h"] == pytest.approx(35.0)


def test_nan_reading_counts_as_missing(spark):
    from fleetcast.sources.tables import clean_readings

    tel = clean_readings(ramp(spark, extra=[(1, 1, float("nan"))]))
    r = ts.telemetry_features(tel).first()
    assert r["volt_mean_72h"] == pytest.approx(34.5)


def test_error_counts_total_and_sampled(spark):
    tel = ramp(spark)
    errs = events(spark, S.ERRORS, [(3, 1, "error1"), (4, 1, "ERROR1 "), (6, 1, "error2"), (6, 1, "error 3")])
    total = ev.trailing_event_counts(spark.createDataFrame([(at(72), 1)], "datetime timestamp_ntz, machineID long"),
                                     ev.error_bucket_counts(errs), S.ERROR_TYPES).first()
    assert [total[f"{e}_count_72h"] for e in S.ERROR_TYPES] == [2, 1, 1, 0, 0]
    sampled = ev.rolling_error_sampled(tel, errs).first()
    assert [sampled[f"{e}_count_72h"] for e in S.ERROR_TYPES] == pytest.approx([1, 0.5, 0.5, 0, 0])


def test_days_since_replacement(spark):
    tel = ramp(spark)
    maint = events(spark, S.MAINT, [(dt.datetime(2014, 12, 30, 12), 1, "comp1"), (dt.datetime(2015, 1, 2, 6), 1, "comp1")])
    out = _by_key(ev.days_since_replacement(tel, maint))
    assert (1, T0) not in out
    assert out[(1, at(3))]["comp1_days"] == pytest.approx(1.625)
    assert out[(1, dt.datetime(2015, 1, 2, 6))]["comp1_days"] == 0.0
    assert out[(1, dt.datetime(2015, 1, 3, 18))]["comp1_days"] == pytest.approx(1.5)
    assert all(r["comp2_days"] is None for r in out.values())


def test_simultaneous_replacements_give_one_row(spark):
    tel = telemetry(spark, [(10, 1, 1.0)])
    maint = events(spark, S.MAINT, [(5, 1, "comp1"), (5, 1, "comp2"), (5, 1, "comp1")])
    out = ev.days_since_replacement(tel, maint).where(F.col("datetime") == ntz(at(5))).collect()
    assert len(out) == 1 and out[0]["comp1_days"] == 0.0 and out[0]["comp2_days"] == 0.0


def _grid(spark, days=(4, 5)):
    rows = [(1, dt.datetime(2015, 1, d, h)) for d in days for h in range(0, 24, 3)]
    return spark.createDataFrame(rows, "machineID long, datetime timestamp_ntz")


def test_failure_labels_reach_seven_rows(spark):
    fails = events(spark, S.FAILURES, [(dt.datetime(2015, 1, 5, 6), 1, "comp2")])
    out = _by_key(ev.label_ahead(_grid(spark), fails))
    labelled = sorted(k[1] for k, r in out.items() if r["failure"] == "comp2")
    assert labelled[0] == dt.datetime(2015, 1, 4, 9) and labelled[-1] == dt.datetime(2015, 1, 5, 6)
    assert len(labelled) == 8
    assert sum(r["failure"] == "none" for r in out.values()) == 8


def test_off_grid_failure_lost_unless_snapped(spark):
    fails = events(spark, S.FAILURES, [(dt.datetime(2015, 1, 5, 7), 1, "comp2")])
    plain = ev.label_ahead(_grid(spark), fails)
    assert plain.where("failure != 'none'").count() == 0
    snapped = ev.label_ahead(_grid(spark), fails, snap_hours=3)
    assert snapped.where("failure = 'comp2'").count() == 8


def test_simultaneous_failures_pick_smallest(spark):
    fails = events(spark, S.FAILURES, [(dt.datetime(2015, 1, 5, 6), 1, "comp3"), (dt.datetime(2015, 1, 5, 6), 1, "Comp1 ")])
    out = ev.label_ahead(_grid(spark), fails)
    assert out.count() == 16
    assert {r["failure"] for r in out.where("failure != 'none'").collect()} == {"comp1"}


def test_split_boundaries(spark):
    fold = sp.Fold("v", dt.datetime(2015, 7, 31, 1), dt.datetime(2015, 8, 1, 1), dt.datetime(2015, 9, 1, 1))
    rows = spark.createDataFrame([(1, fold.train_end), (1, fold.test_start), (1, fold.test_end)],
                                 "machineID long, datetime timestamp_ntz")
    out = {r["datetime"]: r["split"] for r in sp.time_split(rows, fold).collect()}
    assert out == {fold.test_start: "test"}


def test_fold_gap_must_cover_label_reach():
    with pytest.raises(ValueError):
        sp.Fold("v", dt.datetime(2015, 7, 31, 12), dt.datetime(2015, 8, 1, 1), dt.datetime(2015, 9, 1, 1)).check()


def test_next_month_start(spark):
    row = spark.range(1).select(next_month_start(ntz("2015-08-01 01:00:00")).alias("a"),
                                next_month_start(ntz("2015-12-01 01:00:00")).alias("b")).first()
    assert row["a"] == dt.datetime(2015, 9, 1, 1) and row["b"] == dt.datetime(2016, 1, 1, 1)


def test_align_columns_fills_missing_indicators(spark):
    a = spark.createDataFrame([(1, "model1")], "machineID long, model string")
    b = spark.createDataFrame([(2, "model2")], "machineID long, model string")
    ta, tb = sp.align_columns(sp.one_hot_own(a).drop("model"), sp.one_hot_own(b).drop("model"))
    assert ta.columns == tb.columns
    assert ta.first().asDict() == {"machineID": 1, "model_model1": 1, "model_model2": 0}
    assert tb.first().asDict() == {"machineID": 2, "model_model1": 0, "model_model2": 1}


def test_class_index_is_code_point_order(spark):
    df = spark.createDataFrame([("none",), ("comp2",), ("none",), ("comp1",)], "failure string")
    out = {r["failure"]: r["class_index"] for r in sp.class_index(df).collect()}
    assert out == {"comp1": 0, "comp2": 1, "none": 2}


def test_exact_quantiles_survive_refinement_and_repeats(spark):
    from fleetcast.operators.quantiles import order_statistics

    df = spark.range(0, 50_000).select((F.col("id") % 7000).cast("double").alias("x"))
    got = order_statistics(df, {"x": [0, 12_345, 49_999]}, collect_limit=500)
    expected = sorted(float(i % 7000) for i in range(50_000))
    assert [got[("x", k)] for k in (0, 12_345, 49_999)] == [expected[0], expected[12_345], expected[49_999]]


def test_parse_rejects_bad_text(spark):
    texts = [" 2016-01-01 00:00:00 ", "2016-02-30 01:00:00", "01/02/2016 03:00", "", None,
             "2016-01-03T04:00:00Z", "2016-01-01 24:00:00", "2015-03-08 02:30:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ntz("t")).collect()]
    assert got == [dt.datetime(2016, 1, 1), None, None, None, None, None, None, dt.datetime(2015, 3, 8, 2, 30)]


def test_hash_split_matches_known_md5(spark):
    import hashlib

    rows = spark.createDataFrame([(40000000001, dt.datetime(2015, 6, 21, 12))], "machineID long, datetime timestamp_ntz")
    b = sp.hash_split(rows).first()["bucket"]
    h = int(hashlib.md5(b"40000000001|2015-06-21 12:00:00").hexdigest()[:8], 16)
    assert b == h % 3


def test_random_holdout_share(spark):
    rows = spark.range(20_000).select(F.lit(1).cast("long").alias("machineID"),
                                      F.timestamp_add("HOUR", F.col("id").cast("int"), ntz("2015-01-01 00:00:00")).alias("datetime"))
    share = sp.random_holdout(rows).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.005
    again = sp.random_holdout(rows.repartition(7)).where("split = 'test'").count()
    assert again == sp.random_holdout(rows).where("split = 'test'").count()


def test_pivot_and_unpivot_round_trip(spark):
    tel = ramp(spark, machine=1, hours=6).unionByName(ramp(spark, machine=2, hours=6, extra=[(0, 2, 10.0)]))
    wide = ts.pivot_readings(tel, [1, 2], "volt")
    assert sorted(wide.columns) == ["1", "2", "datetime"]
    first = wide.where(F.col("datetime") == ntz(T0)).first()
    assert first["1"] == 0.0 and first["2"] == 5.0
    back = ts.unpivot_readings(wide, "volt").collect()
    assert [(r["machineID"], r["datetime"]) for r in back] == sorted((m, at(h)) for m in (1, 2) for h in range(6))
    with pytest.raises(ValueError):
        ts.pivot_readings(tel, list(range(2000)), "volt")
