"""Random small fleets: the 72-hour features equal a plain-Python computation.

The readings are generated by hypothesis for the test: repeated instants,
nulls, minutes off the hour and gaps.
"""

from __future__ import annotations

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetcast import schemas as S
from fleetcast.operators import timeseries as ts

T0 = dt.datetime(2015, 1, 1)
reading = st.tuples(st.sampled_from([1, 2]), st.integers(0, 100), st.sampled_from([0, 0, 0, 17, 59]),
                    st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)))


def brute_force(rows):
    inst = {}
    for m, h, minute, v in rows:
        inst.setdefault((m, T0 + dt.timedelta(hours=h, minutes=minute)), []).append(v)
    avg = {k: (statistics.fmean([x for x in vs if x is not None]) if any(x is not None for x in vs) else None)
           for k, vs in inst.items()}
    buckets = {}
    for (m, t), v in sorted(avg.items(), key=lambda kv: kv[0][1]):
        end = T0 + dt.timedelta(hours=(int((t - T0).total_seconds() // 10800) + 1) * 3)
        if v is not None and (m, end) not in buckets:
            buckets[(m, end)] = v
    out = {}
    for (m, end) in buckets:
        vals = [buckets.get((m, end - dt.timedelta(hours=3 * k))) for k in range(24)]
        if all(v is not None for v in vals):
            out[(m, end)] = (statistics.fmean(vals), statistics.stdev(vals))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=0, max_size=40), st.sets(st.integers(0, 100), max_size=10))
def test_rolling_features_match_brute_force(spark, extra, gaps):
    # A dense base of hourly readings with random gaps, plus random extra rows.
    rows = [(m, h, 0, float(h % 13) + m) for m in (1, 2) for h in range(101) if h not in gaps] + list(extra)
    df = spark.createDataFrame([(T0 + dt.timedelta(hours=h, minutes=mi), m, v, v, v, v) for m, h, mi, v in rows],
                               S.TELEMETRY)
    got = {(r["machineID"], r["datetime"]): (r["volt_mean_72h"], r["volt_sd_72h"])
           for r in ts.telemetry_features(df).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for k, (mean, sd) in want.items():
        assert math.isclose(got[k][0], mean, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[k][1], sd, rel_tol=1e-9, abs_tol=1e-9)
