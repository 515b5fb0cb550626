"""Plan shape of the feature path: no Python, no cartesian products, bounded shuffles,
pushed-down scans."""

from __future__ import annotations

import contextlib
import io
import re
from fleetcast.plans.features import labeled_features_from
from fleetcast.plans.explore import series_slice
from fleetcast.sources.tables import FleetTables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(labeled_features_from(FleetTables(spark, sf001)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "Window" in plan
    # Raw readings by instant, bucket partials by (machine, bucket), error
    # buckets, and the per-machine timeline: four shuffles, plus one for the
    # machine table when it is too large to broadcast.
    shuffles = re.findall(r"^\(\d+\) Exchange$", plan, flags=re.M)
    assert len(shuffles) <= 5


def test_flagship_windows_are_partitioned_by_machine(spark, sf001):
    plan = _plan(labeled_features_from(FleetTables(spark, sf001)))
    windows = [b for b in plan.split("\n\n") if b.lstrip().startswith("(") and ") Window" in b.split("\n")[0]]
    assert windows
    for block in windows:
        assert "Arguments: [" in block and "[machineID" in block


def test_slice_filters_reach_the_scan(spark, sf001):
    plan = _plan(series_slice(spark, sf001))
    for f in ("EqualTo(machineID,40000000000)", "GreaterThan(datetime,2015-03-01T00:00)",
              "LessThan(datetime,2015-03-08T00:00)"):
        assert f in plan
