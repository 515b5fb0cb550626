"""Small frames for hand-worked cases. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fleetcast import schemas as S

T0 = dt.datetime(2015, 1, 1)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def telemetry(spark, rows):
    """rows: (hour offset or datetime, machine, value) with the value in every sensor field."""
    out = []
    for h, m, v in rows:
        t = at(h) if not isinstance(h, dt.datetime) else h
        out.append((t, m, v, v, v, v))
    return spark.createDataFrame(out, S.TELEMETRY)


def ramp(spark, machine=1, hours=72, skip=(), extra=()):
    rows = [(h, machine, float(h)) for h in range(hours) if h not in skip]
    return telemetry(spark, rows + list(extra))


def events(spark, schema, rows):
    return spark.createDataFrame([(t if isinstance(t, dt.datetime) else at(t), m, c) for t, m, c in rows], schema)
