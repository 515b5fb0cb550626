"""Literals whose type Spark would otherwise guess."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal; plain Python datetimes would become zoned."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def hours(n: int) -> Column:
    """A day-time interval of ``n`` hours."""
    return F.expr(f"INTERVAL {int(n)} HOURS")
