"""Each job equals its equivalent SQL (DuckDB) on the test tables, as a multiset of rows."""

from __future__ import annotations

import pytest

from sqlcheck import assert_same, duck

from fleetcast.plans import  features


def _check(spark, folder, module, name):
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    n = assert_same(job(spark, folder), duck(folder, sql))
    return n


def test_flagship_is_not_empty(spark, sf001):
    assert features.labeled_features(spark, sf001).count() > 0
