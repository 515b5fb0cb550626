"""Approximate jobs stay within their stated error against exact answers computed in DuckDB."""

from __future__ import annotations

import pytest

import math

from sqlcheck import duck

from fleetcast.operators.quantiles import order_statistics
from fleetcast.plans import explore, ingest

DRIFT_EXACT_SQL = """
WITH base AS (
  SELECT 'volt' AS field, volt AS x FROM telemetry UNION ALL SELECT 'rotate', rotate FROM telemetry
  UNION ALL SELECT 'vibration', vibration FROM telemetry),
bat AS (
  SELECT 'volt' AS field, volt AS x FROM telemetry_batch UNION ALL SELECT 'rotate', rotate FROM telemetry_batch
  UNION ALL SELECT 'vibration', vibration FROM telemetry_batch),
b AS (SELECT * FROM base WHERE x IS NOT NULL AND NOT isnan(x)),
q AS (SELECT * FROM bat WHERE x IS NOT NULL AND NOT isnan(x)),
ranked AS (SELECT field, x, row_number() OVER (PARTITION BY field ORDER BY x) AS rn,
                  count(*) OVER (PARTITION BY field) AS n FROM b),
edges AS (SELECT r.field, k.k, min(r.x) AS e FROM ranked r, range(1, 10) k(k)
          WHERE r.rn >= ceil(k.k * r.n / 10.0) GROUP BY 1, 2),
binned_b AS (SELECT b.field, 1 + (SELECT count(*) FROM edges e WHERE e.field = b.field AND b.x > e.e) AS bin FROM b),
binned_q AS (SELECT q.field, 1 + (SELECT count(*) FROM edges e WHERE e.field = q.field AND q.x > e.e) AS bin FROM q),
p AS (SELECT field, bin, count(*) / sum(count(*)) OVER (PARTITION BY field) AS p FROM binned_b GROUP BY 1, 2),
r AS (SELECT field, bin, count(*) / sum(count(*)) OVER (PARTITION BY field) AS q FROM binned_q GROUP BY 1, 2),
j AS (SELECT coalesce(p.field, r.field) AS field, coalesce(p.p, 0) AS p, coalesce(r.q, 0) AS q
      FROM p FULL JOIN r ON p.field = r.field AND p.bin = r.bin)
SELECT field,
  0.5 * sum(CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END)
  + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END) AS js
FROM j GROUP BY field"""


def test_drift_within_tolerance(spark, sf001):
    got = {r["field"]: r for r in ingest.detect_drift(spark, sf001).collect()}
    exact = duck(sf001, DRIFT_EXACT_SQL)
    assert set(got) == set(exact["field"])
    for _, row in exact.iterrows():
        assert abs(got[row["field"]]["js"] - row["js"]) <= 0.01


def _ranks(folder, machine, field, value):
    sql = f"""SELECT count(*) FILTER (WHERE x < {value!r}) AS lt, count(*) FILTER (WHERE x <= {value!r}) AS le,
                     count(*) AS n
              FROM (SELECT CASE WHEN isnan({field}) THEN NULL ELSE {field} END AS x FROM telemetry
                    WHERE machineID = {machine}) WHERE x IS NOT NULL"""
    return duck(folder, sql).iloc[0]


def test_machine_quantiles_within_one_percent_of_rank(spark, sf001):
    rows = explore.sensor_quantiles_approx(spark, sf001).collect()
    heavy = max(rows, key=lambda r: r["n"])
    for r in [heavy] + rows[:3]:
        for p, col in ((0.5, "p50"), (0.95, "p95")):
            rk = _ranks(sf001, r["machineID"], r["field"], r[col])
            assert rk["n"] == r["n"]
            target = math.ceil(p * r["n"])
            # Some rank held by this value lies within 1% of n of the exact rank.
            assert rk["lt"] + 1 - 0.01 * r["n"] <= target <= rk["le"] + 0.01 * r["n"]


def test_approximate_profile_within_tolerance(spark, sf001):
    exact = {r["column_name"]: r for r in explore.profile_columns(spark, sf001).collect()}
    approx = {r["column_name"]: r for r in explore.profile_columns_approx(spark, sf001).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert abs(a["distinct"] - e["distinct"]) <= 0.05 * e["distinct"]
        for k in ("rows", "missing", "zeros", "histogram"):
            assert a[k] == e[k]
        if c != "datetime":
            rk = duck(sf001, f"""SELECT count(*) FILTER (WHERE x < {a['median']!r}) AS lt,
                                        count(*) FILTER (WHERE x <= {a['median']!r}) AS le, count(x) AS n
                                 FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL
                                       ELSE CAST({c} AS DOUBLE) END AS x FROM telemetry)""").iloc[0]
            middle = 0.5 * (rk["n"] - 1) + 1
            assert rk["lt"] + 1 - 0.01 * rk["n"] <= middle <= rk["le"] + 0.01 * rk["n"]


def test_order_statistics_collect_no_more_than_the_limit(spark, monkeypatch):
    # Two heavy values with many distinct ones between them.
    low, high = spark.range(40_000).selectExpr("1.0D as x"), spark.range(40_000).selectExpr("2.0D as x")
    between = spark.range(1, 3000).selectExpr("1.0D + id / 3000 as x")
    df = low.union(high).union(between).cache()
    collected, collect = [], type(df).collect

    def counted(self):
        rows = collect(self)
        collected.append(len(rows))
        return rows

    monkeypatch.setattr(type(df), "collect", counted)
    ranks = [0, 39_999, 40_000, 41_499, 42_998, 42_999, 82_998]
    found = order_statistics(df, {"x": ranks}, accuracy=100, collect_limit=100)
    values = [1.0, 1.0, 1 + 1 / 3000, 1.5, 1 + 2999 / 3000, 2.0, 2.0]
    assert [found["x", k] for k in ranks] == pytest.approx(values, abs=1e-12)
    assert max(collected, default=0) <= 100 * len(ranks)
