"""Jobs on component wear: survival, signs before a failure, and what became of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.literals import ntz
from fleetcast.operators import reliability as rl
from fleetcast.operators.timeseries import resample_first
from fleetcast.plans.features import FEATURE_COLUMNS, LABELED_FEATURES_SQL, labeled_features_from
from fleetcast.plans.sqltext import BUCKETS_CTE, fold
from fleetcast.sources.tables import FleetTables

_COMPONENTS = "('comp1', 'comp2', 'comp3', 'comp4')"


def component_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each component still working at every age in days, to plan replacements before wear-out."""
    t = FleetTables(spark, source_dir)
    return rl.survival(rl.component_lives(t.raw("telemetry"), t.maint, t.failures))


COMPONENT_SURVIVAL_SQL = f"""
WITH span AS (SELECT machineID, min(datetime) AS lo, max(datetime) AS hi FROM telemetry GROUP BY machineID),
r AS (SELECT DISTINCT machineID, datetime, {fold('comp')} AS component FROM maint),
f AS (SELECT DISTINCT machineID, datetime, {fold('failure')} AS component FROM failures),
starts AS (
  SELECT r.*, hi,
    (SELECT min(n.datetime) FROM r n WHERE n.machineID = r.machineID AND n.component = r.component AND n.datetime > r.datetime) AS replaced,
    (SELECT min(f.datetime) FROM f WHERE f.machineID = r.machineID AND f.component = r.component AND f.datetime > r.datetime) AS broke
  FROM r JOIN span USING (machineID) WHERE r.component IN {_COMPONENTS} AND r.datetime >= lo AND r.datetime < hi),
lives AS (
  SELECT component, CAST(floor(date_diff('microsecond', datetime, least(hi, replaced, broke)) / 86400000000.0) AS INTEGER) AS days,
         coalesce(broke = least(hi, replaced, broke), false) AS failed FROM starts),
ages AS (
  SELECT component, days, count(*) FILTER (WHERE failed) AS failed,
         sum(count(*)) OVER (PARTITION BY component ORDER BY days DESC) AS at_risk
  FROM lives GROUP BY component, days)
SELECT component, days, CAST(at_risk AS BIGINT) AS at_risk, failed,
       (SELECT product(1 - b.failed / b.at_risk) FROM ages b WHERE b.component = a.component AND b.days <= a.days) AS survival
FROM ages a WHERE failed > 0"""


def failure_precursors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average course of every sensor in the week before each component's failures."""
    t = FleetTables(spark, source_dir)
    return rl.failure_precursors(resample_first(t.telemetry), t.failures)


FAILURE_PRECURSORS_SQL = "WITH" + BUCKETS_CTE + f""",
long AS (
  SELECT machineID, bend, 'volt' AS field, volt AS v FROM buckets
  UNION ALL SELECT machineID, bend, 'rotate', rotate FROM buckets
  UNION ALL SELECT machineID, bend, 'pressure', pressure FROM buckets
  UNION ALL SELECT machineID, bend, 'vibration', vibration FROM buckets),
own AS (SELECT machineID, field, avg(v) AS usual FROM long GROUP BY machineID, field),
f AS (
  SELECT DISTINCT machineID, time_bucket(INTERVAL 3 HOUR, datetime) AS t, {fold('failure')} AS component FROM failures)
SELECT component, field, CAST(h AS INTEGER) AS hours_before, count(v) AS failures, avg(v) AS mean_value,
       avg(v - usual) AS mean_shift
FROM f, generate_series(0, 168, 3) s(h) JOIN long ON long.machineID = f.machineID AND bend = t - to_hours(h)
JOIN own USING (machineID, field)
WHERE component IN {_COMPONENTS} AND v IS NOT NULL GROUP BY ALL"""


def prediction_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every served prediction with the features known at that time and the failure that followed, if any."""
    t = FleetTables(spark, source_dir)
    last = t.raw("telemetry").agg(F.max("datetime")).first()[0]
    end = ntz(last) if last else F.lit(None).cast("timestamp_ntz")
    return rl.prediction_outcomes(t.prediction_log, labeled_features_from(t), t.failures, end,
                                  [*FEATURE_COLUMNS, "model", "age"])


_HEAD, _TAIL = LABELED_FEATURES_SQL.rsplit("\nSELECT tf.datetime", 1)
PREDICTION_OUTCOMES_SQL = f"""{_HEAD},
known AS (SELECT tf.datetime{_TAIL}),
broke AS (SELECT machineID, datetime, {fold('failure')} AS component FROM failures),
found AS (
  SELECT p.request_id, min({{'at': b.datetime, 'component': b.component}}).component AS component
  FROM prediction_log p JOIN broke b ON b.machineID = p.machineID AND b.component IN {_COMPONENTS}
    AND b.datetime BETWEEN p.scored_at AND p.scored_at + INTERVAL 24 HOUR
  GROUP BY p.request_id)
SELECT p.request_id, p.scored_at, p.machineID, p.model_version, {fold('p.predicted')} AS predicted,
  CASE WHEN found.component IS NOT NULL THEN found.component
       WHEN p.scored_at + INTERVAL 24 HOUR <= (SELECT max(datetime) FROM telemetry) THEN 'none' END AS outcome,
  k.datetime AS feature_time, {", ".join(f"k.{c}" for c in [*FEATURE_COLUMNS, "model", "age"])}
FROM prediction_log p ASOF LEFT JOIN known k ON k.machineID = p.machineID AND k.datetime <= p.scored_at
LEFT JOIN found ON found.request_id = p.request_id"""
