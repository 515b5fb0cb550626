"""Incremental refresh of the stored labelled feature table.

New input rows change only some (machine, time) rows of the table:

- a reading or an error at x changes the rows whose 72-hour window holds it,
  from x's bucket end to 69 hours later;
- a replacement at x changes the machine's recency from x on;
- a failure at x changes the labels of the rows reaching it;
- a changed machine record changes all of that machine's rows;
- labels look 7 rows ahead, so the range also starts 7 stored rows earlier.

Only those ranges are recomputed, from inputs restricted to the affected
machines with 72 hours of look-back and a look-ahead of 7 stored rows, and
they replace the stored rows in the day partitions they touch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.functions.literals import hours, ntz
from fleetcast.functions.timekeys import bucket_end
from fleetcast.plans.features import LABELED_COLUMNS, build_labeled_features
from fleetcast.session import cut_lineage
from fleetcast.sources.stores import upsert_partitions

E, TS = S.ENTITY, S.TIME
SPAN = (S.WINDOW_BUCKETS - 1) * S.BUCKET_HOURS
LOOKBACK = S.WINDOW_BUCKETS * S.BUCKET_HOURS
_FAR_PAST, _FAR_FUTURE = "1900-01-01 00:00:00", "9000-01-01 00:00:00"


@dataclass
class FleetInputs:
    """The five raw inputs (telemetry with NaN already null)."""

    telemetry: DataFrame
    errors: DataFrame
    maint: DataFrame
    failures: DataFrame
    machines: DataFrame


class LabeledFeatureStore:
    """The labelled feature table, stored as Parquet partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._schema = None

    def _write(self, df: DataFrame) -> None:
        upsert_partitions(df.select(*LABELED_COLUMNS, F.to_date(TS).alias("day")), self.path, ["day"],
                          cluster_by=[E])

    def build(self, inputs: FleetInputs) -> None:
        df = build_labeled_features(inputs.telemetry, inputs.errors, inputs.maint, inputs.failures, inputs.machines)
        self._schema = df.schema
        self._write(df)

    def read(self) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(self.path).select(*LABELED_COLUMNS)

    def affected_ranges(self, changes: FleetInputs) -> DataFrame:
        """Per machine, the first and last feature time the changes can alter."""
        span = hours(SPAN)
        end = bucket_end(TS)
        parts = [
            changes.telemetry.select(E, end.alias("lo"), (end + span).alias("hi")),
            changes.errors.select(E, end.alias("lo"), (end + span).alias("hi")),
            changes.maint.select(E, F.col(TS).alias("lo"), ntz(_FAR_FUTURE).alias("hi")),
            changes.failures.select(E, F.col(TS).alias("lo"), F.col(TS).alias("hi")),
            changes.machines.select(E, ntz(_FAR_PAST).alias("lo"), ntz(_FAR_FUTURE).alias("hi")),
        ]
        spans = parts[0]
        for p in parts[1:]:
            spans = spans.unionByName(p)
        return spans.groupBy(E).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    def _neighbours(self, ranges: DataFrame, reach: int, ahead: bool, near_days: int = 14) -> DataFrame:
        """Per machine, the time of the ``reach``-th stored row before ``lo`` (or after ``hi``).

        Stored rows are looked up first in the day partitions within
        ``near_days`` of the ranges (pruned by literal day bounds); only
        machines with fewer than ``reach`` rows there are looked up in the
        whole table.
        """
        edge, out = ("hi", "hi_ext") if ahead else ("lo", "lo_ext")
        beyond = (F.col(TS) > F.col(edge)) if ahead else (F.col(TS) < F.col(edge))
        order = F.col(TS) if ahead else F.col(TS).desc()
        pick = F.max(TS) if ahead else F.min(TS)

        def nearest(stored: DataFrame, rng: DataFrame) -> DataFrame:
            rows = stored.join(rng.select(E, edge), E).where(beyond)
            ranked = rows.withColumn("_rn", F.row_number().over(Window.partitionBy(E).orderBy(order)))
            return ranked.where(F.col("_rn") <= reach).groupBy(E).agg(pick.alias(out), F.count(F.lit(1)).alias("_n"))

        bound = ranges.agg(F.min(edge), F.max(edge)).first()
        stored = self.read().select(E, TS)
        if bound[0] is None:
            return ranges.select(E, F.lit(None).cast("timestamp_ntz").alias(out)).where(F.lit(False))
        day = F.to_date(TS)
        near = stored.where((day >= F.date_sub(F.to_date(ntz(bound[0])), near_days))
                            & (day <= F.date_add(F.to_date(ntz(bound[1])), near_days)))
        found = cut_lineage(nearest(near, ranges))
        short = ranges.join(found.where(F.col("_n") >= reach).select(E), E, "left_anti")
        rest = nearest(stored, short)
        complete = found.join(short.select(E), E, "left_anti").select(E, out)
        return complete.unionByName(rest.select(E, out))

    def refresh(self, full: FleetInputs, changes: FleetInputs, reach: int = S.LABEL_REACH_ROWS) -> None:
        """Recomputes the rows the changes affect and upserts them by machine and time."""
        ranges = cut_lineage(self.affected_ranges(changes))
        before = self._neighbours(ranges, reach, ahead=False)
        after = self._neighbours(ranges, reach, ahead=True)
        ranges = cut_lineage(ranges.join(before, E, "left").join(after, E, "left")
                             .withColumn("lo_ext", F.coalesce("lo_ext", "lo"))
                             .withColumn("hi_ext", F.coalesce("hi_ext", "hi")))
        look = hours(LOOKBACK)

        def window(df: DataFrame, back: bool = True) -> DataFrame:
            lo = F.col("lo_ext") - look if back else F.col("lo_ext")
            return (df.join(ranges.select(E, "lo_ext", "hi_ext"), E)
                    .where((F.col(TS) >= lo) & (F.col(TS) <= F.col("hi_ext")))
                    .drop("lo_ext", "hi_ext"))

        machines = ranges.select(E)
        fresh = build_labeled_features(
            window(full.telemetry), window(full.errors),
            full.maint.join(ranges.select(E, "hi_ext"), E).where(F.col(TS) <= F.col("hi_ext")).drop("hi_ext"),
            window(full.failures, back=False),
            full.machines.join(machines, E, "left_semi"))
        keep = ranges.select(E, "lo_ext", "hi")
        in_range = (F.col(TS) >= F.col("lo_ext")) & (F.col(TS) <= F.col("hi"))
        fresh = fresh.join(keep, E).where(in_range).select(*LABELED_COLUMNS)
        days = [r[0] for r in fresh.select(F.to_date(TS)).union(
            self.read().join(keep, E).where(in_range).select(F.to_date(TS))).distinct().collect()]
        if not days:
            return
        current = self.read().where(F.to_date(TS).isin(days))
        stale = current.join(keep, E).where(in_range).select(E, TS)
        merged = cut_lineage(current.join(stale, [E, TS], "left_anti").unionByName(fresh))
        self._write(merged)
