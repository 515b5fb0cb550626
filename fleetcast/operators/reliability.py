"""How components wear out: survival after a replacement, and readings that precede a failure.

Machines may log any number of events, but lives, 3-hour buckets and failure
instants per machine are bounded by time, so windows by machine stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.functions.text import fold_text
from fleetcast.functions.timekeys import MICROS_PER_DAY, bucket_floor, micros
from fleetcast.functions.literals import hours

E, TS = S.ENTITY, S.TIME


def component_lives(telemetry: DataFrame, maint: DataFrame, failures: DataFrame,
                    components: Sequence[str] = S.COMPONENTS) -> DataFrame:
    """One row per replaced component: machine, component, its whole ``days`` in service, and whether it ``failed``.

    A life starts at a replacement while the machine reports readings and ends
    at the component's next failure or replacement, or with the last reading.
    """
    def events(df, text, replaced):
        return df.select(E, TS, fold_text(text).alias("component"), F.lit(replaced).alias("replaced"))

    at = (events(maint, "comp", True).union(events(failures, "failure", False))
          .where(F.col("component").isin(*components))
          .groupBy(E, "component", TS).agg(F.max("replaced").alias("replaced"), F.min("replaced").alias("only_replaced")))
    following = Window.partitionBy(E, "component").orderBy(TS)
    service = telemetry.groupBy(E).agg(F.min(TS).alias("first"), F.max(TS).alias("last"))
    lives = (at.select(E, "component", TS, "replaced", F.lead(TS).over(following).alias("next"),
                       (~F.lead("only_replaced").over(following)).alias("next_failed"))
             .join(service, E).where(F.col("replaced") & (F.col(TS) >= F.col("first")) & (F.col(TS) < F.col("last"))))
    days = F.floor((micros(F.least("next", "last")) - micros(TS)) / MICROS_PER_DAY).cast("int")
    failed = F.coalesce(F.col("next_failed") & (F.col("next") <= F.col("last")), F.lit(False))
    return lives.select(E, "component", days.alias("days"), failed.alias("failed"))


def survival(lives: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of each component, at every age in days at which one failed."""
    by_age = lives.groupBy("component", "days").agg(F.count("*").alias("lives"), F.count_if("failed").alias("failed"))
    ages = Window.partitionBy("component").orderBy("days")
    older = ages.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = by_age.withColumn("at_risk", F.sum("lives").over(older)).where("failed > 0")
    return rows.select("component", "days", "at_risk", "failed",
                       F.product(1 - F.col("failed") / F.col("at_risk")).over(ages).alias("survival"))


def failure_precursors(buckets: DataFrame, failures: DataFrame, before_hours: int = 168,
                       fields: Sequence[str] = S.SENSOR_FIELDS, components: Sequence[str] = S.COMPONENTS,
                       bucket_hours: int = S.BUCKET_HOURS) -> DataFrame:
    """Mean of every sensor at each 3-hour step before the failures of each component.

    ``buckets`` are resampled readings. ``mean_shift`` compares a reading with
    its machine's own average, so that machines with high readings do not
    pass for a sign of failure.
    """
    machine = Window.partitionBy(E)
    readings = buckets.select(E, TS, *fields, *[(F.col(f) - F.avg(f).over(machine)).alias(f"{f}_shift") for f in fields])
    steps = F.explode(F.sequence(F.lit(0), F.lit(before_hours), F.lit(bucket_hours)))
    wanted = (failures.select(E, bucket_floor(TS, bucket_hours).alias("t"), fold_text("failure").alias("component"))
              .where(F.col("component").isin(*components)).distinct()
              .select(E, "t", "component", steps.alias("hours_before"))
              .select(E, "component", "hours_before", (F.col("t") - F.col("hours_before") * hours(1)).alias(TS)))
    means = wanted.join(readings, [E, TS]).groupBy("component", "hours_before").agg(*[
        F.struct(F.lit(f).alias("field"), F.count(f).alias("failures"), F.avg(f).alias("mean_value"),
                 F.avg(f"{f}_shift").alias("mean_shift")).alias(f) for f in fields])
    return (means.select("component", "hours_before", F.explode(F.array(*fields)).alias("m"))
            .select("component", "m.field", "hours_before", "m.failures", "m.mean_value", "m.mean_shift")
            .where("failures > 0"))


def prediction_outcomes(log: DataFrame, features: DataFrame, failures: DataFrame, last_reading,
                        columns: Sequence[str], components: Sequence[str] = S.COMPONENTS,
                        bucket_hours: int = S.BUCKET_HOURS) -> DataFrame:
    """Every served prediction with the features known when it was scored and the failure of the next 24 hours.

    ``features`` lie on the bucket grid, so the latest row at a scoring time is
    the latest at the grid point before it. That is looked up once per machine
    and grid point, and predictions join the result by key: a machine scored
    very often is never sorted in one task. ``last_reading`` is the end of the
    telemetry; an outcome that reaches beyond it without a failure is unknown.
    """
    day = hours(24)
    scored = log.select("request_id", "scored_at", E, "model_version", fold_text("predicted").alias("predicted"),
                        bucket_floor("scored_at", bucket_hours).alias("_grid"), F.col("scored_at").cast("date").alias("_day"))
    row = F.struct(F.col(TS).alias("feature_time"), *columns)
    known = features.select(E, F.col(TS).alias("_grid"), row.alias("_own"))
    asked = scored.select(E, "_grid").distinct().withColumn("_own", F.lit(None).cast(known.schema["_own"].dataType))
    up_to = Window.partitionBy(E).orderBy("_grid").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = (known.union(asked).groupBy(E, "_grid").agg(F.first("_own", ignorenulls=True).alias("_own"))
              .select(E, "_grid", F.last("_own", ignorenulls=True).over(up_to).alias("_row")))

    # A failure matters to predictions of its own day and of the day before.
    near = (failures.select(E, F.struct(F.col(TS).alias("at"), fold_text("failure").alias("component")).alias("_f"))
            .where(F.col("_f.component").isin(*components))
            .select(E, "_f", F.explode(F.array(F.col("_f.at").cast("date"), (F.col("_f.at") - day).cast("date"))).alias("_day"))
            .groupBy(E, "_day").agg(F.collect_set("_f").alias("_fails")))
    following = F.array_min(F.filter("_fails", lambda f: f["at"].between(F.col("scored_at"), F.col("scored_at") + day)))
    outcome = F.coalesce(following["component"], F.when(F.col("scored_at") + day <= last_reading, S.NO_FAILURE))
    return (scored.join(latest, [E, "_grid"], "left").join(near, [E, "_day"], "left")
            .select("request_id", "scored_at", E, "model_version", "predicted", outcome.alias("outcome"),
                    "_row.feature_time", *[f"_row.{c}" for c in columns]))
