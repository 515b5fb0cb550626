"""Event logs (errors, replacements, failures) aligned to the sensor timeline.

As-of and trailing-window lookups are computed without range joins: event
rows and the probe rows that need a value are unioned into one per-machine
timeline and ordered by time, so a single window pass answers every probe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.functions.literals import hours as hours_interval
from fleetcast.functions.literals import ntz
from fleetcast.functions.text import code_to_name, fold_text
from fleetcast.functions.timekeys import MICROS_PER_DAY, bucket_end, bucket_floor, bucket_index, elapsed_days, micros

E, TS = S.ENTITY, S.TIME


def indicator_columns(category: Column, vocabulary: Sequence[str], cast: str = "int") -> list[Column]:
    """One 0/1 column per vocabulary value; null or unknown text gives all zeros."""
    folded = fold_text(category)
    return [folded.eqNullSafe(F.lit(v)).cast(cast).alias(v) for v in vocabulary]


def event_indicators(errors: DataFrame, vocabulary: Sequence[str] = S.ERROR_TYPES,
                     category: str = "errorID") -> DataFrame:
    """One row per event with a 0/1 column per category of a fixed vocabulary."""
    return errors.select(TS, E, *indicator_columns(F.col(category), vocabulary))


def align_errors(telemetry: DataFrame, errors: DataFrame,
                 vocabulary: Sequence[str] = S.ERROR_TYPES) -> DataFrame:
    """Error counts per type at every distinct telemetry (machine, instant), 0 when none.

    Both sides are aggregated on (machine, instant), so the left join reuses
    their partitioning; errors off the timeline drop out.
    """
    timeline = telemetry.select(E, TS).distinct()
    counts = (event_indicators(errors, vocabulary)
              .groupBy(E, TS).agg(*[F.sum(v).alias(v) for v in vocabulary]))
    return (timeline.join(counts, [E, TS], "left")
            .select(TS, E, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in vocabulary]))


def align_repairs(telemetry: DataFrame, maint: DataFrame,
                  vocabulary: Sequence[str] = S.COMPONENTS) -> DataFrame:
    """Replacement flags on the union of telemetry instants and maintenance instants.

    One aggregate over the union keeps earlier repairs (before any reading)
    and makes repeated records harmless.
    """
    zeros = [F.lit(0).alias(v) for v in vocabulary]
    timeline = telemetry.select(E, TS, *zeros)
    flags = maint.select(E, TS, *indicator_columns(F.col("comp"), vocabulary))
    return (timeline.unionByName(flags).groupBy(E, TS)
            .agg(*[F.max(v).cast("int").alias(v) for v in vocabulary])
            .select(TS, E, *vocabulary))


def error_bucket_counts(errors: DataFrame, vocabulary: Sequence[str] = S.ERROR_TYPES,
                        bucket_hours: int = S.BUCKET_HOURS) -> DataFrame:
    """Errors per machine, bucket end and type; every row counts, repeats included."""
    ind = event_indicators(errors, vocabulary).withColumn(TS, bucket_end(TS, bucket_hours))
    return ind.groupBy(E, TS).agg(*[F.sum(v).alias(v) for v in vocabulary])


def fleet_grid(telemetry: DataFrame, bucket_hours: int = S.BUCKET_HOURS,
               window: int = S.WINDOW_BUCKETS) -> DataFrame:
    """Every machine in telemetry at every bucket end from the first full window to the last bucket.

    The bounds are two scalars; the grid is generated per machine.
    """
    ends = telemetry.select(bucket_end(TS, bucket_hours).alias(TS))
    row = ends.agg(F.min(TS).alias("lo"), F.max(TS).alias("hi")).first()
    machines = telemetry.select(E).distinct()
    if row["lo"] is None:
        return machines.select(F.lit(None).cast("timestamp_ntz").alias(TS), E).where(F.lit(False))
    first = F.timestamp_add("HOUR", F.lit((window - 1) * bucket_hours), ntz(row["lo"]))
    seq = F.sequence(first, ntz(row["hi"]), hours_interval(bucket_hours))
    return machines.select(F.explode(seq).alias(TS), E)


def trailing_event_counts(probes: DataFrame, bucket_counts: DataFrame, vocabulary: Sequence[str],
                          bucket_hours: int = S.BUCKET_HOURS, window: int = S.WINDOW_BUCKETS,
                          count_type: str = "long") -> DataFrame:
    """For each probe (machine, grid instant t), sums of bucket counts over [t - span, t).

    Probes and bucket counts share one per-machine timeline; a range frame
    over the bucket index adds the ``window`` buckets ending at t.
    """
    p = probes.select(E, TS, F.lit(True).alias("_probe"), *[F.lit(None).cast(count_type).alias(v) for v in vocabulary])
    c = bucket_counts.select(E, TS, F.lit(False).alias("_probe"), *[F.col(v).cast(count_type).alias(v) for v in vocabulary])
    w = (Window.partitionBy(E).orderBy(bucket_index(TS, bucket_hours))
         .rangeBetween(-(window - 1), 0))
    span = window * bucket_hours
    sums = [F.coalesce(F.sum(v).over(w), F.lit(0).cast(count_type)).alias(f"{v}_count_{span}h") for v in vocabulary]
    return (p.unionByName(c).select(TS, E, "_probe", *sums)
            .where("_probe").drop("_probe"))


def rolling_error_count(telemetry: DataFrame, errors: DataFrame, vocabulary: Sequence[str] = S.ERROR_TYPES,
                        bucket_hours: int = S.BUCKET_HOURS, window: int = S.WINDOW_BUCKETS) -> DataFrame:
    """Errors of each type in the trailing 72 hours at every grid point of every machine."""
    grid = fleet_grid(telemetry, bucket_hours, window)
    counts = error_bucket_counts(errors, vocabulary, bucket_hours)
    return trailing_event_counts(grid, counts, vocabulary, bucket_hours, window)


def rolling_error_sampled(telemetry: DataFrame, errors: DataFrame, vocabulary: Sequence[str] = S.ERROR_TYPES,
                          bucket_hours: int = S.BUCKET_HOURS, window: int = S.WINDOW_BUCKETS) -> DataFrame:
    """The sampled error arithmetic: each bucket sees only its first telemetry instant.

    At an instant each type's share is its errors divided by all errors
    there (unknown types count only in the divisor); a bucket takes the
    shares at its earliest telemetry instant, and a grid point sums the
    shares of the ``window`` buckets ending there when all of them have one.
    """
    instants = telemetry.select(E, TS).distinct()
    ind = event_indicators(errors, vocabulary)
    shares = ind.groupBy(E, TS).agg(
        *[(F.sum(v) / F.count(F.lit(1))).alias(v) for v in vocabulary])
    at_instants = (instants.join(shares, [E, TS], "left")
                   .withColumn("_end", bucket_end(TS, bucket_hours)))
    first = F.min_by(F.struct(*[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in vocabulary]), F.col(TS))
    buckets = (at_instants.groupBy(E, "_end").agg(first.alias("_s"))
               .select(F.col("_end").alias(TS), E, *[F.col(f"_s.{v}").alias(v) for v in vocabulary]))
    w = (Window.partitionBy(E).orderBy(bucket_index(TS, bucket_hours))
         .rangeBetween(-(window - 1), 0))
    span = window * bucket_hours
    sums = [F.sum(v).over(w).alias(f"{v}_count_{span}h") for v in vocabulary]
    return (buckets.select(TS, E, F.count(F.lit(1)).over(w).alias("_n"), *sums)
            .where(F.col("_n") == window).drop("_n"))


def replacement_recency(probes: DataFrame, maint: DataFrame, vocabulary: Sequence[str] = S.COMPONENTS,
                        suffix: str = "_days") -> DataFrame:
    """As-of lookup: days since each component's latest replacement at or before each probe.

    Probes and replacement events form one per-machine timeline; events sort
    before probes at the same instant so a replacement counts at its own
    instant (0 days). The running maximum of each component's replacement
    time is an as-of join without a range join.
    """
    flags = maint.select(E, TS, F.lit(0).alias("_rank"),
                         *[F.when(c == 1, F.col(TS)).alias(f"_last_{v}")
                           for c, v in zip(indicator_columns(F.col("comp"), vocabulary), vocabulary)])
    p = probes.select(E, TS, F.lit(1).alias("_rank"),
                      *[F.lit(None).cast("timestamp_ntz").alias(f"_last_{v}") for v in vocabulary])
    w = (Window.partitionBy(E).orderBy(micros(TS) * 2 + F.col("_rank"))
         .rangeBetween(Window.unboundedPreceding, 0))
    days = [elapsed_days(F.col(TS), F.max(f"_last_{v}").over(w)).alias(f"{v}{suffix}") for v in vocabulary]
    return flags.unionByName(p).select(TS, E, "_rank", *days).where(F.col("_rank") == 1).drop("_rank")


def replacement_recency_at_instants(probes: DataFrame, maint: DataFrame, vocabulary: Sequence[str] = S.COMPONENTS,
                                    bucket_hours: int = S.BUCKET_HOURS, suffix: str = "_days") -> DataFrame:
    """As-of recency for probes at arbitrary instants, safe for machines with very many instants.

    Two levels instead of one per-machine sort of every instant:

    1. per machine and bucket (a bounded number per machine), the latest
       replacement of each component before the bucket starts, from a window
       over bucket rows, plus the replacement times inside the bucket;
    2. each probe joins its (machine, bucket) row, many-to-one, and takes the
       later of the prefix and the in-bucket replacements at or before it.

    The join spreads a busy machine's instants over its buckets, and the
    in-bucket lists hold only that bucket's few replacements.
    """
    flags = maint.select(E, TS, bucket_floor(TS, bucket_hours).alias("_b"),
                         *[c.alias(v) for c, v in zip(indicator_columns(F.col("comp"), vocabulary), vocabulary)])
    in_bucket = flags.groupBy(E, "_b").agg(
        *[F.max(F.when(F.col(v) == 1, F.col(TS))).alias(f"_max_{v}") for v in vocabulary],
        *[F.collect_set(F.when(F.col(v) == 1, F.col(TS))).alias(f"_at_{v}") for v in vocabulary])
    probe_buckets = probes.select(E, bucket_floor(TS, bucket_hours).alias("_b")).distinct()
    null_t = F.lit(None).cast("timestamp_ntz")
    empty = F.array().cast("array<timestamp_ntz>")
    both = (probe_buckets.select(E, "_b", *[null_t.alias(f"_max_{v}") for v in vocabulary],
                                 *[empty.alias(f"_at_{v}") for v in vocabulary])
            .unionByName(in_bucket)
            .groupBy(E, "_b").agg(*[F.max(f"_max_{v}").alias(f"_max_{v}") for v in vocabulary],
                                  *[F.flatten(F.collect_list(f"_at_{v}")).alias(f"_at_{v}") for v in vocabulary]))
    earlier = Window.partitionBy(E).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = both.select(E, "_b", *[F.max(f"_max_{v}").over(earlier).alias(f"_pre_{v}") for v in vocabulary],
                             *[f"_at_{v}" for v in vocabulary])
    joined = probes.withColumn("_b", bucket_floor(TS, bucket_hours)).join(per_bucket, [E, "_b"], "left")
    days = []
    for v in vocabulary:
        inside = F.array_max(F.filter(f"_at_{v}", lambda x: x <= F.col(TS)))
        last = F.greatest(F.col(f"_pre_{v}"), inside)
        days.append(elapsed_days(F.col(TS), last).alias(f"{v}{suffix}"))
    return joined.select(TS, E, *days)


def days_since_replacement(telemetry: DataFrame, maint: DataFrame, start: str = S.RECENCY_START,
                           vocabulary: Sequence[str] = S.COMPONENTS) -> DataFrame:
    """Recency of every component at each distinct telemetry or maintenance instant after ``start``.

    Maintenance before ``start`` still counts; only the reported rows are
    restricted, after the as-of lookup.
    """
    probes = telemetry.select(E, TS).unionByName(maint.select(E, TS)).distinct()
    out = replacement_recency_at_instants(probes, maint, vocabulary)
    return out.where(F.col(TS) > ntz(start))


def failure_events(failures: DataFrame, classes: Sequence[str] = S.COMPONENTS,
                   snap_hours: int | None = None) -> DataFrame:
    """Valid failures as (machine, instant, class index 1..K); others dropped.

    With ``snap_hours`` the instant moves back to the latest grid boundary.
    """
    folded = fold_text("failure")
    code = F.array_position(F.array(*[F.lit(c) for c in classes]), folded)
    when = bucket_floor(TS, snap_hours) if snap_hours else F.col(TS)
    return failures.select(when.alias(TS), E, code.cast("int").alias("_code")).where(F.col("_code") > 0)


def label_ahead(rows: DataFrame, failures: DataFrame, classes: Sequence[str] = S.COMPONENTS,
                reach: int = S.LABEL_REACH_ROWS, default: str = S.NO_FAILURE,
                snap_hours: int | None = None) -> DataFrame:
    """Labels each row with the failure at the nearest row from itself up to ``reach`` rows later.

    A failure matches the row of its machine at exactly its instant (after
    optional snapping); several failures at one row resolve to the smallest
    class. Reach counts rows, so a gap in a machine's rows does not shorten it.
    """
    ev = failure_events(failures, classes, snap_hours)
    r = rows.select(E, TS, F.lit(0).alias("_rank"), F.lit(None).cast("int").alias("_code"))
    f = ev.select(E, TS, F.lit(1).alias("_rank"), "_code")
    tl = r.unionByName(f).withColumn("_key", micros(TS) * 2 + F.col("_rank"))
    by_time = Window.partitionBy(E).orderBy("_key")
    own = F.min("_code").over(by_time.rangeBetween(0, 1))
    rows_only = tl.select(TS, E, "_rank", "_key", own.alias("_own")).where(F.col("_rank") == 0)
    ahead = by_time.rowsBetween(0, reach)
    nearest = F.min(F.when(F.col("_own").isNotNull(), F.struct("_key", "_own"))).over(ahead)
    label = code_to_name(nearest["_own"], classes, default)
    return rows_only.select(TS, E, label.alias("failure"))


def maintenance_effect(maint: DataFrame, failures: DataFrame, days: int = 30,
                       vocabulary: Sequence[str] = S.COMPONENTS) -> DataFrame:
    """Failures of the replaced component within ``days`` after a replacement, by whether the
    replacement was logged together with a failure of that component.

    Replacements and failures are folded and deduplicated per (machine,
    instant, component). A replacement counts as after a failure when a
    failure of the same component is logged at the same instant. Its window
    is (replaced at, replaced at + ``days``]. Both kinds of events form one
    timeline per machine and component, on which a range frame counts the failures.
    """
    def timeline(events: DataFrame, name: str, failed: int) -> DataFrame:
        folded = events.select(E, micros(TS).alias("_at"), fold_text(name).alias("component"))
        return folded.where(F.col("component").isin(list(vocabulary))).distinct().withColumn("_failed", F.lit(failed))

    by_time = Window.partitionBy(E, "component").orderBy("_at")
    per = (timeline(maint, "comp", 0).unionByName(timeline(failures, "failure", 1))
           .withColumn("after_failure", F.max("_failed").over(by_time.rangeBetween(0, 0)) == 1)
           .withColumn("_n", F.sum("_failed").over(by_time.rangeBetween(1, days * MICROS_PER_DAY)))
           .where("_failed = 0"))
    return (per.groupBy("component", "after_failure")
            .agg(F.count(F.lit(1)).alias("replacements"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failures_within"))
            .withColumn("failures_per_replacement", F.col("failures_within") / F.col("replacements")))
