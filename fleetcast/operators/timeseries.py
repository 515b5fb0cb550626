"""Per-machine sensor time series: averaging, resampling, grids, fills and
trailing-window statistics.

Partitioning: raw readings are shuffled once, keyed by (machine, instant),
so a machine that reports far more often than the others (a test rig)
spreads over all tasks. The per-bucket first value is then a mergeable
aggregate combined map-side, so its shuffle carries about one row per
bucket and task, however many readings a bucket holds. Only bucket-level
rows, a few per machine and day, are shuffled by machine for the trailing
windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.functions.literals import hours as hours_interval
from fleetcast.functions.literals import ntz
from fleetcast.functions.timekeys import bucket_end, bucket_index, elapsed_days

E, TS = S.ENTITY, S.TIME
_END = "_bucket_end"


def average_readings(telemetry: DataFrame, fields: Sequence[str] = S.SENSOR_FIELDS) -> DataFrame:
    """One row per (machine, instant); each field is the mean of its non-null values.

    Exact repeats leave the mean unchanged; conflicting readings are averaged.
    """
    return telemetry.groupBy(E, TS).agg(*[F.avg(f).alias(f) for f in fields]).select(TS, E, *fields)


def instant_readings(telemetry: DataFrame, fields: Sequence[str] = S.SENSOR_FIELDS,
                     bucket_hours: int = S.BUCKET_HOURS) -> DataFrame:
    """Per-instant averages tagged with their bucket end.

    Keyed by the instant, so no single machine or bucket lands in one task.
    """
    tagged = telemetry.withColumn(_END, bucket_end(TS, bucket_hours))
    return tagged.groupBy(E, _END, TS).agg(*[F.avg(f).alias(f) for f in fields])


def resample_first(telemetry: DataFrame, fields: Sequence[str] = S.SENSOR_FIELDS,
                   bucket_hours: int = S.BUCKET_HOURS) -> DataFrame:
    """Buckets [t - h, t) labelled t; each field's value at the earliest instant with one.

    One row per machine and bucket holding at least one reading; a field
    with no value in the bucket is null.
    """
    inst = instant_readings(telemetry, fields, bucket_hours)
    first = [F.min_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(TS))).alias(f) for f in fields]
    return inst.groupBy(E, _END).agg(*first).select(F.col(_END).alias(TS), E, *fields)


def short_window_mean(telemetry: DataFrame, fields: Sequence[str] = S.SENSOR_FIELDS,
                      bucket_hours: int = S.BUCKET_HOURS) -> DataFrame:
    """Mean over a bucket's instants of the per-instant averages, per field."""
    inst = instant_readings(telemetry, fields, bucket_hours)
    suffix = f"mean_{bucket_hours}h"
    return (inst.groupBy(E, _END)
            .agg(*[F.avg(f).alias(f"{f}_{suffix}") for f in fields])
            .select(F.col(_END).alias(TS), E, *[f"{f}_{suffix}" for f in fields]))


def grid_bounds(telemetry: DataFrame, bucket_hours: int = S.BUCKET_HOURS):
    """First and last bucket end over all machines, from the raw times alone (no shuffle of readings)."""
    ends = telemetry.agg(F.min(TS).alias("lo"), F.max(TS).alias("hi")).select(
        bucket_end("lo", bucket_hours).alias("lo"), bucket_end("hi", bucket_hours).alias("hi"))
    row = ends.first()
    return row["lo"], row["hi"]


def densify_grid(telemetry: DataFrame, fields: Sequence[str] = S.SENSOR_FIELDS,
                 bucket_hours: int = S.BUCKET_HOURS) -> DataFrame:
    """Every machine gets every bucket end between the fleet's first and last, with its resampled readings.

    Each existing bucket row emits itself and the empty grid points up to the
    machine's next row (the first row also those back to the fleet's first
    bucket, the last one those up to the fleet's last), so the grid is
    generated per machine without a join; empty points carry nulls.
    """
    buckets = resample_first(telemetry, fields, bucket_hours)
    lo, hi = grid_bounds(telemetry, bucket_hours)
    if lo is None:
        return buckets.select(TS, E, *fields)
    w = Window.partitionBy(E).orderBy(TS)
    step = hours_interval(bucket_hours)
    start = F.when(F.lag(TS).over(w).isNull(), ntz(lo)).otherwise(F.col(TS))
    stop = F.coalesce(F.lead(TS).over(w) - step, ntz(hi))
    bounded = buckets.select(E, F.col(TS).alias("_own"), *fields,
                             start.alias("_start"), stop.alias("_stop"))
    spans = bounded.select(E, "_own", *fields,
                           F.explode(F.sequence("_start", "_stop", step)).alias(TS))
    own = F.col(TS) == F.col("_own")
    return spans.select(TS, E, *[F.when(own, F.col(f)).alias(f) for f in fields])


def forward_fill(dense: DataFrame, fields: Sequence[str] = S.SENSOR_FIELDS) -> DataFrame:
    """Nulls take the machine's latest earlier non-null value, without limit."""
    w = Window.partitionBy(E).orderBy(TS).rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(TS, E, *[F.last(f, ignorenulls=True).over(w).alias(f) for f in fields])


def bounded_backfill(dense: DataFrame, fields: Sequence[str] = S.SENSOR_FIELDS,
                     reach: int = S.LABEL_REACH_ROWS) -> DataFrame:
    """Nulls take the nearest later non-null value at most ``reach`` rows ahead."""
    w = Window.partitionBy(E).orderBy(TS).rowsBetween(0, reach)
    return dense.select(TS, E, *[F.first(f, ignorenulls=True).over(w).alias(f) for f in fields])


_NAMED_AGGS: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    "sd": F.stddev_samp,
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
}


def rolling_window(bucket_hours: int = S.BUCKET_HOURS, window: int = S.WINDOW_BUCKETS):
    """Trailing frame of ``window`` buckets ending at the current one, per machine.

    A range frame over the bucket index counts true buckets, so a gap in a
    machine's rows never stretches the window beyond its span.
    """
    return Window.partitionBy(E).orderBy("_bucket_idx").rangeBetween(-(window - 1), 0)


def rolling_stats(buckets: DataFrame, aggs: Sequence[tuple[str, Callable[[Column], Column] | str]]
                  = (("mean", "mean"), ("sd", "sd")),
                  fields: Sequence[str] = S.SENSOR_FIELDS, bucket_hours: int = S.BUCKET_HOURS,
                  window: int = S.WINDOW_BUCKETS, complete_only: bool = True) -> DataFrame:
    """Trailing-window aggregates of each field on the bucket grid.

    ``aggs`` pairs an output name with an aggregate: a name from
    mean/sd/max/min/sum or any ``Column -> Column`` aggregate function.
    Columns are named ``{field}_{name}_{span}h`` with the true span
    (24 buckets of 3 hours: 72h). With ``complete_only`` a row is kept only
    when every field has a value in all ``window`` buckets.
    """
    w = rolling_window(bucket_hours, window)
    span = window * bucket_hours
    indexed = buckets.withColumn("_bucket_idx", bucket_index(TS, bucket_hours))
    out_cols, names = [], []
    for name, agg in aggs:
        fn = _NAMED_AGGS[agg] if isinstance(agg, str) else agg
        for f in fields:
            names.append(f"{f}_{name}_{span}h")
            out_cols.append(fn(F.col(f)).over(w).alias(names[-1]))
    counts = [F.count(f).over(w).alias(f"_n_{f}") for f in fields]
    stats = indexed.select(TS, E, *out_cols, *counts)
    if complete_only:
        full = [F.col(f"_n_{f}") == window for f in fields]
        cond = full[0]
        for c in full[1:]:
            cond = cond & c
        stats = stats.where(cond)
    return stats.select(TS, E, *names)


def telemetry_features(telemetry: DataFrame, fields: Sequence[str] = S.SENSOR_FIELDS,
                       bucket_hours: int = S.BUCKET_HOURS, window: int = S.WINDOW_BUCKETS) -> DataFrame:
    """Trailing 72-hour mean and sample deviation of every sensor, complete windows only."""
    buckets = resample_first(telemetry, fields, bucket_hours)
    return rolling_stats(buckets, (("mean", "mean"), ("sd", "sd")), fields, bucket_hours, window)


def rolling_custom(telemetry: DataFrame, name: str, agg: Callable[[Column], Column] | str,
                   fields: Sequence[str] = S.SENSOR_FIELDS, bucket_hours: int = S.BUCKET_HOURS,
                   window: int = S.WINDOW_BUCKETS) -> DataFrame:
    """A caller-chosen trailing aggregate on the feature grid and completeness rule."""
    buckets = resample_first(telemetry, fields, bucket_hours)
    return rolling_stats(buckets, ((name, agg),), fields, bucket_hours, window)


def sensor_outages(telemetry: DataFrame, min_gap_hours: float = 3.0,
                   bucket_hours: int = S.BUCKET_HOURS) -> DataFrame:
    """Every gap between consecutive readings of a machine longer than ``min_gap_hours``.

    A gap inside one bucket is shorter than the bucket, so with buckets no
    wider than the threshold every long gap lies between the last reading of
    one non-empty bucket and the first reading of the next. Readings are
    reduced to each bucket's first and last instant (combined map-side), and
    a window over each machine's buckets finds the gaps; a machine with very
    many readings never sorts them in one task.
    """
    if bucket_hours > min_gap_hours:
        raise ValueError("buckets must not be wider than the smallest reported gap")
    spans = (telemetry.groupBy(E, bucket_end(TS, bucket_hours).alias("_b"))
             .agg(F.min(TS).alias("_first"), F.max(TS).alias("_last")))
    w = Window.partitionBy(E).orderBy("_b")
    gaps = spans.select(E, F.col("_last").alias("gap_start"), F.lead("_first").over(w).alias("gap_end"))
    hours = elapsed_days("gap_end", "gap_start") * 24.0
    return gaps.where(F.col("gap_end").isNotNull()).select(E, "gap_start", "gap_end", hours.alias("hours")).where(
        F.col("hours") > min_gap_hours)


MAX_PIVOT_MACHINES = 1000


def pivot_readings(telemetry: DataFrame, machines: Sequence[int], field: str) -> DataFrame:
    """Time x machine matrix of one field for a chosen set of machines; repeats averaged.

    The machines are listed explicitly (at most ``MAX_PIVOT_MACHINES``), so the
    pivot never discovers one column per machine of the whole fleet; jobs
    stay in the long layout and use this only for inspection.
    """
    chosen = list(machines)
    if len(chosen) > MAX_PIVOT_MACHINES:
        raise ValueError(f"pivot at most {MAX_PIVOT_MACHINES} machines; keep larger sets long")
    rows = telemetry.where(F.col(E).isin(chosen))
    return rows.groupBy(TS).pivot(E, chosen).agg(F.avg(field))


def unpivot_readings(wide: DataFrame, field: str) -> DataFrame:
    """A time x machine matrix back to long (datetime, machineID, field) rows, by machine then time."""
    machine_cols = [c for c in wide.columns if c != TS]
    long = wide.unpivot(TS, machine_cols, "_machine", field)
    return sort_timeline(long.select(TS, F.col("_machine").cast("long").alias(E), field))


def numbered_cells(telemetry: DataFrame, machines: DataFrame, fields: Sequence[str] = S.SENSOR_FIELDS,
                   bucket_hours: int = S.BUCKET_HOURS) -> DataFrame:
    """Every cell of each field's time x machine matrix as one long series, numbered from 1.

    ``machines`` numbers the machines of ``telemetry`` from 0 in ascending
    order (machineID, place). The grid is complete, so a cell's position in
    the order field, machine, time follows from its coordinates and no sort
    of the cells is needed.
    """
    dense = densify_grid(telemetry, fields, bucket_hours)
    lo, hi = grid_bounds(telemetry, bucket_hours)
    if lo is None:
        lo = hi = S.RECENCY_START
    first = bucket_index(ntz(lo), bucket_hours)
    lines = bucket_index(ntz(hi), bucket_hours) - first + 1
    cells = F.explode(F.array(*[F.struct(F.lit(i).cast("long").alias("i"), F.lit(f).alias("field"), F.col(f).alias("value"))
                                for i, f in enumerate(sorted(fields))]))
    at = (F.col("_c.i") * machines.count() + F.col("place")) * lines + bucket_index(TS, bucket_hours) - first + 1
    return (dense.join(machines, E).select(E, TS, "place", cells.alias("_c"))
            .select(at.alias("position"), "_c.field", E, TS, "_c.value"))


def sort_timeline(df: DataFrame) -> DataFrame:
    """Rows ascending by machine, then time: for output only, windows sort for themselves."""
    return df.orderBy(E, TS)
