"""Train/test splits, fold expansion and model-ready encodings of labelled rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.functions.literals import ntz
from fleetcast.functions.text import fold_text
from fleetcast.functions.timekeys import next_month_start
from fleetcast.sources.tables import collect_small

E, TS = S.ENTITY, S.TIME

# Failure labels reach this far ahead; a fold's gap must cover it so that no
# training label looks into the test window.
LABEL_HORIZON = dt.timedelta(hours=(S.LABEL_REACH_ROWS) * S.BUCKET_HOURS)

NUMERIC_FEATURES = (
    [f"{f}_mean_72h" for f in S.SENSOR_FIELDS]
    + [f"{f}_sd_72h" for f in S.SENSOR_FIELDS]
    + [f"{e}_count_72h" for e in S.ERROR_TYPES]
    + [f"{c}_days" for c in S.COMPONENTS]
    + ["age"]
)
MODEL_INDICATORS = [f"model_{m}" for m in S.MACHINE_MODELS]
DESIGN_FEATURES = NUMERIC_FEATURES + MODEL_INDICATORS


@dataclass(frozen=True)
class Fold:
    """One walk-forward fold: train on rows before ``train_end``, test on [test_start, test_end)."""

    version: str
    train_end: dt.datetime
    test_start: dt.datetime
    test_end: dt.datetime

    def check(self, horizon: dt.timedelta = LABEL_HORIZON) -> Fold:
        if self.test_start - self.train_end < horizon:
            raise ValueError(f"fold {self.version}: gap between train end and test start is under {horizon}")
        if self.test_end <= self.test_start:
            raise ValueError(f"fold {self.version}: empty test window")
        return self


def read_folds(folds: DataFrame, horizon: dt.timedelta = LABEL_HORIZON) -> list[Fold]:
    """The configured folds (a small, fixed-size table), checked for leakage, by train end."""
    rows = collect_small(folds)
    out = [Fold(r["version"], r["train_end"], r["test_start"], r["test_end"]).check(horizon) for r in rows]
    return sorted(out, key=lambda f: (f.train_end, f.version))


def split_column(train_end, test_start, test_end) -> Column:
    """'train' before ``train_end``, 'test' in [test_start, test_end), else null."""
    t = F.col(TS)
    return (F.when(t < train_end, F.lit("train"))
            .when((t >= test_start) & (t < test_end), F.lit("test")))


def time_split(labeled: DataFrame, fold: Fold) -> DataFrame:
    """Labelled rows tagged train or test by a fold's dates; rows in the gap or later drop out."""
    split = split_column(ntz(fold.train_end), ntz(fold.test_start), ntz(fold.test_end))
    return labeled.withColumn("split", split).where(F.col("split").isNotNull())


def calendar_split(labeled: DataFrame, last_train: str, first_test: str) -> DataFrame:
    """Like ``time_split`` with the test window ending at the next month boundary after ``first_test``."""
    start = ntz(first_test)
    split = split_column(ntz(last_train), start, next_month_start(start))
    return labeled.withColumn("split", split).where(F.col("split").isNotNull())


def expanding_folds(labeled: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Each labelled row once per fold that uses it, tagged with version and split.

    The folds are a short literal list, so every row is expanded in place:
    no join and no shuffle.
    """
    lit_folds = F.array(*[F.struct(F.lit(f.version).alias("version"), ntz(f.train_end).alias("train_end"),
                                   ntz(f.test_start).alias("test_start"), ntz(f.test_end).alias("test_end"))
                          for f in folds])
    expanded = labeled.withColumn("_fold", F.explode(lit_folds))
    split = split_column(F.col("_fold.train_end"), F.col("_fold.test_start"), F.col("_fold.test_end"))
    return (expanded.withColumn("split", split).where(F.col("split").isNotNull())
            .withColumn("version", F.col("_fold.version")).drop("_fold"))


def class_index(labeled: DataFrame, label: str = "failure") -> DataFrame:
    """Each distinct class with its 0-based position in code-point order and its row count."""
    counts = labeled.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    pos = (F.row_number().over(Window.orderBy(F.col(label).asc_nulls_first())) - 1).cast("int")
    return counts.select(label, pos.alias("class_index"), "rows")


def design_columns(models: Sequence[str] = S.MACHINE_MODELS) -> list[Column]:
    """The 22 model inputs: numeric features as double with null as 0, plus model indicators."""
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    folded = fold_text("model")
    inds = [folded.eqNullSafe(F.lit(m)).cast("int").alias(f"model_{m}") for m in models]
    return nums + inds


def design_matrix(split_rows: DataFrame) -> DataFrame:
    """Model-ready rows: split, keys, the 22 features and the label."""
    return split_rows.select("split", E, TS, *design_columns(), "failure")


def random_holdout(labeled: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """A seeded train/test split that depends only on (seed, machine, time).

    A 64-bit hash of the key gives a uniform number per row, so the split is
    the same whatever the partitioning or the run.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(E), F.col(TS)), F.lit(1 << 30)) / float(1 << 30)
    return labeled.withColumn("split", F.when(u < test_share, "test").otherwise("train"))


def hash_bucket(buckets: int = 3) -> Column:
    """MD5 of 'machineID|yyyy-MM-dd HH:mm:ss', first 8 hex digits as unsigned int, modulo ``buckets``."""
    key = F.concat(F.col(E).cast("string"), F.lit("|"), F.substring(F.col(TS).cast("string"), 1, 19))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(buckets)).cast("int")


def hash_split(labeled: DataFrame, buckets: int = 3, eval_bucket: int = 2) -> DataFrame:
    """Stable train/eval split by a hash of the row key (2:1 by default)."""
    b = hash_bucket(buckets)
    return labeled.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") == eval_bucket, "eval").otherwise("train"))


def one_hot_own(df: DataFrame, column: str = "model", prefix: str = "model_", cap: int = 1000) -> DataFrame:
    """One-hot columns for the distinct folded values found in this frame only."""
    values = [r[0] for r in collect_small(df.select(fold_text(column).alias("_v")).where("_v IS NOT NULL").distinct(), cap)]
    folded = fold_text(column)
    return df.select("*", *[folded.eqNullSafe(F.lit(v)).cast("int").alias(f"{prefix}{v}") for v in sorted(values)])


def align_columns(a: DataFrame, b: DataFrame, fill=0) -> tuple[DataFrame, DataFrame]:
    """Gives two frames the union of their columns; columns one of them lacks are ``fill``."""
    cols = list(dict.fromkeys(list(a.columns) + list(b.columns)))
    types = {f.name: f.dataType for f in a.schema.fields + b.schema.fields}

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(fill).cast(types[c]).alias(c) for c in cols])

    return widen(a), widen(b)
