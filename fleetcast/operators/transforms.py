"""A feature transform that is fitted on training rows, stored, and applied alike in training and serving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.operators.splits import NUMERIC_FEATURES

QUARTILES = (0.25, 0.5, 0.75)


def fit_transform(train: DataFrame, path: str, features: Sequence[str] = NUMERIC_FEATURES) -> None:
    """Writes the statistics of ``train`` below the new folder ``path``.

    One row holds the mean and sample deviation of every feature and the
    quartiles of ``age``; a second table numbers the machine models, most
    frequent first. Age is in whole years, so its exact quartiles need only
    one counter a year.
    """
    train.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")).alias(c) for c in features],
              F.percentile("age", F.array(*map(F.lit, QUARTILES))).alias("age_quartiles")).write.parquet(f"{path}/statistics")
    place = F.row_number().over(Window.orderBy(F.desc("rows"), "model")) - 1
    (train.where("model is not null").groupBy("model").agg(F.count("*").alias("rows"))
     .select("model", place.cast("int").alias("model_index")).write.parquet(f"{path}/models"))


def apply_transform(spark: SparkSession, rows: DataFrame, path: str, keep: Sequence[str],
                    features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """``keep`` columns of ``rows`` with standardised features, model index and age bucket.

    A null feature stays null and a constant one becomes 0. A model that the
    training rows lack gets -1.
    """
    fitted = spark.read.parquet(f"{path}/statistics").select(
        *[F.col(c).alias(f"_{c}") for c in features], "age_quartiles")
    models = spark.read.parquet(f"{path}/models")

    def scaled(c):
        z = F.when(F.col(f"_{c}.sd") > 0, (F.col(c) - F.col(f"_{c}.mean")) / F.col(f"_{c}.sd")).otherwise(0.0)
        return F.when(F.col(c).isNotNull(), z).alias(f"{c}_z")

    bucket = sum(F.when(F.get("age_quartiles", F.lit(i)) <= F.col("age"), 1).otherwise(0) for i in range(len(QUARTILES)))
    known = F.col("age").isNotNull() & F.col("age_quartiles").isNotNull()
    return (rows.join(F.broadcast(fitted))  # one row
            .join(models, "model", "left")
            .select(*keep, *[scaled(c) for c in features], F.coalesce("model_index", F.lit(-1)).alias("model_index"),
                    F.when(known, bucket).cast("int").alias("age_bucket")))
