"""Sparse one-hot encoding of text columns with any number of values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.operators.ranks import numbered_keys


def fit_vocabulary(train: DataFrame, columns: Sequence[str], path: str) -> None:
    """Numbers all values that ``columns`` have in ``train`` and writes them below the new folder ``path``.

    Places run through the columns in the given order, and through each
    column's values in code-point order. Nulls get no place. The values are
    neither collected nor sorted in one task.
    """
    terms = F.explode(F.array(*[F.struct(F.lit(i).alias("field"), F.col(c).cast("string").alias("value"))
                                for i, c in enumerate(columns)])).alias("term")
    known = train.select(terms).where("term.value is not null")
    numbered_keys(known, "term", f"{path}/terms").select("term.field", "term.value", "place").write.parquet(f"{path}/vocabulary")


def sparse_features(rows: DataFrame, columns: Sequence[str], path: str, numeric: Sequence[str] = ()) -> DataFrame:
    """Adds the struct ``features`` (type, size, indices, values): ``numeric`` columns, then a 1 for each known text value.

    ``size`` counts the numeric columns and the stored vocabulary. Only entries
    other than 0 are listed; null numbers are 0, and so is every place of a text
    that the vocabulary lacks. The fields are those in which vectors are stored.
    """
    vocabulary = rows.sparkSession.read.parquet(f"{path}/vocabulary")
    size = len(numeric) + vocabulary.count()
    found = rows
    for i, c in enumerate(columns):
        own = vocabulary.where(F.col("field") == i).select(F.col("value").alias(f"_value{i}"), F.col("place").alias(f"_place{i}"))
        found = found.join(own, F.col(c).cast("string") == F.col(f"_value{i}"), "left")
    entries = [F.struct(F.lit(i).alias("i"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("v")) for i, c in enumerate(numeric)]
    entries += [F.struct((F.col(f"_place{i}") + len(numeric)).cast("int").alias("i"),
                         F.when(F.col(f"_place{i}").isNotNull(), 1.0).otherwise(0.0).alias("v")) for i in range(len(columns))]
    listed = F.filter(F.array(*entries), lambda e: e["v"] != 0)
    return found.select(*[F.col(c) for c in rows.columns], listed.alias("_entries")).select(*rows.columns, F.struct(
        F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
        F.col("_entries.i").alias("indices"), F.col("_entries.v").alias("values")).alias("features"))


def as_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows of ``sparse_features``, with ``features`` as the vectors that models are trained on."""
    schema = spark.read.parquet(path).schema
    return spark.read.schema(T.StructType(
        [T.StructField("features", VectorUDT()) if f.name == "features" else f for f in schema])).parquet(path)
