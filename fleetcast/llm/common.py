"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.session import run_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a frame to the session's shared storage and reads it back.

    Later jobs then start from files that survive lost executors instead of
    computing the frame again. Texts and ids are compressed well, as several
    such frames are kept at the same time.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Stores every row whole, as ``doc``, beside a ``row`` number of its own.

    Jobs join their decisions on that number where ids are missing or
    repeated, and no column of theirs can clash with one of the row.
    """
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def n_words(text: Column) -> Column:
    """How many words a text has; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


__all__ = ["ASCII_SPACE", "GAP", "WORD", "n_words", "numbered", "stored", "table", "words"]
