"""Streaming readers over table folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import schemas as S
from fleetcast.session import job_folder
from fleetcast.sources.stores import store_exists

_FILES = "path string, modificationTime timestamp, length bigint"


def arriving(folder: str, name: str) -> str:
    """Path pattern of a table's files and folders, now and later."""
    return f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of ``<name>.parquet`` or ``<name>-<part>.parquet`` arriving in ``folder``, each a file or a folder of files."""
    reader = spark.readStream.schema(S.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(arriving(folder, name))


def state_folder(spark: SparkSession, job: str, folder: str, name: str) -> str:
    """Where a job keeps its state for the table ``name`` of ``folder``.

    A stream knows files by path only. Sizes and modification times of the files
    are kept beside its state, and when a known file has changed or gone, the job
    starts anew in another folder.
    """
    root = job_folder(spark, job, folder)
    seen = f"{root}/files"
    try:
        files = spark.read.format("binaryFile").load(arriving(folder, name)).select("path", "modificationTime", "length")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.createDataFrame([], _FILES)
    start, known = 0, spark.createDataFrame([], _FILES)
    if store_exists(spark, seen):
        log = spark.read.schema(f"{_FILES}, start int").parquet(seen)
        start = log.agg(F.max("start")).first()[0] or 0
        known = log.where(F.col("start") == start).drop("start")
    if known.join(files, files.columns, "left_anti").limit(1).count():
        start, known = start + 1, known.limit(0)
    new = files.join(known, files.columns, "left_anti").withColumn("start", F.lit(start))
    new.write.mode("append").parquet(seen)
    return f"{root}/start-{start}" if start else root


def run_available(writer) -> None:
    """Processes everything available now, then stops (a scheduled incremental run)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
