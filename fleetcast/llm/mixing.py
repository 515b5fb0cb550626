"""Mixing sources to target weights.

Every document gets a random but repeatable key from a hash of its id. Within
its source, documents are laid out in key order and a running total of their
words is kept; the source is read from the front until its budget is used up,
starting over (a new epoch) when the budget exceeds the source.

The running total is computed in two levels, so a source that holds a third
of the corpus is spread over many tasks: the key range of a source is cut into
slices of about ``ROWS_PER_SLICE`` documents, slices are summed, and only the
slice totals are accumulated per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import n_words, numbered, stored, table

ROWS_PER_SLICE = 20_000


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size), one row per source.

    Sources take the ``weights`` in turn, in code-point order with null last.
    Together the targets make up ``share`` of all words. A target stops at
    ``most`` times its source; what is cut off is dealt to the others by
    weight, again and again until no target is above its limit.

    Sources reach their limit in the order of limit per unit of weight, so one
    sorted pass finds the level at which the remaining ones share the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    turn = F.row_number().over(by_name) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (totals.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * float(most))
              .withColumn("budget", F.sum("source_size").over(everyone) * float(share))
              .withColumn("full", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("level", (F.col("budget") - F.col("full")) / F.sum("weight").over(after)))
    open_level = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    return (ranked.withColumn("level", F.min_by(open_level, F.when(open_level.isNotNull(), F.col("limit") / F.col("weight")))
                              .over(everyone))
            .withColumn("target", F.coalesce(F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit")))
            .select("source", "source_size", "n_docs", "target"))


def mix(docs: DataFrame, size: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
        most: float = 2.0, seed: int = 17, whole: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """How much of every document a mix by source takes.

    ``docs`` needs ``doc_id`` and ``source``. Returns doc_id, the columns named in
    ``keep``, size, source_size, target and taken: the words taken over all epochs, at most ``most`` rounded
    up times the document. With ``whole`` false, the document at the cut is
    taken up to the budget, so a source meets its target to the word; with it
    true, that document is taken when at least half of it fits.

    Null sources form one source. Documents without words take nothing.
    Repeated ids are treated as separate documents. An empty table gives an
    empty result.
    """
    rows = stored(docs.select("doc_id", *keep, "source", size.cast("long").alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id").alias("key")), "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(source_targets(totals, weights, share, most), "mix-targets")

    # The key's upper 31 bits, scaled to the source's number of slices.
    slices = F.ceil(F.col("n_docs") / ROWS_PER_SLICE)
    part = F.shiftright(F.shiftrightunsigned("key", 33) * slices, 31)
    dealt = (rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("part", part))
    slice_sums = dealt.groupBy("of", "part").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = slice_sums.select(F.col("of").alias("s_of"), F.col("part").alias("s_part"),
                               F.coalesce(F.sum("words").over(up_to), F.lit(0)).alias("start"))
    in_order = (Window.partitionBy("of", "part").orderBy("key", "doc_id", "size", *keep)
                .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.withColumn("inside", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
              .join(starts, F.col("of").eqNullSafe(F.col("s_of")) & (F.col("part") == F.col("s_part")))
              .withColumn("before", F.col("start") + F.col("inside")))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    last = (F.when(rest * 2 >= F.col("size"), F.col("size")).otherwise(0) if whole
            else F.greatest(F.lit(0), F.least(F.col("size"), rest)))
    return placed.select("doc_id", *keep, "size", "source_size", "target",
                         (epochs * F.col("size") + last).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mixes all documents by source, at 150 % of their words and at most two epochs."""
    return mix(table(spark, source_dir, "documents"), n_words(F.col("text")))


def mixed_corpus(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken, whole, with the columns of ``docs``."""
    rows = numbered(docs, "mix-rows")
    taken = (mix(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), n_words(F.col("text")), whole=True, keep=["row"])
             .where("taken > 0").select(F.col("row").alias("mixed_row"), (F.col("taken") / F.col("size")).cast("int").alias("times")))
    return (rows.join(taken, F.col("row") == F.col("mixed_row"))
            .select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*"))
