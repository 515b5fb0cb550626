"""Nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots,
nearest first. The index keeps, for every pivot, the place that pivot has in
the order of each vector. A query reads the files of its own nearest pivots
and adds up how far the places lie apart (the footrule distance); vectors that
see the pivots in a similar order lie close. The best of them are compared
with the query on their original values.

The index is split into blocks and the queries into groups. Every group meets
every block in a task of its own, so nothing grows with the corpus but the
number of tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import stored, table

#: Pivots, and how many of the nearest ones a query reads.
PIVOTS, READ = 128, 64
#: Vectors in a block and queries in a group.
BLOCK, GROUP = 8192, 2048
#: Share of a block, and least number of vectors, compared on original values.
RERANKED, AT_LEAST = 0.15, 500

_INDEXED = "vec_id long, embedding array<double>, places binary"


def orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, the pivots from the nearest to the farthest."""
    return np.argsort((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1, kind="stable")


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not 0."""
    return (F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
            & F.exists(vector, lambda x: x != 0))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to ``PIVOTS`` different vectors, chosen by a hash of their ids from a bounded sample."""
    rows = vectors.orderBy(F.xxhash64(F.lit(5), "vec_id"), "vec_id").limit(8 * PIVOTS).select("embedding").collect()
    return np.array(list(dict.fromkeys(tuple(r[0]) for r in rows))[:PIVOTS], float)


def index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the place of every pivot in the order of each vector."""
    def place(batches):
        for batch in batches:
            x = np.stack(batch["embedding"]) if len(batch) else np.empty((0, pivots.shape[1]))
            places = np.argsort(orders(x, pivots), axis=1).astype(np.uint8)
            yield batch.assign(places=[p.tobytes() for p in places])

    return vectors.select("vec_id", "embedding").mapInPandas(place, _INDEXED)


def search_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of one block for each query of one group."""
    found = []
    if len(queries) and len(block):
        block = block.sort_values("vec_id", kind="stable")
        ids, x = block["vec_id"].to_numpy(), np.stack(block["embedding"])
        files = np.stack([np.frombuffer(p, np.uint8) for p in block["places"]]).T.astype(np.int16)  # one row per pivot
        depth = min(len(ids), max(AT_LEAST, int(RERANKED * len(ids))) + 1)
        for query, vector, places in zip(queries["vec_id"], queries["embedding"], queries["places"]):
            apart = np.zeros(len(ids), np.int32)
            for place, pivot in enumerate(np.argsort(np.frombuffer(places, np.uint8))[:READ]):
                apart += np.abs(files[pivot] - place)
            # Equal distances keep the order of ids, so of many copies the smallest ids go on.
            near = np.argsort(apart, kind="stable")[:depth]
            near = near[ids[near] != query]
            score = np.sqrt(((x[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors found for every row of ``vectors`` (vec_id, embedding) that ``is_query`` selects.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller id. Null and zero vectors and
    vectors with null or non-finite components take no part. Vectors of different
    lengths have no distance; each length is searched by itself. A table without
    usable vectors gives an empty result.
    """
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")))
    lengths = [r[0] for r in good.select(F.size("embedding")).distinct().collect()]
    found = [nearest_of_one_length(good.where(F.size("embedding") == n), is_query, k) for n in sorted(lengths)]
    return reduce(DataFrame.unionAll, found) if found else vectors.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double")


def nearest_of_one_length(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    indexed = stored(index(vectors, choose_pivots(vectors)), "permutations")
    asked = indexed.where(is_query)
    blocks, groups = (max(1, -(-df.count() // n)) for df, n in ((indexed, BLOCK), (asked, GROUP)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))))

    found = (dealt(asked, "group", groups, "block", blocks).groupBy("group", "block")
             .cogroup(dealt(indexed, "block", blocks, "group", groups).groupBy("group", "block"))
             .applyInPandas(lambda q, b: search_block(q, b, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every embedding whose id is divisible by 100."""
    return nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)
