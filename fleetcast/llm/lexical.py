"""Exact ranked search over documents for a set of query texts, by a dual tree.

A document is a vector with one impact per term, a query a vector with one
weight per term, and the score is their product. Both sides are put into
trees: every node holds, for each term, the largest value below it. The product
of two nodes therefore bounds the score of every query below the one with
every document below the other. Where it stays under the weakest result that
those queries have so far, the whole batch is passed over, and no result is
ever lost. Neighbours in a tree share their weightiest term, which keeps the
bounds tight.

1. Documents are reduced to the counts of the terms that queries use. Corpus
   counts (documents, terms, documents with a term) cover all documents.
2. Every task builds trees over its documents, a few thousand at a time, and
   searches them with the tree of queries. Results found earlier raise the bar
   for later ones.
3. The best of all tasks are ranked.

Queries are taken in blocks, so neither their number nor the corpus has to fit
into one task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import stored, table

#: Weight of a document's length against term counts, in percent.
LENGTH_WEIGHT = 75
#: Children of a tree node.
FAN = 8
#: Characters of query text in a block.
QUERY_BLOCK = 8_000_000

#: Maps A-Z to lower case and every ASCII character that no term holds to a space.
_FOLD = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text, in order."""
    return (text or b"").translate(_FOLD).split()


class Rows:
    """Sparse vectors of whole numbers, one after another: row i has ``terms[edge[i]:edge[i + 1]]`` and their ``values``."""

    def __init__(self, edge: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.edge, self.terms, self.values = edge, terms, values

    def __len__(self) -> int:
        return len(self.edge) - 1

    def owner(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.edge))

    def take(self, rows: np.ndarray) -> "Rows":
        size = np.diff(self.edge)[rows]
        edge = np.concatenate(([0], np.cumsum(size)))
        at = np.arange(edge[-1]) + np.repeat(self.edge[rows] - edge[:-1], size)
        return Rows(edge, self.terms[at], self.values[at])

    def maxima(self) -> "Rows":
        """The largest value of each term over every ``FAN`` rows."""
        row = self.owner() // FAN
        order = np.lexsort((self.terms, row))
        row, terms = row[order], self.terms[order]
        first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (terms[1:] != terms[:-1]))))
        n = -(-len(self) // FAN)
        return Rows(np.searchsorted(row[first], np.arange(n + 1)), terms[first], np.maximum.reduceat(self.values[order], first))

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Product of every row with a dense vector."""
        sums = np.concatenate(([0], np.cumsum(vector[self.terms] * self.values)))
        return sums[self.edge[1:]] - sums[self.edge[:-1]]


class Tree:
    """Levels of maxima over rows, from the root down to the rows themselves; node i has the children from ``i * FAN`` on."""

    def __init__(self, rows: Rows, weights: np.ndarray):
        weight = rows.values * weights[rows.terms]
        order = np.lexsort((-weight, rows.owner()))
        lead = order[rows.edge[:-1]]  # each row's weightiest entry
        #: Where each row of the lowest level stood before.
        self.order = np.lexsort((-weight[lead], rows.terms[lead]))
        self.levels = [rows.take(self.order)]
        while len(self.levels[0]) > 1:
            self.levels.insert(0, self.levels[0].maxima())

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        return below[below < len(self.levels[level + 1])]


class Search:
    """The best documents found so far for every query of a tree."""

    def __init__(self, queries: Tree, n_terms: int, k: int):
        self.queries, self.n_terms, self.k = queries, n_terms, k
        n = len(queries.levels[-1])
        #: Per query: rows of (score, whether the id is missing, id), best first.
        self.best = [np.empty((0, 3), np.int64)] * n
        self.weakest = np.ones(n, np.int64)  # only scores above 0 count
        self.compared = 0

    def bar(self, level: int, node: int) -> int:
        """The weakest result of all queries below a node."""
        width = FAN ** (len(self.queries.levels) - 1 - level)
        return self.weakest[node * width:(node + 1) * width].min()

    def add(self, documents: Tree, ids: np.ndarray) -> None:
        """Searches one tree of documents; ``ids`` has (missing, id) for each of its rows."""
        self._visit(0, 0, documents, 0, np.zeros(1, int), ids)

    def _visit(self, level: int, node: int, documents: Tree, depth: int, nodes: np.ndarray, ids: np.ndarray) -> None:
        rows = self.queries.levels[level]
        own = slice(rows.edge[node], rows.edge[node + 1])
        vector = np.zeros(self.n_terms, np.int64)
        vector[rows.terms[own]] = rows.values[own]
        if level < len(self.queries.levels) - 1:
            nodes = nodes[documents.levels[depth].take(nodes).times(vector) >= self.bar(level, node)]
            if len(nodes):
                if depth < len(documents.levels) - 1:
                    depth, nodes = depth + 1, documents.children(depth, nodes)
                for child in self.queries.children(level, np.array([node])):
                    self._visit(level + 1, child, documents, depth, nodes, ids)
            return
        self._descend(node, vector, documents, depth, nodes, ids)

    def _descend(self, query: int, vector: np.ndarray, documents: Tree, depth: int, nodes: np.ndarray, ids: np.ndarray) -> None:
        """Follows one query down to single documents, the most promising nodes first."""
        bounds = documents.levels[depth].take(nodes).times(vector)
        self.compared += len(nodes)
        if depth == len(documents.levels) - 1:
            good = bounds >= self.weakest[query]
            found = np.column_stack((bounds[good], ids[documents.order[nodes[good]]]))
            best = np.concatenate((self.best[query], found))
            best = best[np.lexsort((best[:, 2], best[:, 1], -best[:, 0]))][:self.k]
            self.best[query] = best
            if len(best) == self.k:
                self.weakest[query] = best[-1, 0]
            return
        order = np.argsort(-bounds, kind="stable")
        start, step = 0, FAN
        while start < len(order):
            part = order[start:start + step]
            part = part[bounds[part] >= self.weakest[query]]
            if not len(part):
                return
            self._descend(query, vector, documents, depth + 1, documents.children(depth, nodes[part]), ids)
            start, step = start + step, 4 * step


def counted(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """doc_id, length in terms, and the places and counts of those terms that ``places`` lists."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, size, terms, counts = [], [0], [], []
            for text in batch["text"].cast(pa.large_binary()):
                words = terms_of(text.as_py())
                hits = Counter(filter(places.__contains__, words))
                length.append(len(words))
                size.append(size[-1] + len(hits))
                terms.extend(map(places.__getitem__, hits))
                counts.extend(hits.values())
            lists = [pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.record_batch([batch["doc_id"], pa.array(length, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>"))


def search_block(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """The ``k`` best documents (query, doc_id, score) of every task for each of ``texts``, by its place in the list."""
    used = [Counter(terms_of(t.encode("utf-8", "surrogatepass"))) for t in texts]
    places = {term: i for i, term in enumerate(sorted(set().union(*used)))}
    index = stored(counted(docs, places), "term-counts")
    n_docs, n_terms = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(places), np.int64)
    for place, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[place] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    asked = [(i, sorted((places[t], n) for t, n in terms.items() if weights[places[t]])) for i, terms in enumerate(used)]
    asked = [(i, terms) for i, terms in asked if terms]
    empty = docs.sparkSession.createDataFrame([], "query int, doc_id long, score long")
    if not asked:
        return empty
    terms = np.array([t for _, terms in asked for t, _ in terms])
    repeats = np.array([n for _, terms in asked for _, n in terms])
    queries = Tree(Rows(np.cumsum([0, *(len(terms) for _, terms in asked)]), terms, repeats * weights[terms]), np.ones(len(places), np.int64))
    names = np.array([i for i, _ in asked])[queries.order]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(queries, len(places), k)
        for batch in batches:
            entry = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
            size = batch["terms"].value_lengths().to_numpy()
            some = np.flatnonzero(size)
            if not len(some):
                continue
            length = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * batch["length"].to_numpy() * n_docs // n_terms
            impact = 1_000_000_000 * entry[1] // (1000 * entry[1] + 8 * np.repeat(length, size))
            ids = np.column_stack((batch["doc_id"].is_null().to_numpy(zero_copy_only=False), batch["doc_id"].fill_null(0).to_numpy()))
            documents = Tree(Rows(np.concatenate(([0], np.cumsum(size[some]))), entry[0], impact), weights)
            found.add(documents, ids[some])
        rows = np.concatenate([np.column_stack((np.full(len(b), names[i]), b)) for i, b in enumerate(found.best)])
        yield pa.record_batch([pa.array(rows[:, 0].astype(np.int32)), pa.array(rows[:, 3], mask=rows[:, 2] > 0),
                               pa.array(rows[:, 1])], ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query int, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for the text of every item, exactly.

    ``docs`` needs doc_id and text, ``items`` item_id and text. Returns item_id,
    rank from 1, doc_id and score. A term that is rare among documents counts
    more, a repetition within a document less, and long documents need more
    repetitions; all of it in whole numbers, so results never depend on the order
    of additions. Equal scores are ranked by doc_id, missing ids last.

    Null texts and texts without terms have no results, and documents that share
    no term with an item, or only terms found everywhere, are none of its
    results. Repeated item rows count once, repeated documents each time.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null").distinct()
    n_blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BLOCK)
    results = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        found = search_block(docs, [r["text"] for r in rows], k)
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "of int, item_id long")
        results.append(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                       .join(F.broadcast(names), F.col("query") == F.col("of")).select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, results[1:] or results)


def benchmark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
