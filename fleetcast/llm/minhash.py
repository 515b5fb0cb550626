"""Near-duplicate documents by b-bit MinHash.

Every text becomes the set of its word shingles. Of each of 128 minima of the
set only the lowest two bits are kept and packed into four integers, from
which the similarity of two texts can be estimated by counting equal bits and
correcting for chance. Bands of full minima bring similar texts together.

Steps, each a distributed job:

1. Sign every text; texts with equal shingle sets form one class, and only the
   smallest id of a class goes on.
2. Texts that agree in a band share a bucket. The most popular text of a
   bucket leads it, so a large group of copies gathers around its original.
3. Bit counts drop the chance meetings; the others are compared with their
   leader on full sets. The cost is linear in the size of a group.
4. A text that is no copy of its leader may still be one of another follower.
   Those left over are compared with the other followers in blocks, from their
   differences to the leader.
5. Links are joined to components.

Two texts with similarity 0.8 miss each other in all 24 bands of 5 minima with
a chance of 7 in 100,000, and less the more similar they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import numbered, stored, table
from fleetcast.llm.shingles import mixed, shingle_set

BANDS, ROWS, MINIMA = 24, 5, 128
#: Followers of one leader are compared in blocks of so many.
BLOCK = 1000

_draw = np.random.default_rng(7)
_FACTOR = _draw.integers(0, 2**63, (MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _draw.integers(0, 2**63, (MINIMA, 1), dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``MINIMA`` hash functions over a non-empty set."""
    low = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[i:i + 2048] * _FACTOR + _SHIFT).min(axis=1), out=low)
    return low


def packed(low: np.ndarray) -> np.ndarray:
    """The lowest two bits of each minimum after mixing, 32 to an integer."""
    pair = (mixed(low) & np.uint64(3)).reshape(-1, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))
    return np.bitwise_or.reduce(pair, axis=1)


def band_keys(low: np.ndarray) -> np.ndarray:
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for part in low[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + part)
    return key


def sign(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            s = shingle_set(text, width)
            if not len(s):
                out.append((doc, 0, 0, 0, [], []))
                continue
            low = minima(s)
            marks = (s.sum(dtype=np.uint64), mixed(s + np.uint64(11)).sum(dtype=np.uint64))
            out.append((doc, len(s), *np.array(marks).view(np.int64).tolist(),
                        band_keys(low).view(np.int64), packed(low).view(np.int64)))
        yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "mark_a", "mark_b", "bands", "bits"])


def equal_share(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two packed signatures: equal bit pairs, less those equal by chance."""
    def unequal(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        return F.bit_count(z.bitwiseOR(F.shiftrightunsigned(z, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    equal = 1 - sum(unequal(F.get(a, F.lit(i)), F.get(b, F.lit(i))) for i in range(MINIMA // 32)) / float(MINIMA)
    return (equal - 0.25) / 0.75


def compare_with_leader(batches: Iterator[pd.DataFrame], width: int, percent: int) -> Iterator[pd.DataFrame]:
    """Exact similarity to the leader, and the shingles in which a text differs from it."""
    leader, own = None, np.empty(0, np.uint64)
    for batch in batches:
        out = []
        for r in batch.itertuples(index=False):
            if r.leader != leader:
                leader, own = r.leader, shingle_set(r.leader_text, width)
            s = shingle_set(r.text, width)
            differs = np.setxor1d(own, s, assume_unique=True)
            out.append((r.leader, r.doc, len(s), similar(len(own), len(s), len(differs), percent),
                        differs.tobytes() if r.crowd > 2 else None))
        yield pd.DataFrame(out, columns=["leader", "doc", "n", "linked", "differs"])


def similar(a, b, differs, percent: int):
    """Whether two sets of sizes a and b that differ in so many items share ``percent`` of their union."""
    return 100 * (a + b - differs) >= percent * (a + b + differs)


def compare_followers(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the left-over texts of one block and all texts of another, both following one leader."""
    left, right = group[group["left"]], group[group["right"]]
    if not len(left) or not len(right):
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)

    def items(side):
        parts = [np.frombuffer(x, np.uint64) for x in side["differs"]]
        size = np.array([len(p) for p in parts])
        return size, np.repeat(np.arange(len(parts)), size), np.concatenate(parts)

    (n_l, row_l, item_l), (n_r, row_r, item_r) = items(left), items(right)
    shared = np.intersect1d(item_l, item_r)
    common = np.zeros((len(left), len(right)), np.float32)
    for i in range(0, len(shared), 4096):
        part = shared[i:i + 4096]
        sides = []
        for n, row, item in ((len(left), row_l, item_l), (len(right), row_r, item_r)):
            at = np.minimum(np.searchsorted(part, item), len(part) - 1)
            hit = part[at] == item
            side = np.zeros((n, len(part)), np.float32)
            side[row[hit], at[hit]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    differs = n_l[:, None] + n_r[None] - 2 * common.astype(np.int64)
    a, b = left["doc"].to_numpy(), right["doc"].to_numpy()
    link = similar(left["n"].to_numpy()[:, None], right["n"].to_numpy()[None], differs, percent) & (a[:, None] != b[None])
    i, j = np.nonzero(link)
    return pd.DataFrame({"a": a[i], "b": b[j]})


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) of every node of a graph given as rows (a, b).

    Alternates between linking every node's larger neighbours, then its
    smaller ones, to its smallest neighbour, until nothing changes. Paths
    shrink by half or better in each turn. Links stay on the executors, however many there are.
    """
    def turn(pairs: DataFrame, larger: bool) -> DataFrame:
        near = pairs.union(pairs.select("b", "a")).toDF("u", "v") if larger else pairs.toDF("u", "v")
        least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        moved = near.join(least.hint("merge"), "u")
        if larger:
            return moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        return (moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
                .union(least.select("u", "m")).where("a != b").distinct())

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = digest(pairs)
    while before[0]:
        pairs = stored(turn(turn(pairs, True), False), "links")
        after = digest(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets share at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``. Returns doc_id, n_shingles,
    component_id (the smallest id reachable over links) and kept, which is true
    for that document of a group. Texts shorter than ``width`` words count as
    one shingle; null texts and texts without words are linked with nothing.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(texts.mapInPandas(
        lambda it: sign(it, width),
        "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>, bits array<long>"), "signatures")
    marks = ["n_shingles", "mark_a", "mark_b"]
    classes = signed.where("n_shingles > 0").groupBy(*marks).agg(F.min("doc_id").alias("first_id"))
    first = stored(signed.join(classes.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi")
                   .where("n_shingles > 0").select("doc_id", "bands", "bits"), "signatures")

    met = first.select(F.col("doc_id").alias("doc"), F.explode("bands").alias("bucket"))
    crowded = met.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    met = stored(met.join(crowded, "bucket"), "buckets")
    popular = met.groupBy("doc").agg(F.sum("crowd").alias("fame"))
    leaders = (met.join(popular, "doc").groupBy("bucket")
               .agg(F.max(F.struct("fame", (-F.col("doc")).alias("minus"))).alias("top"))
               .select("bucket", (-F.col("top")["minus"]).alias("leader")))
    follows = (met.join(leaders, "bucket").groupBy("leader", "doc").agg(F.max("crowd").alias("crowd"))
               .where("leader != doc"))
    bits = first.select("doc_id", "bits")
    # Five standard deviations below the wanted similarity; larger buckets are needed whole.
    least = percent / 100 - 5 * (0.85 * 0.15 / MINIMA) ** 0.5 / 0.75
    pairs = stored(follows.join(bits.toDF("doc", "doc_bits"), "doc").join(bits.toDF("leader", "leader_bits"), "leader")
                   .where((F.col("crowd") > 2) | (equal_share(F.col("doc_bits"), F.col("leader_bits")) >= least))
                   .select("leader", "doc", "crowd", F.pmod(F.xxhash64("doc"), F.ceil(F.col("crowd") / BLOCK)).alias("block")), "pairs")

    wanted = pairs.select("doc").union(pairs.select("leader")).distinct()
    read = stored(texts.join(wanted, F.col("doc_id") == F.col("doc"), "left_semi"), "texts")
    # Every block of followers gets a copy of the leader's text, so that no task has to read a whole large group.
    leading = pairs.select("leader", "block").distinct().join(read.toDF("leader", "leader_text"), "leader")
    compared = stored(
        pairs.join(read.toDF("doc", "text"), "doc").join(leading, ["leader", "block"])
        .mapInPandas(lambda it: compare_with_leader(it, width, percent),
                     "leader long, doc long, n long, linked boolean, differs binary"), "compared")

    groups = (compared.where("differs is not null").groupBy("leader")
              .agg(F.count("*").alias("followers"), F.count_if(~F.col("linked")).alias("apart"))
              .where("followers > 1 and apart > 0").select("leader", F.ceil(F.col("followers") / BLOCK).alias("blocks")))
    dealt = (compared.where("differs is not null").join(groups, "leader")
             .withColumn("own", F.pmod(F.xxhash64("doc"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    among = (dealt.where(~F.col("linked"))
             .select("leader", F.col("own").alias("i"), F.col("other").alias("j"), "doc", "n", "differs",
                     F.lit(True).alias("left"), (F.col("own") == F.col("other")).alias("right"))
             .union(dealt.where(F.col("linked") | (F.col("own") != F.col("other")))
                    .select("leader", F.col("other").alias("i"), F.col("own").alias("j"), "doc", "n", "differs",
                            F.lit(False).alias("left"), F.lit(True).alias("right")))
             .groupBy("leader", "i", "j")
             .applyInPandas(lambda g: compare_followers(g, percent), "a long, b long"))
    links = compared.where("linked").select(F.col("leader").alias("a"), F.col("doc").alias("b")).union(among)

    labels = components(links)
    rooted = classes.join(labels, F.col("first_id") == F.col("node"), "left").select(
        *[F.col(m).alias(f"of_{m}") for m in marks], F.coalesce("component", "first_id").alias("component"))
    same = [F.col(m) == F.col(f"of_{m}") for m in marks]
    return (signed.join(rooted, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on 4-word shingles."""
    return near_duplicates(table(spark, source_dir, "documents"), width=4)


def distinct_corpus(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id."""
    rows = numbered(docs, "distinct-rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("of"), "component_id")
    kept = (rows.select("row", "doc.doc_id").join(groups, F.col("row") == F.col("of")).groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first"))
            .select(F.col("first")["row"].alias("kept_row")))
    return rows.join(kept, F.col("row") == F.col("kept_row"), "left_semi").select("doc.*")
