"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

The 64-bit hashes of a text's word shingles vote on every bit of its
fingerprint, so texts that share most shingles get fingerprints that differ in
few bits. To find all pairs within ``apart`` bits, a fingerprint is cut into a
ring of ``apart + 1`` segments. Whenever two fingerprints are that close, there
is a segment from which on every chain of ``n`` consecutive segments holds at
most ``n - 1`` differences: the first segment is equal, the first two differ in
at most one bit, and so on around the ring.

1. Equal fingerprints form one class, so copies cost nothing from here on.
2. A class is posted under every chain of two segments. If the second segment
   has an odd number of ones, it is posted under its one-bit neighbours too;
   two segments that differ in one bit never have the same parity.
3. Classes that meet are tested on longer and longer chains; the last one is
   the whole fingerprint. Only links that join something new are written, never
   all pairs. A crowded meeting place is split into parts, and every two parts
   meet in a group of their own.
4. Links are joined to components.

Tables that grow with the documents are joined by sorting both sides, never by
sending one through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import stored, table
from fleetcast.llm.minhash import components

#: Most classes of one meeting place that are compared in one group.
PART = 2048
#: Shingles hashed at a time.
STEP = 1 << 16


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of the ``width``-word shingles of a UTF-8 text, repeats included, as a signed 64-bit integer.

    A bit is 1 if over half the shingle hashes have it. A text with fewer words
    has one shingle of all of them; one without words, or null, gives 0.
    """
    words = (text or b"").lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    k = min(width, len(words))
    line = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.concatenate(([0], end[:-1] + 1))[:len(words) - k + 1]
    end = end[k - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(start), STEP):
        spans = zip(start[i:i + STEP].tolist(), end[i:i + STEP].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, (line[s:e] for s, e in spans), repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(start)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and fingerprint of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), width) for t in batch["text"].cast(pa.large_binary())]
            yield pa.record_batch([batch["doc_id"], pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id long, fingerprint long")


def segments(apart: int) -> list[tuple[int, int]]:
    """First bit and length of each of the ``apart + 1`` segments of the ring."""
    edge = [64 * i // (apart + 1) for i in range(apart + 2)]
    return [(a, b - a) for a, b in zip(edge, edge[1:])]


def chains(apart: int) -> np.ndarray:
    """For every first segment and length, the bits of that chain around the ring."""
    bits = [((1 << n) - 1) << a for a, n in segments(apart)]
    ring = len(bits)
    return np.array([[sum(bits[(i + j) % ring] for j in range(n + 1)) for n in range(ring)] for i in range(ring)], np.uint64)


def post(marks: np.ndarray, apart: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Where fingerprints are posted: first segment, fingerprints and posts, which are the bits of a chain of two or a neighbour's."""
    ring, pairs = segments(apart), chains(apart)[:, 1]
    for i, pair in enumerate(pairs):
        own, (a, n) = marks & pair, ring[(i + 1) % len(ring)]
        yield i, marks, own
        odd = np.bitwise_count(own & np.uint64(((1 << n) - 1) << a)) % 2 == 1
        for bit in range(a, a + n):
            yield i, marks[odd], own[odd] ^ np.uint64(1 << bit)


def posted(marks: DataFrame, apart: int) -> DataFrame:
    """Every fingerprint with its posts."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, mark, at in post(batch["fingerprint"].to_numpy().view(np.uint64), apart):
                yield pa.record_batch([pa.array(np.full(len(mark), start, np.int32)), pa.array(mark.view(np.int64)),
                                       pa.array(at.view(np.int64))], ["start", "fingerprint", "post"])

    return marks.select("fingerprint").mapInArrow(each, "start int, fingerprint long, post long")


def viable(differences: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Which differences stay within the budget of every chain; ``ring`` has each one's chains, shortest first."""
    left = np.arange(len(differences))
    for n in range(ring.shape[-1]):
        bits = ring[left, n] if ring.ndim == 2 else ring[n]
        left = left[np.bitwise_count(differences[left] & bits) <= n]
    return left


def spanning_links(marks: np.ndarray, ring: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one group which are connected by viable pairs, each fingerprint joined once."""
    found, rest = [], marks
    while len(rest) > 1:
        front, rest = [rest[:1]], rest[1:]
        while front and len(rest):
            near_front = front.pop()
            for mark in near_front:
                near = viable(rest ^ mark, ring)
                if len(near):
                    found.append((np.full(len(near), mark), rest[near]))
                    front.append(rest[near])
                    rest = np.delete(rest, near)
                if not len(rest):
                    break
    return found


def links_of(group: np.ndarray, start: np.ndarray, marks: np.ndarray, ring: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within groups of rows that lie side by side; pairs are tested for many groups at a time."""
    edge = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    size = np.diff(edge)
    a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    pair = edge[:-1][size == 2]
    near = pair[viable(marks[pair] ^ marks[pair + 1], ring[start[pair]])]
    a.append(marks[near])
    b.append(marks[near + 1])
    for first, n in zip(edge[:-1][size > 2], size[size > 2]):
        for x, y in spanning_links(marks[first:first + n], ring[start[first]]):
            a.append(x)
            b.append(y)
    return np.concatenate(a), np.concatenate(b)


def close_pairs(marks: DataFrame, apart: int) -> DataFrame:
    """Links (a, b) that connect all values of ``fingerprint`` reachable from each other in steps of ``apart`` bits or fewer.

    ``marks`` holds every fingerprint once.
    """
    posts = posted(marks, apart)
    crowds = posts.groupBy("start", "post").agg(F.count("*").alias("crowd")).where("crowd > 1")
    # Parts i and j of a crowd meet in group (i, j); a crowd of one part meets in group (0, 0).
    met = (posts.join(crowds.hint("merge"), ["start", "post"]).withColumn("parts", F.ceil(F.col("crowd") / PART).cast("int"))
           .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .where("parts = 1 or own != other")
           .select("start", "fingerprint", F.xxhash64("start", "post", F.least("own", "other"), F.greatest("own", "other")).alias("group")))
    ring = chains(apart)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group may go on in the next batch
        for batch in chain(batches, [None]):
            rows = held if batch is None else [batch[c].to_numpy() for c in ("group", "start", "fingerprint")]
            if held is not None and batch is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            if rows is None or not len(rows[0]):
                continue
            whole = len(rows[0]) if batch is None else np.searchsorted(rows[0], rows[0][-1])
            held = [r[whole:] for r in rows]
            group, start, mark = (r[:whole] for r in rows)
            if whole:
                a, b = links_of(group, start, mark.view(np.uint64), ring)
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return met.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def similar_fingerprints(docs: DataFrame, width: int = 5, apart: int = 4) -> DataFrame:
    """Groups documents whose SimHash fingerprints differ in at most ``apart`` bits (1 to 8), directly or over others.

    ``docs`` needs ``doc_id`` and ``text``. Returns doc_id, fingerprint (16
    hex digits), component_id (the smallest id reachable over links) and kept,
    which is true for that document of a group. Null texts and texts without
    words have fingerprint zero and are linked like any other. Rows without an
    id are grouped too, but never name a group that has ids.
    """
    signed = stored(with_fingerprints(docs, width), "fingerprints")
    classes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    labels = components(stored(close_pairs(classes.select("fingerprint"), apart), "fingerprint-links"))
    joined = classes.join(labels.hint("merge"), F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.select(F.col("fingerprint").alias("of"), "component").join(names.hint("merge"), "component").select("of", "component_id")
    return (signed.join(named.hint("merge"), F.col("fingerprint") == F.col("of"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents, on 4-word shingles."""
    return similar_fingerprints(table(spark, source_dir, "documents"), width=4)
