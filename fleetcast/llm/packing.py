"""Packing documents into training sequences of a fixed capacity.

Documents are tokenised and, where longer than a sequence, cut into pieces.
Pieces that fill a sequence stand alone. The others are dealt to partitions,
and each partition is packed by best-fit decreasing. A lower bound on the
number of sequences, from dual feasible functions, certifies a partition that
meets it as optimal. Partitions with a gap give up the pieces of sequences
that still have room; these are dealt anew to partitions of the same bounded
size and packed again, until every bound is met or a round saves hardly any
sequence.

Only numbers and lengths of pieces take part, so packing costs little beside
tokenising. The token ids are stored once and join their places at the end.
On that way their bytes are kept by place value: the upper ones, mostly zero,
then lie together and compress to almost nothing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import stored, table
from fleetcast.llm.tokens import Encoder, ship

#: About how many pieces are packed together.
PIECES_PER_PARTITION = 50_000
#: The last round is one that saves no more than this share of its sequences.
HARDLY_ANY = 0.001
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECES}, row long, part long, sequence_id long, offset long, open boolean"


def by_place_value(ids: bytes) -> bytes:
    """All lowest bytes of 32-bit ids, then all second ones, and so on."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def whole_ids(parted: pd.Series) -> pd.Series:
    """Undoes ``by_place_value``."""
    return parted.map(lambda own: np.frombuffer(own, np.uint8).reshape(4, -1).T.tobytes())


def cut(batches: Iterator[pd.DataFrame], tokenizer: str, end: int, capacity: int) -> Iterator[pd.DataFrame]:
    encoder, stop = Encoder(tokenizer, spaces_count=False), end.to_bytes(4, "little")
    for batch in batches:
        out = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            ids = encoder.ids(text) + stop
            for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                piece = ids[at:at + 4 * capacity]
                out.append((doc, i, at // 4, len(piece) // 4, zlib.crc32(piece), by_place_value(piece)))
        yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    For each threshold t up to half the capacity, items above ``capacity - t``
    count as full and those below t as nothing: a dual feasible function. The
    middle-sized items must fit beside the large ones or fill bins of their own.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    n = np.concatenate(([0], np.cumsum(count)))  # n[s]: items below s
    total = np.concatenate(([0], np.cumsum(count * np.arange(capacity + 1))))
    half, t = capacity // 2 + 1, np.arange(capacity // 2 + 1)
    large = n[-1] - n[half]
    beside_n = n[capacity - t + 1] - n[half]
    beside = total[capacity - t + 1] - total[half]
    rest = total[half] - total[t] - (beside_n * capacity - beside)
    return int((large + np.maximum(0, -(-rest // capacity))).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; items go in from large to small, each where least room is left."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: a bin has room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = own, capacity - room
        if room > size:
            with_room[room - size].append(own)
            rooms |= 1 << (room - size)
    return bins, offsets


def pack_partition(rows: pd.DataFrame, capacity: int, turn: int) -> pd.DataFrame:
    """Packs the rows of one partition anew, unless their present sequences are as few."""
    rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable").reset_index(drop=True)
    lengths = rows["length"].to_numpy()
    bins, offsets = best_fit(lengths, capacity)
    used = int(bins.max()) + 1
    if not turn or used < rows["sequence_id"].nunique():
        rows["sequence_id"] = turn * 2**56 + rows["part"] * 2**24 + bins
        rows["offset"] = offsets
    else:
        used = rows["sequence_id"].nunique()
    filled = rows.groupby("sequence_id")["length"].transform("sum")
    rows["open"] = (filled < capacity) & (used > fewest_bins(lengths, capacity))
    return rows


def pack(docs: DataFrame, tokenizer: str, end: int = 0, capacity: int = 2048) -> DataFrame:
    """Packs the whole texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file; ``end`` closes each document.
    Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id,
    offset and its token ids as little-endian 32-bit integers. The ids of a
    sequence are those of its pieces by ascending offset. A null or empty text is its end token alone. Repeated rows are
    packed as often as they come. An empty table gives an empty result.
    """
    name = ship(docs.sparkSession, tokenizer)
    cuts = docs.select("doc_id", "text").mapInPandas(lambda it: cut(it, name, end, capacity), f"{_PIECES}, ids binary")
    whole = stored(cuts.withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = place(whole.drop("ids"), capacity).select(F.col("row").alias("of"), "sequence_id", "offset")
    placed = whole.join(places, F.col("row") == F.col("of")).withColumn("ids", F.pandas_udf(whole_ids, "binary")("ids"))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids")


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Gives every piece a sequence and its offset there."""
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "row", "sequence_id", "offset"]
    done = pieces.where(F.col("length") == capacity).select(
        *columns[:6], (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    none = F.lit(0).cast("long")
    left = pieces.where(F.col("length") < capacity).select("*", none.alias("sequence_id"), none.alias("offset"))
    n, before, turn = left.count(), 0, 0
    while True:
        parts = max(1, -(-n // PIECES_PER_PARTITION))
        # Sequences move whole, so that a partition never does worse than before.
        dealt = left.withColumn("part", F.pmod(
            F.xxhash64(F.lit(turn), *(["sequence_id"] if turn else ["doc_id", "piece", "ids_crc32"])), F.lit(parts)))
        placed = stored(dealt.groupBy("part").applyInPandas(
            lambda rows: pack_partition(rows, capacity, turn), _PLACED), "packed")
        is_open = F.col("open")
        n, used, still_open = placed.agg(F.count_if(is_open), F.count_distinct("sequence_id"),
                                         F.count_distinct(F.when(is_open, F.col("sequence_id")))).first()
        if parts == 1 or not n or turn and before - used <= HARDLY_ANY * before:
            return done.union(placed.select(*columns))
        done = done.union(placed.where(~is_open).select(*columns))
        left = placed.where(is_open).select(*columns)
        before, turn = still_open, turn + 1


def packed_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of the documents lies in sequences of 2048 tokens, with a checksum of its ids."""
    return packed_corpus(spark, table(spark, source_dir, "documents"), source_dir, tokenizers).drop("ids")


def packed_corpus(spark: SparkSession, docs: DataFrame, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Packs ``docs``; ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR."""
    return pack(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
