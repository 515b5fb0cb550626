"""Token ids in Arrow files of equal-length sequences.

The ids of all documents, in ascending order of their ids, form one stream
that is cut into sequences of a fixed length. A file holds record batches with

- ``ids``: fixed-size list of unsigned integers, 16 bits wide where the vocabulary allows;
- ``mask``: fixed-size list of booleans, false where the last sequence is padded;
- ``documents``: id and number of tokens of the documents that start in the sequence.

As every sequence takes the same number of bytes, a reader that maps the file
into memory reaches any of them directly and without copying.

Each task writes one file under a name of its own, and only files of tasks
that ended well are listed in the result, so a lost executor leaves no trace.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import stored, table
from fleetcast.llm.tokens import Encoder, ship
from fleetcast.session import run_folder

ROWS_PER_BATCH = 64
_FILES = "path string, first_id long, n_tokens long"
_DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def open_sequences(uri: str) -> pa.ipc.RecordBatchFileReader:
    """Opens a file for random access, mapped into memory where it is local."""
    system, path = located(uri)
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path))


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, sink, length: int, dtype: str):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length)),
                                 ("mask", pa.list_(pa.bool_(), length)), ("documents", _DOCUMENTS)])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.starts, self.n_waiting, self.total = [], [], 0, 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.starts.append((self.n_waiting // self.length, {"doc_id": doc_id, "n_tokens": len(ids) // 4}))
        self.waiting.append(np.frombuffer(ids, "<u4").astype(self.dtype))
        self.n_waiting += len(ids) // 4
        self.total += len(ids) // 4
        if self.n_waiting >= self.length * ROWS_PER_BATCH:
            self.flush(self.n_waiting // self.length)

    def flush(self, rows: int) -> None:
        ids = np.concatenate(self.waiting)
        taken, rest = ids[:rows * self.length], ids[rows * self.length:]
        padded = np.zeros(rows * self.length, self.dtype)
        padded[:len(taken)] = taken
        documents = [[] for _ in range(rows)]
        later = []
        for row, document in self.starts:
            if row < rows:
                documents[row].append(document)
            else:
                later.append((row - rows, document))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                 for x in (padded, np.arange(len(padded)) < len(taken))]
        batch = pa.record_batch([*lists, pa.array(documents, _DOCUMENTS)], schema=self.schema)
        for i in range(0, rows, ROWS_PER_BATCH):
            self.writer.write_batch(batch.slice(i, ROWS_PER_BATCH))
        self.waiting, self.n_waiting, self.starts = [rest], len(rest), later

    def close(self) -> None:
        if self.n_waiting:
            self.flush(-(-self.n_waiting // self.length))
        self.writer.close()


def write_part(batches: Iterator[pd.DataFrame], tokenizer: str, folder: str, end: int, length: int) -> Iterator[pd.DataFrame]:
    encoder, stop = Encoder(tokenizer, spaces_count=True), end.to_bytes(4, "little")
    system, at = located(folder)
    name = f"{uuid.uuid4().hex}.arrow"
    writer, first = None, None
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"]):
            if writer is None:
                system.create_dir(at)
                sink = system.open_output_stream(f"{at}/{name}")
                small = encoder.tokenizer.get_vocab_size() <= 65536 and end < 65536
                writer, first = SequenceWriter(sink, length, "uint16" if small else "uint32"), doc
            writer.add(doc, encoder.ids(text) + stop)
    if writer is not None:
        writer.close()
        sink.close()
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "first_id": [first], "n_tokens": [writer.total]})


def write_sequences(docs: DataFrame, tokenizer: str, folder: str, end: int, length: int = 2048) -> DataFrame:
    """Writes the whole texts of ``docs`` (doc_id, text) below ``folder``; returns path, first_id and n_tokens per file.

    ``folder`` must be shared by all executors. A null or empty text is its end
    token alone. An empty table writes no file.
    """
    name = ship(docs.sparkSession, tokenizer)
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return stored(ordered.mapInPandas(lambda it: write_part(it, name, folder, end, length), _FILES), "sequence-files")


def documents_in(uri: str) -> Iterator[tuple[int, int, int]]:
    """Id, number of tokens and checksum of the 32-bit ids of each document of a file, in order."""
    reader = open_sequences(uri)
    waiting, crc = [], 0
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids, at = batch["ids"].flatten().to_numpy(), 0
        waiting += [[d["doc_id"], d["n_tokens"], d["n_tokens"]] for row in batch["documents"].to_pylist() for d in row]
        done = 0
        for document in waiting:
            part = ids[at:at + document[2]]
            crc, at = zlib.crc32(part.astype("<u4").tobytes(), crc), at + len(part)
            document[2] -= len(part)
            if document[2]:
                break
            yield document[0], document[1], crc
            crc, done = 0, done + 1
        waiting = waiting[done:]


def read_documents(files: DataFrame) -> DataFrame:
    """Reads files of ``write_sequences``: doc_id, start (tokens before it), n_tokens and ids_crc32."""
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = stored(files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")), "sequence-files")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                out = pd.DataFrame(documents_in(path), columns=["doc_id", "n_tokens", "ids_crc32"])
                out.insert(1, "start", start + out["n_tokens"].cumsum() - out["n_tokens"])
                yield out

    return (starts.repartition(max(1, starts.count()), "path")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_token_ids(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the ids of all documents to files, each document ended by id 2, and reads them back."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_sequences(table(spark, source_dir, "documents"), path, run_folder(spark, "sequences"), end=2))
