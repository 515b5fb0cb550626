"""Hashed character n-grams of whole texts, and bounded samples to learn from."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OTHERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The letters of a text in lower case, with one space for everything between them; empty if it has none.

    Signs such as ½ stay beside letters, but are none.
    """
    found = _OTHERS.sub(" ", (text or "").lower()).strip()
    return found if any(map(str.isalpha, found)) else ""


def hashed(text: str, n: int, bits: int) -> np.ndarray:
    """A number below ``2 ** bits`` for every run of ``n`` bytes of `` text ``."""
    b = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(b) < n:
        return np.empty(0, np.uint32)
    h = np.zeros(len(b) - n + 1, np.uint32)
    for i in range(n):
        h = (h + b[i:len(b) - n + 1 + i]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    return h >> np.uint32(32 - bits)


def crc_part(doc_id: str, parts: int) -> Column:
    """A fixed part number of every document, from its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def balanced_sample(df: DataFrame, label: str, per_label: int, in_all: int) -> DataFrame:
    """About ``per_label`` rows of each label, fewer where there are many labels, chosen by a hash of ``doc_id``.

    The labels and their counts must be few enough to list.
    """
    counts = df.groupBy(label).count().limit(in_all).collect()
    wanted = min(per_label, in_all // max(1, len(counts)))
    share = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for row in counts:
        chosen = chosen | ((F.col(label) == F.lit(row[label])) & (share < wanted / row["count"]))
    return df.where(chosen)
