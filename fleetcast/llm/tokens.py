"""Token ids of whole texts, from a tokenizer file, with repeated words looked up.

A tokenizer first cuts a text into pieces at white space and then encodes each
piece by itself, so pieces that come up again need not be encoded again. Every
Python worker keeps the ids of the pieces it has met in a dictionary of at
most ``MOST_PIECES`` entries. Texts with unusual white space, on which the
cutting rules of tokenizers differ, and those that spell out a special token
are encoded in one go.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable

from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MOST_PIECES = 400_000

_UNUSUAL = re.compile("[\\x0b\\x0c\\x1c-\\x1f\\x85\\xa0\\u1680\\u180e\\u2000-\\u200b\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]")
#: One leading space belongs to the next piece; a longer gap gives up only its last space.
_SPACED = re.compile(r" ?[^ \n\t\r]+|[ \n\t\r]+(?![^ \n\t\r])|[ \n\t\r]+")

#: How byte-level vocabularies write the bytes that have no visible Latin-1 character.
_VISIBLE = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_PROBES = ["the", "Word", "über", "Étionçais", "a", "antidisestablishment"]

_loaded: dict[str, tuple[Tokenizer, dict[str, bytes]]] = {}


def ship(spark: SparkSession, path: str) -> str:
    """Sends a tokenizer file to all executors; returns the name to load it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, inside a task."""

    def __init__(self, name: str, spaces_count: bool):
        if name not in _loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_file(SparkFiles.get(name))
            _loaded[name] = tokenizer, {}
        self.tokenizer, self.known = _loaded[name]
        self.model = self.tokenizer.model
        #: Written out in a text, these count as one token each and may hold white space.
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.folds = self.encoded(["A"]) == self.encoded(["a"])
        #: Whether plain words may go straight to the model; true for byte-level tokenizers.
        self.direct = [self.word(p) for p in self.lead(_PROBES, spaces_count)] == self.encoded(self.lead(_PROBES, spaces_count))
        self.cut: Callable[[str], list[str]] = _SPACED.findall if spaces_count else str.split

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        if _UNUSUAL.search(text) or any(t in text for t in self.whole):
            return self.encoded([text])[0]
        pieces = self.cut(text)
        known = self.known
        try:
            return b"".join([known[p] for p in pieces])
        except KeyError:
            new = list({p for p in pieces if p not in known})
            if len(known) + len(new) > MOST_PIECES:
                known.clear()
                new = list(set(pieces))
            self.learn(new)
            return b"".join([known[p] for p in pieces])

    @staticmethod
    def lead(words: list[str], spaces_count: bool) -> list[str]:
        return [f" {w}" for w in words] + words if spaces_count else words

    def learn(self, pieces: list[str]) -> None:
        """Adds the ids of new pieces; words of Latin letters skip the steps before the model."""
        known, others = self.known, []
        for p in pieces:
            bare = p[:-1] if p[-1] in ",." else p
            if self.direct and bare.lstrip(" ").isalpha() and max(bare) < "\u0100":
                ids = known.get(bare) or self.word(bare)
                known[p] = ids if bare is p else ids + self.mark(p[-1])
            else:
                others.append(p)
        known.update(zip(others, self.encoded(others)))

    def mark(self, sign: str) -> bytes:
        if sign not in self.known:
            self.known[sign] = self.encoded([sign])[0]
        return self.known[sign]

    def word(self, piece: str) -> bytes:
        piece = piece.lower() if self.folds else piece
        named = piece.replace(" ", "\u0120") if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_NAMES)
        return pack_ids([t.id for t in self.model.tokenize(named)])

    def encoded(self, texts: Iterable[str]) -> list[bytes]:
        return [pack_ids(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
