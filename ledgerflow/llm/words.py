"""Word hashes of many texts at once, for operators that compare word sequences.

A word is a run of ASCII letters and digits (A-Z read as a-z) and of any
characters outside ASCII.  Texts are handled as UTF-8 bytes, where every
character outside ASCII consists of bytes from 0x80 up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Separators become a space, A-Z become a-z, all other bytes stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 20  # bytes hashed at a time, so that scratch arrays stay small


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of ``texts``.

    Returns the hashes of all words in order, and for each text the index of its
    first word, followed by the number of words.
    """
    data = b" ".join(texts).translate(_FOLD)
    hashes, starts, at = [], [], 0
    while at < len(data):
        cut = data.find(b" ", at + _PIECE) + 1 or len(data)
        raw = np.frombuffer(data, np.uint8, cut - at, at)
        inside = raw != 32
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begin, length = edges[::2], edges[1::2] - edges[::2]
        if len(begin):
            first = np.cumsum(length) - length
            place = np.arange(length.sum()) - np.repeat(first, length)
            powers = np.full(length.max(), _BASE).cumprod()
            hashes.append(mix(np.add.reduceat((raw[inside] + np.uint64(1)) * powers[place], first)))
            starts.append(begin + at)
        at = cut
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 8 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into blocks of at most ``max_bytes`` of text (at least one row).

    Yields each block with its texts as UTF-8 bytes; a null text is empty.
    """
    for batch in batches:
        column_texts = batch.column(column).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(column_texts), 0).to_pylist()
        at, size = 0, 0
        for i, more in enumerate([*sizes, max_bytes]):
            if i > at and size + more > max_bytes or i == len(sizes) > at:
                yield batch.slice(at, i - at), [t or b"" for t in column_texts.slice(at, i - at).to_pylist()]
                at, size = i, 0
            size += more


def extended(df: DataFrame, more: str) -> StructType:
    """Schema of ``df`` followed by the columns of the DDL string ``more``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
