"""Whole texts as byte arrays, for operators that work on Arrow batches.

A task sees a few megabytes of text at a time, however long its partition
is. Words and their hashes come from array operations over those bytes, so no
Python code runs for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
#: Longer texts are never among those that a model is trained on, so that a sample of texts fits into the driver.
TRAINING_BYTES = 1 << 16

#: Lower-cases A-Z and turns every other ASCII character that is not a letter or digit into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_BASE = 0x9E3779B97F4A7C13
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def text_chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES,
                column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with at most ``limit`` bytes of text (one row at least), with their texts.

    A null text is given as an empty one.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start), [t or b"" for t in texts.slice(start, end - start).to_pylist()]
            start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown as needed."""

    base = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.base) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("base", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.base[:n], cls.inverse[:n]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """The words of several texts in a row: byte ranges, 64-bit hashes, and where each text's words begin."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, word: int, count: int) -> bytes:
        """``count`` words from ``word`` on, joined by single spaces."""
        return b" ".join(self.data[self.starts[word]:self.ends[word + count - 1]].split())


def words_of(texts: list[bytes]) -> Words:
    """Split texts into lower-cased runs of letters and digits; characters beyond ASCII count as letters."""
    data = b" ".join([b"", *texts, b""]).translate(WORD_BYTES)
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(codes != 32)) + 1
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _Powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * power[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, begins))


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive words, by the first word's position."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = mix(total * np.uint64(3) + hashes[i:i + count])
    return total
