"""Hashed byte sequences of texts as rows of a matrix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # hashing takes some forty times the text's memory


def _bytes_by_row(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    letters = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return letters, np.repeat(np.arange(len(texts)), np.diff(offsets))


def pieces(texts: pa.Array, most: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Every text cut into even pieces of at most ``most`` bytes; for each piece
    the row of its text and its share of it.  An empty text is one piece."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    sizes = np.diff(offsets)
    n = np.maximum(1, -(-sizes // most))
    owner = np.repeat(np.arange(len(texts)), n)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    starts = np.append(offsets[owner] + sizes[owner] * place // n[owner], offsets[-1])
    share = np.where(sizes[owner] > 0, np.diff(starts) / np.maximum(sizes[owner], 1), 1).astype(np.float32)
    cut = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(starts), texts.buffers()[2]])
    return cut, owner, share


def hashed_grams(texts: pa.Array, orders: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """For each order, the cells ``row * 2**bits + hash`` of all sequences of
    that many bytes within one text."""
    letters, rows = _bytes_by_row(texts)
    wide = letters.astype(np.uint32)
    for order in orders:
        n = len(wide) - order + 1
        if n <= 0:
            continue
        code = np.full(n, order, np.uint32)
        for i in range(order):
            code *= np.uint32(0x01000193)
            code ^= wide[i : i + n]
        code *= np.uint32(0x9E3779B1)
        cells = (rows[:n] << bits) + (code >> np.uint32(32 - bits))
        yield cells[rows[:n] == rows[order - 1 :]]


def presence(texts: pa.Array, orders: Sequence[int], bits: int) -> np.ndarray:
    """1 where a text has a sequence, scaled to unit length by row."""
    seen = np.zeros(len(texts) << bits, np.float32)
    for cells in hashed_grams(texts, orders, bits):
        seen[cells] = 1
    return unit_rows(seen.reshape(len(texts), -1))


def counts(texts: pa.Array, orders: Sequence[int], bits: int) -> np.ndarray:
    """How often a text has each sequence."""
    total = np.zeros(len(texts) << bits, np.float32)
    for cells in hashed_grams(texts, orders, bits):
        total += np.bincount(cells, minlength=len(total))
    return total.reshape(len(texts), -1)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]
    return rows
