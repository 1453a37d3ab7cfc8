"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rentlens.session import scratch_folder


_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_PRIME, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs only its running tasks.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``max_bytes`` of text, one row at
    least; nulls in ``column`` become empty texts."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        text = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, column, text)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each begins (and the last ends)."""
    wide = text.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def sums(values: np.ndarray, starts: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Sum of ``values`` between consecutive ``starts``; empty stretches give zero."""
    total = np.zeros(len(starts) - 1, dtype)
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        total[full] = np.add.reduceat(values, starts[:-1][full], dtype=dtype)
    return total


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[0] = 1
    return np.cumprod(out)


def word_hashes(text: pa.Array, gap: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of all words, lower-cased in A-Z; where each text's words begin; and
    the bytes with each word's first and last position in them.

    Words are runs of bytes that ``gap`` does not mark, by default those without white
    space of ASCII.  Each hash is the difference of two running sums over the bytes, so
    no word is handled by itself.
    """
    raw, starts = text_bytes(text)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64), (raw, none, none)
    gap = gap[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[starts] = True
    first = np.flatnonzero(~gap & (edge[:-1] | np.concatenate([[True], gap[:-1]])))
    last = np.flatnonzero(~gap & (edge[1:] | np.concatenate([gap[1:], [True]])))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER[raw] + np.uint64(1)) * _powers(_PRIME, len(raw)))])
    words = mix((total[last + 1] - total[first]) * _powers(_INVERSE, len(raw))[first])
    return words, np.searchsorted(first, starts), (raw, first, last)
