"""Packing documents into training sequences along a space-filling curve.

Each document becomes token ids and a hashed vector of them.  A fixed random
projection takes the vectors to three dimensions, and the Hilbert curve through
that cube gives each document one sort key, so that documents with similar tokens
lie close together on the curve.  In curve order the documents form one long
stream, which is cut every ``length`` tokens: neighbours share a sequence and only
the very last sequence can be short.
"""

from __future__ import annotations

import base64
import zlib
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.shared import store, text_slices

# How byte-level BPE splits a text before it merges pairs.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
MOST_CACHED = 800_000
BINS, AXES, BITS = 256, 3, 16


class ByteTokenizer:
    """Byte-level BPE from a rank file, with a memory of the parts between spaces.

    A part starts with the space before it.  Splitting there changes no token,
    unless spaces follow each other; such texts are encoded in one go.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.special = len(table)
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table,
                                          special_tokens={END_OF_TEXT: self.special})
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The ids as native 16-bit numbers."""
        if "  " in text or END_OF_TEXT in text:
            return array("H", self.encoding.encode(text, allowed_special={END_OF_TEXT}, disallowed_special=())).tobytes()
        first, *rest = text.split(" ")
        known, out = self.known, [array("H", self.encoding.encode_ordinary(first)).tobytes()]
        for part in rest:
            ids = known.get(part)
            if ids is None:
                if len(known) > MOST_CACHED:
                    known.clear()
                ids = known[part] = array("H", self.encoding.encode_ordinary(" " + part)).tobytes()
            out.append(ids)
        return b"".join(out)


def hilbert_keys(axes: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with whole coordinates below
    ``2 ** bits`` (one row per point), by Skilling's transform."""
    x = axes.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """The Hilbert key of each document's hashed token vector."""
    owner = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    bins = (np.concatenate(ids).astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    vectors = np.sqrt(np.bincount(owner * BINS + bins, minlength=len(ids) * BINS).reshape(-1, BINS))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    places = vectors @ np.random.default_rng(7).standard_normal((BINS, AXES))
    return hilbert_keys(((np.tanh(places) + 1) / 2 * (2 ** BITS - 1)).astype(np.int64))


def tokenize(docs: DataFrame, ranks_path: str, end_id: int, text: str, key: str) -> DataFrame:
    """(key, curve, n, ids) of every row, with ``end_id`` after its text."""
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    key_type = docs.schema[key].dataType.simpleString()
    end = array("H", [end_id]).tobytes()

    def encode(batches):
        tokenizer = ByteTokenizer(ranks)
        for batch in text_slices(batches, text, 4 << 20):
            packed = [tokenizer(t) + end for t in batch.column(1).to_pylist()]
            ids = [np.frombuffer(p, np.uint16) for p in packed]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(curve_keys(ids)), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array(packed, pa.binary())], ["id", "curve", "n", "ids"])

    return docs.select(key, text).mapInArrow(encode, f"id {key_type}, curve long, n long, ids binary")


def stream_positions(rows: DataFrame) -> DataFrame:
    """(row, position): where each document starts in the stream of all documents
    in curve order.  Every task adds up its own range of the curve; the totals of
    the ranges, one number each, then shift them."""
    def add_up(batches):
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            n = batch.column(1).to_numpy()
            ends = total + np.cumsum(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(n), part)), pa.array(ends - n), pa.array(ends)],
                ["row", "part", "start", "end"])
            total = int(ends[-1]) if len(n) else total

    ranges = store(rows.repartitionByRange("curve", "row").sortWithinPartitions("curve", "row").select("row", "n")
                   .mapInArrow(add_up, "row long, part long, start long, end long"), "curve-ranges")
    totals = ranges.groupBy("part").agg(F.max("end").alias("end")).orderBy("part").collect()
    shifts, before = [], 0
    for row in totals:
        shifts.append((row["part"], before))
        before += row["end"]
    shift = rows.sparkSession.createDataFrame(shifts, "part long, shift long")
    return ranges.join(F.broadcast(shift), "part").select("row", (F.col("start") + F.col("shift")).alias("position"))


def pack(docs: DataFrame, ranks_path: str, length: int = 2048, end_id: int = 1,
         text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pack all rows into sequences of ``length`` tokens; one output row per piece.

    Columns: ``key``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and
    ``ids`` (little-endian 32-bit numbers).  A null text is an empty one and gives
    the end token alone.  Repeated rows are packed as often as they occur.  The
    vocabulary must have at most 65,536 ids.
    """
    tokens = store(tokenize(docs, ranks_path, end_id, text, key).withColumn("row", F.monotonically_increasing_id()), "tokens")
    places = stream_positions(tokens.select("row", "curve", "n"))

    def cut(batches):
        for batch in batches:
            out = []
            for doc, ids, position in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                wide = np.frombuffer(ids, np.uint16).astype("<u4")
                start = 0
                while start < len(wide):
                    sequence, offset = divmod(position + start, length)
                    piece = wide[start:start + length - offset].tobytes()
                    out.append((doc, start, len(piece) // 4, zlib.crc32(piece), len(wide), sequence, offset, piece))
                    start += len(piece) // 4
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (batch.schema.field(0).type, *[pa.int64()] * 6, pa.binary()), strict=True)],
                    names)

    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    key_type = docs.schema[key].dataType.simpleString()
    return tokens.select("row", "id", "ids").join(places, "row").select("id", "ids", "position").mapInArrow(
        cut, f"`{key}` {key_type}, " + ", ".join(f"{n} long" for n in names[1:-1]) + ", ids binary")
