"""Language identification by prediction by partial matching (PPM).

For every language a context tree of bytes is counted: how often each byte
follows each context of up to three bytes.  The probability of a byte blends the
orders by escapes: with ``n`` occurrences and ``q`` distinct followers of a
context, a follower seen ``c`` times has probability ``c / (n + q)``, and with
``q / (n + q)`` the next shorter context decides.  The counts are frozen after
training, so the code length of a byte depends on it and the three bytes before
it only, and the exact code length of a whole text is a sum of table entries.
The language whose tree codes the text in the fewest bits wins.

Texts are lower-cased, and every run of ASCII characters other than letters
counts as one space.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.shared import sums, text_bytes, text_slices

ORDER = 3
EDGE = 1  # stands before each text, so that its first bytes have a context
UNKNOWN = "und"
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[EDGE] = EDGE
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def byte_grams(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the cleaned texts the byte with the three before it, as
    one 32-bit number; and where each text begins."""
    edged = pc.binary_join_element_wise(pa.scalar(chr(EDGE) * ORDER, text.type), pc.utf8_lower(text), pa.scalar("", text.type))
    raw, starts = text_bytes(edged)
    data = _LETTERS[raw]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    new_starts = np.concatenate([[0], np.cumsum(keep)])[starts]
    data = data[keep].astype(np.uint32)
    grams = data.copy()
    for k in range(1, ORDER + 1):
        grams[k:] |= data[:-k] << np.uint32(8 * k)
    real = data != EDGE
    return grams[real], np.concatenate([[0], np.cumsum(real)])[new_starts]


def gram_counts(samples: DataFrame, label: str, text: str) -> DataFrame:
    """(language, gram, n) over all texts of ``samples``."""
    def count(batches):
        for batch in text_slices(batches, text):
            grams, starts = byte_grams(batch.column(1))
            names, codes = np.unique(np.asarray(batch.column(0).to_pylist(), dtype=object), return_inverse=True)
            owner = np.repeat(codes, np.diff(starts))
            for i, name in enumerate(names):
                gram, n = np.unique(grams[owner == i], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["language", "gram", "n"])

    return (samples.select(F.col(label).alias("language"), F.col(text).alias(text))
            .mapInArrow(count, "language string, gram long, n long")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")))


class ContextTree:
    """The frozen counts of one language, by order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            codes, group = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1) if order < 3 else grams, return_inverse=True)
            n = np.bincount(group, counts)
            contexts, owner = np.unique(codes >> np.uint32(8), return_inverse=True)
            total, kinds = np.bincount(owner, n), np.bincount(owner)
            self.levels.append((codes, np.log2(n / (total + kinds)[owner]), contexts, np.log2(kinds / (total + kinds))))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each gram after the three before it."""
        out = np.zeros(len(grams))
        todo = np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            codes, seen, contexts, escape = self.levels[order]
            want = grams[todo] & np.uint32((1 << 8 * (order + 1)) - 1) if order < 3 else grams[todo]
            at = np.minimum(np.searchsorted(codes, want), len(codes) - 1)
            hit = codes[at] == want
            out[todo[hit]] -= seen[at[hit]]
            todo, want = todo[~hit], want[~hit] >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, want), len(contexts) - 1)
            known = contexts[at] == want
            out[todo[known]] -= escape[at[known]]
        out[todo] += 8
        return out


@dataclass
class LanguageModel:
    """Context trees of all languages, and a hash table of the code lengths of
    all grams that any of them holds."""

    languages: list[str]
    trees: list[ContextTree]
    grams: np.ndarray
    bits: np.ndarray = field(init=False)
    slots: np.ndarray = field(init=False)
    shift: int = field(init=False)

    def __post_init__(self):
        n = len(self.grams)
        self.bits = np.zeros((len(self.trees), n + 1), np.float32)
        for i, tree in enumerate(self.trees):
            self.bits[i, :n] = tree.bits(self.grams)
        size = max(4, int(np.ceil(np.log2(4 * n + 4))))
        self.shift, self.slots = 32 - size, np.full(1 << size, n, np.int32)
        todo = np.arange(n, dtype=np.int32)
        slot = self._first(self.grams)
        while len(todo):  # of the grams that want one free slot, one gets it and the others go on
            free = self.slots[slot] == n
            self.slots[slot[free]] = todo[free]
            left = self.slots[slot] != todo
            todo, slot = todo[left], (slot[left] + 1) & (len(self.slots) - 1)

    def _first(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint32(2654435761)) >> np.uint32(self.shift)).astype(np.int64)

    def rows(self, grams: np.ndarray) -> np.ndarray:
        """The row of each gram in ``bits``, the last one for unknown grams."""
        n, keys = len(self.grams), np.append(self.grams, np.uint32(0))
        slot = self._first(grams)
        row = self.slots[slot]
        todo = np.flatnonzero((row != n) & (keys[row] != grams))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & (len(self.slots) - 1)
            row[todo] = self.slots[slot[todo]]
            todo = todo[(row[todo] != n) & (keys[row[todo]] != grams[todo])]
        return row

    def code_lengths(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of every text (rows) under every language, and its bytes."""
        grams, starts = byte_grams(text)
        rows = self.rows(grams)
        out = np.stack([sums(bits[rows], starts) for bits in self.bits], axis=1)
        new = np.flatnonzero(rows == len(self.grams))
        if len(new):
            kinds, which = np.unique(grams[new], return_inverse=True)
            owner = np.searchsorted(starts, new, side="right") - 1
            for i, tree in enumerate(self.trees):
                out[:, i] += np.bincount(owner, tree.bits(kinds)[which], len(text))
        return out, np.diff(starts)


def train(labelled: DataFrame, label: str = "lang", text: str = "text", key: str = "doc_id",
          sample_chars: int = 2_000_000) -> LanguageModel | None:
    """Count the context trees on a bounded sample.

    Of every language, whole documents are taken in proportion such that about
    ``sample_chars`` characters are expected; which ones depends on a hash of
    ``key`` only.  The document with the smallest hash is always taken, so that no
    language is left out.  Rows without language or text are not used; returns None if
    no others are left, as in an empty table.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(key, label, text)
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    sizes = (rows.where(F.length(text) > 0).groupBy(label)
             .agg(F.sum(F.length(text)).alias("chars"), F.min(place).alias("first")).collect())
    if not sizes:
        return None
    below = F.lit(0.0)
    for row in sizes:
        share = min(1.0, sample_chars / row["chars"])
        below = F.when(F.col(label) == row[label], F.lit(max(share * 1_000_000, row["first"] + 1.0))).otherwise(below)
    sample = rows.where(place < below)
    counts = gram_counts(sample, label, text).toPandas()
    languages = sorted(counts["language"].unique())
    trees = []
    for name in languages:
        own: pd.DataFrame = counts[counts["language"] == name]
        trees.append(ContextTree(own["gram"].to_numpy().astype(np.uint32), own["n"].to_numpy().astype(float)))
    return LanguageModel(languages, trees, np.unique(counts["gram"].to_numpy().astype(np.uint32)))


def predict(model: LanguageModel, text: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and bits per byte of each text; ``letters`` tells which have any."""
    names = np.asarray([*model.languages, UNKNOWN], dtype=object)
    bits, size = model.code_lengths(text)
    least = bits.min(axis=1)
    sure = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
    best = np.where(letters, bits.argmin(axis=1), len(names) - 1)
    return names[best], np.where(letters, sure, 0.0), np.where(letters, least / np.maximum(size, 1), 8.0)


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``bits_per_byte`` for every row.

    ``score`` is the share of the winner when the code lengths are turned into
    probabilities.  Null texts and texts without a letter get ``und`` and 0.
    Rows with the same text get the same result; ties go to the first language
    in alphabetical order.  Without a model every row gets ``und``.
    """
    key_type = docs.schema[key].dataType.simpleString()
    if model is None:
        return docs.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(8.0).alias("bits_per_byte"))

    def score(batches):
        for batch in text_slices(batches, text, 2 << 20):
            found = predict(model, batch.column(1), batch.column(2).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[0], pa.string()), pa.array(found[1]), pa.array(found[2])],
                [key, "lang_pred", "score", "bits_per_byte"])

    return docs.select(key, text, _has_letter(text).alias("letters")).mapInArrow(
        score, f"`{key}` {key_type}, lang_pred string, score double, bits_per_byte double")


def keep_identified(docs: DataFrame, model: LanguageModel | None, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is found with ``least_score`` or more,
    with all their columns.  Without a model there is nothing to judge by and all stay."""
    if model is None:
        return docs

    def keep(batches):
        for batch in text_slices(batches, text, 2 << 20):
            place = batch.schema.get_field_index(text)
            _, sure, _ = predict(model, batch.column(place), batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False))
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(sure >= least_score))

    return docs.select("*", _has_letter(text).alias("_letters")).mapInArrow(keep, docs.schema)


def held_out(key: Column) -> Column:
    """The third of all documents that language models are tested on."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1
