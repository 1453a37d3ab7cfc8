"""Byte-pair encoding of whole texts with a pair occurrence index, and decoding.

The distinct words of a slice of texts are encoded together.  An index maps each
mergeable pair of neighbouring symbols to all its positions in these words.  The
pair with the lowest rank is merged at all its positions at once; the new
neighbours enter the index under their own ranks, and so on until no pair is
left.  The merge list must only use a token after the merge that makes it, as all
trained lists do, so each word is merged in its own order.

Reads tokenizer files of the ``tokenizers`` library with a BPE model over byte
symbols and word ends, normalisation to composed lower case and single spaces, a
split pattern, and no decoder.  Results equal those of the library.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rentlens.llm.shared import text_slices

# White space by the Unicode property; Python's own \s also takes four separators.
SPACE = r"\t-\r \x85\xa0  -     　"
MOST_CACHED = 500_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1,
    else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class PairMerger:
    """Vocabulary and merge list of a tokenizer file as arrays."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([self.vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self.made = np.array([self.vocab[a + b] for a, b in pairs], np.int32)
        self.left, self.right, self.width = left, right, max(self.vocab.values()) + 1
        codes = left * self.width + right
        self.rank_order = np.argsort(codes)
        self.codes = codes[self.rank_order]
        born = np.full(self.width, -1)
        born[self.made] = np.arange(len(pairs))
        if (np.maximum(born[left], born[right]) >= np.arange(len(pairs))).any():
            raise ValueError("the merge list uses a token before the merge that makes it")
        symbols = byte_symbols()
        self.inner = np.array([self.vocab[c] for c in symbols], np.int32)
        self.final = np.array([self.vocab[c + end] for c in symbols], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.vocab | self.special).items()}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"[^\s", f"[^{SPACE}"))
        self.cut = regex.compile("|".join(map(regex.escape, self.special)))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; pairs that never merge get the number of merges."""
        code = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.rank_order[at], len(self.codes))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words on end, and where each word begins (and the last ends)."""
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        ids = self.inner[raw]
        ids[ends - 1] = self.final[raw[ends - 1]]
        after = np.arange(1, len(ids) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(ids) - 1)
        before[np.concatenate([[0], ends[:-1]])] = -1
        alive = np.ones(len(ids), bool)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            rank = self.ranks(ids[at], ids[after[at]])
            order = np.argsort(rank, kind="stable")
            order = order[:np.searchsorted(rank[order], len(self.codes))]
            rank, at = rank[order], at[order]
            first = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, positions in zip(rank[first].tolist(), np.split(at, first[1:]), strict=False):
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(positions)

        add(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])
            at = at[alive[at] & (ids[at] == self.left[rank]) & (after[at] >= 0)]
            at = at[ids[after[at]] == self.right[rank]]
            if self.left[rank] == self.right[rank] and len(at) > 1:  # of a run, every second pair from the left
                fresh = np.concatenate([[True], at[1:] != after[at[:-1]]])
                start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            gone = after[at]
            follower = after[gone]
            ids[at], alive[gone], after[at] = self.made[rank], False, follower
            before[follower[follower >= 0]] = at[follower >= 0]
            leader = before[at]
            add(np.unique(np.concatenate([at[follower >= 0], leader[leader >= 0]])))
        return ids[alive], np.concatenate([[0], np.cumsum(alive)])[np.concatenate([[0], ends])]


class TextEncoder:
    """Encodes texts by way of their distinct chunks between spaces."""

    def __init__(self, merger: PairMerger):
        self.merger, self.known = merger, {}

    def _words(self, chunk: str) -> list[bytes]:
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return [w.encode() for w in self.merger.words.findall(chunk.lower())]

    def learn(self, texts: list[str]) -> None:
        """Encode all chunks of ``texts`` that are not known yet, together."""
        if len(self.known) > MOST_CACHED:
            self.known.clear()
        chunks: set[str] = set()
        for text in texts:
            chunks.update(text.split(" "))
        new = [c for c in chunks if c not in self.known]
        split = [self._words(c) for c in new]
        distinct = list({w for words in split for w in words})
        place = {w: i for i, w in enumerate(distinct)}
        if distinct:
            ids, starts = self.merger.merge(distinct)
            packed, starts, names = ids.astype("<u4").tobytes(), starts.tolist(), self.merger.names
            spelled = [names[i] + " " for i in ids.tolist()]
        for chunk, words in zip(new, split, strict=True):
            spans = [(starts[place[w]], starts[place[w] + 1]) for w in words]
            self.known[chunk] = (b"".join([packed[4 * a:4 * b] for a, b in spans]),
                                 "".join(["".join(spelled[a:b]) for a, b in spans]))

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a learned text as little-endian 32-bit numbers, and the decoded text."""
        found = [self.known[c] for c in text.split(" ")]
        return b"".join([f[0] for f in found]), "".join([f[1] for f in found])

    def encode_all(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids and decoded text of each text, with special tokens cut out first."""
        special = self.merger.special
        parts = [[t] if not any(s in t for s in special) else self.merger.cut.split(t) for t in texts]
        self.learn([p for own in parts for p in own])
        out = []
        for text, own in zip(texts, parts, strict=True):
            ids, spelled = self.encode(own[0])
            for name, part in zip(self.merger.cut.findall(text) if len(own) > 1 else (), own[1:], strict=True):
                more, also = self.encode(part)
                ids += special[name].to_bytes(4, "little") + more
                spelled += name + " " + also
            out.append((ids, spelled[:-1]))
        return out


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every row.

    Ids are hashed as little-endian 32-bit numbers, the decoded text as UTF-8.
    Null and empty texts have no tokens.  ``tokenizer_path`` is read on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    key_type = docs.schema[key].dataType.simpleString()

    def encode(batches):
        encoder = TextEncoder(PairMerger(spec))
        for batch in text_slices(batches, text):
            found = encoder.encode_all(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(ids) // 4 for ids, _ in found], pa.int64()),
                 pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in found], pa.string()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for _, t in found], pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(key, text).mapInArrow(
        encode, f"`{key}` {key_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
