"""Which tokens of two tokenizers cover the same text.

Every text, with a space before it, is encoded twice: by a byte-level BPE of the
``tokenizers`` library (A) and by a ``sentencepiece`` model with byte fallback (B).
Where tokens of both end at the same byte, they are cut into groups; an A and a B
token are linked where their bytes overlap.  Over all texts, the links of each pair
of ids are counted, which shows the B token that an A token mostly stands for.

Both libraries say which characters a token covers.  These spans give most cuts; only
tokens that share a character, or spell it byte by byte, are placed by the lengths of
their decoded bytes.

Neither tokenizer has tokens across the gap between two words, so each distinct word
of a block of texts is encoded and linked once.
"""

from __future__ import annotations

import hashlib
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.shared import store, sums, text_bytes, text_slices

COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK_BYTES = 3 << 20
CHUNK = 4_000
JOINED = 50


def byte_letters() -> dict[str, int]:
    """The byte for which each letter stands in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others for code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def flat(ids: list[list[int]], spans: list[list[tuple[int, int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of tokens of each word; ids and spans of all tokens on end."""
    pairs = chain.from_iterable(chain.from_iterable(spans))
    return np.fromiter(map(len, ids), np.int64), np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(pairs, np.int64).reshape(-1, 2)


class ByteLevel:
    """Tokenizer A: words with the space before them; its spans count that space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, processors
        self.encoder = Tokenizer.from_file(path)
        self.encoder.encode_special_tokens = True
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.encoder.post_processor = processors.ByteLevel(trim_offsets=False)
        letters, size = byte_letters(), self.encoder.get_vocab_size()
        names = [self.encoder.id_to_token(i) or "" for i in range(size)]
        self.bytes = pa.array([bytes(letters.get(c, 63) for c in name) for name in names], pa.binary())

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words are joined to lines, which takes less time than to encode each by itself.
        One that may end in white space ends its line, as a token could reach beyond it."""
        lines, line = [], []
        for word in words:
            line.append(word)
            if len(line) == JOINED or word[-1] == " " or not word[-1].isprintable():
                lines.append("".join(line))
                line = []
        lines.append("".join(line))
        found = self.encoder.encode_batch(lines, add_special_tokens=False)
        sizes, ids, spans = flat([e.ids for e in found], [e.offsets for e in found])
        line_starts, word_starts = (np.cumsum([0, *map(len, texts)]) for texts in (lines, words))
        spans += np.repeat(line_starts[:-1], sizes)[:, None]
        word = np.searchsorted(word_starts, spans[:, 0], side="right") - 1
        return np.bincount(word, minlength=len(words)), ids, spans - word_starts[word][:, None]


class Pieces:
    """Tokenizer B: it puts the first space before a word itself, and its spans leave
    that one out."""

    def __init__(self, path: str):
        import sentencepiece
        self.encoder = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.bytes = pa.array([bytes([int(p[3:-1], 16)]) if self.encoder.is_byte(i) else p.replace("▁", " ").encode()
                               for i, p in enumerate(pieces)], pa.binary())

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.encoder.encode([w[1:] for w in words], return_type="offset_mapping", num_threads=1)
        sizes, ids, spans = flat([e["ids"] for e in found], [e["offsets"] for e in found])
        return sizes, ids, spans + 1


def word_cuts(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut into words with the spaces before them, and where each text begins.

    A cut is made before a space between two characters that are surely no white space.
    """
    raw, starts = text_bytes(text)
    b = np.concatenate([np.zeros(3, np.uint8), raw, np.zeros(1, np.uint8)])
    before, second, third, after = b[2:-2], b[1:-3], b[:-4], b[4:]
    wide = (second == 0xC2) | ((third == 0xE1) & (second == 0x9A)) | ((third == 0xE2) & (second <= 0x81)) | ((third == 0xE3) & (second == 0x80))
    cut = (raw == 32) & (before > 32) & ~wide & (after > 32) & ~np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3])
    at = np.union1d(np.flatnonzero(cut), starts[:-1][np.diff(starts) > 0])
    ends = np.append(at, len(raw)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw))])
    return words, np.searchsorted(at, starts)


def token_starts(words: pa.Array, word_starts: np.ndarray, tokenizer: ByteLevel | Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens of the words: ids, first byte, and where each word's tokens
    begin; and which words the tokens spell exactly."""
    texts = words.cast(pa.string())
    parts = [tokenizer.encode(texts[at:at + CHUNK].to_pylist()) for at in range(0, len(words), CHUNK)]
    sizes, ids, spans = (np.concatenate(p) for p in zip(*parts, strict=True))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    word = np.repeat(np.arange(len(words)), np.diff(starts))
    first = np.zeros(len(ids), bool)
    first[starts[:-1][np.diff(starts) > 0]] = True

    raw, _ = text_bytes(words)
    letters = np.flatnonzero((raw & 0xC0) != 0x80)
    letter_starts = np.searchsorted(letters, word_starts[:-1])
    begin, end = spans.T + letter_starts[word]
    # A token begins at a character of its own if the one before covers characters and ends there.
    sure = first | ((np.roll(end, 1) > np.roll(begin, 1)) & (begin == np.roll(end, 1)))
    spelled = tokenizer.bytes.take(pa.array(ids))
    lengths = pc.binary_length(spelled).to_numpy(zero_copy_only=False).astype(np.int64)
    written = np.concatenate([[0], np.cumsum(lengths)])
    anchor = np.maximum.accumulate(np.where(sure, np.arange(len(ids)), 0))
    place = np.where(first, word_starts[word], np.append(letters, len(raw))[begin])
    place = place[anchor] + written[:-1] - written[anchor]

    exact = np.diff(written[starts]) == np.diff(word_starts)
    kept = np.repeat(exact, np.diff(word_starts))
    same = raw[kept] == text_bytes(spelled.filter(pa.array(exact[word])))[0]
    sizes = np.concatenate([[0], np.cumsum(np.diff(word_starts)[exact])])
    exact[np.flatnonzero(exact)] = sums(same, sizes, np.int64) == np.diff(sizes)
    return ids, place, starts, exact


class LinkedWords:
    """Tokens, groups and links of distinct words.

    ``counts`` has one row for each of ``COLUMNS``; ``link_starts`` says where the
    links of a word begin in ``pairs`` (A id times 2^32, plus B id); ``groups`` holds
    each word's groups as text, each after a semicolon.
    """

    def __init__(self, words: pa.Array, a: ByteLevel, b: Pieces):
        _, at = text_bytes(words)
        (a_ids, a_at, a_starts, a_exact), (b_ids, b_at, b_starts, b_exact) = (token_starts(words, at, t) for t in (a, b))
        self.exact = a_exact & b_exact
        # Between neighbouring cuts of either tokenizer lies one link.
        keep_a, keep_b = (np.repeat(self.exact, np.diff(s)) for s in (a_starts, b_starts))
        a_ids, a_at, b_ids, b_at = a_ids[keep_a], a_at[keep_a], b_ids[keep_b], b_at[keep_b]
        marks = np.zeros(at[-1], np.uint8)
        marks[a_at] += 1
        marks[b_at] += 1
        cuts, shared = np.flatnonzero(marks), np.flatnonzero(marks == 2)
        left, right = (np.searchsorted(s, cuts, side="right") - 1 for s in (a_at, b_at))
        self.pairs = (a_ids[left] << 32) | b_ids[right]
        self.link_starts = np.searchsorted(cuts, at)
        self.counts = np.stack([np.diff(np.searchsorted(s, at)) for s in (a_at, b_at, shared, cuts)])
        # Tokens in the order in which the groups name them, each after its separator.
        new_a, new_b = marks[a_at] == 2, marks[b_at] == 2
        group = np.concatenate([np.cumsum(new_a), np.cumsum(new_b)])
        order = np.argsort(group * 2 + np.repeat([0, 1], [len(a_ids), len(b_ids)]), kind="stable")
        size = max(len(a.bytes), len(b.bytes))
        names = pa.array([sep + str(i) for sep in ";,|" for i in range(size)])
        code = np.concatenate([a_ids + np.where(new_a, 0, size), b_ids + np.where(new_b, 2 * size, size)])[order]
        text, ends = text_bytes(names.take(pa.array(code)))
        where = np.concatenate([a_at, b_at])[order]
        # Within a word, the first token begins where the word does, so words keep their order.
        word_of = np.searchsorted(at, where, side="right") - 1
        offsets = ends[np.searchsorted(word_of, np.arange(len(at)))].astype(np.int32)
        self.groups = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(text))])


def pack(values: np.ndarray) -> bytes:
    """Numbers below 2^32 as bytes, lowest bytes first, so that they compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def link_blocks(docs: DataFrame, a_path: str, b_path: str, text: str, key: str) -> DataFrame:
    """The links of all texts, block by block.  A block has one row for each text, with
    its counts and its distinct words; one for each distinct pair of ids, with the
    number of its links; and one that lists the pairs of each distinct word."""
    key_type = docs.schema[key].dataType.simpleString()
    schema = (f"block long, pair long, place int, n long, id {key_type}, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, words binary, links binary")
    types = {"block": pa.int64(), "pair": pa.int64(), "place": pa.int32(), "n": pa.int64(), "id": None,
             **{c: pa.int64() for c in COLUMNS}, "groups_sha256": pa.string(), "words": pa.binary(), "links": pa.binary()}

    def link(batches):
        # A task has one core; threads of its own would take memory and other tasks' time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a, b = ByteLevel(a_path), Pieces(b_path)
        block = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, text, BLOCK_BYTES):
            def rows(size, block=block, id_type=batch.schema.field(0).type, **columns):
                columns["block"] = np.full(size, block)
                return pa.record_batch([pa.array(columns[c], t or id_type) if c in columns else pa.nulls(size, t or id_type)
                                        for c, t in types.items()], list(types))

            filled = pc.greater(pc.binary_length(batch.column(1)), 0)
            texts = pc.if_else(filled, pc.binary_join_element_wise(" ", batch.column(1).cast(pa.string()), ""), "")
            words, starts = word_cuts(texts)
            coded = words.dictionary_encode()
            word, n = coded.indices.to_numpy().astype(np.int64), batch.num_rows
            block += 1
            if not len(word):
                yield rows(n, id=batch.column(0), groups_sha256=[""] * n, words=[b""] * n, **{c: np.zeros(n, np.int64) for c in COLUMNS})
                continue
            linked = LinkedWords(coded.dictionary, a, b)
            whole = (sums(~linked.exact[word], starts, np.int64) == 0) & (np.diff(starts) > 0)
            counts = np.stack([np.where(whole, sums(c[word], starts, np.int64), 0) for c in linked.counts])
            digests, own = [], []
            for i, (lo, hi) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                digests.append(hashlib.sha256(text_bytes(linked.groups.take(coded.indices[lo:hi]))[0][1:]).hexdigest() if whole[i] else "")
                own.append(pack(word[lo:hi]) if whole[i] else b"")
            yield rows(n, id=batch.column(0), groups_sha256=digests, words=own, **dict(zip(COLUMNS, counts, strict=True)))
            times = np.bincount(word[np.repeat(whole, np.diff(starts))], minlength=len(linked.exact))
            pairs, place = np.unique(linked.pairs, return_inverse=True)
            total = np.bincount(place, np.repeat(times, np.diff(linked.link_starts)), len(pairs)).astype(np.int64)
            yield rows(len(pairs), pair=pairs, place=np.arange(len(pairs), dtype=np.int32), n=total)
            yield rows(1, words=[pack(linked.link_starts)], links=[pack(place)])

    return docs.select(key, text).mapInArrow(link, schema)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row: ``key``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups_sha256``.

    ``count_sum`` adds up, over the links of the text, how often all texts link their
    two ids; ``n_best`` counts the links whose B token is linked to no other A token
    more often.  ``groups_sha256`` is the digest of the groups as text:
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens: zeros and an empty digest.  So have texts that
    the tokens of either side do not spell exactly, as when they contain the character
    that B writes for a space.  Other columns of ``docs`` are not read.
    """
    blocks = store(link_blocks(docs, a_path, b_path, text, key), "linked-tokens")
    key_type = docs.schema[key].dataType.simpleString()
    pairs = blocks.where("pair is not null").select("block", "place", "pair", "n")
    total = store(pairs.where("n > 0").groupBy("pair").agg(F.sum("n").alias("links")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), "pair-counts")
    # One row for each id of B's vocabulary.
    most = F.broadcast(total.groupBy("b").agg(F.max("links").alias("most")))
    asked = (pairs.join(total.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best")), "pair")
             .select(F.col("block").alias("asked_by"), "place", "links", "best"))

    def finish(rows: pa.Table, asked: pa.Table) -> pa.Table:
        lists = rows.filter(pc.is_valid(rows["links"]))
        texts = rows.filter(pc.is_null(rows["links"]))
        words = [unpack(w) for w in texts["words"].to_pylist()]
        starts = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        found = np.zeros((2, len(words)), np.int64)
        if lists.num_rows:
            link_starts, place = unpack(lists["words"][0].as_py()), unpack(lists["links"][0].as_py())
            at, word = asked["place"].to_numpy(), np.concatenate(words)
            for row, name in enumerate(["best", "links"]):
                value = np.zeros(place.max(initial=0) + 1, np.int64)
                value[at] = asked[name].to_numpy()
                found[row] = sums(sums(value[place], link_starts, np.int64)[word], starts, np.int64)
        return pa.table([texts["id"], *(texts[c] for c in COLUMNS), pa.array(found[0]), pa.array(found[1]), texts["groups_sha256"]],
                        names=[key, *COLUMNS, "n_best", "count_sum", "groups_sha256"])

    texts = blocks.where("pair is null").select("block", "id", *COLUMNS, "groups_sha256", "words", "links")
    return texts.groupBy("block").cogroup(asked.groupBy("asked_by")).applyInArrow(
        finish, f"`{key}` {key_type}, " + ", ".join(f"{c} long" for c in [*COLUMNS, "n_best", "count_sum"]) + ", groups_sha256 string")
