"""Linked tokens of two tokenizers, against every pair of tokens of whole texts."""

import collections
import hashlib
import os
import random

import pytest

from rentlens.llm.token_alignment import ByteLevel, Pieces, align_tokens


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ranges(ids, tokenizer):
    """(id, first byte, end) of tokens on end."""
    out, at = [], 0
    for i in ids:
        size = len(tokenizer.bytes[i].as_py())
        out.append((i, at, at + size))
        at += size
    return out


def expected(texts, files):
    a, b = ByteLevel(files[0]), Pieces(files[1])
    tokens, links = [], []
    for text in texts:
        full = " " + (text or "")
        sides = [a.encoder.encode(full, add_special_tokens=False).ids, b.encoder.encode(text or "")]
        spelled = [b"".join(t.bytes[i].as_py() for i in ids) for t, ids in zip((a, b), sides, strict=True)]
        if not text or spelled != [full.encode()] * 2:
            sides = [[], []]
        tokens.append([ranges(ids, t) for t, ids in zip((a, b), sides, strict=True)])
        links.append([(x[0], y[0]) for x in tokens[-1][0] for y in tokens[-1][1] if x[1] < y[2] and y[1] < x[2]])
    count = collections.Counter(link for own in links for link in own)
    most = collections.Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    rows = []
    for (left, right), own in zip(tokens, links, strict=True):
        groups, begin = [], 0
        for end in sorted({x[2] for x in left} & {y[2] for y in right}):
            groups.append("|".join(",".join(str(i) for i, lo, hi in side if begin <= lo and hi <= end) for side in (left, right)))
            begin = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(left), len(right), len(groups), len(own), sum(count[x] == most[x[1]] for x in own), sum(count[x] for x in own), digest))
    return rows


def test_links_equal_those_of_whole_texts(spark, files):
    rng = random.Random(4)
    odd = [" ", "  ", "\n", "é", "ß", "ሴ", "😀", "👩‍👧", "日本", " ", " ", "　", "\x1c", "'s", "12", "...", "”", "¿", "<|endoftext|>", "<s>", "a", "The", " the", "ing"]
    texts = [None, "", " ", "one ▁ sign", "a  b   c ", "plain words only", "plain words only", "x" * 3000, "café ሴ 😀😀 naïve"]
    texts += ["".join(rng.choice(odd) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(250)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, pair int, block int")
    found = {r[0]: tuple(r[1:]) for r in align_tokens(docs.repartition(3), *files).collect()}
    want = expected(texts, files)
    assert sum(w[0] == 0 for w in want) < 6
    assert [found[i] for i in range(len(texts))] == want


def test_tables_without_tokens(spark, files):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert sorted((tuple(r) for r in align_tokens(docs, *files).collect()), key=str) == [(1, *[0] * 6, "")] * 2 + [(None, *[0] * 6, "")]
    assert align_tokens(docs.limit(0), *files).count() == 0
