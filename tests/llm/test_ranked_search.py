"""Ranked search against a plain computation over all pairs."""

import collections
import math
import random
import re

from rentlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(items, docs, top=10):
    counts = [collections.Counter(terms(t)) for _, t in docs]
    n_docs, length = sum(map(bool, counts)), sum(c.total() for c in counts)
    held = collections.Counter(t for c in counts for t in c)
    out = {}
    for item, text in items:
        scored = []
        for (doc, _), c in zip(docs, counts, strict=True):
            m = 10 + 90 * c.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc is None, doc))
        out[item] = [(rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return {k: v for k, v in out.items() if v}


def found(spark, items, docs, top=10):
    items = spark.createDataFrame([(*i, 5) for i in items], "item_id long, text string, score int")
    docs = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, rank int").repartition(5)
    out = collections.defaultdict(list)
    for r in ranked_search.search(items, docs, top).collect():
        out[r.item_id].append((r["rank"], r.doc_id, r.score))
    return {k: sorted(v) for k, v in out.items()}


def test_scores_and_ranks_equal_a_plain_computation(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Ä", "ä", "über", "x1", "THE", "the", "of", "日本", "a_b", "don't", *(f"w{i}" for i in range(60))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    docs = [(i, text(rng.randrange(0, 60))) for i in range(300)]
    docs += [(1000 - i, "same text of tied rows") for i in range(30)] + [(400, None), (401, ""), (402, "!?"), (None, text(30)), (403, "w1 " * 20_000)]
    items = [(i, text(rng.randrange(1, 30))) for i in range(40)] + [(90, "tied rows"), (91, None), (92, ""), (93, "absent"), (None, "w5 w6")]
    want = expected(items, docs)
    assert found(spark, items, docs) == want
    assert [d for _, d, _ in want[90]] == list(range(971, 981))
    # Smaller tiles and several parts change nothing.
    for name, size in (("QUERY_BYTES", 900), ("QUERY_TILE", 7), ("TEXT_TILE", 11), ("TERM_TILE", 5)):
        monkeypatch.setattr(ranked_search, name, size)
    assert found(spark, items, docs) == want


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == {}
    assert found(spark, [(1, "a")], []) == {}
    assert found(spark, [(1, None)], [(1, "a")]) == {}
