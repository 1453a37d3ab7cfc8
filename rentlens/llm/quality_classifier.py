"""A quality classifier trained by co-training on two views of a page.

One classifier sees the text's content as hashed four-byte sequences.  The other
sees the page's metadata: source, language, size and layout.  Both start from the
labelled documents.  In every round each classifier labels the unlabelled
documents it is surest of, and the other one learns from them.  In the end both
views are calibrated and combined on labelled documents that neither has learnt
from, and all documents are scored in whole.

Training uses a bounded sample; both bounds are parameters of ``train``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rentlens.llm.shared import sums, text_bytes, text_slices

BINS_LOG2 = 10
BINS = 1 << BINS_LOG2
NAME_BINS = 32
# Kinds of bytes whose shares describe a page's layout.
KINDS = np.zeros(256, np.uint8)
KINDS[65:91], KINDS[48:58], KINDS[[9, 10, 13, 32]] = 1, 2, 3
KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4
LAYOUT = 7
COLUMNS = ("text", "source", "lang")


def content_bins(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte the bin of the four bytes that end there, where each text
    begins, and which bytes have three before them in their own text."""
    raw, starts = text_bytes(text)
    wide = raw.astype(np.uint32)
    grams = wide.copy()
    for k in range(1, 4):
        grams[k:] |= wide[:-k] << np.uint32(8 * k)
    whole = np.ones(len(raw), bool)
    for k in range(3):
        at = starts[:-1] + k
        whole[at[at < starts[1:]]] = False
    return ((grams * np.uint32(2654435761)) >> np.uint32(32 - BINS_LOG2)).astype(np.int64), starts, whole


def metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Size, layout, and hashed names of source and language, one row per page."""
    raw, starts = text_bytes(batch.column(1))
    size = np.maximum(np.diff(starts), 1)
    kinds = KINDS[raw]
    lines = sums(raw == 10, starts) + 1
    layout = [np.log(size), np.log(lines), np.log(size / lines), *(sums(kinds == k, starts) / size for k in range(1, 5))]
    names = np.zeros((len(size), 2 * NAME_BINS))
    for i in (0, 1):
        for row, name in enumerate(batch.column(2 + i).to_pylist()):
            if name is not None:
                names[row, i * NAME_BINS + sum(name.encode()) % NAME_BINS] = 1
    return np.hstack([np.stack(layout, axis=1), names])


@dataclass
class Logistic:
    """Logistic regression on standardised features, with a ridge penalty."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> Logistic:
        mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
        spread[spread < 1e-6] = np.inf
        z = np.hstack([(x - mean) / spread, np.ones((len(x), 1))])
        penalty = np.full(z.shape[1], ridge)
        penalty[-1] = 1e-3
        w = np.zeros(z.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            slope = z.T @ (y - p) - penalty * w
            w += np.linalg.solve((z.T * (p * (1 - p) + 1e-4)) @ z + np.diag(penalty), slope)
        return cls(w[:-1] / spread, float(w[-1] - (w[:-1] / spread) @ mean))

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights + self.bias, -30, 30)


@dataclass
class TwoViewModel:
    content: Logistic
    metadata: Logistic
    combined: Logistic


def _inputs(docs: DataFrame, key: str) -> DataFrame:
    have = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in COLUMNS]
    return docs.select(F.col(key).alias("id"), *have)


def _features(docs: DataFrame, key: str) -> list:
    """Collected (id, content, metadata) features of a bounded set of documents."""
    def extract(batches):
        for batch in text_slices(batches, "text", 1 << 20):
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                bins, starts, whole = content_bins(part.column(1))
                owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
                counts = np.bincount((owner * BINS + bins)[whole], minlength=part.num_rows * BINS).reshape(-1, BINS)
                shares = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
                other = metadata_features(part).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r.tobytes() for r in shares], pa.binary()), pa.array([r.tobytes() for r in other], pa.binary())],
                    ["id", "content", "metadata"])

    key_type = docs.schema[key].dataType.simpleString()
    return _inputs(docs, key).mapInArrow(extract, f"id {key_type}, content binary, metadata binary").collect()


def view_logits(content: Logistic, metadata: Logistic, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """What the two views say of (id, text, source, lang) rows."""
    bins, starts, whole = content_bins(batch.column(1))
    total = np.maximum(sums(whole, starts), 1)
    own = np.clip(sums(np.where(whole, content.weights[bins], 0), starts) / total + content.bias, -30, 30)
    return own, metadata.logit(metadata_features(batch))


def surest(docs: DataFrame, views: list[Logistic], key: str, most: int, sure: float) -> list:
    """The rows (id, view, good) that each view is surest of among all ``docs``: up to
    ``most`` good and as many bad ones, of those with a probability of ``sure`` or more."""
    def score(batches):
        for batch in text_slices(batches, "text", 2 << 20):
            yield pa.record_batch([batch.column(0), *map(pa.array, view_logits(*views, batch))], ["id", "content", "metadata"])

    by_view = F.explode(F.array(*(F.struct(F.lit(i).alias("view"), F.col(c).alias("logit")) for i, c in enumerate(("content", "metadata")))))
    found = (_inputs(docs, key).mapInArrow(score, f"id {docs.schema[key].dataType.simpleString()}, content double, metadata double")
             .select("id", by_view.alias("said")).select("id", "said.view", (F.col("said.logit") > 0).alias("good"), F.abs("said.logit").alias("strength"))
             .where(F.col("strength") >= float(np.log(sure / (1 - sure)))))
    best = Window.partitionBy("view", "good").orderBy(F.desc("strength"), F.xxhash64("id"), "id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).select("id", "view", "good").collect()


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          most_labelled: int = 3000, most_taught: int = 3000, rounds: int = 3, sure: float = 0.97) -> TwoViewModel | None:
    """Co-train on at most ``most_labelled`` labelled documents, chosen by a hash of
    ``key``, and on all others.

    In each round both views judge every document without a label, and each learns what
    the other is surest of: a growing number of documents, ``most_taught`` in the last
    round, half of them good.  A third of the labelled ones calibrates the result.
    Returns None if the labels lack one of the classes.  Documents without a ``key``
    teach nothing.
    """
    docs = docs.where(F.col(key).isNotNull())
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
              .orderBy(F.xxhash64(key), key).limit(most_labelled).collect())
    known = {row[key]: float(row[label]) for row in chosen}
    if len({*known.values()}) < 2:
        return None

    def features_of(keys) -> dict:
        """Both views' features of a bounded set of documents."""
        ids = F.broadcast(docs.sparkSession.createDataFrame([(k,) for k in keys], docs.select(key).schema))
        return {r["id"]: [np.frombuffer(r[c], np.float32).astype(float) for c in ("content", "metadata")]
                for r in _features(docs.join(ids, key, "left_semi"), key)} if keys else {}

    rows = features_of(list(known))
    order = sorted(rows)
    learn, test = [k for i, k in enumerate(order, 1) if i % 3], order[2::3]
    if any(len({known[k] for k in part}) < 2 for part in (learn, test)):
        return None
    others = docs.join(F.broadcast(docs.sparkSession.createDataFrame([(k,) for k in known], docs.select(key).schema)), key, "left_anti")
    taught: list[list] = [[], []]  # for each view: (features, label) that the other one is sure of
    for turn in range(rounds + 1):
        views = [Logistic.fit(np.stack([*(rows[k][v] for k in learn), *(x for x, _ in taught[v])]),
                              np.array([*(known[k] for k in learn), *(y for _, y in taught[v])])) for v in (0, 1)]
        if turn == rounds:
            break
        found = surest(others, views, key, most_taught * (turn + 1) // rounds // 2, sure)
        other_rows = features_of(sorted({r["id"] for r in found}))
        taught = [[(other_rows[r["id"]][v], float(r["good"])) for r in found if r["view"] != v] for v in (0, 1)]
    both = np.array([[view.logit(x[None])[0] for view, x in zip(views, rows[k], strict=True)] for k in test])
    return TwoViewModel(*views, Logistic.fit(both, np.array([known[k] for k in test])))


def probabilities(model: TwoViewModel | None, batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which texts hold more than white space; and the probability of good quality
    by content, by metadata and by both, of (id, text, source, lang) rows."""
    _, starts = text_bytes(batch.column(1))
    filled = sums(KINDS[text_bytes(batch.column(1))[0]] != 3, starts) > 0
    if model is None:
        return filled, [np.where(filled, np.nan, 0.0)] * 3
    content, metadata = view_logits(model.content, model.metadata, batch)
    both = model.combined.logit(np.stack([content, metadata], axis=1))
    return filled, [np.where(filled, 1 / (1 + np.exp(-x)), 0.0) for x in (content, metadata, both)]


def classify(docs: DataFrame, model: TwoViewModel | None, key: str = "doc_id", least: float = 0.5) -> DataFrame:
    """``key``, ``content_score``, ``metadata_score``, ``score`` and ``kept`` of every row.

    Scores are probabilities of good quality.  Null texts and texts without any
    character but white space score 0 and go.  Without a model all other rows stay,
    with null scores.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def score(batches):
        for batch in text_slices(batches, "text", 2 << 20):
            filled, scores = probabilities(model, batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.float64(), from_pandas=True) for c in scores), pa.array(filled & ~(scores[2] < least))],
                [key, "content_score", "metadata_score", "score", "kept"])

    return _inputs(docs, key).mapInArrow(
        score, f"`{key}` {key_type}, content_score double, metadata_score double, score double, kept boolean")


def keep_good(docs: DataFrame, model: TwoViewModel | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``classify`` keeps, with all their columns."""
    fields = ["text", *[c for c in COLUMNS[1:] if c in docs.columns]]

    def keep(batches):
        for batch in text_slices(batches, "text", 2 << 20):
            have = {c: batch.column(batch.schema.get_field_index(c)) for c in fields}
            view = pa.RecordBatch.from_arrays(
                [batch.column(0), *(have.get(c, pa.nulls(batch.num_rows, pa.string())) for c in COLUMNS)], ["id", *COLUMNS])
            filled, scores = probabilities(model, view)
            yield batch.filter(pa.array(filled & ~(scores[2] < least)))

    return docs.mapInArrow(keep, docs.schema)
