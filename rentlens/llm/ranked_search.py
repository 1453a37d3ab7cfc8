"""Ranked search for whole texts as queries, by dense matrix products.

A text's terms are its runs of letters, digits and characters beyond ASCII.  A match of
a query's term adds its weight (rare terms weigh more) times its impact in the text
(repeats count less and less, the more so in long texts).

Texts keep only the terms of some query.  For a tile of queries and a tile of texts,
one matrix holds the queries' weights and one the impacts, over the terms that these
queries have; their product scores all pairs.  All numbers are integers and sums stay
below 2^53, where doubles are exact.  A task keeps the best texts of each query among
those it has seen, ties included until ids decide, so that few rows are left to rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.shared import store, text_slices, word_hashes

QUERY_BYTES = 4 << 20
QUERY_TILE, TEXT_TILE, TERM_TILE = 256, 512, 4096
IMPACT = 1_000_000

_NO_TERM = np.ones(256, bool)
for first, last in ("09", "AZ", "az"):
    _NO_TERM[ord(first):ord(last) + 1] = False
_NO_TERM[128:] = False


@dataclass
class Queries:
    """``ids`` of some queries, the sorted hashes of their ``terms``, and each distinct
    (``query``, ``term``) pair by position, in order of queries."""

    ids: pa.Array
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table) -> Queries:
        """From rows of id and text.  Rows with the same id are one query."""
        ids = rows.column(0).combine_chunks().dictionary_encode("encode")
        hashes, starts, _ = word_hashes(pc.fill_null(rows.column(1).combine_chunks(), ""), _NO_TERM)
        terms, term = np.unique(hashes, return_inverse=True)
        pairs = np.unique(np.repeat(ids.indices.to_numpy().astype(np.int64), np.diff(starts)) * max(len(terms), 1) + term)
        return cls(ids.dictionary, terms, pairs // max(len(terms), 1), pairs % max(len(terms), 1))


def count_terms(docs: DataFrame, queries: Queries, text: str, key: str) -> DataFrame:
    """(id, n_terms, terms, times) of every row: all terms with repeats, and those of
    the queries by position, with how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.terms)
        for batch in text_slices(batches, text, 2 << 20):
            hashes, starts, _ = word_hashes(batch.column(1), _NO_TERM)
            at = np.minimum(np.searchsorted(queries.terms, hashes), size - 1)
            hit = queries.terms[at] == hashes
            found = np.sort(np.repeat(np.arange(batch.num_rows), np.diff(starts))[hit] * size + at[hit])
            begins = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[:len(found)])
            place = pa.array(np.searchsorted(found[begins], np.arange(batch.num_rows + 1) * size), pa.int32())
            yield pa.record_batch([
                batch.column(0), pa.array(np.diff(starts)),
                pa.ListArray.from_arrays(place, pa.array((found[begins] % size).astype(np.int32))),
                pa.ListArray.from_arrays(place, pa.array(np.diff(np.append(begins, len(found))).astype(np.int32)))],
                ["id", "n_terms", "terms", "times"])

    return docs.select(key, text).mapInArrow(
        count, f"id {docs.schema[key].dataType.simpleString()}, n_terms long, terms array<int>, times array<int>")


def documents_holding(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many texts each term of the queries occurs."""
    def count(batches):
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        seen = np.flatnonzero(held)
        yield pa.record_batch([pa.array(seen), pa.array(held[seen])], ["term", "n"])

    rows = counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(n_terms, np.int64)
    held[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return held


class Best:
    """The best ``top`` texts of each query so far: rows of query, score, whether the id
    is missing, and id; better ones first."""

    def __init__(self, n_queries: int, top: int):
        self.top, self.rows = top, np.zeros((4, 0), np.int64)
        self.needed = np.ones(n_queries, np.int64)

    def add(self, first: int, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each query from ``first`` on and a column for each text."""
        query, column = np.nonzero(scores >= self.needed[first:first + len(scores), None])
        rows = np.concatenate([self.rows, [query + first, scores[query, column], missing[column], ids[column]]], axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.top]
        last = rows[:, rank == self.top - 1]
        self.needed[last[0]] = last[1]


def best_of_tasks(counted: DataFrame, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, top: int,
                  names: tuple[str, str], types: tuple[str, str]) -> DataFrame:
    """The best texts of each query among those of each task."""
    edges = np.searchsorted(queries.query, np.arange(0, len(queries.ids) + QUERY_TILE, QUERY_TILE))

    def score_tile(texts: pa.RecordBatch, query: np.ndarray, term: np.ndarray, n_queries: int) -> np.ndarray:
        held = np.unique(term)
        column = np.full(len(queries.terms), -1)
        column[held] = np.arange(len(held))
        terms, times = (texts.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        row = np.repeat(np.arange(texts.num_rows), pc.list_value_length(texts.column(2)).to_numpy(zero_copy_only=False))
        own = column[terms] >= 0
        terms, times, row = column[terms[own]], times[own], row[own]
        # Python's integers do not overflow here, however many texts there are.
        length = np.array([10 + 90 * n * n_docs // n_terms for n in texts.column(1).to_pylist()], np.int64)
        impact = 1000 * IMPACT * times // (1000 * times + 8 * length[row])
        scores = np.zeros((n_queries, texts.num_rows), np.int64)
        for start in range(0, len(held), TERM_TILE):
            of_query = (column[term] >= start) & (column[term] < start + TERM_TILE)
            of_text = (terms >= start) & (terms < start + TERM_TILE)
            width = min(TERM_TILE, len(held) - start)
            left, right = np.zeros((n_queries, width)), np.zeros((width, texts.num_rows))
            left[query[of_query], column[term[of_query]] - start] = weights[term[of_query]]
            right[terms[of_text] - start, row[of_text]] = impact[of_text]
            scores += (left @ right).astype(np.int64)
        return scores

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, id_type = Best(len(queries.ids), top), None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXT_TILE):
                texts = batch.slice(at, TEXT_TILE)
                id_type = texts.column(0).type
                missing = texts.column(0).is_null().to_numpy(zero_copy_only=False)
                ids = pc.fill_null(texts.column(0), 0).to_numpy().astype(np.int64)
                for tile, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    first = tile * QUERY_TILE
                    n = min(QUERY_TILE, len(queries.ids) - first)
                    best.add(first, score_tile(texts, queries.query[lo:hi] - first, queries.term[lo:hi], n), missing, ids)
        if id_type:
            query, score, missing, ids = best.rows
            yield pa.record_batch([queries.ids.take(pa.array(query)), pa.array(ids, mask=missing > 0).cast(id_type), pa.array(score)],
                                  [*names, "score"])

    return counted.mapInArrow(rank, f"`{names[0]}` {types[0]}, `{names[1]}` {types[1]}, score long")


def search(items: DataFrame, docs: DataFrame, top: int = 10, text: str = "text", item_key: str = "item_id", key: str = "doc_id") -> DataFrame:
    """(``item_key``, rank, ``key``, score) of the ``top`` best texts of each item.

    Equal scores go by ascending ``key``, an integer; rows without one come last.  Only
    texts with a score above 0 count, so items without terms (null, empty) get no rows.
    Items with the same ``item_key`` are one query with the terms of all; a null key is
    a key like others.  Repeated rows of ``docs`` count and rank as texts of their own.
    Other columns are not read.

    Items are worked off in parts of about four million bytes, each with a pass over
    ``docs``, so that no more than that is held at once.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = -(-size // QUERY_BYTES) or 1
    types = items.schema[item_key].dataType.simpleString(), docs.schema[key].dataType.simpleString()
    best = docs.sparkSession.createDataFrame([], f"`{item_key}` {types[0]}, `{key}` {types[1]}, score long")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64(item_key), F.lit(parts)) == part)
        queries = Queries.read(own.select(item_key, text).toArrow())
        if not len(queries.terms):
            continue
        counted = store(count_terms(docs, queries, text, key), "query-terms")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = documents_holding(counted, len(queries.terms))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()])
        best = best.union(best_of_tasks(counted, queries, weights, n_docs, max(n_terms, 1), top, (item_key, key), types))
    order = Window.partitionBy(item_key).orderBy(F.desc("score"), F.asc_nulls_last(key))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(item_key, "rank", key, "score")
