"""Rank all documents for each of many queries, by branch and bound over tries of documents.

Only terms that some query holds matter, so each document becomes a short vector
of these terms, the commonest first. Sorted by their vectors, documents form a
trie (as in frequent-pattern mining) whose branches share their first terms. The
greatest counts of each term and the least length in a branch bound every score
in it. All queries go down a branch together, each until the bound falls below
its tenth best score so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm.kept import write_once
from staylens.llm.scan import scan_texts
from staylens.llm.words import BLOCK_BYTES, hash_spans, text_bytes

BEST = 10
#: Queries whose terms every task holds; more queries take further passes over the texts.
PASS_QUERIES = 8192
#: Queries that go down a trie together.
TRIE_QUERIES = 256
#: Documents of one trie, and of a branch that is not parted further.
TRIE_DOCUMENTS, LEAF_DOCUMENTS = 4096, 48

#: ASCII letters and digits, and all bytes of other characters, belong to terms.
_IN_TERM = np.array([chr(k).isalnum() or k > 127 for k in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Query(NamedTuple):
    """A query's distinct terms, as places in the vocabulary of its pass."""

    key: int
    terms: np.ndarray


class Vectors(NamedTuple):
    """Some documents: the (term, count) pairs of document k are first[k] : first[k + 1], terms ascending."""

    first: np.ndarray
    term: np.ndarray
    count: np.ndarray
    length: np.ndarray  # the m of each document's score


def _term_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text index and hash of every term, some hundred thousand bytes at a time however long a text is."""
    data, bounds = text_bytes(texts)
    inside = _IN_TERM[data]
    at = 0
    while at < len(data):
        # A block ends with its text or at the first byte outside a term.
        end = int(bounds[np.searchsorted(bounds, min(at + BLOCK_BYTES, len(data)))])
        near = at + BLOCK_BYTES
        while near < end:
            gap = np.flatnonzero(~inside[near : min(near + BLOCK_BYTES, end)])
            if len(gap):
                end = near + int(gap[0])
            near += BLOCK_BYTES
        block = inside[at:end]
        begins, ends = block.copy(), block.copy()
        begins[1:] &= ~block[:-1]
        ends[:-1] &= ~block[1:]
        edges = bounds[(bounds > at) & (bounds < end)] - at
        begins[edges] = block[edges]
        ends[edges - 1] = block[edges - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if len(start):
            yield np.searchsorted(bounds, start + at, "right") - 1, hash_spans(_LOWER[data[at:end]], start, stop)
        at = end


def query_terms(texts: pa.Array) -> list[np.ndarray]:
    """The distinct term hashes of each text."""
    found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for text, term in _term_blocks(texts):
        cuts = np.flatnonzero(np.diff(text)) + 1
        for k, held in zip(text[np.append(0, cuts)], np.split(term, cuts), strict=True):
            found[k].append(held)
    return [np.unique(np.concatenate(held)) if held else np.empty(0, np.uint64) for held in found]


def restricted_vectors(texts: pa.Array, vocabulary: np.ndarray) -> dict[str, pa.Array]:
    """The number of terms of each text, and which terms of the sorted vocabulary it holds how often."""
    total = np.zeros(len(texts), np.int64)
    pairs, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    size = max(len(vocabulary), 1)
    for text, term in _term_blocks(texts):
        total += np.bincount(text, minlength=len(texts))
        place = np.minimum(np.searchsorted(vocabulary, term), size - 1)
        known = vocabulary[place] == term if len(vocabulary) else np.zeros(len(term), bool)
        pair, count = np.unique(text[known] * size + place[known], return_counts=True)
        pairs.append(pair)
        counts.append(count)
    pair, where = np.unique(np.concatenate(pairs), return_inverse=True)
    count = np.bincount(where, np.concatenate(counts), minlength=len(pair))
    bounds = np.searchsorted(pair, np.arange(len(texts) + 1) * size)
    held = lambda x: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x.astype(np.int32)))
    return {"n_terms": pa.array(total), "terms": held(pair % size), "counts": held(count)}


def _totals(vectors: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """How many documents hold each term, how many hold any, and the terms of all together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            size = batch.column(0).to_numpy()
            total[:-2] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=n_terms)
            total[-2:] += (size > 0).sum(), size.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "value"])

    rows = vectors.select("n_terms", "terms").mapInArrow(run, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(n_terms + 2, np.int64)
    for row in rows:
        total[row["at"]] = row["value"]
    return total[:-2], int(total[-2]), int(total[-1])


def _term_scores(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score, per unit of its weight: it grows with its count and falls with the length."""
    return (1_000_000_000 * count) // (1000 * count + 8 * length)


class _Trie:
    """Documents in the order of their vectors; a branch is a range of them that share their first terms."""

    def __init__(self, vectors: Vectors):
        size = np.diff(vectors.first)
        path = (vectors.term + 1).astype(">u4").tobytes()
        ends = (vectors.first * 4).tolist()
        self.order = np.array(sorted(range(len(size)), key=lambda k: path[ends[k] : ends[k + 1]]), np.int64)
        size = size[self.order]
        self.first = np.concatenate(([0], np.cumsum(size)))
        each = np.repeat(vectors.first[self.order] - self.first[:-1], size) + np.arange(self.first[-1])
        self.term, self.count, self.length = vectors.term[each], vectors.count[each], vectors.length[self.order]

    def branches(self, a: int, b: int, depth: int) -> tuple[np.ndarray, int]:
        """Where the branches of the range [a, b) begin, and the depth at which they part."""
        while True:
            at = self.first[a:b] + depth
            held = at < self.first[a + 1 : b + 1]
            if not held.any():
                return np.array([a]), depth
            term = np.where(held, self.term[np.minimum(at, len(self.term) - 1)], -1)
            parts = np.flatnonzero(term[1:] != term[:-1]) + 1
            depth += 1
            if len(parts):
                return np.append(0, parts) + a, depth

    def bounds(self, starts: np.ndarray, end: int, weights: np.ndarray) -> np.ndarray:
        """The greatest score that each query could have in each of the branches."""
        ends = np.append(starts[1:], end)
        low, high = self.first[starts[0]], self.first[end]
        terms, place = np.unique(self.term[low:high], return_inverse=True)
        branch = np.repeat(np.arange(len(starts)), self.first[ends] - self.first[starts])
        most = np.zeros((len(starts), len(terms)), np.int64)
        np.maximum.at(most, (branch, place), self.count[low:high])
        least = np.minimum.reduceat(self.length[:end], starts)
        return _term_scores(most, least[:, None]).astype(float) @ weights[terms]

    def scores(self, a: int, b: int, weights: np.ndarray) -> np.ndarray:
        """The score of each document of the range for each query."""
        low, high = self.first[a], self.first[b]
        terms, place = np.unique(self.term[low:high], return_inverse=True)
        document = np.repeat(np.arange(b - a), np.diff(self.first[a : b + 1]))
        held = np.zeros((b - a, len(terms)))
        held[document, place] = _term_scores(self.count[low:high], self.length[a:b][document])
        # Sums stay far below 2^53, so they are exact.
        return held @ weights[terms]


def best_in_trie(vectors: Vectors, weights: np.ndarray, least: np.ndarray, best: int = BEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, document and score of the best documents of each query that reach its `least` score.

    `weights` is (terms, queries). Of equally good documents the earlier ones are taken.
    """
    trie, n = _Trie(vectors), len(vectors.length)
    # A document's score and place as one number, so that equal scores are told apart.
    top = np.full((weights.shape[1], best), -1.0)
    branches = [(0, n, 0, np.arange(weights.shape[1]), np.full(weights.shape[1], np.inf))]
    while branches:
        a, b, depth, queries, bound = branches.pop()
        wanted = bound >= np.maximum(np.maximum(least[queries], top[queries].min(axis=1) // n), 1)
        queries = queries[wanted]
        if not len(queries):
            continue
        own = weights[:, queries]
        starts = np.array([a])
        if b - a > LEAF_DOCUMENTS:
            starts, depth = trie.branches(a, b, depth)
        if len(starts) > 1:
            bounds = trie.bounds(starts, b, own)
            # The most promising branch is searched first, so it goes on the stack last.
            for k in np.argsort(bounds.max(axis=1)):
                branches.append((int(starts[k]), int(np.append(starts, b)[k + 1]), depth, queries, bounds[k]))
            continue
        for start in range(a, b, 16 * LEAF_DOCUMENTS):
            end = min(b, start + 16 * LEAF_DOCUMENTS)
            score = trie.scores(start, end, own)
            key = np.where(score > 0, score * n + (n - 1 - trie.order[start:end, None]), -1.0)
            top[queries] = -np.partition(-np.hstack([top[queries], key.T]), best - 1, axis=1)[:, :best]
    query, slot = np.nonzero((top >= 0) & (top // n >= least[:, None]))
    found = top[query, slot].astype(np.int64)
    return query, n - 1 - found % n, found // n


def _search(queries: list[Query], weight: np.ndarray, rank: np.ndarray, n_documents: int, n_terms: int, best: int, trie_documents: int):
    """Search tries of some thousand documents each; what is found in one raises the bar for the next."""
    parts = []
    for k in range(0, len(queries), TRIE_QUERIES):
        held = queries[k : k + TRIE_QUERIES]
        terms = np.unique(np.concatenate([query.terms for query in held]))
        parts.append((held, terms[np.argsort(rank[terms])]))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            rest.append(batch)
            if sum(x.num_rows for x in rest) >= trie_documents:
                yield pa.Table.from_batches(rest)
                rest = []
        if rest:
            yield pa.Table.from_batches(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = [np.zeros((len(held), best)) for held, _ in parts]
        for table in blocks(batches):
            table = table.take(pc.sort_indices(table, [("id", "ascending")])).combine_chunks()
            size = table["n_terms"].to_numpy()
            length = 10 + (90 * size * n_documents) // max(n_terms, 1)
            document = np.repeat(np.arange(len(size)), pc.list_value_length(table["terms"]).to_numpy())
            term, count = (pc.list_flatten(table[name]).to_numpy().astype(np.int64) for name in ("terms", "counts"))
            for k, (held, terms) in enumerate(parts):
                place = np.full(len(weight), -1)
                place[terms] = np.arange(len(terms))
                known = np.flatnonzero(place[term] >= 0)
                known = known[np.lexsort((place[term[known]], document[known]))]
                first = np.searchsorted(document[known], np.arange(len(size) + 1))
                weights = np.zeros((len(terms), len(held)))
                for q, query in enumerate(held):
                    weights[place[query.terms], q] = weight[query.terms]
                vectors = Vectors(first, place[term[known]], count[known], length)
                query, found, score = best_in_trie(vectors, weights, reached[k].min(axis=1), best)
                for q, value in zip(query, score, strict=True):
                    low = reached[k][q].argmin()
                    reached[k][q, low] = max(reached[k][q, low], value)
                keys = np.array([x.key for x in held], np.int64)[query]
                yield pa.RecordBatch.from_arrays([pa.array(keys), table["id"].combine_chunks().take(pa.array(found)), pa.array(score)], names=["query", "id", "score"])

    return run


def _first_ranks(rows: DataFrame, best: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
    query_text_column: str = "text",
    trie_documents: int = TRIE_DOCUMENTS,
) -> DataFrame:
    """The documents with the highest scores for each query: (query id, rank, id, score).

    Terms are runs of letters and digits, with all characters beyond ASCII, and
    A-Z in lower case. With N documents that hold terms, L terms in all of them,
    n in one, df documents with a term and tf occurrences in one, a term weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))). A document has the length
    m = 10 + 90 n N div L, and scores w * (10^9 tf div (1000 tf + 8 m)) for each
    distinct term of the query.

    Ranks count from 1; of equal scores the smaller id comes first, a null id last.
    Documents without a score are not returned, so a query without known terms
    has no rows. Repeated documents count each; repeated queries count once, and
    those that share an id but not their text are ranked apart. Null texts are empty.
    """
    asked = queries.select(F.col(query_column).alias("item"), F.col(query_text_column).cast("string").alias("text")).distinct()
    asked = write_once(asked.withColumn("query", F.xxhash64("item", "text")), "queries")
    n_passes = max(1, math.ceil(asked.count() / PASS_QUERIES))
    found = None
    for k in range(n_passes):
        held = asked.where(F.pmod("query", F.lit(n_passes)) == k).select("query", "text").toArrow().combine_chunks()
        hashes = query_terms(held["text"].combine_chunks())
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        scanned = scan_texts(
            docs.withColumn("id", F.col(id_column)), ["id"], text_column,
            lambda texts, vocabulary=vocabulary: restricted_vectors(texts, vocabulary),
            "n_terms long, terms array<int>, counts array<int>",
        )
        vectors = write_once(scanned, "term_vectors")
        held_by, n_documents, n_terms = _totals(vectors, len(vocabulary))
        weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) if df else 0 for df in held_by.tolist()], np.int64)
        rank = np.argsort(np.argsort(-held_by, kind="stable"), kind="stable")
        asking = [Query(key, np.searchsorted(vocabulary, x)) for key, x in zip(held["query"].to_pylist(), hashes, strict=True) if len(x)]
        id_type = vectors.schema["id"].dataType.simpleString()
        search = _search(asking, weight, rank, n_documents, n_terms, best, trie_documents)
        part = vectors.where(F.size("terms") > 0).mapInArrow(search, f"query long, id {id_type}, score long")
        found = part if found is None else found.union(part)
    # Each task finds some; those of one query are first cut in several parts.
    found = _first_ranks(found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))), best, "query", "part")
    found = _first_ranks(found, best, "query")
    return found.join(asked.select("query", "item"), "query").select(F.col("item").alias(query_column), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score")
