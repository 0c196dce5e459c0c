"""Find benchmark items inside training documents.

The test items are the indexed side and every passage of every document is a
query. Scores are BM25, divided by the score an item gives itself, so one
threshold holds for items of any length. As in block-max WAND, a block of
items is passed over unless the greatest weights its terms have in it could
together reach the threshold; the bound is tested for all passages of a batch
at once. What is retrieved is verified on word pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staylens.llm.kept import write_once
from staylens.llm.scan import document_key
from staylens.llm.words import Words, find_words, shingles, slices

#: Words of half a passage. Longer items are indexed in parts of this many words.
HALF_WORDS = 64
#: Items of one index, which every task holds whole; more items make more indexes and passes.
INDEX_ITEMS = 4096
INDEX_BLOCKS = 64
SCORE = 0.6
OVERLAP = 0.5
K1, B = 1.2, 0.75
#: Pairs of passage and term whose bounds are summed at a time.
PAIRS = 200_000


class Index(NamedTuple):
    """Postings by (term, item), and each term's greatest weight by block of items."""

    terms: np.ndarray  # sorted word hashes
    first: np.ndarray  # postings of term t are first[t] : first[t + 1]
    item: np.ndarray
    weight: np.ndarray
    block_items: int
    block_weight: np.ndarray  # (terms, blocks)
    source: np.ndarray  # the benchmark row of each item
    question: list[np.ndarray]  # word pairs of each item's question
    answer: list[np.ndarray]


def _word_pairs(words: Words, n: int) -> list[np.ndarray]:
    text, pair = shingles(words, 2)
    return np.split(pair, np.searchsorted(text, np.arange(1, n)))


def build_index(questions: list[str | None], answers: list[str | None]) -> Index:
    """An index of items, each cut into parts of at most `HALF_WORDS` words."""
    parts, source = [], []
    for k, question in enumerate(questions):
        words = (question or "").split()
        for at in range(0, len(words), HALF_WORDS):
            # A short last part would match by chance, so it reaches back into the one before.
            parts.append(" ".join(words[max(0, min(at, len(words) - HALF_WORDS)) : at + HALF_WORDS]))
            source.append(k)
    words = find_words(pa.array(parts, pa.string()), fold=True)
    n = len(parts)
    terms, term = np.unique(words.hash, return_inverse=True)
    pair, count = np.unique(term * max(n, 1) + words.text, return_counts=True)
    term, item = np.divmod(pair, max(n, 1))
    length = np.bincount(words.text, minlength=n)
    held = np.bincount(term, minlength=len(terms))
    rarity = np.log(1 + (n - held + 0.5) / (held + 0.5))
    weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[item] / max(length.mean() if n else 1, 1)))
    weight = (weight / np.bincount(item, weight, minlength=n)[item]).astype(np.float32)
    block_items = max(4, math.ceil(n / INDEX_BLOCKS))
    block_weight = np.zeros((len(terms), n // block_items + 1), np.float32)
    np.maximum.at(block_weight, (term, item // block_items), weight)
    whole = [answers[k] or "" for k in source]
    return Index(
        terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, weight, block_items, block_weight, np.array(source, np.int64),
        _word_pairs(words, n), _word_pairs(find_words(pa.array(whole, pa.string()), fold=True), n),
    )


def _passages(words: Words, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of each passage, and the distinct (passage, term) pairs of indexed terms."""
    n_texts = len(words.bounds) - 1
    n_words = np.bincount(words.text, minlength=n_texts)
    first_word = np.cumsum(n_words) - n_words
    halves = -(-n_words // HALF_WORDS)
    first_half = np.cumsum(halves) - halves
    half = first_half[words.text] + (np.arange(len(words.text)) - first_word[words.text]) // HALF_WORDS
    text = np.repeat(np.arange(n_texts), halves)
    start = first_word[text] + (np.arange(len(text)) - first_half[text]) * HALF_WORDS
    stop = np.minimum(start + 2 * HALF_WORDS, (first_word + n_words)[text])
    # A half belongs to the passage it begins and to the one before, if that is of the same text.
    known = np.flatnonzero(term >= 0)
    half, term = half[known], term[known]
    before = half > first_half[words.text[known]]
    size = int(term.max(initial=0)) + 1
    pairs = np.unique(np.concatenate((half * size + term, (half[before] - 1) * size + term[before])))
    return start, stop, pairs // size, pairs % size


def search(index: Index, words: Words, threshold: float) -> tuple[np.ndarray, ...]:
    """Passages (first and last word), items and scores, wherever a score reaches the threshold."""
    at = np.minimum(np.searchsorted(index.terms, words.hash), len(index.terms) - 1)
    start, stop, passage, term = _passages(words, np.where(index.terms[at] == words.hash, at, -1))
    found = []
    cuts = [0]
    while cuts[-1] < len(passage):
        # Whole passages, about PAIRS terms at a time.
        cuts.append(int(np.searchsorted(passage, passage[min(cuts[-1] + PAIRS, len(passage) - 1)], "left" if cuts[-1] + PAIRS < len(passage) else "right")))
    for a, b in zip(cuts, cuts[1:], strict=False):
        own, first = np.unique(passage[a:b], return_index=True)
        bound = np.add.reduceat(index.block_weight[term[a:b]], first, axis=0)
        alive = bound >= threshold
        # Score the items of the remaining blocks in full.
        rows = np.flatnonzero(np.repeat(alive.any(axis=1), np.diff(np.append(first, b - a)))) + a
        size = index.first[term[rows] + 1] - index.first[term[rows]]
        posting = np.repeat(index.first[term[rows]] - np.cumsum(size) + size, size) + np.arange(size.sum())
        of = np.searchsorted(own, np.repeat(passage[rows], size))
        item = index.item[posting]
        open_block = alive[of, item // index.block_items]
        pair, where = np.unique(of[open_block] * len(index.source) + item[open_block], return_inverse=True)
        score = np.bincount(where, index.weight[posting[open_block]], minlength=len(pair))
        hit = score >= threshold
        found.append((own[pair[hit] // len(index.source)], pair[hit] % len(index.source), score[hit]))
    if not found:
        none = np.empty(0, np.int64)
        return none, none, none, np.empty(0)
    passages, items, scores = map(np.concatenate, zip(*found, strict=True))
    return start[passages], stop[passages], items, scores


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    score: float = SCORE,
    overlap: float = OVERLAP,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    question_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """The benchmark items each document contains, exactly or with some words changed.

    Returns (id, item, score, question_overlap, answer_overlap), one row per
    document and item with the best passage of 128 words. An item is reported
    if the passage holds at least `score` of its BM25 weight, `overlap` of its
    question's word pairs, and as much of its answer's where it has one
    (answer_overlap is null otherwise). Null and empty texts hold nothing, and
    items without words are found nowhere; a repeated row or item is reported
    each time.
    """
    items = benchmark.select(
        F.col(item_column).alias("item"),
        F.col(question_column).cast("string").alias("question"),
        (F.col(answer_column) if answer_column else F.lit(None)).cast("string").alias("answer"),
    )
    narrow = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("__text"))
    real = lambda name: StructField(name, DoubleType())
    schema = StructType(
        [narrow.schema.fields[0], StructField(item_column, items.schema["item"].dataType), real("score"), real("question_overlap"), real("answer_overlap")]
    )
    n_indexes = max(1, math.ceil(items.count() / INDEX_ITEMS))
    part = F.pmod(F.xxhash64("item", "question"), F.lit(n_indexes))
    found = None
    for k in range(n_indexes):
        held = items.where(part == k).toArrow()
        index = build_index(held["question"].to_pylist(), held["answer"].to_pylist())
        leaks = narrow.mapInArrow(_search_batches(index, held["item"].combine_chunks(), schema.names, score, overlap), schema)
        found = leaks if found is None else found.union(leaks)
    return found


def _search_batches(index: Index, ids: pa.Array, names: list[str], score: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text") if len(index.terms) else ():
            words = find_words(batch.column("__text"), fold=True)
            best: dict[tuple[int, int], tuple[float, float, float | None]] = {}
            for start, stop, item, value in zip(*map(np.ndarray.tolist, search(index, words, score)), strict=True):
                hashes = words.hash[start:stop]
                pairs = _pairs_of(hashes)
                question = float(np.isin(index.question[item], pairs).mean())
                answer = float(np.isin(index.answer[item], pairs).mean()) if len(index.answer[item]) else None
                if question >= overlap and (answer is None or answer >= overlap):
                    key = int(words.text[start]), int(index.source[item])
                    best[key] = max(best.get(key, (0.0, 0.0, None)), (value, question, answer), key=lambda x: x[:2])
            texts, items = [k[0] for k in best], [k[1] for k in best]
            values = list(zip(*best.values(), strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(texts, pa.int64())), ids.take(pa.array(items, pa.int64())), *(pa.array(x, pa.float64()) for x in values)],
                names=names,
            )

    return run


def _pairs_of(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the word pairs of one passage, as `shingles` makes them."""
    n = len(hashes)
    whole = Words(np.empty(0, np.uint8), np.array([0, n]), np.arange(n), np.arange(n) + 1, np.zeros(n, np.int64), hashes)
    return shingles(whole, 2)[1]


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of `docs`, unchanged, whose document holds no benchmark item.

    Documents without an id, or with the same one, are told apart by their texts.
    """
    docs = docs.withColumn("__key", document_key(id_column, text_column))
    leaks = find_leaks(docs, benchmark, id_column="__key", text_column=text_column, **options).select(F.col("__key").alias("__leaked"))
    # Written first, so that whole texts are shuffled only if many documents leak.
    leaks = write_once(leaks.distinct(), "leaks")
    return docs.join(leaks, docs["__key"] == leaks["__leaked"], "left_anti").drop("__key")
