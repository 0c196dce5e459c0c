"""Quality scores from word vectors that the corpus itself teaches.

Random indexing gives every word a sparse random vector, and every word the sum
of its neighbours' over all documents. A document is the mean and the spread
of its words' sums, which a two-layer network turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.scan import scan_texts
from staylens.llm.training import Adam, fold, labelled_texts, sigmoid
from staylens.llm.words import Words, find_words, slices

WIDTH = 48
#: Each word's random vector has this many entries of 1 or -1.
MARKS = 4
#: Words share this many vectors, by hash, so a model has 3 MB whatever the vocabulary.
ROWS = 1 << 14
PARTS = 16
NEIGHBOURS = 2
HIDDEN = 32
TRAIN_DOCUMENTS = 4000
FOLDS, HELD_OUT_FOLD = 4, 2


class Model(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]
    temperature: float
    shift: float = 0.0


def _tokens(texts: pa.Array) -> Words:
    return find_words(texts, part_punctuation=True)


def _random_vectors(hashes: np.ndarray) -> np.ndarray:
    made = np.zeros((len(hashes), WIDTH), np.float32)
    rows = np.arange(len(hashes))
    for k in range(MARKS):
        bits = hashes >> np.uint64(16 * k)
        made[rows, (bits & np.uint64(0x7FFF)).astype(np.int64) % WIDTH] += np.where(bits & np.uint64(0x8000), 1, -1)
    return made


def add_contexts(sums: np.ndarray, texts: pa.Array) -> None:
    """Add to each word's row of `sums` the random vectors of the words around it."""
    words = _tokens(texts)
    distinct, place = np.unique(words.hash, return_inverse=True)
    random = _random_vectors(distinct)
    row = (words.hash % np.uint64(ROWS)).astype(np.int64)
    same = [words.text[k:] == words.text[:-k] for k in range(1, NEIGHBOURS + 1)]
    for d in range(WIDTH):
        mark = random[place, d]
        around = np.zeros(len(mark), np.float32)
        for k, inside in enumerate(same, 1):
            around[k:] += mark[:-k] * inside
            around[:-k] += mark[k:] * inside
        sums[:, d] += np.bincount(row, around, minlength=ROWS)


def learn_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """The unit vector of every row of the word table, from all documents."""
    size = ROWS // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((ROWS, WIDTH))
        for batch in slices(batches, "text"):
            add_contexts(sums, batch.column("text"))
        held = [part.astype("<f4").tobytes() for part in np.split(sums, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(held, pa.binary())], names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, held in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(held.as_buffer(), "<f4").astype(float)
        held = [x.astype("<f4").tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(held, pa.binary())], names=["part", "sums"])

    schema = "part int, sums binary"
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    parts = texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    for part, held in zip(parts["part"].to_pylist(), parts["sums"].to_pylist(), strict=True):
        vectors[part * size : (part + 1) * size] = np.frombuffer(held, "<f4").reshape(size, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean and standard deviation of each text's word vectors; zeros for a text without words."""
    words = _tokens(texts)
    row = (words.hash % np.uint64(ROWS)).astype(np.int64)
    n = np.maximum(np.bincount(words.text, minlength=len(texts)), 1)
    pooled = np.empty((len(texts), 2 * WIDTH), np.float32)
    for d in range(WIDTH):
        value = vectors[row, d]
        mean = np.bincount(words.text, value, minlength=len(texts)) / n
        square = np.bincount(words.text, value**2, minlength=len(texts)) / n
        pooled[:, d], pooled[:, WIDTH + d] = mean, np.sqrt(np.maximum(square - mean**2, 0))
    return pooled


def _logits(w: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ w["in"] + w["in_bias"])
    return hidden @ w["out"] + w["out_bias"], hidden


def fit(vectors: np.ndarray, texts: list[str], labels: np.ndarray, epochs: int = 60, seed: int = 3) -> Model:
    """Train the network; a fifth of the documents sets the temperature alone.

    With labels of one class or none every score is the share of label 1.
    """
    random = np.random.default_rng(seed)
    x = pool(vectors, pa.array(texts, pa.string()))
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(2 * WIDTH), np.ones(2 * WIDTH))
    x = (x - mean) / spread
    w = {
        "in": random.standard_normal((2 * WIDTH, HIDDEN)) / np.sqrt(2 * WIDTH), "in_bias": np.zeros(HIDDEN),
        "out": random.standard_normal(HIDDEN) / np.sqrt(HIDDEN), "out_bias": np.zeros(1),
    }
    order = random.permutation(len(x))
    train, held = order[len(x) // 5 :], order[: len(x) // 5]
    if len(set(labels[train].tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.0
        w["out"][:], w["out_bias"][:] = 0, np.log((share + 1e-3) / (1 - share + 1e-3))
        return Model(vectors, mean, spread, w, 1.0)
    steps = Adam(w, 0.005)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(train), max(1, len(train) // 64)):
            logit, hidden = _logits(w, x[batch])
            error = (sigmoid(logit) - labels[batch]) / len(batch)
            back = error[:, None] * w["out"] * (1 - hidden**2)
            gradients = {"in": x[batch].T @ back + 1e-4 * w["in"], "in_bias": back.sum(axis=0), "out": hidden.T @ error, "out_bias": error.sum(keepdims=True)}
            steps.step(gradients)
    logit = _logits(w, x[held])[0]

    def loss(temperature: float) -> float:
        chance = np.clip(sigmoid(logit / temperature), 1e-6, 1 - 1e-6)
        return -float((labels[held] * np.log(chance) + (1 - labels[held]) * np.log(1 - chance)).mean())

    temperature = min(np.geomspace(0.5, 8, 40), key=loss) if len(held) else 1.0
    return Model(vectors, mean, spread, w, float(temperature))


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    x = (pool(model.vectors, texts) - model.mean) / model.spread
    return sigmoid(_logits(model.weights, x)[0] / model.temperature + model.shift)


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", per_class: int = TRAIN_DOCUMENTS) -> Model:
    """Word vectors from all documents, and a network from at most `per_class` labelled ones of each class, none held out."""
    in_training = fold(id_column, FOLDS) != HELD_OUT_FOLD
    texts, marks = labelled_texts(docs, labels, "quality", in_training, per_class, id_column, text_column)
    model = fit(learn_vectors(docs, text_column), texts, marks)
    # The sample holds both classes in other shares than the labels do.
    share = labels.where(in_training).where("quality IN (0, 1)").agg(F.avg("quality")).first()[0]
    if share is None or len(set(marks.tolist())) < 2:
        return model
    odds = lambda x: np.log(x / (1 - x))
    return model._replace(shift=float(odds(share) - odds(marks.mean())))


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.7) -> DataFrame:
    """(id, held_out, score, predicted) for every row; null texts are scored as empty ones."""

    def measure(texts: pa.Array) -> dict[str, np.ndarray]:
        score = score_texts(model, texts)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    scored = scan_texts(docs, [id_column], text_column, measure, "score double, predicted int")
    return scored.select(id_column, (fold(id_column, FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score", "predicted")
