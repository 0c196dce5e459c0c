"""Toxicity scores from a small recurrent network over windows of words.

Each word enters as a vector of its own and the vectors of its character
five-grams, so inflected and unseen forms of a word score like the known ones.
A bidirectional gated recurrent layer reads a window, attention pools its
states, and a document is as toxic as its most toxic window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from staylens.llm.scan import scan_texts
from staylens.llm.training import Adam, fold, labelled_texts, sigmoid
from staylens.llm.words import BLOCK_BYTES, Words, find_words, mix, slices

WINDOW, STRIDE = 32, 24
GRAM_BYTES = 5
HIDDEN, WIDTH = 12, 8
#: Most labelled documents of each class that the network is trained on.
TRAIN_DOCUMENTS = 2500
HELD_OUT_FOLDS = 5
#: A word or five-gram needs this many training documents for a vector of its own.
LEAST_DOCUMENTS = 3
#: Windows scored together.
BATCH = 1024


class Model(NamedTuple):
    words: np.ndarray  # sorted hashes; row k + 1 of the word vectors is theirs, row 0 all others'
    grams: np.ndarray
    weights: dict[str, np.ndarray]
    scale: float
    shift: float


def _grams(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index into `chosen` and hash of each five-gram of the chosen words, a word's start being one more byte."""
    size = words.end[chosen] - words.start[chosen] + 1
    n = np.maximum(size - GRAM_BYTES + 1, 1)
    of = np.repeat(np.arange(len(chosen)), n)
    at = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) - 1
    code = np.zeros(len(of), np.uint64)
    padded = np.append(words.data, np.zeros(GRAM_BYTES, np.uint8))
    start, end = words.start[chosen][of], words.end[chosen][of]
    for k in range(GRAM_BYTES):
        place = start + at + k
        byte = np.where((place >= start) & (place < end), padded[np.maximum(place, 0)], 1).astype(np.uint64)
        code = code << np.uint64(8) | byte
    return of, mix(code)


def _rows(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """1 and up for known hashes, 0 for others."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text of each window, and its word indexes; -1 where a text has fewer words than a window."""
    n_words = np.bincount(words.text, minlength=len(words.bounds) - 1)
    n = np.where(n_words > 0, np.maximum(-(-(n_words - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    # The last window ends with its text.
    start = np.minimum(start, np.maximum(n_words[text] - WINDOW, 0))
    at = start[:, None] + np.arange(WINDOW)
    first = (np.cumsum(n_words) - n_words)[text]
    return text, np.where(at < n_words[text][:, None], at + first[:, None], -1)


def _inputs(model_words: np.ndarray, grams: np.ndarray, words: Words):
    """Each word's place among the distinct words, their rows, and the five-grams' owners and rows."""
    _, chosen, place = np.unique(words.hash, return_index=True, return_inverse=True)
    of, gram = _grams(words, chosen)
    row = _rows(grams, gram)
    return place, _rows(model_words, words.hash[chosen]), of[row > 0], row[row > 0]


def _vectors(w: dict[str, np.ndarray], word_rows: np.ndarray, of: np.ndarray, gram_rows: np.ndarray) -> np.ndarray:
    """One vector per distinct word, and a last one for the places after a short text."""
    sums = np.zeros((len(word_rows) + 1, WIDTH), np.float32)
    for k in range(WIDTH):
        sums[:-1, k] = np.bincount(of, w["gram"][gram_rows, k], minlength=len(word_rows))
    own = np.vstack([w["word"][word_rows], w["pad"]])
    return np.hstack([own, sums])


def _forward(w: dict[str, np.ndarray], x: np.ndarray, training: bool = True) -> tuple[np.ndarray, dict]:
    """Logit of each window; x is (words, windows, inputs). In training, keeps what the gradients need."""
    steps, n, _ = x.shape
    h = np.zeros((2, n, HIDDEN), np.float32)
    states, kept = np.empty((2, steps, n, HIDDEN), np.float32), []
    given = np.stack([x @ w["in"][0], x[::-1] @ w["in"][1]]) + w["in_bias"][:, None, None]
    for t in range(steps):
        gates = sigmoid(given[:, t, :, : 2 * HIDDEN] + h @ w["gates"])
        reset, update = gates[..., :HIDDEN], gates[..., HIDDEN:]
        held = h @ w["state"]
        new = np.tanh(given[:, t, :, 2 * HIDDEN :] + reset * held)
        if training:
            kept.append((h, reset, update, held, new))
        h = h + update * (new - h)
        states[:, t] = h
    both = np.concatenate([states[0], states[1, ::-1]], axis=2)
    keys = np.tanh(both @ w["key"])
    attention = keys @ w["query"]
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", attention, both)
    return pooled @ w["out"] + w["out_bias"], {"kept": kept, "both": both, "keys": keys, "attention": attention, "pooled": pooled}


def _backward(w: dict[str, np.ndarray], x: np.ndarray, c: dict, error: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weights and of x, given that of the logits."""
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["out"], g["out_bias"] = c["pooled"].T @ error, error.sum(keepdims=True)
    pooled = error[:, None] * w["out"]
    d_both = c["attention"][..., None] * pooled
    d_attention = np.einsum("tnh,nh->tn", c["both"], pooled)
    d_attention = c["attention"] * (d_attention - (c["attention"] * d_attention).sum(axis=0))
    g["query"] = np.einsum("tn,tnk->k", d_attention, c["keys"])
    d_keys = d_attention[..., None] * w["query"] * (1 - c["keys"] ** 2)
    g["key"] = np.einsum("tnh,tnk->hk", c["both"], d_keys)
    d_both += d_keys @ w["key"].T
    d_states = np.stack([d_both[..., :HIDDEN], d_both[::-1, :, HIDDEN:]])
    d_given = np.empty((2, len(x), x.shape[1], 3 * HIDDEN), np.float32)
    d_h = np.zeros_like(d_states[:, 0])
    for t in range(len(x) - 1, -1, -1):
        h, reset, update, held, new = c["kept"][t]
        d_h = d_h + d_states[:, t]
        d_new = d_h * update * (1 - new**2)
        d_gates = np.concatenate([d_new * held * reset * (1 - reset), d_h * (new - h) * update * (1 - update)], axis=2)
        d_held = d_new * reset
        g["gates"] += h.transpose(0, 2, 1) @ d_gates
        g["state"] += h.transpose(0, 2, 1) @ d_held
        d_given[:, t] = np.concatenate([d_gates, d_new], axis=2)
        d_h = d_h * (1 - update) + d_gates @ w["gates"].transpose(0, 2, 1) + d_held @ w["state"].transpose(0, 2, 1)
    g["in_bias"] = d_given.sum(axis=(1, 2))
    g["in"] = np.stack([np.einsum("tni,tng->ig", x, d_given[0]), np.einsum("tni,tng->ig", x[::-1], d_given[1])])
    return g, d_given[0] @ w["in"][0].T + (d_given[1] @ w["in"][1].T)[::-1]


def _associated(kinds: np.ndarray, toxic: np.ndarray, total: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes found in enough documents, and the log odds of a toxic document among theirs."""
    odds = np.log((toxic + share) / (total - toxic + 1 - share)) - np.log(share / (1 - share))
    often = total >= LEAST_DOCUMENTS
    return kinds[often], odds[often]


def _associations(words: Words, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Known words and five-grams, each with its log odds, from the documents that hold them."""
    distinct, chosen, place = np.unique(words.hash, return_index=True, return_inverse=True)
    of, gram = _grams(words, chosen)
    grams, gram = np.unique(gram, return_inverse=True)
    first, size = np.searchsorted(of, np.arange(len(distinct))), np.bincount(of, minlength=len(distinct))
    counts = [np.zeros((2, len(distinct))), np.zeros((2, len(grams)))]
    # Some documents at a time: each word stands for up to a dozen five-grams.
    for part in np.array_split(np.arange(len(labels)), max(1, len(labels) // 250)):
        a, b = np.searchsorted(words.text, (part[0], part[-1] + 1))
        held = np.unique(place[a:b] * len(labels) + words.text[a:b])
        word, text = held // len(labels), held % len(labels)
        n = size[word]
        each = np.repeat(first[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs = np.unique(gram[each] * len(labels) + np.repeat(text, n))
        for count, at, text in ((counts[0], word, text), (counts[1], pairs // len(labels), pairs % len(labels))):
            count[0] += np.bincount(at, labels[text], minlength=count.shape[1])
            count[1] += np.bincount(at, minlength=count.shape[1])
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    return *_associated(distinct, *counts[0], share), *_associated(grams, *counts[1], share)


def fit(texts: list[str], labels: np.ndarray, epochs: int = 6, seed: int = 5) -> Model:
    """Train on whole documents; each toxic one teaches by its most suspect windows.

    Vectors start at the log odds of their word or five-gram, so few labelled
    documents suffice. A fifth of the documents sets the scale of the scores
    alone. Without documents of both classes every score is the share of toxic ones.
    """
    random = np.random.default_rng(seed)
    near = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
    order = random.permutation(len(texts))
    texts, labels = [texts[k] for k in order], labels[order]
    n_train = len(texts) - len(texts) // 5
    both = len(set(labels[:n_train].tolist())) == 2
    words = find_words(pa.array(texts[:n_train], pa.string()), fold=True)
    none = np.empty(0, np.uint64), np.empty(0)
    known, word_odds, grams, gram_odds = _associations(words, labels[:n_train]) if both else (*none, *none)
    w = {
        "word": 0.05 * near(len(known) + 1, WIDTH), "gram": 0.05 * near(len(grams) + 1, WIDTH), "pad": np.zeros((1, WIDTH), np.float32),
        "in": near(2, 2 * WIDTH, 3 * HIDDEN), "in_bias": np.zeros((2, 3 * HIDDEN), np.float32),
        "gates": near(2, HIDDEN, 2 * HIDDEN), "state": near(2, HIDDEN, HIDDEN),
        "key": near(2 * HIDDEN, HIDDEN), "query": near(1, HIDDEN)[0], "out": near(2 * HIDDEN, 1)[:, 0], "out_bias": np.zeros(1, np.float32),
    }
    if not both:
        share = float(np.clip(labels.mean() if len(labels) else 0, 0, 1))
        return Model(known, grams, w, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    w["word"][1:, 0], w["gram"][1:, 0] = word_odds / 2, gram_odds / 2

    place, word_rows, of, gram_rows = _inputs(known, grams, words)
    text, at = _windows(words)
    at = np.append(place, len(word_rows))[at]
    suspicion = np.append(np.concatenate([[0], word_odds])[word_rows] + np.bincount(of, np.concatenate([[0], gram_odds])[gram_rows], minlength=len(word_rows)), 0)
    # A window is as suspect as its most suspect word. A toxic document lends its most suspect
    # window, another one its two most suspect, and as many windows are drawn from clean text.
    order = np.lexsort((-suspicion[at].max(axis=1), text))
    n_windows = np.bincount(text, minlength=n_train)
    rank = np.arange(len(order)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    clean = np.flatnonzero(labels[text] == 0)
    pool = np.concatenate([order[rank < 2 - labels[text[order]]], random.choice(clean, min(len(clean), n_train), replace=False)])
    target = labels[text[pool]]
    steps = Adam(w, 0.01)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(pool)), max(1, len(pool) // 128)):
            ids = at[pool[batch]].T
            used, local = np.unique(ids, return_inverse=True)
            x = _some_vectors(w, used, word_rows, of, gram_rows)[local.reshape(ids.shape)]
            logit, kept = _forward(w, x)
            g, d_x = _backward(w, x, kept, ((sigmoid(logit) - target[batch]) / len(batch)).astype(np.float32))
            d_used = np.zeros((len(used), 2 * WIDTH), np.float32)
            np.add.at(d_used, local.ravel(), d_x.reshape(-1, 2 * WIDTH))
            real = used < len(word_rows)
            np.add.at(g["word"], word_rows[used[real]], d_used[real, :WIDTH])
            g["pad"] += d_used[~real, :WIDTH].sum(axis=0)
            owner, rows = _owned(used[real], of, gram_rows)
            np.add.at(g["gram"], rows, d_used[real][owner, WIDTH:])
            g["word"][0] = g["gram"][0] = 0
            steps.step(g)
    return _calibrate(Model(known, grams, w, 1.0, 0.0), texts[n_train:], labels[n_train:])


def _owned(used: np.ndarray, of: np.ndarray, gram_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Five-gram rows of the used words, and which of these owns each; `of` ascends."""
    a, b = np.searchsorted(of, used), np.searchsorted(of, used, "right")
    size = b - a
    each = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
    return np.repeat(np.arange(len(used)), size), gram_rows[each]


def _some_vectors(w: dict[str, np.ndarray], used: np.ndarray, word_rows: np.ndarray, of: np.ndarray, gram_rows: np.ndarray) -> np.ndarray:
    """Vectors of the used words alone; the place after a short text comes last among them."""
    real = used[used < len(word_rows)]
    owner, rows = _owned(real, of, gram_rows)
    vectors = _vectors(w, word_rows[real], owner, rows)
    return vectors if len(real) < len(used) else vectors[:-1]


def _calibrate(model: Model, texts: list[str], labels: np.ndarray) -> Model:
    """Scale and shift document scores to probabilities, by a logistic fit with a weak prior."""
    score = document_logits(model, pa.array(texts, pa.string()))
    held = np.isfinite(score)
    score, labels = np.clip(score[held], -15, 15), labels[held]
    scale, shift = 1.0, 0.0
    for _ in range(500):
        error = sigmoid(scale * score + shift) - labels
        scale -= 0.02 * ((error * score).mean() + 0.01 * (scale - 1)) if len(labels) else 0
        shift -= 0.2 * (error.mean() + 0.01 * shift) if len(labels) else 0
    return model._replace(scale=max(float(scale), 0.1), shift=float(shift))


def document_logits(model: Model, texts: pa.Array) -> np.ndarray:
    """The highest logit of each text's windows; -inf for a text without words."""
    words = find_words(texts, fold=True)
    found = np.full(len(texts), -np.inf)
    if not len(words.text):
        return found
    place, *rows = _inputs(model.words, model.grams, words)
    vectors = _vectors(model.weights, *rows)
    text, at = _windows(words)
    at = np.append(place, len(vectors) - 1)[at]
    for k in range(0, len(at), BATCH):
        logit, _ = _forward(model.weights, vectors[at[k : k + BATCH].T], training=False)
        np.maximum.at(found, text[k : k + BATCH], logit)
    return found


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability that each text is toxic; a text without words gets 0."""
    logits = document_logits(model, texts)
    return np.where(np.isfinite(logits), sigmoid(model.scale * np.clip(logits, -15, 15) + model.shift), 0.0)


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", per_class: int = TRAIN_DOCUMENTS) -> Model:
    """Train on at most `per_class` toxic and as many other documents, none of them held out."""
    return fit(*labelled_texts(docs, labels, "toxic", fold(id_column, HELD_OUT_FOLDS) != 0, per_class, id_column, text_column))


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """(id, held_out, score, predicted) for every row; null and empty texts score 0."""

    def measure(texts: pa.Array) -> dict[str, np.ndarray]:
        score = score_texts(model, texts)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    scored = scan_texts(docs, [id_column], text_column, measure, "score double, predicted int")
    return scored.select(id_column, (fold(id_column, HELD_OUT_FOLDS) == 0).alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of `docs`, unchanged, that score below the threshold.

    Only texts go to Python and only the verdicts come back.
    """

    @F.arrow_udf(BooleanType())
    def is_toxic(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        scores = [score_texts(model, part.column(0)) for part in slices(iter([batch]), "text", BLOCK_BYTES)]
        return pa.array(np.concatenate([np.empty(0), *scores]) >= threshold)

    return docs.where(~is_toxic(F.col(text_column).cast("string")))
