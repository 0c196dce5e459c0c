"""Shared parts of the classifiers that are trained in numpy."""

from __future__ import annotations

import ctypes

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps (Kingma and Ba 2015) on a dict of arrays, in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.n = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.n += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.n) / (1 - 0.9**self.n)
        for k, gradient in gradients.items():
            self.mean[k] += 0.1 * (gradient - self.mean[k])
            self.square[k] += 0.001 * (gradient**2 - self.square[k])
            self.parameters[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, in_training: Column, per_class: int, id_column: str, text_column: str
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most `per_class` training rows of each class, drawn by a hash of their id.

    `in_training` is a condition on the labels' id column. Labels other than 0
    and 1 are left out.
    """
    rows = labels.where(in_training).select(F.col(id_column).alias("__id"), F.col(label).cast("int").alias("__label"))
    order = F.xxhash64("__id"), "__id"
    drawn = [rows.where(F.col("__label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    texts = docs.select(F.col(id_column).alias("__id"), F.col(text_column).cast("string").alias("text"))
    found = texts.join(F.broadcast(drawn[0].union(drawn[1])), "__id").orderBy("__id", "text").toArrow()
    return [x or "" for x in found["text"].to_pylist()], found["__label"].to_numpy().astype(np.float32)


def give_back_memory() -> None:
    """Return freed memory to the system, which the C library would keep for the rest of a long job.

    Training leaves some 150 MB behind. Does nothing where the library can't do it.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
