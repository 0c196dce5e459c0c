"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs either spare the junk of one source or reject the ordinary
texts of another. Here every (language, source) group gets its own limits,
read from quantile sketches of all its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.scan import scan_texts
from staylens.llm.words import Words, find_lines, find_words, hash_spans, mix, shingles
from staylens.sources.tables import checkpoint_dir

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

#: Each ratio, and the least distance above the upper quartile at which it can fail.
#: Most ordinary texts have a ratio of 0, so their quartiles alone would fail any other value.
RATIOS = {
    "symbol_ratio": 0.15,
    "dup_line_ratio": 0.5,
    "word_length": 3.0,
}
#: How many interquartile ranges above the upper quartile a ratio may lie.
SPREAD = 5.0
SKETCH_SIZE = 400

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _sum_by_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _repeated_words(words: Words, n_texts: int) -> np.ndarray:
    """Words of each text that lie in a window found at least twice in it."""
    text, window = shingles(words, WINDOW_WORDS)
    key = window ^ mix(text.astype(np.uint64))
    _, at, count = np.unique(key, return_inverse=True, return_counts=True)
    n_words = np.bincount(words.text, minlength=n_texts)
    n_windows = np.bincount(text, minlength=n_texts)
    first = (np.cumsum(n_words) - n_words)[text] + np.arange(len(text)) - (np.cumsum(n_windows) - n_windows)[text]
    first = first[count[at] > 1]
    change = np.zeros(len(words.text) + WINDOW_WORDS + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + WINDOW_WORDS, -1)
    covered = np.cumsum(change)[: len(words.text)] > 0
    return np.bincount(words.text[covered], minlength=n_texts)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol, line and repetition counts of each whole text."""
    words = find_words(texts)
    n_texts = len(texts)
    data, bounds = words.data, words.bounds
    blank = np.isin(data, list(b" \t\n\v\f\r"))
    start, end, of = find_lines(data, bounds)
    seen = np.concatenate(([0], np.cumsum(~blank)))
    full = seen[end] > seen[start]
    start, end, of = start[full], end[full], of[full]
    key = hash_spans(data, start, end) ^ mix(of.astype(np.uint64))
    n_lines = np.bincount(of, minlength=n_texts)
    _, kept = np.unique(key, return_index=True)
    return {
        "n_words": np.bincount(words.text, minlength=n_texts),
        "word_chars": _sum_by_text(~blank & (data & 0xC0 != 0x80), bounds),
        "n_symbols": _sum_by_text(_SYMBOL[data], bounds),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(of[kept], minlength=n_texts),
        "n_repeat_words": _repeated_words(words, n_texts),
    }


def judge_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    groups: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """Counts of every document and whether it passes the rules of its group.

    A document fails outright with fewer than 10 words, or when over a fifth
    of its words lie in repeated five-word windows. Beyond that, each ratio of
    `RATIOS` may exceed the upper quartile of its (language, source) group by
    at most `SPREAD` interquartile ranges, or by the least distance given
    there if that is more. The quartiles come from mergeable sketches of the
    documents that did not fail outright, so a hot source is reduced before
    its rows are shuffled. Groups of any size are treated alike.

    Returns (id, group columns, counts, ratios, base_failed, kept), one row
    per input row. A null text has no words and fails; null group values form
    a group of their own.
    """
    docs = docs.withColumns({f"__g{k}": F.col(name) for k, name in enumerate(groups)})
    keys = [f"__g{k}" for k in range(len(groups))]
    measured = scan_texts(
        docs,
        [id_column, *keys],
        text_column,
        measure_texts,
        "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long",
    ).withColumns(
        {
            "symbol_ratio": F.try_divide("n_symbols", "n_words"),
            "repeat_ratio": F.try_divide("n_repeat_words", "n_words"),
            "dup_line_ratio": F.try_divide("n_dup_lines", "n_lines"),
            "word_length": F.try_divide("word_chars", "n_words"),
            "base_failed": F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"),
        }
    )
    # The counts are read twice, the texts once.
    checkpoint_dir(docs.sparkSession)
    measured = measured.checkpoint()
    sketches = (
        measured.where("NOT base_failed")
        .groupBy(*keys)
        .agg(*(F.kll_sketch_agg_double(name, F.lit(SKETCH_SIZE)).alias(name) for name in RATIOS))
    )

    def limit(name: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.75))
        return (high + F.greatest(F.lit(least), SPREAD * (high - low))).alias(f"{name}_limit")

    limits = sketches.select(
        *(F.col(key).alias(f"{key}_of") for key in keys),
        *(limit(name, least) for name, least in RATIOS.items()),
    )
    same_group = [F.col(key).eqNullSafe(F.col(f"{key}_of")) for key in keys]
    within = F.lit(True)
    for name in RATIOS:
        within &= F.coalesce(F.col(name) <= F.col(f"{name}_limit"), F.lit(True))
    return (
        measured.join(limits, same_group, "left")
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop(*(f"{key}_of" for key in keys))
        .withColumnsRenamed(dict(zip(keys, groups, strict=True)))
    )


def keep_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """The rows of `docs`, unchanged, whose document passes; see `judge_documents`.

    Rows that share an id stay if any of them passes.
    """
    passed = judge_documents(docs, id_column, text_column, groups).where("kept").select(F.col(id_column).alias("__kept"))
    return docs.join(passed, docs[id_column].eqNullSafe(passed["__kept"]), "left_semi")
