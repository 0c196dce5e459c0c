"""Remove lines that repeat, exactly or nearly, across all documents."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from staylens.llm.components import connected_groups
from staylens.llm.words import find_lines, find_words, hash_spans, mix, slices, text_bytes
from staylens.llm.kept import write_once
from staylens.sources.tables import checkpoint_dir

#: Shorter lines are often near by chance and go only if they are equal.
LEAST_WORDS = 8
EDIT_SIMILARITY = 0.9
#: A line's words are counted in this many classes, four bits each, so that the counts fill two numbers.
WORD_CLASSES = 32
#: Texts are split up to this many bytes together, whose arrays fit a processor's cache.
BYTES_AT_ONCE = 250_000
#: So many near pairs are collected before their words are compared.
PAIRS_AT_ONCE = 2_000
#: Pairs with more edits than this are compared one by one.
EDITS_AT_ONCE = 100
#: Pairs are compared together up to this many places, some 30 MB.
CELLS_AT_ONCE = 500_000

#: What is kept of each line of enough words, and what its copies under a block carry.
_MEASURES = ["size", "low_counts", "high_counts", "words"]
_KEYED = ["block", "size", "low_counts", "high_counts", "line"]

#: How far four classes of counts are from zero together; a count of 15 may also be one below zero.
_FROM_ZERO = sum(np.minimum(n, 16 - n) for n in (np.arange(1 << 16) >> shift & 15 for shift in (0, 4, 8, 12))).astype(np.uint8)
_TOP_BITS = np.uint64(0x8888888888888888)


def _most_edits(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many words may be edited between two similar lines, the longer one of `size` words."""
    return np.floor((1 - similarity) * size + 1e-9).astype(np.int64)


def hash_lines(texts: pa.Array, least_words: int = LEAST_WORDS, similarity: float = EDIT_SIMILARITY) -> tuple[np.ndarray | pa.Array, ...]:
    """Text index, line number, hash, size, class counts and rarest words of every line of enough words.

    All hashes are of the line's words in lower case and without punctuation.
    Line numbers count from 0.
    """
    words = find_words(pc.utf8_lower(texts), fold=True)
    start, _, text = find_lines(words.data, words.bounds)
    of = np.searchsorted(start, words.start, "right") - 1
    n_words = np.bincount(of, minlength=len(start))
    lines = np.flatnonzero(n_words >= least_words)
    if not len(lines):
        none = np.empty(0, np.int64)
        return (*(none,) * 6, pa.array([], pa.list_(pa.int32())))
    enough = n_words[of] >= least_words
    held, length = words.hash[enough], (words.end - words.start)[enough]
    size = n_words[lines]
    first = np.cumsum(size) - size
    place = np.arange(len(held)) - np.repeat(first, size)
    line = mix(np.add.reduceat(mix(held + place.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15), first))
    breaks = np.concatenate(([0], np.cumsum(words.data == ord("\n"))))
    number = breaks[start[lines]] - breaks[words.bounds[text[lines]]]
    return text[lines], number, line.view(np.int64), size, *_class_counts(held, size), _rarest_words(held, length, size, similarity)


def _class_counts(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many words of each line fall into each class, modulo 16."""
    line = np.repeat(np.arange(len(size)), size)
    counts = np.bincount(line * WORD_CLASSES + (hashes % np.uint64(WORD_CLASSES)).astype(np.int64), minlength=len(size) * WORD_CLASSES)
    counts = (counts & 15).astype(np.uint8).reshape(-1, 2, WORD_CLASSES // 2)
    return np.ascontiguousarray(counts[:, 0] | counts[:, 1] << 4).view(np.int64).T


def _rarest_words(hashes: np.ndarray, length: np.ndarray, size: np.ndarray, similarity: float) -> pa.Array:
    """Of each line, so many words that any two similar lines have one of them in common.

    If up to k words of a line are edited, and all lines put their words in one
    order, the first k + 1 words of both lines share one. Any order will do; long
    words come first, as they are rare in most languages, so few lines meet.
    Lines too short for a single edit have no words here.
    """
    line = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    # 28 bits for the line, 5 for the length and 31 for the word. Words of one hash count as one.
    rank = line << np.uint64(36) | (31 - np.minimum(length, 31)).astype(np.uint64) << np.uint64(31) | hashes >> np.uint64(33)
    rank.sort()
    place = np.arange(len(rank)) - np.repeat(np.cumsum(size) - size, size)
    n_kept = np.where(_most_edits(size / similarity, similarity) > 0, _most_edits(size, similarity) + 1, 0)
    kept = place < np.repeat(n_kept, size)
    kept[1:] &= rank[1:] != rank[:-1]
    rank = rank[kept]
    bounds = np.searchsorted(rank >> np.uint64(36), np.arange(len(size) + 1, dtype=np.uint64))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((rank & np.uint64(0x7FFFFFFF)).astype(np.int32)))


def hash_short_lines(texts: pa.Array, long_text: np.ndarray, long_number: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text index, line number and hash of every line that is neither blank nor among the given long ones.

    The hash is of the line as it is, without blanks around it: in a short line
    a sign can make the difference, as between 1.5 and 15.
    """
    data, bounds = text_bytes(texts)
    start, end, text = find_lines(data, bounds)
    visible = ~np.isin(data, list(b" \t\n\v\f\r"))
    seen = np.concatenate(([0], np.cumsum(visible)))
    breaks = np.concatenate(([0], np.cumsum(data == ord("\n"))))
    # Every text begins a line, and so does every break.
    long = np.zeros(breaks[-1] + len(texts), bool)
    long[breaks[bounds[long_text]] + long_text + long_number] = True
    short = (seen[end] > seen[start]) & ~long[breaks[start] + text]
    start, end, text = start[short], end[short], text[short]
    at = np.flatnonzero(visible)
    line = hash_spans(data, at[seen[start]], at[seen[end] - 1] + 1)
    return text, breaks[start] - breaks[bounds[text]], line.view(np.int64)


def edit_distance(a: list[str], b: list[str]) -> int:
    """Least number of words to insert, delete or replace to turn `a` into `b`.

    A column of the usual distance table is held as two bit sets, of the rows
    where it rises and where it falls (Myers 1999), so each word of `b` takes a
    few operations on whole columns.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    rises, falls, distance = full, 0, len(a)
    for word in b:
        equal = places.get(word, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        right_up = falls | ~(diagonal | rises) & full
        right_down = rises & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up = (right_up << 1 | 1) & full
        rises = (right_down << 1 | ~(diagonal | right_up)) & full
        falls = right_up & diagonal
    return distance


class _Lines:
    """Lines of numbered words, and how far any two agree from given places on.

    For each power of two there is a hash of that many words from each place. A
    word that no other line has closes each line, so no run goes on in the next one.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        self.words, self.bounds = words, bounds
        self.size = size = np.diff(bounds)
        self.start = bounds[:-1] + np.arange(len(size))
        closed = np.empty(len(words) + len(size), np.uint64)
        closed[np.arange(len(words)) + np.repeat(np.arange(len(size)), size)] = words
        closed[self.start + size] = np.arange(len(size), dtype=np.uint64) + np.uint64(1 << 32)
        self.hashes = [mix(closed + np.uint64(1))]
        for step in (1 << k for k in range(int(size.max(initial=0)).bit_length() - 1)):
            last = self.hashes[-1]
            self.hashes.append(last * np.uint64(0x9E3779B97F4A7C15))
            self.hashes[-1][:-step] += mix(last[step:])

    @cached_property
    def counts(self) -> np.ndarray:
        """How many words of each line fall into each of 256 classes, modulo 256."""
        counts = np.zeros((len(self.size), 256), np.uint8)
        for first in range(0, len(counts), PAIRS_AT_ONCE):
            part = self.bounds[first : first + PAIRS_AT_ONCE + 1]
            at = np.repeat(np.arange(len(part) - 1) * 256, np.diff(part)) + self.words[part[0] : part[-1]] % 256
            counts[first : first + len(part) - 1] = np.bincount(at, minlength=(len(part) - 1) * 256).reshape(-1, 256)
        return counts

    def equal_words(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from places `a` and `b` on."""
        at = a.copy()
        ahead = b - a
        for k in reversed(range(len(self.hashes))):
            hashes = self.hashes[k]
            at += (hashes[at] == hashes[at + ahead]).astype(np.int64) << k
        return at - a


def edit_distances(words: np.ndarray, bounds: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The edit distance of each pair of lines, given as numbered words and where each line begins and ends."""
    lines = _Lines(words, bounds)
    return _distances_up_to(np.maximum(lines.size[a], lines.size[b]), lines, a, b)


def _distances_up_to(most: np.ndarray, lines: _Lines, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The edit distance of each pair of lines, or more than `most` if it is greater than that."""
    size = lines.size
    distance = np.where(a == b, 0, most + 1)
    open_pairs = (a != b) & (np.abs(size[a] - size[b]) <= most)
    for k in np.flatnonzero(open_pairs & (most > EDITS_AT_ONCE)):
        distance[k] = edit_distance(*(lines.words[lines.bounds[x] : lines.bounds[x + 1]].tolist() for x in (a[k], b[k])))
    few = np.flatnonzero(open_pairs & (most <= EDITS_AT_ONCE))
    few = few[np.argsort(most[few], kind="stable")]
    cells = np.cumsum(2 * most[few] + 3)
    for at in np.split(few, np.flatnonzero(np.diff(cells // CELLS_AT_ONCE)) + 1):
        if len(at):
            distance[at] = _few_edits(most[at], lines, a[at], b[at])
    return distance


def _few_edits(most: np.ndarray, lines: _Lines, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`_distances_up_to` for pairs at once: with each further edit, how far can each shift between the lines get (Ukkonen 1985)?"""
    size, distance = lines.size, most + 1
    # A greater shift takes too many edits to come back from.
    widest = int(((most + np.abs(size[a] - size[b])) // 2).max())
    middle = widest + 1
    shift = np.arange(-middle, middle + 1)
    n, m, start_a, start_b = size[a], size[b], lines.start[a], lines.start[b]
    pair, far = np.arange(len(a)), np.full((len(a), len(shift)), -(1 << 40))
    for edits in range(int(most.max()) + 1):
        low, high = middle - min(edits, widest), middle + min(edits, widest) + 1
        if edits:
            # A word of `a` is replaced, one of `b` added, or one of `a` left out.
            reached = np.maximum(np.maximum(far[:, low:high], far[:, low + 1 : high + 1]) + 1, far[:, low - 1 : high - 1])
        else:
            reached = np.zeros((len(pair), 1), np.int64)
        reached = np.minimum(reached, np.minimum(n[:, None], m[:, None] - shift[low:high]))
        row, column = np.nonzero((reached >= 0) & (reached + shift[low:high] >= 0))
        at = reached[row, column]
        reached[row, column] += lines.equal_words(start_a[row] + at, start_b[row] + at + shift[low:high][column])
        far[:, low:high] = reached
        done = far[np.arange(len(pair)), m - n + middle] >= n
        distance[pair[done]] = edits
        left = ~done & (most[pair] > edits)
        if not left.all():
            pair, far, n, m, start_a, start_b = (x[left] for x in (pair, far, n, m, start_a, start_b))
        if not len(pair):
            break
    return distance


def _numbered_words(lines: pa.Array) -> _Lines:
    """The lines with a number for each word, equal for equal words."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines.cast(pa.large_string())))
    size = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    return _Lines(words.flatten().dictionary_encode().indices.to_numpy(), np.concatenate(([0], np.cumsum(size))))


def _few_words_apart(lines: _Lines, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which pairs of lines hold nearly the same words, in any order, as `most` edits leave them."""
    counts = lines.counts
    left = 2 * most - np.abs(lines.size[a] - lines.size[b])
    for first in range(0, len(a), PAIRS_AT_ONCE):
        at = slice(first, first + PAIRS_AT_ONCE)
        left[at] -= np.abs((counts[a[at]] - counts[b[at]]).view(np.int8)).view(np.uint8).sum(axis=1, dtype=np.int64)
    return left >= 0


def _similar_lines(lines: _Lines, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of lines keep enough words when one is edited into the other."""
    most = _most_edits(np.maximum(lines.size[a], lines.size[b]), similarity)
    similar = _few_words_apart(lines, a, b, most)
    similar[similar] = _distances_up_to(most[similar], lines, a[similar], b[similar]) <= most[similar]
    return similar


@F.arrow_udf(ArrayType(StringType()))
def _lines_at(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    """The lines of the given numbers of each text, in lower case."""
    lines = (text.as_py().split("\n") for text in pc.utf8_lower(texts))
    return pa.array([[held[k] for k in at.as_py()] for held, at in zip(lines, numbers, strict=True)], pa.list_(pa.string()))


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers; null for a null text."""
    left = []
    for text, numbers in zip(texts, removed, strict=True):
        gone = set(numbers.as_py() or ())
        left.append("\n".join(line for k, line in enumerate(text.as_py().split("\n")) if k not in gone) if text.is_valid else None)
    return pa.array(left, pa.string())


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Rows (block, ...) in order, cut only between blocks: their columns of numbers, and all columns."""

    def joined(held: list[pa.RecordBatch]) -> tuple[np.ndarray, pa.Table]:
        table = pa.Table.from_batches(held)
        return np.stack([column.to_numpy() for column in table.columns if column.type == pa.int64()]), table

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column(0).to_numpy()
        cut = int(np.searchsorted(block, block[-1]))
        if held and (cut or held[-1].column(0)[-1].as_py() != block[0]):
            yield joined([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield joined([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield joined(held)


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How far the sixteen counts of each number are from those of the other, modulo 16, in sum."""
    # All sixteen are subtracted at once.
    parts = _FROM_ZERO[(((x | _TOP_BITS) - (y & ~_TOP_BITS)) ^ ((x ^ ~y) & _TOP_BITS)).view(np.uint16)]
    return parts[::4] + parts[1::4] + parts[2::4] + parts[3::4]


def _near(rows: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of rows have sizes and class counts that leave the edit similarity possible."""
    size = rows[1]
    # A replaced word changes two counts by one, an added or missing one changes one.
    left = 2 * _most_edits(np.maximum(size[a], size[b]), similarity) - np.abs(size[a] - size[b])
    near = np.flatnonzero(left >= 0)
    for counts in rows[2:4]:
        left[near] -= _apart(counts[a[near]].view(np.uint64), counts[b[near]].view(np.uint64))
        near = near[left[near] >= 0]
    return left >= 0


def _near_one_before(rows: np.ndarray, similarity: float) -> np.ndarray:
    """Which rows have a near one before them in their block; the rows of a block are in order of size, up or down."""
    key, size = rows[:2]
    held, at, step = np.zeros(len(key), bool), np.arange(len(key)), 0
    while len(at):
        step += 1
        at = at[at >= step]
        at = at[key[at] == key[at - step]]
        # Rows further off differ even more in size.
        at = at[np.abs(size[at] - size[at - step]) <= _most_edits(np.maximum(size[at], size[at - step]), similarity)]
        near = _near(rows, at, at - step, similarity)
        held[at[near]] = True
        at = at[~near]
    return held


def _with_near_ones(similarity: float):
    """The rows (block, size, counts, line) that are near another one of their block; rows come in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in _whole_blocks(batches):
            held = _near_one_before(rows, similarity) | _near_one_before(rows[:, ::-1], similarity)[::-1]
            yield pa.RecordBatch.from_arrays([pa.array(x[held]) for x in rows], names=_KEYED)

    return run


def _near_pairs(rows: np.ndarray, group: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All near pairs of rows of one block, many at a time; those of one group by then are left out.

    The rows of a block are in order of size. `group` may change between the yields.
    """
    key, size = rows[:2]
    at, step, waiting, n_waiting = np.arange(len(key)), 0, [], 0
    while len(at):
        step += 1
        at = at[at >= step]
        at = at[key[at] == key[at - step]]
        # Rows further off differ even more in size.
        at = at[size[at] - size[at - step] <= _most_edits(size[at], similarity)]
        apart = at[group[at] != group[at - step]]
        near = apart[_near(rows, apart, apart - step, similarity)]
        waiting.append((near, near - step))
        n_waiting += len(near)
        if n_waiting >= PAIRS_AT_ONCE or not len(at):
            a, b = (np.concatenate(x) for x in zip(*waiting, strict=True))
            apart = group[a] != group[b]
            yield a[apart], b[apart]
            waiting, n_waiting = [], 0


def _links(similarity: float):
    """Similar pairs of lines that connect all similar lines of each block; rows (block, size, counts, line, text) come in order.

    Two lines are compared no more once others connect them, so there are fewer
    links than lines, however many copies with small edits a line has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, table in _whole_blocks(batches):
            lines = _numbered_words(table.column("text").combine_chunks())
            _, group = np.unique(rows[4], return_inverse=True)
            links = []
            for a, b in _near_pairs(rows, group, similarity):
                similar = _similar_lines(lines, a, b, similarity)
                for x, y in zip(a[similar], b[similar], strict=True):
                    if group[x] != group[y]:
                        group[group == group[x]] = group[y]
                        links.append((rows[4, x], rows[4, y]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(links).T], names=["a", "b"])

    return run


def _line_texts(wanted: DataFrame, distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """(line, text) of the wanted lines, in lower case and without punctuation, as their hashes are."""
    places = (
        distinct.join(wanted, "line")
        .groupBy(F.col("first.key").alias("__key"))
        .agg(F.collect_list("line").alias("lines"), F.collect_list("first.number").alias("numbers"))
    )
    places = write_once(places, "line_places")
    return (
        docs.select("__key", "__text")
        .join(places, "__key")
        .select(F.explode(F.arrays_zip("lines", _lines_at("__text", "numbers").alias("texts"))).alias("at"))
        .select(F.col("at.lines").alias("line"), F.translate("at.texts", string.punctuation, "").alias("text"))
        .dropDuplicates(["line"])
    )


def _near_groups(distinct: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """(node, root): distinct lines connected by a high edit similarity.

    Every two similar lines share a block, that of one of their rarest words.
    Sizes and word counts leave few lines of a block that can be similar to
    another one; only their texts are fetched and compared where the block lies.
    """
    in_order = lambda rows: rows.repartition("block").sortWithinPartitions(*_KEYED)
    schema = ", ".join(f"{name} long" for name in _KEYED)
    keyed = distinct.select(F.explode(F.col("words").cast("array<long>")).alias("block"), *_KEYED[1:])
    near = write_once(in_order(keyed).mapInArrow(_with_near_ones(similarity), schema), "near_lines")
    texts = _line_texts(near.select("line").distinct(), distinct, docs)
    with_text = near.join(texts, "line").select(*_KEYED, "text")
    return connected_groups(in_order(with_text).mapInArrow(_links(similarity), "a long, b long"))


def drop_repeated_lines(
    docs: DataFrame,
    similarity: float = EDIT_SIMILARITY,
    least_words: int = LEAST_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row of `docs`, its text without lines that an earlier document or line has.

    Lines of at least `least_words` words are compared in lower case and
    without punctuation, shorter ones as they are, without blanks around them.
    Equal lines form a group, and so do lines of at least `least_words` words of
    which a share `similarity` of the words stays when one is edited into the
    other, with all they are linked to. Every such pair counts, wherever the
    edits are. The occurrence in the document of the smallest id stays (null
    ids come first), the others go.

    Returns the columns of `docs` and `n_removed`, the number of lines taken
    out (a column of that name is replaced). A null text stays null; a text
    whose lines all go is empty. Blank lines stay. Rows that repeat an id and its text count as
    one document and are changed alike.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.withColumns(
        {"__text": F.col(text_column).cast("string"), "__key": F.xxhash64(id_column, text_column)}
    )
    narrow = docs.select(F.col(id_column).alias("id"), "__key", "__text")
    long = [StructField(name, LongType()) for name in ("key", "number", "line", *_MEASURES[:-1])]
    schema = StructType([narrow.schema.fields[0], *long, StructField("words", ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text", BYTES_AT_ONCE):
            long = hash_lines(batch.column("__text"), least_words, similarity)
            short = hash_short_lines(batch.column("__text"), *long[:2])
            none = pa.nulls(len(short[0]), pa.int64())
            for (text, *found), words in ((long[:-1], long[-1]), ((*short, none, none, none), pa.nulls(len(none), long[-1].type))):
                kept = batch.select(["id", "__key"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, found), words], names=schema.names)

    lines = write_once(narrow.mapInArrow(run, schema), "lines")
    distinct = (
        lines.groupBy("line")
        .agg(F.min(F.struct("id", "key", "number")).alias("first"), F.count("*").alias("n"), *(F.any_value(name).alias(name) for name in _MEASURES))
    )
    distinct = write_once(distinct, "distinct_lines")
    groups = _near_groups(distinct.where("words IS NOT NULL"), docs, similarity).withColumnRenamed("node", "line")
    linked = distinct.select("line", "first").join(groups, "line")
    kept_of = linked.groupBy("root").agg(F.min("first").alias("kept"))
    linked = linked.join(kept_of, "root").select("line", "kept")
    repeated = (
        distinct.where("n > 1")
        .join(linked.select("line"), "line", "left_anti")
        .select("line", F.col("first").alias("kept"))
        .union(linked)
    )
    removed = (
        lines.join(repeated, "line")
        .where("key <> kept.key OR number <> kept.number")
        .groupBy(F.col("key").alias("__key"), F.col("id").alias("__id"))
        .agg(F.collect_set(F.col("number").cast("int")).alias("__removed"))
    )
    removed = write_once(removed, "removed_lines")
    changed = F.col("__removed").isNotNull()
    return (
        # The removed lines grow with the documents, so they are never broadcast.
        docs.join(removed.hint("merge"), (docs["__key"] == removed["__key"]) & docs[id_column].eqNullSafe(F.col("__id")), "left")
        .drop(removed["__key"])
        .withColumns(
            {
                # Only texts that change go to Python.
                text_column: F.when(changed, _without_lines(F.when(changed, F.col("__text")), "__removed")).otherwise(F.col("__text")),
                "n_removed": F.coalesce(F.size("__removed"), F.lit(0)),
            }
        )
        .drop("__text", "__key", "__id", "__removed")
    )
