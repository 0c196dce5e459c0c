"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Every document is a set of five-word shingles. MinHash values sample shingles
so that two sets draw the same one with a probability equal to their Jaccard
similarity. Sets that drew the same shingle form a bucket; a bucket of many
sets is split again on samples of its own, a small one is compared set by set,
and whole runs are repeated until a similar pair is met with the wanted
probability, splits included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import connected_groups
from staylens.llm.kept import write_once
from staylens.llm.scan import document_key, scan_texts
from staylens.llm.words import find_words, mix, shingles
from staylens.sources.tables import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.998
#: A bucket with more sets is split, or compared in blocks of this size.
BLOCK_SETS = 512
#: Samples on which a bucket is split, each giving every set another bucket.
BRANCHES = 2
SPLITS = 4
#: A bucket that keeps this share of its sets when split holds similar sets: splitting ends.
DENSE = 0.75


def shingle_sets(texts: pa.Array, n_samples: int) -> dict[str, pa.Array]:
    """Per text: a hash and the size of its shingle set, the sorted shingles, and samples of it."""
    text, found = shingles(find_words(texts, fold=True), SHINGLE_WORDS)
    found = found >> np.uint64(32)
    order = np.unique((text.astype(np.uint64) << np.uint64(32)) | found)
    text, found = (order >> np.uint64(32)).astype(np.int64), (order & np.uint64(0xFFFFFFFF)).astype("<u4")
    size = np.bincount(text, minlength=len(texts))
    bounds = np.concatenate(([0], np.cumsum(size)))
    full = np.flatnonzero(size)
    spread = mix(found.astype(np.uint64))
    total = np.zeros(len(texts), np.uint64)
    samples = np.zeros((len(texts), n_samples), np.uint32)
    if len(full):
        total[full] = np.add.reduceat(mix(spread + np.uint64(1)), bounds[full])
        factors = np.random.default_rng(11).integers(1, 2**63, n_samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for k, factor in enumerate(factors):
            samples[full, k] = np.minimum.reduceat(spread * factor, bounds[full]) >> np.uint64(16)
    offsets = pa.array(bounds * 4, pa.int64())
    return {
        "set": pa.array(mix(total).view(np.int64)),
        "size": pa.array(size, pa.int64()),
        "shingles": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, offsets.buffers()[1], pa.py_buffer(found.tobytes())]).cast(pa.binary()),
        "samples": pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * n_samples, pa.int32()), pa.array(samples.ravel().view(np.int32))),
    }


def n_runs(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with the wanted probability, however often its buckets are split."""
    met = 1.0
    for _ in range(SPLITS):
        met = 1 - (1 - similarity * met) ** BRANCHES
    return math.ceil(round(math.log(1 - recall) / math.log(1 - similarity * met), 2))


def _counted(rows: DataFrame) -> DataFrame:
    """(bucket, set, parent_sets, n_sets): the sets of each bucket counted; buckets of one set go."""
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    return rows.join(counts, "bucket").checkpoint()


def _draw_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The next buckets of each (set, buckets, parent_sets, shingles), by samples that each bucket draws for itself."""
    branch = np.arange(BRANCHES, dtype=np.uint64)
    for batch in batches:
        found = []
        for key, buckets, parents, held in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            seeds = mix(np.array(buckets, np.int64).view(np.uint64)[:, None] + branch).ravel()
            spread = mix(np.frombuffer(held, "<u4").astype(np.uint64))
            samples = np.array([(spread * (seed | np.uint64(1))).min() for seed in seeds])
            found.append((np.full(len(seeds), key), np.repeat(parents, BRANCHES), mix(seeds ^ mix(samples)).view(np.int64)))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["set", "parent_sets", "bucket"])


def _leaves(sets: DataFrame, scanned: DataFrame, runs: int) -> DataFrame:
    """(set, leaf, n_blocks): the buckets in which sets are compared."""
    first = sets.select("set", F.lit(None).cast("long").alias("parent_sets"), F.posexplode("samples").alias("run", "sample"))
    level = _counted(first.select("set", "parent_sets", F.xxhash64("run", "sample").alias("bucket")))
    done, shingles = [], None
    for _ in range(SPLITS):
        dense = F.coalesce(F.col("n_sets") > DENSE * F.col("parent_sets"), F.lit(False))
        settled = (F.col("n_sets") <= BLOCK_SETS) | dense
        done.append(level.where(settled))
        large = level.where(~settled)
        if large.isEmpty():
            break
        if shingles is None:
            # All sets that are split later are among those of the first large buckets.
            rows = sets.join(large.select("set").distinct(), "set").select("row")
            shingles = write_once(scanned.select("row", "set", "shingles").join(rows, "row").select("set", "shingles"), "split_sets")
        branches = (
            large.groupBy("set")
            .agg(F.collect_list(F.struct("bucket", "n_sets")).alias("at"))
            .join(shingles, "set")
            .select("set", "at.bucket", "at.n_sets", "shingles")
            .mapInArrow(_draw_buckets, "set long, parent_sets long, bucket long")
        )
        level = _counted(write_once(branches, "branches"))
    else:
        done.append(level)
    leaves = done[0].select("set", "bucket", "n_sets")
    for more in done[1:]:
        leaves = leaves.union(more.select("set", "bucket", "n_sets"))
    return leaves.select("set", F.col("bucket").alias("leaf"), F.ceil(F.col("n_sets") / BLOCK_SETS).cast("int").alias("n_blocks"))


def _links(sizes: np.ndarray, values: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have at least the given Jaccard similarity, as a square matrix."""
    if len(values) == 2:
        common = len(np.intersect1d(*values, assume_unique=True))
        return np.full((2, 2), common >= similarity * (sizes.sum() - common) - 1e-4)
    _, column, count = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(values)), sizes)
    shared = count > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    common = np.zeros((len(values), len(values)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    width = min(max(1, 4_000_000 // len(values)), int(shared.sum()) or 1)
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        block = np.zeros((len(values), width), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        common += block @ block.T
    return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-4


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """The lowest member of each member's connected group, for a square link matrix."""
    root = np.arange(len(linked))
    while True:
        low = np.where(linked, root[None, :], len(root)).min(axis=1)
        low = np.minimum(low, root)
        low = np.minimum(low, low[low])
        if (low == root).all():
            return root
        root = low


class _Block(NamedTuple):
    """Sets to compare with one another, or with those of another part if `crossed`."""

    leaf: int
    crossed: bool
    keys: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    part: np.ndarray
    shingles: list[np.ndarray]
    leaves: list[np.ndarray]


def _compare_block(block: _Block, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Sets, their numbers of linked documents, and the first set each is connected to; None without links."""
    linked = _links(block.sizes, block.shingles, similarity)
    np.fill_diagonal(linked, False)
    if block.crossed:
        linked &= block.part[:, None] != block.part[None, :]
    if not linked.any():
        return None
    # A pair that meets in several leaves counts in the first of them.
    earlier = [held[held < block.leaf] for held in block.leaves]
    distinct, place = np.unique(np.concatenate(earlier), return_inverse=True)
    counted = linked
    if len(distinct):
        inside = np.zeros((len(block.keys), len(distinct)), np.float32)
        inside[np.repeat(np.arange(len(earlier)), [len(held) for held in earlier]), place] = 1
        counted = linked & (inside @ inside.T == 0)
    return block.keys, counted @ block.copies, block.keys[_local_roots(linked)]


def _compare(similarity: float):
    """Compare the sets of each (leaf, low, high); the rows of one follow one another."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[_Block]]:
        """The blocks that end in each batch."""
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*rest, batch]).combine_chunks()
            place = np.stack([table.column(name).to_numpy() for name in ("leaf", "low", "high")])
            cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist()]
            yield made(table.slice(0, cuts[-1]), place, cuts)
            rest = table.slice(cuts[-1]).to_batches()
        if rest:
            table = pa.Table.from_batches(rest)
            place = np.stack([table.column(name).to_numpy() for name in ("leaf", "low", "high")])
            yield made(table, place, [0, table.num_rows])

    def made(table: pa.Table, place: np.ndarray, cuts: list[int]) -> list[_Block]:
        if not table.num_rows:
            return []
        table = table.combine_chunks()
        keys, sizes, copies, part = (table.column(name).to_numpy() for name in ("set", "size", "copies", "part"))
        shingles = [np.frombuffer(held, "<u4") for held in table.column("shingles").to_pylist()]
        leaves = table.column("leaves").to_numpy()
        return [
            _Block(int(place[0, a]), place[1, a] != place[2, a], keys[a:b], sizes[a:b], copies[a:b], part[a:b], shingles[a:b], list(leaves[a:b]))
            for a, b in zip(cuts, cuts[1:], strict=False)
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in blocks(batches):
            found = [links for block in group if (links := _compare_block(block, similarity))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["set", "links", "root"])

    return run


def near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The group of near duplicates of every document, and how many it is linked to.

    Two documents are linked if the sets of their five-word shingles, in lower
    case and without punctuation, have a Jaccard similarity of at least
    `similarity`. Groups are connected by links. A linked pair is found with a
    probability of about `recall` at the threshold and more above it; every
    pair found is verified on the whole sets.

    Returns (id, class_id, n_links), one row per input row. `class_id` is the
    smallest id of the group, `n_links` counts the other rows linked to this
    one, copies each for itself. A text without words is linked to nothing and
    is its own class; a text of fewer than five words is one shingle. Copies
    are compared once for all of them, so a large group of copies costs no
    more than its rows.
    """
    checkpoint_dir(docs.sparkSession)
    runs = n_runs(similarity, recall)
    scanned = scan_texts(
        docs, [id_column], text_column,
        lambda texts: shingle_sets(texts, runs),
        "set long, size long, shingles binary, samples array<int>",
    ).withColumnRenamed(id_column, "__id")
    # The shingles are read again for one copy of each set, by its row.
    scanned = write_once(scanned.withColumn("row", F.monotonically_increasing_id()), "shingle_sets")
    members = scanned.select("__id", "set")
    sets = (
        scanned.where("size > 0")
        .groupBy("set")
        .agg(F.min("__id").alias("first_id"), F.min("row").alias("row"), F.count("*").alias("copies"), F.any_value("samples").alias("samples"))
        .checkpoint()
    )
    leaves = _leaves(sets, scanned, runs).groupBy("set").agg(F.collect_set(F.struct("leaf", "n_blocks")).alias("leaves"))
    wanted = sets.join(leaves, "set").select("row", "copies", "leaves")
    # The shingles of one copy of each set that shares a bucket.
    held = (
        scanned.select("row", "set", "size", "shingles")
        .join(wanted, "row")
        .select("set", "size", "copies", "shingles", F.col("leaves.leaf").alias("leaves"), F.explode("leaves").alias("at"))
        .select("*", F.col("at.leaf").alias("leaf"), F.expr("pmod(set, at.n_blocks)").cast("int").alias("part"), F.expr("sequence(0, at.n_blocks - 1)").alias("others"))
        .select("*", F.explode("others").alias("other"))
        .select("set", "size", "copies", "shingles", "leaves", "leaf", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    compared = (
        held.repartition("leaf", "low", "high")
        .sortWithinPartitions("leaf", "low", "high")
        .mapInArrow(_compare(similarity), "set long, links long, root long")
        .checkpoint()
    )
    groups = connected_groups(compared.select(F.col("set").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("set").agg(F.sum("links").alias("links"))
    of_set = (
        sets.select("set", "first_id", "copies")
        .join(groups.withColumnRenamed("node", "set"), "set", "left")
        .join(links, "set", "left")
        .select("set", "first_id", F.coalesce("root", "set").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    # Only sets with links or copies have anything to add to their documents.
    of_set = of_set.where("n_links > 0").checkpoint()
    classes = of_set.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = of_set.join(classes, "root").select("set", "class_id", "n_links")
    return (
        members.join(named, "set", "left")
        .select(F.col("__id").alias(id_column), F.coalesce("class_id", "__id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of `docs`, unchanged, without all but the first document of each group.

    The document with the smallest id stays, once if its row is repeated.
    Documents without an id, or with the same one, are told apart by their texts.
    """
    docs = docs.withColumn("__key", document_key(id_column, text_column))
    found = near_duplicates(docs, id_column="__key", text_column=text_column, **options)
    marked = found.groupBy("__key").agg((F.min("class_id") < F.col("__key")).alias("later"), F.count("*").alias("rows"))
    # Written first, so that whole texts are shuffled only if many documents are marked.
    marked = write_once(marked.where("later OR rows > 1"), "near_copies")
    once = docs.join(marked, "__key", "left_anti")
    repeated = docs.join(marked.where("NOT later"), "__key", "left_semi").dropDuplicates(["__key"])
    return once.unionByName(repeated).drop("__key")
