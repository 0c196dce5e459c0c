"""Pack documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from staylens.llm import tokenizers
from staylens.llm.words import slices

#: Pieces packed together; each holds at most one sequence of ids.
GROUP_PIECES = 4096


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: largest first, each into the first bin with room.

    The bins' free space is the leaves of a tournament tree, in which every
    node holds the larger of its children, so the first bin with room is found
    by one walk from the root.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Every document's tokens, then `end_id`, laid into sequences of at most `sequence_tokens`.

    A document longer than a sequence is cut into full sequences and a rest.
    Pieces are dealt at random, by a hash, into groups of `group_pieces`, and
    each group is packed on its own by first-fit decreasing, so no task needs
    more than one group in memory.

    Returns one row per piece: (id, start, length, ids, doc_tokens,
    sequence_id, offset). `start` is where the piece begins among its
    document's ids, `offset` where it lies in its sequence, without gaps from
    0; `ids` are its token ids as little-endian unsigned 32-bit integers. A
    null or empty text gives a piece with `end_id` alone; repeated rows are
    packed each for itself. An empty table gives no pieces.
    """
    narrow = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("__text"))
    long = lambda name: StructField(name, LongType())
    piece = StructType(
        [narrow.schema.fields[0], long("start"), long("length"), StructField("ids", BinaryType()), long("doc_tokens")]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizers.load(tokenizer_path)
        for batch in slices(batches, "__text"):
            of, start, length, ids, total = [], [], [], [], []
            for k, text in enumerate(batch.column("__text").fill_null("").to_pylist()):
                tokens = np.concatenate([*tokenizers.encode(tokenizer, text), [end_id]]).astype("<u4")
                for at in range(0, len(tokens), sequence_tokens):
                    part = tokens[at : at + sequence_tokens]
                    of.append(k)
                    start.append(at)
                    length.append(len(part))
                    ids.append(part.tobytes())
                    total.append(len(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                names=piece.names,
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for group in _groups(batches, group_pieces):
            bins, offsets = first_fit_decreasing(group.column("length").to_numpy(), sequence_tokens)
            yield pa.RecordBatch.from_arrays(
                [*group.columns, pa.array(bins + first), pa.array(offsets)],
                names=[*piece.names, "sequence_id", "offset"],
            )
            first += int(bins.max()) + 1

    # The order within a partition is fixed by the rows, so a task that runs
    # again after an executor is lost numbers its sequences as before.
    order = F.xxhash64(id_column, "start", "ids")
    return (
        narrow.mapInArrow(cut, piece)
        .repartition(order)
        .sortWithinPartitions(order, id_column, "start")
        .mapInArrow(pack, StructType([*piece.fields, long("sequence_id"), long("offset")]))
    )


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of `size`; the last may have fewer."""
    held, rows = [], 0
    for batch in batches:
        while rows + batch.num_rows >= size:
            held.append(batch.slice(0, size - rows))
            batch = batch.slice(size - rows)
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows = [], 0
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
