"""Run a function of texts over a table of documents, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.llm.words import slices

_TEXT = "__text"


def document_key(id_column: str, text_column: str) -> Column:
    """What tells documents apart that have no id or share one; never null, in the order of the ids, null ones last."""
    return F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.xxhash64(F.col(text_column).cast("string")).alias("text"))


def scan_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text: str,
    measure: Callable[[pa.Array], Mapping[str, Sequence]],
    columns: str,
) -> DataFrame:
    """The kept columns of every row, then `columns` (a DDL string) as `measure` returns them.

    `measure` gets the whole texts of some megabytes of rows and returns one
    value per text under each column name. Other columns of `docs` are not
    read, so their names cannot clash with the new ones.
    """
    narrow = docs.select(*keep)
    made = StructType.fromDDL(columns)
    schema = StructType([*narrow.schema.fields, *made.fields])
    held = text if text in keep else _TEXT
    if text not in keep:
        narrow = docs.select(*keep, F.col(text).cast("string").alias(_TEXT))
    n_kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, held):
            found = measure(batch.column(held))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n_kept], *(pa.array(found[name]) for name in made.names)],
                names=schema.names,
            )

    return narrow.mapInArrow(run, schema)
