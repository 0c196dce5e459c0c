"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylens.sources.tables import work_dir


def write_once(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from Parquet in the shared working folder.

    Unlike a checkpoint's, their files are compressed and their size is known
    when later joins are planned, so a small table does not make Spark shuffle
    a large one.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
