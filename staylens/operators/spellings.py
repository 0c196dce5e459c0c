"""One spelling for category values that differ only in case or in blanks around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space: controls, space, next line, no-break space, ogham space, U+2000 to U+200A,
# line and paragraph separators, narrow no-break, mathematical and ideographic space.
WHITE_SPACE = "".join(
    map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def spelling_key(c: str | Column) -> Column:
    """What all spellings of a value share: the text in lower case, without white space around it."""
    return F.lower(F.btrim(c, F.lit(WHITE_SPACE)))


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def replaced_spellings(df: DataFrame) -> DataFrame:
    """(column_name, spelling, replacement, n_rows) of every value that has a commoner spelling.

    Of equally common spellings the first by code point stays. Rows are counted
    per distinct value before anything is shuffled, so a value that most rows
    hold costs no more than a rare one.
    """
    columns = text_columns(df)
    values = df.select(columns).unpivot([], columns, "column_name", "spelling").where("spelling IS NOT NULL")
    counted = values.groupBy("column_name", "spelling").agg(F.count("*").alias("n_rows")).withColumn("key", spelling_key("spelling"))
    commonest = counted.groupBy("column_name", "key").agg(F.min(F.struct(-F.col("n_rows"), "spelling")).alias("best"))
    return (
        counted.join(commonest, ["column_name", "key"])
        .select("column_name", "spelling", F.col("best.spelling").alias("replacement"), "n_rows")
        .where("spelling <> replacement")
    )


def replace_spellings(df: DataFrame, replaced: DataFrame) -> DataFrame:
    """Every row of `df`, its text values replaced as `replaced` lists them.

    `replaced` is read once per column it names. Pass it as a written table:
    Spark then knows its size, sends it to all executors if it is small, and
    otherwise joins by value.
    """
    named = {row.column_name for row in replaced.select("column_name").distinct().collect()}
    columns = df.columns
    for k, name in enumerate(columns):
        if name in named:
            by_value = replaced.where(F.col("column_name") == name).select(
                F.col("spelling").alias(f"__spelling{k}"), F.col("replacement").alias(f"__replacement{k}")
            )
            df = df.join(by_value, df[name] == by_value[f"__spelling{k}"], "left")
            df = df.withColumn(name, F.coalesce(f"__replacement{k}", name)).drop(f"__spelling{k}", f"__replacement{k}")
    return df.select(columns)
