"""Extract line validation against a brute-force Python validator, and the text-file reader."""

import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens.functions import casts
from staylens.schema import EXTRACT_HEADER
from tests import brute_extracts as brute

GOOD = (
    "7000000001,Old Harbour City Hotel,0,88,2016,January,1,1,1,2,2,0.0,0,BB,DEU,Online Agency,Corporate,"
    "0,0,0,D,D,0,No Deposit,1.0,,0,Transient,122.14,0,0,Check-Out,04-01-16"
)


def _with(field_index, value, base=GOOD):
    parts = brute.split(base)
    parts[field_index] = value
    return ",".join(parts)


# Made-up extract lines for the test, each with one defect or edge case.
ODD_LINES = [
    "﻿" + EXTRACT_HEADER,
    GOOD,
    GOOD + "\r",
    "",
    "\r",
    "   ",
    EXTRACT_HEADER,
    _with(1, '"Harbour Lodge, Annex"'),
    _with(1, '"said ""hi"", twice"'),
    _with(1, '"' + "x" * 20000 + '"'),
    _with(3, " 12 "),
    _with(3, "2.0"),
    _with(3, "n/a"),
    _with(3, "NA"),
    _with(3, "NULL"),
    _with(3, "+7"),
    _with(3, "99999999999"),
    _with(0, "99999999999"),
    _with(0, "9999999999999999999999"),
    _with(11, "1e3"),
    _with(11, "NaN"),
    _with(11, "-.5"),
    _with(11, "1,5"),
    _with(28, '"104,32"'),
    _with(13, "NA"),
    _with(13, " BB "),
    _with(13, '""'),
    GOOD + ",extra",
    GOOD[:60],
    '7000000001,"Harbour Lodge, Ann',
    GOOD.replace("Old Harbour", '"Old" Harbour'),
]


def _lines_df(spark, texts, file_name="landing/bookings/extract_test.csv"):
    rows = [(file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_codes_are_not_numbers(spark):
    df = spark.createDataFrame([("2D",), ("5f",), ("0x1p3",), ("2.5e1",)], "t string")
    assert [r[0] for r in df.select(casts.to_double(F.col("t"), StringType())).collect()] == [None, None, None, 25.0]
