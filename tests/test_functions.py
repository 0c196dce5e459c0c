"""Month names and status dates on odd spellings."""

from pyspark.sql import functions as F

from staylens.functions.casts import format_day_month_year, parse_day_month_year
from staylens.functions.months import month_name_es, month_number


def test_month_maps_are_exact(spark):
    names = ["January", "december", "DECEMBER", "Sep", "May ", "March ", " July", None, "September"]
    df = spark.createDataFrame([(n,) for n in names], "m string")
    out = df.select(month_name_es("m").alias("es"), month_number("m").alias("num")).collect()
    assert [r.es for r in out] == ["Enero", "0", "0", "0", "0", "0", "0", "0", "Septiembre"]
    assert [r.num for r in out] == [1, 0, 0, 0, 0, 0, 0, 0, 9]


def test_status_dates(spark):
    texts = ["29-02-16", "31-02-17", "2017-02-01", "01-07-95", " 01-07-15", "1-7-15", "01/07/15", "15-08-17", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    parsed = parse_day_month_year(F.col("d"))
    out = df.select(parsed.cast("string").alias("iso"), format_day_month_year(parsed).alias("text")).collect()
    assert [r.iso for r in out] == ["2016-02-29", None, None, "2095-07-01", None, None, None, "2017-08-15", None]
    assert [r.text for r in out] == ["29/02/2016", None, None, "01/07/2095", None, None, None, "15/08/2017", None]
