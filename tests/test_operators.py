"""Operators on small hand-built tables with hand-computed expectations."""

import math

import pytest
from pyspark.sql import functions as F

from staylens.functions.casts import to_int32
from staylens.functions.numbers import value_text
from staylens.operators import boxplot, cleaning, duplicates, profiling, reports

SCHEMA = (
    "index bigint, is_canceled int, arrival_date_year int, arrival_date_month string, adults int, "
    "children double, babies int, country string, reserved_room_type string, agent double, company double, "
    "days_in_waiting_list int, adr double, reservation_status_date string"
)

# Made-up bookings for the test: repeats, a repeated key with other values,
# NULLs, an impossible date, a lower-case month and a two-digit year in the 90s.
ROWS = [
    (0, 0, 2015, "September", 2, 0.0, 0, "PRT", "A", 9.0, None, 0, 80.0, "03-09-15"),
    (1, 1, 2015, "September", 2, 1.0, 0, "ESP", "A", 240.0, None, 10, 120.0, "15-08-15"),
    (2, 0, 2015, "September", 1, None, 0, None, "A", None, 40.0, 0, 0.0, "20-09-15"),
    (3, 0, 2015, "October", 2, 2.7, 1, "FRA", "B", 9.0, None, 3, 150.5, "05-10-15"),
    (4, 0, 2015, "December", 2, 0.0, 0, "PRT", "B", None, None, 0, -5.0, "31-12-15"),
    (5, 1, 2016, "January", 0, 0.0, 0, "PRT", "P", None, None, 0, 0.0, "31-02-16"),
    (6, 0, 2016, "February", 55, 0.0, 0, "GBR", "A", 9.0, None, 0, 100.0, "29-02-16"),
    (6, 0, 2016, "February", 55, 0.0, 0, "GBR", "A", 9.0, None, 0, 100.0, "29-02-16"),
    (6, 1, 2016, "february", 2, 0.0, 0, "GBR", "B", 9.0, None, 1, 90.0, "01-07-95"),
    (None, 1, 2017, "March", None, 0.0, 0, "DEU", "C", 9.0, None, 0, None, None),
]


@pytest.fixture()
def bookings(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_shape_and_duplicates(bookings):
    assert profiling.table_shape(bookings).first().asDict() == {"n_rows": 10, "n_columns": 14}
    audit = duplicates.duplicate_audit(bookings).first().asDict()
    assert audit == {"n_rows": 10, "n_distinct_keys": 8, "n_distinct_rows": 9}
    assert duplicates.distinct_rows(bookings).first()[0] == 9
    assert duplicates.distinct_keys(bookings).first()[0] == 8
    assert duplicates.dedupe_exact_rows(bookings).count() == 9
    groups = {r["index"]: (r.n_rows, r.n_distinct_rows) for r in duplicates.duplicate_key_groups(bookings).collect()}
    assert groups == {6: (3, 2)}


def test_null_ratios_before_and_after_cleaning(bookings):
    before = {r.column_name: round(r.null_ratio, 6) for r in profiling.null_ratios(bookings).collect()}
    assert before == {
        "index": 0.1, "adults": 0.1, "children": 0.1, "country": 0.1, "adr": 0.1,
        "reservation_status_date": 0.1, "agent": 0.3, "company": 0.9,
    }
    after = {r.column_name: round(r.null_ratio, 6) for r in profiling.null_ratios(cleaning.clean_bookings(bookings)).collect()}
    assert after == {"index": 0.1, "adults": 0.1, "adr": 0.1, "reservation_status_date": 0.2, "agent": 0.3, "company": 0.9}
    counts = {r.column_name: r.null_count for r in profiling.null_counts(bookings).collect()}
    assert counts["babies"] == 0 and counts["company"] == 9


def test_preparation_steps(bookings):
    prepared = cleaning.prepare_bookings(bookings).collect()
    assert [r.total_huespedes for r in prepared] == [2, 3, 1, 5, 2, 0, 55, 55, 2, None]
    assert [r.reservation_status_date for r in prepared][5:9] == [None, "29/02/2016", "29/02/2016", "01/07/2095"]
    assert prepared[3].children == 2
    assert prepared[2].country == "No Ubicado" and prepared[2].children == 0
    assert [r.arrival_date_month_esp for r in prepared][7:9] == ["Febrero", "0"]
    assert [r.arrival_date_month_num for r in prepared][7:9] == [2, 0]
    assert "arrival_date_month" not in cleaning.prepare_bookings(bookings).columns


def test_fill_is_idempotent_and_keeps_nan(spark):
    df = spark.createDataFrame([(float("nan"), "NA"), (None, None), (1.0, "x")], "children double, country string")
    once = cleaning.fill_nulls(df)
    twice = cleaning.fill_nulls(once)
    a, b = once.collect(), twice.collect()
    assert math.isnan(a[0].children) and a[0].country == "NA"
    assert (a[1].children, a[1].country) == (0.0, "No Ubicado")
    assert [(r.country) for r in a] == [r.country for r in b]


def test_int_truncation_of_text_and_doubles(spark):
    df = spark.createDataFrame(
        [("2.0", 2.7), ("NA", -0.5), ("NULL", float("nan")), (" 3 ", float("inf")), ("1e2", 3e9)], "s string, d double"
    )
    out = df.select(to_int32(F.col("s"), df.schema["s"].dataType).alias("s"), to_int32(F.col("d")).alias("d")).collect()
    assert [r.s for r in out] == [2, None, None, 3, 100]
    assert [r.d for r in out] == [2, 0, None, None, None]


def test_cancellations_report_text_and_calendar_order(bookings):
    prepared = cleaning.prepare_bookings(bookings)
    rows = [tuple(r) for r in reports.cancellations_by_month(prepared).collect()]
    assert rows == [
        (2015, "Septiembre", 3, 1, 33.33),
        (2015, "Diciembre", 1, 0, 0.0),
        (2015, "Octubre", 1, 0, 0.0),
        (2016, "Febrero", 2, 0, 0.0),
        (2016, "Enero", 1, 1, 100.0),
        (2016, "0", 1, 1, 100.0),
        (2017, "Marzo", 0, 1, None),
    ]
    calendar = [r.mes for r in reports.cancellations_by_month(prepared, month_order="calendar").collect()]
    assert calendar[:3] == ["Diciembre", "Octubre", "Septiembre"]


def test_wait_and_rate_reports(bookings):
    prepared = cleaning.prepare_bookings(bookings)
    wait = [tuple(r) for r in reports.wait_and_guests_by_room(prepared).collect()]
    assert wait == [
        ("A", 2.0, 23.2, 1, 55),
        ("B", 1.33, 3.0, 2, 5),
        ("C", 0.0, None, None, None),
        ("P", 0.0, 0.0, 0, 0),
    ]
    rate = [tuple(r) for r in reports.daily_rate_by_room_year(prepared).collect()]
    assert rate == [("B", 2015, 150.5), ("A", 2015, 40.0), ("A", 2016, 100.0)]


def test_percentage_divides_first(spark):
    df = spark.createDataFrame([(1, 23, 160)], "k int, s bigint, c bigint")
    from staylens.functions.numbers import percentage

    assert df.select(percentage(F.col("s"), F.col("c"))).first()[0] == 14.37


def test_box_stats_formulas(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]], "x double")
    r = boxplot.box_stats(df).first()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers) == (10, 3.25, 5.5, 7.75, 1.0, 9.0, 1)
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (100.0,)], "x double")
    r = boxplot.box_stats(df).first()
    assert (r.q3, r.whisker_high, r.n_outliers) == (25.0, 25.0, 1)


def test_box_stats_on_adults_and_outliers(bookings):
    stats = {r.column_name: r for r in boxplot.box_stats(bookings).collect()}
    a = stats["adults"]
    assert (a.n, a.q1, a.median, a.q3, a.whisker_low, a.whisker_high, a.n_outliers) == (9, 2.0, 2.0, 2.0, 2.0, 2.0, 4)
    out = sorted(r.value for r in boxplot.outlier_values(bookings).where(F.col("column_name") == "adults").collect())
    assert out == [0.0, 1.0, 55.0, 55.0]
    for name, row in stats.items():
        n_out = boxplot.outlier_values(bookings).where(F.col("column_name") == name).count()
        assert n_out == (row.n_outliers or 0)


def test_box_stats_column_without_values(spark):
    df = spark.createDataFrame([(None, 1.0), (None, float("nan"))], "a int, b double")
    rows = {r.column_name: r for r in boxplot.box_stats(df).collect()}
    assert rows["a"].n == 0 and rows["a"].q1 is None
    assert rows["b"].n == 1 and rows["b"].median == 1.0


def test_box_stats_approx_within_rank_error(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = boxplot.box_stats_approx(df).first()
    xs = sorted(values)
    n = len(xs)
    for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
        lo = xs[max(1, math.floor((p - 0.01) * n)) - 1]
        hi = xs[min(n, math.ceil((p + 0.01) * n)) - 1]
        assert lo <= q <= hi


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert profiling.null_ratios(df).count() == 0
    assert {r.null_count for r in profiling.null_counts(df).collect()} == {0}
    prepared = cleaning.prepare_bookings(df)
    assert reports.cancellations_by_month(prepared).count() == 0
    assert reports.daily_rate_by_room_year(prepared).count() == 0


def test_value_text_of_doubles(spark):
    df = spark.createDataFrame([(5400.0,), (-6.38,), (float("nan"),), (1e7,), (1.5e-5,), (-2.5e20,)], "x double")
    out = [r[0] for r in df.select(value_text(F.col("x"), df.schema["x"].dataType)).collect()]
    assert out == ["5400.0", "-6.38", "NaN", "10000000.0", "0.000015", "-250000000000000000000.0"]


def test_summary_stats_text_and_numbers(spark):
    df = spark.createDataFrame([(1, "b", 2.5), (3, " a", float("nan")), (None, "12", None)], "i int, s string, d double")
    rows = {r.column_name: r for r in profiling.summary_stats(df).collect()}
    assert (rows["i"].n, rows["i"].mean, rows["i"].min, rows["i"].max) == (2, 2.0, "1", "3")
    assert (rows["s"].n, rows["s"].mean, rows["s"].min, rows["s"].max) == (3, 12.0, " a", "b")
    assert rows["s"].stddev is None
    assert math.isnan(rows["d"].mean) and rows["d"].max == "NaN" and rows["d"].min == "2.5"


def test_approximate_distinct_counts(spark, bookings):
    assert duplicates.distinct_keys_approx(bookings).first()[0] == 8
    assert duplicates.distinct_rows_approx(bookings).first()[0] == 9


def test_top_k_positions(bookings):
    top = reports.report_top_k(cleaning.prepare_bookings(bookings)).collect()
    got = {(r.report, r.position): (r.anio, r.mes, r.tipo_habitacion) for r in top}
    assert got[("reservas_cancelacion", 1)] == (2015, "Septiembre", None)
    assert got[("dias_espera", 2)] == (None, None, "B")
    assert got[("tarifa_diaria", 1)] == (2015, None, "B")
