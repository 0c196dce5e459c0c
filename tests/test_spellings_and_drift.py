"""Unified spellings and monthly drift against plain Python over whole tables."""

import math
from collections import Counter, defaultdict

import pytest

from staylens import jobs
from staylens.functions.months import ENGLISH_MONTHS
from staylens.operators import drift, spellings
from staylens.sources.tables import read_table


def plainly_unified(rows, columns):
    """Rows as tuples, each text in `columns` (positions) in its commonest spelling."""
    best = {}
    for k in columns:
        counts = Counter(row[k] for row in rows if row[k] is not None)
        for value, n in counts.items():
            key = (k, value.strip().lower())
            best[key] = min(best.get(key, (0, "")), (-n, value))
    return [tuple(best[k, v.strip().lower()][1] if k in columns and v is not None else v for k, v in enumerate(row)) for row in rows]


def in_order(rows):
    return sorted(map(repr, rows))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unified_bookings_equal_plain_python(spark, request, which, scratch):
    tables_dir = request.getfixturevalue(which)
    bookings = read_table(spark, tables_dir, "reservations")
    texts = {bookings.columns.index(name) for name in spellings.text_columns(bookings)}
    unified = jobs.unify_spellings(spark, tables_dir, scratch)
    assert unified.schema == bookings.schema
    assert in_order(map(tuple, unified.collect())) == in_order(plainly_unified([tuple(r) for r in bookings.collect()], texts))
    assert spellings.replaced_spellings(unified).count() == 0


def test_spellings_of_some_values(spark):
    values = ["A", "A", "a", " a ", "b", "B", "x y", "x  y", "", " ", "NULL", None, None]
    df = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "room string, n int")
    replaced = spellings.replaced_spellings(df)
    assert {tuple(r) for r in replaced.collect()} == {
        ("room", "a", "A", 1), ("room", " a ", "A", 1), ("room", "b", "B", 1), ("room", " ", "", 1),
    }
    found = [r.room for r in spellings.replace_spellings(df, replaced).orderBy("n").collect()]
    assert found == ["A", "A", "A", "A", "B", "B", "x y", "x  y", "", "", "NULL", None, None]
    assert spellings.replace_spellings(df.limit(0), spellings.replaced_spellings(df.limit(0))).count() == 0


def plain_drift(rows):
    """Distance and change of missing values by (year, month, column), from dicts of values."""
    held = defaultdict(list)
    for row in rows:
        if row["arrival_date_year"] is not None and row["arrival_date_month"] in ENGLISH_MONTHS:
            for name in row.keys() - set(drift.NOT_COMPARED):
                held[row["arrival_date_year"], ENGLISH_MONTHS.index(row["arrival_date_month"]) + 1, name].append(row[name])
    missing = lambda v: v is None or v != v
    result = {}
    for (year, month, name), now in held.items():
        before = held.get((year - 1, month, name))
        if before:
            a, b = (Counter(v for v in values if not missing(v)) for values in (now, before))
            change = sum(map(missing, now)) / len(now) - sum(map(missing, before)) / len(before)
            distance = None
            if a and b:
                n, m, up, gaps = a.total(), b.total(), 0.0, []
                values = sorted(a.keys() | b.keys())
                for v in values:
                    up += a[v] / n - b[v] / m
                    gaps.append(abs(up))
                distance = sum(abs(a[v] / n - b[v] / m) for v in values) / 2 if isinstance(values[0], str) else max(gaps)
            result[year, month, name] = distance, change
    return result


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drift_equals_plain_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected = plain_drift([r.asDict() for r in read_table(spark, tables_dir, "reservations").collect()])
    rows = jobs.column_drift_by_month(spark, tables_dir).collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys() and found
    for key, (distance, change) in expected.items():
        assert math.isclose(found[key][1], change, abs_tol=2e-9), key
        assert (found[key][0] is None) == (distance is None), key
        assert distance is None or math.isclose(found[key][0], distance, abs_tol=2e-9), key


def test_equal_months_have_no_distance_and_an_empty_table_no_months(spark, odd):
    columns = "arrival_date_year int, arrival_date_month string, adr double, hotel string"
    values = [(0.0, "Inn"), (float("nan"), None), (None, "inn"), (5.5, "Inn")]
    df = spark.createDataFrame([(year, "May", *v) for year in (2016, 2017) for v in values], columns)
    assert {tuple(r) for r in drift.column_drift_by_month(df).collect()} == {(2017, 5, "adr", 0.0, 0.0), (2017, 5, "hotel", 0.0, 0.0)}
    assert drift.column_drift_by_month(df.limit(0)).count() == 0
