"""Sketch-based jobs stay within their stated error of the exact answers on the real tables."""

import math
import os

import pytest

from staylens import jobs
from staylens.operators.profiling import numeric_values


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact_keys = jobs.distinct_keys(spark, tables_dir).first()[0]
    exact_rows = jobs.distinct_rows(spark, tables_dir).first()[0]
    assert abs(jobs.distinct_keys_approx(spark, tables_dir).first()[0] - exact_keys) <= 0.05 * exact_keys
    assert abs(jobs.distinct_rows_approx(spark, tables_dir).first()[0] - exact_rows) <= 0.05 * exact_rows


def test_box_stats_approx_rank_error_and_exact_fences(spark, sf001):
    approx = {r.column_name: r for r in jobs.box_stats_approx(spark, sf001).collect()}
    exact = {r.column_name: r for r in jobs.box_stats(spark, sf001).collect()}
    assert set(approx) == set(exact)
    values = numeric_values(spark.read.parquet(os.path.join(sf001, "reservations.parquet")))
    by_column = {}
    for r in values.collect():
        by_column.setdefault(r.column_name, []).append(r.value)
    for name, a in approx.items():
        xs = sorted(by_column.get(name, []))
        n = len(xs)
        assert a.n == exact[name].n == n
        if n == 0:
            continue
        for p, q in [(0.25, a.q1), (0.5, a.median), (0.75, a.q3)]:
            lo = xs[max(1, math.floor((p - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((p + 0.01) * n)) - 1]
            assert lo <= q <= hi, (name, p, q)
        assert a.q1 <= a.median <= a.q3
        iqr = a.q3 - a.q1
        low, high = a.q1 - 1.5 * iqr, a.q3 + 1.5 * iqr
        assert a.n_outliers == sum(1 for x in xs if x < low or x > high)
        assert a.whisker_low == min(min(x for x in xs if x >= low), a.q1)
        assert a.whisker_high == max(max(x for x in xs if x <= high), a.q3)
