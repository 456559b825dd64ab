"""Approximate reports against exact answers, within their stated error bounds."""

import math
import os
from collections import Counter, defaultdict

import pytest

from strata.plans import reports
from strata.plans.gold import star_for


@pytest.fixture(scope="module")
def lines(spark, data_root):
    star = star_for(spark, os.path.join(data_root, "sf0.01"))
    return star, star.lines.select("order_date", "customer_key", "product_line", "sales").collect()


def test_monthly_customer_estimates(lines):
    star, rows = lines
    exact = defaultdict(set)
    months = set()
    for r in rows:
        m = None if r.order_date is None else r.order_date.replace(day=1)
        months.add(m)
        if r.customer_key is not None:
            exact[m].add(r.customer_key)
    got = {r.month: r.customers_estimate for r in reports.approx_customers_by_month(star).collect()}
    assert set(got) == months
    within = [abs(got[m] - len(exact[m])) <= 0.05 * len(exact[m]) for m in months if exact[m]]
    assert sum(within) >= 0.95 * len(within)
    assert all(got[m] == 0 for m in months if not exact[m])


def test_sales_percentiles_positions(lines):
    star, rows = lines
    values = defaultdict(list)
    groups = set()
    for r in rows:
        groups.add(r.product_line)
        if r.sales is not None:
            values[r.product_line].append(r.sales)
    for r in reports.approx_sales_percentiles(star).collect():
        v = sorted(values[r.product_line])
        n = len(v)
        assert r.lines == n
        if n == 0:
            assert r.p50 is None and r.p90 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
    assert {r.product_line for r in reports.approx_sales_percentiles(star).collect()} == groups


def test_heavy_customers_bounds(lines):
    star, rows = lines
    counts = Counter(r.customer_key for r in rows if r.customer_key is not None)
    margin = 0.001 * len(rows)
    ranked = sorted(counts.values(), reverse=True)
    c10 = ranked[min(9, len(ranked) - 1)]
    got = {r.customer_key: r.lines_estimate for r in reports.heavy_customers(star).collect()}
    assert len(got) <= 10
    for key, est in got.items():
        assert abs(est - counts[key]) <= margin
        assert counts[key] >= c10 - margin
    for key, n in counts.items():
        if n > c10 + margin:
            assert key in got
