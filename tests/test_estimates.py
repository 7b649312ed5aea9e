"""Estimates against brute-force exact answers computed with DuckDB."""

import os

import duckdb
import pytest

from orderlens.plans import extended

SCALES = ["sf0.01", "odd"]


def exact(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_export AS SELECT * FROM read_parquet('{folder}/order_export.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_count_estimates_within_five_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    orders, customers, vendors = exact(folder, "SELECT COUNT(DISTINCT order_number), COUNT(DISTINCT customer_id), "
                                               "COUNT(DISTINCT vendor) FROM order_export")[0]
    est = extended.approx_overall_counts(spark, folder).first()
    for estimate, truth in [(est.orders_estimate, orders), (est.customers_estimate, customers),
                            (est.vendors_estimate, vendors)]:
        assert abs(estimate - truth) <= 0.05 * truth


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    revenue = {seg: vals for seg, vals in exact(folder, """
        SELECT segment, list(rev) FROM (
          SELECT COALESCE(CASE WHEN NOT isinf(v) THEN v END, 0) AS rev FROM (
            SELECT TRY_CAST(NULLIF(regexp_extract(total_revenue,
              '^[\\s\\x{a0}\\x{3000}\\x{2000}-\\x{200a}]*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\\s\\x{a0}\\x{3000}\\x{2000}-\\x{200a}]*$', 1), '')
              AS DOUBLE) AS v FROM order_export) AS p) AS r,
          LATERAL (SELECT CASE WHEN rev >= 1000 THEN '1000+' WHEN rev >= 500 THEN '500-1000' WHEN rev >= 300 THEN '300-500'
                    WHEN rev >= 150 THEN '150-300' WHEN rev >= 50 THEN '50-150' ELSE '<50' END AS segment) AS s
        GROUP BY segment""")}
    got = extended.order_value_quantiles(spark, folder).collect()
    assert {r.segment for r in got} == set(revenue)
    for r in got:
        vals = revenue[r.segment]
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x < v for x in vals) / n <= q + 0.01
            assert sum(x > v for x in vals) / n <= 1 - q + 0.01


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_customers(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    (n,), = exact(folder, "SELECT COUNT(*) FROM order_export")
    counts = dict(exact(folder, "SELECT customer_id, COUNT(*) FROM order_export WHERE customer_id IS NOT NULL "
                                "GROUP BY customer_id"))
    got = {r.customer_id: r.rows_estimate for r in extended.approx_top_customers(spark, folder).collect()}
    assert {c for c, f in counts.items() if f >= 0.01 * n} <= set(got)
    assert not {c for c in got if counts[c] < 0.005 * n}
    assert all(abs(got[c] - counts[c]) <= 0.001 * n for c in got)
