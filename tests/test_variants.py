"""The golden table with columns dropped, renamed or rows removed."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators import alerts, metrics
from tests.golden import ROWS, golden


def by_vendor(df):
    return {r.vendor: r for r in df.collect()}


def test_no_revenue_column(spark):
    g = golden(spark).drop("total_revenue")
    with pytest.warns(UserWarning):
        assert metrics.customer_concentration(g).count() == 0
        assert metrics.repeat_behavior(g).count() == 0
        assert metrics.order_size_segments(g).count() == 0
        assert metrics.retention_summary(g).count() == 0
        vendors = by_vendor(metrics.vendor_performance(g))
    assert {k: v.revenue for k, v in vendors.items()} == {"V1": 2, "V2": 2, "V3": 2, None: 1}
    assert all(v.margin_pct == 0 for v in vendors.values())
    assert metrics.overall_metrics(g).first().total_revenue == 0


def test_no_margin_column(spark):
    g = golden(spark).drop("margin")
    assert metrics.overall_metrics(g).first().gross_margin == 0
    with pytest.warns(UserWarning):
        assert all(r.margin_pct == 0 for r in metrics.vendor_performance(g).collect())
        ratios = [r.margin_pct for r in metrics.order_size_segments(g).orderBy("segment_order").collect()]
    assert ratios == [0, 1, 1, 1, 1, 1]


def test_no_customer_columns(spark):
    g = golden(spark).drop("customer_id", "customer")
    with pytest.raises(ValueError):
        metrics.overall_metrics(g)
    assert metrics.vendor_performance(g).count() == 4
    assert metrics.logistics_metrics(g).count() == 1
    assert metrics.operational_risk(g).count() == 1


def test_refund_type_fallback(spark):
    g = golden(spark).drop("refund_amount").withColumn(
        "refund_type", F.when(F.col("order_number") == "O1", F.lit("Partial")))
    assert metrics.operational_risk(g).first().refund_rate == pytest.approx(1 / 6)


def test_rows_two_and_three_only(spark):
    r = metrics.operational_risk(golden(spark, ROWS[1:3])).first()
    assert (r.refund_rate, r.late_rate, r.on_time_rate) == (2.0, 2.0, 0.0)


def test_losing_bands_pick_empty_band(spark):
    row = list(ROWS[2])
    row[5] = -1
    best = alerts.best_margin_segment(metrics.order_size_segments(golden(spark, [tuple(row)]))).first()
    assert (best.segment, best.margin_pct) == ("<50", 0.0)


@pytest.mark.parametrize("orders,segment", [(1, "1"), (2, "2-5"), (5, "2-5"), (6, "6-10"), (10, "6-10"),
                                            (11, "11-20"), (20, "11-20"), (21, "21+")])
def test_repeat_band_edges(spark, orders, segment):
    rows = [(f"O{i}", "C1", "Acme", "V1", 10, 1, 0, "green", None, None) for i in range(orders)]
    profile = metrics.customer_order_profile(golden(spark, rows)).first()
    assert (profile.orders, profile.segment) == (orders, segment)
