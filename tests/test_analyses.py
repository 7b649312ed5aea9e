"""The analyses, alerts and outlook on the hand-worked golden table."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators import alerts, metrics, report
from orderlens.operators.orders import late_flag, refund_flag
from tests.golden import golden

approx = pytest.approx


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_flags(spark):
    g = golden(spark)
    got = [r[0] for r in g.select(late_flag(g)).collect()], [r[0] for r in g.select(refund_flag(g)).collect()]
    assert got[0] == [False, True, True, False, False, True, False, False]
    assert got[1] == [False, True, True, False, False, False, False, False]


def test_overall(spark):
    r = metrics.overall_metrics(golden(spark)).first()
    assert (r.total_revenue, r.gross_margin, r.logistics_margin) == (2000, 160, 8)
    assert r.avg_order == approx(2000 / 6) and r.gross_margin_pct == approx(0.08)
    assert r.logistics_margin_pct == approx(0.004)
    assert (r.customer_count, r.vendor_count, r.order_count) == (5, 3, 6)


def test_concentration_and_alert(spark):
    conc = metrics.customer_concentration(golden(spark))
    got = rows(conc.orderBy("rank"), "customer", "revenue", "share", "rank")
    assert got == [("Cedar", 1000, 0.5, 1), ("Acme", 540, 0.27, 2), ("Birch", 500, 0.25, 3),
                   ("Dune", 0, 0, 4), (None, -40, -0.02, 5)]
    a = alerts.concentration_alert(conc).first()
    assert (a.severity, a.customers, a.value) == ("danger", "Cedar, Acme, Birch", 0.5)


def test_repeat_and_retention(spark):
    g = golden(spark)
    profile = sorted(rows(metrics.customer_order_profile(g), "customer_id", "orders", "revenue", "segment"))
    assert profile == [("C1", 2, 240, "2-5"), ("C2", 1, 300, "1"), ("C3", 1, 500, "1"), ("C4", 1, 1000, "1"),
                       ("C5", 0, 0, "1")]
    bands = rows(metrics.repeat_behavior(g).orderBy("segment_order"), "segment", "customers", "revenue")
    assert bands == [("1", 4, 1800), ("2-5", 1, 240), ("6-10", 0, 0), ("11-20", 0, 0), ("21+", 0, 0)]
    ret = metrics.retention_summary(g).first()
    assert (ret.total_customers, ret.one_time_customers, ret.repeat_customers) == (5, 4, 1)
    assert (ret.one_time_share, ret.repeat_share) == (approx(0.8), approx(0.2))
    assert alerts.retention_alert(metrics.retention_summary(g)).first().severity == "warning"


def test_vendors(spark):
    g = golden(spark)
    got = rows(metrics.vendor_performance(g).orderBy("rank"), "vendor", "orders", "revenue", "margin",
               "late_deliveries")
    assert got == [(None, 1, 1000, 100, 1), ("V3", 2, 460, 45, 0), ("V2", 2, 450, 1, 1), ("V1", 2, 90, 14, 1)]
    a = alerts.vendor_margin_alert(metrics.vendor_performance(g)).first()
    assert (a.severity, a.value) == ("danger", 1.0)


def test_size_segments(spark):
    g = golden(spark)
    got = rows(metrics.order_size_segments(g).orderBy("segment_order"), "orders", "revenue", "margin_pct")
    assert got == [(2, 0, 0), (1, 50, approx(0.2)), (1, 150, 0), (1, 300, approx(1 / 300)), (1, 500, approx(0.1)),
                   (1, 1000, approx(0.1))]
    assert alerts.best_margin_segment(metrics.order_size_segments(g)).first().segment == "50-150"


def test_logistics_and_risk(spark):
    g = golden(spark)
    lg = metrics.logistics_metrics(g).first()
    assert (lg.fees_inflow, lg.vendor_and_logistics_costs, lg.other_costs, lg.net_logistics_margin) == (40, 56, 8, -24)
    assert alerts.logistics_alert(metrics.logistics_metrics(g)).first().severity == "danger"
    risk = metrics.operational_risk(g).first()
    assert (risk.refund_rate, risk.late_rate, risk.on_time_rate, risk.total_orders) == (approx(2 / 6), 0.5, 0.5, 6)
    sev = dict(rows(alerts.operational_alerts(metrics.operational_risk(g)), "rule", "severity"))
    assert sev == {"refund_rate": "danger", "late_rate": "danger"}


def test_outlook_and_report(spark):
    g = golden(spark)
    o = alerts.strategic_outlook(g).first()
    assert (o.concentration_risk, o.refund_risk, o.lateness_risk, o.logistics_risk) == (True, True, True, True)
    assert o.impact_90d == approx(36)
    assert o.critical_risks.split("; ")[0] == alerts.RISK_TEXTS[0]
    rep = {(r.section, r.metric): (r.value, r.display) for r in report.executive_report(g).collect()}
    assert len(rep) == 23
    assert rep[("overall", "total_revenue")] == (2000, "MYR 2,000")
    assert rep[("logistics", "net_logistics_margin")] == (-24, "MYR -24")
    assert rep[("risk", "late_rate")] == (0.5, "50.00%")
    assert rep[("overall", "order_count")] == (6, "6")
    assert len(rows(alerts.all_alerts(g), "rule")) == 6


def test_no_rows(spark):
    g = golden(spark).limit(0)
    assert rows(metrics.logistics_metrics(g), "net_logistics_margin") == [(0,)]
    r = metrics.operational_risk(g).first()
    assert (r.refund_rate, r.late_rate, r.on_time_rate, r.total_orders) == (0, 0, 1, 0)
    assert metrics.customer_concentration(g).count() == 0
    assert alerts.concentration_alert(metrics.customer_concentration(g)).count() == 0
    assert rows(metrics.order_size_segments(g), "orders") == [(0,)] * 6


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.10, 0.20), (0.05, 0.10), (0.1000001, 0.2000001)], "refund_rate double, late_rate double")
    got = rows(alerts.operational_alerts(df), "rule", "severity")
    assert got == [("refund_rate", "warning"), ("refund_rate", "success"), ("refund_rate", "danger"),
                   ("late_rate", "warning"), ("late_rate", "success"), ("late_rate", "danger")]


def test_measure_fallback_is_per_table(spark):
    # gmv holds numbers but an all-zero total_revenue column wins the binding.
    g = golden(spark).withColumn("gmv", F.col("total_revenue")).withColumn("total_revenue", F.lit(0.0))
    assert metrics.overall_metrics(g).first().total_revenue == 0
    # With total_revenue absent, gmv is bound.
    g2 = golden(spark).withColumnRenamed("total_revenue", "gmv")
    assert metrics.overall_metrics(g2).first().total_revenue == 2000


def test_repartition_changes_nothing(spark):
    g = golden(spark)
    a = metrics.vendor_performance(g).collect()
    b = metrics.vendor_performance(g.repartition(7)).collect()
    assert a == b
