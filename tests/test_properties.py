"""Invariants of the analyses on generated order tables, odd values included."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.operators import metrics
from orderlens.operators.orders import clean_order_lines

AMOUNT_TEXT = st.one_of(
    st.none(), st.sampled_from(["", " ", "N/A", "nan", "-", "inf", "RM 5", "1,234.50", "5%"]),
    st.decimals(min_value=-100, max_value=3000, places=2, allow_nan=False).map(lambda d: f" {d} "),
)
KEY = st.one_of(st.none(), st.sampled_from(["A", "B", " B", "b", "C"]))
ROW = st.tuples(st.sampled_from(["O1", "O2", "O3", None, "o1"]), KEY, KEY, AMOUNT_TEXT, AMOUNT_TEXT,
                st.sampled_from([None, "Red", " red\t", "green", "dark red"]), AMOUNT_TEXT)
SCHEMA = ("order_number string, customer_id string, vendor string, total_revenue string, margin string, "
          "delivery_status string, refund_amount string")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=0, max_size=25))
def test_invariants(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA).withColumn("customer", F.col("customer_id"))
    orders = clean_order_lines(raw)
    overall = metrics.overall_metrics(orders).first()
    segments = metrics.order_size_segments(orders).collect()
    assert len(segments) == 6
    assert abs(sum(r.revenue for r in segments) - overall.total_revenue) < 1e-6
    bands = metrics.repeat_behavior(orders).collect()
    retention = metrics.retention_summary(orders).first()
    assert sum(r.customers for r in bands) == retention.total_customers == overall.customer_count
    risk = metrics.operational_risk(orders).first()
    assert 0.0 <= risk.on_time_rate <= 1.0
    assert sorted(map(repr, clean_order_lines(orders).collect())) == sorted(map(repr, orders.collect()))
    assert metrics.vendor_performance(orders.repartition(3)).collect() == metrics.vendor_performance(orders).collect()
