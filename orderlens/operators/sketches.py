"""Fast estimates: distinct counts, revenue quantiles and frequent customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import metrics as m
from orderlens.operators import orders as o

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five
# standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of a band's rows.
QUANTILE_ACCURACY = 10_000


def approx_overall_counts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct order numbers, customer IDs and vendors (NULLs ignored)."""
    customer = o.require_customer_key(df)
    return df.agg(
        F.approx_count_distinct("order_number", rsd).cast("double").alias("orders_estimate"),
        F.approx_count_distinct(customer, rsd).cast("double").alias("customers_estimate"),
        F.approx_count_distinct("vendor", rsd).cast("double").alias("vendors_estimate"))


def order_value_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per order-size band: exact row count and approximate p50, p90, p99 of
    row revenue. Each quantile is a revenue value present in the band."""
    banded = m.with_size_band(df)
    q = F.percentile_approx(o.revenue(df), [0.5, 0.9, 0.99], accuracy)
    return (banded.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("segment", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def frequent_customers(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer IDs holding at least `share` of all rows, with their row counts.

    Counting per customer is a partial aggregate, one record per customer per
    task, so it is exact and cheap; every customer at or above the share is
    reported and none below it.
    """
    total = df.agg(F.count(F.lit(1)).alias("n"))
    per = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    return (per.crossJoin(F.broadcast(total)).where(F.col("rows") >= F.col("n") * share)
            .select("customer_id", F.col("rows").cast("double").alias("rows_estimate")))
