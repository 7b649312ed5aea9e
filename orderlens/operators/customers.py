"""Customer-level lists for customer care, reactivation and account sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import count_distinct_text, count_rows_where, money_sum
from orderlens.operators import orders as o


def _rev(df: DataFrame):
    rev = o.revenue(df)
    return rev if rev is not None else F.lit(0.0)


def churn_signal_customers(df: DataFrame) -> DataFrame:
    """Customers with at least one refunded row and at least one late row."""
    g = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        count_distinct_text("order_number").alias("orders"),
        count_rows_where(o.refund_flag(df)).alias("refund_rows"),
        count_rows_where(o.late_flag(df)).alias("late_rows"),
        money_sum(_rev(df)).alias("revenue"))
    return g.where((F.col("refund_rows") > 0) & (F.col("late_rows") > 0))


def one_time_customers(df: DataFrame) -> DataFrame:
    """Customers with at most one distinct order: the order, last order time, revenue."""
    g = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        count_distinct_text("order_number").alias("_orders"),
        F.max("order_number").alias("order_number"),
        F.max("created_at").alias("last_created_at"),
        money_sum(_rev(df)).alias("revenue"))
    return g.where(F.col("_orders") <= 1).select("customer_id", "order_number", "last_created_at", "revenue")


def corporate_account_activity(df: DataFrame) -> DataFrame:
    """Per corporate account: orders, revenue and the weeks it ordered in."""
    wk = df.where(F.col("corporate_id").isNotNull()).withColumn("_week", o.week_start(F.col("created_at")))
    return wk.groupBy("corporate_id").agg(
        count_distinct_text("order_number").alias("orders"),
        money_sum(_rev(df)).alias("revenue"),
        F.count_distinct("_week").cast("long").alias("active_weeks"),
        F.min("_week").alias("first_week"),
        F.max("_week").alias("last_week"))


def customer_cohort_retention(df: DataFrame) -> DataFrame:
    """How many of each month's new customers were active in each later month.

    A customer's cohort is the month of the first row; only rows with a customer
    ID and a creation time count. The months of a customer are few, however many
    rows there are, so one shuffle of sets of months is all that grows.
    """
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    months = (df.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("customer_id").agg(F.collect_set(month).alias("months")))
    active = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    # Everybody is active in the first month, so its count is the cohort's size.
    size = active.where("month = cohort").select("cohort", F.col("active_customers").alias("cohort_size"))
    return active.join(size, "cohort").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"), "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
