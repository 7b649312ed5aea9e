"""The headline analyses as lazy aggregations over a clean order table.

Each function takes a table produced by `clean_order_lines` (or any table with
the same column names and types) and returns a small DataFrame. Nothing is
collected: every figure is computed by Spark, with partial aggregation before
each shuffle, so a vendor or customer holding a large share of the rows costs
one pre-aggregated record per task. Distinct counts are exact.

Rows are counted as the export has them: a row landed twice counts twice and
late or refunded *rows* are divided by distinct *orders*, so rates can
exceed 1.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.functions import count_distinct_text, count_rows_where, money_sum, safe_div
from orderlens.operators import orders as o

TOP_N = 10


def _order_key(df: DataFrame) -> Column:
    return F.col("order_number") if "order_number" in df.columns else F.lit(None).cast("string")


def _vendor(df: DataFrame) -> Column:
    return F.col("vendor") if "vendor" in df.columns else F.lit("Unknown")


def _distinct_orders(df: DataFrame) -> Column:
    return count_distinct_text(_order_key(df))


def headline_aggregate(df: DataFrame) -> DataFrame:
    """One row with every global figure: revenue, margin and reported
    logistics margin sums, the 11 logistics ledger sums, late and refund row
    counts and the exact distinct order, customer and vendor counts.

    The overall, logistics and risk analyses and the report all read this
    one row. Sums and distinct counts are two aggregates joined as one-row
    tables: the distinct counts read three raw text columns and need no
    parsing, and keeping them apart avoids expanding every row once per
    distinct count with all the parsed amounts attached.
    """
    rev, mar = o.revenue(df), o.margin(df)
    customer = o.require_customer_key(df) if {"customer_id", "customer"} & set(df.columns) else None
    sums = df.agg(
        (money_sum(rev) if rev is not None else F.lit(0.0)).alias("sum_revenue"),
        (money_sum(mar) if mar is not None else F.lit(0.0)).alias("sum_margin"),
        money_sum(o.logistics_margin(df)).alias("sum_logistics_margin"),
        *_ledger_sums(df),
        count_rows_where(o.late_flag(df)).alias("late_rows"),
        count_rows_where(o.refund_flag(df)).alias("refund_rows"),
    )
    counts = df.agg(
        _distinct_orders(df).alias("order_count"),
        (count_distinct_text(customer) if customer else F.lit(None).cast("long")).alias("customer_count"),
        count_distinct_text(_vendor(df)).alias("vendor_count"),
    )
    return sums.crossJoin(counts)


def overall_columns() -> list[Column]:
    return [
        F.col("sum_revenue").alias("total_revenue"),
        safe_div("sum_revenue", F.greatest(F.col("order_count"), F.lit(1))).alias("avg_order"),
        F.col("sum_margin").alias("gross_margin"),
        safe_div("sum_margin", "sum_revenue").alias("gross_margin_pct"),
        F.col("customer_count"),
        F.col("vendor_count"),
        F.col("sum_logistics_margin").alias("logistics_margin"),
        safe_div("sum_logistics_margin", "sum_revenue").alias("logistics_margin_pct"),
        F.col("order_count"),
    ]


def overall_metrics(df: DataFrame) -> DataFrame:
    """Headline revenue, margin, order, customer and vendor figures (one row)."""
    o.require_customer_key(df)
    return headline_aggregate(df).select(*overall_columns())


def overall_metrics_by(df: DataFrame, *keys: str) -> DataFrame:
    """The overall figures per group (file, month, ...), same definitions."""
    rev, mar = o.revenue(df), o.margin(df)
    customer = o.require_customer_key(df)
    grouped = df.groupBy(*keys).agg(
        (money_sum(rev) if rev is not None else F.lit(0.0)).alias("sum_revenue"),
        (money_sum(mar) if mar is not None else F.lit(0.0)).alias("sum_margin"),
        money_sum(o.logistics_margin(df)).alias("sum_logistics_margin"),
        _distinct_orders(df).alias("order_count"),
        count_distinct_text(customer).alias("customer_count"),
        count_distinct_text(_vendor(df)).alias("vendor_count"),
    )
    return grouped.select(*keys, *overall_columns())


def logistics_columns() -> list[Column]:
    def total(cols):
        return sum((F.col(f"sum_{c}") for c in cols[1:]), F.col(f"sum_{cols[0]}"))
    inflow = total(schema.LOGISTICS_INFLOW)
    costs = total(schema.LOGISTICS_COSTS)
    other = total(schema.LOGISTICS_OTHER)
    # Each sum is exact to six decimals, so rounding the combination to six
    # places removes only the error of adding them as doubles.
    return [
        F.round(inflow, 6).alias("fees_inflow"),
        F.round(costs, 6).alias("vendor_and_logistics_costs"),
        F.round(other, 6).alias("other_costs"),
        F.round(inflow - costs - other, 6).alias("net_logistics_margin"),
    ]


def _ledger_sums(df: DataFrame) -> list[Column]:
    ledger = schema.LOGISTICS_INFLOW + schema.LOGISTICS_COSTS + schema.LOGISTICS_OTHER
    return [money_sum(o.amount(df, c)).alias(f"sum_{c}") for c in ledger]


def logistics_metrics(df: DataFrame) -> DataFrame:
    """Fee inflow, vendor and logistics costs, other costs and net margin.

    Planned and actual logistics cost are both subtracted; absent columns
    count as 0.
    """
    return df.agg(*_ledger_sums(df)).select(*logistics_columns())


def logistics_metrics_by(df: DataFrame, *keys: str, with_rows: bool = False) -> DataFrame:
    """The four logistics figures per group."""
    extra = [F.count(F.lit(1)).alias("rows")] if with_rows else []
    grouped = df.groupBy(*keys).agg(*extra, *_ledger_sums(df))
    return grouped.select(*keys, *(["rows"] if with_rows else []), *logistics_columns())


def risk_columns() -> list[Column]:
    denom = F.greatest(F.col("order_count"), F.lit(1))
    late_rate = F.col("late_rows") / denom
    return [
        (F.col("refund_rows") / denom).alias("refund_rate"),
        late_rate.alias("late_rate"),
        F.greatest(F.lit(0.0), 1 - late_rate).alias("on_time_rate"),
        F.col("order_count").alias("total_orders"),
    ]


def operational_risk(df: DataFrame) -> DataFrame:
    """Refund, late and on-time rates against distinct orders (rows over orders)."""
    h = df.agg(
        count_rows_where(o.refund_flag(df)).alias("refund_rows"),
        count_rows_where(o.late_flag(df)).alias("late_rows"),
        _distinct_orders(df).alias("order_count"),
    )
    return h.select(*risk_columns())


def operational_risk_by(df: DataFrame, *keys: str) -> DataFrame:
    h = df.groupBy(*keys).agg(
        count_rows_where(o.refund_flag(df)).alias("refund_rows"),
        count_rows_where(o.late_flag(df)).alias("late_rows"),
        _distinct_orders(df).alias("order_count"),
    )
    return h.select(*keys, *risk_columns())


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Top n rows by `order`, with a 1-based rank. The ordered limit runs as a
    per-partition top-n followed by a merge of n rows per partition."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def customer_concentration(df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Top customer names by revenue and each one's share of all revenue.

    Groups by the name, so namesakes merge and NULL forms one group. The share
    divides by the revenue of all rows, not of the top group. Empty when the
    table has no revenue column.
    """
    rev = o.revenue(df)
    if rev is None:
        warnings.warn("no revenue column: customer concentration is empty", stacklevel=2)
        return df.select(
            F.lit(None).cast("string").alias("customer"), F.lit(0.0).alias("revenue"),
            F.lit(0.0).alias("share"), F.lit(1).alias("rank")).limit(0)
    name = "customer" if "customer" in df.columns else o.require_customer_key(df)
    per = df.groupBy(F.col(name).alias("customer")).agg(money_sum(rev).alias("revenue"))
    # The grand total comes from the per-customer table (one row per name),
    # not from a second pass over the rows; both uses share one shuffle.
    total = per.agg(money_sum("revenue").alias("all_revenue"))
    top = ranked(per, [F.desc("revenue"), F.asc_nulls_last("customer")], top_n)
    return (top.crossJoin(F.broadcast(total))
            .select("customer", "revenue", safe_div("revenue", "all_revenue").alias("share"),
                    F.col("rank").cast("int").alias("rank")))


def customer_order_profile(df: DataFrame) -> DataFrame:
    """Per non-NULL customer ID: distinct orders, revenue and repeat band."""
    rev = o.revenue(df)
    key = "customer_id" if "customer_id" in df.columns else o.require_customer_key(df)
    per = (df.where(F.col(key).isNotNull())
             .groupBy(F.col(key).alias("customer_id"))
             .agg(_distinct_orders(df).alias("orders"),
                  (money_sum(rev) if rev is not None else F.lit(0.0)).alias("revenue")))
    segment, _ = o.repeat_band(F.col("orders"))
    return per.select("customer_id", "orders", "revenue", segment.alias("segment"))


def repeat_behavior(df: DataFrame) -> DataFrame:
    """Customers and revenue per repeat band, all five bands in band order.

    Empty when the table has no revenue column."""
    profile = customer_order_profile(df)
    if o.revenue(df) is None:
        warnings.warn("no revenue column: repeat behaviour is empty", stacklevel=2)
        return profile.select("segment", F.lit(0).cast("long").alias("customers"), "revenue",
                              F.lit(0).alias("segment_order")).limit(0)
    per = profile.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), money_sum("revenue").alias("revenue"))
    bands = o.band_table(df.sparkSession, o.REPEAT_BANDS)
    return (bands.join(F.broadcast(per), "segment", "left")
            .select("segment",
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    "segment_order"))


def retention_summary(df: DataFrame) -> DataFrame:
    """Customers who bought once versus those who came back.

    Empty when the table has no revenue column, since the repeat bands it
    summarises are then empty."""
    profile = customer_order_profile(df)
    s = profile.agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_rows_where(F.col("segment") == "1").alias("one_time_customers"))
    denom = F.greatest(F.col("total_customers"), F.lit(1))
    summary = s.select(
        F.col("total_customers").cast("long"),
        F.col("one_time_customers"),
        (F.col("total_customers") - F.col("one_time_customers")).alias("repeat_customers"),
        (F.col("one_time_customers") / denom).alias("one_time_share"),
        ((F.col("total_customers") - F.col("one_time_customers")) / denom).alias("repeat_share"),
    )
    return summary.limit(0) if o.revenue(df) is None else summary


def vendor_totals(df: DataFrame) -> DataFrame:
    """Per vendor group (NULL a group): distinct orders, revenue, margin,
    late rows and margin ratio.

    Without a revenue column the count of order numbers stands in for it,
    and likewise for margin; that is a questionable stand-in, so it comes
    with a warning.
    """
    rev, mar = o.revenue(df), o.margin(df)
    order_count = F.count(_order_key(df))
    if rev is None or mar is None:
        warnings.warn("revenue or margin column absent: vendor figures count order numbers instead",
                      stacklevel=2)
    per = df.groupBy(_vendor(df).alias("vendor")).agg(
        _distinct_orders(df).alias("orders"),
        (money_sum(rev) if rev is not None else order_count.cast("double")).alias("revenue"),
        (money_sum(mar) if mar is not None else order_count.cast("double")).alias("margin"),
        count_rows_where(o.late_flag(df)).alias("late_deliveries"),
    )
    ratio = safe_div("margin", "revenue") if rev is not None and mar is not None else F.lit(0.0)
    return per.withColumn("margin_pct", ratio)


def vendor_performance(df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The top vendors by revenue, then orders; ties by name, NULL last."""
    order = [F.desc("revenue"), F.desc("orders"), F.asc_nulls_last("vendor")]
    top = ranked(vendor_totals(df), order, top_n)
    return top.select("vendor", "orders", "revenue", "margin", "late_deliveries", "margin_pct",
                      F.col("rank").cast("int"))


def low_margin_vendors(df: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Every vendor group, not only the top ten, with margin ratio below the threshold."""
    return (vendor_totals(df).where(F.col("margin_pct") < threshold)
            .select("vendor", "orders", "revenue", "margin", "margin_pct"))


def with_size_band(df: DataFrame) -> DataFrame:
    rev = o.revenue(df)
    if rev is None:
        raise ValueError("the order table has no revenue column")
    segment, order = o.size_band(rev)
    return df.withColumns({"segment": segment, "segment_order": order})


def order_size_segments(df: DataFrame) -> DataFrame:
    """Orders, revenue and margin ratio per order-size band, all six bands.

    Each row is banded by its own revenue, so an order whose lines fall in two
    bands counts in both. Without a margin column revenue stands in for it
    (every ratio is then 1), with a warning.
    """
    rev = o.revenue(df)
    bands = o.band_table(df.sparkSession, o.SIZE_BANDS)
    if rev is None:
        warnings.warn("no revenue column: order size segments are empty", stacklevel=2)
        return bands.select("segment", F.lit(0).cast("long").alias("orders"), F.lit(0.0).alias("revenue"),
                            F.lit(0.0).alias("margin_pct"), "segment_order").limit(0)
    mar = o.margin(df)
    if mar is None:
        warnings.warn("no margin column: revenue stands in for margin", stacklevel=2)
        mar = rev
    banded = with_size_band(df)
    per = banded.groupBy("segment").agg(
        _distinct_orders(df).alias("orders"),
        money_sum(rev).alias("revenue"),
        money_sum(mar).alias("margin"))
    return (bands.join(F.broadcast(per), "segment", "left")
            .select("segment",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce(safe_div("margin", "revenue"), F.lit(0.0)).alias("margin_pct"),
                    "segment_order"))
