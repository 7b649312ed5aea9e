"""The executive report: every headline figure with raw value and display text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import format_count, format_money, format_pct
from orderlens.operators import alerts as a
from orderlens.operators import metrics as m

SECTIONS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("overall", ("total_revenue", "avg_order", "gross_margin", "gross_margin_pct", "customer_count",
                 "vendor_count", "logistics_margin", "logistics_margin_pct", "order_count")),
    ("retention", ("total_customers", "one_time_customers", "repeat_customers", "one_time_share",
                   "repeat_share")),
    ("logistics", ("fees_inflow", "vendor_and_logistics_costs", "other_costs", "net_logistics_margin")),
    ("risk", ("refund_rate", "late_rate", "on_time_rate", "total_orders")),
    ("outlook", ("impact_90d",)),
)

COUNT_FIGURES = frozenset({"order_count", "customer_count", "vendor_count", "total_customers",
                           "one_time_customers", "repeat_customers", "total_orders"})
FRACTION_SUFFIXES = ("_pct", "_share", "_rate")


def executive_report(orders: DataFrame) -> DataFrame:
    """One row per figure: section, metric, value (double) and display text.

    The overall, logistics and risk figures come from one shared aggregate;
    retention from the per-customer profile; the outlook adds the top
    customers' concentration. The joins are between one-row tables.
    """
    headline = m.headline_aggregate(orders)
    wide = (headline.select(*m.overall_columns(), *m.logistics_columns(),
                            *[c for c in m.risk_columns() if True])
            .crossJoin(m.retention_summary(orders))
            .crossJoin(a.outlook_from(headline, m.customer_concentration(orders)).select("impact_90d")))
    pairs = []
    for section, names in SECTIONS:
        for i, name in enumerate(names):
            pairs.append(F.struct(F.lit(section).alias("section"), F.lit(name).alias("metric"),
                                  F.col(name).cast("double").alias("value"), F.lit(len(pairs)).alias("pos")))
    long = wide.select(F.explode(F.array(*pairs)).alias("f")).select("f.*")
    metric = F.col("metric")
    is_count = metric.isin(*COUNT_FIGURES)
    is_fraction = F.lit(False)
    for suffix in FRACTION_SUFFIXES:
        is_fraction = is_fraction | metric.endswith(suffix)
    display = (F.when(is_count, format_count("value"))
               .when(is_fraction, format_pct("value"))
               .otherwise(format_money("value")))
    return long.select("section", "metric", "value", display.alias("display"))
