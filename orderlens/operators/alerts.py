"""Decision rules over the analyses: alerts, best segment and the outlook.

Every threshold is strict and applies to unrounded values. Alerts are rows
(rule, severity, title, value), so a feed of them is a union of DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators import metrics as m

CONCENTRATION_SHARE = 0.10
ONE_TIME_SHARE = 0.60
VENDOR_MARGIN = 0.005
REFUND_DANGER, REFUND_WARNING = 0.10, 0.05
LATE_DANGER, LATE_WARNING = 0.20, 0.10

# Texts of the four critical risks, in reporting order, and the all-clear text.
RISK_TEXTS = (
    "High revenue concentration on 1–2 customers",
    "Refunds are elevated (churn + cost)",
    "Lateness harms repeat rate",
    "Negative logistics unit economics",
)
NO_RISK_TEXT = "No critical red flags detected from available columns (still validate definitions)."

ALERT_COLUMNS = ("rule", "severity", "title", "value")


def _alert(rule: str, fired: Column, danger: tuple[str, str], ok: tuple[str, str], value: Column) -> list[Column]:
    return [
        F.lit(rule).alias("rule"),
        F.when(fired, F.lit(danger[0])).otherwise(F.lit(ok[0])).alias("severity"),
        F.when(fired, F.lit(danger[1])).otherwise(F.lit(ok[1])).alias("title"),
        value.cast("double").alias("value"),
    ]


def concentration_alert(concentration: DataFrame, threshold: float = CONCENTRATION_SHARE) -> DataFrame:
    """'danger' naming the top customers whose share exceeds the threshold.

    No row when the concentration table is empty. A NULL name is written 'nan'.
    """
    over = F.col("share") > threshold
    s = concentration.agg(
        F.max("share").alias("max_share"),
        F.max(over.cast("int")).alias("any_over"),
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.when(over, F.struct(
            F.col("rank"), F.coalesce(F.col("customer"), F.lit("nan")).alias("name"))))).alias("named"),
    )
    fired = F.col("any_over") == 1
    return s.where(F.col("n") > 0).select(
        *_alert("concentration", fired, ("danger", "Concentration risk"),
                ("success", "Healthy concentration"), F.col("max_share")),
        F.array_join(F.transform("named", lambda x: x["name"]), ", ").alias("customers"),
    )


def retention_alert(retention: DataFrame, threshold: float = ONE_TIME_SHARE) -> DataFrame:
    fired = F.col("one_time_share") > threshold
    return retention.select(*_alert("retention", fired, ("warning", "Retention looks fragile"),
                                    ("success", "Retention baseline is decent"), F.col("one_time_share")))


def vendor_margin_alert(vendors: DataFrame, threshold: float = VENDOR_MARGIN) -> DataFrame:
    """Counts low-margin vendors within the ranked table; no row when it is empty."""
    s = vendors.agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(F.col("margin_pct") < threshold, F.lit(1))).alias("low"))
    fired = F.col("low") > 0
    return s.where(F.col("n") > 0).select(*_alert(
        "vendor_margin", fired, ("danger", "Low/zero margin vendors"), ("success", "Margins acceptable"),
        F.col("low")))


def logistics_alert(logistics: DataFrame) -> DataFrame:
    fired = F.col("net_logistics_margin") < 0
    return logistics.select(*_alert("logistics", fired, ("danger", "Crisis: logistics margin is negative"),
                                    ("success", "Logistics margin positive"), F.col("net_logistics_margin")))


def _graded(rule: str, value: Column, danger: float, warning: float, titles: tuple[str, str, str]) -> list[Column]:
    severity = (F.when(value > danger, F.lit("danger")).when(value > warning, F.lit("warning"))
                .otherwise(F.lit("success")))
    title = (F.when(value > danger, F.lit(titles[0])).when(value > warning, F.lit(titles[1]))
             .otherwise(F.lit(titles[2])))
    return [F.lit(rule).alias("rule"), severity.alias("severity"), title.alias("title"),
            value.cast("double").alias("value")]


def operational_alerts(risk: DataFrame) -> DataFrame:
    """Refund rate and late rate graded danger, warning or success."""
    refund = risk.select(*_graded("refund_rate", F.col("refund_rate"), REFUND_DANGER, REFUND_WARNING,
                                  ("Refunds too high", "Refunds elevated", "Refunds under control")))
    late = risk.select(*_graded("late_rate", F.col("late_rate"), LATE_DANGER, LATE_WARNING,
                                ("Lateness too high", "Lateness elevated", "Delivery performance acceptable")))
    return refund.unionByName(late)


def best_margin_segment(segments: DataFrame) -> DataFrame:
    """The size band with the highest margin ratio; ties to the lower band."""
    return segments.orderBy(F.desc("margin_pct"), F.asc("segment_order")).limit(1).select("segment", "margin_pct")


def all_alerts(orders: DataFrame) -> DataFrame:
    """Every alert over one order table, one row per rule that has a source.

    The logistics and risk alerts read one shared global aggregate, so the
    feed costs four aggregations of the rows, not five.
    """
    headline = m.headline_aggregate(orders)
    parts = [
        concentration_alert(m.customer_concentration(orders)).select(*ALERT_COLUMNS),
        retention_alert(m.retention_summary(orders)),
        vendor_margin_alert(m.vendor_performance(orders)),
        logistics_alert(headline.select(*m.logistics_columns())),
        operational_alerts(headline.select(*m.risk_columns())),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outlook_from(headline: DataFrame, concentration: DataFrame) -> DataFrame:
    """The four critical risks and the 90-day impact estimate.

    impact = 0.25 x max(-net logistics margin, 0) + 0.01 x revenue
    + 0.005 x revenue, whatever period the data spans.
    """
    conc = concentration.agg(F.coalesce(F.max((F.col("share") > CONCENTRATION_SHARE).cast("int")),
                                        F.lit(0)).alias("conc"))
    figures = headline.select(
        *[c for c in m.logistics_columns()], *m.risk_columns(), F.col("sum_revenue").alias("total_revenue"))
    flags = figures.crossJoin(F.broadcast(conc)).select(
        (F.col("conc") == 1).alias("concentration_risk"),
        (F.col("refund_rate") > REFUND_WARNING).alias("refund_risk"),
        (F.col("late_rate") > LATE_WARNING).alias("lateness_risk"),
        (F.col("net_logistics_margin") < 0).alias("logistics_risk"),
        "net_logistics_margin", "total_revenue")
    flag_names = ("concentration_risk", "refund_risk", "lateness_risk", "logistics_risk")
    fired = F.concat_ws("; ", *[F.when(F.col(f), F.lit(t)) for f, t in zip(flag_names, RISK_TEXTS)])
    impact = (0.25 * F.greatest(-F.col("net_logistics_margin"), F.lit(0.0))
              + 0.01 * F.col("total_revenue") + 0.005 * F.col("total_revenue"))
    return flags.select(
        *flag_names,
        F.when(fired == "", F.lit(NO_RISK_TEXT)).otherwise(fired).alias("critical_risks"),
        impact.alias("impact_90d"))


def strategic_outlook(orders: DataFrame) -> DataFrame:
    return outlook_from(m.headline_aggregate(orders), m.customer_concentration(orders))
