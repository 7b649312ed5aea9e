"""Jobs for the headline analyses, alerts and report over landed exports.

All of them read `order_export` as landed, every row included (a row landed
twice counts twice, since the figures describe the exports as landed), with amounts and dates
coerced and no key backfilled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import alerts, metrics, report
from orderlens.operators.orders import clean_order_lines
from orderlens.session import fresh_job_dir
from orderlens.sources import order_export


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed export row with coerced amounts and timestamps."""
    return clean_order_lines(order_export(spark, folder))


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, margin and logistics margin totals and ratios; distinct orders, customers, vendors."""
    return metrics.overall_metrics(order_lines(spark, folder))


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customer names with the most revenue and each one's share of all revenue."""
    return metrics.customer_concentration(order_lines(spark, folder))


def customer_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer ID: distinct orders, revenue and repeat-purchase band."""
    return metrics.customer_order_profile(order_lines(spark, folder))


def repeat_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue in each of the five repeat-purchase bands."""
    return metrics.repeat_behavior(order_lines(spark, folder))


def retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who bought once versus those who came back, with shares."""
    return metrics.retention_summary(order_lines(spark, folder))


def vendor_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vendors with the most revenue: orders, revenue, margin, late rows, margin ratio."""
    return metrics.vendor_performance(order_lines(spark, folder))


def low_margin_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor whose margin ratio is below half a percent."""
    return metrics.low_margin_vendors(order_lines(spark, folder))


def order_size_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and margin ratio in each of the six order-size bands."""
    return metrics.order_size_segments(order_lines(spark, folder))


def logistics_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fee inflow, vendor and logistics costs, other costs and net logistics margin."""
    return metrics.logistics_metrics(order_lines(spark, folder))


def operational_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Refund, late and on-time rates against distinct orders."""
    return metrics.operational_risk(order_lines(spark, folder))


def concentration_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Danger when a top-ten customer holds over a tenth of revenue, naming them."""
    return alerts.concentration_alert(customer_concentration(spark, folder))


def retention_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Warning when over sixty percent of customers bought only once."""
    return alerts.retention_alert(retention_summary(spark, folder))


def vendor_margin_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Danger when a top-ten vendor earns a margin ratio below half a percent."""
    return alerts.vendor_margin_alert(vendor_performance(spark, folder))


def best_margin_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The order-size band with the highest margin ratio."""
    return alerts.best_margin_segment(order_size_segments(spark, folder))


def logistics_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Danger when the net logistics margin is negative."""
    return alerts.logistics_alert(logistics_metrics(spark, folder))


def operational_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Refund and late rates graded danger, warning or success."""
    return alerts.operational_alerts(operational_risk(spark, folder))


def all_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One feed of the concentration, retention, vendor-margin, logistics, refund and lateness alerts."""
    return alerts.all_alerts(order_lines(spark, folder))


def strategic_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """The four critical risks and the rough 90-day impact estimate."""
    return alerts.strategic_outlook(order_lines(spark, folder))


def executive_report_job(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the report table (one row per figure) and return it as written."""
    report.executive_report(order_lines(spark, folder)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def executive_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report, written to a fresh folder under the checkpoint folder."""
    return executive_report_job(spark, folder, fresh_job_dir(spark, "executive_report"))
