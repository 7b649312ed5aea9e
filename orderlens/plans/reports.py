"""Jobs for breakdowns, data-quality checks and customer lists over landed exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.operators import breakdowns, bundles, customers, outliers, quality
from orderlens.operators.orders import clean_order_lines, distinct_rows
from orderlens.plans.analyses import order_lines
from orderlens.session import fresh_job_dir
from orderlens.sources import order_export


def metrics_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The overall figures for each export file on its own."""
    return breakdowns.metrics_by_file(order_lines(spark, folder))


def monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The overall figures per calendar month of order creation."""
    return breakdowns.monthly_metrics(order_lines(spark, folder))


def weekly_operational_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Refund, late and on-time rates per week of order creation."""
    return breakdowns.weekly_operational_risk(order_lines(spark, folder))


def weekly_vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and week: orders, revenue, margin ratio, late and refunded rows."""
    return breakdowns.weekly_vendor_scorecard(order_lines(spark, folder))


def late_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows and their revenue per vendor and normalised late reason."""
    return breakdowns.late_reason_breakdown(order_lines(spark, folder))


def top_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty late sheet rows with the most revenue, for a root-cause audit."""
    raw = order_export(spark, folder)
    needed = ["file_id", "source_row", "order_number", "vendor", "delivery_status", "late_reason", "late_remarks",
              *[c for c in schema.REVENUE_CANDIDATES if c in raw.columns]]
    return breakdowns.top_late_deliveries(clean_order_lines(distinct_rows(raw.select(*needed))))


def logistics_cost_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Planned versus actual logistics cost per vendor."""
    return breakdowns.logistics_cost_variance(order_lines(spark, folder))


def logistics_metrics_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Logistics inflow, costs and net margin per vendor."""
    return breakdowns.logistics_metrics_by_vendor(order_lines(spark, folder))


def delivery_fee_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Logistics figures per hour of day of order creation, to re-price peak hours."""
    return breakdowns.delivery_fee_by_hour(order_lines(spark, folder))


def refund_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, refunded rows and refunded amount per normalised refund type."""
    return breakdowns.refund_by_type(order_lines(spark, folder))


def double_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows landed more than once, with their copy count."""
    return quality.double_landed_rows(order_export(spark, folder))


def repeated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines exported twice within one file at different sheet rows."""
    return quality.repeated_order_lines(order_export(spark, folder))


def coercion_audit_job(spark: SparkSession, folder: str, clean_table: str) -> DataFrame:
    """Write the audit table next to the clean table (`<clean_table>_coercion_audit`)."""
    target = clean_table.rstrip("/") + "_coercion_audit"
    quality.coercion_audit(order_export(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit, written beside a clean-table location in a fresh job folder."""
    run = fresh_job_dir(spark, "coercion_audit")
    return coercion_audit_job(spark, folder, os.path.join(run, "clean"))


def customer_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer IDs with several names and names shared by several IDs."""
    return quality.customer_key_conflicts(order_export(spark, folder))


def vendor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor names that differ only in case or whitespace."""
    return quality.vendor_name_variants(order_export(spark, folder))


def churn_signal_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with both a refunded and a late row, for proactive care."""
    return customers.churn_signal_customers(order_lines(spark, folder))


def one_time_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One-order customers with their order, last order time and revenue."""
    return customers.one_time_customers(order_lines(spark, folder))


def corporate_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per corporate account: orders, revenue and the weeks it ordered in."""
    return customers.corporate_account_activity(order_lines(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's new customers, followed through the later months."""
    return customers.customer_cohort_retention(clean_order_lines(order_export(spark, folder).select("customer_id", "created_at")))


def dish_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of dishes that at least one in a thousand orders hold together."""
    return bundles.dish_bundles(order_export(spark, folder))


def logistics_cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose logistics cost strays from plan more than is usual for the vendor."""
    return outliers.logistics_cost_outliers(order_export(spark, folder))
