"""Reference SQL for some jobs, written for DuckDB over the landed tables.

Each file states what one job returns, independently of the Spark code, so
tests can compare the two.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


NAMES = (
    "overall_metrics", "vendor_performance", "logistics_metrics", "operational_risk", "customer_concentration",
    "late_flag", "coerce_numerics", "resolve_measures", "refund_flag", "order_size_band", "customer_order_profile",
    "repeat_behavior", "retention_summary", "order_size_segments", "low_margin_vendors",
    "logistics_metrics_by_vendor", "logistics_cost_variance", "refund_by_type", "late_reason_breakdown",
    "metrics_by_file", "churn_signal_customers", "double_landed_rows", "customer_key_conflicts",
    "vendor_name_variants", "top_late_deliveries", "approx_top_customers", "coerce_timestamps",
    "monthly_metrics", "weekly_operational_risk", "weekly_vendor_scorecard", "corporate_account_activity",
    "delivery_fee_by_hour", "one_time_customers", "landed_export_refresh", "repeated_order_lines",
    "coercion_audit", "incremental_export_load", "streaming_vendor_totals", "concentration_alert",
    "retention_alert", "vendor_margin_alert", "logistics_alert", "operational_alerts", "all_alerts",
    "best_margin_segment", "strategic_outlook", "conform_headers", "export_layout_check",
    "backfill_order_number", "backfill_customer", "backfill_vendor", "prepare_orders", "executive_report",
    "dish_bundles", "logistics_cost_outliers", "customer_cohort_retention", "upload_corrections", "current_dashboard",
    "return_after_bad_order",
)

# Jobs whose result another job's SQL already states.
SAME_AS = {
    "streaming_operational_risk": "operational_risk",
    "streaming_overall_metrics": "overall_metrics",
}
