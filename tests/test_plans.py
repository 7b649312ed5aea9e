"""Physical plan checks: native expressions only, pruned and filtered scans."""

import contextlib
import io
import os

import pytest

from orderlens.plans import analyses, cleaning, extended, reports

BATCH_JOBS = [
    analyses.overall_metrics, analyses.customer_concentration, analyses.customer_order_profile,
    analyses.repeat_behavior, analyses.retention_summary, analyses.vendor_performance,
    analyses.low_margin_vendors, analyses.order_size_segments, analyses.logistics_metrics,
    analyses.operational_risk, analyses.all_alerts, analyses.strategic_outlook,
    cleaning.conform_headers, cleaning.coerce_numerics, cleaning.coerce_timestamps,
    cleaning.backfill_order_number, cleaning.late_flag, cleaning.clean_orders, cleaning.export_layout_check,
    reports.metrics_by_file, reports.weekly_vendor_scorecard, reports.repeated_order_lines,
    reports.coercion_audit, reports.top_late_deliveries, reports.customer_key_conflicts,
    extended.approx_overall_counts, extended.order_value_quantiles,
]
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.01")))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(analyses.vendor_performance(spark, os.path.join(data_dir, "sf0.01")))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "items" not in read_schema and "customer_email" not in read_schema
    assert "vendor" in read_schema and "total_revenue" in read_schema


def test_filters_reach_the_scan(spark, data_dir):
    text = plan_text(analyses.customer_order_profile(spark, os.path.join(data_dir, "sf0.01")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("IsNotNull(customer_id)" in line for line in pushed)
