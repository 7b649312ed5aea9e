"""The dashboard of current uploads and the record of corrections, on tables worked by hand."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.plans import cleaning, extended, models, streams, uploads

FULL = ["Order No.", "CustomerID", "Customer", "Vendors", "Total Revenue", "Margin", "Refund Amount", "Delivery Status"]
GROSS = ["Order No.", "CustomerID", "Customer", "Vendors", "Gross Revenue", "Margin", "Refund Type"]
ALIASES = [("Order No.", "order_number"), ("CustomerID", "customer_id"), ("Vendors", "vendor"), ("Total Revenue", "total_revenue"),
           ("Gross Revenue", "gross_revenue"), ("Refund Amount", "refund_amount"), ("Refund Type", "refund_type"), ("Delivery Status", "delivery_status")]

# file 1 is corrected by 2, which is corrected by 3; 4 has another layout and is the only upload of its name;
# 5 and 6 are an export and its correction, which has no rows; 7 has an empty header row.
FILES = [(1, "a.xlsx", 1, FULL), (2, "a.xlsx", 2, FULL), (3, "a.xlsx", 2, FULL), (4, "b.xlsx", 1, GROSS),
         (5, "c.xlsx", 1, FULL), (6, "c.xlsx", 9, FULL), (7, "d.xlsx", 1, [])]
ROWS = [
    (1, 2, dict(order_number="O1", customer_id="C1", customer="Ann", vendor="V", total_revenue="10", margin="1")),
    (1, 3, dict(order_number="O2", customer_id="C2", customer="Bo", vendor="V", total_revenue="20", margin="1")),
    (2, 2, dict(order_number="O1", customer_id="C1", customer="Ann", vendor="V", total_revenue="10", margin="1", refund_amount="4")),
    (2, 3, dict(order_number="O1", customer_id="C1", customer="Ann", vendor="V", total_revenue="0.001", margin="0")),
    (2, 4, dict(order_number=None, customer_id="C2", customer="Bo", vendor="V", total_revenue="5", margin="1")),
    (3, 2, dict(order_number="O1", customer_id="C1", customer="Ann", vendor="V", total_revenue="10", margin="1", refund_amount="4")),
    (3, 3, dict(order_number="O1", customer_id="C1", customer="Ann", vendor="V", total_revenue="0.002", margin="0")),
    (3, 4, dict(order_number="O3", customer_id="C2", customer="Bo", vendor="W", total_revenue="60", margin="6", delivery_status="Red")),
    # The total of this layout's file is no revenue column of it, and its refunds show in the type only.
    (4, 2, dict(order_number="O4", customer_id="C1", customer="Ann", vendor="W", total_revenue="999", gross_revenue="30", margin="3", refund_type="voucher")),
    (4, 2, dict(order_number="O4", customer_id="C1", customer="Ann", vendor="W", total_revenue="999", gross_revenue="30", margin="3", refund_type="voucher")),
    (5, 2, dict(order_number="O9", customer_id="C9", customer="Cy", vendor="X", total_revenue="7", margin="1", refund_amount="1")),
    (7, 5, dict(gmv="3")),
    (7, 9, dict(gmv="4")),
]


def tables(spark, folder, rows):
    texts = ", ".join(f"{c} string" for c in schema.TEXT_COLUMNS)
    data = [(f, r, *[cells.get(c) for c in schema.TEXT_COLUMNS]) for f, r, cells in rows]
    spark.createDataFrame(data, f"file_id long, source_row int, {texts}").write.parquet(os.path.join(folder, "order_export.parquet"))
    files = [(i, name, datetime(2025, 1, day), "ops", "Sheet1", headers) for i, name, day, headers in FILES]
    spark.createDataFrame(files, "file_id long, file_name string, uploaded_at timestamp, uploaded_by string, sheet_name string, headers array<string>") \
        .write.parquet(os.path.join(folder, "export_files.parquet"))
    spark.createDataFrame(ALIASES, "alias string, canonical string").write.parquet(os.path.join(folder, "header_aliases.parquet"))
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return tables(spark, str(tmp_path_factory.mktemp("uploads")), ROWS)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return tables(spark, str(tmp_path_factory.mktemp("no-rows")), [])


def test_corrections_compare_each_upload_with_the_one_before(spark, folder):
    found = {(r.file_id, r.previous_file_id, r.order_number): tuple(r)[3:] for r in uploads.upload_corrections(spark, folder).collect()}
    assert found == {
        (2, 1, "O1"): ("changed", 1, 2, 10.0, 10.001, 0.0, 4.0),
        (2, 1, "O2"): ("removed", 1, 0, 20.0, 0.0, 0.0, 0.0),
        (2, 1, None): ("added", 0, 1, 0.0, 5.0, 0.0, 0.0),
        (3, 2, None): ("removed", 1, 0, 5.0, 0.0, 0.0, 0.0),
        (3, 2, "O3"): ("added", 0, 1, 0.0, 60.0, 0.0, 0.0),
        (6, 5, "O9"): ("removed", 1, 0, 7.0, 0.0, 1.0, 0.0),
    }


def test_dashboard_binds_each_file_by_its_own_layout(spark, folder, scratch):
    with pytest.warns(UserWarning, match="current files lack total_revenue"):
        figures, alerts = uploads.current_dashboard_job(spark, folder, scratch)
    found = {(r.analysis, r.item, r.metric): r.value for r in figures.collect()}
    overall = {m: v for (a, _, m), v in found.items() if a == "overall_metrics"}
    # Current rows: three of file 3, one of file 4, two of file 7, whose empty header row binds no revenue.
    assert overall["total_revenue"] == pytest.approx(100.002) and overall["gross_margin"] == 10.0
    assert (overall["order_count"], overall["customer_count"], overall["vendor_count"]) == (5, 2, 3)
    assert found["customer_concentration", "Bo", "revenue"] == 60.0 and found["customer_concentration", "Ann", "rank"] == 2
    assert found["customer_concentration", None, "revenue"] == 0.0
    assert found["vendor_performance", "W", "revenue"] == 90.0 and found["vendor_performance", "W", "late_deliveries"] == 1
    assert found["vendor_performance", "Unknown", "orders"] == 2
    assert found["order_size_segments", "50-150", "orders"] == 1 and found["order_size_segments", "<50", "orders"] == 4
    assert found["repeat_behavior", "2-5", "customers"] == 1 and found["repeat_behavior", "1", "revenue"] == 60.0
    assert found["operational_risk", "", "refund_rate"] == 2 / 5 and found["operational_risk", "", "late_rate"] == 1 / 5
    assert {r.rule: r.severity for r in alerts.collect()}["refund_rate"] == "danger"


def test_files_with_an_empty_header_row_are_numbered_and_named(spark, folder):
    numbers = {r.source_row: (r.order_number, r.backfilled) for r in cleaning.backfill_order_number(spark, folder).where("file_id = 7").collect()}
    assert numbers == {5: ("1", True), 9: ("2", True)}
    assert {(r.vendor, r.backfilled) for r in cleaning.backfill_vendor(spark, folder).where("file_id = 7").collect()} == {("Unknown", True)}
    clean = {r.source_row: (r.order_number, r.vendor, r.customer_id, r.gmv) for r in cleaning.clean_orders(spark, folder).where("file_id = 7").collect()}
    assert clean == {5: ("1", "Unknown", None, 3.0), 9: ("2", "Unknown", None, 4.0)}
    check = cleaning.export_layout_check(spark, folder).where("file_id = 7").first()
    assert check.revenue_column is None and check.missing == ", ".join(schema.IMPORTANT_COLUMNS) and check.rows == 2


@pytest.mark.parametrize("job", [cleaning.prepare_orders, streams.incremental_export_load, extended.landed_export_refresh, models.late_delivery_model,
                                 models.refund_risk_model, models.weekly_revenue_forecast])
def test_jobs_without_landed_rows_return_none(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_dashboard_and_corrections_without_landed_rows(spark, no_rows):
    figures = uploads.current_dashboard(spark, no_rows)
    assert figures.where(F.col("value") != 0).where("metric not in ('segment_order', 'on_time_rate')").collect() == []
    assert uploads.upload_corrections(spark, no_rows).collect() == []


@pytest.fixture()
def all_partitions(spark):
    """Shuffles keep all their partitions, as those of large tables do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def files_per_folder(table):
    return {name: sum(f.endswith(".parquet") for f in os.listdir(os.path.join(table, name))) for name in os.listdir(table) if name.startswith("file_id=")}


def test_clean_table_has_one_output_file_per_export(spark, folder, scratch, all_partitions):
    cleaning.prepare_orders_job(spark, folder, scratch)
    assert files_per_folder(os.path.join(scratch, "clean")) == {f"file_id={i}": 1 for i in (1, 2, 3, 4, 5, 7)}


def test_landed_table_has_one_output_file_per_export(spark, folder, scratch, all_partitions):
    for _ in range(2):  # a second refresh adds nothing
        extended.landed_export_refresh_job(spark, folder, scratch)
        assert files_per_folder(os.path.join(scratch, "data")) == {f"file_id={i}": 1 for i in (3, 4, 7)}
