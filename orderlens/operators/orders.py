"""Typed order rows and the per-row facts every analysis reads.

`clean_order_lines` coerces whichever amount and timestamp columns a table
carries; the helpers below bind revenue, margin and logistics margin by
column presence and derive the late, refund and size-band attributes. All of
it is plain column projection: Catalyst prunes what a query does not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schema
from orderlens.functions import has_text, parse_amount, parse_timestamp, stripped_lower

ROW_KEY = ("file_id", "source_row")
# Sheet rows that one block of a file holds at the most; a write by file makes one output file a block.
ROWS_PER_BLOCK = 1_000_000

# Order-size bands by a row's revenue, lower edge included: (label, lower edge).
SIZE_BANDS: tuple[tuple[str, float | None], ...] = (
    ("<50", None), ("50-150", 50.0), ("150-300", 150.0),
    ("300-500", 300.0), ("500-1000", 500.0), ("1000+", 1000.0),
)

# Repeat-purchase bands by a customer's distinct orders, upper edge included.
REPEAT_BANDS: tuple[tuple[str, int | None], ...] = (
    ("1", 1), ("2-5", 5), ("6-10", 10), ("11-20", 20), ("21+", None),
)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Coerce the amount and timestamp columns a table carries.

    Amount text becomes a double, 0 when blank or unparseable; numeric input
    columns keep their value with NULL, NaN and infinity becoming 0.
    Timestamp text becomes TIMESTAMP_NTZ or NULL. Other columns are unchanged,
    and no row is added, dropped or merged.
    """
    types = dict(raw.dtypes)
    changes: dict[str, Column] = {}
    for name in raw.columns:
        if name in schema.NUMERIC_COLUMNS:
            if types[name] == "string":
                changes[name] = parse_amount(name)
            else:
                v = F.col(name).cast("double")
                changes[name] = F.when(F.abs(v) < F.lit(float("inf")), v).otherwise(F.lit(0.0))
        elif name in schema.TIMESTAMP_COLUMNS:
            if types[name] == "string":
                changes[name] = parse_timestamp(name)
            elif types[name] != "timestamp_ntz":
                changes[name] = F.col(name).cast("timestamp_ntz")
    return raw.withColumns(changes) if changes else raw


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per sheet row.

    Landed copies of a sheet row are identical in every column, so a
    full-row distinct keeps exactly one row per (file_id, source_row). It
    runs as a hash aggregate that combines map-side, so a row landed many
    times costs one shuffled record per task.
    """
    return df.distinct()


def row_block(row: str = "source_row") -> Column:
    """The block of its file that a sheet row belongs to."""
    return F.floor(F.col(row) / ROWS_PER_BLOCK)


def distinct_rows_by_file(df: DataFrame, key: tuple[str, str] = ROW_KEY) -> DataFrame:
    """One row per sheet row, as `distinct_rows`, with each block of a file in
    one task; the column `row_block` tells the block.

    The one shuffle serves the distinct, the numbering of rows and a write
    partitioned by file, which gets one output file per block. Dealt in any
    other way, every task would write into the folder of every file.
    """
    file_key, row_key = key
    return df.withColumn("row_block", row_block(row_key)).repartition(file_key, "row_block").distinct()


def first_present(df: DataFrame, candidates: tuple[str, ...]) -> str | None:
    for c in candidates:
        if c in df.columns:
            return c
    return None


def revenue(df: DataFrame) -> Column | None:
    """REV: the first of total_revenue, gross_revenue, total, gmv that exists."""
    c = first_present(df, schema.REVENUE_CANDIDATES)
    return None if c is None else F.col(c)


def margin(df: DataFrame) -> Column | None:
    """MAR: the first of margin, gm1, gm2 that exists."""
    c = first_present(df, schema.MARGIN_CANDIDATES)
    return None if c is None else F.col(c)


def logistics_margin(df: DataFrame) -> Column:
    """LOGM: the reported smart_logistics_margin, or 0 when absent."""
    if schema.LOGISTICS_MARGIN_COLUMN in df.columns:
        return F.col(schema.LOGISTICS_MARGIN_COLUMN)
    return F.lit(0.0)


def amount(df: DataFrame, name: str) -> Column:
    """A coerced amount column, or 0 when the table lacks it."""
    return F.col(name) if name in df.columns else F.lit(0.0)


def late_flag(df: DataFrame) -> Column:
    """True when the stripped, lowercased delivery status is 'red', or the late
    reason or remarks has text ('0', '-', 'NO' count; blank and 'nan' do not)."""
    conds = []
    if "delivery_status" in df.columns:
        conds.append(F.coalesce(stripped_lower("delivery_status") == "red", F.lit(False)))
    for name in ("late_reason", "late_remarks"):
        if name in df.columns:
            conds.append(has_text(name))
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def refund_flag(df: DataFrame) -> Column:
    """True when refund_amount > 0; only without that column, when refund_type
    has text; otherwise false. A column `is_refund` says so already."""
    if "is_refund" in df.columns:
        return F.col("is_refund")
    if "refund_amount" in df.columns:
        return F.coalesce(F.col("refund_amount") > 0, F.lit(False))
    if "refund_type" in df.columns:
        return has_text("refund_type")
    return F.lit(False)


def size_band(rev: Column) -> tuple[Column, Column]:
    """(segment, segment_order) of a revenue value; lower edges included."""
    label = order = None
    for i, (name, lower) in reversed(list(enumerate(SIZE_BANDS, start=1))):
        if lower is None:
            label = label.otherwise(F.lit(name))
            order = order.otherwise(F.lit(i))
        elif label is None:
            label = F.when(rev >= lower, F.lit(name))
            order = F.when(rev >= lower, F.lit(i))
        else:
            label = label.when(rev >= lower, F.lit(name))
            order = order.when(rev >= lower, F.lit(i))
    return label, order


def repeat_band(orders: Column) -> tuple[Column, Column]:
    """(segment, segment_order) of a customer's distinct order count; upper
    edges included, so 0 and 1 order both give '1'."""
    label = order = None
    for i, (name, upper) in enumerate(REPEAT_BANDS, start=1):
        if upper is None:
            label = label.otherwise(F.lit(name))
            order = order.otherwise(F.lit(i))
        elif label is None:
            label = F.when(orders <= upper, F.lit(name))
            order = F.when(orders <= upper, F.lit(i))
        else:
            label = label.when(orders <= upper, F.lit(name))
            order = order.when(orders <= upper, F.lit(i))
    return label, order


def band_table(spark: SparkSession, bands: tuple[tuple[str, object], ...]) -> DataFrame:
    """A tiny fixed table of band labels and their order, for zero-filling."""
    rows = [(name, i) for i, (name, _) in enumerate(bands, start=1)]
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("segment", T.StringType(), False),
        T.StructField("segment_order", T.IntegerType(), False),
    ]))


def week_start(ts: Column) -> Column:
    """The Monday on or before a timestamp's date; NULL stays NULL."""
    d = ts.cast("date")
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def require_customer_key(df: DataFrame) -> str:
    """The customer key column; the name stands in when the ID is absent."""
    for name in ("customer_id", "customer"):
        if name in df.columns:
            return name
    raise ValueError("the order table has neither customer_id nor customer")
