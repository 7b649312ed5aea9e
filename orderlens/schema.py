"""Column catalogue of the order export.

Every analysis binds its inputs by canonical column name; these lists say
which names exist, which of them are amounts and which measure wins when
several candidates are present.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 43 text columns of a landed export row, in export order.
TEXT_COLUMNS: tuple[str, ...] = (
    "order_number", "created_at", "menu_date", "customer_id", "customer",
    "customer_email", "customer_mobile", "corporate_id", "company", "vendor",
    "outlet", "channel", "order_type", "status", "paid_status", "delivery_type",
    "items", "promo", "delivery_status", "late_reason", "late_remarks",
    "refund_type", "total_revenue", "gross_revenue", "gmv", "margin",
    "smart_logistics_margin", "refund_amount", "delivery_fee",
    "markup_delivery_fee", "total_fm_charges", "service_charges", "extra_fee",
    "vendor_delivery_fee", "smartlogistics_cost", "act_smartlogistics_cost",
    "payment_gateway_fee", "customer_care_fee", "penalty_amount", "discount",
    "tips", "commission_pct", "feedback_suggestion",
)

# The 20 amount columns carried by a landed export row.
AMOUNT_COLUMNS: tuple[str, ...] = (
    "total_revenue", "gross_revenue", "gmv", "margin", "smart_logistics_margin",
    "refund_amount", "delivery_fee", "markup_delivery_fee", "total_fm_charges",
    "service_charges", "extra_fee", "vendor_delivery_fee", "smartlogistics_cost",
    "act_smartlogistics_cost", "payment_gateway_fee", "customer_care_fee",
    "penalty_amount", "discount", "tips", "commission_pct",
)

# Every canonical column that is coerced to a number when present: the 41
# money and percentage columns of the export format, plus the two spare
# margin columns that may stand in for `margin`.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "selling_cost", "smart_discount", "offer_discount", "discount",
    "sst_to_client", "delivery_fee", "markup_delivery_fee",
    "vendor_delivery_fee", "tips", "service_charges", "extra_fee",
    "loyalty_to_client", "loyalty_redeemed", "total", "paid", "due", "gmv",
    "total_fm_charges", "allowance", "restaurant_price", "sst_to_vendor",
    "total_revenue", "commission_value", "commission_pct", "taxable_amount",
    "commission_sst", "smartlogistics_cost", "act_smartlogistics_cost",
    "loyalty_to_vendor", "loyalty_pct", "cogs", "refund_amount_customer_due",
    "refund_amount", "penalty_amount", "customer_care_fee",
    "payment_gateway_fee", "margin", "smart_logistics_margin", "markup",
    "gross_revenue", "tax_pct", "gm1", "gm2",
)

TIMESTAMP_COLUMNS: tuple[str, ...] = ("created_at", "menu_date")

# Measure candidates, in priority order. Binding is per table: the first
# candidate that exists as a column wins, whatever its values.
REVENUE_CANDIDATES: tuple[str, ...] = ("total_revenue", "gross_revenue", "total", "gmv")
MARGIN_CANDIDATES: tuple[str, ...] = ("margin", "gm1", "gm2")
LOGISTICS_MARGIN_COLUMN = "smart_logistics_margin"

# Columns whose absence from a file's header row is reported as a warning.
IMPORTANT_COLUMNS: tuple[str, ...] = (
    "total_revenue", "margin", "smart_logistics_margin", "refund_amount", "delivery_status",
)

# Logistics ledger: fee inflow, vendor and logistics costs, other costs.
LOGISTICS_INFLOW: tuple[str, ...] = (
    "delivery_fee", "markup_delivery_fee", "total_fm_charges", "service_charges", "extra_fee",
)
LOGISTICS_COSTS: tuple[str, ...] = (
    "vendor_delivery_fee", "smartlogistics_cost", "act_smartlogistics_cost",
)
LOGISTICS_OTHER: tuple[str, ...] = (
    "payment_gateway_fee", "customer_care_fee", "penalty_amount",
)


def clean_order_schema(key_fields: list[T.StructField]) -> T.StructType:
    """Schema of the clean order table: keys, then the 43 export columns typed."""
    fields = list(key_fields)
    for name in TEXT_COLUMNS:
        if name in AMOUNT_COLUMNS:
            fields.append(T.StructField(name, T.DoubleType(), False))
        elif name in TIMESTAMP_COLUMNS:
            fields.append(T.StructField(name, T.TimestampNTZType(), True))
        else:
            fields.append(T.StructField(name, T.StringType(), True))
    return T.StructType(fields)
