"""Order lines whose logistics cost strays far from plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import amount_or_null
from orderlens.operators.orders import distinct_rows
from orderlens.operators.quantiles import exact_quantiles

#: How many interquartile ranges beyond the quartiles are still usual.
REACH = 1.5
#: Amounts are in cents; anything below this is an error of floating-point arithmetic.
TOLERANCE = 0.0001


def logistics_cost_outliers(rows: DataFrame) -> DataFrame:
    """Sheet rows whose actual less planned cost is unusual for their vendor.

    Only rows with both costs take part; an unusable cell is not a cost of 0. Usual
    is what lies within 1.5 interquartile ranges of the vendor's quartiles; rows
    without a vendor are compared with each other.
    """
    planned, actual = amount_or_null("smartlogistics_cost"), amount_or_null("act_smartlogistics_cost")
    lines = (distinct_rows(rows.select("file_id", "source_row", "order_number", "vendor", planned.alias("planned_cost"), actual.alias("actual_cost")))
             .where("planned_cost is not null and actual_cost is not null")
             .withColumn("variance", F.col("actual_cost") - F.col("planned_cost")))
    quartiles = exact_quantiles(lines.select("vendor", "variance"), "vendor", "variance", {"q1": 0.25, "q3": 0.75})
    spread = F.col("q3") - F.col("q1")
    limits = quartiles.select(F.col("vendor").alias("of"), (F.col("q1") - REACH * spread).alias("lower_limit"), (F.col("q3") + REACH * spread).alias("upper_limit"))
    unusual = (F.col("variance") < F.col("lower_limit") - TOLERANCE) | (F.col("variance") > F.col("upper_limit") + TOLERANCE)
    return (lines.join(limits, F.col("vendor").eqNullSafe(F.col("of"))).where(unusual)
            .select("file_id", "source_row", "order_number", "vendor", "planned_cost", "actual_cost",
                    *[F.round(c, 6).alias(c) for c in ("variance", "lower_limit", "upper_limit")]))
