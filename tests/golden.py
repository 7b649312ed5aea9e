"""An eight-row order table worked by hand.

It covers a two-row order, two IDs sharing one name, NULL keys, every
order-size band edge, negative revenue and a zero denominator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = [
    ("O1", "C1", "Acme", "V1", 40, 4, 0, "green", None, None),
    ("O2", "C1", "Acme", "V1", 50, 10, 5, " RED ", None, None),
    ("O2", "C1", "Acme", "V2", 150, 0, 5, "green", "traffic", None),
    ("O3", "C2", "Acme", "V2", 300, 1, 0, "green", " ", None),
    ("O4", "C3", "Birch", "V3", 500, 50, 0, "amber", "nan", None),
    ("O5", "C4", "Cedar", None, 1000, 100, 0, None, None, "-"),
    ("O6", None, None, "V3", -40, -5, -2, "green", None, None),
    (None, "C5", "Dune", "V1", 0, 0, 0, "green", None, None),
]
SCHEMA = ("order_number string, customer_id string, customer string, vendor string, total_revenue double, "
          "margin double, refund_amount double, delivery_status string, late_reason string, late_remarks string")


def golden(spark: SparkSession, rows=None) -> DataFrame:
    data = [tuple(float(x) if isinstance(x, int) else x for x in r) + (i + 2,)
            for i, r in enumerate(rows if rows is not None else ROWS)]
    df = spark.createDataFrame(data, SCHEMA + ", source_row int")
    return df.withColumns({
        "smart_logistics_margin": F.lit(1.0), "delivery_fee": F.lit(5.0), "smartlogistics_cost": F.lit(4.0),
        "act_smartlogistics_cost": F.lit(3.0), "payment_gateway_fee": F.lit(1.0),
        "file_id": F.lit(1).cast("long"),
    })
