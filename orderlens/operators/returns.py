"""Do customers come back: after a bad order, and within the next quarter."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import count_distinct_text, stripped_lower

#: An order is returned to when the next one follows within this many days.
RETURN_DAYS = 90
#: The model says who orders again within thirteen weeks.
HORIZON = timedelta(weeks=13)
#: Earlier quarters that the model learns from; four cover every season once.
QUARTERS = 4
#: The probability given to every customer when there is nothing to learn from.
UNKNOWN = 0.5

#: What the model knows of a customer.
PROFILE = ("active_days", "recent_days", "idle", "known")

KINDS = [(late, refunded) for late in (False, True) for refunded in (False, True)]


def customer_orders(history: DataFrame) -> DataFrame:
    """One row per order: customer, earliest line time, whether a line was late or refunded."""
    refunded = (F.col("refund_amount") > 0) & (F.col("refund_amount") < float("inf"))
    return (history.where(F.col("customer_id").isNotNull() & F.col("order_number").isNotNull())
            .groupBy("customer_id", "order_number")
            .agg(F.min("created_at").alias("time"), F.max(F.coalesce(stripped_lower("delivery_status") == "red", F.lit(False))).alias("late"),
                 F.max(F.coalesce(refunded, F.lit(False))).alias("refunded")))


def return_after_bad_order(history: DataFrame) -> DataFrame:
    """How many orders are followed by another within 90 days, by first order, lateness and refund.

    Orders of a customer at the same time are counted together, so the next row
    is always a later order. The next order of a day is looked up within that
    day, and only the last one of a day looks at the customer's next day: a
    customer with a large share of all orders is split by day. Orders of the
    last 90 days of the table serve only as returns.
    """
    counts = [F.count_if((F.col("late") == late) & (F.col("refunded") == refunded)).alias(f"kind_{i}") for i, (late, refunded) in enumerate(KINDS)]
    times = customer_orders(history).groupBy("customer_id", "time").agg(*counts).withColumn("day", F.to_date("time"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = (times.groupBy("customer_id", "day").agg(F.min("time").alias("day_start"))
            .select("customer_id", "day", "day_start", F.lead("day_start").over(by_day).alias("next_day_start"), F.lag("day").over(by_day).isNull().alias("first_day")))
    followed = times.withColumn("next_time", F.lead("time").over(Window.partitionBy("customer_id", "day").orderBy("time"))).join(days, ["customer_id", "day"])
    wait = F.expr(f"INTERVAL {RETURN_DAYS} DAYS")
    next_time = F.coalesce("next_time", "next_day_start")
    kinds = F.array(*[F.struct(F.lit(late).alias("late"), F.lit(refunded).alias("refunded"), F.col(f"kind_{i}").alias("n"))
                      for i, (late, refunded) in enumerate(KINDS)])
    last = history.agg((F.max("created_at") - wait).alias("last_counted"))
    return (followed.join(F.broadcast(last), F.col("time") <= F.col("last_counted"))
            .select((F.col("first_day") & (F.col("time") == F.col("day_start"))).alias("first_order"),
                    F.coalesce(next_time <= F.col("time") + wait, F.lit(False)).alias("back"), F.inline(kinds))
            .where("n > 0").groupBy("first_order", "late", "refunded")
            .agg(F.sum("n").alias("orders"), F.sum(F.when(F.col("back"), F.col("n")).otherwise(0)).alias("returned"))
            .withColumn("return_rate", F.col("returned") / F.col("orders")))


def known_customers(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Every customer with a line before `cutoff`: distinct orders and last order time, from those lines only."""
    return (history.where(F.col("customer_id").isNotNull() & (F.col("created_at") < _moment(cutoff))).groupBy("customer_id")
            .agg(count_distinct_text("order_number").alias("orders"), F.max("created_at").alias("last_order_at")))


def _moment(time: datetime) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def active_days(history: DataFrame, cutoff: datetime) -> DataFrame:
    """The days on which each customer ordered before `cutoff`, as whole days back from it (0 is the last day)."""
    back = _moment(cutoff) - F.expr("INTERVAL 1 MICROSECOND") - F.col("created_at")
    return (history.where(F.col("customer_id").isNotNull() & (F.col("created_at") < _moment(cutoff)))
            .select("customer_id", F.extract(F.lit("DAY"), back).cast("int").alias("days_back")).distinct())


def profiles(days: DataFrame) -> DataFrame:
    """What was known of each customer at `cutoff` (quarter 0) and 1 to 4 quarters earlier, and who came back.

    `label` says whether the customer ordered in the quarter that followed; it
    means nothing in quarter 0. All quarters come from one aggregation. Figures
    are whole numbers of half doublings, so equal customers can be counted together.
    """
    age = F.col("days_back") - F.col("quarter") * HORIZON.days
    seen = age >= 0

    def steps(amount: Column) -> Column:
        return F.floor(2 * F.log2(1 + amount)).cast("int")

    return (days.select("*", F.explode(F.sequence(F.lit(0), F.lit(QUARTERS))).alias("quarter"))
            .where(age >= -HORIZON.days).groupBy("customer_id", "quarter")
            .agg(steps(F.count_if(seen)).alias("active_days"), steps(F.count_if(seen & (age < HORIZON.days))).alias("recent_days"),
                 steps(F.min(F.when(seen, age))).alias("idle"), steps(F.max(F.when(seen, age))).alias("known"),
                 F.max((age < 0).cast("double")).alias("label"))
            .where("active_days > 0"))


def return_examples(known: DataFrame) -> DataFrame:
    """Customers of the earlier quarters, counted by profile and by whether they came back.

    All customers count, yet the result has one row per profile, whatever the size of the history.
    """
    return known.where("quarter > 0").groupBy(*PROFILE, "label").agg(F.count(F.lit(1)).cast("double").alias("customers"))


def fit_return_model(examples: DataFrame) -> PipelineModel:
    """Logistic regression on the counted profiles, in a fixed order so that reruns agree."""
    ordered = examples.coalesce(1).sortWithinPartitions(*PROFILE, "label")
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(PROFILE), outputCol="features"),
        LogisticRegression(weightCol="customers", regParam=0.001, maxIter=100),
    ]).fit(ordered)


def score_returns(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """customer_id, orders, last_order_at and the probability of ordering again within thirteen weeks."""
    return model.transform(customers).select("customer_id", "orders", "last_order_at", vector_to_array("probability")[1].alias("p_return"))
