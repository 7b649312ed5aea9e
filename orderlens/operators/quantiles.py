"""Exact quantiles per group, found by counting instead of sorting.

The values of a group are never brought together: each round counts how many of
them fall into equal steps between a lower and an upper bound, keeps the step that
holds the wanted position, and takes the smallest and largest value in it as the
next bounds. A group with a large share of all rows costs a record per task and step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import stored

#: Steps between the bounds: the counts of one group in one round.
STEPS = 1000


def exact_quantiles(rows: DataFrame, group: str, value: str, fractions: dict[str, float]) -> DataFrame:
    """One row per group (NULL is one) with a column for each named fraction.

    Of n sorted values a fraction p stands at position 1 + (n - 1) * p,
    interpolated linearly. NULL values are left out.
    """
    counted = stored(rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), F.col(value).cast("double").alias("value"))
                     .agg(F.count(F.lit(1)).alias("n")))
    groups = counted.groupBy("group").agg(F.sum("n").alias("size"), F.min("value").alias("low"), F.max("value").alias("high"))
    # Each fraction lies between two neighbouring positions, which are sought on their own.
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("p")) for name, p in fractions.items()]))
    sought = stored(groups.select("*", named.alias("f")).withColumn("at", (F.col("size") - 1) * F.col("f.p"))
                    .select("group", "low", "high", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))).alias("position"))
                    .distinct().withColumn("before", F.lit(0).cast("long")))
    found = None
    while True:
        done = sought.where("low = high").select("group", "position", F.col("low").alias("value"))
        found = done if found is None else found.unionByName(done)
        sought = sought.where("low < high")
        if sought.isEmpty():
            break
        target = sought.withColumnRenamed("group", "of")
        inside = counted.join(target, F.col("group").eqNullSafe(F.col("of")) & F.col("value").between(F.col("low"), F.col("high")))
        # Halves keep the span finite; the largest value gets a step of its own, so every round gets further.
        step = F.floor((F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2) * STEPS)
        steps = (inside.withColumn("step", F.when(F.col("value") >= F.col("high"), STEPS + 1).otherwise(step))
                 .groupBy("group", "position", "before", "step").agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
        up_to = F.sum("n").over(Window.partitionBy("group", "position").orderBy("step")) + F.col("before")
        sought = stored(steps.withColumn("up_to", up_to).where("position < up_to and position >= up_to - n")
                        .select("group", "low", "high", "position", (F.col("up_to") - F.col("n")).alias("before")))
    values = found.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("position", "value"))).alias("at"))
    sizes = groups.select(F.col("group").alias("of"), "size")

    def quantile(p: float):
        place = (F.col("size") - 1) * p
        lower, upper = F.element_at("at", F.floor(place)), F.element_at("at", F.ceil(place))
        return lower + (upper - lower) * (place - F.floor(place))

    return values.join(sizes, F.col("group").eqNullSafe(F.col("of"))).select(F.col("group").alias(group), *[quantile(p).alias(name) for name, p in fractions.items()])
