"""Dishes that are often ordered together: frequent pairs for bundles and upsells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import stripped_lower
from orderlens.functions.text import WHITESPACE_CLASS

#: A pair counts when at least one in this many baskets holds it.
ONE_IN = 1000


def dish_names(items: Column) -> Column:
    """The dishes of an items cell such as '2x Laksa; 1x Teh Tarik': without count, in lower case."""
    return F.transform(F.split(items, ";"), lambda piece: F.regexp_replace(stripped_lower(piece), f"^[0-9]+x{WHITESPACE_CLASS}+", ""))


def dish_bundles(rows: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Pairs of dishes with the baskets that hold both, support and lift.

    An order's basket is the set of dishes over all its rows, so repeated rows
    and quantities change nothing. A pair can only be frequent when both dishes
    are; rare dishes are dropped before any pair is built. What is left of a
    basket is small even for an order number that very many rows share: at most
    `one_in` times the mean basket can be frequent.
    """
    baskets = (rows.where(F.col("order_number").isNotNull()).select("order_number", F.explode(dish_names(F.col("items"))).alias("dish"))
               .where("dish <> ''").distinct())
    n_orders = baskets.agg(F.count_distinct("order_number").alias("n_orders"))
    dishes = baskets.groupBy("dish").agg(F.count(F.lit(1)).alias("n"))
    frequent = dishes.crossJoin(F.broadcast(n_orders)).where(F.col("n") * one_in >= F.col("n_orders"))
    held = (baskets.join(frequent.select("dish"), "dish").groupBy("order_number")
            .agg(F.array_sort(F.collect_list("dish")).alias("dishes")).where(F.size("dishes") > 1))
    pairs = (held.select("dishes", F.posexplode("dishes").alias("place", "dish_a"))
             .select("dish_a", F.explode(F.slice("dishes", F.col("place") + 2, F.size("dishes"))).alias("dish_b"))
             .groupBy("dish_a", "dish_b").agg(F.count(F.lit(1)).alias("orders")))
    first = frequent.select(F.col("dish").alias("dish_a"), F.col("n").alias("n_a"), "n_orders")
    second = frequent.select(F.col("dish").alias("dish_b"), F.col("n").alias("n_b"))
    total = F.col("n_orders").cast("double")
    return (pairs.join(first, "dish_a").join(second, "dish_b").where(F.col("orders") * one_in >= F.col("n_orders"))
            .select("dish_a", "dish_b", "orders", (F.col("orders") / total).alias("support"),
                    (F.col("orders") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
