"""Customer identity clusters: customer IDs linked through shared contacts.

Two IDs belong together when rows of each carry the same normalised email or
mobile number; links are transitive. Clusters are the connected components of
the graph whose links join each ID with its contacts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import count_distinct_text, money_sum, strip
from orderlens.operators.components import connected_components
from orderlens.operators.orders import repeat_band
from orderlens.session import stored

MIN_MOBILE_DIGITS = 6


def contact_keys(df: DataFrame) -> Column:
    """The contact keys of a row: lowercased stripped email when not empty,
    mobile digits when there are at least six."""
    email = F.lower(strip("customer_email")) if "customer_email" in df.columns else F.lit(None).cast("string")
    digits = (F.regexp_replace("customer_mobile", "[^0-9]", "")
              if "customer_mobile" in df.columns else F.lit(None).cast("string"))
    return F.array_compact(F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(F.length(digits) >= MIN_MOBILE_DIGITS, F.concat(F.lit("m:"), digits))))


def customer_identity_clusters(df: DataFrame) -> DataFrame:
    """One row per distinct customer_id: cluster_id (smallest ID of its
    component, code-point order) and cluster_size."""
    with_id = df.where(F.col("customer_id").isNotNull())
    # IDs are named "a..." and contacts "b...", so an ID is always the smallest node.
    name = F.concat(F.lit("a"), "customer_id")
    contacts = F.transform(contact_keys(df), lambda c: F.concat(F.lit("b"), c))
    links = with_id.select(name.alias("a"), F.explode(F.concat(F.array(name), contacts)).alias("b")).distinct()
    labels = (connected_components(links).where(F.col("node").startswith("a"))
              .select(F.expr("substring(node, 2)").alias("customer_id"), F.expr("substring(component, 2)").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", F.col("cluster_size").cast("long"))


def _most_frequent(facts: DataFrame, name: str) -> DataFrame:
    """Per person the text that most of its rows carry; ties go to the smallest text."""
    counts = facts.where(F.col(name) != "").groupBy("person_id", name).agg(F.sum("lines").alias("n"))
    return counts.groupBy("person_id").agg(F.min(F.struct(-F.col("n"), F.col(name)))[name].alias(name))


def customer_master(orders: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per person: IDs, most frequent name and email, orders, revenue, first and last order.

    `orders` are rows with `revenue` and a parsed `created_at`; `clusters` is the
    result of `customer_identity_clusters` over them. Rows are summed up per ID,
    order, name and email before they meet the clusters, so an ID that holds much
    of the table moves only what differs.
    """
    facts = (orders.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", "order_number", strip("customer").alias("name"), F.lower(strip("customer_email")).alias("email"))
             .agg(F.count(F.lit(1)).alias("lines"), money_sum("revenue").alias("revenue"),
                  F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at")))
    persons = clusters.select("customer_id", F.col("cluster_id").alias("person_id"), F.col("cluster_size").alias("customer_ids"))
    facts = stored(facts.join(persons, "customer_id"))
    totals = facts.groupBy("person_id").agg(
        F.max("customer_ids").alias("customer_ids"), count_distinct_text("order_number").alias("orders"), money_sum("revenue").alias("revenue"),
        F.min("first_order_at").alias("first_order_at"), F.max("last_order_at").alias("last_order_at"))
    return (totals.join(_most_frequent(facts, "name"), "person_id", "left").join(_most_frequent(facts, "email"), "person_id", "left")
            .select("person_id", "customer_ids", "name", "email", "orders", repeat_band(F.col("orders"))[0].alias("segment"),
                    "revenue", "first_order_at", "last_order_at"))
