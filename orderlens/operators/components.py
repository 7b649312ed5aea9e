"""Connected components of a graph given as a table of links.

Every node starts with its own name as label, and labels only get smaller. In
each round a node takes the smallest label among its neighbours, and hands it
on to the node that its old label names, so that whole groups move at once;
then every label is replaced by its label's own label. The number of rounds
grows with the logarithm of the longest chain, whatever its order.

Labels are written to the shared checkpoint folder between the joins. Both sides
of every join are then plain tables, so Spark can split the rows of a node with
very many links, or of a label that most nodes carry, over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for links with columns a and b.

    Links without one of their ends are ignored; a node linked only with itself
    is its own component.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")))
    while True:
        offers = stored(edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
                        .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer")))
        better = stored(labels.join(offers, "node").where("offer < label").select("node", "label", "offer"))
        moved = stored(better.select("node", "offer").union(better.select("label", "offer"))
                       .groupBy("node").agg(F.min("offer").alias("offer")))
        hooked = stored(labels.join(moved, "node", "left")
                        .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        jumped = stored(hooked.join(hooked.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
                        .select("node", F.col("next").alias("label"), (F.col("next") < F.col("label")).alias("jumped")))
        labels = jumped.select("node", "label")
        if better.isEmpty() and jumped.where("jumped").isEmpty():
            return labels.withColumnRenamed("label", "component")
