"""Connected components of orders linked by shared review ids.

A review id can cover several orders of one person, and chains of such links join
orders into groups of any length. Components are found on an edge list (a DataFrame) in
rounds that are checkpointed to shared storage, so the lineage stays short and a lost
executor costs one round. No group is ever collected into one task: edges are stars, not
cliques.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import work_dir


def review_edges(reviews: DataFrame) -> DataFrame:
    """Edges between orders sharing a review id.

    Each review id links its orders to the review's smallest order id (a star), so a
    review id covering n orders gives n - 1 edges, never n * (n - 1) / 2 pairs.
    """
    links = reviews.select("review_id", "order_id").where(
        F.col("review_id").isNotNull() & F.col("order_id").isNotNull()
    ).distinct()
    hubs = links.groupBy("review_id").agg(F.min("order_id").alias("_hub"))
    star = links.join(hubs, "review_id").where(F.col("order_id") != F.col("_hub")).select(
        F.col("order_id").alias("src"), F.col("_hub").alias("dst")
    )
    return star.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an undirected edge list ``src, dst``, where
    the component is the smallest node id reachable from it (byte order for strings).

    Each round points every node's larger neighbours, then its smaller ones, at the least
    node among them. Chains thus shorten by a factor each round, so rounds grow with the
    logarithm of the longest chain, and the loop ends when no link changes. Both steps
    are a combined minimum and a join, so a node with very many links is never gathered
    in one task. Edges with a null end are left out; an edge from a node to itself makes
    it a component of its own.
    """
    work_dir(edges.sparkSession)
    # Finding the edges may cost far more than keeping them, and both steps below read them.
    ends = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL").distinct().checkpoint(eager=True)
    nodes = ends.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    links = (
        ends.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = None
    while (state := _signature(links)) != before:
        before = state
        links = _point_at_least(_point_at_least(links, True), False).checkpoint(eager=True)
    return nodes.join(links, "node", "left").select(
        "node", F.coalesce("near", "node").alias("component")
    )


def _point_at_least(links: DataFrame, larger: bool) -> DataFrame:
    """Links the larger (or the smaller) neighbours of each node to the least node among
    its neighbours and itself. Links run from the larger to the smaller node."""
    out = links
    if larger:
        out = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = out.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )
    if larger:
        out = out.where(F.col("near") > F.col("node"))
    moved = out.join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    if not larger:
        moved = moved.unionByName(least.withColumnRenamed("least", "near"))
    return moved.where(F.col("node") != F.col("near")).distinct()


def _signature(links: DataFrame) -> tuple:
    """A count and a checksum that change when the links do."""
    return tuple(links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
    ).first())


def review_linked_order_groups(reviews: DataFrame) -> DataFrame:
    """Orders in groups of two or more linked through shared review ids: the group's
    smallest order id and its size."""
    comps = connected_components(review_edges(reviews))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").where(F.col("group_size") >= 2).select(
        F.col("node").alias("order_id"),
        F.col("component").alias("group_id"),
        "group_size",
    )
