"""Connected components by alternating large-star and small-star steps.

A large-star step links every node's larger neighbours to the smallest node
around it; a small-star step links its smaller neighbours there.  Repeating
both turns each component into a star around its smallest node in a number
of passes that grows with the logarithm of its size, also on long paths.
Each pass is checkpointed to the shared folder, so the lineage stays one pass
deep and a lost executor costs one pass.  All joins are merge joins: either side
grows with the graph, so none is sent whole through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opencatalog.session import cut_lineage


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of each edge, without self loops or repeats: (src, dst)."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).filter(
        F.col("src") != F.col("dst")
    ).distinct()


def _large_star(down: DataFrame) -> DataFrame:
    both = down.unionByName(down.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    return (
        both.filter(F.col("dst") > F.col("src")).join(smallest.hint("merge"), "src")
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct()
    )


def _small_star(down: DataFrame) -> DataFrame:
    smallest = down.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = down.join(smallest.hint("merge"), "src").filter(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), "_m")
    return moved.unionByName(smallest).select("src", F.col("_m").alias("dst")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component_id) of every node that has an edge, except each component's smallest node.

    ``edges`` has ``src`` and ``dst`` in any direction; repeats, self loops
    and nulls are ignored.  Nodes of any ordered type will do.
    """
    spark = edges.sparkSession
    stars = cut_lineage(spark, edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    before = state(stars)
    while before[0]:
        stars = cut_lineage(spark, _small_star(_large_star(stars)))
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component_id"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component_id, component_size): component_id is the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.  Strings
    compare by code point.
    """
    labels = nodes.select("node").distinct().join(component_labels(edges).hint("merge"), "node", "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id")
    )
    labels = cut_lineage(nodes.sparkSession, labels)
    sizes = labels.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return labels.join(sizes.hint("merge"), "component_id").select("node", "component_id", "component_size")


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Edges linking each member of a group to the group's smallest member.

    Linking every member to one representative keeps the groups connected
    with one edge per membership, instead of an edge for every pair.
    """
    m = memberships.select(group, member).distinct()
    reps = m.groupBy(group).agg(F.min(member).alias("_rep"))
    return m.join(reps.hint("merge"), group).select(F.col(member).alias("src"), F.col("_rep").alias("dst"))
