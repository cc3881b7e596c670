"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.scratch import checkpoint_reliably


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return a checkpointed (`node`, `root`) table from undirected edges (`left`, `right`).

    The root is the smallest node in a component and has no row of its own. Each iteration links
    nodes to smaller nodes, so even a long chain converges in a logarithmic number of iterations.
    """
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("root")
    edges = checkpoint_reliably(
        pairs.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )
    while True:
        min_neighbours = checkpoint_reliably(_find_min_neighbours(edges))
        with_root_min = edges.join(
            min_neighbours.withColumnRenamed("node", "root"), "root", "left"
        )
        large_star = checkpoint_reliably(
            with_root_min.select(
                "node",
                F.coalesce("lowest", "root").alias("root"),
                F.isnotnull("lowest").alias("moved"),
            )
        )
        unconverged = (
            large_star.filter("moved")
            .select("node")
            .union(min_neighbours.filter("forks").select("node"))
        )
        if not unconverged.count():
            return edges
        with_node_min = large_star.join(
            checkpoint_reliably(_find_min_neighbours(large_star)), "node"
        )
        node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        small_star = with_node_min.select(
            node.alias("node"), F.col("lowest").alias("root")
        )
        edges = checkpoint_reliably(small_star.distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    has_multiple_roots = F.min("root") != F.max("root")
    return edges.groupBy("node").agg(
        F.min("root").alias("lowest"), has_multiple_roots.alias("forks")
    )
