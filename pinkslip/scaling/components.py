"""Connected components of a graph represented as an edge list.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The small-star and large-star
operations alternate until every component is a star centered on its minimum node. Path lengths shrink
geometrically, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.rows import make_struct, explode_structs
from pinkslip.scaling.joins import fits_broadcast, join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the minimum node in that component.

    ``edges`` must have two columns of the same orderable type. The minimum node itself has no output row.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    current_edges = checkpoint_reliably(
        directed_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    # Every lookup below is a subset of the edges, whose count never grows, so one size check covers them all.
    can_broadcast = fits_broadcast(current_edges)
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_reliably(
            _large_star(_small_star(current_edges, can_broadcast), can_broadcast)
        )
    return current_edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges, _min_neighbours(edges, "high"), ["high"], fits=can_broadcast
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges, _min_neighbours(edges, "low"), ["low"], "left", can_broadcast
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = explode_structs(
        [
            make_struct(node=F.col("high"), is_leaf=True),
            make_struct(node=F.col("low"), is_leaf=False),
        ]
    )
    is_unconverged = (F.max("is_leaf") & (F.count("*") > 1)).alias("is_unsettled")
    return (
        edges.select(nodes)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("is_unsettled")
        .isEmpty()
    )
