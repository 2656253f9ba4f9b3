"""Connected components and transitive closure. For both, the iteration count grows logarithmically with path length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from marketlens.operators.joins import skew_join
from marketlens.sources.scratch import Scratch


def connected_components(
    edge_list: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's minimum id, `root`. Roots get no row of their own.

    Uses the alternating star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Neighbours are aggregated to their minimum and never collected, so high-degree nodes are safe. The result is
    checkpointed in `scratch`, if provided.
    """
    scratch = scratch or Scratch(edge_list.sparkSession)
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = scratch.keep(oriented_edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(
            _small_star(_large_star(edges), probe=edges).distinct(), replacing=edges
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), bool_or(col("end") == 0).alias("points")
    )
    return degrees.filter(col("points") & (col("degree") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, probe: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    edges_with_min = skew_join(
        edges, _find_min_neighbours(edges), ["node"], probe=probe
    )
    return edges_with_min.select(source_node.alias("node"), col("lowest").alias("root"))


def find_ancestors(parent_edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute the transitive closure of (`scope`, node, ancestor) parent edges, with the shortest `distance`.

    Each iteration extends the longest known paths by every known path, doubling the depth covered. Cycles terminate
    because repeating one never yields a shorter path; a node in a cycle is listed as its own ancestor.
    """
    scratch = Scratch(parent_edges.sparkSession)
    path_key = [*scope, "node", "ancestor"]
    paths = scratch.keep(parent_edges.select(*path_key, lit(1).alias("distance")))
    depth = 1
    while not (frontier := paths.filter(col("distance") == depth)).isEmpty():
        prefixes = frontier.select(*scope, "node", col("ancestor").alias("via"))
        joined = skew_join(
            prefixes, paths.withColumnRenamed("node", "via"), [*scope, "via"]
        )
        extended_paths = joined.select(
            *path_key, (col("distance") + depth).alias("distance")
        )
        shortest_paths = (
            paths.unionByName(extended_paths)
            .groupBy(*path_key)
            .agg(F.min("distance").alias("distance"))
        )
        paths = scratch.keep(shortest_paths, replacing=paths)
        depth = 2 * depth
    return paths
