"""Compute connected components by graph contraction.

At each level, every vertex is relabelled with the minimum hash within two hops, and vertices with
the same label are merged. The graph shrinks by a constant factor on average, so even a long chain
needs only a logarithmic number of levels, each cheaper than the one before.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from tagweave.functions.density import edge_count_agg
from tagweave.operators.graph import (
    ENDS,
    Graph,
    degrees,
    explode_endpoints,
    to_neighbours,
    with_endpoint_values,
)
from tagweave.operators.joins import lookup_join
from tagweave.sources.scratch import Saved, checkpoint, store


def connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, n, m)`` with the minimum id and size of each vertex's component."""
    edges = store(graph.edges.select(*ENDS))
    vertices = degrees(edges.rows, graph.vertices)
    levels = [checkpoint(vertices.withColumn("parent", monotonically_increasing_id()))]
    edges = _contract_edges(edges, levels[0])
    while edges.count:
        levels.append(_assign_parents(edges))
        edges = _contract_edges(edges, levels[-1])

    with_roots = checkpoint(_resolve_roots(levels))
    components = with_roots.rows.groupBy("root").agg(
        F.min("id").alias("component"),
        count("*").alias("n"),
        edge_count_agg().alias("m"),
    )
    return lookup_join(with_roots.rows, checkpoint(components), ["root"]).select(
        "id", "component", "n", "m"
    )


def _assign_parents(edges: Saved) -> Saved:
    """Return ``(id, parent)``, where the parent is the minimum hash within two hops.

    ``xxhash64`` is collision-free on longs, so disconnected vertices never share a parent.
    """
    min_parent = expr("min(parent) AS parent")
    hashes = explode_endpoints(
        edges.rows, ["least(xxhash64(src), xxhash64(dst)) AS parent"]
    )
    one_hop_min = checkpoint(hashes.groupBy("id").agg(min_parent))
    return checkpoint(
        to_neighbours(edges.rows, one_hop_min).groupBy("id").agg(min_parent)
    )


def _contract_edges(edges: Saved, parents: Saved) -> Saved:
    parent_edges = with_endpoint_values(edges.rows, parents, "parent").selectExpr(
        "least(src_parent, dst_parent) AS src",
        "greatest(src_parent, dst_parent) AS dst",
    )
    return edges.save_part(parent_edges.where("src <> dst").distinct())


def _resolve_roots(levels: list[Saved]) -> DataFrame:
    """Add a ``root`` column to the first level with each vertex's final level and label."""
    *lower_levels, top_level = levels
    roots = top_level.rows.selectExpr(
        "*", f"struct({len(lower_levels)} AS level, parent) AS root"
    )
    for level in reversed(range(len(lower_levels))):
        parent_roots = levels[level + 1].bounding(roots).select("id AS parent", "root")
        roots = lookup_join(
            levels[level].rows, parent_roots, ["parent"], "left"
        ).withColumn("root", expr(f"coalesce(root, struct({level} AS level, parent))"))
    return roots
