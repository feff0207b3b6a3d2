"""Detect high-modularity communities with a parallel variant of the Louvain method.

At each level, vertices move to the neighbouring community with the highest modularity gain, and
each community is then contracted to a single vertex. A *volume* is a sum of degrees. All choices
are based on integers and hashes, so the result does not depend on partitioning or row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tagweave.operators.cooccurrence import sum_weights
from tagweave.operators.graph import (
    ENDS,
    Graph,
    degrees,
    explode_endpoints,
    to_neighbours,
    with_endpoint_values,
)
from tagweave.operators.joins import lookup_join
from tagweave.operators.network.components import connected_components
from tagweave.sources.scratch import Bounded, Saved, bounded, checkpoint, store


def communities(edges: DataFrame, sweeps: int = 3, min_gain: float = 0.02) -> DataFrame:
    """Return ``(id, community)``, where each community is connected and labelled by its minimum id.

    Runs ``sweeps`` rounds of moves per level until a level improves modularity by less than
    ``min_gain``. The result is never worse than one community per connected component.
    """
    graph = store(edges.selectExpr(*ENDS, "1L AS weight"))
    vertices = checkpoint(degrees(graph.rows).toDF("id", "volume"))
    if graph.count == 0:
        return vertices.rows.selectExpr("id", "id AS community")
    labels = _louvain(graph, vertices, sweeps, min_gain)
    return _merge_components_by_modularity(graph, _split_into_connected(graph, labels))


def _louvain(edges: Saved, vertices: Saved, sweeps: int, min_gain: float) -> Bounded:
    """Run Louvain and return ``(id, volume, community)`` for the vertices of the original graph."""
    m = edges.count
    assignments = vertices.select("id", "volume", "id AS community")
    modularity, gain = -1.0, 1.0
    while edges.count and gain >= min_gain:
        labels = vertices.select("id", "volume", "id AS community")
        for sweep in range(sweeps):
            labels = checkpoint(_move_vertices(edges.rows, labels, m, sweep))
        edges, vertices = _coarsen(edges, labels)
        expected_fraction = vertices.measures["squares"] / (2 * m) ** 2
        gain = 1 - edges.measures["cut"] / m - expected_fraction - modularity
        if gain <= 0:
            break
        modularity += gain
        moves = labels.select("id AS community", "community AS target")
        relabelled = lookup_join(assignments.rows, moves, ["community"])
        assignments = checkpoint(
            relabelled.selectExpr("id", "volume", "target AS community")
        )
    return assignments


def _move_vertices(edges: DataFrame, labels: Bounded, m: int, sweep: int) -> DataFrame:
    """Synchronously assign each vertex to the best of its own and its neighbours' communities.

    Neighbours that move simultaneously could just swap communities. To limit this, the first sweep
    only allows moves towards a vertex of greater volume, with ties broken by hash, and each later
    sweep freezes a different quarter of the vertices.
    """
    totals = labels.rows.groupBy("community").agg(expr("sum(volume) AS total"))
    with_totals = lookup_join(labels.rows, labels.bounding(totals), ["community"])
    messages = bounded(
        labels.bounding(with_totals).select("id", "community AS target", "total")
    )
    target_weights = (
        to_neighbours(edges, messages)
        .unionByName(messages.rows.selectExpr("*", "0L AS weight"))
        .groupBy("id", "target", "total")
        .agg(expr("sum(weight) AS weight"))
    )
    candidates = lookup_join(
        target_weights, labels, ["id"], keyed_like=explode_endpoints(edges)
    )
    can_move = (
        f"pmod(xxhash64(id, volume, {sweep}), 4) > 0"
        if sweep
        else "total > volume OR (total = volume AND xxhash64(target) > xxhash64(id))"
    )
    gain = f"weight - volume / {2 * m}D * (total - if(target = community, volume, 0))"
    best_target = (
        f"max_by(target, struct({gain}, target = community, xxhash64(target), target))"
    )
    return (
        candidates.where(f"target = community OR {can_move}")
        .groupBy("id", "volume")
        .agg(expr(f"{best_target} AS community"))
    )


def _coarsen(edges: Saved, labels: Bounded) -> tuple[Saved, Saved]:
    """Contract communities to ``(id, volume)`` vertices; return the weighted edges and vertices."""
    mapped = with_endpoint_values(edges.rows, labels, "community").selectExpr(
        "least(src_community, dst_community) AS src",
        "greatest(src_community, dst_community) AS dst",
        "weight",
    )
    volumes = labels.rows.groupBy("community").agg(F.sum("volume")).toDF("id", "volume")
    return (
        edges.save_part(
            sum_weights(mapped.where("src <> dst")), cut="coalesce(sum(weight), 0)"
        ),
        checkpoint(
            volumes, squares="double(sum(CAST(volume AS decimal(18)) * volume))"
        ),
    )


def _split_into_connected(edges: Saved, labels: Bounded) -> Saved:
    """Split each community into its connected components, which can only increase modularity."""
    labelled_edges = with_endpoint_values(edges.rows, labels, "community")
    internal_edges = labelled_edges.where("src_community = dst_community")
    components = connected_components(Graph(labels.rows, internal_edges))
    return checkpoint(
        components.join(labels.lookup, "id").selectExpr(
            "id", "volume", "component AS community"
        )
    )


def _merge_components_by_modularity(edges: Saved, labels: Saved) -> DataFrame:
    """Merge all communities of a connected component when doing so increases modularity."""
    m = edges.count
    cut_edges, volumes = _coarsen(edges, labels)
    members = checkpoint(
        connected_components(Graph(volumes.rows, cut_edges.rows))
        .join(volumes.lookup, "id")
        .join(
            volumes.bounding(degrees(cut_edges.rows, weighted=True)).lookup,
            "id",
            "left",
        )
        .selectExpr(
            "id", "component", "CAST(volume AS decimal(18)) AS volume", "degree"
        )
    )
    # Merging gains the inter-community edges and loses the number expected under the null model.
    gain = f"CAST(sum(degree) AS decimal(18)) * {2 * m}"
    loss = "sum(volume) * sum(volume) - sum(volume * volume)"
    merge_flags = members.rows.groupBy("component").agg(
        expr(f"{gain} > {loss} AS undivided")
    )
    label_map = lookup_join(
        members.rows, members.bounding(merge_flags), ["component"]
    ).selectExpr("id AS community", "if(undivided, component, id) AS name")
    return lookup_join(
        labels.rows, members.bounding(label_map), ["community"]
    ).selectExpr("id", "name AS community")
