"""Compute core numbers by iteratively refining local estimates.

Each vertex's estimate starts at its degree and is updated to its h-index: the largest ``h`` such
that ``h`` of its neighbours have an estimate of at least ``h``. Estimates decrease monotonically
and converge to the core numbers (Montresor, De Pellegrini and Miorandi, "Distributed k-Core
Decomposition", 2013). All cores are computed together, so the number of passes does not grow with
the maximum core number. An update propagates only one hop per pass, so long dangling chains are
demoted in bulk.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tagweave.operators.graph import (
    ENDS,
    Graph,
    degrees,
    induced_edges,
    with_endpoint_values,
)
from tagweave.operators.joins import lookup_join
from tagweave.operators.network.components import connected_components
from tagweave.sources.scratch import Bounded, Saved, checkpoint, store

# Search for dangling chains after this many passes in which an estimate drops to 1. Together, those
# passes cost about as much as one search.
CHAIN_PASSES = 8


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, degree, core)`` for every vertex."""
    edges = store(graph.edges.select(*ENDS))
    cores = save_core_numbers(edges.rows, graph.vertices)
    edges.release()
    return cores.rows.select("id", "degree", "core")


def save_core_numbers(edges: DataFrame, vertices: DataFrame | None = None) -> Saved:
    """Save ``id``, ``degree`` and ``core`` for endpoints of saved edges and any extra vertices."""
    estimates = checkpoint(degrees(edges, vertices).selectExpr("*", "degree AS core"))
    # Lowering an estimate never pushes another below its new value. Estimates at or below the
    # lowest possible new value are therefore final and no longer affect the others.
    converged_core, slow_passes = 1, 0
    while converged_core is not None:
        if converged_core == 1 and (slow_passes := slow_passes + 1) % CHAIN_PASSES == 0:
            estimates = _demote_dangling_chains(edges, estimates)
        bounds = estimates.bounding(
            _h_index_bounds(edges, estimates.where(f"core > {converged_core}"))
        )
        new_core = f"least(core, greatest(at_most, {converged_core}))"
        lower_bound = (
            f"if({new_core} < core, greatest(at_least, {converged_core}), NULL)"
        )
        updated = estimates.rows.join(bounds.lookup, "id", "left").selectExpr(
            "id", "degree", f"{new_core} AS core", f"{lower_bound} AS may_reach"
        )
        estimates = checkpoint(updated, deepest_fall="min(may_reach)")
        converged_core = estimates.measures["deepest_fall"]
    return estimates


def _demote_dangling_chains(edges: DataFrame, estimates: Saved) -> Saved:
    """Assign core number 1 to chains of estimates above 1 that are not anchored at both ends."""
    active = estimates.where("core > 1")
    nodes = checkpoint(
        degrees(induced_edges(edges, active), active.rows).where("degree <= 2")
    )
    chains = connected_components(
        Graph(nodes.rows.select("id"), induced_edges(edges, nodes))
    )
    members = checkpoint(chains.select("id", "component"))
    dangling = (
        members.rows.join(nodes.where("degree < 2").lookup, "id")
        .select("component")
        .distinct()
    )
    to_demote = lookup_join(members.rows, members.bounding(dangling), ["component"])
    flagged = estimates.rows.join(members.bounding(to_demote).lookup, "id", "left")
    return checkpoint(
        flagged.selectExpr("id", "degree", "if(component IS NULL, core, 1) AS core")
    )


def _h_index_bounds(edges: DataFrame, estimates: Bounded) -> DataFrame:
    """Return bounds on each vertex's h-index as ``(id, at_least, at_most)``.

    Neighbours are counted in buckets that widen with their distance below the vertex's own estimate.
    This keeps the histogram small even for hubs, and is exact once estimates change only slightly.
    """
    messages = with_endpoint_values(edges, estimates, "core").selectExpr(
        "stack(2, src, src_core, dst, dst_core) AS (id, own)",
        "least(src_core, dst_core) AS core",
    )
    buckets = messages.groupBy("id", expr("floor(4 * ln(1 + own - core))")).agg(
        expr("count(1) AS n"), expr("min(core) AS low"), expr("max(core) AS high")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("id").orderBy(desc("high")))
    return (
        buckets.withColumn("n", cumulative_count)
        .groupBy("id")
        .agg(
            expr("max(least(low, n)) AS at_least"),
            expr("max(least(high, n)) AS at_most"),
        )
    )
