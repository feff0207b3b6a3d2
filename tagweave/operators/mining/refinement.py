"""Densest subgraph algorithms with tighter approximations than batch peeling.

Both methods start by pruning. A vertex whose degree is at most the graph's density can be removed
without lowering that density, and neither method needs it in its result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tagweave.operators.adjacency import Adjacency
from tagweave.operators.graph import degrees, induced_edges, with_endpoint_values
from tagweave.operators.mining import stretches
from tagweave.operators.mining.peeling import peeling_states
from tagweave.operators.mining.stretches import TrimSegmenter
from tagweave.operators.mining.trimming import state_sizes
from tagweave.sources.scratch import Bounded, Saved, checkpoint, store

# Number of highest-degree vertices used to compute an initial lower bound on the density.
_PROBED_VERTICES = 10_000


def densest_by_min_degree(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree)`` for the densest state found by minimum-degree peeling.

    Ties go to the later state. The resulting density is at least half the optimum.

    The run is split at its k-cores, and the shells between them are simulated in parallel. The best
    state's minimum degree exceeds its density, or the next state would be at least as dense. A shell
    is therefore skipped if none of its minimum degrees exceeds the density of a known core.
    """
    graph = _prefilter_dense_subgraph(Adjacency.of(edges))
    # Segmenting follows entire removal cascades, so it soon removes more than a pruning step does.
    vertices = _prune(graph, slow=0.5)
    if vertices.count == 0:
        return vertices.rows
    # A state with no more vertices than the average degree is sparser than the initial state.
    segmenter = TrimSegmenter(
        vertices, graph, max(2 * vertices.measures["m"] // vertices.count, 1)
    )
    shells = segmenter.cut(
        segmenter.whole, wanted="ceiling IS NULL OR ceiling - 1 > densest"
    )
    removals = segmenter.finish(shells)
    # If the run was never split, the initial state is the only unfinished candidate.
    if segmenter.passes:
        earlier_removals = segmenter.play(segmenter.unfinished(shells, removals))
        removals = vertices.save_part(earlier_removals.union(removals.rows))
    best = state_sizes(removals, graph).orderBy(expr("-m / n"), "n").first()
    if best.m / best.n < vertices.measures["m"] / vertices.count:
        return vertices.rows
    return degrees(graph.among(removals.where(f"n <= {best.n}")))


def near_optimal_densest(edges: DataFrame, ratio: float = 0.9) -> DataFrame:
    """Return ``(id, degree)`` for a subgraph with at least ``ratio`` times the optimal density.

    Each edge splits one unit of load between its endpoints, so the maximum vertex load is an upper
    bound on any subgraph's density. Each pass shifts load away from heavily loaded vertices,
    tightening the bound, and the most loaded vertices form a dense subgraph. Iteration stops once
    that subgraph's density reaches ``ratio`` times the bound.
    """
    if not 0 < ratio < 1:
        raise ValueError(f"ratio must lie between 0 and 1, not {ratio}")
    graph = Adjacency.of(edges)
    vertices = _prune(graph, slow=0.95)
    if vertices.count == 0:
        return vertices.rows
    core_edges = graph.edges.save_part(graph.among(vertices)).rows
    graph.release()
    loads = _save_loads(
        vertices.rows.selectExpr("id", "0D AS appetite", "degree / 2 AS load")
    )
    while True:
        # Bin loads finely enough that the binning error is a small part of the allowed gap.
        bands = loads.select("id", f"floor(ln(load) / {(1 - ratio) / 8}D) AS band")
        best = _find_densest_band_cutoff(core_edges, bands)
        if best["density"] >= ratio * loads.measures["greatest"]:
            return degrees(
                induced_edges(core_edges, bands.where(f"band >= {best['band']}"))
            )
        loads = _rebalance_loads(core_edges, _rebalance_loads(core_edges, loads))


def _prefilter_dense_subgraph(graph: Adjacency) -> Adjacency:
    """Drop a large graph's low-degree vertices using a density bound from its highest-degree ones.

    If any subgraph has density ``d``, peeling passes through a ``d``-core. The best state therefore
    has density at least ``d / 2``, and all its degrees exceed that.
    """
    if 2 * graph.edges.count <= stretches.TASK_LOAD:
        return graph
    vertices = checkpoint(graph.degrees())
    top_vertices = vertices.rows.orderBy(desc("degree"), "id").limit(_PROBED_VERTICES)
    bands = checkpoint(top_vertices.selectExpr("id", "floor(2 * log2(degree)) AS band"))
    degree_cutoff = int(
        _find_densest_band_cutoff(graph.edges.rows, bands)["density"] / 2
    )
    if degree_cutoff <= graph.edges.count // vertices.count:
        return graph
    subgraph = Adjacency(
        store(graph.among(vertices.where(f"degree > {degree_cutoff}")))
    )
    graph.release()
    return subgraph


def _prune(graph: Adjacency, slow: float) -> Saved:
    """Return the saved degrees of a pruned graph that still contains the densest subgraph.

    Pruning stops once the fraction of vertices retained by a step exceeds ``slow``.
    """
    previous_count = None
    for vertices in peeling_states(graph, factor=1.0):
        if previous_count and vertices.count > slow * previous_count:
            break
        previous_count = vertices.count
    return vertices


def _save_loads(loads: DataFrame) -> Saved:
    return checkpoint(loads, greatest="max(load)")


def _rebalance_loads(edges: DataFrame, loads: Saved) -> Saved:
    """Divide each vertex's weight by its load, then redistribute edge loads by weight.

    The ``appetite`` column stores the logarithm of the weight.
    """
    log_weights = loads.select("id", "appetite - ln(load) AS appetite")
    shares = with_endpoint_values(edges, log_weights, "appetite").selectExpr("""stack(2,
            src, src_appetite, 1 / (1 + exp(dst_appetite - src_appetite)),
            dst, dst_appetite, 1 / (1 + exp(src_appetite - dst_appetite))
        ) AS (id, appetite, share)""")
    return _save_loads(
        shares.groupBy("id").agg(
            F.max("appetite").alias("appetite"), F.sum("share").alias("load")
        )
    )


def _find_densest_band_cutoff(edges: DataFrame, bands: Bounded) -> dict:
    """Return the lower ``band`` cutoff that induces the densest subgraph, and its ``density``."""
    edge_bands = with_endpoint_values(edges, bands, "band").selectExpr(
        "least(src_band, dst_band) AS band", "0L AS n", "1L AS m"
    )
    counts = (
        edge_bands.union(bands.rows.selectExpr("band", "1L", "0L"))
        .groupBy("band")
        .agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    )
    # Bands are log-scaled, so this unpartitioned window sees at most a few thousand rows.
    band_window = Window.orderBy(desc("band"))
    density = F.sum("m").over(band_window) / F.sum("n").over(band_window)
    ranked = counts.select("band", density.alias("density")).orderBy(
        desc("density"), "band"
    )
    return ranked.first().asDict()
