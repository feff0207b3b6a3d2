"""Build the k-core hierarchy of a graph: a tree of the connected components of every k-core.

Running connected components once per k would take as many runs as the maximum core number.
Instead, each vertex follows neighbours of equal or higher core number to a local maximum, its
``peak``, to which it is connected in every k-core that contains the vertex. The graph is then
contracted to its peaks, keeping the highest-level edge between each pair. A single connected
components run over the contracted graph, replicated per level, finds all groups.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag

from tagweave.operators.graph import ENDS, Graph, to_neighbours, with_endpoint_values
from tagweave.operators.joins import lookup_join
from tagweave.operators.network.components import connected_components
from tagweave.operators.network.cores import save_core_numbers
from tagweave.operators.relational import union_all
from tagweave.sources.scratch import Saved, checkpoint, store

_LEVELS_UP_TO = "explode(sequence(1L, level)) AS level"


@dataclass(frozen=True)
class Hierarchy:
    """The nested k-core components (groups) of a graph and their vertex membership.

    ``groups`` has columns ``(level, name, n, m, density, n_own, parent_level, parent_name)``.
    ``level`` is the minimum degree within the group and ``name`` is its smallest vertex id.
    ``n`` and ``m`` include nested groups; ``n_own`` does not. Top-level groups have no parent.

    ``members`` has columns ``(id, level, name)`` and maps each vertex to its innermost group.
    """

    groups: DataFrame
    members: DataFrame


def core_hierarchy(edges: DataFrame) -> Hierarchy:
    """Build the hierarchy of connected k-core components for all k."""
    graph = store(edges.select(*ENDS))
    vertices = _find_peaks(graph.rows, save_core_numbers(graph.rows))
    contracted_edges = _passes(graph.rows, vertices)
    graph.release()

    layers = _connect_layers(vertices.rows, contracted_edges.rows)
    totals = layers.rows.groupBy("level", "root").agg(
        F.min("name").alias("name"),
        *(F.sum(column).alias(column) for column in ("n", "m", "n_own")),
    )
    # A component with no vertices at its own level duplicates the component one level higher.
    groups = layers.bounding(totals.where("n_own > 0"))
    peak_roots = layers.rows.select("level", "root", "peak")
    peak_groups = checkpoint(lookup_join(peak_roots, groups, ["level", "root"]))
    level_window = Window.partitionBy("peak").orderBy("level")
    parent_cols = {
        f"parent_{column}": lag(column).over(level_window)
        for column in ("level", "name")
    }
    tree = peak_groups.rows.withColumns(parent_cols).where("peak = root")
    group_names = peak_groups.select("peak", "level", "name")
    return Hierarchy(
        tree.selectExpr(
            "level", "name", "n", "m", "m / n AS density", "n_own", *parent_cols
        ),
        lookup_join(vertices.rows, group_names, ["peak", "level"]).select(
            "id", "level", "name"
        ),
    )


def _find_peaks(edges: DataFrame, cores: Saved) -> Saved:
    """Compute ``(id, level, peak)`` by pointer jumping, doubling the distance each iteration."""
    ranks = cores.select("id", "struct(core, degree, hash(id) AS lot, id) AS height")
    candidates = to_neighbours(edges, ranks).unionByName(ranks.rows)
    pointers = candidates.groupBy("id").agg(expr("max(height).id AS peak"))
    assignments = checkpoint(
        cores.rows.join(pointers, "id").selectExpr("id", "core AS level", "peak")
    )
    while True:
        next_hops = lookup_join(
            assignments.rows,
            assignments.select("id AS peak", "peak AS beyond"),
            ["peak"],
        )
        assignments = checkpoint(
            next_hops.selectExpr(
                "id", "level", "beyond AS peak", "beyond <> peak AS moved"
            ),
            n_moved="count_if(moved)",
        )
        if not assignments.measures["n_moved"]:
            return assignments


def _passes(edges: DataFrame, vertices: Saved) -> Saved:
    """Count edges per peak pair and level as ``(src, dst, level, m)``, including self-loops."""
    assignments = vertices.select("id", "struct(level, peak) AS place")
    peak_edges = with_endpoint_values(edges, assignments, "place").selectExpr(
        "least(src_place.peak, dst_place.peak) AS src",
        "greatest(src_place.peak, dst_place.peak) AS dst",
        "least(src_place.level, dst_place.level) AS level",
    )
    return checkpoint(peak_edges.groupBy(*ENDS, "level").agg(count("*").alias("m")))


def _connect_layers(vertices: DataFrame, contracted_edges: DataFrame) -> Saved:
    """Add ``root`` to each ``_build_layers`` row: the smallest connected peak at that level."""
    layers = checkpoint(_build_layers(vertices, contracted_edges)).rows
    max_levels = (
        contracted_edges.where("src <> dst")
        .groupBy(*ENDS)
        .agg(F.max("level").alias("level"))
    )
    layer_edges = max_levels.selectExpr(*ENDS, _LEVELS_UP_TO).selectExpr(
        *(f"struct(level, {endpoint} AS peak) AS {endpoint}" for endpoint in ENDS)
    )
    components = connected_components(
        Graph(layers.selectExpr("struct(level, peak) AS id"), layer_edges)
    )
    roots = components.selectExpr("id.level", "id.peak", "component.peak AS root")
    return checkpoint(layers.join(roots, ["level", "peak"]))


def _build_layers(vertices: DataFrame, contracted_edges: DataFrame) -> DataFrame:
    """Return ``(peak, level, n_own, n, m, name)``: per-peak totals at or above each level.

    A peak's core number never exceeds its degree, so there are at most twice as many layers as
    edges.
    """
    vertex_defaults = ["0L AS n", "string(NULL) AS name"]
    entries = [
        vertices.selectExpr("peak", "level", "1L AS n", "id AS name", "0L AS m"),
        contracted_edges.selectExpr("src AS peak", "level", *vertex_defaults, "m"),
        vertices.where("id = peak").selectExpr(
            "peak", _LEVELS_UP_TO, *vertex_defaults, "0L AS m"
        ),
    ]
    level_totals = (
        union_all(entries)
        .groupBy("peak", "level")
        .agg(
            F.sum("n").alias("n_own"),
            F.sum("m").alias("m"),
            F.min("name").alias("name"),
        )
    )
    cumulative_window = "OVER (PARTITION BY peak ORDER BY level DESC)"
    return level_totals.selectExpr(
        "peak",
        "level",
        "n_own",
        f"sum(n_own) {cumulative_window} AS n",
        f"sum(m) {cumulative_window} AS m",
        f"min(name) {cumulative_window} AS name",
    )
