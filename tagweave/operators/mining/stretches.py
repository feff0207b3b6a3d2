"""Partition a sequence of minimum-degree removals into segments that can be simulated in parallel.

A *segment* holds the vertices removed in a range of consecutive steps, with their degrees before
the first of those steps. Simulating it needs only its induced edges, because earlier vertices are
already removed and later ones never have the minimum degree. It is keyed by ``rest``, the number of
vertices after it. A whole graph is the segment with rest 0. There are two ways to split a segment:

* A **sweep** repeatedly removes all vertices below a degree threshold. This leaves a k-core, which
  trimming reaches regardless of removal order. If the core is too small, the threshold becomes the
  segment's ``ceiling``, a strict upper bound on its minimum degrees. Thresholds are chosen by
  binary search.
* An **advance** simulates the next steps exactly. It is used when a segment lies within one k-shell
  and has no core boundary to split at. These steps break up the shell so that sweeps can resume.

Both run in *passes*. In each pass, a task simulates removals on the segment's *fringe*, as many of
the lowest-degree vertices as fit in the task, and Spark then updates the degrees of the others.
A sparse graph, where removals cascade, therefore needs only a few sweeps, and a dense graph, where
the degree ordering barely changes, only a few advances.

Once the last segment is small enough, the search for its innermost core tries all remaining
thresholds in parallel. A k-core contains only vertices of degree at least k, so each threshold's
task receives only those, and simulates the *band* of shells between its core and the next. No task
ever holds a whole graph, and the resulting steps do not depend on the task size.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tagweave.operators.adjacency import Adjacency, ShrinkingEdges
from tagweave.operators.joins import lookup_join
from tagweave.operators.mining import replay
from tagweave.operators.relational import union_all
from tagweave.sources.scratch import Bounded, Saved, checkpoint, store

# Maximum combined number of vertices and edge endpoints per task.
TASK_LOAD = 1_000_000

_VERTEX_COLUMNS = ["rest", "id", "degree", "ceiling"]
_NEVER = 2**63 - 1


class TrimSegmenter:
    """Split each graph's trimming into segments and simulate them, counting ``passes``.

    Takes the output of ``save_degrees``. Segments are tables of ``(*keys, rest, id, degree,
    ceiling)`` plus per-segment statistics. The ``fate`` column holds a segment's status: ``played``
    if it fits in a task, ``tied`` if it is removed in one step, ``kept`` if trimming stops at its
    start, or ``skipped`` if it does not match the ``wanted`` predicate.
    """

    def __init__(self, vertices: Saved, graph: Adjacency, max_nodes: int):
        if max_nodes < 1:
            raise ValueError(f"max_nodes must be at least 1, not {max_nodes}")
        self.passes = self._densest = 0
        # A literal 0 would be constant-folded out of joins on this column, leaving no join key.
        self.whole = vertices.select(
            "*", "0 * degree AS rest", "bigint(NULL) AS ceiling"
        )
        self._load = vertices.count + 2 * vertices.measures["m"]
        self._graph = graph
        self._max_nodes = max_nodes
        self._keys = graph.keys
        self._stretch = [*graph.keys, "rest"]
        self._vertex = [*graph.keys, "id"]
        self._known = None if graph.keys else _known_stats_sql(vertices, max_nodes)

    def cut(self, segments: Bounded, wanted: str = "true") -> Bounded:
        """Split segments until each one has a status in ``fate``.

        ``wanted`` is a SQL predicate over a segment's ``rest`` and ``ceiling``, and over
        ``densest``: the maximum density, rounded down, of any graph at a split point so far. It
        must be true for a whole graph.
        """
        initial_df = segments.rows.select(*self._keys, *_VERTEX_COLUMNS)
        resolved_dfs = []
        if self._load <= TASK_LOAD:
            if segments is self.whole and self._known:
                return segments.select("*", *self._known)
            return segments.bounding(self._surveyed(initial_df, wanted))
        with ShrinkingEdges(self._graph) as edges:

            def classify(segments_df: DataFrame, *to_release: Saved) -> Saved:
                pending = self._sort_out(segments_df, wanted, resolved_dfs)
                for table in to_release:
                    table.release()
                if pending.count:
                    edges.shrink_to(pending, pending.measures["m"])
                return pending

            pending = classify(initial_df)
            while pending.count:
                load, passes_before = pending.measures["load"], self.passes
                while pending.measures["n_searching"]:
                    active = self._sweep(pending, edges.graph)
                    pending = classify(
                        self._split(pending, active, swept=True), pending, active
                    )
                # Allow advances as many passes as the search used, while they reduce load faster.
                pass_budget = max(self.passes - passes_before, 1)
                sweep_rate = (load - pending.measures["load"]) / pass_budget
                for _ in range(pass_budget if pending.count else 0):
                    load, active = pending.measures["load"], self._advance(
                        pending, edges.graph
                    )
                    pending = classify(
                        self._split(pending, active, swept=False), pending, active
                    )
                    if (
                        not pending.count
                        or load - pending.measures["load"] < sweep_rate
                    ):
                        break
        return segments.bounding(union_all(resolved_dfs))

    def finish(self, segments: Bounded) -> Saved:
        """Simulate and save each graph's last segment in bands, excluding its first few shells.

        The output has the same schema as ``play``. The edge count guarantees a large enough core at
        the first threshold, which is at most just above the density. If no vertex is below it, the
        first band starts after the first step. Each later band is twice as wide as the previous.
        """
        last_segment = segments.where("rest = 0")
        cap = self._max_nodes
        excess_edges = f"ends DIV 2 - {cap * (cap - 1) // 2}L"
        core_bound = (
            f"({excess_edges} + size - {cap} - 1) DIV greatest(size - {cap}, 1)"
        )
        threshold = (
            f"greatest(least({core_bound}, ends DIV (2 * size) + 1), lowest + 1)"
        )
        n_bands = "length(bin(greatest(degree - first, 0) DIV width + 1))"
        bands = last_segment.bounding(
            last_segment.rows.selectExpr(
                "*", f"{threshold} AS first", "(first + 3) DIV 4 AS width"
            )
            .where("fate = 'played' AND degree >= first")
            .selectExpr("*", f"explode(sequence(0, {n_bands} - 1)) AS band")
            .selectExpr(
                *self._stretch,
                "band",
                "id",
                "bigint(NULL) AS degree",
                "nvl(nullif(first + width * ((1L << band) - 1), lowest + 1), 0) AS low",
                "first + width * ((2L << band) - 1) AS high",
            )
        )
        groups = self._parts(bands, bands, self._graph, "band")
        return self.whole.save_part(self._play(groups, last_segment))

    def unfinished(self, segments: Bounded, finished: Saved) -> Bounded:
        """Drop the vertices ``finish`` simulated and mark the rest of the last segment skipped."""
        counts = finished.rows.groupBy(*self._keys, expr("0 * rest AS rest")).count()
        df = segments.rows.join(
            finished.select(*self._vertex).lookup, self._vertex, "left_anti"
        )
        updates = {
            "rest": expr("coalesce(count, rest)"),
            "size": expr("size - coalesce(count, 0)"),
            "fate": expr("if(count IS NULL, fate, 'skipped')"),
        }
        with_counts = lookup_join(df, finished.bounding(counts), self._stretch, "left")
        return segments.bounding(with_counts.withColumns(updates))

    def play(self, segments: Bounded) -> DataFrame:
        """Simulate the segments and return ``(*keys, rest, id, step, n, degree, kept)``.

        Each row describes the last state that contains the vertex: the ``step``-th state of its
        segment, which has ``n`` vertices. A skipped segment counts as one step.
        """
        runnable = segments.where("fate = 'played'").select(
            *self._stretch, "id", "degree", "0L AS low", f"{_NEVER} AS high"
        )
        return self._play(self._parts(runnable, runnable, self._graph), segments)

    def _play(self, groups: GroupedData, segments: Bounded) -> DataFrame:
        passthrough = segments.rows.where("fate <> 'played'").selectExpr(
            *self._stretch,
            "id",
            "1 AS step",
            "rest + size AS n",
            "degree",
            "fate = 'kept' AS kept",
        )
        task = replay.make_trim_simulator(self._keys, self._max_nodes)
        return self._in_tasks(task, groups, passthrough).union(passthrough)

    def _surveyed(self, segments_df: DataFrame, wanted: str) -> DataFrame:
        """Add statistics to segments that need no splitting, as literals for a single graph."""
        stats = self._survey(segments_df, wanted)
        if self._keys or len(rows := stats.collect()) != 1:
            return lookup_join(segments_df, stats, self._stretch)
        literals = {
            f.name: lit(rows[0][f.name]).cast(f.dataType) for f in stats.schema[1:]
        }
        return segments_df.withColumns(literals)

    def _sort_out(
        self, segments_df: DataFrame, wanted: str, resolved: list[DataFrame]
    ) -> Saved:
        """Append segments that have a status to ``resolved``; save and return the pending ones."""
        stats = checkpoint(
            self._survey(segments_df, wanted),
            n_finished="count(fate)",
            densest=f"greatest(max(if(rest = 0, ends DIV (2 * size), 0)), {self._densest})",
        )
        self._densest = stats.measures["densest"]
        with_stats = lookup_join(segments_df, stats, self._stretch)
        if stats.measures["n_finished"] or not stats.count:
            resolved.append(store(with_stats.where("fate IS NOT NULL")).rows)
        return store(
            with_stats.where("fate IS NULL"),
            m="sum(degree) DIV 2",
            load="coalesce(max(load), 0)",
            n_searching="count(threshold)",
        )

    def _survey(self, segments_df: DataFrame, wanted: str) -> DataFrame:
        """Compute per-segment ``size``, ``ends``, ``lowest``, ``load``, ``fate`` and ``threshold``.

        ``ends`` is the degree sum and ``lowest`` the minimum degree. The maximum core number is at
        least half the mean degree, and rarely reaches the mean.
        """
        lower_bound = "greatest(lowest, (ends - 1) DIV (2 * size))"
        midpoint = (
            f"least(({lower_bound} + least(ceiling, ends DIV size)) DIV 2, ceiling - 1)"
        )
        min_size = replay.min_nodes(self._max_nodes)
        status_sql = f"""CASE
            WHEN rest + size <= {self._max_nodes} OR rest + size - n_lowest < {min_size} THEN 'kept'
            WHEN n_lowest = size THEN 'tied'
            WHEN NOT ({wanted}) THEN 'skipped'
            WHEN load <= {TASK_LOAD} THEN 'played'
        END"""
        return (
            segments_df.groupBy(*self._stretch, "ceiling", "degree")
            .count()
            .groupBy(*self._stretch, "ceiling")
            .agg(
                expr("sum(count) AS size"),
                expr("sum(count * degree) AS ends"),
                expr("min(degree) AS lowest"),
                expr("min_by(count, degree) AS n_lowest"),
            )
            .selectExpr(
                "*",
                "size + least(ends, try_multiply(size, size - 1)) AS load",
                f"{self._densest}L AS densest",
            )
            .selectExpr(
                *self._stretch,
                "size",
                "ends",
                "lowest",
                "load",
                f"{status_sql} AS fate",
                f"if(ceiling <= lowest + 1, NULL, greatest({midpoint}, lowest + 1)) AS threshold",
            )
        )

    def _sweep(self, pending: Saved, graph: Adjacency) -> Saved:
        """Return each segment's k-core at its threshold, with degrees within that core."""
        task = replay.make_cascade_simulator(self._keys)
        searching = pending.where("threshold IS NOT NULL")
        active = searching.select(*self._stretch, "id", "degree", "threshold")
        active = self._pass(task, active, graph, sees_neighbours=False)
        while active.measures["n_due"]:
            active, previous = (
                self._pass(task, active, graph, sees_neighbours=False),
                active,
            )
            previous.release()
        return active

    def _advance(self, pending: Saved, graph: Adjacency) -> Saved:
        """Run one or more steps per segment and return the remaining vertices and degrees."""
        task = replay.make_step_simulator(self._keys, self._max_nodes)
        active = pending.select(
            *self._stretch, "id", "degree", "size", "lowest + 1 AS threshold"
        )
        return self._pass(task, active, graph, sees_neighbours=True)

    def _pass(
        self,
        task: replay.Task,
        active: Bounded,
        graph: Adjacency,
        sees_neighbours: bool,
    ) -> Saved:
        """Remove vertices below their threshold and apply the further removals the task finds."""
        self.passes += 1
        fringe = store(self._fringe(active))
        below_threshold = active.rows.where("degree < threshold").select(*self._vertex)
        targets = active if sees_neighbours else fringe
        groups = self._parts(fringe.in_each_pass(), targets.in_each_pass(), graph)
        cascaded = self._in_tasks(task, groups, below_threshold)
        to_remove = store(
            below_threshold.union(cascaded) if fringe.count else below_threshold
        )
        removed = to_remove.in_each_pass()
        df = active.rows.join(removed.lookup, self._vertex, "left_anti")
        updated = store(
            graph.degrees_without(df, removed), n_due="count_if(degree < threshold)"
        )
        fringe.release()
        to_remove.release()
        return updated

    def _fringe(self, active: Bounded) -> DataFrame:
        """Select each segment's fringe; ``outside`` is the minimum degree excluded from it."""
        loads = active.rows.groupBy(*self._stretch, "degree").agg(
            expr("sum(degree + 1) AS load")
        )
        cumsum = F.sum("load").over(
            Window.partitionBy(*self._stretch).orderBy("degree")
        )
        cutoff = f"coalesce(min(if(load > {TASK_LOAD}, degree, NULL)), max(degree) + 1) AS outside"
        limits = (
            loads.withColumn("load", cumsum).groupBy(*self._stretch).agg(expr(cutoff))
        )
        with_limits = lookup_join(active.rows, active.bounding(limits), self._stretch)
        return with_limits.where("degree < outside")

    def _parts(
        self, own: Bounded, targets: Bounded, graph: Adjacency, *cols: str
    ) -> GroupedData:
        """Group the ``own`` vertices and their edges to ``targets`` by segment and ``cols``."""
        keys = [*self._stretch, *cols]
        arcs = graph.send(own.select(*keys, "id", "id AS sender"))
        messages = arcs.join(
            targets.select(*keys, "id", "degree").lookup, [*keys, "id"]
        )
        return own.rows.unionByName(messages, allowMissingColumns=True).groupBy(*keys)

    def _in_tasks(
        self, task: replay.Task, groups: GroupedData, template: DataFrame
    ) -> DataFrame:
        return groups.applyInArrow(task, template.schema.toNullable())

    def _split(self, pending: Saved, active: Saved, swept: bool) -> DataFrame:
        """Split each segment before its ``active`` vertices, unless a sweep left too few."""
        counts = active.rows.groupBy(*self._stretch).agg(expr("count(1) AS n_staying"))
        if swept:
            counts = counts.where(f"rest + n_staying > {self._max_nodes}")
        new_degrees = active.in_each_pass().select(
            *self._vertex, "degree AS later_degree"
        )
        joined = pending.rows.join(new_degrees.lookup, self._vertex, "left")
        is_active = "n_staying IS NOT NULL AND later_degree IS NOT NULL"
        return lookup_join(
            joined, active.bounding(counts), self._stretch, "left"
        ).selectExpr(
            *self._vertex,
            f"if({is_active}, rest, rest + coalesce(n_staying, 0)) AS rest",
            f"if({is_active}, later_degree, degree) AS degree",
            f"if({is_active} OR NOT {swept}, ceiling, least(ceiling, threshold)) AS ceiling",
        )


def _known_stats_sql(vertices: Saved, max_nodes: int) -> list[str] | None:
    """Return SQL literals for a single graph's statistics if its measures determine its status.

    Each vertex that survives the first step adds between 1 and ``max_deg - min_deg`` to the surplus.
    """
    n = vertices.count
    deg_sum = 2 * vertices.measures["m"]
    max_deg = vertices.measures["top"]
    min_deg = (
        0
        if vertices.measures["n_isolated"]
        else vertices.measures["lowest_positive"] or 0
    )
    surplus = deg_sum - n * min_deg
    min_size = replay.min_nodes(max_nodes)
    if n <= max_nodes or surplus < min_size:
        status = "kept"
    elif surplus > (min_size - 1) * (max_deg - min_deg):
        status = "played"
    else:
        return None
    return [
        f"{n}L AS size",
        f"{deg_sum}L AS ends",
        f"{min_deg}L AS lowest",
        f"'{status}' AS fate",
    ]
