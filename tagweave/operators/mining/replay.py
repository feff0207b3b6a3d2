"""Executor-side trimming: simulates removal steps on a bounded graph partition within one task.

Each partition is a single Arrow table. It has one row with ``id`` and ``degree`` per local vertex,
plus one row per edge of each local vertex, with that vertex as ``sender`` and the neighbour as
``id``. Null degrees are computed from the edges within the partition.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Task = Callable[[pa.Table], pa.Table]


def min_nodes(max_nodes: int) -> int:
    """Return the minimum number of vertices that must remain after a step."""
    return max(max_nodes - 1, 1)


def make_trim_simulator(keys: list[str], max_nodes: int) -> Task:
    """Build a task that simulates a segment, returning ``(*keys, rest, id, step, n, degree, kept)``.

    The segment starts at the partition's ``low``-core (the whole partition if ``low`` is 0) and
    ends at its ``high``-core. A core counts only if it has more than ``max_nodes`` vertices.
    """

    def simulate_trim(table: pa.Table) -> pa.Table:
        partition = _GraphPartition(table)
        exit_step = np.zeros(partition.size, np.int32)
        exit_n = np.zeros(partition.size, np.int64)
        low = partition.value("low")
        high = partition.value("high")
        n = partition.value("rest") + partition.size
        step = 0
        for min_degree, to_remove in partition.steps():
            has_no_core = low > 0 and step == 0 and n <= max_nodes
            if has_no_core or (min_degree >= high and n > max_nodes):
                break
            if step or min_degree >= low:
                step = step + 1
                is_final = _should_stop(n, len(to_remove), max_nodes)
                exiting = np.logical_not(partition.gone) if is_final else to_remove
                exit_step[exiting], exit_n[exiting] = step, n
                if is_final:
                    n = 0
                    break
            n -= len(to_remove)
        columns = {
            **{key: partition.own[key] for key in keys},
            "rest": np.full(partition.size, n),
            "id": partition.own["id"],
            "step": exit_step,
            "n": exit_n,
            "degree": partition.degree,
            "kept": np.logical_not(partition.gone),
        }
        return pa.table(columns).filter(exit_step > 0)

    return simulate_trim


def make_cascade_simulator(keys: list[str]) -> Task:
    """Build a task returning ``(*keys, id)`` for fringe vertices sure to drop below ``threshold``."""

    def simulate_cascade(table: pa.Table) -> pa.Table:
        partition = _GraphPartition(table)
        threshold = partition.value("threshold")
        for min_degree, _ in partition.steps():
            if min_degree >= threshold:
                break
        return partition.followers(keys)

    return simulate_cascade


def make_step_simulator(keys: list[str], max_nodes: int) -> Task:
    """Build a task returning ``(*keys, id)`` for fringe vertices removed before any non-fringe one.

    Degrees of the fringe's neighbours are tracked; ``outside`` is a lower bound on all others.
    """

    def simulate_steps(table: pa.Table) -> pa.Table:
        partition = _GraphPartition(table)
        n = partition.value("rest") + partition.value("size")
        min_outside_degree = partition.value("outside")
        for min_degree, to_remove in partition.steps():
            if (
                min_degree >= min_outside_degree
                or max(to_remove) >= partition.size
                or _should_stop(n, len(to_remove), max_nodes)
            ):
                break
            n -= len(to_remove)
        return partition.followers(keys)

    return simulate_steps


def _should_stop(n: int, n_to_remove: int, max_nodes: int) -> bool:
    return n <= max_nodes or n - n_to_remove < min_nodes(max_nodes)


class _GraphPartition:
    """In-memory graph partition, indexing its ``size`` local vertices before their neighbours."""

    def __init__(self, table: pa.Table):
        is_local = table["sender"].is_null()
        self.own = table.filter(is_local)
        edges = table.filter(pc.invert(is_local))
        self.size = self.own.num_rows
        all_rows = pa.concat_tables([self.own, edges])
        ids = all_rows["id"].unique()
        vertex_indices = pc.index_in(all_rows["id"], ids).to_numpy()
        sender_indices = pc.index_in(edges["sender"], ids).to_numpy()
        degrees = np.bincount(sender_indices, minlength=len(ids))
        self._neighbours = vertex_indices[self.size :][np.argsort(sender_indices)]
        self._starts = [0, *np.cumsum(degrees).tolist()]
        if not all_rows["degree"].null_count:
            degrees[vertex_indices] = all_rows["degree"].to_numpy()
        self.degree = degrees.tolist()
        self.gone = [False] * len(ids)

    def value(self, column: str) -> int:
        """Return the value of a column that is constant across the local vertices."""
        return self.own[column][0].as_py()

    def steps(self) -> Iterator[tuple[int, list[int]]]:
        """Yield the minimum degree and its vertices, removing them when the generator resumes."""
        degrees = self.degree
        removed = self.gone
        buckets = defaultdict(set)
        for vertex, degree in enumerate(degrees):
            buckets[degree].add(vertex)
        while buckets:
            min_degree = min(buckets)
            to_remove = list(buckets.pop(min_degree))
            yield min_degree, to_remove
            for vertex in to_remove:
                removed[vertex] = True
            for vertex in to_remove:
                start, end = self._starts[vertex : vertex + 2]
                for neighbour in self._neighbours[start:end].tolist():
                    if removed[neighbour]:
                        continue
                    buckets[degrees[neighbour]].remove(neighbour)
                    if not buckets[degrees[neighbour]]:
                        del buckets[degrees[neighbour]]
                    degrees[neighbour] -= 1
                    buckets[degrees[neighbour]].add(neighbour)

    def followers(self, keys: list[str]) -> pa.Table:
        """Return the removed local vertices whose initial degree was at least ``threshold``."""
        removed = self.own.filter(self.gone[: self.size])
        return removed.filter(pc.field("degree") >= pc.field("threshold")).select(
            [*keys, "id"]
        )
