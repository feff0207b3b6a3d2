"""K2-treap: a compressed quadtree of weighted points that stores the maximum of every cell.

A node is a square cell of the grid. It holds the cell's maximum-weight point, and its children are
the quadrants that contain other points (Brisaboa, de Bernardo, Konow and Navarro, "K2-Treaps: Range
Top-k Queries in Compact Space", 2014). Nodes are numbered in breadth-first order and have no
pointers: a four-bit mask records which children exist, and a rank query on the bitmap locates them.
Coordinates are stored relative to the cell, and weights are delta-encoded against the parent's.
"""

import io
from dataclasses import dataclass, fields, replace
from typing import Self

import numpy as np

from tagweave.llm.batches import enumerate_parts, counts_to_offsets

# Each iteration splits the top half of a query's open ranges, or this many if that is more.
_MIN_SPLIT = 16
_BIT_SPREAD_STEPS = [
    (1 << step, ((1 << 64) - 1) // ((1 << (1 << step)) + 1))
    for step in range(4, -1, -1)
]


class _ColumnArrays:
    """Mixin for dataclasses whose fields are arrays of equal length."""

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(
            *(getattr(self, field.name).take(indices) for field in fields(self))
        )

    @classmethod
    def joined(cls, *parts: Self) -> Self:
        return cls(
            *(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(cls))
        )


@dataclass(frozen=True)
class QueryTerms:
    """Query terms as weighted rows of the grid. ``owners`` holds each term's query ID."""

    owners: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ColumnRanges(_ColumnArrays):
    """Per-query ranges of ``2 ** heights`` columns starting at ``firsts``, with score upper bounds.

    For a single column, the bound is the exact score.
    """

    owners: np.ndarray
    firsts: np.ndarray
    heights: np.ndarray
    bounds: np.ndarray

    def best_first(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by query, descending bound and column, and the per-query ranks."""
        order = np.lexsort((self.firsts, -self.bounds, self.owners))
        return order, enumerate_parts(np.bincount(self.owners))[1]


@dataclass(frozen=True)
class _SearchPaths(_ColumnArrays):
    """Traversal state of each term within a range: the current node and its weight.

    When a path reaches a point in its term's row, it is copied with ``descending`` set to false.
    The copy stays at that node and follows the point's column as the range is split further.
    """

    ranges: np.ndarray
    terms: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray
    descending: np.ndarray


def encode_treap(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> bytes:
    """Build and serialize a treap of one or more distinct points. All values must be below 2^31.

    The output holds the height and maximum weight, followed by four arrays per level: the parents'
    child bitmap and the nodes' rows, columns and weight deltas. Each uses the smallest dtype that fits.
    """
    morton_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
    order = np.argsort(morton_codes)
    morton_codes = morton_codes[order]
    points = weights[order].astype(np.int64) << 32 | order
    height = int(max(rows.max(), columns.max(), 1)).bit_length()
    parent_cells = np.zeros(1, np.int64)
    parent_weights = points.max(keepdims=True) >> 32
    arrays = [np.array([height, parent_weights[0]])]
    while len(morton_codes):
        cells = morton_codes >> 2 * height
        cell_starts = np.flatnonzero(np.diff(cells, prepend=-1))
        maxima = np.maximum.reduceat(points, cell_starts)
        cells = cells[cell_starts]
        parents = parent_cells.searchsorted(cells >> 2)
        bitmap = np.zeros(4 * len(parent_cells), bool)
        bitmap[4 * parents + (cells & 3)] = True
        max_indices = maxima & 0xFFFFFFFF
        cell_mask = (1 << height) - 1
        arrays += [
            np.packbits(bitmap),
            rows[max_indices] & cell_mask,
            columns[max_indices] & cell_mask,
            parent_weights[parents] - (maxima >> 32),
        ]
        remaining = points != np.repeat(
            maxima, np.diff(cell_starts, append=len(points))
        )
        morton_codes = morton_codes[remaining]
        points = points[remaining]
        parent_cells = cells
        parent_weights = maxima >> 32
        height = height - 1
    buffer = io.BytesIO()
    np.savez(
        buffer, *(array.astype(np.min_scalar_type(array.max())) for array in arrays)
    )
    return buffer.getvalue()


class Treap:
    """A treap deserialized for searching. ``n_visited`` counts the ranges split so far."""

    def __init__(self, encoded: bytes):
        header, *levels = np.load(io.BytesIO(encoded)).values()
        self._height, self._top = header.tolist()
        self._rows, self._columns, self._drops = (
            np.concatenate(levels[i::4], dtype=np.int32, casting="unsafe")
            for i in (1, 2, 3)
        )
        sizes = [4 * len(nodes) for nodes in levels[1::4]]
        level_bitmaps = [
            np.unpackbits(bits, count=size) for bits, size in zip(levels[4::4], sizes)
        ]
        bitmap = np.concatenate([*level_bitmaps, np.zeros(sizes[-1], np.uint8)])
        # A set bit's rank is the child's node ID. The root is never a child, so 0 means no child.
        self._children = np.cumsum(bitmap, dtype=np.int32) * bitmap
        self.n_visited = 0

    def top_columns(
        self, terms: QueryTerms, thresholds: np.ndarray, size: int
    ) -> ColumnRanges:
        """Return each query's top ``size`` columns that score at least its threshold, in rank order.

        Thresholds must be positive. A column's score is the dot product of its point weights and
        the query's row weights, with ties broken by column. The search is best-first branch and
        bound: a query's paths descend together through column ranges, highest bound first, until
        no remaining range can improve the results.
        """
        queries = np.arange(len(thresholds))
        term_ids = np.arange(len(terms.rows), dtype=np.int32)
        zeros = np.zeros_like(queries)
        thresholds = thresholds.copy()
        ranges = ColumnRanges(
            queries,
            zeros,
            np.full(len(thresholds), self._height, np.int32),
            thresholds.copy(),
        )
        root_state = (
            np.full(len(term_ids), value, np.int32) for value in (0, self._top)
        )
        paths = _SearchPaths(
            terms.owners, term_ids, *root_state, np.ones(len(term_ids), bool)
        )
        top_k = ranges.take(queries[:0])
        while len(ranges.owners):
            order, ranks = ranges.best_first()
            query_ids = ranges.owners[order]
            is_open = (ranges.heights[order] > 0) & (
                ranges.bounds[order] >= thresholds[query_ids]
            )
            n_open = np.bincount(query_ids[is_open], minlength=len(thresholds))
            should_split = ranks < np.maximum(n_open // 2, _MIN_SPLIT)[query_ids]
            deferred, deferred_paths = _part(
                ranges, paths, order[is_open & ~should_split]
            )
            halves, paths = self._split(
                *_part(ranges, paths, order[is_open & should_split]), terms
            )

            is_candidate = (halves.heights == 0) & (
                halves.bounds >= thresholds[halves.owners]
            )
            top_k = ColumnRanges.joined(
                top_k, halves.take(np.flatnonzero(is_candidate))
            )
            order, ranks = top_k.best_first()
            kth_best = top_k.take(order[ranks == size - 1])
            top_k, thresholds[kth_best.owners] = (
                top_k.take(order[ranks < size]),
                kth_best.bounds,
            )

            np.add(deferred_paths.ranges, len(halves.owners), out=deferred_paths.ranges)
            ranges = ColumnRanges.joined(halves, deferred)
            paths = _SearchPaths.joined(paths, deferred_paths)
        return top_k

    def _split(
        self, ranges: ColumnRanges, paths: _SearchPaths, terms: QueryTerms
    ) -> tuple[ColumnRanges, _SearchPaths]:
        """Bisect every range and return the halves with the paths that continue into them."""
        self.n_visited += len(ranges.owners)
        heights = (ranges.heights - 1).take(paths.ranges)
        rows = terms.rows.take(paths.terms)
        on_row = self._rows.take(paths.nodes) == rows & (2 << heights) - 1
        matched = np.flatnonzero(on_row | ~paths.descending)
        points = paths.take(matched)
        halves = 2 * points.ranges + (
            self._columns.take(points.nodes) >> heights.take(matched) & 1
        )
        parts = [
            replace(points, ranges=halves, descending=np.zeros(len(matched), bool))
        ]
        quadrants = 4 * paths.nodes + 2 * (rows >> heights & 1)
        for half in (0, 1):
            children = self._children.take(quadrants + half)
            active = np.flatnonzero(paths.descending & (children > 0))
            parents = paths.take(active)
            children = children.take(active)
            weights = parents.weights - self._drops.take(children)
            parts.append(
                _SearchPaths(
                    2 * parents.ranges + half,
                    parents.terms,
                    children,
                    weights,
                    parents.descending,
                )
            )
        paths = _SearchPaths.joined(*parts)

        bounds = np.zeros(2 * len(ranges.owners), np.int64)
        np.add.at(bounds, paths.ranges, terms.weights.take(paths.terms) * paths.weights)
        heights = np.repeat(ranges.heights - 1, 2)
        starts = np.repeat(ranges.firsts, 2) + ((np.arange(len(bounds)) & 1) << heights)
        return ColumnRanges(np.repeat(ranges.owners, 2), starts, heights, bounds), paths


def _part(
    ranges: ColumnRanges, paths: _SearchPaths, indices: np.ndarray
) -> tuple[ColumnRanges, _SearchPaths]:
    """Select the ranges at ``indices`` and their paths, renumbering the ranges from 0."""
    id_map = np.full(len(ranges.owners), -1, np.int32)
    id_map[indices] = np.arange(len(indices))
    new_ids = id_map.take(paths.ranges)
    return ranges.take(indices), replace(paths, ranges=new_ids).take(
        np.flatnonzero(new_ids >= 0)
    )


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero before every bit of each value, for Morton (Z-order) encoding."""
    values = values.astype(np.int64)
    for shift, mask in _BIT_SPREAD_STEPS:
        values = (values | values << shift) & mask
    return values
