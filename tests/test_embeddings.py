"""Tests for vertex embedding iterations: correctness and data movement."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tagweave.operators import blocks, graph
from tagweave.operators.learning.embeddings import embed_in_blocks, embed_vertices
from tests.support import (
    chain,
    clique,
    record_calls,
    make_edges_df,
    random_edges,
    collect_rows,
)


def test_embeddings_match_neighbour_averaging_and_join_edges_once(spark, monkeypatch):
    pairs = random_edges(random.Random(10), 30, 90)
    edges = make_edges_df(spark, pairs)
    neighbourhoods = defaultdict(set)
    for pair in pairs:
        for vertex in pair:
            neighbourhoods[vertex].update(pair)
    expected = {
        v: np.array(initial_vector)
        for v, _, initial_vector in collect_rows(embed_vertices(edges, passes=0))
    }
    for _ in range(4):
        sums = {
            v: sum(
                expected[u] / np.sqrt(len(neighbourhoods[u]) - 1)
                for u in neighbourhoods[v]
            )
            for v in neighbourhoods
        }
        expected = {v: total / np.linalg.norm(total) for v, total in sums.items()}

    join_calls = record_calls(monkeypatch, graph, "lookup_join")
    rows = collect_rows(embed_vertices(edges))
    assert sorted(row[:2] for row in rows) == sorted(
        (v, len(neighbourhoods[v]) - 1) for v in neighbourhoods
    )
    assert all(
        np.allclose(actual, expected[v], rtol=0, atol=1e-12) for v, _, actual in rows
    )
    assert len(join_calls) == 2


@pytest.mark.parametrize("n_blocks", [4, 32])
def test_small_cliques_around_hub_are_not_split_across_blocks(spark, n_blocks):
    pairs = [pair for group in range(600) for pair in clique(5, f"g{group}-")]
    members = sorted({vertex for pair in pairs for vertex in pair})
    pairs += [("hub", member) for member in members]
    partitioned_edges = blocks._partition_edges(
        make_edges_df(spark, pairs).selectExpr("*", "1D AS weight"), n_blocks
    )
    blocks_by_vertex = defaultdict(set)
    block_sizes = np.zeros(n_blocks)
    for src, dst, _, block in collect_rows(partitioned_edges):
        block_sizes[block] += 1
        for vertex in (src, dst):
            blocks_by_vertex[vertex].add(block)
    assert {len(blocks_by_vertex[member]) for member in members} == {1}
    assert (
        block_sizes.sum() == len(pairs) and block_sizes.max() < 2 * block_sizes.mean()
    )


def test_initial_vectors_derive_from_id_hashes_and_compress_below_half_size(spark):
    edges = make_edges_df(spark, chain(3000))
    initial_state = embed_in_blocks(edges.selectExpr("*", "1 AS weight"), 32, passes=0)
    payloads = [
        payload
        for _, (name, payload) in initial_state._packed.collect()
        if name == "vectors"
    ]
    assert (
        sum(len(pa.compress(payload, "lz4")) for payload in payloads)
        < sum(map(len, payloads)) / 2
    )

    components_sql = ", ".join(
        f"(pmod(xxhash64(id, {i}), 1000000) + 0.5D) / 1e6 - 0.5" for i in range(32)
    )
    rows = collect_rows(
        initial_state.finish().rows.selectExpr(
            "slice(vector, 1, 32)", f"array({components_sql})"
        )
    )
    actual, expected = map(np.array, zip(*rows))
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert len(actual) == 3000 and np.allclose(actual, expected, rtol=0, atol=1e-15)
