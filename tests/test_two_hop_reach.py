"""Tests for the shuffle volume of approximate two-hop reach."""

from tagweave.operators.sketches import approx_two_hop_reach
from tests.support import chain, make_edges_df, collect_rows, get_shuffle_metrics, star


def test_hub_sketch_is_not_shuffled_per_neighbour(spark):
    result = approx_two_hop_reach(make_edges_df(spark, star(3000) + chain(4)))
    assert sum(get_shuffle_metrics(result, "dataSize")) < 3000 * 500
    stats_by_vertex = {
        vertex: (degree, reach) for vertex, degree, reach in collect_rows(result)
    }
    assert [stats_by_vertex.pop(f"c{i}") for i in range(1, 5)] == [
        (1, 2),
        (2, 3),
        (2, 3),
        (1, 2),
    ]
    assert len(stats_by_vertex) == 3001 and stats_by_vertex["hub"][0] == 3000
    assert all(abs(reach - 3000) <= 150 for _, reach in stats_by_vertex.values())
