"""Tests for physical plan properties that affect scalability on a cluster."""

import os
import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tagweave.operators.adjacency import Adjacency
from tagweave.operators.audiences import find_audience_candidates
from tagweave.operators.graph import degrees, induced_edges, to_neighbours
from tagweave.operators.joins import bloom_filter_rows, lookup_join, anti_join_history
from tagweave.operators.mining.peeling import peeling_states
from tagweave.operators.mining.topics import MiningSettings, dense_subgraphs
from tagweave.operators.relational import top_per_group
from tagweave.operators.watchlists import cap_watchlists
from tagweave.plans import (
    captures,
    posts,
    watchlists,
)
from tagweave.session import shared_folder
from tagweave.sources import scratch
from tests.support import (
    assert_rows_equal,
    chain,
    clique,
    make_edges_df,
    get_executed_plan,
    make_df,
    make_posts_df,
    collect_rows,
)


def test_scan_prunes_unused_nested_fields(spark, table_folders, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(posts.top_pairs(spark, table_folders["awkward"]))
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert read_schemas == [
        "struct<entities:struct<hashtags:array<struct<text:string>>>>"
    ]


def test_json_is_parsed_by_a_single_operator(spark, table_folders):
    plan = get_executed_plan(captures.read_posts(spark, table_folders["awkward"]))
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "lazy_query",
    [
        posts.tag_stats,
        posts.cooccurrence,
        posts.trending_tags,
        watchlists.watchlist_timeline,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, table_folders, lazy_query):
    plan = get_executed_plan(lazy_query(spark, table_folders["awkward"]))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_hub_causes_no_skew_when_vertices_are_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.enabled", "false")
    edges = spark.range(60_000).selectExpr(
        "concat('a', id) AS src", "if(id % 3 = 0, 'hub', concat('z', id)) AS dst"
    )
    vertices = scratch.checkpoint(degrees(edges))
    for joined, rows_per_edge in [
        (induced_edges(edges, vertices), 1),
        (to_neighbours(edges, vertices), 2),
    ]:
        partition_sizes = [
            n for _, n in collect_rows(joined.groupBy(spark_partition_id()).count())
        ]
        assert sum(partition_sizes) == rows_per_edge * 60_000
        assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 16


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(900).selectExpr(
        "if(id < 800, nullif(id % 4, 3), id) AS key", "id DIV 9"
    )
    lookup_df = make_df(
        spark, [(0, 1), (0, 2), (1, 3), (None, 4), (850, 5)], "key int, value int"
    )
    joined = lookup_join(df, scratch.checkpoint(lookup_df), ["key"], how)
    assert "_salt" in get_executed_plan(joined)
    assert_rows_equal(joined, df.join(lookup_df, "key", how))


def test_broadcasts_only_tables_under_size_threshold(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 10_000)
    payloads = {"'x'": True, "repeat('x', 5000)": False, "sequence(1, 999)": False}
    for payload, is_small in payloads.items():
        checkpointed = scratch.checkpoint(
            spark.range(5).selectExpr("id", f"{payload} AS payload")
        )
        assert (
            "Broadcast"
            in get_executed_plan(spark.range(9).join(checkpointed.lookup, "id"))
        ) == is_small


def test_broadcast_decision_uses_table_size_after_filtering(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 10_000)
    large_table = scratch.checkpoint(spark.range(5000))
    for condition, is_small in [("id < 5", True), ("id > 5", False)]:
        plan = get_executed_plan(
            lookup_join(spark.range(9), large_table.where(condition), ["id"])
        )
        assert ("Broadcast" in plan) == is_small


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_applies_partial_limit_before_ranking(spark, limit):
    df = spark.range(9000).selectExpr("if(id < 2, id, 2) AS key", "id")
    top_df = top_per_group(df, ["key"], [desc("id")], limit)
    assert_rows_equal(
        top_df, [(0, 0, 1), (1, 1, 1), *((2, 9000 - i, i) for i in range(1, limit + 1))]
    )
    assert re.search(
        r"WindowGroupLimit .* Partial|pmod\(xxhash64", get_executed_plan(top_df)
    )


def test_tags_are_filtered_to_members_before_any_shuffle_or_pairing(
    spark, table_folders
):
    plan = get_executed_plan(watchlists.subgraph_edges(spark, table_folders["awkward"]))
    bottom_up_lines = reversed(plan[: plan.index("FileScan parquet")].splitlines())
    operators = re.findall(
        r"Generate|LeftSemi|Exchange hashpartitioning", "\n".join(bottom_up_lines)
    )
    assert operators[:3] == ["Generate", "LeftSemi", "Exchange hashpartitioning"]


def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 8000, numPartitions=16).selectExpr("id DIV 8000 AS key")
    joined = lookup_join(df, make_df(spark, [(0,)], "key bigint"), ["key"])
    assert (
        max(n for _, n in collect_rows(joined.groupBy(spark_partition_id()).count()))
        <= 4000
    )


def test_mining_releases_edges_from_completed_rounds(spark, as_if_large):
    with scratch.scratch_scope(spark) as folder:
        graph = Adjacency.of(make_edges_df(spark, chain(14)))
        table_counts = [
            len(os.listdir(folder.removeprefix("file:")))
            for _ in peeling_states(graph, 2.0)
        ]
        # Writes the edges, then a bucketed copy, then both again once under 25% of edges remain.
        assert table_counts == [1, 2, 2, 2, 2, 2, 4]
        assert len(os.listdir(folder.removeprefix("file:"))) == 2
        graph.release()
        assert not os.listdir(folder.removeprefix("file:"))
    assert not spark.catalog.listTables(pattern="tagweave*")


def test_peeling_round_avoids_edge_shuffle_and_hub_skew(spark, as_if_large):
    edges = spark.range(30_000).selectExpr(
        "concat('a', id) AS src", "if(id % 3 = 0, 'hub', concat('z', id)) AS dst"
    )
    graph = Adjacency.of(edges)
    vertices = scratch.checkpoint(graph.degrees())
    updated_degrees = graph.degrees_without(
        vertices.rows.where("degree = 1"), vertices.where("degree > 1")
    )
    plan = get_executed_plan(updated_degrees)
    assert "Broadcast" not in plan and "Bucketed: true" in plan
    edge_side_plan = plan[
        plan.index("ShuffledHashJoin") : plan.index("FileScan parquet")
    ]
    assert edge_side_plan and not re.search("Exchange|Sort", edge_side_plan)
    assert_rows_equal(
        updated_degrees.groupBy("degree").count(), [(0, 10_000), (1, 40_000)]
    )

    partition_sizes = [
        n
        for _, n in collect_rows(
            graph.send(vertices).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 1.3 * sum(
        partition_sizes
    ) / len(partition_sizes)


def test_all_ranks_are_mined_from_one_copy_of_the_edges(spark):
    edges = make_edges_df(spark, clique(8) + clique(5, "b") + clique(3, "c"))
    with scratch.scratch_scope(spark) as folder:
        topics = dense_subgraphs(edges, MiningSettings(topics=3))
        assert len(os.listdir(folder.removeprefix("file:"))) == 1
        initial_states = [
            extraction.peeling.states[0] for extraction in topics.extractions
        ]
    assert [(state.count, state.measures["m"]) for state in initial_states] == [
        (16, 41),
        (8, 13),
        (3, 3),
    ]


def test_peeling_round_on_small_graph_has_no_file_scan(spark):
    graph = Adjacency.of(make_edges_df(spark, chain(5)))
    vertices = scratch.checkpoint(graph.degrees())
    updated_degrees = graph.degrees_without(
        vertices.rows.where("degree > 1"), vertices.where("degree = 1")
    )
    assert "FileScan" not in get_executed_plan(updated_degrees)
    assert_rows_equal(updated_degrees, [("c2", 1), ("c3", 2), ("c4", 1)])


def test_capping_watchlists_reads_each_post_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tag_lists = [
        ["A", "b", "other"],
        ["alone"],
        ["Twice", "twice"],
        ["apart", "other"],
        [],
    ]
    posts_df = make_posts_df(spark, [(i, i, tags) for i, tags in enumerate(tag_lists)])
    member_rows = [
        (1, tag) for tag in ("a", "b", "alone", "twice", "apart", "unused")
    ] + [(2, "a")]
    members = make_df(spark, member_rows, "list_id bigint, tag string")
    capped_df = cap_watchlists(
        members, posts_df.mapInArrow(count_rows, posts_df.schema)
    )
    isolated = [(1, "alone", 0), (1, "twice", 0), (1, "apart", 0), (2, "a", 0)]
    assert_rows_equal(capped_df, [(1, "a", 1), (1, "b", 1), *isolated])
    assert rows_read.value == len(tag_lists)


def test_cooccurrence_uses_one_scan_and_no_joins(spark, table_folders):
    plan = get_executed_plan(posts.cooccurrence(spark, table_folders["awkward"]))
    assert plan.count("FileScan") == 1 and not re.search("Join|Expand|Reused", plan)


def test_high_activity_users_do_not_inflate_candidate_pairs(spark):
    users = spark.range(160_000).selectExpr(
        "string(id DIV 8) AS tag", "pmod(xxhash64(id), 500) AS user_id", "8L AS size"
    )
    assert (
        find_audience_candidates(users, threshold=0.5, recall=0.995).count() < 150_000
    )


def test_bloom_filter_prunes_history_without_shuffle_for_large_batch(
    spark, as_if_large
):
    batch = scratch.checkpoint(spark.range(0, 200_000, 100))
    candidates = bloom_filter_rows(spark.range(200_000), batch, ["id"])
    assert (
        candidates.where("id % 100 = 0").count() == 2000 and candidates.count() < 4500
    )
    assert "Exchange" not in get_executed_plan(candidates).split("Range")[0]


def test_anti_join_returns_only_rows_missing_from_history(spark, as_if_large):
    schema = "tag string, id int"
    history = make_df(spark, [("a", None), ("a", 1)], schema)
    new_df = anti_join_history(
        make_df(spark, [("a", None), ("b", None), ("a", 2)], schema),
        history,
        ["tag", "id"],
    )
    assert_rows_equal(new_df, [("b", None), ("a", 2)])


def test_materialized_rows_use_shared_folder_and_are_not_recomputed(spark):
    folder = shared_folder(spark).removeprefix("file:")
    nondeterministic_df = spark.range(9).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS id"
    )
    checkpointed = scratch.checkpoint(nondeterministic_df).rows
    stored = scratch.store(nondeterministic_df).rows
    assert all(collect_rows(df) == collect_rows(df) for df in (checkpointed, stored))
    checkpoint_file = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    assert all(folder in path for path in [checkpoint_file, *stored.inputFiles()])


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_table = scratch.store(spark.range(3))
    with scratch.scratch_scope(spark) as folder:
        assert all(
            folder in path for path in scratch.store(spark.range(3)).rows.inputFiles()
        )
    assert not os.path.exists(folder.removeprefix("file:"))
    assert outer_table.rows.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
