"""Tests for jobs that maintain tables: overwrite on rerun, idempotency and crash recovery."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagweave.jobs import topic_tables
from tagweave.jobs.graph_tables import (
    MergedGraph,
    import_edge_list,
    read_graph,
    write_tag_graph,
)
from tagweave.jobs.incremental import (
    PostArchive,
    TagCounts,
    TagGraph,
    iter_daily_batches,
)
from tagweave.operators.cooccurrence import weighted_tag_edges
from tagweave.operators.edge_lists import edge_union
from tagweave.operators.mining.topics import MiningSettings
from tagweave.operators.tag_stats import tag_stats
from tagweave.sources import key_ranges
from tagweave.sources.batch_table import BatchTable, PartitionedBatchTable
from tests import brute_force as brute
from tests.support import (
    ARRIVAL_SCHEMA,
    SMALL_POSTS,
    SimulatedCrash,
    assert_rows_equal,
    clique,
    make_edges_df,
    get_executed_plan,
    make_df,
    make_posts_df,
    stopping_at_commit,
)

WEIGHTED_EDGE_SCHEMA = "src string, dst string, weight bigint"


def at(day, hour=0):
    return datetime(2024, 3, day, hour, tzinfo=UTC)


def test_batch_table_upserts_and_compacts(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    table = BatchTable(spark, str(tmp_path), schema, sum_by_key, ["key"], max_parts=2)
    assert_rows_equal(table.read(), [])
    for batch in ["b-1", "a", "b-1", "c", "a", "d"]:
        table.apply(batch, make_df(spark, [("all", 1), (batch, 1)], schema))
    assert table.batches() == ["b-1", "a", "c", "d"]
    assert_rows_equal(
        table.read(), [("all", 4), ("a", 1), ("b-1", 1), ("c", 1), ("d", 1)]
    )
    assert_rows_equal(table.applied_in("a"), [("all", 1), ("a", 1)])
    active = {path.split("/")[-2] for path in table.read().inputFiles()}
    superseded = {path.split("/")[-1] for path in table.superseded()}
    assert (len(active), len(superseded), active & superseded) == (2, 3, set())
    with pytest.raises(ValueError, match="batch name"):
        table.apply("../elsewhere", table.read())


def test_compaction_rewrites_only_the_key_ranges_that_changed(
    spark, tmp_path, monkeypatch
):
    def sum_by_key(df):
        return df.groupBy("tag", "time").agg(F.sum("n").alias("n")).where("n <> 0")

    def upsert(batch, deltas):
        table.apply(
            batch, make_df(spark, [(*key, n) for key, n in deltas.items()], schema)
        )
        expected.update(deltas)

    def compact_and_verify():
        table.compact()
        assert_rows_equal(table.read(), [(*key, n) for key, n in expected.items() if n])
        return {path.rpartition(str(tmp_path))[2] for path in table.read().inputFiles()}

    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 25)
    schema = "tag string, time timestamp, n bigint"
    expected = Counter()
    table = BatchTable(spark, str(tmp_path), schema, sum_by_key, ["tag", "time"])
    timestamps = [at(1) + timedelta(microseconds=i) for i in range(50)]
    upsert(
        "all",
        dict.fromkeys(
            product([None, "", "hub", "\uff5e", "\U00020000"], timestamps), 1
        ),
    )
    files_before = compact_and_verify()

    upsert(
        "few", {(None, None): 1, ("hub", timestamps[30]): -1, ("\U00020001", None): 1}
    )
    with stopping_at_commit(1), pytest.raises(SimulatedCrash):
        table.compact()
    files_after = compact_and_verify()
    assert (len(files_before), len(files_before - files_after)) == (11, 3) and len(
        files_after - files_before
    ) <= 5
    superseded = {path.removeprefix(str(tmp_path)) for path in table.superseded()}
    assert files_before - files_after < superseded and len(superseded) == 3 + 2

    upsert("again", dict.fromkeys(expected, 2))
    assert compact_and_verify().isdisjoint(files_after)
    upsert("gone", {key: -n for key, n in expected.items()})
    assert not compact_and_verify()


def test_rerun_overwrites_both_graph_tables(spark, tmp_path):
    write_tag_graph(make_posts_df(spark, SMALL_POSTS), str(tmp_path))
    write_tag_graph(make_posts_df(spark, [(1, 1, ["Y", "x"])]), str(tmp_path))
    graph = read_graph(spark, str(tmp_path))
    assert_rows_equal(graph.edges, [("xy", "x", "y", 1)])
    assert_rows_equal(graph.vertices, [("x", "x"), ("y", "y")])


def test_rejected_edge_rows_are_quarantined(spark, tmp_path):
    rows = [
        ("b", "a", 1),
        ("a", "b", 5),
        ("a", "b", None),
        ("c", "c", 1),
        (None, "d", 1),
    ]
    graph = import_edge_list(make_df(spark, rows, WEIGHTED_EDGE_SCHEMA), str(tmp_path))
    assert_rows_equal(graph.edges, [("a", "b", 5, 3, True)])
    assert_rows_equal(graph.vertices, [("a", "a"), ("b", "b")])
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows_equal(
        quarantine, [("c", "c", 1, "self_loop"), (None, "d", 1, "null_end")]
    )


def test_graph_merge_is_idempotent(spark, tmp_path):
    graph = MergedGraph(spark, str(tmp_path))
    vertices = make_df(
        spark, [("a", "Alpha"), ("alone", None)], "id string, label string"
    )
    stored_edges = make_df(
        spark, [("a", "b", 9), ("a", "c", 9), ("b", "c", 9)], WEIGHTED_EDGE_SCHEMA
    )
    graph.merge("old", stored_edges, vertices)
    new_edges = make_df(
        spark, [("a", "b", 1), ("a", "c", None), ("c", "d", None)], WEIGHTED_EDGE_SCHEMA
    )
    for batch in ("new", "new", "new-again"):
        graph.merge(batch, new_edges)
        expected = [("a", "b", 1), ("a", "c", 9), ("b", "c", 9), ("c", "d", None)]
        assert_rows_equal(graph.read().edges.drop("origin"), expected)
    assert_rows_equal(
        graph.read().vertices, [("a", "Alpha"), *((v, v) for v in ("alone", *"bcd"))]
    )


def test_incremental_merge_writes_only_affected_keys(spark, tmp_path):
    graph = MergedGraph(spark, str(tmp_path))
    stored_edges = make_df(
        spark, [(*sorted(edge), 1) for edge in clique(30)], WEIGHTED_EDGE_SCHEMA
    )
    new_edges = make_df(
        spark, [("a1", "a2", 5), ("a1", "new", 2)], WEIGHTED_EDGE_SCHEMA
    )
    graph.merge("old", stored_edges)
    graph.merge("small", new_edges)
    written_tables = [
        pq.read_table(*tmp_path.glob(f"{name}/*-small"))
        for name in ("edges", "vertices")
    ]
    assert [len(table) for table in written_tables] == [2, 3]
    assert_rows_equal(graph.read().edges, edge_union(stored_edges, new_edges))
    graph.compact()
    assert_rows_equal(graph.read().edges, edge_union(stored_edges, new_edges))
    assert "Exchange" not in get_executed_plan(graph.read().edges)


def test_rerun_overwrites_both_topic_tables(spark, tmp_path):
    topic_tables.write_topic_tables(
        make_posts_df(spark, [(1, 1, list("wxyz"))]), str(tmp_path)
    )
    members, edges = topic_tables.write_topic_tables(
        make_posts_df(spark, SMALL_POSTS), str(tmp_path)
    )
    assert_rows_equal(
        members, [(0, "data", 2, 4, 3), (0, "ml", 2, 3, 3), (0, "spark", 2, 5, 3)]
    )
    assert_rows_equal(
        edges, [(0, "data", "ml"), (0, "data", "spark"), (0, "ml", "spark")]
    )


def test_daily_topics_rerun_overwrites_only_input_days(spark, tmp_path):
    def write_topics(*posts):
        posts_df = make_df(spark, posts, "created_at timestamp, tags array<string>")
        return topic_tables.write_daily_topics(
            posts_df, str(tmp_path), MiningSettings(topics=1)
        )

    write_topics(
        (at(1, 23), list("abc")),
        (at(2), list("abc")),
        (at(3), list("abc")),
        (None, list("nop")),
    )
    history = write_topics((at(2, 9), list("xyz")), (at(3), ["no topic"]))
    tags_by_day = {date(2024, 3, 1): "abc", date(2024, 3, 2): "xyz"}
    assert_rows_equal(
        history, [(day, 0, tag, 2) for day, tags in tags_by_day.items() for tag in tags]
    )


def test_interrupted_mining_resumes_after_last_committed_rank(
    spark, tmp_path, monkeypatch
):
    edges = clique(8) + clique(5, "b") + clique(3, "c")
    edges_df = make_edges_df(spark, edges)
    path = str(tmp_path)
    with stopping_at_commit(2), pytest.raises(SimulatedCrash):
        topic_tables.mine_with_checkpoints(edges_df, path)

    edge_counts = []
    extract_topic = topic_tables.extract_topic

    def extract_topic_spy(graph, settings, vertices):
        edge_counts.append(vertices.measures["m"])
        return extract_topic(graph, settings, vertices)

    monkeypatch.setattr(topic_tables, "extract_topic", extract_topic_spy)
    members = topic_tables.mine_with_checkpoints(edges_df, path)
    assert_rows_equal(members, brute.member_rows(brute.mine(brute.graph_of(edges))))
    assert edge_counts == [13, 3]

    for other_edges, settings in [
        (edges[1:], MiningSettings()),
        (edges, MiningSettings(4, 0.5)),
    ]:
        with pytest.raises(ValueError, match="another graph or other settings"):
            topic_tables.mine_with_checkpoints(
                make_edges_df(spark, other_edges), path, settings
            )


@pytest.mark.parametrize("commit", [1, 2])
@pytest.mark.parametrize(
    "kind, rebuild", [(TagCounts, tag_stats), (TagGraph, weighted_tag_edges)]
)
def test_interrupted_or_replayed_batch_is_applied_exactly_once(
    spark, tmp_path, kind, rebuild, commit
):
    arrivals = [
        *SMALL_POSTS[:4],
        (3, 10, ["spark", "edited"]),
        (None, None, ["New", "ml"]),
    ]
    kind(spark, str(tmp_path)).apply("archive", make_posts_df(spark, SMALL_POSTS))
    with stopping_at_commit(commit), pytest.raises(SimulatedCrash):
        kind(spark, str(tmp_path)).apply("day", make_posts_df(spark, arrivals))

    restarted_job = kind(spark, str(tmp_path))
    for batch in ("day", "day", "same-posts-resent"):
        restarted_job.apply(batch, make_posts_df(spark, arrivals))
    assert_rows_equal(
        restarted_job.table.read(),
        rebuild(make_posts_df(spark, SMALL_POSTS + arrivals)),
    )


def test_older_arrival_never_overwrites_newer_record(spark, tmp_path):
    archive = PostArchive(spark, str(tmp_path))
    initial_posts = [
        (1, ["a"]),
        (1, ["a"]),
        (1, ["b"]),
        (2, ["a"]),
        (2, ["b"]),
        (None, ["lost"]),
    ]
    archive.start(
        make_df(
            spark, [(0, None, None, i, 7, t) for i, t in initial_posts], ARRIVAL_SCHEMA
        )
    )
    arrivals = [
        (1, at(15, 23), None, 2, 7, ["older"]),
        (3, at(16), None, 2, None, []),
        (2, at(16), None, 2, 7, ["same time, lower number"]),
        (9, at(15), None, 3, 7, ["new"]),
        (4, at(16), None, None, 7, ["lost too"]),
    ]
    daily_batches = list(iter_daily_batches(make_df(spark, arrivals, ARRIVAL_SCHEMA)))
    assert [day for day, _ in daily_batches] == ["2024-03-15", "2024-03-16"]
    for day, batch_df in [*reversed(daily_batches), *daily_batches]:
        archive.apply(day, batch_df)

    unchanged = [(1, 7, ["a"], "kept"), (1, 7, ["b"], "kept")]
    upserted = [(2, None, [], "replaced"), (3, 7, ["new"], "inserted")]
    assert_rows_equal(archive.read().drop("created_at"), unchanged + upserted)
    assert_rows_equal(
        archive.quarantine.read().select("tags"), [(["lost"],), (["lost too"],)]
    )


def test_partitioned_table_reads_only_committed_batches(spark, tmp_path):
    schema = "hour bigint, tag string"
    table = PartitionedBatchTable(spark, str(tmp_path), schema, "hour")
    assert_rows_equal(table.read(), [])
    table.apply("first", make_df(spark, [(-1, "a"), (2, None)], schema))
    with stopping_at_commit(1), pytest.raises(SimulatedCrash):
        table.apply("second", make_df(spark, [(2, "lost"), (3, "lost")], schema))
    for _ in range(2):
        table.apply("second", make_df(spark, [(2, "b")], schema))
    assert_rows_equal(table.read(), [(-1, "a"), (2, None), (2, "b")])
    assert_rows_equal(table.read([2, 3, 4]), [(2, None), (2, "b")])
    assert_rows_equal(table.applied_in("first", [-1]), [(-1, "a")])
