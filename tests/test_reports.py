"""Tests for report files and the command-line interfaces."""

import json

import pytest
from pyspark.errors import AnalysisException

from tagweave import cli
from tagweave.jobs.topic_reports import mine_capture, write_watchlist_reports
from tagweave.operators.reports import report_entries
from tagweave.plans import __main__ as query_runner
from tagweave.plans.posts import top_pairs
from tagweave.sources.report_files import read_reports, write_reports
from tests.support import (
    SMALL_POSTS,
    assert_rows_equal,
    make_df,
    make_posts_df,
    make_post_json,
)

SMALL_REPORT = {
    "density": 1.0,
    "nb_unique_users": 9,
    "nb_unique_tweets": 12,
    "nodes": ["data", "ml", "spark"],
    "edges": [
        {"edge": "dataml", "source": "data", "destination": "ml"},
        {"edge": "dataspark", "source": "data", "destination": "spark"},
        {"edge": "mlspark", "source": "ml", "destination": "spark"},
    ],
}


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def write_capture(path, posts):
    path.parent.mkdir(exist_ok=True)
    # The last line is deliberately malformed to simulate a truncated capture.
    path.write_text(
        "\n".join([*(make_post_json(*post) for post in posts), '{"id":23,"user":'])
    )
    return path


def list_visible_names(directory):
    return sorted(
        path.name for path in directory.iterdir() if not path.name.startswith(".")
    )


def test_cli_overwrites_only_its_own_output_files(run, tmp_path, capsys):
    report_dir = tmp_path / "out/posts.json"
    report_dir.mkdir(parents=True)
    names = ["notes.txt", "posts.json.3.subgr.json", "posts.json.DENSEST.subgr.json"]
    for name in names:
        (report_dir / name).write_text("older")

    run(write_capture(tmp_path / "posts.json", SMALL_POSTS), tmp_path / "out")

    assert list_visible_names(tmp_path / "out") == ["posts.json"]
    assert list_visible_names(report_dir) == names
    assert [(report_dir / name).read_text() for name in names[:2]] == ["older", "older"]
    assert json.loads((report_dir / names[2]).read_text()) == SMALL_REPORT
    assert (
        capsys.readouterr().out == f"{report_dir / names[2]}: 3 tags, density 1.000\n"
    )


def test_cli_creates_one_output_directory_per_capture(run, spark, tmp_path):
    write_capture(
        tmp_path / "in/week 1+2.jsonl",
        [*SMALL_POSTS, (9, 9, list("abcdefghijklmnopq"))],
    )
    write_capture(tmp_path / "in/quiet", [(1, 1, ["only", "two"])])
    (tmp_path / "in/empty.json").touch()

    run(tmp_path / "in", tmp_path / "out", "--each", "--topics", 2, "--no-cap")

    assert list_visible_names(tmp_path / "out") == [
        "empty.json",
        "quiet",
        "week 1+2.jsonl",
    ]
    assert_rows_equal(
        read_reports(spark, str(tmp_path / "out")).select("path", "rank", "density"),
        [
            ("week 1+2.jsonl/week 1+2.jsonl.DENSEST.subgr.json", 0, 8.0),
            ("week 1+2.jsonl/week 1+2.jsonl.1.subgr.json", 1, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["in"],
        ["in", ""],
        ["in", "out", "--epsilon=-0.1"],
        ["in", "out", "--max-nodes=0"],
    ],
)
def test_usage_errors(run, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2


def test_query_runner_does_not_overwrite_existing_output(
    spark, table_folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(query_runner, "build_session", lambda: spark)
    arguments = ["top_pairs", table_folders["awkward"], str(tmp_path / "out")]
    query_runner.main(arguments)
    assert_rows_equal(spark.read.parquet(arguments[2]), top_pairs(spark, arguments[1]))
    with pytest.raises(AnalysisException, match="already exists"):
        query_runner.main(arguments)


def test_mine_capture_requires_input_and_output_paths(spark):
    with pytest.raises(ValueError, match="required"):
        mine_capture(spark, "posts.json", "")


def watchlists(spark):
    rows = [(7, "data"), (7, "ml"), (7, "spark"), (8, "solo"), (9, "unused")]
    return make_df(spark, rows, "list_id bigint, tag string")


def test_watchlist_reports_are_written_to_disk(spark, tmp_path):
    write_watchlist_reports(
        watchlists(spark), make_posts_df(spark, SMALL_POSTS), str(tmp_path), "lists"
    )
    paths = sorted(tmp_path.glob("lists/lists.*"))
    single_tag_stats = {"density": 0.0, "nb_unique_users": 1, "nb_unique_tweets": 1}
    assert {path.name: json.loads(path.read_text()) for path in paths} == {
        "lists.7.subgr.json": SMALL_REPORT,
        "lists.8.subgr.json": {**single_tag_stats, "nodes": ["solo"], "edges": []},
    }


def test_reports_round_trip_with_skewed_topic_sizes(spark, tmp_path):
    size, special_char_tag = 300_000, 'a "b",\n\\'
    path_expr = "if(id < 0, 'd/d.1.subgr.json', 'd/d.DENSEST.subgr.json') AS path"
    tags = spark.range(-1, size + 1).selectExpr(path_expr, "string(id) AS tag")
    nodes = tags.replace("-1", special_char_tag, "tag").selectExpr(
        "*", "1L AS n_posts", "2L AS n_users"
    )
    edges = spark.range(size).selectExpr(
        path_expr, "'0' AS src", "string(id + 1) AS dst"
    )
    write_reports(report_entries(nodes, edges, ["path"]), str(tmp_path))

    small, large = (
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("d/d.*"))
    )
    assert (small["nodes"], small["edges"], small["nb_unique_users"]) == (
        [special_char_tag],
        [],
        2,
    )
    assert large["nodes"] == sorted(map(str, range(size + 1)))
    assert [edge["destination"] for edge in large["edges"]] == large["nodes"][1:]
    edge_counts = read_reports(spark, str(tmp_path)).selectExpr("rank", "size(edges)")
    assert_rows_equal(edge_counts, [(0, size), (1, 0)])
