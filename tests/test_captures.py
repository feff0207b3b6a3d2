"""Tests for parsing, profiling and loading capture lines. All lines, valid or not, are synthetic."""

import json
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tagweave.jobs.ingest import PostStore
from tagweave.operators.profiling import _decode_iteratively, infer_schema
from tagweave.plans.captures import infer_post_schema
from tagweave.sources import captures
from tests import brute_force as brute
from tests.support import assert_rows_equal, parametrize_query, make_df, make_post_json

JSON_TEXTS = st.text('a[]{}"\\', max_size=3)
JSON_VALUES = st.recursive(
    st.none() | st.integers(0, 3) | JSON_TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_TEXTS, children, max_size=3),
    max_leaves=12,
)
LINES_BY_KIND = {
    "blank": ["", " \t "],
    "malformed": [
        "<html>503</html>",
        "null",
        "3",
        '[{"id":1}]',
        '{"id":1',
        '{"id":"1","text":"cut sh',
        '{"id":1} trailing',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]}',
        '{"id":1,}',
        "{'id':1}",
        '{"other":NaN}',
        '{"other":"\\q"}',
        '{"other":"raw\ttab"}',
        "\N{NO-BREAK SPACE}",
    ],
    "mistyped": [
        '{"id":"1"}',
        '{"id":1.0}',
        '{"id":true}',
        '{"id":9223372036854775808}',
        '{"user":7}',
        '{"user":[]}',
        '{"user":{"id":""}}',
        '{"entities":{"hashtags":{}}}',
        '{"entities":{"hashtags":["a"]}}',
        '{"entities":{"hashtags":[{"text":"a"},{"text":3}]}}',
        '{"entities":{"hashtags":[{"text":["a"]}]}}',
    ],
    "notice": [
        "{}",
        '{"id":null,"user":null}',
        '{"ID":1}',
        '{"delete":3}',
        '{"damage":"none"}',
    ],
    "untagged": [
        ' {"id":-9223372036854775808} ',
        '{"user":{}}',
        '{"entities":{"hashtags":[null,{},{"text":null}]}}',
    ],
    "incomplete": [make_post_json(None, 2, ["a"]), make_post_json(1, None, [""])],
    "complete": [
        make_post_json(1, 2, ["a"]),
        make_post_json(1, 2, ["a"])[:-1] + ',"x":{"k":1,"k":2}}',
    ],
}


def make_lines_df(spark, **datasets):
    rows = [(dataset, line) for dataset, lines in datasets.items() for line in lines]
    return make_df(spark, rows, "dataset string, line string")


def make_delete_notice(post_id):
    return json.dumps({"delete": {"status": {"id": post_id}}})


def test_classifies_each_line_by_kind(spark):
    parsed = captures.parse_lines(make_lines_df(spark, **LINES_BY_KIND))
    assert_rows_equal(parsed.select("kind", "line"), parsed.select("dataset", "line"))


def test_tags_are_decoded_without_normalization(spark):
    line = r'{"entities":{"hashtags":[{"text":"\u00c9 "},null,{"text":"\ud840\udc00"},'
    line += r'{"text":"null"},{"text":"É "}]},"id":1,"id":1152921504606846977}'
    posts = captures.valid_posts(captures.parse_lines(make_lines_df(spark, d=[line])))
    assert_rows_equal(
        posts, [("d", 2**60 + 1, None, ["É ", "\U00020000", "null", "É "])]
    )


def test_delete_notice_requires_valid_line_and_integer_id(spark):
    lines = [make_delete_notice(post_id) for post_id in (1, "2", 3.0, None)]
    lines += [
        '{"id":"x","delete":{"status":{"id":4}}}',
        '{"id":9,"delete":{"status":{"id":5}}}',
    ]
    notices = captures.delete_notices(
        captures.parse_lines(make_lines_df(spark, d=lines))
    )
    assert_rows_equal(notices, [("d", 1), ("d", 5)])


def test_dataset_name_matches_file_name(spark, tmp_path):
    names = ["plain", "week 1+2 (50%).night.json"]
    for name in names:
        (tmp_path / name).write_text(make_post_json(1, 2, ["a"]))
    assert captures.dataset_names(spark, str(tmp_path)) == names
    assert_rows_equal(
        captures.read_captures(spark, str(tmp_path)).select("dataset"), zip(names)
    )
    assert_rows_equal(
        captures.read_posts(spark, str(tmp_path / names[1])), [(names[1], 1, 2, ["a"])]
    )
    nested = captures.read_nested_posts(spark, str(tmp_path / "plain"))
    assert_rows_equal(nested.select("user.id"), [(2,)])


def test_reload_overwrites_only_reloaded_datasets(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    initial_lines = [make_post_json(1, 1, ["old"]), "broken", ""]
    store.load(
        make_lines_df(
            spark,
            **{
                "kept": initial_lines,
                "changed": initial_lines,
                "now: 0%": initial_lines,
            },
        )
    )
    store.load(
        make_lines_df(
            spark, **{"changed": [make_post_json(2, 2, [])], "now: 0%": ['{"id":"1"}']}
        )
    )
    assert_rows_equal(store.posts(), [("kept", 1, 1, ["old"]), ("changed", 2, 2, [])])
    assert_rows_equal(
        store.quarantine(),
        [("kept", "broken", "malformed"), ("now: 0%", '{"id":"1"}', "mistyped")],
    )


def test_delete_notices_apply_idempotently_across_datasets(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    store.load(
        make_lines_df(
            spark,
            early=[
                make_delete_notice(1),
                make_delete_notice(404),
                make_post_json(None, 5, ["A"]),
            ],
            mixed=[make_post_json(1, 6, ["a", "b"]), make_post_json(2, 6, ["a"])],
            doomed=[make_post_json(1, 7, ["c"])],
        )
    )
    unaffected_files = sorted((tmp_path / "posts/dataset=early").iterdir())
    for _ in range(2):
        store.apply_delete_notices()
        assert_rows_equal(
            store.posts(), [("early", None, 5, ["A"]), ("mixed", 2, 6, ["a"])]
        )
        assert_rows_equal(
            store.deletion_effects(), [("a", 1, 2, 1), ("b", 0, 0, 1), ("c", 0, 0, 1)]
        )
    assert sorted((tmp_path / "posts/dataset=early").iterdir()) == unaffected_files


def test_reload_clears_dataset_deletion_history(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    other_lines = [make_post_json(2, 6, ["b"]), make_delete_notice(2)]
    store.load(
        make_lines_df(
            spark,
            reloaded=[make_post_json(1, 5, ["a"]), make_delete_notice(1)],
            other=other_lines,
        )
    )
    store.apply_delete_notices()
    store.load(make_lines_df(spark, reloaded=[make_post_json(3, 5, ["c"])]))
    assert_rows_equal(store.deletion_effects(), [("b", 0, 0, 1), ("c", 1, 1, 0)])


def test_infer_schema_handles_deeply_nested_arrays(spark):
    paths = infer_schema(
        make_lines_df(spark, x=['{"a":' + "[" * 14 + "1" + "]" * 14 + "}"])
    )
    json_types = ["array"] * 14 + ["number"]
    assert_rows_equal(
        paths,
        [
            ("a" + "[]" * depth, json_type, 1, 1)
            for depth, json_type in enumerate(json_types)
        ],
    )


def test_infer_schema_handles_nesting_beyond_recursion_limit(spark):
    # Synthetic input: real posts are never nested this deeply. The second line is truncated.
    line = '{"":' * 12_000 + '["]}", 1]' + "}" * 12_000
    paths = infer_schema(make_lines_df(spark, x=[line, line[:-1]]))
    depths = paths.groupBy("json_type").agg(F.max(length("path")), F.sum("n_lines"))
    deepest = [("array", 11_999, 1), ("string", 12_001, 1), ("number", 12_001, 1)]
    assert_rows_equal(depths, [("object", 11_998, 11_999), *deepest])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(value=JSON_VALUES, damage=st.integers(0, 60))
def test_iterative_decoder_matches_json_loads(value, damage):
    def try_decode(decode, *args):
        try:
            return decode(*args)
        except ValueError:
            return ValueError

    line = json.dumps(value)
    for text in (line, line[:damage] + line[damage + 1 :], line + line[damage:]):
        assert try_decode(_decode_iteratively, json.JSONDecoder(), text) == try_decode(
            json.loads, text
        )


def test_infer_schema_handles_edge_case_objects(spark):
    objects = ['{"a":1,"a":[[true],[]],"B":{}}', '{"a":[null,null,1e999]}']
    paths = infer_schema(
        make_lines_df(spark, x=[*objects, *LINES_BY_KIND["malformed"]], y=objects[:1])
    )
    assert_rows_equal(
        paths,
        [
            ("a", "array", 3, 2),
            ("a[]", "array", 2, 2),
            ("a[]", "null", 1, 1),
            ("a[]", "number", 1, 1),
            ("a[][]", "boolean", 2, 2),
            ("B", "object", 2, 2),
        ],
    )


@parametrize_query(infer_post_schema)
def test_infer_post_schema(result, data_dir):
    def iter_typed_paths(path, value):
        json_types = {
            "{": "object",
            "[": "array",
            '"': "string",
            "t": "boolean",
            "f": "boolean",
        }
        yield path, (
            "null" if value is None else json_types.get(json.dumps(value)[0], "number")
        )
        if isinstance(value, dict):
            for key, child in value.items():
                yield from iter_typed_paths(f"{path}.{key}", child)
        if isinstance(value, list):
            for child in value:
                yield from iter_typed_paths(f"{path}[]", child)

    datasets_by_path = defaultdict(list)
    for dataset, record in brute.read_objects(data_dir):
        for typed_path in {
            typed_path
            for item in record.items()
            for typed_path in iter_typed_paths(*item)
        }:
            datasets_by_path[typed_path].append(dataset)
    assert_rows_equal(
        result,
        [
            (*key, len(names), len(set(names)))
            for key, names in datasets_by_path.items()
        ],
    )
