"""Small input tables for the tests. All posts and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_HASHTAG_TYPE = pa.struct({"text": pa.string(), "indices": pa.list_(pa.int32())})
_POST_FIELDS = {
    "id": pa.int64(),
    "created_at": _TIMESTAMP_TYPE,
    "lang": pa.string(),
    "text": pa.string(),
    "user": pa.struct({"id": pa.int64(), "screen_name": pa.string()}),
    "entities": pa.struct({"hashtags": pa.list_(_HASHTAG_TYPE)}),
}
_EDGE_FIELDS = {
    "edge": pa.string(),
    "src": pa.string(),
    "dst": pa.string(),
    "weight": pa.int64(),
}

SCHEMAS = {
    "posts": _POST_FIELDS,
    "post_arrivals": {
        "arrival_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        **_POST_FIELDS,
    },
    "post_lines": {"line_id": pa.int64(), "dataset": pa.string(), "line": pa.string()},
    "stored_edges": _EDGE_FIELDS,
    "fresh_edges": _EDGE_FIELDS,
    "stored_vertices": {"id": pa.string(), "label": pa.string()},
    "watchlists": {"list_id": pa.int64(), "tag": pa.string()},
    "blocked_tags": {"tag": pa.string(), "reason": pa.string()},
    "tag_labels": {"tag": pa.string(), "theme": pa.string(), "fold": pa.int32()},
}

# Covers empty and padded strings, NFC and NFD forms of one accent, special lowercasing rules, pairs
# that collide when concatenated, digits, separators, and characters that sort differently in UTF-16.
EDGE_CASE_TAGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "ab",
    "bc",
    "c",
    "é",
    "e\u0301",
    "ΟΔΟΣ",
    "οδος",
    "İz",
]
EDGE_CASE_TAGS += ["7", "1:2", "u7", 'q"\\', "\uff5e", "\U00020000"]
DATASETS = ["007", "week 1 [50%]+.jsonl", "_a=b.json", "12:00 é"]
START_TIME = datetime(2024, 3, 1, 22, tzinfo=UTC)


def write(tables, data_dir):
    """Write every table in ``SCHEMAS`` to ``data_dir`` as Parquet. Omitted tables are empty."""
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_skewed_tables(seed=7):
    """Generate skewed tables where one user and one tag each appear in about a third of rows."""
    rng = random.Random(seed)
    tags = [*EDGE_CASE_TAGS, *(f"Tag{i}" for i in range(45))]
    vertex_ids = sorted({tag.lower() for tag in tags} | {"A", "Tag1"})

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def make_post():
        start = rng.randrange(len(tags))
        texts = rng.choices(
            tags[start : start + 9], k=rng.choice([0, 1, 2, 2, 3, 4, 7])
        )
        texts += rng.choice([[], [], ["Hub"]])
        hashtags = [maybe_null({"text": maybe_null(text)}) for text in texts]
        user_id = rng.choice([7, 2**62 + rng.randrange(12), rng.randrange(-3, 9)])
        minutes = rng.choice([0, 24 * 60, 72 * 60]) + 15 * rng.randrange(16)
        return {
            "id": maybe_null(2**60 + rng.randrange(260)),
            "created_at": maybe_null(START_TIME + timedelta(minutes=minutes)),
            "user": maybe_null({"id": maybe_null(user_id)}),
            "entities": maybe_null({"hashtags": maybe_null(hashtags)}),
        }

    def make_arrival(arrival_id, row):
        delay = timedelta(seconds=rng.choice([0, 5, 5, 3600, 3601, -90_000, 90_000]))
        return {
            "arrival_id": arrival_id,
            "received_at": (row["created_at"] or START_TIME) + delay,
            **row,
        }

    def make_line(row):
        text = json.dumps(
            {**row, "created_at": "then"}, ensure_ascii=rng.random() < 0.5
        )
        delete_notice = json.dumps({"delete": {"status": {"id": row["id"]}}})
        edge_case_lines = [
            delete_notice,
            delete_notice,
            text[:-9],
            "",
            " ",
            "[1]",
            text.replace('"id": ', '"id": 0.', 1),
        ]
        return rng.choice(edge_case_lines) if rng.random() < 0.2 else text

    def make_edge():
        start = rng.randrange(len(vertex_ids))
        src, dst = rng.choices([*vertex_ids[start : start + 9], "hub"], k=2)
        return {
            "src": maybe_null(src),
            "dst": maybe_null(dst),
            "weight": rng.choice([None, 1, 2, 9]),
        }

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    posts = add_duplicates([make_post() for _ in range(300)])
    feed = add_duplicates([make_post() for _ in range(150)] + posts[:20])
    return {
        "posts": [*posts, {}],
        "post_arrivals": [make_arrival(i, row) for i, row in enumerate(feed)],
        "post_lines": [
            {"line_id": -1, "dataset": "quiet.json", "line": '{"limit":{"track":3}}'},
            *(
                {"line_id": i, "dataset": rng.choice(DATASETS), "line": make_line(row)}
                for i, row in enumerate(posts)
            ),
        ],
        "stored_edges": add_duplicates([make_edge() for _ in range(520)]),
        "fresh_edges": add_duplicates([make_edge() for _ in range(200)]),
        "stored_vertices": [
            {"id": v, "label": maybe_null(v.upper())}
            for v in [*vertex_ids[::2], "alone"]
        ],
        "watchlists": [
            {"list_id": list_id, "tag": maybe_null(tag)}
            for list_id, size in enumerate([0, 1, 4, 25, 70])
            for tag in ["unused", *rng.choices(tags, k=size)]
        ],
        "blocked_tags": [
            {"tag": tag} for tag in ["HUB", "hub", None, " a", "", "unused"]
        ],
        "tag_labels": [
            {"tag": name, "theme": f"theme{i // 8}", "fold": i % 3}
            for i, name in enumerate([*vertex_ids[::3], "unused"])
        ],
    }
