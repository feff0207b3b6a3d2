"""Strict JSON parsing for individual lines of a capture file.

Spark's JSON reader is lenient in two ways that would let corrupt records through: it ignores
trailing content after the first value, and it coerces any value to a string for string fields.
To catch both, each line is wrapped in an envelope ending in a sentinel that the parser must reach,
and hashtag texts are read as variants so that their type can be validated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    when,
    xxhash64,
)

from tagweave.functions.binding import bind_once
from tagweave.functions.tags import clean_tag_list

POST_SCHEMA = """struct<
    id: bigint,
    user: struct<id: bigint>,
    entities: struct<hashtags: array<struct<text: variant>>>,
    delete: string
>"""
_DELETE_NOTICE_SCHEMA = "struct<delete: struct<status: struct<id: bigint>>>"
_ANY_OBJECT_SCHEMA = "struct<id: string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_post_line(line: Column) -> Column:
    """Parse a line into a struct of ``(kind, post_id, user_id, tags, deleted_id)``.

    ``kind`` is the first of these that applies:

    - ``blank``: empty or whitespace only;
    - ``malformed``: not exactly one JSON object;
    - ``mistyped``: an id is not a 64-bit integer, or the tags are not objects with a string text;
    - ``notice``: no id, user or entities, as in a delete notice;
    - ``untagged``: a post without tags;
    - ``incomplete``: a post with a missing post id or user id;
    - ``complete``.

    For the first three kinds, all other fields are null.
    """
    return bind_once(
        _parse_single_object(line, POST_SCHEMA),
        lambda post: when(
            _is_valid_post(post), _extract_valid_fields(line, post)
        ).otherwise(_build_parsed_struct(_classify_invalid_line(line))),
    )


def _parse_single_object(line: Column, schema: str) -> Column:
    """Parse a line, returning null unless it is exactly one JSON object matching the schema."""
    sentinel = xxhash64(line).cast("string")
    envelope = concat(lit('{"objects":['), line, lit(',{"id":'), sentinel, lit("}]}"))
    return bind_once(
        from_json(
            envelope, f"objects array<{schema}>, damage string", _STRICT_JSON_OPTIONS
        ),
        lambda parsed: when(
            parsed["damage"].isNull()
            & (get(parsed["objects"], 1)["id"].cast("string") == sentinel),
            get(parsed["objects"], 0),
        ),
    )


def _get_hashtag_texts(post: Column) -> Column:
    return post["entities"]["hashtags"]["text"]


def _is_valid_post(post: Column) -> Column:
    has_non_string_tag = exists(
        _get_hashtag_texts(post), lambda v: ~schema_of_variant(v).isin("STRING", "VOID")
    )
    return post.isNotNull() & ~coalesce(has_non_string_tag, lit(False))


def _extract_valid_fields(line: Column, post: Column) -> Column:
    post_id, user_id = post["id"], post["user"]["id"]
    notice = from_json(line, _DELETE_NOTICE_SCHEMA, _STRICT_JSON_OPTIONS)
    deleted_id = when(post["delete"].isNotNull(), notice["delete"]["status"]["id"])

    def build_record(tags: Column) -> Column:
        kind = (
            when(
                post_id.isNull() & post["user"].isNull() & post["entities"].isNull(),
                "notice",
            )
            .when(size(tags) == 0, "untagged")
            .when(post_id.isNull() | user_id.isNull(), "incomplete")
            .otherwise("complete")
        )
        return _build_parsed_struct(kind, post_id, user_id, tags, deleted_id)

    return bind_once(
        clean_tag_list(_get_hashtag_texts(post).cast("array<string>")), build_record
    )


def _classify_invalid_line(line: Column) -> Column:
    return (
        when(line.rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(_parse_single_object(line, _ANY_OBJECT_SCHEMA).isNull(), "malformed")
        .otherwise("mistyped")
    )


def _build_parsed_struct(
    kind: Column,
    post_id: Column | None = None,
    user_id: Column | None = None,
    tags: Column | None = None,
    deleted_id: Column | None = None,
) -> Column:
    return struct(
        kind.alias("kind"),
        lit(post_id).cast("bigint").alias("post_id"),
        lit(user_id).cast("bigint").alias("user_id"),
        lit(tags).cast("array<string>").alias("tags"),
        lit(deleted_id).cast("bigint").alias("deleted_id"),
    )
