"""Common table expressions for the DuckDB SQL equivalents of the Spark queries."""

_LIST = "coalesce([h.text FOR h IN entities.hashtags IF h.text IS NOT NULL], [])"


def lower_sql(column: str) -> str:
    """Return a SQL expression that lowercases a column using full Unicode case mapping.

    DuckDB maps one character at a time. Unicode also has rules for a final sigma and for the
    dotted capital I, which Spark follows.
    """
    final_sigma = r"([\p{Lu}\p{Ll}]\pM*)Σ(\pM*(?:[^\p{Lu}\p{Ll}\pM]|$))"
    with_sigmas = rf"regexp_replace({column}, '{final_sigma}', '\1ς\2', 'g')"
    return f"lower(replace({with_sigmas}, 'İ', 'i' || chr(775)))"


def flat_posts_sql(source: str) -> str:
    """Return CTEs over nested posts, including ``flat``, ``uses``, ``pairs`` and ``tag_edges``."""
    return f"""
flat AS (
    SELECT *, list_sort(list_distinct([{lower_sql("text")} FOR text IN tags])) AS tag_set
    FROM (
        SELECT * EXCLUDE (id, "user", entities, text),
               id AS post_id, "user".id AS user_id, {_LIST} AS tags,
               make_timestamp(epoch_us(created_at)) AS created_utc
        FROM {source})),
uses AS (SELECT *, unnest(tag_set) AS tag FROM flat),
pairs AS (
    SELECT * FROM (SELECT * RENAME (tag AS src), unnest(tag_set) AS dst FROM uses) WHERE src < dst),
tag_counts AS (
    SELECT tag, count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_users
    FROM uses GROUP BY tag),
list_elements AS (
    SELECT tags, {lower_sql("text")} AS tag
    FROM (SELECT tags, unnest(tags) AS text FROM (SELECT DISTINCT tags FROM flat))),
tag_edges AS (
    SELECT a.tag AS src, b.tag AS dst, count(*) AS weight
    FROM list_elements a JOIN list_elements b USING (tags)
    WHERE a.tag < b.tag GROUP BY ALL)"""


def clean_edges_sql(table: str) -> str:
    """Return a query that deduplicates an undirected edge list and drops self-loops."""
    return f"""
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, max(weight) AS weight
    FROM {table} WHERE src <> dst GROUP BY 1, 2"""


POSTS = flat_posts_sql("posts")
ARRIVALS = flat_posts_sql("post_arrivals")

MEMBERS = f"""
members AS (
    SELECT DISTINCT list_id, {lower_sql("tag")} AS tag FROM watchlists WHERE tag IS NOT NULL)"""

STORED_GRAPH = f"""
edges AS ({clean_edges_sql("stored_edges")}),
arcs AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
vertices AS (SELECT src AS id FROM arcs UNION SELECT id FROM stored_vertices),
degrees AS (
    SELECT id, count(dst) AS degree FROM vertices LEFT JOIN arcs ON src = id GROUP BY id)"""


def _has_type_sql(path: str, type_name: str, json_expr: str = "doc") -> str:
    return (
        f"coalesce(json_type({json_expr}, '{path}'), 'NULL') IN ('NULL', '{type_name}')"
    )


def _integer_sql(path: str) -> str:
    is_integer = f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(json_extract_string(doc, '{path}') AS BIGINT) END"


def _is_null_sql(path: str) -> str:
    return _has_type_sql(path, "NULL")


PARSED_LINES = f"""
documents AS (
    SELECT dataset, line, CASE WHEN json_valid(line) THEN line END AS doc FROM post_lines),
fields AS (
    SELECT *, {_integer_sql("$.id")} AS post_id, {_integer_sql("$.user.id")} AS user_id,
           {_integer_sql("$.delete.status.id")} AS deleted_id,
           coalesce(json_extract(doc, '$.entities.hashtags[*]'), []) AS elements
    FROM documents),
parsed AS (
    SELECT dataset, line, post_id, user_id, deleted_id,
           [text FOR text IN [json_extract_string(e, '$.text') FOR e IN elements]
            IF text IS NOT NULL] AS tags,
           CASE
               WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
               WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN NOT ((post_id IS NOT NULL OR {_is_null_sql("$.id")})
                         AND (user_id IS NOT NULL OR {_is_null_sql("$.user.id")})
                         AND {_has_type_sql("$.user", "OBJECT")}
                         AND {_has_type_sql("$.entities", "OBJECT")}
                         AND {_has_type_sql("$.entities.hashtags", "ARRAY")}
                         AND len([e FOR e IN elements
                                  IF NOT ({_has_type_sql("$", "OBJECT", "e")}
                                          AND {_has_type_sql("$.text", "VARCHAR", "e")})]) = 0)
                   THEN 'mistyped'
               WHEN {_is_null_sql("$.id")} AND {_is_null_sql("$.user")} AND {_is_null_sql("$.entities")}
                   THEN 'notice'
               WHEN len(tags) = 0 THEN 'untagged'
               WHEN post_id IS NULL OR user_id IS NULL THEN 'incomplete'
               ELSE 'complete'
           END AS kind
    FROM fields),
line_posts AS (SELECT * FROM parsed WHERE kind IN ('untagged', 'incomplete', 'complete'))"""
