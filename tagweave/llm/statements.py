"""Brute-force DuckDB reference SQL that returns the same rows as some of ``queries``."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Gaps and islands: merge each document's distinct ``marked`` positions into contiguous spans.
_SPANS = """
runs AS (
    SELECT doc_id, {'start': min(place), 'end': max(place) + 1} AS span, count(*) AS size
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
          FROM marked)
    GROUP BY doc_id, run),
covered AS (
    SELECT doc_id, list(span ORDER BY span) AS spans, sum(size) AS size FROM runs GROUP BY 1)"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))]) AS shingles
    FROM split),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM postings a JOIN postings b USING (shingle)
    GROUP BY src, dst, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""

_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS} FROM documents),
items AS (SELECT item_id, {_WORDS}, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
           unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS run
    FROM items WHERE size > 0),
passages AS (
    SELECT doc_id, unnest(range(len(words))) AS first,
           unnest([words[i + 1:i + size] FOR i IN range(len(words))]) AS run
    FROM split, (SELECT DISTINCT size FROM windows)),
occurrences AS (SELECT doc_id, item_id, first, size FROM passages JOIN windows USING (run)),
marked AS (SELECT DISTINCT doc_id, unnest(range(first, first + size)) AS place FROM occurrences),
{_SPANS},
named AS (SELECT doc_id, list_sort(list(DISTINCT item_id)) AS ids FROM occurrences GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(size, 0)::BIGINT AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(ids::VARCHAR[]), ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated, coalesce(ids, []) AS item_ids, coalesce(spans, []) AS spans
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN named USING (doc_id)"""

REPEATED_PASSAGES_SQL = f"""
WITH coded AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes
    FROM documents),
windows AS (
    SELECT doc_id, place, data[place + 1:place + 1] AS byte,
           place + 200 <= n_bytes
               AND count(*) OVER (PARTITION BY md5_number(data[place + 1:place + 200])) > 1
               AS repeats
    FROM (SELECT *, unnest(range(n_bytes)) AS place FROM coded)),
fates AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed
    FROM windows),
marked AS (SELECT doc_id, place FROM fates WHERE removed),
{_SPANS},
rests AS (
    SELECT doc_id, string_agg(hex(byte), '' ORDER BY place) AS kept
    FROM fates WHERE NOT removed GROUP BY doc_id)
SELECT doc_id, n_bytes, coalesce(size, 0)::BIGINT AS n_removed, coalesce(len(spans), 0) AS n_spans,
       sha256(unhex(coalesce(kept, ''))) AS kept_sha256, coalesce(spans, []) AS spans
FROM coded LEFT JOIN covered USING (doc_id) LEFT JOIN rests USING (doc_id)"""

MINHASH_DUPLICATES_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM split),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM postings a JOIN postings b USING (shingle)
    GROUP BY src, dst, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

_TERM = rf"unnest(regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

BENCHMARK_SEARCH_SQL = f"""
WITH uses AS (SELECT doc_id, {_TERM} FROM documents),
postings AS (SELECT doc_id, term, count(*) AS tf FROM uses GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM uses GROUP BY ALL),
factors AS (SELECT doc_id, 75 + (25 * n * count(*) OVER ()) // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, (SELECT count(*) AS n_docs FROM lengths) GROUP BY term, n_docs),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERM} FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN factors USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
