"""Queries over the post archive: tag lists, tag statistics and tag co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.jobs.graph_tables import write_tag_graph
from tagweave.jobs.repost_tables import write_repost_links
from tagweave.operators import (
    audiences,
    backbone,
    coordination,
    itemsets,
    posts,
    related,
    trends,
)
from tagweave.operators import cooccurrence as pairing
from tagweave.operators import tag_stats as stats
from tagweave.operators.graph import symmetrize_edges, build_graph, label_edges
from tagweave.plans import inputs, sql
from tagweave.sources.scratch import new_folder
from tagweave.sources.tables import load_table


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the post id, user id and tag list of every input row."""
    return inputs.posts(spark, data_dir).drop("created_at")


PROJECT_POSTS_SQL = f"WITH {sql.POSTS} SELECT post_id, user_id, tags FROM flat"


def tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows that have at least one tag."""
    return posts.tagged_posts(project_posts(spark, data_dir))


TAGGED_POSTS_SQL = f"{PROJECT_POSTS_SQL} WHERE len(tags) > 0"


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts, keeping one row per version of each post."""
    return posts.distinct_posts(inputs.posts(spark, data_dir))


DISTINCT_POSTS_SQL = (
    f"WITH {sql.POSTS} SELECT DISTINCT post_id, user_id, tags FROM flat"
)


def post_tag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the tag list of each distinct post into one row per position."""
    return posts.tag_occurrences(inputs.posts(spark, data_dir))


POST_TAG_OCCURRENCES_SQL = f"""
SELECT post_id, user_id, position::INT AS position, {sql.lower_sql("text")} AS tag
FROM (SELECT *, unnest(tags) AS text, generate_subscripts(tags, 1) AS position
      FROM ({DISTINCT_POSTS_SQL}))"""


def distinct_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, posts and users for each distinct tag list used to build the graph."""
    return stats.tag_list_stats(inputs.posts(spark, data_dir))


DISTINCT_TAG_LISTS_SQL = f"""
WITH {sql.POSTS}
SELECT tags, count(*) AS n_rows,
       count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_users
FROM flat WHERE len(tags) > 0 GROUP BY tags"""


def tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts and users per tag, and register the archive as SQL view ``tweets``."""
    view = posts.create_sql_view(load_table(spark, data_dir, "posts"))
    return stats.tag_stats(posts.project_posts(view))


TAG_STATS_SQL = f"WITH {sql.POSTS} SELECT * FROM tag_counts"


def tag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the spelling with the most distinct users as each tag's display label."""
    return stats.tag_spellings(inputs.posts(spark, data_dir))


TAG_SPELLINGS_SQL = f"""
WITH {sql.POSTS},
support AS (
    SELECT text, count(DISTINCT user_id) AS users
    FROM (SELECT user_id, unnest(tags) AS text FROM flat) GROUP BY text)
SELECT {sql.lower_sql("text")} AS tag, first(text ORDER BY users DESC, text) AS label,
       max(users) AS label_users, count(*) AS n_spellings
FROM support GROUP BY 1"""


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of distinct tags per post id, for tracing an edge to its source posts."""
    return pairing.tag_edges(inputs.posts(spark, data_dir), ["post_id"])


TAG_PAIRS_SQL = f"WITH {sql.POSTS} SELECT DISTINCT post_id, src, dst FROM pairs"


def cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tag lists, posts and users for each ordered pair of co-occurring tags."""
    return pairing.compute_cooccurrence(inputs.posts(spark, data_dir))


COOCCURRENCE_SQL = f"""
WITH {sql.POSTS},
counted AS (
    SELECT src, dst, weight,
           count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_users
    FROM pairs JOIN tag_edges USING (src, dst) GROUP BY ALL)
SELECT * FROM counted UNION ALL SELECT dst, src, weight, n_posts, n_users FROM counted"""


def edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag graph in the edge list exchange format: labelled edges in both directions."""
    return label_edges(
        symmetrize_edges(pairing.weighted_tag_edges(inputs.posts(spark, data_dir)))
    )


EDGE_LIST_SQL = f"""
WITH {sql.POSTS}
SELECT src || dst AS edge, *
FROM (SELECT * FROM tag_edges UNION ALL SELECT dst, src, weight FROM tag_edges)"""


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 ordered tag pairs by weight."""
    return pairing.top_pairs(pairing.weighted_tag_edges(inputs.posts(spark, data_dir)))


TOP_PAIRS_SQL = f"""
SELECT row_number() OVER (ORDER BY weight DESC, src, dst)::INT AS position, src, dst, weight
FROM ({EDGE_LIST_SQL}) QUALIFY position <= 30"""


def build_tag_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weighted, undirected tag graph as vertex and edge tables, and return the edges."""
    return write_tag_graph(
        inputs.posts(spark, data_dir), new_folder(spark, "tag-graph")
    ).edges


BUILD_TAG_GRAPH_SQL = f"WITH {sql.POSTS} SELECT src || dst AS edge, * FROM tag_edges"


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag graph's vertices: the tags that co-occur with at least one other tag."""
    return build_graph(pairing.tag_edges(inputs.posts(spark, data_dir))).vertices


GRAPH_VERTICES_SQL = f"""
WITH {sql.POSTS} SELECT DISTINCT tag AS id, tag AS label FROM uses WHERE len(tag_set) > 1"""


def significant_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges with a significant share of either endpoint's weight (disparity filter)."""
    return backbone.significant_edges(
        pairing.weighted_tag_edges(inputs.posts(spark, data_dir))
    )


SIGNIFICANT_EDGES_SQL = f"""
WITH {sql.POSTS},
chances AS (
    SELECT *, pow(1 - weight / sum(weight) OVER vertex, count(*) OVER vertex - 1) AS chance
    FROM (SELECT *, unnest([src, dst]) AS id FROM tag_edges) WINDOW vertex AS (PARTITION BY id))
SELECT src, dst, weight, min(chance) AS p_value FROM chances GROUP BY ALL HAVING p_value < 0.05"""


def sole_edge_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, for each user, the tag graph edges contributed only by that user."""
    return backbone.single_author_edge_stats(inputs.posts(spark, data_dir))


SOLE_EDGE_MAKERS_SQL = f"""
WITH {sql.POSTS},
own AS (
    SELECT [src, dst] AS ends, max(user_id) AS maker
    FROM pairs GROUP BY ends HAVING count(DISTINCT user_id) = 1)
SELECT maker AS user_id, count(*) AS n_edges, list_unique(flatten(list(ends)))::BIGINT AS n_tags,
       n_edges / n_tags AS density
FROM own GROUP BY maker"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's top five related tags, using Jaccard to correct for popularity."""
    return related.related_tags(inputs.posts(spark, data_dir))


RELATED_TAGS_SQL = f"""
WITH {sql.POSTS},
held AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT post_id, tag FROM uses WHERE post_id IS NOT NULL)),
scored AS (
    SELECT a.tag, b.tag AS related, count(*) AS n_shared,
           n_shared / (a.n + b.n - n_shared) AS jaccard, n_shared / a.n AS confidence,
           n_shared * (SELECT count(DISTINCT post_id) FROM held) / (a.n * b.n) AS lift
    FROM held a JOIN held b USING (post_id) WHERE a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.n, b.n HAVING n_shared >= 2)
SELECT tag,
       row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, n_shared DESC, related)::INT
           AS position,
       * EXCLUDE (tag)
FROM scored QUALIFY position <= 5"""


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing tags for each day."""
    return trends.trending_tags(inputs.posts(spark, data_dir))


TRENDING_TAGS_SQL = f"""
WITH {sql.POSTS},
daily AS (
    SELECT created_utc::DATE AS day, tag, count(DISTINCT post_id) AS n_posts
    FROM uses WHERE post_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT t.*, coalesce(y.n_posts, 0) AS n_previous, (t.n_posts + 1) / (n_previous + 1) AS growth
    FROM daily t LEFT JOIN daily y ON y.tag = t.tag AND y.day = t.day - 1)
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY growth DESC, n_posts DESC, tag)::INT
           AS position,
       * EXCLUDE (day)
FROM compared WHERE n_posts >= 3 AND n_posts > n_previous AND day > (SELECT min(day) FROM daily)
QUALIFY position <= 10"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three or four tags used together by at least three users."""
    return itemsets.frequent_tag_sets(inputs.posts(spark, data_dir))


FREQUENT_TAG_SETS_SQL = f"""
WITH {sql.POSTS},
triples AS (SELECT * FROM (SELECT *, unnest(tag_set) AS third FROM pairs) WHERE third > dst),
held AS (
    SELECT [src, dst, third] AS tags, post_id, user_id FROM triples
    UNION ALL
    SELECT [src, dst, third, fourth], post_id, user_id
    FROM (SELECT *, unnest(tag_set) AS fourth FROM triples) WHERE fourth > third)
SELECT tags, len(tags)::INT AS n_tags,
       count(DISTINCT user_id) AS n_users, count(DISTINCT post_id) AS n_posts
FROM held GROUP BY tags HAVING n_users >= 3"""


def similar_audience_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag pairs whose audiences have Jaccard similarity >= 0.5, even without co-occurrence."""
    return audiences.find_similar_audience_tags(inputs.posts(spark, data_dir))


ALL_SIMILAR_AUDIENCES_SQL = f"""
WITH {sql.POSTS},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT user_id, tag FROM uses WHERE user_id IS NOT NULL) QUALIFY n >= 5)
SELECT a.tag AS src, b.tag AS dst, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM audiences a JOIN audiences b USING (user_id) WHERE a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n HAVING jaccard >= 0.5"""


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account groups that repeatedly post the same tag sets within an hour of each other."""
    return coordination.find_coordinated_accounts(inputs.posts(spark, data_dir))


COORDINATED_ACCOUNTS_SQL = f"""
WITH RECURSIVE {sql.POSTS},
timed AS (SELECT DISTINCT user_id, tag_set, created_utc FROM flat WHERE len(tag_set) >= 3),
matches AS (
    SELECT DISTINCT a.user_id, b.user_id AS other, tag_set
    FROM timed a JOIN timed b USING (tag_set)
    WHERE a.user_id <> b.user_id
      AND abs(epoch_us(a.created_utc) - epoch_us(b.created_utc)) <= 3600000000),
links AS (SELECT user_id, other FROM matches GROUP BY ALL HAVING count(*) >= 2),
accounts AS (SELECT user_id, count(DISTINCT tag_set) AS n_sets FROM matches GROUP BY user_id),
reach(user_id, origin) AS (
    SELECT user_id, user_id FROM accounts
    UNION SELECT other, origin FROM reach JOIN links USING (user_id) WHERE origin < other),
grouped AS (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY user_id)
SELECT user_id, n_sets,
       (SELECT count(*) FROM links WHERE links.user_id = accounts.user_id) AS n_partners,
       group_id, count(*) OVER (PARTITION BY group_id) AS n_accounts
FROM accounts JOIN grouped USING (user_id)"""


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the link from each repost to its original, and return each cascade's size and speed."""
    posts_with_text = inputs.posts(spark, data_dir, "text", "user.screen_name")
    return write_repost_links(posts_with_text, new_folder(spark, "repost-links"))


REPOST_CASCADES_SQL = """
WITH usable AS (
    SELECT DISTINCT id, "user".id AS user_id, "user".screen_name AS author, text,
           epoch_us(created_at) AS micros,
           if(starts_with(text, 'RT @'), strpos(text, ': '), 0) AS colon
    FROM posts WHERE id IS NOT NULL AND created_at IS NOT NULL AND text IS NOT NULL),
reposts AS (
    SELECT *, substr(text, 5, colon - 5) AS named, substr(text, colon + 2) AS body
    FROM usable WHERE colon > 0),
traced AS (
    SELECT r.id, r.user_id, r.micros, first(o.id ORDER BY o.micros DESC, o.id) AS post_id
    FROM reposts r JOIN usable o ON o.author = r.named AND o.text = r.body
    WHERE o.colon = 0 AND o.id <> r.id AND o.micros <= r.micros
    GROUP BY r.id, r.user_id, r.micros, r.text),
hours AS (
    SELECT post_id, count(DISTINCT later.id) AS n
    FROM traced JOIN traced later USING (post_id)
    WHERE later.micros - traced.micros BETWEEN 0 AND 3599999999
    GROUP BY post_id, traced.micros)
SELECT post_id, count(DISTINCT id) AS n_reposts, count(DISTINCT user_id) AS n_users,
       make_timestamp(min(micros)) AS first_at, make_timestamp(max(micros)) AS last_at,
       (SELECT max(n) FROM hours WHERE hours.post_id = traced.post_id) AS n_peak
FROM traced GROUP BY post_id"""
