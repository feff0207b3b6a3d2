"""Queries over raw capture lines."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.jobs.ingest import PostStore
from tagweave.operators import profiling
from tagweave.plans import inputs, sql
from tagweave.sources import captures
from tagweave.sources.scratch import new_folder


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all capture lines as a single JSON Lines input and return the valid posts."""
    return captures.read_posts(spark, inputs.single_capture(spark, data_dir)).drop(
        "dataset"
    )


READ_POSTS_SQL = (
    f"WITH {sql.PARSED_LINES} SELECT post_id, user_id, tags FROM line_posts"
)


def ingest_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every capture into a table of valid posts and quarantine malformed lines."""
    return _load_post_store(spark, data_dir).posts()


INGEST_POST_LINES_SQL = f"""
WITH {sql.PARSED_LINES} SELECT dataset, post_id, user_id, tags FROM line_posts"""


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete notices to the loaded posts and report the impact on each tag."""
    store = _load_post_store(spark, data_dir)
    store.apply_delete_notices()
    return store.deletion_effects()


APPLY_DELETE_NOTICES_SQL = f"""
WITH {sql.PARSED_LINES},
named AS (SELECT DISTINCT deleted_id AS named_id FROM parsed WHERE kind <> 'mistyped')
SELECT {sql.lower_sql("text")} AS tag,
       count(DISTINCT post_id) FILTER (named_id IS NULL) AS n_posts,
       count(DISTINCT user_id) FILTER (named_id IS NULL) AS n_users,
       count(DISTINCT named_id) AS n_deleted
FROM (SELECT *, unnest(tags) AS text FROM line_posts) LEFT JOIN named ON named_id = post_id
GROUP BY 1"""


def audit_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each capture's valid lines, and its invalid lines by error type."""
    return profiling.audit_lines(inputs.lines(spark, data_dir))


AUDIT_POST_LINES_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT dataset, kind, count(*) AS n_lines, count(DISTINCT line) AS n_distinct
FROM parsed GROUP BY ALL"""


def infer_post_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer every field path and type in the captures to reveal rare fields and mixed types."""
    return profiling.infer_schema(inputs.lines(spark, data_dir))


def _load_post_store(spark: SparkSession, data_dir: str) -> PostStore:
    store = PostStore(spark, new_folder(spark, "post-store"))
    store.load(captures.read_captures(spark, inputs.capture_folder(spark, data_dir)))
    return store
