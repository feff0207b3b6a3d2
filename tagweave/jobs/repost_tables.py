"""Write the table that links reposts to their source posts."""

from pyspark.sql import DataFrame

from tagweave.operators.reposts import cascade_sizes, trace_reposts
from tagweave.sources.tables import write_table


def write_repost_links(posts: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with distinct ``(repost_id, source_id)`` rows and return ``cascade_sizes``.

    ``source_id`` is null for reposts that match no known post.
    """
    traced_reposts = trace_reposts(posts).rows
    write_table(
        traced_reposts.selectExpr("post_id AS repost_id", "source_id").distinct(), path
    )
    return cascade_sizes(traced_reposts)
