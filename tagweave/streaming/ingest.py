"""Streaming ingestion of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators.posts import distinct_posts, tagged_posts
from tagweave.sources import captures
from tagweave.sources.batch_table import BatchTable
from tagweave.streaming.job import StreamingJob


class StreamingIngest(StreamingJob):
    """Parses a stream of ``line`` values and stores tagged posts, deduplicated across all batches.

    Malformed lines are written to ``quarantine`` with their raw text.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.posts = BatchTable(
            spark,
            f"{folder}/posts",
            "post_id bigint, user_id bigint, tags array<string>",
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", "line string, kind string"
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        parsed = captures.parse_lines(stream_df.select("line"))
        new_posts = distinct_posts(tagged_posts(captures.valid_posts(parsed)))
        return new_posts.unionByName(
            captures.invalid_lines(parsed), allowMissingColumns=True
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.quarantine.apply(
            batch_id, batch_df.where("line IS NOT NULL").select("line", "kind")
        )
        self.posts.apply(batch_id, batch_df.where("line IS NULL").drop("line", "kind"))
