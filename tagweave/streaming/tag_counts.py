"""Exact streaming counts per tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.operators.posts import explode_tags
from tagweave.operators.tag_stats import tag_occurrences
from tagweave.sources.batch_table import BatchTable
from tagweave.streaming.job import StreamingJob

_SCHEMA = """tag string, n_posts bigint, n_users bigint,
    first_received_at timestamp, last_received_at timestamp"""


class StreamingTagCounts(StreamingJob):
    """Maintains distinct post and user ``counts`` per tag from posts with a ``received_at``.

    Duplicate deliveries are not recounted, but do update the tag's first and last received times.
    State is keyed by both tag and id, which spreads hot tags across partitions to avoid skew.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = BatchTable(
            spark, f"{folder}/counts", _SCHEMA, _merge_counts, ["tag"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        count_deltas = (
            tag_occurrences(stream_df)
            .where("id IS NOT NULL")
            .distinct()
            .selectExpr(
                "tag",
                "bigint(kind = 'post') AS n_posts",
                "bigint(kind = 'user') AS n_users",
            )
        )
        arrival_times = explode_tags(stream_df).selectExpr(
            "tag",
            "0L AS n_posts",
            "0L AS n_users",
            "received_at AS first_received_at",
            "received_at AS last_received_at",
        )
        return arrival_times.unionByName(count_deltas, allowMissingColumns=True)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.counts.apply(batch_id, _merge_counts(batch_df))


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("tag").agg(
        F.sum("n_posts").alias("n_posts"),
        F.sum("n_users").alias("n_users"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
