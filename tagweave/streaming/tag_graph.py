"""Streaming jobs for the tag graph: edges, topics and new-edge alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size, struct

from tagweave.jobs.incremental import open_edge_table
from tagweave.operators.cooccurrence import (
    tag_edges,
    generate_tag_pairs,
    weighted_tag_edges,
)
from tagweave.operators.graph import ENDS, explode_endpoints, with_endpoint_values
from tagweave.operators.joins import anti_join_history
from tagweave.operators.mining.topics import (
    DEFAULT_SETTINGS,
    MiningSettings,
    dense_subgraphs,
)
from tagweave.operators.posts import explode_tags, with_tag_sets
from tagweave.sources.batch_table import BatchTable
from tagweave.sources.scratch import checkpoint
from tagweave.streaming.job import StreamingJob

_ARRIVAL_COLUMNS = ["received_at", "arrival_id"]


class StreamingTagGraph(StreamingJob):
    """Maintains weighted ``edges`` from a stream of posts, ignoring duplicate tag lists."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = open_edge_table(spark, f"{folder}/edges")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(size("tags") > 1).select("tags").distinct()

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.edges.apply(batch_id, weighted_tag_edges(batch_df))


class StreamingTopics(StreamingTagGraph):
    """Maintains the tag graph, mines it after each batch and fully overwrites ``topics``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MiningSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self._settings = settings
        self.topics = BatchTable(
            spark, f"{folder}/topics", "rank int, tag string, degree bigint"
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        super().apply(batch_id, batch_df)
        if not self.topics.holds(batch_id):
            members = dense_subgraphs(self.edges.read(), self._settings).members()
            self.topics.replace(batch_id, members.withColumnRenamed("id", "tag"))


class NewEdgeAlerts(StreamingJob):
    """Reports previously unseen tag pairs in posts with a ``received_at`` and an ``arrival_id``.

    ``alerts`` has one row per edge that is missing from the history, with its earliest arrival
    and the number of its endpoints that appear in the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._known_edges = BatchTable(
            spark, f"{folder}/known_edges", "src string, dst string"
        )
        self._known_tags = BatchTable(spark, f"{folder}/known_tags", "tag string")
        self.alerts = BatchTable(
            spark,
            f"{folder}/alerts",
            "src string, dst string, received_at timestamp, arrival_id bigint, n_known_ends int",
            _keep_first_arrival,
            ENDS,
        )

    def set_history(self, posts: DataFrame) -> None:
        """Store the baseline of known tags and edges. Only the first call has any effect."""
        self._known_edges.apply("history", tag_edges(posts))
        self._known_tags.apply("history", explode_tags(posts).select("tag").distinct())

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return with_tag_sets(
            stream_df.where(size("tags") > 1).select("tags", *_ARRIVAL_COLUMNS)
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        pairs = _keep_first_arrival(
            generate_tag_pairs(_keep_first_arrival(batch_df), _ARRIVAL_COLUMNS)
        )
        new_edges = checkpoint(
            anti_join_history(pairs, self._known_edges.read(), ENDS)
        ).rows
        known_tags = self._known_tags.read().selectExpr("tag AS id", "1 AS known")
        endpoints = checkpoint(
            explode_endpoints(new_edges)
            .distinct()
            .join(known_tags, "id", "left")
            .fillna(0)
        )
        alerts = with_endpoint_values(new_edges, endpoints, "known").selectExpr(
            *ENDS, *_ARRIVAL_COLUMNS, "src_known + dst_known AS n_known_ends"
        )
        self.alerts.apply(batch_id, alerts)


def _keep_first_arrival(rows: DataFrame) -> DataFrame:
    """Deduplicate on all non-arrival columns, keeping the earliest arrival."""
    grouped = rows.groupBy(
        *(name for name in rows.columns if name not in _ARRIVAL_COLUMNS)
    )
    first_arrivals = grouped.agg(F.min(struct(*_ARRIVAL_COLUMNS)).alias("first"))
    return first_arrivals.select("*", "first.*").select(*rows.columns)
