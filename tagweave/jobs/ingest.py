"""Ingest capture files into a posts table and apply the delete notices they contain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from tagweave.operators.joins import lookup_join
from tagweave.operators.posts import explode_tags
from tagweave.operators.tag_stats import reach_counts
from tagweave.sources import captures
from tagweave.sources.scratch import checkpoint, store
from tagweave.sources.tables import (
    append_to_partitions,
    empty_table,
    read_table,
    replace_partitions,
)

_SCHEMAS = {
    "posts": "dataset string, post_id bigint, user_id bigint, tags array<string>",
    "quarantine": "dataset string, line string, kind string",
    "notices": "dataset string, post_id bigint",
    "deletions": "dataset string, post_id bigint, tag string",
}


class PostStore:
    """A directory of ``posts``, ``quarantine`` and ``notices`` tables, partitioned by dataset.

    A fourth table with the same partitioning, ``deletions``, records the tags of deleted posts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def load(self, lines: DataFrame) -> None:
        """Parse ``(dataset, line)`` rows and overwrite those datasets' partitions in all tables."""
        parsed_df = captures.parse_lines(lines.select("dataset", "line"))
        # After parsing, the raw text is only needed for invalid lines.
        invalid_line = when(col("kind").isin(captures.INVALID_KINDS), col("line"))
        staged_df = store(parsed_df.withColumn("line", invalid_line)).rows
        self._replace("posts", captures.valid_posts(staged_df), staged_df)
        self._replace("quarantine", captures.invalid_lines(staged_df), staged_df)
        self._replace("notices", captures.delete_notices(staged_df), staged_df)
        self._replace(
            "deletions", empty_table(self._spark, _SCHEMAS["deletions"]), staged_df
        )

    def apply_delete_notices(self) -> None:
        """Delete posts with a delete notice in any dataset, rewriting only affected partitions."""
        ids_to_delete = checkpoint(self._read("notices").select("post_id").distinct())
        to_delete = checkpoint(
            lookup_join(self.posts(), ids_to_delete, ["post_id"], "left_semi")
        )
        if to_delete.count == 0:
            return
        # Write deletions first: if the job fails here, a retry only duplicates rows in this table.
        deletions = (
            explode_tags(to_delete.rows).select("dataset", "post_id", "tag").distinct()
        )
        append_to_partitions(deletions, f"{self._folder}/deletions", "dataset")

        affected_datasets = checkpoint(to_delete.rows.select("dataset").distinct())
        partition_posts = self.posts().join(affected_datasets.lookup, "dataset")
        retained_posts = lookup_join(
            partition_posts, ids_to_delete, ["post_id"], "left_anti"
        )
        self._replace("posts", store(retained_posts).rows, affected_datasets.rows)

    def posts(self) -> DataFrame:
        """Return posts as ``(dataset, post_id, user_id, tags)``, including duplicates."""
        return self._read("posts")

    def quarantine(self) -> DataFrame:
        """Return malformed and mistyped lines as ``(dataset, line, kind)``."""
        return self._read("quarantine")

    def deletion_effects(self) -> DataFrame:
        """Return remaining and deleted counts per tag as ``(tag, n_posts, n_users, n_deleted)``."""
        deletions = self._read("deletions").withColumnRenamed("post_id", "deleted_id")
        occurrences = explode_tags(self.posts()).unionByName(
            deletions, allowMissingColumns=True
        )
        return occurrences.groupBy("tag").agg(
            *reach_counts(), count_distinct("deleted_id").alias("n_deleted")
        )

    def _read(self, table: str) -> DataFrame:
        return read_table(self._spark, f"{self._folder}/{table}", _SCHEMAS[table])

    def _replace(self, table: str, df: DataFrame, partitions_df: DataFrame) -> None:
        replace_partitions(df, f"{self._folder}/{table}", "dataset", partitions_df)
