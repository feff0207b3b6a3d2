"""Read and write capture files: JSON Lines posts mixed with notices and corrupt records.

A capture's base name, including the extension, is its dataset name.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit

from tagweave.functions.post_json import parse_post_line
from tagweave.sources.files import Files, base_name, source_file_name

POST_KINDS = ["untagged", "incomplete", "complete"]
INVALID_KINDS = ["malformed", "mistyped"]

_PARTITION_PREFIX = "dataset="


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read a capture's valid posts as ``(dataset, post_id, user_id, tags)``."""
    return valid_posts(parse_lines(read_capture(spark, path)))


def read_nested_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields of a capture for exploration. Schema inference costs an extra scan."""
    return spark.read.json(path)


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """Read one capture, a file or a directory of part files, as ``(dataset, line)``."""
    dataset = lit(base_name(path)).alias("dataset")
    return spark.read.text(path).select(dataset, col("value").alias("line"))


def read_captures(spark: SparkSession, directory: str) -> DataFrame:
    """Read all captures in a directory as ``(dataset, line)`` in a single scan.

    The directory contains either one file or one ``dataset=NAME`` partition per dataset.
    """
    if any(
        name.startswith(_PARTITION_PREFIX) for name in Files(spark).names(directory)
    ):
        lines = spark.read.schema("value string, dataset string").text(directory)
        return lines.selectExpr("dataset", "value AS line")
    return (
        spark.read.text(directory)
        .select(source_file_name(), "value")
        .toDF("dataset", "line")
    )


def dataset_names(spark: SparkSession, directory: str) -> list[str]:
    """List the datasets that ``read_captures`` reads, including empty ones."""
    names = [
        name
        for name in Files(spark).names(directory)
        if not name.startswith(("_", "."))
    ]
    return [
        unquote(name.partition("=")[2]) if name.startswith(_PARTITION_PREFIX) else name
        for name in names
    ]


def stream_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream ``line`` rows from files as they arrive in a directory."""
    return spark.readStream.text(directory).withColumnRenamed("value", "line")


def write_capture(lines: DataFrame, path: str) -> None:
    """Append the ``line`` column to a capture as new part files."""
    lines.select("line").write.mode("append").text(path)


def write_captures(lines: DataFrame, directory: str) -> None:
    """Write ``(dataset, line)`` rows to a new directory in the layout ``read_captures`` expects."""
    lines.select("dataset", "line").write.partitionBy("dataset").text(directory)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``post_id``, ``user_id``, ``tags`` and ``deleted_id`` to each ``line``."""
    # Filters are not pushed through a generator, so each line is parsed once, not once per use.
    return lines.select("*", inline(array(parse_post_line(col("line")))))


def valid_posts(parsed: DataFrame) -> DataFrame:
    """Filter parsed lines to posts, keeping duplicates and dropping the raw text."""
    return parsed.where(col("kind").isin(POST_KINDS)).drop("line", "kind", "deleted_id")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the records to quarantine, with the raw ``line`` and its error ``kind``."""
    invalid = parsed.where(col("kind").isin(INVALID_KINDS))
    return invalid.drop("post_id", "user_id", "tags", "deleted_id")


def delete_notices(parsed: DataFrame) -> DataFrame:
    """Return ``(dataset, post_id)`` for each valid delete notice."""
    return parsed.where("deleted_id IS NOT NULL").selectExpr(
        "dataset", "deleted_id AS post_id"
    )
