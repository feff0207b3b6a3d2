"""Read and write plain Parquet tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from tagweave.sources.files import Files


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``FOLDER/NAME.parquet``, which may be a single file or a directory of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not Files(spark).exists(path):
        return empty_table(spark, struct_type)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_to_partitions(df: DataFrame, path: str, column: str) -> None:
    """Append ``df`` to a table partitioned by ``column``."""
    df.hint("rebalance", column).write.mode("append").partitionBy(column).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, column: str, covered: DataFrame | None = None
) -> DataFrame:
    """Write ``df`` using dynamic partition overwrite and return the full table.

    ``covered`` lists every recomputed partition in the same ``column``. Those with no rows in
    ``df`` are truncated so that they do not retain stale data. Rebalancing writes a small
    partition as one file and splits a large one across multiple tasks.
    """
    spark = df.sparkSession
    stale_dirs = []
    if covered is not None:
        stale_dirs = _list_partition_folders(
            covered.select(column).subtract(df.select(column).distinct()), path
        )
    writer = df.hint("rebalance", column).write.mode("overwrite").partitionBy(column)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    for partition_dir in stale_dirs:
        write_table(
            empty_table(spark, df.drop(column).schema), f"{path}/{partition_dir}"
        )
    return read_table(spark, path, df.schema)


def _list_partition_folders(partitions: DataFrame, path: str) -> list[str]:
    """List the existing directories for the partition values in a single-column DataFrame."""
    (column,) = partitions.columns
    existing_dirs = {
        unquote(name): name for name in Files(partitions.sparkSession).names(path)
    }
    if not existing_dirs:
        return []
    dir_names = partitions.select(concat(lit(f"{column}="), col(column).cast("string")))
    return [
        existing_dirs[name]
        for (name,) in dir_names.toLocalIterator()
        if name in existing_dirs
    ]
