"""Read and write report files, one JSON document per topic."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
)

from tagweave.operators.joins import lookup_join
from tagweave.operators.reports import report_aggregates
from tagweave.sources.files import Files, source_file_name
from tagweave.sources.scratch import checkpoint

# Published report format: the schema, the file suffix and the name used for rank 0.
REPORT_FIELDS = {
    "density": "double",
    "nb_unique_users": "bigint",
    "nb_unique_tweets": "bigint",
    "nodes": "array<string>",
    "edges": "array<struct<edge: string, source: string, destination: string>>",
}
REPORT_ENDING = ".subgr.json"
FIRST_RANK_NAME = "DENSEST"


def report_path(dataset: Column, name: Column) -> Column:
    """Build the path ``DATASET/DATASET.NAME.subgr.json``, relative to the output directory."""
    return format_string(f"%s/%s.%s{REPORT_ENDING}", dataset, dataset, name)


def ranked_report_path(dataset: Column, rank: Column) -> Column:
    """Build the ``report_path`` of a mined topic from its rank."""
    return report_path(
        dataset, when(rank == 0, FIRST_RANK_NAME).otherwise(rank.cast("string"))
    )


def make_report_folder(files: Files, output_dir: str, dataset: str) -> None:
    """Create a dataset's directory in ``output_dir``, rejecting names that allow path traversal."""
    if dataset in ("", ".", "..") or "/" in dataset:
        raise ValueError(f"{dataset!r} cannot name a dataset")
    files.make_folder(f"{output_dir}/{dataset}")


def write_reports(entries: DataFrame, output_dir: str) -> None:
    """Write ``report_entries`` under ``output_dir`` as one JSON document per ``path``.

    Executors stream each document from sorted lines, so its size is not limited by memory. Each
    file is staged and then renamed into place, so a report is published atomically. It overwrites
    any file with the same name and leaves all other files untouched.
    """
    files = Files(entries.sparkSession)
    lines = _document_lines(entries).withColumns(
        {
            "folder": substring_index("path", "/", 1),
            "file": substring_index("path", "/", -1),
        }
    )
    sort_columns = ["folder", "file", "part", "tag", "link"]
    sorted_lines = lines.repartition("path").sortWithinPartitions(*sort_columns)
    documents = sorted_lines.select("folder", "file", "line")
    with files.staging_folder(output_dir) as staging_dir:
        writer = documents.write.mode("append").option("maxRecordsPerFile", 0)
        writer.partitionBy("folder", "file").text(staging_dir)
        for dataset_partition, dataset in _list_partitions(files, staging_dir):
            make_report_folder(files, output_dir, dataset)
            for file_partition, file_name in _list_partitions(files, dataset_partition):
                (part_file,) = files.names(file_partition)
                files.publish(
                    f"{file_partition}/{part_file}",
                    f"{output_dir}/{dataset}/{file_name}",
                )


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all reports under ``output_dir``, deriving ``path`` and ``rank`` from the file names."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in REPORT_FIELDS.items()
    )
    reports = spark.read.schema(schema).json(
        output_dir,
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{REPORT_ENDING}",
    )
    pattern = rf"^(.*)\.([^.]+)\Q{REPORT_ENDING}\E$"
    dataset, name = (
        regexp_extract(source_file_name(), pattern, group) for group in (1, 2)
    )
    rank = when(name == FIRST_RANK_NAME, 0).otherwise(name.try_cast("int"))
    return reports.select(
        report_path(dataset, name).alias("path"), rank.alias("rank"), "*"
    )


def _document_lines(entries: DataFrame) -> DataFrame:
    """Render documents as ``(path, part, tag, link, line)``; the middle three are the sort key."""
    summaries = checkpoint(
        entries.groupBy("path").agg(
            to_json(struct(*report_aggregates()), {"ignoreNullFields": "false"}).alias(
                "figures"
            ),
            F.max("tag").alias("last_tag"),
            F.max("link").alias("last_link"),
        )
    )
    header = regexp_replace("figures", "}$", ',\n"nodes":[')
    delimiters = array(header, lit('],\n"edges":['), lit("]}"))
    delimiter_lines = summaries.rows.select(
        "path", posexplode(delimiters).alias("part", "line")
    )
    items = lookup_join(entries, summaries, ["path"]).selectExpr(
        "*", "if(link IS NULL, to_json(array(tag)), to_json(array(link))) AS listed"
    )
    comma_sql = "if(tag = last_tag OR link = last_link, '', ',')"
    return items.selectExpr(
        "path",
        "if(link IS NULL, 0.5, 1.5) AS part",
        "tag",
        "link",
        f"concat('  ', substring(listed, 2, length(listed) - 2), {comma_sql}) AS line",
    ).unionByName(delimiter_lines, allowMissingColumns=True)


def _list_partitions(files: Files, parent_dir: str) -> list[tuple[str, str]]:
    """Return the path and decoded value of each ``column=value`` partition in ``parent_dir``."""
    names = [name for name in files.names(parent_dir) if "=" in name]
    return [(f"{parent_dir}/{name}", unquote(name.partition("=")[2])) for name in names]
