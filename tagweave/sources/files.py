"""File utilities for any file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr


def base_name(path: str) -> str:
    """Return the last component of a path, including the extension."""
    return path.rstrip("/").rpartition("/")[2]


def source_file_name() -> Column:
    """Return the decoded base name of a row's source file, which Spark reports URI-encoded."""
    return expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")


class TempFolder:
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, files: "Files", parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        files.make_folder(self.path)
        self._system, self._location = files._locate(self.path)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class Files:
    """Wrapper around the Hadoop FileSystem API, so paths resolve as they do in Spark."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or ``[]`` if it is missing."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {directory}")

    def create_marker(self, path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, False).close()

    def publish(self, source: str, target: str) -> None:
        """Rename a fully written file to ``target``, overwriting any existing file."""
        fs, hadoop_path = self._locate(target)
        # Locally, skip the checksum files, which would make a report unreadable once it is edited.
        if fs.getUri().getScheme() == "file":
            fs = fs.getRawFileSystem()
        if fs.exists(hadoop_path):
            self._rename_over(fs, self._hadoop.Path(source), hadoop_path)
        elif not fs.rename(self._hadoop.Path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging directory under ``parent`` and delete it when the block exits."""
        staging_dir = f"{parent}/staging-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            fs, hadoop_path = self._locate(staging_dir)
            fs.delete(hadoop_path, True)

    def owned_folder(self, parent: str) -> TempFolder:
        """Create a temporary directory under ``parent`` that is deleted on application exit."""
        return TempFolder(self, parent)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _rename_over(
        self, fs: JavaObject, source: JavaObject, target: JavaObject
    ) -> None:
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(source, target, options)
