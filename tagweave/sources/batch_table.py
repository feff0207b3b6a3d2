"""Parquet tables with idempotent writes: each named batch is committed exactly once."""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tagweave.sources.files import Files
from tagweave.sources.key_ranges import KeyRange, read_ranges, write_version
from tagweave.sources.tables import empty_table

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_RANGES = "ranges"


class _Part(NamedTuple):
    position: str
    kind: str
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return "-".join(self)


class _CommitLog:
    """Commit log for a table with a single writer at a time.

    A batch's files become visible only once its marker exists in ``_commits``, so partial writes
    are never read and a committed batch is never applied twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._files = Files(spark)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(dict.fromkeys(part.batch for part in self._parts()))

    def holds(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return batch in self.batches()

    def _parts(self) -> list[_Part]:
        return [
            _Part(*name.split("-", 3))
            for name in self._files.names(f"{self.path}/_commits")
        ]

    def _new_part(self, kind: str, batch: str) -> _Part:
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(
                f"a batch name has only letters, digits, _ and -, unlike {batch!r}"
            )
        return _Part(f"{len(self._parts()):010d}", kind, uuid.uuid4().hex[:12], batch)

    def _commit(self, part: _Part) -> None:
        self._files.create_marker(f"{self.path}/_commits/{part.name}")


class BatchTable(_CommitLog):
    """A table stored as one atomically committed directory per batch.

    Without ``merge``, batches are appended. With it they are upserted: ``merge`` reduces rows with
    the same ``keys`` to at most one, and must accept its own output. A batch then writes only the
    changed keys, and rows are merged on read. Every ``max_parts`` batches, the changes are
    compacted into ``key_ranges``, rewriting only the affected ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        keys: Sequence[str] = (),
        max_parts: int = 16,
    ):
        if merge and not keys:
            raise ValueError("a table that merges its rows needs their keys")
        super().__init__(spark, path)
        self._schema = schema
        self._merge = merge
        self._keys = keys
        self._max_parts = max_parts

    def apply(self, batch: str, rows: DataFrame) -> None:
        """Append or upsert a batch's rows, unless the batch is already committed."""
        if self.holds(batch):
            return
        self._write(_CHANGES, batch, rows)
        if self._merge and len(_active_parts(self._parts())) > self._max_parts:
            self.compact()

    def compact(self) -> None:
        """Compact pending upserts into the key ranges to avoid merging them on read."""
        parts = _active_parts(self._parts())
        pending = [part for part in parts if part.kind != _RANGES]
        if not (self._merge and pending):
            return
        base_ranges = self._ranges(parts[0])
        changes = self._scan(pending)
        version = self._new_part(_RANGES, parts[-1].batch)
        write_version(
            self.path, version.name, base_ranges, changes, self._keys, self._merge
        )
        self._commit(version)

    def replace(self, batch: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, unless the batch is already committed."""
        if not self.holds(batch):
            self._write(_SNAPSHOT, batch, rows)

    def read(self, where: str = "true") -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later batches.

        The SQL predicate ``where`` is applied before the merge to allow predicate pushdown. It must
        match all stored rows that a requested key's merged row depends on, and none of other keys.
        """
        parts = _active_parts(self._parts())
        rows = self._scan(parts).where(where)
        if self._merge and any(part.kind == _CHANGES for part in parts):
            return self._merge(rows)
        return rows

    def applied_in(self, batch: str) -> DataFrame:
        """Return the rows passed to ``apply`` for the given batch."""
        return self._scan(
            [p for p in self._parts() if (p.kind, p.batch) == (_CHANGES, batch)]
        )

    def superseded(self) -> list[str]:
        """List obsolete directories and files, referenced only by earlier ``read`` snapshots."""
        parts, obsolete = self._parts(), []
        active = _active_parts(parts)
        active_files = {r.file for part in active for r in self._ranges(part)}
        for part in parts[: len(parts) - len(active)]:
            files = {r.file for r in self._ranges(part) if r.file.startswith(part.name)}
            obsolete += (
                sorted(files - active_files) if files & active_files else [part.name]
            )
        return [f"{self.path}/{name}" for name in obsolete]

    def _ranges(self, part: _Part) -> list[KeyRange]:
        return (
            read_ranges(self._spark, self.path, part.name)
            if part.kind == _RANGES
            else []
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        names = [r.file for part in parts for r in self._ranges(part)]
        names += [part.name for part in parts if part.kind != _RANGES]
        if not names:
            return empty_table(self._spark, self._schema)
        paths = [f"{self.path}/{name}" for name in names]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, kind: str, batch: str, rows: DataFrame) -> None:
        part = self._new_part(kind, batch)
        rows.write.parquet(f"{self.path}/{part.name}")
        self._commit(part)


class PartitionedBatchTable(_CommitLog):
    """An append-only table partitioned by a non-null integer ``partition_col``, then by batch.

    Passing ``partitions`` to a read prunes the others: their files are neither listed nor opened.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        super().__init__(spark, path)
        self._schema = schema
        self._column = partition_col
        self._root = f"{path}/rows"

    def apply(self, batch: str, rows: DataFrame) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        if self.holds(batch):
            return
        part = self._new_part(_CHANGES, batch)
        part_rows = rows.hint("rebalance", self._column).withColumn(
            "_part", lit(part.name)
        )
        part_rows.write.mode("append").partitionBy(self._column, "_part").parquet(
            self._root
        )
        self._commit(part)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later batches."""
        return self._scan(self._parts(), partitions)

    def applied_in(
        self, batch: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Return the rows passed to ``apply`` for the given batch."""
        return self._scan(
            [part for part in self._parts() if part.batch == batch], partitions
        )

    def _scan(
        self, parts: list[_Part], partitions: Collection[int] | None
    ) -> DataFrame:
        paths = [self._root]
        if partitions is not None:
            paths = [
                f"{self._root}/{self._column}={value}" for value in set(partitions)
            ]
        paths = [path for path in paths if self._files.exists(path)]
        if not (parts and paths):
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(f"{self._schema}, _part string")
        rows = reader.option("basePath", self._root).parquet(*paths)
        committed = rows.where(col("_part").isin([part.name for part in parts]))
        return committed.select(*StructType.fromDDL(self._schema).names)


def _active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the latest snapshot or compacted version and all subsequent changes."""
    start = max((i for i, part in enumerate(parts) if part.kind != _CHANGES), default=0)
    return parts[start:]
