"""Atomic multi-table commits using plain Spark writers.

Every write goes to a new folder. A small manifest, written last, lists the folders that make up each
table, and readers only use the latest manifest. A run that fails partway therefore has no visible
effect, and nothing is ever overwritten or deleted::

    <root>/students/v000002-5f1c9a3e/part-*.parquet
    <root>/_versions/000002.json
"""

import bisect
import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType

from campusworks.sources.filesystem import Folder
from campusworks.sources.formats import read_files, write_files
from campusworks.sources.scratch import new_scratch_path

MAX_CONCURRENT_WRITES = 6
MERGES_PER_REWRITE = 20
FOLDERS_PER_COMPACTION = 8


@dataclass
class StoredTable:
    """A table's schema, format and file locations. ``merged`` is the folder of delta rows that are merged on read."""

    schema: dict
    file_format: str
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    merged: str | None = None
    merge_count: int = 0
    append_count: int = 0

    @property
    def columns(self) -> StructType:
        """The schema as a Spark ``StructType``."""
        return StructType.fromJson(self.schema)


@dataclass
class Manifest:
    """One version of a store: its tables, and the last committed batch id for each feed."""

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "Manifest":
        """Parse a manifest from JSON."""
        content = json.loads(text)
        tables = {
            name: StoredTable(**table) for name, table in content["tables"].items()
        }
        return cls(content["version"], tables, content["batches"])


def merge_rows(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the full rows in ``changes`` into ``table`` by key, and delete those flagged ``deleted``."""
    unchanged_rows = table.join(changes, list(key), "left_anti").select(table.columns)
    return unchanged_rows.unionByName(
        changes.filter(~F.col("deleted")).select(table.columns)
    )


class Snapshot:
    """A view of the tables listed in one manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest) -> None:
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's base data folders, excluding delta rows merged since its last rewrite."""
        return [
            f"{self.root}/{folder}" for folder in self.manifest.tables[name].folders
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table with its published schema."""
        table = self.manifest.tables[name]
        rows = read_files(
            self.spark, self.folders(name), table.columns, table.file_format
        )
        return (
            merge_rows(rows, self._merged_rows(table), table.key)
            if table.merged
            else rows
        )

    def _merged_rows(self, table: StoredTable) -> DataFrame:
        schema = table.columns.add("deleted", BooleanType())
        return read_files(
            self.spark, [f"{self.root}/{table.merged}"], schema, table.file_format
        )

    def lies_in(self, folder: str) -> bool:
        """Return whether ``folder`` is this snapshot's root."""
        return self.root.rstrip("/") == folder.rstrip("/")

    def has_batch(self, feed: str, batch_id: int) -> bool:
        """Return whether the given batch of a feed has already been applied."""
        return batch_id <= self.manifest.batches.get(feed, -1)


class PendingVersion(Snapshot):
    """The next, uncommitted version of a store. Its tables are written concurrently."""

    def __init__(self, base: Snapshot, writer_pool: ThreadPoolExecutor) -> None:
        super().__init__(base.spark, base.root, copy.deepcopy(base.manifest))
        self.manifest.version += 1
        self._writers = writer_pool
        self._writes: dict[str, list[Future]] = defaultdict(list)
        self._seeds: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table including its uncommitted changes, waiting for pending writes if necessary."""
        if name in self._seeds:
            return self._seeds[name]
        self._wait_for(name)
        return super().read(name)

    def create(
        self,
        name: str,
        schema: StructType,
        file_format: str = "parquet",
        replace: bool = False,
    ) -> None:
        """Create an empty table. An existing table is kept unless ``replace`` is set."""
        if replace or name not in self:
            self.manifest.tables[name] = StoredTable(
                schema.toNullable().jsonValue(), file_format
            )
            self._seeds.pop(name, None)

    def seed(self, name: str, rows: DataFrame, replace: bool = False) -> None:
        """Seed a table if it is missing or ``replace`` is set, deferring the write to its next change or the commit."""
        if replace or name not in self:
            self.create(name, rows.schema, replace=True)
            self._seeds[name] = rows

    def replace(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        """Replace a table's entire contents with ``rows``."""
        self.create(name, rows.schema, file_format, replace=True)
        self._add_folder(name, rows)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if missing. Column names and types must match the table's.

        Appends use tiered compaction: every eighth append is compacted with the previous seven folders,
        every sixty-fourth also with the seven compacted folders before those, and so on. This keeps the folder
        count low in long-running streams. If rows have been merged into the table, appended keys must be new.
        """
        self.create(name, rows.schema)
        table = self.manifest.tables[name]
        rows = self._checked(name, rows)
        if table.merged:
            self.merge(name, rows, table.key)
            return
        self._write_seed(name)
        count = table.append_count = table.append_count + 1
        while count % FOLDERS_PER_COMPACTION == 0:
            self._wait_for(name)
            to_compact = slice(1 - FOLDERS_PER_COMPACTION, None)
            rows = read_files(
                self.spark,
                self.folders(name)[to_compact],
                table.columns,
                table.file_format,
            ).union(rows)
            del table.folders[to_compact]
            count //= FOLDERS_PER_COMPACTION
        self._add_folder(name, rows)

    def merge(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert full rows, one per key, into a table; a row with ``deleted`` set to true deletes its key.

        Only the rows changed since the table was last rewritten are written, so that frequent small
        merges avoid the cost of a full rewrite.
        """
        rows = (
            rows
            if "deleted" in rows.columns
            else rows.withColumn("deleted", F.lit(False))
        )
        table = self.manifest.tables[name]
        rows = self._checked(name, rows, "deleted")
        if not table.folders or table.merge_count >= MERGES_PER_REWRITE:
            self.replace(
                name, merge_rows(self.read(name), rows, key), table.file_format
            )
            return
        if table.merged:
            self._wait_for(name)
            rows = rows.unionByName(
                self._merged_rows(table).join(rows, list(key), "left_anti")
            )
        table.key, table.merged = list(key), self._write(name, rows)
        table.merge_count += 1

    def add_column(self, name: str, column: str, data_type: DataType) -> None:
        """Add a column to a Parquet or JSON table without rewriting it; the column is null for existing rows."""
        table = self.manifest.tables[name]
        if column in table.columns.names:
            raise ValueError(f"Table {name!r} already has a column {column!r}.")
        self._write_seed(name)
        table.schema = table.columns.add(column, data_type).jsonValue()

    def record_batch(self, feed: str, batch_id: int) -> None:
        """Record that this version includes a batch of a feed, so that a replay of it can be skipped."""
        self.manifest.batches[feed] = batch_id

    def finish(self) -> None:
        """Wait until every table is written, and raise the first failure."""
        for name in self.manifest.tables:
            self._write_seed(name)
        for name in self.manifest.tables:
            self._wait_for(name)

    def _checked(self, name: str, rows: DataFrame, *extra_columns: str) -> DataFrame:
        expected_types = {
            column.name: column.dataType.simpleString()
            for column in self.manifest.tables[name].columns
        }
        actual_types = {
            column: dtype
            for column, dtype in rows.dtypes
            if column not in extra_columns
        }
        if actual_types != expected_types:
            raise ValueError(
                f"Table {name!r} has the columns {expected_types}, not {actual_types}."
            )
        return rows.select(*expected_types, *extra_columns)

    def _write_seed(self, name: str) -> None:
        if name in self._seeds:
            self._add_folder(name, self._seeds.pop(name))

    def _add_folder(self, name: str, rows: DataFrame) -> None:
        self.manifest.tables[name].folders.append(self._write(name, rows))

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}/v{self.manifest.version:06d}-{uuid.uuid4().hex[:8]}"
        write = inheritable_thread_target(self.spark)(write_files)
        file_format = self.manifest.tables[name].file_format
        self._writes[name].append(
            self._writers.submit(write, rows, f"{self.root}/{folder}", file_format)
        )
        return folder

    def _wait_for(self, name: str) -> None:
        for future in self._writes[name]:
            future.result()


def _manifest_name(version: int) -> str:
    return f"{version:06d}.json"


class Store(Snapshot):
    """A versioned store of published tables, read at the latest version as of when it was opened.

    Without a ``root``, it uses scratch space and is deleted on application exit. A store supports one
    writer at a time: committing on top of a stale version raises ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        root = root or new_scratch_path(spark, "store")
        self._versions = Folder(spark, f"{root}/_versions")
        latest_version = self._newest_version()
        manifest = (
            Manifest.parse(self._versions.read_text(_manifest_name(latest_version)))
            if latest_version
            else Manifest()
        )
        super().__init__(spark, root, manifest)

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, since versions are contiguous from 1.

        Falls back to listing the manifests if old versions were removed.
        """
        if _manifest_name(1) not in self._versions:
            names = self._versions.names()
            return max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        upper_bound = 2
        while _manifest_name(upper_bound) in self._versions:
            upper_bound *= 2
        return bisect.bisect(
            range(1, upper_bound),
            False,
            key=lambda version: _manifest_name(version) not in self._versions,
        )

    @contextmanager
    def release(self) -> Iterator[PendingVersion]:
        """Yield the next version for writing, and commit it atomically if the block exits without an error."""
        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as writer_pool:
            pending = PendingVersion(self, writer_pool)
            yield pending
            pending.finish()
        manifest = pending.manifest
        if (manifest.tables, manifest.batches) != (
            self.manifest.tables,
            self.manifest.batches,
        ):
            self._versions.create_text(
                _manifest_name(manifest.version), json.dumps(asdict(manifest))
            )
            self.manifest = manifest


def publish_tables(
    spark: SparkSession,
    output_dir: str | None,
    tables: Mapping[str, DataFrame],
    file_format: str = "parquet",
) -> Store:
    """Atomically replace the given tables in the store at ``output_dir``, and return the store."""
    store = Store(spark, output_dir)
    with store.release() as pending:
        for name, rows in tables.items():
            pending.replace(name, rows, file_format)
    return store
