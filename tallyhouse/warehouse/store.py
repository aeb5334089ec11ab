"""A warehouse on shared storage, and the commits that change it."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.concurrency import map_concurrently
from tallyhouse.filesystem import SharedPath
from tallyhouse.session import configure
from tallyhouse.warehouse.manifest import (
    APPENDED,
    ATTACHED,
    COMPACTED,
    MERGED,
    ConcurrentModificationError,
    Folder,
    Manifest,
    ManifestFolder,
)
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.tables import MONTH, Table

MANIFESTS = "_manifests"
NUMBERS = "_numbers"

# Named like a partition, so Spark discovers month partitions across many folders in one listing.
_WRITE_PREFIX = "write="


class Commit:
    """The changes made by one job run, published atomically.

    ``before`` is the snapshot at the start of the run. ``progress`` is the JSON checkpoint saved
    by the job's last commit; set it to tell the next run where to resume.
    """

    def __init__(self, warehouse: "Warehouse", job: str):
        self.warehouse = warehouse
        self.before = warehouse.snapshot()
        self.progress: Any = self.before.manifest.jobs.get(job, {}).get("progress")
        self._job = job
        self._found_progress = self.progress
        self._added: dict[Table, list[Folder]] = defaultdict(list)
        self._replaced: dict[Table, Sequence[Folder]] = {}

    @property
    def after(self) -> Snapshot:
        """A snapshot that includes the changes staged so far."""
        return Snapshot(
            self.before.spark, self.before.root, self.apply(self.before.manifest)
        )

    @property
    def is_empty(self) -> bool:
        return (
            not (self._added or self._replaced)
            and self.progress == self._found_progress
        )

    def create(self, table: Table) -> None:
        """Register the table's schema, layout and key if the table does not exist."""
        if table.name not in self.before.manifest.tables:
            self._added.setdefault(table, [])

    def attach(self, table: Table, path: str) -> None:
        """Add an existing Parquet dataset to the table without copying or modifying it."""
        folder = Folder(str(SharedPath(self.before.spark, path)), ATTACHED)
        if not self.before.scan(table, [folder]).isEmpty():
            self._added[table].append(folder)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, or upsert them if the table has a key. Return the rows as stored."""
        return self._write(table, df, APPENDED)

    def append_all(self, dfs: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Append to several tables concurrently."""
        written_dfs = map_concurrently(
            self.before.spark, lambda t: self.append(t, dfs[t]), dfs
        )
        return dict(zip(dfs, written_dfs, strict=True))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table's rows as of ``before``. ``df`` must have at most one row per key.

        Concurrent appends by other jobs are preserved. The old folders remain on storage for
        readers that still use them.
        """
        self._replaced[table] = self.before.folders(table)
        return self._write(table, df, COMPACTED)

    def replace_uncompacted(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace only the uncompacted folders. Keyed rows are still deduplicated on read."""
        self._replaced[table] = self.before.uncompacted(table)
        return self._write(table, df, MERGED if table.key else COMPACTED)

    def delete(self, table: Table, df: DataFrame) -> None:
        """Delete the keys or batches in ``df`` from the table's rows as of ``before``.

        Only a delete file is written; readers apply it until compaction removes the rows. Rows
        appended meanwhile by this or another run are preserved. A run may delete from, or replace,
        each table once.
        """
        path = f"{_WRITE_PREFIX}deleted-{uuid4().hex}"
        keys_df = df.select(*table.key or table.batch).distinct()
        keys_df.write.parquet(f"{self.before.root}/{table.name}/{path}")
        self._replaced[table] = self.before.folders(table)
        for folder in self._replaced[table]:
            self._added[table].append(
                folder._replace(deletions=(*folder.deletions, path))
            )

    def apply(self, latest: Manifest) -> Manifest:
        """Apply the staged changes to ``latest`` and return the next manifest."""
        self._check_conflicts(latest)
        tables = dict(latest.tables)
        folders = dict(latest.folders)
        for table in self._added.keys() | self._replaced.keys():
            replaced = set(self._replaced.get(table, ()))
            retained = [
                folder
                for folder in folders.get(table.name, [])
                if folder not in replaced
            ]
            tables[table.name] = table
            folders[table.name] = retained + self._added.get(table, [])
        version = latest.version + 1
        checkpoint = {"version": version, "progress": self.progress}
        return Manifest(version, tables, folders, latest.jobs | {self._job: checkpoint})

    def _check_conflicts(self, latest: Manifest) -> None:
        base_manifest = self.before.manifest
        if latest.jobs.get(self._job) != base_manifest.jobs.get(self._job):
            raise ConcurrentModificationError(
                f"Another run of {self._job} committed first"
            )
        for table in self._replaced:
            base, current = set(self.before.folders(table)), set(
                latest.folders.get(table.name, ())
            )
            if base - current or any(
                folder.kind == COMPACTED for folder in current - base
            ):
                raise ConcurrentModificationError(
                    f"Another job rewrote {table.name} first"
                )

    def _write(self, table: Table, df: DataFrame, kind: str) -> DataFrame:
        folder = Folder(f"{_WRITE_PREFIX}{kind}-{uuid4().hex}", kind)
        path = SharedPath(
            self.before.spark, f"{self.before.root}/{table.name}/{folder.path}"
        )
        (
            df.select(*table.columns)
            .to(StructType.fromDDL(table.schema))
            .withColumn(MONTH, table.month)
            .sortWithinPartitions(MONTH, *map(expr, table.sort_by))
            .write.partitionBy(MONTH)
            .parquet(str(path))
        )
        # Empty writes are not registered, so a table has folders if and only if it stores rows.
        if any(name.startswith(MONTH) for name in path.child_names()):
            self._added[table].append(folder)
        return self.before.scan(table, [folder])


class Warehouse:
    """The tables under one root folder. Different jobs may write to it concurrently."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(SharedPath(spark, root))
        self._manifests = ManifestFolder(SharedPath(spark, f"{self.root}/{MANIFESTS}"))
        self._numbers = ManifestFolder(SharedPath(spark, f"{self.root}/{NUMBERS}"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit, isolated from later commits."""
        return Snapshot(self.spark, self.root, self._manifests.latest())

    def history(
        self, start_version: int, end_version: int
    ) -> Iterator[Snapshot | None]:
        """Yield a snapshot per version in the inclusive range, or None for a removed manifest."""
        for manifest in map(
            self._manifests.read, range(start_version, end_version + 1)
        ):
            yield manifest and Snapshot(self.spark, self.root, manifest)

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows."""
        return self.snapshot().read(table)

    def unused_folders(self) -> list[str]:
        """List data folders that were replaced or never committed. The library never deletes them.

        The result includes folders that running jobs have staged but not yet committed.
        """
        root = SharedPath(self.spark, self.root)
        names = [name for name in root.child_names() if not name.startswith("_")]
        stored = {
            (name, folder) for name in names for folder in (root / name).child_names()
        }
        snapshot = self.snapshot()
        used = {
            (table.name, path)
            for table in snapshot.tables
            for path in snapshot.paths(table)
        }
        return [
            f"{root}/{n}/{f}"
            for n, f in sorted(stored - used)
            if f.startswith(_WRITE_PREFIX)
        ]

    @contextmanager
    def commit(self, job: str) -> Iterator[Commit]:
        """Stage the block's changes and publish them if it exits without an error."""
        commit = Commit(self, job)
        yield commit
        if not commit.is_empty:
            self._manifests.advance(commit.apply)

    def draw_number(self) -> int:
        """Allocate a positive sequence number, unique in this warehouse across all applications."""
        return self._numbers.advance(
            lambda latest: Manifest(latest.version + 1)
        ).version
