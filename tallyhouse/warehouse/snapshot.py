"""A consistent point-in-time view of all tables."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, unix_micros, when

from tallyhouse.filesystem import SharedPath
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.membership import semi_join, build_key_filter, anti_join
from tallyhouse.operators.ranges import Ranges, id_ranges, in_ranges
from tallyhouse.scratch import materialize
from tallyhouse.warehouse.manifest import ATTACHED, COMPACTED, Folder, Manifest
from tallyhouse.warehouse.tables import MONTH, Table


@dataclass(frozen=True)
class Snapshot:
    """Reads the tables that one manifest lists. A table that was never written is empty."""

    spark: SparkSession
    root: str
    manifest: Manifest

    @property
    def tables(self) -> list[Table]:
        """The tables created or written so far."""
        return list(self.manifest.tables.values())

    def folders(self, table: Table) -> list[Folder]:
        return self.manifest.folders.get(table.name, [])

    def paths(self, table: Table) -> set[str]:
        """Return all paths needed to read the table: its data folders and their delete files."""
        return {
            path
            for folder in self.folders(table)
            for path in (folder.path, *folder.deletions)
        }

    def is_stored(self, table: Table, path: str) -> bool:
        return SharedPath(self.spark, f"{self.root}/{table.name}/{path}").exists()

    def uncompacted(self, table: Table) -> list[Folder]:
        return [folder for folder in self.folders(table) if folder.kind != COMPACTED]

    def read(self, table: Table, settle: bool = False) -> DataFrame:
        """Return the table's current rows.

        In a keyed table, only keys written since the last compaction need deduplication; the other
        compacted rows pass through. Those keys are eagerly materialized to scratch storage, as
        Spark would otherwise shuffle the compacted rows for the join. ``settle`` also materializes
        the deduplicated rows, which pays off if the result is read several times.
        """
        uncompacted = self.uncompacted(table)
        if not (table.key and uncompacted):
            return self.scan(table)
        key = table.key
        candidates_df = self.scan(table, uncompacted)
        compacted = [
            folder for folder in self.folders(table) if folder.kind == COMPACTED
        ]
        if compacted:
            base_df = self.scan(table, compacted)
            unchanged_df, matched_df = self._split_compacted(
                table, base_df, candidates_df
            )
            candidates_df = candidates_df.unionByName(matched_df)
        latest_df = latest_by_key(candidates_df, key, table.precedence)
        if settle:
            latest_df = materialize(latest_df)
        return latest_df.unionByName(unchanged_df) if compacted else latest_df

    def scan_matching(self, table: Table, keys_df: DataFrame, column: str) -> DataFrame:
        """Semi-join the stored rows with ``keys_df`` on the integer ``column``.

        ``keys_df`` is evaluated eagerly to derive ranges that skip most of a sorted table.
        """
        ranges = id_ranges(keys_df, column) if self.folders(table) else []
        return semi_join(
            self.scan(table).filter(in_ranges(column, ranges)), keys_df, column
        )

    def read_matching(self, table: Table, keys_df: DataFrame, column: str) -> DataFrame:
        """Like :meth:`scan_matching`, but return current rows. ``column`` must be a key column."""
        return latest_by_key(
            self.scan_matching(table, keys_df, column), table.key, table.precedence
        )

    def scan_during(self, table: Table, time_ranges: Ranges) -> DataFrame:
        """Scan a month-partitioned table for rows within ``time_ranges``, given in microseconds."""
        time_template = "timestamp_micros({}L)"
        month_filter = in_ranges(
            MONTH, time_ranges, f"int(date_format({time_template}, 'yyyyMM'))"
        )
        df = self.scan(table, with_month=True).filter(month_filter).drop(MONTH)
        return df.filter(in_ranges(table.month_of, time_ranges, time_template))

    def added_since(self, earlier: "Snapshot", table: Table) -> DataFrame:
        """Return the rows in folders added to the table since the ``earlier`` snapshot."""
        known_paths = {folder.path for folder in earlier.folders(table)}
        return self.scan(
            table, [f for f in self.folders(table) if f.path not in known_paths]
        )

    def deleted(self, table: Table, deletions: Iterable[str]) -> DataFrame:
        """Return the keys or batches listed in the given delete files."""
        paths = [f"{self.root}/{table.name}/{path}" for path in deletions]
        deleted_df = self.spark.read.schema(table.schema).parquet(*paths)
        return deleted_df.select(*table.key or table.batch)

    def scan(
        self,
        table: Table,
        folders: Sequence[Folder] | None = None,
        with_month: bool = False,
    ) -> DataFrame:
        """Return all rows stored in the table or the given folders, including superseded rows.

        ``with_month`` adds the partition column; filtering on it enables partition pruning.
        """
        path_groups, dfs = defaultdict(list), []
        for folder in self.folders(table) if folders is None else folders:
            path_groups[folder.kind == ATTACHED, folder.deletions].append(folder.path)
        for (is_attached, deletions), paths in path_groups.items():
            df = (
                self._attached(table, paths) if is_attached else self._own(table, paths)
            )
            if deletions:
                deleted_df = self.deleted(table, deletions)
                df = anti_join(df, deleted_df, *deleted_df.columns)
            dfs.append(df)
        # A relation that is known to be empty lets the optimizer eliminate joins with it.
        dfs = dfs or [self._attached(table, []).limit(0)]
        columns = [*table.columns, MONTH] if with_month else table.columns
        return reduce(DataFrame.union, [part_df.select(*columns) for part_df in dfs])

    def _split_compacted(
        self, table: Table, base_df: DataFrame, updates_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the base rows with no key in ``updates_df``, and those that may outrank an update.

        When precedence starts with a timestamp, a matched row older than every update is already
        superseded. The candidate scan can therefore skip that history using Parquet statistics.
        """
        time_col = table.precedence[0]
        observation = Observation()
        # Spark reports no observed metrics for empty input, and deletes may have removed every row.
        has_rows = not all(folder.deletions for folder in self.uncompacted(table))
        can_skip = has_rows and (time_col, "timestamp") in base_df.dtypes
        if can_skip:
            # An update with a null timestamp ranks lowest, so any base row may outrank it.
            earliest = when(
                every(col(time_col).isNotNull()), F.min(unix_micros(time_col))
            )
            updates_df = updates_df.observe(observation, earliest.alias("earliest"))
        filter_by_keys = build_key_filter(updates_df, *table.key, settle=True)
        since = observation.get["earliest"] if can_skip else None
        candidates_df = (
            base_df
            if since is None
            else base_df.filter(f"{time_col} >= timestamp_micros({since}L)")
        )
        return filter_by_keys(base_df, "left_anti"), filter_by_keys(
            candidates_df, "left_semi"
        )

    def _own(self, table: Table, paths: Sequence[str]) -> DataFrame:
        location = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(table.schema).option("basePath", location)
        return reader.parquet(*[f"{location}/{path}" for path in paths])

    def _attached(self, table: Table, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(table.schema)
            .parquet(*paths)
            .withColumn(MONTH, table.month)
        )
