"""Shared file ingestion logic: discover pending files and load or fail each one atomically."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_replace, when

from tallyhouse.concurrency import map_concurrently
from tallyhouse.core.normalize import add_lineage_columns
from tallyhouse.functions.rules import FILE_CHANNEL
from tallyhouse.scratch import cached
from tallyhouse.sources.landing import Feed, LandingSource, BatchRange, is_blank_line
from tallyhouse.sources.wire import decode
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit, Warehouse
from tallyhouse.warehouse.tables import BROKEN_LINES, FILE_LOADS, Table

log = logging.getLogger(__name__)

# Ten days of slots. Limits the size of the file list and the parsed rows cached per commit.
FILES_PER_COMMIT = 1440


class ParsedFiles(NamedTuple):
    """Batch ids, accepted rows and rejected lines from successfully parsed files."""

    batches: list[str]
    rows: DataFrame
    rejected: DataFrame


def get_loaded_batches(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Return the feed's loaded batches. Empty files are excluded and reread in case they grow."""
    is_loaded = expr("outcome = 'loaded' AND appended_rows + rejected_rows > 0")
    return (
        snapshot.scan(FILE_LOADS)
        .filter((col("feed") == feed.name) & is_loaded)
        .select("batch")
    )


def _record_malformed_lines(commit: Commit, lines: DataFrame, seen_at: Column) -> None:
    """Append newly seen malformed lines to ``broken_lines``. Idempotent across retries."""
    columns = ["file_path", "line_text"]
    malformed_df = lines.filter("fate = 'broken'").select(columns)
    new_lines_df = malformed_df.exceptAll(
        commit.before.scan(BROKEN_LINES).select(columns)
    )
    commit.append(BROKEN_LINES, new_lines_df.withColumn("first_seen_at", seen_at))


@dataclass(frozen=True)
class FileLoader:
    """Loads a feed into ``table``.

    ``normalize`` converts decoded fields to table rows, rows matching ``reject_if`` are rejected,
    and ``store`` writes the parsed files as part of a commit.
    """

    feed: Feed
    table: Table
    normalize: Callable[[DataFrame], DataFrame]
    store: Callable[[Commit, Table, ParsedFiles], object]
    reject_if: str = "false"

    def load_outstanding(
        self,
        warehouse: Warehouse,
        job_name: str,
        landing: LandingSource,
        batch_range: BatchRange,
        clock: datetime | None,
        files_per_commit: int = FILES_PER_COMMIT,
    ) -> DataFrame:
        """Load the available files in ``batch_range`` that are not yet loaded; return the new rows.

        A long backfill is split across multiple commits, so an interruption loses little work.
        """
        clock = clock or datetime.now(UTC)
        appended_dfs = []
        while True:
            with warehouse.commit(job_name) as commit:
                loaded_df = get_loaded_batches(commit.before, self.feed).filter(
                    batch_range.holds("batch")
                )
                pending_batches = landing.batches(
                    self.feed, batch_range, {row.batch for row in loaded_df.collect()}
                )
                self.load(
                    commit,
                    landing,
                    list(islice(pending_batches, files_per_commit)),
                    clock,
                )
                appended_dfs.append(commit.after.added_since(commit.before, self.table))
            batch_range = BatchRange(next(pending_batches, None), batch_range.last)
            if batch_range.first is None:
                return reduce(DataFrame.union, appended_dfs)

    def load(
        self,
        commit: Commit,
        landing: LandingSource,
        batches: Sequence[str],
        clock: datetime | None,
    ) -> list[str]:
        """Parse the files once, store the well-formed ones, and return the batches that failed.

        Each file's outcome is recorded in ``file_loads``. A file with a malformed line loads no
        rows and stays pending until it is fixed; ``broken_lines`` lists the lines to fix.
        """
        if not batches:
            return []
        spark = commit.before.spark
        now = lit(clock or datetime.now(UTC))
        with cached(
            self._parse(landing.lines(self.feed, batches), now), fill=False
        ) as lines:
            outcomes_df = self._outcomes(lines, batches).withColumn("attempted_at", now)
            failures_df = commit.append(FILE_LOADS, outcomes_df).filter(
                "outcome = 'failed'"
            )
            failed_batches = dict(failures_df.select("batch", "broken_lines").collect())
            for batch, malformed_count in sorted(failed_batches.items()):
                log.warning(
                    "%s %s failed: %d broken lines",
                    self.feed.name,
                    batch,
                    malformed_count,
                )
            well_formed_df = lines.filter(~col("batch").isin(list(failed_batches)))
            parsed_files = ParsedFiles(
                [batch for batch in batches if batch not in failed_batches],
                well_formed_df.filter("fate = 'row'"),
                well_formed_df.filter("fate = 'reject'"),
            )
            writes = [partial(self.store, commit, self.table, parsed_files)]
            if failed_batches:
                writes.append(partial(_record_malformed_lines, commit, lines, now))
            map_concurrently(spark, lambda write: write(), writes)
        return sorted(failed_batches)

    def _parse(self, lines: DataFrame, loaded_at: Column) -> DataFrame:
        position = regexp_replace("batch", r"\D", "").try_cast("long")
        line_status = (
            when(is_blank_line(), "blank")
            .when(col("is_broken"), "broken")
            .when(expr(self.reject_if), "reject")
            .otherwise("row")
        )
        normalized_df = self.normalize(decode(lines, "line_text", self.feed.fields))
        return (
            add_lineage_columns(normalized_df, FILE_CHANNEL, loaded_at, position)
            .withColumn("fate", line_status)
            .withColumn("line_text", expr("if(fate = 'row', NULL, line_text)"))
        )

    def _outcomes(self, lines: DataFrame, batches: Sequence[str]) -> DataFrame:
        """Return the load outcome and line counts for each file, including empty files."""
        files_df = self.feed.files(lines.sparkSession, batches).select(
            "batch", lit("blank")
        )
        status_counts = [
            expr(f"count_if(fate = '{s}') AS `{s}`")
            for s in ("broken", "row", "reject")
        ]
        return (
            lines.select("batch", "fate")
            .union(files_df)
            .groupBy("batch")
            .agg(*status_counts)
            .selectExpr(
                f"'{self.feed.name}' AS feed",
                "batch",
                "if(broken > 0, 'failed', 'loaded') AS outcome",
                "broken AS broken_lines",
                "if(broken > 0, 0, `row`) AS appended_rows",
                "if(broken > 0, 0, reject) AS rejected_rows",
            )
        )
