"""The landing zone: JSON Lines files that arrive per ten-minute slot, per day or once."""

import json
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from os.path import commonprefix
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from tallyhouse.filesystem import SharedPath
from tallyhouse.functions.times import DAY_FORMAT, SLOT_FORMAT, TimeForm
from tallyhouse.sources import wire


class BatchRange(NamedTuple):
    """An inclusive range of batch ids. A missing ``first`` or ``last`` leaves that end unbounded."""

    first: str | None = None
    last: str | None = None

    @property
    def shared_parts(self) -> list[str]:
        """The leading partition values (day, then slot) common to all batches in the range."""
        return commonprefix([bound.split("_") for bound in self]) if all(self) else []

    def reaches(self, prefix: str) -> bool:
        """Return whether the range includes a batch id starting with ``prefix``."""
        first, last = ((bound or prefix)[: len(prefix)] for bound in self)
        return first <= prefix <= last

    def holds(self, column: str) -> Column:
        meets_lower_bound = col(column) >= (self.first or "")
        return (
            meets_lower_bound & (col(column) <= self.last)
            if self.last
            else meets_lower_bound
        )


@dataclass(frozen=True, eq=False)
class Feed:
    """The definition of one type of landing file.

    ``layout`` is the path template relative to the landing root, with ``*`` for the day and slot.
    These partition values, joined by ``_``, form the batch id, whose format is ``period``.
    ``archive`` names the export table that stores the lines of these files.
    """

    name: str
    layout: str
    period: TimeForm | None
    fields: wire.Fields
    archive: str

    def path(self, batch: str) -> str:
        """Return the batch's relative file path. Given only a day, the slot remains ``*``."""
        path = self.layout
        for part in filter(None, batch.split("_")):
            path = path.replace("*", part, 1)
        return path

    def is_batch(self, text: str) -> bool:
        """Return whether ``text`` matches the feed's batch id format and is a valid time."""
        time_format = {None: "", DAY_FORMAT: "%Y-%m-%d", SLOT_FORMAT: "%Y-%m-%d_%H-%M"}[
            self.period
        ]
        try:
            return datetime.strptime(text, time_format).strftime(time_format) == text
        except ValueError:
            return False

    def files(self, spark: SparkSession, batches: Sequence[str]) -> DataFrame:
        """Return ``file_path`` and ``batch`` for each of ``batches``."""
        listing = json.dumps({self.path(batch): batch for batch in batches})
        entries = explode(from_json(lit(listing), "map<string, string>"))
        return spark.range(1, numPartitions=1).select(
            entries.alias("file_path", "batch")
        )

    def resembles_layout(self) -> Column:
        """Return a cheap prefilter on ``file_path`` that matches every file in the feed."""
        return col("file_path").endswith(self.layout.rpartition("*")[2])

    def batch(self) -> Column:
        """Extract the batch id from ``file_path``, or null if its layout or time is invalid."""
        path = col("file_path")
        if self.period is None:
            return when(path == self.layout, "")
        day_regex = f"({DAY_FORMAT.shape})"
        slot_regex = r"(\d\d-\d\d)"
        path_regex = (
            self.layout.replace(".", r"\.")
            .replace("*", day_regex, 1)
            .replace("*", slot_regex)
        )
        pattern = rf"\A{path_regex}\z"
        parts = [
            regexp_extract(path, pattern, n + 1) for n in range(self.layout.count("*"))
        ]
        batch = concat_ws("_", *parts)
        return when(self.period.read(batch).isNotNull(), batch)


TRANSACTION_FEED = Feed(
    "transactions",
    "day=*/slot=*/transactions.jsonl",
    SLOT_FORMAT,
    wire.TRANSACTION_FIELDS,
    "transaction_files",
)
CANCELLATION_FEED = Feed(
    "cancellations",
    "cancellations/day=*/cancellations.jsonl",
    DAY_FORMAT,
    wire.CANCELLATION_FILE_FIELDS,
    "cancellation_files",
)
RATE_FEED = Feed(
    "exchange_rates",
    "exchange_rates/day=*/rates.jsonl",
    DAY_FORMAT,
    wire.RATE_FIELDS,
    "rate_files",
)
USER_FEED = Feed(
    "users", "reference/users.jsonl", None, wire.USER_FIELDS, "reference_files"
)
TEST_USER_FEED = Feed(
    "test_users",
    "reference/test_users.jsonl",
    None,
    wire.TEST_USER_FIELDS,
    "reference_files",
)
PROMO_FEED = Feed(
    "promo_codes",
    "reference/promo_codes.jsonl",
    None,
    wire.PROMO_FIELDS,
    "reference_files",
)
FEEDS = (
    TRANSACTION_FEED,
    CANCELLATION_FEED,
    RATE_FEED,
    USER_FEED,
    TEST_USER_FEED,
    PROMO_FEED,
)


def is_blank_line() -> Column:
    """Check whether ``line_text`` is empty or contains only spaces and tabs."""
    return col("line_text").rlike(r"\A[ \t]*+\z")


class LandingSource(Protocol):
    """A source of landing files. Loaders list the batches first, then read only those needed."""

    def batches(
        self,
        feed: Feed,
        batch_range: BatchRange = BatchRange(),
        skip: Collection[str] = (),
    ) -> Iterator[str]:
        """Yield, in order, the batch ids in ``batch_range`` that have a file, even an empty one."""

    def lines(self, feed: Feed, batches: Sequence[str]) -> DataFrame:
        """Return ``file_path``, ``batch`` and ``line_text`` for every line in ``batches``."""


@dataclass(frozen=True)
class LandingFolder:
    """Landing files in a directory or bucket. A file must be complete once it has its final name."""

    spark: SparkSession
    root: str

    def batches(
        self,
        feed: Feed,
        batch_range: BatchRange = BatchRange(),
        skip: Collection[str] = (),
    ) -> Iterator[str]:
        for batch in self._candidates(feed, batch_range, []):
            if (
                batch not in skip
                and feed.is_batch(batch)
                and self._at(feed.path(batch)).exists()
            ):
                yield batch

    def _candidates(
        self, feed: Feed, batch_range: BatchRange, parent_values: list[str]
    ) -> Iterator[str]:
        """Traverse day and slot partitions, skipping the listing when the range fixes the value."""
        if len(parent_values) == feed.layout.count("*"):
            yield "_".join(parent_values)
            return
        if len(batch_range.shared_parts) > len(parent_values):
            partition_values = [batch_range.shared_parts[len(parent_values)]]
        else:
            parent_dir, _, prefix = (
                feed.path("_".join(parent_values)).partition("*")[0].rpartition("/")
            )
            names = self._at(parent_dir).child_names()
            partition_values = sorted(
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            )
        for value in partition_values:
            if batch_range.reaches("_".join([*parent_values, value])):
                yield from self._candidates(feed, batch_range, [*parent_values, value])

    def lines(self, feed: Feed, batches: Sequence[str]) -> DataFrame:
        lines = self._read([f"{self.root}/{feed.path(batch)}" for batch in batches])
        return lines.join(feed.files(self.spark, batches), "file_path")

    def all_lines(self) -> DataFrame:
        """Return ``file_path`` and ``line_text`` for all files, including those outside any feed."""
        return self._read([self.root])

    def _at(self, path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{path}")

    def _read(self, paths: list[str]) -> DataFrame:
        lines = self.spark.read.text(paths, recursiveFileLookup=True)
        return lines.select(
            self._below_root("_metadata.file_path"), lines.value.alias("line_text")
        )

    def _below_root(self, url_col: str) -> Column:
        root_regex = rf"\A[^:]+:(//[^/]*)?+(/[^/]+){{{SharedPath(self.spark, self.root).depth}}}/"
        return regexp_replace(url_col, root_regex, "").alias("file_path")


@dataclass(frozen=True)
class LandingArchive:
    """Landing files archived in Parquet tables with one row per line, as in an export."""

    spark: SparkSession
    folder: str

    def batches(
        self,
        feed: Feed,
        batch_range: BatchRange = BatchRange(),
        skip: Collection[str] = (),
    ) -> Iterator[str]:
        paths = self._lines_in(feed, batch_range).select("file_path").distinct()
        # Exploding avoids filter pushdown below ``distinct``: the check runs per file, not per line.
        valid_batches = paths.select(explode(array_compact(array(feed.batch()))))
        return iter(
            sorted(batch for (batch,) in valid_batches.collect() if batch not in skip)
        )

    def lines(self, feed: Feed, batches: Sequence[str]) -> DataFrame:
        """Read the lines of ``batches``, rebalanced before parsing as they span few row groups."""
        batch_range = BatchRange(min(batches, default=None), max(batches, default=None))
        lines = self._lines_in(feed, batch_range).drop("line_id")
        return lines.join(feed.files(self.spark, batches), "file_path").hint(
            "rebalance"
        )

    def all_lines(self, archive: str) -> DataFrame:
        """Return ``line_id``, ``file_path`` and ``line_text`` for every file in an archive table."""
        schema = "line_id bigint, file_path string, line_text string"
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{archive}.parquet"
        )

    def _lines_in(self, feed: Feed, batch_range: BatchRange) -> DataFrame:
        path_range = BatchRange(*[batch and feed.path(batch) for batch in batch_range])
        return self.all_lines(feed.archive).filter(path_range.holds("file_path"))
