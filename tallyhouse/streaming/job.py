"""Write a stream to the warehouse with exactly-once semantics per micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.scratch import scratch_scope
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.store import Commit, Warehouse

CHECKPOINTS = "_checkpoints"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that transforms messages and writes them to the warehouse.

    ``prepare`` transforms the stream and ``apply`` writes a micro-batch of the result. ``upkeep``
    holds maintenance steps, which must be idempotent; they run before the first batch and after
    each one.

    The batch id is committed atomically with the batch's rows, so a batch that Spark replays after
    a restart is detected and skipped. The checkpoint is stored inside the warehouse, so the two are
    retained, copied and restored together.

    ``settings`` describes the configuration that must not change between runs. A run with different
    settings is rejected, because it would resume from the same offsets and miss messages.
    """

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Commit, DataFrame], object]
    upkeep: Sequence[Callable[[Warehouse], None]] = ()
    settings: str = ""

    def start(
        self, warehouse: Warehouse, messages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``; if omitted, stop once caught up."""
        self._check_settings(warehouse)
        self._keep_up(warehouse)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(messages)
            .writeStream.foreachBatch(partial(self._commit_batch, warehouse))
            .option("checkpointLocation", f"{warehouse.root}/{CHECKPOINTS}/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def drain(self, warehouse: Warehouse, messages: DataFrame) -> Snapshot:
        """Process all currently available messages and return the resulting warehouse snapshot."""
        self.start(warehouse, messages).awaitTermination()
        return warehouse.snapshot()

    def _check_settings(self, warehouse: Warehouse) -> None:
        with warehouse.commit(f"settings_{self.name}") as commit:
            if commit.progress not in (None, self.settings):
                raise ValueError(
                    f"{self.name} began with {commit.progress}, not {self.settings}"
                )
            commit.progress = self.settings

    def _commit_batch(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        # Include the query id: a new checkpoint restarts batch ids at 0, but under a new query id.
        batch_key = [
            warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        with scratch_scope(warehouse.spark), warehouse.commit(
            f"stream_{self.name}"
        ) as commit:
            if commit.progress != batch_key:
                self.apply(commit, batch_df)
                commit.progress = batch_key
        self._keep_up(warehouse)

    def _keep_up(self, warehouse: Warehouse) -> None:
        with scratch_scope(warehouse.spark):
            for step in self.upkeep:
                step(warehouse)
