"""Run streaming queries that publish each micro-batch exactly once."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billwright.sources.releases import Release
from billwright.sources.scratch import materialize, scratch_scope
from billwright.sources.store import Store

logger = logging.getLogger(__name__)

# Once batches have added this many directories to a table, compact them into one.
PARTS_PER_COMPACTION = 64


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint is inconsistent with its published tables."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and a callback that stages each micro-batch as a release.

    The batch id is committed in the same release as the batch's tables. If the job stops before
    Spark updates its checkpoint, the replayed batch is detected and skipped.
    """

    name: str
    store: Store
    stream: DataFrame
    stage_batch: Callable[[DataFrame], Release]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume from its checkpoint, with a trigger such as `processingTime`."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._publish
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(
            checkpointLocation=f"{self.store.folder}/_progress/{self.name}"
        )

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        counter_key = f"{self.name}_batch"
        last_batch_id = self.store.release.counters.get(counter_key, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise CheckpointMismatchError(
                f"{self.name} is at batch {batch_id}, but {self.store.folder} holds "
                f"{last_batch_id + 1} of its batches; going on would lose or repeat rows"
            )
        with scratch_scope(self.store.spark):
            if self.output_mode == "update":
                # Spark commits aggregation state only if the whole batch is evaluated. Force that
                # here, since a replayed batch or a join with an empty table would skip it.
                batch_df = materialize(batch_df)
            if batch_id == last_batch_id:
                logger.info(
                    "Batch %d of %s was published before the restart",
                    batch_id,
                    self.name,
                )
                return
            release = self.stage_batch(batch_df)
        self.store.commit(
            replace(release, counters=release.counters | {counter_key: batch_id})
        )
        self.store.compact(PARTS_PER_COMPACTION)
