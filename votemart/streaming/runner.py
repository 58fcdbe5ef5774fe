"""Apply a batch function to each micro-batch of a stream of feed files.

The streams keep their state in the mart's tables, not in Spark's state store, and set no watermark: a withdrawal may
refer to a vote of any age, so state can never expire. Each step publishes the ``seq`` values it has applied together
with its output. This makes it idempotent: a batch that Spark retries after a crash is dropped like any other duplicate.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from votemart.operators.feeds import split_feed
from votemart.schemas import Table
from votemart.session import new_temp_path
from votemart.sources.mart import Mart

log = logging.getLogger(__name__)

# Limits the micro-batch size when processing a backlog.
MAX_FILES_PER_BATCH = 1_000

# Number of chunks that a feed table is split into for replay.
REPLAY_DELIVERIES = 3


@dataclass(frozen=True)
class FeedStream:
    """A named stream that passes each micro-batch of ``feed`` to ``step``, which publishes the result to ``mart``."""

    mart: Mart
    name: str
    feed: Table
    step: Callable[[Mart, DataFrame], None]

    def start(
        self, inbox: str, every: str | None = None, checkpoint: str | None = None
    ) -> StreamingQuery:
        """Stream Parquet files from ``inbox`` at trigger interval ``every`` (e.g. "1 minute"), or until caught up."""
        reader = self.mart.spark.readStream.schema(self.feed.ddl).option(
            "maxFilesPerTrigger", MAX_FILES_PER_BATCH
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            reader.parquet(inbox)
            .writeStream.foreachBatch(self._apply)
            .option(
                "checkpointLocation",
                checkpoint or f"{self.mart.folder}/_streams/{self.name}",
            )
            .trigger(**trigger)
            .start()
        )

    def replay(self) -> None:
        """Replay the entire input feed table in chunks, restarting the stream from its checkpoint between chunks.

        Rows are replayed in file order, which preserves late arrivals and delayed duplicates.
        """
        temp_dir = new_temp_path(self.mart.spark, "replay")
        for chunk_df in split_feed(
            self.mart.read(self.feed.name),
            REPLAY_DELIVERIES,
            order="_metadata.row_index",
        ):
            chunk_df.write.mode("append").parquet(f"{temp_dir}/inbox")
            self.start(
                f"{temp_dir}/inbox", checkpoint=f"{temp_dir}/checkpoint"
            ).awaitTermination()

    def run(self, inbox: str | None, every: str | None) -> None:
        """Stream from ``inbox`` until the query terminates, or replay the feed table if ``inbox`` is None."""
        if inbox is None:
            self.replay()
        else:
            self.start(inbox, every).awaitTermination()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the latest release, since imports, deletes and merges may run between batches."""
        self.mart.refresh()
        self.step(self.mart, batch_df)
        log.info(
            "stream %s: batch %d is in release %d",
            self.name,
            batch_id,
            self.mart.release_no,
        )
