"""Helpers for starting streaming queries that write through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daymark.sources.tables import Table
from daymark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and rate limits for streaming from a landing directory.

    Without an ``interval``, such as '1 minute', the stream processes the available files and stops.
    Files are read in modification-time order. Each micro-batch is limited to ``files_per_batch`` if
    set, or else to roughly ``bytes_per_batch``, so a large backlog is committed incrementally.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 << 30

    def read(self, table: Table) -> DataFrame:
        """Read a landing table as a stream with the configured rate limit."""
        if self.files_per_batch:
            return table.read_stream(maxFilesPerTrigger=self.files_per_batch)
        return table.read_stream(maxBytesPerTrigger=self.bytes_per_batch)


AVAILABLE_NOW = TriggerConfig()


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame], object],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start an update-mode query, resuming from the named checkpoint.

    ``write_batch`` receives each micro-batch's new or changed rows. It must be idempotent because
    Spark replays the batch after a failure.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.outputs}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _batch_id: write_batch(batch_df))
        .start()
    )
