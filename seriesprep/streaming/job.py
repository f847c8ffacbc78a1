"""Base class for streaming jobs: start, resume from a checkpoint and read the result."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seriesprep.sources.folders import Folder

# A replayed batch needs the previous state version; one extra lets in-flight reads finish.
RETAINED_STATE_VERSIONS = 3


class StreamJob(ABC):
    """A job that stores its tables and checkpoint in ``output`` and resumes from them on restart."""

    def __init__(self, output: Folder):
        self.output = output

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.option(
            "checkpointLocation", (self.output / "progress").path
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream_df).awaitTermination()
