"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Maintains tables in the ``output`` folder and resumes from its checkpoint on restart."""

    def __init__(self, output: str):
        self.output = output

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. New and updated rows are passed to :meth:`write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"1 minute"``), or use ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
