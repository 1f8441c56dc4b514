"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicmill.session import (
    cached,
    cached_in_parts,
    empty_dataframe,
    use_preferred_settings,
)
from topicmill.sources.filesystem import Location
from topicmill.sources.tables import BatchTable
from topicmill.streaming.redelivery import OffsetTracker


def start_writer(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval. Without one, process the available input and stop."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint).start()


def filter_by_topics(records: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Return the records in `topics`, or all records if `topics` is None."""
    return (
        records if topics is None else records.filter(F.col("topic").isin(list(topics)))
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    Restarting with the same folder resumes from the checkpoint. An interrupted batch is retried
    with the same ID, so `process` must write each table under that ID and read the job's own
    tables with `before=batch_id`.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stream-level transformations, such as filters and stateful operators."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the outputs of one micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query in the background. `every` is a trigger interval such as "10 seconds"."""
        checkpoint = f"{self.folder}/_checkpoint"
        started_marker = Location(self.spark, f"{self.folder}/_STARTED")
        if started_marker.exists() and not Location(self.spark, checkpoint).exists():
            # Batch IDs would restart at 0, so new batches would be skipped as already committed.
            raise RuntimeError(
                f"{checkpoint} is gone; restore it or start again in a new folder"
            )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        with use_preferred_settings(self.spark):
            query = start_writer(writer, checkpoint, every)
        started_marker.touch()
        return query

    def run(self, stream: DataFrame, every: str | None = None) -> Self:
        """Start the query and block until the available input is processed or, with `every`, until it is stopped."""
        self.start(stream, every).awaitTermination()
        return self


def run_chained(
    steps: Sequence[tuple[StreamJob, DataFrame]], every: str | None = None
) -> None:
    """Run a chain of dependent jobs sequentially or, with `every`, concurrently until one terminates."""
    if not every:
        for job, stream in steps:
            job.run(stream)
        return
    with ExitStack() as stack:
        queries = []
        for job, stream in steps:
            queries.append(job.start(stream, every))
            stack.callback(queries[-1].stop)
        while not any(query.awaitTermination(1) for query in queries):
            pass


class IngestionJob(StreamJob):
    """Applies `transform` to each micro-batch and appends the result to a table."""

    def __init__(
        self,
        folder: str,
        table: BatchTable,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(table.spark, folder)
        self._table, self._convert = table, transform

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append the transformed rows."""
        self._table.append(self._convert(batch), batch_id)


class StatefulJob(StreamJob):
    """A job whose `prepare` aggregates the stream in Spark's state store."""

    output_mode = "update"

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to the data that the outputs need. The result is cached."""
        return batch

    @abstractmethod
    def process_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Write the outputs for one batch returned by `condense`."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the state with the batch and pass the emitted rows to `process_changes`."""
        # A stateful query's session has adaptive query execution disabled, so every output would have one
        # file per state partition. The union rebinds the batch to the job's session.
        with cached(
            self.condense(empty_dataframe(self.spark, batch.schema).union(batch))
        ) as changes:
            # State is only updated when the batch is evaluated. Force evaluation, even on a retry whose
            # outputs are all already committed.
            changes.write.format("noop").mode("append").save()
            self.process_changes(changes, batch_id)


class TopicJob(StreamJob):
    """A job that processes each record in its `topics` exactly once, even if it is redelivered."""

    def __init__(
        self, spark: SparkSession, folder: str, topics: Sequence[str] | None = None
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.seen = OffsetTracker(spark, f"{folder}/_positions")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to the job's topics. Overrides must also return a `topic` column."""
        return filter_by_topics(stream, self.topics)

    def decode(self, records: DataFrame) -> DataFrame:
        """Add columns shared by multiple outputs. The result is cached and must keep every record."""
        return records

    @abstractmethod
    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Write the outputs for deduplicated, decoded records not seen in any earlier batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Pass unseen records to `process_new`, then record their offsets as processed."""
        with cached_in_parts(self.decode(self.seen.unseen(batch, batch_id))) as records:
            self.process_new(records, batch_id)
            self.seen.remember(records, batch_id)
