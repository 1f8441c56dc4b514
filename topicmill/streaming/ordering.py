"""Jobs that require an input ordering that neither files nor micro-batches guarantee."""

import time
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from topicmill.session import use_preferred_settings
from topicmill.sources.filesystem import Location
from topicmill.sources.tables import BatchTable
from topicmill.streaming.jobs import IngestionJob


class LateInputError(RuntimeError):
    """Input arrived after its successors were written. The late rows were quarantined and the job can be rerun."""


class OrderedJob(ABC):
    """Stages a stream in micro-batches of any size and processes it only once the backlog is drained.

    The rows staged since the previous pass form a release. Release IDs start at 0, and an interrupted release is
    retried with the same rows, so `release` must write its tables using the release ID as the batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.late = BatchTable(spark, f"{folder}/late", schema)
        self._landed = BatchTable(
            spark, f"{folder}/_landed", schema, partition_by=partition_by
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the rows to stage."""
        return batch

    @abstractmethod
    def release(self, rows: DataFrame, release_id: int) -> None:
        """Write the outputs for `rows` in order, passing late-arriving rows to `set_aside`."""

    def set_aside(self, rows: DataFrame, release_id: int) -> None:
        """Quarantine a release's late rows, if any, in the `late` table."""
        if not rows.isEmpty():
            self.late.append(rows, release_id)

    def report_late(self, folder: str) -> None:
        """Raise `LateInputError`. Called once for each completed release that had late rows."""
        raise LateInputError(
            f"Input came too late for its order and was set aside in {folder}"
        )

    def run(self, stream: DataFrame, every: str | None = None) -> Self:
        """Stage and process the available input. With `every`, such as "10 seconds", sleep that long and repeat."""
        interval_seconds = (
            every
            and self.spark.sql(f"SELECT INTERVAL {every}").first()[0].total_seconds()
        )
        while True:
            IngestionJob(self.folder, self._landed, self.condense).run(stream)
            with use_preferred_settings(self.spark):
                self._release_landed()
            if not every:
                return self
            time.sleep(interval_seconds)

    def _release_landed(self) -> None:
        """Process pending releases, tracking each with `begun` and `done` markers named after its last batch ID."""
        staged_ids = self._landed.batches()
        if not staged_ids:
            return
        Location(self.spark, f"{self.folder}/_releases/begun/{staged_ids[-1]}").touch()
        end_batch_ids = sorted(
            map(int, Location(self.spark, f"{self.folder}/_releases/begun").children())
        )
        completed_count = len(
            Location(self.spark, f"{self.folder}/_releases/done").children()
        )
        for release_id in range(completed_count, len(end_batch_ids)):
            start_batch_id = end_batch_ids[release_id - 1] + 1 if release_id else 0
            rows = self._landed.read_batches(
                range(start_batch_id, end_batch_ids[release_id] + 1)
            )
            self.release(rows.select(*self._landed.schema.names), release_id)
            Location(
                self.spark, f"{self.folder}/_releases/done/{end_batch_ids[release_id]}"
            ).touch()
            if self.late.has_batch(release_id):
                self.report_late(self.late.folder_of(release_id))
