"""Change history of a rule table, for evaluating streamed events against the rules in effect at event time."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.operators.changelog import latest_per_key
from topicmill.session import empty_dataframe
from topicmill.settings import BATCHES_PER_SNAPSHOT
from topicmill.sources.tables import BatchTable
from topicmill.streaming.jobs import IngestionJob


class RuleHistory:
    """Stores rule updates, each decoded once, and compacted snapshots (`digests/`) for point-in-time lookups.

    A snapshot holds each key's latest update as of a cutoff time, plus all later updates. A batch reads the latest
    snapshot that covers its earliest event, and the updates ingested since that snapshot. Read cost therefore scales
    with the number of keys, and only an event older than every cutoff requires the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        order: Sequence[str],
    ):
        self.updates = BatchTable(spark, f"{folder}/updates", schema)
        self._digests = BatchTable(spark, f"{folder}/digests", schema)
        self._folder = folder
        self._key = key
        self._order = order

    def catch_up(
        self, stream: DataFrame, decode: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        """Start a query that ingests the updates added to `stream` since the last call and then stops."""
        return IngestionJob(self._folder, self.updates, decode).start(stream)

    def for_events(
        self, events: DataFrame, time_column: str, batch_id: int
    ) -> DataFrame:
        """Return a superset of the updates in effect at the event times of a batch's `events`."""
        update_ids = self.updates.batches()
        if not batch_id or not update_ids:
            return self.updates.read()
        cutoff_micros = events.agg(F.min(F.unix_micros(time_column))).first()[0]
        if cutoff_micros is None:
            return empty_dataframe(self.updates.spark, self.updates.schema)
        return self._from(cutoff_micros, update_ids, batch_id)

    def _from(
        self, cutoff_micros: int, update_ids: list[int], batch_id: int
    ) -> DataFrame:
        snapshot_ids = self._digests.batches()
        base_id = next(
            (
                i
                for i in reversed(snapshot_ids)
                if self._digests.note(i, "from") <= cutoff_micros
            ),
            None,
        )
        last_compacted_id = (
            -1 if base_id is None else self._digests.note(base_id, "through")
        )
        pending_ids = [
            update_id for update_id in update_ids if update_id > last_compacted_id
        ]
        updates = self.updates.read_batches(pending_ids).union(
            self._digests.read_batches([] if base_id is None else [base_id])
        )
        updates = updates.select(*self.updates.schema.names)
        if batch_id in snapshot_ids or not self._is_due(
            snapshot_ids, pending_ids, batch_id
        ):
            return updates
        is_at_or_before_cutoff = F.unix_micros(self._order[0]) <= cutoff_micros
        effective_df = latest_per_key(
            updates.filter(is_at_or_before_cutoff), [self._key], self._order
        )
        snapshot_df = effective_df.unionByName(updates.filter(~is_at_or_before_cutoff))
        self._digests.append(
            snapshot_df,
            batch_id,
            notes={"from": cutoff_micros, "through": update_ids[-1]},
        )
        return self._digests.read_batch(batch_id)

    def _is_due(
        self, snapshot_ids: list[int], pending_ids: list[int], batch_id: int
    ) -> bool:
        """Return whether the latest snapshot is missing, too many batches old, or smaller than the updates since."""
        if not snapshot_ids or batch_id - snapshot_ids[-1] >= BATCHES_PER_SNAPSHOT.of(
            self.updates.spark
        ):
            return True
        last_compacted_id = self._digests.note(snapshot_ids[-1], "through")
        new_bytes = sum(
            self.updates.bytes_of(update_id)
            for update_id in pending_ids
            if update_id > last_compacted_id
        )
        return new_bytes > self._digests.bytes_of(snapshot_ids[-1])
