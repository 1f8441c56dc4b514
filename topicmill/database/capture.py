"""CDC jobs that load the initial snapshot once and then consume the change feed."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicmill.database.changes import (
    IS_SNAPSHOT,
    VALUE_COLUMNS,
    is_change_after,
    deduplicate_changes,
)
from topicmill.functions.json import json_object
from topicmill.session import cached
from topicmill.sources.inputs import TOPIC_RECORDS, USER_CHANGES
from topicmill.sources.tables import (
    BatchTable,
    KeyedTable,
    VersionedTable,
    merge_latest_by,
)
from topicmill.streaming.jobs import StreamJob
from topicmill.streaming.ordering import OrderedJob
from topicmill.topics.registry import build_log_columns

# Prepended to the table name to form the topic name.
DEFAULT_TOPIC_PREFIX = "customers."
# The snapshot's batch id, which precedes the first streaming batch.
SNAPSHOT_BATCH = -1


class ChangeFeedConsumer(ABC):
    """Tracks the snapshot LSN and the highest processed LSN alongside a job's output."""

    def __init__(self, spark: SparkSession, folder: str):
        self.positions = VersionedTable(
            spark, f"{folder}/position", "snapshot_lsn bigint, reached_lsn bigint"
        )

    @abstractmethod
    def store(self, events: DataFrame, batch_id: int, reached_lsn: int | None) -> None:
        """Write change events. They may contain duplicates, and those up to `reached_lsn` may already be stored."""

    def take_snapshot(self, feed: DataFrame) -> Self:
        """Store the feed's snapshot rows, unless an earlier run did. Call this before starting the stream."""
        if not self.positions.batches():
            snapshot = feed.filter(IS_SNAPSHOT)
            self.store(snapshot, SNAPSHOT_BATCH, reached_lsn=None)
            position = snapshot.selectExpr(
                "max(lsn) AS snapshot_lsn", "max(lsn) AS reached_lsn"
            )
            self.positions.append(position, SNAPSHOT_BATCH)
        return self

    def position(self, before: int | None = None) -> Row:
        """Return the latest `snapshot_lsn` and `reached_lsn`, or their values before the given batch."""
        position = self.positions.read(before).first()
        if position is None:
            raise RuntimeError("Take the snapshot before following the changes")
        return position

    def follow(self, feed: DataFrame, batch_id: int) -> None:
        """Store the changes made after the snapshot, then checkpoint the highest processed LSN."""
        position = self.position(before=batch_id)
        changes = feed.filter(is_change_after(position.snapshot_lsn))
        self.store(changes, batch_id, position.reached_lsn)
        new_position = changes.select(
            F.lit(position.snapshot_lsn).cast("bigint").alias("snapshot_lsn"),
            F.greatest(F.max("lsn"), F.lit(position.reached_lsn)).alias("reached_lsn"),
        )
        self.positions.append(new_position, batch_id)


class ChangeCapture(ChangeFeedConsumer, OrderedJob):
    """Publishes each snapshot row and change exactly once, as a flattened record keyed by user.

    A delete carries its before-image with `__deleted` set to true; the following tombstone has a null value.
    Deduplication keeps the event with the lowest change id, regardless of the order in which backlog files are read.
    An event that arrives after its replay has been published is quarantined, and the run fails once.
    """

    VALUE_SCHEMA = "id bigint, name string, private_info string, __deleted boolean"

    def __init__(
        self, spark: SparkSession, folder: str, topic_prefix: str = DEFAULT_TOPIC_PREFIX
    ):
        ChangeFeedConsumer.__init__(self, spark, folder)
        OrderedJob.__init__(self, spark, folder, USER_CHANGES.schema)
        self.topic_name = f"{topic_prefix}users"
        self.topic = BatchTable(
            spark, f"{folder}/records", f"{TOPIC_RECORDS.schema}, lsn bigint"
        )

    def release(self, rows: DataFrame, release_id: int) -> None:
        """Process the buffered changes."""
        self.follow(rows, release_id)

    def store(self, events: DataFrame, batch_id: int, reached_lsn: int | None) -> None:
        """Publish the first occurrence of each event, using its change id as the offset."""
        events = self._unpublished(events, batch_id, reached_lsn)
        flattened = events.withColumn(
            "image", F.expr("if(op = 'd', before_row, after_row)")
        ).select(
            "change_id",
            "user_id",
            "lsn",
            "op",
            F.coalesce("changed_at", F.current_timestamp()).alias("changed_at"),
            F.when(
                F.isnotnull("op"),
                json_object("image.*", F.expr("op = 'd' AS __deleted")),
            ).alias("value"),
        )
        records = deduplicate_changes(flattened).select(
            *build_log_columns("change_id", "changed_at"),
            F.lit(self.topic_name).alias("topic"),
            F.expr("binary(string(user_id)) AS record_key"),
            F.expr("binary(value) AS payload"),
            "lsn",
        )
        self.topic.append(records.sortWithinPartitions("log_offset"), batch_id)

    def rows(self, before: int | None = None) -> DataFrame:
        """Read and decode the published records."""
        value = F.from_json(F.expr("string(payload)"), self.VALUE_SCHEMA)
        records = self.topic.read(before).withColumn("value", value)
        return records.selectExpr(
            "log_offset AS change_id",
            "bigint(string(record_key)) AS user_id",
            "lsn",
            *[f"value.{column}" for column in VALUE_COLUMNS],
            "value.__deleted AS deleted",
            "payload IS NULL AS tombstone",
        )

    def _unpublished(
        self, events: DataFrame, batch_id: int, reached_lsn: int | None
    ) -> DataFrame:
        """Drop already published events. Those past `reached_lsn` are new; only replays and late ones need a lookup."""
        if reached_lsn is None:
            return events
        min_lsn = (
            events.filter(F.col("lsn") <= reached_lsn).agg(F.min("lsn")).first()[0]
        )
        if min_lsn is None:
            return events
        join_keys = ["user_id", "lsn", "tombstone"]
        published = self.rows(before=batch_id).filter(F.col("lsn") >= min_lsn)
        joined = events.withColumn("tombstone", F.isnull("op")).join(
            published.selectExpr(*join_keys, "change_id AS published_id"),
            join_keys,
            "left",
        )
        self.set_aside(joined.filter("change_id < published_id"), batch_id)
        return joined.filter("published_id IS NULL")


class TableReplica(ChangeFeedConsumer, StreamJob):
    """Maintains a replica of the table. Rows are soft-deleted so that a late, older change cannot restore them."""

    def __init__(self, spark: SparkSession, folder: str):
        ChangeFeedConsumer.__init__(self, spark, folder)
        StreamJob.__init__(self, spark, folder)
        schema = "user_id bigint, name string, private_info string, lsn bigint, seniority bigint, op string"
        self.table = KeyedTable(
            spark,
            f"{folder}/users",
            schema,
            ["user_id"],
            merge_latest_by("lsn", "seniority"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the batch's changes. The result does not depend on their order."""
        with cached(batch):
            self.follow(batch, batch_id)

    def store(self, events: DataFrame, batch_id: int, reached_lsn: int | None) -> None:
        """Upsert the events by LSN. Ties go to the lowest change id, so a replay never overwrites the original."""
        updates = events.filter("op IS NOT NULL").selectExpr(
            "*", "after_row.*", "~change_id AS seniority"
        )
        self.table.upsert(updates, batch_id)

    def users(self) -> DataFrame:
        """Return the current non-deleted rows, each with the LSN of its last change."""
        return self.table.read().filter("op != 'd'").drop("seniority", "op")
