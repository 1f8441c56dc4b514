"""Exact streaming statistics over chat lines or topic records. Late events are never dropped."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.chat.events import (
    CONTACT_SCHEMA,
    LineContactIngest,
    MessageLayout,
    TopicContactIngest,
    chat_events,
)
from topicmill.chat.statistics import ACTIVITY_ORDER, TOP_COUNT, rank_top_senders
from topicmill.functions.time import HOUR, floor_time
from topicmill.sources.tables import BatchTable, KeyedTable, VersionedTable
from topicmill.streaming.distinct import running_totals
from topicmill.streaming.jobs import StatefulJob, run_chained

SENDER_SCHEMA = "user_id string, message_count bigint, recipient_count bigint"


class ChatStatistics:
    """Maintains global totals, per-sender statistics and the most active senders.

    Reads chat lines, or topic records if `layout` is given. One stream parses each record once and pre-aggregates
    message counts by sender and recipient; a second maintains the running counts in Spark's state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_count: int = TOP_COUNT,
        layout: MessageLayout | None = None,
    ):
        contacts = BatchTable(spark, f"{folder}/contacts", CONTACT_SCHEMA)
        self._intake = (
            TopicContactIngest(folder, contacts, layout)
            if layout
            else LineContactIngest(folder, contacts)
        )
        self._counts = _SenderCounts(spark, folder, top_count)
        self.rejects = self._intake.rejects

    def run(self, stream: DataFrame, every: str | None = None) -> Self:
        """Run until the input is drained or, if the trigger interval `every` is set, until a stream is stopped."""
        run_chained(
            [
                (self._intake, stream),
                (self._counts, self._intake.contacts.read_stream()),
            ],
            every,
        )
        return self

    def tables(self) -> dict[str, DataFrame]:
        """Return the output tables by name, as of the last committed batch. `totals_feed` is the history of totals."""
        counts = self._counts
        next_batch_id = counts.top.next_batch()
        return {
            "senders": counts.senders.read(next_batch_id),
            "totals": counts.totals.read(next_batch_id),
            "totals_feed": counts.totals.read_batches(
                counts.totals.batches(next_batch_id)
            ),
            "top": counts.top.read(next_batch_id),
        }

    def overview(self) -> DataFrame:
        """Return per-sender statistics with the global totals and each sender's rank (null outside the top N)."""
        tables = self.tables()
        ranks = tables["top"].selectExpr("user_id", "user_rank AS top_rank")
        totals = {
            column: tables["totals"].select(column).scalar()
            for column in tables["totals"].columns
        }
        return tables["senders"].join(ranks, "user_id", "left").withColumns(totals)


class _SenderCounts(StatefulJob):
    def __init__(self, spark: SparkSession, folder: str, top_count: int):
        super().__init__(spark, f"{folder}/_counting")
        self.top_count = top_count
        self.senders = KeyedTable(
            spark, f"{folder}/senders", SENDER_SCHEMA, ["user_id"], _merge_counts
        )
        self.totals = VersionedTable(
            spark, f"{folder}/totals", "total_messages bigint, total_recipients bigint"
        )
        self.top = VersionedTable(
            spark, f"{folder}/top", f"user_rank int, {SENDER_SCHEMA}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Compute running totals per pair, per sender, per recipient and overall. A null key means all users."""
        grouping_sets = """stack(4,
            user_id, recipient_id, user_id IS NOT NULL AND recipient_id IS NOT NULL,
            user_id, NULL, user_id IS NOT NULL,
            NULL, recipient_id, recipient_id IS NOT NULL,
            NULL, NULL, true) AS (user_id, recipient_id, counts)"""
        stacked = stream.selectExpr("messages", grouping_sets).filter("counts")
        return running_totals(stacked, ["user_id", "recipient_id"], "messages")

    def condense(self, batch: DataFrame) -> DataFrame:
        """Return cumulative messages and new recipients per sender in the batch. A null `user_id` is the global row."""
        return batch.groupBy("user_id").agg(
            F.max("total").alias("message_count"),
            F.expr("count_if(is_new AND recipient_id IS NOT NULL) AS recipient_count"),
        )

    def process_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Write the batch's counts. The ranking is written last, so it acts as the batch's commit marker."""
        self.senders.upsert(changes.filter("user_id IS NOT NULL"), batch_id)
        totals = self.totals.read(before=batch_id).union(
            changes.filter("user_id IS NULL").drop("user_id")
        )
        aggs = (
            "nvl(max(total_messages), 0) AS total_messages",
            "nvl(sum(total_recipients), 0) AS total_recipients",
        )
        self.totals.append(totals.selectExpr(*aggs), batch_id)

        # Counts never decrease, so only senders in this batch can enter the top N. Each sender appears at most twice
        # among the candidates, and filtering on these few ids lets the table scan skip all other rows.
        candidates = (
            self.top.read(before=batch_id)
            .drop("user_rank")
            .union(changes.filter("user_id IS NOT NULL"))
        )
        top_ids = [
            row.user_id
            for row in candidates.orderBy(*map(F.desc, ACTIVITY_ORDER)).take(
                2 * self.top_count
            )
        ]
        candidate_stats = self.senders.read(before=batch_id + 1).filter(
            F.col("user_id").isin(top_ids)
        )
        self.top.append(rank_top_senders(candidate_stats, self.top_count), batch_id)


class HourlyActivity(StatefulJob):
    """Maintains message, sender and recipient counts per UTC hour of event time, ignoring events before 1970."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "hour_start timestamp, message_count bigint, sender_count bigint, recipient_count bigint"
        self.hours = KeyedTable(
            spark, f"{folder}/hours", schema, ["hour_start"], _merge_counts
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Compute running totals per hour, and per sender and recipient within each hour."""
        grouping_sets = "stack(3, 'message', '', 'sender', user_id, 'recipient', recipient_id) AS (counted, party)"
        events = chat_events(stream).filter("unix_millis(sent_at) >= 0")
        stacked = events.select(
            floor_time("sent_at", HOUR).alias("hour_start"), F.expr(grouping_sets)
        ).dropna()
        return running_totals(
            stacked.withColumn("messages", F.lit(1)), stacked.columns, "messages"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Return each hour's cumulative message count and its number of new senders and recipients."""
        deltas = [
            F.expr(f"count_if(is_new AND counted = '{role}') AS {role}_count")
            for role in ("sender", "recipient")
        ]
        return batch.groupBy("hour_start").agg(
            F.max("total").alias("message_count"), *deltas
        )

    def process_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the changes into the hourly table."""
        self.hours.upsert(changes, batch_id)


def _merge_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows by key, taking the max of the cumulative `message_count` and summing the other counts (deltas)."""
    count_columns = [column for column in rows.columns if column not in keys]
    aggs = [
        (F.max if name == "message_count" else F.sum)(name).alias(name)
        for name in count_columns
    ]
    return rows.groupBy(*keys).agg(*aggs)
