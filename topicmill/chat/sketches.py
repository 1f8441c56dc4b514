"""Approximate distinct recipient counts using HyperLogLog sketches, whose size is bounded regardless of the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.chat.events import chat_events
from topicmill.sources.tables import KeyedTable
from topicmill.streaming.jobs import StatefulJob

# A sketch of 2**n buckets takes at most 2**n bytes and has a standard error of 1.04 / sqrt(2**n).
LOAD_SKETCH_BITS = 14
SENDER_SKETCH_BITS = 13


def _recipient_sketch(bits: int) -> Column:
    # Hash first: the sketch ignores empty strings, but an empty string is a valid recipient id.
    return F.hll_sketch_agg(
        F.expr("if(recipient_id IS NULL, NULL, xxhash64(recipient_id))"), bits
    )


class LoadSummaries:
    """Stores a small mergeable summary per load, so totals over any loads can be computed without the raw lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.summaries = KeyedTable(
            spark,
            path,
            "batch_no int, message_count bigint, recipients binary",
            ["batch_no"],
        )

    def summarize(self, events: DataFrame) -> None:
        """Upsert one summary per load, replacing any existing one. `events` must contain complete loads."""
        summaries = events.groupBy("batch_no").agg(
            F.count("*").alias("message_count"),
            _recipient_sketch(LOAD_SKETCH_BITS).alias("recipients"),
        )
        self.summaries.upsert(summaries, self.summaries.changes.next_batch())

    def running_totals(self) -> DataFrame:
        """Estimate per-load and cumulative distinct recipients. The unpartitioned window has only one row per load."""
        return self.summaries.read().selectExpr(
            "batch_no",
            "message_count",
            "hll_sketch_estimate(recipients) AS batch_recipients",
            "hll_sketch_estimate(hll_union_agg(recipients) OVER (ORDER BY batch_no)) AS total_recipients",
        )


class EstimatedSenderStatistics(StatefulJob):
    """Maintains per-sender statistics with bounded state: one count and one sketch per sender."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id string, message_count bigint, recipient_estimate bigint"
        self.senders = KeyedTable(spark, f"{folder}/senders", schema, ["user_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate by sender. Each micro-batch emits updated statistics for the senders in it."""
        estimate = F.hll_sketch_estimate(_recipient_sketch(SENDER_SKETCH_BITS))
        by_sender = chat_events(stream).filter("user_id IS NOT NULL").groupBy("user_id")
        return by_sender.agg(
            F.count("*").alias("message_count"), estimate.alias("recipient_estimate")
        )

    def process_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the updated senders, replacing their existing rows."""
        self.senders.upsert(changes, batch_id)
