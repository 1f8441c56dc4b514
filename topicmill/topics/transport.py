"""Streaming jobs that consume topics without decoding payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.session import cached_in_parts
from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.sources.tables import BatchTable, KeyedTable
from topicmill.streaming.jobs import StreamJob, TopicJob, filter_by_topics
from topicmill.streaming.redelivery import OffsetTracker
from topicmill.topics.registry import PRODUCT, REQUEST

MIRRORED_TOPICS = (PRODUCT.topic, REQUEST.topic)


class TopicMirror(TopicJob):
    """Copies allowlisted topics byte for byte, preserving positions and timestamps, with an optional topic prefix."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        allow: Sequence[str] = MIRRORED_TOPICS,
        prefix: str = "",
    ):
        super().__init__(spark, output_dir, allow)
        self.prefix = prefix
        self.target = BatchTable(spark, f"{output_dir}/records", TOPIC_RECORDS.schema)

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Prefix the topic names and append the records to the target table."""
        self.target.append(
            records.withColumn("topic", F.concat(F.lit(self.prefix), "topic")), batch_id
        )


class TopicScan(StreamJob):
    """Consumes the given topics (all by default) from the earliest offset and aggregates per-partition statistics."""

    SCHEMA = (
        "topic string, log_partition int, record_count bigint, delivery_count bigint, null_payloads bigint, "
        "payload_bytes bigint, first_offset bigint, last_offset bigint, last_time timestamp"
    )

    def __init__(
        self, spark: SparkSession, output_dir: str, topics: Sequence[str] | None = None
    ):
        super().__init__(spark, output_dir)
        self.topics = topics
        self.seen = OffsetTracker(spark, f"{output_dir}/_positions")
        self.tallies = KeyedTable(
            spark,
            f"{output_dir}/partitions",
            self.SCHEMA,
            ["topic", "log_partition"],
            _merge_offset_stats,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter to the subscribed topics, add the payload size, and drop keys and payloads to avoid shuffling them."""
        records = filter_by_topics(stream, self.topics)
        return records.withColumn("payload_bytes", F.length("payload")).drop(
            "record_key", "payload"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert partition statistics. Redelivered records count only toward `delivery_count`."""
        with cached_in_parts(self.seen.unseen(batch_df, batch_id)) as new_df:
            record_stats_df = new_df.selectExpr(
                "topic",
                "log_partition",
                "1 AS record_count",
                "int(payload_bytes IS NULL) AS null_payloads",
                "coalesce(payload_bytes, 0) AS payload_bytes",
                "log_offset AS first_offset",
                "log_offset AS last_offset",
                "log_time AS last_time",
            )
            deliveries_df = batch_df.selectExpr(
                "topic", "log_partition", "1 AS delivery_count"
            )
            self.tallies.upsert(
                record_stats_df.unionByName(deliveries_df, allowMissingColumns=True),
                batch_id,
            )
            self.seen.remember(new_df, batch_id)

    def report(self) -> DataFrame:
        """Return cumulative statistics for each partition, including the redelivery count."""
        stats_df = self.tallies.read().withColumn(
            "delivery_count", F.expr("delivery_count - record_count")
        )
        return stats_df.withColumnRenamed("delivery_count", "redelivered")


def _merge_offset_stats(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_columns = ("record_count", "delivery_count", "null_payloads", "payload_bytes")
    return tallies.groupBy(*keys).agg(
        *[F.sum(column).alias(column) for column in sum_columns],
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max("last_time").alias("last_time"),
    )
