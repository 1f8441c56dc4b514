"""Publish keyed records to a topic, preserving source order for each key."""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.joins import join_groups
from topicmill.operators.ordered import with_row_number
from topicmill.sources import kafka
from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.sources.tables import BATCH_COLUMN, MERGE_MAX, BatchTable, KeyedTable
from topicmill.streaming.ordering import OrderedJob
from topicmill.streaming.redelivery import OffsetTracker

# Order is preserved per record key within each source partition. Null keys are treated as a single key.
ORDERING_KEYS = ["topic", "log_partition", "record_key"]
# Maps each header name to the source position column it carries.
POSITION_HEADERS = {
    "source_topic": "topic",
    "source_partition": "log_partition",
    "source_offset": "log_offset",
}

log = logging.getLogger(__name__)


class Sink(Protocol):
    """Destination for records, which use Spark's Kafka connector schema and are sorted within each partition."""

    def write(self, records: DataFrame, release_id: int) -> None:
        """Write one released batch. The same batch may be passed again on a retry."""


@dataclass(frozen=True)
class KafkaSink:
    """At-least-once Kafka sink. Consumers can detect retry duplicates by the source position in the headers."""

    address: str

    def write(self, records: DataFrame, release_id: int) -> None:
        """Write the records to Kafka."""
        records.write.format("kafka").options(
            **kafka.build_write_options(self.address)
        ).save()


class FileSink:
    """File-based substitute for a broker that stores each record once and tracks write order."""

    SCHEMA = "topic string, key binary, value binary, headers array<struct<key:string, value:binary>>, written bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, self.SCHEMA)

    def write(self, records: DataFrame, release_id: int) -> None:
        """Append the records unless this batch is already committed."""
        self.table.append(
            records.withColumn("written", F.monotonically_increasing_id()), release_id
        )

    def published(self) -> DataFrame:
        """Return the records with their source position and `key_seq`, the write order per source partition and key."""
        headers = F.map_from_entries("headers")
        header_types = zip(POSITION_HEADERS, ("string", "int", "bigint"))
        records = self.table.read_batches(self.table.batches()).withColumns(
            {
                name: headers[name].cast("string").cast(data_type)
                for name, data_type in header_types
            }
        )
        group_keys = ["source_topic", "source_partition", "key"]
        return with_row_number(
            records.drop("headers"), group_keys, [BATCH_COLUMN, "written"], "key_seq"
        ).drop(BATCH_COLUMN, "written")


def create_sink(spark: SparkSession, location: str) -> Sink:
    """Return a `KafkaSink` if `location` is a Kafka address, otherwise a `FileSink`."""
    return (
        KafkaSink(location)
        if kafka.is_kafka_address(location)
        else FileSink(spark, location)
    )


class TopicPublisher(OrderedJob):
    """Publishes records, deduplicated by source position, to `topic` or, by default, to their source topic.

    A record that arrives after a higher offset was published for its ordering key is still published, and is also
    stored in `late`. A broker only guarantees order per producer, so each ordering key is routed to a single task,
    which sorts its records on disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        target: Sink,
        topic: str | None = None,
    ):
        super().__init__(spark, output_dir, TOPIC_RECORDS.schema)
        self.target = target
        self.topic = topic
        self._seen = OffsetTracker(spark, f"{output_dir}/_positions")
        schema = (
            "topic string, log_partition int, record_key binary, last_offset bigint"
        )
        self._reached = KeyedTable(
            spark, f"{output_dir}/_reached", schema, ORDERING_KEYS, MERGE_MAX
        )

    def release(self, batch_df: DataFrame, release_id: int) -> None:
        """Write the new records in order and upsert the highest offset for each ordering key."""
        new_df = self._seen.unseen(batch_df, release_id)
        if release_id:
            last_offsets_df = self._reached.read(
                before=release_id, among=batch_df.select(*ORDERING_KEYS)
            )
            self.set_aside(
                join_groups(new_df, last_offsets_df, ORDERING_KEYS).filter(
                    "log_offset < last_offset"
                ),
                release_id,
            )
        self.target.write(self._in_order(new_df), release_id)
        self._reached.upsert(
            batch_df.withColumnRenamed("log_offset", "last_offset"), release_id
        )
        self._seen.remember(batch_df, release_id)

    def report_late(self, late_dir: str) -> None:
        """Only log a warning, since late records are still published."""
        log.warning(
            "Records came too late to keep the order of their keys; they are listed in %s",
            late_dir,
        )

    def _in_order(self, records: DataFrame) -> DataFrame:
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                F.col(column).cast("string").cast("binary").alias("value"),
            )
            for name, column in POSITION_HEADERS.items()
        ]
        return (
            records.repartition(*ORDERING_KEYS)
            .sortWithinPartitions("log_offset")
            .select(
                (F.lit(self.topic) if self.topic else F.col("topic")).alias("topic"),
                F.col("record_key").alias("key"),
                F.col("payload").alias("value"),
                F.array(*headers).alias("headers"),
            )
        )
