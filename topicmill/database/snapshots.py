"""Publish full snapshots of relational tables to topics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.json import json_object, expand_json_fields
from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.sources.relational import RelationalSource
from topicmill.sources.tables import BatchTable

# Prepended to the table name to form the topic name.
DEFAULT_TOPIC_PREFIX = "postgresql-jdbc-bulk-"
# Matches the per-partition ID range of `monotonically_increasing_id`.
OFFSETS_PER_POLL = 2**33


class BulkSnapshot:
    """Publishes all rows of each allowlisted table, changed or not, to the topic `prefix + table` on every poll.

    Each Spark read partition maps to a topic partition, and each poll uses a separate offset range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: RelationalSource,
        allow: Sequence[str],
        prefix: str = DEFAULT_TOPIC_PREFIX,
    ):
        self.source = source
        self.allow = allow
        self.prefix = prefix
        schema = f"{TOPIC_RECORDS.schema}, poll_no int"
        self.records = BatchTable(
            spark, path, schema, partition_by=["topic"], rebalance=False
        )

    def poll(self, poll_no: int | None = None) -> int:
        """Run the given poll (default: the next one) and return its number.

        All tables in a poll are committed atomically, and rerunning a completed poll is a no-op.
        """
        poll_no = max(self.records.next_batch(), 1) if poll_no is None else poll_no
        records = reduce(
            DataFrame.union, (self._records_of(table, poll_no) for table in self.allow)
        )
        self.records.append(records.withColumn("poll_no", F.lit(poll_no)), poll_no)
        return poll_no

    def _records_of(self, table: str, poll_no: int) -> DataFrame:
        return self.source.read(self.records.spark, table).select(
            (
                F.monotonically_increasing_id() % OFFSETS_PER_POLL
                + poll_no * OFFSETS_PER_POLL
            ).alias("log_offset"),
            F.spark_partition_id().alias("log_partition"),
            F.current_timestamp().alias("log_time"),
            F.lit(self.prefix + table).alias("topic"),
            F.lit(None).cast("binary").alias("record_key"),
            json_object("*").cast("binary").alias("payload"),
        )

    def published_rows(self, table: str, schema: str) -> DataFrame:
        """Return the rows published for `table` across all polls, parsed with `schema`."""
        records = self.records.read().filter(F.col("topic") == self.prefix + table)
        return records.select(
            "poll_no", "topic", expand_json_fields(F.expr("string(payload)"), schema)
        )
