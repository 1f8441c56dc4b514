"""Exact deduplication of redelivered records without unbounded executor state.

`dropDuplicates` would keep every offset in the state store indefinitely, and with a watermark it would
drop late records. Offsets are stored in a narrow Parquet table instead, along with each partition's
high-water mark. Records above that mark are new, so most batches never read the table. The rest
filter it by offset range, which lets Spark skip nearly all of it using row-group statistics.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.sources.tables import MERGE_MAX, KeyedTable, keep_all

# Topic partitions are hashed into this many buckets, each of which contributes one offset range.
MAX_RANGES = 256

_PARTITION_KEYS = ["topic", "log_partition"]
_POSITION_SCHEMA = "topic string, log_partition int, log_offset bigint"


class OffsetTracker:
    """Tracks the offsets that a job has processed. Every batch must call `unseen` and then `remember`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.positions = KeyedTable(
            spark,
            f"{folder}/all",
            _POSITION_SCHEMA,
            ["log_offset", *_PARTITION_KEYS],
            keep_all,
        )
        self.greatest = KeyedTable(
            spark, f"{folder}/greatest", _POSITION_SCHEMA, _PARTITION_KEYS, MERGE_MAX
        )

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate `records` and drop those already processed before `batch_id`."""
        offset_ranges = self._doubtful_ranges(records, batch_id) if batch_id else []
        if not offset_ranges:
            return records.distinct()
        range_filter = " OR ".join(
            f"log_offset BETWEEN {first} AND {last}" for first, last in offset_ranges
        )
        seen_offsets = self.positions.read(before=batch_id).filter(range_filter)
        return records.distinct().join(seen_offsets, seen_offsets.columns, "left_anti")

    def remember(self, records: DataFrame, batch_id: int) -> None:
        """Record a batch's offsets as processed."""
        self.positions.upsert(
            records.select(*_PARTITION_KEYS, "log_offset").hint("rebalance"), batch_id
        )

    def _doubtful_ranges(
        self, records: DataFrame, batch_id: int
    ) -> list[tuple[int, int]]:
        """Update the high-water marks and return offset ranges covering all records at or below them."""
        self.greatest.upsert(self.positions.changed_in(batch_id - 1), batch_id - 1)
        high_water_marks = self.greatest.read(before=batch_id).withColumnRenamed(
            "log_offset", "greatest"
        )
        return (
            records.groupBy(*_PARTITION_KEYS)
            .agg(F.min("log_offset").alias("first"), F.max("log_offset").alias("last"))
            .join(high_water_marks, _PARTITION_KEYS)
            .filter("first <= greatest")
            .groupBy(F.pmod(F.hash(*_PARTITION_KEYS), MAX_RANGES).alias("range_no"))
            .agg(F.min("first"), F.max(F.least("last", "greatest")))
            .drop("range_no")
            .collect()
        )
