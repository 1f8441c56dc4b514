"""Downsampling of streaming metric samples for long-range dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.time import HOUR, floor_time
from topicmill.monitoring.series import SERIES_KEYS, clean_samples, deduplicate_samples
from topicmill.operators.joins import semi_join_on_keys
from topicmill.sources.tables import KeyedTable, keep_all
from topicmill.streaming.jobs import StreamJob

_SERIES_SCHEMA = "metric_name string, labels string"


class HourlyRollup(StreamJob):
    """Maintains one aggregate row per series and UTC hour, with deduplication and no limit on late data.

    A late sample may duplicate or supersede an earlier one, which a running aggregate cannot detect. The
    samples are therefore stored too, sorted by hour, and each batch recomputes only the affected series and hours.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.samples = KeyedTable(
            spark,
            f"{base_path}/samples",
            f"{_SERIES_SCHEMA}, sampled_at timestamp, sample_value double, epoch_hour bigint",
            ["epoch_hour", *SERIES_KEYS, "sampled_at"],
            keep_all,
        )
        self.hours = KeyedTable(
            spark,
            f"{base_path}/hours",
            f"{_SERIES_SCHEMA}, hour_start timestamp, sample_count bigint, "
            "min_value double, max_value double, mean_value double, latest_value double",
            ["hour_start", *SERIES_KEYS],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch's samples and upsert the affected hourly aggregates."""
        epoch_hour = F.floor(F.unix_seconds("sampled_at") / HOUR.seconds)
        self.samples.upsert(
            clean_samples(batch_df).withColumn("epoch_hour", epoch_hour), batch_id
        )
        hourly_df = (
            self._touched_samples(batch_id)
            .groupBy(*SERIES_KEYS, floor_time("sampled_at", HOUR).alias("hour_start"))
            .agg(
                F.count("*").alias("sample_count"),
                F.min("sample_value").alias("min_value"),
                F.max("sample_value").alias("max_value"),
                F.avg("sample_value").alias("mean_value"),
                F.max_by("sample_value", "sampled_at").alias("latest_value"),
            )
        )
        self.hours.upsert(hourly_df, batch_id)

    def _touched_samples(self, batch_id: int) -> DataFrame:
        """Return all samples received so far for the (series, hour) pairs in this batch."""
        new_df = self.samples.changed_in(batch_id)
        if batch_id == 0:
            return new_df
        # Collects only one value per hour. Filtering on literals lets Spark skip other hours using file statistics.
        affected_hours = new_df.agg(F.collect_set("epoch_hour")).first()[0]
        existing_df = self.samples.read(before=batch_id).filter(
            F.col("epoch_hour").isin(affected_hours)
        )
        return deduplicate_samples(
            new_df.union(
                semi_join_on_keys(existing_df, new_df, [*SERIES_KEYS, "epoch_hour"])
            )
        )
