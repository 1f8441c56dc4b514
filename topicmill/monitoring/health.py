"""Up/down status of monitored instances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.labels import label
from topicmill.functions.time import shift_time
from topicmill.monitoring.series import (
    IS_FINITE,
    LATEST_SAMPLE,
    LOOKBACK,
    latest_sample_time,
    matches_selector,
)


def get_service_status(samples: DataFrame) -> DataFrame:
    """Return each instance's up/down status from its latest health sample, and whether that sample is `stale`."""
    return (
        samples.filter(matches_selector("up"))
        .filter(IS_FINITE)
        .groupBy(label("instance").alias("instance"))
        .agg(F.expr(LATEST_SAMPLE))
        .selectExpr(
            "instance",
            "latest.sampled_at AS last_seen",
            "latest.sample_value AS last_reading",
            "CASE latest.sample_value WHEN 1 THEN 'up' WHEN 0 THEN 'down' END AS status",
        )
        .withColumn(
            "stale",
            F.col("last_seen") <= shift_time(latest_sample_time(samples), -LOOKBACK),
        )
    )
