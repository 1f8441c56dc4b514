"""Long-range metric aggregations for capacity planning."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.time import DAY, HOUR, to_micros
from topicmill.monitoring.series import (
    clean_samples,
    compute_counter_rates,
    latest_sample_time,
    matches_selector,
)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LAG_PERCENTILES = (50, 75, 99)


def estimate_lag_percentiles(samples: DataFrame) -> DataFrame:
    """Compute the exact maximum and approximate percentiles of consumer lag per topic, in bounded memory."""
    quantiles = [percentile / 100 for percentile in LAG_PERCENTILES]
    return (
        clean_samples(
            samples.filter(matches_selector("consumer_records_lag")), ["topic"]
        )
        .groupBy("topic")
        .agg(
            F.count("*").alias("sample_count"),
            F.max("sample_value").alias("max_lag"),
            F.percentile_approx("sample_value", quantiles, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumns(
            {
                f"lag_p{percentile}": F.get("estimates", i)
                for i, percentile in enumerate(LAG_PERCENTILES)
            }
        )
        .drop("estimates")
    )


def compute_connector_throughput(samples: DataFrame) -> DataFrame:
    """Compute each connector's mean and peak records written per second, summed across its tasks."""
    connector_keys = ["env", "connector"]
    rates = compute_counter_rates(
        samples.filter(matches_selector("source_records_written_total")), connector_keys
    )
    return (
        rates.groupBy(*connector_keys, "tick")
        .agg(F.sum("rate").alias("rate"))
        .groupBy(*connector_keys)
        .agg(
            F.count("*").alias("tick_count"),
            F.avg("rate").alias("mean_rate"),
            F.max("rate").alias("peak_rate"),
        )
    )


def forecast_log_growth(samples: DataFrame, horizon: timedelta = DAY) -> DataFrame:
    """Fit a least-squares trend to each replica's log size and extrapolate it `horizon` past the latest sample."""
    # Measuring hours relative to the latest sample keeps values small and makes the intercept the size at that time.
    hours = (
        F.unix_micros("sampled_at") - F.unix_micros(latest_sample_time(samples))
    ) / to_micros(HOUR)
    return (
        clean_samples(samples.filter(matches_selector("log_size_bytes")))
        .select("labels", F.col("sample_value").alias("size"), hours.alias("hours"))
        .groupBy("labels")
        .agg(
            F.count("*").alias("sample_count"),
            F.expr(
                "if(min(size) = max(size), 0, regr_slope(size, hours)) AS bytes_per_hour"
            ),
            F.regr_intercept("size", "hours").alias("size_at_end"),
        )
        .filter("sample_count > 1")
        .withColumn(
            "forecast_bytes",
            F.expr(f"size_at_end + bytes_per_hour * {horizon / HOUR}D"),
        )
        .drop("size_at_end")
    )
