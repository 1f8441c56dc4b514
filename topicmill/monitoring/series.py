"""Time-series operators. A series is identified by `metric_name` and `labels`, its serialized non-empty labels.

Non-finite values are ignored. If a series has several values for one timestamp, the maximum is used.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.keys import hash_sort_prefix
from topicmill.functions.labels import label, label_entries, label_text
from topicmill.functions.time import MINUTE, ceil_time, to_micros, shift_time
from topicmill.operators.ordered import with_row_number
from topicmill.session import materialize

SERIES_KEYS = ["metric_name", "labels"]
# How long a sample remains valid before it is considered stale.
LOOKBACK = 5 * MINUTE
RATE_STEP = timedelta(seconds=15)
# Counters are partitioned into time buckets spanning this many ranges, each processed independently.
RANGES_PER_TIME_BUCKET = 10

# NaN sorts above infinity, so this excludes NaN as well.
IS_FINITE = "abs(sample_value) < double('Infinity')"
LATEST_SAMPLE = f"max((sampled_at, sample_value)) FILTER (WHERE {IS_FINITE}) AS latest"


def matches_selector(*metric_names: str, **labels: str) -> Column:
    """Return a predicate for samples that match any of the metric names and all of the label values."""
    condition = F.col("metric_name").isin(*metric_names)
    for name, value in labels.items():
        condition &= label(name) == value
    return condition


def latest_sample_time(samples: DataFrame) -> Column:
    """Return the latest sample timestamp as a scalar subquery."""
    return samples.agg(F.max("sampled_at")).scalar()


def in_time_range(end: Column, duration: timedelta) -> Column:
    """Return a predicate for samples within `(end - duration, end]`."""
    return (F.col("sampled_at") > shift_time(end, -duration)) & (
        F.col("sampled_at") <= end
    )


def with_series_labels(samples: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Replace `label_map` with the serialized `labels` column and one column per requested label."""
    return samples.select(
        "metric_name",
        label_text().alias("labels"),
        *[label(name).alias(name) for name in labels],
        "sampled_at",
        "sample_value",
    )


def clean_samples(samples: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Drop non-finite values and deduplicate to one `sample_value` per series and `sampled_at`."""
    return deduplicate_samples(with_series_labels(samples.filter(IS_FINITE), labels))


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate series-keyed samples on all columns except `sample_value`, keeping the maximum value."""
    key_cols = [column for column in samples.columns if column != "sample_value"]
    return samples.groupBy(*key_cols).agg(F.max("sample_value").alias("sample_value"))


def resample_readings(
    samples: DataFrame,
    labels: Sequence[str] = (),
    step: timedelta = MINUTE,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Resample each series to one `reading` per `tick`: its latest value within `(tick - lookback, tick]`.

    Samples are pre-aggregated to one per series and step, so dense series do not skew the window
    function. Each remaining sample is forward-filled until the next one replaces it or it goes stale.
    """
    per_step_df = (
        with_series_labels(samples.filter(IS_FINITE), labels)
        .withColumn("first_tick", F.unix_micros(ceil_time("sampled_at", step)))
        .groupBy(
            hash_sort_prefix(*SERIES_KEYS, "first_tick"),
            *SERIES_KEYS,
            *labels,
            "first_tick",
        )
        .agg(F.expr(LATEST_SAMPLE))
    )
    series_window = Window.partitionBy(
        hash_sort_prefix(*SERIES_KEYS), *SERIES_KEYS, *labels
    ).orderBy("first_tick")
    valid_until = F.least(
        F.lead("first_tick").over(series_window),
        F.unix_micros("latest.sampled_at") + to_micros(lookback),
    )
    return (
        per_step_df.withColumn("until", valid_until)
        .filter("first_tick < until")
        .selectExpr(
            "*",
            f"explode(sequence(first_tick, until - 1, {to_micros(step)}L)) AS instant",
        )
        .selectExpr(
            *SERIES_KEYS,
            *labels,
            "timestamp_micros(instant) AS tick",
            "latest.sample_value AS reading",
            "latest.sampled_at",
        )
    )


def sum_by_labels(
    samples: DataFrame, labels: Sequence[str], **metrics_by_alias: str
) -> DataFrame:
    """Sum readings by tick and `labels`, pivoting each metric into its own named column.

    A column is null where its metric has no reading. Computing all metrics in a single
    aggregation lets callers compare or divide them without a join.
    """
    sum_exprs = [
        F.sum(F.when(F.col("metric_name") == metric, F.col("reading"))).alias(alias)
        for alias, metric in metrics_by_alias.items()
    ]
    return (
        resample_readings(
            samples.filter(matches_selector(*metrics_by_alias.values())), labels
        )
        .groupBy(*labels, "tick")
        .agg(*sum_exprs)
    )


def count_values(samples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count the series with each distinct reading, grouped by tick and `labels`."""
    return (
        resample_readings(samples, labels)
        .groupBy(*labels, "tick", "reading")
        .agg(F.count("*").alias("series_count"))
    )


def list_label_values(samples: DataFrame) -> DataFrame:
    """List the distinct label values of each metric, with their series count and last-seen time."""
    series_df = samples.groupBy("metric_name", label_entries().alias("entries")).agg(
        F.max("sampled_at").alias("seen")
    )
    # With a plain `inline`, Spark infers a filter that would sort every sample's labels two more times.
    return (
        series_df.selectExpr(
            "metric_name", "inline_outer(entries) AS (label_name, label_value)", "seen"
        )
        .filter("label_name IS NOT NULL")
        .groupBy("metric_name", "label_name", "label_value")
        .agg(F.count("*").alias("series_count"), F.max("seen").alias("last_seen"))
    )


def compute_counter_rates(
    samples: DataFrame,
    labels: Sequence[str] = (),
    duration: timedelta = MINUTE,
    step: timedelta = RATE_STEP,
) -> DataFrame:
    """Compute each counter's `increase` and per-second `rate` over `(tick - duration, tick]`.

    A range needs at least two samples. A decrease is treated as a counter reset to zero, and results are
    not extrapolated to the range boundaries. Each series is partitioned into time buckets so that no task
    has to process a whole series; only samples near a boundary are replicated to two buckets.
    """
    range_us = to_micros(duration)
    step_us = to_micros(step)
    bucket_us = range_us * RANGES_PER_TIME_BUCKET
    bucket_window = Window.partitionBy(*SERIES_KEYS, *labels, "stretch").orderBy("time")
    delta_sql = "if(sample_value < earlier.sample_value, sample_value, sample_value - earlier.sample_value)"
    return (
        clean_samples(samples, labels)
        .withColumns(
            {
                "time": F.unix_micros("sampled_at"),
                "first_tick": F.unix_micros(ceil_time("sampled_at", step)),
            }
        )
        .filter(f"first_tick < time + {range_us}")
        .selectExpr(
            "*",
            f"explode(sequence(time div {bucket_us}, (time + {range_us}) div {bucket_us})) AS stretch",
        )
        .withColumn(
            "earlier", F.lag(F.struct("time", "sample_value")).over(bucket_window)
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_tick, time + {range_us} - 1, {step_us}L)) AS instant",
        )
        .filter(f"instant div {bucket_us} = stretch")
        .groupBy(*SERIES_KEYS, *labels, "stretch", "instant")
        .agg(
            F.expr("int(count(*)) AS sample_count"),
            F.expr(
                f"sum({delta_sql}) FILTER (WHERE earlier.time > instant - {range_us}) AS increase"
            ),
            F.expr("(max(time) - min(time)) / 1e6 AS seconds"),
        )
        .filter("sample_count > 1")
        .withColumns(
            {
                "tick": F.timestamp_micros("instant"),
                "rate": F.expr("increase / seconds"),
            }
        )
        .select(*SERIES_KEYS, *labels, "tick", "sample_count", "increase", "rate")
    )


def rank_by_current_value(samples: DataFrame, within: Sequence[str]) -> DataFrame:
    """Rank the series active at the latest sample time by descending value, per metric and `within` labels."""
    current_df = (
        with_series_labels(
            samples.filter(IS_FINITE).filter(
                in_time_range(latest_sample_time(samples), LOOKBACK)
            ),
            within,
        )
        .groupBy(*SERIES_KEYS, *within)
        .agg(F.expr(LATEST_SAMPLE))
        .selectExpr(
            *SERIES_KEYS,
            *within,
            "latest.sample_value AS current_value",
            "-latest.sample_value AS _descending",
        )
    )
    ranked_df = with_row_number(
        materialize(current_df),
        ["metric_name", *within],
        ["_descending", "labels"],
        "series_rank",
    )
    return ranked_df.drop("_descending")
