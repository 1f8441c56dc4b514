"""Cluster dashboard panels at one-minute resolution. The `env` label identifies the cluster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.monitoring.series import (
    matches_selector,
    resample_readings,
    sum_by_labels,
)
from topicmill.sources.tables import resolve_current_folder, replace_table

# Brokers report rates over several averaging windows; the dashboards display this one.
DISPLAYED_AGGREGATE = "OneMinute"

TOPIC_TOTAL_METRICS = (
    "log_size_bytes",
    "partition_under_min_isr",
    "partition_under_replicated",
)
TOPIC_RATE_METRICS = (
    "topic_messages_in_rate",
    "topic_bytes_in_rate",
    "topic_bytes_out_rate",
)
REPLICATION_RATE_METRICS = (
    "replication_bytes_in_rate",
    "replication_bytes_out_rate",
    "fetcher_bytes_rate",
    "fetcher_requests_rate",
)
RESOURCE_METRICS = (
    "gc_time_ms_total",
    "cpu_load",
    "process_cpu_load",
    "open_files",
    "free_memory_bytes",
    "virtual_memory_bytes",
)


def size_per_replica(samples: DataFrame) -> DataFrame:
    """Compute each partition's total size across replicas, replica count and their `ratio` (null for zero replicas)."""
    totals = sum_by_labels(
        samples,
        ["env", "topic", "partition"],
        size_bytes="log_size_bytes",
        replicas="partition_replicas",
    )
    return (
        totals.dropna(subset=["size_bytes", "replicas"])
        .withColumn("ratio", F.try_divide("size_bytes", "replicas"))
        .withColumnRenamed("partition", "partition_label")
    )


def disk_usage(samples: DataFrame) -> DataFrame:
    """Compute topic size with and without replication, and log size per broker, in a single pass."""
    readings = resample_readings(
        samples.filter(matches_selector("log_size_bytes", "partition_replicas")),
        ["env", "topic", "partition", "instance"],
    )
    partition_keys = ["env", "tick", "topic", "partition"]
    broker_keys = ["env", "tick", "instance"]
    totals = readings.groupingSets(
        [partition_keys, broker_keys], *partition_keys, "instance"
    ).agg(
        F.expr("sum(reading) FILTER (WHERE metric_name = 'log_size_bytes') AS size"),
        F.expr(
            "sum(reading) FILTER (WHERE metric_name = 'partition_replicas') AS replicas"
        ),
    )
    unpivot_expr = """stack(3,
        'topic_size', topic, size,
        'topic_size_unreplicated', topic, try_divide(size, replicas),
        'broker_size', instance, size) AS (panel, item, share)"""
    return (
        totals.selectExpr("env", "tick", unpivot_expr)
        .dropna(subset=["item", "share"])
        .groupBy("panel", "env", "item", "tick")
        .agg(F.sum("share").alias("panel_value"))
    )


def topic_logs(samples: DataFrame) -> DataFrame:
    """Compute total size and unhealthy partitions per topic, and segment counts and traffic per series."""
    panel_samples = samples.filter(
        matches_selector(*TOPIC_TOTAL_METRICS, "log_segments")
        | matches_selector(*TOPIC_RATE_METRICS, aggregate=DISPLAYED_AGGREGATE)
    )
    series_key = F.when(matches_selector(*TOPIC_TOTAL_METRICS), "").otherwise(
        F.col("labels")
    )
    return (
        resample_readings(panel_samples, ["env", "topic"])
        .filter("env != '' AND topic != ''")
        .groupBy(
            F.col("metric_name").alias("panel"),
            "env",
            "topic",
            series_key.alias("labels"),
            "tick",
        )
        .agg(F.sum("reading").alias("panel_value"))
    )


def consumer_lag(samples: DataFrame) -> DataFrame:
    """Compute lag, fetch size and consumption rates per client and topic."""
    return sum_by_labels(
        samples,
        ["env", "topic", "client_id", "instance"],
        records_lag="consumer_records_lag",
        fetch_size="consumer_fetch_size_avg",
        bytes_rate="consumer_bytes_rate",
        records_rate="consumer_records_rate",
    )


def broker_resources(samples: DataFrame) -> DataFrame:
    """Compute memory usage, GC time, CPU load and open files per broker."""
    return sum_by_labels(
        samples.filter(
            matches_selector(*RESOURCE_METRICS)
            | matches_selector("heap_bytes", "non_heap_bytes", type="used")
        ),
        ["env", "instance"],
        heap_used="heap_bytes",
        non_heap_used="non_heap_bytes",
        **{metric: metric for metric in RESOURCE_METRICS},
    )


def replication(samples: DataFrame) -> DataFrame:
    """Return each broker's replication traffic, maximum lag and fetcher rates, per series."""
    panel_samples = samples.filter(
        matches_selector("replication_max_lag")
        | matches_selector(*REPLICATION_RATE_METRICS, aggregate=DISPLAYED_AGGREGATE)
    )
    return resample_readings(panel_samples, ["env", "instance"]).selectExpr(
        "metric_name AS panel",
        "labels",
        "env",
        "instance",
        "tick",
        "reading AS panel_value",
    )


DASHBOARDS = {
    dashboard.__name__: dashboard
    for dashboard in (
        disk_usage,
        topic_logs,
        consumer_lag,
        broker_resources,
        replication,
    )
}


def publish(panels: DataFrame, path: str) -> DataFrame:
    """Overwrite a dashboard's table, with one partition per `env`, and read it back."""
    return replace_table(
        panels.withColumn("cluster", _safe_folder_name(F.col("env"))), path, ["cluster"]
    ).drop("cluster")


def read_cluster_dashboard(spark: SparkSession, path: str, env: str) -> DataFrame:
    """Read one cluster's values from the dashboard at `path`, scanning only that cluster's partition."""
    df = spark.read.parquet(resolve_current_folder(spark, path))
    cluster_df = (
        df.filter(F.col("cluster") == _safe_folder_name(F.lit(env)))
        if "cluster" in df.columns
        else df
    )
    return cluster_df.filter(F.col("env") == env).drop("cluster")


def _safe_folder_name(env: Column) -> Column:
    """Build a short, path-safe name from a sanitized prefix of the label and a hash of its full value."""
    return F.concat_ws(
        "_",
        F.left(F.regexp_replace(env, "[^A-Za-z0-9]+", "-"), F.lit(40)),
        F.hex(F.xxhash64(env)),
    )
