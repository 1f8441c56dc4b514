"""Run the monitoring jobs against a folder of input tables. Outputs are written to the session's shared folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topicmill.monitoring import (
    alerting,
    alerts,
    bundles,
    capacity,
    dashboards,
    exporter,
    health,
    rollup,
    series,
)
from topicmill.session import new_work_folder
from topicmill.sources.inputs import (
    BEAN_READINGS,
    EXPORTER_RULES,
    METRIC_SAMPLES,
    TOPIC_RECORDS,
)


def metric_bundle_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid entry in the JSON metric bundles."""
    return bundles.flatten_bundles(
        TOPIC_RECORDS.load(spark, data_dir), new_work_folder(spark, "malformed-bundles")
    )


def metrics_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundle stream to completion and return each metric's current value and exposition text."""
    job = bundles.MetricsExposition(spark, new_work_folder(spark, "exposition"))
    return job.run(TOPIC_RECORDS.stream(spark, data_dir)).metrics()


def metric_allow_deny(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each object name against the allow and deny lists and report the matching rule."""
    return exporter.classify_objects(
        BEAN_READINGS.load(spark, data_dir), EXPORTER_RULES.load(spark, data_dir)
    )


def broker_metric_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the exporter rules to the raw readings, then write and return the resulting samples."""
    readings = BEAN_READINGS.load(spark, data_dir)
    rules = EXPORTER_RULES.load(spark, data_dir)
    samples = exporter.run_export(
        readings, rules, new_work_folder(spark, "exported-metrics")
    )
    return samples.drop("label_map").withColumnsRenamed(
        {"sampled_at": "read_at", "sample_value": "metric_value"}
    )


def exporter_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings for which each exporter rule is the first match, to identify removable rules."""
    return exporter.count_rule_usage(
        BEAN_READINGS.load(spark, data_dir), EXPORTER_RULES.load(spark, data_dir)
    )


def metric_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw heap usage samples from the last five minutes."""
    samples = METRIC_SAMPLES.load(spark, data_dir)
    recent_samples = samples.filter(
        series.in_time_range(series.latest_sample_time(samples), series.LOOKBACK)
    )
    return series.clean_samples(
        recent_samples.filter(series.matches_selector("heap_bytes", type="used"))
    ).drop("metric_name")


def metric_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to one-minute ticks using the latest sample within the lookback window."""
    return series.resample_readings(METRIC_SAMPLES.load(spark, data_dir))


def metric_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's size per replica at one-minute resolution."""
    return dashboards.size_per_replica(METRIC_SAMPLES.load(spark, data_dir))


def metric_count_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replicas by number of log segments, per topic and minute."""
    return series.count_values(
        METRIC_SAMPLES.load(spark, data_dir).filter(
            series.matches_selector("log_segments")
        ),
        ["topic"],
    )


def metric_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of each label per metric, for dashboard selectors."""
    return series.list_label_values(METRIC_SAMPLES.load(spark, data_dir))


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate over a trailing one-minute window, every 15 seconds."""
    return series.compute_counter_rates(
        METRIC_SAMPLES.load(spark, data_dir).filter("endswith(metric_name, '_total')")
    )


def connector_write_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each connector's mean and peak record write rate, for comparing producer settings."""
    return capacity.compute_connector_throughput(METRIC_SAMPLES.load(spark, data_dir))


def series_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the series within each metric and cluster by current value, descending."""
    return series.rank_by_current_value(
        METRIC_SAMPLES.load(spark, data_dir), within=["env"]
    )


def metric_hourly_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sample stream to completion and return the hourly rollup table."""
    job = rollup.HourlyRollup(spark, new_work_folder(spark, "hourly-rollup"))
    return job.run(METRIC_SAMPLES.stream(spark, data_dir)).hours.read()


def consumer_lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of consumer lag per topic."""
    return capacity.estimate_lag_percentiles(METRIC_SAMPLES.load(spark, data_dir))


def log_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each replica's hourly log growth and forecast its size one day ahead."""
    return capacity.forecast_log_growth(METRIC_SAMPLES.load(spark, data_dir))


def dashboard_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the disk dashboard: topic size with and without replication, and log size per broker."""
    return _publish_dashboard(spark, data_dir, dashboards.disk_usage)


def dashboard_topic_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the topic dashboard: size, unhealthy partitions, segments and traffic."""
    return _publish_dashboard(spark, data_dir, dashboards.topic_logs)


def dashboard_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the consumer dashboard: lag, fetch size and consumption rates."""
    return _publish_dashboard(spark, data_dir, dashboards.consumer_lag)


def dashboard_broker_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the resource dashboard: memory, GC time, CPU load and open files."""
    return _publish_dashboard(spark, data_dir, dashboards.broker_resources)


def dashboard_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the replication dashboard: bytes in and out, maximum lag and fetcher rates."""
    return _publish_dashboard(spark, data_dir, dashboards.replication)


def dashboard_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's up/down status from its latest health sample."""
    return health.get_service_status(METRIC_SAMPLES.load(spark, data_dir))


def alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's alert state under the service-down rule at every tick."""
    return alerts.replay(METRIC_SAMPLES.load(spark, data_dir)).drop(
        "instance", "notice"
    )


def alert_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the counts of started, resolved and firing alerts for each minute with a change."""
    states = alerts.replay(METRIC_SAMPLES.load(spark, data_dir))
    return alerts.write_digests(states, new_work_folder(spark, "alert-digests"))


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's availability, incident count and longest outage."""
    return alerts.compute_availability(
        alerts.replay(METRIC_SAMPLES.load(spark, data_dir))
    )


def service_down_alerting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming service-down monitor to completion and return its notices."""
    job = alerting.AlertWatch(spark, new_work_folder(spark, "service-down"))
    return job.run(METRIC_SAMPLES.stream(spark, data_dir)).notices()


def _publish_dashboard(
    spark: SparkSession, data_dir: str, dashboard: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return dashboards.publish(
        dashboard(METRIC_SAMPLES.load(spark, data_dir)),
        new_work_folder(spark, dashboard.__name__),
    )
