"""Monitoring job entry points. Streams process available input and stop unless `every` sets a trigger interval."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import SparkSession

from topicmill.monitoring import alerting, bundles, dashboards, exporter, rollup
from topicmill.monitoring.alerts import SERVICE_DOWN_RULE, replay, write_digests
from topicmill.sources.inputs import (
    BEAN_READINGS,
    EXPORTER_RULES,
    METRIC_SAMPLES,
    TOPIC_RECORDS,
)
from topicmill.topics.registry import METRICS_TOPIC


def expose_metrics(
    spark: SparkSession,
    records: str,
    output: str,
    topic: str = METRICS_TOPIC,
    comment: str | None = None,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Maintain a text exposition page of current metric values from the stream of JSON bundles."""
    job = bundles.MetricsExposition(spark, output, topic, comment)
    job.run(TOPIC_RECORDS.read_stream(spark, records, batch_limit), every)


def export_metrics(spark: SparkSession, readings: str, rules: str, output: str) -> None:
    """Convert raw process attributes into named, labelled samples."""
    exporter.run_export(
        BEAN_READINGS.read(spark, readings), EXPORTER_RULES.read(spark, rules), output
    )


def build_dashboards(
    spark: SparkSession,
    samples: str,
    output: str,
    names: Sequence[str] = tuple(dashboards.DASHBOARDS),
) -> None:
    """Compute each dashboard and overwrite its panel values under OUTPUT/NAME."""
    for name in names:
        dashboards.publish(
            dashboards.DASHBOARDS[name](METRIC_SAMPLES.read(spark, samples)),
            f"{output}/{name}",
        )


def roll_up_metrics(
    spark: SparkSession,
    samples: str,
    output: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Downsample the stream of samples into an hourly table."""
    rollup.HourlyRollup(spark, output).run(
        METRIC_SAMPLES.read_stream(spark, samples, batch_limit), every
    )


def watch_brokers(
    spark: SparkSession,
    samples: str,
    output: str,
    interval_seconds: int = SERVICE_DOWN_RULE.interval.seconds,
    hold_seconds: int = SERVICE_DOWN_RULE.hold.seconds,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Write a notice when a broker has been down or not reporting for the hold duration, and when it recovers."""
    rule = replace(
        SERVICE_DOWN_RULE,
        interval=timedelta(seconds=interval_seconds),
        hold=timedelta(seconds=hold_seconds),
    )
    alerting.AlertWatch(spark, output, rule).run(
        METRIC_SAMPLES.read_stream(spark, samples, batch_limit), every
    )


def write_alert_digests(spark: SparkSession, samples: str, output: str) -> None:
    """Replay the service-down rule and write one digest for each minute in which alerts fired or resolved."""
    write_digests(replay(METRIC_SAMPLES.read(spark, samples)), output)
