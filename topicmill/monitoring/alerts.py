"""Batch evaluation of alert rules over stored samples.

Each series is evaluated at every tick from its first sample to the end of the data. A tick is bad if its
reading breaches the rule or is missing. Consecutive bad ticks are Pending until they have lasted for the
rule's hold duration and Firing from then on. All other ticks are Normal.

Window functions operate on one row per series and tick, so window size depends on the time range rather
than the number of samples in a series.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topicmill.functions.time import MINUTE, ceil_time, floor_time, to_micros
from topicmill.monitoring.series import (
    LATEST_SAMPLE,
    LOOKBACK,
    latest_sample_time,
    with_series_labels,
    matches_selector,
)
from topicmill.session import cached
from topicmill.sources.tables import replace_table

ALERT_KEYS = ["labels", "instance"]


@dataclass(frozen=True)
class AlertRule:
    """A series selector and its firing condition. `bad_when` is a SQL predicate on `reading`."""

    metric: str
    bad_when: str
    labels: Mapping[str, str] = field(default_factory=dict)
    interval: timedelta = MINUTE
    hold: timedelta = MINUTE
    lookback: timedelta = LOOKBACK


SERVICE_DOWN_RULE = AlertRule("up", "reading = 0", {"job": "broker"})


def aggregate_observations(samples: DataFrame, rule: AlertRule) -> DataFrame:
    """Group matching samples by series and `tick` (rounded up), keeping the `latest` finite sample, if any."""
    return (
        with_series_labels(
            samples.filter(matches_selector(rule.metric, **rule.labels)), ["instance"]
        )
        .groupBy(*ALERT_KEYS, ceil_time("sampled_at", rule.interval).alias("tick"))
        .agg(F.expr(LATEST_SAMPLE))
    )


def evaluate_rule(observations: DataFrame, end: Column, rule: AlertRule) -> DataFrame:
    """Compute `reading`, `alert_state`, `bad_since` and `notice` for each series from its first tick to `end`.

    `notice` is FIRING at the tick where the alert starts firing, RESOLVED where it stops, and null otherwise.
    """
    run_start = F.expr("max(if(was_bad, NULL, tick))").over(
        _series_tick_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    state_expr = f"""CASE WHEN bad_since IS NULL THEN 'Normal'
                     WHEN unix_micros(tick) - unix_micros(bad_since) >= {to_micros(rule.hold)} THEN 'Firing'
                     ELSE 'Pending' END"""
    notice_expr = """CASE WHEN alert_state = 'Firing' AND earlier_state != 'Firing' THEN 'FIRING'
                     WHEN alert_state != 'Firing' AND earlier_state = 'Firing' THEN 'RESOLVED' END"""
    return (
        _forward_fill_readings(observations, end, rule)
        .withColumn("is_bad", F.expr(f"reading IS NULL OR ({rule.bad_when})"))
        .withColumn(
            "was_bad", F.lag("is_bad", default=False).over(_series_tick_window())
        )
        .withColumn("bad_since", F.when(F.col("is_bad"), run_start))
        .withColumn("alert_state", F.expr(state_expr))
        .withColumn(
            "earlier_state",
            F.lag("alert_state", default="Normal").over(_series_tick_window()),
        )
        .selectExpr(
            *ALERT_KEYS,
            "tick",
            "reading",
            "alert_state",
            "bad_since",
            f"{notice_expr} AS notice",
        )
    )


def _forward_fill_readings(
    observations: DataFrame, end: Column, rule: AlertRule
) -> DataFrame:
    """Forward-fill each observation until the next one. The reading becomes null once the lookback expires."""
    step_micros = to_micros(rule.interval)
    latest = F.max("latest").over(
        _series_tick_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_end = (
        f"coalesce(unix_micros(next_tick) - {step_micros}, unix_micros(last_tick))"
    )
    is_fresh = f"instant - unix_micros(latest.sampled_at) < {to_micros(rule.lookback)}"
    return (
        observations.withColumn("last_tick", floor_time(end, rule.interval))
        .filter("tick <= last_tick")
        .withColumns(
            {"latest": latest, "next_tick": F.lead("tick").over(_series_tick_window())}
        )
        .selectExpr(
            "*",
            f"explode(sequence(unix_micros(tick), {fill_end}, {step_micros}L)) AS instant",
        )
        .withColumn("tick", F.timestamp_micros("instant"))
        .selectExpr(
            *ALERT_KEYS, "tick", f"if({is_fresh}, latest.sample_value, NULL) AS reading"
        )
    )


def _series_tick_window() -> WindowSpec:
    return Window.partitionBy(*ALERT_KEYS).orderBy("tick")


def replay(samples: DataFrame, rule: AlertRule = SERVICE_DOWN_RULE) -> DataFrame:
    """Run `evaluate_rule` over all `samples`, up to the latest sample timestamp across all metrics."""
    return evaluate_rule(
        aggregate_observations(samples, rule), latest_sample_time(samples), rule
    )


def compute_availability(states: DataFrame) -> DataFrame:
    """Compute each series' tick counts, incident count, longest outage in ticks and fraction of Normal ticks."""
    runs = states.groupBy(*ALERT_KEYS, "bad_since").agg(
        F.count("*").alias("ticks"),
        F.count("bad_since").alias("bad"),
        F.expr("count_if(notice = 'FIRING') AS fired"),
    )
    return (
        runs.groupBy(*ALERT_KEYS)
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.sum("bad").alias("bad_ticks"),
            F.sum("fired").alias("incident_count"),
            F.max("bad").alias("longest_outage"),
            F.expr("sum(ticks - bad) / sum(ticks) AS availability"),
        )
        .drop("instance")
    )


def write_digests(states: DataFrame, folder: str) -> DataFrame:
    """Write one digest for each tick at which any series starts or stops firing, and return the digests.

    Affected instances are written to a separate table, one row each, because a fleet-wide outage
    would not fit in a single row. No notifications are sent.
    """
    with cached(
        states.filter("alert_state = 'Firing' OR notice IS NOT NULL")
    ) as firing_or_resolved:
        transitions = firing_or_resolved.filter("notice IS NOT NULL").select(
            "tick", "notice", *ALERT_KEYS
        )
        replace_table(transitions, f"{folder}/instances")
        digests = firing_or_resolved.groupBy("tick").agg(
            F.expr("count_if(notice = 'FIRING') AS started"),
            F.expr("count_if(notice = 'RESOLVED') AS resolved"),
            F.expr("count_if(alert_state = 'Firing') AS firing"),
        )
        return replace_table(
            digests.filter("started + resolved > 0"), f"{folder}/digests"
        )
