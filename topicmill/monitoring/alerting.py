"""Streaming evaluation of an alert rule over metric samples."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.time import floor_time, shift_time
from topicmill.monitoring.alerts import (
    SERVICE_DOWN_RULE,
    ALERT_KEYS,
    AlertRule,
    evaluate_rule,
    aggregate_observations,
)
from topicmill.session import cached
from topicmill.sources.tables import MERGE_MAX, MERGE_MIN, KeyedTable, VersionedTable
from topicmill.streaming.jobs import StreamJob

# Leading with `tick` keeps stored rows sorted by time, so a batch can skip data older than the ticks it evaluates.
_TICK_KEYS = ["tick", *ALERT_KEYS]
_TICK_KEY_SCHEMA = "labels string, instance string, tick timestamp"


class AlertWatch(StreamJob):
    """Maintains the current state of every series, and one FIRING and one RESOLVED notice per incident.

    The event-time clock is the latest sample timestamp across all metrics, so a series that stops reporting
    fires as soon as other series advance the clock. Each batch evaluates the ticks the clock has passed and
    re-evaluates earlier ticks affected by late samples. A notice invalidated by late samples is retracted,
    which appears as a null notice in the table's change feed. The result always matches a full replay.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: AlertRule = SERVICE_DOWN_RULE
    ):
        super().__init__(spark, folder)
        self.rule = rule
        self.clock = VersionedTable(spark, f"{folder}/clock", "epoch_micros bigint")
        self.first_ticks = KeyedTable(
            spark, f"{folder}/first_ticks", _TICK_KEY_SCHEMA, ALERT_KEYS, MERGE_MIN
        )
        self.observed = KeyedTable(
            spark,
            f"{folder}/observed",
            f"{_TICK_KEY_SCHEMA}, latest struct<sampled_at:timestamp, sample_value:double>",
            _TICK_KEYS,
            MERGE_MAX,
        )
        self.states = VersionedTable(
            spark,
            f"{folder}/states",
            f"{_TICK_KEY_SCHEMA}, reading double, alert_state string",
        )
        self.notice_table = KeyedTable(
            spark, f"{folder}/notices", f"{_TICK_KEY_SCHEMA}, notice string", _TICK_KEYS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Advance the clock, upsert new observations and evaluate the new or affected ticks."""
        previous_clock = self.clock.read(before=batch_id)
        event_times = previous_clock.union(batch.select(F.unix_micros("sampled_at")))
        self.clock.append(
            event_times.agg(F.max("epoch_micros").alias("epoch_micros")), batch_id
        )
        self.observed.upsert(aggregate_observations(batch, self.rule), batch_id)
        self.first_ticks.upsert(self.observed.changed_in(batch_id), batch_id)

        now = _clock_timestamp(self.clock.read(before=batch_id + 1))
        with cached(
            self._open_ranges(_clock_timestamp(previous_clock), batch_id)
        ) as ranges:
            states = evaluate_rule(self._evidence(ranges, batch_id), now, self.rule)
            with cached(
                states.join(ranges, ALERT_KEYS).filter("tick >= open_from")
            ) as states:
                self.states.append(
                    states.filter(F.col("tick") == floor_time(now, self.rule.interval)),
                    batch_id,
                )
                self.notice_table.upsert(
                    self._notice_changes(states, ranges, batch_id), batch_id
                )

    def notices(self) -> DataFrame:
        """Return all notices that have not been retracted."""
        return (
            self.notice_table.read()
            .filter("notice IS NOT NULL")
            .select("labels", "tick", "instance", "notice")
        )

    def _open_ranges(self, evaluated_until: Column, batch_id: int) -> DataFrame:
        """Return each series' first tick to evaluate and the earlier tick to replay from to rebuild its state."""
        rule = self.rule
        warmup = (
            math.ceil((rule.lookback + rule.hold) / rule.interval + 1) * rule.interval
        )
        first_new_ticks = self.first_ticks.changed_in(batch_id).withColumnRenamed(
            "tick", "first_new"
        )
        return (
            self.first_ticks.read(before=batch_id + 1)
            .join(first_new_ticks, ALERT_KEYS, "left")
            .withColumn(
                "open_from",
                F.least("first_new", floor_time(evaluated_until, rule.interval)),
            )
            .select(
                *ALERT_KEYS,
                "open_from",
                F.greatest("tick", shift_time("open_from", -warmup)).alias(
                    "replay_from"
                ),
            )
        )

    def _evidence(self, ranges: DataFrame, batch_id: int) -> DataFrame:
        """Return each range's observations, plus a placeholder at its start so series with no data are evaluated."""
        observations = _filter_from_series_start(
            self.observed.read(before=batch_id + 1), ranges, "replay_from"
        )
        placeholders = ranges.selectExpr(*ALERT_KEYS, "replay_from AS tick")
        return MERGE_MAX(
            observations.unionByName(placeholders, allowMissingColumns=True), _TICK_KEYS
        )

    def _notice_changes(
        self, states: DataFrame, ranges: DataFrame, batch_id: int
    ) -> DataFrame:
        stored_notices = _filter_from_series_start(
            self.notice_table.read(before=batch_id), ranges, "open_from"
        )
        return (
            states.filter("notice IS NOT NULL")
            .join(
                stored_notices.withColumnRenamed("notice", "stored_notice"),
                _TICK_KEYS,
                "full",
            )
            .filter("notice IS DISTINCT FROM stored_notice")
        )


def _clock_timestamp(clock: DataFrame) -> Column:
    row = clock.first()
    return F.timestamp_micros(F.lit(row.epoch_micros if row else None).cast("bigint"))


def _filter_from_series_start(
    df: DataFrame, ranges: DataFrame, start_col: str
) -> DataFrame:
    """Keep rows at or after their series' `start_col`. The minimum start is pushed down to the scan."""
    prefiltered = df.filter(F.col("tick") >= ranges.agg(F.min(start_col)).scalar())
    return (
        prefiltered.join(ranges, ALERT_KEYS)
        .filter(f"tick >= {start_col}")
        .select(*df.columns)
    )
