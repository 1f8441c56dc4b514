"""Test that the I/O of a small micro-batch does not grow with history size. All rows are synthetic."""

import json
from collections.abc import Callable, Iterator
from itertools import count, islice

import pytest
from pyspark.sql import SparkSession

from tests.builders import at, make_chat_line, deliver, make_df, message, product
from tests.compare import assert_same_rows
from topicmill.chat.live import ChatStatistics
from topicmill.marketplace.bans import BanHistory
from topicmill.marketplace.publishing import BanFilter
from topicmill.moderation.delivery import ModerationStream
from topicmill.monitoring.alerting import AlertWatch
from topicmill.monitoring.rollup import HourlyRollup
from topicmill.settings import BATCHES_PER_SNAPSHOT
from topicmill.sources import inputs
from topicmill.sources.tables import (
    MERGE_SUM,
    BatchTable,
    KeyedTable,
    list_superseded_folders,
)
from topicmill.streaming.history import RuleHistory

HISTORY_SIZE = 3_000


def incompressible_text(seed: int) -> str:
    """Return a deterministic hex string that compresses poorly."""
    return f"{pow(seed + 2, 9, 2**127 - 1):x}"


def moderation(spark, folder, history: int, step: int) -> None:
    updates = [
        (n, 0, at(n), f"user{n % 20}", json.dumps([incompressible_text(n)]))
        for n in range(0 if step else history)
    ]
    block_lists_dir = deliver(folder / "lists", inputs.BLOCK_LIST_UPDATES, updates)
    words_dir = deliver(folder / "words", inputs.BLOCKED_WORD_UPDATES, [])
    input_dir = deliver(
        folder / "in",
        inputs.DIRECT_MESSAGES,
        [(step, 0, at(history + step), "user1", message("a", "b"))],
    )
    ModerationStream(spark, str(folder / "out"), block_lists_dir, words_dir).run(
        inputs.DIRECT_MESSAGES.read_stream(spark, input_dir)
    )


def ban_filter(spark, folder, history: int, step: int) -> None:
    commands = [
        (n, at(n), [f"name{n % 20}"], None) for n in range(0 if step else history)
    ]
    bans = BanHistory(deliver(folder / "bans", inputs.BAN_COMMANDS, commands))
    input_dir = deliver(
        folder / "in",
        inputs.PRODUCT_FILES,
        [(step, "", at(history + step), product("name1"))],
    )
    BanFilter(spark, str(folder / "out"), bans).run(
        inputs.PRODUCT_FILES.read_stream(spark, input_dir)
    )


def chat_statistics(spark, folder, history: int, step: int) -> None:
    lines = [
        (n, 1, make_chat_line(f"user{n % 20}", incompressible_text(n % 50)))
        for n in range(1 if step else history)
    ]
    input_dir = deliver(folder / "in", inputs.CHAT_LINES, lines)
    ChatStatistics(spark, str(folder / "out")).run(
        inputs.CHAT_LINES.read_stream(spark, input_dir)
    )


def metrics(job_class: type) -> Callable:
    def run(spark, folder, history: int, step: int) -> None:
        minutes = [history + 120 + step] if step else range(history)
        samples = [
            ("up", [("job", "broker")], at(minutes=minute), 1.0) for minute in minutes
        ]
        input_dir = deliver(folder / "in", inputs.METRIC_SAMPLES, samples)
        job_class(spark, str(folder / "out")).run(
            inputs.METRIC_SAMPLES.read_stream(spark, input_dir)
        )

    return run


def total_io_bytes(spark: SparkSession) -> int:
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(
        fs_stats.getBytesRead() + fs_stats.getBytesWritten() for fs_stats in statistics
    )


JOBS = {job.__name__: job for job in (moderation, ban_filter, chat_statistics)}
JOBS |= {"alerts": metrics(AlertWatch), "rollup": metrics(HourlyRollup)}


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_io_stays_constant_with_10x_history(
    spark, set_conf, tmp_path, record_property, name
):
    # Vectored reads would bypass the Hadoop FileSystem counters.
    set_conf("parquet.hadoop.vectored.io.enabled", "false")

    def measure_batch_io(history: int) -> Iterator[int]:
        for step in count():
            bytes_before = total_io_bytes(spark)
            JOBS[name](spark, tmp_path / str(history), history, step)
            if step >= 2:
                record_property(
                    f"bytes after {history}",
                    io_bytes := total_io_bytes(spark) - bytes_before,
                )
                yield io_bytes

    # The counters include background maintenance from earlier streams, so accept either of two batches.
    max_bytes = 1.25 * next(measure_batch_io(HISTORY_SIZE))
    assert any(
        0 < io_bytes < max_bytes
        for io_bytes in islice(measure_batch_io(10 * HISTORY_SIZE), 2)
    )


def test_incremental_snapshots_do_not_rewrite_base_snapshot(spark, set_conf, tmp_path):
    set_conf(BATCHES_PER_SNAPSHOT.name, 1)
    table = KeyedTable(spark, str(tmp_path), "k bigint, n bigint", ["k"], MERGE_SUM)
    for batch_id, num_keys in enumerate([50_000, 1, 2, 3]):
        table.upsert(spark.range(num_keys).selectExpr("id AS k", "1L AS n"), batch_id)
    snapshots = BatchTable(spark, str(tmp_path / "snapshots"), "k bigint, n bigint")
    assert [snapshots.read_batch(batch_id).count() for batch_id in range(4)] == [
        50_000,
        1,
        2,
        3,
    ]
    assert_same_rows(table.read().filter("k < 4"), [(0, 4), (1, 3), (2, 2), (3, 1)])
    superseded = list_superseded_folders(spark, str(tmp_path))
    assert [folder for folder in superseded if "snapshots/" in folder] == [
        snapshots.folder_of(1)
    ]


def test_compacted_rule_history_handles_late_updates_and_events(spark, tmp_path):
    topic = inputs.BLOCKED_WORD_UPDATES
    history = RuleHistory(
        spark, str(tmp_path / "history"), topic.schema, "word", inputs.LOG_ORDER
    )

    def run_batch_and_get_offsets(
        batch_id: int, event_second: int, *update_seconds: int
    ) -> set[int]:
        input_dir = deliver(
            tmp_path / "in",
            topic,
            [(second, 0, at(second), "w", "x") for second in update_seconds],
        )
        history.catch_up(
            topic.read_stream(spark, input_dir), lambda df: df
        ).awaitTermination()
        updates_df = history.for_events(
            make_df("time timestamp", [(at(event_second),)]), "time", batch_id
        )
        return {row.log_offset for row in updates_df.collect()}

    assert run_batch_and_get_offsets(0, 0, 10, 20, 30, 40) == {10, 20, 30, 40}
    assert run_batch_and_get_offsets(1, 35) == {30, 40}
    assert run_batch_and_get_offsets(2, 36, 33) - {30} == {33, 40}
    assert run_batch_and_get_offsets(3, 25) >= {20, 30, 33, 40}
