"""Test that batching, restarts and crashes do not affect a streaming job's final output.

Each job receives the edge-case data in three chunks, so duplicates and late rows land in different batches. The
job is recreated for each chunk. The first attempt at the second chunk crashes after some tables are committed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.builders import at, deliver, message, product
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from topicmill import settings
from topicmill.chat.events import EventIngest
from topicmill.chat.live import ChatStatistics, HourlyActivity
from topicmill.chat.loads import StatisticsFeed, TopSendersByLoad
from topicmill.chat.sketches import EstimatedSenderStatistics
from topicmill.crosscheck import crosscheck_sql
from topicmill.database.capture import ChangeCapture, TableReplica
from topicmill.marketplace.bans import BanHistory
from topicmill.marketplace.catalog import CatalogExport, CatalogTable
from topicmill.marketplace.publishing import BanFilter
from topicmill.marketplace.refresh import CandidateRefresh
from topicmill.moderation.blocklists import CurrentBlockLists
from topicmill.moderation.delivery import ModerationStream
from topicmill.moderation.words import WordDictionary
from topicmill.monitoring.alerting import AlertWatch
from topicmill.monitoring.bundles import MetricsExposition
from topicmill.monitoring.rollup import HourlyRollup
from topicmill.sources import inputs
from topicmill.sources.filesystem import Location
from topicmill.streaming.jobs import StreamJob
from topicmill.topics.archive import RoutedArchive, UserArchive
from topicmill.topics.transport import TopicMirror

# A crash inside a micro-batch surfaces to the caller as a StreamingQueryException.
CRASH_EXCEPTIONS = (StreamingQueryException, OSError)


@dataclass(frozen=True)
class RestartCase:
    """A restart scenario: the job, its input source and arrival order, and a function to read its result."""

    job: type[StreamJob]
    source: inputs.Input
    result: Callable[[StreamJob], DataFrame]
    rules_in: Callable[[str], list] = lambda data_dir: []
    arrival_order: str | None = None
    commits_before_crash: int = 1


def chat_rules(data_dir: str) -> list[str]:
    return [
        inputs.BLOCK_LIST_UPDATES.path_in(data_dir),
        inputs.BLOCKED_WORD_UPDATES.path_in(data_dir),
    ]


def bans(data_dir: str) -> list[BanHistory]:
    return [BanHistory(inputs.BAN_COMMANDS.path_in(data_dir))]


CASES = {
    "chat_moderation_stream": RestartCase(
        ModerationStream, inputs.DIRECT_MESSAGES, ModerationStream.messages, chat_rules
    ),
    "block_lists_current": RestartCase(
        CurrentBlockLists, inputs.BLOCK_LIST_UPDATES, CurrentBlockLists.blocks
    ),
    "word_dictionary": RestartCase(
        WordDictionary, inputs.BLOCKED_WORD_UPDATES, WordDictionary.entries
    ),
    "chat_line_ingest": RestartCase(
        EventIngest, inputs.CHAT_LINES, lambda job: job.events.read()
    ),
    "chat_statistics_stream": RestartCase(
        ChatStatistics,
        inputs.CHAT_LINES,
        ChatStatistics.overview,
        commits_before_crash=3,
    ),
    "chat_hourly_activity_stream": RestartCase(
        HourlyActivity, inputs.CHAT_LINES, lambda job: job.hours.read()
    ),
    "user_statistics": RestartCase(
        EstimatedSenderStatistics,
        inputs.CHAT_LINES,
        lambda job: job.senders.read().withColumnRenamed(
            "recipient_estimate", "recipient_count"
        ),
    ),
    "user_statistics_change_feed": RestartCase(
        StatisticsFeed,
        inputs.CHAT_LINES,
        StatisticsFeed.changes,
        arrival_order="line_id",
        commits_before_crash=4,
    ),
    "top_users_by_batch": RestartCase(
        TopSendersByLoad,
        inputs.CHAT_LINES,
        lambda job: job.rankings.read(),
        arrival_order="line_id",
        commits_before_crash=4,
    ),
    "topic_mirror": RestartCase(
        TopicMirror,
        inputs.TOPIC_RECORDS,
        lambda job: job.target.read().drop("record_key", "payload"),
        commits_before_crash=2,
    ),
    "user_record_archive": RestartCase(
        UserArchive, inputs.TOPIC_RECORDS, lambda job: job.users.read().drop("log_time")
    ),
    "topic_requests": RestartCase(
        RoutedArchive, inputs.TOPIC_RECORDS, RoutedArchive.requests
    ),
    "catalog_export": RestartCase(
        CatalogExport,
        inputs.TOPIC_RECORDS,
        lambda job: job.products().select("value.name", "value.description"),
    ),
    "banned_product_filter": RestartCase(
        BanFilter,
        inputs.PRODUCT_FILES,
        lambda job: job.published.read().selectExpr(
            "log_offset AS file_id", "string(record_key) AS name"
        ),
        bans,
    ),
    "catalog_upsert": RestartCase(
        CatalogTable, inputs.PRODUCT_FILES, lambda job: job.products.read(), bans
    ),
    "recommendation_refresh_stream": RestartCase(
        CandidateRefresh,
        inputs.TOPIC_RECORDS,
        lambda job: job.candidates.read().toDF("name", "candidate_since"),
        commits_before_crash=3,
    ),
    "user_change_capture": RestartCase(
        ChangeCapture,
        inputs.USER_CHANGES,
        ChangeCapture.rows,
        arrival_order="change_id",
        commits_before_crash=2,
    ),
    "user_table_merge": RestartCase(
        TableReplica, inputs.USER_CHANGES, TableReplica.users, arrival_order="op"
    ),
    "metrics_exposition": RestartCase(
        MetricsExposition, inputs.TOPIC_RECORDS, MetricsExposition.metrics
    ),
    "metric_hourly_rollup_stream": RestartCase(
        HourlyRollup, inputs.METRIC_SAMPLES, lambda job: job.hours.read()
    ),
    "service_down_alerting": RestartCase(
        AlertWatch, inputs.METRIC_SAMPLES, AlertWatch.notices, commits_before_crash=3
    ),
}


def inject_crash_after_commits(
    patch: pytest.MonkeyPatch, num_commits: int, path_substring: str = ""
) -> None:
    """Raise OSError immediately after `num_commits` commits to paths containing `path_substring`."""
    original_rename = Location.rename_to
    commit_counter = count(1)

    def commit_then_crash(folder: Location, path: str) -> None:
        original_rename(folder, path)
        if path_substring in path and next(commit_counter) == num_commits:
            raise OSError("simulated crash")

    patch.setattr(Location, "rename_to", commit_then_crash)


@pytest.mark.parametrize("name", CASES)
def test_result_is_unaffected_by_batching_restarts_and_crash(
    spark, set_conf, monkeypatch, tmp_path, odd_data, name
):
    case = CASES[name]
    set_conf(settings.BATCHES_PER_SNAPSHOT.name, 2)
    table = pq.read_table(case.source.path_in(odd_data))
    table = table.sort_by(case.arrival_order) if case.arrival_order else table

    def run_job(input_dir: str) -> StreamJob:
        job = case.job(spark, str(tmp_path / "job"), *case.rules_in(odd_data))
        if case.source is inputs.USER_CHANGES:
            job.take_snapshot(case.source.load(spark, odd_data))
        return job.run(case.source.read_stream(spark, input_dir))

    chunk_size = len(table) // 3 + 1
    for chunk_index in range(3):
        input_dir = deliver(
            tmp_path / "inbox",
            case.source,
            table.slice(chunk_index * chunk_size, chunk_size),
        )
        if chunk_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                CRASH_EXCEPTIONS, match="simulated crash"
            ):
                inject_crash_after_commits(patch, case.commits_before_crash)
                run_job(input_dir)
        job = run_job(input_dir)

    result_df = case.result(job)
    expected_sql = (
        f"SELECT {', '.join(result_df.columns)} FROM ({crosscheck_sql(name)})"
    )
    assert_matches_sql(result_df, connect_duckdb(odd_data), expected_sql)


@pytest.mark.parametrize("last_commit", ["removed", "delivered"])
def test_message_is_routed_exactly_once_when_rules_change_before_retry(
    spark, monkeypatch, tmp_path, last_commit
):
    words_dir = deliver(tmp_path / "words", inputs.BLOCKED_WORD_UPDATES, [])
    messages = [
        (offset, 0, at(9), "R", message(sender, "hi"))
        for offset, sender in enumerate("AB")
    ]
    stream_df = inputs.DIRECT_MESSAGES.read_stream(
        spark, deliver(tmp_path / "in", inputs.DIRECT_MESSAGES, messages)
    )

    def run_job(second: int, blocked_user: str) -> ModerationStream:
        block_lists_dir = deliver(
            tmp_path / "lists",
            inputs.BLOCK_LIST_UPDATES,
            [(second, 0, at(second), "R", f'["{blocked_user}"]')],
        )
        return ModerationStream(
            spark, str(tmp_path / "out"), block_lists_dir, words_dir
        ).run(stream_df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        inject_crash_after_commits(patch, 1, f"/{last_commit}/")
        run_job(1, "A")
    job = run_job(2, "B")
    assert_same_rows(job.removed.read().select("log_offset"), [(0,)])
    assert_same_rows(job.messages().select("log_offset", "from_user"), [(1, "B")])


@pytest.mark.parametrize("last_commit", ["removed", "published"])
def test_product_is_routed_exactly_once_when_bans_change_before_retry(
    spark, monkeypatch, tmp_path, last_commit
):
    product_files = [
        (file_id, "", at(9), product(name)) for file_id, name in enumerate("AB")
    ]
    stream_df = inputs.PRODUCT_FILES.read_stream(
        spark, deliver(tmp_path / "in", inputs.PRODUCT_FILES, product_files)
    )

    def run_job(second: int, banned: str, unbanned: str) -> BanFilter:
        commands_dir = deliver(
            tmp_path / "bans",
            inputs.BAN_COMMANDS,
            [(second, at(second), [banned], [unbanned])],
        )
        return BanFilter(spark, str(tmp_path / "out"), BanHistory(commands_dir)).run(
            stream_df
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        inject_crash_after_commits(patch, 1, f"/{last_commit}/")
        run_job(1, "A", "B")
    job = run_job(2, "B", "A")
    assert_same_rows(job.removed.read().select("file_id"), [(0,)])
    assert_same_rows(job.published.read().select("log_offset"), [(1,)])


def test_job_fails_to_start_when_tables_exist_without_checkpoint(
    spark, tmp_path, odd_data
):
    updates_df = inputs.BLOCKED_WORD_UPDATES.stream(spark, odd_data)
    WordDictionary(spark, str(tmp_path / "job")).run(updates_df)
    copytree(tmp_path / "job", tmp_path / "copy", ignore=ignore_patterns("_checkpoint"))
    with pytest.raises(RuntimeError, match="_checkpoint is gone"):
        WordDictionary(spark, str(tmp_path / "copy")).run(updates_df)
