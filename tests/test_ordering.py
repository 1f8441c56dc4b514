"""Test that order-sensitive jobs are independent of file layout and batch limits, and always report late data."""

import logging
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import at, make_chat_line, deliver
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.test_database import make_change_event, follow
from tests.test_restarts import inject_crash_after_commits
from topicmill.chat.loads import StatisticsFeed, TopSendersByLoad, get_latest_statistics
from topicmill.crosscheck import crosscheck_sql
from topicmill.database.capture import ChangeCapture
from topicmill.sources.inputs import (
    CHAT_LINES,
    DIRECT_MESSAGES,
    TOPIC_RECORDS,
    USER_CHANGES,
    Input,
    to_topic_records,
)
from topicmill.streaming import ordering
from topicmill.streaming.ordering import LateInputError
from topicmill.topics.publishing import KafkaSink, FileSink, TopicPublisher, create_sink


@pytest.fixture
def shuffled(spark, tmp_path, odd_data):
    """Return a function that randomly splits a table into three files and streams one file per micro-batch."""

    def read_shuffled_stream(source: Input):
        table = pq.read_table(source.path_in(odd_data))
        shuffled_indices = Random(0).sample(range(len(table)), len(table))
        for file_index in range(3):
            input_dir = deliver(
                tmp_path / source.name,
                source,
                table.take(shuffled_indices[file_index::3]),
            )
        return source.read_stream(spark, input_dir, batch_limit=1)

    return read_shuffled_stream


def test_each_load_is_one_batch_regardless_of_file_layout(
    spark, tmp_path, odd_data, shuffled
):
    lines_df = shuffled(CHAT_LINES)
    duckdb_conn = connect_duckdb(odd_data)
    feed_job = StatisticsFeed(spark, str(tmp_path / "feed")).run(lines_df)
    top_senders_job = TopSendersByLoad(spark, str(tmp_path / "top")).run(lines_df)
    assert (
        feed_job.feed.batches()
        == top_senders_job.senders.changes.batches()
        == list(range(5))
    )
    assert_matches_sql(
        feed_job.changes(), duckdb_conn, crosscheck_sql("user_statistics_change_feed")
    )
    assert_matches_sql(
        get_latest_statistics(feed_job.changes()),
        duckdb_conn,
        crosscheck_sql("user_statistics"),
    )
    assert_matches_sql(
        top_senders_job.rankings.read(),
        duckdb_conn,
        crosscheck_sql("top_users_by_batch"),
    )


def test_late_lines_for_completed_load_fail_one_run_and_are_stored(spark, tmp_path):
    def run_job(*load_ids: int) -> StatisticsFeed:
        input_dir = deliver(
            tmp_path / "inbox",
            CHAT_LINES,
            [(0, batch_no, make_chat_line("a", "b")) for batch_no in load_ids],
        )
        return StatisticsFeed(spark, str(tmp_path / "feed")).run(
            CHAT_LINES.read_stream(spark, input_dir)
        )

    run_job(2)
    with pytest.raises(LateInputError):
        run_job(1, 2, 3)
    job = run_job()
    assert_same_rows(job.changes(), [(2, "a", 2, 2, 1), (3, "a", 1, 3, 1)])
    assert_same_rows(job.late.read(), [("a", "b", 1, 1)])


def test_cdc_keeps_lowest_change_id_regardless_of_file_order(
    spark, tmp_path, odd_data, shuffled
):
    job = ChangeCapture(spark, str(tmp_path / "out")).take_snapshot(
        USER_CHANGES.load(spark, odd_data)
    )
    job.run(shuffled(USER_CHANGES))
    assert_matches_sql(
        job.rows(), connect_duckdb(odd_data), crosscheck_sql("user_change_capture")
    )


def test_cdc_rejects_original_event_arriving_after_published_replay(spark, tmp_path):
    job = follow(
        ChangeCapture, spark, tmp_path, [make_change_event(9, "u", 5, "replay")]
    )
    with pytest.raises(LateInputError):
        follow(
            ChangeCapture,
            spark,
            tmp_path,
            [make_change_event(2, "u", 5, "original"), make_change_event(10, "u", 6)],
        )
    assert_same_rows(job.rows().select("change_id"), [(9,), (10,)])
    assert_same_rows(
        job.late.read().select("change_id", "after_row.name"), [(2, "original")]
    )


def test_publisher_writes_each_key_in_offset_order(spark, tmp_path, odd_data, shuffled):
    sink = FileSink(spark, str(tmp_path / "broker"))
    TopicPublisher(spark, str(tmp_path / "state"), sink, "out").run(
        to_topic_records(shuffled(DIRECT_MESSAGES), "in")
    )
    published_df = sink.published().filter("topic = 'out' AND source_topic = 'in'")
    columns = [
        "source_partition",
        "source_offset",
        "string(key) AS record_key",
        "string(value) AS payload",
        "key_seq",
    ]
    assert_matches_sql(
        published_df.selectExpr(columns),
        connect_duckdb(odd_data),
        crosscheck_sql("topic_publish"),
    )


def test_late_record_is_published_once_and_reported_despite_crash(
    spark, tmp_path, monkeypatch, caplog
):
    sink = FileSink(spark, str(tmp_path / "broker"))

    def run_job(*records: tuple[int, bytes | None]) -> TopicPublisher:
        rows = [(offset, 0, at(), "t", key, None) for offset, key in records]
        input_dir = deliver(tmp_path / "inbox", TOPIC_RECORDS, rows)
        return TopicPublisher(spark, str(tmp_path / "state"), sink).run(
            TOPIC_RECORDS.read_stream(spark, input_dir)
        )

    run_job((5, None))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        inject_crash_after_commits(patch, 4)
        run_job((5, None), (3, None), (2, b"k"))
    assert sink.table.batches() == [0, 1]
    with caplog.at_level(logging.WARNING):
        job = run_job((7, None))
    assert_same_rows(
        sink.published().select("source_offset", "key_seq"),
        [(5, 1), (3, 2), (7, 3), (2, 1)],
    )
    assert_same_rows(job.late.read().select("log_offset"), [(3,)])
    assert "too late" in caplog.text


def test_job_polls_for_new_input_after_each_interval(spark, tmp_path, monkeypatch):
    class FakeClock:
        pauses = []

        def sleep(self, seconds: float) -> None:
            self.pauses.append(seconds)
            deliver(tmp_path / "inbox", TOPIC_RECORDS, [(1, 0, at(), "t", None, b"")])
            if len(self.pauses) == 2:
                raise InterruptedError

    monkeypatch.setattr(ordering, "time", FakeClock())
    sink = create_sink(spark, str(tmp_path / "broker"))
    stream_df = TOPIC_RECORDS.read_stream(
        spark, deliver(tmp_path / "inbox", TOPIC_RECORDS, [])
    )
    with pytest.raises(InterruptedError):
        TopicPublisher(spark, str(tmp_path / "state"), sink).run(
            stream_df, every="2 minutes"
        )
    assert (FakeClock.pauses, sink.published().count()) == ([120, 120], 1)
    assert create_sink(spark, "kafka://one.invalid:9092") == KafkaSink(
        "kafka://one.invalid:9092"
    )
