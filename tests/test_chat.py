"""Test chat statistics. All lines and names are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_chat_line, deliver, make_df
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from topicmill.chat import queries, sketches, statistics
from topicmill.chat.events import MessageLayout, chat_events, stream_text_files
from topicmill.chat.live import ChatStatistics
from topicmill.crosscheck import crosscheck_sql
from topicmill.sources.inputs import CHAT_LINES, TOPIC_RECORDS


def make_user_lines(user_no: int, num_messages: int) -> list[str]:
    """Build chat lines for one sender, with two messages per recipient."""
    return [
        make_chat_line(f"user-{user_no}", f"r-{n // 2}") for n in range(num_messages)
    ]


def test_statistics_accumulate_across_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_file(filename: str, lines: list[str]) -> dict[str, list[tuple]]:
        (input_dir / filename).write_text("\n".join(lines))
        job = ChatStatistics(spark, str(tmp_path / "out")).run(
            stream_text_files(spark, str(input_dir))
        )
        return {
            name: collect_sorted_rows(table) for name, table in job.tables().items()
        } | {"rejects": collect_sorted_rows(job.rejects.read())}

    after_first = ingest_file(
        "first",
        [
            line
            for user_no in range(1, 11)
            for line in make_user_lines(user_no, user_no)
        ],
    )
    assert after_first["totals"] == [(55, 5)]
    assert [row[1] for row in after_first["top"]] == [
        "user-10",
        "user-9",
        "user-8",
        "user-7",
        "user-6",
    ]

    after_second = ingest_file("second", [*make_user_lines(1, 19), "[]"])
    assert after_second["totals_feed"] == [(55, 5, 0), (74, 10, 1)]
    assert [row[1] for row in after_second["top"]] == [
        "user-1",
        "user-10",
        "user-9",
        "user-8",
        "user-7",
    ]
    assert after_second["senders"][:2] == [("user-1", 20, 10), ("user-10", 10, 5)]
    assert after_second["rejects"] == [(None, None, "[]", "wrong_shape")]


def test_ranks_counts_numerically_and_breaks_ties_by_descending_id(spark):
    senders_df = make_df(
        "user_id string, message_count bigint",
        [("user-10", 999), ("user-9", 999), ("a", 1000)],
    )
    assert_same_rows(
        statistics.rank_top_senders(senders_df),
        [(1, "a", 1000), (2, "user-9", 999), (3, "user-10", 999)],
    )


def test_histogram_is_bounded_but_counts_all_senders(spark):
    senders_df = statistics.message_counts(
        make_df("user_id string", zip([*"aaabcd", None]))
    )
    record = statistics.build_histogram_record(senders_df, size=2).first()
    assert record.asDict() == {
        "message_counts": {"a": 3, "d": 1},
        "ranking": ["a", "d"],
        "user_count": 4,
    }


@pytest.mark.parametrize("users", [0, 3, 40])
def test_ranking_matches_lexicographic_sort_of_zero_padded_counts(spark, users):
    senders_df = spark.range(users).selectExpr(
        "concat('user-', id) AS user_id", "1 + id * id % 7 * 166 AS message_count"
    )
    counts_expr = "map_from_arrays(collect_list(user_id), collect_list(message_count))"
    sorted_expr = f"sort_array(map_values(transform_values({counts_expr}, (id, n) -> lpad(string(n), 3, '0') || id)), false)"
    top_five_expr = f"slice({sorted_expr}, 1, least(5, int(count(*))))"
    expected = senders_df.selectExpr(
        f"transform({top_five_expr}, entry -> substring(entry, 4))"
    ).first()[0]
    assert (
        statistics.build_histogram_record(senders_df, size=5).first().ranking
        == expected
    )


def test_topic_statistics_deduplicate_offsets_while_both_streams_run(spark, tmp_path):
    def make_record(offset: int, line: str) -> tuple:
        return offset, 0, at(), "messages", b"any key", line.encode()

    job = ChatStatistics(spark, str(tmp_path / "out"), layout=MessageLayout())
    first_batch = [
        make_record(0, make_chat_line("a", "b")),
        make_record(1, make_chat_line("a", "b")),
        make_record(2, "{"),
    ]
    stream = TOPIC_RECORDS.read_stream(
        spark, deliver(tmp_path / "in", TOPIC_RECORDS, first_batch)
    )
    job.run(stream)
    deliver(
        tmp_path / "in",
        TOPIC_RECORDS,
        [*first_batch, make_record(3, make_chat_line(None, "c"))],
    )
    with ThreadPoolExecutor() as executor:
        future = executor.submit(job.run, stream, "0 seconds")
        while not (tmp_path / "out/top/batch=1").exists() and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
        spark.streams.active[0].stop()
    future.result()
    assert spark.streams.active == []
    assert_same_rows(job.overview(), [("a", 2, 1, 1, 3, 2)])
    assert_same_rows(job.rejects.read(), [(*first_batch[2], "undecodable")])


def make_many_recipients_df(spark, batch_no: int, start_id: int, count: int):
    line = F.format_string(make_chat_line("bot", "r-%d"), "id")
    return spark.range(start_id, start_id + count).select(
        F.col("id").alias("line_id"),
        F.lit(batch_no).alias("batch_no"),
        line.alias("line_text"),
    )


def test_stored_summaries_merge_into_running_totals(spark, tmp_path):
    summaries = sketches.LoadSummaries(spark, str(tmp_path))
    edge_case_df = make_df(
        CHAT_LINES, [(0, 1, make_chat_line("a", None)), (1, 2, make_chat_line("a", ""))]
    )
    for lines_df in (
        edge_case_df,
        make_many_recipients_df(spark, 3, 0, 40_000),
        make_many_recipients_df(spark, 4, 30_000, 20_000),
        edge_case_df,
    ):
        summaries.summarize(chat_events(lines_df))
    null_recipient, empty_recipient, first_large, second_large = collect_sorted_rows(
        summaries.running_totals()
    )
    assert (null_recipient, empty_recipient) == ((1, 1, 0, 0), (2, 1, 1, 1))
    for estimate, exact in zip(
        [*first_large[1:], *second_large[1:]],
        [40_000, 40_000, 40_001, 20_000, 20_000, 50_001],
    ):
        assert abs(estimate - exact) <= 0.03 * exact
    assert (
        summaries.summaries.read().agg(F.max(F.length("recipients"))).first()[0]
        < 2**sketches.LOAD_SKETCH_BITS + 99
    )


def test_per_sender_estimates_are_within_tolerance(spark, tmp_path, medium_data):
    CHAT_LINES.load(spark, medium_data).union(
        make_many_recipients_df(spark, 1, 10**6, 50_000)
    ).write.parquet(CHAT_LINES.path_in(str(tmp_path)))
    estimated = collect_sorted_rows(
        queries.user_statistics_approx(spark, str(tmp_path))
    )
    exact = collect_sorted_rows(queries.user_statistics(spark, str(tmp_path)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        abs(actual[2] - expected[2]) <= max(2, 0.05 * expected[2])
        for actual, expected in zip(estimated, exact)
    )


def test_recipient_estimates_are_exact_at_low_cardinality(spark, odd_data):
    per_batch_select = "SELECT batch_no, count(*) AS message_count, count(DISTINCT recipient_id) AS batch_recipients"
    exact_sql = f"""SELECT * EXCLUDE (total_messages)
                FROM ({per_batch_select} FROM ({crosscheck_sql("line_events")}) GROUP BY batch_no)
                JOIN ({crosscheck_sql("chat_totals_by_batch")}) USING (batch_no)"""
    assert_matches_sql(
        queries.unique_recipients_approx(spark, odd_data),
        connect_duckdb(odd_data),
        exact_sql,
    )
