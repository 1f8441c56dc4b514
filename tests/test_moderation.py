"""Tests for the moderation pipelines. All messages and names are synthetic."""

import json
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.builders import at, deliver, make_df, message
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from topicmill.crosscheck import crosscheck_sql
from topicmill.moderation import delivery, prediction, queries, reports
from topicmill.moderation.blocklists import decode_block_lists
from topicmill.moderation.messages import quarantine_malformed
from topicmill.moderation.words import mask_message, with_blocked_word_hits
from topicmill.operators.evaluation import area_under_roc
from topicmill.sources.inputs import BLOCK_LIST_UPDATES as LISTS
from topicmill.sources.inputs import BLOCKED_WORD_UPDATES as WORDS
from topicmill.sources.inputs import CHAT_ARRIVALS, LOG_COLUMNS
from topicmill.sources.inputs import DIRECT_MESSAGES as MESSAGES


def make_record(second: int, key: str | None, value: str | None) -> tuple:
    """Build a record in partition 0, using `second` for both its offset and its timestamp."""
    return second, 0, at(second), key, value


def test_mid_stream_rule_updates_apply_to_subsequent_messages(spark, tmp_path):
    lists_dir = deliver(tmp_path / "lists", LISTS, [])
    words_dir = deliver(
        tmp_path / "words", WORDS, [make_record(0, "x", "y"), make_record(1, "y", "")]
    )
    messages_dir = deliver(
        tmp_path / "messages",
        MESSAGES,
        [make_record(2, "B", message("A", "x, y z!")), make_record(3, "B", "{")],
    )
    job = delivery.ModerationStream(
        spark, str(tmp_path / "out"), lists_dir, words_dir, mask="$1\\"
    )
    query = job.start(MESSAGES.read_stream(spark, messages_dir), every="0 seconds")
    try:
        query.processAllAvailable()
        deliver(
            tmp_path / "lists",
            LISTS,
            [
                make_record(4, "B", '["A"]'),
                make_record(5, "B", "[1]"),
                make_record(7, "B", '["C"]'),
            ],
        )
        deliver(
            tmp_path / "words",
            WORDS,
            [make_record(7, "x", None), make_record(8, "z", "y")],
        )
        deliver(
            tmp_path / "messages",
            MESSAGES,
            [make_record(n, "B", message("A", "x, y z!")) for n in (2, 4, 6, 8)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.messages().select("log_offset", "message"),
        [(2, "$1\\, $1\\ z!"), (8, "x, $1\\ $1\\!")],
    )
    removed_df = job.removed.read().select("log_offset", "stage")
    assert_same_rows(removed_df, [(3, "unreadable"), (4, "blocked"), (6, "blocked")])
    assert_same_rows(job.malformed_lists.read(), [make_record(5, "B", "[1]")])


def test_arrival_order_applies_received_rules_without_retracting_output(
    spark, tmp_path
):
    def run_job(messages: list, list_updates: list, word_updates: list) -> list[tuple]:
        streams = [
            topic.read_stream(spark, deliver(tmp_path / topic.name, topic, rows))
            for topic, rows in zip(
                delivery.TOPICS, (messages, list_updates, word_updates)
            )
        ]
        job = delivery.ArrivalOrderModeration(spark, str(tmp_path / "out")).run(
            delivery.union_topic_streams(*streams)
        )
        return collect_sorted_rows(job.messages().select("log_offset", "message"))

    initial_messages = [
        make_record(10, "B", message("A", "x")),
        make_record(30, "B", message("A", "x")),
    ]
    assert run_job(
        initial_messages, [make_record(20, "B", '["A"]')], [make_record(20, "x", "y")]
    ) == [(10, "x")]
    # Late messages are checked against the rules already received; stale rule updates do not overwrite those rules.
    late_messages = [
        make_record(5, "B", message("A", "x")),
        make_record(6, "B", message("C", "x")),
    ]
    assert run_job(
        late_messages, [make_record(1, "B", '["C"]')], [make_record(1, "x", None)]
    ) == [(6, "****"), (10, "x")]


def test_arrival_order_matches_event_time_order_for_single_batch(spark, odd_data):
    result_df = queries.chat_moderation_arrival_order(spark, odd_data)
    assert_matches_sql(
        result_df, connect_duckdb(odd_data), crosscheck_sql("chat_moderation_stream")
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_arrival_replay_matches_sequential_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    seen = set()
    block_lists = {}
    blocked_words = {}
    expected = []
    arrivals = sorted(
        collect_sorted_rows(CHAT_ARRIVALS.load(spark, data_dir)),
        key=lambda row: (row[1], row[0]),
    )
    for _, _, topic, offset, partition, _, key, payload in arrivals:
        if (topic, partition, offset) in seen:
            continue
        seen.add((topic, partition, offset))
        try:
            value = json.loads("null" if payload is None else payload)
        except ValueError:
            value = False
        if topic == "blocked_words":
            blocked_words[key] = payload is not None
        elif topic == "blocked_users" and key is not None:
            if value is None or (
                isinstance(value, list) and all(isinstance(name, str) for name in value)
            ):
                block_lists[key] = value or []
        elif topic == "messages" and isinstance(value, dict):
            sender = value.get("fromUser")
            text = value.get("message")
            if (
                isinstance(sender, str | None)
                and isinstance(text, str | None)
                and sender not in block_lists.get(key, [])
            ):
                text = text and re.sub(
                    r"(?a)\w+",
                    lambda match: "****" if blocked_words.get(match[0]) else match[0],
                    text,
                )
                expected.append((partition, offset, key, sender, text))
    assert_same_rows(queries.chat_arrival_replay(spark, data_dir), expected)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text("abB_1é я\n!🙂", max_size=12), min_size=30, max_size=40))
def test_masking_matches_regex_substitution(spark, texts):
    blocked_words = ["a", "ab", "b_1", "1", "é", "a b"]
    messages_df = make_df(
        f"{LOG_COLUMNS}, message string",
        [(n, 0, at(99), text) for n, text in enumerate(texts)],
    )
    hits_df = with_blocked_word_hits(
        messages_df,
        make_df(
            WORDS, [make_record(n, word, "") for n, word in enumerate(blocked_words)]
        ),
    )
    expected = [
        re.sub(
            r"(?a)\w+",
            lambda match: "****" if match[0] in blocked_words else match[0],
            text,
        )
        for text in texts
    ]
    assert_same_rows(hits_df.select("log_offset", mask_message()), enumerate(expected))


def test_strict_decoding_reports_partition_and_offset_of_malformed_list(spark):
    updates_df = make_df(
        LISTS, [make_record(1, "B", "null"), (7, 2, at(), "B", '["A", null]')]
    )
    with pytest.raises(SparkRuntimeException, match="partition 2, offset 7"):
        decode_block_lists(updates_df, strict=True).collect()


def test_quarantine_and_audit_preserve_raw_records(spark, tmp_path):
    blocked = make_record(1, "B", message("A", "x"))
    malformed = make_record(2, "B", "{")
    empty = make_record(3, "B", None)
    records_df = make_df(
        MESSAGES,
        [blocked, malformed, malformed, empty, make_record(4, "C", message("A", "x"))],
    )
    assert_same_rows(
        quarantine_malformed(records_df, str(tmp_path / "malformed")), [malformed]
    )

    screened_df = delivery.screen_history(
        records_df, make_df(LISTS, [make_record(0, "B", '["A"]')])
    )
    reports.audit_stages(screened_df, make_df(WORDS, []), str(tmp_path / "removed"))
    expected = [
        (*blocked, "blocked"),
        (*malformed, "unreadable"),
        (*empty, "unreadable"),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "removed")).drop("batch"), expected
    )


def test_backfill_overwrites_only_days_in_date_range(spark, tmp_path):
    messages_df = make_df(
        MESSAGES,
        [(day, 0, at(days=day, hours=23), "B", message("A", "x")) for day in range(3)],
    )
    job = delivery.ModerationBackfill(spark, str(tmp_path))
    job.run(messages_df, make_df(LISTS, []), make_df(WORDS, []))
    block_lists_df = make_df(LISTS, [(0, 0, at(days=2), "B", json.dumps(["A"]))])
    job.run(
        messages_df,
        block_lists_df,
        make_df(WORDS, [make_record(0, "x", "")]),
        date(2026, 3, 3),
        date(2026, 3, 4),
    )
    delivered_df = job.messages().select("sent_day", "message")
    assert_same_rows(
        delivered_df, [(date(2026, 3, 2), "x"), (date(2026, 3, 3), "****")]
    )


def test_predicts_blocked_messages_in_holdout_period(spark, medium_data):
    scores_df = queries.blocked_message_prediction(spark, medium_data)
    holdout_sql = (
        f"FROM ({crosscheck_sql('screened_messages')}) WHERE log_time >= '2026-03-12'"
    )
    labels_sql = (
        f"SELECT log_partition, log_offset, is_blocked AS blocked {holdout_sql}"
    )
    assert_matches_sql(scores_df.drop("score"), connect_duckdb(medium_data), labels_sql)
    assert area_under_roc(scores_df, "blocked", "score").first().area_under_roc > 0.72


def test_saved_model_scores_any_text_without_retraining(spark, tmp_path):
    training_df = make_df(
        "message string, blocked boolean",
        [("win a prize", True), ("see you", False), (None, False)] * 40,
    )
    prediction.UnwantedTextModel(spark, str(tmp_path)).train(training_df)
    texts_df = make_df("message string", zip(["PRIZE!", "you", "", None]))
    scores = dict(
        collect_sorted_rows(
            prediction.UnwantedTextModel(spark, str(tmp_path)).score(texts_df)
        )
    )
    assert 0 < scores["you"] < scores[""] == scores[None] < scores["PRIZE!"] < 1
