"""Test queries on small synthetic datasets against hand-computed results."""

import json

import pytest

from tests.builders import at, deliver, message, product, make_tagged_payload
from tests.compare import assert_same_rows
from topicmill.cli import discover_public_functions
from topicmill.sources import inputs

QUERIES = discover_public_functions("queries")


def sample(metric: str, value: float, second: int = 0, **labels: str) -> tuple:
    return metric, list({"env": "e", **labels}.items()), at(second), float(value)


def user(
    change_id: int, user_id: int, op: str, lsn: int, name: str | None = None
) -> tuple:
    return (
        change_id,
        user_id,
        op,
        lsn,
        1,
        at(),
        None,
        None if op == "d" else (user_id, name, None),
    )


def make_record(
    offset: int, topic: str, key: bytes | None, payload: bytes | None
) -> tuple:
    return offset, 0, at(offset), topic, key, payload


TABLES = {
    inputs.BLOCK_LIST_UPDATES: [
        (second, 0, at(second), "R", names)
        for second, names in [
            (10, '["A"]'),
            (20, '["A", "B"]'),
            (25, "[broken"),
            (30, None),
            (40, '["B"]'),
        ]
    ],
    inputs.BLOCKED_WORD_UPDATES: [
        (0, 0, at(0), "old", "x"),
        (1, 0, at(50), "old", None),
        (2, 0, at(50), "new", "x"),
    ],
    inputs.DIRECT_MESSAGES: [
        (second, 0, at(second), "R", message(sender, text))
        for second, sender, text in zip(
            [5, 15, 35, 45, 60], "BACBC", ["hi", "old", "new new", "hi", "new"]
        )
    ],
    inputs.USER_CHANGES: [
        *[user(user_id, user_id, "r", 100, "first") for user_id in (1, 2, 3)],
        user(4, 1, "u", 90, "before the snapshot"),
        user(5, 1, "u", 120, "second"),
        user(6, 2, "d", 130),
        user(7, 3, "d", 140),
        user(8, 3, "c", 150, "first"),
        user(9, 4, "c", 160, "new"),
        user(10, 1, "u", 120, "replayed"),
    ],
    inputs.TOPIC_RECORDS: [
        *[
            make_record(
                offset, "banned-product", name.encode(), make_tagged_payload(3, "true")
            )
            for offset, name in enumerate("abca")
        ],
        make_record(4, "banned-product", b"b", make_tagged_payload(3, "false")),
        make_record(5, "banned-product", b"c", None),
        make_record(6, "banned-product", b"a", make_tagged_payload(3, '"false"')),
        *[
            make_record(
                n, "public-product", None, make_tagged_payload(2, product(name))
            )
            for n, name in enumerate(["Pot", "Pot", "Pan"])
        ],
        *[
            make_record(
                offset, "client-request", None, make_tagged_payload(4, json.dumps(term))
            )
            for offset, term in enumerate(["Po", "Po", "Pan", "pot"])
        ],
    ],
    inputs.METRIC_SAMPLES: [
        sample("log_size_bytes", 100, topic="t", partition="0", instance="a"),
        sample("log_size_bytes", 120, topic="t", partition="0", instance="b"),
        sample("log_size_bytes", 30, topic="t", partition="1", instance="a"),
        sample("partition_replicas", 2, topic="t", partition="0", instance="a"),
        sample("partition_replicas", 0, topic="t", partition="0", instance="b"),
        sample("partition_replicas", 1, topic="t", partition="1", instance="a"),
        sample("topic_bytes_in_rate", 7, topic="t", aggregate="OneMinute"),
        sample("topic_bytes_in_rate", 8, topic="t", aggregate="Mean"),
        sample("consumer_records_lag", 4, topic="t", client_id="c", partition="0"),
        sample("consumer_records_lag", 5, topic="t", client_id="c", partition="1"),
        sample("consumer_bytes_rate", 6, topic="t", client_id="c"),
        sample("heap_bytes", 10, instance="a", type="used"),
        sample("heap_bytes", 99, instance="a", type="max"),
        sample("gc_time_ms_total", 1, instance="a", name="young"),
        sample("gc_time_ms_total", 2, instance="a", name="old"),
        sample("replication_max_lag", 3, instance="a"),
        sample("fetcher_bytes_rate", 9, instance="a", aggregate="Mean"),
        sample("up", 1, -10, instance="a"),
        sample("up", 0, instance="a"),
        sample("up", 1, -300, instance="b"),
        # Task 0 writes 2 records per second. Task 1 has a counter reset, so its increase is 15 over 15 seconds.
        sample("source_records_written_total", 10, -45, connector="c", task="0"),
        sample("source_records_written_total", 100, connector="c", task="0"),
        sample("source_records_written_total", 500, -15, connector="c", task="1"),
        sample("source_records_written_total", 15, connector="c", task="1"),
    ],
}

# For queries with a `tick` column, only the first tick's rows are listed, and the column is omitted.
EXPECTED = {
    "block_intervals": [
        ("R", "A", at(10), at(30)),
        ("R", "B", at(20), at(30)),
        ("R", "B", at(40), None),
    ],
    "moderation_rule_drift": [
        (0, 5, False, True, 0, 0),
        (0, 15, True, False, 1, 0),
        (0, 35, False, False, 0, 2),
    ],
    "user_history": [
        (1, 1, "first", None, 100, 120, "u"),
        (1, 2, "second", None, 120, None, None),
        (2, 1, "first", None, 100, 130, "d"),
        (3, 1, "first", None, 100, 140, "d"),
        (3, 2, "first", None, 150, None, None),
        (4, 1, "new", None, 160, None, None),
    ],
    "user_snapshot_diff": [
        (1, "changed", "first", None, "second", None),
        (2, "removed", "first", None, None, None),
        (4, "added", None, None, "new", None),
    ],
    "banned_products_current": [("a", at(3))],
    "catalog_text_search": [
        ("Po", "Pot", "Pot", 2),
        ("Po", "Pot", "Pot", 2),
        ("Pan", "Pan", "Pan", 1),
    ],
    "connector_write_rate": [("e", "c", 3, 5 / 3, 3.0)],
    "dashboard_disk_usage": [
        ("topic_size", "e", "t", 250.0),
        ("topic_size_unreplicated", "e", "t", 140.0),
        ("broker_size", "e", "a", 130.0),
        ("broker_size", "e", "b", 120.0),
    ],
    "dashboard_topic_logs": [
        ("log_size_bytes", "e", "t", "", 250.0),
        ("topic_bytes_in_rate", "e", "t", "aggregate=OneMinute,env=e,topic=t", 7.0),
    ],
    "dashboard_consumer_lag": [("e", "t", "c", "", 9.0, None, 6.0, None)],
    "dashboard_broker_resources": [
        ("e", "a", 10.0, None, 3.0, None, None, None, None, None)
    ],
    "dashboard_replication": [
        ("replication_max_lag", "env=e,instance=a", "e", "a", 3.0)
    ],
    "dashboard_service_status": [
        ("a", at(0), 0.0, "down", False),
        ("b", at(-300), 1.0, "up", True),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("worked")
    for table, rows in TABLES.items():
        deliver(base_dir / f"{table.name}.parquet", table, rows)
    return str(base_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    if "tick" in result_df.columns:
        result_df = result_df.filter(f"tick = TIMESTAMP '{at()}Z'").drop("tick")
    assert_same_rows(result_df, EXPECTED[name])


def test_series_ranking_uses_current_value_and_excludes_stale_series(spark, data_dir):
    ranked_df = QUERIES["series_ranked"](spark, data_dir).filter(
        "metric_name IN ('up', 'source_records_written_total')"
    )
    task_rows = [
        ("connector=c,env=e,task=0", 100.0, 1),
        ("connector=c,env=e,task=1", 15.0, 2),
    ]
    expected = [("env=e,instance=a", 0.0, 1), *task_rows]
    assert_same_rows(
        ranked_df.select("labels", "current_value", "series_rank"), expected
    )
