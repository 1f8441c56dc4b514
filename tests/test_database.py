"""Tests for bulk snapshots and change data capture (CDC). All user rows are synthetic."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import at, deliver, make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from topicmill.database.capture import ChangeCapture, TableReplica
from topicmill.database.snapshots import BulkSnapshot
from topicmill.database.unwrap import CdcTable, ChangeUnwrap
from topicmill.sources.inputs import TOPIC_RECORDS, USER_CHANGES
from topicmill.sources.relational import JdbcSource


def make_change_event(
    change_id: int, op: str | None, lsn: int, name: str | None = None
) -> tuple:
    before, after = (
        ((4, None, None), None)
        if op == "d"
        else (None, (4, name, None) if op else None)
    )
    return change_id, 4, op, lsn, 1, at(change_id), before, after


def follow(job_class, spark, base_dir, changes: list[tuple]):
    feed_dir = deliver(base_dir / "feed", USER_CHANGES, changes)
    job = job_class(spark, str(base_dir / "out")).take_snapshot(
        USER_CHANGES.read(spark, feed_dir)
    )
    return job.run(USER_CHANGES.read_stream(spark, feed_dir))


def test_partitioned_jdbc_read_returns_all_rows(spark, tmp_path):
    # Derby is an embedded database bundled with Spark, so no port is opened.
    url = "jdbc:derby:memory:snapshots;create=true"
    schema = "ID bigint, NAME string"
    users = [(n, [None, "", "Юля"][n % 3]) for n in range(-5, 40)] + [(None, "no id")]
    make_df(schema, users).coalesce(1).write.jdbc(url, "users")
    source = JdbcSource(url, connections=4)
    assert source.read(spark, "users").rdd.getNumPartitions() == 4

    job = BulkSnapshot(spark, str(tmp_path), source, ["users"], prefix="db-")
    assert [job.poll(), job.poll(), job.poll(2)] == [1, 2, 2]
    expected = [(poll_no, "db-users", *user) for poll_no in (1, 2) for user in users]
    assert_same_rows(job.published_rows("users", schema), expected)
    offsets_df = TOPIC_RECORDS.read(spark, str(tmp_path)).select(
        "log_partition", "log_offset"
    )
    assert offsets_df.dropna().distinct().count() == len(expected)

    predicate_df = JdbcSource(
        url, predicates={"users": ["ID < 0", "ID >= 0 OR ID IS NULL"]}
    ).read(spark, "users")
    assert (predicate_df.rdd.getNumPartitions(), predicate_df.count()) == (
        2,
        len(users),
    )


def test_poll_publishes_nothing_when_one_table_fails(spark, tmp_path):
    tables = {
        "good": spark.range(3),
        "bad": spark.range(3).selectExpr(
            "string(raise_error('connection lost')) AS id"
        ),
    }
    job = BulkSnapshot(
        spark,
        str(tmp_path),
        SimpleNamespace(read=lambda _, table: tables[table]),
        list(tables),
    )
    with pytest.raises(Exception, match="connection lost"):
        job.poll()
    assert job.records.read().isEmpty()
    tables["bad"] = spark.range(2)
    assert (job.poll(), job.records.read().count()) == (1, 5)


def test_cdc_publishes_snapshot_once_and_ignores_replays(spark, tmp_path):
    follow(
        ChangeCapture,
        spark,
        tmp_path,
        [
            make_change_event(1, "r", 10, "old"),
            make_change_event(2, "u", 9, "x"),
            make_change_event(3, "d", 20),
        ],
    )
    job = follow(
        ChangeCapture,
        spark,
        tmp_path,
        [
            make_change_event(4, None, 20),
            make_change_event(5, "d", 20),
            make_change_event(6, "u", 15, "late"),
        ],
    )
    records = collect_sorted_rows(
        job.topic.read().select("log_offset", "topic", "record_key", "payload")
    )
    assert {record[1:3] for record in records} == {("customers.users", b"4")}
    assert [
        (offset, payload and json.loads(payload)) for offset, _, _, payload in records
    ] == [
        (1, {"id": 4, "name": "old", "private_info": None, "__deleted": False}),
        (3, {"id": 4, "name": None, "private_info": None, "__deleted": True}),
        (4, None),
        (6, {"id": 4, "name": "late", "private_info": None, "__deleted": False}),
    ]
    assert tuple(job.position()) == (10, 20)


def test_replica_without_snapshot_restores_deleted_row_only_for_higher_lsn(
    spark, tmp_path
):
    follow(
        TableReplica,
        spark,
        tmp_path,
        [make_change_event(1, "c", -5, "a"), make_change_event(2, "d", 20)],
    )
    assert (
        follow(
            TableReplica,
            spark,
            tmp_path,
            [make_change_event(3, "u", 15, "b"), make_change_event(4, "c", 20, "c")],
        )
        .users()
        .isEmpty()
    )
    assert_same_rows(
        follow(
            TableReplica, spark, tmp_path, [make_change_event(5, "u", 21, "d")]
        ).users(),
        [(4, "d", None, 21)],
    )


def test_streaming_changes_before_snapshot_raises(spark, tmp_path):
    feed_dir = deliver(tmp_path / "feed", USER_CHANGES, [make_change_event(1, "c", 1)])
    with pytest.raises(StreamingQueryException, match="Take the snapshot"):
        TableReplica(spark, str(tmp_path / "out")).run(
            USER_CHANGES.read_stream(spark, feed_dir)
        )


def test_unwrap_deduplicates_multi_table_events_and_quarantines_invalid_ones(
    spark, tmp_path
):
    def encode_event(op: str, **images: dict) -> bytes:
        return json.dumps({"op": op, "source": {"lsn": 7}, **images}).encode()

    tables = [
        CdcTable(
            "stock",
            "db.stock",
            ["shop", "sku"],
            "shop string, sku int, counted date, tags array<string>",
        ),
        CdcTable("notes", "db.notes", ["id"], "id bigint"),
    ]
    key = b'{"shop": "a", "sku": 1}'
    row = {"shop": "a", "sku": 1, "counted": "2026-03-02", "tags": ["x"]}
    records = [
        ("db.stock", key, encode_event("c", after=row)),
        ("db.stock", key, encode_event("d", before={"sku": 1}, after=row)),
        ("db.stock", key, None),
        ("db.notes", b"5", encode_event("u")),
        ("db.stock", key, encode_event("t")),
        ("db.stock", key, encode_event("c", after={"sku": "one"})),
        ("db.stock", key, encode_event("c", after={"counted": "soon"})),
        ("db.stock", key, b"\xff"),
        ("db.stock", b'{"shop": "a"}', None),
        ("other", key, None),
    ]
    for _ in range(2):
        input_dir = deliver(
            tmp_path / "in",
            TOPIC_RECORDS,
            [(n, 0, at(), *record) for n, record in enumerate(records)],
        )
        job = ChangeUnwrap(spark, str(tmp_path / "out"), tables).run(
            TOPIC_RECORDS.read_stream(spark, input_dir)
        )

    assert_same_rows(
        job.rows("stock").selectExpr(
            "key.*", "lsn", "deleted", "row.sku", "row.counted", "row.tags[0]"
        ),
        [
            ("a", 1, 7, False, 1, date(2026, 3, 2), "x"),
            ("a", 1, 7, True, 1, None, None),
            ("a", 1, *[None] * 5),
        ],
    )
    assert_same_rows(
        job.rows("notes").select("key.id", "deleted", "row.id"), [(5, False, None)]
    )
    reject_reasons = [
        "unknown_operation",
        "wrong_type",
        "wrong_type",
        "undecodable",
        "unreadable_key",
    ]
    assert_same_rows(
        job.rejects.read().select("log_offset", "verdict"), enumerate(reject_reasons, 4)
    )


def test_decode_keeps_raw_payload_only_for_rejected_events(spark, tmp_path):
    event = b'{"op": "u", "before": {"id": 5, "note": "old"}, "after": {"id": 5, "note": "new"}}'
    # The second payload is deliberately truncated.
    payloads = [event, event[:-1], None]
    records_df = make_df(
        TOPIC_RECORDS,
        [(n, 0, at(), "db.notes", b"5", payload) for n, payload in enumerate(payloads)],
    )
    job = ChangeUnwrap(
        spark,
        str(tmp_path),
        [CdcTable("notes", "db.notes", ["id"], "id bigint, note string")],
    )
    assert_same_rows(
        job.decode(records_df).drop(
            "log_partition", "log_time", "topic", "record_key", "lsn"
        ),
        [
            (0, b'{"id":5,"note":"new","__deleted":false}', "valid"),
            (1, event[:-1], "undecodable"),
            (2, None, "valid"),
        ],
    )
