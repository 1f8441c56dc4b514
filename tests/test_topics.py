"""Test topic scanning, mirroring, archiving and compaction. Malformed payloads are synthetic."""

import json
import os
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import at, deliver, product, make_tagged_payload
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows
from topicmill.sources.filesystem import Location
from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.topics.archive import RoutedArchive, UserArchive
from topicmill.topics.compaction import CompactedArchive
from topicmill.topics.transport import TopicMirror, TopicScan


def make_record(offset: int, topic: str, payload: bytes | None) -> tuple:
    return offset, 0, at(offset), topic, None, payload


def test_scan_resumes_and_distinguishes_redeliveries_from_new_records(spark, tmp_path):
    first_batch = [
        make_record(5, "a", b"xx"),
        make_record(5, "a", b"xx"),
        make_record(9, "a", None),
        make_record(1, "ignored", b""),
    ]
    second_batch = [
        make_record(9, "a", None),
        make_record(2, "a", b"y"),
        make_record(5, "A", b"z"),
    ]
    for records in (first_batch, second_batch, [make_record(5, "A", b"z")]):
        stream_df = TOPIC_RECORDS.read_stream(
            spark, deliver(tmp_path / "inbox", TOPIC_RECORDS, records)
        )
        scan = TopicScan(spark, str(tmp_path / "scan"), ["a", "A"]).run(stream_df)
    assert_same_rows(
        scan.report(),
        [("a", 0, 3, 2, 1, 3, 2, 9, at(9)), ("A", 0, 1, 1, 0, 1, 5, 5, at(5))],
    )


def test_new_file_with_old_modification_time_is_read(spark, tmp_path):
    for offset in (0, 1):
        input_dir = deliver(
            tmp_path / "inbox", TOPIC_RECORDS, [make_record(offset, "a", None)]
        )
        if offset:
            os.utime(tmp_path / "inbox" / "part-1.parquet", (1e9, 1e9))
        mirror = TopicMirror(spark, str(tmp_path / "mirror"), ["a"]).run(
            TOPIC_RECORDS.read_stream(spark, input_dir)
        )
    assert mirror.target.read().count() == 2


def test_mirror_changes_only_topic_prefix(spark, tmp_path, odd_data):
    mirror = TopicMirror(spark, str(tmp_path), ["metrics"], "site1.").run(
        TOPIC_RECORDS.stream(spark, odd_data)
    )
    source_df = (
        TOPIC_RECORDS.load(spark, odd_data).filter("topic = 'metrics'").distinct()
    )
    assert_same_rows(
        mirror.target.read(), source_df.withColumn("topic", F.lit("site1.metrics"))
    )


def test_archive_stores_products_as_json_requests_as_text_and_rejects_as_raw_bytes(
    spark, tmp_path
):
    product_json = product("Lamp", specifications={"watts": "40"})
    records = [
        make_record(1, "public-product", make_tagged_payload(2, product_json)),
        make_record(2, "client-request", make_tagged_payload(4, json.dumps('"Чай"'))),
        make_record(3, "client-request", b"\xff"),
        make_record(4, "metrics", b"\xff"),
    ]
    stream_df = TOPIC_RECORDS.read_stream(
        spark, deliver(tmp_path / "inbox", TOPIC_RECORDS, records)
    )
    archive = RoutedArchive(spark, str(tmp_path / "archive")).run(stream_df)

    def read_archived_text(table_name: str) -> str:
        return "".join(
            file.read_text(encoding="utf-8")
            for file in (tmp_path / "archive" / table_name).rglob("part-*")
        )

    assert json.loads(read_archived_text("products")) == {
        "log_partition": 0,
        "log_offset": 1,
        "product": json.loads(product_json),
    }
    assert read_archived_text("requests") == '0\t2\t"Чай"\n'
    assert_same_rows(archive.rejects.read(), [(*records[2], "undecodable")])


def test_compaction_preserves_all_records_and_is_idempotent(spark, tmp_path, odd_data):
    records_df = TOPIC_RECORDS.load(spark, odd_data).distinct()
    records_df.repartition(6).write.parquet(str(tmp_path / "fragments"))
    archive = CompactedArchive(spark, str(tmp_path / "archive"))
    report_df = archive.compact(str(tmp_path / "fragments"))
    expected = connect_duckdb(odd_data).sql(
        """SELECT topic, time::DATE, count(*), coalesce(sum(octet_length(payload)), 0), min(time), max(time), 1
           FROM (SELECT DISTINCT *, log_time AT TIME ZONE 'UTC' AS time FROM topic_records) GROUP BY 1, 2"""
    )
    assert_same_rows(report_df.drop("files_before"), expected.fetchall())
    assert report_df.agg(F.max("files_before")).first()[0] > 1
    archive.compact()
    archive.compact(str(tmp_path / "fragments"))
    assert archive.generations().batches() == [0]
    assert_same_rows(archive.records(), records_df)


def test_compaction_splits_large_partition_and_never_commits_invalid_rewrite(
    spark, tmp_path, monkeypatch
):
    for file_index in range(10):
        records = [
            make_record(file_index * 100 + n, "a", Random(n).randbytes(80))
            for n in range(100)
        ]
        input_dir = deliver(tmp_path / "fragments", TOPIC_RECORDS, records)
    archive = CompactedArchive(
        spark, str(tmp_path / "archive"), target_file_bytes=25_000
    )
    assert collect_sorted_rows(
        archive.compact(input_dir).select("record_count", "files_before", "files_after")
    ) == [(1000, 10, 4)]

    deliver(tmp_path / "fragments", TOPIC_RECORDS, [make_record(1000, "a", None)])
    monkeypatch.setattr(
        archive,
        "_in_target_files",
        lambda records, inventory: records.filter("log_offset > 0"),
    )
    with pytest.raises(RuntimeError, match="changed the records of a on 2026-03-02"):
        archive.compact(input_dir)
    assert archive.records().count() == 1000


def test_in_place_compaction_tolerates_failed_commit_and_resumed_stream(
    spark, tmp_path, monkeypatch
):
    target_dir = str(tmp_path / "mirror/records")
    expected_records = []

    def mirror_and_verify(*records: tuple) -> None:
        expected_records.extend(records)
        stream_df = TOPIC_RECORDS.read_stream(
            spark, deliver(tmp_path / "inbox", TOPIC_RECORDS, records)
        )
        job = TopicMirror(spark, str(tmp_path / "mirror"), ["007", "b"]).run(stream_df)
        assert_same_rows(job.target.read(), expected_records)
        assert_same_rows(TOPIC_RECORDS.read(spark, target_dir), expected_records)

    mirror_and_verify(make_record(0, "007", b"x"), make_record(0, "b", b"y"))
    mirror_and_verify(make_record(1, "007", None))
    archive = CompactedArchive(spark, target_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "rename_to", lambda folder, path: 1 / 0)
        archive.compact()
    assert_same_rows(TOPIC_RECORDS.read(spark, target_dir), expected_records)

    archive.compact()
    mirror_and_verify(make_record(1, "b", b"z"))
    report_df = archive.compact().select(
        "topic", "record_count", "files_before", "files_after"
    )
    assert_same_rows(report_df, [("007", 2, 2, 1), ("b", 2, 2, 1)])
    assert [
        folder.name
        for folder in tmp_path.glob("mirror/records/_compacted/batch=1/topic=*")
    ] == ["topic=b"]
    assert_same_rows(TOPIC_RECORDS.read(spark, target_dir), expected_records)
    assert all(
        "/_compacted/" in file
        for file in TOPIC_RECORDS.read(spark, target_dir).inputFiles()
    )


def test_compaction_preserves_archive_schema(spark, tmp_path, odd_data):
    users_table = (
        UserArchive(spark, str(tmp_path))
        .run(TOPIC_RECORDS.stream(spark, odd_data))
        .users
    )
    archive = CompactedArchive(spark, users_table.path)
    assert "topic" not in archive.compact().columns
    assert archive.records().dtypes == users_table.read().dtypes
    assert_same_rows(archive.records(), users_table.read())
    with pytest.raises(ValueError, match="log_time"):
        archive.compact(f"{odd_data}/chat_lines.parquet")
