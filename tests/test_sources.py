"""Test table storage, the document reader and the Kafka adapter."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.builders import at, make_df
from tests.compare import assert_same_rows
from topicmill.session import get_shared_folder, new_work_folder
from topicmill.settings import BATCHES_PER_SNAPSHOT
from topicmill.sources import kafka
from topicmill.sources.documents import read_documents
from topicmill.sources.inputs import BLOCKED_WORD_UPDATES, CHAT_LINES
from topicmill.sources.tables import (
    MERGE_SUM,
    BatchTable,
    DailyTable,
    KeyedTable,
    VersionedTable,
    list_superseded_folders,
)

SCHEMA = "k string, n bigint"


def refuse(folder: str) -> None:
    raise ValueError(folder)


def test_batch_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "a table, really"), SCHEMA)
    assert table.read().isEmpty()
    table.append(make_df(SCHEMA, [("a", 1)]), 0)
    table.append(make_df(SCHEMA, [("retried", 1)]), 0)
    with pytest.raises(ValueError):
        table.append(make_df(SCHEMA, [("interrupted", 1)]), 1, before_commit=refuse)
    table.append_missing(make_df(SCHEMA, [("a", 9), ("b", 2)]), ["k"])
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(before=1), [("a", 1)])
    assert_same_rows(spark.read.parquet(table.path), [("a", 1, 0), ("b", 2, 1)])


def test_versioned_table_replace_preserves_previous_version_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by=["k"])
    first_version_df = table.replace(make_df(SCHEMA, [("a", 1), ("b", 1)]))
    assert_same_rows(table.replace(make_df(SCHEMA, [("007", 2)])), [("007", 2)])
    assert table.replace(make_df(SCHEMA, [])).isEmpty()
    assert first_version_df.count() == 2
    assert list_superseded_folders(spark, table.path) == [table.folder_of(0)]


def test_replace_days_overwrites_or_clears_only_partitions_in_range(spark, tmp_path):
    schema = "n int, day date"
    days = [date(2026, 3, day) for day in (1, 2, 3)]
    table = DailyTable(spark, str(tmp_path), schema, partition_by=["day"])
    table.replace_days(make_df(schema, [(1, day) for day in days]), date.min, date.max)
    table.replace_days(make_df(schema, [(2, days[0]), (2, days[1])]), days[1], days[2])
    assert_same_rows(table.read(), [(1, days[0]), (2, days[1])])


def test_keyed_table_read_skips_superseded_batches(spark, set_conf, tmp_path):
    set_conf(BATCHES_PER_SNAPSHOT.name, 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], MERGE_SUM)
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.upsert(make_df(SCHEMA, [("a", 1), ("a", 1), (None, batch_id)]), batch_id)
    assert_same_rows(table.read(), [("a", 10), (None, 10)])
    assert_same_rows(
        table.read(before=3, among=make_df("k string", [(None,)])), [(None, 3)]
    )

    superseded_folders = list_superseded_folders(spark, str(tmp_path))
    assert superseded_folders == [
        table.changes.folder_of(0),
        table.changes.folder_of(1),
    ]
    assert not any(
        folder in file
        for folder in superseded_folders
        for file in table.read().inputFiles()
    )
    assert list_superseded_folders(spark, table.changes.path) == []


def test_read_documents_reads_files_and_folders_non_recursively(
    spark, set_conf, tmp_path, caplog
):
    set_conf("spark.sql.sources.binaryFile.maxLength", 50)
    contents = {
        "shop [1]/a+b %20.gz": b"one\r\ntwo",
        "shop [1]/empty +é": b"",
        "shop [1]/k=v/too large to read": b"x" * 100,
        "shop [1]/.empty": b"",
        "shop [1]/_draft": b"x",
        "solo": b"\xff",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    documents_df = read_documents(
        spark, [str(tmp_path / name) for name in ("shop [1]", "missing", "solo")]
    )
    expected = {
        "shop [1]/a+b %20.gz": "one\r\ntwo",
        "shop [1]/empty +é": "",
        "solo": None,
    }
    expected |= {"shop [1]/_draft": "x", "shop [1]/.empty": ""}
    assert_same_rows(
        documents_df,
        [(f"file:{tmp_path / name}", text) for name, text in expected.items()],
    )
    assert "missing" in caplog.text and not any(
        "k=v" in file for file in documents_df.inputFiles()
    )


def test_kafka_url_parsing_and_column_mapping(spark):
    url = "kafka://one.invalid:9092,two.invalid:9092/a,b?kafka.security.protocol=SSL"
    connection_options = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert kafka.build_read_options(url, 5) == connection_options | read_options
    assert kafka.build_write_options(url.replace("a,b", "")) == connection_options

    connector_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = make_df(connector_schema, [(b"bad", None, "words", 2, 7, at())])
    assert_same_rows(
        kafka.from_connector_rows(records_df, BLOCKED_WORD_UPDATES.schema),
        [(7, 2, at(), "bad", None)],
    )
    with pytest.raises(ValueError):
        kafka.from_connector_rows(records_df, CHAT_LINES.schema)


def test_work_folder_uses_checkpoint_dir_which_is_required_on_cluster(spark):
    assert new_work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
