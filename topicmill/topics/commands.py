"""Entry points for topic jobs. Streams process the available input and stop unless `every` sets an interval."""

import json
from collections.abc import Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.sources.tables import replace_table, list_superseded_folders
from topicmill.topics.archive import RoutedArchive, UserArchive
from topicmill.topics.compaction import TARGET_FILE_BYTES, CompactedArchive
from topicmill.topics.profile import profile_schemas
from topicmill.topics.publishing import TopicPublisher, create_sink
from topicmill.topics.registry import USER
from topicmill.topics.transport import MIRRORED_TOPICS, TopicMirror, TopicScan
from topicmill.topics.validation import split_by_contract, split_by_json_schema


def scan_topics(
    spark: SparkSession,
    records: str,
    output: str,
    topics: Sequence[str] | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Consume topics from where the last scan stopped, and report on every partition."""
    return (
        TopicScan(spark, output, topics)
        .run(TOPIC_RECORDS.read_stream(spark, records, batch_limit))
        .report()
    )


def mirror(
    spark: SparkSession,
    source: Sequence[str],
    target: str,
    allow: Sequence[str] = MIRRORED_TOPICS,
    prefix: str = "",
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Copy the allowed topics from one or more sources to a target location, byte for byte."""
    streams = [
        TOPIC_RECORDS.read_stream(spark, location, batch_limit) for location in source
    ]
    TopicMirror(spark, target, allow, prefix).run(
        reduce(DataFrame.union, streams), every
    )


def publish(
    spark: SparkSession,
    source: str,
    target: str,
    state: str,
    topic: str | None = None,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Publish topic records, preserving per-key order, to kafka://host:port or to a folder that emulates a broker.

    Each record goes to its original topic unless --topic overrides it. Progress is checkpointed in the folder
    STATE, and records that arrived too late to be published in order are listed under STATE/late.
    """
    job = TopicPublisher(spark, state, create_sink(spark, target), topic)
    job.run(TOPIC_RECORDS.read_stream(spark, source, batch_limit), every)


def validate_records(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Split user and product records into valid records and rejects, and count the rejects by topic and verdict."""
    _, rejects = split_by_contract(TOPIC_RECORDS.read(spark, records), output)
    return rejects.groupBy("topic", "verdict").count()


def enforce_schemas(
    spark: SparkSession, records: str, documents: Sequence[str], output: str
) -> DataFrame:
    """Validate records against JSON Schemas, given as TOPIC=FILE, and count violations by topic, path and keyword."""
    schema_files = dict(pair.split("=", 1) for pair in documents)
    schemas_by_topic = {
        topic: json.loads(Path(file).read_bytes())
        for topic, file in schema_files.items()
    }
    _, rejects = split_by_json_schema(
        TOPIC_RECORDS.read(spark, records), schemas_by_topic, output
    )
    return (
        rejects.selectExpr("topic", "inline(violations)")
        .groupBy("topic", "path", "keyword")
        .count()
    )


def profile_topics(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Write a profile of the fields and types for each topic and schema ID, including when they were first seen."""
    return replace_table(profile_schemas(TOPIC_RECORDS.read(spark, records)), output)


def archive_users(
    spark: SparkSession,
    records: str,
    archive: str,
    topic: str = USER.topic,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Archive a topic of schema-tagged user records."""
    UserArchive(spark, archive, topic).run(
        TOPIC_RECORDS.read_stream(spark, records, batch_limit), every
    )


def archive_marketplace(
    spark: SparkSession,
    records: str,
    archive: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Archive products as JSON and search requests as plain text."""
    RoutedArchive(spark, archive).run(
        TOPIC_RECORDS.read_stream(spark, records, batch_limit), every
    )


def compact_archive(
    spark: SparkSession,
    archive: str,
    source: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the new records in a source folder (the archive itself by default) into fewer, larger files."""
    return CompactedArchive(spark, archive, target_file_bytes).compact(source)


def list_superseded(spark: SparkSession, table: str) -> None:
    """Print the superseded folders of a keyed or versioned table. Nothing is deleted."""
    for folder in list_superseded_folders(spark, table):
        print(folder)
