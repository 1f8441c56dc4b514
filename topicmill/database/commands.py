"""CLI entry points for the database jobs. Streams process available input and stop unless `every` sets an interval."""

import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from topicmill.database import capture, changes, snapshots, unwrap
from topicmill.sources.inputs import TOPIC_RECORDS, USER_CHANGES
from topicmill.sources.relational import CatalogSource, JdbcSource
from topicmill.sources.tables import replace_table


def poll_tables(
    spark: SparkSession,
    source: str,
    allow: Sequence[str],
    output: str,
    prefix: str = snapshots.DEFAULT_TOPIC_PREFIX,
    split_by: Sequence[str] = (),
    poll_no: int | None = None,
) -> None:
    """Publish a full snapshot of each allowlisted table.

    The source is a JDBC URL or a database in Spark's catalog. --split-by takes TABLE=COLUMN pairs that set
    the integer partition column for parallel JDBC reads (default: the table's first integer column).
    Schedulers should pass --poll-no to make retries idempotent.
    """
    split_columns = dict(pair.split("=", 1) for pair in split_by)
    table_source = (
        JdbcSource(source, split_columns)
        if source.startswith("jdbc:")
        else CatalogSource(source)
    )
    snapshots.BulkSnapshot(spark, output, table_source, allow, prefix).poll(poll_no)


def capture_changes(
    spark: SparkSession,
    feed: str,
    output: str,
    topic_prefix: str = capture.DEFAULT_TOPIC_PREFIX,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Publish the initial snapshot of the users table, then stream its changes as flattened records."""
    job = capture.ChangeCapture(spark, output, topic_prefix).take_snapshot(
        USER_CHANGES.read(spark, feed)
    )
    job.run(USER_CHANGES.read_stream(spark, feed, batch_limit), every)


def unwrap_changes(
    spark: SparkSession,
    records: str,
    tables: str,
    output: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Flatten JSON change events from the topics of the configured tables.

    --tables is a JSON file with a list such as
    [{"name": "users", "topic": "db.users", "key": ["id"], "row_type": "id bigint, name string"}].
    """
    cdc_tables = [
        unwrap.CdcTable(**config) for config in json.loads(Path(tables).read_bytes())
    ]
    unwrap.ChangeUnwrap(spark, output, cdc_tables).run(
        TOPIC_RECORDS.read_stream(spark, records, batch_limit), every
    )


def replicate_users(
    spark: SparkSession,
    feed: str,
    table: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Maintain a replica of the users table from its change feed."""
    job = capture.TableReplica(spark, table).take_snapshot(
        USER_CHANGES.read(spark, feed)
    )
    job.run(USER_CHANGES.read_stream(spark, feed, batch_limit), every)


def write_user_history(spark: SparkSession, feed: str, output: str) -> None:
    """Overwrite the output table with the version history of every user row."""
    replace_table(changes.build_version_history(USER_CHANGES.read(spark, feed)), output)
