"""Ban filtering: a product is published only if its name is not banned at load time."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.time import utc_date
from topicmill.marketplace.bans import (
    BAN_ORDER,
    BAN_UPDATE_SCHEMA,
    BanHistory,
    get_active_bans,
)
from topicmill.marketplace.products import (
    FILE_POSITION,
    REJECTED_FILE_SCHEMA,
    decode_files,
    to_product_records,
    with_log_partition,
)
from topicmill.operators.changelog import asof_join
from topicmill.operators.contracts import IS_INVALID
from topicmill.operators.joins import semi_join_on_keys
from topicmill.session import cached, materialize
from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.sources.tables import BatchTable, VersionedTable
from topicmill.streaming.history import RuleHistory
from topicmill.streaming.jobs import StreamJob

REMOVED_FILE_SCHEMA = f"{REJECTED_FILE_SCHEMA}, stage string"

IS_PUBLISHED = "stage = 'published'"


def with_stage(files: DataFrame, ban_updates: DataFrame) -> DataFrame:
    """Add a `stage` column to decoded files: unusable (invalid), withheld (banned) or published.

    `files` must have `file_id`, `loaded_at`, `verdict` and `name`. It is read twice, so materialize or cache it.
    """
    with_ban = asof_join(
        files,
        ban_updates,
        on=["name"],
        event_order=["loaded_at", "file_id"],
        update_order=BAN_ORDER,
        into="ban",
    )
    stage_expr = f"CASE WHEN {IS_INVALID} THEN 'unusable' WHEN ban.banned THEN 'withheld' ELSE 'published' END"
    return with_ban.selectExpr(*files.columns, f"{stage_expr} AS stage")


def screen_files(files: DataFrame, ban_updates: DataFrame) -> DataFrame:
    """Return the `stage`, `name` and `product_id` of each file. The raw documents are parsed once, then dropped."""
    decoded = decode_files(files).select(
        "file_id", "loaded_at", "verdict", "value.name", "value.product_id"
    )
    return with_stage(materialize(decoded), ban_updates)


class BanAwareJob(StreamJob):
    """Base class for streaming jobs on product files. Each micro-batch first ingests any new ban updates."""

    def __init__(self, spark: SparkSession, output_dir: str, bans: BanHistory):
        super().__init__(spark, output_dir)
        self.bans = bans
        self._history = RuleHistory(
            spark, f"{output_dir}/_bans", BAN_UPDATE_SCHEMA, "name", BAN_ORDER
        )

    @contextmanager
    def staged(self, files: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Update the ban history and yield the result of `with_stage` for one micro-batch."""
        self._history.catch_up(
            self.bans.stream(self.spark), self.bans.decode
        ).awaitTermination()
        with cached(files):
            updates = self._history.for_events(files, "loaded_at", batch_id)
            yield with_stage(files, semi_join_on_keys(updates, files, ["name"]))


class BanFilter(BanAwareJob):
    """Publishes a stream of product files to a topic and quarantines removed files with the removal reason."""

    def __init__(self, spark: SparkSession, output_dir: str, bans: BanHistory):
        super().__init__(spark, output_dir, bans)
        self.published = BatchTable(
            spark, f"{output_dir}/published", TOPIC_RECORDS.schema
        )
        self.removed = BatchTable(
            spark, f"{output_dir}/removed", f"{REMOVED_FILE_SCHEMA}, log_partition int"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Quarantine the batch's invalid and banned files, and publish exactly the remaining ones."""
        batch = with_log_partition(batch)
        decoded = decode_files(batch).select(*batch.columns, "verdict", "value.name")
        with self.staged(decoded, batch_id) as staged, cached(staged) as files:
            accepted = self.removed.take_out(
                files, f"NOT {IS_PUBLISHED}", FILE_POSITION, batch_id
            )
            self.published.append(to_product_records(accepted), batch_id)


def find_banned_but_listed(screened: DataFrame, ban_updates: DataFrame) -> DataFrame:
    """Return the currently banned names that were published while no ban was active."""
    listed = (
        screened.filter(IS_PUBLISHED)
        .groupBy("name")
        .agg(
            F.count("*").alias("listed_count"),
            F.max("loaded_at").alias("last_published"),
        )
    )
    return (
        get_active_bans(ban_updates)
        .selectExpr("name", "command_id", "issued_at AS banned_at")
        .join(listed, "name")
    )


def audit_stages(
    files: DataFrame, ban_updates: DataFrame, removed_path: str
) -> DataFrame:
    """Return daily file counts per stage, and write the removed files with their stage to `removed_path`."""
    screened = materialize(
        screen_files(files, ban_updates).withColumn("load_day", utc_date("loaded_at"))
    )
    removed = screened.filter(f"NOT {IS_PUBLISHED}").select(
        "file_id", "verdict", "stage"
    )
    VersionedTable(files.sparkSession, removed_path, REMOVED_FILE_SCHEMA).replace(
        files.join(removed, "file_id")
    )

    stage_counts = [
        F.count_if(F.col("stage") == stage).alias(stage)
        for stage in ("unusable", "withheld", "published")
    ]
    daily_counts = screened.groupBy("load_day").agg(
        F.count("*").alias("received"), *stage_counts
    )
    first_published = (
        screened.filter(IS_PUBLISHED)
        .groupBy("name")
        .agg(F.min("load_day").alias("load_day"))
    )
    new_name_counts = first_published.groupBy("load_day").agg(
        F.count("*").alias("new_names")
    )
    return daily_counts.join(new_name_counts, "load_day", "left").fillna(
        {"new_names": 0}
    )
