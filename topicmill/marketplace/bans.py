"""Product bans. Bans are keyed by product name and are not retroactive: earlier publish decisions stand.

Moderators issue commands with lists of names. Each name becomes a `(name, banned)` update, ordered
by `BAN_ORDER`, and these updates are published to the ban topic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.functions.json import json_value
from topicmill.operators.changelog import latest_per_key
from topicmill.operators.contracts import IS_VALID
from topicmill.operators.ordered import with_row_number
from topicmill.sources.inputs import BAN_COMMANDS, TOPIC_RECORDS
from topicmill.sources.tables import BatchTable
from topicmill.topics.registry import BAN

BAN_ORDER = ["issued_at", "command_id", "update_no"]
BAN_UPDATE_SCHEMA = "issued_at timestamp, command_id bigint, update_no bigint, name string, banned boolean"


def append_ban_command(
    spark: SparkSession, path: str, ban_names: Sequence[str], unban_names: Sequence[str]
) -> None:
    """Append a command, effective immediately, to the ban command table at `path`."""
    commands = BatchTable(spark, path, BAN_COMMANDS.schema)
    command_id = commands.next_batch()
    command = (command_id, datetime.now(UTC), list(ban_names), list(unban_names))
    commands.append(spark.createDataFrame([command], BAN_COMMANDS.schema), command_id)


def commands_to_updates(commands: DataFrame) -> DataFrame:
    """Explode commands into one update per name. Bans come first, so a name in both lists ends up unbanned."""

    def build_updates_expr(names_col: str, banned: bool) -> str:
        return f"transform(array_compact(coalesce({names_col}, array())), name -> (name, {banned} AS banned))"

    updates_expr = f"concat({build_updates_expr('ban_names', True)}, {build_updates_expr('unban_names', False)})"
    return commands.selectExpr(
        "command_id", "issued_at", f"posexplode({updates_expr}) AS (place, entry)"
    ).selectExpr(
        "command_id",
        "place + 1 AS update_no",
        "issued_at",
        "entry.name",
        "entry.banned",
    )


def topic_records_to_updates(records: DataFrame) -> DataFrame:
    """Convert valid ban topic records to updates, sequenced by log position. A tombstone (null payload) lifts a ban."""
    keyed_records = (
        BAN.own_records(records).filter("is_valid_utf8(string(record_key))").distinct()
    )
    return (
        BAN.decode(keyed_records)
        .filter(f"{IS_VALID} OR payload IS NULL")
        .selectExpr(
            "log_time",
            "log_partition",
            "log_offset",
            "string(record_key)",
            "coalesce(value, false)",
        )
        .toDF(*BAN_ORDER, "name", "banned")
    )


@dataclass(frozen=True)
class BanHistory:
    """A job's source of ban updates: a command table or, if `is_topic` is set, topic records."""

    location: str
    is_topic: bool = False

    def updates(self, spark: SparkSession) -> DataFrame:
        """Read all currently available updates."""
        return self.decode(
            (TOPIC_RECORDS if self.is_topic else BAN_COMMANDS).read(
                spark, self.location
            )
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the commands or records as a stream, from the beginning."""
        return (TOPIC_RECORDS if self.is_topic else BAN_COMMANDS).read_stream(
            spark, self.location
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode a batch of commands or records into updates."""
        updates = (
            topic_records_to_updates(df) if self.is_topic else commands_to_updates(df)
        )
        return updates.to(StructType.fromDDL(BAN_UPDATE_SCHEMA))


def get_active_bans(updates: DataFrame) -> DataFrame:
    """Return the latest update for each currently banned name."""
    return latest_per_key(updates, ["name"], BAN_ORDER).filter("banned")


class BanTopic:
    """A file-backed ban topic. Each record also references the command that produced it."""

    def __init__(self, spark: SparkSession, path: str):
        self.records = BatchTable(
            spark, path, f"{TOPIC_RECORDS.schema}, command_id bigint, update_no int"
        )

    def publish(self, commands: DataFrame) -> None:
        """Append the updates that are not yet in the topic, assigning offsets in `BAN_ORDER`."""
        existing = self.records.read()
        new_updates = commands_to_updates(commands).join(
            existing, ["command_id", "update_no"], "left_anti"
        )
        numbered = with_row_number(
            new_updates.withColumn("log_partition", F.lit(0)),
            ["log_partition"],
            BAN_ORDER,
            "number",
        )
        last_offset = existing.selectExpr("coalesce(max(log_offset), -1)").scalar()
        records = numbered.select(
            "*",
            (last_offset + F.col("number")).alias("log_offset"),
            F.col("issued_at").alias("log_time"),
            *BAN.record_columns(json_value(F.col("banned")), key="name"),
        )
        self.records.append(records, self.records.next_batch())

    def changelog(self) -> DataFrame:
        """Read and decode the published updates."""
        return BAN.values(self.records.read()).selectExpr(
            "command_id",
            "update_no",
            "log_time AS issued_at",
            "string(record_key) AS product_name",
            "value AS banned",
        )
