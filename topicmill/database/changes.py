"""Batch transformations over the full change data capture (CDC) feed of the `users` table.

`op` is `r` for a row of the initial snapshot, `c`, `u` or `d` for an insert, update or delete, and null
for the tombstone that follows a delete. `lsn` is the log sequence number (LSN) in the source database.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.changelog import earliest_per_key
from topicmill.operators.ordered import with_next, with_running_sum
from topicmill.session import materialize

IS_SNAPSHOT = "op = 'r' AND lsn IS NOT NULL"
VALUE_COLUMNS = ["name", "private_info"]


def get_snapshot_lsn(feed: DataFrame) -> int | None:
    """Return the LSN up to which the snapshot includes all changes, or None if there is no snapshot."""
    return feed.filter(IS_SNAPSHOT).agg(F.max("lsn")).first()[0]


def is_change_after(snapshot_lsn: int | None) -> str:
    """Return a SQL predicate matching changes and tombstones not included in the snapshot at `snapshot_lsn`."""
    return f"(op IN ('c', 'u', 'd') OR op IS NULL) AND lsn {'IS NOT NULL' if snapshot_lsn is None else f'> {snapshot_lsn}'}"


def deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Keep the earliest event per user and LSN. Tombstones share their delete's LSN, so they are keyed separately."""
    flagged = feed.withColumn("tombstone", F.isnull("op"))
    return earliest_per_key(flagged, ["user_id", "lsn", "tombstone"], ["change_id"])


def get_effective_events(feed: DataFrame, snapshot_lsn: int | None) -> DataFrame:
    """Return the deduplicated snapshot rows and later inserts, updates and deletes, with their after-images."""
    events = feed.filter(
        f"op IS NOT NULL AND ({IS_SNAPSHOT} OR {is_change_after(snapshot_lsn)})"
    )
    after_columns = [f"after_row.{column}" for column in VALUE_COLUMNS]
    return deduplicate_changes(
        events.select("change_id", "user_id", "lsn", "op", *after_columns)
    ).drop("change_id", "tombstone")


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each row version with its valid LSN range and the operation that ended it."""
    events = materialize(get_effective_events(feed, get_snapshot_lsn(feed)))
    versioned = with_running_sum(
        events, ["user_id"], ["lsn"], F.expr("int(op != 'd')"), "version_no"
    )
    return (
        with_next(versioned, ["user_id"], ["lsn"], F.struct("lsn", "op"), "successor")
        .filter("op != 'd'")
        .selectExpr(
            "user_id",
            "int(version_no) AS version_no",
            *VALUE_COLUMNS,
            "lsn AS from_lsn",
            "successor.lsn AS until_lsn",
            "successor.op AS ended_by",
        )
    )


def diff_against_snapshot(feed: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed since the snapshot. Reverted changes are excluded."""
    row_struct = f"struct({', '.join(VALUE_COLUMNS)})"
    old_and_new = (
        get_effective_events(feed, get_snapshot_lsn(feed))
        .groupBy("user_id")
        .agg(
            F.expr(f"max_by({row_struct}, lsn) FILTER (WHERE op = 'r') AS old"),
            F.expr(f"max_by(if(op = 'd', NULL, {row_struct}), lsn) AS new"),
        )
    )
    return old_and_new.filter("old IS DISTINCT FROM new").selectExpr(
        "user_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS difference",
        *[
            f"{side}.{column} AS {side}_{column}"
            for side in ("old", "new")
            for column in VALUE_COLUMNS
        ],
    )
