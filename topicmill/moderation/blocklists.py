"""Block list processing. Each update replaces a recipient's entire list of blocked senders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.changelog import asof_join, latest_per_key
from topicmill.operators.contracts import IS_VALID, JSON_NULL, Contract, decode_json
from topicmill.operators.ordered import with_next, with_previous
from topicmill.session import materialize
from topicmill.sources.inputs import BLOCK_LIST_UPDATES, LOG_COLUMNS, LOG_ORDER
from topicmill.sources.tables import BatchTable, KeyedTable, merge_latest_by
from topicmill.streaming.jobs import TopicJob

BLOCK_LIST_CONTRACT = Contract("array<string>", null_elements=False)
BLOCK_LIST_SCHEMA = f"recipient string, {LOG_COLUMNS}, senders array<string>"


def decode_block_lists(updates: DataFrame, strict: bool = False) -> DataFrame:
    """Decode updates, adding `status` (list, delete or malformed) and, for lists, the distinct `senders`.

    JSON null is treated as an empty list. With `strict`, a malformed list fails the job with its partition and offset.
    """
    raise_error_sql = """raise_error(format_string(
        'Malformed block list at partition %d, offset %d', log_partition, log_offset))"""
    status_sql = f"""CASE WHEN payload IS NULL THEN 'delete'
                      WHEN {IS_VALID} OR verdict = '{JSON_NULL}' THEN 'list'
                      ELSE {raise_error_sql if strict else "'malformed'"} END"""
    return (
        decode_json(updates, "payload", BLOCK_LIST_CONTRACT)
        .withColumn("status", F.expr(status_sql))
        .withColumn(
            "senders",
            F.expr(
                "if(status = 'list', coalesce(array_distinct(value), array()), NULL)"
            ),
        )
        .drop("verdict", "value")
    )


def usable_lists(updates: DataFrame) -> DataFrame:
    """Return the valid, deduplicated updates with their `senders`. A delete becomes an empty list."""
    return _filter_valid_updates(decode_block_lists(updates.distinct()))


def malformed_lists(updates: DataFrame) -> DataFrame:
    """Return the deduplicated raw updates that fail to decode."""
    return (
        decode_block_lists(updates)
        .filter("status = 'malformed'")
        .select(*updates.columns)
        .distinct()
    )


def _filter_valid_updates(decoded: DataFrame) -> DataFrame:
    return decoded.filter("status != 'malformed' AND recipient IS NOT NULL").selectExpr(
        "recipient", *LOG_ORDER, "coalesce(senders, array()) AS senders"
    )


def with_effective_block_list(
    records: DataFrame, block_lists: DataFrame, drop_copies: bool = False
) -> DataFrame:
    """Add `block_list`: the recipient's latest valid update as of the record's `log_time` (inclusive)."""
    order_kwargs = {"event_order": LOG_ORDER, "update_order": LOG_ORDER}
    return asof_join(
        records,
        block_lists,
        on=["recipient"],
        **order_kwargs,
        into="block_list",
        drop_copies=drop_copies,
    )


def get_current_blocks(block_lists: DataFrame) -> DataFrame:
    """Return one row per blocked sender in each recipient's latest block list."""
    return _explode_blocked_senders(
        latest_per_key(block_lists, ["recipient"], LOG_ORDER)
    )


def _explode_blocked_senders(block_lists: DataFrame) -> DataFrame:
    return block_lists.selectExpr(
        "recipient", "explode(senders) AS blocked_sender", "log_time AS updated_at"
    )


def compute_block_periods(block_lists: DataFrame) -> DataFrame:
    """Return the maximal intervals during which each recipient blocked each sender. The end is exclusive.

    Only the senders that an update adds or removes are exploded, so the row count scales with the
    number of changes, even when a long list is resent repeatedly with small edits.
    """
    versions = latest_per_key(block_lists, ["recipient", "log_time"], LOG_ORDER).select(
        "recipient", "log_time", "senders"
    )
    changes = with_previous(
        versions, ["recipient"], ["log_time"], F.col("senders"), "earlier"
    ).selectExpr(
        "recipient",
        "log_time",
        """inline(concat(
               transform(array_except(senders, coalesce(earlier, array())), name -> (name, true AS added)),
               transform(array_except(coalesce(earlier, array()), senders), name -> (name, false AS added))
           )) AS (blocked_sender, added)""",
    )
    key_cols = ["recipient", "blocked_sender"]
    return (
        with_next(
            materialize(changes),
            key_cols,
            ["log_time"],
            F.col("log_time"),
            "blocked_until",
        )
        .filter("added")
        .selectExpr(*key_cols, "log_time AS blocked_from", "blocked_until")
    )


def get_block_list_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each recipient's latest block list.

    Empty lists are kept as tombstones, so a late-arriving older update cannot restore a cleared list.
    """
    return KeyedTable(
        spark, path, BLOCK_LIST_SCHEMA, ["recipient"], merge_latest_by(*LOG_ORDER)
    )


class CurrentBlockLists(TopicJob):
    """Maintains each recipient's current block list from a stream of possibly out-of-order updates."""

    def __init__(self, spark: SparkSession, output_dir: str, strict: bool = False):
        super().__init__(spark, output_dir)
        self.strict = strict
        self.lists = get_block_list_table(spark, f"{output_dir}/lists")
        self.rejects = BatchTable(
            spark, f"{output_dir}/rejects", BLOCK_LIST_UPDATES.schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Add a constant `topic` column with the name of the source topic."""
        return stream.withColumn("topic", F.lit(BLOCK_LIST_UPDATES.name))

    def decode(self, records: DataFrame) -> DataFrame:
        """Add `status` and `senders` to each update."""
        return decode_block_lists(records, self.strict)

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Upsert lists and deletes, and quarantine malformed updates."""
        self.lists.upsert(_filter_valid_updates(records), batch_id)
        self.rejects.append(records.filter("status = 'malformed'"), batch_id)

    def blocks(self) -> DataFrame:
        """Return the current (recipient, blocked sender) pairs with each list's last update time."""
        return _explode_blocked_senders(self.lists.read())
