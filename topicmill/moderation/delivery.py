"""Message screening, and the streaming and batch jobs that deliver the results.

Rules are never retroactive: each message is checked against the block list and words in effect when it was sent.
"""

from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.json import expand_json_fields
from topicmill.functions.time import utc_date
from topicmill.moderation.blocklists import (
    BLOCK_LIST_SCHEMA,
    get_block_list_table,
    malformed_lists,
    usable_lists,
    with_effective_block_list,
)
from topicmill.moderation.messages import (
    IS_READABLE,
    MESSAGE_CONTRACT,
    MESSAGE_TOPIC_SCHEMA,
    decode_messages,
    encode_messages,
)
from topicmill.moderation.words import (
    DEFAULT_MASK,
    backdate_rules,
    mask_message,
    with_blocked_word_hits,
    get_word_table,
)
from topicmill.operators.joins import semi_join_on_keys
from topicmill.session import cached
from topicmill.sources.inputs import (
    BLOCK_LIST_UPDATES,
    BLOCKED_WORD_UPDATES,
    DIRECT_MESSAGES,
    LOG_COLUMNS,
    LOG_ORDER,
    POSITION_COLUMNS,
    Input,
)
from topicmill.sources.tables import BatchTable, DailyTable, VersionedTable
from topicmill.streaming.history import RuleHistory
from topicmill.streaming.jobs import TopicJob

TOPICS = (DIRECT_MESSAGES, BLOCK_LIST_UPDATES, BLOCKED_WORD_UPDATES)

# Possible values of `stage`, the last pipeline stage that a record reaches.
STAGES = ("unreadable", "blocked", "delivered")
IS_DELIVERED = "stage = 'delivered'"
IS_BLOCKED = "stage = 'blocked'"
IS_MESSAGE = "stage != 'unreadable'"


def screen_messages(
    records: DataFrame, block_lists: DataFrame, drop_copies: bool = False
) -> DataFrame:
    """Decode message records and add their `stage`: unreadable, blocked or delivered.

    `block_lists` holds valid block list updates. The join key is the raw record key, so each payload
    is parsed once, after the last shuffle. Set `drop_copies` to deduplicate redelivered records.
    """
    stage_sql = f"""CASE WHEN NOT {IS_READABLE} THEN 'unreadable'
                     WHEN array_contains(block_list.senders, from_user) THEN 'blocked'
                     ELSE 'delivered' END"""
    return decode_messages(
        with_effective_block_list(records, block_lists, drop_copies)
    ).withColumn("stage", F.expr(stage_sql))


def screen_history(records: DataFrame, list_updates: DataFrame) -> DataFrame:
    """Run `screen_messages` on the raw topics, dropping redelivered records and malformed block lists."""
    return screen_messages(records, usable_lists(list_updates), drop_copies=True)


class _DeliveryWriter(TopicJob):
    """Writes delivered messages to a topic and stores removed records with the stage that removed them."""

    def __init__(self, spark: SparkSession, output_dir: str, mask: str):
        super().__init__(spark, output_dir)
        self.mask = mask
        self.delivered = BatchTable(
            spark, f"{output_dir}/delivered", MESSAGE_TOPIC_SCHEMA
        )
        self.removed = BatchTable(
            spark, f"{output_dir}/removed", f"{DIRECT_MESSAGES.schema}, stage string"
        )
        self.malformed_lists = BatchTable(
            spark, f"{output_dir}/malformed_lists", BLOCK_LIST_UPDATES.schema
        )

    def deliver(
        self,
        records: DataFrame,
        block_lists: DataFrame,
        word_updates: DataFrame,
        batch_id: int,
    ) -> None:
        """Moderate one batch using the given rules. Every record not committed to `removed` is delivered."""
        with cached(
            screen_messages(records, block_lists).drop("block_list")
        ) as screened:
            deliverable = with_blocked_word_hits(
                self.removed.take_out(
                    screened, f"NOT {IS_DELIVERED}", POSITION_COLUMNS, batch_id
                ),
                word_updates,
            )
            self.delivered.append(
                encode_messages(
                    deliverable.withColumn("message", mask_message(self.mask))
                ),
                batch_id,
            )

    def messages(self) -> DataFrame:
        """Read and decode the messages in the delivered topic."""
        payload_fields = expand_json_fields(
            F.expr("string(payload)"), MESSAGE_CONTRACT.shape
        )
        records = self.delivered.read().select(
            *POSITION_COLUMNS, "record_key", payload_fields
        )
        return records.selectExpr(
            *POSITION_COLUMNS,
            "string(record_key) AS recipient",
            "fromUser AS from_user",
            "message",
        )


def union_topic_streams(*streams: DataFrame) -> DataFrame:
    """Union the message, block list and optional word streams (in that order), tagging each row with its `topic`."""
    tagged_streams = [
        stream.withColumn("topic", F.lit(topic.name))
        for stream, topic in zip(streams, TOPICS)
    ]
    return reduce(DataFrame.union, tagged_streams)


def _records_of(topic: Input, records: DataFrame) -> DataFrame:
    topic_records = records.filter(F.col("topic") == topic.name).select(
        *DIRECT_MESSAGES.columns
    )
    return topic_records.toDF(*topic.columns)


class ModerationStream(_DeliveryWriter):
    """Moderates the message stream using the rules in effect when each message was sent.

    `block_lists` and `words` are the locations of the two rule changelogs. Each batch first ingests any
    updates received since the previous batch, so rule changes are picked up while the job runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        block_lists: str,
        words: str,
        mask: str = DEFAULT_MASK,
    ):
        super().__init__(spark, output_dir, mask)
        self.block_lists = block_lists
        self.words = words
        self._lists = RuleHistory(
            spark, f"{output_dir}/_lists", BLOCK_LIST_SCHEMA, "recipient", LOG_ORDER
        )
        self._words = RuleHistory(
            spark,
            f"{output_dir}/_words",
            BLOCKED_WORD_UPDATES.schema,
            "word",
            LOG_ORDER,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union block list updates into the stream, so each is checked for quarantine only once."""
        return union_topic_streams(
            stream, BLOCK_LIST_UPDATES.read_stream(self.spark, self.block_lists)
        )

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Refresh the rule histories, deliver the messages and quarantine malformed block lists."""
        messages = _records_of(DIRECT_MESSAGES, records)
        catch_up_queries = [
            self._lists.catch_up(
                BLOCK_LIST_UPDATES.read_stream(self.spark, self.block_lists),
                usable_lists,
            ),
            self._words.catch_up(
                BLOCKED_WORD_UPDATES.read_stream(self.spark, self.words),
                lambda updates: updates,
            ),
        ]
        for query in catch_up_queries:
            query.awaitTermination()
        list_rules, word_rules = (
            history.for_events(messages, "log_time", batch_id)
            for history in (self._lists, self._words)
        )
        self.deliver(
            messages,
            semi_join_on_keys(list_rules, messages, ["recipient"]),
            word_rules,
            batch_id,
        )
        self.malformed_lists.append(
            malformed_lists(_records_of(BLOCK_LIST_UPDATES, records)), batch_id
        )


class ArrivalOrderModeration(_DeliveryWriter):
    """Moderates with minimal latency using the rules received so far. Stores only current rules, not history.

    Rules from earlier batches apply to every message in a batch; rules in the same batch apply from their
    `log_time` onward. Deliveries are never retracted. The input stream must come from `union_topic_streams`.
    """

    def __init__(self, spark: SparkSession, output_dir: str, mask: str = DEFAULT_MASK):
        super().__init__(spark, output_dir, mask)
        self.lists = get_block_list_table(spark, f"{output_dir}/lists")
        self.words = get_word_table(spark, f"{output_dir}/words")

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Deliver the messages, then upsert the batch's rule updates into the current rule tables."""
        messages = _records_of(DIRECT_MESSAGES, records)
        list_updates = _records_of(BLOCK_LIST_UPDATES, records)
        new_lists = usable_lists(list_updates)
        new_words = _records_of(BLOCKED_WORD_UPDATES, records).filter(
            "word IS NOT NULL"
        )

        stored_lists = self.lists.read(
            before=batch_id, among=messages.select("recipient")
        )
        list_rules = _combine_rule_updates(stored_lists, new_lists, "recipient")
        word_rules = _combine_rule_updates(
            self.words.read(before=batch_id), new_words, "word"
        )
        with cached(list_rules):
            self.deliver(messages, list_rules, word_rules, batch_id)
        self.lists.upsert(new_lists, batch_id)
        self.words.upsert(new_words, batch_id)
        self.malformed_lists.append(malformed_lists(list_updates), batch_id)


def _combine_rule_updates(
    stored_rules: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Union the backdated stored rules with the updates, dropping those no newer than the stored rule for their key."""
    stored_order = stored_rules.select(key, F.struct(*LOG_ORDER).alias("known_order"))
    is_newer = F.coalesce(F.struct(*LOG_ORDER) > F.col("known_order"), F.lit(True))
    return backdate_rules(stored_rules).unionByName(
        updates.join(stored_order, key, "left").filter(is_newer).drop("known_order")
    )


class ModerationBackfill:
    """Rebuilds the daily partitions of the delivered messages table from the full history.

    Delivered, blocked and unreadable records are partitions of one table, so they are written in a
    single pass and replaced together.
    """

    SCHEMA = (
        f"{LOG_COLUMNS}, recipient string, from_user string, message string, mask_count int, "
        "raw_payload string, sent_day date, stage string"
    )

    def __init__(self, spark: SparkSession, output_dir: str, mask: str = DEFAULT_MASK):
        self.mask = mask
        self.outcomes = DailyTable(
            spark,
            f"{output_dir}/messages",
            self.SCHEMA,
            partition_by=["sent_day", "stage"],
        )
        self.malformed_lists = VersionedTable(
            spark, f"{output_dir}/malformed_lists", BLOCK_LIST_UPDATES.schema
        )

    def run(
        self,
        records: DataFrame,
        list_updates: DataFrame,
        word_updates: DataFrame,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Overwrite the partitions from `first_day` to `last_day` (UTC, inclusive). Defaults to all days."""
        if first_day:
            records = records.filter(
                F.col("log_time") >= datetime.combine(first_day, time.min, UTC)
            )
        if last_day:
            records = records.filter(
                F.col("log_time") <= datetime.combine(last_day, time.max, UTC)
            )
        is_delivered = F.expr(IS_DELIVERED)
        outcomes = with_blocked_word_hits(
            screen_history(records, list_updates), word_updates
        ).withColumns(
            {
                "sent_day": utc_date("log_time"),
                "message": F.when(is_delivered, mask_message(self.mask)),
                "mask_count": F.when(is_delivered, F.size("hits")),
                "raw_payload": F.when(~is_delivered, F.col("payload")),
            }
        )
        self.outcomes.replace_days(
            outcomes, first_day or date.min, last_day or date.max
        )
        self.malformed_lists.replace(malformed_lists(list_updates))

    def messages(self) -> DataFrame:
        """Return the delivered messages, with blocked words masked."""
        delivered = self.outcomes.read().filter(IS_DELIVERED)
        return delivered.select(
            *POSITION_COLUMNS,
            "sent_day",
            "recipient",
            "from_user",
            "message",
            "mask_count",
        )
