"""Replay of a consumer's arrival log, to reproduce exactly what arrival-order moderation delivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.moderation.delivery import IS_DELIVERED, TOPICS, screen_history
from topicmill.moderation.words import (
    DEFAULT_MASK,
    mask_message,
    with_blocked_word_hits,
)
from topicmill.operators.changelog import earliest_per_key
from topicmill.operators.ordered import with_row_number
from topicmill.session import materialize
from topicmill.sources.inputs import POSITION_COLUMNS

# Topic names used in the arrival log, in the same order as `TOPICS`.
LOGGED_TOPICS = ("messages", "blocked_users", "blocked_words")
ARRIVAL_ORDER = ["arrived_at", "arrival_id"]


def replay_in_arrival_order(arrivals: DataFrame, mask: str = DEFAULT_MASK) -> DataFrame:
    """Return the delivered, masked messages, moderating each with the latest updates that arrived before it.

    Producer timestamps are ignored. Only the first arrival of each (topic, partition, offset) is kept,
    so a redelivered update cannot restore an old rule.
    """
    first_arrivals = materialize(
        earliest_per_key(
            arrivals, ["topic", *POSITION_COLUMNS], ARRIVAL_ORDER
        ).withColumn("reader", F.lit(0))
    )
    # Use the arrival sequence number as `log_time`, so the usual event-time logic orders records across all topics.
    sequenced = with_row_number(first_arrivals, ["reader"], ARRIVAL_ORDER, "turn")
    replay_log = materialize(
        sequenced.withColumn("log_time", F.timestamp_micros("turn"))
    )
    columns = ["log_offset", "log_partition", "log_time", "record_key", "payload"]
    messages, list_updates, word_updates = (
        replay_log.filter(F.col("topic") == topic_name)
        .select(*columns)
        .toDF(*topic.columns)
        for topic_name, topic in zip(LOGGED_TOPICS, TOPICS)
    )
    delivered = with_blocked_word_hits(
        screen_history(messages, list_updates).filter(IS_DELIVERED), word_updates
    )
    return delivered.select(
        *POSITION_COLUMNS, "recipient", "from_user", mask_message(mask).alias("message")
    )
