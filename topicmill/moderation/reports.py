"""Operational reports for moderation. `screened` is the output of `delivery.screen_messages`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.time import utc_date
from topicmill.moderation.blocklists import get_current_blocks
from topicmill.moderation.delivery import IS_BLOCKED, IS_DELIVERED, IS_MESSAGE, STAGES
from topicmill.moderation.words import get_current_words, with_blocked_word_hits
from topicmill.session import materialize
from topicmill.sources.inputs import DIRECT_MESSAGES, POSITION_COLUMNS
from topicmill.sources.tables import replace_table

_IS_MASKED = f"{IS_DELIVERED} AND size(hits) > 0"


def get_blocked_messages(screened: DataFrame) -> DataFrame:
    """Return each blocked message with the block list update that blocked it."""
    return screened.filter(IS_BLOCKED).selectExpr(
        *POSITION_COLUMNS,
        "log_time",
        "recipient",
        "from_user",
        "block_list.log_partition AS update_partition",
        "block_list.log_offset AS update_offset",
        "block_list.log_time AS update_time",
    )


def compute_blocked_word_usage(
    messages: DataFrame, word_updates: DataFrame
) -> DataFrame:
    """Count the occurrences, messages and distinct senders of each word while it was blocked."""
    # Emit one row per occurrence (for `hit_count`) and one per distinct word in the message (for `message_count`).
    explode_hits_sql = """inline(concat(
        transform(hits, word -> (word, true AS is_hit)),
        transform(array_distinct(hits), word -> (word, false AS is_hit)))) AS (word, is_hit)"""
    exploded_hits = with_blocked_word_hits(messages, word_updates).selectExpr(
        "from_user", "log_time", explode_hits_sql
    )
    return exploded_hits.groupBy("word").agg(
        F.expr("count_if(is_hit) AS hit_count"),
        F.expr("count_if(NOT is_hit) AS message_count"),
        F.count_distinct("from_user").alias("sender_count"),
        F.max("log_time").alias("last_hit"),
    )


def audit_stages(
    screened: DataFrame, word_updates: DataFrame, removed_path: str
) -> DataFrame:
    """Return daily record counts per stage, and write the removed records with their stage to `removed_path`."""
    # `removed_record` is null for delivered messages, so they aggregate to one row per day before materialization.
    removed_record = F.when(
        ~F.expr(IS_DELIVERED), F.struct(*DIRECT_MESSAGES.columns)
    ).alias("removed_record")
    outcomes = materialize(
        with_blocked_word_hits(screened, word_updates)
        .groupBy(utc_date("log_time").alias("sent_day"), "stage", removed_record)
        .agg(F.count("*").alias("records"), F.expr(f"count_if({_IS_MASKED}) AS masked"))
    )
    replace_table(
        outcomes.filter(f"NOT {IS_DELIVERED}").select("removed_record.*", "stage"),
        removed_path,
    )

    stage_counts = [
        F.expr(f"sum(if(stage = '{stage}', records, 0)) AS {stage}") for stage in STAGES
    ]
    return outcomes.groupBy("sent_day").agg(
        F.sum("records").alias("received"),
        *stage_counts,
        F.sum("masked").alias("masked"),
    )


def build_sender_report(screened: DataFrame, word_updates: DataFrame) -> DataFrame:
    """Count each sender's sent, blocked and masked messages, recipients, and recipients who blocked a message."""
    messages = with_blocked_word_hits(
        screened.filter("from_user IS NOT NULL"), word_updates
    )
    sender_recipient_counts = messages.groupBy("from_user", "recipient").agg(
        F.count("*").alias("sent"),
        F.expr(f"count_if({IS_BLOCKED}) AS blocked"),
        F.expr(f"count_if({_IS_MASKED}) AS masked"),
    )
    return sender_recipient_counts.groupBy("from_user").agg(
        F.sum("sent").alias("sent"),
        F.count("recipient").alias("recipient_count"),
        F.sum("blocked").alias("blocked"),
        F.count_if(F.col("blocked") > 0).alias("blocker_count"),
        F.sum("masked").alias("masked"),
    )


def detect_rule_drift(
    screened: DataFrame, block_lists: DataFrame, word_updates: DataFrame
) -> DataFrame:
    """Return the historical messages whose blocked status or hit count would differ under the current rules."""
    messages = with_blocked_word_hits(
        screened.filter(IS_MESSAGE), word_updates, "hits_then"
    )
    comparison = with_blocked_word_hits(
        messages, get_current_words(word_updates), "hits_now"
    ).selectExpr(
        *POSITION_COLUMNS,
        "recipient",
        "from_user",
        f"{IS_BLOCKED} AS blocked_then",
        "size(hits_then) AS hits_then",
        "size(hits_now) AS hits_now",
    )
    current_blocks = get_current_blocks(block_lists).withColumnRenamed(
        "blocked_sender", "from_user"
    )
    return (
        comparison.join(current_blocks, ["recipient", "from_user"], "left")
        .selectExpr(
            *POSITION_COLUMNS,
            "blocked_then",
            "updated_at IS NOT NULL AS blocked_now",
            "hits_then",
            "hits_now",
        )
        .filter("blocked_then != blocked_now OR hits_then != hits_now")
    )
