"""Exact batch statistics over the full chat history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.contracts import IS_INVALID, IS_VALID
from topicmill.operators.graph import connected_components
from topicmill.operators.joins import join_groups
from topicmill.operators.ranking import rank_top_n
from topicmill.session import materialize

TOP_COUNT = 5
HISTOGRAM_SIZE = 1_000

# Senders are ranked by these columns in descending order, so ties go to the higher user id.
ACTIVITY_ORDER = ["message_count", "user_id"]


def totals(decoded_lines: DataFrame) -> DataFrame:
    """Return one row with the counts of messages, distinct senders, distinct recipients and rejected lines."""
    return decoded_lines.selectExpr(
        f"count_if({IS_VALID}) AS message_count",
        "count(DISTINCT user_id) AS sender_count",
        "count(DISTINCT recipient_id) AS recipient_count",
        f"count_if({IS_INVALID}) AS rejected_lines",
    )


def compute_cumulative_totals(decoded_lines: DataFrame) -> DataFrame:
    """Return the exact message and distinct recipient counts up to and including each load."""
    per_recipient = decoded_lines.groupBy("batch_no", "recipient_id").agg(
        F.expr(f"count_if({IS_VALID}) AS messages")
    )
    is_new = "recipient_id IS NOT NULL AND batch_no = min(batch_no) OVER (PARTITION BY recipient_id)"
    per_load = (
        per_recipient.withColumn("is_new", F.expr(is_new))
        .groupBy("batch_no")
        .agg(
            F.sum("messages").alias("messages"),
            F.count_if("is_new").alias("new_recipients"),
        )
    )
    return per_load.selectExpr(
        "batch_no",
        "sum(messages) OVER (ORDER BY batch_no) AS total_messages",
        "sum(new_recipients) OVER (ORDER BY batch_no) AS total_recipients",
    )


def aggregate_by_sender(events: DataFrame) -> DataFrame:
    """Count messages and distinct recipients per sender."""
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("recipient_id").alias("recipient_count"),
        )
    )


def rank_top_senders(senders: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return the top `n` senders by `message_count`, with a 1-based `user_rank`."""
    return rank_top_n(senders, ACTIVITY_ORDER, n, "user_rank")


def message_counts(events: DataFrame) -> DataFrame:
    """Count messages per sender."""
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.count("*").alias("message_count"))
    )


def build_histogram_record(senders: DataFrame, size: int = HISTOGRAM_SIZE) -> DataFrame:
    """Build a single histogram record from `senders`, which is read twice and should be materialized.

    The record holds the top `size` senders as a `message_counts` map and a `ranking` array, plus the
    total number of senders as `user_count`.
    """
    return rank_top_senders(senders, size).selectExpr(
        "map_from_entries(collect_list((user_id, message_count))) AS message_counts",
        "sort_array(collect_list((user_rank, user_id))).user_id AS ranking",
        f"{senders.count()}L AS user_count",
    )


def find_communities(events: DataFrame) -> DataFrame:
    """Assign each user to a community: their connected component in the graph of two-way conversations.

    The community id is its smallest user id. A user with no two-way conversation forms a singleton community.
    """
    # `least` and `greatest` skip nulls, so an event with only a sender or only a recipient becomes a self-pair.
    pairs = materialize(
        events.groupBy(
            F.least("user_id", "recipient_id").alias("a"),
            F.greatest("user_id", "recipient_id").alias("b"),
        )
        .agg(
            F.expr(
                "any(user_id < recipient_id) AND any(user_id > recipient_id) AS is_link"
            )
        )
        .filter("a IS NOT NULL")
    )
    users = (
        pairs.selectExpr("explode(array(a, b)) AS node", "is_link")
        .groupBy("node")
        .agg(F.count_if("is_link").alias("link_count"))
    )
    members = materialize(
        users.join(
            connected_components(pairs.filter("is_link")), "node", "left"
        ).selectExpr(
            "node AS user_id", "coalesce(component, node) AS component", "link_count"
        )
    )
    communities = members.groupBy("component").agg(
        F.min("user_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return join_groups(members, communities, ["component"]).select(
        "user_id", "community_id", "community_size", "link_count"
    )
