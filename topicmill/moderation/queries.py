"""Queries that run the moderation jobs on a directory of input tables. Output goes to the session's shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.moderation import (
    blocklists,
    delivery,
    messages,
    prediction,
    replay,
    reports,
    words,
)
from topicmill.session import new_work_folder
from topicmill.sources.inputs import (
    BLOCK_LIST_UPDATES,
    BLOCKED_WORD_UPDATES,
    CHAT_ARRIVALS,
    DIRECT_MESSAGES,
    POSITION_COLUMNS,
)

# First UTC date of the test set. Earlier messages are used for training.
TEST_START_DATE = date(2026, 3, 12)


def chat_moderation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages delivered by the streaming job, masked using the rules in effect when each was sent."""
    rule_paths = BLOCK_LIST_UPDATES.path_in(data_dir), BLOCKED_WORD_UPDATES.path_in(
        data_dir
    )
    job = delivery.ModerationStream(
        spark, new_work_folder(spark, "moderation"), *rule_paths
    )
    return job.run(DIRECT_MESSAGES.stream(spark, data_dir)).messages()


def chat_moderation_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages delivered when all three topics are streamed and rules take effect on arrival."""
    streams = [topic.stream(spark, data_dir) for topic in delivery.TOPICS]
    job = delivery.ArrivalOrderModeration(
        spark, new_work_folder(spark, "arrival-order-moderation")
    )
    return job.run(delivery.union_topic_streams(*streams)).messages()


def chat_arrival_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages delivered when the arrival log is replayed record by record in arrival order."""
    return replay.replay_in_arrival_order(CHAT_ARRIVALS.load(spark, data_dir))


def chat_moderation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the delivered messages table from the full history in one batch and return it."""
    job = delivery.ModerationBackfill(
        spark, new_work_folder(spark, "moderation-backfill")
    )
    job.run(*[topic.load(spark, data_dir) for topic in delivery.TOPICS])
    return job.messages()


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all distinct message records, also writing the malformed ones to quarantine."""
    records = DIRECT_MESSAGES.load(spark, data_dir)
    messages.quarantine_malformed(records, new_work_folder(spark, "malformed-messages"))
    return messages.decode_messages(records.distinct()).select(
        *POSITION_COLUMNS, "recipient", "status", "from_user", "message"
    )


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish valid messages as normalized JSON records and read them back as strings."""
    topic = messages.republish(
        DIRECT_MESSAGES.load(spark, data_dir),
        new_work_folder(spark, "uniform-messages"),
    )
    return topic.read().selectExpr(
        *POSITION_COLUMNS,
        "string(record_key) AS record_key",
        "string(payload) AS payload",
    )


def block_list_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct block list update with its status (list, delete or malformed) and sorted senders."""
    return blocklists.decode_block_lists(
        BLOCK_LIST_UPDATES.load(spark, data_dir).distinct()
    ).selectExpr(
        *POSITION_COLUMNS,
        "recipient",
        "status",
        "array_size(senders) AS sender_count",
        "array_join(sort_array(senders), ',') AS senders",
    )


def block_lists_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (recipient, blocked sender) pairs after processing all available updates."""
    job = blocklists.CurrentBlockLists(spark, new_work_folder(spark, "block-lists"))
    return job.run(BLOCK_LIST_UPDATES.stream(spark, data_dir)).blocks()


def block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each recipient blocked each sender."""
    return blocklists.compute_block_periods(
        blocklists.usable_lists(BLOCK_LIST_UPDATES.load(spark, data_dir))
    )


def word_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently blocked words after processing all available updates."""
    job = words.WordDictionary(spark, new_work_folder(spark, "word-dictionary"))
    return job.run(BLOCKED_WORD_UPDATES.stream(spark, data_dir)).entries()


def censor_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the currently blocked words in all valid messages, regardless of when they were sent."""
    valid_messages = messages.get_readable_messages(
        DIRECT_MESSAGES.load(spark, data_dir)
    )
    with_hits = words.with_blocked_word_hits(
        valid_messages,
        words.get_current_words(BLOCKED_WORD_UPDATES.load(spark, data_dir)),
    )
    return with_hits.select(
        *POSITION_COLUMNS,
        words.mask_message().alias("message"),
        F.size("hits").alias("mask_count"),
    )


def masked_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts for each word while it was blocked."""
    valid_messages = messages.get_readable_messages(
        DIRECT_MESSAGES.load(spark, data_dir)
    )
    return reports.compute_blocked_word_usage(
        valid_messages, BLOCKED_WORD_UPDATES.load(spark, data_dir)
    )


def blocked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that were not delivered because the sender was blocked at send time."""
    return reports.get_blocked_messages(_load_screened_messages(spark, data_dir))


def moderation_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of records received, removed at each stage, delivered and masked."""
    removed_path = new_work_folder(spark, "moderation-audit")
    return reports.audit_stages(
        _load_screened_messages(spark, data_dir),
        BLOCKED_WORD_UPDATES.load(spark, data_dir),
        removed_path,
    )


def sender_moderation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sent, blocked and masked message counts per sender."""
    return reports.build_sender_report(
        _load_screened_messages(spark, data_dir),
        BLOCKED_WORD_UPDATES.load(spark, data_dir),
    )


def moderation_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical messages that the current rules would moderate differently."""
    block_lists = blocklists.usable_lists(BLOCK_LIST_UPDATES.load(spark, data_dir))
    return reports.detect_rule_drift(
        _load_screened_messages(spark, data_dir),
        block_lists,
        BLOCKED_WORD_UPDATES.load(spark, data_dir),
    )


def blocked_message_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a blocked-message classifier on messages before `TEST_START_DATE` and score the rest."""
    labelled = prediction.label_messages(_load_screened_messages(spark, data_dir))
    return prediction.train_and_score(
        labelled, TEST_START_DATE, new_work_folder(spark, "unwanted-texts")
    )


def _load_screened_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.screen_history(
        DIRECT_MESSAGES.load(spark, data_dir), BLOCK_LIST_UPDATES.load(spark, data_dir)
    )
