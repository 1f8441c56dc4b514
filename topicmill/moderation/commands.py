"""Entry points for the moderation jobs. Streams process available input and stop unless `every` sets an interval."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from topicmill.moderation import blocklists, delivery, prediction, reports
from topicmill.moderation.messages import get_readable_messages, republish
from topicmill.moderation.words import DEFAULT_MASK, WordDictionary
from topicmill.operators.evaluation import area_under_roc
from topicmill.sources.filesystem import require_existing_path
from topicmill.sources.inputs import (
    BLOCK_LIST_UPDATES,
    BLOCKED_WORD_UPDATES,
    DIRECT_MESSAGES,
)
from topicmill.sources.tables import replace_table


def moderate(
    spark: SparkSession,
    messages: str,
    block_lists: str,
    words: str,
    output: str,
    mask: str = DEFAULT_MASK,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Moderate the chat stream using the block lists and blocked words in effect when each message was sent."""
    job = delivery.ModerationStream(spark, output, block_lists, words, mask)
    job.run(DIRECT_MESSAGES.read_stream(spark, messages, batch_limit), every)


def moderate_on_arrival(
    spark: SparkSession,
    messages: str,
    block_lists: str,
    words: str,
    output: str,
    mask: str = DEFAULT_MASK,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Moderate the chat stream using the rules received so far, without storing rule history."""
    topic_locations = zip(delivery.TOPICS, (messages, block_lists, words))
    streams = [
        topic.read_stream(spark, location, batch_limit)
        for topic, location in topic_locations
    ]
    delivery.ArrivalOrderModeration(spark, output, mask).run(
        delivery.union_topic_streams(*streams), every
    )


def backfill_moderation(
    spark: SparkSession,
    messages: str,
    block_lists: str,
    words: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
    mask: str = DEFAULT_MASK,
) -> None:
    """Rebuild the table of delivered messages, optionally limited to a date range."""
    inputs = [
        topic.read(spark, location)
        for topic, location in zip(delivery.TOPICS, (messages, block_lists, words))
    ]
    delivery.ModerationBackfill(spark, output, mask).run(*inputs, first_day, last_day)


def republish_messages(spark: SparkSession, messages: str, output: str) -> None:
    """Republish valid messages to another topic as normalized JSON records."""
    republish(DIRECT_MESSAGES.read(spark, messages), output)


def keep_block_lists(
    spark: SparkSession,
    updates: str,
    output: str,
    strict: bool = False,
    every: str | None = None,
) -> None:
    """Maintain the table of current block lists. With --strict, a malformed list fails the job."""
    blocklists.CurrentBlockLists(spark, output, strict).run(
        BLOCK_LIST_UPDATES.read_stream(spark, updates), every
    )


def keep_dictionary(
    spark: SparkSession, updates: str, output: str, every: str | None = None
) -> None:
    """Maintain the table of currently blocked words."""
    WordDictionary(spark, output).run(
        BLOCKED_WORD_UPDATES.read_stream(spark, updates), every
    )


def audit_moderation(
    spark: SparkSession, messages: str, block_lists: str, words: str, removed: str
) -> DataFrame:
    """Report daily record counts per moderation stage and write out the removed records."""
    screened = _read_screened_messages(spark, messages, block_lists)
    return reports.audit_stages(
        screened, BLOCKED_WORD_UPDATES.read(spark, words), removed
    ).orderBy("sent_day")


def train_message_model(
    spark: SparkSession, messages: str, block_lists: str, output: str, test_from: date
) -> DataFrame:
    """Train a classifier for messages from blocked senders and report its ROC AUC from a given UTC date onward.

    Messages before that date form the training set. The model is saved to OUTPUT/model.
    """
    labelled = prediction.label_messages(
        _read_screened_messages(spark, messages, block_lists)
    )
    return area_under_roc(
        prediction.train_and_score(labelled, test_from, output), "blocked", "score"
    )


def score_messages(spark: SparkSession, messages: str, model: str, output: str) -> None:
    """Score messages with a saved unwanted-text model."""
    valid_messages = get_readable_messages(DIRECT_MESSAGES.read(spark, messages))
    replace_table(
        prediction.UnwantedTextModel(spark, require_existing_path(spark, model)).score(
            valid_messages
        ),
        output,
    )


def _read_screened_messages(
    spark: SparkSession, messages_path: str, block_lists_path: str
) -> DataFrame:
    return delivery.screen_history(
        DIRECT_MESSAGES.read(spark, messages_path),
        BLOCK_LIST_UPDATES.read(spark, block_lists_path),
    )
