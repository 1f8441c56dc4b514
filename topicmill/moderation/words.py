"""The blocked word dictionary, and functions to find and mask blocked words in messages.

A word is a maximal run of ASCII letters, digits and underscores, and is matched exactly. Any
non-null marker blocks a word; a null marker unblocks it.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.arrays import let
from topicmill.operators.changelog import asof_join, latest_per_key
from topicmill.operators.joins import semi_join_on_keys
from topicmill.session import materialize
from topicmill.settings import MAX_INLINE_WORD_UPDATES
from topicmill.sources.inputs import BLOCKED_WORD_UPDATES, LOG_ORDER, POSITION_COLUMNS
from topicmill.sources.tables import KeyedTable, merge_latest_by
from topicmill.streaming.jobs import StreamJob

# Replacement text for a blocked word of any length, and the regex character class for words.
DEFAULT_MASK = "****"
WORD_CHARACTER = "[A-Za-z0-9_]"

_EXTRACT_WORDS_SQL = (
    f"regexp_extract_all(coalesce(message, ''), '{WORD_CHARACTER}+', 0)"
)
_IS_MATCHABLE = rf"word RLIKE r'\A{WORD_CHARACTER}+\z'"


def with_blocked_word_hits(
    messages: DataFrame, word_updates: DataFrame, output_col: str = "hits"
) -> DataFrame:
    """Add an array column of every occurrence in `message` of a word that was blocked as of its `log_time`.

    A small update history is inlined in the query plan to avoid shuffling the messages. A larger one is joined.
    """
    history = word_updates.filter(_IS_MATCHABLE).selectExpr(
        "word", *LOG_ORDER, "marker IS NOT NULL AS blocks"
    )
    inline_limit = MAX_INLINE_WORD_UPDATES.of(messages.sparkSession)
    rows = history.selectExpr(
        "unix_micros(log_time) AS since", *POSITION_COLUMNS, "word", "blocks"
    ).take(inline_limit + 1)
    if len(rows) <= inline_limit:
        return messages.withColumn(output_col, _find_hits_inline(sorted(rows)))
    return _find_hits_by_join(messages, history.distinct(), output_col)


def _find_hits_inline(history: list[Row]) -> Column:
    updates_by_word = defaultdict(list)
    for update in history:
        updates_by_word[update.word].append(
            {"since": update.since, "blocks": update.blocks}
        )
    # Matchable words need no escaping. The IN list is a hash lookup that skips the map scan for most words.
    in_list_sql = ", ".join(f"'{word}'" for word in updates_by_word) or "''"
    history_map_sql = f"from_json('{json.dumps(updates_by_word)}', 'map<string, array<struct<since:bigint, blocks:boolean>>>')"
    effective_update_sql = f"try_element_at(filter({history_map_sql}[word], update -> update.since <= unix_micros(log_time)), -1)"
    return F.expr(
        f"filter({_EXTRACT_WORDS_SQL}, word -> word IN ({in_list_sql}) AND {effective_update_sql}.blocks)"
    )


def _find_hits_by_join(
    messages: DataFrame, history: DataFrame, output_col: str
) -> DataFrame:
    words = messages.selectExpr(*LOG_ORDER, f"explode({_EXTRACT_WORDS_SQL}) AS word")
    candidate_words = materialize(
        semi_join_on_keys(words, history.filter("blocks"), ["word"])
    )
    hits = (
        asof_join(
            candidate_words,
            history,
            on=["word"],
            event_order=LOG_ORDER,
            update_order=LOG_ORDER,
            into="update",
        )
        .filter("update.blocks")
        .groupBy(*POSITION_COLUMNS)
        .agg(F.collect_list("word").alias(output_col))
    )
    return messages.join(hits, POSITION_COLUMNS, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def mask_message(mask: str = DEFAULT_MASK) -> Column:
    """Return `message` with each word in `hits` replaced by the literal `mask` and all other text unchanged."""
    tokens = F.regexp_extract_all(
        "message", F.lit(f"{WORD_CHARACTER}+|[^{WORD_CHARACTER[1:]}+"), 0
    )

    def mask_tokens(blocked_words: Column) -> Column:
        return F.transform(
            tokens,
            lambda token: F.when(
                F.array_contains(blocked_words, token), mask
            ).otherwise(token),
        )

    masked_message = F.array_join(let(F.array_distinct("hits"), mask_tokens), "")
    return F.when(F.size("hits") > 0, masked_message).otherwise(F.col("message"))


def backdate_rules(rules: DataFrame) -> DataFrame:
    """Set `log_time` to the minimum timestamp, so the rules apply to messages sent at any time."""
    return rules.withColumn("log_time", F.expr("TIMESTAMP '0001-01-01 00:00:00Z'"))


def get_current_words(word_updates: DataFrame) -> DataFrame:
    """Return the currently blocked words as an update history, backdated to apply to all messages."""
    return backdate_rules(
        latest_per_key(word_updates, ["word"], LOG_ORDER).filter("marker IS NOT NULL")
    )


def get_word_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each word's latest update.

    Unblocked words are kept as tombstones, so a late-arriving older update cannot block them again.
    """
    return KeyedTable(
        spark, path, BLOCKED_WORD_UPDATES.schema, ["word"], merge_latest_by(*LOG_ORDER)
    )


class WordDictionary(StreamJob):
    """Maintains the current blocked word dictionary from a stream of possibly out-of-order updates."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.words = get_word_table(spark, f"{output_dir}/words")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the updates. The upsert is idempotent, so redelivered updates have no effect."""
        self.words.upsert(batch.filter("word IS NOT NULL"), batch_id)

    def entries(self) -> DataFrame:
        """Return the currently blocked words. Entries where `matchable` is false can never match a message."""
        blocked_words = self.words.read().filter("marker IS NOT NULL")
        return blocked_words.selectExpr(
            "word", "marker", "log_time AS updated_at", f"{_IS_MATCHABLE} AS matchable"
        )
