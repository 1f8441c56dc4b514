"""Encoding and decoding of chat messages, which are serialized as JSON objects keyed by recipient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.json import json_object
from topicmill.operators.contracts import IS_VALID, JSON_NULL, Contract, decode_json
from topicmill.sources.inputs import LOG_COLUMNS, LOG_ORDER, POSITION_COLUMNS
from topicmill.sources.tables import BatchTable, replace_table

MESSAGE_CONTRACT = Contract("message string, fromUser string")
MESSAGE_TOPIC_SCHEMA = f"{LOG_COLUMNS}, record_key binary, payload binary"

IS_READABLE = "status = 'ok'"


def decode_messages(records: DataFrame) -> DataFrame:
    """Add `status` (ok, empty or malformed), `from_user` and `message`. A malformed payload never fails the job."""
    status_sql = f"""CASE WHEN {IS_VALID} THEN 'ok'
                      WHEN payload IS NULL OR verdict = '{JSON_NULL}' THEN 'empty'
                      ELSE 'malformed' END"""
    return (
        decode_json(records, "payload", MESSAGE_CONTRACT)
        .selectExpr(
            "*",
            f"{status_sql} AS status",
            "value.fromUser AS from_user",
            "value.message",
        )
        .drop("verdict", "value")
    )


def get_readable_messages(records: DataFrame) -> DataFrame:
    """Deduplicate and decode the records, keeping only valid messages."""
    return (
        decode_messages(records.distinct())
        .filter(IS_READABLE)
        .drop("status", "payload")
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Serialize messages as topic records with the recipient as key and a normalized JSON payload, both UTF-8."""
    payload = json_object("message", F.col("from_user").alias("fromUser"))
    return messages.select(
        *LOG_ORDER,
        F.col("recipient").cast("binary").alias("record_key"),
        payload.cast("binary").alias("payload"),
    )


def republish(records: DataFrame, path: str) -> BatchTable:
    """Append valid messages to the topic at `path` as normalized records, skipping those already present."""
    topic = BatchTable(records.sparkSession, path, MESSAGE_TOPIC_SCHEMA)
    topic.append_missing(
        encode_messages(get_readable_messages(records)), POSITION_COLUMNS
    )
    return topic


def quarantine_malformed(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the deduplicated raw records whose payload is malformed."""
    malformed = decode_messages(records).filter("status = 'malformed'")
    return replace_table(malformed.select(*records.columns).distinct(), path)
