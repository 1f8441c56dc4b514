"""Parsing and ingestion of JSON chat events, which arrive as lines in numbered loads or as topic records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import decode_utf8
from topicmill.functions.time import from_epoch_millis
from topicmill.operators.contracts import IS_INVALID, IS_VALID, Contract, decode_json
from topicmill.session import cached
from topicmill.sources.inputs import CHAT_LINES, TOPIC_RECORDS, file_stream_reader
from topicmill.sources.tables import BatchTable
from topicmill.streaming.jobs import StreamJob, TopicJob

EVENT_CONTRACT = Contract(
    "user_id string, recipient_id string, message string, timestamp bigint"
)

EVENT_SCHEMA = "line_id bigint, batch_no int, user_id string, recipient_id string, message string, sent_at timestamp"
REJECT_SCHEMA = f"{CHAT_LINES.schema}, verdict string"
CONTACT_SCHEMA = "user_id string, recipient_id string, messages bigint"


@dataclass(frozen=True)
class MessageLayout:
    """A topic's message format: the payload schema in DDL (`members`) and its sender and recipient fields.

    A field set to None is read from the record key. By default the payload has the chat line schema and the key
    is ignored.
    """

    members: str = EVENT_CONTRACT.shape
    sender: str | None = "user_id"
    recipient: str | None = "recipient_id"


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding its validation `verdict` and the event columns (null for rejected lines)."""
    return decode_json(lines, "line_text", EVENT_CONTRACT).select(
        *lines.columns,
        "verdict",
        "value.user_id",
        "value.recipient_id",
        "value.message",
        from_epoch_millis(F.col("value.timestamp")).alias("sent_at"),
    )


def chat_events(lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed events. Identical lines are not deduplicated."""
    return decode_lines(lines).filter(IS_VALID).drop("verdict", "line_text")


def count_contacts(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count `messages` by sender, recipient and `extra_keys`. Rows with a null sender or recipient are included."""
    return events.groupBy("user_id", "recipient_id", *extra_keys).agg(
        F.count("*").alias("messages")
    )


def stream_text_files(
    spark: SparkSession, folder: str, batch_limit: int | None = None
) -> DataFrame:
    """Read a folder of JSON Lines files as a stream of chat lines. The files have no line ids or load numbers."""
    lines = file_stream_reader(spark, batch_limit).text(folder)
    return lines.selectExpr(
        "bigint(NULL) AS line_id", "int(NULL) AS batch_no", "value AS line_text"
    )


class EventIngest(StreamJob):
    """Parses a stream of lines into a typed event table and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = BatchTable(spark, f"{folder}/events", EVENT_SCHEMA)
        self.rejects = BatchTable(spark, f"{folder}/rejects", REJECT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append each line to either the events table or the rejects table."""
        with cached(decode_lines(batch)) as lines:
            self.events.append(lines.filter(IS_VALID), batch_id)
            self.rejects.append(lines.filter(IS_INVALID), batch_id)


class LineContactIngest(StreamJob):
    """Aggregates a stream of lines into the `contacts` table and quarantines invalid lines."""

    def __init__(self, folder: str, contacts: BatchTable):
        super().__init__(contacts.spark, folder)
        self.contacts = contacts
        self.rejects = BatchTable(self.spark, f"{folder}/rejects", REJECT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append the contact counts and the rejects. Raw text is cached only for rejected lines."""
        lines = decode_lines(batch).drop("message", "sent_at")
        with cached(
            lines.withColumn("line_text", F.expr(f"if({IS_INVALID}, line_text, NULL)"))
        ) as lines:
            self.contacts.append(count_contacts(lines.filter(IS_VALID)), batch_id)
            self.rejects.append(lines.filter(IS_INVALID), batch_id)


class TopicContactIngest(TopicJob):
    """Like `LineContactIngest`, for topic records. Each offset is counted once, however late it is redelivered."""

    def __init__(self, folder: str, contacts: BatchTable, layout: MessageLayout):
        super().__init__(contacts.spark, folder)
        self.contacts, self.layout = contacts, layout
        self.rejects = BatchTable(
            self.spark, f"{folder}/rejects", f"{TOPIC_RECORDS.schema}, verdict string"
        )

    def decode(self, records: DataFrame) -> DataFrame:
        """Add the verdict, sender and recipient columns, keeping the payload only for invalid records."""
        with_text = records.withColumn("text", decode_utf8(F.col("payload")))
        source_fields = {
            "user_id": self.layout.sender,
            "recipient_id": self.layout.recipient,
        }
        id_columns = {
            column: (
                F.col("value")[field].cast("string")
                if field
                else decode_utf8(F.col("record_key"))
            )
            for column, field in source_fields.items()
        }
        decoded = decode_json(
            with_text, "text", Contract(self.layout.members)
        ).withColumns(id_columns)
        return decoded.withColumn(
            "payload", F.expr(f"if({IS_INVALID}, payload, NULL)")
        ).drop("text", "value")

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Append the contact counts and the rejects."""
        self.contacts.append(count_contacts(records.filter(IS_VALID)), batch_id)
        self.rejects.append(records.filter(IS_INVALID), batch_id)
