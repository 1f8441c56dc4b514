"""CLI entry points for the chat jobs. `lines` is a table of chat lines or, with `text_files`, a JSON Lines folder."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.chat import events, live, loads, sketches
from topicmill.sources.filesystem import require_existing_path
from topicmill.sources.inputs import CHAT_LINES, TOPIC_RECORDS
from topicmill.streaming.jobs import filter_by_topics


def ingest_chat(
    spark: SparkSession,
    lines: str,
    output: str,
    table: str | None = None,
    text_files: bool = False,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Parse chat lines into a typed table, optionally registering it in the catalog."""
    job = events.EventIngest(spark, output)
    if table:
        job.events.register(table)
    job.run(_read_line_stream(spark, lines, text_files, batch_limit), every)


def chat_statistics(
    spark: SparkSession,
    lines: str,
    output: str,
    text_files: bool = False,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Maintain exact totals, per-sender statistics and the five most active senders."""
    live.ChatStatistics(spark, output).run(
        _read_line_stream(spark, lines, text_files, batch_limit), every
    )


def topic_statistics(
    spark: SparkSession,
    source: str,
    topic: str,
    output: str,
    members: str = events.EVENT_CONTRACT.shape,
    sender: str = "user_id",
    recipient: str = "recipient_id",
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Keep the tables of chat-statistics from the records of a message topic.

    --members gives the payload's members and types. --sender and --recipient each name one of them or, if
    empty, stand for the record's key.
    """
    job = live.ChatStatistics(
        spark,
        output,
        layout=events.MessageLayout(members, sender or None, recipient or None),
    )
    job.run(
        filter_by_topics(
            TOPIC_RECORDS.read_stream(spark, source, batch_limit), [topic]
        ),
        every,
    )


def ask_chat_statistics(spark: SparkSession, statistics: str, sql: str) -> DataFrame:
    """Run SQL over the output of chat-statistics, whose tables are senders, totals, totals_feed and top."""
    for name, table in (
        live.ChatStatistics(spark, require_existing_path(spark, statistics))
        .tables()
        .items()
    ):
        table.createOrReplaceTempView(name)
    return spark.sql(sql)


def estimated_chat_statistics(
    spark: SparkSession,
    lines: str,
    output: str,
    text_files: bool = False,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Maintain per-sender statistics with bounded state, using approximate distinct recipient counts."""
    sketches.EstimatedSenderStatistics(spark, output).run(
        _read_line_stream(spark, lines, text_files, batch_limit), every
    )


def hourly_chat_activity(
    spark: SparkSession,
    lines: str,
    output: str,
    text_files: bool = False,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Maintain message, sender and recipient counts per event-time hour."""
    live.HourlyActivity(spark, output).run(
        _read_line_stream(spark, lines, text_files, batch_limit), every
    )


def sender_feed(
    spark: SparkSession,
    lines: str,
    output: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Emit a change feed of the per-sender statistics for each numbered load."""
    loads.StatisticsFeed(spark, output).run(
        CHAT_LINES.read_stream(spark, lines, batch_limit), every
    )


def top_senders(
    spark: SparkSession,
    lines: str,
    output: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Store the five most active senders after each numbered load."""
    loads.TopSendersByLoad(spark, output).run(
        CHAT_LINES.read_stream(spark, lines, batch_limit), every
    )


def summarize_loads(spark: SparkSession, lines: str, summaries: str) -> DataFrame:
    """Store a mergeable summary of each input load and show running totals across all stored summaries."""
    load_summaries = sketches.LoadSummaries(spark, summaries)
    load_summaries.summarize(events.chat_events(CHAT_LINES.read(spark, lines)))
    return load_summaries.running_totals()


def _read_line_stream(
    spark: SparkSession, path: str, text_files: bool, batch_limit: int | None
) -> DataFrame:
    read_stream = events.stream_text_files if text_files else CHAT_LINES.read_stream
    return read_stream(spark, path, batch_limit)
