"""Queries that run the chat jobs over a folder of input tables. Outputs go to the session's shared folder."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.chat import live, loads, sketches, statistics
from topicmill.chat.events import EventIngest, MessageLayout, chat_events, decode_lines
from topicmill.session import materialize, new_work_folder
from topicmill.sources.inputs import CHAT_LINES, DIRECT_MESSAGES, to_topic_records
from topicmill.sources.tables import replace_table

EVENT_VIEW = "chat_events"


def chat_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of lines and return the typed events, also registered as the temp view `chat_events`."""
    job = EventIngest(spark, new_work_folder(spark, "chat-events")).run(
        CHAT_LINES.stream(spark, data_dir)
    )
    job.events.read().createOrReplaceTempView(EVENT_VIEW)
    return spark.table(EVENT_VIEW)


def chat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, distinct senders, distinct recipients and rejected lines."""
    return statistics.totals(decode_lines(CHAT_LINES.load(spark, data_dir)))


def chat_totals_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cumulative message and distinct recipient counts after each load."""
    return statistics.compute_cumulative_totals(
        decode_lines(CHAT_LINES.load(spark, data_dir))
    )


def user_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct recipients per sender."""
    return statistics.aggregate_by_sender(_load_events(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active senders with their distinct recipient counts."""
    return statistics.rank_top_senders(user_statistics(spark, data_dir))


def sender_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the histogram record of the most active senders and return one row per map entry."""
    record = statistics.build_histogram_record(
        materialize(statistics.message_counts(_load_events(spark, data_dir)))
    )
    return replace_table(record, new_work_folder(spark, "sender-histogram")).selectExpr(
        "explode(message_counts) AS (user_id, message_count)",
        "size(message_counts) AS map_size",
        "user_count",
    )


def chat_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community: their connected component in the graph of two-way conversations."""
    return statistics.find_communities(_load_events(spark, data_dir))


def chat_statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the stream and return per-sender statistics with top-five ranks and global totals."""
    job = live.ChatStatistics(spark, new_work_folder(spark, "chat-statistics"))
    return job.run(CHAT_LINES.stream(spark, data_dir)).overview()


def chat_topic_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming chat statistics from the direct message topic, which is keyed by recipient."""
    layout = MessageLayout(
        "message string, fromUser string", sender="fromUser", recipient=None
    )
    job = live.ChatStatistics(
        spark, new_work_folder(spark, "topic-statistics"), layout=layout
    )
    return job.run(
        to_topic_records(DIRECT_MESSAGES.stream(spark, data_dir), DIRECT_MESSAGES.name)
    ).overview()


def chat_hourly_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the stream and return the statistics per event-time hour."""
    job = live.HourlyActivity(spark, new_work_folder(spark, "chat-hours"))
    return job.run(CHAT_LINES.stream(spark, data_dir)).hours.read()


def user_statistics_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of per-sender statistics, with one row per load and sender."""
    job = loads.StatisticsFeed(spark, new_work_folder(spark, "statistics-feed"))
    return job.run(CHAT_LINES.stream(spark, data_dir)).changes()


def top_users_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active senders after each load."""
    job = loads.TopSendersByLoad(spark, new_work_folder(spark, "top-senders"))
    return job.run(CHAT_LINES.stream(spark, data_dir)).rankings.read()


def unique_recipients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct recipient counts from stored summaries."""
    summaries = sketches.LoadSummaries(spark, new_work_folder(spark, "load-summaries"))
    summaries.summarize(_load_events(spark, data_dir))
    return summaries.running_totals()


def user_statistics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the stream and return per-sender statistics with approximate distinct recipient counts."""
    job = sketches.EstimatedSenderStatistics(
        spark, new_work_folder(spark, "estimated-statistics")
    )
    return job.run(CHAT_LINES.stream(spark, data_dir)).senders.read()


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_events(CHAT_LINES.load(spark, data_dir))
