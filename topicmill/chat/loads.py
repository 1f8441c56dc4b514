"""Incremental statistics per numbered load of chat lines. Each load is its own batch, in ascending `batch_no` order."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.chat.events import CONTACT_SCHEMA, count_contacts, decode_lines
from topicmill.chat.live import SENDER_SCHEMA
from topicmill.chat.statistics import TOP_COUNT, rank_top_senders
from topicmill.operators.changelog import latest_per_key
from topicmill.sources.tables import MERGE_MAX, KeyedTable, VersionedTable, keep_all
from topicmill.streaming.ordering import OrderedJob

# Load numbers are 32-bit, so this many batch ids cover all the loads of one `release` call.
IDS_PER_EMIT = 2**32


class OrderedLoadJob(OrderedJob):
    """Processes loads in order, regardless of how their lines are split across files and micro-batches.

    Late lines for the latest load are added to it. Late lines for an earlier load are quarantined, and the run
    fails once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, f"{CONTACT_SCHEMA}, batch_no int", partition_by=("batch_no",)
        )
        self._last_load = VersionedTable(spark, f"{folder}/_last_load", "batch_no int")

    def condense(self, batch: DataFrame) -> DataFrame:
        """Count contacts per load. Null senders are kept so that a load with only such lines is still processed."""
        return count_contacts(decode_lines(batch), "batch_no")

    @abstractmethod
    def process_load(self, contacts: DataFrame, batch_no: int, batch_id: int) -> None:
        """Write the outputs for one load, given its `messages` per non-null sender and recipient."""

    def release(self, rows: DataFrame, release_id: int) -> None:
        """Process the released loads sequentially, in ascending order."""
        loads = sorted(rows.agg(F.collect_set("batch_no")).first()[0])
        if last_load := self._last_load.read(before=release_id).first():
            self.set_aside(
                rows.filter(F.col("batch_no") < last_load.batch_no), release_id
            )
            loads = [batch_no for batch_no in loads if batch_no >= last_load.batch_no]
        for batch_id, batch_no in enumerate(loads, release_id * IDS_PER_EMIT):
            self.process_load(
                rows.filter(f"batch_no = {batch_no} AND user_id IS NOT NULL"),
                batch_no,
                batch_id,
            )
        if loads:
            self._last_load.append(
                self.spark.sql(f"SELECT int({loads[-1]}) AS batch_no"), release_id
            )


class StatisticsFeed(OrderedLoadJob):
    """Emits a sender's updated statistics after every load in which they sent a message."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"batch_no int, new_messages bigint, {SENDER_SCHEMA}"
        self.senders = KeyedTable(spark, f"{folder}/senders", schema, ["user_id"])
        self.feed = self.senders.changes
        keys = ["user_id", "recipient_id"]
        self._contacts = KeyedTable(
            spark,
            f"{folder}/_contacts",
            "user_id string, recipient_id string",
            keys,
            keep_all,
        )

    def process_load(self, contacts: DataFrame, batch_no: int, batch_id: int) -> None:
        """Record the load's new sender-recipient pairs and upsert its senders. The upserts form the change feed."""
        pairs = contacts.select(*self._contacts.keys).dropna().distinct()
        self._contacts.upsert(
            pairs.join(
                self._contacts.read(before=batch_id), pairs.columns, "left_anti"
            ),
            batch_id,
        )
        columns = ["user_id", "new_messages", "message_count", "recipient_count"]
        existing = self.senders.read(before=batch_id, among=contacts.select("user_id"))
        statistics = (
            contacts.selectExpr("user_id", "messages", "messages", "0L")
            .union(
                self._contacts.changed_in(batch_id).selectExpr(
                    "user_id", "0L", "0L", "1L"
                )
            )
            .union(
                existing.selectExpr("user_id", "0L", "message_count", "recipient_count")
            )
            .toDF(*columns)
            .groupBy("user_id")
            .sum()
            .toDF(*columns)
        )
        self.senders.upsert(
            statistics.withColumn("batch_no", F.lit(batch_no)), batch_id
        )

    def changes(self) -> DataFrame:
        """Return the full change feed, with one row per load and sender even if the load spanned several runs."""
        return (
            self.feed.read()
            .groupBy("batch_no", "user_id")
            .agg(
                F.sum("new_messages").alias("new_messages"),
                F.max("message_count").alias("message_count"),
                F.max("recipient_count").alias("recipient_count"),
            )
        )


def get_latest_statistics(changes: DataFrame) -> DataFrame:
    """Return the latest statistics for each sender, using only the change feed."""
    return latest_per_key(
        changes.drop("batch_no", "new_messages"), ["user_id"], ["message_count"]
    )


class TopSendersByLoad(OrderedLoadJob):
    """Maintains per-sender message counts and stores the top-N ranking after each load."""

    def __init__(self, spark: SparkSession, folder: str, top_count: int = TOP_COUNT):
        super().__init__(spark, folder)
        self.top_count = top_count
        count_schema = "user_id string, message_count bigint"
        self.senders = KeyedTable(
            spark, f"{folder}/senders", count_schema, ["user_id"], MERGE_MAX
        )
        self.rankings = KeyedTable(
            spark,
            f"{folder}/rankings",
            f"batch_no int, user_rank int, {count_schema}",
            ["batch_no", "user_rank"],
        )

    def process_load(self, contacts: DataFrame, batch_no: int, batch_id: int) -> None:
        """Update the counts and re-rank. Counts never decrease, so the previous top N and changed rows suffice."""
        deltas = contacts.selectExpr("user_id", "messages AS message_count")
        existing = self.senders.read(before=batch_id, among=deltas.select("user_id"))
        self.senders.upsert(
            deltas.union(existing).groupBy("user_id").sum().toDF(*deltas.columns),
            batch_id,
        )

        prev_top = self.rankings.changes.read_batches(
            self.rankings.changes.batches(before=batch_id)[-1:]
        )
        candidates = MERGE_MAX(
            self.senders.changed_in(batch_id).union(prev_top.select(*deltas.columns)),
            ["user_id"],
        )
        self.rankings.upsert(
            rank_top_senders(candidates, self.top_count).withColumn(
                "batch_no", F.lit(batch_no)
            ),
            batch_id,
        )
