"""Incremental refresh of recommendation candidates from the product and search request streams."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.joins import join_groups
from topicmill.session import cached
from topicmill.sources.tables import MERGE_MIN, KeyedTable
from topicmill.streaming.jobs import StreamJob, filter_by_topics
from topicmill.topics.registry import PRODUCT, REQUEST


class CandidateRefresh(StreamJob):
    """Maintains the recommendation candidates, each with the earliest event time at which it qualified.

    Four state tables store a `since` timestamp per key: `(name, category)` listings, requested names, requested
    categories and candidates. A row derived by a join takes the later of its two input timestamps, and the
    earliest derivation is kept for each key. Timestamps only decrease, so each batch propagates only the rows
    it changed, and out-of-order or duplicate records do not affect the result.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.listings = self._facts("listings", "name", "category")
        self.asked = self._facts("asked", "name")
        self.categories = self._facts("categories", "category")
        self.candidates = self._facts("candidates", "name")

    def _facts(self, table_name: str, *keys: str) -> KeyedTable:
        schema = ", ".join([*(f"{key} string" for key in keys), "since timestamp"])
        return KeyedTable(
            self.spark, f"{self.folder}/{table_name}", schema, keys, MERGE_MIN
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to the product and request topics."""
        return filter_by_topics(stream, [PRODUCT.topic, REQUEST.topic])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's listings and requested names, then the categories and candidates derived from them."""
        records = batch.distinct()
        listings = PRODUCT.values(records).selectExpr(
            "value.name", "value.category", "log_time AS since"
        )
        _upsert_if_earlier(self.listings, listings, batch_id)
        _upsert_if_earlier(
            self.asked,
            REQUEST.values(records).selectExpr("value AS name", "log_time AS since"),
            batch_id,
        )
        _upsert_if_earlier(
            self.categories, self._newly_derived(self.asked, batch_id), batch_id
        )
        _upsert_if_earlier(
            self.candidates, self._newly_derived(self.categories, batch_id), batch_id
        )

    def _newly_derived(self, state_table: KeyedTable, batch_id: int) -> DataFrame:
        """Incrementally join the listings to `state_table`, returning matches where either side changed in this batch."""
        changed_listings = self.listings.changed_in(batch_id)
        changed_state = state_table.changed_in(batch_id)
        current_state = state_table.read(
            before=batch_id + 1, among=changed_listings.select(*state_table.keys)
        )
        previous_listings = self.listings.read(
            before=batch_id, among=changed_state.select(*state_table.keys)
        )

        def join_state(listings: DataFrame, state: DataFrame) -> DataFrame:
            joined = join_groups(
                listings,
                state.withColumnRenamed("since", "also_since"),
                state_table.keys,
            )
            return joined.selectExpr(
                "name", "category", "greatest(since, also_since) AS since"
            )

        return join_state(changed_listings, current_state).union(
            join_state(previous_listings, changed_state)
        )


def _upsert_if_earlier(table: KeyedTable, updates: DataFrame, batch_id: int) -> None:
    """Upsert only the rows whose key is new or whose `since` is earlier than the stored value."""
    with cached(
        MERGE_MIN(updates.select(*table.keys, "since"), table.keys)
    ) as earliest:
        existing = table.read(before=batch_id, among=earliest.select(*table.keys))
        joined = join_groups(
            earliest,
            existing.withColumnRenamed("since", "known_since"),
            table.keys,
            "left",
        )
        table.upsert(joined.filter("coalesce(since < known_since, true)"), batch_id)
