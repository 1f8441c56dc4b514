"""End-to-end marketplace pipeline, from shop product files to served recommendations."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.marketplace.bans import BanHistory
from topicmill.marketplace.publishing import BanFilter
from topicmill.marketplace.recommendations import (
    DEFAULT_SEED,
    PICKS_PER_CATEGORY,
    Recommender,
    get_latest_recommendations,
)
from topicmill.marketplace.search import log_requests
from topicmill.topics.archive import RoutedArchive
from topicmill.topics.transport import TopicMirror


class MarketplaceFlow:
    """Filters products, logs searches, mirrors and archives both topics, and recommends from the archive.

    Every stage checkpoints its progress, so a restart or a rerun with more input processes only new data.
    """

    def __init__(self, spark: SparkSession, base_path: str, bans: BanHistory):
        self.ban_filter = BanFilter(spark, f"{base_path}/shop/products", bans)
        self.request_log = f"{base_path}/shop/requests"
        self.mirror = TopicMirror(spark, f"{base_path}/analytics/mirror")
        self.archive = RoutedArchive(spark, f"{base_path}/analytics/archive")
        self.recommender = Recommender(spark, f"{base_path}/analytics/recommendations")

    def run(
        self,
        file_stream: DataFrame,
        request_stream: DataFrame,
        picks_per_category: int = PICKS_PER_CATEGORY,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Run all available input through every stage and return the served recommendations with summary counts."""
        products_topic = self.ban_filter.run(file_stream).published
        searches_topic = log_requests(request_stream, self.request_log)
        self.mirror.run(
            products_topic.read_stream().union(searches_topic.read_stream())
        )
        self.archive.run(self.mirror.target.read_stream())
        archived_products_df = self.archive.products("name", "category")
        recommendation = self.recommender.recommend(
            archived_products_df, self.archive.requests(), picks_per_category, seed
        )

        served_df = get_latest_recommendations(self.recommender.topic.read())
        published_count_expr = f"{products_topic.read().count()}L AS published_count"
        return recommendation.with_counts(
            served_df.selectExpr("item_no AS pick_no", "name", published_count_expr)
        )
