"""Product recommendations. Requests have no user ID, so all users share one global list.

A category is requested if a search term equals the name of one of its products; a null category is treated
as a category of its own. The candidates are all names in the requested categories.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.marketplace.search import get_distinct_terms, compute_term_demand
from topicmill.operators.graph import compute_hops_from_seeds
from topicmill.operators.joins import join_groups
from topicmill.operators.ranking import draw, sample_per_group
from topicmill.session import cached, materialize
from topicmill.sources.inputs import LOG_ORDER, TOPIC_RECORDS
from topicmill.sources.tables import BatchTable
from topicmill.topics.registry import RECOMMENDATION, build_log_columns

PICKS_PER_CATEGORY = 3
DEFAULT_SEED = 0


def flag_requested_pairs(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct `(name, category)` pairs, flagged as `requested` if a search term equals the name."""
    terms = get_distinct_terms(requests).selectExpr("term AS name", "true AS requested")
    pairs = products.select("name", "category").distinct()
    return materialize(
        join_groups(pairs, terms, ["name"], "left").fillna({"requested": False})
    )


def _get_requested_categories(pairs: DataFrame) -> DataFrame:
    return pairs.filter("requested").select("category").distinct()


def _filter_eligible_pairs(pairs: DataFrame) -> DataFrame:
    return join_groups(
        pairs, _get_requested_categories(pairs), ["category"], "left_semi"
    )


def compute_category_demand(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the requested names and their total requests for each requested category."""
    demand = compute_term_demand(requests).withColumnRenamed("term", "name")
    return (
        join_groups(products.select("name", "category").distinct(), demand, ["name"])
        .groupBy("category")
        .agg(
            F.count("*").alias("name_count"),
            F.sum("request_count").alias("request_count"),
        )
    )


def candidates(pairs: DataFrame) -> DataFrame:
    """Return each name eligible for recommendation, with the number of requested categories it belongs to."""
    return (
        _filter_eligible_pairs(pairs)
        .groupBy("name", "requested")
        .agg(F.count("*").alias("category_count"))
    )


def sample_per_category(
    pairs: DataFrame, sample_size: int = PICKS_PER_CATEGORY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `sample_size` distinct names from each requested category."""
    category_sizes = (
        pairs.groupBy("category")
        .agg(
            F.count("*").alias("name_count"),
            F.bool_or("requested").alias("is_requested"),
        )
        .filter("is_requested")
    )
    picks = sample_per_group(pairs, "category", "name", sample_size, seed)
    return join_groups(picks, category_sizes, ["category"]).select(
        "category", "pick_no", "name", "name_count"
    )


def compute_hop_distances(pairs: DataFrame) -> DataFrame:
    """Compute each name's hop distance, via shared categories, to the nearest requested name."""
    memberships = pairs.selectExpr(
        "name AS node", "category AS `group`", "requested AS is_seed"
    )
    return compute_hops_from_seeds(memberships).withColumnRenamed("node", "name")


@dataclass(frozen=True)
class Recommendation:
    """The result of one sampling run: `picks(pick_no, name)` and the counts of requested categories and candidates."""

    picks: DataFrame
    category_count: int
    candidate_count: int

    def with_counts(self, df: DataFrame) -> DataFrame:
        """Add `category_count` and `candidate_count` to `df` as literal columns."""
        return df.selectExpr(
            "*",
            f"{self.category_count}L AS category_count",
            f"{self.candidate_count}L AS candidate_count",
        )


class Recommender:
    """Samples recommendations and publishes each list as a single record on the recommendation topic."""

    def __init__(self, spark: SparkSession, path: str):
        self.topic = BatchTable(spark, path, TOPIC_RECORDS.schema)

    def recommend(
        self,
        products: DataFrame,
        requests: DataFrame,
        sample_size: int = PICKS_PER_CATEGORY,
        seed: int = DEFAULT_SEED,
    ) -> Recommendation:
        """Uniformly sample up to `sample_size` distinct candidates and publish them, unless the sample is empty."""
        pairs = flag_requested_pairs(products, requests)
        with cached(
            _filter_eligible_pairs(pairs).select("name").distinct()
        ) as candidate_names:
            picks = materialize(draw(candidate_names, "name", sample_size, seed))
            result = Recommendation(
                picks, _get_requested_categories(pairs).count(), candidate_names.count()
            )
        if result.candidate_count and sample_size:
            self._publish(picks)
        return result

    def _publish(self, picks: DataFrame) -> None:
        offset = self.topic.next_batch()
        ordered_names = picks.selectExpr(
            "to_json(sort_array(collect_list((pick_no, name))).name) AS names",
            f"{offset}L AS offset",
            "now() AS time",
        )
        record = ordered_names.select(
            *build_log_columns("offset", "time"),
            *RECOMMENDATION.record_columns(F.col("names")),
        )
        self.topic.append(record, offset)


def get_latest_recommendations(records: DataFrame) -> DataFrame:
    """Return the names in the latest valid recommendation list, in order, without consuming the record."""
    latest = (
        RECOMMENDATION.values(records)
        .select(*LOG_ORDER, "value")
        .orderBy(*map(F.desc, LOG_ORDER))
        .limit(1)
    )
    return latest.selectExpr(
        "posexplode(value) AS (place, name)", *LOG_ORDER
    ).selectExpr("place + 1 AS item_no", "name", *LOG_ORDER)
