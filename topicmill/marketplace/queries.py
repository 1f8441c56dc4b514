"""Queries that run the marketplace jobs on a directory of input tables, writing to the session's shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.json import expand_json_fields
from topicmill.functions.tags import tag_body
from topicmill.functions.text import lower_hex
from topicmill.marketplace import (
    bans,
    catalog,
    categories,
    products,
    publishing,
    recommendations,
    refresh,
    search,
)
from topicmill.plans.marketplace_flow import MarketplaceFlow
from topicmill.session import materialize, new_work_folder
from topicmill.sources.inputs import (
    BAN_COMMANDS,
    POSITION_COLUMNS,
    PRODUCT_FILES,
    SEARCH_REQUESTS,
    TOPIC_RECORDS,
)
from topicmill.topics.registry import REQUEST


def product_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion status of each product file, with the main fields of the published products."""
    job = products.ProductIngest(spark, new_work_folder(spark, "product-ingest"))
    return job.load_table(PRODUCT_FILES.load(spark, data_dir))


def product_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct `(name, category)` pairs used for recommendations."""
    return products.count_name_category_pairs(_load_products(spark, data_dir))


def ban_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the moderators' commands to the ban topic and return its ordered changelog."""
    topic = bans.BanTopic(spark, new_work_folder(spark, "ban-topic"))
    topic.publish(BAN_COMMANDS.load(spark, data_dir))
    return topic.changelog()


def banned_products_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently banned names from the ban topic, each with its latest ban timestamp."""
    updates = bans.topic_records_to_updates(TOPIC_RECORDS.load(spark, data_dir))
    return bans.get_active_bans(updates).selectExpr("name", "issued_at AS banned_at")


def banned_product_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ban filter and return the products read from its output topic."""
    job = publishing.BanFilter(
        spark, new_work_folder(spark, "ban-filter"), _get_ban_history(data_dir)
    )
    records = job.run(PRODUCT_FILES.stream(spark, data_dir)).published.read()
    return records.select(
        F.col("log_offset").alias("file_id"),
        F.col("log_time").alias("loaded_at"),
        expand_json_fields(
            tag_body(F.col("payload")),
            "product_id string, name string, category string, store_id string",
        ),
    )


def banned_but_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that are currently banned but still in the catalog."""
    return publishing.find_banned_but_listed(
        _load_screened_files(spark, data_dir), _get_ban_history(data_dir).updates(spark)
    )


def marketplace_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of received, unusable, withheld and published files."""
    files = PRODUCT_FILES.load(spark, data_dir)
    updates = _get_ban_history(data_dir).updates(spark)
    return publishing.audit_stages(
        files, updates, new_work_folder(spark, "removed-files")
    )


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full product topic to the text catalog and return one row per line."""
    job = catalog.CatalogExport(spark, new_work_folder(spark, "catalogue")).run(
        TOPIC_RECORDS.stream(spark, data_dir)
    )
    fields = [
        f"value.{field}" for field in ("product_id", "name", "description", "category")
    ]
    return job.products().selectExpr(
        *fields, products.PRICE_AMOUNT, *products.COLLECTION_SIZES
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full product file stream and return the latest published version of each product."""
    job = catalog.CatalogTable(
        spark, new_work_folder(spark, "product-table"), _get_ban_history(data_dir)
    )
    return job.run(PRODUCT_FILES.stream(spark, data_dir)).products.read()


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all searches against the published products, log each request and return the stored results."""
    requests = SEARCH_REQUESTS.load(spark, data_dir)
    work_dir = new_work_folder(spark, "search")
    published = (
        _load_screened_files(spark, data_dir)
        .filter(publishing.IS_PUBLISHED)
        .select("file_id", "product_id", "name")
    )
    return search.process_requests(
        published, requests, f"{work_dir}/results", f"{work_dir}/requests"
    )


def catalog_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the exported text catalog that match each term on the request topic."""
    job = catalog.CatalogExport(spark, new_work_folder(spark, "catalogue")).run(
        TOPIC_RECORDS.stream(spark, data_dir)
    )
    request_records = REQUEST.values(TOPIC_RECORDS.load(spark, data_dir))
    requests = request_records.select(
        F.struct(*POSITION_COLUMNS), "log_time", "value"
    ).toDF(*SEARCH_REQUESTS.columns)
    return search.search(
        materialize(job.products().select("value.product_id", "value.name")), requests
    )


def search_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each search to the request topic and return the resulting records."""
    topic = search.log_requests(
        SEARCH_REQUESTS.load(spark, data_dir), new_work_folder(spark, "request-log")
    )
    return topic.read().select(
        F.col("log_offset").alias("request_id"),
        "topic",
        "log_time",
        F.col("record_key").cast("string"),
        lower_hex("payload").alias("payload_hex"),
    )


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits for each request against all loaded products."""
    return search.count_hits(
        _load_products(spark, data_dir), SEARCH_REQUESTS.load(spark, data_dir)
    )


def search_substring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the substring and prefix matches on product name for each term."""
    return search.count_substring_matches(
        _load_products(spark, data_dir), SEARCH_REQUESTS.load(spark, data_dir)
    )


def search_hits_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits for each request against the catalog as of the request time."""
    published = _load_screened_files(spark, data_dir).filter(publishing.IS_PUBLISHED)
    return search.count_hits_as_of_request(
        published, SEARCH_REQUESTS.load(spark, data_dir)
    )


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with no hits, each with the number of matching products withheld by bans."""
    return search.find_unmet_demand(
        _load_screened_files(spark, data_dir), SEARCH_REQUESTS.load(spark, data_dir)
    )


def frequent_search_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that account for at least 0.1% of all requests, with approximate counts."""
    return search.find_frequent_terms(SEARCH_REQUESTS.load(spark, data_dir))


def requested_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories in which customers searched for a product by its exact name."""
    return recommendations.compute_category_demand(
        _load_products(spark, data_dir), SEARCH_REQUESTS.load(spark, data_dir)
    )


def recommendation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name that shares a category with a requested product."""
    return recommendations.candidates(_load_flagged_pairs(spark, data_dir))


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three names from each requested category."""
    return recommendations.sample_per_category(_load_flagged_pairs(spark, data_dir))


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's hop distance, via shared categories, to the nearest requested name."""
    return recommendations.compute_hop_distances(_load_flagged_pairs(spark, data_dir))


def recommendation_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full product and request topics and return each candidate with the time it first qualified."""
    job = refresh.CandidateRefresh(spark, new_work_folder(spark, "candidates")).run(
        TOPIC_RECORDS.stream(spark, data_dir)
    )
    return job.candidates.read().withColumnRenamed("since", "candidate_since")


def latest_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published recommendation list."""
    return recommendations.get_latest_recommendations(
        TOPIC_RECORDS.load(spark, data_dir)
    )


def marketplace_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on files, bans and searches and return the served recommendation list."""
    flow = MarketplaceFlow(
        spark, new_work_folder(spark, "marketplace"), _get_ban_history(data_dir)
    )
    return flow.run(
        PRODUCT_FILES.stream(spark, data_dir), SEARCH_REQUESTS.load(spark, data_dir)
    )


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product that is unlabeled or in the holdout set."""
    return categories.train_and_predict(
        _load_products(spark, data_dir), new_work_folder(spark, "categories")
    )


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.get_valid_products(PRODUCT_FILES.load(spark, data_dir))


def _get_ban_history(data_dir: str) -> bans.BanHistory:
    return bans.BanHistory(BAN_COMMANDS.path_in(data_dir))


def _load_screened_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.screen_files(
        PRODUCT_FILES.load(spark, data_dir), _get_ban_history(data_dir).updates(spark)
    )


def _load_flagged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.flag_requested_pairs(
        _load_products(spark, data_dir), SEARCH_REQUESTS.load(spark, data_dir)
    )
