"""Marketplace job entry points. Streams process the available input and stop unless `every` sets a trigger interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.marketplace.bans import BanHistory, BanTopic, append_ban_command
from topicmill.marketplace.catalog import CatalogExport, CatalogTable
from topicmill.marketplace.categories import (
    CategoryModel,
    train_and_predict,
    extract_word_features,
)
from topicmill.marketplace.products import (
    ProductIngest,
    to_product_files,
    get_valid_products,
)
from topicmill.marketplace.publishing import BanFilter, audit_stages
from topicmill.marketplace.recommendations import (
    DEFAULT_SEED,
    PICKS_PER_CATEGORY,
    Recommender,
    get_latest_recommendations,
)
from topicmill.marketplace.refresh import CandidateRefresh
from topicmill.marketplace.search import process_requests, search_raw_lines
from topicmill.operators.evaluation import accuracy
from topicmill.plans.marketplace_flow import MarketplaceFlow
from topicmill.sources.filesystem import require_existing_path
from topicmill.sources.inputs import (
    BAN_COMMANDS,
    PRODUCT_FILES,
    SEARCH_REQUESTS,
    TOPIC_RECORDS,
)
from topicmill.sources.tables import replace_table
from topicmill.topics.archive import FilePerRecordArchive, RoutedArchive


def load_products(
    spark: SparkSession,
    output: str,
    paths: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Validate and publish product files, read from file and directory paths or from a table of file contents."""
    if bool(paths) == bool(table):
        raise ValueError("Give either paths or a table")
    job = ProductIngest(spark, output)
    report = (
        job.load_table(PRODUCT_FILES.read(spark, table))
        if table
        else job.load_paths(paths)
    )
    return report.groupBy("status").count()


def ban(
    spark: SparkSession,
    commands: str,
    ban_names: Sequence[str] = (),
    unban_names: Sequence[str] = (),
) -> None:
    """Append a command that bans or unbans product names, effective now, to the ban commands directory."""
    append_ban_command(spark, commands, ban_names, unban_names)


def publish_bans(spark: SparkSession, commands: str, output: str) -> None:
    """Publish the updates from the ban commands to the ban topic."""
    BanTopic(spark, output).publish(BAN_COMMANDS.read(spark, commands))


def filter_products(
    spark: SparkSession,
    products: str,
    bans: str,
    output: str,
    from_topics: bool = False,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Publish the products that are not banned.

    The inputs are a product files table and a ban commands table or, with --from-topics, the topics
    written by load-products and publish-bans.
    """
    if from_topics:
        files = to_product_files(
            TOPIC_RECORDS.read_stream(spark, products, batch_limit)
        )
    else:
        files = PRODUCT_FILES.read_stream(spark, products, batch_limit)
    BanFilter(spark, output, BanHistory(bans, from_topics)).run(files, every)


def audit_products(
    spark: SparkSession, files: str, bans: str, removed: str
) -> DataFrame:
    """Report daily file counts by validation and ban filter outcome, and store the removed files."""
    return audit_stages(
        PRODUCT_FILES.read(spark, files), BanHistory(bans).updates(spark), removed
    ).orderBy("load_day")


def export_catalog(
    spark: SparkSession,
    records: str,
    catalog: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Append every published product to the text catalog."""
    CatalogExport(spark, catalog).run(
        TOPIC_RECORDS.read_stream(spark, records, batch_limit), every
    )


def keep_product_table(
    spark: SparkSession,
    files: str,
    bans: str,
    output: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Upsert the latest published version of each product into the product table."""
    CatalogTable(spark, output, BanHistory(bans)).run(
        PRODUCT_FILES.read_stream(spark, files, batch_limit), every
    )


def search(
    spark: SparkSession, catalog: str, requests: str, results: str, request_log: str
) -> DataFrame:
    """Run search requests against the text catalog and log each request."""
    lines = (
        CatalogExport(spark, require_existing_path(spark, catalog))
        .products()
        .select("value.product_id", "value.name", "line")
    )
    return process_requests(
        lines, SEARCH_REQUESTS.read(spark, requests), results, request_log
    )


def search_text(
    spark: SparkSession, lines: str, marker: str, terms: Sequence[str]
) -> DataFrame:
    """Find the lines of any text catalog in which a marker, such as name=, is followed by one of the terms."""
    requests = spark.range(1).select(F.explode(F.lit(list(terms))).alias("term"))
    return search_raw_lines(
        spark.read.text(lines).selectExpr("value AS line"), requests, marker
    )


def recommend(
    spark: SparkSession,
    archive: str,
    output: str,
    picks: int = PICKS_PER_CATEGORY,
    seed: int = DEFAULT_SEED,
    file_per_record: bool = False,
) -> DataFrame:
    """Sample and publish recommendations from an archive of products and requests."""
    archive_cls = FilePerRecordArchive if file_per_record else RoutedArchive
    source = archive_cls(spark, require_existing_path(spark, archive))
    result = Recommender(spark, output).recommend(
        source.products("name", "category"), source.requests(), picks, seed
    )
    return result.with_counts(result.picks)


def serve_recommendation(spark: SparkSession, records: str) -> DataFrame:
    """Show the latest published recommendation list."""
    return get_latest_recommendations(TOPIC_RECORDS.read(spark, records))


def keep_candidates(
    spark: SparkSession,
    records: str,
    output: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Incrementally update the recommendation candidates from the product and request topics."""
    CandidateRefresh(spark, output).run(
        TOPIC_RECORDS.read_stream(spark, records, batch_limit), every
    )


def run_marketplace(
    spark: SparkSession,
    files: str,
    bans: str,
    requests: str,
    output: str,
    picks: int = PICKS_PER_CATEGORY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the end-to-end pipeline from product files, bans and searches to a served recommendation."""
    flow = MarketplaceFlow(spark, output, BanHistory(bans))
    return flow.run(
        PRODUCT_FILES.read_stream(spark, files),
        SEARCH_REQUESTS.read(spark, requests),
        picks,
        seed,
    )


def train_category_model(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Train a category classifier on product text, save it under OUTPUT/model and report its holdout accuracy."""
    predictions = train_and_predict(
        get_valid_products(PRODUCT_FILES.read(spark, files)), output
    )
    return accuracy(predictions, "category", "predicted_category")


def predict_categories(
    spark: SparkSession, files: str, model: str, output: str
) -> DataFrame:
    """Predict a category for each product using a saved model."""
    products = extract_word_features(
        get_valid_products(PRODUCT_FILES.read(spark, files))
    )
    return replace_table(
        CategoryModel(spark, require_existing_path(spark, model)).predict(products),
        output,
    )
