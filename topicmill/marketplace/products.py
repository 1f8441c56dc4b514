"""Ingestion of product documents submitted by stores, one document per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.json import to_single_line_json
from topicmill.operators.contracts import IS_VALID, JSON_NULL, decode_json
from topicmill.operators.ordered import with_row_number
from topicmill.session import materialize
from topicmill.sources.documents import read_documents
from topicmill.sources.inputs import POSITION_COLUMNS, PRODUCT_FILES, TOPIC_RECORDS
from topicmill.sources.tables import BatchTable
from topicmill.topics.registry import PRODUCT

# Topic for products upstream of the ban filter; those that pass the filter go to `PRODUCT.topic`.
SUBMITTED_TOPIC = "product"
# A file's position in a topic is (`log_partition`, `file_id`). IDs supplied by an input table and IDs generated
# when loading from paths use separate partitions, so they never collide.
TABLE_PARTITION, PATH_PARTITION = 0, 1
FILE_POSITION = ["log_partition", "file_id"]

REJECTED_FILE_SCHEMA = f"{PRODUCT_FILES.schema}, verdict string"

PRICE_AMOUNT = "value.price.amount AS price_amount"
COLLECTION_SIZES = [
    "array_size(value.tags) AS tag_count",
    "array_size(value.images) AS image_count",
    "array_size(map_keys(value.specifications)) AS spec_count",
]


def decode_files(files: DataFrame) -> DataFrame:
    """Parse `file_text`, adding the validation result as `verdict` and, if valid, the product struct as `value`."""
    return decode_json(files, "file_text", PRODUCT.contract)


def get_valid_products(files: DataFrame) -> DataFrame:
    """Return the valid products with one column per field. Repeated loads are not deduplicated."""
    return (
        decode_files(files).filter(IS_VALID).select("file_id", "loaded_at", "value.*")
    )


def with_log_partition(files: DataFrame) -> DataFrame:
    """Add `log_partition` with the value `TABLE_PARTITION` if the column is missing."""
    return (
        files
        if "log_partition" in files.columns
        else files.withColumn("log_partition", F.lit(TABLE_PARTITION))
    )


def to_product_records(files: DataFrame, topic: str = PRODUCT.topic) -> DataFrame:
    """Convert valid product files to topic records keyed by their `name` column, with the full document as payload."""
    record_columns = PRODUCT.record_columns(
        to_single_line_json("file_text"), key="name"
    )
    records = with_log_partition(files).select(
        "file_id", "log_partition", "loaded_at", *record_columns
    )
    return records.toDF(*TOPIC_RECORDS.columns).withColumn("topic", F.lit(topic))


def to_product_files(records: DataFrame) -> DataFrame:
    """Convert submitted product records to the product file schema, using each record's offset as `file_id`."""
    return records.select(
        "log_partition",
        F.col("log_offset").alias("file_id"),
        F.col("topic").alias("file_path"),
        F.col("log_time").alias("loaded_at"),
        PRODUCT.json_text().alias("file_text"),
    )


def count_name_category_pairs(products: DataFrame) -> DataFrame:
    """Count the files and distinct product IDs for each `(name, category)` pair."""
    return products.groupBy("name", "category").agg(
        F.count("*").alias("file_count"),
        F.count_distinct("product_id").alias("id_count"),
    )


class ProductIngest:
    """Validates product files, publishes valid products keyed by name and quarantines rejected files."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.topic = BatchTable(spark, f"{output_dir}/products", TOPIC_RECORDS.schema)
        self.rejects = BatchTable(
            spark, f"{output_dir}/rejects", f"{REJECTED_FILE_SCHEMA}, log_partition int"
        )

    def load_table(self, files: DataFrame) -> DataFrame:
        """Ingest a table of file contents and return a per-file report. A `file_id` is never published twice."""
        files = with_log_partition(files)
        status_expr = f"CASE WHEN {IS_VALID} THEN 'loaded' WHEN verdict = '{JSON_NULL}' THEN 'skipped' ELSE 'rejected' END"
        parsed = decode_files(files).selectExpr(
            *files.columns,
            "verdict",
            f"{status_expr} AS status",
            *[
                f"value.{field}"
                for field in (
                    "name",
                    "product_id",
                    "category",
                    "store_id",
                    "updated_at",
                )
            ],
            PRICE_AMOUNT,
            *[
                f"value.{field}"
                for field in ("price.currency", "stock.available", "stock.reserved")
            ],
            *COLLECTION_SIZES,
        )
        materialized = materialize(parsed)
        self.topic.append_missing(
            to_product_records(materialized.filter(IS_VALID), SUBMITTED_TOPIC),
            POSITION_COLUMNS,
        )
        self.rejects.append_missing(
            materialized.filter("status = 'rejected'"), FILE_POSITION
        )
        report = materialized.drop(
            "log_partition", "file_path", "loaded_at", "file_text", "verdict"
        )
        return report.withColumnRenamed("name", "record_key")

    def load_paths(self, paths: Sequence[str]) -> DataFrame:
        """Ingest files and directories, non-recursively. Not idempotent: each call loads the files under new IDs."""
        used_positions = (
            self.topic.read()
            .select(*POSITION_COLUMNS)
            .union(self.rejects.read().select(*FILE_POSITION))
        )
        last_id = (
            used_positions.filter(f"log_partition = {PATH_PARTITION}")
            .selectExpr("coalesce(max(log_offset), 0)")
            .first()[0]
        )
        documents = materialize(
            read_documents(self.topic.spark, paths).withColumn(
                "loaded_at", F.current_timestamp()
            )
        )
        numbered = with_row_number(documents, ["loaded_at"], ["file_path"], "file_id")
        position_columns = {
            "log_partition": F.lit(PATH_PARTITION),
            "file_id": F.col("file_id") + last_id,
        }
        return self.load_table(numbered.withColumns(position_columns))
