"""Archive schema-tagged topics to files, enforcing their data contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.functions.json import to_single_line_json
from topicmill.functions.text import escape_line, unescape_line
from topicmill.operators.contracts import IS_INVALID, IS_VALID, decode_json
from topicmill.sources.documents import read_matching_documents
from topicmill.sources.inputs import LOG_COLUMNS, POSITION_COLUMNS
from topicmill.sources.tables import BatchTable
from topicmill.streaming.jobs import TopicJob
from topicmill.topics.registry import (
    PRODUCT,
    PRODUCT_PAYLOAD_SCHEMA,
    REJECT_SCHEMA,
    REQUEST,
    USER,
)

PRODUCT_LINE_TEMPLATE = '{"log_partition":%s,"log_offset":%s,"product":%s}'


class UserArchive(TopicJob):
    """Archives valid user records. The datetime is stored as a string, since a timestamp would truncate nanoseconds."""

    def __init__(self, spark: SparkSession, folder: str, topic: str = USER.topic):
        super().__init__(spark, folder, [topic])
        self.users = BatchTable(
            spark,
            f"{folder}/users",
            f"{LOG_COLUMNS}, name string, datetime_text string",
        )
        self.rejects = BatchTable(spark, f"{folder}/rejects", REJECT_SCHEMA)

    def decode(self, records: DataFrame) -> DataFrame:
        """Validate the schema tag and contract, adding the `verdict`, `name` and `datetime_text` columns."""
        decoded = USER.decode(records)
        return decoded.selectExpr(
            *records.columns, "verdict", "value.name", "value.datetime AS datetime_text"
        )

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Append valid records to the archive and invalid records to the rejects table."""
        self.users.append(records.filter(IS_VALID), batch_id)
        self.rejects.append(records.filter(IS_INVALID), batch_id)


class RoutedArchive(TopicJob):
    """Routes one stream into separate product and search request archives, with many records per file.

    Each product is a JSON line with its partition, offset and the full document as `product`. Each request is a
    tab-separated line of partition, offset and raw search term; only `%` and line breaks are escaped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, [PRODUCT.topic, REQUEST.topic])
        self.product_lines = BatchTable(
            spark, f"{folder}/products", "line string", file_format="text"
        )
        self.request_lines = BatchTable(
            spark, f"{folder}/requests", "line string", file_format="text"
        )
        self.rejects = BatchTable(spark, f"{folder}/rejects", REJECT_SCHEMA)

    def decode(self, records: DataFrame) -> DataFrame:
        """Validate each record against its topic's schema, adding the `verdict` and the `line` to archive."""
        product_line = F.format_string(
            PRODUCT_LINE_TEMPLATE, *POSITION_COLUMNS, to_single_line_json("json_text")
        )
        request_line = F.concat_ws("\t", *POSITION_COLUMNS, escape_line(F.col("value")))
        products = PRODUCT.decode(PRODUCT.own_records(records)).withColumn(
            "line", product_line
        )
        requests = REQUEST.decode(REQUEST.own_records(records)).withColumn(
            "line", request_line
        )
        return products.drop("json_text", "value").union(
            requests.drop("json_text", "value")
        )

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Append valid records to their topic's archive and invalid records to the rejects table."""
        self.product_lines.append(
            PRODUCT.own_records(records).filter(IS_VALID), batch_id
        )
        self.request_lines.append(
            REQUEST.own_records(records).filter(IS_VALID), batch_id
        )
        self.rejects.append(records.filter(IS_INVALID), batch_id)

    def products(self, *fields: str) -> DataFrame:
        """Read the archived products with their partition, offset and the given `fields` (all by default)."""
        payload_schema = StructType.fromDDL(PRODUCT_PAYLOAD_SCHEMA)
        projected_schema = StructType(
            [payload_schema[field] for field in fields or payload_schema.names]
        )
        schema = StructType.fromDDL("log_partition int, log_offset bigint").add(
            "product", projected_schema
        )
        json_table = BatchTable(
            self.spark, self.product_lines.path, schema, file_format="json"
        )
        return json_table.read().select(*POSITION_COLUMNS, "product.*")

    def requests(self) -> DataFrame:
        """Read the archived requests with their partition, offset and `term`."""
        fields = F.split("line", "\t", 3)
        return self.request_lines.read().select(
            fields[0].cast("int").alias("log_partition"),
            fields[1].cast("bigint").alias("log_offset"),
            unescape_line(fields[2]).alias("term"),
        )


class FilePerRecordArchive:
    """Reads an archive in which each product is a JSON file `product-*` and each term a text file `request-*`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def products(self, *fields: str) -> DataFrame:
        """Read the valid products with the given `fields` (all by default)."""
        files_df = read_matching_documents(self.spark, self.folder, "product-*")
        valid_df = decode_json(files_df, "file_text", PRODUCT.contract).filter(IS_VALID)
        return valid_df.select([f"value.{field}" for field in fields or "*"])

    def requests(self) -> DataFrame:
        """Read the requests as a single `term` column."""
        return read_matching_documents(self.spark, self.folder, "request-*").selectExpr(
            "file_text AS term"
        )
