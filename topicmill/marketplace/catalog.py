"""The catalog of published products, as an append-only text export and as a table of latest versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.json import to_single_line_json
from topicmill.functions.tags import tag_body
from topicmill.marketplace.bans import BanHistory
from topicmill.marketplace.products import PRICE_AMOUNT, decode_files
from topicmill.marketplace.publishing import IS_PUBLISHED, BanAwareJob
from topicmill.operators.changelog import latest_per_key
from topicmill.operators.contracts import IS_INVALID, IS_VALID, decode_json
from topicmill.sources.tables import BatchTable, KeyedTable
from topicmill.streaming.jobs import TopicJob
from topicmill.topics.registry import PRODUCT, REJECT_SCHEMA


class CatalogExport(TopicJob):
    """Appends every published product, with all its fields, to a JSON Lines catalog."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, [PRODUCT.topic])
        self.lines = BatchTable(
            spark, f"{folder}/lines", "line string", file_format="text"
        )
        self.rejects = BatchTable(spark, f"{folder}/rejects", REJECT_SCHEMA)

    def decode(self, records: DataFrame) -> DataFrame:
        """Validate records against the product contract and add the result as `verdict`."""
        return PRODUCT.decode(records).select(*records.columns, "verdict")

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Append a line for each valid product and write invalid records to the rejects table."""
        line = to_single_line_json(tag_body(F.col("payload")))
        self.lines.append(records.filter(IS_VALID).withColumn("line", line), batch_id)
        self.rejects.append(records.filter(IS_INVALID), batch_id)

    def products(self) -> DataFrame:
        """Return each catalog `line` with its product parsed into the `value` struct."""
        return decode_json(self.lines.read(), "line", PRODUCT.contract).drop("verdict")


class CatalogTable(BanAwareJob):
    """Maintains the latest published version of each product id, even if files arrive out of order."""

    SCHEMA = (
        "product_id string, file_id bigint, loaded_at timestamp, name string, category string, "
        "price_amount decimal(18,2), available int, version_count bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, bans: BanHistory):
        super().__init__(spark, folder, bans)
        self.products = KeyedTable(
            spark,
            f"{folder}/products",
            self.SCHEMA,
            ["product_id"],
            _merge_latest_version,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's products that were not banned at load time."""
        fields = [
            f"value.{field}"
            for field in ("product_id", "name", "category", "stock.available")
        ]
        versions = decode_files(batch).filter(IS_VALID)
        versions = versions.selectExpr(
            "file_id",
            "loaded_at",
            "verdict",
            *fields,
            PRICE_AMOUNT,
            "1L AS version_count",
        )
        with self.staged(versions, batch_id) as staged:
            self.products.upsert(staged.filter(IS_PUBLISHED), batch_id)


def _merge_latest_version(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(
        versions, keys, ["loaded_at", "file_id"], version_count=F.sum("version_count")
    )
