"""Schema registry, with helpers to encode and decode schema-tagged records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from topicmill.functions.tags import tag_body, tag_id, encode_tagged_payload
from topicmill.operators.contracts import (
    IS_VALID,
    Contract,
    decode_json,
    is_json_kind,
    parse_json,
)
from topicmill.sources.inputs import TOPIC_RECORDS

# The only topic whose payloads are plain JSON without a schema tag.
METRICS_TOPIC = "metrics"

# Rejected records keep their raw bytes and store the rejection reason in `verdict`.
REJECT_SCHEMA = f"{TOPIC_RECORDS.schema}, verdict string"

# Fields of a product payload.
PRODUCT_PAYLOAD_SCHEMA = """
    product_id string, name string, description string, price struct<amount:decimal(18,2), currency:string>,
    category string, brand string, stock struct<available:int, reserved:int>, sku string, tags array<string>,
    images array<struct<url:string, alt:string>>, specifications map<string,string>,
    created_at string, updated_at string, index string, store_id string
"""


@dataclass(frozen=True)
class Schema:
    """A data contract registered under a schema id, with its default topic."""

    id: int
    name: str
    topic: str
    contract: Contract

    def own_records(self, records: DataFrame) -> DataFrame:
        """Filter the records to this schema's topic."""
        return records.filter(F.col("topic") == self.topic)

    def json_text(self) -> Column:
        """Return the body of `payload` as text, or null if it lacks this schema's tag or is not valid UTF-8."""
        payload = F.col("payload")
        return F.when(tag_id(payload) == self.id, tag_body(payload))

    def decode(self, records: DataFrame) -> DataFrame:
        """Add `json_text`, `verdict` and `value`. Payloads without this schema's tag are marked undecodable."""
        return decode_json(
            records.withColumn("json_text", self.json_text()),
            "json_text",
            self.contract,
        )

    def values(self, records: DataFrame) -> DataFrame:
        """Decode the records in this schema's topic and return the valid ones."""
        return self.decode(self.own_records(records)).filter(IS_VALID)

    def record_columns(self, json_text: Column, key: str | None = None) -> list[Column]:
        """Build the `topic`, `record_key` and `payload` columns that encode `json_text` as a tagged record."""
        return [
            F.lit(self.topic).alias("topic"),
            (F.col(key) if key else F.lit(None)).cast("binary").alias("record_key"),
            encode_tagged_payload(self.id, json_text).alias("payload"),
        ]


# The registered schemas: id, name, topic and contract.
USER = Schema(
    1,
    "user",
    "user-record",
    Contract("name string, datetime string", ("name", "datetime"), closed=True),
)
PRODUCT = Schema(
    2,
    "product",
    "public-product",
    Contract(PRODUCT_PAYLOAD_SCHEMA, ("product_id", "name"), closed=True),
)
BAN = Schema(3, "ban", "banned-product", Contract("boolean"))
REQUEST = Schema(4, "request", "client-request", Contract("string"))
RECOMMENDATION = Schema(
    5,
    "recommendation",
    "recommendation",
    Contract("array<string>", null_elements=False),
)

REGISTERED_SCHEMAS = (USER, PRODUCT, BAN, REQUEST, RECOMMENDATION)


def build_log_columns(offset_col: str, time_col: str) -> list[Column]:
    """Build the offset, partition and timestamp columns for records written to a topic directory.

    The offset is an existing id from the source, so a record's position is deterministic across runs.
    """
    return [
        F.col(offset_col).alias("log_offset"),
        F.lit(0).alias("log_partition"),
        F.col(time_col).alias("log_time"),
    ]


def resolve_schemas(
    records: DataFrame, schemas: tuple[Schema, ...] = REGISTERED_SCHEMAS
) -> DataFrame:
    """Parse payloads into `schema_id`, `schema_name` and `json_text`, reporting the first failed check in `status`.

    The schema is resolved by id regardless of topic, and only the top-level JSON type is validated.
    """
    name_cases = " ".join(
        f"WHEN {schema.id} THEN '{schema.name}'" for schema in schemas
    )
    type_check_cases = " ".join(
        f"WHEN {schema.id} THEN {is_json_kind('_json', DataType.fromDDL(schema.contract.shape))}"
        for schema in schemas
    )
    status_expr = f"""CASE WHEN payload IS NULL THEN 'null_payload'
                      WHEN schema_id IS NULL THEN 'bad_tag'
                      WHEN schema_name IS NULL THEN 'unknown_schema'
                      WHEN _json IS NULL THEN 'bad_json'
                      WHEN CASE schema_id {type_check_cases} END THEN 'ok'
                      ELSE 'wrong_shape' END"""
    unpacked_df = records.withColumns(
        {"schema_id": tag_id(F.col("payload")), "_body": tag_body(F.col("payload"))}
    )
    resolved_df = unpacked_df.withColumn(
        "schema_name", F.expr(f"CASE schema_id {name_cases} END")
    )
    return parse_json(resolved_df, "_body", "_json").selectExpr(
        *records.columns,
        f"{status_expr} AS status",
        "schema_id",
        "schema_name",
        "if(schema_name IS NOT NULL AND _json IS NOT NULL, _body, NULL) AS json_text",
    )
