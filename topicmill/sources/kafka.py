"""Kafka topics as sources and sinks. Requires the `spark-sql-kafka-0-10` package on the classpath.

An address has the form `kafka://host:port[,host:port]/topic[,topic][?option=value&...]`. The options are
passed to Spark's Kafka connector, for example `kafka.security.protocol=SSL`.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Maps record metadata columns to their names in the Kafka connector.
CONNECTOR_COLUMNS = {
    "log_offset": "offset",
    "log_partition": "partition",
    "log_time": "timestamp",
    "topic": "topic",
}


def is_kafka_address(location: str) -> bool:
    """Return whether a location is a Kafka address rather than a file path."""
    return location.startswith("kafka://")


def _parse_connection_options(address: str) -> dict[str, str]:
    url_parts = urlsplit(address)
    return {
        "kafka.bootstrap.servers": url_parts.netloc,
        **dict(parse_qsl(url_parts.query)),
    }


def build_read_options(address: str, batch_limit: int | None = None) -> dict[str, str]:
    """Build the connector options for reading the address's topics from the earliest offset."""
    rate_limit_options = (
        {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
    )
    topics = urlsplit(address).path.strip("/")
    return {
        "subscribe": topics,
        "startingOffsets": "earliest",
        **rate_limit_options,
        **_parse_connection_options(address),
    }


def build_write_options(address: str) -> dict[str, str]:
    """Build the connector options for writing to the address's topic or, if it has none, to each record's topic."""
    topic = urlsplit(address).path.strip("/")
    return {**({"topic": topic} if topic else {}), **_parse_connection_options(address)}


def load(
    reader: DataFrameReader | DataStreamReader,
    address: str,
    schema: str,
    batch_limit: int | None = None,
) -> DataFrame:
    """Read the address's topics into a DataFrame with the given `schema`."""
    return from_connector_rows(
        reader.format("kafka")
        .options(**build_read_options(address, batch_limit))
        .load(),
        schema,
    )


def from_connector_rows(kafka_df: DataFrame, schema: str) -> DataFrame:
    """Convert Kafka connector rows to a topic schema whose last two columns are the key and value."""
    *metadata_fields, key_field, value_field = StructType.fromDDL(schema).fields
    if not metadata_fields or any(
        field.name not in CONNECTOR_COLUMNS for field in metadata_fields
    ):
        raise ValueError(f"Not the schema of a topic: {schema}")
    return kafka_df.select(
        *[
            F.col(CONNECTOR_COLUMNS[field.name]).alias(field.name)
            for field in metadata_fields
        ],
        F.col("key").cast(key_field.dataType).alias(key_field.name),
        F.col("value").cast(value_field.dataType).alias(value_field.name),
    )
