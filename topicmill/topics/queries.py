"""Run the topic jobs on a directory of input tables. Outputs are written to the session's shared directory."""

import json
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import lower_hex
from topicmill.session import new_work_folder
from topicmill.sources.inputs import (
    DIRECT_MESSAGES,
    POSITION_COLUMNS,
    TOPIC_RECORDS,
    to_topic_records,
)
from topicmill.topics import (
    archive,
    profile,
    publishing,
    registry,
    transport,
    validation,
)


def topic_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mirror job to completion and return a fingerprint of each mirrored record."""
    job = transport.TopicMirror(spark, new_work_folder(spark, "mirror")).run(
        TOPIC_RECORDS.stream(spark, data_dir)
    )
    return job.target.read().select(
        "topic",
        *POSITION_COLUMNS,
        "log_time",
        lower_hex("record_key").alias("key_hex"),
        F.length("payload").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256"),
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the direct messages to a file sink and return them with their per-key sequence numbers."""
    work_dir = new_work_folder(spark, "publish")
    sink = publishing.FileSink(spark, f"{work_dir}/broker")
    stream = to_topic_records(
        DIRECT_MESSAGES.stream(spark, data_dir), DIRECT_MESSAGES.name
    )
    publishing.TopicPublisher(spark, f"{work_dir}/state", sink, topic="messages").run(
        stream
    )
    return sink.published().selectExpr(
        "source_partition",
        "source_offset",
        "string(key) AS record_key",
        "string(value) AS payload",
        "key_seq",
    )


def schema_tagged_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decode status, schema and JSON text of each distinct record in the schema-tagged topics."""
    records = (
        TOPIC_RECORDS.load(spark, data_dir)
        .filter(F.col("topic") != registry.METRICS_TOPIC)
        .distinct()
    )
    resolved_df = registry.resolve_schemas(records)
    return resolved_df.select(
        "topic", *POSITION_COLUMNS, "status", "schema_id", "schema_name", "json_text"
    )


def contract_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `verdict` of each user and product record, read back from the valid and rejected outputs."""
    valid_df, rejected_df = validation.split_by_contract(
        TOPIC_RECORDS.load(spark, data_dir), new_work_folder(spark, "contracts")
    )
    return valid_df.union(rejected_df).select("topic", *POSITION_COLUMNS, "verdict")


def schema_document_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per JSON Schema violation, using the per-topic schemas in this package's `schemas` directory."""
    schema_files = files(__package__).joinpath("schemas").iterdir()
    schemas_by_topic = {
        file.name.removesuffix(".json"): json.loads(file.read_bytes())
        for file in schema_files
    }
    records = TOPIC_RECORDS.load(spark, data_dir)
    work_dir = new_work_folder(spark, "violations")
    _, rejected_df = validation.split_by_json_schema(
        records, schemas_by_topic, work_dir
    )
    return rejected_df.select("topic", *POSITION_COLUMNS, F.inline("violations"))


def topic_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types observed for each topic and schema id, with first and last seen times."""
    return profile.profile_schemas(TOPIC_RECORDS.load(spark, data_dir))


def user_record_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user archive job to completion and return the archived records."""
    job = archive.UserArchive(spark, new_work_folder(spark, "user-archive")).run(
        TOPIC_RECORDS.stream(spark, data_dir)
    )
    return job.users.read().select(*POSITION_COLUMNS, "name", "datetime_text")


def routed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routed archive job to completion and return the union of archived products and requests."""
    job = archive.RoutedArchive(spark, new_work_folder(spark, "routed-archive")).run(
        TOPIC_RECORDS.stream(spark, data_dir)
    )
    products_df = job.products("product_id", "name", "category").selectExpr(
        "'product' AS kind", "*"
    )
    requests_df = job.requests().selectExpr(
        "'request' AS kind", *POSITION_COLUMNS, "term AS request_text"
    )
    return products_df.unionByName(requests_df, allowMissingColumns=True)
