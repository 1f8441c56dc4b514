"""Validate records from multiple topics against their data contracts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.tags import tag_body, tag_id
from topicmill.operators.contracts import (
    IS_VALID,
    JSON_NULL,
    UNDECODABLE,
    WRONG_SHAPE,
    parse_json,
)
from topicmill.operators.json_schema import SchemaDocument, make_violation, violations
from topicmill.sources.tables import VersionedTable
from topicmill.topics.registry import PRODUCT, USER, Schema

NOT_OBJECT = "not_object"


def validate_contracts(
    records: DataFrame, schemas: Sequence[Schema] = (USER, PRODUCT)
) -> DataFrame:
    """Deduplicate the records in each schema's topic and add a `verdict`. The schemas must describe JSON objects."""
    validated_dfs = [
        schema.decode(schema.own_records(records).distinct()).select(
            *records.columns, "verdict"
        )
        for schema in schemas
    ]
    return reduce(DataFrame.union, validated_dfs).replace(
        [JSON_NULL, WRONG_SHAPE], NOT_OBJECT, "verdict"
    )


def split_by_contract(records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate and store the user and product records, and return the valid and rejected DataFrames.

    Both are written in one pass, with raw bytes and `verdict`, to the `outcome=valid` and `outcome=rejected` partitions.
    """
    return _write_and_split_by_outcome(validate_contracts(records), IS_VALID, path)


def validate_json_schemas(
    records: DataFrame, schemas_by_topic: Mapping[str, SchemaDocument]
) -> DataFrame:
    """Deduplicate the records of the topics in `schemas_by_topic` and add all their JSON Schema `violations`.

    Any schema id is accepted. A payload without a schema tag or strict JSON is reported as undecodable at the root path.
    """
    deduplicated_df = records.filter(
        F.col("topic").isin(list(schemas_by_topic))
    ).distinct()
    json_text = F.when(tag_id(F.col("payload")).isNotNull(), tag_body(F.col("payload")))
    violations_expr = F.when(F.isnull("_json"), make_violation(F.lit(""), UNDECODABLE))
    for topic, json_schema in schemas_by_topic.items():
        violations_expr = violations_expr.when(
            F.col("topic") == topic, violations(json_schema, F.col("_json"))
        )
    parsed_df = parse_json(
        deduplicated_df.withColumn("_text", json_text), "_text", "_json"
    )
    return parsed_df.select(*records.columns, violations_expr.alias("violations"))


def split_by_json_schema(
    records: DataFrame, schemas_by_topic: Mapping[str, SchemaDocument], path: str
) -> tuple[DataFrame, DataFrame]:
    """Like `split_by_contract`, but using per-topic JSON Schemas. Rejected records keep their raw bytes and `violations`."""
    return _write_and_split_by_outcome(
        validate_json_schemas(records, schemas_by_topic), "size(violations) = 0", path
    )


def _write_and_split_by_outcome(
    validated_df: DataFrame, valid_condition: str, path: str
) -> tuple[DataFrame, DataFrame]:
    validated_df = validated_df.selectExpr(
        "*", f"if({valid_condition}, 'valid', 'rejected') AS outcome"
    )
    table = VersionedTable(
        validated_df.sparkSession,
        path,
        validated_df.schema,
        partition_by=["outcome"],
        rebalance=False,
    )
    stored_df = table.replace(validated_df)
    return stored_df.filter("outcome = 'valid'").drop("outcome"), stored_df.filter(
        "outcome = 'rejected'"
    ).drop("outcome")
