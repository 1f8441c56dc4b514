"""Profile the JSON fields and types observed for each topic and schema id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.tags import tag_body, tag_id
from topicmill.operators.contracts import parse_json
from topicmill.operators.joins import join_groups
from topicmill.operators.json_schema import extract_paths_and_kinds
from topicmill.session import materialize

PRODUCER_KEYS = ["topic", "schema_id"]


def profile_schemas(records: DataFrame) -> DataFrame:
    """Return value and record counts, record share and first/last seen times per topic, schema id, `path` and `kind`.

    Only distinct records with a schema tag and strict JSON are counted, whether or not the id is registered. Each
    record is fully traversed in one expression, so only per-path counts are shuffled after deduplication.
    """
    tagged_df = (
        records.withColumn("schema_id", tag_id(F.col("payload")))
        .filter("schema_id IS NOT NULL")
        .distinct()
    )
    parsed_df = parse_json(
        tagged_df.withColumn("text", tag_body(F.col("payload"))), "text", "json"
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    path_entries = F.when(
        F.isnotnull("json"),
        extract_paths_and_kinds(F.col("json"), F.regexp_count("text", F.lit(r"[\[{]"))),
    )
    counts_df = materialize(
        parsed_df.select(
            *PRODUCER_KEYS, "log_time", F.explode(F.array(path_entries)).alias("found")
        )
        .selectExpr(
            "*",
            "stack(2, true, found, false, array_distinct(found)) AS (each_value, entries)",
        )
        .selectExpr(*PRODUCER_KEYS, "log_time", "each_value", "inline(entries)")
        .groupBy(*PRODUCER_KEYS, "path", "kind")
        .agg(
            F.count_if("each_value").alias("value_count"),
            F.expr("count_if(NOT each_value) AS record_count"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
        )
    )
    totals_df = (
        counts_df.filter("path = '$'")
        .groupBy(*PRODUCER_KEYS)
        .agg(F.sum("record_count").alias("records"))
    )
    return join_groups(counts_df, totals_df, PRODUCER_KEYS).selectExpr(
        *counts_df.columns[:-2],
        "record_count / records AS record_share",
        "first_seen",
        "last_seen"
    )
