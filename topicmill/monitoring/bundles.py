"""Parse JSON metric bundles and publish their latest values as a text exposition page for scraping."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.json import expand_json_fields
from topicmill.functions.text import has_content, six_decimals, decode_utf8
from topicmill.operators.contracts import IS_INVALID, IS_VALID, Contract, decode_json
from topicmill.sources.inputs import POSITION_COLUMNS
from topicmill.sources.tables import (
    BatchTable,
    KeyedTable,
    VersionedTable,
    merge_latest_by,
)
from topicmill.streaming.jobs import TopicJob
from topicmill.topics.registry import METRICS_TOPIC, REJECT_SCHEMA

ENTRY_SCHEMA = "struct<Name:string, Type:string, Description:string, Value:double>"
BUNDLE_CONTRACT = Contract(f"map<string, {ENTRY_SCHEMA}>")

METRIC_COLUMNS = ["metric_name", "metric_type", "description", "metric_value"]
# The HELP, TYPE and sample lines emitted for each metric.
EXPOSITION_FORMAT = "# HELP %1$s %2$s\n# TYPE %1$s %3$s\n%1$s %4$s"


def validate_bundles(records: DataFrame) -> DataFrame:
    """Add `json_text` and the bundle-level validation result, `verdict`."""
    return decode_json(
        records.withColumn("json_text", decode_utf8(F.col("payload"))),
        "json_text",
        BUNDLE_CONTRACT,
    ).drop("value")


def explode_bundle_entries(validated: DataFrame) -> DataFrame:
    """Return one row per named entry. `entry_no` is its position in the source JSON; its key is discarded."""
    # Variants sort their keys, so parse the text as a map to preserve the source order.
    ordered_entries = validated.filter(IS_VALID).selectExpr(
        *POSITION_COLUMNS,
        "explode(array(map_entries(from_json(json_text, 'map<string, string>')))) AS written",
    )
    is_overridden = (
        "array_contains(slice(written.key, place + 2, size(written)), entry.key)"
    )
    deduplicated_values = f"""if(
        size(array_distinct(written.key)) = size(written),
        written.value,
        transform(written, (entry, place) -> if({is_overridden}, NULL, entry.value)))"""
    return (
        ordered_entries.selectExpr(
            *POSITION_COLUMNS, f"posexplode({deduplicated_values}) AS (place, entry)"
        )
        .select(
            *POSITION_COLUMNS,
            F.col("place") + 1,
            expand_json_fields(F.col("entry"), ENTRY_SCHEMA),
        )
        .toDF(*POSITION_COLUMNS, "entry_no", *METRIC_COLUMNS)
        .filter(has_content(F.col("metric_name")))
    )


def flatten_bundles(records: DataFrame, rejects_path: str) -> DataFrame:
    """Deduplicate and flatten the metrics topic's records. Malformed bundles are written to `rejects_path`."""
    validated = validate_bundles(
        records.filter(F.col("topic") == METRICS_TOPIC).distinct()
    )
    VersionedTable(records.sparkSession, rejects_path, REJECT_SCHEMA).replace(
        validated.filter(IS_INVALID)
    )
    return explode_bundle_entries(validated)


def _format_exposition_lines() -> Column:
    value = six_decimals(F.col("metric_value"))
    return F.format_string(
        EXPOSITION_FORMAT, "metric_name", "description", "metric_type", value
    )


class MetricsExposition(TopicJob):
    """Maintains the latest entry per metric name and an exposition page of all metrics. Metrics never expire.

    The page is the concatenation of its files in filename order. It lists the metrics sorted by name,
    after an optional header comment.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: str = METRICS_TOPIC,
        comment: str | None = None,
    ):
        super().__init__(spark, folder, [topic])
        self.comment = comment
        self.latest = KeyedTable(
            spark,
            f"{folder}/latest",
            "log_partition int, log_offset bigint, entry_no int, "
            "metric_name string, metric_type string, description string, metric_value double",
            ["metric_name"],
            merge_latest_by("log_offset", "log_partition", "entry_no"),
        )
        self.page = VersionedTable(
            spark, f"{folder}/page", "lines string", file_format="text"
        )
        self.rejects = BatchTable(spark, f"{folder}/rejects", REJECT_SCHEMA)

    def decode(self, records: DataFrame) -> DataFrame:
        """Add the validation result for each bundle."""
        return validate_bundles(records)

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Quarantine malformed bundles, upsert entries from valid bundles and regenerate the page."""
        self.rejects.append(records.filter(IS_INVALID), batch_id)
        self.latest.upsert(explode_bundle_entries(records), batch_id)
        sections = self.latest.read(before=batch_id + 1).select(
            "metric_name", _format_exposition_lines().alias("lines")
        )
        if self.comment:
            sections = sections.union(
                self.spark.range(1).select(F.lit(""), F.lit(f"# {self.comment}"))
            )
        self.page.append(sections.orderBy("metric_name"), batch_id)

    def metrics(self) -> DataFrame:
        """Return the current metrics, each with its formatted page text as `exposition`."""
        exposition = F.concat(_format_exposition_lines(), F.lit("\n"))
        return self.latest.read().select(
            *METRIC_COLUMNS, exposition.alias("exposition")
        )
