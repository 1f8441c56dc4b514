"""Flatten JSON change data capture (CDC) events read from the topics of arbitrary database tables.

Each event is an envelope with `before` and `after` row images, an `op` and `source.lsn`. The record key is a JSON
object of the table's key columns, or just the value for a single-column key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from topicmill.functions.json import json_object
from topicmill.functions.text import decode_utf8
from topicmill.operators.contracts import (
    IS_INVALID,
    IS_VALID,
    VALID,
    WRONG_TYPE,
    Contract,
    decode_json,
)
from topicmill.sources.inputs import TOPIC_RECORDS
from topicmill.sources.tables import BatchTable
from topicmill.streaming.jobs import TopicJob
from topicmill.topics.registry import REJECT_SCHEMA

# Snapshot read, insert, update and delete.
OPERATIONS = ("r", "c", "u", "d")
UNKNOWN_OPERATION = "unknown_operation"
UNREADABLE_KEY = "unreadable_key"


@dataclass(frozen=True)
class CdcTable:
    """A source table's configuration: its CDC `topic`, `key` columns and `row_type` as a DDL schema string."""

    name: str
    topic: str
    key: Sequence[str]
    row_type: str

    @property
    def fields(self) -> StructType:
        """The row schema, parsed from `row_type`."""
        return StructType.fromDDL(self.row_type)

    def key_of_record(self) -> Column:
        """Parse `record_key` into a struct of the key columns."""
        key_text = decode_utf8(F.col("record_key"))
        wrapped_key = F.concat(F.lit(f'{{"{self.key[0]}":'), key_text, F.lit("}"))
        key_json = F.when(key_text.rlike(r"\A\s*\{"), key_text).otherwise(wrapped_key)
        return F.from_json(
            key_json, StructType([self.fields[column] for column in self.key])
        )

    def decode(self, records: DataFrame) -> DataFrame:
        """Decode this table's records, adding `verdict` (validation result), `lsn` and `flat` (row image as JSON)."""
        # Timestamps and other types that JSON lacks are passed through as variants and only checked to be castable.
        strict_types = (IntegralType, StringType, BooleanType)
        variant_fields = [
            field
            for field in self.fields
            if not isinstance(field.dataType, strict_types)
        ]
        field_types = {
            field.name: (
                "variant" if field in variant_fields else field.dataType.simpleString()
            )
            for field in self.fields
        }
        row_ddl = ", ".join(
            f"`{name}`: {data_type}" for name, data_type in field_types.items()
        )
        envelope = Contract(
            f"before struct<{row_ddl}>, after struct<{row_ddl}>, op string, source struct<lsn:bigint>"
        )
        table_records = records.filter(F.col("topic") == self.topic).withColumn(
            "text", decode_utf8(F.col("payload"))
        )
        events = decode_json(table_records, "text", envelope).withColumns(
            {
                "image": F.expr("if(value.op = 'd', value.before, value.after)"),
                "key": self.key_of_record(),
            }
        )

        def fails_cast(field: StructField) -> Column:
            value = F.col("image")[field.name]
            return (
                value.isNotNull()
                & ~F.is_variant_null(value)
                & value.try_cast(field.dataType).isNull()
            )

        verdict = (
            F.when(
                reduce(or_, (F.col("key")[column].isNull() for column in self.key)),
                UNREADABLE_KEY,
            )
            .when(F.isnull("payload"), VALID)
            .when(F.expr(IS_INVALID), F.col("verdict"))
            .when(
                ~F.coalesce("value.op", F.lit("")).isin(*OPERATIONS), UNKNOWN_OPERATION
            )
            .when(
                reduce(or_, map(fails_cast, variant_fields), F.lit(False)), WRONG_TYPE
            )
            .otherwise(VALID)
        )
        flat_json = F.when(
            F.isnotnull("payload"),
            json_object("image.*", F.expr("value.op = 'd' AS __deleted")),
        )
        return events.select(
            *records.columns,
            verdict.alias("verdict"),
            "value.source.lsn",
            flat_json.alias("flat"),
        )


class ChangeUnwrap(TopicJob):
    """Writes each table's events to `tables/NAME` as flattened records, preserving their keys and log positions.

    Deletes carry the before-image with `__deleted` set to true, and tombstones keep their null value. Malformed
    events and events with an unknown operation are written to `rejects`.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, tables: Sequence[CdcTable]
    ):
        super().__init__(spark, output_dir, [table.topic for table in tables])
        self.tables = {table.name: table for table in tables}
        if not 0 < len(tables) == len(self.tables) == len(set(self.topics)):
            raise ValueError(
                "Give at least one table, each with a name and a topic of its own"
            )
        schema = f"{TOPIC_RECORDS.schema}, lsn bigint"
        self.outputs = {
            name: BatchTable(spark, f"{output_dir}/tables/{name}", schema)
            for name in self.tables
        }
        self.rejects = BatchTable(spark, f"{output_dir}/rejects", REJECT_SCHEMA)

    def decode(self, records: DataFrame) -> DataFrame:
        """Decode each record with its table's schema, replacing the `payload` of valid ones with the flattened JSON."""
        events = reduce(
            DataFrame.union, (table.decode(records) for table in self.tables.values())
        )
        # Keep one payload per record: no output needs both, and the raw envelope is much larger to cache.
        return events.withColumn(
            "payload", F.expr(f"if({IS_VALID}, binary(flat), payload)")
        ).drop("flat")

    def process_new(self, records: DataFrame, batch_id: int) -> None:
        """Append valid records to their table's output and invalid records to `rejects`."""
        valid_records = records.filter(IS_VALID)
        for name, table in self.tables.items():
            self.outputs[name].append(
                valid_records.filter(F.col("topic") == table.topic), batch_id
            )
        self.rejects.append(records.filter(IS_INVALID), batch_id)

    def rows(self, name: str) -> DataFrame:
        """Read a table's output as `key` (struct), `lsn`, `deleted` and `row` (struct). Tombstones have only a key."""
        table = self.tables[name]
        value = F.from_json(
            F.col("payload").cast("string"), table.fields.add("__deleted", "boolean")
        )
        return (
            self.outputs[name]
            .read()
            .select(
                table.key_of_record().alias("key"),
                "lsn",
                F.explode(F.array(value)).alias("row"),
            )
            .select("key", "lsn", F.col("row.__deleted").alias("deleted"), "row")
            .withColumn("row", F.col("row").dropFields("__deleted"))
        )
