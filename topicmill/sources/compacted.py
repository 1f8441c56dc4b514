"""Reader for partially or fully compacted archives.

Compacted records are stored under `_compacted`, hidden from the archive's writers and from plain readers. Each
compaction adds a generation containing the (topic, day) partitions it rewrote, an inventory that maps every
partition to its current generation, and a manifest of the input it consumed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.functions.time import utc_date
from topicmill.session import lent_settings, empty_dataframe
from topicmill.sources.filesystem import Location
from topicmill.sources.tables import BATCH_COLUMN, BatchTable

COMPACTED_FOLDER = "_compacted"
# Metadata tables inside a generation. The leading underscore hides them from readers of the records.
INVENTORY = "_notes/inventory"
TAKEN = "_notes/taken"
COLUMNS = "_notes/columns"
# Each manifest row describes consumed input: either a source's batches up to a given id, or a single file.
MANIFEST_SCHEMA = "source string, last_batch bigint, _file string"


def get_partition_columns(columns: list[str]) -> list[str]:
    """Return the columns that compacted records are partitioned by."""
    return ["topic", "log_day"] if "topic" in columns else ["log_day"]


class Archive:
    """A folder of Parquet records with a `log_time`. Intermediate rows also carry `_file` and a UTC `log_day`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def generations(self, schema: StructType | None = None) -> BatchTable:
        """Return the table that stores each compaction generation as a batch."""
        schema = schema or StructType()
        return BatchTable(
            self.spark,
            f"{self.path}/{COMPACTED_FOLDER}",
            schema,
            partition_by=get_partition_columns(schema.names),
            rebalance=False,
        )

    def notes(self, name: str) -> DataFrame | None:
        """Read a metadata table from the latest generation, or return None before the first compaction."""
        generations = self.generations()
        latest_batch_ids = generations.batches()[-1:]
        return (
            self.spark.read.parquet(
                f"{generations.folder_of(*latest_batch_ids)}/{name}"
            )
            if latest_batch_ids
            else None
        )

    def records(self) -> DataFrame:
        """Read all records, both compacted and added since the last compaction."""
        return self.with_compacted(self.uncompacted(self.path)).drop("_file", "log_day")

    def with_compacted(
        self, new_df: DataFrame | None, among: DataFrame | None = None
    ) -> DataFrame:
        """Union `new_df` with the compacted records, optionally reading only the partitions listed in `among`."""
        inventory_df = self.notes(INVENTORY)
        new_df = new_df and new_df.drop("_batch")
        if inventory_df is None:
            if new_df is None:
                raise FileNotFoundError(f"{self.path} holds no records")
            return new_df
        generations = self.generations(self.notes(COLUMNS).schema)
        partition_columns = [BATCH_COLUMN, *generations.partition_by]
        inventory_df = (
            inventory_df
            if among is None
            else inventory_df.join(among, generations.partition_by, "left_semi")
        )
        # Collect one hash per topic and day. As literals, they let Spark prune partitions that were since rewritten.
        generation_ids, partition_hashes = inventory_df.agg(
            F.collect_set(BATCH_COLUMN), F.collect_list(F.xxhash64(*partition_columns))
        ).first()
        compacted_df = generations.read_batches(generation_ids)
        compacted_df = (
            _with_archive_columns(compacted_df)
            if generation_ids
            else compacted_df.withColumn("_file", F.lit(""))
        )
        hashes_sql = ", ".join(map(str, partition_hashes)) or "NULL"
        compacted_df = compacted_df.filter(
            f"xxhash64({', '.join(partition_columns)}) IN ({hashes_sql})"
        ).drop(BATCH_COLUMN)
        return (
            compacted_df
            if new_df is None
            else compacted_df.unionByName(new_df, allowMissingColumns=True)
        )

    def uncompacted(self, source_path: str) -> DataFrame | None:
        """Read the uncompacted records under `source_path` with all their columns, or None if there are no files to read.

        Batch folders are immutable, so only the new ones are read, and their records get a `_batch` column.
        """
        location = Location(self.spark, source_path)
        generations = self.generations()
        manifest_paths = [
            f"{generations.folder_of(batch_id)}/{TAKEN}"
            for batch_id in generations.batches()
        ]
        manifest_df = (
            self.spark.read.schema(MANIFEST_SCHEMA).parquet(*manifest_paths)
            if manifest_paths
            else empty_dataframe(self.spark, MANIFEST_SCHEMA)
        )
        source_table = BatchTable(self.spark, source_path, StructType())
        if batch_ids := source_table.batches():
            last_compacted_id = (
                manifest_df.filter(F.col("source") == location.qualified())
                .agg(F.max("last_batch"))
                .first()[0]
            )
            batch_paths = [
                source_table.folder_of(batch_id)
                for batch_id in batch_ids
                if last_compacted_id is None or batch_id > last_compacted_id
            ]
            return (
                self._read(batch_paths, basePath=source_path).withColumnRenamed(
                    BATCH_COLUMN, "_batch"
                )
                if batch_paths
                else None
            )
        if location.file_size() is None and all(
            name.startswith(("_", ".")) for name in location.children()
        ):
            return None
        return self._read([source_path]).join(manifest_df, "_file", "left_anti")

    def _read(self, paths: list[str], **options: str) -> DataFrame:
        # A partition value such as topic=007 must be read as a string, not inferred as a number.
        with lent_settings(
            self.spark,
            {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"},
        ):
            records_df = self.spark.read.options(mergeSchema=True, **options).parquet(
                *paths
            )
        if (
            dict(records_df.dtypes).get("log_time") != "timestamp"
            or "log_day" in records_df.columns
        ):
            raise ValueError(
                f"The records of {paths[0]} need a timestamp log_time and may have no log_day"
            )
        return _with_archive_columns(records_df)


def _with_archive_columns(records_df: DataFrame) -> DataFrame:
    # Partition paths do not distinguish an empty topic from null, and topics are never null.
    topic_column = (
        {"topic": F.coalesce("topic", F.lit(""))}
        if "topic" in records_df.columns
        else {}
    )
    day_column = (
        {} if "log_day" in records_df.columns else {"log_day": utc_date("log_time")}
    )
    return records_df.withColumns(
        {**topic_column, **day_column, "_file": F.col("_metadata.file_path")}
    )
