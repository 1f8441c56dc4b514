"""Small-file compaction for archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.session import materialize, empty_dataframe
from topicmill.sources.compacted import (
    COLUMNS,
    INVENTORY,
    TAKEN,
    Archive,
    get_partition_columns,
)
from topicmill.sources.filesystem import Location, require_existing_path
from topicmill.sources.inputs import POSITION_COLUMNS
from topicmill.sources.tables import BATCH_COLUMN, resolve_current_folder

TARGET_FILE_BYTES = 512 * 1024 * 1024
# Uncompressed size of a record's partition, offset and timestamp.
RECORD_OVERHEAD_BYTES = 20

REPORT_SCHEMA = (
    "topic string, log_day date, record_count bigint, payload_bytes bigint, first_time timestamp, "
    "last_time timestamp, files_before bigint, files_after bigint"
)


class CompactedArchive(Archive):
    """Compacts records of any schema, partitioned by topic (if present) and UTC day.

    Compaction is incremental: each run ingests only new files and rewrites only the affected partitions. The new
    generation is verified before an atomic rename commits it, so an interrupted or failed run changes nothing. Source
    files are left untouched, and a job may keep appending to the source.
    """

    def __init__(
        self, spark: SparkSession, path: str, target_file_bytes: int = TARGET_FILE_BYTES
    ):
        super().__init__(spark, path)
        self.target_file_bytes = target_file_bytes

    def compact(self, source: str | None = None) -> DataFrame:
        """Compact the new records under `source`, which defaults to the archive's own folder.

        Each file targets `target_file_bytes` of uncompressed records, and a partition's file count never increases.
        Returns current statistics for each partition, including file counts before and after its last rewrite.
        """
        source = require_existing_path(self.spark, source or self.path)
        if resolve_current_folder(self.spark, source) != source:
            raise ValueError(
                f"{source} is no archive: each of its versions replaces the one before"
            )
        new_records = self.uncompacted(source)
        if new_records is not None and not new_records.isEmpty():
            self._add_generation(new_records, source)
        inventory = self.notes(INVENTORY)
        return (
            empty_dataframe(self.spark, REPORT_SCHEMA)
            if inventory is None
            else inventory.drop(BATCH_COLUMN)
        )

    def _add_generation(self, new_records: DataFrame, source: str) -> None:
        records = self.with_compacted(
            new_records,
            among=new_records.select(*get_partition_columns(new_records.columns)),
        )
        stats_before = materialize(_compute_partition_stats(records))
        prev_inventory = self.notes(INVENTORY)
        generations = self.generations(records.drop("_file").schema)
        generation = generations.next_batch()
        partition_cols = generations.partition_by

        def verify_and_write_metadata(folder: str) -> None:
            staged_df = self.spark.read.schema(generations.schema).parquet(folder)
            stats_after = _compute_partition_stats(
                staged_df.withColumn("_file", F.col("_metadata.file_path")).fillna(
                    "", partition_cols
                )
            )
            join_keys = [*partition_cols, "record_count", "checksum"]
            report = stats_after.join(
                stats_before.selectExpr(*join_keys, "files AS files_before"),
                join_keys,
                "full",
            ).selectExpr(
                *partition_cols,
                *(
                    "record_count",
                    "payload_bytes",
                    "first_time",
                    "last_time",
                    "files_before",
                    "files AS files_after",
                ),
                f"{generation}L AS {BATCH_COLUMN}",
            )
            report = (
                report
                if prev_inventory is None
                else report.union(
                    prev_inventory.join(stats_before, partition_cols, "left_anti")
                )
            )
            report.write.parquet(f"{folder}/{INVENTORY}")
            stored_report = self.spark.read.schema(report.schema).parquet(
                f"{folder}/{INVENTORY}"
            )
            if (
                mismatch := stored_report.filter(
                    "files_before IS NULL OR files_after IS NULL"
                )
                .select(*partition_cols)
                .first()
            ):
                raise RuntimeError(
                    f"Compaction changed the records of {' on '.join(map(str, mismatch))}"
                )
            self._taken(new_records, source).write.parquet(f"{folder}/{TAKEN}")
            empty_dataframe(self.spark, generations.schema).write.parquet(
                f"{folder}/{COLUMNS}"
            )

        generations.append(
            self._in_target_files(records, stats_before),
            generation,
            verify_and_write_metadata,
        )

    def _taken(self, new_records: DataFrame, source: str) -> DataFrame:
        source_col = F.lit(Location(self.spark, source).qualified()).alias("source")
        if "_batch" in new_records.columns:
            return new_records.select(
                source_col,
                F.expr("max(bigint(_batch)) AS last_batch"),
                F.expr("string(NULL) AS _file"),
            )
        return new_records.select(
            source_col, F.expr("bigint(NULL) AS last_batch"), "_file"
        ).distinct()

    def _in_target_files(
        self, records: DataFrame, partition_stats: DataFrame
    ) -> DataFrame:
        """Repartition to one task per output file, so that large topic/day partitions are written in parallel."""
        partition_cols = get_partition_columns(records.columns)
        sort_cols = [
            column
            for column in (*POSITION_COLUMNS, "log_time")
            if column in records.columns
        ]
        file_count_sql = f"least(ceil(record_bytes / {self.target_file_bytes}), files)"
        # The unpartitioned window is cheap: its input has only one row per topic and day.
        last_task_sql = (
            f"sum({file_count_sql}) OVER (ORDER BY {', '.join(partition_cols)})"
        )
        task_ranges = partition_stats.selectExpr(
            *partition_cols,
            f"{file_count_sql} AS _files",
            f"{last_task_sql} AS _last_task",
        )
        task_id = F.expr(
            f"int(_last_task - 1 - pmod(xxhash64({', '.join(sort_cols)}), _files))"
        )
        task_count = partition_stats.selectExpr(
            f"coalesce(sum({file_count_sql}), 1)"
        ).first()[0]
        return (
            records.join(task_ranges, partition_cols)
            .repartitionById(task_count, task_id)
            .sortWithinPartitions(*partition_cols, *sort_cols)
        )


def _compute_partition_stats(records: DataFrame) -> DataFrame:
    partition_cols = get_partition_columns(records.columns)
    dtypes = {
        f"`{name}`": dtype
        for name, dtype in sorted(records.dtypes)
        if name not in (*partition_cols, "_file")
    }
    # Spark cannot hash maps, so serialize nested types to JSON first.
    value_cols = [
        F.to_json(name) if "<" in dtype else F.col(name)
        for name, dtype in dtypes.items()
    ]
    var_length_cols = [
        col
        for col, dtype in zip(value_cols, dtypes.values())
        if dtype in ("string", "binary") or "<" in dtype
    ]
    record_bytes = sum(
        (F.coalesce(F.octet_length(col), F.lit(0)) for col in var_length_cols),
        F.lit(RECORD_OVERHEAD_BYTES),
    )
    payload_bytes = (
        "coalesce(octet_length(payload), 0)" if "payload" in records.columns else "0"
    )
    return records.groupBy(*partition_cols).agg(
        F.count("*").alias("record_count"),
        F.expr(f"sum({payload_bytes}) AS payload_bytes"),
        F.sum(record_bytes).alias("record_bytes"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
        F.bit_xor(F.xxhash64(*value_cols)).alias("checksum"),
        F.count_distinct("_file").alias("files"),
    )
