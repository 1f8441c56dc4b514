"""Materialize intermediate tables in the shared directory to truncate lineage and survive executor loss."""

from types import TracebackType
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from topicmill.session import lent_settings, new_work_folder

STEP_SPARK_CONF = {
    # Shuffle files are not needed once a step's table is written, and would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # UDFs process small slices anyway, and several copies of each batch are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Small row groups limit heap usage when writing and reading wide rows.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as a new Parquet table and read it back. The table lasts as long as the shared directory."""
    spark = df.sparkSession
    path = path or new_work_folder(spark, "corpus")
    with lent_settings(spark, STEP_SPARK_CONF):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


class ScratchDir:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_folder(spark, "scratch")
        self._tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. The result is readable until the `with` block exits."""
        self._tables += 1
        return store(df, f"{self._folder}/{self._tables}")

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
