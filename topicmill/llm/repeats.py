"""Give duplicate rows distinct hashes so that each copy can be sampled independently."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.rows import unique_column_name
from topicmill.llm.scratch import store

# Number of hash classes (buckets). Only classes that contain a duplicate hash are materialized and shuffled.
HASH_CLASSES = 1 << 14
# Copies of a row are numbered in runs of at most this many rows.
RUN_ROWS = 1 << 16


def find_duplicate_hash_classes(duplicates: DataFrame, row_hash: Column) -> list[int]:
    """Return the sorted hash classes of `duplicates`: at most `HASH_CLASSES` values, and none for an empty table."""
    return sorted(
        row[0]
        for row in duplicates.select(F.pmod(row_hash, F.lit(HASH_CLASSES)))
        .distinct()
        .collect()
    )


def rehash_duplicates(
    df: DataFrame, hash_col: str, hash_classes: list[int]
) -> DataFrame:
    """Number the rows that share a value in `hash_col`, and rehash all but the first with that number as a salt.

    `hash_classes` must cover all duplicate hashes. The resulting hashes do not depend on the partitioning. Each window
    partition holds either one run of a row's copies or one count per run, so any number of duplicates is supported.
    The runs are materialized so that retried tasks produce the same numbering.
    """
    id_col, run_col, offset_col = (
        unique_column_name(df, name) for name in ("serial", "run", "before")
    )
    is_candidate = F.expr(
        f"pmod({hash_col}, {HASH_CLASSES}) IN ({', '.join(map(str, hash_classes))})"
    )
    candidates = store(
        df.filter(is_candidate).withColumn(id_col, F.monotonically_increasing_id())
    )
    candidates = candidates.withColumn(run_col, F.expr(f"{id_col} div {RUN_ROWS}"))

    run_offset = F.sum("count").over(
        Window.partitionBy(hash_col).orderBy(run_col)
    ) - F.col("count")
    runs = (
        candidates.groupBy(hash_col, run_col)
        .count()
        .select(hash_col, run_col, run_offset.alias(offset_col))
    )
    copy_number = F.col(offset_col) + F.row_number().over(
        Window.partitionBy(hash_col, run_col).orderBy(id_col)
    )
    salted_hash = F.when(copy_number == 1, F.col(hash_col)).otherwise(
        F.xxhash64(hash_col, copy_number)
    )
    rehashed = candidates.join(runs.hint("merge"), [hash_col, run_col]).withColumn(
        hash_col, salted_hash
    )
    return df.filter(~is_candidate).unionByName(
        rehashed.drop(id_col, run_col, offset_col)
    )
