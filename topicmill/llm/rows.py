"""Helpers for joining per-document results back to their rows and numbering rows with distributed prefix sums."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id:bigint, text_hash:bigint>"

# Prefix sums use two window levels: within groups of this many partitions, then across the groups.
PARTS_PER_GROUP = 2048
# Maximum row count for broadcasting a table of a few integer columns; larger tables use a shuffle join.
BROADCAST_ROWS = 2_000_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a row's join key, shared only by rows with the same `doc_id`, text and `extra_cols`."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's `key` and its `text` as UTF-8 bytes."""
    return docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that `build_columns` derives from an expensive `value`, evaluating it only once."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(build_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left join `results` to `docs` and add the columns that `build_columns` derives from each result row.

    The result row is null for unmatched documents. `results` must have at most one row per `key`.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    keyed = docs.withColumn(key_col, row_key() if key is None else key)
    # Never broadcast the results: they grow with the corpus and are many times larger in memory than on disk.
    result_structs = results.select(
        F.col("key").alias(key_col), F.struct("*").alias(result_col)
    ).hint("merge")
    return (
        keyed.join(result_structs, key_col, "left")
        .withColumns(build_columns(F.col(result_col)))
        .drop(key_col, result_col)
    )


def join_texts(subset: DataFrame, texts: DataFrame) -> DataFrame:
    """Join a materialized table with a small subset of the keys to `texts`, shuffling few non-matching texts.

    A fixed-size bitmap with one bit set per key prefilters `texts`. Its false positive rate rises as it fills.
    """
    word_index = F.pmod(F.xxhash64("key"), F.lit(BROADCAST_ROWS))
    bit_mask = F.expr("shiftleft(1L, hash(key))")
    bitmap = subset.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    might_match = (word_index == F.col("word")) & (
        bit_mask.bitwiseAND(F.col("bits")) != 0
    )
    return texts.join(F.broadcast(bitmap), might_match, "left_semi").join(
        subset.hint("merge"), "key"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized table of a few integer columns for broadcast if it has at most `BROADCAST_ROWS` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def prefix_sums(totals: DataFrame) -> DataFrame:
    """Add `before` to `totals(part, total)`: the exclusive prefix sum of `total`, ordered by `part`."""
    grouped = totals.withColumn("group", F.expr(f"part div {PARTS_PER_GROUP}"))
    group_totals = grouped.groupBy("group").agg(F.sum("total").alias("total"))
    group_offsets = group_totals.select(
        "group",
        (F.sum("total").over(Window.orderBy("group")) - F.col("total")).alias("base"),
    )
    local_offset = F.sum("total").over(
        Window.partitionBy("group").orderBy("part")
    ) - F.col("total")
    return grouped.join(group_offsets, "group").select(
        "part", "total", (F.col("base") + local_offset).alias("before")
    )


def with_partition_offsets(df: DataFrame, size: Column) -> DataFrame:
    """Add `before` to a materialized table: the total `size` of all rows with a lower `part`."""
    offsets = prefix_sums(df.groupBy("part").agg(F.sum(size).alias("total"))).drop(
        "total"
    )
    last_part = df.agg(F.max("part")).first()[0] or 0
    return df.join(
        F.broadcast(offsets) if last_part < BROADCAST_ROWS else offsets, "part"
    )
