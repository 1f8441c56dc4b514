"""Shuffle a corpus into shards of equal row counts, using only built-in Spark functions.

This is a two-pass external shuffle. Rows are partitioned by a seeded hash into buckets that fit in memory, each
bucket gets a Fisher-Yates shuffle, and the concatenated buckets are split into shards.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.arrays import let
from topicmill.llm.repeats import find_duplicate_hash_classes, rehash_duplicates
from topicmill.llm.rows import prefix_sums, unique_column_name, text_or_empty
from topicmill.llm.scratch import ScratchDir, store

# Per-row overhead in a bucket, excluding the text. This also caps the number of rows per bucket.
ROW_OVERHEAD_BYTES = 512


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a contiguous zero-based position within that shard.

    Shard row counts differ by at most one; with fewer rows than shards, some are empty. The order depends on the
    rows, `seed` and `bucket_bytes`, but not on the input partitioning. Duplicate texts are distributed like any other
    rows, even if their `doc_id` is also equal or null; in that case it is unspecified which duplicate gets which of
    their slots. A null text is placed like an empty one and stays null. See the package docstring for shared rules.

    After duplicate rows are rehashed, all rows are shuffled once, and each output partition holds whole buckets.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    hash_col, bucket_col, row_num_col, plan_col = (
        unique_column_name(docs, name)
        for name in ("drawn", "bucket", "arrival", "plan")
    )
    docs = docs.withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", text_or_empty()))
    with ScratchDir(docs.sparkSession) as scratch:
        hashes = scratch.store(
            docs.select(hash_col, F.octet_length(text_or_empty()).alias("size"))
        )
        num_rows, total_bytes = hashes.agg(F.count("*"), F.sum("size")).first()
        num_buckets = max(
            ceil(((total_bytes or 0) + num_rows * ROW_OVERHEAD_BYTES) / bucket_bytes),
            num_shards,
        )
        if duplicate_classes := find_duplicate_hash_classes(
            hashes.groupBy(hash_col).count().filter("count > 1"), F.col(hash_col)
        ):
            docs = rehash_duplicates(docs, hash_col, duplicate_classes)
            hashes = docs.select(hash_col)
        bucket_counts = hashes.groupBy(
            F.pmod(hash_col, F.lit(num_buckets)).alias("part")
        ).agg(F.count("*").alias("total"))
        bucket_offsets = store(prefix_sums(bucket_counts))

    permutation = fisher_yates_permutation(
        F.col("total").cast("int"), F.xxhash64(F.lit(seed), "part")
    )
    bucket_plans = bucket_offsets.repartition("part").select(
        F.col("part").alias(bucket_col),
        F.struct("before", permutation.alias("places")).alias(plan_col),
    )
    position = F.col(plan_col).before + F.element_at(
        F.col(plan_col).places, F.col(row_num_col)
    )
    shard = F.call_function("div", position * num_shards, F.lit(max(num_rows, 1)))
    shard_start = F.call_function(
        "div", shard * num_rows + (num_shards - 1), F.lit(num_shards)
    )
    return (
        docs.withColumn(bucket_col, F.pmod(hash_col, F.lit(num_buckets)))
        .withColumn(
            row_num_col,
            F.row_number().over(
                Window.partitionBy(bucket_col).orderBy(hash_col, "doc_id")
            ),
        )
        # The plans hold one integer per document, so avoid a broadcast join however small the offsets table looks.
        .join(bucket_plans.hint("merge"), bucket_col)
        .withColumns({"shard": shard.cast("int"), "slot": position - shard_start})
        .drop(hash_col, bucket_col, row_num_col, plan_col)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write `shuffle_into_shards` output to new `path/shard=N` partitions, sorted by slot per file, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates_permutation(size: Column, seed: Column) -> Column:
    """Return an array with the final position of each of `size` items (at least one) after a Fisher-Yates shuffle.

    Step i swaps item i with the item at a random position from 0 to i. SQL arrays are immutable, so the swaps are
    traced instead: an item stays where it is until the next step j that draws its position, which moves it to
    position j. The resulting chains of moves are resolved by pointer doubling.
    """

    def build_swap_events(step: Column) -> Column:
        random_position = F.pmod(F.xxhash64(seed, step), step + 1).cast("int")
        return F.array(
            F.struct(
                step.alias("place"), step.alias("step"), F.lit(False).alias("drawn")
            ),
            F.struct(
                random_position.alias("place"),
                step.alias("step"),
                F.lit(True).alias("drawn"),
            ),
        )

    def build_pointers(sorted_events: Column) -> Column:
        def to_pointer(event: Column, index: Column) -> Column:
            next_event = F.get(sorted_events, index + 1)
            target = F.when(next_event.place == event.place, next_event.step).otherwise(
                event.place
            )
            return F.struct(event.drawn, event.step, target.alias("target"))

        return F.sort_array(F.transform(sorted_events, to_pointer)).target

    def resolve_pointers(pointers: Column) -> Column:
        chain_ends = F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(size))),
            F.slice(pointers, 1, size),
            lambda targets, _: F.transform(
                targets, lambda target: F.get(targets, target)
            ),
        )
        first_moves = F.slice(pointers, size + 1, size)

        def get_final_positions(ends: Column) -> Column:
            # An item that no later step displaces stays at its drawn position, which is at most its step index.
            return F.transform(
                first_moves,
                lambda dest, step: F.when(dest > step, F.get(ends, dest)).otherwise(
                    dest
                ),
            )

        return let(chain_ends, get_final_positions)

    sorted_events = F.sort_array(
        F.flatten(F.transform(F.sequence(F.lit(0), size - 1), build_swap_events))
    )
    return let(let(sorted_events, build_pointers), resolve_pointers)
