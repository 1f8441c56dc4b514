"""Exact running and distinct counts on a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def running_totals(
    stream: DataFrame, keys: Sequence[str], amount_column: str
) -> DataFrame:
    """Return the running `total` and an `is_new` flag for each combination of `keys` in a micro-batch.

    Requires update mode. Counting the new combinations gives an exact distinct count with one small state store
    entry per combination instead of a set per group. Unlike `dropDuplicates`, this aggregates before the shuffle,
    so a hot key does not overload a single task.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.sum(amount_column).alias("total"),
            F.expr("min(_batch_time) = max(_batch_time) AS is_new"),
        )
    )
