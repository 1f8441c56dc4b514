"""Skew-resistant ordered window calculations per key.

A window sorts all rows of a key in one task. Here, sampling detects the hot keys, and some of their
sampled rows become slice boundaries. The window then runs on each slice between two boundaries, and a
small carry table propagates the aggregate of earlier slices to later ones. Without a hot key the plan
is a plain window. The sample only balances the work; every row contributes to the result.

All functions eagerly run one Spark job over a few columns, so `rows` should be cheap to recompute.
`order` is ascending and should be unique within a key, since tied rows share a slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.keys import hash_sort_prefix
from topicmill.operators.joins import join_groups
from topicmill.settings import MAX_SLICE_BOUNDARIES, SLICE_ROWS

# Sampling several rows per slice keeps the slices roughly equal in size.
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class _WindowAggregate:
    """An associative aggregate in three forms: over a window frame, over a slice, and merged with a carry."""

    over_frame: Callable[[str], Column]
    over_slice: Callable[[str, str], Column]
    with_carry: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc


def _last_non_null(column: str) -> Column:
    return F.last(column, ignorenulls=True)


_LATEST = _WindowAggregate(_last_non_null, F.max_by, F.coalesce)
_EARLIEST = _WindowAggregate(_last_non_null, F.min_by, F.coalesce, F.desc)
_SUM = _WindowAggregate(
    F.sum,
    lambda value, _: F.sum(value),
    lambda local, carry: F.coalesce(local + carry, local, carry),
)


def with_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    into: str,
    drop_copies: bool = False,
) -> DataFrame:
    """Add the last non-null `value` per key, up to and including the current row.

    With `drop_copies`, rows are also deduplicated on `keys` and `order`, without an extra shuffle.
    """
    return _with_running_aggregate(
        rows,
        keys,
        order,
        value,
        into,
        _LATEST,
        include_own=True,
        drop_copies=drop_copies,
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, into: str
) -> DataFrame:
    """Add the last non-null `value` per key before the current row."""
    return _with_running_aggregate(
        rows, keys, order, value, into, _LATEST, include_own=False
    )


def with_next(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, into: str
) -> DataFrame:
    """Add the first non-null `value` per key after the current row."""
    return _with_running_aggregate(
        rows, keys, order, value, into, _EARLIEST, include_own=False
    )


def with_running_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, into: str
) -> DataFrame:
    """Add the running sum of `value` per key, up to and including the current row."""
    return _with_running_aggregate(
        rows, keys, order, value, into, _SUM, include_own=True
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], into: str
) -> DataFrame:
    """Add a 1-based bigint row number per key."""
    return with_running_sum(rows, keys, order, F.lit(1), into)


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has more rows than fit in one slice. Reads only the key columns."""
    slice_rows = SLICE_ROWS.of(rows.sparkSession)
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    sample_df = rows.select(*keys).sample(samples_per_slice / slice_rows, seed=0)
    return (
        not sample_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > samples_per_slice)
        .isEmpty()
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    into: str,
    aggregate: _WindowAggregate,
    include_own: bool,
    drop_copies: bool = False,
) -> DataFrame:
    def apply_window(df: DataFrame, *partition_columns: str) -> DataFrame:
        keyed_df = df.withColumn("_sort_key", hash_sort_prefix(*partition_columns))
        window = Window.partitionBy("_sort_key", *partition_columns).orderBy(
            *map(aggregate.direction, order)
        )
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
        agg_columns = {into: aggregate.over_frame("_value").over(frame)}
        if not drop_copies:
            return keyed_df.withColumns(agg_columns).drop("_sort_key")
        is_first = F.rank().over(window) == F.row_number().over(window)
        return (
            keyed_df.withColumns({**agg_columns, "_is_first": is_first})
            .filter("_is_first")
            .drop("_sort_key", "_is_first")
        )

    boundaries = _sample_cuts(rows, keys, order)
    values_df = rows.withColumn("_value", value)
    if boundaries is None:
        return apply_window(values_df, *keys).drop("_value")

    carries_df = _compute_slice_carries(
        values_df.filter(boundaries.is_hot() & value.isNotNull()), boundaries, aggregate
    )
    windowed_df = apply_window(
        values_df.withColumn(
            "_slice", F.when(boundaries.is_hot(), boundaries.slice_number())
        ),
        *keys,
        "_slice",
    )
    return join_groups(windowed_df, carries_df, [*keys, "_slice"], "left").select(
        *rows.columns, aggregate.with_carry(F.col(into), F.col("_carry")).alias(into)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries of the hot keys. `places` is a constant, sorted array of `count` (keys, order) structs."""

    keys: Sequence[str]
    order: Sequence[str]
    places: Column
    count: int
    key_hashes: list[int]

    def is_hot(self) -> Column:
        """Return whether the row's key has any slice boundaries."""
        return F.expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(map(str, self.key_hashes))})"
        )

    def slice_number(self) -> Column:
        """Return the number of boundaries at or before the row, using binary search."""
        sort_key = F.struct(*self.keys, *self.order)
        strides = F.lit(
            [1 << power for power in reversed(range(self.count.bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(self.places, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)


def _sample_cuts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Sample up to `MAX_SLICE_BOUNDARIES` boundaries, spread evenly over the keys that fill at least two slices.

    Return None if no key is that large.
    """
    slice_rows = SLICE_ROWS.of(rows.sparkSession)
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    sort_key_sql = ", ".join([*keys, *order])
    hot_keys_df = (
        rows.select(*keys, *order)
        .filter(
            f"pmod(xxhash64({sort_key_sql}), {slice_rows // samples_per_slice}) = 0"
        )
        .distinct()
        .orderBy(F.expr(f"hash({sort_key_sql})"))
        .limit(MAX_SLICE_BOUNDARIES.of(rows.sparkSession) * samples_per_slice)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg(
            F.expr(
                f"filter(sort_array(collect_list(({sort_key_sql}))), (cut, i) -> (i + 1) % {samples_per_slice} = 0) AS cuts"
            )
        )
        .filter("size(cuts) > 1")
    )
    summary_exprs = [
        "to_json(flatten(collect_list(cuts)))",
        "sum(size(cuts))",
        "collect_list(key_hash)",
    ]
    boundaries_json, boundary_count, key_hashes = hot_keys_df.selectExpr(
        summary_exprs
    ).first()
    if not boundary_count:
        return None
    sorted_boundaries = F.sort_array(
        F.from_json(F.lit(boundaries_json), hot_keys_df.schema["cuts"].dataType)
    )
    return _SliceBoundaries(keys, order, sorted_boundaries, boundary_count, key_hashes)


def _compute_slice_carries(
    hot_values_df: DataFrame, boundaries: _SliceBoundaries, aggregate: _WindowAggregate
) -> DataFrame:
    """Compute the aggregate carried into each slice of a hot key. Returns at most two rows per boundary."""
    adjacent_slices_df = (
        hot_values_df.sparkSession.range(0, 1, 1, 1)
        .select(F.posexplode(boundaries.places).alias("number", "cut"))
        .selectExpr(
            *[f"cut.{key}" for key in boundaries.keys],
            "explode(array(number, number + 1)) AS _slice",
        )
    )
    slice_totals_df = (
        hot_values_df.select(
            *boundaries.keys,
            boundaries.slice_number().alias("_slice"),
            F.struct(*boundaries.order).alias("_at"),
            "_value",
        )
        .unionByName(adjacent_slices_df, allowMissingColumns=True)
        .groupBy("_slice", *boundaries.keys)
        .agg(aggregate.over_slice("_value", "_at").alias("_total"))
    )
    slice_window = Window.partitionBy(*boundaries.keys).orderBy(
        aggregate.direction("_slice")
    )
    carry = aggregate.over_frame("_total").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_totals_df.select(*boundaries.keys, "_slice", carry.alias("_carry"))
