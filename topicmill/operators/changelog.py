"""Latest-state and point-in-time queries over a changelog of keyed updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.ordered import has_hot_key, with_latest


def latest_per_key(
    updates: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest full row per key by `order`, including null values, plus any named aggregates.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the shuffle.
    """
    return _pick_row_per_key(updates, keys, order, F.max_by, totals)


def earliest_per_key(
    updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest full row per key by `order`."""
    return _pick_row_per_key(updates, keys, order, F.min_by, {})


def _pick_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        column for column in rows.columns if column not in keys and column not in totals
    ]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias("_picked")
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *[agg_expr.alias(name) for name, agg_expr in totals.items()])
        .select(*keys, "_picked.*", *totals)
    )


def reduce_per_key(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[str], Column]
) -> DataFrame:
    """Group by `keys` and apply `aggregate` to every non-key column."""
    return rows.groupBy(*keys).agg(
        *[
            aggregate(column).alias(column)
            for column in rows.columns
            if column not in keys
        ]
    )


def asof_join(
    events: DataFrame,
    updates: DataFrame,
    *,
    on: Sequence[str],
    event_order: Sequence[str],
    update_order: Sequence[str],
    into: str,
    drop_copies: bool = False,
) -> DataFrame:
    """Join each event to the latest update for its key as of the event time, added as the struct column `into`.

    The struct is null if there is no such update; null keys never match. Both inputs are unioned into one
    timeline per key, so the join costs one shuffle and never fans an event out to multiple updates.

    Args:
        on: join key columns, present on both sides.
        event_order: the event time column, followed by columns that distinguish simultaneous events.
        update_order: the update time column, followed by tie-breakers (the last update wins). An update
            with the same timestamp as an event applies to that event.
        drop_copies: whether to deduplicate events on the join key and order columns. Duplicates are adjacent
            in the timeline, so this needs an extra shuffle only if one event's duplicates would overload a task.
    """
    if drop_copies and has_hot_key(events, [*on, *event_order]):
        events = events.dropDuplicates([*on, *event_order])
    tie_breakers = {
        f"_rank_{index}": column for index, column in enumerate(update_order[1:])
    }
    events_df = events.withColumns(
        {
            "_time": F.col(event_order[0]),
            "_is_event": F.lit(True),
            "_spread": F.xxhash64(*event_order),
        }
    )
    updates_df = updates.dropna(subset=list(on)).select(
        *on,
        F.col(update_order[0]).alias("_time"),
        F.lit(False).alias("_is_event"),
        *[F.col(column).alias(name) for name, column in tie_breakers.items()],
        F.struct(*[column for column in updates.columns if column not in on]).alias(
            "_update"
        ),
    )
    timeline_df = events_df.unionByName(updates_df, allowMissingColumns=True)
    return (
        with_latest(
            timeline_df,
            on,
            ["_time", "_is_event", *tie_breakers, "_spread"],
            F.col("_update"),
            into,
            drop_copies,
        )
        .filter("_is_event")
        .select(*events.columns, into)
    )
