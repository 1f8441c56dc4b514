"""Joins for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join `rows` to the per-group data in `groups`. Keeps only the left key columns for any `how`.

    Use this when `groups` was aggregated by the same keys and one group may be very large. A plain join would
    reuse the aggregate's partitioning, and adaptive query execution (AQE) cannot split a skewed partition of
    such a join. Null-safe keys force a separate shuffle on both sides, which AQE can split.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(groups.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join_on_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys appear in `other_df`, which may contain any number of duplicate keys."""
    return join_groups(rows, other_df.select(*keys).distinct(), keys, "left_semi")
