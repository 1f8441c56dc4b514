"""Column expressions for metric labels. Missing, null and empty labels are equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(name: str) -> Column:
    """Return a label's value from `label_map`, or an empty string if it is missing or null."""
    return F.coalesce(F.col("label_map")[name], F.lit(""))


def label_entries() -> Column:
    """Return the non-empty labels in `label_map` as an array of `(key, value)` structs sorted by key."""
    return F.expr(
        "sort_array(filter(map_entries(label_map), label -> label.value != ''))"
    )


def label_text() -> Column:
    """Format the non-empty labels in `label_map` as comma-separated `key=value` pairs sorted by key."""
    pair_expr = "if(label.value != '', concat(label.key, '=', label.value), NULL)"
    return F.expr(
        f"concat_ws(',', transform(sort_array(map_entries(label_map)), label -> {pair_expr}))"
    )
