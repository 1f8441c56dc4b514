"""Top-N ranking and seeded random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top_n(
    df: DataFrame, order_by: Sequence[str], n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows by `order_by` descending, with a 1-based `rank_column` as the first column.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    other_columns = [column for column in df.columns if column not in order_by]
    top_df = df.orderBy(*map(F.desc, order_by)).limit(n)
    sorted_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(*order_by, *other_columns)), asc=False
        ).alias("best")
    )
    return sorted_df.selectExpr("posexplode(best) AS (place, entry)").selectExpr(
        f"place + 1 AS {rank_column}", *[f"entry.`{column}`" for column in df.columns]
    )


def draw(df: DataFrame, id_column: str, n: int, seed: int) -> DataFrame:
    """Sample `n` rows without replacement, or all rows if there are fewer, numbered from 1 in `pick_no`.

    `id_column` must be unique. The sample depends only on its values and the seed, not on row order or
    partitioning, so a retried task selects the same rows.
    """
    return rank_top_n(
        df.withColumn("_lot", _lot(seed, id_column)), ["_lot", id_column], n, "pick_no"
    ).drop("_lot")


def sample_per_group(
    df: DataFrame, group_column: str, id_column: str, n: int, seed: int
) -> DataFrame:
    """Sample like `draw`, but within each group. Spark limits each group to `n` rows before the shuffle."""
    window = Window.partitionBy(group_column).orderBy(
        _lot(seed, group_column, id_column), id_column
    )
    return df.withColumn("pick_no", F.row_number().over(window)).filter(
        F.col("pick_no") <= n
    )


def _lot(seed: int, *id_columns: str) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), *id_columns)
