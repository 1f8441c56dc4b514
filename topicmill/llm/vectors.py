"""Shared helpers for the two vector searches. Both rank by descending inner product and break ties by smaller id.

Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter vectors are zero-padded.
Rows with duplicate ids are separate candidates, but a row is never a candidate for the query with the same id.
Queries are deduplicated by id, keeping the lexicographically greatest vector. Other columns are ignored, and the
result is empty if there are no queries or no candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.batches import flatten_lists, concat_ranges


def finite_vectors(df: DataFrame) -> DataFrame:
    """Return the valid `(vec_id, embedding)` rows as `vec_id` and a `vector` of doubles."""
    return df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity'))")


def with_salt(vectors: DataFrame) -> DataFrame:
    """Add a salt column, `draw`, that spreads rows evenly despite duplicate ids or vectors. Stable once persisted."""
    return vectors.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))


def to_query_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate to one `vector` per `query_id`."""
    return vectors.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.max("vector").alias("vector")
    )


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` of `hits(query_id, vec_id, score)` for each query, with a one-based `rank`."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    other_cols = [name for name in hits.columns if name not in ("query_id", "rank")]
    return (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", *other_cols)
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to `width` components."""
    values, offsets = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    sizes = np.diff(offsets).clip(max=width)
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values[
        concat_ranges(offsets[:-1], sizes)
    ]
    return matrix


def top_k_hits(
    queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's top `k` hits and their one-based ranks."""
    order = np.lexsort((ids, -scores, queries))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(
        queries[order], queries[order]
    )
    return order[ranks <= k], ranks[ranks <= k]
