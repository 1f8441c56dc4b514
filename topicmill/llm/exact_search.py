"""Exact top-k search by integer inner product, using one KD-tree per shard of the vectors.

Shards are searched in waves of increasing size. After each wave, a query's current k-th score becomes its pruning
threshold, so later shards skip bounding boxes that cannot reach it and return very few rows. Each task holds one shard
and one block of queries. Rows are assigned to shards individually, so heavily repeated ids or vectors cause no skew.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import run_slices
from topicmill.llm.scratch import ScratchDir, store
from topicmill.llm.vectors import (
    to_query_vectors,
    top_k_hits,
    finite_vectors,
    to_padded_matrix,
    rank_top_k,
    with_salt,
)
from topicmill.session import empty_dataframe

HITS_SCHEMA = "query_id long, vec_id long, score long"
WAVE_GROWTH = 16
LEAF_ROWS = 256
# Sentinel below any real score: a squared norm under 2**62 keeps every inner product and bound within 64 bits.
NO_SCORE = -(2**63)
MAX_SQUARED_LENGTH = 2.0**62


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256,
    shard_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return up to `k` highest-scoring vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding` columns. Each component x is quantized to floor(`scale` * x), and the
    score is the exact inner product of these integers. Vectors whose scores could overflow 64 bits are excluded;
    empty vectors score 0. See the `vectors` module for the handling of ties, nulls and duplicate rows.
    `shard_rows` and `block_queries` do not affect the result.
    """
    with ScratchDir(vectors.sparkSession) as scratch:
        points_df = scratch.store(with_salt(_quantize_vectors(vectors, scale)))
        queries = scratch.store(to_query_vectors(_quantize_vectors(queries, scale)))
        num_rows, dim = points_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        num_shards = ceil(num_rows / shard_rows)
        num_blocks = max(ceil(queries.count() / block_queries), 1)
        points_df = points_df.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
        )

        def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(shard, query_block, k, max(dim, 1))

        top_k_df, wave_end = (
            rank_top_k(empty_dataframe(vectors.sparkSession, HITS_SCHEMA), k),
            0,
        )
        while wave_end < num_shards:
            wave_start, wave_end = wave_end, min(
                max(WAVE_GROWTH * wave_end, 1), num_shards
            )
            thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            wave_queries_df = (
                queries.join(thresholds_df, "query_id", "left")
                .withColumn("floor", F.coalesce("floor", F.lit(NO_SCORE)))
                .withColumn(
                    "shard",
                    F.expr(f"explode(sequence({wave_start}L, {wave_end - 1}L))"),
                )
            )
            wave_points_df = points_df.filter(
                F.col("shard").between(wave_start, wave_end - 1)
            )
            wave_points_df = wave_points_df.withColumn(
                "block", F.expr(f"explode(sequence(0L, {num_blocks - 1}L))")
            )
            cogrouped = wave_points_df.groupBy("shard", "block").cogroup(
                wave_queries_df.groupBy("shard", "block")
            )
            top_k_df = rank_top_k(
                top_k_df.drop("rank").unionByName(
                    cogrouped.applyInArrow(search, HITS_SCHEMA)
                ),
                k,
            )
            top_k_df = (
                store(top_k_df) if wave_end == num_shards else scratch.store(top_k_df)
            )
    return top_k_df


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    squared_length = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x * scale) + 1, 2)
    )
    return (
        finite_vectors(df)
        .filter(squared_length < MAX_SQUARED_LENGTH)
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    )


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int, dim: int) -> pa.Table:
    query_ids, query_idx, ids, scores = query_block["query_id"].to_numpy(), *np.empty(
        (3, 0), np.int64
    )
    if len(shard) and len(query_block):
        tree = KdTree(
            to_padded_matrix(shard["vector"], dim), shard["vec_id"].to_numpy()
        )
        query_idx, ids, scores = tree.search(
            to_padded_matrix(query_block["vector"], dim),
            query_ids,
            query_block["floor"].to_numpy(),
            k,
        )
    return pa.table({"query_id": query_ids[query_idx], "vec_id": ids, "score": scores})


class KdTree:
    """A balanced KD-tree over integer points. Node n has children 2n + 1 and 2n + 2 and a tight bounding box."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self._first_leaf = (1 << ((len(points) - 1) // leaf_rows).bit_length()) - 1
        node_rows, box_mins, box_maxs = [np.arange(len(points))], [], []
        for node, rows in enumerate(node_rows):
            node_points = points[rows]
            box_mins.append(node_points.min(axis=0))
            box_maxs.append(node_points.max(axis=0))
            if node < self._first_leaf:
                split_dim = np.argmax(box_maxs[-1] - box_mins[-1])
                mid = len(rows) // 2
                node_rows += np.split(
                    rows[np.argpartition(node_points[:, split_dim], mid)], [mid]
                )
        self._lows = np.array(box_mins, float)
        self._highs = np.array(box_maxs, float)
        self._leaves = [
            (points[rows], ids[rows]) for rows in node_rows[self._first_leaf :]
        ]
        self.leaf_visits = 0

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top `k` points at or above its threshold, as arrays of query indices, ids and scores.

        Runs a best-first search for all queries in lockstep: each expands the node with the highest upper bound,
        and stops once that bound is below its k-th score.
        """
        # Doubles multiply much faster than integers and are exact while all sums stay below 2**53.
        abs_score_bounds = np.abs(queries) @ np.maximum(self._highs[0], -self._lows[0])
        fits_double = abs_score_bounds.max() < 2.0**52
        queries = queries.astype(float if fits_double else np.int64)
        tolerance = abs_score_bounds * (0 if fits_double else 1e-9)
        thresholds = thresholds.copy()
        kth_ids = np.full(len(queries), 2**63 - 1)
        hits = np.empty((3, 0), np.int64)
        frontier = np.full((len(queries), len(self._lows)), -np.inf)
        active = np.arange(len(queries))
        frontier[:, 0] = self._bounds(queries, np.zeros_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = (
                frontier[active, nodes] + tolerance[active] >= thresholds[active]
            )
            order = np.flatnonzero(can_improve)[np.argsort(nodes[can_improve])]
            active, nodes = active[order], nodes[order]
            frontier[active, nodes] = -np.inf

            num_internal = np.searchsorted(nodes, self._first_leaf)
            for children in (
                2 * nodes[:num_internal] + 1,
                2 * nodes[:num_internal] + 2,
            ):
                frontier[active[:num_internal], children] = self._bounds(
                    queries[active[:num_internal]], children
                )
            new_hits = []
            for run in run_slices(nodes[num_internal:]):
                leaf_queries, (points, ids) = (
                    active[num_internal:][run],
                    self._leaves[nodes[num_internal + run.start] - self._first_leaf],
                )
                scores = (queries[leaf_queries] @ points.T).astype(np.int64)
                rows, columns = np.nonzero(scores >= thresholds[leaf_queries, None])
                query_idx = leaf_queries[rows]
                ids = ids[columns]
                scores = scores[rows, columns]
                is_candidate = (ids != query_ids[query_idx]) & (
                    (scores > thresholds[query_idx]) | (ids <= kth_ids[query_idx])
                )
                new_hits.append(np.array([query_idx, ids, scores])[:, is_candidate])
            self.leaf_visits += len(nodes) - num_internal

            if any(leaf_hits.size for leaf_hits in new_hits):
                hits = np.concatenate([hits, *new_hits], axis=1)
                top_k_idx, ranks = top_k_hits(hits[0], hits[2], hits[1], k)
                hits = hits[:, top_k_idx]
                query_idx, ids, scores = hits[:, ranks == k]
                thresholds[query_idx], kth_ids[query_idx] = scores, ids
        return hits[0], hits[1], hits[2]

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the upper bound on each query's score within its node's bounding box."""
        return np.maximum(
            queries * self._lows[nodes], queries * self._highs[nodes]
        ).sum(axis=1)
