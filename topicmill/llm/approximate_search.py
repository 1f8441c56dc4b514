"""Approximate nearest neighbour (ANN) search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Adjacent leaves are packed into shards,
and oversized leaves are salted across several shards. Each query is routed only to the shards that contain the
leaves it probes. The number of probes is calibrated by computing ground truth for a sample of the queries with a
brute-force scan of all rows, then choosing the smallest number that reaches the target recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    concat_ranges,
    run_start_mask,
    run_slices,
    unflatten_lists,
)
from topicmill.llm.kmeans_tree import KMeansTree
from topicmill.llm.scratch import store
from topicmill.llm.vectors import (
    to_query_vectors,
    top_k_hits,
    finite_vectors,
    to_padded_matrix,
    rank_top_k,
    with_salt,
)
from topicmill.operators.joins import join_groups

HITS_SCHEMA = "query_id long, vec_id long, score double"
# Maximum number of scores that a task computes at once.
SCORES_PER_STEP = 1 << 20
QUERIES_PER_STEP = 256


def approximate_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95, **options
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`. The score is the inner product of the original vectors, accumulated in
    double precision in component order. `recall` is the target fraction of true neighbours to find. Zero and empty
    vectors are ignored. See the `vectors` module for ties, nulls and duplicate rows, and `TreeIndex` for `options`.
    """
    index = TreeIndex(vectors, **options)
    return index.search(queries, k, index.calibrate(queries, k, recall))


class TreeIndex:
    """An index that materializes all valid `(vec_id, embedding)` rows with their leaf assignments.

    The tree is fitted on a deterministic sample of at most `sample_values` components in total, which also bounds its
    size. Nodes with more than `leaf_rows` sampled rows are split. Each task holds about `shard_rows` rows.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_values: int = 4_000_000,
        leaf_rows: int = 64,
        shard_rows: int = 4096,
        seed: int = 0,
    ):
        points = _nonzero_vectors(vectors)
        num_rows, dim = points.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
        ).first()
        sample = _sample_points(points, num_rows, max(sample_values // dim, 1), seed)
        # Deduplicate the sample, since duplicates add no information about where to split.
        unique_vectors = (
            np.unique(to_padded_matrix(sample["vector"], dim), axis=0)
            if len(sample)
            else np.zeros((1, dim))
        )
        self._tree = KMeansTree.fit(unique_vectors, leaf_rows, seed)
        self._width = dim
        self._shard_rows = shard_rows
        self._context = vectors.sparkSession.sparkContext
        self._shared_tree = tree_bc = self._context.broadcast(tuple(self._tree))

        @F.arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(
                KMeansTree(*tree_bc.value).leaves_of(to_padded_matrix(batch, dim))
            )

        self.rows = store(with_salt(points).withColumn("leaf", assign_leaf("vector")))
        counts = self.rows.groupBy("leaf").count().toArrow()
        self._leaf_sizes = np.zeros(len(self._tree.centres), np.int64)
        self._leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the minimum number of leaves to probe to reach the target recall@k on a sample of the queries."""
        queries = to_query_vectors(_nonzero_vectors(queries))
        sample = queries.orderBy(F.xxhash64("query_id")).limit(sample_size).toArrow()
        if not len(sample):
            return 1
        # Deduplicate the queries so that a frequent one cannot skew the recall estimate.
        query_vectors, first_indices = np.unique(
            to_padded_matrix(sample["vector"], self._width), axis=0, return_index=True
        )
        queries_bc = self._context.broadcast(
            (query_vectors, sample["query_id"].to_numpy()[first_indices])
        )
        dim = self._width

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_padded_matrix(batch["vector"], dim)
                vec_ids = batch["vec_id"].to_numpy()
                full_scan_bins = [(np.arange(len(queries_bc.value[0])), slice(None))]
                query_indices, point_indices, scores = _top_k_from_bins(
                    *queries_bc.value, points, vec_ids, full_scan_bins, k
                )
                leaves = batch["leaf"].take(point_indices)
                yield pa.record_batch(
                    {
                        "query_id": query_indices,
                        "vec_id": vec_ids[point_indices],
                        "score": scores,
                        "leaf": leaves,
                    }
                )

        hits = self.rows.mapInArrow(brute_force_search, f"{HITS_SCHEMA}, leaf int")
        ground_truth = rank_top_k(hits, k).toArrow()
        probe_ranks = np.zeros((len(query_vectors), len(self._leaf_sizes)), np.int32)
        sizes = self._leaf_sizes.tolist()
        for query_index, query in enumerate(query_vectors):
            leaves = self._tree.best_bins(query, sizes, len(sizes), 0)
            probe_ranks[query_index, leaves] = np.arange(1, len(leaves) + 1)
        required_probes = probe_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["leaf"].to_numpy()
        ]
        return (
            int(np.quantile(required_probes, recall, method="higher"))
            if len(required_probes)
            else 1
        )

    def search(
        self, queries: DataFrame, k: int, num_probes: int, block_queries: int = 8192
    ) -> DataFrame:
        """Return each query's top `k` in its best `num_probes` leaves, with up to about `block_queries` per task."""
        tree_bc, dim = self._shared_tree, self._width
        leaf_offsets = sizes_to_offsets(self._leaf_sizes)[:-1]
        first_shards = leaf_offsets // self._shard_rows
        shard_counts = np.maximum(self._leaf_sizes // self._shard_rows, 1)
        layout_bc = self._context.broadcast(
            (self._leaf_sizes, first_shards, shard_counts)
        )

        @F.arrow_udf("long")
        def assign_shard(leaves: pa.Array, salts: pa.Array) -> pa.Array:
            _, first_shards, shard_counts = layout_bc.value
            return pa.array(
                first_shards[leaves] + salts.to_numpy() % shard_counts[leaves]
            )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERIES_PER_STEP):
                    chunk = batch[start : start + QUERIES_PER_STEP]
                    yield _route_queries(
                        chunk,
                        KMeansTree(*tree_bc.value),
                        *layout_bc.value,
                        num_probes,
                        k,
                    )

        def scan_block(shard_points: pa.Table, shard_queries: pa.Table) -> pa.Table:
            return _scan_shard(shard_points, shard_queries, k, dim)

        routes_schema = (
            "query_id long, vector array<double>, shard long, leaves array<int>"
        )
        routes = store(
            to_query_vectors(_nonzero_vectors(queries)).mapInArrow(
                route_batches, routes_schema
            )
        )
        # Mitigate skew by splitting a hot shard's queries into blocks and replicating the shard for each block.
        block_counts = routes.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
        query_blocks = join_groups(routes, block_counts, ["shard"]).withColumn(
            "block", F.pmod(F.xxhash64("query_id"), "blocks")
        )
        sharded_points = join_groups(
            self.rows.withColumn("shard", assign_shard("leaf", "draw")),
            block_counts,
            ["shard"],
        )
        sharded_points = sharded_points.withColumn(
            "block", F.expr("explode(sequence(0L, blocks - 1))")
        ).drop("blocks")
        cogrouped = sharded_points.groupBy("shard", "block").cogroup(
            query_blocks.groupBy("shard", "block")
        )
        return rank_top_k(cogrouped.applyInArrow(scan_block, HITS_SCHEMA), k)


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    return finite_vectors(df).filter("exists(vector, x -> x != 0)")


def _sample_points(points: DataFrame, num_rows: int, limit: int, seed: int) -> pa.Table:
    """Sample at most `limit` of `num_rows` points, prefiltering so that tasks do not each buffer a full sample."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(2**52)) / 2**52
    return (
        points.filter(sample_key * num_rows < 2 * limit + 100)
        .orderBy(sample_key, "vector")
        .limit(limit)
        .toArrow()
    )


def _route_queries(
    queries: pa.RecordBatch,
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    first_shards: np.ndarray,
    shard_counts: np.ndarray,
    num_probes: int,
    k: int,
) -> pa.RecordBatch:
    """Return one row per query and target `shard`, with the `leaves` to probe in that shard."""
    sizes = leaf_sizes.tolist()
    vectors = to_padded_matrix(queries["vector"], tree.centres.shape[1])
    # Request k + 1 candidates because the query's self-match is excluded.
    probes = [
        np.array(tree.best_bins(query, sizes, num_probes, k + 1), np.int32)
        for query in vectors
    ]
    leaves = np.concatenate(probes)
    query_indices = np.repeat(
        np.arange(len(probes)), [len(leaf_ids) for leaf_ids in probes]
    )
    shards = concat_ranges(first_shards[leaves], shard_counts[leaves])
    order = np.lexsort(
        (shards, query_indices := np.repeat(query_indices, shard_counts[leaves]))
    )
    query_indices = query_indices[order]
    shards = shards[order]
    leaves = np.repeat(leaves, shard_counts[leaves])[order]
    starts = np.flatnonzero(run_start_mask(query_indices) | run_start_mask(shards))
    routed = queries.take(query_indices[starts]).append_column(
        "shard", pa.array(shards[starts])
    )
    return routed.append_column(
        "leaves", unflatten_lists(leaves, np.append(starts, len(leaves)))
    )


def _scan_shard(points: pa.Table, queries: pa.Table, k: int, dim: int) -> pa.Table:
    points = points.sort_by("leaf")
    vec_ids = points["vec_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    point_leaves = points["leaf"].to_numpy()
    if not len(points) or not len(queries):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": vec_ids[:0], "score": np.empty(0)}
        )
    leaves, offsets = flatten_lists(queries["leaves"].combine_chunks())
    order = np.argsort(leaves, kind="stable")
    leaves, probing_queries = (
        leaves[order],
        np.repeat(np.arange(len(queries)), np.diff(offsets))[order],
    )
    bins = [
        (
            probing_queries[run],
            slice(
                *np.searchsorted(
                    point_leaves, [leaves[run.start], leaves[run.start] + 1]
                )
            ),
        )
        for run in run_slices(leaves)
    ]
    query_indices, point_indices, scores = _top_k_from_bins(
        to_padded_matrix(queries["vector"], dim),
        query_ids,
        to_padded_matrix(points["vector"], dim),
        vec_ids,
        bins,
        k,
    )
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": vec_ids[point_indices],
            "score": scores,
        }
    )


def _top_k_from_bins(
    queries: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    vec_ids: np.ndarray,
    bins: list[tuple[np.ndarray, slice]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` points as arrays of query indices, point indices and scores.

    Each bin pairs ascending query indices with the slice of points to score them against. Rounding in a matrix
    product varies by position, so it is only used to select candidates, which are then rescored in component order.
    """
    results = []
    chunk_size = max(SCORES_PER_STEP // len(points), 1)
    tolerance = 1e-12 * np.abs(queries) @ np.abs(points).max(axis=0)
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        approx_scores = np.full((len(queries[chunk]), len(points)), -np.inf)
        for bin_queries, bin_points in bins:
            bin_queries = bin_queries[
                slice(*np.searchsorted(bin_queries, [start, start + chunk_size]))
            ]
            approx_scores[bin_queries - start, bin_points] = (
                queries[bin_queries] @ points[bin_points].T
            )
        approx_scores[query_ids[chunk, None] == vec_ids] = -np.inf
        kth_scores = np.partition(approx_scores, -min(k, len(points)), axis=1)[
            :, -min(k, len(points))
        ]
        query_indices, point_indices = np.nonzero(
            (approx_scores >= (kth_scores - tolerance[chunk])[:, None])
            & (approx_scores > -np.inf)
        )
        query_indices = query_indices + start
        scores = np.zeros(len(point_indices))
        for component in range(points.shape[1]):
            scores += (
                queries[query_indices, component] * points[point_indices, component]
            )
        top_indices, _ = top_k_hits(query_indices, scores, vec_ids[point_indices], k)
        results.append(
            (
                query_indices[top_indices],
                point_indices[top_indices],
                scores[top_indices],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))
