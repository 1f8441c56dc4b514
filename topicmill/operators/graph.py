"""Connected components and breadth-first search, implemented with iterative joins."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.joins import join_groups
from topicmill.session import materialize

# Number of edges a task buffers before contracting them.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a `component` label to every `node` of an undirected graph.

    `edges_df` has the non-null string columns `a` and `b`. The label is an arbitrary node of the component.
    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the connected
    node with the lowest random priority, and the process repeats on the contracted graph. The expected
    number of iterations is logarithmic, even for chains.
    """
    mappings = []
    for iteration in count():
        prioritized_df = edges_df.selectExpr(
            "a",
            "b",
            f"xxhash64({iteration}, a) AS a_priority",
            f"xxhash64({iteration}, b) AS b_priority",
        )
        star_edges_df = materialize(
            prioritized_df.mapInArrow(
                _make_star_contraction(EDGES_PER_CHUNK),
                "a string, b string, priority long",
            )
        )
        mapping_df = star_edges_df.groupBy(F.col("a").alias("node")).agg(
            F.expr("min(struct(priority, b)).b AS component")
        )
        mappings.append(mapping_df)
        contracted_df = _relabel_endpoint(
            _relabel_endpoint(star_edges_df, "a", mapping_df), "b", mapping_df
        )
        edges_df = materialize(
            contracted_df.filter("a != b").select("a", "b").distinct()
        )
        if edges_df.isEmpty():
            return reduce(_compose_mappings, reversed(mappings))


def _relabel_endpoint(
    edges_df: DataFrame, endpoint_col: str, mapping_df: DataFrame
) -> DataFrame:
    return (
        join_groups(edges_df, mapping_df.toDF(endpoint_col, "_merged"), [endpoint_col])
        .drop(endpoint_col)
        .withColumnRenamed("_merged", endpoint_col)
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings, applying `earlier` first and then `later`."""
    return join_groups(
        earlier, later.toDF("component", "_final"), ["component"], "left"
    ).selectExpr("node", "coalesce(_final, component) AS component")


def _make_star_contraction(
    chunk_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function linking each node to the lowest-priority node reachable within an edge chunk.

    It is a closure so that Spark serializes it by value and executors do not need this package installed.
    """

    def contract_chunk(edges: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priority[endpoints.indices] = np.concatenate(
            [edges["a_priority"], edges["b_priority"]]
        )
        # Index the nodes by priority, so that the lowest index in a component is its root.
        priority_order = np.argsort(priority)
        nodes = endpoints.dictionary.take(priority_order)
        priority = priority[priority_order]
        src, dst = np.split(np.argsort(priority_order)[endpoints.indices], 2)

        # Union-find: link each root to its lowest adjacent root, compress paths, and repeat until convergence.
        root = np.arange(len(nodes))
        while (src != dst).any():
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root[root] != root).any():
                root = root[root]
            src, dst = root[src], root[dst]
        return pa.record_batch(
            {"a": nodes, "b": nodes.take(root), "priority": priority[root]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += len(batch)
            if edge_count >= chunk_size:
                yield contract_chunk(pa.Table.from_batches(chunk))
                chunk, edge_count = [], 0
        if edge_count:
            yield contract_chunk(pa.Table.from_batches(chunk))

    return contract_partition


def compute_hops_from_seeds(memberships_df: DataFrame) -> DataFrame:
    """Compute the minimum number of `hops` from any seed to each reachable `node`.

    `memberships_df` holds distinct `(node, group, is_seed)` rows, and two nodes are adjacent if they
    share a group; null is treated as a regular group. The breadth-first search traverses groups through
    nodes that belong to more than one, which avoids a self-join of each group's members.
    `memberships_df` is read several times, so it should be materialized.
    """
    non_seeds_df = memberships_df.filter("NOT is_seed").drop("is_seed")
    multi_group_df = join_groups(
        non_seeds_df,
        non_seeds_df.groupBy("node").count().filter("count > 1"),
        ["node"],
        "left_semi",
    )

    frontier_df = memberships_df.filter("is_seed").select("group").distinct()
    visited_dfs = [frontier_df.withColumn("hops", F.lit(1))]
    for hops in count(2):
        frontier_nodes_df = join_groups(
            multi_group_df, frontier_df, ["group"], "left_semi"
        ).selectExpr("node", "true AS crossed")
        unvisited_df = join_groups(multi_group_df, frontier_df, ["group"], "left_anti")
        candidates_df = materialize(
            join_groups(unvisited_df, frontier_nodes_df.distinct(), ["node"], "left")
        )
        if candidates_df.filter("crossed").isEmpty():
            break
        frontier_df = candidates_df.filter("crossed").select("group").distinct()
        multi_group_df = candidates_df.filter("crossed IS NULL").drop("crossed")
        visited_dfs.append(frontier_df.withColumn("hops", F.lit(hops)))

    return (
        join_groups(
            memberships_df, reduce(DataFrame.unionByName, visited_dfs), ["group"]
        )
        .groupBy("node")
        .agg(F.expr("min(if(is_seed, 0, hops)) AS hops"))
    )
