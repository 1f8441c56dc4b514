"""Group near-duplicate documents using an inverted-index join on their MinHash signatures.

1. Documents with identical shingle sets are deduplicated to a single representative node.
2. Each node is indexed by its postings, the (coordinate, value) pairs of its signature. Only nodes that share enough
   postings with others are candidates, and two similar nodes must share one of their rarest postings (the prefix).
3. Each node is assigned to the block of the smallest node ID in its prefix posting lists, where the similarity join
   runs (see `minhash`). Oversized groups are split across blocks and connected by a few pivot nodes, which are
   replicated to all of those blocks.
4. Nodes that still share a prefix posting list across blocks and components are reassigned to new blocks, which are
   joined pairwise so that no link is lost.

Document pairs never leave a task; only component labels do.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm import minhash
from topicmill.llm.batches import (
    sizes_to_offsets,
    rebatch_by_bytes,
    unflatten_lists,
    rebatch_by_key,
)
from topicmill.llm.minhash import Threshold
from topicmill.llm.rows import (
    KEY_TYPE,
    broadcast_if_small,
    select_keyed_texts,
    row_key,
    unique_column_name,
    join_document_results,
    join_texts,
)
from topicmill.llm.scratch import ScratchDir, store
from topicmill.operators.graph import connected_components
from topicmill.operators.joins import join_groups

# Maximum number of pivot nodes replicated to every block of a split group.
NUM_PIVOTS = 4
# Small blocks are batched into one join, up to about this many shingles and postings.
JOIN_LOAD = 50_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_load: int = 500_000,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (smallest `doc_id` in the connected component) and `kept` (true for that row).

    Each document is represented by its distinct shingles of `shingle_words` words, with ASCII letters lowercased;
    shorter texts produce a single shingle. Two documents are linked if their Jaccard similarity is at least `percent`.
    Every link is verified on the full sets of 64-bit shingle hashes, and the false negative probability per link is
    below one in a billion. `block_load` is the number of shingles and postings per block; it does not affect results.

    Null texts and texts without words have an empty shingle set, are never linked and are always kept. A null `doc_id`
    sorts last. If linked texts share an ID, only one is kept; rows with the same ID and text get the same result. See
    the package docstring for shared conventions.
    """

    def output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": result.n_shingles,
            "component_id": result.keeper.doc_id,
            "kept": result.keeper == result.key,
        }

    return join_document_results(
        docs,
        _find_groups(docs, shingle_words, Threshold.at(percent), block_load),
        output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_load: int = 500_000,
) -> DataFrame:
    """Return the rows `group_near_duplicates` keeps, unchanged, with one arbitrary row per distinct ID and text."""
    representatives = _find_groups(
        docs, shingle_words, Threshold.at(percent), block_load
    ).filter("key = keeper")
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "turn")
    return (
        docs.withColumn(key_col, row_key())
        .join(representatives.select(F.col("key").alias(key_col)), key_col, "left_semi")
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_num_col) == 1)
        .drop(key_col, row_num_col)
    )


def _find_groups(
    docs: DataFrame, shingle_words: int, threshold: Threshold, block_load: int
) -> DataFrame:
    with ScratchDir(docs.sparkSession) as scratch:
        texts = select_keyed_texts(docs)
        signatures = scratch.store(
            texts.mapInArrow(
                partial(_compute_signatures, shingle_words=shingle_words),
                f"key {KEY_TYPE}, n_shingles long, fingerprint binary, postings array<long>",
            ).withColumn("node", F.monotonically_increasing_id())
        )
        non_empty = signatures.filter("n_shingles > 0")
        first_nodes = non_empty.groupBy("fingerprint").agg(
            F.min("node").alias("first"), F.count("*").alias("copies")
        )
        duplicates = join_groups(
            non_empty, first_nodes.filter("copies > 1"), ["fingerprint"]
        ).filter("node != first")
        duplicates = broadcast_if_small(
            scratch.store(duplicates.select("node", "first"))
        )

        shared_postings = _shared_postings(
            non_empty.join(duplicates, "node", "left_anti"), threshold
        )
        indexed_nodes = signatures.select("node", "key", "n_shingles").join(
            shared_postings, "node"
        )
        candidates = scratch.store(
            indexed_nodes.withColumn("load", F.col("n_shingles") + F.size("postings"))
        )
        shingle_sets = scratch.store(
            join_texts(scratch.store(_assign_tasks(candidates, block_load)), texts)
            .select("node", "block", "tasks", "load", "postings", "text")
            .mapInArrow(
                partial(_with_shingles, shingle_words=shingle_words),
                "node long, block long, tasks array<long>, load long, postings array<long>, shingles array<long>",
            )
        )
        block_components = _link_within_blocks(shingle_sets, threshold, scratch)
        components = _link_across_blocks(
            shingle_sets, block_components, threshold, block_load, scratch
        )
        return store(_select_representatives(signatures, duplicates, components))


def _shared_postings(nodes: DataFrame, threshold: Threshold) -> DataFrame:
    """Return nodes with enough shared `postings` (rarest first) and `home`, the smallest node in their prefix lists."""
    node_postings = nodes.select("node", F.explode("postings").alias("posting"))
    posting_stats = (
        node_postings.groupBy("posting")
        .agg(F.count("*").alias("size"), F.min("node").alias("least"))
        .filter("size > 1")
    )
    return (
        join_groups(node_postings, posting_stats, ["posting"])
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "posting", "least"))).alias(
                "lists"
            )
        )
        .filter(F.size("lists") >= threshold.collisions)
        .select(
            "node",
            F.col("lists.posting").alias("postings"),
            F.array_min(_posting_prefix(F.col("lists.least"), threshold)).alias("home"),
        )
    )


def _posting_prefix(rarest_first: Column, threshold: Threshold) -> Column:
    return F.slice(rarest_first, 1, F.size(rarest_first) - (threshold.collisions - 1))


def _assign_tasks(candidates: DataFrame, block_load: int) -> DataFrame:
    """Add each node's `block` and `tasks`: its own block or, for a pivot, every block of its `home` group."""
    pivots = [
        F.min(F.when(F.pmod(F.hash("node"), NUM_PIVOTS) == i, F.col("node")))
        for i in range(NUM_PIVOTS)
    ]
    home_groups = candidates.groupBy("home").agg(
        _parts(block_load), F.array(*pivots).alias("pivots")
    )
    all_blocks = F.expr(
        "transform(sequence(0L, parts - 1), part -> xxhash64(home, part))"
    )
    return (
        join_groups(candidates, home_groups, ["home"])
        .withColumn("block", _block_id("home"))
        .withColumn(
            "tasks",
            F.when(F.array_contains("pivots", F.col("node")), all_blocks).otherwise(
                F.array("block")
            ),
        )
    )


def _parts(block_load: int) -> Column:
    return F.ceil(F.sum("load") / block_load).alias("parts")


def _block_id(*group_cols: str) -> Column:
    return F.xxhash64(*group_cols, F.pmod(F.xxhash64("node"), "parts"))


def _link_within_blocks(
    shingle_sets: DataFrame, threshold: Threshold, scratch: ScratchDir
) -> DataFrame:
    """Return each node's `component`, using only links within blocks."""
    tasks = shingle_sets.selectExpr(
        "*", "explode(tasks) AS task", "node AS component", "node AS batch"
    )
    linked = scratch.store(_link_similar_sets(tasks, threshold))
    components = linked.filter("task = block").select("node", "component")
    pivot_replicas = linked.filter("task != block").select(
        "node", F.col("component").alias("other")
    )
    return _merge_components(
        components,
        pivot_replicas.join(components, "node").select("component", "other"),
        scratch,
    )


def _link_across_blocks(
    shingle_sets: DataFrame,
    components: DataFrame,
    threshold: Threshold,
    block_load: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Merge the `components` that are connected by cross-block links."""
    prefix_postings = (
        shingle_sets.select(
            "node",
            "block",
            "load",
            _posting_prefix(F.col("postings"), threshold).alias("prefix"),
        )
        .join(components, "node")
        .selectExpr(
            "node", "block AS batch", "load", "component", "explode(prefix) AS posting"
        )
    )
    is_open = F.expr(
        "min(batch) < max(batch) AND min(component) < max(component) AS is_open"
    )
    open_lists = (
        prefix_postings.groupBy("posting")
        .agg(is_open, F.min("node").alias("least"))
        .filter("is_open")
        .drop("is_open")
    )
    unresolved = scratch.store(
        join_groups(prefix_postings, open_lists, ["posting"])
        .groupBy("node", "batch", "load", "component")
        .agg(F.min("least").alias("home"), F.collect_set("posting").alias("open_lists"))
    )
    if unresolved.isEmpty():
        return components

    reassigned = scratch.store(_reassign_blocks(unresolved, block_load))
    task_blocks = (
        _candidate_block_pairs(
            reassigned.withColumn("posting", F.explode("open_lists"))
        )
        .selectExpr("posting", "xxhash64(pair) AS task", "explode(pair) AS block")
        .groupBy("task", "block")
        .agg(F.collect_set("posting").alias("shared_lists"))
    )
    # Each block pair's task receives only the nodes in the posting lists that the pair shares.
    task_nodes = reassigned.join(task_blocks, "block").filter(
        F.arrays_overlap("open_lists", "shared_lists")
    )
    task_nodes = broadcast_if_small(
        scratch.store(task_nodes.select("node", "task", "batch", "component"))
    )
    linked = _link_similar_sets(shingle_sets.join(task_nodes, "node"), threshold)
    return _merge_components(components, linked.select("component", "earlier"), scratch)


def _reassign_blocks(unresolved: DataFrame, block_load: int) -> DataFrame:
    """Give large components dedicated blocks and pack small ones with the same `home` into as few as needed."""
    loads = unresolved.groupBy("home", "component").agg(F.sum("load").alias("load"))
    loads = loads.withColumn(
        "crowd",
        F.when(4 * F.col("load") > block_load, F.col("component")).otherwise(-1),
    )
    layout = join_groups(
        loads.drop("load"),
        loads.groupBy("home", "crowd").agg(_parts(block_load)),
        ["home", "crowd"],
    )
    return join_groups(unresolved, layout, ["home", "component"]).withColumn(
        "block", _block_id("home", "crowd")
    )


def _candidate_block_pairs(unresolved: DataFrame) -> DataFrame:
    """For each `posting`, return every block `pair` (or single block) in which its list spans multiple components.

    Blocks in which a list contains only its dominant (most widespread) component are never paired with each other.
    """
    entries = unresolved.groupBy("posting", "block").agg(
        F.expr("if(min(component) = max(component), min(component), NULL) AS only")
    )
    block_counts = entries.filter("only IS NOT NULL").groupBy("posting", "only").count()
    dominant = block_counts.groupBy("posting").agg(
        F.expr("max(struct(count, only)).only AS widest")
    )
    non_dominant = join_groups(entries, dominant, ["posting"], "left").filter(
        "(only = widest) IS NOT TRUE"
    )
    return (
        join_groups(
            non_dominant,
            entries.toDF("posting", "other_block", "other_only"),
            ["posting"],
        )
        .filter(
            "(only = other_only) IS NOT TRUE AND (block <= other_block OR other_only = widest)"
        )
        .selectExpr(
            "posting", "array_distinct(sort_array(array(block, other_block))) AS pair"
        )
    )


def _link_similar_sets(tasks: DataFrame, threshold: Threshold) -> DataFrame:
    """Run the similarity join per `task`, returning each node's new `component` and its previous one as `earlier`."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "task", "load", JOIN_LOAD):
            previous = block.select(
                ["task", "block", "node", "component"]
            ).rename_columns({"component": "earlier"})
            yield previous.append_column(
                "component", pa.array(minhash.find_block_components(block, threshold))
            )

    return (
        tasks.select(
            "task",
            "block",
            "node",
            "component",
            "batch",
            "load",
            "postings",
            "shingles",
        )
        .repartition("task")
        .sortWithinPartitions("task", "node")
        .mapInArrow(
            link_partition,
            "task long, block long, node long, earlier long, component long",
        )
    )


def _merge_components(
    components: DataFrame, component_pairs: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Relabel `components` so that those connected by the two-column `component_pairs` share one label."""
    edges = scratch.store(component_pairs.toDF("a", "b").filter("a != b").distinct())
    if edges.isEmpty():
        return components
    labels = connected_components(edges.selectExpr("string(a) AS a", "string(b) AS b"))
    labels = labels.selectExpr(
        "bigint(node) AS component", "bigint(component) AS label"
    )
    relabelled = join_groups(components, labels, ["component"], "left")
    return scratch.store(
        relabelled.selectExpr("node", "coalesce(label, component) AS component")
    )


def _select_representatives(
    signatures: DataFrame, duplicates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each `key` with its `n_shingles` and `keeper`, the key of its component's representative."""
    canonical_nodes = signatures.join(duplicates, "node", "left").withColumn(
        "node", F.coalesce("first", "node")
    )
    members = canonical_nodes.join(components, "node", "left").selectExpr(
        "key", "n_shingles", "coalesce(component, node) AS component"
    )
    representatives = members.groupBy("component").agg(
        F.expr("min(struct(isnull(key.doc_id), key)).key AS keeper")
    )
    return (
        join_groups(members, representatives, ["component"])
        .select("key", "n_shingles", "keeper")
        .distinct()
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        shingle_sets = list(minhash.shingle_sets(batch["text"], shingle_words))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "postings": _to_hash_list_array(
                    [minhash.postings(shingles) for shingles in shingle_sets]
                ),
            }
        )


def _with_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        # Duplicate input rows join to the same node, so deduplicate by node.
        batch = batch.take(np.unique(batch["node"], return_index=True)[1])
        shingle_sets = _to_hash_list_array(
            list(minhash.shingle_sets(batch["text"], shingle_words))
        )
        yield batch.drop_columns(["text"]).append_column("shingles", shingle_sets)


def _to_hash_list_array(hashes: list[np.ndarray]) -> pa.Array:
    return unflatten_lists(
        np.concatenate(hashes).view(np.int64),
        sizes_to_offsets([len(row) for row in hashes]),
    )
