"""Mix sources to target weights by balanced sampling of whole documents (the cube method, Deville and Tillé, 2004).

All documents in a source share one sampling rate. Its integer part is the number of guaranteed copies, and its
fractional part is the inclusion probability of one more. The flight phase randomly moves these probabilities to 0 or 1
while preserving the source's expected word and document counts. It runs on blocks of a source in parallel, then
repeats on the documents still undecided. The landing phase rounds the last few probabilities of each source.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.repeats import find_duplicate_hash_classes, rehash_duplicates
from topicmill.llm.rows import (
    KEY_TYPE,
    row_key,
    unique_column_name,
    text_or_empty,
    join_document_results,
    with_partition_offsets,
)
from topicmill.llm.scratch import ScratchDir, store
from topicmill.llm.words import WORD_PATTERN
from topicmill.operators.joins import join_groups

# The flight phase leaves at most this many documents undecided, few enough to enumerate every rounding.
LANDING_PHASE_DOCUMENTS = 12
PROBABILITY_TOLERANCE = 1e-9
# The low bits of `monotonically_increasing_id` hold the row number within a partition.
ROW_NUMBER_MASK = 2**33 - 1

UNIT_SCHEMA = (
    f"key {KEY_TYPE}, source string, size long, block long, blocks long, chance double"
)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    size: Column | None = None,
    block_documents: int = 2048,
) -> DataFrame:
    """Compute the number of copies of each document. Adds `size`, `source_size`, `target`, `copies` and `taken`.

    `size` defaults to the word count; pass a column to use another measure, such as a token count. `budget` times the
    total size is allocated across sources by `weights(source, weight)`. A source's `target` is capped at `max_repeats`
    times its own size, and the excess is redistributed to the other sources by weight. `taken` is `copies` times
    `size`; its sum per source is within half a document of the target. The result is deterministic for the same rows
    and `seed`, regardless of partitioning.

    A null source is treated as a regular source. Sources with no words or no positive weight contribute nothing, and
    multiple weights for a source are summed. A null text has size 0. Rows with the same `doc_id`, text and source are
    sampled individually, but which duplicate gets which result is unspecified. See the package docstring for shared
    conventions.
    """
    if block_documents < 2 * LANDING_PHASE_DOCUMENTS:
        raise ValueError(
            f"A block must hold at least {2 * LANDING_PHASE_DOCUMENTS} documents"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    row_hash_col = unique_column_name(docs, "row_hash")
    docs = docs.withColumn(row_hash_col, F.xxhash64(row_key("source")))
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(row_hash_col).alias("text_hash"),
    )
    with ScratchDir(docs.sparkSession) as scratch:
        units_df = scratch.store(_build_sampling_units(docs, key, size))
        if duplicate_classes := find_duplicate_hash_classes(
            units_df.filter("rows > 1"), F.col("key.text_hash")
        ):
            docs = rehash_duplicates(docs, row_hash_col, duplicate_classes)
            units_df = scratch.store(_build_sampling_units(docs, key, size))
        sources_df = scratch.store(
            _join_source_weights(units_df, weights, block_documents)
        )
        sources_df = _with_targets(sources_df, budget, max_repeats)
        probs_df = join_groups(units_df, sources_df, ["source"]).withColumns(
            {
                "block": F.pmod(F.xxhash64(F.lit(seed), "key"), "blocks"),
                "chance": F.expr("rate - floor(rate)"),
            }
        )
        max_blocks = sources_df.agg(F.max("blocks")).first()[0] or 1
        decided_df = _sample_units(
            probs_df,
            max_blocks,
            block_documents // LANDING_PHASE_DOCUMENTS,
            seed,
            scratch,
        )
        plan_df = store(
            join_groups(decided_df, sources_df, ["source"]).selectExpr(
                "key",
                "size",
                "source_size",
                "target",
                "int(floor(rate) + chance) AS copies",
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        plan_columns = {
            name: result[name] for name in ("size", "source_size", "target", "copies")
        }
        return {**plan_columns, "taken": result["copies"] * result["size"]}

    return join_document_results(docs, plan_df, build_output_columns, key).drop(
        row_hash_col
    )


def materialize_mix(plan_df: DataFrame) -> DataFrame:
    """Explode each row from `plan_mix` into `copies` rows, with a zero-based `copy` index."""
    return plan_df.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give the sources of `docs`, in order of code points and null last, the weights of `pattern` again and again."""
    sort_order = F.col("source").asc_nulls_last()
    sources_df = docs.select(F.col("source").cast("string")).distinct()
    sorted_df = sources_df.repartitionByRange(sort_order).sortWithinPartitions(
        sort_order
    )
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(ROW_NUMBER_MASK)
    numbered_df = store(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "within": row_in_partition}
        )
    )
    pattern_idx = ((F.col("before") + F.col("within")) % len(pattern)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in pattern]), pattern_idx)
    return with_partition_offsets(numbered_df, F.lit(1)).select(
        "source", weight.alias("weight")
    )


def _build_sampling_units(docs: DataFrame, key: Column, size: Column) -> DataFrame:
    """Return the `source`, `size` and row count (`rows`) for each `key`."""
    by_key = docs.groupBy(
        key.alias("key"), F.col("source").cast("string").alias("source")
    )
    return by_key.agg(
        F.max(size.cast("long")).alias("size"), F.count("*").alias("rows")
    )


def _join_source_weights(
    units_df: DataFrame, weights: DataFrame, block_documents: int
) -> DataFrame:
    sizes_df = units_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / block_documents).alias("blocks"),
    )
    weights_by_source = weights.filter("weight > 0").groupBy(
        F.col("source").cast("string").alias("source")
    )
    return join_groups(
        sizes_df,
        weights_by_source.agg(F.expr("double(sum(weight)) AS weight")),
        ["source"],
        "left",
    )


def _with_targets(
    sources_df: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add `target` and `rate` by water-filling: raise the size per unit of weight until no new source hits its cap."""
    cap = F.col("source_size") * float(max_repeats)
    size_per_weight = 0.0
    prev_num_uncapped = None
    while True:
        is_capped = cap <= size_per_weight * F.col("weight")
        total_size, capped_size, uncapped_weight, num_uncapped = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(~is_capped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            break
        size_per_weight = max(
            size_per_weight,
            (budget * total_size - (capped_size or 0)) / uncapped_weight,
        )
        prev_num_uncapped = num_uncapped
    target = F.least(cap, size_per_weight * F.coalesce("weight", F.lit(0.0)))
    return sources_df.withColumn("target", target).withColumn(
        "rate", F.expr("nvl(try_divide(target, source_size), 0)")
    )


def _sample_units(
    units_df: DataFrame, max_blocks: int, fan_in: int, seed: int, scratch: ScratchDir
) -> DataFrame:
    """Resolve every unit's `chance` to 0 or 1. Each level merges the undecided units of `fan_in` blocks."""
    decided_dfs = []
    for level in count():
        by_block = units_df.select(
            "key", "source", "size", "block", "blocks", "chance"
        ).groupBy("source", "block")
        sampled_df = scratch.store(
            by_block.applyInArrow(
                _make_block_sampler([seed % 2**64, level]), UNIT_SCHEMA
            )
        )
        decided_dfs.append(
            sampled_df.filter("chance IN (0, 1)").select(
                "key", "source", "size", "chance"
            )
        )
        if max_blocks <= fan_in**level:
            return reduce(DataFrame.unionByName, decided_dfs)
        units_df = sampled_df.filter("chance NOT IN (0, 1)").withColumns(
            {
                "block": F.expr(f"block div {fan_in}"),
                "blocks": F.ceil(F.col("blocks") / fan_in),
            }
        )


def _make_block_sampler(seeds: list[int]) -> Callable[[pa.Table], pa.Table]:
    def sample_block(block: pa.Table) -> pa.Table:
        sort_keys = [
            ("size", "descending"),
            ("key.doc_id", "ascending"),
            ("key.text_hash", "ascending"),
        ]
        block = block.take(pc.sort_indices(block.flatten(), sort_keys))
        rng = np.random.default_rng(
            [*seeds, *(abs(value or 0) for value in block["key"][0].as_py().values())]
        )
        sizes = block["size"].to_numpy().astype(float)
        probs = block["chance"].to_numpy().copy()
        undecided = _run_flight_phase(probs, sizes, rng)
        if block["blocks"][0].as_py() == 1:
            probs[undecided] = _run_landing_phase(probs[undecided], sizes[undecided])
        return block.drop_columns("chance").append_column("chance", pa.array(probs))

    return sample_block


def _run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move `probs` to 0 or 1 in place and return the indices of the units left undecided.

    Preserves each probability's expectation, as well as the expected total size and document count. Units are sorted
    by descending size and each step targets the first undecided one, so small units are left for the landing phase.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    while len(undecided) > LANDING_PHASE_DOCUMENTS:
        p = probs[undecided]
        direction = _null_space_direction(p * (1 - p), sizes[undecided])
        rate_to_one = direction / (1 - p)
        rate_to_zero = direction / p
        forward_step = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward_step = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        p += direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        is_undecided = np.abs(p - 0.5) < 0.5 - PROBABILITY_TOLERANCE
        probs[undecided] = np.where(is_undecided, p, p > 0.5)
        undecided = undecided[is_undecided]
    return undecided


def _null_space_direction(variances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction that preserves the expected total size and document count.

    The first unit moves, and the others compensate, weighted by their `variances`.
    """
    variances[0] = 0
    weights = variances / variances.sum()
    centred_sizes = sizes - weights @ sizes
    sum_of_squares = variances @ centred_sizes**2
    if sum_of_squares > PROBABILITY_TOLERANCE * (variances @ sizes**2):
        direction = (
            -weights - centred_sizes[0] / sum_of_squares * variances * centred_sizes
        )
        direction[0] = 1
    else:
        # The other units all have the same size, so shifting probability between any two preserves both totals.
        direction = np.zeros(len(variances))
        direction[1:3] = 1, -1
    return direction


def _run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the 0/1 rounding of `probs` that minimizes the total size error, breaking ties by document count error."""
    roundings = np.arange(2 ** len(probs))[:, None] >> np.arange(len(probs)) & 1
    size_errors = np.abs(roundings @ sizes - probs @ sizes)
    count_errors = np.abs(roundings.sum(axis=1) - probs.sum())
    return roundings[np.lexsort((count_errors, size_errors))[0]]
