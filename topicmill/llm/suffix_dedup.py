"""Remove long duplicate substrings from a corpus using merged Burrows-Wheeler transforms (BWTs).

A window is a substring of the minimum length that counts as a duplicate. A single suffix array would need random
access to the whole corpus, so the windows are first partitioned such that equal windows are colocated:

1. A window's anchor is its minimizer (the substring with the smallest hash), which equal windows share. Consecutive
   windows with the same anchor form a piece. A piece whose anchor occurs nowhere else cannot contain a duplicate.
2. Identical pieces are deduplicated, and their occurrence count is kept as a weight.
3. A hot anchor with too many distinct pieces, e.g. at the edge of a passage quoted by a third of all documents, is
   split by processing its pieces recursively with longer anchors. The longest anchor is the window itself.
4. Each task builds a BWT per shard of its pieces and merges them. Rows with a common prefix of at least the window
   length form an interval, and the windows in an interval with a total weight of two or more are duplicates.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.arrays import let
from topicmill.llm import bwt
from topicmill.llm.batches import (
    sizes_to_offsets,
    distinct,
    run_start_mask,
    rebatch_by_bytes,
    flatten_texts,
    rebatch_by_key,
)
from topicmill.llm.rows import (
    select_keyed_texts,
    text_or_empty,
    join_document_results,
    join_texts,
)
from topicmill.llm.scratch import ScratchDir, store
from topicmill.operators.joins import join_groups

MAX_WINDOW_BYTES = 100_000
# Target bytes of pieces per merge, and the maximum that a single anchor may add to a merge.
MERGE_BYTES = 64 * 1024
ANCHOR_BYTES = 256 * 1024
SHARDS_PER_MERGE = 3

# Number of windows scanned for anchors at a time, chosen to keep the arrays in the CPU cache.
SCAN_WINDOWS = 1 << 15
POSITION_MASK = np.uint64((1 << 18) - 1)
HASH_BASE = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte of `text` covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Matches never cross a
    document boundary. Adds `n_bytes` (the original size), `spans` (the maximal removed ranges, as byte offsets `start`
    and `stop`), `n_removed` and `kept_bytes`. `text` becomes `kept_bytes`, with U+FFFD for any split character.

    A null text becomes empty, and a text shorter than `min_bytes` is unchanged. Duplicate rows count as duplicate
    text, so it is removed from both. See the package docstring for shared rules.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW_BYTES}")
    anchor_sizes = sorted({min_bytes // 5 + 1, min_bytes - min_bytes // 25, min_bytes})
    with ScratchDir(docs.sparkSession) as scratch:
        texts = select_keyed_texts(docs).withColumn("weight", F.lit(1).cast("long"))
        spans = store(
            _merge_spans(_find_duplicate_spans(texts, min_bytes, anchor_sizes, scratch))
        )
    deduplicated = join_document_results(docs, spans, _remove_spans)
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], scratch: ScratchDir
) -> DataFrame:
    """Return `(key, start, stop)` spans that cover exactly the duplicate windows of `texts(key, text, weight)`."""
    key_type = texts.schema["key"].dataType.simpleString()
    split_fn = partial(_split_into_pieces, window=window, anchor_size=anchor_sizes[0])
    schema = f"key {key_type}, weight long, start int, size int, anchor long, fingerprint binary"
    pieces = scratch.store(texts.mapInArrow(split_fn, schema))
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 1")
        .select("anchor")
    )
    candidates = scratch.store(
        join_groups(pieces, shared_anchors, ["anchor"], "left_semi")
    )
    distinct_pieces = scratch.store(_deduplicate_pieces(candidates, texts, scratch))

    hot_span_dfs = []
    if len(anchor_sizes) > 1:
        anchor_loads = distinct_pieces.groupBy("anchor").agg(
            F.sum("size").alias("load")
        )
        hot_anchors = scratch.store(
            anchor_loads.filter(F.col("load") > ANCHOR_BYTES).select("anchor")
        )
        if not hot_anchors.isEmpty():
            hot_pieces = distinct_pieces.join(
                hot_anchors, "anchor", "left_semi"
            ).selectExpr("fingerprint AS key", "text", "weight")
            hot_spans = _find_duplicate_spans(
                scratch.store(hot_pieces), window, anchor_sizes[1:], scratch
            )
            hot_span_dfs.append(hot_spans.toDF("fingerprint", "first", "last"))
            distinct_pieces = distinct_pieces.join(hot_anchors, "anchor", "left_anti")
    bwt_spans = (
        distinct_pieces.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_merge_pieces, window=window),
            "fingerprint binary, first int, last int",
        )
    )
    piece_spans = bwt_spans.unionByName(*hot_span_dfs) if hot_span_dfs else bwt_spans
    return candidates.join(piece_spans, "fingerprint").selectExpr(
        "key", "start + first AS start", "start + last AS stop"
    )


def _deduplicate_pieces(
    candidates: DataFrame, texts: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return one row per distinct piece, with its total `weight` and the `text` of one of its occurrences."""
    pieces_by_key = scratch.store(
        candidates.groupBy("fingerprint", "anchor", "size")
        .agg(
            F.sum("weight").alias("weight"),
            F.min(F.struct("key", "start")).alias("first"),
        )
        .groupBy("first.key")
        .agg(
            F.collect_list(
                F.struct("fingerprint", "anchor", "size", "weight", "first.start")
            ).alias("pieces")
        )
    )
    return (
        join_texts(pieces_by_key, texts)
        .select("text", "pieces")
        .mapInArrow(
            _fetch_pieces,
            "fingerprint binary, anchor long, size int, weight long, text binary",
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge the overlapping and adjacent `(start, stop)` ranges of each `key` into a sorted `spans` array."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "apart", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
        )
        .withColumn("span", F.count_if("apart").over(window_spec))
        .groupBy("key", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "bounds"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _remove_spans(found: Column) -> dict[str, Column]:
    spans = F.coalesce(found.spans, F.array())
    size = F.octet_length(text_or_empty())
    starts = F.array_prepend(spans.stop, 0)
    stops = F.array_append(spans.start, size)

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )

    return {
        "n_bytes": size.cast("long"),
        "spans": spans,
        "n_removed": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.stop - span.start,
        ),
        "kept_bytes": F.array_join(
            let(text_or_empty().cast("binary"), extract_gaps), ""
        ).cast("binary"),
    }


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        data, offsets = flatten_texts(batch["text"])
        if len(data) < window:
            continue
        changes, anchors = _find_anchor_changes(data, window, anchor_size)
        # The texts were scanned as one concatenated buffer, so drop the windows that cross a text boundary.
        limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        splits = distinct(np.concatenate([changes, offsets, limits]))
        rows = np.searchsorted(offsets, splits[:-1], "right") - 1
        in_bounds = splits[:-1] < limits[rows]
        rows = rows[in_bounds]
        starts = splits[:-1][in_bounds]
        stops = splits[1:][in_bounds] + window - 1
        view, byte_ranges = memoryview(data), zip(starts.tolist(), stops.tolist())
        fingerprints = [
            xxhash.xxh3_128_digest(view[start:stop]) for start, stop in byte_ranges
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "weight": batch["weight"].take(rows),
                "start": pa.array(starts - offsets[rows], pa.int32()),
                "size": pa.array(stops - starts, pa.int32()),
                "anchor": anchors[np.searchsorted(changes, starts, "right") - 1].view(
                    np.int64
                ),
                "fingerprint": pa.array(fingerprints, pa.binary()),
            }
        )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in `data` at which the anchor changes, and the hashes of the new anchors."""
    scan_bytes = SCAN_WINDOWS + window - 1
    num_candidates = window - anchor_size + 1
    powers = np.cumprod(np.full(scan_bytes, HASH_BASE, np.uint64))
    inverses = (
        np.cumprod(np.full(scan_bytes, pow(HASH_BASE, -1, 2**64), np.uint64))
        * HASH_BASE
    )
    positions = np.arange(scan_bytes, dtype=np.uint64)
    sums = np.zeros(scan_bytes + 1, np.uint64)
    chunk_results = []
    for base in range(0, len(data) - window + 1, SCAN_WINDOWS):
        chunk = data[base : base + scan_bytes]
        count = len(chunk) - anchor_size + 1
        np.cumsum(chunk * powers[: len(chunk)], out=sums[1 : len(chunk) + 1])
        hashes = (sums[anchor_size : anchor_size + count] - sums[:count]) * inverses[
            :count
        ]
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        minima = hashes & ~POSITION_MASK | positions[:count]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = np.flatnonzero(run_start_mask(minima))
        anchor_positions = (minima[changes] & POSITION_MASK).astype(np.int64)
        chunk_results.append(
            (changes + base, anchor_positions + base, hashes[anchor_positions])
        )
    changes, anchor_positions, anchors = map(np.concatenate, zip(*chunk_results))
    is_new_anchor = run_start_mask(anchor_positions)
    return changes[is_new_anchor], anchors[is_new_anchor]


def _fetch_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        data, offsets = flatten_texts(batch["text"])
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        starts = (
            np.repeat(offsets[:-1], batch["pieces"].value_lengths())
            + pieces["start"].to_numpy()
        )
        # Sort by text position: adjacent pieces overlap, so they compress well.
        order, view = np.argsort(starts), memoryview(data)
        pieces = pieces.drop_columns(["start"]).take(order)
        byte_ranges = zip(starts[order].tolist(), pieces["size"].to_pylist())
        texts = [bytes(view[start : start + size]) for start, size in byte_ranges]
        yield pieces.append_column("text", pa.array(texts, pa.binary()))


def _merge_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for group in rebatch_by_key(batches, "anchor", "size", MERGE_BYTES):
        # Round-robin assignment spreads an anchor's pieces across shards, which makes each shard fast to sort.
        shard_ids = range(min(SHARDS_PER_MERGE, len(group)))
        shards = [
            group.take(np.arange(shard_id, len(group), SHARDS_PER_MERGE))
            for shard_id in shard_ids
        ]
        merged = bwt.merge(
            [bwt.build_bwt(*flatten_texts(shard["text"]), window) for shard in shards],
            window,
        )

        pieces = pa.concat_batches(shards)
        lengths = pieces["size"].to_numpy() + 1
        offsets = sizes_to_offsets(lengths)
        weights = np.repeat(pieces["weight"].to_numpy(), lengths)[merged.positions]
        interval_ids = np.cumsum(merged.common < window)
        is_duplicate = np.empty(offsets[-1], bool)
        is_duplicate[merged.positions] = (np.bincount(interval_ids, weights) > 1)[
            interval_ids
        ]
        is_duplicate &= np.arange(offsets[-1]) < np.repeat(
            offsets[1:] - window, lengths
        )

        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "fingerprint": pieces["fingerprint"].take(rows),
                "first": pa.array(starts - offsets[rows], pa.int32()),
                "last": pa.array(stops - offsets[rows] + window - 1, pa.int32()),
            }
        )
