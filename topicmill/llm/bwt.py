"""Build Burrows-Wheeler transforms (BWTs) of small shards of strings and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). It computes the interleaving of the shards' sorted rows by splitting blocks
of rows with a common prefix, without reading the original strings. As in Egidi and Manzini (2017), blocks whose rows
all come from one shard are skipped, and longest common prefix (LCP) lengths are derived from the refinement passes.
Prefix doubling compares twice as many symbols on each pass, so a depth of 400 bytes takes 9 passes instead of 400.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from topicmill.llm.batches import sizes_to_offsets, run_start_mask

# Three row indices are packed into one sort key.
ROW_BITS = 21
MAX_ROWS = 1 << ROW_BITS
# End-of-string sentinel, which never matches any symbol, even itself. Bytes are encoded as their value plus one.
END = 0


class BurrowsWheelerTransform(NamedTuple):
    """A BWT with its suffix and LCP arrays. Each array has one entry per suffix, in sorted order."""

    # The symbol preceding the suffix.
    symbols: np.ndarray
    # Suffix array: the start offset of the suffix in the concatenated strings, including sentinels.
    positions: np.ndarray
    # A lower bound on the LCP with the previous row. It reaches the requested depth whenever the true LCP does.
    common: np.ndarray


class _PrefixBlocks:
    """Rows sorted by their first `depth` symbols and grouped into blocks with equal prefixes."""

    def __init__(
        self,
        order: np.ndarray,
        is_block_start: np.ndarray,
        depth: int,
        source_ids: np.ndarray,
    ):
        if len(order) > MAX_ROWS:
            raise ValueError(f"{len(order)} suffixes are too many for one transform")
        self.order = order
        self.depth = depth
        self._origins = source_ids
        self.common = np.zeros(len(order), np.int32)
        self._block_of = np.empty(len(order), np.int64)
        self._record(np.arange(len(order)), order, is_block_start)

    def refine(self, successor_rows: np.ndarray, step: int) -> None:
        """Split unresolved blocks by the block IDs of `successor_rows`, the suffixes `step` symbols after `open_rows`."""
        keys = np.sort(
            self._open_blocks << 2 * ROW_BITS
            | self._block_of[successor_rows] << ROW_BITS
            | self.open_rows
        )
        rows = keys & (MAX_ROWS - 1)
        self.order[self._open_places] = rows
        self.depth += step
        self._record(self._open_places, rows, run_start_mask(keys >> ROW_BITS))

    def _record(
        self, ranks: np.ndarray, rows: np.ndarray, is_block_start: np.ndarray
    ) -> None:
        starts = np.flatnonzero(is_block_start)
        sizes = np.diff(starts, append=len(rows))
        block_ids = np.repeat(ranks[starts], sizes)
        self._block_of[rows] = block_ids
        self.common[ranks[~is_block_start]] = self.depth
        # Rows are sorted within a block, so it spans multiple sources iff its first and last rows' sources differ.
        is_mixed = np.repeat(
            self._origins[rows[starts]] != self._origins[rows[starts + sizes - 1]],
            sizes,
        )
        self._open_places, self.open_rows, self._open_blocks = (
            ranks[is_mixed],
            rows[is_mixed],
            block_ids[is_mixed],
        )


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> BurrowsWheelerTransform:
    """Build the BWT of one shard, whose strings are stored in `data` and delimited by `offsets`."""
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:], END)
    blocks = _sort_by_first_symbol(text, np.arange(len(text)))
    while len(blocks.open_rows):
        step = (
            min(blocks.depth, depth - blocks.depth)
            if blocks.depth < depth
            else blocks.depth
        )
        blocks.refine(blocks.open_rows + step, step)
    return BurrowsWheelerTransform(text[blocks.order - 1], blocks.order, blocks.common)


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> BurrowsWheelerTransform:
    """Merge the shards' BWTs into one. Suffixes that share their first `depth` symbols stay in shard order."""
    sizes = [len(shard.symbols) for shard in shards]
    offsets = sizes_to_offsets(sizes)
    shard_ids = np.repeat(np.arange(len(shards), dtype=np.int16), sizes)
    symbols = np.concatenate([shard.symbols for shard in shards])
    # A stable sort by symbol gives the inverse LF mapping: for each row, the row of the suffix one symbol later.
    successors = np.concatenate(
        [
            np.argsort(shard.symbols, kind="stable") + offset
            for shard, offset in zip(shards, offsets)
        ]
    )

    blocks = _sort_by_first_symbol(symbols[successors], shard_ids)
    final_step = depth - (1 << depth.bit_length() - 1)
    final_successors = np.arange(len(successors))
    while len(blocks.open_rows) and 2 * blocks.depth <= depth:
        if final_step & blocks.depth:
            final_successors = successors[final_successors]
        blocks.refine(successors[blocks.open_rows], blocks.depth)
        successors = successors[successors]
    if len(blocks.open_rows) and final_step:
        blocks.refine(final_successors[blocks.open_rows], final_step)

    interleave = shard_ids[blocks.order]
    # Adjacent rows from the same shard were also adjacent in that shard, so its LCP values can be reused.
    shard_lcp = np.concatenate([shard.common for shard in shards])[blocks.order]
    positions = (
        np.concatenate([shard.positions for shard in shards])[blocks.order]
        + offsets[interleave]
    )
    return BurrowsWheelerTransform(
        symbols[blocks.order],
        positions,
        np.where(run_start_mask(interleave), blocks.common, shard_lcp),
    )


def _sort_by_first_symbol(
    first_symbols: np.ndarray, source_ids: np.ndarray
) -> _PrefixBlocks:
    order = np.argsort(first_symbols, kind="stable")
    sorted_symbols = first_symbols[order]
    return _PrefixBlocks(
        order, run_start_mask(sorted_symbols) | (sorted_symbols == END), 1, source_ids
    )
