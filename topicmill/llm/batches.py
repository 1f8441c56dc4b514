"""Helpers for UDFs that process Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Approximate number of text bytes that a task converts to NumPy arrays at a time.
SLICE_BYTES = 2 * 1024 * 1024


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null `texts` and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into an Arrow binary array without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that cover about `SLICE_BYTES` each, without splitting a text."""
    if len(texts):
        yield from run_slices(flatten_texts(texts)[1][:-1] // SLICE_BYTES)


def rebatch_by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `SLICE_BYTES` of `text`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, size_col: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer `key_col` so `size_col` sums to about `target_size`, never splitting a key."""
    pending, pending_size, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        offsets = sizes_to_offsets(batch[size_col].to_numpy())
        key_starts = np.flatnonzero(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        start = 0
        while (
            split_index := np.searchsorted(
                offsets[key_starts], offsets[start] + target_size - pending_size
            )
        ) < len(key_starts):
            yield pa.concat_batches([*pending, batch[start : key_starts[split_index]]])
            pending = []
            pending_size = 0
            start = key_starts[split_index]
        pending.append(batch[start:])
        pending_size = pending_size + offsets[-1] - offsets[start]
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated numeric values of non-null `lists` and their offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. This is the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading 0."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers this is several times faster than `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]
