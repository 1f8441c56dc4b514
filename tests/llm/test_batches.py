"""Tests for the batching and tokenization helpers shared by task functions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from topicmill.llm.batches import rebatch_by_key
from topicmill.llm.words import tokenize


@settings(deadline=None)
@given(st.lists(st.integers(0, 8)).map(sorted), st.integers(1, 5), st.integers(1, 6))
def test_rebatch_by_key_preserves_rows_and_never_splits_a_key(
    keys, batch_rows, target_size
):
    table = pa.table(
        {"key": pa.array(keys, pa.int64()), "size": np.ones(len(keys), int)}
    )
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(
            table.to_batches(batch_rows), "key", "size", target_size
        )
    ]
    assert sum(batches, []) == keys
    assert all(
        batch[-1] != next_batch[0] and len(batch) >= target_size
        for batch, next_batch in zip(batches, batches[1:])
    )
    assert all(len(batch) - batch.count(batch[-1]) < target_size for batch in batches)


@settings(deadline=None)
@given(st.lists(st.text("aB é\t\n\x0b\x1c\u00a0"), min_size=1))
def test_tokenize_respects_text_boundaries(texts):
    words = tokenize(pa.array(["left out", *texts])[1:])
    decoded = [words.vocabulary[code].decode() for code in words.codes]
    assert [
        decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))
