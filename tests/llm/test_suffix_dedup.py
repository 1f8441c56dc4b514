"""Tests for substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    documents,
    replace_random_words,
    make_document_rows,
    random_text,
)
from topicmill.llm import bwt, suffix_dedup
from topicmill.llm.batches import flatten_texts
from topicmill.llm.suffix_dedup import remove_duplicate_substrings


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    expected = []
    for (doc_id, _, _), text in zip(rows, texts):
        removed = [False] * len(text)
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                removed[start : start + min_length] = [True] * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(removed),
                sum(is_removed for is_removed, _ in groupby(removed)),
                kept_bytes,
            )
        )
    return expected


def assert_equals_brute_force(rows: list[tuple], min_length: int):
    result = remove_duplicate_substrings(documents(rows), min_length)
    actual = result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept_bytes"
    )
    assert_same_rows(actual, brute_force_dedup(rows, min_length))
    return result


@settings(deadline=None, max_examples=200)
@given(
    shards=st.lists(
        st.lists(st.text("a\0", max_size=30), min_size=1, max_size=3),
        min_size=1,
        max_size=4,
    ),
    depth=st.integers(1, 13),
)
def test_merged_bwt_sorts_all_suffixes_and_bounds_common_prefix_lengths(shards, depth):
    merged = bwt.merge(
        [bwt.build_bwt(*flatten_texts(pa.array(shard)), depth) for shard in shards],
        depth,
    )
    strings = [string for shard in shards for string in shard]
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    preceding_symbols = [
        symbol
        for string in strings
        for symbol in (bwt.END, *(ord(char) + 1 for char in string))
    ]

    assert sorted(merged.positions) == list(range(len(suffixes)))
    assert list(merged.symbols) == [
        preceding_symbols[position] for position in merged.positions
    ]
    prefixes = [suffixes[position][:depth] for position in merged.positions]
    assert prefixes == sorted(prefixes)
    for pair, bound in zip(zip(prefixes, prefixes[1:]), merged.common[1:]):
        lcp_length = len(commonprefix(pair))
        assert (bound >= depth) == (lcp_length == depth) and min(
            bound, depth
        ) <= lcp_length


def test_handles_edge_cases_duplicates_and_min_length_boundary(spark):
    passage = random_text(1, 200)
    original = random_text(2, 600)
    boundary_text = "".join(random.Random(3).choices("abcdefgh", k=799))
    texts = [
        f"{random_text(4, 50)} {passage} {random_text(5, 50)}",
        f"{passage}{random_text(6, 300)}{passage}",
        original,
        original,
        replace_random_words(original, 7, 4),
        *(f"{delimiter}{boundary_text[:400]}{delimiter}" for delimiter in "XY"),
        *(f"{delimiter}{boundary_text[400:]}{delimiter}" for delimiter in "XY"),
        "z" * 400,
        "y" * 401,
        "ab" * 3_000,
        # Short repeats in adjacent documents must not combine into a match across the document boundary.
        *(["p" * 100 + "q" * 200, "r" * 200] * 2),
        *(f"{char}{random_text(8, 150)}" for char in "é©"),
    ]
    result = assert_equals_brute_force(make_document_rows(texts) + EDGE_CASE_ROWS, 400)
    assert result.filter(f"doc_id = {len(texts) - 1}").first().text == "\ufffd"
    assert_preserves_other_columns(result)


def test_matches_brute_force_when_splitting_skewed_anchors(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", 600)
    monkeypatch.setattr(suffix_dedup, "MERGE_BYTES", 1_000)
    rng = random.Random(0)
    passage = random_text(1, 40)
    paddings = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(600)]
    assert_equals_brute_force(
        make_document_rows(
            [left + passage + right for left, right in zip(paddings, paddings[300:])]
        ),
        100,
    )


def test_handles_empty_input_and_rejects_invalid_min_length(spark):
    assert (
        remove_duplicate_substrings(documents([]))
        .select("doc_id", "kept_bytes")
        .collect()
        == []
    )
    with pytest.raises(ValueError):
        remove_duplicate_substrings(documents([]), 0)
