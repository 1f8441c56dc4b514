"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_preserves_other_columns,
    documents,
    replace_random_words,
    make_document_rows,
    random_text,
    words_of,
)
from topicmill.llm import near_dedup, queries
from topicmill.llm.minhash import NUM_PERMUTATIONS, Threshold
from topicmill.llm.near_dedup import drop_near_duplicates, group_near_duplicates


def brute_force_groups(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text, *_ in rows:
        words = words_of(ascii_lower(text or ""))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, set_a in shingles.items():
        for b, set_b in shingles.items():
            if (
                set_a
                and component[a] != component[b]
                and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
            ):
                min_label, max_label = sorted([component[a], component[b]])
                component = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    ]


def make_near_duplicate_texts() -> list[str | None]:
    base_text = random_text(1, 150)
    chain_words = random_text(2, 600).split(" ")
    shared_prefix = random_text(3, 100)
    boundary_words = [f"w{i}" for i in range(103)]
    return [
        *[replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(120)],
        *[base_text] * 5,
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 500, 9)],
        *[f"{shared_prefix} {random_text(100 + seed, 4 + seed)}" for seed in range(50)],
        # With four-word shingles, a Jaccard similarity of 80/100 meets the threshold and 79/100 does not.
        " ".join(boundary_words),
        " ".join(boundary_words[:83]),
        " ".join(boundary_words[21:]),
        *["Two words", "two\tWORDS ", "words two", "É", "é", "", "", " ", None, None],
    ]


@pytest.mark.parametrize("block_load, join_load", [(500_000, 50_000), (3_000, 1)])
def test_components_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_load, join_load
):
    monkeypatch.setattr(near_dedup, "JOIN_LOAD", join_load)
    monkeypatch.setattr("topicmill.llm.rows.BROADCAST_ROWS", join_load)
    rows = make_document_rows(make_near_duplicate_texts())
    result = group_near_duplicates(documents(rows), 4, block_load=block_load)
    assert_same_rows(
        result.select("doc_id", "n_shingles", "component_id", "kept"),
        brute_force_groups(rows, 4),
    )
    assert_preserves_other_columns(result, "kept")


def test_deduplicates_edge_case_rows_and_prefers_non_null_ids(spark):
    null_id_row = next(row for row in EDGE_CASE_ROWS if row[0] is None)
    row_with_id = (5, null_id_row[1], "named")
    deduplicated = drop_near_duplicates(documents([*EDGE_CASE_ROWS, row_with_id]))
    assert_same_rows(
        deduplicated.select("doc_id", "text", "source"),
        {*EDGE_CASE_ROWS, row_with_id} - {null_id_row},
    )
    assert_preserves_other_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents([])).select("component_id").collect() == []


def test_collision_threshold_increases_with_similarity():
    assert (
        0
        < Threshold.at(25).collisions
        < Threshold.at(80).collisions
        < 0.6 * NUM_PERMUTATIONS
    )
    assert Threshold.at(100).collisions == NUM_PERMUTATIONS


def test_matches_brute_force_on_supplied_documents(spark, small_data):
    rows = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_data), brute_force_groups(rows, 4)
    )
