"""Tests for the external shuffle: balanced shards and equivalence to an in-place Fisher-Yates shuffle."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    documents,
    make_document_rows,
)
from topicmill.llm.sharding import (
    fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)
from topicmill.plans.inspection import get_plan_text


def test_permutation_matches_in_place_fisher_yates_shuffle(spark):
    cases = spark.range(200).selectExpr(
        "id AS seed", "int(if(id < 195, 1 + id % 17, 3000)) AS n"
    )
    swaps_expr = F.expr(
        "transform(sequence(0, n - 1), step -> pmod(xxhash64(seed, step), step + 1))"
    )
    for swaps, permutation in cases.select(
        swaps_expr, fisher_yates_permutation(F.col("n"), F.col("seed"))
    ).collect():
        items = list(range(len(swaps)))
        for step, index in enumerate(swaps):
            items[step], items[index] = items[index], items[step]
        assert [items[index] for index in permutation] == list(range(len(swaps)))


def test_shards_are_balanced_contiguous_shuffled_and_written_in_order(spark, tmp_path):
    rows = (
        make_document_rows(["one text for half of all rows", "x"] * 500)
        + EDGE_CASE_ROWS
    )
    sharded = shuffle_into_shards(documents(rows), 7, bucket_bytes=20_000)
    assert not any(
        keyword in get_plan_text(sharded)
        for keyword in ("Python", "Pandas", "Arrow", "Broadcast")
    )
    written = write_shards(sharded, str(tmp_path / "shards"))

    assert_same_rows(written.select("doc_id", "text", "source"), rows)
    assert_preserves_other_columns(written, "shard")
    slots_by_shard = dict(
        written.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    )
    assert sorted(slots_by_shard) == list(range(7))
    assert all(
        slots == list(range(len(slots))) and len(slots) in (144, 145)
        for slots in slots_by_shard.values()
    )
    shuffled_ids = [
        row.doc_id
        for row in written.where("doc_id BETWEEN 0 AND 999")
        .sort("shard", "slot")
        .collect()
    ]
    assert abs(np.corrcoef(shuffled_ids, range(1_000))[0, 1]) < 0.12
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        file_slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert file_slots == sorted(file_slots)


def test_shuffle_depends_on_seed_but_not_input_order(spark):
    def collect_assignments(rows: list[tuple], seed: int) -> set:
        return set(
            shuffle_into_shards(documents(rows), 40, seed)
            .select("doc_id", "shard", "slot")
            .collect()
        )

    rows = make_document_rows(["text"] * 25)
    baseline = collect_assignments(rows, 1)
    assert (
        baseline == collect_assignments(rows[::-1], 1) != collect_assignments(rows, 2)
    )
    assert len({row.shard for row in baseline}) == 25 and {
        row.slot for row in baseline
    } == {0}


@pytest.mark.parametrize(
    "hot, classes", [((-1, "again", "hot"), 1_000), ((None, None, "hot"), 2)]
)
def test_heavily_duplicated_row_is_spread_across_all_shards(
    spark, monkeypatch, hot, classes
):
    def collect_assignments(rows: list[tuple]) -> list:
        return (
            shuffle_into_shards(documents(rows), 10)
            .select("doc_id", "source", "shard", "slot")
            .collect()
        )

    monkeypatch.setattr("topicmill.llm.repeats.RUN_ROWS", 64)
    monkeypatch.setattr("topicmill.llm.repeats.HASH_CLASSES", classes)
    rows = make_document_rows(["text"] * 2_000) + [hot] * 1_000
    assignments = collect_assignments(rows)
    assert sorted((row.shard, row.slot) for row in assignments) == [
        divmod(position, 300) for position in range(3_000)
    ]
    copies_per_shard = np.bincount(
        [row.shard for row in assignments if row.source == "hot"], minlength=10
    )
    assert 65 < copies_per_shard.min() and copies_per_shard.max() < 135
    assert set(assignments) == set(collect_assignments(rows[::-1]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(shuffle_into_shards(documents([]), 3), str(tmp_path / "shards"))
        .select("shard")
        .collect()
        == []
    )
