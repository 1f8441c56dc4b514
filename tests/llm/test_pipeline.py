"""Tests for the corpus pipeline stages and the command-line interface."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import deliver
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMA,
    assert_preserves_other_columns,
    documents,
    replace_random_words,
    make_document_rows,
    random_text,
)
from topicmill.llm.__main__ import main
from topicmill.llm.scratch import ScratchDir, store
from topicmill.session import get_run_folder
from topicmill.sources.filesystem import Location

LABELS_SCHEMA = "doc_id long, quality int"
FOOTER = random_text(999, 12)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        random_text(seed, 80).replace(" ", "!!! " if seed % 4 == 0 else " ")
        for seed in range(120)
    ]
    texts += [f"{random_text(seed, 80)}\n{FOOTER}" for seed in range(120, 126)] + [
        texts[1],
        replace_random_words(texts[2], 0, 1),
    ]
    deliver(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [(seed, int(seed % 4 > 0)) for seed in range(100)],
    )
    docs = documents(make_document_rows(texts) + EDGE_CASE_ROWS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes, docs = docs.dtypes, store(stage(spark, docs, str(tmp_path)))
        results.append(
            [row for row in docs.collect() if row.doc_id in range(len(texts))]
        )
        if name != "packing":
            assert docs.dtypes == input_dtypes
            assert_preserves_other_columns(docs)

    filtered, stripped, deduplicated, mixed, pieces = results
    assert {row.doc_id for row in filtered} == set(range(len(texts))) - set(
        range(0, 120, 4)
    )
    assert [row.doc_id for row in stripped if FOOTER in row.text] == [125]
    assert len(stripped) == len(filtered) and all(
        row.n_chars == len(row.text) for row in stripped
    )
    assert {row.doc_id for row in stripped} - {row.doc_id for row in deduplicated} == {
        126,
        127,
    }
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in pieces if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    deliver(tmp_path / "documents.parquet", SCHEMA, [])
    deliver(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("sequence_id", "ids").collect()
        == []
    )


def test_scratch_cleanup_runs_on_failure_and_preserves_stored_tables(spark):
    stored = store(spark.range(3))
    children_before = Location(spark, get_run_folder(spark)).children()
    with pytest.raises(KeyError), ScratchDir(spark) as scratch:
        scratch.store(stored)
        raise KeyError
    assert (
        set(Location(spark, get_run_folder(spark)).children()) == set(children_before)
        and stored.count() == 3
    )


def test_cli_commands_write_operator_output(spark, tmp_path):
    input_dir = deliver(
        tmp_path / "in",
        SCHEMA,
        make_document_rows([f"text {seed}\n{FOOTER}" for seed in range(6)]),
    )
    main(["strip-lines", "--documents", input_dir, "--output", f"{tmp_path}/stripped"])
    main(
        [
            "pack",
            "--documents",
            f"{tmp_path}/stripped",
            "--output",
            f"{tmp_path}/sequences",
            "--end-id",
            "1",
        ]
    )
    assert (
        sum(
            FOOTER in row.text
            for row in spark.read.parquet(f"{tmp_path}/stripped").collect()
        )
        == 1
    )
    assert len(spark.read.parquet(f"{tmp_path}/sequences").first().boundaries) == 6
