"""Tests for the quality classifier, evaluated by holdout accuracy."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_other_columns,
    documents,
    make_document_rows,
    random_text,
)
from topicmill.llm import queries
from topicmill.llm.quality import QualityModel, fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id long, label int"


def test_classifies_holdout_documents_without_label_leakage(spark, medium_data):
    docs, labels = (
        queries.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    scores = queries.quality_scores(spark, medium_data)
    holdout = scores.filter("held_out").join(labels, "doc_id")
    positive_rates = dict(holdout.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1

    flipped_labels = labels.withColumn(
        "quality", F.col("quality").bitwiseXOR(queries.is_held_out().cast("int"))
    )
    rescored = queries.with_quality_scores(
        docs.drop("lang", "source").repartition(3), flipped_labels
    )
    assert_same_rows(
        rescored.select("doc_id", "score"), scores.select("doc_id", "score")
    )


def test_saved_model_handles_edge_case_rows_and_labels(spark, tmp_path):
    rows = (
        make_document_rows(
            [
                random_text(seed, 60).replace(" ", "### " if seed % 3 == 0 else " ")
                for seed in range(150)
            ]
        )
        + EDGE_CASE_ROWS
    )
    labels = [(seed, int(seed % 3 > 0)) for seed in range(100)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (4, 0),
        (5, 7),
        (-1, 1),
        (-7, 1),
        (10_000, 0),
    ]
    model = fit_quality_model(
        documents(rows),
        make_df(LABELS_SCHEMA, labels + edge_case_labels),
        max_rows=90,
        max_indicators=15_000,
    )
    model.save(spark, str(tmp_path / "model"))

    scored = score_quality(
        documents(rows), QualityModel.load(spark, str(tmp_path / "model"))
    )
    scores = {row.doc_id: row.score for row in scored.collect()}
    assert scored.count() == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[seed] >= 0.7 for seed in range(100, 150)] == [
        seed % 3 > 0 for seed in range(100, 150)
    ]
    assert scores[-1] == scores[-2] == scores[-3]
    assert_preserves_other_columns(scored, "score")


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4), ([(0, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(make_document_rows(["", None, "text"]))
    scored = score_quality(
        docs, fit_quality_model(docs, make_df(LABELS_SCHEMA, labels))
    )
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 3)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            documents([]),
            fit_quality_model(documents([]), make_df(LABELS_SCHEMA, [(1, 1)])),
        ).collect()
        == []
    )
