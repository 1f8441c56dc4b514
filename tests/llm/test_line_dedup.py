"""Tests for line deduplication against hand-computed results and a reference SQL query."""

from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.llm.corpora import EDGE_CASE_ROWS, assert_preserves_other_columns, documents
from topicmill.crosscheck import crosscheck_sql
from topicmill.llm import queries
from topicmill.llm.line_dedup import drop_common_lines


def test_only_the_largest_id_keeps_a_common_line(spark):
    rows = [
        (1, "menu é\none\n\tMENU é \r", "a"),
        (2, "menu é", "a"),
        (9, "Menu é\nmenu é\n", "a"),
        (None, "\nmenu é", "a"),
        (3, "menu É\n\u00a0menu é", "a"),
        *[(4, "twice only\nshort", "a")] * 2,
        (5, "twice only\ntwice only\nshort", "a"),
        (6, "short", "a"),
    ]
    expected = [
        (1, "one", 3, 2),
        (2, "", 1, 1),
        (9, "Menu é\nmenu é\n", 3, 0),
        (None, "", 2, 1),
        *[
            (doc_id, text, (text or "").count("\n") + 1, 0)
            for doc_id, text, _ in rows[4:] + EDGE_CASE_ROWS
        ],
    ]
    result = drop_common_lines(
        documents(rows + EDGE_CASE_ROWS), min_documents=3, min_length=6
    )
    assert_same_rows(result.select("doc_id", "text", "n_lines", "n_dropped"), expected)
    assert_preserves_other_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents([])).select("text", "n_dropped").collect() == []


def test_matches_reference_sql_on_supplied_documents(spark, medium_data):
    result = queries.common_lines(spark, medium_data)
    assert_matches_sql(
        result, connect_duckdb(medium_data), crosscheck_sql("common_lines")
    )
