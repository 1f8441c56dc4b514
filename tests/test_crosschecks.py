"""Test that every query with a reference SQL implementation returns the same rows as that SQL."""

import pytest

from tests.compare import assert_matches_sql, connect_duckdb
from topicmill import settings
from topicmill.cli import discover_public_functions
from topicmill.crosscheck import crosscheck_files, crosscheck_sql
from topicmill.plans.inspection import find_plan_risks

QUERIES = discover_public_functions("queries")
CROSSCHECKED_QUERIES = [name for name in QUERIES if name in crosscheck_files()]


@pytest.mark.parametrize("name", CROSSCHECKED_QUERIES)
def test_matches_sql_on_sample_data(spark, small_data, name):
    result = QUERIES[name](spark, small_data)
    assert find_plan_risks(result) == []
    assert_matches_sql(result, connect_duckdb(small_data), crosscheck_sql(name))


@pytest.mark.parametrize("name", CROSSCHECKED_QUERIES)
def test_matches_sql_on_edge_cases_with_large_input_plans(
    spark, set_conf, odd_data, name
):
    set_conf(settings.SLICE_ROWS.name, 4)
    set_conf(settings.MAX_INLINE_WORD_UPDATES.name, 0)
    set_conf(settings.RULES_PER_PASS.name, 3)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    result = QUERIES[name](spark, odd_data)
    assert find_plan_risks(result) == []
    assert_matches_sql(result, connect_duckdb(odd_data), crosscheck_sql(name))
