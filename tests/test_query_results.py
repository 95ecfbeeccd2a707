"""Validate every deterministic query against DuckDB or a pure Python reference implementation."""

import pytest

from tests.support import plain_results
from tests.support.catalogue import QUERIES, SQL
from tests.support.frames import assert_matches_sql, assert_rows

QUERIES_WITH_PYTHON_REFERENCE = [
    name for name in QUERIES if hasattr(plain_results, name)
]

# Error bounds and accuracy for these queries are tested in test_estimates, test_models and test_disambiguation.
NONDETERMINISTIC_QUERIES = {
    "approx_frequent_titles",
    "approx_lawyers_per_capability",
    "approx_revenue_quantiles",
    "approx_titles_per_seller",
    "capability_classifier",
    "lawyer_influence_rank",
    "mention_confidence_model",
    "mention_disambiguation",
    "news_people",
    "person_tagger",
    "tag_people",
}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_reference(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_PYTHON_REFERENCE)
def test_query_matches_python_reference(spark, data_dir, name):
    assert_rows(QUERIES[name](spark, data_dir), getattr(plain_results, name)(data_dir))


def test_every_deterministic_query_has_a_reference():
    assert (
        set(QUERIES) - set(SQL) - set(QUERIES_WITH_PYTHON_REFERENCE)
        == NONDETERMINISTIC_QUERIES
    )
