"""Test that approximate aggregations stay within their error bounds of the exact results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from sparkrefine.plans import lawyers, sales_estimates
from sparkrefine.queries import inputs, sales_reports
from sparkrefine.queries.lawyers import approx_lawyers_per_capability
from tests.support import plain_results, plain_text
from tests.support.plain_results import group_by_key, table

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_titles_per_seller(spark, data_dir):
    titles_by_seller = group_by_key(
        (row.id or 0, row.title) for row in table(data_dir, "listing_rows")
    )
    exact = {
        seller: len(set(titles) - {None, ""})
        for seller, titles in titles_by_seller.items()
    }
    estimates = dict(sales_reports.approx_titles_per_seller(spark, data_dir).collect())
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)
    assert all(
        estimates[seller] == 0 for seller, n_titles in exact.items() if n_titles == 0
    )


def test_titles_per_seller_beyond_sketch_capacity(spark):
    facts_df = spark.range(600_000).selectExpr(
        "id % 3 AS id", "string(id % 300000) AS title"
    )
    estimates = dict(sales_estimates.titles_per_seller(facts_df).collect())
    assert estimates == pytest.approx(dict.fromkeys(range(3), 100_000), rel=0.05)
    assert (
        dict(
            sales_estimates.titles_per_seller(facts_df.distinct().coalesce(1)).collect()
        )
        == estimates
    )


def test_revenue_quantiles(spark, data_dir):
    revenues = group_by_key(
        inputs.dated_facts(spark, data_dir).select("batch_date", "revenue").collect()
    )
    estimates = sales_reports.approx_revenue_quantiles(spark, data_dir).collect()
    assert {row.batch_date: row.n_rows for row in estimates} == {
        day: len(values) for day, values in revenues.items()
    }
    for row in estimates:
        values = revenues[row.batch_date]
        for name, quantile in sales_estimates.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value <= row[name] for value in values)
                >= (quantile - 0.002) * len(values) - 1
            )
            assert (
                sum(value < row[name] for value in values)
                <= (quantile + 0.002) * len(values) + 1
            )


def assert_frequent_items(estimates, exact):
    total = exact.total()
    assert {
        title for title, n_rows in exact.items() if n_rows >= 0.005 * total
    } <= estimates.keys()
    for title, n_rows in estimates.items():
        assert exact[title] >= 0.004 * total
        assert abs(n_rows - exact[title]) <= 0.001 * total


def test_frequent_titles(spark, data_dir):
    exact = Counter(row.title for row in table(data_dir, "listing_rows") if row.title)
    assert_frequent_items(
        dict(sales_reports.approx_frequent_titles(spark, data_dir).collect()), exact
    )


def test_frequent_titles_beyond_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 1000 < 500 THEN id % 100 WHEN id % 1000 < 503 THEN -1 ELSE id END"
    df = spark.range(500_000).selectExpr(f"string({title_expr}) AS title")
    exact = Counter(df.toArrow()["title"].to_pylist())
    assert_frequent_items(dict(sales_estimates.frequent_titles(df).collect()), exact)


def test_lawyers_per_capability(spark, data_dir):
    lawyers_by_group = group_by_key(
        ((capability, site), lawyer_id)
        for article in plain_results.articles(data_dir) + plain_results.briefs(data_dir)
        for capability in plain_results.keys(article.capabilities, plain_text.label)
        for site in (article.site, "all")
        for lawyer_id in plain_results.linked(article)
    )
    estimates = {
        row[:2]: row.n_lawyers
        for row in approx_lawyers_per_capability(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {key: len(set(ids)) for key, ids in lawyers_by_group.items()}, rel=0.06, abs=2
    )


def test_merged_sketches_deduplicate_lawyers_across_loads(spark):
    def build_sketches(start, end):
        columns = (
            "'site' AS site_page",
            "array('Tax') AS capabilities",
            "array(string(id)) AS lawyer_link",
        )
        return lawyers.lawyer_sketches(spark.range(start, end).selectExpr(*columns))

    estimates_df = lawyers.estimate_distinct_lawyers(
        build_sketches(0, 40_000).union(build_sketches(20_000, 60_000))
    )
    assert estimates_df.filter(
        col("site_page") == "all"
    ).first().n_lawyers == pytest.approx(60_000, rel=0.06)
