from itertools import permutations
from math import factorial

import pytest
from pyspark.sql.functions import col, length

from sparkrefine.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    find_cheapest_order,
    count_failures,
    compute_shapley_values,
    build_lattice_edges,
)
from tests.llm import corpus
from tests.support.frames import assert_rows
from tests.support.plain_results import group_by_key


def simulate_filter_orders(documents, orders):
    """Apply each filter order step by step to (group, failed filters, is_good) tuples and yield the audit rows."""
    for group, rows in group_by_key(
        (group, rest) for group, *rest in documents
    ).items():
        steps = []
        for order in orders:
            remaining = rows
            for step, name in enumerate(order, 1):
                removed, remaining = (
                    [row for row in remaining if (name in row[0]) == fails]
                    for fails in (True, False)
                )
                n_failing = sum(name in row[0] for row in rows)
                n_exclusive = sum(row[0] == {name} for row in rows)
                counts = (
                    len(remaining),
                    len(removed),
                    n_failing - len(removed),
                    n_exclusive,
                    sum(is_good for _, is_good in removed),
                )
                steps.append((name, (group, ">".join(order), step, *counts)))
        yield from (
            (*row, sum(other[4] for other_name, other in steps if other_name == name))
            for name, row in steps
        )


def test_path_counts_equal_shapley_weights():
    edges = build_lattice_edges("abcdefgh")
    assert len(edges) == 8 * 2**7
    assert all(
        edge.n_orders == factorial(n := edge.before.bit_count()) * factorial(7 - n)
        for edge in edges
    )


@pytest.mark.parametrize(("names", "precedences"), [("", []), ("ab", ["ab", "ba"])])
def test_rejects_empty_filters_and_cyclic_precedences(names, precedences):
    with pytest.raises(ValueError, match="at least one filter"):
        build_lattice_edges(names, precedences)


@pytest.mark.parametrize("precedences", [[], [("short", "copy"), ("late", "copy")]])
def test_edge_case_rows_match_simulation_of_every_order(spark, docs, precedences):
    text, doc_id = col("text"), col("doc_id")
    filters = {
        "short": length(text) < 100,
        "copy": DuplicateFilter(text),
        "late": doc_id > 6,
        "la": text.like("%la%"),
    }
    label_rows = [(7, 1), (7, 1), (7, 0), (3, 1), (4, None), (None, 1), (2**62, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, n int")
    rows = docs.collect()
    failures = count_failures(
        docs, filters, "source", labels_df, {"good_lost": col("n") == 1}
    )

    def get_failed_filters(row):
        same_text_ids = [
            other.doc_id
            for other in rows
            if other.text == row.text and other.doc_id is not None
        ]
        checks = {
            "short": row.text is not None and len(row.text) < 100,
            "copy": None not in (row.doc_id, row.text)
            and min(same_text_ids) < row.doc_id,
            "late": (row.doc_id or 0) > 6,
            "la": "la" in (row.text or ""),
        }
        return {name for name, fails in checks.items() if fails}

    orders = [
        order
        for order in permutations(filters)
        if all(order.index(a) < order.index(b) for a, b in precedences)
    ]
    documents = [
        (row.source or "", get_failed_filters(row), row.doc_id in (3, 7, 2**62))
        for row in rows
    ]
    expected = [*simulate_filter_orders(documents, orders)]
    assert_rows(
        audit_filter_orders(failures, [*filters], precedences, separator=">"), expected
    )
    expected_shapley = {
        (row[0], row[1].split(">")[row[2] - 1], row[6], row[-1], row[-1] / len(orders))
        for row in expected
    }
    assert_rows(
        compute_shapley_values(failures, [*filters], precedences), expected_shapley
    )


def test_shapley_values_of_ten_filters_sum_to_total_removals(spark):
    docs = corpus.documents(
        spark, [(doc_id, "text", "web") for doc_id in range(1, 301)]
    )
    filters = {
        f"by {divisor}": col("doc_id") % divisor == 0 for divisor in range(2, 12)
    }
    failed_per_doc = [
        [name for name in filters if doc_id % int(name[3:]) == 0]
        for doc_id in range(1, 301)
    ]
    shapley_df = compute_shapley_values(
        count_failures(docs, filters), [*filters]
    ).select("name", "share")
    assert_rows(
        shapley_df,
        [
            (name, sum(1 / len(failed) for failed in failed_per_doc if name in failed))
            for name in filters
        ],
    )


@pytest.mark.parametrize("n_documents", [0, 500])
def test_cheapest_order_has_minimum_cost_among_valid_orders(spark, n_documents):
    divisors = dict(zip("ecadb", [2, 3, 4, 6, 7]))
    costs = dict(zip("abcde", [1, 1, 4, 1, 5]))
    filters = {name: col("doc_id") % divisor == 0 for name, divisor in divisors.items()}
    failures = count_failures(
        spark.range(n_documents).selectExpr("id AS doc_id", "id % 5 AS source"), filters
    )

    def compute_cost(order):
        remaining, total = range(n_documents), 0
        for name in order:
            remaining, total = [
                doc_id for doc_id in remaining if doc_id % divisors[name]
            ], total + costs[name] * len(remaining)
        return total

    for precedences in [], ["ea"], ["ca", "bd"]:
        orders = [
            order
            for order in permutations(filters)
            if all(order.index(a) < order.index(b) for a, b in precedences)
        ]
        assert find_cheapest_order(failures, [*filters], costs, precedences) == min(
            zip(map(compute_cost, orders), orders)
        )
