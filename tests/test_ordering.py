import random
from decimal import Decimal
from itertools import accumulate, groupby, pairwise

import pytest

from sparkrefine.operators.ordering import rank_globally, rank_within, with_previous
from sparkrefine.plans.sales_reports import revenue_concentration
from tests.support.frames import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "id int, day string, amount decimal(38,2)"
AMOUNTS = [
    None,
    Decimal("0.00"),
    Decimal("0.00"),
    Decimal("-1.25"),
    Decimal("123456789012345678901.01"),
]


@pytest.fixture
def rows():
    rng = random.Random(1)
    return [
        (row_id, rng.choice(["hot", "hot", "cold", None]), rng.choice(AMOUNTS))
        for row_id in range(500)
    ]


def sort_by_amount_desc(rows):
    return sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))


def test_ranks_and_running_totals_continue_across_partitions(spark, rows):
    ranked_df = rank_globally(
        spark.createDataFrame(rows, SCHEMA), "amount", ["id"], running_total="so_far"
    )
    totals = accumulate(row[2] or 0 for row in sort_by_amount_desc(rows))
    assert_rows(
        ranked_df,
        [
            (*row, rank, total)
            for rank, (row, total) in enumerate(
                zip(sort_by_amount_desc(rows), totals), 1
            )
        ],
    )
    assert ranked_df.dtypes[-2:] == [("row_num", "bigint"), ("so_far", "decimal(38,2)")]


def test_ranks_restart_in_each_group(spark, rows):
    groups = groupby(sorted(rows, key=lambda row: str(row[1])), lambda row: row[1])
    expected = [
        (*row, rank)
        for _, group in groups
        for rank, row in enumerate(sort_by_amount_desc(group), 1)
    ]
    assert_rows(
        rank_within(spark.createDataFrame(rows, SCHEMA), ["day"], "amount", ["id"]),
        expected,
    )


def test_shares_are_null_when_total_revenue_is_zero(spark):
    facts_df = spark.createDataFrame(
        [(1, Decimal(5)), (2, Decimal(-5))], "id bigint, revenue decimal(23,2)"
    )
    assert_rows(
        revenue_concentration(facts_df), [(1, 5, 1, 5, None), (2, -5, 2, 0, None)]
    )


@pytest.mark.parametrize("first", [-300, 2**62])
def test_with_previous_finds_rows_across_range_buckets(spark, first):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", None, f"rare-{rng.randrange(60)}"]), first + 7 * i)
        for i in range(600)
    ]
    expected = [
        (key, n, None if previous is None else (previous,))
        for key in {key for key, _ in rows}
        for previous, n in pairwise(
            [None, *(n for row_key, n in rows if row_key == key)]
        )
    ]
    assert_rows(
        with_previous(
            spark.createDataFrame(rows, "key string, n bigint"), ["key"], "n", ["n"]
        ),
        expected,
    )
