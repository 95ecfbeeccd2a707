from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from sparkrefine.llm.mixing import (
    weight_round_robin,
    mix_sources,
    weight_by_name,
    plan_mix,
    compute_source_targets,
)
from sparkrefine.llm.queries import MIX_OPTIONS
from tests.llm import corpus, plain
from tests.support.frames import assert_rows, to_multiset


def assert_targets_are_met(plan_rows, weights, total_share):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan_rows:
        sizes[row.source] += row["size"]
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row["size"])
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = plain.source_targets(
        sizes,
        {s: weights[i % len(weights)] for i, s in enumerate(sources)},
        total_share,
        2,
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row["size"] and row.copies <= 2
        assert row.copies - (
            row.target // row.source_size if row.source_size else 0
        ) in (0, 1)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_plan_covers_all_edge_case_rows_and_output_matches_planned_copies(docs, rows):
    plan_rows = plan_mix(docs, **MIX_OPTIONS).collect()
    assert to_multiset((row.doc_id, row["size"]) for row in plan_rows) == to_multiset(
        (i, len(plain.split_words(text))) for i, text in rows
    )
    assert_targets_are_met(plan_rows, [3, 1, 2], 1.5)

    copies = {row[:2]: row.copies for row in plan_rows}
    mixed_df = mix_sources(docs.repartition(5), **MIX_OPTIONS)
    assert mixed_df.dtypes == docs.dtypes
    assert_rows(
        mixed_df, [row for row in docs.collect() for _ in range(copies[row[:2]])]
    )


def test_skewed_source_meets_target_and_sampling_favors_high_quality_documents(
    spark, as_if_large
):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + pmod(hash(id), 9)) AS text",
        "if(id % 3 > 0, 'hot', element_at(array('é', 'Z', '📎', '～', NULL), int(1 + id % 5))) AS source",
    )
    quality = when(col("doc_id") % 2 == 0, 400).otherwise(100)
    plan_rows = plan_mix(
        docs, weight_round_robin([1, 6, 2]), total_share=0.3, quality=quality
    ).collect()
    assert_targets_are_met(plan_rows, [1, 6, 2], 0.3)

    # A document of weight w is excluded with probability exp(-w * t), where t is the cutoff that exhausts the budget.
    excluded = Counter(
        row.doc_id % 2 for row in plan_rows if row.source == "hot" and not row.copies
    )
    assert excluded[0] / 4000 == pytest.approx((excluded[1] / 4000) ** 4, abs=0.05)
    assert excluded[0] < 0.85 * excluded[1]


def test_budget_cutoff_within_duplicate_rows_samples_as_many_as_fit(spark):
    rows = (
        [(None, "one two three", None)] * 400
        + [(7, "one two", "a")] * 200
        + [(8, None, "a")] * 5
    )
    docs = corpus.documents(
        spark, rows + [(doc_id, "one", "b") for doc_id in range(10, 610)]
    )
    plan_rows = plan_mix(docs, weight_round_robin([1]), total_share=0.9).collect()
    assert len(plan_rows) == 1205 and {row["a.b"] for row in plan_rows} == {"a.b"}
    assert_targets_are_met(plan_rows, [1], 0.9)
    assert Counter(row.copies for row in plan_rows if row.doc_id is None) == {
        1: 220,
        0: 180,
    }

    mixed_df = mix_sources(docs, weight_round_robin([1]), total_share=0.9)
    assert mixed_df.dtypes == docs.dtypes
    assert_rows(
        mixed_df.filter("text IS NOT NULL").groupBy("source").count(),
        [(None, 220), ("a", 330), ("b", 660)],
    )


@pytest.mark.parametrize(
    ("total_share", "expected"),
    [(1, [20, 200, 940, 0]), (3, [20, 200, 2000, 0]), (0, [0] * 4)],
)
def test_redistributes_excess_until_no_source_exceeds_epoch_cap(
    spark, total_share, expected
):
    sources = spark.createDataFrame(
        zip(["a", "b", None, "c"], [10, 100, 1000, 50]),
        "source string, source_size long",
    )
    targets = compute_source_targets(
        weight_by_name({"a": 100, "b": 10, None: 1})(sources), total_share, max_epochs=2
    )
    assert_rows(
        targets.select("source", "target"), zip(["a", "b", None, "c"], expected)
    )
