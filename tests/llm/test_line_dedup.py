import random

import pytest

from sparkrefine.llm.line_dedup import LineIndex, dedupe_batch, dedupe_lines, hash_lines
from tests.llm import corpus, plain
from tests.support.frames import assert_rows, get_physical_plan
from tests.support.stops import Stopped, get_file_mtimes, inject_failure

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def test_edge_case_rows_match_brute_force_and_preserve_other_columns(docs, rows):
    actual = dedupe_lines(docs).select(*RESULT_COLUMNS, "text_hash")
    assert_rows(
        actual, [(*row, "text_hash") for row in plain.remove_duplicate_lines(rows)]
    )


def test_dedup_keys_ignore_only_ascii_case_and_whitespace_and_count_code_points(spark):
    first = "Élan Vital A\n📎📎📎📎📎📎📎📎📎\n0123456789\n0123456789"
    second = "\x0bÉLAN VITAL a\r\nélan vital a\n Élan Vital A\n📎📎📎📎📎📎📎📎📎\n0123456789\n 0123456789"
    second_deduped = "élan vital a\n Élan Vital A\n📎📎📎📎📎📎📎📎📎"
    actual = dedupe_lines(
        corpus.documents(spark, [(2, second), (1, first)]), n_batches=1
    )
    assert_rows(
        actual.select(*RESULT_COLUMNS), [(1, first, 4, 0), (2, second_deduped, 6, 3)]
    )


def test_batches_join_compacted_runs_and_tolerate_failures_and_replays(
    spark, tmp_path, configure
):
    rng = random.Random(2)
    lines = [f"made-up line {i}" for i in range(60)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(20)]
    expected = list(plain.remove_duplicate_lines(rows))

    def open_index():
        return LineIndex(spark, str(tmp_path / "it's an index"), n_buckets=2, fanout=2)

    def check_batch(batch_id):
        batch = slice(4 * batch_id, 4 * batch_id + 4)
        assert_rows(
            dedupe_batch(
                corpus.documents(spark, rows[batch]), open_index(), batch_id
            ).select(*RESULT_COLUMNS),
            expected[batch],
        )

    check_batch(0)
    with pytest.raises(Stopped), inject_failure("sparkrefine.filesystem.touch"):
        check_batch(1)
    for batch_id in range(1, 5):
        check_batch(batch_id)
    assert [run.level for run in open_index().live_runs()] == [0, 2]

    mtimes_before = get_file_mtimes(tmp_path)
    check_batch(1)
    assert get_file_mtimes(tmp_path) == mtimes_before

    configure({"spark.sql.legacy.bucketedTableScan.outputOrdering": True})
    plan = get_physical_plan(
        open_index().unseen(hash_lines(corpus.documents(spark, rows), 10))
    )
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Sort ["),
        plan.count("Exchange"),
    ) == (2, 1, 1)
