"""Test key lookups in a keyed table that has deltas."""

import pytest

from sparkrefine.sources.keyed_table import KeyedTable
from tests.support.frames import assert_rows, get_physical_plan


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    def make_df(version, *keys):
        return spark.createDataFrame(
            [(key, version) for key in keys], "name string, version int"
        )

    table = KeyedTable(spark, str(tmp_path_factory.mktemp("keyed") / "table"), ["name"])
    table.replace_all(make_df(1, None, "", "changed", "gone", "back", "not asked for"))
    table.upsert(make_df(2, None, "changed", "new"), removed_keys=make_df(2, "back"))
    table.upsert(make_df(3, "changed", "back"), removed_keys=make_df(3, "gone"))
    return table


def test_lookup_handles_null_empty_duplicate_and_deleted_keys(spark, table):
    names = [None, None, "", "changed", "changed", "gone", "back", "new", "unknown"]
    keys_df = spark.createDataFrame(zip(names), "name string")
    assert_rows(
        table.stored_for(keys_df),
        [(None, 2), ("", 1), ("changed", 3), ("back", 3), ("new", 2)],
    )
    assert_rows(table.stored_for(keys_df.limit(0)), [])


def test_lookup_scans_snapshot_and_deltas_once_each(spark, table, as_if_large):
    plan = get_physical_plan(
        table.stored_for(spark.createDataFrame([("changed",)], "name string"))
    )
    assert plan.count("FileScan") == 2 and "LeftAnti" not in plan
