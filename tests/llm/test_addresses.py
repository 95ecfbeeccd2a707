import pytest
from pyspark.errors import PySparkException

from sparkrefine.llm.addresses import (
    get_row_address,
    ensure_addressable,
    write_row_selection,
)
from sparkrefine.workspace import table_lifetime
from tests.support.frames import assert_rows, get_physical_plan


def test_selects_rows_without_shuffle_across_files_splits_and_blocks(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr("sparkrefine.llm.addresses._ROWS_PER_BLOCK", 1000)
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    source_df = spark.range(0, 9000, 1, 2).selectExpr(
        "id", "id AS _metadata", "id % 2 AS block"
    )
    source_df.write.option("parquet.block.size", 4000).parquet(
        str(tmp_path / "día 1"), partitionBy="block"
    )
    docs = spark.read.parquet(str(tmp_path / "día 1"))
    assert ensure_addressable(docs) is docs

    with table_lifetime(spark):
        selection = write_row_selection(
            docs.select("id", *get_row_address(docs)).filter("id % 7 = 0 AND id < 6000")
        )
        selected_df = docs.filter(selection.holds(docs))
        assert_rows(selected_df, [(i, i, i % 2) for i in range(0, 6000, 7)])
        assert "Exchange" not in get_physical_plan(selected_df)
    with pytest.raises(PySparkException, match="released"):
        selected_df.count()


def test_rows_derived_from_same_source_row_get_unique_addresses(spark, tmp_path):
    spark.range(3).write.parquet(path := str(tmp_path / "rows"))
    for duplicated_df in spark.read.parquet(path).selectExpr(
        "explode(array(id, id))"
    ), spark.read.parquet(path, path):
        docs = ensure_addressable(duplicated_df)
        assert docs.select(*get_row_address(docs)).distinct().count() == 6
