"""Tests for reading Parquet files whose column types differ between files."""

from datetime import date, datetime
from decimal import Decimal
from itertools import combinations, permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DataType

from sparkrefine.cli import main
from sparkrefine.operators.relational import union_evolving
from sparkrefine.plans import sales
from sparkrefine.sources.parquet import scan_parquet
from sparkrefine.sources.widening import common_type
from tests.support.frames import assert_rows, get_physical_plan

NUMERIC_TYPES = [
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "decimal(5,0)",
    "decimal(12,2)",
    "decimal(9,8)",
]


@pytest.fixture
def write(tmp_path):
    def write_file(name, **columns):
        """Write a single-row Parquet file and return its path. Each column is a value or a (value, Arrow type) tuple."""
        arrays = {
            col_name: pa.array([spec[0]], spec[1]) if type(spec) is tuple else [spec]
            for col_name, spec in columns.items()
        }
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(arrays), tmp_path / name)
        return str(tmp_path / name)

    return write_file


def test_numeric_type_widening_matches_union(spark, tmp_path):
    paths = [str(tmp_path / name) for name in "ab"]
    type_pairs = [*combinations(NUMERIC_TYPES, 2)]
    for path, types in zip(paths, zip(*type_pairs)):
        spark.range(1).selectExpr(
            *(f"cast(-7.3 AS {dtype}) AS c{i}" for i, dtype in enumerate(types))
        ).write.parquet(path)
    actual_df = scan_parquet(spark, paths)
    union_df = union_evolving([spark.read.parquet(path) for path in paths])
    assert actual_df.dtypes == union_df.dtypes
    assert_rows(actual_df, union_df.collect())


def test_common_type_is_independent_of_file_order(spark):
    for types in combinations(map(DataType.fromDDL, NUMERIC_TYPES), 3):
        assert (
            len({common_type(dict(zip("abc", order))) for order in permutations(types)})
            == 1
        )


def test_merges_nested_void_and_date_columns_with_one_scan_per_schema(
    spark, write, tmp_path
):
    narrow_type = pa.struct({"W": pa.int16(), "tag": pa.string()})
    wide_type = pa.struct({"h": pa.float32(), "w": pa.int64()})
    for i in range(3):
        write(
            f"k=1/a{i}",
            size=({"W": 3, "tag": "x"}, narrow_type),
            counts=([1], pa.list_(pa.uint8())),
            day=date.max,
        )
    write(
        "k=2/b [1]*",
        SIZE=({"h": 0.5, "w": 2**40}, wide_type),
        counts=[None, -(2**40)],
        note=None,
        nothing=None,
    )
    write("k=2/c", note="late", day=datetime(2024, 7, 1, 12), _origin=1, _metadata=2)
    actual_df = scan_parquet(spark, [str(tmp_path)])
    assert actual_df.columns == [
        "size",
        "counts",
        "day",
        "note",
        "nothing",
        "_origin",
        "_metadata",
        "k",
    ]
    assert_rows(
        actual_df.drop("nothing"),
        [
            *[((3, "x", None), [1], datetime(9999, 12, 31), None, None, None, 1)] * 3,
            ((2**40, None, 0.5), [None, -(2**40)], None, None, None, None, 2),
            (None, None, datetime(2024, 7, 1, 12), "late", 1, 2, 2),
        ],
    )
    assert get_physical_plan(actual_df).count("FileScan") == 3


def test_inspect_types_reports_every_file_for_incompatible_columns(
    spark, write, tmp_path, capsys
):
    write("in/a", Sales=(1, pa.int32()), price=1.5, note=None)
    write("in/b", sales=2**40, price="one", note="late")
    write("in/c", sales=2**41, price="two", note="later")
    (tmp_path / "in/no bytes").touch()
    main(
        [
            "inspect-types",
            str(tmp_path / "in"),
            "--destination",
            str(tmp_path / "census"),
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "census"))
    old_types = [
        ("sales", "int", "bigint"),
        ("price", "double", None),
        ("note", "void", "string"),
    ]
    new_types = [
        ("sales", "bigint", "bigint"),
        ("price", "string", None),
        ("note", "string", "string"),
    ]
    expected = [
        (file, 1, *column)
        for file, columns in zip("abc", [old_types, new_types, new_types])
        for column in columns
    ]
    assert_rows(
        report_df.selectExpr("right(file_name, 1)", "* EXCEPT (file_name)"), expected
    )
    printed_columns = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if "file:" in line
    ]
    assert printed_columns == ["price", "price", "sales", "note"]


def test_filters_and_projections_are_pushed_down_to_every_scan(spark, write):
    paths = [write("a", n=(1, pa.int32()), note="x"), write("b", n=2**40, note="y")]
    plan = get_physical_plan(scan_parquet(spark, paths).filter("n > 5").select("n"))
    assert plan.count("GreaterThan(n,5)") == 2 and "note" not in plan


@pytest.mark.parametrize(
    ("one", "other", "message"),
    [
        (1, "one", "column price is bigint in .*/first but string in .*/second"),
        (
            {"net": [1.5]},
            {"NET": [True]},
            r"column price\.net is boolean in .*/second but double in .*/first",
        ),
    ],
)
def test_incompatible_types_raise_error_naming_column_and_files(
    spark, write, one, other, message
):
    dates_by_path = {
        write("first", price=one): "20240701",
        write("second", Price=other): "20240702",
    }
    with pytest.raises(ValueError, match=message):
        sales.consolidate_files(spark, dates_by_path)


@pytest.mark.parametrize(
    ("other", "small", "large"),
    [
        (0.5, 2**53, 2**53 + 1),
        ([0.5], [3], [3, 2**53 + 1]),
        ((Decimal("0.5"), pa.decimal128(38, 30)), 10**7, 10**8),
    ],
)
def test_precision_loss_raises_error_naming_column_and_file(
    spark, write, other, small, large
):
    paths = [write("other", n=other), write("small", n=small)]
    assert small in [row.n for row in scan_parquet(spark, paths).collect()]
    with pytest.raises(PySparkException, match="column n would lose digits.*/large"):
        scan_parquet(spark, [*paths, write("large", n=large)]).collect()


def test_sales_job_preserves_precision_under_type_drift(spark, write, tmp_path):
    prices = (Decimal("0.0000000025"), pa.decimal128(14, 10)), (
        Decimal("12345678901234.50"),
        pa.decimal128(16, 2),
    )
    paths = write("a", Id=1, price=prices[0], sales=(3, pa.int32())), write(
        "b", sales=2**32, price=prices[1], id=1
    )
    dates_by_path = dict(zip(paths, ["20240701", "20240802"]))
    revenues = [3 * prices[0][0], 2**32 * prices[1][0]]
    facts_df = sales.consolidate_files(
        spark, dates_by_path, file_ids=dict(zip(paths, [7, 8]))
    )
    assert_rows(
        facts_df.select("file_id", "title", "revenue"),
        [(7, "", revenues[0]), (8, "", revenues[1])],
    )
    summary_df = sales.run_sales_job(
        spark, dates_by_path, str(tmp_path / "out")
    ).select("output_name", "revenue")
    revenue_by_output = dict(summary_df.collect())
    assert (
        revenue_by_output["ranking"] == revenue_by_output["export"]
        and revenue_by_output["export"] - revenues[1] == revenues[0]
    )
