"""Infer a common type across file schemas and cast to it without silent loss of precision."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import raise_error, when
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sparkrefine.functions.order_keys import order_key

# Spark's decimal precision for each integer type, the maximum decimal precision, and a double's guaranteed precision.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 20}
_MAX_DIGITS, _DOUBLE_DIGITS = 38, 15


def _count_integer_digits(number: DataType) -> int:
    return (
        number.precision - number.scale
        if isinstance(number, DecimalType)
        else _INTEGER_DIGITS[number]
    )


def _common_numeric_type(types: set[DataType]) -> DataType:
    if types & {FloatType(), DoubleType()}:
        return DoubleType()
    if types <= _INTEGER_DIGITS.keys():
        return max(types, key=_count_integer_digits)
    scale = max(getattr(dtype, "scale", 0) for dtype in types)
    return DecimalType(
        min(max(map(_count_integer_digits, types)) + scale, _MAX_DIGITS), scale
    )


def common_type(types_by_file: Mapping[str, DataType], name: str = "") -> DataType:
    """Return the narrowest common type of column ``name`` across files, or the merged schema if given schemas.

    Numeric types widen as in a union, except that decimal scale is never reduced. Dates widen to ``TimestampNTZType``.
    Struct fields are matched by case-insensitive name at any depth; the first file by name sets their order and case.
    Any other mismatch raises a ``ValueError`` that names the column and an example file for each type.
    """
    file_types = {
        file: types_by_file[file]
        for file in sorted(types_by_file)
        if types_by_file[file] != NullType()
    }
    types = set(file_types.values())

    def all_are(type_class: type) -> bool:
        return all(isinstance(dtype, type_class) for dtype in types)

    def common_child_type(attribute: str) -> DataType:
        return common_type(
            {file: getattr(dtype, attribute) for file, dtype in file_types.items()},
            name,
        )

    if not types:
        return NullType()
    if all_are(StructType):
        canonical_names, fields = {}, defaultdict(dict)
        for file, dtype in file_types.items():
            for field in dtype:
                fields[canonical_names.setdefault(field.name.lower(), field.name)][
                    file
                ] = field.dataType
        prefix = f"{name}." if name else ""
        return StructType(
            [
                StructField(field, common_type(dtypes, prefix + field))
                for field, dtypes in fields.items()
            ]
        )
    if all_are(ArrayType):
        return ArrayType(common_child_type("elementType"))
    if all_are(MapType):
        return MapType(common_child_type("keyType"), common_child_type("valueType"))
    if len(types) == 1:
        return types.pop()
    if all_are(NumericType):
        return _common_numeric_type(types)
    if types == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    examples = {
        dtype.simpleString(): file for file, dtype in reversed(file_types.items())
    }
    raise ValueError(
        f"column {name} is "
        + " but ".join(f"{dtype} in {file}" for dtype, file in sorted(examples.items()))
    )


def resolve_read_type(target: DataType, source: DataType) -> DataType:
    """Return the type to read a file with: the fields of ``target``, using the file's ``source`` types where present."""
    if type(source) is not type(target):
        return source
    if isinstance(target, StructType):
        source_types = {field.name.lower(): field.dataType for field in source}
        types = (
            resolve_read_type(
                field.dataType, source_types.get(field.name.lower(), field.dataType)
            )
            for field in target
        )
        return StructType([*map(StructField, target.names, types)])
    if isinstance(target, ArrayType):
        return ArrayType(resolve_read_type(target.elementType, source.elementType))
    if isinstance(target, MapType):
        return MapType(
            resolve_read_type(target.keyType, source.keyType),
            resolve_read_type(target.valueType, source.valueType),
        )
    return source


def _is_lossless_cast(source: DataType, target: DataType) -> bool:
    if isinstance(target, StructType):
        return all(
            _is_lossless_cast(src.dataType, dst.dataType)
            for src, dst in zip(source, target)
        )
    if isinstance(target, ArrayType):
        return _is_lossless_cast(source.elementType, target.elementType)
    if isinstance(target, MapType):
        return _is_lossless_cast(source.keyType, target.keyType) and _is_lossless_cast(
            source.valueType, target.valueType
        )
    if isinstance(target, DecimalType):
        return _count_integer_digits(source) <= _count_integer_digits(target)
    n_digits = (
        source.precision
        if isinstance(source, DecimalType)
        else _INTEGER_DIGITS.get(source, 0)
    )
    return target != DoubleType() or n_digits <= _DOUBLE_DIGITS


def widen_column(
    value: Column, source: DataType, target: DataType, error_message: Column
) -> Column:
    """Cast a column from its read type (see :func:`resolve_read_type`) to the common type ``target``.

    No type can represent both all longs and all doubles, or decimals of more than 38 digits. In those cases each value
    is checked with a round-trip cast, and the job fails with ``error_message`` if any value changes.
    """
    if _is_lossless_cast(source, target):
        return value.cast(target)
    round_trips = order_key(value.try_cast(target).try_cast(source), source).eqNullSafe(
        order_key(value, source)
    )
    return when(round_trips, value.cast(target)).otherwise(raise_error(error_message))
