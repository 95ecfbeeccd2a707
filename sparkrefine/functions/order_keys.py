"""Keys for sorting, grouping and comparing values of any data type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    StructType,
    VariantType,
)


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort by this data type natively."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType | CalendarIntervalType)


def order_key(value: Column, data_type: DataType) -> Column:
    """Return the value if it is orderable, otherwise a sort key that is equal exactly when the values are equal.

    At any nesting depth, maps are converted to their entries sorted by key, variants to JSON (also with sorted
    keys) and calendar intervals to strings. Nulls are preserved.
    """
    if is_orderable(data_type):
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return sort_array(order_key(map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: order_key(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            order_key(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return (
        to_json(value) if isinstance(data_type, VariantType) else value.cast("string")
    )
