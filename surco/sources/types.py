"""Building schemas from ``name type`` lists without needing a running session."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SIMPLE = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def data_type(name: str) -> DataType:
    name = name.strip().lower()
    if name in _SIMPLE:
        return _SIMPLE[name]
    m = _DECIMAL.fullmatch(name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported type {name}")


def schema_of(columns: str) -> StructType:
    """``"a int, b decimal(9,6)"`` -> ``StructType`` (flat columns of simple types)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, dtype = part.strip().split(None, 1)
        fields.append(StructField(name.strip("`"), data_type(dtype), True))
    return StructType(fields)
