"""Flat table schemas written as ``name type, ...`` text, built without a session."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


def schema(ddl: str) -> T.StructType:
    """A ``StructType`` of nullable fields from flat DDL such as ``"id bigint, price decimal(19,4)"``."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = part.strip().split(None, 1)
        type_name = type_name.strip().replace(" ", "")
        m = _DECIMAL.fullmatch(type_name)
        data_type = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[type_name]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)
