"""Legacy SQL type text (as a captured shape records it) mapped to Spark types and casts."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_COLLATE = re.compile(r"\s+COLLATE\s+\S+.*$", re.IGNORECASE)
_SIZED = re.compile(r"^(\w+)\s*\(\s*([^)]*)\s*\)$")

# Legacy type names (upper case) and the Spark type each becomes.
_PLAIN_TYPES = {
    "INT": "int",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "SMALLINT": "smallint",
    "TINYINT": "smallint",
    "BIT": "boolean",
    "FLOAT": "double",
    "REAL": "float",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "DATETIME2": "timestamp_ntz",
    "SMALLDATETIME": "timestamp_ntz",
    "DATETIMEOFFSET": "timestamp",
    "MONEY": "decimal(19,4)",
    "SMALLMONEY": "decimal(10,4)",
    "TEXT": "string",
    "NTEXT": "string",
    "XML": "string",
    "UNIQUEIDENTIFIER": "string",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP_NTZ": "timestamp_ntz",
}
# Text types that may carry a length: NVARCHAR(n) keeps the first n characters.
_TEXT_TYPES = {"CHAR", "NCHAR", "VARCHAR", "NVARCHAR", "VARBINARY"}
_DECIMAL_TYPES = {"DECIMAL", "NUMERIC"}


@dataclass(frozen=True)
class EngineType:
    """A legacy type resolved for Spark: the cast target and, for sized text, its length."""

    spark_type: str
    max_length: int | None = None


def strip_collate(sql_type: str) -> str:
    """Drop a trailing ``COLLATE <name>`` clause; it names a sort order, not a type."""
    return _COLLATE.sub("", sql_type.strip()).strip()


def engine_type(sql_type: str) -> EngineType:
    """Resolve legacy type text such as ``NVARCHAR(50) COLLATE Latin1_General_CI_AS``.

    Case does not matter. ``(MAX)`` means unbounded text. Unknown type names raise, so a
    shape nobody can cast is refused before any data is read.
    """
    text = strip_collate(sql_type).upper()
    sized = _SIZED.match(text)
    if sized:
        name, args = sized.group(1), sized.group(2).replace(" ", "")
        if name in _TEXT_TYPES:
            if args == "MAX":
                return EngineType("string")
            return EngineType("string", int(args))
        if name in _DECIMAL_TYPES:
            precision, _, scale = args.partition(",")
            return EngineType(f"decimal({int(precision)},{int(scale or 0)})")
        if name in ("DATETIME2", "DATETIMEOFFSET", "TIME"):
            return engine_type(name)
        raise ValueError(f"unsupported legacy type: {sql_type!r}")
    if text in _TEXT_TYPES:
        return EngineType("string", 1 if text in ("CHAR", "NCHAR") else None)
    if text in _DECIMAL_TYPES:
        return EngineType("decimal(18,0)")
    if text in _PLAIN_TYPES:
        return EngineType(_PLAIN_TYPES[text])
    raise ValueError(f"unsupported legacy type: {sql_type!r}")


def cast_to_legacy(column: Column, sql_type: str) -> Column:
    """Cast a value to a legacy column type; sized text keeps its first n characters.

    Spark's ``cast`` raises on integer overflow under ANSI mode, as the legacy database does;
    ``varchar(n)`` does not cut text, so the length is applied with ``left``.
    """
    resolved = engine_type(sql_type)
    cast = column.cast(resolved.spark_type)
    if resolved.max_length is not None:
        cast = F.left(cast, F.lit(resolved.max_length))
    return cast


def legacy_cast_sql(value: str, sql_type: str) -> str:
    """``cast_to_legacy`` as SQL text."""
    resolved = engine_type(sql_type)
    cast = f"CAST({value} AS {resolved.spark_type})"
    return cast if resolved.max_length is None else f"left({cast}, {resolved.max_length})"


def simple_type_name(data_type) -> str:
    """Spark's short type name as a shape records it: bigint, int, string, date, ..."""
    return data_type.simpleString()
