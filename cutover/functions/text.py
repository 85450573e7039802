"""Text forms of values: codes looked up in translation tables, and values shown in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CODE_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.StringType,
    T.DateType,
    T.DecimalType,
)


def code_text(column: Column, data_type: T.DataType | None = None) -> Column:
    """The text a coded value is looked up by: integers in decimal, strings as they are.

    Booleans, floating point and timestamps have no single agreed text form, so they are refused
    as coded columns; give an expression producing text instead.
    """
    if data_type is not None and not isinstance(data_type, (*_CODE_TYPES, T.NullType)):
        raise TypeError(f"cannot use a {data_type.simpleString()} column as a code")
    return column.cast("string")


def value_text(column: Column, data_type: T.DataType) -> Column:
    """A value as report text: integers in decimal, dates yyyy-mm-dd, times ISO with 'T'.

    NULL stays NULL.
    """
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(data_type, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(column)
    return column.cast("string")


def parse_code_list(text: Column) -> Column:
    """Split a comma-separated code list, trim each code and drop empty ones."""
    return F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")


def text_in(column: Column, data_type: T.DataType, codes: list[str]) -> Column:
    """``column``'s decimal text is one of ``codes``.

    For integer columns the codes are turned into integer literals instead (only codes that are
    the canonical text of an integer can ever match), which keeps the predicate on the bare column
    so Parquet can skip row groups with it.
    """
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        numbers = []
        for code in codes:
            try:
                number = int(code)
            except ValueError:
                continue
            if str(number) == code:
                numbers.append(number)
        if not numbers:
            return F.lit(False)
        return column.isin(numbers)
    return code_text(column, data_type).isin(list(codes))
