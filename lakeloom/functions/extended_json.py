"""Decoding of Extended JSON wrappers.

Document-store exports wrap typed values in one-field objects:
``{"$date": "2024-01-17T04:39:55Z"}`` (or epoch milliseconds in change
records) and ``{"$numberDecimal": "5.01"}``.  Spark reads them as structs of one
field.  The helpers below turn them into timestamps and decimals with built-in
expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FIELD = "$date"
DECIMAL_FIELD = "$numberDecimal"

# ISO-8601 instants with a zone designator such as 'Z'; 0 to 6 fraction digits.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

DEFAULT_DECIMAL = T.DecimalType(38, 3)


def iso_instant(text: Column) -> Column:
    """ISO-8601 text with a zone designator as a timestamp; unreadable text gives NULL."""
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_PATTERN))


def decimal_text(text: Column, dtype: T.DecimalType = DEFAULT_DECIMAL) -> Column:
    """Decimal text as an exact decimal; unparseable text gives NULL."""
    return text.try_cast(dtype)


def _wrapper_kind(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.StructType) and len(dtype.fields) == 1:
        name = dtype.fields[0].name
        if name in (DATE_FIELD, DECIMAL_FIELD):
            return name
    return None


def decode_value(col: Column, dtype: T.DataType, decimal_type: T.DecimalType = DEFAULT_DECIMAL) -> Column:
    """Decode wrappers inside ``col`` (of type ``dtype``) at any depth.

    Dates given as text are read as UTC instants, dates given as numbers as
    epoch milliseconds.  A NULL struct stays NULL, a NULL array stays NULL.
    """
    kind = _wrapper_kind(dtype)
    if kind == DATE_FIELD:
        inner = dtype.fields[0].dataType
        if isinstance(inner, T.StringType):
            return iso_instant(col.getField(DATE_FIELD))
        return F.timestamp_millis(col.getField(DATE_FIELD).cast("bigint"))
    if kind == DECIMAL_FIELD:
        return decimal_text(col.getField(DECIMAL_FIELD).cast("string"), decimal_type)
    if isinstance(dtype, T.StructType):
        rebuilt = F.struct(*[decode_value(col.getField(f.name), f.dataType, decimal_type).alias(f.name) for f in dtype.fields])
        return F.when(col.isNull(), F.lit(None)).otherwise(rebuilt)
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        if _needs_decoding(element):
            return F.transform(col, lambda x: decode_value(x, element, decimal_type))
    return col


def _needs_decoding(dtype: T.DataType) -> bool:
    if _wrapper_kind(dtype):
        return True
    if isinstance(dtype, T.StructType):
        return any(_needs_decoding(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _needs_decoding(dtype.elementType)
    return False


def extended_json_decode(df: DataFrame, decimal_type: T.DecimalType = DEFAULT_DECIMAL) -> DataFrame:
    """Decode every ``$date`` and ``$numberDecimal`` wrapper of ``df``, keeping column order."""
    return df.select(
        *[
            decode_value(F.col(f"`{f.name}`"), f.dataType, decimal_type).alias(f.name)
            if _needs_decoding(f.dataType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def epoch_millis_to_timestamp(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out`` as the UTC instant of epoch milliseconds in ``column``; 0 is 1970-01-01."""
    return df.withColumn(out, F.timestamp_millis(F.col(column)))
