"""Lookups and serialisation of nested arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def single_match(array: Column, field: str, wanted: str, take: str = "value") -> Column:
    """``take`` of the only element whose ``field`` equals ``wanted`` exactly.

    NULL when the array is NULL or empty, or holds zero or several matches.
    """
    matches = F.filter(array, lambda e: e[field] == F.lit(wanted))
    return F.when(F.size(matches) == 1, F.try_element_at(matches, F.lit(1))[take])


def contact_lookup(df: DataFrame, column: str = "contact", types: tuple[str, ...] = ("email", "phone")) -> DataFrame:
    """Add one column per contact type with the single matching value (case-sensitive type)."""
    return df.withColumns({t: single_match(F.col(column), "type", t) for t in types})


def nested_to_json(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Serialise a nested column as compact JSON text, writing NULL fields as null."""
    return df.withColumn(out or column, F.to_json(F.col(column), {"ignoreNullFields": "false"}))
