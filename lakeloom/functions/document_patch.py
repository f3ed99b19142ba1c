"""Partial updates of documents, with nested fields named by dotted path.

An update names the places it changes: ``last_name``, ``contact.0.value`` or
``address.zip``.  Array positions count from 0.  The schema decides whether a part
of a path is a field or a position, so everything stays a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUES = "map<string,string>"


def _typed(text: Column, dtype: T.DataType) -> Column:
    """A value given as JSON text (strings without quotes) as ``dtype``; unreadable text gives NULL."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.from_json(text, dtype)
    return text.try_cast(dtype)


def _next_parts(names: Column, prefix: Column) -> Column:
    """The part that follows ``prefix`` in each of ``names`` that starts with it."""
    inside = F.filter(names, lambda n: n.startswith(prefix))
    return F.transform(inside, lambda n: F.split_part(F.substr(n, F.length(prefix) + 1), F.lit("."), F.lit(1)))


def _patched(old: Column, dtype: T.DataType, path: Column, values: Column, removed: Column) -> Column:
    """``old``, which stands at ``path``, after the update."""
    set_names, prefix = F.map_keys(values), F.concat(path, F.lit("."))
    nested = None
    if isinstance(dtype, T.StructType):
        nested = F.struct(
            *[
                _patched(old.getField(f.name), f.dataType, F.concat(prefix, F.lit(f.name)), values, removed).alias(f.name)
                for f in dtype.fields
            ]
        )
    elif isinstance(dtype, T.ArrayType):
        positions = F.transform(_next_parts(set_names, prefix), lambda p: p.try_cast("int") + 1)
        length = F.greatest(F.coalesce(F.size(old), F.lit(0)), F.coalesce(F.array_max(positions), F.lit(0)), F.lit(0))
        places = F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array().cast("array<int>"))
        nested = F.transform(
            places,
            lambda i: _patched(F.get(old, i), dtype.elementType, F.concat(prefix, i.cast("string")), values, removed),
        )
    result = F.when(F.map_contains_key(values, path), _typed(F.try_element_at(values, path), dtype)).when(
        F.array_contains(removed, path), F.lit(None).cast(dtype)
    )
    if nested is not None:
        entered = F.exists(F.concat(set_names, removed), lambda n: n.startswith(prefix))
        result = result.when(entered, nested)
    return result.otherwise(old)


def patch_document(before: Column, updated: Column, removed: Column, schema: T.StructType) -> Column:
    """The document after a partial update, as a struct of ``schema``.

    ``before`` is the document and ``updated`` an object of new values by path,
    both JSON text; ``removed`` lists paths.  An explicit NULL in ``updated``
    counts as a value.  Removed fields and array elements read NULL, and the
    elements around them keep their places.  A position past the end
    extends the array.  A path into a NULL field or element makes an
    object or array of it.  All places that the update does not name stay as
    they were; fields that ``schema`` lacks are ignored.
    """
    old = F.from_json(before, schema)
    values = F.coalesce(F.from_json(updated, VALUES), F.create_map().cast(VALUES))
    gone = F.coalesce(removed, F.array().cast("array<string>"))
    return F.struct(*[_patched(old.getField(f.name), f.dataType, F.lit(f.name), values, gone).alias(f.name) for f in schema.fields])
