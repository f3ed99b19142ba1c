"""Partial updates against a small model that changes Python objects in place."""

import copy
import json
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.document_patch import patch_document

SCHEMA = "_id bigint, name string, tags array<string>, contact array<struct<type:string,value:string>>, address struct<zip:string,geo:struct<lat:double,n:int>>"


def at(document, path, value):
    """``document`` with ``value`` at ``path``; objects and arrays on the way are made as the schema has them."""
    dtype, here, parts = T.StructType.fromDDL(SCHEMA), document, path.split(".")
    for i, part in enumerate(parts):
        key = int(part) if isinstance(dtype, T.ArrayType) else part
        dtype = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype[part].dataType
        if isinstance(key, int):
            here.extend([None] * (key + 1 - len(here)))
        if i == len(parts) - 1:
            here[key] = value
        else:
            if (here[key] if isinstance(key, int) else here.get(key)) is None:
                here[key] = [] if isinstance(dtype, T.ArrayType) else {}
            here = here[key]


def filled(value, dtype):
    """``value`` with a NULL for each missing field, as tuples and lists."""
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        return tuple(filled(value.get(f.name), f.dataType) for f in dtype.fields)
    return [filled(x, dtype.elementType) for x in value] if isinstance(dtype, T.ArrayType) else value


def plain(value):
    return tuple(plain(x) for x in value) if isinstance(value, tuple) else [plain(x) for x in value] if isinstance(value, list) else value


def test_updates_match_a_model(spark):
    r = random.Random(4)
    person = lambda: r.choice([None, {"type": "email", "value": r.choice(["a@x", " É\n\"b\" ", None])}, {"type": "phone"}])
    rows, want = [], []
    for i in range(400):
        # made-up documents and updates
        document = {"_id": i, "name": r.choice(["Ann", None, "1"]), "tags": r.choice([None, [], ["a", "b", None]]),
                    "contact": r.choice([None, [], [person() for _ in range(r.randint(1, 4))]]),
                    "address": r.choice([None, {}, {"zip": "0123", "geo": r.choice([None, {"lat": 1.5}])}])}
        n = len(document["contact"] or [])
        choices = {"name": r.choice([None, "Bo", "null"]), f"contact.{r.randint(0, n)}.value": "new", f"contact.{n}": {"type": "phone", "value": "+1"},
                   "tags.1": "x.y", "address.geo.n": 3, "address.zip": None, "unknown.0": 1}
        updated = {k: v for k, v in choices.items() if r.random() < 0.3}
        if f"contact.{n}" in updated:
            updated.pop(f"contact.{n}.value", None)
        removed = [p for p in (["contact.0.type"] if n else []) + (["address.geo"] if document["address"] and not any("geo" in u for u in updated) else []) if r.random() < 0.4]
        after = copy.deepcopy(document)
        for path, value in [*sorted(updated.items()), *((p, None) for p in removed)]:
            if not path.startswith("unknown"):
                at(after, path, copy.deepcopy(value))
        rows.append((i, json.dumps(document), json.dumps(updated) if updated else None, removed or None))
        want.append(filled(after, T.StructType.fromDDL(SCHEMA)))
    data = spark.createDataFrame(rows, "i int, before string, updated string, removed array<string>").orderBy("i")
    got = data.select(patch_document(F.col("before"), F.col("updated"), F.col("removed"), T.StructType.fromDDL(SCHEMA)).alias("d")).collect()
    assert [plain(x["d"]) for x in got] == want
