"""Change data capture: from change records to keyed mirror tables.

Records are ``(topic, partition, offset, key, value, ts)``.  A mirror keeps,
per key, the newest change by ``(source ts_ms, offset)``; a delete hides the
key.  Late records therefore lose to newer source times, replays (the same
position delivered twice) are identical and collapse, and the result does not
depend on how records were split into batches.

``latest_per_key`` uses ``row_number() == 1``, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: every map task keeps only its
newest row per key, so a key holding a large share of all changes costs no
more in the exchange than any other key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.document_patch import patch_document
from lakeloom.functions.envelope import RECORD_COLUMNS, key_id, mirror_name, with_envelope
from lakeloom.functions.extended_json import DATE_FIELD, DECIMAL_FIELD, DEFAULT_DECIMAL

ROW_METADATA = ("__op", "__table", "__source_ts_ms", "__db", "__deleted", "__source_ts")
DOCUMENT_METADATA = ("__deleted", "__op", "__collection", "__source_ts_ms", "__db", "__source_ts")
CHANGE_OPS = ("r", "c", "u", "d")
MOST_ADDED_FIELDS = 1000


@dataclass(frozen=True)
class MirrorSpec:
    """How one topic becomes a mirror table.

    ``row_schema`` is the image as it appears in the change record; document
    images may hold Extended JSON wrappers, which the mirror flattens (dates to
    epoch milliseconds, decimals to ``decimal(38,3)``).

    A mirror gains a text column for each field that its source adds later.  With
    ``fixed`` it keeps the columns of ``row_schema`` and ignores other fields, which
    suits collections whose documents use ids or free text as field names.
    """

    topic: str
    kind: str  # "row" for relational sources, "document" for document sources
    key: str
    row_schema: str
    fixed: bool = False

    @property
    def table_name(self) -> str:
        return self.topic.replace(".", "_")

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.row_schema)

    @property
    def metadata(self) -> tuple[str, ...]:
        return ROW_METADATA if self.kind == "row" else DOCUMENT_METADATA


# The five source tables and collections the lake mirrors, with their row schemas.
SHIPMENTS = MirrorSpec(
    "pgsrc.public.shipments", "row", "shipment_id",
    "shipment_id bigint, order_id bigint, date_created string, status string",
)
SUPPLIERS = MirrorSpec("pgsrc.public.suppliers", "row", "supplier_id", "supplier_id bigint, supplier_name string")
DOCUMENT_ORDERS = MirrorSpec(
    "docsrc.inventory.orders", "document", "_id",
    "_id bigint, order_date struct<`$date`:bigint>, purchaser_id bigint, quantity int, product_id bigint",
)
DOCUMENT_PRODUCTS = MirrorSpec(
    "docsrc.inventory.products", "document", "_id",
    "_id bigint, name string, description string, weight struct<`$numberDecimal`:string>, quantity int",
)
DOCUMENT_CUSTOMERS = MirrorSpec(
    "docsrc.inventory.customers", "document", "_id",
    "_id bigint, first_name string, last_name string, contact array<struct<type:string,value:string>>",
)
LISTED_MIRRORS = (SHIPMENTS, SUPPLIERS, DOCUMENT_ORDERS, DOCUMENT_PRODUCTS, DOCUMENT_CUSTOMERS)
LISTED_TOPICS = tuple(m.topic for m in LISTED_MIRRORS)
# Source names (schema.table and db.collection) the capture keeps.
CAPTURE_INCLUDE = (
    "public.shipments", "public.suppliers", "inventory.orders", "inventory.products", "inventory.customers",
)
# Whole-name pattern of the topics routed to mirrors.
MIRROR_TOPIC_PATTERN = r"pgsrc\.public\.(shipments|suppliers)|docsrc\.inventory\..*"


def spec_for(topic: str) -> MirrorSpec:
    for spec in LISTED_MIRRORS:
        if spec.topic == topic:
            return spec
    raise KeyError(topic)


# ---------------------------------------------------------------- record filters


def records(change_log: DataFrame) -> DataFrame:
    """The record columns of a change log."""
    return change_log.select(*RECORD_COLUMNS)


def drop_tombstones(changes: DataFrame) -> DataFrame:
    """Remove tombstones (NULL value); delete events, which carry a value, stay."""
    return changes.where(F.col("value").isNotNull())


def distinct_positions(changes: DataFrame) -> DataFrame:
    """One row per log position.

    A replay delivers the same record again at the same position, as an exact
    copy, so removing duplicate rows is the same as keeping one row per
    position.  Grouping on every column plans a hash aggregate with no
    value buffers, where ``dropDuplicates(position)`` would need a sort-based
    aggregate over the full records.  Project to the needed columns first.
    """
    return changes.distinct()


def topic_filter(changes: DataFrame, pattern: str) -> DataFrame:
    """Records whose whole topic name matches ``pattern`` (a substring match is not enough)."""
    return changes.where(F.col("topic").rlike(f"^(?:{pattern})$"))


def source_name(value: Column) -> Column:
    """``schema.table`` of a relational envelope or ``db.collection`` of a document envelope."""
    src = F.from_json(value, "source struct<db:string, schema:string, table:string, collection:string>").getField("source")
    return (
        F.when(src.getField("table").isNotNull(), F.concat_ws(".", src.getField("schema"), src.getField("table")))
        .when(src.getField("collection").isNotNull(), F.concat_ws(".", src.getField("db"), src.getField("collection")))
    )


def capture_filter(changes: DataFrame, include: tuple[str, ...] = CAPTURE_INCLUDE) -> DataFrame:
    """Records from the listed source tables and collections; tombstones have no name and drop out."""
    return changes.where(source_name(F.col("value")).isin(*include))


def rename_key_field(changes: DataFrame, old: str = "id", new: str = "_id") -> DataFrame:
    """Rename key field ``old`` to ``new`` in the key JSON; the value and its JSON type are kept."""
    fields = F.from_json(F.col("key"), "map<string,variant>")
    renamed = F.to_json(
        F.map_concat(
            F.create_map(F.lit(new), fields[old]),
            F.map_filter(fields, lambda k, _v: (k != F.lit(old)) & (k != F.lit(new))),
        )
    )
    return changes.withColumn("key", F.when(F.map_contains_key(fields, old), renamed).otherwise(F.col("key")))


# ---------------------------------------------------------------- envelopes and images


def add_change_metadata(changes: DataFrame) -> DataFrame:
    """Envelope fields as ``__`` metadata columns; ``__source_ts`` is the UTC instant of ``ts_ms``."""
    parsed = with_envelope(changes)
    return parsed.select(
        "topic",
        "partition",
        "offset",
        F.col("op").alias("__op"),
        F.col("src_table").alias("__table"),
        F.col("src_collection").alias("__collection"),
        F.col("ts_ms").alias("__source_ts_ms"),
        F.col("src_db").alias("__db"),
        F.timestamp_millis("ts_ms").alias("__source_ts"),
    )


def flatten_wrappers(image: Column, schema: T.StructType, decimal_type: T.DecimalType = DEFAULT_DECIMAL) -> list[Column]:
    """Top-level fields of a document image; ``$date`` becomes its epoch-ms number and
    ``$numberDecimal`` an exact decimal."""
    out = []
    for f in schema.fields:
        c = image.getField(f.name)
        dt = f.dataType
        if isinstance(dt, T.StructType) and len(dt.fields) == 1 and dt.fields[0].name == DATE_FIELD:
            c = c.getField(DATE_FIELD).cast("bigint")
        elif isinstance(dt, T.StructType) and len(dt.fields) == 1 and dt.fields[0].name == DECIMAL_FIELD:
            c = c.getField(DECIMAL_FIELD).cast("string").try_cast(decimal_type)
        out.append(c.alias(f.name))
    return out


def unwrap_row_change(changes: DataFrame, row_schema: str) -> DataFrame:
    """Snapshot, insert and update records flattened to their new row (``after`` image)."""
    schema = T.StructType.fromDDL(row_schema)
    parsed = with_envelope(drop_tombstones(changes)).where(F.col("op").isin("r", "c", "u"))
    image = F.from_json(F.col("after"), schema)
    return parsed.select("offset", "op", *[image.getField(f.name).alias(f.name) for f in schema.fields])


def unwrap_document_change(changes: DataFrame, doc_schema: str, ops: tuple[str, ...] = ("r", "c")) -> DataFrame:
    """Snapshot and insert records of a collection flattened from their Extended JSON image."""
    schema = T.StructType.fromDDL(doc_schema)
    parsed = with_envelope(drop_tombstones(changes)).where(F.col("op").isin(*ops))
    image = F.from_json(F.col("after"), schema)
    return parsed.select("offset", "op", *flatten_wrappers(image, schema))


def apply_document_patch(changes: DataFrame, doc_schema: str) -> DataFrame:
    """Update records of a collection turned into full rows: pre-image with the patch laid over.

    Updates may name nested fields and array positions by dotted path.
    """
    schema = T.StructType.fromDDL(doc_schema)
    parsed = with_envelope(drop_tombstones(changes)).where(F.col("op") == "u")
    image = patch_document(F.col("before"), F.col("updated_fields"), F.col("removed_fields"), schema)
    return parsed.select("offset", "key", *flatten_wrappers(image, schema))


def rewrite_deletes(changes: DataFrame, row_schema: str) -> DataFrame:
    """One row per record: deletes carry their before-image and ``__deleted = true``."""
    schema = T.StructType.fromDDL(row_schema)
    parsed = with_envelope(drop_tombstones(changes))
    is_delete = F.col("op") == "d"
    image = F.from_json(F.when(is_delete, F.col("before")).otherwise(F.col("after")), schema)
    return parsed.select(
        "offset", "op", *[image.getField(f.name).alias(f.name) for f in schema.fields], is_delete.alias("__deleted")
    )


def image_of(spec: MirrorSpec, schema: T.StructType) -> Column:
    """The row a change leaves behind, as a struct of ``schema``.

    Relational: the after image, or the before image of a delete.  Documents:
    the after image of snapshots and inserts, the patched pre-image of updates,
    the pre-image of deletes.
    """
    op = F.col("op")
    if spec.kind == "row":
        return F.from_json(F.when(op == "d", F.col("before")).otherwise(F.col("after")), schema)
    patched = patch_document(F.col("before"), F.col("updated_fields"), F.col("removed_fields"), schema)
    return (
        F.when(op.isin("r", "c"), F.from_json(F.col("after"), schema))
        .when(op == "u", patched)
        .otherwise(F.from_json(F.col("before"), schema))
    )


# ---------------------------------------------------------------- newest change per key


def latest_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Each key's newest row by ``order`` (descending, default source time then offset)."""
    order = order or ["ts_ms", "offset"]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keyed_changes(changes: DataFrame, topics: tuple[str, ...] | None = None, dedupe: bool = True) -> DataFrame:
    """Non-tombstone records of ``topics`` with envelope columns and ``key_id``.

    With ``dedupe`` each position appears once.  Newest-per-key results do not
    need it (a replay ties with its identical original), which saves a shuffle.
    """
    base = changes if topics is None else changes.where(F.col("topic").isin(*topics))
    base = drop_tombstones(base).select(*RECORD_COLUMNS)
    if dedupe:
        base = distinct_positions(base)
    return with_envelope(base).withColumn("key_id", key_id(F.col("key"))).where(F.col("op").isin(*CHANGE_OPS))


def change_events(changes: DataFrame, topics: tuple[str, ...] | None = None) -> DataFrame:
    """Narrow, deduplicated change events: position, key, ``key_id``, op, source time and arrival time.

    The envelope fields are extracted before removing replays, so the
    deduplicating shuffle moves a few small columns instead of whole records.
    """
    base = changes if topics is None else changes.where(F.col("topic").isin(*topics))
    parsed = with_envelope(drop_tombstones(base).select(*RECORD_COLUMNS))
    narrow = parsed.select("topic", "partition", "offset", "key", "op", "ts_ms", "ts").distinct()
    return narrow.withColumn("key_id", key_id(F.col("key"))).where(F.col("op").isin(*CHANGE_OPS))


def latest_changes(changes: DataFrame, topics: tuple[str, ...] = LISTED_TOPICS) -> DataFrame:
    """Per (topic, key) the newest change, delete markers included."""
    newest = latest_per_key(keyed_changes(changes, topics, dedupe=False), ["topic", "key_id"])
    return newest.select("topic", "key_id", "op", F.col("ts_ms").alias("source_ts_ms"), "offset")


def mirror_rows(
    newest: DataFrame, spec: MirrorSpec, extra_fields: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Build mirror rows (delete markers included) from the newest change of each key.

    Columns: the row fields, the metadata in the source kind's order, then any
    ``extra_fields`` (columns the source added later, read as text), the
    log position ``__offset``/``__partition`` for ordering against later changes, and
    the columns of ``newest`` named in ``keep``.
    """
    schema = spec.schema
    extra = tuple(f for f in extra_fields if f not in schema.fieldNames())
    parse_schema = T.StructType(schema.fields + [T.StructField(f, T.StringType()) for f in extra])
    image = image_of(spec, parse_schema)
    with_image = newest.withColumn("_image", image)
    fields = flatten_wrappers(F.col("_image"), schema)
    # the key column comes from the record key, so deletes of unseen keys still carry it
    fields = [F.col("key_id").alias(spec.key) if f.name == spec.key else c for f, c in zip(schema.fields, fields)]
    meta = {
        "__op": F.col("op"),
        "__table": F.col("src_table"),
        "__collection": F.col("src_collection"),
        "__source_ts_ms": F.col("ts_ms"),
        "__db": F.col("src_db"),
        "__deleted": F.col("op") == "d",
        "__source_ts": F.timestamp_millis("ts_ms"),
    }
    return with_image.select(
        *fields,
        *[meta[m].alias(m) for m in spec.metadata],
        *[F.col("_image").getField(f).alias(f) for f in extra],
        F.col("offset").alias("__offset"),
        F.col("partition").alias("__partition"),
        *keep,
    )


def mirror_state(changes: DataFrame, spec: MirrorSpec, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Newest row per key of ``spec``'s topic, delete markers kept and flagged."""
    keyed = keyed_changes(changes, (spec.topic,), dedupe=False)
    newest = latest_per_key(keyed, ["key_id"])
    return mirror_rows(newest, spec, extra_fields)


def cdc_delete(state: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """Hide keys whose newest change is a delete (after ``latest_per_key``), or keep them flagged."""
    return state if keep_deletes else state.where(~F.col("__deleted"))


def mirror(changes: DataFrame, spec: MirrorSpec, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """The live mirror of ``spec``'s topic: one row per key whose newest change is not a delete."""
    return cdc_delete(mirror_state(changes, spec, extra_fields)).drop("__offset", "__partition")


def cdc_upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply ``changes`` (mirror rows) to ``target`` (mirror state): newest row per key wins.

    New keys are inserted, existing keys replaced as whole rows, untouched keys
    keep their rows and metadata.  Columns that only one side has are kept,
    NULL on the other (additive schema change).
    """
    both = target.unionByName(changes, allowMissingColumns=True)
    return latest_per_key(both, keys, ["__source_ts_ms", "__offset"])


def schema_add_columns(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Stack ``changes`` under ``target``; new columns go last and read NULL for older rows."""
    return target.unionByName(changes, allowMissingColumns=True)


def schema_freeze(changes: DataFrame, schema: str) -> DataFrame:
    """Read after images against a fixed schema: unknown fields drop, missing ones read NULL."""
    frozen = T.StructType.fromDDL(schema)
    parsed = with_envelope(drop_tombstones(changes)).where(F.col("after").isNotNull())
    image = F.from_json(F.col("after"), frozen)
    return parsed.select("offset", *[image.getField(f.name).alias(f.name) for f in frozen.fields])


def payload_fields(changes: DataFrame) -> DataFrame:
    """``(topic, partition, offset, field)`` for each top-level payload field of each record.

    The payload is the after image, or the before image when there is none.
    """
    parsed = with_envelope(drop_tombstones(changes))
    payload = F.coalesce(F.col("after"), F.col("before"))
    return parsed.select("topic", "partition", "offset", F.explode(F.json_object_keys(payload)).alias("field"))


def discover_fields(changes: DataFrame) -> DataFrame:
    """Per topic and payload field: the first offset carrying it and how many records do."""
    # a replay yields the same (position, field) rows, so removing duplicates counts each record once
    fields = payload_fields(changes).distinct()
    return fields.groupBy("topic", "field").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("records")
    )


def added_fields(keyed: DataFrame, specs: tuple[MirrorSpec, ...]) -> dict[str, list[str]]:
    """Per topic the fields that its mirror's row schema lacks, in order of first appearance.

    ``keyed`` holds changes with envelope columns.  Fields come from the images and
    from the names in updates, of which a dotted path counts as its first part.
    Mirrors with a ``fixed`` schema are left out.  Each field becomes a column, so
    more than ``MOST_ADDED_FIELDS`` names raise an error instead of reaching the driver.
    """
    new = F.lit(False)
    for spec in specs:
        if not spec.fixed:
            new = new | ((F.col("topic") == spec.topic) & ~F.col("field").isin(*spec.schema.fieldNames()))
    updated = F.transform(F.json_object_keys("updated_fields"), lambda n: F.split_part(n, F.lit("."), F.lit(1)))
    names = F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in (F.json_object_keys(F.coalesce("after", "before")), updated)])
    found = keyed.select("topic", "offset", F.explode(names).alias("field")).where(new)
    first = found.groupBy("topic", "field").agg(F.min("offset").alias("first")).limit(MOST_ADDED_FIELDS + 1).collect()
    if len(first) > MOST_ADDED_FIELDS:
        raise ValueError(f"more than {MOST_ADDED_FIELDS} new fields, such as {first[0]['field']!r} in {first[0]['topic']}: give its mirror a fixed schema")
    out: dict[str, list[str]] = {}
    for row in sorted(first, key=lambda r: (r["first"], r["field"])):
        out.setdefault(row["topic"], []).append(row["field"])
    return out


def new_fields(changes: DataFrame, spec: MirrorSpec) -> list[str]:
    """Fields of ``spec``'s topic that its row schema lacks, in order of first appearance."""
    keyed = keyed_changes(changes, (spec.topic,), dedupe=False)
    return added_fields(keyed, (spec,)).get(spec.topic, [])


def route_names(changes: DataFrame) -> DataFrame:
    """Add ``target_table``: the topic with dots as underscores."""
    return changes.withColumn("target_table", mirror_name(F.col("topic")))


# ---------------------------------------------------------------- cross-check SQL (DuckDB dialect), used by the tests

# Non-tombstone records, one per position, with envelope fields and the key's value as bigint.
CLEAN_CHANGES_SQL = r"""
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, ts,
       value->>'$.op' AS op, value->>'$.before' AS before, value->>'$.after' AS after,
       value->>'$.updateDescription.updatedFields' AS updated,
       CAST(json_extract(value, '$.updateDescription.removedFields') AS VARCHAR[]) AS removed,
       value->>'$.source.db' AS src_db, value->>'$.source.table' AS src_table,
       value->>'$.source.collection' AS src_collection,
       CAST(value->>'$.source.ts_ms' AS BIGINT) AS ts_ms,
       TRY_CAST(regexp_extract(key, ':\s*"?(-?[0-9]+)"?', 1) AS BIGINT) AS key_id
FROM change_log WHERE value IS NOT NULL
"""


def _newest_sql(topic: str) -> str:
    return f"""
SELECT * FROM ({CLEAN_CHANGES_SQL}) c
WHERE topic = '{topic}' AND op IN ('r', 'c', 'u', 'd')
QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY ts_ms DESC, "offset" DESC) = 1
"""


def _document_field_sql(name: str) -> str:
    """JSON of field ``name`` in the row a document change leaves behind."""
    return (
        f"CASE WHEN op IN ('r', 'c') THEN json_extract(after, '$.{name}') "
        f"WHEN op = 'd' THEN json_extract(before, '$.{name}') "
        f"WHEN list_contains(json_keys(updated), '{name}') THEN json_extract(updated, '$.{name}') "
        f"WHEN list_contains(coalesce(removed, []), '{name}') THEN NULL "
        f"ELSE json_extract(before, '$.{name}') END"
    )


SHIPMENTS_MIRROR_SQL = f"""
WITH n AS ({_newest_sql('pgsrc.public.shipments')}),
i AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM n)
SELECT key_id AS shipment_id, CAST(img->>'$.order_id' AS BIGINT) AS order_id, img->>'$.date_created' AS date_created,
       img->>'$.status' AS status, op AS __op, src_table AS __table, ts_ms AS __source_ts_ms, src_db AS __db,
       false AS __deleted, epoch_ms(ts_ms) AS __source_ts
FROM i WHERE op <> 'd'
"""

SUPPLIERS_MIRROR_SQL = f"""
WITH n AS ({_newest_sql('pgsrc.public.suppliers')}),
i AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM n)
SELECT key_id AS supplier_id, img->>'$.supplier_name' AS supplier_name, op AS __op, src_table AS __table,
       ts_ms AS __source_ts_ms, src_db AS __db, false AS __deleted, epoch_ms(ts_ms) AS __source_ts,
       img->>'$.email_address' AS email_address
FROM i WHERE op <> 'd'
"""

DOCUMENT_ORDERS_MIRROR_SQL = f"""
WITH n AS ({_newest_sql('docsrc.inventory.orders')})
SELECT key_id AS _id, CAST(({_document_field_sql('order_date')})->>'$."$date"' AS BIGINT) AS order_date,
       CAST({_document_field_sql('purchaser_id')} AS BIGINT) AS purchaser_id,
       CAST({_document_field_sql('quantity')} AS INTEGER) AS quantity,
       CAST({_document_field_sql('product_id')} AS BIGINT) AS product_id,
       false AS __deleted, op AS __op, src_collection AS __collection, ts_ms AS __source_ts_ms, src_db AS __db,
       epoch_ms(ts_ms) AS __source_ts
FROM n WHERE op <> 'd'
"""

DOCUMENT_PRODUCTS_MIRROR_SQL = f"""
WITH n AS ({_newest_sql('docsrc.inventory.products')})
SELECT key_id AS _id, ({_document_field_sql('name')})->>'$' AS name,
       ({_document_field_sql('description')})->>'$' AS description,
       TRY_CAST(({_document_field_sql('weight')})->>'$."$numberDecimal"' AS DECIMAL(38, 3)) AS weight,
       CAST({_document_field_sql('quantity')} AS INTEGER) AS quantity,
       false AS __deleted, op AS __op, src_collection AS __collection, ts_ms AS __source_ts_ms, src_db AS __db,
       epoch_ms(ts_ms) AS __source_ts
FROM n WHERE op <> 'd'
"""

DOCUMENT_CUSTOMERS_MIRROR_SQL = f"""
WITH n AS ({_newest_sql('docsrc.inventory.customers')})
SELECT key_id AS _id, ({_document_field_sql('first_name')})->>'$' AS first_name,
       ({_document_field_sql('last_name')})->>'$' AS last_name,
       CAST({_document_field_sql('contact')} AS STRUCT("type" VARCHAR, "value" VARCHAR)[]) AS contact,
       false AS __deleted, op AS __op, src_collection AS __collection, ts_ms AS __source_ts_ms, src_db AS __db,
       epoch_ms(ts_ms) AS __source_ts
FROM n WHERE op <> 'd'
"""

CDC_DELETE_SQL = f"""
SELECT key_id AS shipment_id, ts_ms AS deleted_ts_ms FROM ({_newest_sql('pgsrc.public.shipments')}) n WHERE op = 'd'
"""

LATEST_PER_KEY_SQL = f"""
SELECT topic, key_id, op, ts_ms AS source_ts_ms, "offset" FROM ({CLEAN_CHANGES_SQL}) c
WHERE topic IN ('pgsrc.public.shipments', 'pgsrc.public.suppliers', 'docsrc.inventory.orders',
                'docsrc.inventory.products', 'docsrc.inventory.customers') AND op IN ('r', 'c', 'u', 'd')
QUALIFY row_number() OVER (PARTITION BY topic, key_id ORDER BY ts_ms DESC, "offset" DESC) = 1
"""

DROP_TOMBSTONES_SQL = """
SELECT topic, "partition", "offset", key, value, timezone('UTC', ts) AS ts FROM change_log WHERE value IS NOT NULL
"""

TOPIC_FILTER_SQL = r"""
SELECT topic, "partition", "offset", key, value, timezone('UTC', ts) AS ts FROM change_log
WHERE regexp_full_match(topic, 'pgsrc\.public\.(shipments|suppliers)|docsrc\.inventory\..*')
"""

CAPTURE_FILTER_SQL = """
SELECT topic, "partition", "offset", key, value, timezone('UTC', ts) AS ts FROM change_log
WHERE (CASE WHEN value->>'$.source.table' IS NOT NULL THEN (value->>'$.source.schema') || '.' || (value->>'$.source.table')
            WHEN value->>'$.source.collection' IS NOT NULL THEN (value->>'$.source.db') || '.' || (value->>'$.source.collection')
       END) IN ('public.shipments', 'public.suppliers', 'inventory.orders', 'inventory.products', 'inventory.customers')
"""

RENAME_KEY_FIELD_SQL = """
SELECT topic, "partition", "offset",
       '{"_id":' || CAST(json_extract(key, '$.id') AS VARCHAR) || '}' AS key
FROM change_log WHERE starts_with(topic, 'docsrc.inventory.')
"""

ADD_CHANGE_METADATA_SQL = """
SELECT topic, "partition", "offset", value->>'$.op' AS __op, value->>'$.source.table' AS __table,
       value->>'$.source.collection' AS __collection, CAST(value->>'$.source.ts_ms' AS BIGINT) AS __source_ts_ms,
       value->>'$.source.db' AS __db, epoch_ms(CAST(value->>'$.source.ts_ms' AS BIGINT)) AS __source_ts
FROM change_log WHERE value IS NOT NULL
"""

UNWRAP_ROW_CHANGE_SQL = """
SELECT "offset", value->>'$.op' AS op, CAST((value->>'$.after')->>'$.shipment_id' AS BIGINT) AS shipment_id,
       CAST((value->>'$.after')->>'$.order_id' AS BIGINT) AS order_id,
       (value->>'$.after')->>'$.date_created' AS date_created, (value->>'$.after')->>'$.status' AS status
FROM change_log
WHERE topic = 'pgsrc.public.shipments' AND value IS NOT NULL AND value->>'$.op' IN ('r', 'c', 'u')
"""

UNWRAP_DOCUMENT_CHANGE_SQL = """
SELECT "offset", value->>'$.op' AS op, CAST((value->>'$.after')->>'$._id' AS BIGINT) AS _id,
       CAST((value->>'$.after')->>'$.order_date."$date"' AS BIGINT) AS order_date,
       CAST((value->>'$.after')->>'$.purchaser_id' AS BIGINT) AS purchaser_id,
       CAST((value->>'$.after')->>'$.quantity' AS INTEGER) AS quantity,
       CAST((value->>'$.after')->>'$.product_id' AS BIGINT) AS product_id
FROM change_log
WHERE topic = 'docsrc.inventory.orders' AND value IS NOT NULL AND value->>'$.op' IN ('r', 'c')
"""

EPOCH_MILLIS_TO_TIMESTAMP_SQL = """
SELECT "offset", CAST((value->>'$.after')->>'$._id' AS BIGINT) AS _id,
       CAST((value->>'$.after')->>'$.order_date."$date"' AS BIGINT) AS order_date_ms,
       epoch_ms(CAST((value->>'$.after')->>'$.order_date."$date"' AS BIGINT)) AS order_date
FROM change_log
WHERE topic = 'docsrc.inventory.orders' AND value IS NOT NULL AND value->>'$.op' IN ('r', 'c')
  AND value->>'$.after' IS NOT NULL
"""

APPLY_DOCUMENT_PATCH_SQL = f"""
WITH u AS (
  SELECT "offset", key, value->>'$.op' AS op, value->>'$.before' AS before, NULL AS after,
         value->>'$.updateDescription.updatedFields' AS updated,
         CAST(json_extract(value, '$.updateDescription.removedFields') AS VARCHAR[]) AS removed
  FROM change_log
  WHERE topic = 'docsrc.inventory.products' AND value IS NOT NULL AND value->>'$.op' = 'u')
SELECT "offset", coalesce(CAST({_document_field_sql('_id')} AS BIGINT),
                          TRY_CAST(regexp_extract(key, ':\\s*"?(-?[0-9]+)"?', 1) AS BIGINT)) AS _id,
       ({_document_field_sql('name')})->>'$' AS name,
       ({_document_field_sql('description')})->>'$' AS description,
       TRY_CAST(({_document_field_sql('weight')})->>'$."$numberDecimal"' AS DECIMAL(38, 3)) AS weight,
       CAST({_document_field_sql('quantity')} AS INTEGER) AS quantity
FROM u
"""

REWRITE_DELETES_SQL = """
WITH r AS (
  SELECT "offset", value->>'$.op' AS op,
         CASE WHEN value->>'$.op' = 'd' THEN value->>'$.before' ELSE value->>'$.after' END AS img
  FROM change_log WHERE topic = 'pgsrc.public.shipments' AND value IS NOT NULL)
SELECT "offset", op, CAST(img->>'$.shipment_id' AS BIGINT) AS shipment_id, CAST(img->>'$.order_id' AS BIGINT) AS order_id,
       img->>'$.date_created' AS date_created, img->>'$.status' AS status, op = 'd' AS __deleted
FROM r
"""

SCHEMA_FREEZE_SQL = """
SELECT "offset", CAST((value->>'$.after')->>'$.supplier_id' AS BIGINT) AS supplier_id,
       (value->>'$.after')->>'$.supplier_name' AS supplier_name
FROM change_log
WHERE topic = 'pgsrc.public.suppliers' AND value IS NOT NULL AND value->>'$.after' IS NOT NULL
"""

DISCOVER_FIELDS_SQL = f"""
WITH p AS (SELECT topic, "offset", unnest(json_keys(coalesce(after, before))) AS field FROM ({CLEAN_CHANGES_SQL}) c)
SELECT topic, field, MIN("offset") AS first_offset, COUNT(*) AS records FROM p GROUP BY topic, field
"""

ROUTE_TO_TABLES_SQL = f"""
SELECT replace(topic, '.', '_') AS target_table, COUNT(*) AS records FROM ({CLEAN_CHANGES_SQL}) c
WHERE topic IN ('pgsrc.public.shipments', 'pgsrc.public.suppliers', 'docsrc.inventory.orders',
                'docsrc.inventory.products', 'docsrc.inventory.customers')
GROUP BY 1
"""
