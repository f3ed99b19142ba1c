"""Reports over the raw change log: volume, replays, late arrivals, hot keys, lag.

All of them are aggregations with partial (map-side) aggregation, so a hot key
or a hot topic is reduced inside each map task before anything is shuffled.
Top-k per topic uses ``row_number() <= k``, which Spark plans with a partial
group limit ahead of the exchange.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.envelope import POSITION, RECORD_COLUMNS, mirror_name, with_envelope
from lakeloom.operators.cdc import LISTED_TOPICS, distinct_positions, drop_tombstones
from lakeloom.operators.prefix import DEFAULT_BUCKET, max_before
from lakeloom.operators.quality import ERROR_AFTER, WARN_AFTER, freshness_status, utc

MS_PER_DAY = 86_400_000


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def clean_changes(changes: DataFrame, *fields: str) -> DataFrame:
    """Non-tombstone records, each position once, with the requested envelope columns.

    Only ``fields`` travel through the deduplicating shuffle, not whole records.
    """
    parsed = with_envelope(drop_tombstones(changes).select(*RECORD_COLUMNS))
    return distinct_positions(parsed.select(*POSITION, *fields))


def replayed_records(changes: DataFrame) -> DataFrame:
    """Positions delivered more than once, with the number of copies."""
    return (
        changes.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_change_report(changes: DataFrame, bucket_width: int = DEFAULT_BUCKET) -> DataFrame:
    """Per topic: positions, and positions that arrived after a newer change of the same key.

    A record is late when an earlier offset of the same topic and key text has
    a larger source time.  The running maximum is computed per bucket of
    offsets, so a key with a large share of the log is split across tasks.
    """
    clean = clean_changes(changes, "key", "ts_ms")
    flagged = max_before(clean, ["topic", "key"], "offset", "ts_ms", "_newer_before", bucket_width)
    return flagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_newer_before") > F.col("ts_ms")).alias("late_records"),
    )


def change_activity_daily(changes: DataFrame) -> DataFrame:
    """Changes per topic, UTC source day and operation."""
    clean = clean_changes(changes, "ts_ms", "op")
    return clean.groupBy("topic", utc_day_of_millis(F.col("ts_ms")).alias("day"), "op").agg(
        F.count(F.lit(1)).alias("changes")
    )


def busiest_keys(changes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-changed keys per topic; ties go to the smaller key text (binary order)."""
    counts = clean_changes(changes, "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("changes"))
    w = Window.partitionBy("topic").orderBy(F.col("changes").desc(), F.col("key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("topic", "key", "changes", F.col("rank").cast("int").alias("rank"))


def capture_latency_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of arrival lag (log time minus source time) per topic."""
    clean = clean_changes(changes, "op", "ts_ms", "ts").where(F.col("op").isin("c", "u", "d"))
    lag = (F.unix_millis("ts") - F.col("ts_ms")).alias("lag_ms")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return clean.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "topic",
        "records",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p95_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def approx_keys_per_topic(changes: DataFrame, log_entries: int = 14) -> DataFrame:
    """Records and distinct keys per topic from one pass with a theta sketch.

    A sketch of ``2 ** log_entries`` entries counts exactly until it is full
    and is off by about a hundredth beyond that.
    """
    keys = F.expr(f"theta_sketch_estimate(theta_sketch_agg(key, {log_entries}))")
    return changes.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), F.coalesce(keys, F.lit(0)).cast("bigint").alias("distinct_keys"))


def mirror_freshness(
    changes: DataFrame,
    as_of: datetime,
    topics: tuple[str, ...] = LISTED_TOPICS,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Grade each mirror by the newest source time among its topic's records."""
    newest = (
        drop_tombstones(changes.where(F.col("topic").isin(*topics)))
        .select("topic", F.get_json_object("value", "$.source.ts_ms").cast("bigint").alias("ts_ms"))
        .groupBy("topic")
        .agg(F.max("ts_ms").alias("ts_ms"))
    )
    listed = changes.sparkSession.createDataFrame([(t,) for t in topics], "topic string")
    graded = listed.join(newest, "topic", "left").withColumn("newest", F.timestamp_millis("ts_ms"))
    age = F.unix_micros(F.lit(utc(as_of))) - F.unix_micros("newest")
    return graded.select(
        mirror_name(F.col("topic")).alias("table_name"), "newest", freshness_status(age, warn_after, error_after).alias("status")
    )


# ---------------------------------------------------------------- cross-check SQL (DuckDB dialect), used by the tests

REPLAYED_RECORDS_SQL = """
SELECT topic, "partition", "offset", COUNT(*) AS copies FROM change_log GROUP BY ALL HAVING COUNT(*) > 1
"""


def _clean_sql() -> str:
    from lakeloom.operators.cdc import CLEAN_CHANGES_SQL

    return CLEAN_CHANGES_SQL


LATE_CHANGE_REPORT_SQL = f"""
WITH c AS ({_clean_sql()}),
f AS (SELECT topic, ts_ms, MAX(ts_ms) OVER (PARTITION BY topic, key ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer FROM c)
SELECT topic, COUNT(*) AS records, COUNT(*) FILTER (WHERE newer > ts_ms) AS late_records FROM f GROUP BY topic
"""

CHANGE_ACTIVITY_DAILY_SQL = f"""
SELECT topic, CAST(epoch_ms(ts_ms) AS DATE) AS day, op, COUNT(*) AS changes FROM ({_clean_sql()}) c GROUP BY ALL
"""

BUSIEST_KEYS_SQL = f"""
SELECT topic, key, changes, CAST(rank AS INTEGER) AS rank FROM (
  SELECT topic, key, COUNT(*) AS changes,
         row_number() OVER (PARTITION BY topic ORDER BY COUNT(*) DESC, key ASC) AS rank
  FROM ({_clean_sql()}) c GROUP BY topic, key) r
WHERE rank <= 3
"""

MIRROR_FRESHNESS_SQL = """
WITH t(topic) AS (VALUES ('pgsrc.public.shipments'), ('pgsrc.public.suppliers'), ('docsrc.inventory.orders'),
                         ('docsrc.inventory.products'), ('docsrc.inventory.customers')),
n AS (SELECT topic, MAX(CAST(value->>'$.source.ts_ms' AS BIGINT)) AS ts_ms FROM change_log
      WHERE value IS NOT NULL GROUP BY topic)
SELECT replace(t.topic, '.', '_') AS table_name, epoch_ms(n.ts_ms) AS newest,
       CASE WHEN n.ts_ms IS NULL OR TIMESTAMP '2024-07-01 06:00:00' - epoch_ms(n.ts_ms) > INTERVAL 24 HOUR THEN 'error'
            WHEN TIMESTAMP '2024-07-01 06:00:00' - epoch_ms(n.ts_ms) > INTERVAL 12 HOUR THEN 'warn'
            ELSE 'pass' END AS status
FROM t LEFT JOIN n USING (topic)
"""
