"""Approximate log reports against exact brute-force answers, within their stated error."""

import calendar
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import change_log


@pytest.fixture(scope="module")
def log(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "change_log.parquet"))


def test_latency_quantiles_within_one_percent_of_rank(log):
    lags = defaultdict(dict)
    for r in log.collect():
        if r["value"] is None:
            continue
        env = json.loads(r["value"])
        if env.get("op") not in ("c", "u", "d"):
            continue
        lags[r["topic"]][(r["partition"], r["offset"])] = (r["ts"], env["source"]["ts_ms"])
    got = {r["topic"]: r for r in change_log.capture_latency_quantiles(log).collect()}
    assert set(got) == set(lags)
    for topic, positions in lags.items():
        values = sorted(
            calendar.timegm(ts.timetuple()) * 1000 + ts.microsecond // 1000 - src for ts, src in positions.values()
        )
        n = len(values)
        assert got[topic]["records"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = got[topic][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (topic, col, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (topic, col)


def test_approx_keys_exact_for_small_topics(log):
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in log.select("topic", "key").collect():
        exact[r["topic"]].add(r["key"])
        counts[r["topic"]] += 1
    for r in change_log.approx_keys_per_topic(log).collect():
        n = len(exact[r["topic"]])
        assert r["records"] == counts[r["topic"]]
        if n < 100:
            assert r["distinct_keys"] == n
        else:
            assert abs(r["distinct_keys"] - n) <= 0.05 * n


def test_mirror_freshness_grades_missing_topic_as_error(spark):
    from datetime import datetime, timezone

    from tests.builders import records, row_change

    # a made-up log with shipments only, the newest change 13 hours before the grading instant
    ts_ms = int(datetime(2024, 6, 30, 17, 0, tzinfo=timezone.utc).timestamp() * 1000)
    log = records(spark, [("pgsrc.public.shipments", 0, 0, row_change("c", 1, after={"shipment_id": 1}, ts_ms=ts_ms), 0)])
    graded = {r["table_name"]: r["status"] for r in change_log.mirror_freshness(log, datetime(2024, 7, 1, 6, 0, tzinfo=timezone.utc)).collect()}
    assert graded["pgsrc_public_shipments"] == "warn"
    assert graded["pgsrc_public_suppliers"] == "error" and len(graded) == 5


def test_approx_keys_large_topic_within_five_percent(spark):
    # made-up records: 20,000 distinct keys in one topic, each seen twice, and a small topic
    big = spark.range(40_000).select(
        F.lit("t.big").alias("topic"), F.concat(F.lit('{"id":'), (F.col("id") % 20_000).cast("string"), F.lit("}")).alias("key")
    )
    small = spark.range(30).select(F.lit("t.small").alias("topic"), F.concat(F.lit('{"id":'), (F.col("id") % 7).cast("string"), F.lit("}")).alias("key"))
    got = {r["topic"]: r for r in change_log.approx_keys_per_topic(big.unionByName(small)).collect()}
    assert got["t.big"]["records"] == 40_000 and abs(got["t.big"]["distinct_keys"] - 20_000) <= 1_000
    assert got["t.small"]["distinct_keys"] == 7
