"""Row verdicts: which declared tests each row fails, with failures of parents passed on to their children."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILED = "failed_tests"


@dataclass(frozen=True)
class RowTests:
    """Tests of one table's rows.

    ``key`` must not be shared by rows that differ.  Columns in ``not_null`` need a
    value; those in ``accepted`` one of the listed values, and those in ``parents``
    the key of a passing row of the named table, unless they are NULL.
    """

    key: str
    not_null: tuple[str, ...] = ()
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)
    parents: dict[str, str] = field(default_factory=dict)


def judge(rows: DataFrame, tests: RowTests, passing_keys: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``rows`` with ``failed_tests``, the names of the tests that each fails (empty if it passes).

    Shared keys and orphans are found on keys alone, so a key with a large share of
    the rows is a single row there.
    """
    rows = rows.distinct()
    failed = []
    shared = rows.groupBy(F.col(tests.key).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 and _k is not null")
    judged = rows.join(shared, F.col(tests.key) == F.col("_k"), "left").drop("_k")
    failed.append(F.when(F.col("_n").isNotNull(), f"unique_{tests.key}"))
    for column in tests.not_null:
        failed.append(F.when(F.col(column).isNull(), f"not_null_{column}"))
    for column, values in tests.accepted.items():
        failed.append(F.when(~F.col(column).isin(*values), f"accepted_values_{column}"))
    marks = []
    for i, (column, parent) in enumerate(tests.parents.items()):
        keys = rows.select(F.col(column).alias("_k")).where("_k is not null").distinct()
        orphans = keys.join(passing_keys[parent].toDF("_k"), "_k", "left_anti").withColumn(f"_orphan{i}", F.lit(True))
        judged = judged.join(orphans, F.col(column) == F.col("_k"), "left").drop("_k")
        failed.append(F.when(F.col(f"_orphan{i}"), f"relationships_{column}"))
        marks.append(f"_orphan{i}")
    return judged.withColumn(FAILED, F.array_compact(F.array(*failed))).drop("_n", *marks)


def judge_all(
    tables: dict[str, DataFrame], tests: dict[str, RowTests], store: Callable[[DataFrame, str], DataFrame]
) -> dict[str, DataFrame]:
    """``judge`` every table in the order of ``tests``, parents before their children.

    ``store`` writes a judged table and returns what it stored, so that children and
    later steps read verdicts instead of repeating them.
    """
    judged: dict[str, DataFrame] = {}
    passing: dict[str, DataFrame] = {}
    for name, own in tests.items():
        judged[name] = store(judge(tables[name], own, passing), name)
        passing[name] = passed(judged[name]).select(own.key).distinct()
    return judged


def passed(judged: DataFrame) -> DataFrame:
    return judged.where(F.size(FAILED) == 0).drop(FAILED)


def failing(judged: DataFrame) -> DataFrame:
    return judged.where(F.size(FAILED) > 0)
