"""Failed tests of made-up rows, and how a parent's failure reaches its children."""

from lakeloom.operators.verdicts import RowTests, failing, judge_all, passed


def test_failures_pass_from_parents_to_children(spark):
    parents = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")], "id int, name string")
    children = spark.createDataFrame(
        [(1, 1, "ok"), (2, 2, "ok"), (3, 9, None), (4, None, "bad"), (5, 1, "ok"), (5, 1, "no"), (6, 1, "ok"), (6, 1, "ok")],
        "id int, parent int, state string",
    )
    tests = {"parents": RowTests("id"), "children": RowTests("id", ("state",), {"state": ("ok", "no")}, {"parent": "parents"})}
    judged = judge_all({"parents": parents, "children": children}, tests, lambda df, name: df)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(passed(judged["parents"])) == rows(parents.where("id = 1 or id is null").distinct())
    assert rows(passed(judged["children"])) == [(1, 1, "ok"), (6, 1, "ok")]
    assert {(r["id"], *r["failed_tests"]) for r in failing(judged["children"]).collect()} == {
        (2, "relationships_parent"), (3, "not_null_state", "relationships_parent"), (4, "accepted_values_state"), (5, "unique_id")
    }


def test_quarantine_and_rerun(spark, small_dir):
    import tempfile

    from lakeloom.plans.io import SHOP_EXPORTS, read
    from lakeloom.plans.layers import build_trusted_layers

    exports = {n: read(spark, small_dir, n) for n in SHOP_EXPORTS}
    root = tempfile.mkdtemp(prefix="trusted-")
    for _ in range(2):  # the second run replaces the first one's rows
        dim = build_trusted_layers(spark, exports, root)
        assert dim.count() == dim.select("customer_id").distinct().count()
        for name, raw in exports.items():
            judged = spark.table(f"trusted_stage.{name}")
            assert judged.count() == raw.distinct().count()
            assert spark.table(f"quarantine.{name}").count() == failing(judged).count()
