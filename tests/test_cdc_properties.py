"""The shipments mirror against a brute-force model on random change histories (made-up records)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.operators import cdc
from tests.builders import records, row_change

SHIP = "pgsrc.public.shipments"

change = st.tuples(
    st.integers(1, 4),  # key
    st.sampled_from(["r", "c", "u", "d"]),
    st.integers(0, 5),  # source time in coarse steps, so ties are common
    st.sampled_from(["A", "B", None]),  # status, NULL included
    st.booleans(),  # delivered twice
)


@settings(max_examples=8, deadline=None)
@given(st.lists(change, min_size=1, max_size=25), st.randoms())
def test_mirror_matches_model(spark, changes, rng):
    rows, model = [], {}
    for offset, (key, op, t, status, replay) in enumerate(changes):
        ts_ms = 1_700_000_000_000 + t * 1000
        after = None if op == "d" else {"shipment_id": key, "order_id": 7, "date_created": "2024-01-01", "status": status}
        before = {"shipment_id": key} if op == "d" else None
        kv = row_change(op, key, before=before, after=after, ts_ms=ts_ms)
        rows.append((SHIP, 0, offset, kv, 0))
        if replay:
            rows.append((SHIP, 0, offset, kv, 1))
        best = model.get(key)
        if best is None or (ts_ms, offset) > best[0]:
            model[key] = ((ts_ms, offset), op, status)
    rng.shuffle(rows)  # arrival order does not matter
    expected = sorted((k, s, op) for k, (_, op, s) in model.items() if op != "d")
    got = sorted(
        (r["shipment_id"], r["status"], r["__op"]) for r in cdc.mirror(records(spark, rows), cdc.SHIPMENTS).collect()
    )
    assert got == expected
