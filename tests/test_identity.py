"""Customers linked by shared contacts, against a plain search (all names and contacts are made up)."""

import random

from lakeloom.operators.identity import linked_customers

SCHEMA = "_id long, contact array<struct<type:string,value:string>>"


def groups(rows):
    """Smallest id and size of each customer's group, by merging sets one link at a time."""
    of = {i: {i} for i, _ in rows}
    seen = {}
    for i, contacts in rows:
        for kind, value in contacts or ():
            value = (value or "").strip(" ")
            if kind not in ("email", "phone") or not value:
                continue
            other = seen.setdefault((kind, value.lower() if kind == "email" else value), i)
            if of[other] is not of[i]:
                of[other] |= of[i]
                for member in of[i]:
                    of[member] = of[other]
    return {i: (min(g), len(g)) for i, g in of.items()}


def linked(spark, rows):
    return {r["customer_id"]: (r["person_id"], r["group_size"]) for r in linked_customers(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_long_chain_and_odd_values(spark):
    order = list(range(1, 121))
    random.Random(3).shuffle(order)
    # each customer of the chain shares one contact with the next
    chain = [(c, [("phone", f"p{n}"), ("phone", f" p{n + 1} ")]) for n, c in enumerate(order)]
    odd = [
        (201, [("email", "A@example.com")]), (202, [("email", " a@EXAMPLE.com")]),
        (203, [("phone", "a@example.com")]), (204, None), (205, [("email", " ")]), (206, [("email", None)]),
        (207, [("fax", "p3")]), (207, [("email", "b@example.com")]), (208, [("email", "b@example.com")]), (208, []),
    ]
    got = linked(spark, chain + odd)
    assert got == groups(chain + odd)
    assert got[120] == (1, 120) and got[202] == (201, 2) and got[203] == (203, 1)


def test_shared_by_many_and_random_links(spark):
    rnd = random.Random(8)
    rows = [(i, [("email", "office@example.com")]) for i in range(300, 400)]
    rows += [(i, [("phone", str(rnd.randrange(90))), ("email", f"{rnd.randrange(200)}@example.com")]) for i in range(80)]
    assert linked(spark, rows) == groups(rows)


def test_no_customers(spark):
    assert linked(spark, []) == {}
