"""Document operators against brute-force versions on small made-up texts, odd rows included."""

import hashlib
import random
import re
from collections import Counter

import pytest

from lakeloom.llm.near_copies import near_copies
from lakeloom.llm.outliers import quality_rules
from lakeloom.llm.repeats import remove_repeats
from lakeloom.llm.shards import shard_documents
from lakeloom.llm.toxicity import toxicity

WORD = r"[^\x20\x09-\x0D]+"
ODD = [(None, None), (None, "x y"), (900_001, None), (900_002, ""), (900_003, " \n\t"), (900_004, "Ünï 日本 a"), (900_005, "word " * 30_000)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def made_texts(seed, n=200):
    """Texts of made-up syllables that share passages, some of them copies."""
    r = random.Random(seed)
    text = lambda k: "".join(r.choice(["the", "of", "ion", "ré", "ß", "日本", "th\n"]) + r.choice(["", " ", ","]) for _ in range(k))
    passages = [text(60) for _ in range(4)]
    rows = []
    for i in range(n):
        own = text(r.randint(0, 60))
        for _ in range(r.randint(0, 2)):
            p, a = r.choice(passages), r.randint(0, 40)
            own += p[a : a + r.randint(20, 150)] + text(r.randint(0, 9))
        rows.append((i * 7 % n, own))
    return [*rows, (n, rows[3][1]), (n, rows[3][1])]


def cut(rows, size=50):
    """Removed bytes of each row, byte by byte."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - size + 1 if i is not None else 0):
            first[data[p : p + size]] = min(first.get(data[p : p + size], i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - size + 1 if i is not None else 0):
            if first[data[p : p + size]] < i:
                gone[p : p + size] = b"\1" * size
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        yield i, len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()


def test_repeats_match_brute_force(spark):
    rows = made_texts(3) + ODD + [(None, made_texts(3)[0][1])]
    got = remove_repeats(frame(spark, rows)).drop("text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(cut(rows), key=str)
    left = remove_repeats(frame(spark, rows), with_text=True).collect()
    assert sum(r.text is None for r in left) == sum(t is None for _, t in rows)
    assert all(len((r.text or "").encode()) >= r.n_bytes - r.n_removed for r in left)


def linked_groups(rows):
    """Shingle sets by id, and the smallest id that each one reaches over links."""
    sets = {}
    for i, text in rows:
        w = re.findall(WORD, (text or "").lower())
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets if i is not None}
    links = [(a, b) for a in group for b in group if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    before = None
    while before != group:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sets, group


def test_near_copies_in_long_lists_match_brute_force(spark):
    """A passage that makes up most of many texts: some pairs are linked, most are not, and each link is found."""
    r = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    common, rows = r.choices(words, k=120), []
    for i in range(260):
        own = r.choices(words, k=r.randint(8, 60))
        rows.append((len(rows), " ".join(common + own)))
        if i % 20 == 0:
            own[-1] = "other"
            rows.append((len(rows), " ".join(common + own)))
    for _ in range(80):
        own = list(common)
        for _ in range(r.randint(1, 5)):
            own[r.randrange(120)] = r.choice(words)
        rows.append((len(rows), " ".join(own)))
    _, group = linked_groups(rows)
    assert 20 < len(set(group.values())) < 330
    assert {x.doc_id: x.component_id for x in near_copies(frame(spark, rows)).collect()} == group


def test_near_copies_match_brute_force(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    rows = []
    for _ in range(25):
        base = r.choices(words, k=r.randint(3, 150))
        for c in range(r.choice([1, 2, 12])):
            own = list(base)
            for _ in range(min(c, r.randint(0, 4))):
                own[r.randrange(len(own))] = r.choice(words)
            rows.append((len(rows) * 7919 % 100_003, " ".join(own)))
    rows += [(200_001, " A b"), (200_002, "a B"), (200_003, rows[0][1]), *ODD]
    sets, group = linked_groups(rows)
    got = near_copies(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {x.doc_id: x.component_id for x in got if x.doc_id is not None} == group
    assert all(x.kept == (x.doc_id is None or x.doc_id == x.component_id) for x in got)
    assert {x.doc_id: x.n_shingles for x in got if x.doc_id is not None} == {i: len(sets[i]) for i in group}


def statistics(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_rules(spark):
    r = random.Random(2)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(800)]
    rows = [(i, " ".join(r.choices(words, k=r.randint(40, 90))), "en", "a" if i % 2 else None) for i in range(600)]
    rows.append((600, " ".join(f"{w}###" for w in r.choices(words, k=60)), "en", "a"))  # made-up junk
    rows += [(601, "a b\n\na b\n c\r\n c\r\n\na b", "en", "a"), *((i, t, None, None) for i, t in ODD if i)]
    got = {x.doc_id: x for x in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(tuple(got[i])[1:6] == statistics(t) for i, t, *_ in rows)
    assert sum(got[i].kept for i in range(600)) >= 597
    assert not got[600].kept and not got[600].base_failed
    assert got[601].base_failed and not got[601].kept  # fewer than 10 words


def test_small_sources_are_judged(spark):
    """No source and no language has many documents, and one source has a single one."""
    r = random.Random(6)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(800)]
    rows = [(i, " ".join(r.choices(words, k=r.randint(40, 90))), "en" if i % 3 else "de", f"s{i % 4}") for i in range(60)]
    rows += [(60 + i, " ".join(f"{w}###" for w in r.choices(words, k=60)), lang, source) for i, (lang, source) in enumerate([("en", "s1"), ("de", "s9"), ("fr", None)])]  # made-up junk
    got = {x.doc_id: x for x in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(x.distance is not None and not x.base_failed for x in got.values())
    assert [i for i, x in sorted(got.items()) if not x.kept] == [60, 61, 62]


@pytest.mark.parametrize("rows", [made_texts(1) + ODD, [(1, "a")], [], [(i, "same") for i in range(50)]])
def test_shards_are_as_even_as_whole_groups_allow(spark, rows):
    got = shard_documents(frame(spark, rows), 4).collect()
    groups = Counter()
    for _, text in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()] += len((text or "").encode()) + 1
    sizes = [groups[k] for k in sorted(groups)]

    def fits(capacity):
        shards, used = 1, 0
        for s in sizes:
            if used + s > capacity:
                shards, used = shards + 1, 0
            used += s
        return shards <= 4 and max(sizes) <= capacity

    totals, slots = Counter(), {}
    for x in got:
        totals[x.shard] += x.size
        slots.setdefault(x.shard, []).append(x.slot)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    if rows:
        largest = max(totals.values())
        assert fits(largest) and not fits(largest - 1)


def test_toxicity_on_held_out_documents(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(500)]
    rows, labels = [], []
    for i in range(1200):
        own = r.choices(words, k=r.randint(20, 60))
        if i % 4 == 0:  # made-up insults
            own[::12] = r.choices(["grobnik", "grobster", "zolt"], k=len(own[::12]))
        rows.append((i, " ".join(own)))
        labels.append((i, int(i % 4 == 0)))
    labels += [(None, 1), (7, None)]
    got = toxicity(frame(spark, rows + ODD), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [x for x in got if x.held_out and x.doc_id is not None and x.doc_id < 1200]
    assert len(got) == len(rows) + len(ODD) and held and all(0 <= x.score <= 1 for x in got)
    assert sum(x.predicted == (x.doc_id % 4 == 0) for x in held) >= 0.97 * len(held)
    none = toxicity(frame(spark, rows[:5]), spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert [x.score for x in none] == [0.0] * 5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules(empty).count() == near_copies(empty).count() == remove_repeats(empty).count() == 0
