"""Source divergence, common lines and importance sampling against brute force on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeloom.llm.common_lines import CommonLines
from lakeloom.llm.cuckoo import CuckooFilter
from lakeloom.llm.divergence import source_divergence
from lakeloom.llm.importance import highest, importance_sample

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = "ab1 " * 30_000 + "x" * 70_000 + "Ünï" * 20
ODD = [None, "", " \n\n\t ", "É é\x00zz A1b2", "a", LONG, " x y", "[a]`b{c}~d@e"]


def texts(seed, n=300):
    r = random.Random(seed)
    some = lambda: " ".join(r.choices(["the", "The", "fox", "Ünï", "don't", "x1", "42", "a-b", "日本"], k=r.randint(0, 12)))
    return ODD + ["\n".join(some() for _ in range(r.randint(1, 5))) for _ in range(n)]


def test_source_divergence_matches_brute_force(spark):
    r = random.Random(3)
    rows = [(i, t, r.choice(["en", "de", None]), r.choice(["a", "b", "c", None]), 7) for i, t in enumerate(texts(1))]
    rows += [rows[20]] * 3 + [(None, "!!", "fr", "x", 7), (None, "one", "fr", "y", 7)]
    got = source_divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term int"), top=5)
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    want = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in held[lang].items() if n >= 3]
        others = {s: c for (l, s), c in counts.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        p, whole = share(own), share(sum(others.values(), Counter()))
        pairs = [(sum((p[t] - q) ** 2 // q for t, q in share(c).items()), s) for s, c in others.items() if s != source]
        terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if own[t] and p[t] > whole[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found = sorted(found, key=lambda x: (-x[0], x[1].encode()))[: 5 if part == "term" else None]
            want += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def cleaned(rows, known, least):
    """Texts without the lines that ``least`` of the texts in ``known`` hold."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    held = Counter(k for text in known for k in {key(line) for line in (text or "").split("\n")})
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if not key(line) or held[key(line)] < least]
        out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=str)


def test_common_lines_follow_additions_and_removals(spark):
    frame = lambda rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, line string")
    first, second = list(enumerate(texts(1))), [(1000 + i, t) for i, t in enumerate(texts(2))]
    second += [(None, "the\nfox"), (None, " THE \nother"), (5, "the\n\n the"), second[9], second[9]]
    rows = lambda state, of: sorted(map(tuple, state.clean(frame(of)).collect()), key=str)
    one = CommonLines.empty(spark, 4, shards=3).add(frame(first))
    assert rows(one, first) == cleaned(first, [t for _, t in first], 4)
    both = one.add(frame(second))
    assert rows(both, first + second) == cleaned(first + second, [t for _, t in first + second], 4)
    left = both.remove(frame(first))
    assert rows(left, first + second) == cleaned(first + second, [t for _, t in second], 4)
    assert rows(one, first) == cleaned(first, [t for _, t in first], 4)  # an earlier state stays as it was
    none = left.remove(frame(second))
    assert none.counts.count() == 0 and rows(none, second) == cleaned(second, [], 4)
    assert CommonLines.empty(spark, 4).clean(frame([])).count() == 0
    with pytest.raises(Exception, match="never added"):
        one.remove(frame([(1, "a line of its own")]))


def test_common_lines_screened_in_turns(spark, monkeypatch):
    from lakeloom.llm import common_lines

    monkeypatch.setattr(common_lines, "FILTER_BYTES", 1500)
    rows = list(enumerate(texts(4)))
    data = spark.createDataFrame(rows, "doc_id long, text string")
    got = CommonLines.empty(spark, 4, shards=5).add(data).clean(data)
    assert sorted(map(tuple, got.collect()), key=str) == cleaned(rows, [t for _, t in rows], 4)


def test_cuckoo_filter_forgets_only_what_is_removed():
    digests = np.random.default_rng(0).integers(0, 2**63, (60_000, 2)).astype(np.uint64)
    members, others = digests[:40_000], digests[40_000:]
    kept = CuckooFilter()
    for part in np.array_split(members, 9):
        kept.add(part)
    kept = CuckooFilter(kept.stored())
    assert kept.contains(members).all() and kept.contains(others).mean() < 0.005
    kept.remove(members[:5000])
    assert kept.contains(members[5000:]).all() and kept.contains(members[:5000]).mean() < 0.005


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_importance_sample_matches_brute_force(spark):
    rows = [(i, t, 0) for i, t in enumerate(texts(5, 900))] + [(None, "a " * 25, 0), (7, "b " * 25, 0)]
    target = [("q", t) for t in texts(6, 20)]
    got = importance_sample(spark.createDataFrame(rows, "doc_id long, text string, score int"), spark.createDataFrame(target, "item_id string, text string"), percent=30)
    s, t = (Counter(b for row in side for b in features(row[1])[1]) for side in (rows, target))
    total = lambda c: sum(c.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t))))
    want = []
    for i, text, _ in rows:
        words, found = features(text)
        noise = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32))), None, len(words)])
    able = sorted((x for x in want if x[5] >= 20), key=lambda x: (-x[3], x[0] is None, x[0]))
    for rank, x in enumerate(able[: 30 * len(able) // 100]):
        x[4] = rank + 1
    assert sorted(map(tuple, got.collect()), key=str) == sorted((tuple(x[:5]) for x in want), key=str)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sample(empty, empty).count() == 0


@pytest.mark.parametrize("scores", [[5] * 3000, [1] * 1000 + [2] * 1500 + [3] * 500, list(range(3000)), [0, None]])
def test_highest_with_many_ties(spark, scores):
    rows = [(i, s) for i, s in enumerate(scores)]
    got = highest(spark.createDataFrame(rows, "id long, score long"), "score", "id", (1, 3)).collect()
    ranked = sorted((x for x in rows if x[1] is not None), key=lambda x: (-x[1], x[0]))
    want = {i: n + 1 for n, (i, _) in enumerate(ranked[: len(ranked) // 3])}
    assert {r["id"]: r["rank"] for r in got} == {i: want.get(i) for i, _ in rows}
