"""Tokens, packing, licenses, pages and vectors: round trips and brute force on small made-up input."""

import os
import random
import zlib

import numpy as np
import pytest

from lakeloom.llm.licenses import TEMPLATES, scan_licenses
from lakeloom.llm.main_text import extract_main_text, main_text
from lakeloom.llm.packing import pack_documents, plan_sequences
from lakeloom.llm.queries import tokenizer_file
from lakeloom.llm.sentence_pieces import SPACE, Pieces, encode_documents
from lakeloom.llm.top_products import top_products


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    source = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer, r = Tokenizer.from_str(source), random.Random(1)
    rows = [(i, " ".join(r.choices(["the", "Ünï", "don't", "x1", "\n", "a-b", "日本"], k=r.randint(0, 300)))) for i in range(150)]
    rows += [(None, None), (1000, ""), (1001, " é  <|endoftext|> \x1fz "), (rows[0])]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), source, 256).collect()
    want = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, p, s, len(ids[s : s + 256]), zlib.crc32(ids[s : s + 256].tobytes())) for p, s in enumerate(range(0, len(ids), 256))]
    assert sorted((tuple(x)[:5] for x in got), key=str) == sorted(want, key=str)
    sequences = {}
    for x in got:
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * -(-sum(x.length for x in got) // 256) + 1


def test_word_ids_are_those_of_the_whole_text(spark, small_dir):
    """Odd made-up texts and whole sample documents, with parts remembered from one block to the next."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    from lakeloom.llm.arrays import flat
    from lakeloom.llm.packing import WordIds

    source, r = tokenizer_file("word_bpe_49k.json").decode(), random.Random(2)
    tokenizer, ids = Tokenizer.from_str(source), WordIds(source)
    odd = ["Don't", "we'LL", "x<|endoftext|>y", "<|ENDOFTEXT|>", "İI", "e\u0301a", "\u0958x", "ΑΣ", "a\x00b\x7fc", "12,5%", "A.B-c_d", "ﬁne", "\u00a0z", "a\u2003b", "日本語!", "'s", "<b>", "...", "\x1f", "🙂ok"]
    texts = [None, "", " "] + ["".join(r.choice(odd) + r.choice(["", " ", "\n", "."]) for _ in range(r.randint(1, 9))) for _ in range(600)]
    texts += [x.text for x in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()]
    for part in (texts[:300], texts[300:], texts[:50], []):
        got, bounds = ids.of(*flat(pa.array(part, pa.string())))
        assert [got[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in part]


def test_plan_uses_every_length():
    counts = np.bincount(np.random.default_rng(0).integers(1, 129, 5000), minlength=129)
    plan = plan_sequences(counts, 128)
    assert (sum(n * np.bincount(p, minlength=129) for p, n in plan) == counts).all()
    assert all(sum(p) <= 128 for p, _ in plan)
    assert plan_sequences(np.zeros(129, np.int64), 128) == []


def test_pieces_are_those_of_the_model_and_decode_to_the_text(spark, small_dir):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    pieces, own, r = Pieces(model), SentencePieceProcessor(model_proto=model), random.Random(1)
    texts = ["", " ", "a  b ", "\n\nx\ty", "a" * 63, " " * 45, "=" * 100 + "-" * 77, "日本語 ☃ " * 9]
    texts += ["".join(r.choice("ab the ing é\n  ") for _ in range(r.randint(1, 50))) for _ in range(150)]
    texts += ["".join(r.choices(["er", "est", "tion", " ", "S", "s", "ss", "0", "00", "__", "."], k=40)) for _ in range(150)]
    texts += [x.text for x in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).where("text is not null").collect()]
    for text in texts:
        ids = pieces.encode(text)
        assert ids.tolist() == own.encode(text)
        assert pieces.decode(ids) == text
        assert list(pieces.search(SPACE + text[:300].replace(" ", SPACE))) == own.encode(text[:300]) or not text  # without splitting at spaces
    rows = [(1, None), (2, ""), (None, "☃ a"), (3, "b " * 20_000)]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [x.exact for x in got] == [None, True, True, True]
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_words_share_their_ids_whatever_stands_around_them():
    """Made-up words between line breaks and signs that no piece joins to a letter: each is searched once."""
    pieces, r = Pieces(tokenizer_file("piece_bpe_32k.model")), random.Random(3)
    words = ["".join(r.choices("etaonirsh", k=9)) for _ in range(40)]
    text = " ".join(a + sign + b for a in words for b in words for sign in ("\n", ".\n", "☃"))
    ids = pieces.encode(text)
    assert ids.tolist() == [*pieces.search(SPACE + text.replace(" ", SPACE))] and pieces.decode(ids) == text
    assert len(pieces.runs) < 4 * len(words)


def test_licenses_with_edits(spark):
    rows = [
        (1, "é Foo bar\nReleased under the (MIT) license"),
        (2, "Permission is hereby granted free of charge, to any human person obtaining a copy of this software and documentation "
            "files, to deal in the Software without restriction including the rights to use copy modify merge publish distribute "
            "sublicense and or sell copies of the Software"),
        (3, None), (4, ""), (5, "the license of MIT"),
    ]
    got = {x.doc_id: x for x in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: x.license for i, x in got.items()} == {1: "mit", 2: "mit-text"}
    assert rows[0][1][got[1].start : got[1].end] == "Released under the (MIT) license" and got[1].coverage == 1
    assert 0.8 < got[2].coverage < 1


def test_every_covered_short_notice_is_found(spark):
    """Notices that share no three words in a row with the known wording, and each way to lose one word of five."""
    rows = [(1, "x Licensed under Apache License 2.0 y"), (2, "Released under an MIT License.")]
    words = "Released under the MIT License".split()
    rows += [(10 + i, " ".join(["so", *words[:i], "foo", *words[i + 1 :], "it", "is"])) for i in range(5)]
    got = {x.doc_id: (x.license, x.matched) for x in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("apache-2.0", 5), 2: ("mit", 4), **{10 + i: ("mit", 4) for i in range(5)}}


def test_list_of_many_notices(spark):
    """A long made-up list of third-party notices: each is found once, at its own place."""
    notices = [f"é library {i}. {TEMPLATES['mit-text' if i % 2 else 'mpl-2.0-notice']}" for i in range(300)]
    text = "\n".join(notices)
    found = sorted(scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect(), key=lambda x: x.start)
    assert [x.license for x in found] == ["mpl-2.0-notice", "mit-text"] * 150
    assert all(text[x.start : x.end] in n for x, n in zip(found, notices, strict=True))


def test_versions_and_full_texts(spark):
    names = ["gpl-2.0-full", "gpl-3.0-full", "mpl-2.0-full", "isc-full", "unlicense-full", "bsd-2-clause-full", "bsd-3-clause-full", "mit-full"]
    rows = [(i, f"Some words before. {TEMPLATES[name]} And after.") for i, name in enumerate(names)]
    notice = "This work is licensed under the GNU {} Public License, version {}."
    rows += [(20, notice.format("General", 2)), (21, notice.format("Lesser General", 3)), (22, notice.format("General", 9)), (23, "Licensed under CC BY-NC-SA 4.0.")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [max((x for x in found if x.doc_id == i), key=lambda x: x.matched).license for i in range(len(names))] == names
    assert sorted((x.doc_id, x.license) for x in found if x.doc_id >= 20) == [(20, "gpl-2.0"), (21, "lgpl-3.0"), (23, "cc-by-nc-sa-4.0")]


PAGE = """<html><head><title>x</title></head><body><div class="cookie-notice">We use cookies on this site for all our users</div>
<header><h2>Site name</h2></header><nav><a href="/">Home</a></nav><main><h1>Title &amp; more</h1><p>First  part&nbsp;with <a href='x>y'>a
link</a>.<br/>Next</p><aside>Other articles</aside><ul><li>one</li><li>two</li></ul><form>Name <input></form><p>Last &lt;p&gt; part here</p>
<div id="comments"><p>I disagree</p></div></main><footer>contact us</footer><script>if (a<b) x("</p>")</script></body></html>"""
TEXT = "Title & more\nFirst part with a link. Next\none\ntwo\nLast <p> part here"


def test_main_text(spark):
    rows = [(i, "u", PAGE) for i in range(20)] + [(21, None, None), (22, "u", ""), (23, "u", "a < b"), (24, "u", "<p>open <b>x"), (None, "u", "<!-- a")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [x.text for x in got] == [TEXT] * 20 + ["", "", "a < b", "open x", ""]
    assert all(x.n_chars == len(x.text) for x in got)
    assert main_text("<p>" + "word " * 100_000, {}).count("word") == 100_000


@pytest.mark.parametrize("opening, closing", [
    ('<div class="wrap has-sidebar">', "</div>"), ('<form id="aspnetForm">', "</form>"), ('<div class="elementor-widget-container">', "</div>"),
    ('<form><div class="widget">', "</div></form>"), ('<div class="related"><article>', "</article></div>"), ('<aside><main>', "</main></aside>"),
])
def test_wrappers_named_like_furniture_keep_the_text(opening, closing):
    text = " ".join(f"word{i}" for i in range(40))
    page = f'<body><p>Top</p>{opening}<p>{text}</p><div class="sidebar"><p>Other pages</p></div><p>{text}</p>{closing}<div id="comments"><p>{"I disagree " * 90}</p></div></body>'
    assert main_text(page, {}).removeprefix("Top\n") == f"{text}\n{text}"


def test_part_of_an_article_in_a_widget_container():
    page = '<article><p>one two three four</p><div class="elementor-widget-container"><p>five six</p></div></article><div class="related"><article>Teaser of another text</article></div>'
    assert main_text(page, {}) == "one two three four\nfive six"


def test_parts_of_an_article_with_furniture_names_stay():
    """Made-up article whose own sections carry names of page furniture, as generated heading ids do."""
    page = """<nav><a href="/">Home</a></nav><article><div class="article-header"><h1>Sharing</h1></div><p>Some words to begin with.</p>
    <h2 id="related-work">Related work</h2><section id="related-work-1"><p>Others have <a href="x">written</a> about this before.</p></section>
    <section id="ad-hoc-networks"><h2 id="comments">Comments on the proof</h2><p>It holds.</p></section>
    <table class="share-price"><tr><td>Price</td><td>12</td></tr></table>
    <div class="related"><a href="1">Another article</a> <a href="2">A third one</a></div><div class="ad">Buy this now, it is cheap</div>
    <div class="newsletter-signup"><h3>Get our mails</h3></div><section id="comments"><p>I disagree with all of it</p></section></article><footer>us</footer>"""
    want = "Sharing\nSome words to begin with.\nRelated work\nOthers have written about this before.\nComments on the proof\nIt holds.\nPrice\n12"
    assert main_text(page, {}) == want


def test_top_products_match_brute_force(spark):
    x = np.floor(64 * np.random.default_rng(0).normal(size=(600, 8)))
    x[5:100] = x[4]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(None, [1.0]), (620, None), (640, [float("nan")]), (660, [None]), rows[0]]
    got = top_products(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>"), "vec_id % 20 = 0", 7).collect()
    want = []
    for q in range(0, 600, 20):
        scores = x @ x[q]
        best = sorted((j for j in range(600) if j != q), key=lambda j: (-scores[j], j))[:7]
        want += [(q, k + 1, j, int(scores[j])) for k, j in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    assert top_products(spark.createDataFrame([], "vec_id long, vector array<double>"), "vec_id % 20 = 0").count() == 0


def test_pipeline_stages_keep_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    packed = corpus_pipeline.run(spark, small_dir)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and ids <= {r.doc_id for r in docs.select("doc_id").collect()}
