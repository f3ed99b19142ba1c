"""Main text of web pages: the contiguous region with the highest score.

A page is a row of words and tags.  Words score positive and tags negative,
the more so the more a tag marks page furniture, and one linear scan finds the
region with the largest sum.  Tag weights are learned from labelled pages:
those whose own markup names the main region.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 2_000  # labelled pages that the tag weights are learned from
STRENGTH = 10.0  # how many words one unit of log odds outweighs
PLAIN = -0.1  # weight of tags that are at home in main text, and of unknown ones

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|svg|iframe|select)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
REGION = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements of page furniture, and names in class, id or role that start or end with a word for it.  Names such as
# "has-sidebar" or "text-widget-container" belong to wrappers of the main text.
FURNITURE = {"nav", "footer", "aside", "button", "menu", "dialog"}
FURNITURE_WORD = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|comments?|replies|disqus|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|recommend\w*"
)
FURNITURE_NAME = re.compile(rf"(?:^|\s)(?:(?:{FURNITURE_WORD}|widget)(?:$|[\s_-])|(?!(?:has|with|without|no)[_-])\S*[_-](?:{FURNITURE_WORD})(?:$|\s))", re.I)
# Adverts, notices and comments, which are no part of an article.  Other names may belong to its own sections, such as
# "related-work" or "share-price": within an article they count only together with links or a tag weight.
FOREIGN_NAME = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsor(?:ed|s)?|promo(?:tion)?|comments?|replies|disqus|cookies?|consent|newsletter|subscribe|popup|modal)"
    r"(?:[_-](?:area|banner|bar|block|box|container|form|list|notice|section|signup|slot|thread|unit|wrapper))?(?:$|\s)",
    re.I,
)
TEXT_ELEMENTS = {"h1", "h2", "h3", "h4", "h5", "h6", "table", "caption", "thead", "tbody", "tfoot", "tr", "th", "td", "pre", "figure", "figcaption", "blockquote", "dl", "dt", "dd"}
LINKED = 0.5  # share of linked words from which a doubtful part of an article is a list of links
FOREIGN_WEIGHT = -5.0  # weight of tags that hardly occur in main text
COMMENTS = re.compile(r"comment|replies|disqus", re.I)
DOUBT = 0.5  # what a word counts for within a form or an element with a furniture name, against the text outside
COMMENT_DOUBT = 0.02  # the same for comments, which are often longer than the text
Marks = tuple[str, ...]  # furniture around a token: labels of forms and named elements, "" for furniture elements
Token = tuple[str, str, Marks, Marks]  # tag label or "", text, furniture around the nearest article or main element, and furniture within that


def tokens(html: str) -> Iterator[Token]:
    """Tags and texts of a page in order, with the furniture that they stand in."""
    stack: list[tuple[str, str, Marks, Marks]] = []
    at, outer, inner, region = 0, (), (), 0
    for found in TOKEN.finditer(html):
        if found.start() > at:
            yield "", html[at : found.start()], outer, inner
        at, name = found.end(), (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            if any(n == name for n, *_ in stack):
                while True:
                    last, label, outer, inner = stack.pop()
                    region -= last in REGION
                    if last == name:
                        break
                yield f"/{label}", "", outer, inner
            continue
        marks = " ".join(next(filter(None, m), "") for m in ATTRIBUTE.findall(found["rest"])) if found["rest"] else ""
        label = f"{name}.{marks}" if marks else name
        yield label, "", outer, inner
        if name not in VOID and not found["rest"].endswith("/"):
            stack.append((name, label, outer, inner))
            region += name in REGION
            if name in FURNITURE or name == "header" and not region:
                mark: Marks = ("",)
            else:
                mark = (label,) if name == "form" or name not in REGION | TEXT_ELEMENTS | {"html", "body"} and marks and FURNITURE_NAME.search(marks) else ()
            outer, inner = (outer + inner, ()) if name in REGION else (outer, inner + mark)
    if at < len(html):
        yield "", html[at:], outer, inner


def _tag_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for html in batch["html"].to_pylist():
            depth = 0
            for tag, _, _, inner in tokens(html):
                name = tag.lstrip("/").split(".")[0]
                if name in REGION:
                    depth += -1 if tag[0] == "/" else 1
                elif tag and not inner:
                    counts[depth > 0][tag] += 1
        tags = sorted({*counts[True], *counts[False]})
        yield pa.RecordBatch.from_pydict({"tag": pa.array(tags, pa.string()), "inner": pa.array([counts[True][t] for t in tags], pa.int64()), "outer": pa.array([counts[False][t] for t in tags], pa.int64())})


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weight of each tag from the pages whose markup names the main region: below zero, far below for furniture."""
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id", "html")
    labelled = labelled.select("html", F.xxhash64("page_id").alias("order"))
    last = labelled.select("order").orderBy("order").limit(SAMPLE).agg(F.max("order")).first()[0]
    sample = labelled.where(F.col("order") <= F.lit(last).cast("long")).select("html")
    counts = sample.mapInArrow(_tag_counts, "tag string, inner long, outer long").groupBy("tag").agg(F.sum("inner").alias("inner"), F.sum("outer").alias("outer"))
    common = counts.where("inner + outer >= 5").orderBy(F.desc(F.col("inner") + F.col("outer")), "tag").limit(5_000)
    return {r.tag: min(PLAIN, STRENGTH * log((r.inner + 1) / (r.outer + 1))) for r in common.collect()}


def _best(scores: list[float], marks: list[Marks]) -> tuple[float, int, int]:
    """Highest sum of a contiguous region without its furniture, and the region."""
    best, total, begin, region = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        if not marks[i]:
            total += score
        if total > best:
            best, region = total, (begin, i + 1)
    return best, *region


def _own_parts(row: list[Token], weights: dict[str, float]) -> set[str]:
    """Labels with a furniture name that belong to an article: neither foreign to it by name or weight, nor mostly links."""
    words, linked, depth = Counter(), Counter(), 0
    for tag, text, _, inner in row:
        if tag.lstrip("/").split(".")[0] == "a":
            depth = max(0, depth + (-1 if tag[0] == "/" else 1))
        elif not tag and inner:
            n = len(unescape(text).split())
            for label in {*inner} - {""}:
                words[label] += n
                linked[label] += n if depth else 0
    foreign = lambda label: FOREIGN_NAME.search(label.partition(".")[2]) or weights.get(label, PLAIN) <= FOREIGN_WEIGHT
    return {label for label, n in words.items() if label.split(".")[0] != "form" and linked[label] < LINKED * n and not foreign(label)}


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Text of the best region, one line per block.

    Forms and elements with a furniture name are left out only while the text
    outside outweighs theirs: some wrap the whole page.  Where an article or
    main element stands free of furniture, that holds only within it, and there
    a name alone is no reason to leave out a part, unless it says advert, notice or comments.
    """
    row = list(tokens(html or ""))
    named = any(not outer and not inner and tag.split(".")[0] in REGION for tag, _, outer, inner in row)
    marks, depth, own = [], 0, _own_parts(row, weights) if named else set()
    for tag, _, outer, inner in row:
        if tag.lstrip("/").split(".")[0] in REGION:
            depth += -1 if tag[0] == "/" else 1
        if depth and own:
            inner = tuple(label for label in inner if label not in own)
        marks.append(("",) if named and (outer or inner and not depth) else inner)
    scores = [weights.get(tag, PLAIN) if tag else len(unescape(text).split()) for tag, text, *_ in row]
    while True:
        best, begin, end = _best(scores, marks)
        held: Counter[Marks] = Counter()
        for (tag, *_), score, around in zip(row, scores, marks, strict=True):
            if around and not tag and "" not in around:
                held[around] += score
        doubted = {m: n * prod(COMMENT_DOUBT if COMMENTS.search(x) else DOUBT for x in m) for m, n in held.items()}
        wrapper = max(doubted, key=doubted.get, default=())
        if not wrapper or doubted[wrapper] <= best:
            break
        marks = [tuple(x for x in m if x not in wrapper) if m else m for m in marks]
    lines, block = [], []
    for (tag, text, *_), around in [*zip(row[begin:end], marks[begin:end], strict=True), (("p", ""), ())]:
        if tag:
            name = tag.lstrip("/").split(".")[0]
            if name == "br":
                block.append(" ")
            elif name not in INLINE:
                lines.append(" ".join(unescape("".join(block)).split()))
                block = []
        elif not around:
            block.append(text)
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every page of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments
    are left out even where they stand within the region, unless a form or an
    element with such a name wraps the main text itself.  Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by one line break.  Missing or empty pages and pages
    without words give an empty text; repeated rows are extracted each.
    Without any page that names its main region, all tags weigh the same.

    Tag weights are learned from the ``SAMPLE`` (2,000) pages with the smallest hash
    of their id among those that name it, for the 5,000 most common tags.
    """
    weights = learn_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), weights) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
