"""Main text of web pages: the best-scoring stretch of words and tags.

Words score positive and tags negative, by how often their like lies inside the article
on labelled pages.  One pass over a page finds the stretch with the highest sum, and the
words of that stretch that count for something are its text.  Pages whose author marks the
text with an ``article`` or ``main`` element serve as labels.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Values are quoted after an equals sign only.  What is never closed reaches to the end of the
#: page, as in browsers, so no part of a page is read twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|svg|iframe|textarea|select)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)
    | [^<]+ | <""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements inside a line of text; all others begin a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark meter output progress q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements of a form that are no text, whatever is around them.
CONTROLS = frozenset("button fieldset label legend meter output progress".split())
#: Elements that hold a part of a page.
PARTS = CONTROLS | frozenset("article aside body dialog div footer form head header main menu nav section ul ol table".split())
#: Blocks that are a part of their own only if their names say that they are no text.
NAMED_PARTS = frozenset("address blockquote center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li p pre td th tr".split())
#: A block that has no end tag ends where the next of these begins; a paragraph, at any block.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
FURNITURE = CONTROLS | frozenset("aside dialog footer form head menu nav".split())
#: Words in the class, id or role of a part that isn't the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disclaimer disqus "
    "footer form login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
#: Furniture that a layout is named after, as in ``sidebar-right``: the article may lie inside.
LAYOUT_NAMES = frozenset("banner breadcrumb breadcrumbs menu nav navbar navigation sidebar toolbar".split())
#: Names that an ``article`` may have for where it was found or what it offers.
OFFERING_NAMES = frozenset("footer form login newsletter notice search share sharing signup social subscribe".split())
#: A name with one of these, such as ``has-sidebar``, tells what a part has and not what it is.
HAVING = frozenset("has no with without".split())


@dataclass
class PageWeights:
    """For each kind of word and tag how many lie inside and outside the article on labelled pages."""

    inside: Counter = field(default_factory=Counter)
    outside: Counter = field(default_factory=Counter)

    def share(self, kind: str, prior: float) -> float:
        """How much of a kind lies inside; ``prior`` counts like two labelled cases."""
        inside, outside = self.inside[kind], self.outside[kind]
        return (inside + 2 * prior) / (inside + outside + 2)


def _part(name: str, attributes: str, around: tuple[str, str, bool]) -> tuple[str, str, bool]:
    """What a part of a page is called, what it seems to be, and if that holds for an article inside.

    It seems ``text``, ``furniture``, ``inset`` (furniture inside the text) or ``open``.
    """
    given = [{*re.split(r"[^a-z]+", n)} - {""} for m in _NAMES.finditer(attributes) for n in m[1].lower().split()]
    label = name + "".join(f".{n}" for n in sorted(set().union(*given)))
    given = [n for n in given if not n & HAVING]
    # ``post-comments`` is no article, but a part called both ``post`` and ``sidebar`` is.
    content = any(n & CONTENT_NAMES and not n & FURNITURE_NAMES for n in given)
    named = [] if content else [n for n in given if n & FURNITURE_NAMES]
    if name == "article":
        named = [n for n in named if n & FURNITURE_NAMES - OFFERING_NAMES]
    # Articles in ``comments`` or a ``sidebar`` are others than the page's own; a form may hold the whole page.
    firm = name in FURNITURE and name != "form"
    firm = firm or any(n <= FURNITURE_NAMES or n & FURNITURE_NAMES - LAYOUT_NAMES for n in named if name != "form")
    if name == "body":
        return name, "open", False
    if around[2]:
        return label, around[1], True
    if name == "main" or name == "article" and not firm:
        return label, "text", False
    if around[1] in ("furniture", "inset"):
        return label, around[1], firm
    if name in FURNITURE or named:
        return label, "inset" if around[1] == "text" else "furniture", firm
    if around[1] == "text":
        return label, "text", False
    return (label, "furniture", True) if name == "header" else (label, "text" if content else "open", False)


def page_tokens(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """Words and tags of a page: the kind, what its part seems to be, the text, and if a block begins."""
    parts: list[tuple[str, str, str, bool]] = [("", "body", "open", False)]
    # How many parts of each name are open, so that a stray end tag costs no search.
    within = Counter()
    for m in _TOKEN.finditer(page):
        name = m["name"]
        if name is None:
            if m[0][0] != "<" or m[0] == "<":
                yield f"word {parts[-1][1]}", parts[-1][2], m[0], False
            continue
        name = name.lower()
        if name == "br":
            yield "tag br", parts[-1][2], " ", False
            continue
        last = parts[-1][0]
        if not m["end"] and (last == "p" and name not in INLINE or name in ENDS.get(last, ())):
            within[parts.pop()[0]] -= 1
        seems = parts[-1][2]
        if not m["end"] and (name in PARTS or name in NAMED_PARTS and m["attributes"]):
            part = _part(name, m["attributes"], parts[-1][1:])
            if name in PARTS or part[1] != seems and part[1] in ("furniture", "inset"):
                parts.append((name, *part))
                within[name] += 1
                seems = part[1]
        elif m["end"] and within[name]:
            closed = ""
            while closed != name:
                closed = parts.pop()[0]
                within[closed] -= 1
        yield f"tag {name} {seems}", seems, "", name not in INLINE


def count_kinds(page: str) -> PageWeights | None:
    """Count what lies inside and outside the marked article of a page; None without one."""
    counts, marked = PageWeights(), False
    for kind, seems, text, _ in page_tokens(page):
        marked = marked or seems == "text"
        inside = seems == "text" or seems == "inset" and kind.startswith("tag")
        where = counts.inside if inside else counts.outside
        # White space between tags has no words, so it says nothing about where words lie.
        if count := len(html.unescape(text).split()) if kind.startswith("word") else 1:
            where[kind] += count
    return counts if marked else None


#: Share of words and of tags that lie inside the article, before any page is seen.
_PRIOR = {
    "word": {"text": 0.95, "open": 0.7, "furniture": 0.02, "inset": 0.02},
    "tag ": {"text": 0.98, "open": 0.7, "furniture": 0.02, "inset": 0.98},
}


def main_text(page: str, weights: PageWeights) -> str:
    """The text of the best stretch: white space made single, one line for each block.

    Words count by how far their kind lies inside the article more often than not, and
    tags against the stretch by how often their kind lies outside.  Of equally good
    stretches the first and shortest is taken.
    """
    blocks: list[list[str]] = [[]]
    best = total = 0.0
    start = 0
    taken = (0, 0)
    known: dict[tuple[str, str], float] = {}
    for kind, seems, text, begins in page_tokens(page):
        share = known.get((kind, seems))
        if share is None:
            share = known[kind, seems] = weights.share(kind, _PRIOR[kind[:4]][seems])
        if begins and blocks[-1]:
            blocks.append([])
        if kind.startswith("word"):
            value = max(0.0, 2 * share - 1) * len(text.split())
            if value or share > 0.5:
                blocks[-1].append(text)
        else:
            value = share - 1
            if text:
                blocks[-1].append(text)
        if total <= 0 and value > 0:
            total, start = 0.0, len(blocks) - 1
        total += value
        if total > best:
            best, taken = total, (start, len(blocks))
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks[taken[0] : taken[1]])
    return "\n".join(line for line in lines if line)


def fit_pages(pages: DataFrame, html_col: str = "html", max_pages: int = 2_000) -> PageWeights:
    """Learn the weights from about ``max_pages`` pages, by hash, of those that mark their article."""
    rows = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).alias("html"))
    share = min(1.0, max_pages / max(rows.count(), 1))
    rows = rows.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for pdf in batches:
            for page in pdf["html"]:
                if (found := count_kinds(page)) is not None:
                    inside += found.inside
                    outside += found.outside
        kinds = sorted({*inside, *outside})
        if kinds:
            yield pd.DataFrame({"kind": kinds, "inside": [inside[k] for k in kinds], "outside": [outside[k] for k in kinds]})

    found = rows.mapInPandas(count, "kind string, inside long, outside long")
    found = found.groupBy("kind").agg(F.sum("inside"), F.sum("outside")).collect()
    return PageWeights(Counter({r[0]: r[1] for r in found}), Counter({r[0]: r[2] for r in found}))


def main_text_of(spark: SparkSession, weights: PageWeights, page: Column) -> Column:
    """The main text of each page, empty if there is none; a null page counts as empty."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page or "", shared.value) for page in column], dtype=object)

    return extract.asNondeterministic()(page)


def extract_pages(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"), **fit) -> DataFrame:
    """Learn from the pages that mark their article and extract all: ``keep``, then ``text``.

    Equal pages have equal texts.  A null or empty page, and one without words, gives ''.
    """
    weights = fit_pages(pages, html_col, **fit)
    return pages.select(*keep, main_text_of(pages.sparkSession, weights, F.col(html_col)).alias("text"))
