"""Main text of web pages by the maximum-scoring subsequence of words and tags.

A page is a sequence of blocks, the text between two block-level tags. Words add to a
block's score and tags take from it, each by a weight learned from labelled pages; the
contiguous run of blocks with the greatest sum, found in one linear scan, is the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackreel.llm.texts import bounded_sample, with_text_results

#: Elements whose content is never text of the page.
SILENT = (
    "script|style|title|template|noscript|svg|iframe|object|canvas|select|textarea|button|datalist|annotation(?:-xml)?"
)

#: The inside of a tag after its name; a quoted value may hold ">".
ATTRIBUTES = r"""(?:[^>=]++|=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|=)*+"""

#: Comments, silent elements with their content, other declarations, then single tags. What
#: the page leaves open ends with the page.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{SILENT})\b{ATTRIBUTES}(?:(?<=/)>|>.*?(?:</(?P=silent)\s*>|\Z)|\Z)"
    rf"|<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>{ATTRIBUTES})(?:>|\Z)",
    re.S | re.I,
)

#: Tags that end a block; all others, formulas and unknown ones too, stand within a line of text.
BLOCK = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)

#: Tags of running text. They cost nothing where no labelled page shows otherwise.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre br b strong i em code sub sup math".split())

#: Block tags without content.
VOID = frozenset("br hr".split())

#: Elements that a start tag ends if their own end tag was left out; every other block ends a paragraph.
ENDED_BY = {
    "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"),
    "tr": ("p", "td", "th", "tr"), "td": ("p", "td", "th"), "th": ("p", "td", "th"),
}

#: Elements that hold no article text wherever they stand.
OUTSIDE = frozenset("nav header footer aside menu dialog".split())

#: Elements that are never judged by their names: whole pages, articles, and headings, whose ids repeat their text.
UNNAMED = frozenset("html body main h1 h2 h3 h4 h5 h6".split())

#: Words in class, id and role that name parts outside an article.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promoted recommended related replies search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe teaser toolbar widget".split()
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """Text between two block-level tags, and where it stands."""

    text: str
    tags: tuple[str, ...]  # tags passed since the block before, and those within the text
    outside: bool  # within an element that never holds article text
    inside: bool  # within an element that names itself the article


@dataclass
class Element:
    """A block-level element that is open or was."""

    name: str
    parent: Element | None
    article: bool  # it calls itself the article
    within: bool  # it or an element around it does
    named: str  # "" or how it is named like a part outside an article: "whole", "partly" or "always"
    words: int = 0
    holds_article: bool = False

    def around(self) -> Iterator[Element]:
        """The element and all that it stands in."""
        at = self
        while at:
            yield at
            at = at.parent

    def outside(self, words: int) -> bool:
        """Whether it holds no article text, on a page of so many words.

        Names are evidence, not proof: an element around an article is none of the parts that
        its name mentions. Nor is one whose name only contains such a word ("sidebar-left") if
        it holds most of the page.
        """
        if self.named == "partly":
            return not self.holds_article and 2 * self.words <= words
        return self.named == "always" or self.named == "whole" and not self.holds_article


def _named(name: str, rest: str, within: bool) -> str:
    if name in OUTSIDE:
        return "always"
    if name in UNNAMED:
        return ""
    found = "partly" if name == "form" else ""
    for m in NAMED.finditer(rest):
        for value in (m[2] or m[3] or m[4] or "").lower().split():
            if value in OUTSIDE_WORDS:
                return "whole"
            parts = re.split(r"[^a-z]+", value)
            if parts[0] in ("no", "has", "with", "without") or within and m[1].lower() == "id":
                continue  # ids within an article repeat its headings
            if not OUTSIDE_WORDS.isdisjoint(parts):
                found = "partly"
    return found


def blocks(page: str) -> list[Block]:
    """The page's blocks in order. Character references are decoded and white space runs become one space."""
    found: list[tuple[str, tuple[str, ...], Element]] = []
    top = Element("", None, False, False, "")
    parts: list[str] = []
    tags: list[str] = []

    def end_block() -> None:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            found.append((text, tuple(tags), top))
            tags.clear()
            words = text.count(" ") + 1
            for element in top.around():
                element.words += words

    at = 0
    for m in MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name not in BLOCK:
            tags.append(name)
            continue
        end_block()
        tags.append(m["close"] + name)
        if m["close"]:
            closed = next((e for e in top.around() if e.name == name), None)
            if closed and closed.parent:
                if closed.named:  # what stood in a menu or form says nothing about the next block
                    tags.clear()
                top = closed.parent
        elif name not in VOID:
            while top.name in ENDED_BY.get(name, ("p",)):
                top = top.parent
            named = _named(name, m["rest"], top.within)
            article = name in ("article", "main") and not named
            top = Element(name, top, article, top.within or article, named)
            if article:
                for element in top.parent.around():
                    element.holds_article = True
    parts.append(page[at:])
    end_block()

    words = sum(text.count(" ") + 1 for text, _, e in found if all(x.named != "always" for x in e.around()))
    made, outside = [], {}
    for text, passed, element in found:
        if id(element) not in outside:
            outside[id(element)] = any(e.outside(words) for e in element.around())
        made.append(Block(text, passed, outside[id(element)], element.within))
    return made


@dataclass
class Weights:
    """What each tag takes, in words; a word adds one."""

    tags: dict[str, float]
    other_tag: float = 3.0

    def cost(self, tags: tuple[str, ...]) -> float:
        return sum(self.tags.get(t, 0.0 if t.lstrip("/") in PROSE else self.other_tag) for t in tags)


def learn_weights(pages: Iterable[list[Block]]) -> Weights:
    """Weights from pages that label themselves: those that mark their article as one.

    A tag between two blocks outside the article costs the logarithm of how much more often
    it stands there than within the article, for each word; tags of articles cost nothing.
    Menus and other parts that never join a run teach nothing. Without labelled pages tags of
    running text are free and all others cost the same.
    """
    inside, outside = Counter(), Counter()
    words_in = words_out = 1
    for page in pages:
        if not any(b.inside for b in page):
            continue
        before = None
        for b in page:
            if b.outside:
                continue
            own = b.inside
            if own:
                words_in += b.text.count(" ") + 1
            else:
                words_out += b.text.count(" ") + 1
            if own == before:  # tags at the article's edge belong to neither side
                (inside if own else outside).update(b.tags)
            before = own
    shift = math.log(words_in / words_out) if outside else 0.0
    return Weights(
        {t: max(0.0, math.log((outside[t] + 1) / (inside[t] + 1)) + shift) for t in inside.keys() | outside.keys()}
    )


def best_run(gains: list[float], costs: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run of items with the greatest positive sum.

    ``costs[i]`` is taken where item i joins the one before it. On ties the longest of the
    first runs wins; without a positive sum the run is empty.
    """
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, (gain, cost) in enumerate(zip(gains, costs, strict=True)):
        if total - cost < 0 or not i:
            total, start = 0.0, i
        else:
            total -= cost
        total += gain
        if total > best or total == best > 0 and found[0] == start:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, weights: Weights) -> str:
    """The article's blocks in page order, joined by one space; empty if the page has none.

    Blocks in menus, headers, footers, sidebars, notices, adverts, forms and comments take
    no part; names of elements are evidence for these, weighed by what the elements hold. On a page that marks its article, words outside the mark count against a run,
    and tags between blocks within it are free, so that short paragraphs are kept.
    """
    own = [b for b in blocks(page) if not b.outside]
    marked = any(b.inside for b in own)
    words = [b.text.count(" ") + 1 for b in own]
    gains = [-n if marked and not b.inside else n for b, n in zip(own, words, strict=True)]
    costs = [0.0 if b.inside else weights.cost(b.tags) for b in own]
    start, end = best_run(gains, costs)
    return " ".join(b.text for b in own[start:end])


def extract_main_text(pages: DataFrame, markup: str = "html", sample_rows: int = 2000) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole markup.

    Tag weights are learned from about ``sample_rows`` pages, chosen by hash. A null
    or empty page has an empty text; repeated pages get the same text; an input column named
    ``text`` is replaced.
    """
    sample = bounded_sample(pages.select(markup), markup, sample_rows).where(F.col(markup).isNotNull())
    shared = learn_weights(blocks(row[0]) for row in sample.toLocalIterator())
    return with_text_results(pages, "text string", lambda: lambda texts: [[main_text(x, shared) for x in texts]], markup)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: its address, main text and the text's code points."""
    return extract_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
