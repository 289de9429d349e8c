"""Main text of web pages by tag-path ratios.

Text nodes of an article share few tag paths (such as html/body/article/p) and carry long text with
punctuation, while menus and lists have many short nodes per path. For each page the characters and
punctuation marks per node are averaged by path, smoothed over neighbouring paths, multiplied, and cut at a
fraction of their standard deviation. The article is every <article> or <main> that holds text of the
remaining paths or, on pages without them, the innermost element that holds all such text and all
titles and paragraphs. All of its blocks are returned, short ones too, except for elements that mark themselves as
something else: menus, footers, sidebars, notices, adverts, forms, scripts and reader comments. Headings are never
judged by their names, and a form around the article is no form to fill in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
#: A new one of these ends an open one of the same row, unless an element of the list behind it lies between.
IMPLIED_END = {
    "li": ("ul", "ol", "menu"),
    "dt": ("dl",),
    "dd": ("dl",),
    "tr": ("table",),
    "td": ("table", "tr"),
    "th": ("table", "tr"),
    "option": ("select",),
}
DROPPED = frozenset(
    """aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style
    svg template textarea title video""".split()
)
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog menu navigation search".split())
#: Names that mark an element's class or id as something other than the article.
MARKS = (
    "ad|ads|adsbygoogle|advert|advertisement|adverts|banner|breadcrumb|breadcrumbs|comment|commentform|commentlist|comments|consent|cookie|cookies|discussion|"
    "disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|promotion|related|replies|"
    "responses|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget"
)
MARKED = re.compile(rf"(?:^|\s)(?!(?:has|no|with|without)[-_])(?:(?:{MARKS})(?:[-_]\S*)?|\S*[-_](?:{MARKS}))(?=\s|$)", re.I)
#: An article names its topics too, so only the beginning of its names counts; an anchor's name must match as a whole.
MARKED_ARTICLE = re.compile(rf"(?:^|\s)(?:{MARKS})(?:[-_]\S*)?(?=\s|$)", re.I)
MARKED_ANCHOR = re.compile(rf"\s*(?:{MARKS})\s*", re.I)
NEVER_MARKED = frozenset("html body main h1 h2 h3 h4 h5 h6".split())
#: Where a joined name such as siteFooter has its next word.
NEXT_WORD = re.compile(r"(?<=[a-z])(?=[A-Z])")
PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？、]")
#: Paths below this fraction of the standard deviation of all path scores are no content.
THRESHOLD = 0.8
#: Titles and paragraphs belong to the article even if a long text beside them outweighs their paths.
PROSE = ("h1", "h2", "p")


def marked(tag: str, classes: str, name: str, in_article: bool) -> bool:
    """Do an element's class and id say that it is something other than the article?"""
    if tag in NEVER_MARKED:
        return False
    if tag == "section" and in_article and not classes:
        return MARKED_ANCHOR.fullmatch(name) is not None
    pattern = MARKED_ARTICLE if tag == "article" else MARKED
    return pattern.search(NEXT_WORD.sub("-", f"{classes} {name}")) is not None


class Page(HTMLParser):
    """Collects the text blocks of a page as (element, text), and for each block element its tag, parent and tag path.

    Element 0 stands for the page. Parents have smaller numbers than what they hold.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, innermost block element, dropped with all it holds
        self.blocks: list[tuple[int, str]] = []
        self.tags, self.parents, self.paths = [""], [0], [0]
        self.path_numbers: dict[tuple[int, str], int] = {}
        self.articles = 0  # open <article> and <main> elements
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((self.open[-1][1] if self.open else 0, text))

    def close_from(self, at: int) -> None:
        if any(tag in BLOCKS for tag, _, _ in self.open[at:]):
            self.end_block()
        self.articles -= sum(tag in ("article", "main") for tag, _, _ in self.open[at:])
        del self.open[at:]

    def close_open(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                self.close_from(at)
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.close_open(("p",), ("td", "th", "li", "div", "article", "section", "button"))
            if tag in IMPLIED_END:
                same = ("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,)
                self.close_open(same, IMPLIED_END[tag])
            self.end_block()
        if tag in VOID:
            return
        given = dict(attrs)
        dropped = (
            bool(self.open and self.open[-1][2])
            or tag in DROPPED
            or (tag == "header" and not self.articles)
            or (given.get("role") or "").lower() in DROPPED_ROLES
            or "hidden" in given
            or marked(tag, given.get("class") or "", given.get("id") or "", self.articles > 0)
        )
        element = self.open[-1][1] if self.open else 0
        if tag in BLOCKS:
            path = self.path_numbers.setdefault((self.paths[element], tag), len(self.path_numbers) + 1)
            self.tags.append(tag)
            self.parents.append(element)
            self.paths.append(path)
            element = len(self.tags) - 1
        self.articles += tag in ("article", "main")
        self.open.append((tag, element, dropped))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_from(at)
                return
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                return  # an inline end tag does not close the blocks inside

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def content_paths(blocks: list[tuple[int, str]]) -> set[int]:
    """The tag paths of ``blocks`` (path, text) whose nodes are long and punctuated enough to be content."""
    totals: dict[int, list[int]] = {}
    for path, text in blocks:
        entry = totals.setdefault(path, [0, 0, 0])
        entry[0] += 1
        entry[1] += len(text)
        entry[2] += len(PUNCTUATION.findall(text))
    nodes, chars, marks = np.array(list(totals.values()), float).T

    def smooth(ratios: np.ndarray) -> np.ndarray:
        kernel = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
        return np.convolve(ratios, kernel / kernel.sum(), "full")[2:-2]

    score = smooth(chars / nodes) * smooth((marks + 1) / nodes)
    return {path for path, s in zip(totals, score) if s >= min(THRESHOLD * score.std(), score.max())}


def without_forms(page: Page) -> list[tuple[int, str]]:
    """The blocks outside forms to fill in. A form with a title or an article, or most of the text, is the page's frame."""
    size, framing = [0] * len(page.tags), [tag in ("article", "main", "h1") for tag in page.tags]
    for element, text in page.blocks:
        size[element] += len(text)
    for element in range(len(page.tags) - 1, 0, -1):
        size[page.parents[element]] += size[element]
        framing[page.parents[element]] |= framing[element]
    dropped = [False] * len(page.tags)
    for element in range(1, len(page.tags)):
        to_fill_in = page.tags[element] == "form" and not framing[element] and 2 * size[element] <= size[0]
        dropped[element] = dropped[page.parents[element]] or to_fill_in
    return [(element, text) for element, text in page.blocks if not dropped[element]]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; '' if there is none."""
    page = Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = without_forms(page)
    if not blocks:
        return ""
    paths = content_paths([(page.paths[element], text) for element, text in blocks])
    holds = [0] * len(page.tags)  # blocks with content in each element
    for element, _ in blocks:
        holds[element] += page.paths[element] in paths
    in_prose = [0] * len(page.tags)  # the same with titles and paragraphs
    for element, _ in blocks:
        in_prose[element] += (page.paths[element] in paths) + (page.tags[element] in PROSE)
    for element in range(len(page.tags) - 1, 0, -1):
        holds[page.parents[element]] += holds[element]
        in_prose[page.parents[element]] += in_prose[element]
    kept = [tag in ("article", "main") and n > 0 for tag, n in zip(page.tags, holds)]
    if not any(kept):  # the innermost element, other than a paragraph, that holds all content
        frames = ("", "body", "div", "section", "td")
        kept[max(e for e, n in enumerate(in_prose) if n == in_prose[0] and page.tags[e] in frames)] = True
    for element in range(1, len(page.tags)):
        kept[element] |= kept[page.parents[element]]
    return "\n".join(text for element, text in blocks if kept[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every page (page_id, url, html); a NULL html has no text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [main_text(h) for h in b.html]
            yield pd.DataFrame(
                {"page_id": b.page_id.array, "url": b.url.array, "text": texts, "n_chars": [len(t) for t in texts]}
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        run, f"page_id {kind}, url string, text string, n_chars long"
    )
