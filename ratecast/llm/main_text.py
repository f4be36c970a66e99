"""Main text of web pages by text-to-tag ratio.

The page is read as a stream of parser events and cut into lines at block
elements.  Each line has a ratio of text to tags; menus and footers, made of
many short links, have a low one, paragraphs a high one.  The ratios are
smoothed with a Gaussian over neighbouring lines of the same section, so that
one long line does not speak for a menu.  The sections that reach a share of
the page's highest smoothed ratio are the main text, short lines included.
Where a page marks no article, paragraphs and headings may each have a section
of their own; sections beside, around or within the main text then belong to
its cluster unless they are mostly links.  Text in elements that never hold it
(scripts, forms, navigation, adverts, comments of readers) counts as tags
without text.  Names and forms say little where they surround most of a page:
where no article is seen, an element that would hide more than half of the text
is read like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td
tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = {"article", "body", "div", "main", "section", "td"}
NEVER_TEXT = set("""aside button datalist dialog footer form head iframe menu nav noscript object script select style svg
template textarea title""".split())
#: What can stand in a head; its end tag may be left out, so anything else ends it.
HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Words in a class, id or role that mark what surrounds an article.
AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|"
                    r"modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|"
                    r"social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Elements that are text themselves: only a whole name marks them, not a part of one such as "market-share".
TEXT = set("h1 h2 h3 h4 h5 h6 p".split())
SPACE = re.compile(r"\s+")


class Lines(HTMLParser):
    """Lines of a page: text, tags, and section; and for each section the one around it and its characters in links."""

    def __init__(self, shown: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.shown = shown                               # elements, by number, whose name or form hides nothing
        self.elements = 0
        self.hiding = 0                                  # element whose name or form hides the text here, or 0
        self.hidden: Counter[int] = Counter()            # characters that each of these hides
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []      # tag, surrounds the article, section
        self.parts: list[str] = []
        self.tags = 0
        self.around = [0]                                # section around each section
        self.marked: set[int] = set()                    # sections that are an article or main
        self.headed: set[int] = set()                    # sections with the heading of the page
        self.linked = [0]
        self.in_link = False

    def state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text or self.tags:
            self.lines.append((text, self.tags, self.state()[1]))
        self.parts, self.tags = [], 0

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def end_head(self) -> None:
        self.end_line()
        while self.open.pop()[0] != "head":
            pass

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.in_head() and tag not in HEAD or tag == "body" and any(t == "head" for t, _, _ in self.open):
            self.end_head()
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "a":
            self.in_link = any(k == "href" for k, _ in attrs)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS and self.open and self.open[-1][0] == "p":
            self.open.pop()
        around, section = self.state()
        inside = any(t in ("article", "main") for t, _, _ in self.open)
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.elements += 1
        never = tag in NEVER_TEXT and tag != "form" or tag == "header" and not inside
        if tag in TEXT:
            marked = any(AROUND.fullmatch(name) for name in named.split())
        else:
            marked = tag == "form" or tag not in ("html", "body", "article", "main") and bool(AROUND.search(named))
        if not around:
            self.hiding = self.elements if marked and not never and self.elements not in self.shown else 0
            around = never or self.hiding > 0
        if tag in SECTIONS and not inside:
            self.around.append(section)
            self.linked.append(0)
            section = len(self.around) - 1
            if tag in ("article", "main"):
                self.marked.add(section)
        if tag == "h1":
            self.headed.add(section)
        # Inline elements are often left open; only those that hide their text are followed.
        if tag in BLOCKS or around and not self.state()[0] or self.in_head():
            self.open.append((tag, around, section))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "a":
            self.in_link = False
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.end_head()
        if self.state()[0]:
            if self.hiding:
                self.hidden[self.hiding] += len(SPACE.sub("", data))
        else:
            self.parts.append(data)
            if self.in_link:
                self.linked[self.state()[1]] += len(SPACE.sub("", data))


def with_neighbours(page: Lines, chosen: set[int]) -> set[int]:
    """The chosen sections and, where none is a marked article, those beside, around and within them and the page's heading.

    Sections that are mostly links are left out.
    """
    size, inner = Counter(), Counter(page.around[1:])
    for text, _, section in page.lines:
        size[section] += len(SPACE.sub("", text))
    if chosen & page.marked:
        # A page can have several articles, short ones among them.
        return chosen | {s for s in page.marked if 2 * page.linked[s] <= size[s]}

    def parent(section: int) -> int:
        """Section around this one, past wrappers that hold nothing else."""
        outer = page.around[section]
        while outer and not size[outer] and inner[outer] == 1:
            outer = page.around[outer]
        return outer

    holders = {parent(s) for s in chosen}
    near = {s for s in size if size[s] and (s in holders | page.headed or parent(s) in holders | chosen)}
    return chosen | {s for s in near if s not in page.marked and 2 * page.linked[s] <= size[s]}


def read_page(html: str) -> Lines:
    """The page's lines; elements that would hide most of its text by their name, or as a form, are shown."""
    shown: frozenset[int] = frozenset()
    while True:
        page = Lines(shown)
        page.feed(html)
        page.close()
        page.end_line()
        visible = sum(len(SPACE.sub("", text)) for text, _, _ in page.lines)
        most = max(page.hidden, key=page.hidden.get, default=0)
        article = any(text and section in page.marked for text, _, section in page.lines)
        if article or 2 * page.hidden[most] <= visible + page.hidden.total():
            return page
        shown |= {most}


def main_text(html: str | None, spread: float = 2.0, share: float = 0.2) -> str:
    """Blocks of the main text, one a line; empty for a page without any.

    ``spread`` is the standard deviation of the smoothing in lines, ``share``
    the part of the page's highest smoothed ratio that a section must reach to
    be main text by itself.
    """
    parser = read_page(html or "")
    if not any(text for text, _, _ in parser.lines):
        return ""
    reach = int(3 * spread)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    sections: dict[int, list[float]] = {}
    for text, tags, section in parser.lines:
        sections.setdefault(section, []).append(len(text) / max(1, tags))
    best = {}
    for section, ratio in sections.items():
        weight = np.convolve(np.ones(len(ratio)), bell)[reach:reach + len(ratio)]
        best[section] = (np.convolve(ratio, bell)[reach:reach + len(ratio)] / weight).max()
    enough = share * max(best.values())
    chosen = with_neighbours(parser, {section for section, ratio in best.items() if ratio >= enough})
    return "\n".join(text for text, _, section in parser.lines if text and section in chosen)


def page_text(html: Column) -> Column:
    """Main text of each page; null pages have an empty one."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(html)
