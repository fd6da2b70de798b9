"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block becomes a line.  Summed over a sliding
window of lines, the length of text outside links surges in the article; links
weigh nothing, so a menu does not surge.  That finds the element that holds the
article, of which every line is kept, however short, except for parts that
their markup declares to be navigation, advertising and the like.  Where no
element sets the article apart, the points of surge and dive do: menus before
the one and notices after the other are left out.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from blotter.llm.batches import with_text_columns
from blotter.llm.text import table

#: Lines summed on each side of a line.
REACH = 1
#: Characters in a window that make a surge; a page with less text surges at its largest window.
SURGE = 80

BLOCKS = set("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table
    tbody td tfoot th thead tr ul""".split())
NO_CONTENT = set("""aside button footer form head iframe menu nav noscript object script select style svg template
    textarea title""".split())
#: Elements that can hold an article; others are parts of one.
HOLDERS = {"", "body", "center", "div", "section", "td"}
#: Elements that a start tag ends if they are open, and those that it does not look beyond.
TABLE = {"table"}
ENDS = {"li": ({"li"}, BLOCKS - {"address", "div", "p"}), "td": ({"td", "th"}, TABLE), "th": ({"td", "th"}, TABLE),
        "dd": ({"dd", "dt"}, BLOCKS - {"address", "div", "p"}), "dt": ({"dd", "dt"}, BLOCKS - {"address", "div", "p"}),
        "tr": ({"tr"}, TABLE), **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, TABLE))}
CELLS = {"table", "td", "th", "caption"}
IN_PARAGRAPH = {"body", "br", "html", "legend", "option"} | set(ENDS) - {"li", "dd", "dt"}
IN_HEAD = set("base link meta noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Words that declare a part not to be content when they make up a whole class, id or role ...
DECLARED = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer header masthead menu nav navbar navigation newsletter
    notice notices pagination popup promo promotion related replies respond share sharing sidebar social sponsor sponsored
    subscribe toolbar widget widgets""".split())
#: ... alone or with these, as in site-header or comments-area; but entry-header and with-sidebar declare nothing.
AROUND = set("""area articles bar block bottom box buttons container form global inner items left links list main media
    outer page panel policy posts primary right secondary section signup site slot stories sub top unit wrap wrapper""".split())
#: Words in the class or id of a header that belongs to an article.
OWN_HEADER = re.compile(r"(?:^|[\s_-])(?:article|entry|post|story)(?:$|[\s_-])", re.IGNORECASE)
#: Lines that close a page, when they are its first or last.
COPYRIGHT = re.compile(r"^\W*(?:©|\(c\)|copyright\b)|\ball rights reserved\W*$", re.IGNORECASE)


def is_declared(names: str) -> bool:
    """Whether any of the names, separated by spaces, says that an element is a menu, an advert or the like."""
    for name in names.lower().split():
        words = {w.rstrip("0123456789") for w in re.split("[_-]+", name)} - {""}
        if words & DECLARED and words <= DECLARED | AROUND:
            return True
    return False


class Element:
    """An element, numbered in the order of the page; ``last`` is the number of the last one inside it."""

    __slots__ = ("tag", "parent", "number", "last", "skipped", "article")

    def __init__(self, tag: str, parent: Element | None, number: int, skipped: bool):
        self.tag, self.parent, self.number, self.last, self.skipped = tag, parent, number, inf, skipped
        self.article = parent and parent.article or (self if tag in ("article", "main") else None)  # the outermost


class Lines(HTMLParser):
    """Lines of a page outside parts that are no content: text, its length outside links, and the element it is in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, Element]] = []
        self.parts: list[str] = []
        self.weight = 0
        self.link = False
        self.count = 0
        self.open = Element("", None, 0, False)
        self.tags: dict[str, int] = {}  # how many of each are open

    def end(self, tags: set[str], stops: set[str]) -> None:
        """End the innermost open element of these kinds, with all that is open inside it."""
        if not any(self.tags.get(t) for t in tags):
            return
        found = self.open
        while found.tag not in tags:
            if found.tag in stops or found.parent is None:
                return
            found = found.parent
        self.leave(found)

    def leave(self, element: Element) -> None:
        while True:
            left, self.open = self.open, self.open.parent
            left.last = self.count
            self.tags[left.tag] -= 1
            if left is element:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag not in IN_HEAD:
            self.end({"head"}, {"noscript", "template"})
        if tag in BLOCKS and tag not in IN_PARAGRAPH:
            self.end({"p"}, CELLS | {"button"})
        if tag in ENDS:
            self.end(*ENDS[tag])
        if tag in ("article", "main"):  # never part of a menu, so that one was left open
            while self.open.skipped:
                self.leave(self.open)
        if tag == "a":
            self.link = True
        if tag in VOID:
            return
        declared = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        skipped = self.open.skipped or tag not in ("body", "html", "article", "main") and bool(
            tag in NO_CONTENT or is_declared(declared)
            or tag == "header" and not self.open.article and not OWN_HEADER.search(declared))
        if skipped or tag in BLOCKS:
            self.count += 1
            self.open = Element(tag, self.open, self.count, skipped)
            self.tags[tag] = self.tags.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag == "a":
            self.link = False
        if tag in ("article", "main", "table", "body", "html"):
            stops = set()
        elif tag in BLOCKS or tag in NO_CONTENT:
            stops = TABLE if tag in CELLS or tag in ENDS and tag[0] == "t" else CELLS
        else:
            stops = BLOCKS
        self.end({tag}, stops)

    def handle_data(self, data: str) -> None:
        if not self.open.skipped:
            self.parts.append(data)
            self.weight += 0 if self.link else len(data.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.weight, self.open))
            self.link = False  # blocks do not continue in a link that was left open
        self.parts, self.weight = [], 0


def window_sums(weights: list[int]) -> list[int]:
    return [sum(weights[max(0, k - REACH):k + REACH + 1]) for k in range(len(weights))]


def holders(lines: list[tuple[str, int, Element]]) -> list[Element]:
    """The elements that hold the article: those marked as such in which text surges, or else the one around all surges."""
    marked: dict[Element, list[int]] = {}
    for _, weight, element in lines:
        if element.article:
            marked.setdefault(element.article, []).append(weight)
    highest = {article: max(window_sums(weights)) for article, weights in marked.items()}
    if most := max(highest.values(), default=0):
        return [article for article, high in highest.items() if high >= min(SURGE, most)]
    sums = window_sums([weight for _, weight, _ in lines])
    if not (most := max(sums, default=0)):
        return []
    surging = [element for (_, weight, element), high in zip(lines, sums) if weight and high >= min(SURGE, most)]
    holder, furthest = surging[0], max(e.number for e in surging)
    first = min(e.number for e in surging)
    while holder.tag not in HOLDERS or not holder.number <= first <= furthest <= holder.last:
        holder = holder.parent
    return [holder]


def between_surge_and_dive(lines: list[tuple[str, int, Element]]) -> list[tuple[str, int, Element]]:
    """The lines without those before the text surges and after it dives: lines of links, and copyright notices.

    Other short lines there are titles and closing words, and stay.
    """
    outside = lambda line: 3 * line[1] < len(line[0]) or COPYRIGHT.search(line[0])
    surge = next((k for k, line in enumerate(lines) if not outside(line)), 0)
    dive = next((k for k in range(len(lines), surge, -1) if not outside(lines[k - 1])), len(lines))
    return lines[surge:dive]


def main_text(html: str) -> str:
    """The page's article, one line per block; empty if the page has no text outside menus and the like."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    found = holders(page.lines)
    marked = {e for e in found if e.article}
    if marked:
        kept = [line for line in page.lines if line[2].article in marked]
    else:
        kept = between_surge_and_dive([line for line in page.lines if any(
            e.number <= line[2].number <= e.last for e in found)])
    return "\n".join(text for text, _, _ in kept)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; all rows and other columns stay.

    Null and empty pages, and pages without an article, give the empty text.
    Whole pages are read whatever their length, and malformed markup is read
    as browsers do: unclosed elements end with what contains them.
    """
    return with_text_columns(pages, html_col, [StructField(text_col, StringType())],
                             lambda pages_: [[main_text(p) for p in pages_]])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return (extract(table(spark, folder, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
