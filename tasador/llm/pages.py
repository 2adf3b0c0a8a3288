"""The main text of web pages, by scoring the containers of their paragraphs.

A paragraph earns points for its length and its commas, fewer the more of it
is links. Its container gets them all, each one further up half as many. The
container with most points leads to the article: the article element around it,
or else the container itself, or the outermost one around it that has a sibling
with much text. Siblings that score well belong to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is never part of an article.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer head header iframe menu nav noscript object "
    "script select style svg template textarea title video".split()
)
#: Words in an element's class, id or role that mark it as something else than the article. So does a form.
#: It belongs to the article all the same if it holds the title or most of the page's text: more than
#: half, or nine tenths if the page has an article element elsewhere.
MARKED = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Marks of what readers wrote, which may well be longer than the article.
REPLIES = frozenset("comment comments disqus replies reply respond".split())
#: Elements that end the block of text before them.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
SPACES = frozenset(("br", "wbr", "img", "input"))
VOID = SPACES | {"hr", "meta", "link", "area", "base", "col", "embed", "source", "track", "param"}
#: An element of the first kind ends when one of the second starts.
CLOSES = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
PARAGRAPHS = frozenset(("p", "pre", "blockquote", "li", "td", "dd", "h1", "h2", "h3", "h4", "h5", "h6"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class Element:
    """A block element, or one that may have to go."""

    __slots__ = ("tag", "parent", "dropped", "marks", "inner", "titled", "article", "size", "points", "worth")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped, self.marks = tag, parent, dropped, marks
        self.inner = 0  # open elements of the same name inside, which are no blocks
        self.titled, self.article = tag in ("h1", "main"), tag in ("article", "main")  # it is or holds such an element
        self.size = 0  # characters outside links
        self.points = self.worth = 0.0  # with falling shares of what is inside, and with all of it


class PageReader(HTMLParser):
    """Collects the blocks of a page as (element, text, characters in links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Element("html", None, False)
        self.elements = [self.at]  # each after the one it is in
        self.blocks: list[tuple[Element, str, int]] = []
        self._text: list[str] = []
        self._links = self._in_links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self.at, text, min(self._links, len(text))))
        self._text, self._links = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_links = 1
        elif tag in SPACES:
            self._text.append(" ")
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        marks = MARKED.intersection(names.lower().replace("-", " ").replace("_", " ").split())
        if tag in VOID and tag != "hr" or tag in ("html", "body"):
            return
        # Within a paragraph, an element that is no block is a part of the sentence, whatever its class.
        if tag not in BLOCKS and tag not in DROPPED and tag != "form" and (not marks or self.at.tag in PARAGRAPHS):
            self.at.inner += tag == self.at.tag
            return
        self.end_block()
        while tag in CLOSES.get(self.at.tag, ()):
            self.at = self.at.parent
        if tag != "hr":
            self.at = Element(tag, self.at, self.at.dropped or tag in DROPPED, marks | {tag} if tag == "form" else marks)
            self.elements.append(self.at)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_links = 0
        if self.at.tag == tag and self.at.inner:
            self.at.inner -= 1
            return
        element = self.at
        while element.parent and element.tag != tag:
            element = element.parent
        if element.parent:
            self.end_block()
            self.at = element.parent

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self._text.append(data)
            self._links += self._in_links * len(data)


def drop_marked(reader: PageReader) -> None:
    """Drop the blocks of marked elements that hold neither the title nor most of the text."""
    for element, text, links in reader.blocks:
        element.size += len(text) - links
    for element in reversed(reader.elements[1:]):
        element.parent.size += element.size
        element.parent.titled |= element.titled
        element.parent.article |= element.article
    page = reader.elements[0]
    for element in reader.elements[1:]:
        most = page.size * (0.9 if page.article and not element.article else 0.5)
        main = element.titled or element.size > most and REPLIES.isdisjoint(element.marks)
        element.dropped = element.parent.dropped or element.dropped or bool(element.marks) and not main
    reader.blocks = [block for block in reader.blocks if not block[0].dropped]


def main_text(html: str) -> str:
    """The article of a page, a line for each block; empty if it has none."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    drop_marked(reader)
    for element, text, links in reader.blocks:
        container = element.parent if element.tag in PARAGRAPHS and element.parent else element
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        container.points += points
        container.worth += points
    for element in reversed(reader.elements[1:]):
        element.parent.points += element.points / 2
        element.parent.worth += element.worth
    best = max(reader.elements, key=lambda e: e.points)
    if not best.points:
        return ""
    enough = max(best.points * 0.2, 2)
    best = whole_article(best, reader.elements, enough)

    def belongs(element: Element, text: str, links: int) -> bool:
        mostly_links = links > len(text) / 2
        inside = element
        while inside is not best:
            if inside.parent is None:
                return False
            if inside.parent is best.parent:
                good = inside.worth >= enough or inside.tag in HEADINGS
                return not mostly_links and (good or inside is element and len(text) > 80 and links < len(text) / 4)
            inside = inside.parent
        # A page without a container for its article has its menus there too.
        return best.parent is not None or element.tag == "p" or not mostly_links

    return "\n".join(text for element, text, links in reader.blocks if belongs(element, text, links))


def whole_article(best: Element, elements: list[Element], enough: float) -> Element:
    """The container of all parts of the article that ``best`` is in, or the part of it whose siblings are the others."""
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    for element in around:
        if element.tag == "article":
            return element
    path = set(around)
    shared = {e.parent for e in elements if e.parent in path and e not in path and e.worth >= enough}
    return next((e for e in reversed(around) if e.parent in shared), best)


def extract_articles(pages: DataFrame, html: str = "html") -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and readers' comments are left out. Character references are decoded, and
    white space in a block becomes one space. Null or blank pages have an
    empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py() or "") for value in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", html).mapInArrow(run, "page_id long, url string, text string, n_chars long")
