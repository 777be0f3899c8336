"""The main text of web pages, found by scoring the elements of a page.

Every paragraph gives points for its length and its commas to the elements
around it: all to the nearest, half to the next, then ever less.  The points of
an element count less the more of its text is links.  The best element leads to
the article: the <article> or <main> around it with what scores well beside it and
the other texts of a <main> around both, or else all headings and texts around it that
are not mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from failcast.llm.tables import read_columns, slices, texts_of

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr img br".split())
# Elements that never hold the text of an article.
LEFT_OUT = set("script style noscript template head nav header footer aside form button select option textarea iframe "
               "object svg canvas audio video dialog menu".split())
# Class names, ids and roles that mark the same: one of these words, alone or with the words that usually stand beside it.
# Others that merely contain one ("has-sidebar", "header-fixed", "entry-header") say nothing of what the element holds.
REPLIES = r"comments?|commentlist|replies|responses|respond|discussions?|disqus"
WORDS = (r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|overlay|nav|navbar|navigation|menu|"
         r"breadcrumbs?|sidebar|side|widget|footer|masthead|share|sharing|social|related|recommended|newsletter|subscribe|signup|login")
BEFORE = (r"site|global|top|bottom|left|right|main|primary|secondary|mobile|page|post|entry|article|blog|google|wp-block|"
          r"users?|readers?|fb|facebook")
AFTER = (r"areas?|bar|block|body|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|main|media|outer|posts?|"
         r"articles?|stories|primary|right|secondary|sections?|slot|thread|top|bottom|unit|wrap|wrapper|\d+")


def _marks(words: str) -> re.Pattern[str]:
    return re.compile(rf"(?<!\S)(?:(?:{BEFORE})[_-]+)?(?:{words})(?:[_-]+(?:{WORDS}|{REPLIES}|{AFTER}))*(?!\S)", re.IGNORECASE)


MARKED, MARKED_REPLIES = _marks(WORDS), _marks(REPLIES)
MARKED_ALONE = re.compile(r"(?<!\S)(?:hidden|(?:(?:site|global|top)[_-])?header)(?!\S)", re.IGNORECASE)
NEW_WORD = re.compile(r"(?<=[a-z])(?=[A-Z])")  # as in userComments
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PROSE = (*HEADINGS, "p", "pre", "blockquote")
# A marked element with more than this share of the text is the page's own; replies are often longer than what they reply to.
MOST, MOST_REPLIES = 0.5, 0.9
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "dl", "table"}  # a list or table within an item keeps the item open
PARAGRAPH_SHARE, LINKED_MOST = 0.2, 0.5
LEVELS = 12  # elements around a paragraph that it gives points to; those further out would get next to nothing


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    left_out: bool
    points: float = 0.0
    chars: int = 0
    linked: int = 0
    order: int = 0
    most: float = 0.0  # of a marked element: the share of the text from which on it is kept
    held: float = 0.0  # points of all text within

    def around(self) -> Iterator[Element]:
        at: Element | None = self
        while at:
            yield at
            at = at.parent

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


@dataclass
class Block:
    """A run of text without a block element within it."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class PageTree(HTMLParser):
    """Elements of a page and its blocks of text in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = self.root = Element("", None, False)
        self.elements = [self.root]
        self.blocks: list[Block] = []
        self.block: Block | None = None
        self.links = 0
        self.open: Counter[str] = Counter()  # open elements by tag

    def _leave(self, element: Element) -> None:
        """Close ``element`` and all within it."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and self.block:
            self.block.parts.append(" ")
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            return
        self.block = None
        if tag in VOID:
            return
        self._close(("p", *HEADINGS) if tag != "p" else ("p",))
        if any(self.open[x] for x in CLOSED_BY.get(tag, ())):
            for x in self.at.around():
                if x.tag in HOLDERS:
                    break
                if x.tag in CLOSED_BY[tag]:
                    self._leave(x)
                    break
        hidden = tag not in ("html", "body", "article", "main") and any(k == "hidden" for k, _ in attrs)
        self.at = Element(tag, self.at, self.at.left_out or tag in LEFT_OUT or hidden, order=len(self.elements))
        self.open[tag] += 1
        marks = NEW_WORD.sub("-", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        # The id of a heading repeats its words.
        if marks and tag not in ("html", "body", "article", "main", *HEADINGS):
            if MARKED_REPLIES.search(marks):
                self.at.most = MOST_REPLIES
            elif MARKED.search(marks) or MARKED_ALONE.search(marks):
                self.at.most = MOST
        self.elements.append(self.at)

    def _close(self, tags: tuple[str, ...]) -> None:
        """An open paragraph or heading ends where another block begins."""
        if self.at.tag in tags:
            self._leave(self.at)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in VOID:
            return
        self.block = None
        if self.open[tag]:
            self._leave(next(x for x in self.at.around() if x.tag == tag))

    def handle_data(self, data: str) -> None:
        if self.at.left_out:
            return
        if not self.block:
            if data.isspace():
                return
            self.block = Block(self.at)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len(data.strip())


def points_of(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def leave_out_marked(page: PageTree, texts: list[tuple[Block, str]]) -> None:
    """Leave out the marked elements, except those that hold the page's article or most of its text."""
    if not any(x.most for x in page.elements):
        return
    for block, text in texts:
        block.element.held += points_of(text) * (1 - min(block.linked / len(text), 1))
    for x in reversed(page.elements[1:]):
        x.parent.held += x.held
    in_replies: set[Element] = set()
    for x in page.elements:
        if x.most == MOST_REPLIES or x.parent in in_replies:
            in_replies.add(x)
    articles = [x for x in page.elements if x.tag in ("article", "main") and x.held and x not in in_replies]
    article = max(articles, key=lambda x: (x.held, -x.order), default=page.root)
    holders = set(article.around())
    within = {article}
    for x in page.elements[1:]:
        if x.parent in within:
            within.add(x)
        own = x in holders or x in within and x.held > x.most * article.held
        x.left_out = x.left_out or x.parent.left_out or x.most > 0 and not own


def main_text(html: str) -> str:
    """The article of a page: its blocks of text in order, with an empty line between two.

    The time grows with the page's size, however deep its elements lie in each other.
    """
    page = PageTree()
    page.feed(html)
    page.close()
    texts = [(b, text) for b in page.blocks if (text := " ".join("".join(b.parts).split()))]
    leave_out_marked(page, texts)
    texts = [(b, text) for b, text in texts if not b.element.left_out]
    for x in page.elements:
        x.held = 0.0
    for block, text in texts:
        at, linked = block.element, min(block.linked, len(text))
        at.chars += len(text)
        at.linked += linked
        points = points_of(text)
        at.held += points * (1 - linked / len(text))
        around = at.around()
        if at.tag in PROSE:
            next(around)
        for depth, x in zip(range(LEVELS), around):
            x.points += points / (depth + 1 if depth < 2 else 3 * depth)
    for x in reversed(page.elements[1:]):
        x.parent.chars += x.chars
        x.parent.linked += x.linked
        x.parent.held += x.held
    # Of equals, the outermost.
    best = max(page.elements, key=lambda x: (x.score(), -x.order))
    article = next((x for x in best.around() if x.tag in ("article", "main")), None)
    if not article:
        return "\n\n".join(whole_article(page, best, texts))
    least = PARAGRAPH_SHARE * article.score()
    main = next((x for x in article.around() if x.tag == "main"), None)
    kept: set[Element] = set()
    beside: set[Element] = set()  # in <main>, but in no article
    for x in page.elements:
        if x.parent in kept or x is article or x.parent is article.parent and (
                x.score() >= least > 0 or x.tag == "p" and x.chars > 80 and x.linked < LINKED_MOST * x.chars):
            kept.add(x)
        elif x is main or x.parent in beside and x.tag != "article" and x.linked <= LINKED_MOST * x.chars:
            beside.add(x)
    return "\n\n".join(text for block, text in texts if block.element in kept or block.element in beside)


def whole_article(page: PageTree, best: Element, texts: list[tuple[Block, str]]) -> list[str]:
    """The texts of the article around ``best`` on a page that does not mark its article.

    The article reaches up to the lowest element with most of the page's points, and
    further while there are headings, paragraphs or long texts beside it.  Of what
    lies beside it, parts that are mostly links are left out.
    """
    core = next((x for x in best.around() if x.held > MOST * page.root.held), best)
    above = {x: height for height, x in enumerate(core.around())}
    # How far above the core an element meets it, and the part beside the core that it lies in.
    met: dict[Element, tuple[int, Element]] = {}
    for x in page.elements:
        met[x] = (above[x], x) if x in above else (above[x.parent], x) if x.parent in above else met[x.parent]

    def fits(at: Element) -> bool:
        height, beside = met[at]
        return not height or at.tag in HEADINGS or beside.linked < LINKED_MOST * beside.chars

    top = max((met[b.element][0] for b, text in texts
               if fits(b.element) and (b.element.tag in PROSE or len(text) > 80)), default=0)
    return [text for b, text in texts if fits(b.element) and met[b.element][0] <= top]


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page, or one without text, gives an empty text.  Repeated rows
    stay; other columns are ignored.  Nothing is shuffled.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            found = [main_text(x) for x in texts_of(part, "html")]
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(found, pa.string()),
                                   pa.array(map(len, found), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_columns(spark, sf_dir, "pages", "page_id", "url", "html"))
