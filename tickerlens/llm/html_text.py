"""Main text of web pages by composite text density.

A page is parsed into a tree of its blocks. Formatting inside a block (``<b>``, ``<span>``,
``<br>``) marks text but makes no block, so an unclosed ``<b>`` changes nothing. Parts that say
what they are (menus, page headers and footers, sidebars, adverts, notices, forms, comments) are
cut out first, by element, role, class or id. If the page has articles marked as such, only
these are searched.

Every block has a density: the characters of its text outside links, per tag in it. A block's
composite density is the sum over its children, its own text counting as one; it is largest
for the block whose children hold the running text. The least density on the way from there up
to the body is the threshold for text of the same kind: the chosen subtree grows as long as it
gains a neighbour at least as dense, so an article in several sections stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that make no block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd map mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never part of an article.
DROPPED = frozenset("head title script style noscript template iframe object svg canvas audio video map select option datalist button textarea "
                    "label legend input nav aside footer menu dialog".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words that name a part outside the article.
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr "
                          "notice notices notification alert popup modal overlay paywall newsletter subscribe subscription signup login "
                          "menu nav navbar navigation breadcrumb breadcrumbs sidebar aside footer masthead topbar toolbar related recommended "
                          "recommendations share sharing social pagination pager widget widgets form search skip".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus respond replies".split())
#: What may hold an article whatever its name says.
PLAIN = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3"))
#: Browsers nest no deeper either.
MAX_DEPTH = 512
#: What an opening tag closes if it is still open: elements that may leave out their end tag, up to the element that holds them.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"),
        "th": ("td th", "tr table"), "tbody": ("thead tbody tr td th", "table"), "tfoot": ("tbody tr td th", "table")}
ENDS = {tag: (frozenset(closed.split()), frozenset(within.split())) for tag, (closed, within) in ENDS.items()}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Block:
    """An element that holds text or blocks; ``parts`` has both in page order, text as lists of pieces."""

    tag: str
    parent: Block | None
    depth: int = 0
    dropped: bool = False
    named: bool = False  # dropped for its name or role only, which an article inside overrules
    parts: list = field(default_factory=list)
    chars: int = 0       # of text outside links
    linked: int = 0      # of text in links
    tags: int = 1
    composite: float = 0.0

    @property
    def density(self) -> float:
        return self.chars / self.tags

    def blocks(self) -> list[Block]:
        return [p for p in self.parts if isinstance(p, Block)]

    def up(self) -> Iterator[Block]:
        block = self
        while block is not None:
            yield block
            block = block.parent


def _is_named(attrs: dict[str, str | None], names: frozenset[str]) -> bool:
    """Whether a class begins or ends with one of ``names`` ('top-ad', not 'has-ad-left'), or the id has no other words."""
    for name in (attrs.get("class") or "").split():
        words = [w.lower() for w in _WORD.findall(name)]
        if words and words[0] not in ("has", "no", "with", "without") and (words[0] in names or words[-1] in names):
            return True
    words = [w.lower() for w in _WORD.findall(attrs.get("id") or "")]
    return bool(words) and all(w in names for w in words)


class TreeBuilder(HTMLParser):
    """Builds the tree of blocks; every end tag that is missing or misplaced is mended as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.block = Block("html", None)
        self.link: Block | None = None  # the block in which a link is open

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.block.tags += tag not in VOID
            if tag == "a":
                self.link = self.block
            elif tag == "br":
                self._text(" ")
            return
        if tag in ("html", "body") and any(b.tag == tag for b in self.block.up()):
            return
        if tag in ENDS:
            self._close(*ENDS[tag])
        elif tag not in VOID or tag == "hr":
            self._close(frozenset(("p",)), frozenset(("td", "th", "table")))
        if tag in VOID:
            if tag == "hr":
                self.block.parts.append(None)  # parts the text before it from that after it
            return
        found = dict(attrs)
        hidden = "hidden" in found or "display:none" in (found.get("style") or "").replace(" ", "").lower()
        comment = tag not in ("html", "body", "main") and _is_named(found, COMMENT_NAMES)
        named = tag not in PLAIN and (tag == "form" or _is_named(found, DROPPED_NAMES) or (found.get("role") or "").lower() in DROPPED_ROLES)
        parent = self.block if self.block.depth < MAX_DEPTH else self.block.parent
        self.block = Block(tag, parent, parent.depth + 1, tag in DROPPED or hidden or comment, named)
        parent.parts.append(self.block)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements end at once; elsewhere browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        elif tag not in INLINE and tag not in ("html", "body"):
            self._close(frozenset((tag,)), frozenset(("td", "th", "table")) - {tag})

    def handle_data(self, data: str) -> None:
        self._text(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as ``<![if ...]>``, of any kind, as comments."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _close(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost open block of each of ``tags`` with all in it, not looking beyond one of ``within``."""
        last = None
        for block in self.block.up():
            if block.tag in within:
                break
            if block.tag in tags:
                last = block
                tags = tags - {block.tag}
                if not tags:
                    break
        if last is not None and last.parent is not None:
            self.block = last.parent
            if self.link is not None and not any(b is self.link for b in self.block.up()):
                self.link = None

    def _text(self, data: str) -> None:
        parts = self.block.parts
        if not parts or not isinstance(parts[-1], list):
            parts.append([])
        parts[-1].append(data)
        size = len(data) - data.count(" ") - data.count("\n")
        if self.link is None:
            self.block.chars += size
        else:
            self.block.linked += size


def _has(block: Block, tags: frozenset[str]) -> bool:
    """Whether a block in ``block`` that is not dropped has one of ``tags``."""
    waiting = block.blocks()
    while waiting:
        inner = waiting.pop()
        if not inner.dropped:
            if inner.tag in tags:
                return True
            waiting.extend(inner.blocks())
    return False


def _kept(root: Block) -> list[Block]:
    """The blocks that may hold article text, each after its parent; the others are marked as dropped."""
    order, waiting = [], [(root, False)]
    while waiting:
        block, in_article = waiting.pop()
        if block.named and not block.dropped:
            block.dropped = not _has(block, ARTICLES)
        if block.tag == "header":  # an article's own has its title
            block.dropped = block.dropped or not (in_article and _has(block, HEADINGS))
        if not block.dropped:
            order.append(block)
            waiting.extend((b, in_article or block.tag in ARTICLES) for b in reversed(block.blocks()))
    return order


def _add_up(blocks: list[Block]) -> None:
    """Characters, tags and composite densities of whole subtrees; drops groups of nothing but links, which are menus."""
    own = [b.density for b in blocks]
    for block, density in zip(reversed(blocks), reversed(own)):
        block.composite += density
        if block.linked and not block.chars and block.tags > 4 and block.tag in ("ul", "ol", "dl", "div", "section", "table"):
            block.dropped = True
        elif block.parent is not None:
            block.parent.chars += block.chars
            block.parent.linked += block.linked
            block.parent.tags += block.tags
            block.parent.composite += block.density


def _lines(block: Block) -> list[str]:
    """Texts of the blocks below, white space runs as one space, in page order."""
    lines, waiting = [], [block]
    while waiting:
        part = waiting.pop()
        if isinstance(part, Block):
            if not part.dropped:
                waiting.extend(reversed(part.parts))
        elif part is not None:
            line = " ".join("".join(part).split())
            if line:
                lines.append(line)
    return lines


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none. A comment or tag that never ends is no text."""
    html = html or ""
    comment, tag = html.rfind("<!--"), html.rfind("<")
    if comment >= 0 and html.find("-->", comment) < 0:
        html = html[:comment]
    elif tag > html.rfind(">") and re.match("<[A-Za-z/!]", html[tag:tag + 2]):
        html = html[:tag]
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    blocks = _kept(builder.root)
    _add_up(blocks)
    texts = [b for b in blocks if b.chars + b.linked and not any(a.dropped for a in b.up())]
    marked = [b for b in texts if any(a.tag in ARTICLES for a in b.up())]
    best = max(marked or texts, key=lambda b: b.composite, default=None)
    if best is None:
        return ""
    if marked:
        return "\n".join(_lines(next(a for a in best.up() if a.tag in ARTICLES)))
    way = [b for b in best.up() if b.tag != "html"] or [best]
    threshold = min(b.density for b in way)
    chosen = best
    for below, above in zip(way, way[1:]):
        if any(b.density >= threshold and b.chars and not b.dropped for b in above.blocks() if b is not below):
            chosen = above
    return "\n".join(_lines(chosen))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page: its article without markup and everything around it.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line feeds. A null or empty page, or one without an article's text, gives an empty text.
    Of equally dense parts the first is taken. Repeated rows are treated alike; other columns are not read.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
