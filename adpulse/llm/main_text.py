"""Extract the main text of web pages by rules over blocks, in two passes.

The markup is cut into blocks of text. The first pass decides those that their
density of stop words, length and share of links speak for clearly. Short
blocks in between, such as headings or one-word paragraphs, then take the label
of the nearest decided block in the same part of the page. What markup names as
a menu, footer, advert, form or comment is left out beforehand. Class names are
only a hint, though: an element that holds the page's title and most of its text
stays, whatever its class says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has in is it of on or that the this to was were with
als auch auf aus das dem den der des die ein eine für im in ist mit nicht sich sie und von zu
au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une
al como con de del el en es la las lo los más no para por que se su un una y
""".split())
# Elements that begin a new block.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
# Elements whose text is never shown as running text, and those that hold a page's other parts.
UNSEEN = frozenset("head title script style noscript template svg iframe object canvas audio video math".split())
OTHER_PARTS = frozenset("nav aside footer dialog menu button select textarea fieldset label".split())
# Words in class, id or role that name such parts.
OTHER_NAMES = frozenset("""
ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
cookies footer menu modal nav navbar navigation newsletter notice popup promo promotion related respond search share sharing
sidebar social sponsor sponsored subscribe toolbar widget
""".split())
PAGE_HEADERS = frozenset("header site-header page-header masthead".split())
# Elements that hold no others, or whose end may be left out.
VOID = frozenset("area base br col embed hr img input link meta source track wbr p li dt dd option tr td th b i a".split())
SHORT, LONG, DENSE, LINKED = 60, 200, 0.15, 0.5


@dataclass
class Block:
    """Text between two block boundaries."""

    region: int  # the article that holds it, 0 outside of any
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    paragraph: bool = False
    named: tuple[int, ...] = ()  # open elements whose names speak against them
    titled: bool = False  # holds the start of the page's title or article


class PageBlocks(HTMLParser):
    """Collects the blocks of a page that markup does not name as another part of it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []  # element and its kind: other, named, article, form, header or plain
        self.blocks = [Block(0)]
        self.regions = self.links = 0
        self.region = [0]
        self.hidden = self.titled = False
        self.named: list[int] = []
        self.count = 0

    def begin(self, tag: str = "", named: bool = False) -> None:
        """Start a block; with ``named``, its own element's names speak against it."""
        extra = (-1,) if named else ()
        self.blocks.append(Block(self.region[-1], paragraph=tag == "p", named=(*self.named, *extra)))

    def kind(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        names = " ".join(value or "" for name, value in attributes if name in ("class", "id", "role")).lower()
        words = set(re.split(r"[^a-z]+", names))
        if tag in UNSEEN or tag in OTHER_PARTS or any(name == "hidden" for name, _ in attributes):
            return "other"
        if tag in ("article", "main"):
            return "named" if words & {"comment", "comments"} else "article"
        if tag in ("html", "body"):
            return "plain"
        if words & OTHER_NAMES:
            return "named"
        return "header" if PAGE_HEADERS & set(names.split()) else tag if tag in ("form", "header") else "plain"

    def settle(self) -> None:
        """After the open elements changed: where are we, and is it part of the main text?"""
        kinds = [kind for _, kind in self.open]
        inside = len(kinds) - 1 - kinds[::-1].index("article") if "article" in kinds else -1
        self.hidden = "other" in kinds or "form" in kinds[inside + 1:] or (inside < 0 and "header" in kinds)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.links += tag == "a"
        if tag == "br":
            self.blocks[-1].parts.append(" ")
        if tag not in VOID:
            kind = self.kind(tag, attrs)
            self.open.append((tag, kind))
            self.regions += kind == "article"
            self.region.append(self.regions if kind == "article" else self.region[-1])
            if kind == "named":
                self.count += 1
                self.named.append(self.count)
            self.settle()
        if tag in BLOCKS:
            self.links = 0
            self.begin(tag, tag in VOID and self.kind(tag, attrs) in ("named", "other"))
        if tag in ("article", "main", "h1") and not self.titled and not self.hidden:
            self.titled = self.blocks[-1].titled = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("div", "span", "section"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in VOID and any(tag == name for name, _ in self.open):
            while self.open:
                self.region.pop()
                name, kind = self.open.pop()
                if kind == "named":
                    self.named.pop()
                if name == tag:
                    break
            self.settle()
        if tag in BLOCKS:
            self.begin()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data) if self.links else 0


def is_dense(text: str) -> bool:
    """Whether function words are as frequent as in running text."""
    words = [word.strip(".,;:!?()\"'«»#$%&*|") for word in text.lower().split()]
    return sum(word in STOP_WORDS for word in words) >= DENSE * len(words)


def first_label(text: str, block: Block, known: bool) -> bool | None:
    """Whether a block is main text, or None where its features do not tell.

    Where no block of the page has words of a ``known`` language, length decides alone.
    """
    dense = is_dense(text)
    if block.linked > LINKED * len(text):
        return block.paragraph and block.region > 0 and dense and len(text) >= SHORT
    if len(text) >= SHORT and dense:
        return True
    return (block.region > 0 or not known) if len(text) >= LONG else None


def shown(page: PageBlocks) -> list[tuple[Block, str]]:
    """Blocks with text, without those in elements whose names speak against them, unless one holds the page itself."""
    texts = [(block, " ".join("".join(block.parts).split())) for block in page.blocks]
    total = sum(len(text) for _, text in texts)
    inside: dict[int, int] = {}
    for block, text in texts:
        for name in block.named:
            inside[name] = inside.get(name, 0) + len(text)
    holders = {name for block in page.blocks if block.titled for name in block.named} if page.titled else set(inside)
    wrappers = {name for name in holders if name > 0 and 2 * inside[name] > total}
    return [(block, text) for block, text in texts if text and wrappers.issuperset(block.named)]


def main_text(html: str) -> str:
    """The page's main text, blocks joined by an empty line."""
    page = PageBlocks()
    page.feed(html)
    page.close()
    found = shown(page)
    known = any(len(text) >= SHORT and is_dense(text) for _, text in found)
    labels = [first_label(text, block, known) for block, text in found]
    blocks = [(block.region, text) for block, text in found]
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for way in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for k in way:
            if labels[k] is not None:
                last[blocks[k][0]] = (k, labels[k])
            elif blocks[k][0] in last:
                at, label = last[blocks[k][0]]
                near[k].append((abs(k - at), not label))
    keep = [label if label is not None else not min(near[k])[1] if near[k] else blocks[k][0] > 0 for k, label in enumerate(labels)]
    return "\n\n".join(text for (_, text), kept in zip(blocks, keep, strict=True) if kept)


def extracted(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """The main text of each page.

    Returns one row per page: the columns to ``keep`` and ``text``, which is
    empty for a page without main text, an empty page and a null. Other columns
    are ignored. An empty input gives no rows.
    """
    rows = pages.select(*keep, F.coalesce(F.col(html_column), F.lit("")).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("text")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)
