"""Extract the main text of web pages by scoring their element tree.

Paragraphs earn points for length and commas, discounted by link density, and
pass them to the elements around them: all to the parent, half to the next,
then less and less. The element with the most points, and those siblings that
earned a fair part of as many, hold the main text. If several sections earned
as much, they make up one article, and short ones beside them belong to it. Menus, adverts, forms,
comments and other parts that are never main text are left out beforehand. A
part known by its name only is left out unless it holds an article, the main
element or most of the page's paragraph text.

Defined results: a missing or empty page, or one without text, gives an empty
text; unclosed and misplaced tags are read as browsers read them, roughly.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S
)
ATTRIBUTE = re.compile(r"""(?:\s|^|["'])(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of the main text.
UNWANTED = frozenset(
    "head script style noscript template nav footer aside form button select option textarea input iframe object embed "
    "canvas svg dialog menu noembed noframes audio video fieldset".split()
)
#: Class names, ids and roles that mark such parts.
UNWANTED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs header masthead footer comment comments disqus respond reply replies cookie cookies "
    "consent gdpr notice notices alert banner popup modal overlay newsletter subscribe subscription signup login share "
    "sharing social related recommended pagination pager toolbar widget search complementary contentinfo".split()
)
#: Parts of compound names that mark them too, such as ``comment-list``; others also name parts of articles.
UNWANTED_PARTS = frozenset(
    "ad ads advert adverts advertisement adsense sponsor sponsored promo sidebar nav navbar navigation breadcrumb breadcrumbs "
    "footer comment comments disqus cookie cookies consent gdpr popup modal newsletter subscribe share sharing social related "
    "recommended pagination".split()
)
ROOTS = frozenset(("html", "body", "article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
PARAGRAPHS = HEADINGS | frozenset("p li dt dd pre blockquote td th figcaption".split())
#: A new one of these ends an open one, up to the nearest of the listed containers.
ENDS_OPEN = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Paragraphs that may be one link each without being a menu.
PROSE = HEADINGS | frozenset("p blockquote dd pre figcaption".split())
SIBLING_SHARE = 0.2
#: Elements around a paragraph that it hands points to; the next would get less than a twentieth.
POINT_LEVELS = 20
COMMAS = re.compile("[,،、，]")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    unwanted: bool = False
    link: bool = False
    points: float = 0.0
    chosen: bool = False
    named: bool = False
    size: int = 0
    filled: bool = False
    holds_article: bool = False
    children: list[Element] = field(default_factory=list)

    def __post_init__(self) -> None:
        above = self.parent
        self.block: Element = above.block if above and self.tag in INLINE else self
        self.in_article: bool = self.tag == "article" or bool(above and above.in_article)
        self.in_main: bool = self.tag in ("article", "main") or bool(above and above.in_main)
        self.in_paragraph: bool = self.tag in PARAGRAPHS or bool(above and above.in_paragraph)

    def around(self) -> Iterator[Element]:
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent


@dataclass
class Block:
    owner: Element
    text: str
    link_share: float


def _is_unwanted(tag: str, attributes: str, parent: Element) -> bool:
    if tag in UNWANTED:
        return True
    if tag == "header" and not parent.in_main:
        return True
    if not attributes or tag in ROOTS:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return False


def _has_unwanted_name(tag: str, attributes: str) -> bool:
    if not attributes or (tag in ROOTS and tag != "article") or tag in HEADINGS:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            names = value.strip("\"'").lower().split()
            if tag == "article":
                # Some pages mark each comment as an article.
                return any("comment" in re.split("[-_]+", n) for n in names)
            if not UNWANTED_NAMES.isdisjoint(names) or any(not UNWANTED_PARTS.isdisjoint(re.split("[-_]+", n)) for n in names):
                return True
    return False


class _Tree:
    """Builds elements and blocks from a page in one pass.

    ``named`` has the elements with unwanted names by their place in the page.
    Those in ``spared`` are read like others; without it, all are.
    """

    def __init__(self, spared: set[int] | None = None) -> None:
        self.spared, self.named = spared, {}
        self.at = Element("html")
        #: All elements but the first, each after those around it, and how many of each tag are open.
        self.elements: list[Element] = []
        self.opened: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.parts: list[tuple[str, bool]] = []

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(p for p, _ in self.parts).split())
        owner = self.at.block
        if text and not owner.unwanted:
            linked = sum(len(p) for p, link in self.parts if link)
            self.blocks.append(Block(owner, text, min(1.0, linked / len(text))))
        self.parts = []

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br" or tag == "wbr":
            self.parts.append((" " if tag == "br" else "", False))
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            self.close_open({"p"} | HEADINGS if tag in HEADINGS else {"p"}, {"table", "button", "td", "th"})
            if tag in ENDS_OPEN:
                self.close_open(*ENDS_OPEN[tag])
        parent = self.at
        unwanted = parent.unwanted or _is_unwanted(tag, attributes, parent)
        named = not unwanted and _has_unwanted_name(tag, attributes)
        if named and self.spared is not None:
            unwanted = len(self.elements) not in self.spared
        self.at = Element(tag, parent, unwanted, parent.link or tag == "a")
        if named:
            self.at.named = True
            self.named[len(self.elements)] = self.at
        self.elements.append(self.at)
        self.opened[tag] += 1
        parent.children.append(self.at)

    def leave(self, element: Element) -> None:
        """Close ``element`` and all that is open inside it."""
        end = element.parent
        while self.at is not end:
            self.opened[self.at.tag] -= 1
            self.at = self.at.parent

    def close_open(self, tags: set[str], limits: set[str]) -> None:
        if not any(self.opened[tag] for tag in tags):
            return
        for element in self.at.around():
            if element.tag in limits or element.parent is None:
                return
            if element.tag in tags:
                self.leave(element)
                return

    def close(self, tag: str) -> None:
        if not self.opened[tag]:
            return
        for element in self.at.around():
            if element.tag == tag and element.parent is not None:
                if tag not in INLINE:
                    self.end_block()
                self.leave(element)
                return
            if tag in INLINE and element.tag not in INLINE:
                return

    def text(self, piece: str) -> None:
        if piece and not self.at.unwanted:
            self.parts.append((html.unescape(piece) if "&" in piece else piece, self.at.link))


def _parse(page: str, spared: set[int] | None = None) -> _Tree:
    tree, at = _Tree(spared), 0
    # No tag ends after the last ">", so none is looked for there.
    last = len(page) if "<!--" in page else page.rfind(">") + 1
    while found := TOKEN.search(page, at, last):
        tree.text(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            tree.close(tag)
            continue
        tree.open(tag, attributes)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            tree.close(tag)
    tree.text(page[at:])
    tree.end_block()
    return tree


def _holding_main_text(tree: _Tree) -> set[int]:
    """Places of elements with unwanted names that hold an article, the main element or most paragraph text."""
    total = 0
    for block in tree.blocks:
        block.owner.filled = True
        if block.owner.in_paragraph:
            block.owner.size += len(block.text)
            total += len(block.text)
    for element in reversed(tree.elements):
        above = element.parent
        above.size += element.size
        above.filled |= element.filled
        is_article = element.filled and element.tag in ("article", "main") and not element.named
        above.holds_article |= element.holds_article or is_article
    return {place for place, e in tree.named.items() if e.holds_article or 2 * e.size > total}


def _score(blocks: list[Block]) -> Element | None:
    """Hand the blocks' points up the tree; return the element with the most."""
    best = None
    for block in blocks:
        points = 1 + len(COMMAS.findall(block.text)) + min(len(block.text) / 100, 3)
        share, holder = (1 - block.link_share) * points, block.owner
        if holder.tag in PARAGRAPHS and holder.parent is not None:
            holder = holder.parent
        for level, element in zip(range(1, POINT_LEVELS + 1), holder.around()):
            element.points += share / level
            if best is None or element.points > best.points:
                best = element
    return best


def _choose(best: Element) -> None:
    """Mark the best element, and the siblings that belong to the same text."""
    best.chosen = True
    if best.parent is None:
        return
    siblings = [e for e in best.parent.children if e.points >= SIBLING_SHARE * best.points]
    alike = [e for e in siblings if e.tag == best.tag]
    for sibling in siblings:
        sibling.chosen |= best.tag != "article" or sibling.tag == "article"
    if len(alike) > 1 and best.tag in ("div", "section"):
        # Several sections make up one article, to which short ones belong too.
        for sibling in best.parent.children:
            sibling.chosen |= sibling.tag == best.tag


def _is_menu(block: Block, linked: Counter[int], sizes: Counter[int]) -> bool:
    """Whether a block is mostly links outside an article, alone or as a part of a list that is."""
    if block.owner.in_article or block.link_share <= 0.5 or block.owner.tag in PROSE:
        return False
    around = id(block.owner.parent)
    return block.owner.tag not in PARAGRAPHS or 2 * linked[around] > sizes[around]


def main_text(page: str | None) -> str:
    """The main text: one paragraph per block, blocks two line feeds apart."""
    tree = _parse(page or "")
    if tree.named:
        tree = _parse(page, _holding_main_text(tree))
    best = _score(tree.blocks)
    if best is None:
        return ""
    # An article may be cut into sections; its other sections belong to it.
    best = next((e for e in best.around() if e.tag == "article"), best)
    _choose(best)
    for element in tree.elements:
        element.chosen |= element.parent.chosen
    linked, sizes = Counter(), Counter()
    for block in tree.blocks:
        sizes[id(block.owner.parent)] += len(block.text)
        linked[id(block.owner.parent)] += block.link_share * len(block.text)
    kept = []
    for block in tree.blocks:
        beside = block.owner.parent is best.parent and block.owner.tag in PARAGRAPHS and best.tag != "article"
        if (block.owner.chosen or beside) and not _is_menu(block, linked, sizes):
            kept.append(block.text)
    return "\n\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html): page_id, url, text."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
