"""Main text of web pages by two passes of block rules.

The page is cut into blocks of text. The first pass decides the clear ones:
blocks in menus, adverts and the like and blocks made of links are boilerplate,
long blocks with the stop words of running text are main text. The second pass
gives every other block the label of its nearest decided neighbour.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

#: Frequent words of running English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el ella es las lo los no para por se su una y".split()
)
LINK_SHARE = 0.5
LONG_WORDS = 8
STOP_SHARE = 0.15

#: Elements whose content is never text, and those that hold no article text.
RAW = frozenset("script style noscript template textarea title svg iframe object".split())
BOILERPLATE = frozenset("nav footer aside form button select menu dialog head".split())
#: Names of classes, ids and roles that mark boilerplate.
MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer login menu modal nav navbar navigation newsletter notice popup promo related search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that turn a mark in a name into a statement about something else, as in with-sidebar.
ABOUT = frozenset("with without no not has have hide hidden show below above after before".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head; anything else ends one that is not closed.
HEAD = frozenset("html head base link meta title script style noscript template".split())
#: Elements whose end tag may be left out: the start tags that end them, and the parents whose end does.
_CELLS, _PARTS = frozenset("td th".split()), frozenset("tbody thead tfoot".split())
_ROWS = _PARTS | {"tr"}
OPEN_ENDED = {
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    **dict.fromkeys(("dt", "dd"), (frozenset("dt dd".split()), frozenset("dl div".split()))),
    **dict.fromkeys(_CELLS, (_CELLS | _ROWS, _ROWS | {"table"})),
    "tr": (_ROWS, _PARTS | {"table"}),
    **dict.fromkeys(_PARTS, (_PARTS, frozenset(["table"]))),
}
#: Elements in which a list or table of its own may begin.
NESTS = frozenset("ul ol menu dl table".split())
SPACES = frozenset("br td th option wbr".split())

_TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z))", re.S)
_MARKED = re.compile(r"""(?<![\w:.-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Block:
    """A run of text, the article that holds it (0: none) and the letters of it in links.

    `marked` is the place of the tag whose class, id or role makes it boilerplate, 0 if none does.
    """

    article: int
    boilerplate: bool
    marked: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _is_boilerplate(name: str, in_article: bool) -> bool:
    return name in BOILERPLATE or name == "header" and not in_article


def _is_marked(name: str, attributes: str) -> bool:
    """Whether a class, id or role names the element itself as boilerplate."""
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    for given in " ".join(_MARKED.findall(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", given))
        if words & MARKS and not words & ABOUT:
            return True
    return False


def _ends_unclosed(skipped: str, opened: list[str], name: str, closes: bool) -> bool:
    """Whether a tag ends the skipped element, whose own end tag was left out; opened are the elements open in it."""
    if skipped == "p":
        return name in BLOCKS
    if skipped == "head":
        return name in ("body", "html") if closes else name not in HEAD
    starts, parents = OPEN_ENDED.get(skipped, ((), ()))
    if closes:
        return name in parents and name not in opened
    return name in starts and NESTS.isdisjoint(opened)


def blocks_of(html: str, trusted: frozenset[int] = frozenset()) -> list[Block]:
    """The page's blocks in order, without those that are blank. The marks of tags at trusted places don't count."""
    found: list[Block] = []
    article = articles = depth = links = 0
    skipped, opened, marked = "", [], 0
    block = Block(0, False, 0)
    at = 0

    def say(text: str) -> None:
        if text:
            text = unescape(text)
            block.parts.append(text)
            if links:
                block.linked += len(text.strip())

    def cut() -> None:
        nonlocal block
        if any(not part.isspace() for part in block.parts):
            found.append(block)
        block = Block(article, bool(skipped), marked if skipped else 0)

    while tag := _TAG.search(html, at):
        if skipped == "head" and html[at : tag.start()].strip():
            skipped = ""
            cut()
        say(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in RAW and not closes:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name == "a":
            links = 0 if closes else 1
        if name in SPACES:
            block.parts.append(" ")
        if skipped and _ends_unclosed(skipped, opened, name, closes):
            skipped = ""
            cut()
        if skipped:
            if closes and name in opened:
                while opened.pop() != name:
                    pass
            elif closes and name == skipped:
                skipped = ""
                cut()
                continue
            elif not closes and (name == skipped or name in NESTS or name == "div"):
                opened.append(name)
        elif not closes and name not in VOID and ((always := _is_boilerplate(name, article > 0)) or at not in trusted and _is_marked(name, tag[3])):
            skipped, opened, marked = name, [], 0 if always else at
            cut()
            continue
        elif name in ("article", "main"):
            depth = max(depth + (-1 if closes else 1), 0)
            if not closes and depth == 1:
                articles += 1
            article = articles if depth else 0
        if name in BLOCKS:
            links = 0
            cut()
    if skipped == "head" and html[at:].strip():
        skipped = ""
        cut()
    say(html[at:])
    cut()
    return found


def _first_pass(block: Block) -> bool | None:
    """True for main text, False for boilerplate, None if undecided."""
    text = block.text
    if block.linked > LINK_SHARE * len(text):
        return False
    words = [word.strip(".,;:!?()\"'*#%&$") for word in text.lower().split()]
    if len(words) >= LONG_WORDS and sum(word in STOP_WORDS for word in words) >= STOP_SHARE * len(words):
        return True
    return None


def _trusted_blocks(html: str) -> list[Block]:
    """The page's blocks; an element that holds most of the unlinked text is no boilerplate, whatever its name."""
    trusted: frozenset[int] = frozenset()
    while True:
        blocks = [block for block in blocks_of(html, trusted) if block.text]
        sizes: dict[int, int] = {}
        for block in blocks:
            if block.marked or not block.boilerplate:
                sizes[block.marked] = sizes.get(block.marked, 0) + len(block.text) - block.linked
        most = max(sizes, key=sizes.__getitem__, default=0)
        if not most or 2 * sizes[most] <= sum(sizes.values()):
            return blocks
        trusted |= {most}


def main_text(html: str | None) -> str:
    """Main text, blocks parted by an empty line; empty for a null or blank page.

    If the page marks an article, only blocks in it can be main text.
    Undecided blocks look for the nearest decided neighbours within their own article, or
    outside all, and past boilerplate containers. In an article they go only between boilerplate
    on both sides. Where no block is surely main text, as in a language without listed
    stop words, they stay.
    """
    blocks = _trusted_blocks(html or "")
    if any(block.article and not block.boilerplate for block in blocks):
        blocks = [block for block in blocks if block.article]
    blocks = [block for block in blocks if not block.boilerplate]
    labels = [_first_pass(block) for block in blocks]
    if True not in labels:
        return "\n\n".join(block.text for block, label in zip(blocks, labels) if label is None)
    sides: list[list[tuple[float, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: tuple[int, int, bool] | None = None
        for k in order:
            if labels[k] is not None:
                last = (k, blocks[k].article, labels[k])
            if last and last[1] == blocks[k].article:
                sides[k].append((abs(k - last[0]), last[2]))

    def stays(k: int) -> bool:
        if labels[k] is not None:
            return labels[k]
        if blocks[k].article:
            return len(sides[k]) < 2 or any(keep for _, keep in sides[k])
        return min(sides[k], key=lambda side: (side[0], not side[1]), default=(0, True))[1]

    return "\n\n".join(block.text for k, block in enumerate(blocks) if stays(k))


def extract_text(html: Column) -> Column:
    """Main text of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html.cast("string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars in code points."""
    pages = read_table(spark, root, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
