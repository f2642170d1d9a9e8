"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text. The first pass judges each block by its share of stop words, its
length and its share of linked text; the second gives the undecided ones, most of them short, the
label of the nearest decided blocks. Page furniture that names itself is never main text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Very frequent function words of the languages that the rules are meant for.
STOP_WORDS = frozenset(
    # English
    "the of and to in a is that for it was on are as with his they at be this from have or by had "
    "not but what all were when we there can an your which their said if do into has he she you "
    # German
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er "
    "so dass kann wird hat sind bei oder aus nach wie "
    # French
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont "
    "avec son mais nous ou "
    # Spanish
    "el que y los del las por con no una su para es al lo como más o pero sus le ha".split()
)
#: Elements whose content is never shown as text, is raw text, or is page furniture.
HIDDEN = frozenset(
    "head title script style noscript template iframe svg canvas object select option button "
    "textarea datalist".split()
)
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
MAIN = frozenset(("article", "main"))
RAW = frozenset(("script", "style", "title", "textarea", "iframe", "noscript"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
#: Class names, ids and roles of furniture, as whole words of the attribute.
FURNITURE_NAMES = re.compile(
    r"(?<![a-z0-9])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|"
    r"footer|header|masthead|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|replies|related|recommend\w*|share|sharing|social|widget|toolbar|"
    r"pagination|contentinfo|complementary|search)(?![a-z0-9])"
)
#: Comments and declarations, tags (quotes count after an equals sign only), and where a tag begins that
#: never ends.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|(<)(?=/?[a-zA-Z])",
    re.DOTALL,
)
NAMING = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
UNSEEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

LONG, SHORT = 140, 60
DENSE_STOP_WORDS, MOST_LINKED = 0.2, 0.35


@dataclass
class Block:
    """A block's text with its linked characters; `place` is "main", "furniture" or "page"."""

    text: str
    linked: int
    place: str


def page_blocks(html: str) -> list[Block]:
    """Cut a page into blocks at every element that is not inline. Unclosed and stray tags are
    taken as browsers do in the simple cases: a closing tag also closes what is open inside it, and a
    tag that never ends hides the rest. Takes time in proportion to the page, however broken it is."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, str, bool]] = []  # name, place, linked
    open_names: Counter[str] = Counter()
    parts: list[tuple[str, bool]] = []
    place, linked, at = "page", False, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(part for part, _ in parts)).split())
        if text:
            links = sum(len(part.strip()) for part, is_link in parts if is_link)
            blocks.append(Block(text, links, place))
        parts.clear()

    while at < len(html):
        tag = TOKENS.search(html, at)
        if place != "hidden":
            parts.append((html[at : tag.start() if tag else len(html)], linked))
        if not tag or tag[4]:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close_block()
        elif name == "br":
            parts.append((" ", linked))
        if tag[1]:
            if open_names[name]:
                depth = len(open_tags) - 1
                while open_tags[depth][0] != name:
                    depth -= 1
                closed = open_tags[depth:]
                if name in MAIN or any(entry[1] != place for entry in closed):
                    close_block()
                del open_tags[depth:]
                open_names.subtract(entry[0] for entry in closed)
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            inner = inner_place(name, tag[3], place)
            if inner != place:
                close_block()
            open_tags.append((name, inner, linked or name == "a"))
            open_names[name] += 1
        place, linked = open_tags[-1][1:] if open_tags else ("page", False)
    close_block()
    return blocks


def inner_place(name: str, attributes: str, place: str) -> str:
    """Where the content of an element belongs, given where the element stands."""
    if place == "hidden" or name in HIDDEN or UNSEEN.search(attributes):
        return "hidden"
    if place == "furniture":
        return place
    if name in MAIN:
        return "main"
    named = " ".join(a or b or c for a, b, c in NAMING.findall(attributes)).lower()
    if name in FURNITURE and not (place == "main" and name == "header"):
        return "furniture"
    if name not in ("html", "body") and FURNITURE_NAMES.search(named):
        return "furniture"
    return place


def first_label(block: Block) -> bool | None:
    """Main text, not main text, or undecided."""
    if block.place == "furniture":
        return False
    size = len(block.text)
    if block.linked > MOST_LINKED * size:
        return False
    words = block.text.lower().split()
    dense = sum(word.strip(".,;:!?") in STOP_WORDS for word in words) >= DENSE_STOP_WORDS * len(words)
    return True if size >= LONG and dense else None


def labels_by_length(blocks: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """First labels where no block has the stop words looked for, as in other languages: the long
    blocks among the undecided are main text, or else those that are not short, or else all of them
    if they are long together."""
    sizes = [len(block.text) for block, label in zip(blocks, labels) if label is None]
    longest = max(sizes, default=0)
    if longest <= SHORT and sum(sizes) < LONG:
        return labels
    least = LONG if longest >= LONG else SHORT + 1 if longest > SHORT else 0
    return [
        True if label is None and len(block.text) >= least else label
        for block, label in zip(blocks, labels)
    ]


def main_text(html: str | None) -> str:
    """The page's main blocks in order, joined by line breaks; empty if there is none."""
    blocks = page_blocks(html or "")
    unlinked = {"main": 0, "page": 0, "furniture": 0}
    for block in blocks:
        unlinked[block.place] += len(block.text) - block.linked
    beyond = unlinked["main"] > unlinked["page"]
    if beyond:
        # The page says where its article is; what surrounds it is not a neighbour.
        blocks = [block for block in blocks if block.place == "main"]
    labels = [first_label(block) for block in blocks]
    if True not in labels:
        labels = labels_by_length(blocks, labels)
    ahead, nearest = (beyond, len(blocks)), []
    for place in range(len(blocks) - 1, -1, -1):
        if labels[place] is not None:
            ahead = labels[place], place
        nearest.append(ahead)
    nearest.reverse()
    before, kept = (beyond, -1), []
    for place, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            after = nearest[place]
            if before[0] == after[0]:
                label = before[0]
            elif beyond or len(block.text) > SHORT:
                label = True
            else:
                label = (before if place - before[1] <= after[1] - place else after)[0]
        else:
            before = label, place
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    into: str = "text",
    keep: tuple[str, ...] = (),
    page_id: str = "page_id",
) -> DataFrame:
    """Every row's id and the columns in `keep`, with the main text of its whole page as `into`.

    Null and empty pages, and pages without main text, give an empty text. Repeated rows give
    repeated results; other columns are not read.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.select(page_id, *keep, extract(F.coalesce(F.col(html), F.lit(""))).alias(into))
