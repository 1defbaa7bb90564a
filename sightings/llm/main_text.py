"""The main text of web pages.

A page is cut into flat blocks of text. A decision tree tells the article's blocks from menus,
notices and the like, by the block's number of words, the share of them in links, the same two
figures of both neighbours, and the markup around the block. The tree is grown from a small table
of labelled blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from sightings.llm.arrow import per_value
from sightings.llm.labelled_blocks import PAGES
from sightings.session import ship_package

#: A comment, a tag with its attributes, or another declaration. As in browsers, a quote counts only at the
#: start of a value, and whatever is never closed runs to the end of the page. So one pass is enough.
_TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|=|[^>=]++)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|style|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.I)
_NAME = re.compile(r"[a-z]+")

#: Elements whose content isn't shown as text.
UNSHOWN = frozenset("script style noscript template textarea title svg iframe object select datalist".split())
#: Elements that begin a new block of text.
BREAKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Elements that hold something other than the article.
ASIDE = frozenset("nav aside footer menu dialog button fieldset head".split())
#: Words in a class, id or role that say the same, unless the element wraps the page's text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies consent "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted promotion "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: An element with this share of a page's words wraps its text.
WRAPS = 0.95
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: End tags may be left out: per start tag, the elements it ends and those it doesn't look beyond.
_ENDS_P = ("p",), frozenset("button caption table td th".split())
_IN_LIST = BREAKS - {"address", "div", "p"}
_IN_TABLE = frozenset(["table"])
_IMPLIED = {
    name: (_ENDS_P,)
    for name in BREAKS - set("body button caption head html legend option tbody td tfoot th thead tr".split())
}
_IMPLIED |= {
    "li": ((("li",), _IN_LIST), _ENDS_P),
    **dict.fromkeys(("dd", "dt"), ((("dd", "dt"), _IN_LIST), _ENDS_P)),
    **dict.fromkeys(("td", "th"), ((("td", "th"), _IN_TABLE),)),
    "tr": ((("tr",), _IN_TABLE),),
    **dict.fromkeys(("tbody", "tfoot", "thead"), ((("tr",), _IN_TABLE), (("tbody", "tfoot", "thead"), _IN_TABLE))),
}


@dataclass
class Block:
    text: str
    words: int
    linked: float
    aside: bool
    article: bool


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is aside whatever it holds."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    return any(
        key.lower() == "hidden"
        or key.lower() == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value.lower())
        for key, value in _ATTRIBUTE.findall(attributes)
    )


def _is_marked(name: str, attributes: str) -> bool:
    """Whether an element is a form or has a name that says aside, as wrappers of a whole page may, too."""
    if name == "form":
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    return any(
        key.lower() in ("class", "id", "role") and not ASIDE_NAMES.isdisjoint(_NAME.findall(value.lower()))
        for key, value in _ATTRIBUTE.findall(attributes)
    )


def _wrappers(found: list[Block], places: list[tuple[int, int]], outer: list[int], articles: list[int]) -> set[int]:
    """The marked elements that wrap the page's text: those around its longest article, and those with nearly all words.

    `places` has each block's innermost marked element and article, `outer` the marked element around
    each marked one, `articles` the one around each article; 0 stands for none.
    """
    wrappers, held, lengths = {0}, [0] * len(outer), [0] * len(articles)
    for block, (mark, article) in zip(found, places):
        if not block.aside:
            held[mark] += block.words
            if article and mark == articles[article]:
                lengths[article] += block.words
    mark = articles[lengths.index(max(lengths))]
    while mark:
        wrappers.add(mark)
        mark = outer[mark]
    for mark in range(len(outer) - 1, 0, -1):
        held[outer[mark]] += held[mark]
    return wrappers | {mark for mark, words in enumerate(held) if words and words >= WRAPS * held[0]}


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with white space as single spaces; empty ones are left out."""
    found: list[Block] = []
    #: Open elements that matter: (name, whether it is aside, innermost marked element, innermost article).
    open_elements: list[tuple[str, bool, int, int]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    links: list[str] = []
    places: list[tuple[int, int]] = []
    outer, articles = [0], [0]
    nowhere = aside, mark, article = False, 0, 0
    in_link = False
    unshown, at = "", 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            linked = len(html.unescape(" ".join(links)).split())
            found.append(Block(text, words, min(1.0, linked / words), aside, article > 0))
            places.append((mark, article))
        parts.clear()
        links.clear()

    def close(names: tuple[str, ...], limits: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these names and all inside it, unless a limit comes first."""
        if not any(opened[name] for name in names):
            return
        for i in range(len(open_elements) - 1, -1, -1):
            if open_elements[i][0] in names:
                opened.subtract(x[0] for x in open_elements[i:])
                del open_elements[i:]
                return
            if open_elements[i][0] in limits:
                return

    for tag in _TAG.finditer(page):
        if not unshown and tag.start() > at:
            parts.append(page[at : tag.start()])
            if in_link:
                links.append(parts[-1])
        at = tag.end()
        closes, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if unshown:
            if closes and name == unshown:
                unshown = ""
            continue
        if not name:
            continue
        if name in UNSHOWN:
            if not closes and not attributes.endswith("/"):
                unshown = name
        elif name == "a":
            in_link = not closes
        elif name == "br":
            parts.append(" ")
        if name in BREAKS:
            finish()
        before = aside, mark, article
        if closes:
            close(*_ENDS_P) if name == "p" else close((name,))
        else:
            for names, limits in _IMPLIED.get(name, ()):
                close(names, limits)
            if name not in _VOID and name not in UNSHOWN and (name in BREAKS or "class" in attributes or "id" in attributes):
                aside, mark, article = open_elements[-1][1:] if open_elements else nowhere
                aside = aside or _is_aside(name, attributes, article > 0)
                if _is_marked(name, attributes):
                    outer.append(mark)
                    mark = len(outer) - 1
                if name in ("article", "main"):
                    articles.append(mark)
                    article = len(articles) - 1
                open_elements.append((name, aside, mark, article))
                opened[name] += 1
        now = open_elements[-1][1:] if open_elements else nowhere
        if now != before and parts:
            aside, mark, article = before
            finish()
        aside, mark, article = now
    if not unshown:
        parts.append(page[at:])
    finish()
    wrappers = _wrappers(found, places, outer, articles)
    for block, (mark, _) in zip(found, places):
        block.aside = block.aside or mark not in wrappers
    return found


def features(page: list[tuple[float, float, bool, bool]]) -> np.ndarray:
    """Per block (words, linked share, aside, article): its own figures, then its neighbours'."""
    own = np.array([[words, linked, aside, article] for words, linked, aside, article in page], float).reshape(-1, 4)
    edge = np.zeros((1, 2))
    before = np.concatenate([edge, own[:-1, :2]]) if len(own) else own[:, :2]
    after = np.concatenate([own[1:, :2], edge]) if len(own) else own[:, :2]
    return np.concatenate([own, before, after], axis=1)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> tuple | float:
    """A decision tree: (feature, threshold, tree up to it, tree above it), or a leaf's share of 1."""
    share = float(labels.mean())
    best = (0.0, 0, 0.0)
    for feature in range(rows.shape[1]) if depth and 0 < share < 1 else ():
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(side.size * side.mean() * (1 - side.mean()) for side in (labels[low], labels[~low]))
            gain = labels.size * share * (1 - share) - impurity
            if gain > best[0] + 1e-9:
                best = gain, feature, float(threshold)
    gain, feature, threshold = best
    if not gain:
        return share
    low = rows[:, feature] <= threshold
    return feature, threshold, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def classify(tree: tuple | float, row: list[float]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree >= 0.5


@lru_cache(maxsize=1)
def trained() -> tuple | float:
    """The tree for the labelled blocks."""
    rows = np.concatenate([features([block[:4] for block in page]) for page in PAGES])
    return grow(rows, np.array([block[4] for page in PAGES for block in page], float))


def main_text(page: str | None) -> str:
    found = blocks(page or "")
    tree = trained()
    rows = features([(b.words, b.linked, b.aside, b.article) for b in found]).tolist()
    return "\n".join([b.text for b, row in zip(found, rows) if classify(tree, row)])


def extract(spark: SparkSession, page: Column) -> Column:
    """The main text of each whole page, one line per block; empty for NULL or no article.

    Character references are decoded and white space in a block becomes one space.
    """
    ship_package(spark)
    return per_value(lambda: main_text, "string", pa.string())(page)
