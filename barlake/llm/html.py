"""Main-text extraction from web pages by the distribution of text over lines.

Markup is stripped so that each block of the page becomes one line. Text in menus, forms,
adverts and the like weighs nothing, and link text does not count either. The weights of a
few neighbouring lines are summed in a sliding window. Where the sum surges the main text
begins, where it dives to nothing it ends, and every line in between is kept, however short.
Inside an article or main element, what is set apart is left out without ending the text around it.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # lines summed together
SURGE = 1  # characters in a window that begin a stretch of text
MAIN_SHARE = 0.2  # a stretch with less than this share of the largest one's text is dropped, unless it is in an article or main element

#: Markup. A tag ends before the next "<", so that a text full of unfinished tags is read once.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|iframe|svg)\b[^<>]*(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:\s(?:[^'\"<>]|\"[^\"]*\"|'[^']*')*+|/)?+)>"
    r"|<[a-z/!?][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
#: Elements inside a line; every other tag ends it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text: parts of the page's frame, and what may stand in the middle of a text.
FRAME = frozenset("nav footer menu head".split())
INSERTED = frozenset("aside form dialog button select".split())
#: Names in a class, id or role that say the same of a block. They count as a whole name or as the end of a compound
#: one such as "site-footer", but not in "no-sidebar" or "comments-open".
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_COMPOUND = r"(?!(?:no|with|without|has|is|show|hide|hidden)[_-])(?:[^\W_]+[_-])*(?:{})(?:[_-](?:left|right|top|bottom|area|list|box|block|section|wrapper|container|inner|\d+))*"
FRAME_NAME = re.compile(_COMPOUND.format(r"banner|breadcrumbs?|footer|menu|nav|navbar|navigation|sidebar|toolbar"), re.IGNORECASE)
INSERTED_NAME = re.compile(
    _COMPOUND.format(r"ads?|advert|adverts|advertisement|advertising|cookies?|consent|newsletter|notice|popup|promo|promotion|related|share|sharing|social|sponsor|sponsored|subscribe|widget"),
    re.IGNORECASE,
)
COMMENT_NAME = re.compile(_COMPOUND.format("comments?|disqus"), re.IGNORECASE)
HOLDS_TEXT = frozenset("html body main article".split())  # never set apart by their names, but for an article inside another one
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACES = re.compile(r"\s+")


def set_apart(name: str, attributes: str | None, in_article: bool) -> str | None:
    """Why a block is no main text: ``frame``, ``inserted`` or ``comments``; None if it may be."""
    if name in FRAME or name == "header" and not in_article:
        return "frame"
    if name in INSERTED:
        return "inserted"
    if not attributes or name in HOLDS_TEXT and not (name == "article" and in_article):
        return None
    names = [n for values in NAMES.findall(attributes) for n in "".join(values).split()]
    kinds = (("comments", COMMENT_NAME), ("frame", FRAME_NAME), ("inserted", INSERTED_NAME))
    return next((kind for kind, pattern in kinds if any(map(pattern.fullmatch, names))), None)


def lines(html: str) -> list[tuple[str, int, bool]]:
    """The page's lines of text, each with its weight and whether an article or main element holds it.

    The weight is the number of characters, in an article or main element all and elsewhere those outside links. Empty
    lines stand around these elements and where a part of the page's frame outside them is left out.
    """
    out: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    in_link = False
    in_article = 0
    apart, depth, kind = "", 0, None  # the element that is being left out, how many of its name are open, and why

    def end_line() -> None:
        text = SPACES.sub(" ", unescape("".join(parts))).strip()
        if text:
            link = SPACES.sub(" ", unescape("".join(linked))).strip()
            out.append((text, len(text) if in_article else len(text) - len(link), in_article > 0))
        parts.clear()
        linked.clear()

    at = 0
    for found in TOKEN.finditer(html):
        if not apart and found.start() > at:
            parts.append(html[at : found.start()])
            if in_link:
                linked.append(parts[-1])
        at = found.end()
        if found["name"] is None:
            continue
        name, closes = found["name"].lower(), found["close"] == "/"
        if apart:
            if name == apart:
                depth += -1 if closes else 1
            # An article inside the frame shows that an end tag is missing; in comments, each may be one.
            if depth and not (name in ("article", "main") and not closes and kind == "frame"):
                continue
            apart = ""
            if closes:
                continue
        if name in INLINE:
            if name == "a":
                in_link = not closes
            elif name == "br":
                parts.append(" ")
            continue
        end_line()
        in_link = False
        if name in ("article", "main"):
            before, in_article = in_article, max(0, in_article + (-1 if closes else 1))
            if not before or not in_article:
                out += [("", 0, False)] * WINDOW
        if closes or name in VOID:
            continue
        kind = set_apart(name, found["attributes"], in_article > (name == "article"))
        if kind:
            if name == "article":
                in_article -= 1
            if not in_article and kind != "inserted":
                out += [("", 0, False)] * WINDOW
            apart, depth = name, 1
    if not apart:
        parts.append(html[at:])
    end_line()
    return out


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block; empty for a null page or one without text."""
    found = lines(html or "")
    weights = [w for _, w, _ in found] + [0] * (WINDOW - 1)
    stretches: list[tuple[int, bool, list[str]]] = []
    size, inside, kept = 0, False, []
    for i, (text, weight, in_article) in enumerate(found):
        if sum(weights[i : i + WINDOW]) < SURGE:  # a dive
            if kept:
                stretches.append((size, inside, kept))
            size, inside, kept = 0, False, []
        elif text and (weight > 0 or kept):
            size += weight
            inside |= in_article
            kept.append(text)
    if kept:
        stretches.append((size, inside, kept))
    largest = max((size for size, _, _ in stretches), default=0)
    return "\n".join(text for size, inside, kept in stretches if inside or size >= MAIN_SHARE * largest for text in kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: the id column and ``text``, the whole main text.

    A null page gives an empty text. Repeated rows stay repeated; other columns are not read.
    """
    kind = pages.schema[id_col].dataType.simpleString()

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], texts], ["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(extract, f"id {kind}, text string").withColumnRenamed("id", id_col)
