"""Extract the main text of web pages.

A page becomes a row of blocks: the text between block-level tags. Blocks inside menus, headers,
footers, sidebars, notices, adverts, forms and reader comments are left out, and so is everything
outside the article if the page marks one. The rest is classified twice:

1. Each block on its own: rows of links and copyright lines are boilerplate, long blocks with few links
   and enough function words are text. Where the whole page holds hardly any of the listed function words, it
   is in another language, and length and links decide alone. All other blocks stay open.
2. Open blocks take the label of the nearest decided neighbour, text if two are equally near; headings take
   that of what follows them. If no block of the page was decided as text, open blocks stay.

What lies in a marked article is never decided as boilerplate, so its short paragraphs and links stay.
An element without an end, such as a button, hides nothing but its tag; only scripts and styles reach to the end.
Null and empty pages give an empty text. Repeated rows are extracted one by one, empty tables give an empty table,
and other columns of the pages are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.quality import STOP_WORDS
from cdcflow.llm.words import in_parts

LONG_BLOCK = 70
STOP_DENSITY = 0.1
LINK_DENSITY = 0.5

MENU_LINKS = 3

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.S | re.I,
)
#: Elements whose content is no text of the page, with their ends.
_HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("noscript", "template", "svg", "iframe", "object", "title", "textarea", "select", "button")}
#: What a button, a choice or a title can't hold: it has no end of its own if one of these comes first.
_BEYOND = re.compile(r"<(?:p|h[1-6]|article|main|section|body|button|select|textarea)\b", re.I)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LEAVES = {"p", "li", "dt", "dd", "td", "th", "tr", "hr", "option", "legend", "caption", "figcaption", "pre", *_HEADINGS}
_CONTAINERS = {
    "html", "head", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset",
    "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "blockquote", "figure", "details", "summary", "address", "center",
}
_LEFT_OUT = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head"}
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
#: Parts of class names, ids and roles of what isn't the article.
_MARKS = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|sidebar|complementary|comments?|commentlist|disqus|repl(?:y|ies)"
    r"|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|header|masthead"
    r"|related|recommended|share|sharing|social|widget|toolbar|pagination|pager|search)(?![a-z])",
    re.I,
)
_READERS = re.compile(r"comment|disqus|repl(?:y|ies)", re.I)
#: Boxes that hold short versions of other articles, never the page's own.
_OTHER_ARTICLES = re.compile(r"readers|aside|nav|footer|menu|dialog|related|recommended|promo|sponsor|ad", re.I)
_COPYRIGHT = re.compile(r"\s*(?:©|\(c\)|copyright\b)", re.I)
_STOP = frozenset(STOP_WORDS)


@dataclass
class Block:
    text: str
    linked: float  # share of characters in links
    links: int
    heading: bool
    in_article: bool


def blocks(page: str) -> list[Block]:
    """The page's blocks outside menus, forms and the like, in page order."""
    found: list[Block] = []
    parts: list[str] = []
    linked = links = breaks = 0
    no_end: set[str] = set()
    in_link = heading = left_out_leaf = False
    open_tags: list[tuple[str, str, bool]] = []  # name, "" or why it is left out, in an article
    at = 0

    def end_block() -> None:
        nonlocal linked, links, breaks
        raw = "".join(parts)
        text = " ".join(unescape(raw).split())
        why, in_article = open_tags[-1][1:] if open_tags else ("", False)
        if text and not left_out_leaf and (not why or why == "header" and in_article and heading):
            found.append(Block(text, linked / max(1, len(raw)), links, heading, in_article))
        parts.clear()
        linked = links = breaks = 0

    while token := _TOKENS.search(page, at):
        if token.start() > at:
            piece = page[at : token.start()]
            parts.append(piece)
            if piece.strip():
                breaks = 0
            linked += len(piece) * in_link
        at = token.end()
        tag = (token["tag"] or "").lower()
        closing = bool(token["close"])
        if tag == "a":
            in_link = not closing
            links += in_link
        elif tag in _HIDDEN and not closing and tag not in no_end:
            end = _HIDDEN[tag].search(page, at)
            if not end:
                no_end.add(tag)
            elif tag in ("noscript", "template", "object", "svg") or not _BEYOND.search(page, at, end.start()):
                at = end.end()
        elif tag == "br":
            parts.append(" ")
            breaks += 1
            if breaks == 2:
                end_block()
        elif tag in _LEAVES or tag in _CONTAINERS:
            end_block()
            in_link = in_link and tag not in _CONTAINERS
            heading = tag in _HEADINGS and not closing
            names = "" if closing else " ".join(_NAMES.findall(token["rest"]))
            mark = _MARKS.search(names) if names else None
            left_out_leaf = tag in _LEAVES and bool(mark)
            if tag in _CONTAINERS and not closing:
                _, why, in_article = open_tags[-1] if open_tags else ("", "", False)
                if tag in ("article", "main") and not _OTHER_ARTICLES.match(why):
                    why, in_article = "", True
                if _READERS.search(names):
                    why = "readers"
                elif not why or why == "header":
                    own = tag if tag in _LEFT_OUT else mark[0].lower() if mark and tag not in ("html", "body", "article", "main") else why
                    why = own
                open_tags.append((tag, why, in_article))
            elif tag in _CONTAINERS:
                for i in range(len(open_tags) - 1, -1, -1):
                    if open_tags[i][0] == tag:
                        del open_tags[i:]
                        break
    if at < len(page):
        parts.append(page[at:])
    end_block()
    if any(b.in_article for b in found):
        found = [b for b in found if b.in_article]
    return found


def first_labels(found: list[Block]) -> list[bool | None]:
    """For each block True for text, False for boilerplate, None if the block alone doesn't tell."""
    words = [b.text.lower().split() if len(b.text) >= LONG_BLOCK and b.linked <= LINK_DENSITY else [] for b in found]
    stops = [sum(w.strip(".,;:!?") in _STOP for w in ws) for ws in words]
    known_language = sum(stops) >= STOP_DENSITY / 2 * sum(map(len, words))
    labels: list[bool | None] = [
        True if ws and (n >= STOP_DENSITY * len(ws) or not known_language) else False if _COPYRIGHT.match(b.text) and not b.in_article else None
        for b, ws, n in zip(found, words, stops, strict=True)
    ]
    row = 0  # where the present row of link blocks begins
    for i, block in enumerate([*found, None]):
        if block is None or block.linked <= LINK_DENSITY or block.in_article:
            if sum(b.links for b in found[row:i]) >= MENU_LINKS:
                labels[row:i] = [False] * (i - row)
            row = i + 1
    return labels


def final_labels(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """The labels, where open blocks take that of the nearest decided neighbour."""
    if True not in labels:
        return [label is None for label in labels]
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    final, following = [], None
    for i in range(len(found) - 1, -1, -1):
        label = labels[i]
        if label is not None:
            following = (i, label)
        elif found[i].heading and following:
            label = following[1]
        else:
            label = not min((abs(i - at), not value) for at, value in filter(None, (before[i], following)))[1]
        final.append(label)
    return final[::-1]


def main_text(page: str | None) -> str:
    """The text blocks of a page, each on a line."""
    found = blocks(page or "")
    return "\n".join(b.text for b, kept in zip(found, final_labels(found, first_labels(found)), strict=True) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, "html"):
        yield pa.RecordBatch.from_arrays([batch["page"], pa.array([main_text(h) for h in batch["html"].to_pylist()], pa.string())], ["page", "text"])


def extracted(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns in `keep`, the main `text` and `n_chars`, its length."""
    rows = pages.select(F.struct(*[pages[c] for c in keep]).alias("page"), pages["html"].alias("html"))
    found = rows.mapInArrow(_extract, f"page {rows.schema['page'].dataType.simpleString()}, text string")
    return found.select("page.*", "text", F.length("text").cast("long").alias("n_chars"))
