"""The main text of web pages, by two passes over their blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm.corpus import ArrowSink, arrow_rows

#: Frequent short words of English, German, French and Spanish. Running text is full of them; menus are not.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his if in is it its more not of on
    one or our out she so than that the their there they this to was we were what when which who will with you
    aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat
    ich im ist mit nach nicht noch nur oder sich sie sind um und uns vom von vor war wie wird wir zu zum zur über
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas
    plus pour que qui sa se ses son sont sur un une vous
    al como con del desde el ella ellos era esta este fue ha hay la las lo los me mi muy más no o para pero por que
    se si sin sobre su sus también un una y ya
""".split())

#: Elements that never hold text of the article, with all that is in them.
SKIPPED = frozenset("nav footer aside form menu dialog select button noscript template svg iframe object canvas".split())
#: A class or id with one of these words marks a part that is not the article.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|cookies?|consent|notice|popup|modal|newsletter|"
    r"subscribe|comments?|disqus|replies|nav\w*|menu|breadcrumbs?|footer|masthead|related|recommended|share|social|"
    r"widget|pagination|login|search(?!-results?))(?:$|[\s_-])", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

SHORT_CHARS = 70
MAX_LINKED = 0.33
MIN_STOP_WORDS = 0.15


@dataclass
class Block:
    """Text between two block elements; ``linked`` characters lie in links, ``article`` if in an article element."""

    text: str
    linked: int
    article: bool
    heading: bool = False


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without those in parts that are never the article.

    An article element within such a part, or with such a class, is left out as well: it is a comment or a teaser. But
    markup may be broken: where a page has elements that are never closed, a part of their kind ends at an article.
    """
    tags = list(_MARKUP.finditer(html))
    unclosed = Counter()
    for tag in tags:
        unclosed[(tag["name"] or "").lower()] += -1 if tag["end"] else 1
    blocks, held, linked = [], [], 0
    skipping, depth, link, article, heading, at = "", 0, 0, 0, False, 0

    def close() -> None:
        nonlocal held, linked
        if text := " ".join("".join(held).split()):
            blocks.append(Block(text, linked, article > 0, heading))
        held, linked = [], 0

    for tag in tags:
        if not skipping and tag.start() > at:
            text = unescape(html[at:tag.start()])
            held.append(text)
            linked += len(text.strip()) if link else 0
        at = tag.end()
        name, closing = (tag["name"] or "").lower(), tag["end"] == "/"
        if not name:
            continue
        names = " ".join(filter(None, (x for m in _NAMES.finditer(tag["rest"]) for x in m.groups()))) if tag["rest"] else ""
        named = not closing and SKIPPED_NAMES.search(names) is not None
        if skipping and name == skipping:
            depth += -1 if closing else 1
            skipping = skipping if depth else ""
        elif name in ("article", "main") and not named and (not skipping or unclosed[skipping] > 0):
            close()
            skipping, link = "", 0
            article = max(0, article - 1) if closing else article + 1
        elif skipping:
            pass
        elif name == "a":
            link = 0 if closing else 1
        elif name not in INLINE:
            close()
            heading = not closing and re.fullmatch("h[1-6]", name) is not None
            if not closing and name not in VOID and name != "body" and name != "html" and (
                    name in SKIPPED or name == "header" and not article or named):
                skipping, depth, link = name, 1, 0
    if not skipping:
        held.append(unescape(html[at:]))
    close()
    return blocks


def stop_words(text: str) -> bool:
    """Whether a text has as many stop words as running text does."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * max(1, len(words))


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is main text by its links, length and stop words; None if that can't be told.

    A paragraph of an article may be full of links, which a list of links is not. On a page without any stop
    words, which is in another language, length and links decide alone.
    """
    dense = [stop_words(b.text) for b in blocks]
    running = dense if any(d and len(b.text) >= SHORT_CHARS for b, d in zip(blocks, dense, strict=True)) else [True] * len(blocks)
    labels = []
    for block, known, runs in zip(blocks, dense, running, strict=True):
        if block.linked > MAX_LINKED * len(block.text):
            labels.append(None if block.article and known else False)
        else:
            labels.append(True if runs and len(block.text) >= SHORT_CHARS else None)
    return labels


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by spaces; empty for a null or empty page.

    Blocks that the first pass leaves open take the label of the nearest decided block on either side, a
    heading that of the next one; if both sides differ, or are missing, an article element around the
    block decides.
    """
    blocks = page_blocks(html or "")
    labels = first_pass(blocks)
    before, last = [], None
    for label in labels:
        last = label if label is not None else last
        before.append(last)
    kept, after = [], None
    for block, label, earlier in zip(reversed(blocks), reversed(labels), reversed(before), strict=True):
        after = label if label is not None else after
        sides = {after if block.heading else earlier, after} - {None}
        if label or label is None and (sides.pop() if len(sides) == 1 and not block.article else block.article):
            kept.append(block.text)
    return " ".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of every page and ``n_chars``, its number of characters.

    Rows may repeat. A null ``html`` gives an empty text, an empty table no rows. Pages of any length are read whole.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ArrowSink(schema)
        for page_id, url, html in arrow_rows(batches, "page_id", "url", "html"):
            text = main_text(html)
            out.add(page_id, url, text, len(text), size=100 + len(text))
            if out.full():
                yield out.take()
        yield out.take()

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
