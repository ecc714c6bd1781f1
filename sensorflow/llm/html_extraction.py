"""Main text of web pages, by templates deduced from pages of the same host.

**Template.**  A token is an element at its place: its name and classes, below the elements around it.  Numbers in names
count as equal, and ids of articles are left out, as they tell pages apart and not places.  A block of text at its place is
a token too.  A token's occurrence vector says how often it stands on each page of the host.  Tokens that share a vector form
an equivalence class: what a template prints together.  Elements are valid if they are on most pages of the host, and texts
if they are on nearly all.  A valid text in the class of an element around it is printed by the template.  All other text
fills the template's slots.

**Main slot.**  Slots of menus, adverts, forms, comments and the like go, by element name and class.  Inside an article, names that can
only mean foreign text (comments, adverts, related articles) still count.  Others prove nothing there, so only what the
template prints under them goes.  A header outside of articles goes unless it holds the page's only main heading.  The main slot is the
template's article element, or else the innermost one that holds all of the text that is left.  Text that the template prints
elsewhere goes too, unless it is most of the slot's text: then the pages are near copies, and what they share is their content.
A printed heading stays where text of the page's own follows, as recipes share "Ingredients".

Vectors are never built: each page adds a hash of its id and the token's count, and equal sums mean equal vectors.  So a host
may have any number of pages.

Defined results: a NULL page or one without text gives an empty text.  A NULL URL counts as a host of its own.  A page without
its host's main slot gives all of its text but the boilerplate, and one that holds only printed text keeps it.  With fewer
than three pages of a host, no text counts as printed.  Rows that repeat a ``page_id`` each give a row.
Other columns are neither read nor returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.url_filter import url_parts
from sensorflow.session import checkpointed, ship_package

# Elements within a line of text: they neither end a block nor belong to the structure.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
RAW = frozenset("script style title textarea noscript iframe template svg".split())
# An open element of these ends where the next of its kind begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
BOILERPLATE_ELEMENTS = frozenset("head nav menu footer aside form button select dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored"
    " subscribe".split()
)
# These mean foreign text inside an article too, unless the name only says that there is some, as in ``has-comments``.
FOREIGN_WORDS = frozenset("ad ads advert advertisement adverts advertising comment comments disqus related sponsor sponsored".split())
TELLING_PREFIXES = frozenset("has is no show with without".split())
MAIN_ELEMENTS = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ON_MOST_PAGES, ON_NEARLY_ALL_PAGES = 0.5, 0.9
LEAST_PAGES = 3
# These stand for the element's name in tokens that are text, the second below names that suggest boilerplate.
TEXT, NAMED_TEXT = "#text", "#named"
BROADCAST_HOSTS = 200_000

_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^<>])*+)>)""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")


class Token(NamedTuple):
    """An element at its place."""

    key: int
    parent: int
    element: str
    boilerplate: bool
    # The name suggests boilerplate, but only the template can tell.
    doubtful: bool
    in_article: bool
    # The key of the header around it that stands outside of articles, or 0.
    header: int


ROOT = Token(0, -1, "", False, False, False, 0)


def _token(parent: Token, element: str, attributes: str) -> Token:
    import xxhash

    found = (value.strip("\"'").lower() for kind, value in _NAMES.findall(attributes) if element not in MAIN_ELEMENTS or kind.lower() != "id")
    names = re.sub(r"\d+", "0", " ".join(sorted(found)))
    parts = [re.findall(r"[a-z]+", name) for name in names.split()] if element not in (*MAIN_ELEMENTS, "html", "body") else []
    words = {word for part in parts for word in part}
    in_article = parent.in_article or element in MAIN_ELEMENTS
    suspect = bool(words & BOILERPLATE_WORDS)
    foreign = any(FOREIGN_WORDS & {*part} for part in parts if part and part[0] not in TELLING_PREFIXES)
    out = element in BOILERPLATE_ELEMENTS or foreign or (suspect and not in_article)
    is_header = not in_article and (element == "header" or "header" in words)
    key = xxhash.xxh64_intdigest(f"{parent.key} {element} {names}") >> 1
    doubtful = parent.doubtful or is_header or (suspect and in_article)
    return Token(key, parent.key, element, parent.boilerplate or out, doubtful, in_article, parent.header or (key if is_header else 0))


def _text_key(around: Token, text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(f"{around.key} {TEXT} {text}") >> 1


def parse(html: str) -> tuple[dict[Token, int], list[tuple[Token, str]]]:
    """How often each token stands on a page, and the page's blocks of text in order, each with the token around it."""
    counts = {ROOT: 1}
    known: dict[tuple[int, str, str], Token] = {}
    around, open_ = [ROOT], {}
    blocks, runs, at = [], [], 0

    def end_block() -> None:
        if text := _SPACE.sub(" ", "".join(runs)).strip(" "):
            blocks.append((around[-1], text))
        runs.clear()

    while found := _MARKUP.search(html, at):
        if found.start() > at:
            runs.append(unescape(html[at : found.start()]))
        at = found.end()
        element = (found[2] or "").lower()
        if not element or element in INLINE:
            continue
        end_block()
        if found[1]:
            if open_.get(element):
                while (last := around.pop().element) != element:
                    open_[last] -= 1
                open_[element] -= 1
        elif element in RAW:
            end = re.compile(f"</{element}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif element not in VOID:
            top = around[-1].element
            if top == "p" or (top == element and element in SELF_ENDING):
                open_[top] -= 1
                around.pop()
            role = (around[-1].key, element, found[3])
            token = known.get(role) or known.setdefault(role, _token(around[-1], element, found[3]))
            counts[token] = counts.get(token, 0) + 1
            open_[element] = open_.get(element, 0) + 1
            around.append(token)
    runs.append(unescape(html[at:]))
    end_block()
    main_headings = [token.header for token, _ in blocks if token.element == "h1"]
    kept = {0, *main_headings} if len(main_headings) == 1 else {0}
    return counts, [(token, text) for token, text in blocks if token.header in kept]


def main_text(html: str | None, slot: int | None, printed: list[int] | None) -> str:
    """The text of a page's main slot, or of the whole page if it lacks the slot, without boilerplate and ``printed`` texts."""
    counts, blocks = parse(html or "")
    inside = {slot}
    for token in counts:  # parents come before what they hold
        if token.parent in inside:
            inside.add(token.key)
    if not any(token.key == slot for token in counts):
        inside = {token.key for token in counts}
    held = [(token, text) for token, text in blocks if token.key in inside and not token.boilerplate]
    own, leads = [], False  # from the end, so that each heading knows what follows
    for token, text in reversed(held):
        if not printed or _text_key(token, text) not in printed:
            leads = True
        elif token.element not in HEADINGS or token.doubtful:
            leads = False
        if leads:
            own.append(text)
    return " ".join(reversed(own)) or " ".join(text for _, text in held)


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page, host, html in zip(batch["page_id"].to_pylist(), batch["host"].to_pylist(), batch["html"]):
            counts, blocks = parse(html.as_py() or "")
            sizes = dict.fromkeys((t.key for t in counts), 0)
            texts: dict[tuple[int, int, str, int], int] = {}
            for token, text in blocks:
                if not token.boilerplate:
                    sizes[token.key] += len(text)
                    block = (_text_key(token, text), token.key, NAMED_TEXT if token.doubtful else TEXT, len(text))
                    texts[block] = texts.get(block, 0) + 1
            for token in reversed(counts):  # what an element holds counts towards it, also below elements of this page alone
                if token.parent in sizes and not token.boilerplate:
                    sizes[token.parent] += sizes[token.key]
            rows += [(host, t.key, t.parent, t.element, page, n, sizes[t.key]) for t, n in counts.items() if not t.boilerplate]
            rows += [(host, key, parent, kind, page, n, n * size) for (key, parent, kind, size), n in texts.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, _TOKEN.types)], _TOKEN.names)


_TOKEN = pa.schema(
    [("host", pa.string()), ("token", pa.int64()), ("parent", pa.int64()), ("element", pa.string()), ("page_id", pa.int64()), ("n", pa.int64()), ("size", pa.int64())]
)


def _template(key: tuple, tokens: pd.DataFrame) -> pd.DataFrame:
    """Nests a host's classes, and picks the slot of the main text and the texts that the template prints."""
    rows = {row.token: row for row in tokens.itertuples()}

    def around(token: int) -> Iterator[int]:
        while (token := rows[token].parent) in rows:
            yield token

    elements = [row for row in rows.values() if row.element not in (TEXT, NAMED_TEXT)]
    texts = [row for row in rows.values() if row.element in (TEXT, NAMED_TEXT)]
    printed = {text.token for text in texts if any(rows[e].vector == text.vector for e in around(text.token))}
    named = [[row for row in elements if row.element == name] for name in MAIN_ELEMENTS]
    slot = next((max(found, key=lambda row: row.size).token for found in named if found), 0)
    certain = {t for t in printed if rows[t].element == NAMED_TEXT}
    sizes = [sum(rows[t].size for t in some if slot in around(t)) for some in (printed - certain, certain)]
    if 2 * sizes[0] > rows[slot].size - sizes[1]:
        printed = certain
    left = {row.token: row.size for row in elements}
    for text in printed:
        for element in around(text):
            left[element] -= rows[text].size
    while not any(named) and (below := [row for row in elements if row.parent == slot]):
        best = max(below, key=lambda row: left[row.token])
        if left[best.token] < left[slot] or best.element in SELF_ENDING:
            break
        slot = best.token
    return pd.DataFrame({"host": [key[0]], "slot": [slot], "printed": [sorted(printed)]})


def templates(pages: DataFrame) -> DataFrame:
    """The main slot and the printed texts of each host's template, from ``page_id``, ``host`` and ``html``."""
    found = pages.select("page_id", "host", "html").mapInArrow(
        _page_tokens, "host string, token long, parent long, element string, page_id long, n long, size long"
    )
    vector = F.sum(F.xxhash64("page_id", "n").cast("decimal(20,0)")).cast("string").alias("vector")
    tokens = found.groupBy("host", "token", "parent", "element").agg(F.count(F.lit(1)).alias("pages"), vector, F.sum("size").alias("size"))
    is_text = F.col("element").isin(TEXT, NAMED_TEXT)
    tokens = checkpointed(tokens.where(~is_text | (F.col("pages") >= LEAST_PAGES)))
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    share = F.when(is_text, ON_NEARLY_ALL_PAGES).otherwise(ON_MOST_PAGES)
    valid = tokens.join(totals, "host").where(F.col("pages") >= share * F.col("all_pages"))
    return valid.groupBy("host").applyInPandas(_template, "host string, slot long, printed array<long>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (``page_id``, ``url``, ``html``)."""
    ship_package(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    found = checkpointed(templates(hosted))
    if found.count() <= BROADCAST_HOSTS:  # else pages are dealt out by host
        found = F.broadcast(found)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["html"], batch["slot"].to_pylist(), batch["printed"].to_pylist())
            texts = [main_text(html.as_py(), slot, printed) for html, slot, printed in rows]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = hosted.join(found, "host", "left").select("page_id", "url", "html", "slot", "printed")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
