"""Main text of web pages, by deducing each host's page template.

A page is a row of tokens: tags, and runs of text between them. Tokens that one template
made occur equally often on every page, so tokens of a host that share their occurrence
vector form an equivalence class. Classes of enough tokens on enough different pages are
templates, of the whole host or of some of its pages. On a page their tokens lie nested, and
what is between them are slots. The article is the text in slots that no menu, header,
footer, notice, advert, form or comment section encloses.

Pages that differ in no token are copies and count once. Occurrence vectors are compared by
combined page hashes, which Spark adds up over any number of pages, so a host with a third of
all pages costs no task more than another.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import mix

#: Different pages that a class needs to be a template; on fewer, it may be chance.
MIN_PAGES = 8
#: Tokens that a class needs to be a template.
MIN_CLASS = 4

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<tag>/?[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>?"
    r"|(?P<text>(?:[^<]|<(?![/!?a-z]))+)",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strong sub sup time u var wbr".split()
)
UNCLOSED = frozenset(
    "area base br col dd dt embed hr img input li link meta option p source tbody td th thead tr track wbr".split()
)
ASIDE_TAGS = frozenset("head nav header footer aside form button select menu dialog object".split())
#: Elements made for the page's content, whatever their names say of the page's layout.
CONTENT_TAGS = frozenset("html body main article".split())
#: Words in an element's class, id or role that mark it as no part of the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer form gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice notices notification popup promo promoted related "
    "replies reply respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """``(tag, attributes, '')`` for each tag in lower case and ``('', '', text)`` for text;
    comments and the insides of scripts, styles and the like are left out."""
    for found in TOKEN.finditer(html):
        if found["text"] is not None:
            yield "", "", found["text"]
        elif found["tag"]:
            yield found["tag"].lower(), found["attributes"], ""


def token_hash(tag: str, attributes: str, text: str) -> int:
    """Links and other attributes vary by page; class, id and role belong to the template."""
    names = " ".join("".join(n) for n in NAMES.findall(attributes)) if attributes else ""
    return xxhash.xxh64_intdigest(f"{tag}\0{names}\0{' '.join(text.split())}") >> 1


def named_aside(attributes: str) -> bool:
    """Whether an element's names say that it holds something other than the article."""
    names = " ".join("".join(n) for n in NAMES.findall(attributes)) if attributes else ""
    return not ASIDE_NAMES.isdisjoint(re.split(r"[\s_-]+", names.lower()))


def enclosed(page: list[tuple[str, str, str]], by_name: bool = True) -> list[tuple[bool, bool]]:
    """For each token, whether an aside encloses it and whether an ``article`` or ``main`` does.

    Names mark no element that holds the page's content: the body, ``main`` or the first
    article. An article inside another is a comment or the like, so there they count.
    """
    elements, home, open_ = [(0, "", "")], [], [0]  # parent, tag, attributes
    for tag, attributes, _ in page:
        if tag[:1] == "/":
            level = next((n for n in range(len(open_) - 1, 0, -1) if elements[open_[n]][1] == tag[1:]), 0)
            if level:
                del open_[level:]
        elif tag and tag not in UNCLOSED and not attributes.endswith("/"):
            elements.append((open_[-1], tag, attributes))
            open_.append(len(elements) - 1)
        home.append(open_[-1])

    by_tag, in_article, content, found = [False], [False], {0}, False
    for at, (parent, tag, _) in enumerate(elements[1:], 1):
        by_tag.append(by_tag[parent] or tag in ASIDE_TAGS)
        in_article.append(in_article[parent] or tag == "article")
        if tag in CONTENT_TAGS and not by_tag[at] and not (tag == "article" and in_article[parent]):
            content.add(at)
            if tag != "article" or not found:
                while parent not in content:
                    content.add(parent)
                    parent = elements[parent][0]
            found |= tag == "article"
    state = [(False, False)]
    for at, (parent, tag, attributes) in enumerate(elements[1:], 1):
        out, inside = state[parent]
        out = out or by_tag[at] or (by_name and at not in content and named_aside(attributes))
        state.append((out, inside or tag in ("article", "main")))
    return [state[at] for at in home]


def template_words(page: list[tuple[str, str, str]], aside: list[bool], template: Mapping[int, int]) -> set[int]:
    """The places of text that belongs to a template, which names the class of each token.

    A class counts on a page if its tokens come in one order each time and cross no larger
    class. Constant text without a slot between the tokens of its class is itself what fills
    the slot around it, such as an article that several pages quote.
    """
    hashes = [token_hash(*t) if t[0] or t[2].strip() else 0 for t in page]
    places = defaultdict(list)
    for at, token in enumerate(hashes):
        if token in template:
            places[template[token]].append(at)
    sizes = {}
    for name, own in places.items():
        row = [hashes[at] for at in own]
        size = len(set(row))
        if row == row[:size] * (len(row) // size):
            sizes[name] = size
    while True:
        words: set[int] = set()
        open_: list[list] = [["", 0, False, []]]  # class, tokens to come, has a filled slot, own text
        for at, token in enumerate(hashes):
            name = template.get(token)
            if name not in sizes:
                open_[-1][2] |= bool(token and page[at][2] and not aside[at])
                continue
            if open_[-1][0] != name:
                crossed = next((n for n in range(len(open_) - 1, 0, -1) if open_[n][0] == name), 0)
                if crossed:
                    del sizes[min((o[0] for o in open_[crossed:]), key=lambda c: (sizes[c], c))]
                    break
                open_.append([name, sizes[name], False, []])
            open_[-1][1] -= 1
            if page[at][2] and not aside[at]:
                open_[-1][3].append(at)
            if not open_[-1][1]:
                _, _, filled, own = open_.pop()
                if filled:
                    words.update(own)
                open_[-1][2] |= filled or bool(own)
        else:
            return words


def main_text(html: str | None, template: Mapping[int, int] | None = None) -> str:
    """The page's article as blocks joined by one space. Inside an ``article`` or ``main``
    element, if the page has one with text, else in the whole page. Where the names of
    elements would leave nothing of a page, they don't count."""
    page = list(tokens(html or ""))
    return _main_text(page, template, True) or _main_text(page, template, False)


def _main_text(page: list[tuple[str, str, str]], template: Mapping[int, int] | None, by_name: bool) -> str:
    places = enclosed(page, by_name)
    own = template_words(page, [out for out, _ in places], template) if template else ()
    inner: list[str] = []
    outer: list[str] = []
    block: list[str] = []

    def end_block(inside: bool) -> None:
        if words := unescape("".join(block)).split():
            outer.append(" ".join(words))
            if inside:
                inner.append(outer[-1])
        block.clear()

    before = (False, False)
    for at, ((tag, _, text), place) in enumerate(zip(page, places)):
        if text:
            if not place[0] and at not in own:
                block.append(text)
        elif tag.lstrip("/") not in INLINE or place != before:
            end_block(before[1])
        before = place
    end_block(before[1])
    return " ".join(inner or outer)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    Reads ``page_id``, ``url`` and ``html``. Null and empty pages have the empty text. Pages
    without a host in their address are taken as one more host. Repeated rows give repeated
    results, and an empty table gives an empty one.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", F.xxhash64(host).alias("host"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each page's tokens and how often it has them, in one value that copies share."""
        for batch in batches:
            packed = []
            for html in batch.column("html").to_pylist():
                seen = Counter(token_hash(*t) for t in tokens(html or "") if t[0] or t[2].strip())
                packed.append(np.array(sorted(seen.items()), np.int64).reshape(-1, 2).T.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(packed, pa.binary())], ["host", "page"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, found, parts = batch.column("host").to_numpy(), [], []
            for page in batch.column("page").to_pylist():
                seen, times = np.frombuffer(page, np.int64).reshape(2, -1)
                found.append(seen)
                parts.append(mix(np.uint64(xxhash.xxh64_intdigest(page)) + times.astype(np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(hosts, [len(f) for f in found])), pa.array(np.concatenate(found)), pa.array(np.concatenate(parts))],
                ["host", "token", "vector"],
            )

    different = hosted.select("host", "html").mapInArrow(count, "host long, page binary").distinct()
    templates = (
        different.mapInArrow(vectors, "host long, token long, vector long")
        .groupBy("host", "token").agg(F.bit_xor("vector").alias("vector"), F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= MIN_PAGES)
        .groupBy("host", "pages", "vector").agg(F.collect_list("token").alias("tokens"))
        .where(F.size("tokens") >= MIN_CLASS)
        .groupBy("host").agg(F.collect_list("tokens").alias("template"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, classes = [], batch.column("template")
            known: dict[int, dict[int, int]] = {}
            for at, (host, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
                if host not in known:
                    known[host] = {t: n for n, own in enumerate(classes[at].as_py() or ()) for t in own}
                texts.append(main_text(html, known[host]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return hosted.join(templates, "host", "left").select("page_id", "url", "html", "host", "template").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
