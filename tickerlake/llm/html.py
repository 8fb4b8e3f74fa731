"""Main text of web pages, with the template of each host deduced from its pages.

A page is read as text blocks, each known by its text and its containers (tag,
class and id). Blocks that occur equally often on every page of a host form an
equivalence class. A class that stands on nearly all pages is part of the
host's template if its blocks keep their order, and if on the page at hand it
nests with the other classes, that is, lies in one slot of them or they in one
of its own. What fills the slots is the page's text: the blocks of its article
container if it has one, else all blocks. Copies of a page count once.

Containers whose tag or name marks them as menu, header, footer, sidebar,
notice, advert, form or comments never count. Inside an article only a tag or a
whole name that means an advert or comments does; the template decides the rest.

NULL and empty pages have an empty text. Repeated rows are each treated. Hosts
with fewer than ``MIN_PAGES`` different pages give too little evidence and have
no template. The time to read a page grows with its length, broken markup
included; pages are never cut.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickerlake.llm.stages import checkpointed

#: Pages that a host must have, and the share of them that a template block stands on.
MIN_PAGES = 10
MIN_SHARE = 0.95
#: Template blocks of all hosts together that may be sent to every task, and the parts that a host's pages are dealt in beyond that.
MAX_BROADCAST = 500_000
HOST_PARTS = 64

_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_PARTS = re.compile(r"[^a-z0-9]+")

#: Elements whose content is not text of the page, up to their closing tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "object", "xmp"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements and roles that hold no main text, and parts of class names and ids that say the same.
MARKED_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
MARKED_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
#: Whole class names and ids of reader comments, whose entries are often article containers of their own, and of adverts.
COMMENT_NAMES = {"comment", "comments"}
ADVERT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored"}
_CLOSED_BY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option"}


class Block:
    """A run of text between block borders; ``token`` stands for its text and containers."""

    __slots__ = ("main", "marked", "text", "token")

    def __init__(self, text: str, path: int, marked: bool, main: bool) -> None:
        self.text, self.token, self.marked, self.main = text, _token(path, text), marked, main


def _token(path: int, text: str) -> int:
    return xxh64_intdigest(text.encode("utf-8", "replace"), path) - (1 << 63)


def tags(html: str) -> Iterator[tuple[str, bool, str, str, int]]:
    """Text before each tag, whether it closes, its name, its attributes and where it ends; the last text has no name."""
    at = start = 0
    quotes = True
    while (opened := html.find("<", at)) >= 0:
        if html.startswith("<!--", opened):
            end = html.find("-->", opened + 4)
            end = len(html) if end < 0 else end + 3
            yield html[start:opened], False, "", "", end
            at = start = end
            continue
        tag = _TAG.match(html, opened + 1)
        if tag is None and html[opened + 1 : opened + 2] not in ("!", "?"):
            at = opened + 1
            continue
        begin = tag.end() if tag else opened + 1
        whole = _ATTRIBUTES.match(html, begin) if quotes and tag else None
        # after a quote that never ends, tags end at the next bracket
        quotes = quotes and (whole is not None or tag is None)
        end = whole.end() if whole else html.find(">", begin) + 1
        if not end:
            break
        skip = yield html[start:opened], bool(tag and tag[1]), tag[2].lower() if tag else "", html[begin : end - 1], end
        at = start = max(end, skip or 0)
    yield html[start:], False, "", "", len(html)


def blocks(html: str) -> Iterator[Block]:
    """The text blocks of a page in order; unclosed and stray tags are tolerated."""
    # name, path, marked for good, marked by a part of a name, main
    stack: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
    opened: Counter[str] = Counter()
    held: list[str] = []

    def flush() -> Iterator[Block]:
        text = _SPACE.sub(" ", unescape("".join(held))).strip()
        held.clear()
        if text:
            _, path, marked, named, main = stack[-1]
            yield Block(text, path, marked or named, main)

    found, skip = tags(html), None
    while True:
        try:
            before, closes, name, attributes, at = found.send(skip)
        except StopIteration:
            break
        skip = None
        held.append(before)
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                held.append(" ")
            continue
        yield from flush()
        if closes:
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, at)
            skip = close.end() if close else len(html)
            continue
        if stack[-1][0] in _CLOSED_BY_BLOCK or (stack[-1][0] == name and name in _CLOSED_BY_SAME):
            opened[stack.pop()[0]] -= 1
        if name in VOID or attributes.rstrip().endswith("/"):
            continue
        names = " ".join(m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)).lower() if attributes else ""
        _, path, marked, named, main = stack[-1]
        whole = set(names.split())
        opens_main = name in ("article", "main") or "main" in whole
        if name not in ("html", "body"):
            marked = marked or name in MARKED_TAGS or not COMMENT_NAMES.isdisjoint(whole) or (main and not opens_main and not ADVERT_NAMES.isdisjoint(whole))
            # "has-sidebar" or "search-results" may describe the page around an article, and "social-history" a part of it
            named = not opens_main and not main and (named or not MARKED_NAMES.isdisjoint(_PARTS.split(names)))
        stack.append((name, xxh64_intdigest(f"{name}.{names}".encode("utf-8", "replace"), path), marked, named, main or opens_main))
        opened[name] += 1
    yield from flush()


EVERY_PAGE = _token(0, "page")


def template_places(tokens: Sequence[int], classes: Sequence[Sequence[int]]) -> set[int]:
    """Places of a page's tokens that its host's template fills; the classes come by falling weight.

    A class counts on the page if its tokens stand there in order, once or
    repeatedly, and nest with those of the classes before.
    """
    at: dict[int, list[int]] = {}
    for place, token in enumerate(tokens):
        at.setdefault(token, []).append(place)
    accepted: list[list[int]] = []
    for members in classes:
        places = sorted(place for token in members for place in at.get(token, ()))
        size = len(members)
        if not places or len(places) % size or any(tokens[place] != members[i % size] for i, place in enumerate(places)):
            continue
        rounds = [places[i : i + size] for i in range(0, len(places), size)]
        if all(_nests(inner, outer) or _nests(outer, inner) for inner in rounds for outer in accepted):
            accepted += rounds
    return {place for places in accepted for place in places}


def _nests(inner: list[int], outer: list[int]) -> bool:
    """Whether all of ``inner`` lies in one slot of ``outer``, before or after it included."""
    return bisect_left(outer, inner[0]) == bisect_left(outer, inner[-1])


def main_text(html: str | None, classes: Sequence[Sequence[int]] = ()) -> str:
    """The text in the slots of the host's template: blocks joined by an empty line."""
    found = [b for b in blocks(html or "") if not b.marked]
    filled = template_places([b.token for b in found], classes) if classes else ()
    slots = [b for i, b in enumerate(found) if i not in filled]
    main = any(b.main for b in found)
    return "\n\n".join(b.text for b in slots if b.main or not main)


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host the classes of its template, each as its tokens in page order.

    A token's occurrence vector is held as a digest of the pages that it stands
    on and how often, which partial aggregates add up, so a host with very many
    pages needs no more memory than others.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = [b.token for b in blocks(html or "") if not b.marked]
                page = xxh64_intdigest(b"".join(t.to_bytes(8, "little", signed=True) for t in found)) - (1 << 63)
                first = {token: place for place, token in reversed(list(enumerate(found)))}
                rows += [(host, EVERY_PAGE, page, 1, -1), *((host, token, page, times, first[token]) for token, times in Counter(found).items())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), *[pa.int64()] * 4), strict=True)], ["host", "token", "page", "times", "place"])

    found = pages.select("host", "html").mapInArrow(tokens, "host string, token long, page long, times long, place long").distinct()
    place = F.struct("page", "place")
    counts = found.groupBy("host", "token").agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.min(place)["place"].alias("first"), F.max(place)["place"].alias("last"))
    hosts = counts.where(F.col("token") == EVERY_PAGE).select("host", F.col("pages").alias("all_pages")).where(F.col("all_pages") >= MIN_PAGES)
    frequent = counts.where(F.col("token") != EVERY_PAGE).join(hosts, "host").where(F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    # tokens of a class share all pages, so "first" and "last" are places on the same two pages
    classes = frequent.groupBy("host", "pages", "vector").agg(F.array_sort(F.collect_list(F.struct("first", "last", "token"))).alias("members"))
    ordered = classes.where(F.col("members.last") == F.array_sort("members.last"))
    weighted = F.struct((-F.col("pages")).alias("a"), (-F.size("members")).alias("b"), F.col("members.token").alias("tokens"))
    return ordered.groupBy("host").agg(F.array_sort(F.collect_list(weighted))["tokens"].alias("template"))


def with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """The pages with their host's template, without bringing the pages of a host together.

    Templates go to every task while their measured size allows; beyond that the
    pages of a host are dealt in parts, and its template is copied to each.
    """
    size = templates.agg(F.sum(F.size(F.flatten("template")) + 1)).first()[0] or 0
    if size <= MAX_BROADCAST:
        return pages.join(F.broadcast(templates), "host", "left")
    parts = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).cast("int")).join(parts, ["host", "part"], "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``page_id``, ``url``, ``html``: page_id, url and the page's main ``text``."""
    hosted = pages.select("page_id", "url", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"), "html")
    matched = with_templates(hosted, checkpointed(host_templates(hosted))).select("page_id", "url", "html", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), template.as_py() or ()) for html, template in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return matched.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
