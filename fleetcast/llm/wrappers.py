"""Main text of web pages, by wrappers inferred for each template of a host.

Pages of one host come from few templates, told apart by the outer elements
that hold their text. Each page is read as a stream of
tags and text slots, in which repetitions are folded to groups. Streams of the
same template are aligned step by step: where they differ, the unmatched part
becomes optional or merges with a repeated group. What results is a regular
expression without alternatives, the template's wrapper.

Every page is then matched against its wrapper, which gives each of its elements
a place there. So elements of the same name are told apart, and the text of one
place can be compared over all pages. Text that is equal on all of them belongs
to the template. The main text is the smallest part of the wrapper that holds
most of the text that varies and is no link; it is taken whole. A page that has
no text there is judged by itself.

Equal streams are counted before any alignment, and many different ones are
aligned in groups of bounded size, whose wrappers are aligned in turn.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import stored, table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
    r"|<(script|style|title|textarea|template|iframe|noscript|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>"""
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*|\d+")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track".split())
#: Elements whose end tag may be missing, and what ends them.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements, and words in class, id or role, that mark parts beside the main text.
BESIDE_TAGS = set("aside button dialog footer head header menu nav select".split())
BESIDE_WORDS = set(
    "ad ads adslot advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notification outbrain pagination popup promo promotion recommended related replies respond share sharing sidebar signup "
    "social sponsor sponsored subscribe taboola toolbar widget".split())
_LEAF = re.compile(r"(?:p|h\d|li|blockquote|pre)(?:\.|$)")
#: Elements that hold the page or its main text, whatever they are called.
HOLDERS = {"html", "body", "main", "article"}
MAIN = re.compile(r"(?:^|/)(?:article|main)\b")

#: Streams of one template that are aligned in one group.
TOGETHER = 64

_STREAMS = "host string, stream string, pages long"
_BLOCKS = "page_id long, url string, host string, slots array<string>, texts array<string>, links array<long>"
_SLOTS = "host string, value string, pages long, low long, high long, chars long, link_chars long"


def host(url):
    """The host of a URL column, in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def named(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name in a path, and whether it lies beside the main text.

    Names of forms and of elements that only a word marks begin with ``~``. A word says
    nothing about the elements that hold the page or its main text.
    """
    words = {w.lower() for m in _MARKS.findall(attributes) for w in _PARTS.findall("".join(m))} if "=" in attributes else set()
    name = tag + "".join(f".{w}" for w in sorted(words) if not w.isdigit())
    if tag in BESIDE_TAGS:
        return name, True
    marked = tag == "form" or tag not in HOLDERS and bool(words & BESIDE_WORDS)
    return "~" * marked + name, False


class Element:
    """An open element: its tag, name, place in the stream, and the plain inline elements open within."""

    def __init__(self, tag: str, name: str, beside: bool, place: int, around: tuple[list[str], int] | None):
        self.tag, self.name, self.beside, self.place, self.around = tag, name, beside, place, around
        self.inline: list[str] = []


class Block(NamedTuple):
    """One block of text: the names and places of the elements around it, and how much of it is in links."""

    slot: str
    places: tuple[int, ...]
    text: str
    linked: int


def read(page: str | None) -> tuple[list[str], list[Block]]:
    """The stream of a page, and its blocks.

    The slot of a block is the path of elements around it. Slots in elements
    that always lie beside the main text begin with ``!``. Unclosed and surplus
    tags are tolerated. A marked inline element is a block of its own, and the
    text around it stays in one.
    """
    stream: list[str] = []
    blocks: list[Block] = []
    stack = [Element("", "", False, -1, None)]
    text: list[str] = []
    linked = depth = at = 0

    def end_block() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            slot = ("!" if any(x.beside for x in stack) else "") + "/".join(x.name for x in stack[1:])
            blocks.append(Block(slot, tuple(x.place for x in stack[1:]), words, min(linked, len(words))))
            stream.append(f"#{slot}")
        text.clear()
        linked = 0

    def leave(i: int) -> None:
        nonlocal text, linked
        while len(stack) > i:
            end_block()
            last = stack.pop()
            if last.around:
                text, linked = last.around

    page = page or ""
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
            linked += (m.start() - at) * (depth > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if tag == "a":
                depth = max(0, depth - 1)
            if tag in stack[-1].inline:
                stack[-1].inline.remove(tag)
                continue
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    leave(i)
                    if tag not in CLOSED_BY and tag != "p":
                        stream.append(f"/{tag}")
                    break
            else:
                if tag not in INLINE:
                    end_block()
            continue
        if tag in EMPTY:
            text.append(" ")
            if tag == "hr":
                end_block()
            continue
        name, beside = named(tag, m[4])
        if tag == "a":
            depth += 1
        around = None
        if tag in INLINE:
            if name[0] != "~":
                stack[-1].inline.append(tag)
                continue
            around, text, linked = (text, linked), [], 0
        else:
            end_block()
            if stack[-1].tag == "p" or tag in CLOSED_BY.get(stack[-1].tag, ()):
                leave(len(stack) - 1)
        stack.append(Element(tag, name, beside, len(stream), around))
        stream.append(name)
    text.append(page[at:])
    leave(1)
    end_block()
    return stream, blocks


def template(name: str, blocks: list[Block]) -> str:
    """The host ``name`` with the outer elements around the text of a page."""
    outer = {"/".join([x for x in b.slot.split("/") if not _LEAF.match(x)][:4]) for b in blocks if b.slot[:1] != "!" and "~" not in b.slot}
    return "\n".join([name, *sorted(outer)])


def fold(stream: list[str]) -> tuple[list[str], list[int]]:
    """Folds adjacent repetitions of up to six tokens to one group, marked ``+``; also says how many tokens each result holds."""
    held = [1] * len(stream)
    for period in range(1, 7):
        out: list[str] = []
        sizes: list[int] = []
        i = 0
        while i < len(stream):
            part = stream[i:i + period]
            n = 1
            while stream[i + n * period:i + (n + 1) * period] == part:
                n += 1
            if n > 1 and len(part) == period:
                out.append(group(part, "+"))
                sizes.append(sum(held[i:i + n * period]))
                i += n * period
            else:
                out.append(stream[i])
                sizes.append(held[i])
                i += 1
        stream, held = out, sizes
    return stream, held


def folded(stream: list[str]) -> list[str]:
    return fold(stream)[0]


def group(tokens: list[str], mark: str) -> str:
    bare = tokens[0] if len(tokens) == 1 else f"({' '.join(tokens)})"
    return bare if bare[-1] in "+*?" and len(tokens) == 1 else bare + mark


def align(a: list[str], b: list[str]) -> list[str]:
    """One wrapper for all that either wrapper describes."""
    bare_a, bare_b = [x.rstrip("+*?") for x in a], [x.rstrip("+*?") for x in b]
    out: list[str] = []
    for kind, i, j, k, m in SequenceMatcher(None, bare_a, bare_b, autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y, bare in zip(a[i:j], b[k:m], bare_a[i:j]):
                marks = x[len(bare):] + y[len(bare):]
                many, maybe = set(marks) & set("+*"), set(marks) & set("?*")
                out.append(bare + ("*" if many and maybe else "+" if many else "?" if maybe else ""))
        else:
            out += [x.rstrip("+*?") + ("*" if x[-1] in "+*" else "?") for x in a[i:j] + b[k:m]]
    return folded(out)


def infer(streams: list[str]) -> str:
    """Aligns the streams of a template, from the most common to the rarest."""
    wrapper: list[str] = []
    for i, stream in enumerate(streams):
        tokens = [t for t in stream.split("\n") if t]
        wrapper = align(wrapper, tokens) if i else tokens
    return "\n".join(wrapper)


@lru_cache(maxsize=4096)
def places_in(wrapper: str, stream: str) -> list[str]:
    """Where each token of a folded stream lies in a wrapper: its number there, with ``+`` in repeated groups."""
    own, whole = ([t for t in x.split("\n") if t] for x in (stream, wrapper))
    found = [""] * len(own)
    matcher = SequenceMatcher(None, [t.rstrip("+*?") for t in own], [t.rstrip("+*?") for t in whole], autojunk=False)
    for i, k, n in matcher.get_matching_blocks():
        for j in range(n):
            found[i + j] = f"{k + j}{'+' * (whole[k + j][-1] in '+*')}"
    return found


def numbered_slots(held: list[int], blocks: list[Block]) -> list[str]:
    """The slots of ``blocks`` with each element's place in the folded stream, as in ``body@0/div@7/p@9``."""
    place = [i for i, n in enumerate(held) for _ in range(n)]
    return ["!" * (b.slot[:1] == "!") + "/".join(f"{name}@{place[i]}" for name, i in zip(b.slot.lstrip("!").split("/"), b.places))
            for b in blocks]


def set_aside(slots: pd.DataFrame) -> set[str]:
    """The slots in elements marked by a word, but for elements that hold most of the text."""
    held: Counter = Counter()
    marked = {}
    for slot, chars in zip(slots["value"], slots["chars"]):
        path = slot.split("/")
        marked[slot] = ["/".join(path[:i + 1]) for i, name in enumerate(path) if name[:1] == "~"]
        held.update(dict.fromkeys(marked[slot], chars))
    most = slots["chars"].sum() / 2
    return {slot for slot, around in marked.items() if any(held[x] <= most for x in around)}


def main_slots(slots: pd.DataFrame) -> list[str]:
    """The slots of the main text: all in the smallest element with most of the text that varies and is no link.

    ``slots`` has value, chars, link_chars and varies. Where no text varies, as on a single page, all of it counts.
    """
    own = slots[~slots["value"].str.startswith("!").astype(bool)]
    own = own[~own["value"].isin(set_aside(own))]
    own = own[own["link_chars"] * 2 <= own["chars"]]
    counts = own["varies"] if own["varies"].any() else ~own["varies"]
    weight: Counter = Counter()
    for slot, chars in zip(own["value"], (own["chars"] - own["link_chars"]) * counts):
        path = slot.split("/")
        for i in range(len(path) + 1):
            weight["/".join(path[:i])] += chars
    near = max((p for p in weight if weight[p] >= 0.7 * weight[""]), key=lambda p: (p.count("/") + bool(p), p), default="")
    # Paragraphs, and elements that repeat, are parts of a text.
    while near and (near[-1] == "+" or _LEAF.match(near.rpartition("/")[2].replace("@", "."))):
        near = near.rpartition("/")[0]
    return [s for s in own["value"] if not near or s == near or s.startswith(near + "/")]


def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts equal streams by template."""
    for batch in batches:
        streams: Counter = Counter()
        for name, page in zip(batch["host"], batch["html"]):
            stream, blocks = read(page)
            streams[template(name, blocks), "\n".join(folded(stream))] += 1
        yield pd.DataFrame([(*key, n) for key, n in streams.items()], columns=["host", "stream", "pages"])


def merge(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["pages", "stream"], ascending=[False, True])
    return pd.DataFrame({"host": rows["host"].iloc[:1], "stream": infer(rows["stream"].tolist()), "pages": rows["pages"].sum()})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper (``stream``) of every template (``host``) of ``pages`` (host, html)."""
    left = stored(pages.select("host", "html").mapInPandas(summarise, _STREAMS)
                  .groupBy("host", "stream").agg(F.sum("pages").alias("pages")), "page-streams")
    while True:
        sizes = left.groupBy("host").agg(F.count("*").alias("n")).where("n > 1").withColumnRenamed("host", "of")
        if sizes.isEmpty():
            return left
        dealt = left.join(sizes, F.col("host") == F.col("of"), "left").withColumn(
            "part", F.pmod(F.xxhash64("stream"), F.ceil(F.col("n") / TOGETHER)))
        left = stored(dealt.where("n is null").select("host", "stream", "pages").union(
            dealt.where("n > 1").select("host", "part", "stream", "pages").groupBy("host", "part").applyInPandas(
                lambda rows: merge(rows), _STREAMS)), "page-streams")


def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The template, folded stream and blocks of every page."""
    for batch in batches:
        out = []
        for page_id, url, name, page in zip(batch["page_id"], batch["url"], batch["host"], batch["html"]):
            stream, blocks = read(page)
            tokens, held = fold(stream)
            out.append((page_id, url, template(name, blocks), numbered_slots(held, blocks),
                        [b.text for b in blocks], [b.linked for b in blocks], "\n".join(tokens)))
        yield pd.DataFrame(out, columns=["page_id", "url", "host", "slots", "texts", "links", "stream"]).astype({"page_id": "Int64"})


def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers the elements of every slot by their places in the wrapper of the template."""
    for batch in batches:
        slots = []
        for own, stream, wrapper in zip(batch["slots"], batch["stream"], batch["wrapper"]):
            place = places_in(wrapper, stream)
            slots.append([re.sub(r"(?<=@)\d+", lambda m: place[int(m[0])], slot) for slot in own])
        yield batch.drop(columns=["stream", "wrapper"]).assign(slots=slots)


def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How much text each slot of a template has, and the least and greatest hash of what a page has there."""
    for batch in batches:
        found: dict[tuple[str, str], list[int]] = {}
        for name, slots, texts, links in zip(batch["host"], batch["slots"], batch["texts"], batch["links"]):
            own: dict[str, list[int]] = {}
            for slot, text, linked in zip(slots, texts, links):
                size = own.setdefault(slot, [0, 0, 0])
                size[:] = zlib.crc32(text.encode("utf-8", "surrogatepass"), size[0]), size[1] + len(text), size[2] + linked
            for slot, (mark, chars, linked) in own.items():
                pages, low, high, *sums = found.get((name, slot), (0, mark, mark, 0, 0))
                found[name, slot] = [pages + 1, min(low, mark), max(high, mark), sums[0] + chars, sums[1] + linked]
        yield pd.DataFrame([(*key, *n) for key, n in found.items()],
                           columns=["host", "value", "pages", "low", "high", "chars", "link_chars"])


def decide(slots: pd.DataFrame) -> pd.DataFrame:
    slots = slots.assign(varies=(slots["pages"] == 1) | (slots["low"] != slots["high"]))
    return pd.DataFrame({"host": slots["host"].iloc[:1], "main": [main_slots(slots)]})


def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for slots, texts, links, main in zip(batch["slots"], batch["texts"], batch["links"], batch["main"]):
            chosen = set(main) if main is not None else set()
            if chosen.isdisjoint(slots):
                own = pd.DataFrame({"value": slots, "chars": [len(t) for t in texts], "link_chars": links})
                chosen = set(main_slots(own.groupby("value", as_index=False).sum().assign(varies=True))) if len(own) else set()
            out.append("\n".join(text for slot, text in zip(slots, texts) if slot in chosen))
        yield batch[["page_id", "url"]].assign(text=out, n_chars=[len(t) for t in out])


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars. Blocks are joined by a line feed,
    white space within a block is one space, and character references are
    decoded. Null or empty pages, and pages without main text, give an empty
    text. Pages without a host in their URL count as one host.
    """
    known = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    wrappers = infer_wrappers(known).select(F.col("host").alias("of"), F.col("stream").alias("wrapper"))
    blocks = stored(known.mapInPandas(split, f"{_BLOCKS}, stream string").join(wrappers, F.col("host") == F.col("of")).drop("of")
                    .mapInPandas(match, _BLOCKS), "page-blocks")
    slots = blocks.select("host", "slots", "texts", "links").mapInPandas(measure, _SLOTS).groupBy("host", "value").agg(
        F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    main = stored(slots.groupBy("host").applyInPandas(decide, "host string, main array<string>"), "main-slots")
    return (blocks.join(main.withColumnRenamed("host", "of"), F.col("host") == F.col("of"), "left")
            .select("page_id", "url", "slots", "texts", "links", "main")
            .mapInPandas(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(table(spark, source_dir, "pages"))
