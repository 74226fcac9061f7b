"""The main text of web pages, by deducing each host's page template.

Elements and texts are tokens. A token's occurrence vector counts it on every page of
its host. Tokens with equal vectors form a class; a class with several elements, each
once on a page, belongs to the template, and classes nest as their elements do. What
all pages say alike is template text; the rest fills slots. The main slot is the
innermost template element that holds most of the text. A vector is kept as its sum of
random numbers, one for each page, so vectors add up in parallel and no task needs all
pages of a host.
"""

from __future__ import annotations

import re
import uuid
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.llm.batches import map_documents
from eventide.session import checkpoint_dir
from eventide.sources.tables import table_path

RAW = "script|style|noscript|template|textarea|title|iframe|svg|object"
TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:-->|\Z))|<({RAW})\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*|[^<>]*)>|<[!?][^<>]*>""", re.S | re.I)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "big", "cite", "code", "del", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end where the next of their kind begins, and those that hold them apart.
OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
FRAMES = {"html", "body", "main", "article", "section", "div", "center", "td", "ul", "ol", "dl", "table", "blockquote",
          "nav", "header", "footer", "aside", "form", "figure", "details", "fieldset"}
SLOTS = {"main", "article", "section", "div", "center", "td"}
# Elements, and words in their class, id or role, that mark what is not the article.
ASIDE = {"head", "nav", "menu", "footer", "aside", "form", "button", "select", "dialog", "fieldset", "audio", "video"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "aside", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "contentinfo", "cookie", "cookies", "copyright", "disclaimer", "footer", "gdpr",
    "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "popup", "promo", "promotion", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
LEAST_PAGES, LEAST_ELEMENTS, LEAST_PAGES_OF_TEXT = 3, 3, 8
SALTS = 32


class Page:
    """A page's texts and elements in order.

    ``texts`` holds (role, text) for each block outside menus, adverts and the like;
    ``elements`` (role, name, first text, end, characters, heading) for each element that can
    be a slot or a frame. A role is a hash of the names on the way down."""

    def __init__(self, html: str):
        self.texts, self.elements, self.chars = [], [], 0
        self.open = []  # name, role, hidden, element
        self.pieces = []
        at = 0
        for found in TOKEN.finditer(html):
            self.text(html[at:found.start()])
            at = found.end()
            if name := found[3]:
                self.tag(name.lower(), bool(found[2]), found[4])
        self.text(html[at:])
        self.close(0)

    def text(self, raw: str) -> None:
        if raw and not (self.open and self.open[-1][2]):
            self.pieces.append(unescape(raw) if "&" in raw else raw)

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.pieces = []
            if text:
                self.texts.append((xxhash.xxh3_64_intdigest(text, self.open[-1][1] if self.open else 0), text))
                self.chars += len(text)

    def close(self, depth: int) -> None:
        """Close all elements below ``depth``."""
        self.end_block()
        for _, _, _, element in self.open[depth:]:
            if element:
                element[3], element[4] = len(self.texts), self.chars - element[4]
        del self.open[depth:]

    def last(self, names: set, until: set = frozenset()) -> int | None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in names:
                return depth
            if self.open[depth][0] in until:
                return None
        return None

    def tag(self, name: str, ends: bool, attributes: str) -> None:
        if name in ("br", "hr"):
            self.pieces.append(" ")
            return
        if name in VOID:
            return
        inline = name in INLINE
        if ends:
            depth = self.last({name}, FRAMES if name not in FRAMES else frozenset())
            if depth is None:
                if not inline:
                    self.end_block()
            elif inline:
                # Inline elements leave the block open.
                del self.open[depth:]
            else:
                self.close(depth)
            return
        words = ""
        if "=" in attributes:
            words = " ".join(" ".join(m[2] or m[3] or m[4] or "" for m in NAMED.finditer(attributes)).lower().split())
        if not inline:
            depth = self.last({name} if name in OPEN_ENDED else {"p"}, FRAMES - {name})
            self.end_block() if depth is None else self.close(depth)
        above, role, hidden, _ = self.open[-1] if self.open else ("", 0, False, None)
        hidden = hidden or name in ASIDE or (name == "header" and self.last({"article", "main"}) is None) or (
            name == "article" and self.last({"article"}) is not None)
        if words and not hidden and name not in ("html", "body", "main"):
            hidden = not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", words)) and (
                name != "article" or "comment" in words)
        if hidden and inline:
            self.open.append((name, role, True, None))
            return
        element = None
        if not inline:
            role = xxhash.xxh3_64_intdigest(f"{name} {re.sub('[0-9]+', '', words)}", role)
            if not hidden and (name in FRAMES or name == "h1"):
                element = [role, name, len(self.texts), 0, self.chars]
                self.elements.append(element)
        self.open.append((name, role, hidden, element))


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def count_tokens(_, part: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences of every token on the pages of each host, added up over a slice."""
    found: dict = {}
    for host, html in zip(part.column("c0").to_pylist(), part.column("c1").to_pylist()):
        if not host or not html:
            continue
        page, mark = Page(html), xxhash.xxh3_64_intdigest(html)
        here: dict = {}
        for role, name, _, _, chars in page.elements:
            seen = here.setdefault(role, [0, 1, 0])
            seen[0] += 1
            seen[2] += chars
        for role, text in page.texts:
            seen = here.setdefault(role, [0, 0, 0])
            seen[0] += 1
            seen[2] += len(text)
        for role, (times, element, chars) in here.items():
            row = found.setdefault((host, role), [element, 0, 0, 0, 0, 0, 0])
            for i, x in enumerate((1, times, times * (mark & 0xFFFFFFFF), times * (mark >> 32), chars, page.chars), 1):
                row[i] += x
    rows = [[host, signed(role), *row] for (host, role), row in found.items()]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * 9, [pa.string()] + [pa.int64()] * 8)],
        ["host", "role", "element", "pages", "times", "v0", "v1", "chars", "page_chars"])


def templates(pages: DataFrame) -> DataFrame:
    """host, slots (roles of template elements that hold most of the text) and fixed
    (roles of texts that every page of a layout repeats), from (host, html)."""
    tokens = map_documents(pages, ["host", "html"], count_tokens,
                           "host string, role long, element long, pages long, times long, v0 long, v1 long, "
                           "chars long, page_chars long")
    tokens = tokens.groupBy("host", "role").agg(F.max("element").alias("element"), *[
        F.sum(c).alias(c) for c in ("pages", "times", "v0", "v1", "chars", "page_chars")])
    same = Window.partitionBy("host", "v0", "v1")
    text = F.col("element") == 0
    classes = (tokens.where((F.col("pages") >= LEAST_PAGES) & (F.col("times") == F.col("pages")))
               .withColumn("elements", F.sum("element").over(same))
               .withColumn("said", F.sum(F.when(text, F.col("chars")).otherwise(0)).over(same))
               .where(F.col("elements") >= LEAST_ELEMENTS))
    slot = ~text & (2 * F.col("chars") >= F.col("page_chars"))
    # Pages that are copies of each other would leave no text but the template's.
    fixed = text & (F.col("pages") >= LEAST_PAGES_OF_TEXT) & (2 * F.col("said") < F.col("page_chars"))
    return classes.where(slot | fixed).groupBy("host").agg(
        F.collect_list(F.when(slot, F.col("role"))).alias("slots"), F.collect_list(F.when(fixed, F.col("role"))).alias("fixed"))


def main_text(html: str | None, slots: list | None, fixed: list | None) -> str:
    """The text of the main slot, less the template's. Without a template the page's own
    elements decide."""
    page = Page(html or "")
    slots, fixed = set(slots or ()), set(fixed or ())
    holds = [e for e in page.elements if e[1] in SLOTS and 2 * e[4] >= page.chars]
    within = [e for e in holds if signed(e[0]) in slots] or holds
    first, end = 0, len(page.texts)
    if within:
        # Elements come in order of their start, so the last one is the innermost.
        chosen = within[-1]
        around = [e for e in page.elements if e[1] in SLOTS and e[2] <= chosen[2] and e[3] >= chosen[3]]
        whole = [e for e in around if e[1] in ("article", "main")]
        heads = [e[2] for e in page.elements if e[1] == "h1"]
        titled = [e for e in around if any(e[2] <= h < e[3] for h in heads)]
        # The article's own element, or else the innermost one, with its headline if there is any.
        chosen = ([e for e in whole if e in titled] or whole or titled or [chosen])[-1]
        first, end = chosen[2], chosen[3]
    return " ".join(text for role, text in page.texts[first:end] if signed(role) not in fixed)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    The text is the article without menus, adverts, forms, comments and the like, with
    character references decoded, white space inside a block as one space and one space
    between blocks. A null or empty page, or one without an article, has an empty text.
    Pages without a URL are read without a template. Repeated rows each give a row;
    other columns are not read."""
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    # As a table the templates have a known size, by which Spark picks the join.
    path = f"{checkpoint_dir(spark)}/page-templates-{uuid.uuid4().hex}"
    templates(hosted).write.parquet(path)
    # A host may have a large share of all pages, so its template goes to several tasks.
    known = spark.read.parquet(path).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = hosted.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    joined = dealt.join(known, ["host", "salt"], "left")

    def run(_, part):
        texts = [main_text(*row) for row in zip(*(part.column(c).to_pylist() for c in ("c4", "c2", "c3")))]
        return pa.RecordBatch.from_arrays(
            [part.column("c0"), part.column("c1"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_documents(joined, ["page_id", "url", "slots", "fixed", "html"], run,
                         f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")))
