"""Main text of web pages with a style tree for each site.

The element trees of a host's pages are merged: branches with the same path of tags,
classes and ids are one node of the site's style tree. A node is important as far as
it differs from page to page, measured by the entropy of its layout (the presentation)
and of its text (the content). Menus, notices and the like repeat and score low; their
branches are removed from each page. Copies of a page count once, as all of a page's
text repeats on its copies. Elements that say what they are (nav, footer, a
class "comments" or "site-footer" ...) go on every site, also where too few pages are known to compare,
and an article element or a branch with most of a page's text always stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewatch.functions.workspace import job_folder

CONTENT_SHARE = 0.9  # weight of a node's text against its layout
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 5  # different pages from which a site's node is judged

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORDS = re.compile(r"[a-z]+")

_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "select", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "pre", "blockquote"} | _INLINE  # never judged alone
_KEPT = {"html", "body", "main", "article"}
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CHROME_TAGS = {"nav", "menu", "footer", "aside", "form", "dialog", "button", "head"}
_CHROME_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "promoted", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
_CHROME_PARTS = {"ad", "ads", "advert", "comment", "comments", "cookie", "cookies"}  # also when another word follows: "comment-list"
_STATES = {"has", "hide", "is", "no", "show", "with", "without"}  # "has-sidebar" tells of another element
_MODULUS = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E681 % _MODULUS


def names_chrome(name: str) -> bool:
    """Whether a class, id or role says that its element is no main text: by its last
    word, which names the thing ("top-menu", but not "menu-article")."""
    words = _WORDS.findall(name)
    return bool(words) and words[0] not in _STATES and (words[-1] in _CHROME_NAMES or words[0] in _CHROME_PARTS)


class Page:
    """The text of a page as runs (block, branch, text), and its branches as (parent,
    style path, tag, whether the element says it is no main text). A style path is a hash
    of the names from the root down, so that deep pages take no more room than flat ones."""

    def __init__(self, html: str):
        self.branches: list[tuple[int, int, str, bool]] = [(-1, 0, "html", False)]
        self.extent: list[list[int]] = [[0, 0]]  # the first run of each branch and the one after its last
        self._unclosed: Counter[str] = Counter()
        self.runs: list[tuple[int, int, str]] = []
        self._block = 0
        stack = [0]
        at = 0
        while True:
            tag = _TAG.search(html, at)
            if end := html[at : tag.start() if tag else len(html)]:
                self.runs.append((self._block, stack[-1], end))
            if not tag:
                self._leave(stack, 0)
                return
            at = tag.end()
            name = (tag[2] or tag[5] or "").lower()
            if not name:
                continue
            if tag[1] or tag[4]:
                self._close(stack, {name}, stop=set())
            else:
                attributes = tag[3] or tag[6] or ""
                if name in _RAW:
                    if not attributes.endswith("/"):
                        close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                        at = close.end() if close else len(html)
                elif name not in _VOID:
                    self._open(stack, name, attributes)
            if name == "br":
                self.runs.append((self._block, stack[-1], " "))
            elif name not in _INLINE:
                self._block += 1

    def _leave(self, stack: list[int], i: int) -> None:
        """Close the branches of ``stack`` from place ``i`` on."""
        for branch in stack[i:]:
            self.extent[branch][1] = len(self.runs)
            self._unclosed[self.branches[branch][2]] -= 1
        del stack[i:]

    def _close(self, stack: list[int], names: set[str], stop: set[str]) -> None:
        if not any(self._unclosed[n] > 0 for n in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            tag = self.branches[stack[i]][2]
            if tag in names:
                self._leave(stack, i)
                return
            if tag in stop:
                return

    def _open(self, stack: list[int], name: str, attributes: str) -> None:
        if name not in _INLINE:
            self._close(stack, {"p"}, stop={"table", "td", "th", "button"})
        if name in _CLOSES:
            self._close(stack, _CLOSES[name], stop={"ul", "ol", "dl", "table"} - {name})
        names = sorted({w for m in _NAMES.findall(attributes) for w in "".join(m).lower().split()}) if attributes else []
        chrome = name in _CHROME_TAGS or bool(attributes) and bool(_HIDDEN.search(attributes))
        chrome = chrome or name not in _KEPT and any(map(names_chrome, names))
        chrome = chrome or name == "header" and not (self._unclosed["article"] > 0 or self._unclosed["main"] > 0)
        path = f"{self.branches[stack[-1]][1]}/{'.'.join([name, *names])}".encode("utf-8", "surrogatepass")
        self.branches.append((stack[-1], xxhash.xxh3_64_intdigest(path) >> 1, name, chrome))
        self.extent.append([len(self.runs), 0])
        self._unclosed[name] += 1
        stack.append(len(self.branches) - 1)

    def inside(self, wanted: set[int]) -> list[bool]:
        """For each branch, whether it is one of ``wanted`` or lies in one."""
        found: list[bool] = []
        for i, (parent, *_) in enumerate(self.branches):
            found.append(i in wanted or parent >= 0 and found[parent])
        return found

    def text(self, repeated: set[int]) -> str:
        """The main text without the branches whose style path is in ``repeated``."""
        size = [0] * len(self.branches)
        chrome = self.inside({i for i, b in enumerate(self.branches) if b[3]})
        for _, branch, run in self.runs:
            size[branch] += 0 if chrome[branch] else len(run)
        for i in range(len(size) - 1, 0, -1):
            size[self.branches[i][0]] += size[i]
        low = {i for i, b in enumerate(self.branches) if b[1] in repeated and b[2] not in _KEPT and 2 * size[i] <= size[0]}
        dropped = self.inside(low)
        stay = [not a and not b for a, b in zip(chrome, dropped)]
        for tag in ("article", "main"):
            own = self.inside({i for i, b in enumerate(self.branches) if b[2] == tag and stay[i]})
            if any(own[b] and stay[b] and not run.isspace() for _, b, run in self.runs):
                stay = [a and b for a, b in zip(stay, own)]
                break
        blocks: dict[int, list[str]] = {}
        for block, branch, run in self.runs:
            if stay[branch]:
                blocks.setdefault(block, []).append(run)
        lines = (" ".join(unescape("".join(runs)).split()) for runs in blocks.values())
        return "\n".join(line for line in lines if line)

    def judged(self, host: str) -> Iterator[tuple[int, int, int]]:
        """(style path, hash of the layout, hash of the text) of each branch that a
        site's style tree can judge; the host's own name does not count as text."""
        # A branch's text is a stretch of runs. Its hash follows from those of the page's
        # beginnings, so nested branches don't read their text again.
        upto, powers, words = [0], [1], [0]
        for *_, run in self.runs:
            text = " ".join((run.replace(host, "") if host else run).split())
            new = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) if text else None
            upto.append(upto[-1] if new is None else (upto[-1] * _BASE + new) % _MODULUS)
            words.append(words[-1] + (new is not None))
            powers.append(powers[-1] * _BASE % _MODULUS)
        layout: dict[int, list[str]] = {}
        wanted = [tag not in _TEXT | _KEPT for _, _, tag, _ in self.branches]
        for parent, _, tag, _ in self.branches[1:]:
            if wanted[parent]:
                layout.setdefault(parent, []).append(tag)
        for i, (start, end) in enumerate(self.extent):
            if i and wanted[i] and end > start:
                text = (upto[end] - upto[start] * powers[words[end] - words[start]]) % _MODULUS
                yield self.branches[i][1], xxhash.xxh3_64_intdigest(" ".join(layout.get(i, []))) >> 1, text

    def evidence(self, host: str) -> Iterator[tuple[int, int, int, int, int, int]]:
        """(page, style path, layout, text, n, first): what :meth:`judged` gives, how
        often, and a one on the first row of each path. ``page`` is a hash of the whole
        text and all these branches, so copies of a page give the same rows."""
        found = Counter(self.judged(host))
        text = "".join(run for *_, run in self.runs)
        text = " ".join((text.replace(host, "") if host else text).split())
        page = xxhash.xxh3_64_intdigest(repr((text, *found.items())).encode("utf-8", "surrogatepass")) >> 1
        paths: set[int] = set()
        for (path, *hashes), n in found.items():
            yield page, path, *hashes, n, int(path not in paths)
            paths.add(path)


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def repeated_branches(pages: DataFrame) -> DataFrame:
    """(host, repeated): the style paths of low importance on each host of ``pages``
    (host, html)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, *b) for h, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()) if html for b in Page(html).evidence(h)]
            columns = list(zip(*rows)) or [[] for _ in names]
            kinds = (pa.string(), *[pa.int64()] * 6)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["host", "page", "path", "layout", "text", "n", "first"]
    kind = "host string, page long, path long, layout long, text long, n long, first long"
    seen = pages.filter(F.col("host") != "").select("host", "html").mapInArrow(run, kind).distinct()
    spread = lambda n: F.sum(F.col(n) * F.log(n))
    texts = seen.groupBy("host", "path", "layout", "text").agg(F.sum("n").alias("n"), F.sum("first").alias("pages"))
    summed = [F.sum("n").alias("n"), F.sum("pages").alias("pages")]
    layouts = texts.groupBy("host", "path", "layout").agg(*summed, spread("n").alias("in_texts"))
    nodes = layouts.groupBy("host", "path").agg(*summed, spread("n").alias("in_layouts"), F.sum("in_texts").alias("in_texts"))
    entropy = lambda c: 1 - F.col(c) / (F.col("n") * F.log("n"))  # one if all pages differ, zero if none does
    importance = (1 - CONTENT_SHARE) * entropy("in_layouts") + CONTENT_SHARE * entropy("in_texts")
    low = nodes.filter(F.col("pages") >= LEAST_PAGES).filter(importance < LEAST_IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("path").alias("repeated"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line breaks in page order. A null or empty page, or one with
    nothing but menus and the like, has an empty text. Pages without a host are not
    compared with others. Repeated rows stay; no rows give no rows; other columns are
    ignored."""
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    # Written out, so that the planner knows the size and moves the pages only if it must.
    folder = job_folder(spark, "style-trees")
    repeated_branches(rows).write.parquet(folder)
    joined = rows.join(spark.read.parquet(folder), "host", "left").select("page_id", "url", "html", "repeated")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(h).text(set(r or ())) if h else "" for h, r in zip(batch["html"].to_pylist(), batch["repeated"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
