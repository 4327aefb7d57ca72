"""Main text of web pages, with the help of a style tree of each site.

The pages of a host are merged into one tree of element paths.  A path whose
content and layout hardly vary between different pages of the site, measured by
entropy, belongs to the site and not to the article; such branches are removed
from every page.  Elements that name their role (menus, footers, adverts, forms,
reader comments and the like) are removed on sight, which also serves sites
with too few pages to compare.  Paragraphs and headings are never removed for
being repeated, as articles quote each other.

Where a page marks its article, or else its main part, only that is text.  Null
and empty pages have an empty text; rows are read one by one, so repeated rows
give equal rows.  Columns other than ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.llm.host_trust import split_url
from kassaflow.sinks.stage import stage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9-]*+)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)/?>"""
    r"|<[!?][^>]*+>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An opening element of the key ends an open one of the values, up to the nearest element of the last column.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table".split())
NOISE_TAGS = frozenset("head nav footer aside form button select label menu dialog fieldset".split())
#: Words that, in class names, ids and roles, name a part of the site.
NOISE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pager pagination
popup promo promoted related replies search share sharing sidebar signup skyscraper social sponsor sponsored subscribe toolbar widget""".split())
#: Names with one of these words only say what a page has or lacks, as in "no-comments".
STATE_WORDS = frozenset("no not has with without hide show is".split())
#: Names with one word of each hold the article beside something else, as in "content-sidebar-wrap".
FRAME_WORDS, ARTICLE_WORDS = frozenset("wrap wrapper layout container grid row inner outer".split()), frozenset("content main article page post entry story".split())
HEADER_NAMES = frozenset("header masthead topbar".split())
ROLE_NAMES = NOISE_NAMES | HEADER_NAMES
#: Elements that hold the article and are never noise themselves.
WHOLE = frozenset("html body main article".split())
KEPT_LEAVES = HEADINGS | WHOLE | {"p", "blockquote", "pre", "b", "i", "em", "strong", "a", "span", "br"}
LEAST_PAGES, LEAST_IMPORTANCE = 5, 0.3
#: Sites with branches to remove, of a few paths each, that are sent to every executor.
MOST_SITES = 20_000


class Block(NamedTuple):
    """A block of text: the path of its element, whether it is the site's, and the part of the page it is in."""

    path: str
    noise: bool
    part: str
    text: str


def _noise(tag: str, names: set[str], part: str) -> bool:
    """Whether an element is the site's; ``names`` are the words of those of its names that tell its role."""
    if tag in WHOLE and not (tag == "article" and names & {"comment", "comments", "reply"}):
        return False
    return tag in NOISE_TAGS or bool(names & NOISE_NAMES) or not part and (tag == "header" or bool(names & HEADER_NAMES))


def telling_words(names: str) -> set[str]:
    """Words of the class names, ids and roles that may tell what an element is for."""
    words = set()
    for name in names.lower().split():
        parts = set(re.split(r"[^a-z]+", name)) - {""}
        if not parts & STATE_WORDS and not (parts & FRAME_WORDS and parts & ARTICLE_WORDS):
            words |= parts
    return words


def read_blocks(html: str) -> list[Block]:
    """Blocks of text in page order."""
    stack = [("", "", False, "")]  # tag, path, noise, part
    blocks, held, at = [], [], 0

    def flush() -> None:
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                blocks.append(Block(*stack[-1][1:], text))
            held.clear()

    def close(tags: tuple[str, ...], until: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                if any(tag in BLOCK or noise != stack[i - 1][2] for tag, _, noise, _ in stack[i:]):
                    flush()  # links and the like go on in the same block
                del stack[i:]
                return
            if stack[i][0] in until:
                return

    for m in TOKEN.finditer(html):
        if m.start() > at:
            held.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            held.append(" ")
        elif m[2]:
            if tag in BLOCK:
                flush()
            close((tag,), frozenset() if tag in BLOCK else BLOCK)
        elif tag in BLOCK or tag not in VOID and "=" in m[4]:
            if tag in BLOCK:
                flush()
                close(("p",), BLOCK - {"p"})
                if tag in ENDS:
                    close(ENDS[tag], LISTS)
            _, path, noise, part = stack[-1]
            given = " ".join(a or b or c for a, b, c in NAMES.findall(m[4]))
            names = set(re.split(r"[^a-z]+", given.lower())) - {""}
            own = noise and tag != "main" or _noise(tag, telling_words(given) if names & ROLE_NAMES else names, part)
            if own != noise and tag not in BLOCK:
                flush()
            if tag == "hr":
                continue
            label = ".".join([tag, *sorted(names)])
            stack.append((tag, f"{path}>{label}" if tag in BLOCK or own != noise else path, own, tag if tag in ("article", "main") and not own and part != "article" else part))
        elif tag == "head":
            stack.append((tag, stack[-1][1] + ">head", True, ""))
    if at < len(html):
        held.append(html[at:])
    flush()
    return blocks


def main_text(html: str | None, low: frozenset[str] = frozenset()) -> str:
    """Text of a page without the site's own blocks and the branches in ``low``."""
    blocks = [b for b in read_blocks(html or "") if not b.noise and not (low and any(b.path == x or b.path.startswith(x + ">") for x in low))]
    for part in ("article", "main"):
        if any(b.part == part for b in blocks):
            blocks = [b for b in blocks if b.part == part]
            break
    return "\n".join(b.text for b in blocks)


def _page_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page and element path, a digest of the content below it and one of its layout."""
    digest = lambda parts: int.from_bytes(hashlib.blake2b("\x1f".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
    for batch in batches:
        out = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            blocks = read_blocks(html or "")
            page, content, layout = digest([b.text for b in blocks]), {}, {}
            for b in blocks:
                if b.noise:
                    continue
                steps = b.path.split(">")[1:]
                for i in range(1, len(steps) + 1):
                    if steps[i - 1].split(".")[0] in KEPT_LEAVES:
                        continue
                    path = ">" + ">".join(steps[:i])
                    content.setdefault(path, []).append(b.text)
                    layout.setdefault(path, []).append(">".join(steps[i:]))
            out += [(host, path, page, digest(texts), digest(layout[path])) for path, texts in content.items()]
        yield pd.DataFrame(out, columns=["host", "path", "page", "content", "layout"])


def low_branches(pages: DataFrame) -> DataFrame:
    """(host, low): the paths of each site whose importance is low, from pages (host, html)."""
    nodes = pages.mapInPandas(_page_nodes, "host string, path string, page long, content long, layout long").distinct()

    def entropy(kind: str) -> DataFrame:
        counts = nodes.groupBy("host", "path", kind).agg(F.count(F.lit(1)).alias("n"))
        sums = counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
        return sums.where(F.col("pages") >= LEAST_PAGES).select("host", "path", (1 - F.col("s") / (F.col("pages") * F.log("pages"))).alias(kind))

    # the content below a path tells most, its layout less
    importance = entropy("content").join(entropy("layout"), ["host", "path"]).withColumn("importance", 0.8 * F.col("content") + 0.2 * F.col("layout"))
    return importance.where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_set("path").alias("low"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    pages = pages.select("page_id", "url", "html", split_url(F.col("url"))[0].alias("host"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, frozenset() if low is None else frozenset(low)) for html, low in zip(batch["html"], batch["low"], strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    low = stage(low_branches(pages.select("host", "html")), "low")
    few = low.limit(MOST_SITES + 1).count() <= MOST_SITES  # then the pages need not move
    return pages.join(F.broadcast(low) if few else low, "host", "left").select("page_id", "url", "html", "low").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
