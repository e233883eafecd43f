"""Main text of web pages.

A page is read into blocks of text.  Its structure decides about most of them:
text in an article or main element belongs to the page, text in menus, headers,
footers, sidebars, forms, notices, adverts and comments doesn't.  What no
element decides is compared with the host's other pages: hashes of all runs of
words are counted over the whole host, and long passages that stand on most of
its different pages are removed as boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.llm.groups import sorted_groups
from lotflow.llm.words import Words, distinct_per_text, shingle_hashes, slices, text_bytes, word_hashes, word_spans
from lotflow.session import stored

#: Words of the shortest passage that can count as boilerplate.
REPEATED_WORDS = 8
#: Boilerplate stands on more than this share of a host's different pages.
BOILERPLATE_SHARE = 0.5
#: Words of undecided text of one host that a task cleans at once.
SHARD_WORDS = 1_000_000

#: Boilerplate stands on this many different pages of a host at least.
BOILERPLATE_PAGES = 3

#: Elements whose content is no text of the page.
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "textarea", "select", "svg", "iframe", "object"}
#: Elements around the main text rather than in it.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
#: Words in a class, id or role that mark what doesn't belong to the text.
AROUND_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notice|menu|nav\w*|breadcrumbs?|sidebar|footer|header|masthead|comments?|share|social|related|newsletter|subscribe|popup|modal)(?:$|[\s_-])", re.IGNORECASE)
#: The same within an article, where only a whole class, id or role counts: an entry-header or share-price is text.
AROUND_WHOLE = {"ad", "ads", "advert", "advertisement", "sponsored", "promo", "cookie-notice", "breadcrumb", "breadcrumbs", "navigation", "sidebar", "comment", "comments", "comment-list", "share", "social", "related", "teaser", "newsletter", "subscribe"}
#: Elements that run within a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a later one of the same kind closes, so that a missing end tag does no harm.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: A tag holds no "<" outside quotes, so a search never runs past the next one.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^<>]*+>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


def _left_out(name: str, attributes: str, main: bool) -> bool:
    """Whether an element's content is no text of the page, within the main text or outside of it."""
    if name in UNSEEN or name in AROUND or (name == "header" and not main):
        return True
    if name in ("body", "html", "main"):
        return False
    values = [value.strip("\"'") for value in NAMES.findall(attributes)]
    if main or name == "article":
        return any(whole in AROUND_WHOLE for value in values for whole in value.lower().split())
    return any(AROUND_NAMES.search(value) for value in values)


def text_blocks(page: str) -> list[tuple[str, bool]]:
    """The blocks of a page that may be its text, in order, and whether its structure says that they are."""
    blocks: list[tuple[str, bool]] = []
    pieces: list[str] = []
    open_: list[tuple[str, bool, bool]] = []  # element, left out, in the main text
    depth: Counter[str] = Counter()
    out = main = False
    at, end = 0, len(page)

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((text, main))

    while at < end:
        tag = MARKUP.search(page, at)
        if not out:
            pieces.append(page[at : tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close_block()
        if tag[1]:
            while depth[name]:
                last, out, main = open_.pop()
                depth[last] -= 1
                if last == name:
                    break
        elif name not in VOID and not tag[3].endswith("/"):
            if name in SELF_CLOSING and open_ and open_[-1][0] == name:
                _, out, main = open_.pop()
                depth[name] -= 1
            open_.append((name, out, main))
            depth[name] += 1
            out = out or _left_out(name, tag[3], main)
            main = main or name in ("article", "main")
            if name in ("script", "style"):
                close = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
                at = close.start() if close else end
    close_block()
    return blocks


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        sure, unsure, places = [], [], []
        for page in batch.column("html").to_pylist():
            blocks = text_blocks(page or "")
            marked = any(main for _, main in blocks)
            sure.append(" ".join(text for text, main in blocks if main))
            unsure.append([] if marked else [text for text, _ in blocks])
        yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(sure, pa.string()), "blocks": pa.array(unsure, pa.list_(pa.string()))})


def _runs(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """The bytes and words of some texts, the hashes of their runs of REPEATED_WORDS words, and where each text's runs begin."""
    data, at = text_bytes(texts)
    words = word_spans(data, at)
    return data, words, *shingle_hashes(word_hashes(data, words), words.first, REPEATED_WORDS)


def _page_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of words of a page once; pages of fewer words have none."""
    for batch in slices(batches):
        _, words, hashes, at = _runs(batch.column("text"))
        hashes, at = distinct_per_text(hashes, at)
        page = np.repeat(np.arange(batch.num_rows), np.diff(at))
        whole = np.diff(words.first)[page] >= REPEATED_WORDS
        kept = batch.drop_columns(["key", "text"]).take(pa.array(page[whole]))
        yield kept.append_column("run", pa.array(hashes[whole].view(np.int64)))


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages without the runs of words that come with them, as rows without a key, in the same shard."""
    for table, starts in sorted_groups(batches, ["host_key", "shard"]):
        for begin, end in zip(starts[:-1], starts[1:]):
            rows = table.slice(begin, end - begin)
            repeated = rows.column("run").drop_null().to_numpy()
            rows = rows.filter(rows.column("key").is_valid())
            data, words, hashes, at = _runs(rows.column("text"))
            first = np.arange(len(hashes)) + np.repeat(words.first[:-1] - at[:-1], np.diff(at))
            found = first[np.isin(hashes.view(np.int64), repeated)]
            cover = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(cover, found, 1)
            np.add.at(cover, found + REPEATED_WORDS, -1)
            gone = np.cumsum(cover) > 0
            raw = data.tobytes()
            kept = [b" ".join(raw[words.start[i] : words.end[i]] for i in range(a, b) if not gone[i]).decode() for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_pydict({"key": rows.column("key").combine_chunks(), "rest": pa.array(kept, pa.string())})


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of web pages.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Character references are
    decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order.  A page with an article or main element
    gives all text in it but for menus, forms, notices, adverts and comments.
    On other pages, passages of 8 words or more that stand on more than half of
    the host's different pages, and on three at least, are removed as well;
    pages with the same text count once.  Pages without text, and null pages, give an
    empty text.

    Returns ``page_id``, ``url`` and ``text`` for each row.
    """
    source = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    types = dict(source.dtypes)
    read = stored(source.mapInArrow(_read, f"page_id {types['page_id']}, url string, text string, blocks array<string>"), "page-blocks")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    # The same text under several addresses of a host is one page.
    key = F.xxhash64(host, F.array_join("blocks", " "))
    open_ = read.where(F.size("blocks") > 0).select(key.alias("key"), F.xxhash64(host).alias("host_key"), F.array_join("blocks", " ").alias("text")).distinct()
    open_ = stored(open_, "undecided-pages")
    hosts = open_.groupBy("host_key").agg(F.ceil(F.sum(F.size(F.split("text", " "))) / SHARD_WORDS).alias("shards"), F.count("*").alias("host_pages"))
    work = open_.join(hosts, "host_key").select("key", "host_key", F.pmod("key", F.greatest("shards", F.lit(1))).alias("shard"), "host_pages", "text")

    # Pages are counted over the whole host; a shard only gets back those of its own runs that repeat.
    runs = work.mapInArrow(_page_runs, "host_key long, shard long, host_pages long, run long").groupBy("host_key", "host_pages", "run", "shard").count()
    repeated = runs.withColumn("pages", F.sum("count").over(Window.partitionBy("host_key", "run"))).where((F.col("pages") >= BOILERPLATE_PAGES) & (F.col("pages") > F.col("host_pages") * BOILERPLATE_SHARE))
    both = work.unionByName(repeated.select("host_key", "shard", "run"), allowMissingColumns=True)
    rest = both.repartition("host_key", "shard").sortWithinPartitions("host_key", "shard").mapInArrow(_without_runs, "key long, rest string")
    # Pages that their structure settles have nothing to look up and aren't shuffled.
    settled = read.where(F.size("blocks") == 0).select("page_id", "url", "text")
    compared = read.where(F.size("blocks") > 0).withColumn("key", key).join(rest, "key", "left")
    return settled.union(compared.select("page_id", "url", F.coalesce("rest", "text").alias("text")))
