"""The main text of web pages.

Furniture is what neighbours share: different pages are paired by the nearest URL path
on the same host, their lines are aligned by a longest common subsequence, and shared
lines go. Markup then corrects this: menus, adverts and the like go even if they differ
from page to page, and lines of the article stay even if other pages have them too.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>?""", re.S)
#: Elements whose content is never text of the page.
RAW = {"script", "style", "template", "noscript", "iframe", "textarea", "title", "svg"}
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "head", "menu"}
#: Words in class, id or role that mark furniture.
MARKS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
BLOCKS = set(
    "address article blockquote body caption dd div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr li main "
    "ol p pre section table td th tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MARKED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""")


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    marks = {word for m in MARKED.finditer(attributes) for word in re.split(r"[\W_]+", (m[1] or m[2] or m[3] or "").lower())}
    return bool(marks & MARKS or HIDDEN.search(attributes))


def page_blocks(page: str) -> list[tuple[str, bool]]:
    """The text of each block outside furniture, and whether it is in an article."""
    blocks, parts, open_tags = [], [], []  # open tags: name, furniture, in an article
    at = 0

    def close() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append((text, bool(open_tags) and open_tags[-1][2]))
        parts.clear()

    def add(text: str) -> None:
        if text and not (open_tags and open_tags[-1][1]):
            parts.append(text)

    while tag := TAG.search(page, at):
        add(page[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS or name in FURNITURE:
            close()
        elif name == "br":
            add(" ")
        if tag[1]:
            if any(x[0] == name for x in open_tags):
                while open_tags.pop()[0] != name:
                    pass
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            over = open_tags[-1] if open_tags else ("", False, False)
            article = over[2] or name in ("article", "main")
            open_tags.append((name, over[1] or _is_furniture(name, tag[3], article), article))
    add(page[at:])
    close()
    return blocks


def shared_lines(a: list, b: list) -> set[int]:
    """The places in `a` of a longest common subsequence with `b`, by bit vectors."""
    # Equal beginnings belong to one, and lines that only one page has to none. What is
    # left of long pages is short, unless they hold the same lines in another order.
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    in_a, in_b = set(a[same:]), set(b[same:])
    at = [i for i in range(same, len(a)) if a[i] in in_b]
    a, b = [a[i] for i in at], [x for x in b[same:] if x in in_a]
    places: dict = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(a)) - 1
    state, rows = every, []
    for line in b:
        hit = state & places.get(line, 0)
        state = ((state + hit) | (state - hit)) & every
        rows.append(state)
    found, row, column = set(range(same)), len(b), len(a)
    while row and column:
        if rows[row - 1] >> (column - 1) & 1:
            column -= 1
        else:
            row -= 1
            if not row or rows[row - 1] >> (column - 1) & 1:
                column -= 1
                found.add(at[column])
    return found


def _hash(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(data), "big", signed=True)


#: A page's blocks, with a hash of each and one of all. Equal `outline`: a copy.
PARSED = "page_id long, url string, host string, path string, outline long, hashes array<long>, marked boolean, " \
    "blocks array<struct<text: string, inside: boolean>>"


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every page, and whether any of them is in an article."""
    kind = pa.list_(pa.struct([("text", pa.string()), ("inside", pa.bool_())]))
    for batch in batches:
        pages = [page_blocks(x or "") for x in batch.column(4).to_pylist()]
        hashes = [[_hash(text.encode()) for text, _ in blocks] for blocks in pages]
        outlines = [_hash(b"".join(x.to_bytes(8, "big", signed=True) for x in page)) for page in hashes]
        marked = [any(inside for _, inside in blocks) for blocks in pages]
        blocks = [[{"text": text, "inside": inside} for text, inside in page] for page in pages]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], pa.array(outlines, pa.int64()), pa.array(hashes, pa.list_(pa.int64())), pa.array(marked, pa.bool_()),
             pa.array(blocks, kind)], names=["page_id", "url", "host", "path", "outline", "hashes", "marked", "blocks"])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last page of a partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first, last = first or batch.slice(0, 1).to_pylist()[0], batch.slice(batch.num_rows - 1).to_pylist()[0]
    if first:
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"part": part, **first}, {"part": part, **last}], pa.schema(
            [("part", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("outline", pa.int64()), ("hashes", pa.list_(pa.int64()))]))


def _differences(ends: list[dict]):
    """Tells which lines each page doesn't share with the nearer of its two neighbours;
    null without any on its host. `ends` are the first and last pages of all partitions,
    in order."""

    def result(row: dict, *near: dict | None) -> dict:
        near = [x for x in near if x and x["host"] == row["host"]]
        closest = max(near, key=lambda x: len(os.path.commonprefix([x["path"], row["path"]])), default=None)
        shared = shared_lines(row["hashes"], closest["hashes"]) if closest else ()
        return {"host": row["host"], "outline": row["outline"], "own": [i not in shared for i in range(len(row["hashes"]))] if closest else None}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("host", pa.string()), ("outline", pa.int64()), ("own", pa.list_(pa.bool_()))])
        part = TaskContext.get().partitionId()
        last, row = next((x for x in reversed(ends) if x["part"] < part), None), None
        for batch in batches:
            found = []
            for following in batch.to_pylist():
                if row:
                    found.append(result(row, last, following))
                    last = row
                row = following
            yield pa.RecordBatch.from_pylist(found, kind)
        if row:
            yield pa.RecordBatch.from_pylist([result(row, last, next((x for x in ends if x["part"] > part), None))], kind)

    return compare


def _own_lines(pages: DataFrame) -> DataFrame:
    """Which lines of each different page with text its nearest page doesn't have:
    host, outline, own. Copies on a host are compared once for all."""
    order = ["host", "path", "page_id", "outline"]
    different = pages.where(F.size("hashes") > 0).groupBy("host", "outline").agg(F.min(F.struct("path", "page_id", "hashes")).alias("first")).select(
        "host", "first.*", "outline").repartitionByRange(*order).sortWithinPartitions(*order).select("host", "path", "outline", "hashes").checkpoint()
    ends = [r.asDict() for r in different.mapInArrow(
        _ends, "part long, host string, path string, outline long, hashes array<long>").collect()]
    ends.sort(key=lambda x: x["part"])  # keeps the first page of a partition before the last
    return different.mapInArrow(_differences(ends), "host string, outline long, own array<boolean>")


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    `pages` has page_id, url and html; other columns are ignored. Returns one row
    per row: page_id, url, text and n_chars. White space in a block is one blank, blocks
    are joined by line ends.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments go where markup tells them. Blocks of the article (the elements
    article or main) stay. All other blocks stay unless the nearest different page by
    URL path on the same host has them too. Pages without such a neighbour keep them
    only if they mark no article. Copies, pages with equal blocks, are compared as one.

    Null and empty html give an empty text. Broken markup ends where the page ends.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    parsed = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), path.alias("path"), "html").mapInArrow(_parsed, PARSED)
    compared = parsed.select("page_id", "url", "host", "outline", "marked", "blocks").join(_own_lines(parsed), ["host", "outline"], "left")
    kept = F.filter("blocks", lambda block, i: block["inside"] | F.coalesce(F.get("own", i), ~F.col("marked")))
    return compared.select("page_id", "url", F.array_join(F.transform(kept, lambda block: block["text"]), "\n").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
