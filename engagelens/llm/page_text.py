"""Main text of web pages, by comparing each page with its nearest neighbour on the site.

Two pages of a host whose URLs are alike come from one template. Aligning their text
lines by a longest common subsequence shows what the template repeats: menus, notices
and footers that no tag gives away. Those lines are deleted. Markup that names its
purpose (navigation, forms, adverts, comments) is left out from the start, and lines
inside an article element are its content, so a neighbour that carries the same article
does not delete them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelens.llm.storage import saved
from engagelens.sources.tables import read_table

#: Elements whose content is not text of the page, or not of its article.
SKIPPED = frozenset(
    "script style noscript template head title nav header footer aside form button select textarea "
    "iframe object svg canvas dialog menu".split()
)
#: Classes, ids and roles that mark an element as something beside the article. The whole name has
#: to match: "related-posts" does, while "related-work" and "social science" are text like any other.
_PART = r"(?:[-_](?:area|bar|block|box|container|content|form|inner|item|list|section|widget|wrap|wrapper|\d+))*"
ASIDE = re.compile(
    r"(?:(?:site|page|global|main|top|bottom|left|right|primary|secondary)[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|complementary|cookies?|cookie[-_]\w+|"
    r"disqus\w*|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|"
    r"sharing|sidebar|sponsor(?:ed|s)?|subscribe|toolbar|"
    r"related[-_](?:articles|content|links|posts|stories)|search[-_](?:bar|box|form)|"
    r"(?:share|social)[-_](?:buttons?|icons?|links?|media|share|sharing))" + _PART,
    re.IGNORECASE,
)
#: Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)>", re.DOTALL
)
_NAMES = re.compile(r"""(?<![\w:.-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"

Line = tuple[str, bool]


def _set_aside(attributes: str) -> bool:
    names = (name for found in _NAMES.findall(attributes) for name in "".join(found).split())
    return any(map(ASIDE.fullmatch, names))


def text_lines(page: str) -> list[Line]:
    """The text blocks of a page with their spaces joined, each with whether an article element holds it."""
    lines: list[Line] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # element, whether it is skipped, whether in an article
    skipped = article = False
    at = 0

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, article))
        parts.clear()

    while token := _TOKEN.search(page, at):
        if not skipped:
            parts.append(page[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if name in INLINE and (token[1] or name in VOID or not token[3]):
            # Without attributes an inline element changes nothing but, perhaps, the spacing.
            if name == "br" and not skipped:
                parts.append(" ")
            if not token[1] or not any(x[0] == name for x in stack):
                continue
        if name not in INLINE and not skipped:
            close()
        if token[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    _, skipped, article = stack[i]
                    del stack[i:]
                    break
        elif name not in VOID and not token[3].endswith("/"):
            stack.append((name, skipped, article))
            skipped = skipped or name in SKIPPED or _set_aside(token[3])
            article = article or name == "article"
            if name in RAW:
                end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
    if not skipped:
        parts.append(page[at:])
        close()
    return lines


def _lengths(own: list[int], other: list[int]) -> np.ndarray:
    """How long a common subsequence ``other`` has with the first 0, 1, 2 and so on of ``own``.

    Each line of ``other`` updates the whole row at once, as the bits of one number: a 0 stands
    where the common subsequence gets longer.
    """
    places: dict[int, list[int]] = {}
    for i, line in enumerate(own):
        places.setdefault(line, []).append(i)

    @lru_cache(256)
    def bits(line: int) -> int:
        out = bytearray(len(own) // 8 + 1)
        for i in places.get(line, ()):
            out[i >> 3] |= 1 << (i & 7)
        return int.from_bytes(out, "little")

    row = every = (1 << len(own)) - 1
    for line in other:
        hit = row & bits(line)
        row = ((row + hit) | (row - hit)) & every
    ones = np.frombuffer(row.to_bytes(len(own) // 8 + 1, "little"), np.uint8)
    ones = np.unpackbits(ones, count=len(own), bitorder="little")
    return np.concatenate([[0], np.cumsum(ones == 0)])


def _aligned(own: list[int], other: list[int]) -> list[int]:
    size = min(len(own), len(other))
    head = next((i for i in range(size) if own[i] != other[i]), size)
    tail = next((i for i in range(size - head) if own[-1 - i] != other[-1 - i]), size - head)
    ends = [*range(head)], [*range(len(own) - tail, len(own))]
    own, other = own[head : len(own) - tail], other[head : len(other) - tail]
    if not own or not other:
        middle = []
    elif len(other) == 1:
        middle = [own.index(other[0])] if other[0] in own else []
    else:
        # Where a longest subsequence crosses the middle of other, both halves are longest too.
        half = len(other) // 2
        after = _lengths(own[::-1], other[:half - 1 : -1])[::-1]
        cut = int(np.argmax(_lengths(own, other[:half]) + after))
        middle = _aligned(own[:cut], other[:half])
        middle += [cut + i for i in _aligned(own[cut:], other[half:])]
    return [*ends[0], *(head + i for i in middle), *ends[1]]


def common_lines(own: list[int], other: list[int]) -> list[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``.

    Memory grows with the number of lines only, however often they repeat.
    """
    shared = set(own) & set(other)
    places = [i for i, line in enumerate(own) if line in shared]
    found = _aligned([own[i] for i in places], [line for line in other if line in shared])
    return [places[i] for i in found]


Batches = Iterator[pa.RecordBatch]


def _code(line: str) -> int:
    return int.from_bytes(blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _fingerprints(batches: Batches) -> Batches:
    """Codes of the lines outside articles, the only ones that a neighbour can delete."""
    for rows in batches:
        codes = [
            [_code(text) for text, article in text_lines(page or "") if not article]
            for page in rows.column("html").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(x) for x in ("row", "url")), pa.array(codes, pa.list_(pa.int64()))],
            names=["row", "url", "codes"],
        )


def _aligner(batches: Batches) -> Batches:
    for rows in batches:
        pairs = zip(rows.column("codes").to_pylist(), rows.column("other").to_pylist(), strict=True)
        shared = [common_lines(own, other) for own, other in pairs]
        yield pa.RecordBatch.from_arrays(
            [rows.column("row"), pa.array(shared, pa.list_(pa.int32()))], names=["row", "shared"]
        )


def _extractor(batches: Batches) -> Batches:
    for rows in batches:
        texts = []
        for page, shared in zip(rows.column("html").to_pylist(), rows.column("shared").to_pylist(), strict=True):
            lines = text_lines(page or "")
            loose = [i for i, (_, article) in enumerate(lines) if not article]
            gone = {loose[k] for k in shared or ()}
            # A page that has nothing of its own is a copy of its neighbour, not an empty page.
            kept = [text for i, (text, _) in enumerate(lines) if len(gone) == len(lines) or i not in gone]
            texts.append("\n".join(kept))
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(x) for x in ("key", "url")), pa.array(texts, pa.string())], names=["key", "url", "text"]
        )


def _site_and_path(url: Column) -> list[Column]:
    address = F.regexp_replace(F.coalesce(url, F.lit("")), r"[?#].*$", "")
    return [
        F.lower(F.regexp_extract(address, _HOST, 1)).alias("host"),
        F.regexp_replace(address, _HOST, "").alias("path"),
    ]


def _common_folders(a: Column, b: Column) -> Column:
    """How many parts two paths have in common from the start; -1 if there is no second one."""
    same = F.zip_with(F.split(a, "/"), F.split(b, "/"), lambda x, y: x.eqNullSafe(y))
    return F.when(b.isNull(), -1).otherwise(
        F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same))
    )


def neighbours(pages: DataFrame) -> DataFrame:
    """(row, other): for each page the one on its host whose path has most in common with its own.

    In the order of paths that is the page before or the page after it. Pages are sorted by ranges, so that a host of any size spreads over many partitions.
    Each partition is then numbered by itself, and only the last page of each one is
    handed to the partition behind it.
    """
    order = ["host", "path", "row"]
    placed = pages.select("row", *_site_and_path(F.col("url")))
    placed = placed.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    placed = saved(placed, "page-order")
    page = F.struct(*order)
    edges = placed.groupBy("part").agg(F.max(page).alias("last"), F.min(page).alias("first"))
    by_part = Window.orderBy("part")
    edges = edges.select("part", F.lag("last").over(by_part).alias("ahead"), F.lead("first").over(by_part).alias("behind"))
    inside = Window.partitionBy("part").orderBy(*order)
    near = placed.select(
        "row", "host", "path", "part", F.lag(page).over(inside).alias("before"), F.lead(page).over(inside).alias("after")
    ).join(edges, "part")
    before, after = F.coalesce("before", "ahead"), F.coalesce("after", "behind")
    on_site = [F.when(page["host"] == F.col("host"), page) for page in (before, after)]
    near = near.select("row", "path", on_site[0].alias("before"), on_site[1].alias("after"))
    common = [_common_folders(F.col("path"), F.col(f"{page}.path")) for page in ("before", "after")]
    other = F.when(common[1] > common[0], F.col("after.row")).otherwise(F.col("before.row"))
    return near.select("row", other.alias("other")).where("other is not null")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and main ``text`` of every row of ``pages``.

    Blocks of text are joined by newlines; spaces in a block become one. A page alone on
    its host is cleaned by its markup only. Null and empty pages give an empty text, and
    pages without a URL are compared with each other. Repeated keys are compared under
    one of their rows. Other columns are left out.
    """
    types = {x: pages.schema[x].dataType.simpleString() for x in (key, url)}
    rows = pages.select(F.col(key).alias("row"), F.col(url).alias("url"), F.col(html).alias("html"))
    known = saved(
        rows.mapInArrow(_fingerprints, f"row {types[key]}, url {types[url]}, codes array<long>"), "page-lines"
    ).dropDuplicates(["row"])
    known = known.where("row is not null")
    pairs = neighbours(known).join(known.select("row", "codes"), "row").where(F.size("codes") > 0)
    pairs = pairs.join(known.select(F.col("row").alias("other"), F.col("codes").alias("theirs")), "other")
    pairs = pairs.select("row", "codes", F.col("theirs").alias("other"))
    shared = pairs.mapInArrow(_aligner, f"row {types[key]}, shared array<int>").where(F.size("shared") > 0)
    shared = saved(shared, "shared-lines")
    ready = rows.withColumnRenamed("row", "key").join(shared, F.col("key") == F.col("row"), "left")
    found = ready.select("key", "url", "html", "shared").mapInArrow(
        _extractor, f"key {types[key]}, url {types[url]}, text string"
    )
    return found.toDF(key, url, "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
