"""Main text of web pages by wrapper induction.

Pages of one host are made from the same templates. Each page's tree of blocks is aligned
with that of one reference page of its host by simple tree matching. Blocks of the
reference that read the same on nearly all pages belong to the template; slots whose text
varies hold the content. A heading that recurs above varying text is content too. What varies
and still isn't content (adverts, reader comments, related links) is told by its element or by
the words of its class, id and role.

Templates are learned from outlines, in which a checksum stands for each block's text, so whole
pages are only moved to meet the template of their host.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinemart.session import new_work_dir

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag, and elements whose content isn't markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
#: Elements, and words in class, id and role, that mark what isn't the article.
APART = frozenset("aside button datalist dialog footer form menu nav object select svg".split())
APART_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising advertorial alert announcement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies discussion disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promotion recommended related replies reply responses "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Of these, words that an article's own parts may well carry. They count outside of articles only.
ORDINARY_WORDS = frozenset(
    "alert announcement banner complementary discussion menu notice notices notification related replies reply response "
    "responses search social widget widgets".split()
)
#: Open elements that the start of another one ends.
_ENDED = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
_MAX_DEPTH = 60
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_markup = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_attributes = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""", re.I)
_name_parts = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


class Block:
    """A block element: its tag and its pieces of text and inner blocks in page order."""

    __slots__ = ("tag", "apart", "items", "shape", "size")

    def __init__(self, tag: str, apart: bool = False):
        self.tag, self.apart, self.items = tag, apart, []

    def inner(self) -> list[Block]:
        return [x for x in self.items if isinstance(x, Block)]

    def own_text(self) -> str:
        return "\n".join(filter(None, (clean(x) for x in self.items if isinstance(x, str))))

    def measured(self) -> Block:
        """Note how many blocks it holds and a shape that only equal trees of tags share."""
        inner = [block.measured() for block in self.inner()]
        self.size = 1 + sum(block.size for block in inner)
        self.shape = hash((self.tag, *(block.shape for block in inner)))
        return self


def clean(text: str) -> str:
    return " ".join(text.split())


def _is_apart(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in APART or tag == "header" and not inside_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    for name, value in _attributes.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                return True
        elif words := APART_WORDS.intersection(part.lower() for part in _name_parts(value)):
            if not inside_article or words - ORDINARY_WORDS:
                return True
    return False


def parse(page: str) -> Block:
    """The page's tree of blocks, without what stands apart from the article.

    Missing and misplaced end tags are forgiven. Blocks nested deeper than a fixed depth
    join their ancestor at that depth, with all their text.
    """
    root = Block("root")
    stack = [root]
    at, articles = 0, 0
    texts: list[str] = []

    def flush() -> None:
        if texts:
            stack[-1].items.append("".join(texts))
            texts.clear()

    def leave() -> None:
        nonlocal articles
        flush()
        block = stack.pop()
        articles -= block.tag in ("article", "main")
        if not block.apart and len(stack) <= _MAX_DEPTH:
            stack[-1].items.append(block)
        elif not block.apart:
            stack[-1].items += block.items

    for found in iter(lambda: _markup.search(page, at), None):
        texts.append(entities.unescape(page[at : found.start()]))
        at = found.end()
        closing, tag, attributes = found.group(1), (found.group(2) or "").lower(), found.group(3)
        if not tag:
            continue
        if closing:
            if any(block.tag == tag for block in stack[1:]):
                while stack[-1].tag != tag:
                    leave()
                leave()
            continue
        if tag in RAW:
            if not attributes.endswith("/") or tag in ("script", "style"):
                end = re.compile(rf"</{tag}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in VOID:
            texts.append(" ")
            if tag == "hr":
                flush()
            continue
        if tag in BLOCKS:
            while stack[-1].tag == "p" or stack[-1].tag in _ENDED.get(tag, ()):
                leave()
        apart = _is_apart(tag, attributes, articles > 0)
        if tag in BLOCKS or apart:
            if tag in BLOCKS:
                flush()
            else:
                texts.append(" ")
                flush()
            articles += tag in ("article", "main")
            stack.append(Block(tag, apart))
    texts.append(entities.unescape(page[at:]))
    while len(stack) > 1:
        leave()
    flush()
    return root


def _letters(block: Block) -> int:
    return sum(len(clean(x)) if isinstance(x, str) else _letters(x) for x in block.items)


def content(page: str | None) -> Block:
    """The page's article and main elements if these hold most of its text, else the whole page."""
    root, top = parse(page or ""), Block("top")
    waiting = [root]
    while waiting:
        block = waiting.pop()
        if block.tag in ("article", "main"):
            top.items.append(block)
        else:
            waiting += reversed(block.inner())
    if 2 * _letters(top) < _letters(root) or not top.items:
        top.items = [root]
    return top.measured()


def checksum(text: str) -> int:
    """A number that stands for a block's text; 0 for no text."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) if text else 0


def outline(block: Block) -> list:
    """Tag and checksum of a block, followed by the outlines of its inner blocks."""
    return [block.tag, checksum(block.own_text()), *map(outline, block.inner())]


def _runs(blocks: list[Block]) -> list[list[Block]]:
    """Neighbouring blocks of one shape taken together."""
    return [list(run) for _, run in groupby(blocks, key=lambda block: block.shape)]


def match_trees(a: Block, b: Block) -> list[tuple[Block, Block]]:
    """Simple tree matching: the most blocks of both trees paired with equal tags, in order and level by level.

    Blocks of equal shape at the start and the end of both are paired at once, as no other
    choice could pair more. Between them, runs of blocks of one shape are matched as wholes, so
    that long lists of paragraphs take no longer than there are changes in them.
    """
    if a.tag != b.tag:
        return []
    pairs, left, right = [(a, b)], a.inner(), b.inner()
    shared = 0
    while shared < min(len(left), len(right)) and left[shared].shape == right[shared].shape:
        shared += 1
    ending = 0
    while ending < min(len(left), len(right)) - shared and left[-1 - ending].shape == right[-1 - ending].shape:
        ending += 1
    for x, y in [*zip(left[:shared], right), *zip(left[len(left) - ending :], right[len(right) - ending :])]:
        pairs += match_trees(x, y)
    left, right = _runs(left[shared : len(left) - ending]), _runs(right[shared : len(right) - ending])
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    first: dict[tuple[int, int], list] = {}  # what the first blocks of two runs have in common, found once
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            both = 0
            if x[0].shape == y[0].shape:
                both = x[0].size
            elif x[0].tag == y[0].tag:
                first[i, j] = match_trees(x[0], y[0])
                both = len(first[i, j])
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + both * min(len(x), len(y)))
    i, j = len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            known = first.get((i, j), [])
            pairs += known
            for x, y in islice(zip(left[i], right[j]), bool(known), None):
                pairs += match_trees(x, y)
    return pairs


def _tree(text: str) -> tuple[Block, dict[int, int], list[int]]:
    """A page's tree from its outline, the number of each block by identity, and the blocks' checksums."""
    numbers, sums = {}, []

    def build(tag: str, own: int, *inner: list) -> Block:
        block = Block(tag)
        numbers[id(block)] = len(sums)
        sums.append(own)
        block.items = [build(*part) for part in inner]
        return block

    return build(*json.loads(text)).measured(), numbers, sums


#: The trees of reference pages, which many pages are matched with.
_reference = lru_cache(maxsize=256)(_tree)


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and block of its reference page: pages aligned with it, and those with the same text."""
    aligned, same = Counter(), Counter()
    for batch in batches:
        for host, page, reference in zip(batch["_host"], batch["_outline"], batch["_reference"]):
            if page == reference:
                continue  # a copy of the reference says nothing about the template
            top, numbers, sums = _reference(reference)
            own, own_numbers, own_sums = _tree(page)
            pairs = [(numbers[id(b)], own_sums[own_numbers[id(a)]]) for a, b in match_trees(own, top)]
            aligned.update((host, n) for n, text in pairs if text)
            same.update((host, n) for n, text in pairs if text and text == sums[n])
    rows = [(host, n, count, same[host, n]) for (host, n), count in aligned.items()]
    yield pd.DataFrame(rows, columns=["_host", "block", "pages", "same"])


def page_text(page: str | None, reference: str | None = None, template: frozenset[int] = frozenset()) -> str:
    """Text of a page, one block per line, without blocks that match the template.

    A heading of the template stays if text that isn't template follows in the same block.
    """
    top, dropped = content(page), set()
    if len(template):
        other, numbers, sums = _reference(reference)
        for a, b in match_trees(top, other):
            n = numbers[id(b)]
            if n in template and checksum(a.own_text()) == sums[n]:
                dropped.add(id(a))

    def lines(block: Block, kept: bool) -> list[str]:
        found: list[list[str]] = []  # the lines of each item that has any, last item first
        for item in reversed(block.items):
            part: list[str] = []
            if isinstance(item, Block):
                part = lines(item, item.tag in HEADINGS and bool(found))
            elif kept or id(block) not in dropped:
                part = list(filter(None, [clean(item)]))
            if part:
                found.append(part)
        return list(chain.from_iterable(reversed(found)))

    return "\n".join(lines(top, False))


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def with_main_text(pages: DataFrame, min_pages: int = 5, constant_percent: int = 90) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    A block of a host's reference page is template if at least ``min_pages`` pages of the
    host, copies of the reference left aside, are aligned with it and ``constant_percent``
    percent of them have its very text. The reference is the page whose length is nearest
    to the mean; it is chosen and the blocks are counted over all pages.

    Null and empty pages give an empty text. Pages without a host are taken together as one.
    Columns of the same names are replaced; other columns, repeated rows and empty tables
    pass through.
    """
    spark = pages.sparkSession
    work = new_work_dir(spark, "templates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    @F.pandas_udf(StringType())
    def outlined(html: pd.Series) -> pd.Series:
        return html.map(lambda page: json.dumps(outline(content(page)), separators=(",", ":")))

    plain = pages.drop("text", "n_chars").withColumn("_host", url_host(F.col("url")))
    filled = plain.where("html IS NOT NULL")
    outlines = stored(filled.select("_host", F.char_length("html").alias("_length"), outlined("html").alias("_outline")), "outlines")
    usual = outlines.agg(F.avg("_length")).first()[0] or 0.0
    nearness = F.struct(F.abs(F.col("_length") - usual), F.xxhash64("_outline"))
    references = stored(outlines.groupBy("_host").agg(F.min_by("_outline", nearness).alias("_reference")), "references")
    counted = (
        outlines.select("_host", "_outline")
        .join(references, "_host")
        .mapInPandas(_votes, "_host string, block int, pages long, same long")
        .groupBy("_host", "block")
        .agg(F.sum("pages").alias("pages"), F.sum("same").alias("same"))
    )
    constant = counted.where((F.col("pages") >= min_pages) & (100 * F.col("same") >= constant_percent * F.col("pages")))
    templates = constant.groupBy("_host").agg(F.collect_list("block").alias("_template"))  # blocks of one page
    wrappers = stored(references.join(templates, "_host"), "wrappers")

    @F.pandas_udf(StringType())
    def extract(html: pd.Series, reference: pd.Series, template: pd.Series) -> pd.Series:
        rows = zip(html, reference, template)
        return pd.Series([page_text(h, r, frozenset(() if t is None else t)) for h, r, t in rows], dtype=object)

    done = plain.join(wrappers, "_host", "left").withColumn("text", extract("html", "_reference", "_template"))
    return done.drop("_host", "_reference", "_template").withColumn("n_chars", F.char_length("text").cast("long"))
