"""Main text of web pages, found by what their tag paths hold.

A page is read as blocks of text, each at the end of a path of tags from the root.
All blocks of a path are judged together: by the text that they hold apart from
links, by its punctuation, and by how much of it is links. Running text has long
blocks with many marks; menus, notices and credits have neither. The scores are
smoothed over neighbouring blocks of the same part of the page, so that headings and
short paragraphs count with the text around them. Paths that score too little against
the page's best are left out.

Parts that say themselves what they are, by their tag or by a class, id or role, such
as menus, forms, adverts and reader comments, are not read at all.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lapse.llm.text_arrays import in_small_batches
from lapse.session import read_table

LEAST_SHARE = 0.25  # of the best path's score that a path of the main text has
OUTSIDE = 0.1  # weight of text outside the article, where the page marks one
SMOOTHING = (0.4, 0.24, 0.06)  # weight of a block itself and of those one and two further on

ARTICLE_TAGS = {"article", "main"}
#: Elements without main text.
SKIPPED_TAGS = set(
    "aside audio button canvas datalist dialog footer form frameset head header iframe math menu nav noembed noframes "
    "noscript object script search select style svg template textarea title video xmp".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW_TAGS = {"iframe", "noembed", "noframes", "script", "style", "textarea", "title", "xmp"}
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label map mark meter output picture "
    "progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open one of the same set, unless a list or table lies between.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}, {"thead", "tbody", "tfoot"}]
NESTS = {"ul", "ol", "dl", "table", "menu", "select"}
#: Words in a class, id or role that mark a part as something other than main text.
CUES = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices overlay pager pagination popup promo promoted promotion recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar "
    "widget".split())

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))                         # a comment
        |(/?)([a-zA-Z][^\s/>]*+)                               # a tag and its attributes
         ((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""", re.S | re.X)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW_TAGS}
_MARKS = re.compile(r"[.,;:!?…。、，；：！？]")


@dataclass
class Block:
    """A run of text between two block-level tags."""

    path: str
    part: int  # the article or section that holds it
    in_article: bool
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0


def _cued(tag: str, attributes: str) -> bool:
    """Whether an element's names mark it as something other than main text."""
    if tag in ("html", "body", "main") or not attributes:
        return False
    if _HIDDEN.search(attributes):
        return True
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = [name.lower()] if tag == "article" else [w.lower() for w in _PARTS.findall(name)]
            if words and words[0] not in ("has", "no", "with", "without") and not CUES.isdisjoint(words):
                return True
    return False


def read_blocks(page: str) -> Iterator[Block]:
    """Blocks of text of a page outside skipped parts, in page order.

    Tags may be unclosed, crossed or cut off: an end tag closes what is open inside
    it and is ignored if nothing fits, and the page's end closes everything.
    """
    names: list[str] = []  # open elements
    paths, parts, inside = [""], [0], [False]  # for each of them, after an entry for the page
    skipped_from, links, elements = None, 0, 0
    block = Block("", 0, False)

    def close(depth: int) -> None:
        nonlocal skipped_from, links
        links -= names[depth:].count("a")
        del names[depth:], paths[depth + 1 :], parts[depth + 1 :], inside[depth + 1 :]
        if skipped_from is not None and depth <= skipped_from:
            skipped_from = None

    def add(text: str) -> None:
        if text and skipped_from is None:
            text = html.unescape(text) if "&" in text else text
            block.pieces.append(text)
            if links:
                block.link_chars += len("".join(text.split()))

    at = 0
    while True:
        markup = _MARKUP.search(page, at)
        add(page[at : markup.start() if markup else len(page)])
        if not markup:
            break
        at = markup.end()
        if not markup[2]:
            continue
        ends, tag, attributes = markup[1], markup[2].lower(), markup[3]
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE_TAGS:
            if block.pieces:
                yield block
                block = Block("", 0, False)
            if not ends and tag not in VOID_TAGS:
                if "p" in names:
                    close(len(names) - 1 - names[::-1].index("p"))
                for group in SIBLINGS:
                    if tag in group:
                        for depth in range(len(names) - 1, -1, -1):
                            if names[depth] in NESTS:
                                break
                            if names[depth] in group:
                                close(depth)
                                break
        if ends:
            if tag in names:
                close(len(names) - 1 - names[::-1].index(tag))
        elif tag in RAW_TAGS:
            end = _RAW_ENDS[tag].search(page, at)
            at = end.start() if end else len(page)
        elif tag not in VOID_TAGS:
            elements += 1
            in_article = inside[-1] or tag in ARTICLE_TAGS
            if skipped_from is None and (_cued(tag, attributes) or tag in SKIPPED_TAGS and not (tag == "header" and in_article)):
                skipped_from = len(names)
            links += tag == "a"
            section = tag in ARTICLE_TAGS or not in_article and tag in ("section", "div", "td")
            names.append(tag)
            paths.append(paths[-1] if tag in INLINE_TAGS else f"{paths[-1]}/{tag}")
            parts.append(elements if section else parts[-1])
            inside.append(in_article)
        if not block.pieces:
            block = Block(paths[-1], parts[-1], inside[-1])
    if block.pieces:
        yield block


def main_text(page: str | None, least_share: float = LEAST_SHARE) -> str:
    """The main text of a page; see ``extract_page_text``."""
    blocks = []
    for block in read_blocks(page or ""):
        text = " ".join("".join(block.pieces).split())
        if text:
            blocks.append((block, text))
    totals: dict[str, list[int]] = {}
    for block, text in blocks:
        total = totals.setdefault(block.path, [0, 0, 0, 0])
        for k, n in enumerate((1, len(text.replace(" ", "")), block.link_chars, len(_MARKS.findall(text)))):
            total[k] += n
    scores = {path: math.log1p(chars / n) * (1 + math.log1p(marks / n)) * max(0.0, 1 - links / chars)
              for path, (n, chars, links, marks) in totals.items()}
    marked = any(block.in_article and scores[block.path] for block, _ in blocks)
    single = [scores[block.path] * (OUTSIDE if marked and not block.in_article else 1) for block, _ in blocks]
    smooth: dict[str, float] = dict.fromkeys(totals, 0.0)
    for k, (block, _) in enumerate(blocks):
        near = [(SMOOTHING[abs(j - k)], single[j]) for j in range(max(0, k - 2), min(len(blocks), k + 3))
                if blocks[j][0].part == block.part]
        smooth[block.path] += sum(w * s for w, s in near) / sum(w for w, _ in near) / totals[block.path][0]
    best = max(smooth.values(), default=0)
    return " ".join(text for block, text in blocks if best and smooth[block.path] >= least_share * best)


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())


def page_text(page: Column | str) -> Column:
    """Main text of a column of pages; see ``extract_page_text``."""
    return _main_texts(page)


def extract_page_text(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` (``page_id, url, html``) with their main text.

    Returns ``page_id, url, text, n_chars``. ``text`` joins the blocks of the main text
    in page order by one space, with character references decoded and white space
    turned into single spaces; nothing is cut off. It is empty for null and empty pages and for
    those that hold only menus and the like. Plain text without tags is one block.
    Repeated rows each give a row; other columns are ignored; an empty table gives
    no rows.
    """
    found = in_small_batches(pages).select("page_id", "url", page_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page; see ``extract_page_text``."""
    return extract_page_text(read_table(spark, root, "pages"))
