"""Main text of web pages by tag-path ratios.

Text nodes that share a path of tags from the root share a role: paragraphs
of an article carry long, punctuated text, menu entries short words without
a stop. Text length and punctuation are averaged per tag path, smoothed in
page order and fused into one score; nodes above the page's threshold mark
where the content is. What surrounds them, in the same ``<article>`` or
``<main>`` if there is one, is kept too, so short paragraphs, headings and lists
of sources are not lost. Blocks that are mostly links are taken for menus ahead
of the content, and anywhere on pages without such an element.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from statistics import pstdev

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.sources.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/>=])|aria-hidden\s*=\s*["']?true)|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STOPS = re.compile(r"[.,;:!?。，、！？]")

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that run on within a line of text, shown or not; all others begin and end a block.
_INLINE = frozenset("button canvas iframe noscript object script select style svg template textarea a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that never hold article text.
_ASIDE = frozenset("nav footer aside form script style noscript template button select dialog menu svg head object canvas".split()) | _RAW
#: Words in class, id or role that name such parts of a page.
_ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo
    promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Those of readers' comments, which can be longer than the article.
_COMMENT_NAMES = frozenset("comment comments disqus replies".split())
#: Words that may go with them in one name, as in ``site-footer``; others, as in ``has-sidebar``, make it the name of something else.
_PART_NAMES = frozenset("""area article bar block bottom box button buttons container content desktop entry global google header icons inner item items left
    links list main mobile page panel post posts primary right secondary section site slot sticky sub text thread top unit wrap wrapper""".split())
_MAIN = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An open element of the first kind ends where one of the second begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class _Block:
    """A run of text within one block element: its elements from the root, tag path and parts."""

    __slots__ = ("elements", "linked", "named", "parts", "path", "text")

    def __init__(self, elements: tuple, path: str, named: tuple):
        self.elements, self.path, self.named, self.parts, self.linked = elements, path, named, [], 0


def _is_aside(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_main:
        return True
    return tag not in _MAIN and tag not in ("body", "html") and bool(_HIDDEN.search(attributes))


def _aside_name(tag: str, attributes: str, in_main: bool) -> frozenset[str]:
    """The words of the first class, id or role that as a whole names a part beside the content."""
    if tag in _MAIN or tag in ("body", "html") or "=" not in attributes:
        return frozenset()
    known = _ASIDE_NAMES if in_main else _ASIDE_NAMES | {"header"}
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = frozenset(w.lower() for w in _WORD.findall(name))
            if words & known and words <= known | _PART_NAMES:
                return words
    return frozenset()


def _without_named_asides(blocks: list[_Block], named: dict[int, frozenset[str]], mains: list[tuple]) -> list[_Block]:
    """``blocks`` outside the elements of ``named``, but for those that hold the content in spite of their name.

    Such an element has no ``<article>`` or ``<main>`` outside it and most of
    the page's scored text in it; if it is named for comments, there is also
    no other text to choose from. ``mains`` has the named elements around
    each ``<article>`` and ``<main>``.
    """
    maybe = set(named).intersection(*mains)
    if maybe and any(b.named for b in blocks):
        scores = content_scores(blocks)
        if not any(scores):
            scores = [len(b.text) for b in blocks]
        total, inside, only_named = sum(scores), defaultdict(float), all(b.named for b in blocks)
        for b, s in zip(blocks, scores, strict=True):
            for n in b.named:
                inside[n] += s
        maybe = {n for n in maybe if 2 * inside[n] > total and (only_named or not named[n] & _COMMENT_NAMES)}
    return [b for b in blocks if maybe.issuperset(b.named)]


def readable_blocks(page: str) -> list[_Block]:
    """The page's blocks of text in order, without the parts that are never content."""
    blocks: list[_Block] = []
    stack: list[tuple[str, int, bool, tuple]] = []  # tag, number of the element, whether aside, numbers of the elements around with an aside's name
    named: dict[int, frozenset[str]] = {}
    mains: list[tuple] = []
    block, number, at, size = None, 0, 0, len(page)

    def put(text: str) -> None:
        nonlocal block
        if text and not (stack and stack[-1][2]):
            if block is None:
                if not text.strip():
                    return
                boxes = [e for e in stack if e[0] not in _INLINE]
                blocks.append(block := _Block(tuple(boxes), "/".join(e[0] for e in boxes), stack[-1][3] if stack else ()))
            block.parts.append(text)
            block.linked += len(text) * any(e[0] == "a" for e in stack)

    while at < size:
        m = _TAG.search(page, at)
        put(page[at:m.start() if m else size])
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            block = None
        elif tag == "br":
            put(" ")
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag in _VOID:
            continue
        if tag not in _INLINE:
            ended = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == "p" or tag in _ENDS.get(stack[i][0], ())), None)
            if ended is not None and not any(e[0] in ("table", "ul", "ol", "dl") for e in stack[ended + 1:]):
                del stack[ended:]
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        number += 1
        in_main = any(e[0] in _MAIN for e in stack)
        aside = bool(stack and stack[-1][2]) or _is_aside(tag, m[3], in_main)
        around = stack[-1][3] if stack else ()
        if not aside and (name := _aside_name(tag, m[3], in_main)):
            named[number] = name
            around = (*around, number)
        if tag in _MAIN and not aside:
            mains.append(around)
        stack.append((tag, number, aside, around))
    for b in blocks:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    return _without_named_asides([b for b in blocks if b.text], named, mains)


def _smooth(values: list[float]) -> list[float]:
    """Each value averaged with its neighbours, itself counting double."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]


def content_scores(blocks: list[_Block]) -> list[float]:
    """Fused tag-path ratio of each block: mean text length times mean punctuation of its path, smoothed."""
    length, stops, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        length[b.path] += len(b.text) - min(b.linked, len(b.text))
        stops[b.path] += len(_STOPS.findall(b.text))
        count[b.path] += 1
    texts = _smooth([length[b.path] / count[b.path] for b in blocks])
    marks = _smooth([stops[b.path] / count[b.path] for b in blocks])
    return [t * p for t, p in zip(texts, marks, strict=True)]


def _surroundings(block: _Block, held: Counter) -> set[tuple]:
    """The elements around ``block`` that hold other blocks too, so that its heading and neighbours are among theirs."""
    return {e for e in block.elements if held[e] > 1}


def main_text(page: str | None) -> str:
    """The main text of ``page``, its blocks joined by line feeds; empty if there is none."""
    blocks = readable_blocks(page or "")
    if not blocks:
        return ""
    scores = content_scores(blocks)
    least = min(pstdev(scores), max(scores))
    content = {b: s for b, s in zip(blocks, scores, strict=True) if s >= least}
    held = Counter(e for b in blocks for e in b.elements)
    main_of = {b: next((e for e in b.elements if e[0] in _MAIN), None) for b in blocks}
    regions = {main_of[b] for b in content} - {None}
    loose = [b for b in content if main_of[b] is None]
    # Content outside <article> and <main> brings its surroundings along only where it is the greater part.
    shared = None
    if loose and (not regions or 2 * sum(content[b] for b in loose) > sum(content.values())):
        shared = set.intersection(*[_surroundings(b, held) for b in loose])
    chosen = {e for b in content for e in b.elements}
    begun = set(blocks[next(i for i, b in enumerate(blocks) if b in content):])

    def belongs(b: _Block) -> bool:
        if any(e[0] == "article" and e not in chosen for e in b.elements):
            return False  # a teaser
        if main_of[b] in regions and b in begun:
            return True
        near = main_of[b] in regions or shared is not None and shared.issubset(b.elements)
        return near and (2 * b.linked < len(b.text) or b.elements[-1:] and b.elements[-1][0] in _HEADINGS)

    kept = [b for b in blocks if b in content or belongs(b)]
    return "\n".join([b.text for b in kept])


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col``, the main text of ``html_col`` (replaced if it exists).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. Character references are
    decoded and white space within a block becomes one space. Null and
    empty pages, and pages without readable text, give an empty text.
    """
    def of_pages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p) for p in batch], dtype="object")

    return pages.withColumn(text_col, F.pandas_udf(of_pages, "string")(F.col(html_col)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
