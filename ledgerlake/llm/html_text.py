"""Main text of web pages by tag-path ratios.

Blocks of text with the same path of tags from the root share one layout role, so they are judged
together: a path's score is its text length and punctuation per block, less what stands in links. Scores
are smoothed over the paths that share a parent. Paths above a share of the best score are content, and so
are short blocks, such as headings, within the element that holds all content, and headings beside it.

Elements named like something beside the article, such as a sidebar or comments, are left out where they hold
little of the page's text. Larger ones count for less, unless they are wrappers: those hold the page's first
article, or most of its text with its main heading or first text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .store import slices

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run within a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements whose text is never part of an article.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "button", "select", "option", "textarea", "input", "iframe", "svg", "canvas", "object", "audio", "video", "menu", "dialog"}
#: Elements that start a new item and so end an open one of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that start outside any paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Words in class, id or role that name something beside the article.
BESIDE = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside widget widgets related recommended recommendations share sharing social comment comments commentlist disqus reply replies respond discussion cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login breadcrumb breadcrumbs menu nav navbar navigation topbar toolbar footer pagination pager search form copyright disclaimer".split())
#: Words that say how such an element looks or what it is made of. Inside an article a class counts only if it has no others.
NEUTRAL = set("area bar block body bottom box button buttons center container content group header icons inline inner item items left links list main outer panel post posts right section site text title top wrap wrapper".split())
CONTENT = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Shares of a page's unlinked text: an element named so that holds less is left out, one that holds more wraps the article.
LITTLE, MOST = 0.25, 0.75
#: What the score of a path counts for within each element named so that is neither.
PENALTY = 0.02
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
WHITE_SPACE = re.compile(r"\s+")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    beside: int = -1
    weight: float = 1


@dataclass
class Beside:
    """An element that is named like something beside the article, and the number of the one around it."""

    around: int
    holds_article: bool = False
    holds_first: bool = False
    leads: bool = False
    length: int = 0
    weight: float = 1


class Blocks(HTMLParser):
    """Cuts a page into blocks of text, each with its path and the innermost element named like something beside the article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool, int]] = []  # tag, name in paths, hidden, number in beside
        self.beside: list[Beside] = []
        self.found_article = False
        self.blocks: list[Block] = []
        self.open: Block | None = None
        self.links = 0

    def _pop(self, at: int) -> None:
        self.links -= sum(tag == "a" for tag, *_ in self.stack[at:])
        del self.stack[at:]

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Ends the innermost open element of ``tags`` that no element of ``within`` shields."""
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] in tags:
                return self._pop(at)
            if self.stack[at][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            return self.handle_data(" ")
        if tag not in INLINE:
            self.open = None
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, {"article", "body", "div", "section", "td", "li", "table", "button"})
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"})
        if tag in VOID:
            return None
        if tag == "body":
            self._pop(0)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        article = tag in CONTENT and BESIDE.isdisjoint(names.lower().split())
        outside = not any(t in CONTENT for t, *_ in self.stack)
        hidden = bool(self.stack and self.stack[-1][2]) or tag in HIDDEN or (tag == "header" and outside) or any(k == "hidden" for k, _ in attrs)
        within = self.stack[-1][3] if self.stack else -1
        if article and not hidden:
            at = within
            while at >= 0 and not self.found_article:
                self.beside[at].holds_first = True
                at = self.beside[at].around
            self.found_article, at = True, within
            while at >= 0 and not self.beside[at].holds_article:
                self.beside[at].holds_article = True
                at = self.beside[at].around
        elif tag == "form" or (tag not in {"html", "body"} and named_beside(names, any(t == "article" for t, *_ in self.stack))):
            self.beside.append(Beside(within))
            within = len(self.beside) - 1
        self.stack.append((tag, f"{tag}.{names}" if names else tag, hidden, within))
        self.links += tag == "a"
        return None

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.open = None
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] == tag:
                return self._pop(at)
            if tag in INLINE and self.stack[at][0] not in INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1][2]:
            return
        if self.open is None:
            if data.isspace():
                return
            self.open = Block(tuple(name for tag, name, *_ in self.stack if tag not in INLINE), beside=self.stack[-1][3] if self.stack else -1)
            self.blocks.append(self.open)
        self.open.parts.append(data)
        self.open.linked += len(data) if self.links > 0 else 0


def named_beside(names: str, in_article: bool) -> bool:
    """Whether classes, an id or a role name something beside the article."""
    words = [[w.lower() for w in NAME_PARTS.findall(n)] for n in names.split()]
    return any(any(w in BESIDE for w in own) and (not in_article or all(w in BESIDE or w in NEUTRAL for w in own)) for own in words)


def weigh(blocks: list[Block], beside: list[Beside]) -> None:
    """Sets each block's weight: 0 if it stands beside the article, less than 1 if it may."""
    lengths = [max(0, len(b.text) - b.linked) for b in blocks]
    for block, length in zip(blocks, lengths, strict=True):
        if block.beside >= 0:
            beside[block.beside].length += length
    for element in reversed(beside):
        if element.around >= 0:
            beside[element.around].length += element.length
    total = sum(lengths)
    main = next((b for b in blocks if "".join(b.path[-1:]).split(".")[0] == "h1"), None)
    first = next((b for b in blocks if 2 * b.linked <= len(b.text)), None)
    for block in (main, first):
        at = block.beside if block else -1
        while at >= 0:
            beside[at].leads, at = True, beside[at].around
    for element in beside:
        element.weight = beside[element.around].weight if element.around >= 0 else 1
        if element.length < LITTLE * total and not element.holds_article:
            element.weight = 0
        elif not element.holds_first and not (element.length >= MOST * total and element.leads):
            element.weight *= PENALTY
    for block in blocks:
        block.weight = beside[block.beside].weight if block.beside >= 0 else 1


def main_blocks(blocks: list[Block], share: float = 0.2) -> list[Block]:
    """The blocks on content paths. ``share`` is the part of the best path's score that content reaches."""
    paths: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for block in blocks:
        sums = paths[block.path]
        sums[0] += 1
        sums[1] += max(0, len(block.text) - 2 * block.linked)
        sums[2] += len(PUNCTUATION.findall(block.text))
        sums[3] = max(sums[3], block.weight)
    own = {p: weight * length / n * (1 + marks / n) * (3 if any(t.split(".")[0] in CONTENT for t in p) else 1) for p, (n, length, marks, weight) in paths.items()}
    around = defaultdict(list)
    for p, score in own.items():
        around[p[:-1]].append(score)
    score = {p: (s + sum(around[p[:-1]]) / len(around[p[:-1]])) / 2 for p, s in own.items()}
    if not any(own.values()):
        return []
    top = max((p for p in own if own[p] > 0), key=lambda p: score[p])
    # what may stand beside the article is no part of it
    content = {p for p, s in score.items() if s >= share * score[top] and own[p] > 0 and paths[p][3] >= paths[top][3]}
    best = max(content, key=lambda p: paths[p][1])
    around_all = commonprefix([p[:-1] for p in content])
    holder = next((best[: i + 1] for i, t in enumerate(best) if t.split(".")[0] in CONTENT), around_all)
    last = max(i for i, b in enumerate(blocks) if b.path in content)

    def belongs(i: int, block: Block) -> bool:
        if block.path in content:
            return True
        # a heading may stand beside the element that holds its text
        heads = i < last and "".join(block.path[-1:]).split(".")[0] in HEADINGS and block.path[:-1] == holder[: len(block.path) - 1]
        # links within an article, such as its sources, belong to it
        plain = 2 * block.linked <= len(block.text) or any(t.split(".")[0] == "article" for t in block.path)
        return (heads or block.path[: len(holder)] == holder) and plain and block.weight >= paths[top][3]

    return [b for i, b in enumerate(blocks) if belongs(i, b)]


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block; empty for a null or empty page or one without text."""
    parser = Blocks()
    parser.feed((html or "").replace("\0", ""))
    parser.close()
    for block in parser.blocks:
        block.text = WHITE_SPACE.sub(" ", "".join(block.parts)).strip()
    blocks = [b for b in parser.blocks if b.text]
    weigh(blocks, parser.beside)
    return "\n".join(b.text for b in main_blocks([b for b in blocks if b.weight]))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``, repeated rows included; other columns are ignored.

    A null or empty page has an empty text; an empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def run_html_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
