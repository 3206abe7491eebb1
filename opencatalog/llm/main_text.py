"""Main text of web pages by tag path ratios.

Every block of text has a path: the tags from the root down to it.  Per path,
the text length and the punctuation of its blocks are averaged; both are
smoothed with the other paths of the same parent, so that a short heading
counts with the paragraphs beside it, and fused into one score.  Paths that
reach a share of the page's best score are content, and so are the headings,
lists and other short text elements that stand beside them.  Elements that name themselves as something else
(menus, footers, adverts, comments and the like) are left out beforehand, unless they
hold most of the page's text and no path outside them scores like theirs.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# Share of the best path's score from which a path is content.
CONTENT_SHARE = 0.2
# What the score of a path gains, times itself, in an article or main element that holds all text.
ARTICLE_BONUS = 4

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<(?P<broken>/?[a-z])[^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Tags inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new tag of these kinds ends an open one of its kind.
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
NOT_CONTENT = frozenset(
    "nav footer aside menu dialog button audio video canvas object svg select noscript template".split()
)
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl menu li dt dd".split())
# Elements that hold text of their own, not other parts of a page.
TEXT = HEADINGS | LISTS | frozenset("p blockquote pre address figure figcaption table caption thead tbody tfoot tr td th details summary header".split())
# Words in an element's class, id or role that say it isn't the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie "
    "cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notification pagination "
    "popup promo promotion related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Words that may stand beside those in a class or id that names an element: cookie-notice, but not has-sidebar.
PARTS = frozenset(
    "area bar block box button buttons container form global inner items left link links list main notice outer page panel "
    "post posts primary right secondary section site slot top bottom unit user users wrap wrapper".split()
)
PUNCTUATION = re.compile(r"[.,;:!?。，；：！？、]")


class Page:
    """A page's blocks of text, in order, each with the number of its tag path.

    Paths are numbered as they appear, a parent before its children; path 0 is
    the page itself.
    """

    def __init__(self, html: str):
        # By path, the outermost article or main element around it; 0 without one.
        self.parent, self.in_article = [0], [0]
        # Whether an element names itself as something other than the article.
        self.is_named, self.tag = [False], [""]
        self.numbers: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str]] = []
        self._read(html)

    def _path(self, parent: int, tag: str, attributes: str, named: bool) -> int:
        name = f"{tag}!" if named else tag
        if attributes and tag not in ARTICLE:
            name += "".join(sorted(_names(attributes)))
        number = self.numbers.setdefault((parent, name), len(self.parent))
        if number == len(self.parent):
            self.parent.append(parent)
            self.in_article.append(self.in_article[parent] or (number if tag in ARTICLE else 0))
            self.is_named.append(named)
            self.tag.append(tag)
        return number

    def _read(self, html: str) -> None:
        tags, paths, count = [""], [0], Counter()
        # How many tags were open when an element left out began; 0 while none is open.
        hidden, parts, start = 0, [], 0

        def finish() -> None:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                self.blocks.append((paths[-1], text))
            parts.clear()

        for m in MARKUP.finditer(html):
            if not hidden:
                parts.append(html[start : m.start()])
            start = m.end()
            tag, attributes = (m["tag"] or "").lower(), m["attributes"]
            # A head may lack its end; all it shows is left out by itself.
            if not tag or tag == "head":
                continue
            if tag == "br":
                parts.append(" ")
                continue
            other = not (m["end"] or hidden) and _is_other(tag, self.in_article[paths[-1]] > 0)
            named = not (m["end"] or hidden) and _is_named(tag, attributes, self.in_article[paths[-1]] > 0)
            # Inline tags matter only where they name themselves, or stand in or end one of their kind that does.
            if tag in INLINE and not (named and tag not in EMPTY or count[tag]):
                continue
            finish()
            if m["end"]:
                while count[tag]:
                    count[tags[-1]] -= 1
                    paths.pop()
                    if tags.pop() == tag:
                        break
            elif tag not in EMPTY and not attributes.endswith("/"):
                if tag in ENDS_ITSELF and tags[-1] == tag:
                    count[tags.pop()] -= 1
                    paths.pop()
                    hidden = hidden if len(tags) > hidden else 0
                paths.append(self._path(paths[-1], tag, attributes, named))
                tags.append(tag)
                count[tag] += 1
                if other:
                    hidden = len(tags) - 1
            if len(tags) <= hidden:
                hidden = 0
        if not hidden:
            parts.append(html[start:])
        finish()

    def _scores(self, blocks: list[tuple[int, str]]) -> dict[int, float]:
        """The smoothed and fused ratios of the paths of ``blocks``, raised in articles by their share of the text."""
        held = Counter()
        paths: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
        siblings: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
        for path, text in blocks:
            held[self.in_article[path]] += len(text)
            marks = len(PUNCTUATION.findall(text))
            for sums in (paths[path], siblings[self.parent[path]]):
                sums[0] += 1
                sums[1] += len(text)
                sums[2] += marks
        score = {}
        for path, (n, length, marks) in paths.items():
            near_n, near_length, near_marks = siblings[self.parent[path]]
            smooth_length = (length / n + near_length / near_n) / 2
            smooth_marks = (marks / n + near_marks / near_n) / 2
            article = self.in_article[path]
            bonus = ARTICLE_BONUS * held[article] / held.total() if article else 0
            score[path] = smooth_length * (1 + smooth_marks) * (1 + bonus)
        return score

    def content_paths(self) -> set[int]:
        """The paths whose scores reach the threshold."""
        score = self._scores(self.blocks)
        least = CONTENT_SHARE * max(score.values(), default=0)
        return {p for p, s in score.items() if s >= least}

    def _leave_out_named(self) -> None:
        """Drop the blocks in elements that name themselves as something else, but for those that hold the article."""
        if not any(self.is_named):
            return
        # By path, the outermost element around it that is named and not found to hold the article; 0 without one.
        around = self._outermost_named()
        lengths = Counter()
        for path, text in self.blocks:
            lengths[around[path]] += len(text)
        # At most one element holds most of the text, and then perhaps one inside it.
        while lengths and (most := max(lengths, key=lengths.get)) and 2 * lengths[most] > sum(lengths.values()):
            inside = self._scores([b for b in self.blocks if around[b[0]] == most])
            outside = self._scores([b for b in self.blocks if not around[b[0]]])
            if max(outside.values(), default=0) >= CONTENT_SHARE * max(inside.values()):
                break
            self.is_named[most] = False
            around = self._outermost_named()
            lengths.clear()
            for path, text in self.blocks:
                lengths[around[path]] += len(text)
        self.blocks = [b for b in self.blocks if not around[b[0]]]

    def _outermost_named(self) -> list[int]:
        around = [0] * len(self.parent)
        for path in range(1, len(around)):
            around[path] = around[self.parent[path]] or (path if self.is_named[path] else 0)
        return around

    def main_text(self) -> str:
        """The blocks on content paths and the text elements beside them, joined by blanks."""
        self._leave_out_named()
        chosen = self.content_paths()
        beside = self._beside(chosen)
        first = next((i for i, (p, _) in enumerate(self.blocks) if p in chosen), 0)
        # A list before the text is a menu, unless the article holds it.
        return " ".join(
            t for i, (p, t) in enumerate(self.blocks)
            if p in chosen or beside[p] and (i > first or self.in_article[p] or not self._in_list(p))
        )

    def _beside(self, chosen: set[int]) -> list[bool]:
        """By path, whether it is part of the article without being content by itself.

        Within the deepest element around all content, these are text elements
        and headings at any depth; besides, all that an article element around it
        holds, and the page's title, wherever it stands outside other articles.
        """
        # Children have higher numbers than their parents.
        held, around = [0] * len(self.parent), 0
        for path in chosen:
            held[self.parent[path]] += 1
        for path in range(len(held) - 1, 0, -1):
            if held[path] == len(chosen):
                around = path
                break
            held[self.parent[path]] += held[path]
        around = self.in_article[around] or around
        is_page = self.tag[around] in ("", "html", "body")
        # Within `around`, and through text elements only.
        inside, through = [False] * len(self.parent), [False] * len(self.parent)
        for path in range(around, len(self.parent)):
            above = self.parent[path]
            inside[path] = path == around or inside[above]
            through[path] = path == around or through[above] and self.tag[path] in TEXT | {"html", "body"}
        in_one = self.in_article[around] > 0
        return [
            i and (in_one or t or not is_page and self.tag[p] in HEADINGS) or self.tag[p] == "h1" and not self.in_article[p]
            for p, (i, t) in enumerate(zip(inside, through))
        ]

    def _in_list(self, path: int) -> bool:
        while path and self.tag[path] not in LISTS:
            path = self.parent[path]
        return path > 0


def _is_other(tag: str, in_article: bool) -> bool:
    """Whether an element is something other than the article by its tag."""
    return tag in NOT_CONTENT or tag == "header" and not in_article


def _is_named(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a whole class, id or role names an element as something other than the article; forms may be either.

    A header names a part of the page only outside of articles.
    """
    if tag == "form":
        return True
    others = OTHER_NAMES if in_article else OTHER_NAMES | {"header"}
    if not attributes or tag in ("html", "body") or not _names(attributes) & others:
        return False
    for value in NAMES.findall(attributes):
        for token in value.lower().strip("\"'").split():
            words = {w for w in re.split("[^a-z]+", token) if w}
            if words & others and words <= others | PARTS:
                return True
    return False


def _names(attributes: str) -> set[str]:
    return {w for value in NAMES.findall(attributes) for w in re.split("[^a-z]+", value.lower())}


def main_text(html: str | None) -> str:
    """The article's text: white space inside a block becomes one space, and so do the gaps between blocks."""
    return Page(html or "").main_text()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages``; n_chars counts code points.

    A null or empty html, or one without text, gives the empty text.  Broken
    markup never fails: an element that isn't closed ends with the page.
    Repeated rows are read each; columns other than page_id, url and html are
    ignored.
    """
    source = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = source.schema["page_id"].dataType.simpleString()
    return source.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")
