"""The main text of web pages.

A page becomes a flat list of text blocks. Each block is described by its own and its neighbours'
word counts and link densities and by where it lies, and a decision tree decides whether it belongs
to the article. The tree is trained on the small table of labelled blocks below.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.arrow import map_slices

# Labelled blocks, made up after common page layouts. Columns: words, link density (percent), words
# and density of the block before, words and density of the one after, place, marked, main.
# place: 2 inside an article or main element, 0 outside of it, 1 on a page without one.
# marked: 1 inside an element that names itself a menu, footer, advert, form, comment or the like.
LABELLED_BLOCKS = """
 1 100  0   0  1 100 1 1 0
 1 100  1 100  1 100 1 1 0
 8   0  1 100 12   0 1 1 0
60   0 12   0 40   0 1 1 0
 2   0 35   0  0   0 1 1 0
25  10 40   0 30   0 1 1 0
 9   0 80   0  0   0 0 1 0
 1 100  1 100  7   0 0 1 0
45   0  1 100 10   0 0 1 0
12  20 60   0 12  20 2 1 0
70   0 55   0 12   0 2 1 0
30   0 30   0  2   0 2 1 0
 1   0 22   0 40   0 2 1 0
 6   0  0   0 50   0 2 0 1
 1   0 44   0 51   0 2 0 1
 1   0  1   0  1   0 2 0 1
 2   0  1   0  0   0 2 0 1
90   0  6   0 70   0 2 0 1
40  15 33   0 28   0 2 0 1
24  60 41   0 18   0 2 0 1
 3 100 41   0 62   0 2 0 1
 1   0  9   0 14   0 2 0 1
14   0  8   0  1 100 2 0 1
 5 100  1   0  2   0 2 0 1
40   0 108  0  2   0 2 0 1
 2   0 40   0  7   0 2 0 1
 7   0  2   0 48   0 2 0 1
90   0 110  0  1   0 2 0 1
 3   0 95   0  0   0 2 0 1
 1   0 130  0  2   0 2 0 1
120  0  1   0  0   0 2 0 1
10   0 28   0  3   0 2 0 1
50   0 90   0  0   0 2 0 1
 4 100 90   0 60   0 2 0 1
30   0  5 100  4   0 2 0 1
 2   0  4 100 50   0 2 0 1
 4 100  5 100  6 100 2 0 1
 5 100 44   0  4 100 2 0 1
 6 100  4 100  0   0 2 0 1
 3 100  3 100 30   0 2 0 1
 2 100  0   0  2 100 0 0 0
 7   0  2 100 50   0 0 0 0
35   0  2 100  8   0 0 0 0
64   0 30   0  5   0 0 0 0
11   0 70   0  0   0 0 0 0
 1   0  0   0  1   0 0 0 0
 1 100  0   0  1 100 1 0 0
 2 100  1 100  2 100 1 0 0
 3 100  2 100 45   0 1 0 0
12  80  3 100 12  80 1 0 0
20  70 12  80 15  90 1 0 0
35  60 20  70 40   0 1 0 0
 3   0  1 100  2   0 1 0 0
 4   0  3   0  5   0 1 0 0
 5   0  4   0  2 100 1 0 0
 6   0  5  50  0   0 1 0 0
 8   0  6   0  3   0 1 0 0
 7   0  3 100 45   0 1 0 1
 5   0 60   0 52   0 1 0 1
 3   0  1 100 40   0 1 0 1
 2   0 33   0 48   0 1 0 1
45   0  7   0 60   0 1 0 1
60   5 45   0 30   0 1 0 1
30  20 60   0 25   0 1 0 1
18   0 40   0 22   0 1 0 1
16   0  5   0  6   0 1 0 1
22  10  3 100  4   0 1 0 1
80   0  0   0  0   0 1 0 1
25   0  2 100  2 100 1 0 1
15   0  8   0 12   0 1 0 1
12   0 20   0  4 100 1 0 1
"""


@dataclass(frozen=True)
class Leaf:
    main: bool


@dataclass(frozen=True)
class Split:
    """Blocks whose ``feature`` is at most ``limit`` go to ``low``, others to ``high``."""

    feature: int
    limit: float
    low: Leaf | Split
    high: Leaf | Split


def train_tree(rows: list[tuple[tuple[float, ...], bool]], depth: int = 7) -> Leaf | Split:
    """Splits where the two sides are purest (least Gini impurity); ties go to the first feature
    and the lowest limit."""
    positive = sum(label for _, label in rows)
    if depth == 0 or positive in (0, len(rows)):
        return Leaf(2 * positive >= len(rows))
    best = None
    for feature in range(len(rows[0][0])):
        ordered = sorted(rows, key=lambda row: row[0][feature])
        below = 0
        for n, ((before, label), (after, _)) in enumerate(zip(ordered, ordered[1:]), 1):
            below += label
            if before[feature] < after[feature]:
                above = positive - below
                impurity = below * (n - below) / n + above * (len(rows) - n - above) / (len(rows) - n)
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, feature, (before[feature] + after[feature]) / 2
    if best is None:
        return Leaf(2 * positive >= len(rows))
    _, feature, limit = best
    low = [row for row in rows if row[0][feature] <= limit]
    high = [row for row in rows if row[0][feature] > limit]
    return Split(feature, limit, train_tree(low, depth - 1), train_tree(high, depth - 1))


@cache
def block_tree() -> Leaf | Split:
    rows = [tuple(map(float, line.split())) for line in LABELLED_BLOCKS.split("\n") if line]
    return train_tree([(row[:-1], bool(row[-1])) for row in rows])


def is_main(features: tuple[float, ...], tree: Leaf | Split) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.limit else tree.high
    return tree.main


_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|noscript|template|textarea|select|svg|iframe|object|head|title|annotation(?:-xml)?)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<odd>/?)[a-z][^>]*>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr img picture source"
    # Formulas.
    " math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace"
    " msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
_CONTAINERS = frozenset(
    "address article aside body dialog div dl fieldset footer form header html main menu nav ol section table td th ul"
    " details figure li button".split()
)
_MARKED = frozenset("nav footer aside form menu dialog button".split())
_MARKED_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())
# Words in a class or id that mark an element as no part of the article, unless it holds most of it.
_MARKED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay"
    r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widgets?|footer|masthead|comments?|commentlist|disqus|respond|replies|discussion"
    r"|related|recommend\w*|share|sharing|social|subscribe|newsletter|signup|login|search|pagination|pager|skip)(?:$|[\s_-])"
)
# Names of the whole site's header, surely or if it is short; within an article a header holds its title.
_SITE_HEADER = re.compile(r"(?:^|\s)(?:site|main|top|global)[_-]?header(?:$|\s)")
_HEADER = re.compile(r"(?:^|\s)header(?:$|\s)")
# Names of elements that are no part of the article, however long their text is.
_APART_NAMES = re.compile(
    r"(?:^|\s)(?:comments?|commentlist|disqus|respond|replies|discussion|footer|cookies?|consent|gdpr)"
    r"(?:[_-](?:area|list|section|thread|notice|banner|bar|box|popup))?(?:$|\s)"
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)


def _marks(tag: str, attributes: str, in_article: bool) -> tuple[bool, str]:
    """Whether an element is surely no part of the article, and else the word of its class or id
    that says so, or an empty one."""
    if tag in _MARKED or (tag == "header" and not in_article):
        return True, ""
    if not attributes:
        return False, ""
    if _HIDDEN.search(attributes):
        return True, ""
    word = ""
    for name, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        if name.lower() == "role":
            if value in _MARKED_ROLES:
                return True, ""
        elif not in_article and tag not in ("html", "body") and _SITE_HEADER.search(value):
            return True, ""
        elif not in_article and tag not in ("html", "body", "article", "main") and _HEADER.search(value):
            word = word or "header"
        elif tag not in ("html", "body", "article", "main") and (found := _MARKED_NAMES.search(value)):
            if _APART_NAMES.search(value):
                return True, ""
            word = word or next(x for x in value[: found.end()].split()[::-1] if _MARKED_NAMES.search(x))
    return False, word


@dataclass(frozen=True)
class Named:
    """An element whose class or id has a word that may mark it. ``around`` is the number of the next
    such element around it, or -1; ``outer`` is false inside of another with the same word."""

    word: str
    around: int
    outer: bool


def _marked_by_name(named: list[Named], articles: list[int], blocks: list[tuple[int, int, int]]) -> list[bool]:
    """For each of ``named`` whether it is marked, itself or by one around it; one more, false, is last.

    Layout wrappers bear such words too, as in ``has-sidebar``. So a word does not count where the
    elements with it hold most unlinked words of the page's article, or of a page without one.
    ``articles`` has for each article the number of the one around it, or -1; ``blocks`` are
    (unlinked words, number in ``named``, number in ``articles``).
    """
    own = [0] * (len(articles) + 1)
    for words, _, article in blocks:
        own[article] += words
    most = max(own[:-1], default=0)
    within = [most == 0] * len(own)
    if most:  # the page's article is the first long one; others may be comments or teasers
        first = next(n for n, words in enumerate(own) if 2 * words >= most)
        for n, around in enumerate(articles):
            within[n] = n == first or within[around]
    held = [0] * (len(named) + 1)
    for words, name, article in blocks:
        held[name] += words * within[article]
    for n in range(len(named) - 1, -1, -1):
        held[named[n].around] += held[n]
    of_word: Counter[str] = Counter()
    for element, words in zip(named, held):
        of_word[element.word] += words * element.outer
    marked = [False] * len(held)
    for n, element in enumerate(named):
        marked[n] = marked[element.around] or 2 * of_word[element.word] <= held[-1]
    return marked


def text_blocks(html: str) -> list[tuple[str, int, int, int, int]]:
    """The blocks of a page in order: (text, words, linked words, place, marked)."""
    blocks: list[tuple[str, int, int, bool, int, int]] = []  # the last three as in open_
    parts: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, bool, int, int]] = []  # containers: tag, surely marked, numbers in named and articles
    named: list[Named] = []
    articles: list[int] = []
    reached: list[tuple[bool, int]] = []  # for each article what marks the elements around it
    open_words: Counter[str] = Counter()
    open_tags: Counter[str] = Counter()
    marked, name, article = False, -1, -1
    in_link, at = 0, 0

    def close_block() -> None:
        if parts:
            words = unescape("".join(parts)).split()
            if words:
                n_linked = min(len(words), len(unescape("".join(linked)).split())) if linked else 0
                blocks.append((" ".join(words), len(words), n_linked, marked, name, article))
            parts.clear()
            linked.clear()

    for match in _MARKUP.finditer(html):
        if match.start() > at:
            parts.append(text := html[at : match.start()])
            if in_link:
                linked.append(text)
        at = match.end()
        tag = match["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = 0 if match["end"] else 1
            if in_link or linked:
                linked.append(" ")
        elif tag == "br":
            parts.append(" ")
        elif tag not in _INLINE:
            close_block()
            if tag not in _CONTAINERS:
                continue
            if not match["end"]:
                if tag in ("article", "main"):
                    articles.append(article)
                    reached.append((marked, name))
                    article = len(articles) - 1
                sure, word = (True, "") if marked else _marks(tag, match["attributes"], article >= 0)
                marked = sure
                if word:
                    named.append(Named(word, name, not open_words[word]))
                    name = len(named) - 1
                    open_words[word] += 1
                open_.append((tag, marked, name, article))
                open_tags[tag] += 1
            elif open_tags[tag]:
                closed, last = name, ""
                while last != tag:
                    last = open_.pop()[0]
                    open_tags[last] -= 1
                _, marked, name, article = open_[-1] if open_ else ("", False, -1, -1)
                while closed != name:
                    open_words[named[closed].word] -= 1
                    closed = named[closed].around
                in_link = 0
    parts.append(html[at:])
    close_block()
    by_name = _marked_by_name(named, articles, [(0 if sure else n - links, name, article) for _, n, links, sure, name, article in blocks])
    any_article = any(not sure and not by_name[name] for sure, name in reached)
    return [
        (text, n, links, (2 if article >= 0 else 0) if any_article else 1, int(sure or by_name[name]))
        for text, n, links, sure, name, article in blocks
    ]


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by one blank.

    On a page whose blocks are all too short to tell, those with unlinked text that nothing marks are the article.
    """
    blocks, tree = text_blocks(html), block_tree()
    sizes = [(0, 0.0), *((n, 100.0 * links / n) for _, n, links, _, _ in blocks), (0, 0.0)]
    main = [
        text
        for n, (text, _, _, place, marked) in enumerate(blocks)
        if is_main((*sizes[n + 1], *sizes[n], *sizes[n + 2], place, marked), tree)
    ]
    return " ".join(main or [text for text, n, links, place, marked in blocks if place == 1 and not marked and 2 * links < n])


def _extract(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = [main_text(html) if html else "" for html in part.column(1).to_pylist()]
    return pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["page", "text"])


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row for each page: the columns ``keep`` and ``text``, its main text.

    Null and empty pages, and pages without an article, give an empty text. Markup may be broken or
    end early. Repeated rows stay; other columns are ignored. No rows give no rows.
    """
    rows = pages.select(F.struct(*keep).alias("page"), F.col(html_column).alias("html"))
    kind = rows.schema["page"].dataType.simpleString()
    return map_slices(rows, _extract, f"page {kind}, text string").select("page.*", "text")
