"""The main text of web pages by composite text density.

Every node of a page's tree gets the characters it holds for each tag, lowered
where many of them are links.  The subtree whose children have the largest sum
of densities is the content, widened to what surrounds it on the path to the
body as long as that is an article or its heading.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.batches import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())

#: Elements that never hold main text.
IGNORED = frozenset("""head title script style noscript template iframe object svg math canvas audio video nav footer
aside button select option textarea input dialog menu""".split())

#: Words in a class, id or role of elements that stand beside the text, however dense theirs is.
ASIDE_WORDS = frozenset("""nav navbar navigation menu breadcrumb breadcrumbs sidebar footer ad ads advert adverts
advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup modal
newsletter subscribe subscription related recommended comment comments commentlist disqus replies respond pagination
pager login signup copyright complementary contentinfo dialog""".split())

#: Words of elements that stand beside the text if theirs is sparse.
DOUBTFUL_WORDS = frozenset("overlay share sharing social widget search toolbar alert".split())
HEADER_WORDS = frozenset("header masthead topbar".split())

#: A class with one of these tells a state of the page, as in ``has-sidebar``.
STATE_WORDS = frozenset("no not has have with without is enabled disabled open closed".split())

#: What else the id of an element beside the text is made of; ids made from titles have other words.
PLACE_WORDS = frozenset("""site page post article top bottom left right main primary secondary box block bar container
wrapper wrap section area list links buttons form thread content the""".split())

#: Elements that a following one of the same group ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}

_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

#: Text and density that a neighbour of the densest part has at least, relative to that, if it is a part as well.
_PART = 0.25
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class _Tree(HTMLParser):
    """A page's elements in the order they open, each with its parent, and its pieces of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ignored, self.in_article = ["body"], [-1], [False], [False]
        self.doubtful: dict[int, bool] = {}  # elements that may stand beside the text: whether dense text does too
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self._open, self._block = [0], 0
        self._open_tags: Counter[str] = Counter()

    def _named(self, attrs: dict[str, str | None], known: frozenset[str]) -> bool:
        """Whether an element's class, role or id says one of the ``known`` words of it."""
        words = lambda name: set(re.findall("[a-z]+", name.lower()))
        names = [words(name) for key in ("class", "role") for name in (attrs.get(key) or "").split()]
        title = words(attrs.get("id") or "")
        every = ASIDE_WORDS | DOUBTFUL_WORDS | HEADER_WORDS | PLACE_WORDS
        return any(name & known and not name & STATE_WORDS for name in names) or bool(title & known) and title <= every

    def _aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        in_article = self.in_article[self._open[-1]]
        if tag in IGNORED or tag == "header" and not in_article:
            return True
        given = dict(attrs)
        if "hidden" in given or given.get("aria-hidden") == "true" or _HIDDEN.search(given.get("style") or ""):
            return True
        if tag in _HEADINGS or tag == "main":
            return False
        if tag == "form" or self._named(given, ASIDE_WORDS):
            self.doubtful[len(self.tags)] = True
        elif self._named(given, DOUBTFUL_WORDS if in_article else DOUBTFUL_WORDS | HEADER_WORDS):
            self.doubtful[len(self.tags)] = False
        return False

    def _close(self, depth: int) -> None:
        if any(self.tags[i] not in INLINE for i in self._open[depth:]):
            self._block += 1
        self._open_tags.subtract(self.tags[i] for i in self._open[depth:])
        del self._open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._block += 1
            ended = {"p"} | ENDED_BY.get(tag, set())
            for depth in range(len(self._open) - 1, 0, -1):
                open_tag = self.tags[self._open[depth]]
                if open_tag in ended:
                    self._close(depth)
                    break
                if open_tag not in INLINE:
                    break
        elif tag == "br":
            self.texts.append((self._open[-1], self._block, " "))
        parent = self._open[-1]
        self.ignored.append(self.ignored[parent] or self._aside(tag, attrs))
        self.tags.append(tag)
        self.parents.append(parent)
        self.in_article.append(self.in_article[parent] or tag in _ARTICLE and len(self.tags) - 1 not in self.doubtful)
        if tag not in VOID:
            self._open_tags[tag] += 1
            self._open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1) if self._open_tags[tag] else ():
            if self.tags[self._open[depth]] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.ignored[self._open[-1]]:
            self.texts.append((self._open[-1], self._block, data))


def _drop_asides(tree: _Tree) -> None:
    """Ignore what stands beside the text: elements that are named so, and sparse ones that may be.

    One that holds most of its article, or the title and most of the page, is the
    frame of the text and stays.
    """
    size = len(tree.tags)
    plain, tags, holds = [0] * size, [1] * size, [tag in _ARTICLE or tag == "h1" for tag in tree.tags]
    linked, frame = [False] * size, [0] * size
    for node in range(1, size):
        parent = tree.parents[node]
        linked[node] = linked[parent] or tree.tags[node] == "a"
        frame[node] = frame[parent] if tree.in_article[parent] or not tree.in_article[node] else node
    for node, _, text in tree.texts:
        plain[node] += 0 if linked[node] else len("".join(text.split()))
    for node in range(size - 1, 0, -1):
        if not tree.ignored[node]:
            parent = tree.parents[node]
            plain[parent] += plain[node]
            tags[parent] += tags[node]
            holds[parent] |= holds[node]
    dropped = set()
    for node, surely in tree.doubtful.items():
        whole, in_article = plain[frame[node]], bool(frame[node])
        density, around = plain[node] / max(tags[node] - 1, 1), (plain[0] - plain[node]) / max(tags[0] - tags[node], 1)
        dense = density >= (20 if in_article else 50) and 4 * density >= around
        if 2 * plain[node] > whole and (in_article and dense or holds[node] or plain[node] == whole):
            continue
        if surely or not dense:
            dropped.add(node)
    if dropped:
        for node in range(1, size):
            tree.ignored[node] = tree.ignored[node] or node in dropped or tree.ignored[tree.parents[node]]
        tree.texts = [piece for piece in tree.texts if not tree.ignored[piece[0]]]


def _densities(tree: _Tree) -> tuple[list[float], list[int], list[int]]:
    """Composite density, characters and linked characters of every element."""
    size = len(tree.tags)
    chars, linked, tags, links = [0] * size, [0] * size, [0] * size, [0] * size
    for node, _, text in tree.texts:
        chars[node] += len(text) - text.count(" ")
    for node in range(size - 1, 0, -1):
        if tree.ignored[node]:
            continue
        if tree.tags[node] == "a":
            linked[node] = chars[node]
            links[node] += 1
        parent = tree.parents[node]
        chars[parent] += chars[node]
        linked[parent] += linked[node]
        tags[parent] += tags[node] + 1
        links[parent] += links[node]
    share = linked[0] / max(chars[0], 1)
    out = []
    for c, lc, t, lt in zip(chars, linked, tags, links):
        t, lc, lt = max(t, 1), max(lc, 1), max(lt, 1)
        base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
        out.append(c / t * math.log(max(c / lc * t / lt, 1.0)) / max(math.log(base), 0.1) if c else 0.0)
    return out, chars, linked


def _menus(tree: _Tree, chars: list[int], linked: list[int]) -> set[int]:
    """Blocks outside articles that are nothing but several links and that no heading or paragraph introduces."""
    links, before, last = [0] * len(tree.tags), [""] * len(tree.tags), {}
    for node in range(1, len(tree.tags)):
        if chars[node] and tree.tags[node] not in INLINE:
            before[node] = last.get(tree.parents[node], "")
            last[tree.parents[node]] = tree.tags[node]
    for node in range(len(tree.tags) - 1, 0, -1):
        links[node] += tree.tags[node] == "a"
        links[tree.parents[node]] += links[node]
    return {node for node, tag in enumerate(tree.tags) if tag in ("ul", "ol", "div", "table") and not tree.in_article[node]
            and links[node] > 1 and linked[node] >= 0.9 * chars[node] and before[node] != "p" and before[node] not in _HEADINGS}


def _content(tree: _Tree) -> tuple[int, set[int]]:
    """The element that holds the content, and the menus."""
    density, chars, linked = _densities(tree)
    densest = max(range(len(density)), key=density.__getitem__)
    threshold, node = density[densest], densest
    while node >= 0:
        threshold = min(threshold, density[node])
        node = tree.parents[node]
    sums = [0.0] * len(density)
    for node in range(1, len(density)):
        sums[tree.parents[node]] += density[node]
    best = max((n for n in range(len(density)) if density[n] >= threshold), key=lambda n: (sums[n], density[n], -n))
    while tree.tags[best] in INLINE or tree.tags[best] == "p":
        best = tree.parents[best]
    node = best
    while node > 0:
        if tree.tags[node] in _ARTICLE:
            best = node
        node = tree.parents[node]
    # Without an article around them, the parts of a text lie side by side.
    children: dict[int, list[int]] = {}
    for node, parent in enumerate(tree.parents):
        if not tree.ignored[node]:
            children.setdefault(parent, []).append(node)
    part = lambda n: chars[n] >= _PART * chars[best] and sums[n] >= _PART * sums[best] and 2 * linked[n] < chars[n]
    while best and not tree.in_article[best] and any(n != best and part(n) for n in children[tree.parents[best]]):
        best = tree.parents[best]
    if tree.tags[best] not in _ARTICLE and best:
        above = tree.parents[best]
        if any(p == above and tree.tags[n] in _HEADINGS and not tree.ignored[n] for n, p in enumerate(tree.parents)):
            best = above
    return best, _menus(tree, chars, linked)


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in order, one on each line."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _drop_asides(tree)
    if not tree.texts:
        return ""
    best, menus = _content(tree)
    inside = [False] * len(tree.tags)
    for node, parent in enumerate(tree.parents):
        inside[node] = node == best or parent >= 0 and inside[parent] and node not in menus
    blocks: dict[int, list[str]] = {}
    for node, block, text in tree.texts:
        if inside[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded and white space within a block becomes one
    space.  Null and empty pages, and pages without main text, have an empty
    text.  Repeated rows each get a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [main_text(html) for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
