"""Main text of web pages by tag-path ratios.

The text of a page hangs on few tag paths from the root: paragraphs of the article
on one, menu entries on another. Per path, length and punctuation of its text are
added up and set against the number of its blocks, and the share of links is taken
off: running text scores high, labels and links low. Scores are smoothed over the paths
beside each other. They only show where the content lies. It is the smallest element around all
running text and the headline, and what stands in it belongs to it, short list items and table
cells included. Only menus, blocks of links apart from running text, are left out. If most of the
running text is in an ``<article>``, articles are content as a whole and nothing else is; if it isn't, they are
teasers of other pages.

What the markup itself declares not to be content (menus, footers, sidebars,
adverts, forms, comments and so on, by tag, role or class) never competes. Names
can also speak of the layout, as ``has-sidebar`` does, so a name does not count on a
page where it stands around the article itself.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that hold no text of the page, or only navigation, notices and input.
_SKIPPED = frozenset("head title script style template noscript svg math iframe object canvas audio video select textarea "
                     "button nav footer aside dialog menu".split())
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var".split())
#: Words of id, class and role that mark what is not the article.
_NOISE = frozenset("ad ads advert adverts advertisement advertising adbox banner breadcrumb breadcrumbs comment comments "
                   "contentinfo cookie cookies copyright disqus footer login masthead menu modal nav navbar navigation "
                   "newsletter notice notices pagination popup popular promo recommended related replies reply respond "
                   "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: A start tag closes an open element of these, as far as the nearest of the second set.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}
_SCOPE = frozenset("html body table td th button article section div main".split())
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[a-z]+")
_HEADLINES = ("h1", "h2", "h3")
#: Characters outside links from which a block below the headline is taken for the article's text.
_SENTENCE = 80


@dataclass(eq=False)
class Element:
    """An open or closed element that bounds blocks."""

    tag: str
    parent: Element | None
    number: int  # elements are numbered as they start
    path: int    # elements with the same tags up to the root share a path
    last: int = 0  # the number of the last element inside

    def holds(self, other: Element | None) -> bool:
        return other is not None and self.number <= other.number <= self.last


@dataclass
class Block:
    """Text between two block boundaries."""

    element: Element
    in_article: bool
    in_main: bool
    names: frozenset[str]  # names of the elements around it that may mark what is not the article
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _noisy_names(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """Names in class, id and role that hold a word of ``_NOISE``; a form is one by its tag."""
    if tag in ("html", "body", "main"):
        return frozenset()
    names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()
             if not _NOISE.isdisjoint(_WORD.findall(name))]
    return frozenset([*names, "<form>"] if tag == "form" else names)


class _Blocks(HTMLParser):
    """Blocks of text with their tag paths; skipped elements leave none."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # tag, whether it is skipped, the innermost element that bounds blocks, noisy names so far
        self.open: list[tuple[str, bool, Element, frozenset[str]]] = []
        self.root = Element("", None, 0, 0)
        self.elements = [self.root]
        self.paths: dict[tuple[int, str], int] = {}
        self.counts: Counter[str] = Counter()
        self.muted = self.links = self.articles = self.mains = 0
        self.blocks: list[Block] = []
        self.fresh = True

    def _skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return (tag in _SKIPPED or tag == "header" and not self.articles + self.mains
                or tag not in ("html", "body", "main") and any(k == "hidden" for k, _ in attrs))

    def _close_head(self) -> None:
        """The end tag of the head may be missing; the first content then ends it."""
        if self.open and self.open[-1][0] == "head":
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._close_head()
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.fresh = True
            return
        if tag not in _INLINE:
            self.fresh = True
            self._close_to({"p"}, _SCOPE)  # a block ends an open paragraph
            if tag in _CLOSES:
                self._close_to(*_CLOSES[tag])
        skipped = self._skipped(tag, attrs)
        element, names = (self.open[-1][2], self.open[-1][3]) if self.open else (self.root, frozenset())
        if tag not in _INLINE:
            path = self.paths.setdefault((element.path, tag), len(self.paths) + 1)
            element = Element(tag, element, len(self.elements), path)
            self.elements.append(element)
        new = _noisy_names(tag, attrs)
        self.open.append((tag, skipped, element, names if new <= names else names | new))
        self.counts[tag] += 1
        self.muted += skipped
        self.links += tag == "a"
        self.articles += tag == "article"
        self.mains += tag == "main"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _pop(self) -> None:
        tag, skipped, element, _ = self.open.pop()
        self.counts[tag] -= 1
        if tag not in _INLINE:
            element.last = len(self.elements) - 1
        self.muted -= skipped
        self.links -= tag == "a"
        self.articles -= tag == "article"
        self.mains -= tag == "main"

    def _close_to(self, tags: set[str], scope: frozenset[str] | set[str]) -> None:
        if not any(self.counts[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self._pop()
                return
            if self.open[i][0] in scope:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in _VOID:
            return
        if tag not in _INLINE:
            self.fresh = True
        self._close_to({tag}, frozenset() if tag not in _INLINE else _SCOPE)

    def handle_data(self, data: str) -> None:
        if self.muted and data.strip():
            self._close_head()
        if self.muted:
            return
        if self.fresh:
            element, names = (self.open[-1][2], self.open[-1][3]) if self.open else (self.root, frozenset())
            self.blocks.append(Block(element, self.articles > 0, self.mains > 0, names))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if self.links:
            self.blocks[-1].linked += len(data.strip())

    def close(self) -> None:
        super().close()
        while self.open:
            self._pop()
        self.root.last = len(self.elements)


def _without_noise(blocks: list[tuple[Block, str]]) -> list[tuple[Block, str]]:
    """The blocks outside elements with a noisy name.

    A name does not count if it stands around the text that the headline leads to
    and around more text than is left without any such name.
    """
    sizes = [max(0, len(text) - b.linked) for b, text in blocks]
    clear = sum(n for n, (b, _) in zip(sizes, blocks, strict=True) if not b.names)
    headline = min(((b.element.tag, i) for i, (b, _) in enumerate(blocks) if b.element.tag in _HEADLINES),
                   default=("", 0))[1]
    least = min(_SENTENCE, max(sizes[headline:], default=0))
    lead = next((b.names for n, (b, _) in zip(sizes[headline:], blocks[headline:], strict=True) if n >= least), frozenset())
    layout = {name for name in lead if sum(n for n, (b, _) in zip(sizes, blocks, strict=True) if name in b.names) > clear}
    return [x for x in blocks if x[0].names <= layout]


def _scores(blocks: list[tuple[Block, str]], smoothing: float) -> tuple[dict[int, float], dict[int, float]]:
    """Per path, how much its blocks look like running text, and the share of text outside links."""
    totals: dict[int, list[int]] = defaultdict(lambda: [0] * 4)
    beside: dict[int, set[int]] = defaultdict(set)
    for b, text in blocks:
        for key, n in enumerate((len(text), len(_PUNCTUATION.findall(text)), 1, b.linked)):
            totals[b.element.path][key] += n
        beside[b.element.parent.path if b.element.parent else -1].add(b.element.path)
    unlinked = {path: max(0.0, 1 - linked / length) for path, (length, _, _, linked) in totals.items()}
    own = {path: length / n * (1 + marks / n) * unlinked[path] for path, (length, marks, n, _) in totals.items()}
    smooth = {}
    for paths in beside.values():
        mean = sum(own[p] for p in paths) / len(paths)
        smooth |= {p: ((1 - smoothing) * own[p] + smoothing * mean) * (own[p] > 0) for p in paths}
    return smooth, unlinked


def _content(blocks: list[tuple[Block, str]], elements: list[Element], threshold: float, smoothing: float) -> list[tuple[Block, str]]:
    """The blocks in the smallest element around the running text and the headline, but for menus."""
    score, unlinked = _scores(blocks, smoothing)
    least = threshold * max(score.values(), default=0.0)
    running = [b.element for b, _ in blocks if score[b.element.path] >= least and score[b.element.path] > 0]
    if not running:
        return []
    around = [e.parent or e for e in running + [b.element for b, _ in blocks if b.element.tag == "h1"]]
    last = max(around, key=lambda e: e.number)
    home = min(around, key=lambda e: e.number)
    while not home.holds(last):
        home = home.parent
    # what stands beside running text is no menu
    near = [False] * len(elements)
    for e in running:
        if e.parent and e.parent.tag not in ("", "html", "body"):
            near[e.parent.number] = True
    for e in elements[1:]:
        near[e.number] |= near[e.parent.number]
    return [(b, text) for b, text in blocks if home.holds(b.element) and (unlinked[b.element.path] > 0.1 or near[b.element.number])]


def _within(blocks: list[tuple[Block, str]], smoothing: float) -> tuple[list[tuple[Block, str]], bool]:
    """What the tags for articles and the main part leave, and whether that is content as a whole.

    They count only if the path with the most running text lies in them.
    """
    score, _ = _scores(blocks, smoothing)
    held: dict[tuple[bool, bool], dict[int, float]] = defaultdict(lambda: defaultdict(float))
    for b, text in blocks:
        held[b.in_article, b.in_main][b.element.path] += score[b.element.path] * (len(text) > b.linked)
    best = {where: max(paths.values()) for where, paths in held.items()}
    in_article = max((v for (article, _), v in best.items() if article), default=0.0)
    if in_article and in_article >= max((v for (article, _), v in best.items() if not article), default=0.0):
        return [x for x in blocks if x[0].in_article], True
    blocks = [x for x in blocks if not x[0].in_article]
    in_main = max((v for (article, main), v in best.items() if main and not article), default=0.0)
    if in_main and in_main >= best.get((False, False), 0.0):
        blocks = [x for x in blocks if x[0].in_main]
    return blocks, False


def main_text(html: str, threshold: float = 0.05, smoothing: float = 0.2) -> str:
    """The article of ``html``: its blocks in page order, parted by an empty line.

    Text counts as running from ``threshold`` times the best path's score. ``smoothing`` is
    the weight of the paths beside each in its score.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = [(b, text) for b in parser.blocks if (text := _SPACE.sub(" ", "".join(b.parts)).strip())]
    blocks, whole = _within(_without_noise(blocks), smoothing)
    return "\n\n".join(text for _, text in (blocks if whole else _content(blocks, parser.elements, threshold, smoothing)))


def _extract(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "", threshold) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): the main text and its length in code points.

    Character references are decoded, white space within a block is one space, and
    blocks are parted by an empty line. Null and empty pages give an empty text. Repeated rows are
    read each; no rows give none.
    """
    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(partial(_extract, threshold=threshold), "page_id BIGINT, url STRING, text STRING, n_chars BIGINT"))
