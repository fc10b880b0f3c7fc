"""The main text of web pages, chosen by boosted trees over the nodes of their element trees."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.boosting import Trees, boost
from larder.llm.sample_pages import sample_pages

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
UNSEEN = set("head script style template noscript iframe object svg canvas audio video title".split())
# What a start tag ends if it is still open, and the elements such an end doesn't reach beyond.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = set("ul ol dl table div section article main aside header footer nav body html form blockquote".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
NAMED_BY = ("class", "id", "role", "itemprop")

PAGES_AT_A_TIME = 64
SAMPLE = 1000  # made-up pages that the trees learn from
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)


class Page(HTMLParser):
    """The element tree of one page as parallel lists, and its text in page order.

    Void elements and plain inline ones are not nodes: their text belongs to
    the element around them. Missing end tags are filled in, stray ones ignored.
    An open head ends at the first text or element that can't stand in one.
    Declarations of any kind are passed over like comments. A comment that is
    never closed takes the rest of the page, any other markup ends at the next ``>``.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents = ["html"], [()], [-1]
        self.pieces: list[tuple[int, str, bool]] = []  # node, text, whether in a link
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._links = self._unseen = 0
        self.feed(html)
        self.close()

    def _end(self, start: int, found: int = -1) -> int:
        """Where the markup from ``start`` ends: the parser gives a negative number if it isn't closed."""
        return found if found >= 0 else self.rawdata.find(">", start) + 1 or len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        return _COMMENT.match(self.rawdata, i).end()

    def parse_html_declaration(self, i: int) -> int:
        return self._end(i)

    def parse_pi(self, i: int) -> int:
        return self._end(i)

    def parse_starttag(self, i: int) -> int:
        return self._end(i, super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._end(i, super().parse_endtag(i))

    def _pop(self, to: int) -> None:
        for tag, _ in self._open[to:]:
            self._links -= tag == "a"
            self._unseen -= tag in UNSEEN
        del self._open[to:]

    def _end_head(self, anywhere: bool = False) -> None:
        for at in range(1, len(self._open)) if anywhere else [len(self._open) - 1]:
            if self._open[at][0] == "head":
                self._pop(at)
                break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD and tag != "html":
            self._end_head(anywhere=tag == "body")
        if tag not in INLINE:
            self.pieces.append((self._open[-1][1], " ", False))
        if tag in VOID or tag == "html":
            return
        if tag not in INLINE:
            ends = ENDS.get(tag, {"p"})
            for at in range(len(self._open) - 1, 0, -1):
                if self._open[at][0] in ends:
                    self._pop(at)
                    if tag != "tr":  # a row ends the open cell and the row around it
                        break
                elif self._open[at][0] in HOLDS:
                    break
        names = tuple(sorted({t.lower() for k, v in attrs if k in NAMED_BY and v for t in _TOKEN.findall(v)}))
        node = self._open[-1][1]
        if tag not in INLINE or names:
            self.tags.append(tag)
            self.names.append(names)
            self.parents.append(node)
            node = len(self.tags) - 1
        self._open.append((tag, node))
        self._links += tag == "a"
        self._unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                self._pop(at)
                break
            if tag in INLINE and self._open[at][0] not in INLINE:
                break
        if tag not in INLINE:
            self.pieces.append((self._open[-1][1], " ", False))

    def handle_data(self, data: str) -> None:
        if self._unseen and not data.isspace():
            self._end_head()
        if not self._unseen:
            self.pieces.append((self._open[-1][1], data, self._links > 0))

    def text(self, kept: np.ndarray) -> str:
        """White space inside a block becomes one space, and one space joins the blocks."""
        return " ".join("".join([text for node, text, _ in self.pieces if kept[node]]).split())


class Hints(dict):
    """How strongly tags and attribute words speak for main text: log odds counted on labelled nodes."""

    @classmethod
    def count(cls, pages: list[Page], labels: list[np.ndarray]) -> Hints:
        seen: dict[str, list[float]] = {}
        for page, label in zip(pages, labels):
            for tag, names, main in zip(page.tags, page.names, label):
                for key in (f"<{tag}>", *names):
                    seen.setdefault(key, [2.0, 2.0])[int(main)] += 1
        return cls({k: float(np.log(yes / no)) for k, (no, yes) in seen.items()})


def features(page: Page, hints: Hints) -> np.ndarray:
    """One row per node: hints of itself and the elements around it, depth, text density and place among siblings."""
    n = len(page.tags)
    parent = np.array(page.parents)
    chars, linked, marks, own = np.zeros((4, n))
    for node, text, link in page.pieces:
        size = len(text) - text.count(" ")
        if size:
            own[node] += size
            linked[node] += size * link
            marks[node] += text.count(".") + text.count(",")
    chars[:] = own
    elements, children = np.ones(n), np.zeros(n)
    for i in range(n - 1, 0, -1):  # children stand behind their parents
        p = parent[i]
        chars[p] += chars[i]
        linked[p] += linked[i]
        marks[p] += marks[i]
        elements[p] += elements[i]
        children[p] += 1
    tag = np.array([hints.get(f"<{t}>", 0.0) for t in page.tags])
    low = np.array([min((hints.get(w, 0.0) for w in names), default=0.0) for names in page.names])
    high = np.array([max((hints.get(w, 0.0) for w in names), default=0.0) for names in page.names])
    above_low, above_high, depth, place = np.zeros((4, n))
    met = np.zeros(n)
    for i in range(1, n):
        p = parent[i]
        above_low[i] = min(above_low[p], low[p], tag[p])
        above_high[i] = max(above_high[p], high[p], tag[p])
        depth[i] = depth[p] + 1
        place[i] = met[p]
        met[p] += 1
    around = np.maximum(parent, 0)
    size = np.maximum(chars, 1)
    return np.column_stack(
        [
            tag,
            low,
            high,
            above_low,
            above_high,
            depth,
            children,
            np.log1p(chars),
            np.log1p(own),
            linked / size,
            marks / size,
            chars / elements,
            chars / np.maximum(chars[0], 1),
            chars / np.maximum(chars[around], 1),
            place / np.maximum(children[around], 1),
            children[around],
        ]
    )


def consistent(parents: list[int], scores: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which none is kept without its parent.

    ``scores`` are log odds. From the leaves up, each node weighs dropping all
    it holds against keeping itself and the best choice below each child.
    """
    n = len(scores)
    keep, drop = scores.astype(float), -scores.astype(float)
    for i in range(n - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = keep > drop
    kept[0] = True
    for i in range(1, n):
        kept[i] &= kept[parents[i]]
    return kept


class Extractor:
    def __init__(self, hints: Hints, trees: Trees):
        self.hints, self.trees = hints, trees

    @classmethod
    def learn(cls, count: int = SAMPLE) -> Extractor:
        """Fit hints and trees on made-up pages whose main text is marked."""
        pages, labels = [], []
        for html in sample_pages(count):
            page = Page(html)
            main = np.array(["mainmark" in names for names in page.names])
            for i in range(len(main) - 1, 0, -1):  # what holds main text is needed to keep it
                main[page.parents[i]] |= main[i]
            page.names = [tuple(w for w in names if w != "mainmark") for names in page.names]
            pages.append(page)
            labels.append(main)
        hints = Hints.count(pages, labels)
        return cls(hints, boost(np.concatenate([features(p, hints) for p in pages]), np.concatenate(labels)))

    def texts(self, htmls: list[str | None]) -> list[str]:
        pages = [Page(h or "") for h in htmls]
        if not pages:
            return []
        scores = self.trees.log_odds(np.concatenate([features(p, self.hints) for p in pages]))
        cuts = np.cumsum([len(p.tags) for p in pages])[:-1]
        return [p.text(consistent(p.parents, s)) for p, s in zip(pages, np.split(scores, cuts))]


def extract_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in column ``name``, which replaces one of that name.

    Menus, page headers and footers, sidebars, notices, adverts, forms and
    reader comments are left out, and all markup; the rest of the page is kept
    whole. Character references are decoded. Null and empty pages, and pages
    without main text, give an empty text. Broken markup never fails: see ``Page``.
    """
    sent = pages.sparkSession.sparkContext.broadcast(Extractor.learn())
    rows = pages.drop(name) if name != html_col else pages.withColumnRenamed(name, f"_{name}")
    place = rows.columns.index(html_col if name != html_col else f"_{name}")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_A_TIME):
                part = batch.slice(at, PAGES_AT_A_TIME)
                texts = sent.value.texts(part[place].to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, name])

    return rows.mapInArrow(add, rows.withColumn(name, F.lit("")).schema)
