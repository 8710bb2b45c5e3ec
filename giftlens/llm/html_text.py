"""The main text of web pages, by a tree-structured graphical model.

A page is a tree of blocks. Each block either belongs to the main text or not; how
its tag, names, length and links speak for it is one potential, how well it goes
with its parent another: a block without a name of its own mostly is what its parent is. Messages passed up to the root and down again (sum-product)
give every block its exact probability. The potentials are fitted to labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.labelled_pages import labelled_pages
from giftlens.llm.staging import read

#: Pages that the model is trained on.
TRAINING_PAGES = 400
STEPS = 150
#: Pages whose trees are handled at once.
SLICE = 200

#: Elements that are part of a line and no block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
                   "math annotation-xml maction menclose merror mfenced mfrac mglyph mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
                   "msqrt mstyle msub msubsup msup mtable mtext munder munderover none semantics".split())
#: Elements of a line that part words: line breaks, cells of a matrix, and the source text of a formula.
BREAKS = frozenset("br mtr mlabeledtr mtd annotation".split())
#: Elements without content, and those whose content is never text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template title".split())
#: Controls, drawings and players. What their own end tag closes is no text of the page; left open, they may have swallowed some.
ASIDE = frozenset("noscript svg iframe object select textarea button datalist audio video canvas".split())
#: Blocks that text is written in. None of them is part of a drawing.
FLOW = frozenset("address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu "
                 "nav ol p pre section table ul".split())
#: Elements that every page has, with or without their tags.
PAGE = frozenset(("html", "head", "body"))
#: Start tags that end an open element of the kinds given, unless one of the second kinds lies between.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
        "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LENGTHS, _SHARES = np.array([1, 25, 80, 200]), np.array([0.01, 0.3, 0.7])


class Blocks(HTMLParser):
    """The blocks of a page in page order, each after its parent, and the runs of text in them."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.kinds, self.labels = [-1], [("#page", "")], [None]
        self.runs: list[list[str]] = []
        self.owners: list[int] = []
        self.linked: list[int] = []
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.hidden, self.in_link, self.fresh = "", False, True
        #: For each open element of ``ASIDE``, its place in ``open`` and what the page had before it.
        self.asides: list[tuple[int, int, int, int, int, bool, bool]] = []
        self.depth = 0
        self.feed(page)
        self.close()
        # Text beside blocks is a block of its own.
        holders = set(self.parents)
        for i, owner in enumerate(self.owners):
            if owner in holders:
                self.owners[i] = self._block(owner, ("#text", ""), None)

    def _block(self, parent: int, kind: tuple[str, str], label: str | None) -> int:
        self.parents.append(parent)
        self.kinds.append(kind)
        self.labels.append(label or self.labels[parent])
        return len(self.parents) - 1

    def _end(self, tags: Sequence[str], unless: Sequence[str] = ()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                while self.asides and self.asides[-1][0] >= i:
                    self._end_aside(self.asides[-1][0] == i)
                del self.open[i:]
                return
            if self.open[i][0] in unless:
                return

    def _start_aside(self, tag: str) -> None:
        written, linked = (len(self.runs[-1]), self.linked[-1]) if self.runs else (0, 0)
        self.asides.append((len(self.open), len(self.parents), len(self.runs), written, linked, self.fresh, self.in_link))
        self.open.append((tag, self.open[-1][1]))

    def _end_aside(self, closed: bool) -> None:
        """Forget what the innermost aside holds, unless it was left open and blocks of text follow in it."""
        _, blocks, runs, written, linked, fresh, in_link = self.asides.pop()
        if not closed and any(tag in FLOW for tag, _ in self.kinds[blocks:]):
            return
        del self.parents[blocks:], self.kinds[blocks:], self.labels[blocks:], self.runs[runs:], self.owners[runs:], self.linked[runs:]
        if runs:
            del self.runs[-1][written:]
            self.linked[-1] = linked
        self.fresh, self.in_link = fresh, in_link

    def _in_drawing(self) -> bool:
        """Whether the innermost aside is a drawing, outside of any page content embedded in it."""
        at = self.asides[-1][0] if self.asides else 0
        return self.open[at][0] == "svg" and all(tag != "foreignobject" for tag, _ in self.open[at:])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            self.depth += tag == self.hidden
        elif tag in HIDDEN:
            self.hidden, self.depth = tag, 1
        elif tag in ASIDE:
            self._start_aside(tag)
        elif tag in BREAKS:
            self.handle_data("\n")
        elif tag in INLINE:
            self.in_link |= tag == "a"
        else:
            self.fresh = True
            if tag in VOID or tag in PAGE:
                return
            if tag in FLOW and self._in_drawing():
                self._end(("svg",))
            self._end(("p",), ("table", "td", *ASIDE))
            if tag in ENDS:
                ended, unless = ENDS[tag]
                self._end(ended, (*unless, *ASIDE))
            given = dict(attrs)
            names = " ".join(given[a] or "" for a in ("id", "class", "role", "itemprop") if a in given)
            kind, above = (tag, names), self.open[-1][1]
            # A bare element that opens another one of its kind adds nothing to the tree.
            same = not names and "data-label" not in given and self.kinds[above] == kind and above == len(self.parents) - 1 and above not in self.owners[-1:]
            self.open.append((tag, above if same else self._block(above, kind, given.get("data-label"))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The slash means nothing in HTML, but within SVG and the like it does.
        if tag not in HIDDEN and tag not in ASIDE and not self.hidden and not self._in_drawing():
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth:
                self.hidden = ""
        elif tag == "a":
            self.in_link = False
        elif tag in ASIDE:
            self._end((tag,))
        elif tag in BREAKS:
            self.handle_data("\n")
        elif tag not in INLINE:
            self.fresh = True
            self._end((tag,))

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.fresh:
            if data.isspace():
                return
            self.runs.append([])
            self.owners.append(self.open[-1][1])
            self.linked.append(0)
            self.fresh = False
        self.runs[-1].append(data)
        self.linked[-1] += len(data) * self.in_link


class Forest:
    """The blocks of several pages as arrays, by which messages pass level by level."""

    def __init__(self, pages: Sequence[Blocks]):
        first = np.cumsum([0, *(len(p.parents) for p in pages)])
        self.first = first
        self.parent = np.concatenate([np.array(p.parents) + (np.array(p.parents) >= 0) * f for p, f in zip(pages, first)])
        self.kinds = [k for p in pages for k in p.kinds]
        #: 1 for a block without names, which goes with its parent by other potentials than a named one.
        self.bare = np.array([not names for _, names in self.kinds], int)
        depth = np.zeros(len(self.parent), int)
        for i, p in enumerate(self.parent.tolist()):
            if p >= 0:
                depth[i] = depth[p] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        text, linked = np.zeros(len(depth)), np.zeros(len(depth))
        owners = np.array([o + f for p, f in zip(pages, first) for o in p.owners], int)
        np.add.at(text, owners, [sum(map(len, r)) for p in pages for r in p.runs])
        np.add.at(linked, owners, [n for p in pages for n in p.linked])
        own = np.searchsorted(_LENGTHS, text, side="right")
        for level in self.levels[:0:-1]:
            np.add.at(text, self.parent[level], text[level])
            np.add.at(linked, self.parent[level], linked[level])
        #: Measures that every block has one value of: length of its own text, and share of links in all text below.
        self.shape = own * (len(_SHARES) + 1) + np.searchsorted(_SHARES, linked / np.maximum(text, 1), side="right")

    def marginals(self, score: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each block's probability of being main text, and the expected count of each pair of parent and child.

        ``pair`` and the counts are for named and for bare children.
        """
        up = np.stack([np.zeros(len(score)), score], 1)
        sent = np.zeros_like(up)
        for level in self.levels[:0:-1]:
            own = pair[self.bare[level]]
            sent[level] = np.logaddexp(own[:, :, 0] + up[level, :1], own[:, :, 1] + up[level, 1:])
            np.add.at(up, self.parent[level], sent[level])
        belief, pairs = up.copy(), np.zeros((2, 2, 2))
        for level in self.levels[1:]:
            above = belief[self.parent[level]] - sent[level]
            joint = above[:, :, None] + pair[self.bare[level]] + up[level][:, None, :]
            belief[level] = np.logaddexp(joint[:, 0], joint[:, 1])
            joint = np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True))
            for bare in (0, 1):
                pairs[bare] += joint[self.bare[level] == bare].sum(0)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


SHAPES = (len(_LENGTHS) + 1) * (len(_SHARES) + 1)


@dataclass
class Model:
    """Weights of tags, of words in names, and of text shapes; and the potential of each pair of parent and child."""

    features: dict[str, int]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    pair: np.ndarray = field(default_factory=lambda: np.zeros((2, 2, 2)))

    def __post_init__(self):
        self.long = [w for w in self.features if len(w) > 5 and w[0] == "."]
        self.scores: dict[tuple[str, str], float] = {}

    def of(self, kind: tuple[str, str]) -> list[int]:
        """The features of a tag with names; longer known words count within others too."""
        tag, names = kind
        whole = "".join(_NAME.findall(names)).lower()
        found = {f"<{tag}>", *("." + w.lower() for w in _NAME.findall(names)), *(w for w in self.long if w[1:] in whole)}
        return [self.features[f] for f in found if f in self.features]

    def _score(self, kind: tuple[str, str]) -> float:
        score = self.scores.get(kind)
        if score is None:
            score = float(self.weights[self.of(kind)].sum())
            if len(self.scores) < 50_000:
                self.scores[kind] = score
        return score

    def texts(self, pages: Sequence[str]) -> list[str]:
        """The main text of each page."""
        parsed = [Blocks(p) for p in pages]
        forest = Forest(parsed)
        chance, _ = forest.marginals(np.array([self._score(k) for k in forest.kinds]) + self.weights[forest.shape], self.pair)
        out = []
        for page, start in zip(parsed, forest.first):
            kept = ("".join(r).split() for r, o in zip(page.runs, page.owners) if chance[start + o] >= 0.5)
            out.append(" ".join(w for words in kept for w in words))
        return out


def train(pages: Sequence[str], steps: int = STEPS, decay: float = 1e-3) -> Model:
    """Fit a model to labelled pages by gradient ascent on their likelihood.

    A block counts as main text if there is any in it.
    """
    parsed = [Blocks(p) for p in pages]
    forest = Forest(parsed)
    truth = np.zeros(len(forest.parent))
    for page, start in zip(parsed, forest.first):
        for owner in page.owners:
            truth[start + owner] = page.labels[owner] == "text"
    for level in forest.levels[:0:-1]:
        np.maximum.at(truth, forest.parent[level], truth[level])
    seen = {f for tag, names in forest.kinds for f in (f"<{tag}>", *("." + w.lower() for w in _NAME.findall(names)))}
    model = Model({f: SHAPES + i for i, f in enumerate(sorted(seen))})
    kinds = {k: model.of(k) for k in set(forest.kinds)}
    active = [kinds[k] for k in forest.kinds]
    node = np.concatenate([np.arange(len(active)), np.repeat(np.arange(len(active)), [len(a) for a in active])])
    feature = np.concatenate([forest.shape, [f for a in active for f in a]]).astype(int)
    size = SHAPES + len(seen)
    below = np.concatenate(forest.levels[1:])
    observed = np.zeros((2, 2, 2))
    np.add.at(observed, (forest.bare[below], truth[forest.parent[below]].astype(int), truth[below].astype(int)), 1)

    values, mean, spread = np.zeros(size + 8), np.zeros(size + 8), np.zeros(size + 8)
    for step in range(1, steps + 1):
        score = np.bincount(node, values[feature], len(truth))
        chance, pairs = forest.marginals(score, values[size:].reshape(2, 2, 2))
        gradient = np.concatenate([np.bincount(feature, (truth - chance)[node], size), (observed - pairs).ravel()]) / len(pages) - decay * values
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values = values + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(model.features, values[:size], values[size:].reshape(2, 2, 2))


@cache
def default_model() -> Model:
    return train(labelled_pages(TRAINING_PAGES))


def extract_text(pages: DataFrame, html: str = "html", into: str = "text", model: Model | None = None) -> DataFrame:
    """``pages`` with the main text of ``html`` in column ``into`` (one of that name is replaced).

    Character references are decoded, white space is one space, and blocks are joined by one.
    The text is empty where a page has none, or is null or empty.
    """
    model = model or default_model()

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: list[str] = []
            for at in range(0, len(batch), SLICE):
                out += model.texts([p or "" for p in batch[at : at + SLICE].to_pylist()])
            yield pa.array(out, pa.string())

    return pages.withColumn(into, texts(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    texts = extract_text(read(spark, data_dir, "pages", "page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
