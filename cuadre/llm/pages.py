"""Extract the main text of web pages with a tree-structured graphical model.

A page is parsed into a tree of elements. Each element is content or not. Its own evidence
(name, class and id words, text length, links) gives a potential, and each parent-child
link another one, since children mostly are what their parent is. Messages passed up and
down the tree (sum-product) give each element's exact probability of being content.

Both kinds of potentials are learned from at most ``MAX_TRAIN`` pages, chosen by a hash of
their id, whose own markup labels them: what lies in their ``article`` or ``main`` element
and in no element named as something else is content.

Defined results: null and empty pages give an empty text; text outside any element belongs
to the page itself; unclosed and stray tags are tolerated; a tag that the page's end cuts off is dropped, any
other ``<`` is text; formulas are text; a page without any element is all text; very long pages take time in
proportion; repeated rows each get their own text; other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.text import whole
from cuadre.llm.toxicity import logistic

MAX_TRAIN = 400

# A tag ends at the first > outside quotes or, where a quote is never closed, at the first > of all.
TAG = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/<>]*+)(?:((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|([^<>]*+)>)|<[!?][^>]*>")
TAG_START = re.compile(r"<[a-zA-Z/!?]")
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template svg iframe object canvas select textarea title annotation annotation-xml".split())
RAW = frozenset(("script", "style", "textarea", "title"))  # without an end tag they last until the page's end
SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/$")
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
FLOWING = INLINE | HIDDEN | VOID - {"hr"}  # their tags do not end a block of text
# Elements, and names in class, id and role, of something other than the article. A name may add where
# the part stands or what it holds ("site-footer"), but no other word: "market-share" names no share buttons.
ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer form "
    "header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related reply replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
PLACE_WORDS = frozenset(
    "area article bar block body bottom box button buttons container content entry global group inner item items left link links list main outer "
    "page panel post primary right secondary section site slot text top unit wrapper".split())
MAIN_TAGS = frozenset(("article", "main"))
WHOLE = frozenset(("html", "body", "article", "main"))


@dataclass
class Node:
    tag: str
    parent: int
    aside: bool = False  # it, or an element around it, is named as something else
    chars: int = 0
    linked: int = 0
    blocks: list[int] = field(default_factory=list)


def names_other_part(names: str) -> bool:
    """Whether one of the names, separated by white space, is that of a part beside the article."""
    for name in names.lower().split():
        parts = set(re.split(r"[^a-z]+", name)) - {""}
        if parts & ASIDE_WORDS and parts <= ASIDE_WORDS | PLACE_WORDS:
            return True
    return False


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Elements, parents first, and the blocks of text with the element that each begins in."""
    nodes, open_, blocks = [Node("", -1)], [0], []
    at, parts, owner = 0, [], 0
    last, endless = html.rfind(">") + 1, set()  # no tag ends after ``last``; hidden elements known to have no end tag

    count: Counter[str] = Counter()  # open elements of each name

    def close(k: int):
        """Close the open elements from the k-th on."""
        count.subtract(nodes[n].tag for n in open_[k:])
        del open_[k:]

    def end_block():
        nonlocal parts
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((owner, text))
        parts = []

    def take(text: str):
        nonlocal owner
        if text and (parts or not text.isspace()):
            if not parts:
                owner = next(k for k in reversed(open_) if nodes[k].tag not in INLINE)
            parts.append(text)
            n = len(text)
            nodes[owner].chars += n
            if any(nodes[k].tag == "a" for k in open_[-4:]):
                nodes[owner].linked += n

    while m := TAG.search(html, at, last):
        take(html[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if m[0] == "<!--":
            end = html.find("-->", m.start() + 2)
            at = end + 3 if end >= 0 else len(html)
        if not tag:
            continue
        attributes = m[3] or m[4] or ""
        if tag not in FLOWING:
            end_block()
        if tag == "br":
            take(" ")
        if m[1]:
            for k in range(len(open_) - 1, 0, -1) if count[tag] else ():
                if nodes[open_[k]].tag == tag:
                    close(k)
                    break
                if tag in INLINE and nodes[open_[k]].tag not in INLINE:
                    break  # a stray end tag of an inline element closes no block
        elif tag in HIDDEN:
            if tag in endless or SELF_CLOSED.search(attributes):
                continue
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            if end:
                at = end.end()
            elif tag in RAW:
                at = len(html)
            else:
                endless.add(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                while nodes[open_[-1]].tag in INLINE or nodes[open_[-1]].tag == "p" or nodes[open_[-1]].tag == tag in ("li", "dt", "dd", "td", "tr"):
                    close(-1)
            aside = nodes[open_[-1]].aside or tag in ASIDE_TAGS
            if attributes and not aside and tag not in WHOLE:
                aside = names_other_part(" ".join(a or b or c for a, b, c in NAMES.findall(attributes)))
            nodes.append(Node(tag, open_[-1], aside))
            open_.append(len(nodes) - 1)
            count[tag] += 1
    cut = TAG_START.search(html, max(at, html.rfind(">") + 1))
    take(html[at : cut.start()] if cut else html[at:])
    end_block()
    return nodes, blocks


def features(n: Node) -> list[float]:
    """Evidence for one element. There is no constant: an element without evidence follows its neighbours."""
    return [float(n.aside), float(n.tag in MAIN_TAGS),
            n.linked / n.chars if n.chars else 0.0, min(n.chars, 400) / 400]


def markup_labels(nodes: list[Node]) -> list[int] | None:
    """1 for elements in the page's article, 0 for others; None if the page names no article."""
    if not any(n.tag in MAIN_TAGS for n in nodes):
        return None
    inside = [False]
    for n in nodes[1:]:
        inside.append(inside[n.parent] or n.tag in MAIN_TAGS)
    return [int(a and not n.aside) for a, n in zip(inside, nodes, strict=True)]


@dataclass
class Model:
    weights: list[float]
    # Probability of a child's label (last index) given its parent's, for children that are not named as something else and for those that are.
    child: list[list[list[float]]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each element's probability of being content, by messages up and down the tree."""
        odds = np.array([features(n) for n in nodes]) @ np.array(self.weights)
        own = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).tolist()
        belief = [[1 - p, p] for p in own]  # own evidence times the messages from below
        up = [(1.0, 1.0)] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):
            (c00, c01), (c10, c11) = self.child[nodes[k].aside]
            b0, b1 = belief[k]
            m0, m1 = c00 * b0 + c01 * b1, c10 * b0 + c11 * b1
            s = m0 + m1
            up[k] = m0, m1 = m0 / s, m1 / s
            p = belief[nodes[k].parent]
            p[0] *= m0
            p[1] *= m1
            s = p[0] + p[1]
            p[0] /= s
            p[1] /= s
        for k in range(1, len(nodes)):
            (c00, c01), (c10, c11) = self.child[nodes[k].aside]
            p, (m0, m1), b = belief[nodes[k].parent], up[k], belief[k]
            r0, r1 = p[0] / max(m0, 1e-12), p[1] / max(m1, 1e-12)  # the parent's belief without this child
            b[0] *= r0 * c00 + r1 * c10
            b[1] *= r0 * c01 + r1 * c11
            s = b[0] + b[1]
            b[0] /= s
            b[1] /= s
        return [b[1] for b in belief]

    def text(self, html: str) -> str:
        nodes, blocks = parse(html)
        if len(nodes) == 1:
            return "\n\n".join(t for _, t in blocks)
        content = self.marginals(nodes)
        return "\n\n".join(t for k, t in blocks if content[k] >= 0.5)


# Used where no page can serve for training: names decide, and children follow their parent.
UNTRAINED = Model([-8.0, 6.0, -2.0, 5.0], [[[0.97, 0.03], [0.05, 0.95]], [[0.999, 0.001], [0.99, 0.01]]])


def fit(pages: list[str]) -> Model:
    # Counts start from a few that stand for what every page has: a named part is no content, even in an article.
    x, y, follow = [], [], np.array([[[1.0, 1.0], [1.0, 1.0]], [[100.0, 0.1], [100.0, 0.1]]])
    for html in pages:
        nodes, _ = parse(html)
        labels = markup_labels(nodes)
        if labels:
            x += map(features, nodes)
            y += labels
            for n, label in zip(nodes[1:], labels[1:], strict=True):
                follow[int(n.aside), labels[n.parent], label] += 1
    if len(set(y)) < 2:
        return UNTRAINED
    # Looks are shrunk firmly: they must not outweigh the name of the part that a text stands in.
    columns = np.column_stack((np.array(x), np.zeros(len(x))))
    weights = logistic(columns, np.array(y, float), ridge=[0.01, 0.01, 0.003 * len(x), 0.0005 * len(x)])[:-1]
    return Model(weights.tolist(), (follow / follow.sum(axis=2, keepdims=True)).tolist())


def train(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_train: int = MAX_TRAIN) -> Model:
    """Fit a model to at most ``max_train`` pages."""
    ids = pages.where(F.length(html_col) > 0).select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(max_train)
    rows = pages.select(id_col, html_col).join(F.broadcast(ids.distinct()), id_col).collect()
    return fit([r[1] for r in sorted(rows)[:max_train] if r[1]])


def main_text(html: Column, model: Model) -> Column:
    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([model.text(p.as_py()) for p in pages], pa.string())

    return of(whole(html))
