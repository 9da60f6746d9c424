"""Main text of web pages, by a tree-structured graphical model.

Every element and text of a page is a node that is part of the article, clutter,
or a frame that holds both. What a node looks like (tag, class words, length,
share of links) and what its parent is are weighed by potentials learned from
labelled pages. Sum-product messages, up and then down the tree, give every
text's probability of belonging to the article; all trees of a batch are passed
level by level at once.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm.common import read, share

FRAME, ARTICLE, CLUTTER = range(3)
#: Labelled pages that the default model learns from.
TRAINING_PAGES = 600

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|[!?][^>]*>)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LABEL = re.compile(r"""data-part="(\w+)\"""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

# Element names by how they parse and read, as HTML defines them.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style iframe textarea title".split())  # up to their closing tag, all is text
HIDDEN = frozenset("noscript template svg select object canvas".split())  # left out when they are closed
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("article aside body button div dl fieldset footer form header html main nav ol section table td "
                    "th ul".split())


@dataclass
class Nodes:
    """Nodes of many pages, parents before children."""

    looks: list[tuple[str, str]] = field(default_factory=list)  # tag, names in its attributes
    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    length: list[int] = field(default_factory=list)  # characters of text in it
    linked: list[int] = field(default_factory=list)  # of these, in links
    label: list[int] = field(default_factory=list)

    def add(self, tag: str, attributes: str, parent: int, label: int = -1) -> int:
        names = " ".join(m.strip("\"'") for m in _NAMES.findall(attributes)) if attributes else ""
        self.looks.append((tag, names or (f"{tag}unnamed" if tag in GROUPS and tag != "#text" else "")))
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.length.append(0)
        self.linked.append(0)
        self.label.append(label)
        return len(self.looks) - 1

    def cut(self, size: int) -> None:
        """Keep only the first ``size`` nodes."""
        for values in (self.looks, self.parent, self.depth, self.length, self.linked, self.label):
            del values[size:]


def parse(page: str, nodes: Nodes, labelled: bool = False) -> list[tuple[int, str]]:
    """Add the page's nodes; returns its texts in order: (node, text), or (-1, " ") where a block begins or ends."""
    root = nodes.add("html", "", -1, FRAME)
    stack, texts, at = [("html", root)], [], 0
    before: dict[int, tuple[int, int]] = {}  # place in the stack of a hidden element -> nodes and texts before it

    def text(piece: str) -> None:
        if not piece:
            return
        if piece.isspace():
            texts.append((-1, " "))
            return
        node = nodes.add("#text", "", stack[-1][1], nodes.label[stack[-1][1]])
        piece = html.unescape(piece)
        nodes.length[node] = len(piece)
        if any(tag == "a" for tag, _ in stack):
            nodes.linked[node] = len(piece)
        texts.append((node, piece))

    while True:
        found = _TAG.search(page, at)
        if not found:
            text(page[at:])
            break
        text(page[at: found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            texts.append((-1, " "))
        if found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    if tag in HIDDEN:
                        nodes.cut(before[i][0])
                        del texts[before[i][1]:]
                    break
                if stack[i][0] in HOLDERS and tag in INLINE | {"p"}:
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        closed = found[3].endswith("/")
        if closed and (tag == "svg" or any(name == "svg" for name, _ in stack)):
            continue
        if tag in HIDDEN:
            # Without a closing tag it hides nothing, so what follows is read as part of its parent.
            before[len(stack)] = len(nodes.looks), len(texts)
            stack.append((tag, stack[-1][1]))
            continue
        if tag in VOID or tag in ("html", "body", "head"):
            continue
        closes = CLOSES.get(tag) or (set() if tag in INLINE else {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in closes:
                del stack[i:]
                break
            if stack[i][0] in HOLDERS or stack[i][0] in HIDDEN:
                break
        if closed and tag in INLINE:
            continue
        label = nodes.label[stack[-1][1]]
        if labelled and (own := _LABEL.search(found[3])):
            label = ("frame", "article", "clutter").index(own[1])
        stack.append((tag, nodes.add(tag, found[3], stack[-1][1], label)))
    return texts


def _add_up(nodes: Nodes) -> None:
    for i in range(len(nodes.parent) - 1, -1, -1):
        if nodes.parent[i] >= 0:
            nodes.length[nodes.parent[i]] += nodes.length[i]
            nodes.linked[nodes.parent[i]] += nodes.linked[i]


def _size_and_links(nodes: Nodes) -> np.ndarray:
    length, linked = np.array(nodes.length), np.array(nodes.linked)
    return np.minimum(np.log2(length + 1).astype(int) // 2, 5) * 4 + (3 * linked) // np.maximum(length, 1)


def _words(names: str) -> set[str]:
    return {w.lower() for w in _WORD.findall(names)}


# Tags by the part that they play in a page's structure; all others are ordinary text blocks and inline elements.
GROUPS = {tag: i for i, tag in enumerate(
    "#text div section article main nav header footer aside form button ul a".split())}


def _groups(nodes: Nodes) -> np.ndarray:
    return np.array([GROUPS.get(tag, len(GROUPS)) for tag, _ in nodes.looks])


class Model:
    """Potentials by counting: a node's kind given its parent's and its tag, and its names and size given its kind."""

    def __init__(self, nodes: Nodes):
        label, parent, group = np.array(nodes.label), np.array(nodes.parent), _groups(nodes)
        named = np.bincount(label[[bool(names) for _, names in nodes.looks]], minlength=3) + 1.0
        seen = [Counter() for _ in range(3)]
        for (_, names), kind in zip(nodes.looks, nodes.label):
            seen[kind].update(_words(names))
        self.words = {w: np.log([(seen[k][w] + 0.05) / named[k] for k in range(3)]) for w in set().union(*seen)}
        sizes = np.full((len(GROUPS) + 1, 24, 3), 0.5)
        np.add.at(sizes, (group, _size_and_links(nodes), label), 1)
        self.sizes = np.log(sizes / sizes.sum(axis=1, keepdims=True))
        # Text blocks follow what they lie in: a thousand short lines must not outweigh the look of their article.
        self.sizes[[GROUPS["#text"], len(GROUPS)]] = 0
        # Before any evidence, parts are of their parent's kind and what lies in a frame belongs to the article.
        pairs = np.full((len(GROUPS) + 1, 3, 3), 0.001) + np.array([[0, 0.5, 0], [0, 1, 0], [0, 0, 1]])
        child = parent >= 0
        np.add.at(pairs, (group[child], label[parent[child]], label[child]), 1)
        self.pairs = pairs / pairs.sum(axis=2, keepdims=True)
        self.looks: dict[str, np.ndarray] = {}

    def look(self, names: str) -> np.ndarray:
        if names not in self.looks:
            if len(self.looks) > 100_000:
                self.looks.clear()
            self.looks[names] = sum((self.words[w] for w in _words(names) if w in self.words), np.zeros(3))
        return self.looks[names]

    def article(self, nodes: Nodes) -> np.ndarray:
        """Probability of every node to be part of the article, by sum-product on the trees."""
        group, parent, depth = _groups(nodes), np.array(nodes.parent), np.array(nodes.depth)
        own = np.array([self.look(names) for _, names in nodes.looks]) + self.sizes[group, _size_and_links(nodes)]
        own[parent < 0] = [0, -50, -50]  # a page as a whole is a frame
        levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
        up = np.zeros_like(own)  # message of each node to its parent
        for level in levels[:0:-1]:
            up[level] = _log_product(own[level], self.pairs[group[level]].transpose(0, 2, 1))
            np.add.at(own, parent[level], up[level])
        whole = own.copy()
        for level in levels[1:]:
            whole[level] += _log_product(whole[parent[level]] - up[level], self.pairs[group[level]])
        whole = np.exp(whole - whole.max(axis=1, keepdims=True))
        return whole[:, ARTICLE] / whole.sum(axis=1)


def _log_product(logs: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Sum out one end of each edge: log(exp(logs) @ pairs), row by row."""
    top = logs.max(axis=1, keepdims=True)
    return np.log(np.einsum("ni,nij->nj", np.exp(logs - top), pairs) + 1e-300) + top


def main_texts(pages: list[str], model: Model) -> list[str]:
    """The article of each page: blocks in order, joined by one space, white space collapsed."""
    nodes = Nodes()
    texts = [parse(page, nodes) for page in pages]
    if not pages:
        return []
    _add_up(nodes)
    keep = model.article(nodes) > 0.5
    return [" ".join("".join(piece for node, piece in page if node < 0 or keep[node]).split()) for page in texts]


# Class words of page parts, as sites commonly name them; the generator below mixes them into labelled pages.
CLUTTER_NAMES = {
    "nav": "nav navbar menu navigation breadcrumb breadcrumbs topnav main-menu pagination tabs toc",
    "header": "header site-header masthead topbar branding logo page-header banner",
    "footer": "footer site-footer copyright legal colophon bottom footer-links",
    "aside": "sidebar aside widget related recommended popular trending most-read secondary rail tags",
    "notice": "cookie cookies consent notice alert gdpr popup modal newsletter subscribe announcement warning message",
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion banner-ad adsense",
    "form": "form search login signup search-form contact-form poll",
    "comments": "comments comment comment-list discussion replies reply disqus responses reader-comments",
    "share": "share social social-links sharing follow byline-links author-box",
}
ARTICLE_NAMES = "article content post entry story article-body post-content entry-content main-content body text"
FRAME_NAMES = "page wrapper container row layout site grid main wrap inner"


def labelled_pages(n: int = TRAINING_PAGES, seed: int = 7) -> Iterator[str]:
    """Made-up pages whose parts carry their label in ``data-part``; each mixes parts, names and lengths anew."""
    r = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("x" * r.randint(2, 9) for _ in range(r.randint(low, high)))

    def named(names: str, chance: float = 0.75) -> str:
        return f' {r.choice(["class", "class", "id"])}="{r.choice(names.split())}"' if r.random() < chance else ""

    def heading() -> str:
        return r.choice(["", "<h2>{0}</h2>", "<h3>{0}</h3>", "<h4>{0}</h4>"]).format(words(1, 4))

    def links(low: int = 2, high: int = 8) -> str:
        return "<ul>" + "".join(f"<li><a>{words(1, 3)}</a></li>" for _ in range(r.randint(low, high))) + "</ul>"

    def clutter(kind: str) -> str:
        tag = kind if kind in ("nav", "header", "footer", "aside", "form") and r.random() < 0.7 else r.choice(
            ["div", "div", "div", "section"])
        name = named(CLUTTER_NAMES[kind], 1.0 if tag in ("div", "section") else 0.5)
        inside = {
            "nav": links, "header": lambda: r.choice([f"<h1>{words(1, 4)}</h1>", f"<a>{words(1, 2)}</a>"]) + r.choice(
                ["", links(), f"<p>{words(2, 9)}</p>"]),
            "footer": lambda: r.choice([words(3, 25), f"<p>{words(3, 25)}</p>", links() + f"<p>{words(3, 15)}</p>"]),
            "aside": lambda: heading() + r.choice([links(), f"<p>{words(5, 40)}</p>"]),
            "notice": lambda: r.choice([words(4, 30), f"<p>{words(4, 30)}</p><button>{words(1, 2)}</button>"]),
            "ad": lambda: r.choice([words(1, 25), f"<a>{words(2, 10)}</a>", f"<p>{words(3, 25)}</p>"]),
            "form": lambda: f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>",
            "comments": lambda: heading() + "".join(
                r.choice(["<div{}><p>{}</p></div>", "<li{}><b>x</b> {}</li>", "<article{}><p>{}</p></article>"]).format(
                    named("comment reply comment-body"), words(4, 60)) for _ in range(r.randint(1, 5))),
            "share": lambda: links(2, 4),
        }[kind]()
        return f'<{tag}{name} data-part="clutter">{inside}</{tag}>'

    def some(kinds: str, chance: float) -> str:
        return "".join(clutter(k) for k in kinds.split() if r.random() < chance)

    def block() -> str:
        if r.random() < 0.06:
            return clutter(r.choice(["ad", "ad", "share", "aside", "notice", "form", "nav", "comments"]))
        return r.choice([
            *[f"<p>{words(1, 120)}</p>"] * 8, f"<h2>{words(1, 9)}</h2>", f"<p><b>{words(1, 60)}</b><br></p>",
            f"<p>{words(3, 40)} <a>{words(1, 4)}</a> {words(1, 30)}</p>", f"<blockquote>{words(5, 40)}</blockquote>",
            f"<ul><li>{words(2, 20)}</li><li>{words(2, 20)}</li></ul>", f"<div>{words(5, 90)}</div>",
            f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", f"<pre>{words(3, 40)}</pre>",
            f"<figure><img><figcaption>{words(2, 15)}</figcaption></figure>"])

    for _ in range(n):
        tag = r.choice(["article", "article", "main", "div", "div", "section"])
        title = r.choice([f"<h1>{words(1, 12)}</h1>", f"<header><h1>{words(1, 12)}</h1></header>", ""])
        article = (f'<{tag}{named(ARTICLE_NAMES, 0.4 if tag in ("article", "main") else 0.85)} data-part="article">'
                   f'{title}{"".join(block() for _ in range(r.randint(0, 14)))}</{tag}>')
        page = article + some("comments share form", 0.3) + some("aside ad", 0.35)
        for _ in range(r.randint(0, 2)):
            page = f'<{r.choice(["div", "div", "main"])}{named(FRAME_NAMES)} data-part="frame">{page}</div>'
        yield some("notice header nav ad aside", 0.5) + page + some("notice", 0.2) + some("footer", 0.85)


def train(pages: Iterator[str] | None = None) -> Model:
    """Learn the potentials from labelled pages, by default made-up ones."""
    nodes = Nodes()
    for page in pages or labelled_pages():
        parse(page, nodes, labelled=True)
    _add_up(nodes)
    return Model(nodes)


def extract(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """Per row: page_id, url, text and n_chars (code points).

    A null or empty page has an empty text. Repeated rows give a row each;
    other columns are ignored.
    """
    load = share(pages.sparkSession, model or train())

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load()
        for batch in batches:
            pages = [p if isinstance(p, str) else "" for p in batch]
            yield pd.Series([t for i in range(0, len(pages), 500) for t in main_texts(pages[i: i + 500], model)],
                            dtype=object)

    return (pages.select("page_id", "url", article("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract(read(spark, root, "pages"))
