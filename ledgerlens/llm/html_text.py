"""The main text of web pages, without menus, adverts and other surroundings.

A page becomes a tree of its block elements. Boosted trees judge each element by how much text
its subtree holds per element, how much of that is links, its depth and siblings, and the words
in its tags, classes and ids and those around it. Decoding then takes the most likely set of
dropped elements in which everything below a dropped element is dropped as well.

The model is trained on pages laid out at random from ``SURROUNDINGS`` and ``ARTICLES``, which
list how sites mark up their parts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.boosting import Trees, fit_trees

HIDDEN = {"head", "script", "style", "template", "noscript", "svg", "select", "textarea", "iframe", "object"}
VOID = {"br", "img", "input", "hr", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Hidden elements whose content is ordinary markup: browsers go on after one that isn't closed.
MARKUP_INSIDE = {"template", "noscript", "svg", "select", "object"}
# An element that ends when one of these begins next to it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

PAGE_CHARACTERS = 500_000

# Tag, class or id words, kind of content. Several ways to mark up each part of a page.
SURROUNDINGS = [
    ("nav", "", "links"), ("nav", "main-nav", "links"), ("div", "menu", "links"), ("ul", "navigation", "links"),
    ("div", "navbar", "links"), ("div", "breadcrumbs", "links"), ("header", "", "short"), ("header", "site-header", "links"),
    ("div", "header", "short"), ("div", "masthead", "short"), ("footer", "", "short"), ("footer", "site-footer", "links"),
    ("div", "footer", "short"), ("div", "copyright", "short"), ("aside", "", "text"), ("aside", "sidebar", "links"),
    ("div", "sidebar", "text"), ("div", "widget", "links"), ("div", "related-posts", "links"), ("div", "recommended", "links"),
    ("div", "ad", "short"), ("div", "ads", "text"), ("div", "advert", "short"), ("div", "advertisement", "text"),
    ("section", "sponsored", "text"), ("div", "promo", "short"), ("div", "banner", "short"), ("div", "cookie-notice", "text"),
    ("div", "cookie-banner", "short"), ("div", "consent", "text"), ("div", "notice", "short"), ("div", "alert", "short"),
    ("div", "popup-modal", "text"), ("form", "", "form"), ("form", "search", "form"), ("form", "login", "form"),
    ("div", "newsletter-subscribe", "form"), ("div", "comments", "posts"), ("section", "comments", "posts"),
    ("div", "reader-comments", "posts"), ("ol", "comment-list", "posts"), ("div", "comment", "text"), ("div", "replies", "posts"),
    ("div", "discussion", "posts"), ("div", "share-social", "links"), ("div", "pagination", "links"), ("div", "tags", "links"),
    ("div", "disclaimer", "text"), ("div", "legal", "text"),
]
ARTICLES = [
    ("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article-body"), ("div", "entry-content"),
    ("div", "post-content"), ("section", "story"), ("div", "text"), ("div", "main"), ("section", ""), ("div", ""),
]


class Page(HTMLParser):
    """A page's block elements in page order and its blocks of text with the element of each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.words, self.parent, self.depth = ["html"], [set()], [0], [0]
        self.chars, self.link_chars = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        # ``hidden``: a hidden element and what is open inside it.
        self.open, self.hidden, self.links, self.parts = [0], [], 0, []
        self.ends = Counter(re.findall("</(" + "|".join(MARKUP_INSIDE) + ")", html.lower()))  # still to come
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        # White space as in HTML and Unicode; a no-break space is white space too.
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.open[-1], text))
        self.parts = []

    def _leave(self, place: int) -> None:
        self._end_block()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if self.hidden != ["head"] or tag not in {"body", "p", "div", "article", "main", "nav", "header"}:
                if tag not in VOID:
                    self.hidden.append(tag)
                return
            self.hidden = []  # a head that was never closed
        if tag in HIDDEN:
            if tag not in MARKUP_INSIDE or self.ends[tag]:
                self.hidden.append(tag)
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag == "hr":
            self._end_block()
        elif tag not in INLINE and tag not in VOID and tag != "html":
            self._end_block()
            last = self.tags[self.open[-1]]
            while last == "p" or tag in ENDED_BY.get(last, ()):
                self.open.pop()
                last = self.tags[self.open[-1]]
            marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self.tags.append(tag)
            self.words.append({f"<{tag}>", *re.findall("[a-z]+", marks.lower())})
            self.parent.append(self.open[-1])
            self.depth.append(len(self.open))
            self.chars.append(0)
            self.link_chars.append(0)
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inside = len(self.hidden)
        self.handle_starttag(tag, attrs)
        del self.hidden[inside:]

    def handle_endtag(self, tag: str) -> None:
        self.ends[tag] -= tag in MARKUP_INSIDE
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
            return
        if self.hidden and self.hidden[0] in MARKUP_INSIDE and tag in {self.tags[i] for i in self.open[1:]}:
            self.hidden = []  # it was never closed and ends with the element around it
        if self.hidden:
            return
        if tag == "a":
            self.links = 0
        elif tag not in INLINE and tag not in VOID:
            for place in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[place]] == tag:
                    self._leave(place)
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            n = len(data.strip())
            self.chars[self.open[-1]] += n
            self.link_chars[self.open[-1]] += n * self.links


def node_features(page: Page, vocabulary: dict[str, int]) -> np.ndarray:
    n, parent = len(page.tags), page.parent
    chars, links = np.array(page.chars, float), np.array(page.link_chars, float)
    below, paragraphs = np.ones(n), np.array([t == "p" for t in page.tags], float)
    siblings, place = np.zeros(n), np.zeros(n)
    around = np.zeros((n, len(vocabulary)))
    for i in range(1, n):
        place[i] = siblings[parent[i]]
        siblings[parent[i]] += 1
        around[i] = around[parent[i]]
        for word in page.words[i]:
            if word in vocabulary:
                around[i, vocabulary[word]] = 1
    for i in range(n - 1, 0, -1):
        for sums in (chars, links, below, paragraphs):
            sums[parent[i]] += sums[i]
    of_parent = chars / np.maximum(chars[parent], 1)
    return np.c_[
        np.log1p(chars), links / np.maximum(chars, 1), np.log1p(chars / below), np.log1p(below), paragraphs / below,
        page.depth, siblings[parent], place / np.maximum(siblings[parent], 1), of_parent, around,
    ]


def dropped(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """The most likely choice of dropped elements, given each one's log odds of being dropped.
    Whatever is below a dropped element is dropped."""
    n = len(page.tags)
    all_dropped, best = log_odds.copy(), np.zeros(n)  # against keeping all
    for i in range(n - 1, 0, -1):
        drop = all_dropped[i] > best[i]
        best[page.parent[i]] += all_dropped[i] if drop else best[i]
        all_dropped[page.parent[i]] += all_dropped[i]
    out = all_dropped > best
    out[0] = False
    for i in range(1, n):
        out[i] |= out[page.parent[i]]
    return out


def _training_page(rng: random.Random) -> str:
    """A page whose surroundings are marked with the attribute ``data-out``."""
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9)))
    words = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    links = lambda: "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 9)))
    contents = {
        "links": lambda: rng.choice([f"<ul>{links()}</ul>", links(), f"<h3>{words(1, 3)}</h3><ul>{links()}</ul>"]),
        "short": lambda: words(2, 14),
        "text": lambda: "".join(f"<p>{words(4, 40)}</p>" for _ in range(rng.randint(1, 3))),
        "form": lambda: f"<p>{words(2, 9)}</p><label>{words(1, 2)}</label><input><button>{words(1, 2)}</button>",
        "posts": lambda: "".join(f"<div><p>{words(3, 60)}</p></div>" for _ in range(rng.randint(1, 6))),
    }

    def surroundings(most: int) -> str:
        parts = rng.choices(SURROUNDINGS, k=rng.randint(0, most))
        mark = lambda: rng.choice(["class", "id"])
        return "".join(f"<{tag} data-out='' {mark()}='{name}'>{contents[kind]()}</{tag}>" for tag, name, kind in parts)

    def article() -> str:
        parts = [f"<h1>{words(1, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.choice([1, 2, 4, 8, 16])):
            kind = rng.random()
            if kind < 0.8:
                parts.append(f"<p>{words(1, rng.choice([3, 30, 150]))}</p>")
            elif kind < 0.86:
                parts.append(f"<h2>{words(1, 8)}</h2>")
            elif kind < 0.94:
                parts.append("<ul>" + "".join(f"<li>{words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.97:
                parts.append(f"<blockquote>{words(5, 40)}</blockquote>")
            else:
                parts.append(f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>")
            if rng.random() < 0.5:
                parts.append(surroundings(1))
        return "".join(parts)

    tag, name = rng.choice(ARTICLES)
    body = f"{surroundings(4)}<{tag} class='{name}'>{article()}</{tag}>{surroundings(4)}"
    return f"<body>{f'<div class={word()}>{body}</div>' if rng.random() < 0.4 else body}</body>"


class _Marked(Page):
    def __init__(self, html: str):
        self.out = [False]
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        super().handle_starttag(tag, attrs)
        if len(self.tags) > len(self.out):
            self.out.append("data-out" in dict(attrs) or self.out[self.parent[-1]])


@lru_cache(maxsize=1)
def trained_model(pages: int = 800) -> tuple[Trees, dict[str, int]]:
    """Trees for the log odds that an element belongs to the surroundings, and their words."""
    rng = random.Random(0)
    examples = [_Marked(_training_page(rng)) for _ in range(pages)]
    known = {w for _, name, *_ in (*SURROUNDINGS, *ARTICLES) for w in re.findall("[a-z]+", name)}
    known |= {f"<{tag}>" for tag, *_ in (*SURROUNDINGS, *ARTICLES)}
    vocabulary = {w: i for i, w in enumerate(sorted(known))}
    x = np.concatenate([node_features(p, vocabulary)[1:] for p in examples])
    y = np.concatenate([np.array(p.out[1:], float) for p in examples])
    return fit_trees(x, y), vocabulary


def main_texts(htmls: list[str], trees: Trees, vocabulary: dict[str, int]) -> list[str]:
    pages = [Page(html) for html in htmls]
    if not pages:
        return []
    log_odds = trees.log_odds(np.concatenate([node_features(p, vocabulary) for p in pages]))
    ends = np.cumsum([len(p.tags) for p in pages])
    texts = []
    for page, own in zip(pages, np.split(log_odds, ends[:-1]), strict=True):
        out = dropped(page, own)
        texts.append("\n\n".join(text for i, text in page.blocks if not out[i]))
    return texts


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds text: the main text's blocks, white space inside each turned into single spaces,
    joined by an empty line. It is empty for null or empty html and where nothing is left. A
    column named text is replaced."""
    shared = pages.sparkSession.sparkContext.broadcast(trained_model())

    def extract(htmls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in htmls:
            values = batch.fillna("").tolist()
            # A few pages at a time: their trees take much more room than their text.
            ends = np.cumsum([len(v) for v in values]) // PAGE_CHARACTERS
            groups = np.split(np.array(values, dtype="object"), np.flatnonzero(np.diff(ends)) + 1)
            yield pd.Series([t for group in groups for t in main_texts(group.tolist(), *shared.value)], dtype="object")

    return pages.withColumn("text", F.pandas_udf(extract, "string").asNondeterministic()(html))
