"""The main text of web pages, by a graphical model over the page's element tree.

Every block element is content or not.  The model has a potential for each element's
features (tag, class words, length and share of links) and one for each parent and
child; messages passed up and then down the tree give each element's probability of
being content.  Potentials are counted from labelled pages.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from keytally.llm.common import add_columns

#: Elements that run inside a line of text and so belong to the block around them.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("script style template noscript head title textarea select option button svg iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class Element:
    """A block element: its parent's number, features, and texts in page order."""

    __slots__ = ("parent", "tag", "words", "chars", "linked", "label")

    def __init__(self, parent: int, tag: str, words: list[str], label: bool | None):
        self.parent, self.tag, self.words, self.label, self.chars, self.linked = parent, tag, words, label, 0, 0

    def features(self) -> list[str]:
        size = "none" if not self.chars else "short" if self.chars < 40 else "long"
        links = "links" if self.linked * 2 > self.chars else "text"
        return [f"<{self.tag}>", f"{size} {links}", *self.words]


class PageTree(HTMLParser):
    """Block elements of a page in order, and its texts with the element each is in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "page", [], None)]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.texts: list[tuple[int, int, str]] = []  # element, block number, text
        self.block = self.hidden = self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "a":
                self.links += 1
                self.open.append((tag, self.open[-1][1]))
            return
        self.block += 1
        if tag in ("li", "td", "th", "tr", "dd", "dt", "option") and any(t == tag for t, _ in self.open[-3:]):
            self.shut(tag)
        elif any(t == "p" for t, _ in self.open):
            self.shut("p")
        if tag in VOID:
            return
        found = dict(attrs)
        said = " ".join(found.get(a) or "" for a in ("class", "id", "role"))
        words = sorted({w.lower() for w in re.findall(r"[A-Z]?[a-z]+", said)})
        label = {"1": True, "0": False}.get(found.get("data-main") or "", self.elements[self.open[-1][1]].label)
        self.elements.append(Element(self.open[-1][1], tag, words, label))
        self.open.append((tag, len(self.elements) - 1))
        self.hidden += tag in HIDDEN

    def shut(self, tag: str) -> None:
        while len(self.open) > 1:
            name, _ = self.open.pop()
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
            if name == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if any(t == tag for t, _ in self.open[1:]):
            self.shut(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            at = self.open[-1][1]
            self.texts.append((at, self.block, data))
            size = len(data.strip())
            self.elements[at].chars += size
            self.elements[at].linked += size * bool(self.links)


class ContentModel:
    """Log potentials of features and of parent-child pairs, counted from labelled trees."""

    def __init__(self, pages: list[str]):
        seen, pairs, total = (Counter(), Counter()), Counter(), [0, 0]
        for page in pages:
            elements = PageTree(page).elements
            for e in elements[1:]:
                label = int(bool(e.label))
                total[label] += 1
                seen[label].update(e.features())
                pairs[int(bool(elements[e.parent].label)), label] += 1
        self.feature = {
            f: tuple(log((seen[k][f] + 0.5) / (total[k] + 1)) for k in (0, 1)) for f in {*seen[0], *seen[1]}
        }
        self.pair = [[(pairs[a, b] + 0.5) / (pairs[a, 0] + pairs[a, 1] + 1) for b in (0, 1)] for a in (0, 1)]

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being content; the page itself is not."""
        n, pair = len(elements), self.pair
        own = [[1.0, 1.0] for _ in elements]
        own[0] = [1.0, 0.0]
        for i in range(1, n):
            no = yes = 0.0
            for f in elements[i].features():
                a, b = self.feature.get(f, (0.0, 0.0))
                no, yes = no + a, yes + b
            top = max(no, yes)
            own[i] = [exp(max(no - top, -300)), exp(max(yes - top, -300))]
        # Upward: children come after their parents, so the last element goes first.
        below, sent = [o[:] for o in own], [[1.0, 1.0]] * n
        for i in range(n - 1, 0, -1):
            a, b = below[i]
            up = [pair[0][0] * a + pair[0][1] * b, pair[1][0] * a + pair[1][1] * b]
            scale = up[0] + up[1]
            sent[i] = up = [max(up[0] / scale, 1e-300), max(up[1] / scale, 1e-300)]
            at = below[elements[i].parent]
            at[0], at[1] = at[0] * up[0], at[1] * up[1]
            scale = at[0] + at[1] or 1.0
            at[0], at[1] = at[0] / scale, at[1] / scale
        # Downward: what the parent believes without this child.
        belief = below
        for i in range(1, n):
            p, up = belief[elements[i].parent], sent[i]
            a, b = p[0] / up[0], p[1] / up[1]
            down = [a * pair[0][0] + b * pair[1][0], a * pair[0][1] + b * pair[1][1]]
            x, y = below[i][0] * down[0], below[i][1] * down[1]
            belief[i] = [x / (x + y), y / (x + y)] if x + y else [1.0, 0.0]
        return [b[1] for b in belief]

    def text(self, html: str) -> str:
        """The main text: white space within a block as one space, blocks two line breaks apart."""
        page = PageTree(html)
        likely = self.marginals(page.elements)
        blocks: dict[int, list[str]] = {}
        for element, block, text in page.texts:
            if likely[element] > 0.5:
                blocks.setdefault(block, []).append(text)
        return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def labelled_pages(count: int = 400) -> list[str]:
    """Made-up pages of common layouts for training, the same in every run.

    ``data-main`` marks where content starts (1) and where it is interrupted (0)."""
    rng = random.Random(11)
    words = lambda low, high: " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
    named = lambda tag, names, body, mark="": f"<{tag} {rng.choice(['class', 'id'])}=\"{rng.choice(names)}\"{mark}>{body}</{tag}>"
    links = lambda: "<ul>" + "".join(f"<li><a href='/'>{words(1, 2)}</a></li>" for _ in range(rng.randint(2, 8))) + "</ul>"
    para = lambda: f"<p>{words(3, 80)}</p>"
    no, pages = ' data-main="0"', []
    extras = [
        lambda m: named("div", ["ad", "ads", "advert", "advertisement", "banner", "promo", "sponsored"], rng.choice([words(3, 12), para()]), m),
        lambda m: named("div", ["comments", "comment-list", "reader-comments", "responses", "disqus"], f"<h3>{words(1, 2)}</h3>" + "".join(named("div", ["comment", "comment-body", "reply"], para()) for _ in range(3)), m),
        lambda m: named("section", ["comments", "comment-list"], f"<h2>{words(1, 2)}</h2>{para()}{para()}", m),
        lambda m: named("div", ["notice", "cookie-notice", "cookie", "consent", "alert", "popup", "newsletter", "subscribe"], rng.choice([words(3, 25), para()]), m),
        lambda m: f"<form{m}><label>{words(1, 3)}</label><input><p>{words(2, 9)}</p></form>",
        lambda m: named("div", ["share", "social", "related", "recommended", "tags"], links(), m),
        lambda m: f"<aside{m}><h3>{words(1, 3)}</h3>{rng.choice([links(), para()])}</aside>",
        lambda m: f"<nav{m}>{links()}</nav>",
    ]
    for _ in range(count):
        body = [f"<h1>{words(2, 12)}</h1>"]
        for _ in range(rng.randint(1, 9)):
            body.append(rng.choice([para, para, para, para, lambda: f"<h2>{words(1, 6)}</h2>", lambda: f"<blockquote>{para()}</blockquote>", lambda: f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}</li></ul>", lambda: f"<table><tr><td>{words(1, 9)}</td></tr></table>", lambda: f"<div>{words(9, 60)}</div>"])())
            if rng.random() < 0.12:
                body.append(rng.choice(extras)(no))
        inner, yes = "".join(body), ' data-main="1"'
        content = rng.choice([
            f"<article{yes}>{inner}</article>", f"<article{yes}>{inner}</article>", f"<main{yes}>{inner}</main>",
            f"<main><article{yes}>{inner}</article></main>",
            named("div", ["article", "post", "content", "entry-content", "post-body", "story", "main-content", "article-text"], inner, yes),
        ])
        before = [rng.choice([f"<header><p>{words(1, 6)}</p>{links()}</header>", named("div", ["header", "top-bar", "masthead", "site-header"], words(1, 6) + links())]), rng.choice([f"<nav>{links()}</nav>", named("div", ["nav", "menu", "navbar", "breadcrumb"], links())])]
        after = [rng.choice([f"<footer>{words(2, 15)}</footer>", f"<footer><p>{words(2, 15)}</p>{links()}</footer>", named("div", ["footer", "site-footer", "copyright", "legal"], para())])]
        around = [e("") for e in rng.sample(extras, 3)]
        if rng.random() < 0.4:
            around[0] = named("div", ["sidebar", "side-bar", "widget", "widgets"], f"<h3>{words(1, 3)}</h3>{para()}{links()}")
        page = "".join(before[: rng.randint(0, 2)] + around[:1] + [content] + around[1 : rng.randint(1, 3)] + after)
        pages.append(f"<html><head><title>{words(2, 9)}</title></head><body>{rng.choice([page, named('div', ['page', 'wrapper', 'container'], page)])}</body></html>")
    return pages


@lru_cache(maxsize=1)
def default_model() -> ContentModel:
    """The model of a worker, trained once."""
    return ContentModel(labelled_pages())


def extract_text(df: DataFrame, html: str = "html", out: str = "text", labelled: list[str] | None = None) -> DataFrame:
    """Adds ``out``: the main text of every whole page, empty if it has none or is null.

    ``labelled`` pages (with ``data-main`` marks, few enough to travel to the workers)
    replace the built-in training pages."""
    at = df.columns.index(html)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        model = ContentModel(labelled) if labelled else default_model()
        return [pa.array([model.text(page or "") for page in batch.column(at).to_pylist()], pa.string())]

    return add_columns(df, make, f"`{out}` string")
