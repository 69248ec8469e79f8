"""A page as a tree of block elements, with the features that tell content from boilerplate."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

# Elements that flow inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup "
    "time tt u var wbr br nobr acronym".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style head template noscript svg iframe object select button textarea title canvas".split())
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
SCOPES = frozenset("ul ol dl table body html".split())

# Element kinds, as a feature.
KINDS = {
    **dict.fromkeys("nav header footer aside form menu fieldset dialog".split(), -2),
    **dict.fromkeys("ul ol li dl dd dt table tbody tr td th".split(), -1),
    **dict.fromkeys("p blockquote pre figure figcaption".split(), 1),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), 2),
    **dict.fromkeys("article main".split(), 3),
}
# Words in class, id and role attributes that usually mark boilerplate, and content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert author-box banner bar breadcrumb breadcrumbs byline comment comments consent contentinfo cookie "
    "cookies copyright discussion disqus footer form gdpr header legal links login masthead menu meta modal nav navbar navigation newsletter "
    "notice overlay pager pagination popup promo recommended related replies reply respond responses search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar top topbar widget widgets complementary".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
UNFINISHED_TAG = re.compile(r"</?[A-Za-z]")
WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


class PageTree(HTMLParser):
    """Collects block elements in page order, and runs of text as blocks of their nearest block element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks, self.depths = ["html"], [-1], [(0, 0)], [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters inside links
        self.open = [("html", 0)]
        self.parts: list[str] = []
        self.hidden = self.links = self.linked = 0
        self.feed(html)
        if UNFINISHED_TAG.match(self.rawdata):  # the page ends inside a tag
            self.rawdata = ""
        self.close()
        self.end_block()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((self.open_block(), text, self.linked))
            self.parts, self.linked = [], 0

    def open_block(self) -> int:
        return next(node for _, node in reversed(self.open) if node >= 0)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            elif tag not in VOID:
                self.open.append((tag, -1))
                self.links += tag == "a"
            return
        self.end_block()
        if tag in VOID or tag in ("html", "body"):
            return
        closes = CLOSES.get(tag)
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == "p" or (closes and name in closes):
                self.pop(at)
                break
            if name not in INLINE and (not closes or name in SCOPES):
                break
        parent = self.open_block()
        self.tags.append(tag)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        words = {w.lower() for key, value in attrs if value and key in ("class", "id", "role") for w in WORD.findall(value)}
        self.marks.append((len(words & BOILERPLATE_WORDS), len(words & CONTENT_WORDS)))
        self.open.append((tag, len(self.tags) - 1))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                if tag not in INLINE:
                    self.end_block()
                self.pop(at)
                return
            if tag in INLINE and self.open[at][1] >= 0:
                return

    def pop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def features(self) -> np.ndarray:
        """One row per element: its kind and attributes, its place, and the density of its subtree."""
        n = len(self.tags)
        own, links, texts, under = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
        titles = np.array([t in ("h1", "h2") for t in self.tags], float)
        for node, text, linked in self.blocks:
            own[node] += len(text)
            links[node] += linked
            texts[node] += 1
        chars, order, children = own.copy(), np.zeros(n), np.zeros(n)
        parents = self.parents
        for node in range(1, n):
            order[node] = children[parents[node]]
            children[parents[node]] += 1
        for node in range(n - 1, 0, -1):
            up = parents[node]
            chars[up] += chars[node]
            links[up] += links[node]
            texts[up] += texts[node]
            under[up] += under[node]
            titles[up] += titles[node]
        kinds = np.array([KINDS.get(t, 0) for t in self.tags], float)
        marks = np.array(self.marks, float)
        above = np.zeros((n, 4))  # of the ancestors: lowest and highest kind, attribute words of both sorts
        for node in range(1, n):
            up = parents[node]
            above[node] = (
                min(above[up, 0], kinds[up]), max(above[up, 1], kinds[up] if kinds[up] == 3 else 0),
                above[up, 2] + marks[up, 0], above[up, 3] + marks[up, 1],
            )
        up = np.maximum(np.array(parents), 0)
        # The part of the page, right below the body or its frame, that an element belongs to.
        share = chars / max(chars[0], 1)
        part = np.arange(n)
        for node in range(1, n):
            if parents[node] > 0 and share[parents[node]] < 0.999:
                part[node] = part[parents[node]]
        return np.column_stack(
            [
                kinds, marks, above, np.array(self.depths), order, children[up], order / np.maximum(children[up], 1), np.log1p(own), np.log1p(chars),
                links / np.maximum(chars, 1), chars / np.maximum(texts, 1), chars / under, share, chars / np.maximum(chars[up], 1), kinds[up],
                titles, titles[part], share[part], links[part] / np.maximum(chars[part], 1), kinds[part], chars[part] / np.maximum(texts[part], 1),
            ]
        )


def choose_blocks(tree: PageTree, scores: np.ndarray) -> list[str]:
    """Texts of the blocks in content elements, under the best consistent choice for the whole tree.

    Every element is content (0), boilerplate (1) or a frame around both (2, only
    without text of its own). All inside boilerplate is boilerplate; inside content
    there is no frame. The choice maximises the summed scores of the elements.
    """
    n = len(tree.tags)
    has_text = [False] * n
    for node, _, _ in tree.blocks:
        has_text[node] = True
    best = [[s, -s, -1e9 if t else 0.0] for s, t in zip(scores.tolist(), has_text, strict=True)]
    for node in range(n - 1, 0, -1):
        content, boilerplate, frame = best[node]
        up = best[tree.parents[node]]
        up[0] += max(content, boilerplate)
        up[1] += boilerplate
        up[2] += max(content, boilerplate, frame)
    label = [max((2, 0, 1), key=best[0].__getitem__)]
    for node in range(1, n):
        allowed = {0: (0, 1), 1: (1,), 2: (2, 0, 1)}[label[tree.parents[node]]]
        label.append(max(allowed, key=best[node].__getitem__))
    return [text for node, text, _ in tree.blocks if label[node] == 0]
