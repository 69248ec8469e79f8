"""Labelled training pages: invented articles set into varied page layouts."""

from __future__ import annotations

import random

SYLLABLES = "an be co da el fi go hu in jo ka le mi no or pa qui ro sa te un ve wi xa yo zu er st th".split()
MARKS = ["", "", "", ",", "!!", "***", "&amp;"]

# Boilerplate parts: (tag, attributes, what it holds). Attributes are dropped from some of them.
PARTS = [
    ("nav", "", "links"), ("div", 'class="menu"', "links"), ("ul", 'id="navigation"', "links"), ("header", "", "line"), ("div", 'id="header"', "links"),
    ("footer", "", "line"), ("div", 'class="site-footer"', "links"), ("aside", "", "prose"), ("aside", 'class="sidebar"', "links"),
    ("div", 'class="sidebar widget"', "prose"), ("div", 'class="ad"', "line"), ("div", 'class="advert sponsored"', "prose"),
    ("div", 'class="cookie-notice"', "prose"), ("div", 'role="alert"', "line"), ("div", 'id="newsletter"', "form"), ("form", "", "form"),
    ("section", 'id="comments"', "comments"), ("div", 'class="comments"', "comments"), ("ol", 'class="comment-list"', "comments"),
    ("div", 'class="related"', "links"), ("div", 'class="share social"', "links"), ("div", 'class="breadcrumbs"', "links"),
]
WRAPPERS = [
    ("article", ""), ("article", 'class="post"'), ("main", ""), ("div", 'class="content"'), ("div", 'id="main-text"'), ("section", 'class="entry-content"'),
    ("div", 'class="story"'), ("div", ""), ("td", ""),
]
# Names that articles carry as well, although they sound like boilerplate.
MISLEADING = "related share tags legal search top header comments newsletter banner sidebar social notice modal meta ad footer".split()


class Layout:
    """Writes one page and notes, in page order, for each block element whether it is content."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.mark = self.draw.choice(MARKS)
        self.html: list[str] = []
        self.labels: list[int] = [0]  # of the root: undecided

    def words(self, least: int, most: int) -> str:
        d = self.draw
        return " ".join("".join(d.choices(SYLLABLES, k=d.randint(1, 4))) + self.mark for _ in range(d.randint(least, most))).capitalize() + "."

    def element(self, tag: str, label: int, inside, attributes: str = "") -> None:
        self.labels.append(label)
        self.html.append(f"<{tag} {attributes}>" if attributes else f"<{tag}>")
        self.html.append(inside) if isinstance(inside, str) else inside()
        self.html.append(f"</{tag}>")

    def part(self) -> None:
        tag, attributes, kind = self.draw.choice(PARTS)
        draw, n = self.draw, self.draw.randint(2, 8)

        def inside() -> None:
            if kind == "links":
                for _ in range(n):
                    self.element("li", -1, f'<a href="/x">{self.words(1, 4)}</a>')
            elif kind == "line":
                self.html.append(self.words(2, 25))
            elif kind == "prose":
                for _ in range(draw.randint(1, 3)):
                    self.element("p", -1, self.words(3, 40))
            elif kind == "form":
                self.element("p", -1, f"<label>{self.words(1, 10)}</label><input>")
            else:
                for _ in range(n):
                    self.element(
                        "li" if tag == "ol" else "div", -1, lambda: (self.element("p", -1, self.words(2, 60)), self.html.append(self.words(1, 3))),
                        draw.choice(["", 'class="comment"']),
                    )

        # Semantic elements are known by their tag; others keep their attributes.
        self.element(tag, -1, inside, attributes if tag not in ("nav", "header", "footer", "aside", "form") or draw.random() < 0.5 else "")

    def article(self) -> None:
        draw = self.draw
        tag, attributes = draw.choice(WRAPPERS)
        if draw.random() < 0.4:
            attributes = f'class="{draw.choice(["", "", "post ", "item-"])}{draw.choice(MISLEADING)}{draw.choice(["", "-x", " " + draw.choice(MISLEADING)])}"'

        def inside() -> None:
            if draw.random() < 0.8:
                title = lambda: self.element(draw.choice(["h1", "h1", "h2"]), 1, self.words(1, 12))
                self.element("header", 1, title) if draw.random() < 0.1 else title()
            if draw.random() < 0.1:
                self.html.append(self.words(1, 200))
            for _ in range(draw.choice([0, 1, 1, 2, 4, 8, 15])):
                kind = draw.random()
                if kind < 0.8:
                    self.element("p", 1, self.words(1, draw.choice([3, 20, 80, 200])))
                elif kind < 0.86:
                    self.element("ul", 1, lambda: [self.element("li", 1, self.words(1, 25)) for _ in range(draw.randint(1, 6))])
                elif kind < 0.91:
                    self.element("h2", 1, self.words(1, 6))
                elif kind < 0.95:
                    self.element("blockquote", 1, self.words(4, 40))
                else:
                    self.part()

        self.element(tag, 1, inside, attributes)

    def page(self) -> tuple[str, list[int]]:
        draw = self.draw
        for _ in range(draw.randint(0, 4)):
            self.part()
        frame = draw.random() < 0.4
        if frame:
            self.element("div", 0, lambda: (draw.random() < 0.4 and self.part(), self.article(), draw.random() < 0.5 and self.part()), draw.choice(["", 'id="page"']))
        else:
            self.article()
        for _ in range(draw.randint(0, 4)):
            self.part()
        return "<html><body>" + "".join(self.html) + "</body></html>", self.labels


def labelled_page(seed: int) -> tuple[str, list[int]]:
    """A page and a label per block element: 1 content, -1 boilerplate, 0 holds both."""
    return Layout(seed).page()
