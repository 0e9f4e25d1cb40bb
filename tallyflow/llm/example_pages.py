"""Labelled web pages to train a main-text extractor on.

Pages are put together from the parts that sites commonly have, under common
and under meaningless class names, around invented sentences.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from html import unescape

#: Class names that sites give to each part of a page; "" stands for none.
NAMES = {
    "main": ["content", "post", "entry-content", "article-body", "story", "main-text", "body-copy", "page", "text", ""],
    "menu": ["nav", "menu", "navbar", "main-navigation", "topnav", "breadcrumbs", "links", "toc", ""],
    "header": ["header", "masthead", "site-header", "banner", "topbar", "branding", "logo", ""],
    "footer": ["footer", "site-footer", "colophon", "bottom", "legal", "copyright", ""],
    "side": ["sidebar", "aside", "widget", "related-posts", "recommended", "teaser", "trending", "more-stories", ""],
    "notice": ["cookie-notice", "consent", "gdpr", "alert", "notice", "popup", "modal", "disclaimer", "subscribe-banner"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot", "banner-ad", "commercial"],
    "form": ["newsletter", "signup", "search-form", "login", "contact-form", "subscribe", ""],
    "comments": ["comments", "comment-list", "discussion", "replies", "responses", "disqus-thread", "reader-comments",
                 "user-reviews"],
}


class _Page:
    """One page and the lines of its main text."""

    def __init__(self, rng: random.Random):
        self.rng, self.lines = rng, []
        letters = rng.choice(["etaoinshrdlu", "enisratdhulcgü", "esaitnrulodéè", "eaosrnidlctñó", "оеаинтсрвлкм"])
        self.words = ["".join(rng.choices(letters, k=min(12, 1 + int(rng.expovariate(0.22))))) for _ in range(400)]
        self.named = rng.random() < 0.85
        self.listing = rng.choice([" | ", " · ", "&amp; ", "*** ", ", ", " "]) if rng.random() < 0.15 else ""

    def words_of(self, n: int) -> str:
        return " ".join(self.rng.choices(self.words, k=n)).capitalize()

    def sentences(self, n: int) -> str:
        if self.listing:                                # pages of tables, codes and keywords
            return self.listing.join(self.rng.choices([*self.words, "2024", "17:30"], k=8 * n)).capitalize()
        return " ".join(self.words_of(self.rng.randrange(2, 18)) + self.rng.choice("....?!") for _ in range(n))

    def block(self, tag: str, text: str, main: bool) -> str:
        if main:
            self.lines.append(unescape(text))
        if self.rng.random() < 0.1 and " " in text:
            first, rest = text.split(" ", 1)
            text = f"<{(t := self.rng.choice(['b', 'em', 'span', 'a href=x']))}>{first}</{t.split()[0]}> {rest}"
        return f"<{tag}>{text}" + ("" if tag in ("p", "li") and self.rng.random() < 0.3 else f"</{tag}>")

    def part(self, kind: str, tags: list[str], inner: str) -> str:
        tag = self.rng.choice(tags)
        name = self.rng.choice(NAMES[kind]) if self.named or kind in ("notice", "advert", "comments") else ""
        return f'<{tag} {self.rng.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def links(self, n: int) -> str:
        items = [f'<a href="/{i}">{self.words_of(self.rng.randrange(1, 4))}</a>' for i in range(n)]
        if self.rng.random() < 0.7:
            return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        return self.rng.choice([" ", " | ", " » "]).join(items)

    def article(self) -> str:
        rng = self.rng
        body = [self.block("h1", self.words_of(rng.randrange(2, 12)), True)] if rng.random() < 0.9 else []
        for _ in range(1 + int(rng.expovariate(0.15))):
            body.append(self.block("p", self.sentences(1 + int(rng.expovariate(0.3))), True))
            kind = rng.random()
            if kind < 0.12:
                body.append(self.block(rng.choice(["h2", "h3"]), self.words_of(rng.randrange(1, 8)), True))
            elif kind < 0.2:
                body.append("<ul>" + "".join(self.block("li", self.words_of(rng.randrange(1, 15)), True)
                                             for _ in range(rng.randrange(2, 6))) + "</ul>")
            elif kind < 0.25:
                body.append(self.block(rng.choice(["blockquote", "pre", "figcaption"]), self.sentences(1), True))
            elif kind < 0.32:
                body.append(self.aside())
        return "".join(body)

    def aside(self) -> str:
        kind: Callable[[], str] = self.rng.choice([
            lambda: self.part("advert", ["div", "aside", "section"], self.block("p", self.sentences(2), False)),
            lambda: self.part("advert", ["div"], self.sentences(1)),
            lambda: self.part("side", ["aside", "aside", "div"] if self.named else ["aside"],
                              self.block("h3", self.words_of(2), False) + self.links(3)),
            lambda: self.part("form", ["form"], self.block("p", self.sentences(1), False) + "<input><button>Ok</button>")])
        return kind()

    def html(self) -> str:
        rng, some = self.rng, lambda share, made: made() if rng.random() < share else ""
        before = [
            some(0.5, lambda: self.part("header", ["header", "header", "div"] if self.named else ["header"],
                                        self.block("p", self.words_of(3), False) + some(0.4, lambda: self.sentences(1)))),
            some(0.8, lambda: self.part("menu", ["nav", "nav", "div"] if self.named else ["nav"], self.links(rng.randrange(2, 9)))),
            some(0.3, lambda: self.part("notice", ["div", "section"], self.block("p", self.sentences(2), False))),
            some(0.4, self.aside)]
        rng.shuffle(before)
        main = self.part("main", ["article", "article", "main", "div", "section"], self.article())
        comment = lambda: self.block(rng.choice(["p", "div", "li"]), self.words_of(2), False) + \
            self.block("p", self.sentences(rng.randrange(1, 5)), False)
        after = [
            some(0.35, lambda: self.part("comments", ["section", "div", "ol"], self.block("h3", self.words_of(1), False)
                                         + "".join(comment() for _ in range(rng.randrange(1, 6))))),
            some(0.4, self.aside),
            some(0.4, lambda: self.part("side", ["aside"], "".join(self.block("p", self.sentences(1), False) for _ in range(3)))),
            some(0.2, lambda: self.part("notice", ["div"], self.sentences(1))),
            some(0.85, lambda: self.part("footer", ["footer", "footer", "div"] if self.named else ["footer"], rng.choice([
                "&copy; ", "", "© 2024 "]) + self.words_of(2) + rng.choice([" &middot; ", ". ", " | "]) + self.sentences(1)))]
        return f"<!DOCTYPE html><html><head><title>{self.words_of(4)}</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def example_pages(n: int = 500, seed: int = 11) -> Iterator[tuple[str, str]]:
    """``n`` pages and the main text of each, one block a line."""
    for i in range(n):
        page = _Page(random.Random(seed * 1_000_003 + i))
        html = page.html()
        yield html, "\n".join(page.lines)
