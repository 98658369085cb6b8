"""Composed web pages of many layouts whose article is known, to train the block labeller on.

The pages are made up: random syllables in the markup that sites commonly use
for articles and for what stands around them.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "an ba che de er fo ge hi in ka lo me no or pa qua ri so ta un ver wi xe you ze ió ñe ü ö ée".split()
#: Elements around an article, with the names that sites give them.
ARTICLES = ("article", "main", "div class=content", "div class=post-body", "div class=entry", "div id=article",
            "section class=story", "div class=article-text", "div role=main")
MENUS = ("nav", "div class=menu", "ul class=navigation", "div id=navbar", "div class=breadcrumb", "div role=navigation")
HEADERS = ("header", "div class=header", "div id=masthead", "div class=site-title banner")
FOOTERS = ("footer", "div class=footer", "div id=copyright", "div class=site-footer legal")
SIDEBARS = ("aside", "div class=sidebar", "div id=related", "section class=widget", "div class=popular recommended")
ADVERTS = ("div class=ad", "div class=advert", "div class=ads sponsored", "div id=promo", "section class=advertisement")
NOTICES = ("div class=notice", "div class=cookie consent", "div id=newsletter subscribe", "div class=alert", "div role=alert")
COMMENTS = ("section class=comments", "div id=comments", "ol class=comment-list", "div class=comment", "div id=respond replies")


class _Composer:
    def __init__(self, rng: random.Random):
        self.rng, self.article = rng, set()

    def text(self, least: int, most: int) -> str:
        words = ["".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 3))) for _ in range(self.rng.randint(least, most))]
        words[0] = words[0].capitalize()
        return " ".join(words) + self.rng.choice((".", ".", ".", "", "!", "?"))

    def marked(self, text: str) -> str:
        """The text with some of its words in inline tags."""
        words = text.split(" ")
        if self.rng.random() < 0.3:
            i = self.rng.randrange(len(words))
            words[i] = self.rng.choice(("<b>{}</b>", '<a href="/x">{}</a>', "<em>{}</em>", "<span>{}</span>", "<b>{}")).format(words[i])
        return " ".join(words)

    def around(self, element: str, content: str) -> str:
        tag, _, attribute = element.partition(" ")
        name, _, value = attribute.partition("=")
        return f'<{tag} {name}="{value}">{content}</{tag}>' if name else f"<{tag}>{content}</{tag}>"

    def links(self) -> str:
        texts = [f'<a href="/{i}">{self.text(1, 4)}</a>' for i in range(self.rng.randint(2, 8))]
        return "<ul>" + "".join(f"<li>{t}</li>" for t in texts) + "</ul>" if self.rng.random() < 0.6 else " ".join(texts)

    def prose(self) -> str:
        """Text as long as an article's may be, so that length alone tells nothing."""
        parts = [self.marked(self.text(1, self.rng.choice((8, 30, 80)))) for _ in range(self.rng.randint(1, 3))]
        return "".join(f"<p>{p}</p>" for p in parts) if self.rng.random() < 0.5 else "<br>".join(parts)

    def extra(self, elements: tuple[str, ...]) -> str:
        return self.around(self.rng.choice(elements), self.links() if self.rng.random() < 0.4 else self.prose())

    def form(self) -> str:
        return f"<form><label>{self.text(1, 3)}</label><input name=q><p>{self.text(2, 12)}</p></form>"

    def body(self) -> str:
        """The article: a heading and blocks of text, with an advert or a notice inside now and then."""
        out = []
        for i in range(self.rng.randint(1, 9)):
            text = self.text(1, self.rng.choice((5, 25, 90)))
            tag = "h1" if i == 0 and self.rng.random() < 0.8 else self.rng.choice(("p",) * 8 + ("h2", "blockquote", "li", "div"))
            self.article.add(text)
            out.append(f"<{tag}>{self.marked(text)}" + ("" if tag == "p" and self.rng.random() < 0.2 else f"</{tag}>"))
            if self.rng.random() < 0.06:
                out.append(self.extra(self.rng.choice((ADVERTS, NOTICES, SIDEBARS))))
        if self.rng.random() < 0.15:
            out.append(self.extra(COMMENTS))
        return "".join(out)

    def page(self) -> str:
        chance = self.rng.random
        before = [self.extra(e) for e in (HEADERS, MENUS, NOTICES, ADVERTS, SIDEBARS) if chance() < 0.5]
        after = [self.extra(e) for e in (COMMENTS, SIDEBARS, ADVERTS, MENUS, NOTICES) if chance() < 0.35]
        if chance() < 0.2:
            self.rng.choice((before, after)).append(self.form())
        if chance() < 0.8:
            after.append(self.extra(FOOTERS))
        self.rng.shuffle(before)
        article = self.around(self.rng.choice(ARTICLES[:1] * 6 + ARTICLES), self.body()) if chance() < 0.97 else ""
        inner = "".join(before) + article + "".join(after)
        if chance() < 0.3:
            inner = self.around(self.rng.choice(("div class=wrapper", "div id=page", "div class=container")), inner)
        return f"<html><head><title>{self.text(2, 8)}</title></head><body>{inner}</body></html>"


def labelled_pages(count: int, seed: int = 8) -> Iterator[tuple[str, set[str]]]:
    """Pages and the texts of the blocks that belong to their article."""
    for i in range(count):
        composer = _Composer(random.Random(seed * 1_000_003 + i))
        yield composer.page(), composer.article
