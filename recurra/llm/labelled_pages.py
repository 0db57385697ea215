"""Labelled web pages to train the main-text model on, composed from common page layouts.

Their texts are made up; what the model learns is how pages are built.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

from recurra.llm.main_text import MARK

#: Elements that hold the main text, and common names of their classes.
MAIN = ("<article>", "<main>", "<article class='{0}'>", "<div class='{0}'>", "<section class='{0}'>", "<div id='{0}'>", "<main><div class='{0}'>")
MAIN_NAMES = ("content", "post", "entry", "article", "story", "article-body", "post-content", "entry-content", "main-text", "page-content", "text")
#: Parts around it: elements, class names, and what they hold.
SIDES = {
    "header": (("<header>", "<div class='{0}'>", "<div id='{0}'>"), ("header", "masthead", "site-header", "top-bar", "branding"), "short links"),
    "menu": (("<nav>", "<div class='{0}'>", "<ul class='{0}'>"), ("nav", "menu", "navbar", "breadcrumbs", "navigation", "main-menu"), "links"),
    "notice": (("<div class='{0}'>", "<div id='{0}'>", "<section class='{0}'>"), ("cookie-notice", "consent", "notice", "banner", "alert", "gdpr", "popup", "modal"), "text button"),
    "advert": (("<div class='{0}'>", "<aside class='{0}'>", "<div id='{0}'>"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot"), "text"),
    "sidebar": (("<aside>", "<div class='{0}'>", "<div id='{0}'>", "<aside class='{0}'>"), ("sidebar", "widget", "related", "recommended", "trending", "side-column"), "title links text"),
    "form": (("<form>", "<form class='{0}'>", "<div class='{0}'><form>"), ("newsletter", "subscribe", "search", "signup", "login", "contact-form"), "text button"),
    "share": (("<div class='{0}'>", "<ul class='{0}'>"), ("share", "social", "tags", "toolbar", "share-buttons"), "links"),
    "comments": (("<section class='{0}'>", "<div id='{0}'>", "<div class='{0}'>", "<section id='{0}'>"), ("comments", "comment-list", "discussion", "responses", "disqus", "reader-comments"), "title comments"),
    "footer": (("<footer>", "<div class='{0}'>", "<div id='{0}'>", "<footer class='{0}'>"), ("footer", "site-footer", "copyright", "legal", "bottom"), "sign links text"),
}
BEFORE, AFTER, INSIDE = ("header", "menu", "notice", "advert", "form"), ("share", "comments", "sidebar", "advert", "form", "notice", "footer"), ("advert", "share", "form", "sidebar")


def _text(r: random.Random, longest: int) -> str:
    words = ["".join(r.choices(("ka", "lo", "mi", "ten", "ri", "su", "ön", "é", "par", "d"), k=r.randrange(1, 5))) for _ in range(r.randrange(1, longest))]
    return (" ".join(words)).capitalize() + r.choice(("", ".", ".", ".", "?"))


def _wrapped(r: random.Random, shapes: tuple[str, ...], names: tuple[str, ...], inner: str) -> str:
    tags = r.choice(shapes).format(r.choice(names))
    ends = "".join(f"</{t.split()[0].rstrip('>')}>" for t in reversed(tags.split("<")[1:]))
    return tags + inner + ends


def _side(r: random.Random, kind: str) -> str:
    shapes, names, holds = SIDES[kind]
    out = ""
    for part in holds.split():
        long = _text(r, r.choice((8, 40)))
        out += {
            "short": lambda: f"<div>{_text(r, 4)}</div>", "title": lambda: f"<h3>{_text(r, 4)}</h3>",
            "links": lambda: r.choice(("<ul>{}</ul>", "<div>{}</div>", "{}")).format("".join(f"<li><a href='/x'>{_text(r, 4)}</a></li>" for _ in range(r.randrange(1, 8)))),
            "text": lambda: r.choice(("<p>{}</p>", "{}", "<div>{}</div>")).format(long), "button": lambda: f"<button>{_text(r, 3)}</button>",
            "sign": lambda: r.choice(("&copy; 2020 {}", "<p>&copy; {}</p>", "{}")).format(long),
            "comments": lambda: "".join(_wrapped(r, ("<div class='{0}'>", "<article class='{0}'>", "<li class='{0}'>"), ("comment", "reply", "comment-body"),
                                                 f"<p>{_text(r, 50)}</p>") for _ in range(r.randrange(1, 6))),
        }[part]()
    return _wrapped(r, shapes, names, out)


def _main(r: random.Random, first: bool = True) -> str:
    shapes = ("<p {m}>{t}</p>",) * 8 + (
        "<h2 {m}>{t}</h2>", "<p {m}><b>{t}<br>", "<blockquote {m}><p>{t}</p></blockquote>", "<ul {m}><li>{t}</li><li>more</li></ul>", "<pre {m}>{t}</pre>",
        "<table {m}><tr><td>{t}</td><td>1</td></tr></table>", "<p {m}><a href='/y'>{t}</a></p>", "<div {m}>{t}</div>", "<figure {m}><figcaption>{t}</figcaption></figure>")
    out = f"<h1 {MARK}>{_text(r, 12)}</h1>" if first and r.random() < 0.8 else ""
    return out + "".join(r.choice(shapes).format(m=MARK, t=_text(r, r.choice((3, 30, 120)))) for _ in range(r.randrange(1, 10)))


def labelled_pages(n: int = 500, seed: int = 1) -> Iterator[str]:
    """Pages in which elements with the attribute MARK hold the main text, and nothing else does."""
    r = random.Random(seed)
    for _ in range(n):
        pick = lambda kinds, share: "".join(_side(r, k) for k in kinds if r.random() < share)
        shape, name = r.choice(MAIN), r.choice(MAIN_NAMES)
        main = _main(r) + "".join(pick(INSIDE, 0.4) + _main(r, False) for _ in range(r.choice((0, 0, 1, 2, 3))))
        body = pick(BEFORE, 0.5) + _wrapped(r, (shape,), (name,), main + pick(("comments", "share"), 0.15)) + pick(AFTER, 0.5)
        if r.random() < 0.4:
            body = _wrapped(r, ("<div class='{0}'>", "<div id='{0}'>"), ("wrapper", "container", "page", "site", "layout"), body)
        title = _text(r, 10)
        yield f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body}</body></html>"

