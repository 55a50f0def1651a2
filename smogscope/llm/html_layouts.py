"""Labelled training pages for text extraction.

Raw pages come without labels, so the model learns from pages that are put together here: an
article in one of many usual containers, among menus, notices, adverts, comments and other
surroundings, all filled with text of real pages.  Main text is marked by the attribute
``data-main``, which the features do not see.
"""

from __future__ import annotations

import random

ARTICLES = ["article", "main", "div class=content", "div id=main-content", "div class='post-body entry'", "section class=story",
            "div class=article-text", "div", "div id=page", "td", "section"]
WRAPPERS = ["", "div", "div id=wrapper", "div class='container row'", "main", "div class=layout", "section"]
AROUND = {
    "menu": ["nav", "ul class=menu", "div class=navbar", "div id=nav", "div class=breadcrumbs", "div role=navigation", "ol class=pagination", "div class='toc'"],
    "header": ["header", "div class=header", "div id=masthead", "div class=site-header", "div class='top-bar'"],
    "footer": ["footer", "div class=footer", "div id=site-footer", "div class='copyright'", "p class=legal"],
    "side": ["aside", "div class=sidebar", "div id=related", "section class=recommended", "div class=widget", "div class='popular posts'"],
    "advert": ["div class=ad", "div class=advert", "div id=sponsored", "aside class=ads", "section class='promo banner'", "p class=advertisement"],
    "notice": ["div class=cookie-notice", "div id=consent", "div class='popup newsletter'", "div role=alert", "div class=notice", "section class=subscribe", "dialog"],
    "form": ["form", "form class=search", "div class=login", "fieldset", "form id=contact"],
    "comments": ["section class=comments", "div id=comments", "ol class='comment-list'", "div class='replies'", "section id=discussion", "div class=disqus"],
    "share": ["div class=share", "ul class='social links'", "div class=tags", "p class=byline-tools"],
}


def _element(head: str, inner: str) -> str:
    return f"<{head}>{inner}</{head.split()[0]}>"


def _around(kind: str, rng: random.Random, sentences: list[str]) -> str:
    say, few = lambda: rng.choice(sentences), lambda: " ".join(rng.choice(sentences).split()[:rng.randint(1, 4)])
    if kind in ("menu", "share") or kind in ("header", "footer", "side") and rng.random() < 0.5:
        items = "".join(f"<li><a href=/x>{few()}</a></li>" if rng.random() < 0.7 else f"<a href=/x>{few()}</a> " for _ in range(rng.randint(2, 9)))
        inner = f"<ul>{items}</ul>" if rng.random() < 0.6 else items
    elif kind == "form":
        inner = f"<label>{few()}</label><input name=q><select><option>{few()}<option>{few()}</select><button>{few()}</button>"
        inner += f"<p>{say()}</p>" * rng.randint(0, 1)
    elif kind == "comments":
        one = lambda: rng.choice(["<div class=comment><b>{}</b><p>{}</p></div>", "<li><cite>{}</cite> {}</li>", "<p>{}: {}</p>", "<article class=comment><h4>{}</h4><p>{}</p></article>"]).format(few(), " ".join(say() for _ in range(rng.randint(1, 3))))
        inner = f"<h3>{few()}</h3>" * rng.randint(0, 1) + "".join(one() for _ in range(rng.randint(1, 6)))
    else:
        inner = rng.choice(["{}", "<p>{}</p>", "<div>{}</div>", "&copy; {}", "<h3>{}</h3>", "<p>{}</p><button>OK</button>"]).format(" ".join(say() for _ in range(rng.randint(1, 3))))
    return _element(rng.choice(AROUND[kind]), inner)


def compose(rng: random.Random, sentences: list[str]) -> str:
    """One page made from ``sentences``."""
    blocks = [rng.choice(["<h1 data-main>{}</h1>", "<h2 data-main>{}</h2>"]).format(rng.choice(sentences))] * rng.randint(0, 1)
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        text = " ".join(rng.choice(sentences) for _ in range(rng.choice([1, 1, 1, 2, 4, 8])))
        if rng.random() < 0.25:
            text = " ".join(text.split()[:rng.randint(1, 5)])
        blocks.append(rng.choice(["<p data-main>{}</p>"] * 8 + ["<p data-main><b>{}<br>", "<blockquote data-main>{}</blockquote>", "<ul><li data-main>{}</li></ul>",
                                                              "<h2 data-main>{}</h2>", "<div data-main>{}</div>", "<p data-main>{} <a href=/y>more</a>.</p>", "<pre data-main>{}</pre>"]).format(text))
    if rng.random() < 0.4:
        blocks.insert(rng.randint(0, len(blocks)), _around(rng.choice(["advert", "share", "side", "notice", "form"]), rng, sentences))
    if rng.random() < 0.2:
        blocks.append(_around("comments", rng, sentences))
    article = _element(rng.choice(ARTICLES), "".join(blocks))
    before = [_around(k, rng, sentences) for k in ("header", "menu", "notice", "advert", "form", "side") if rng.random() < 0.45]
    after = [_around(k, rng, sentences) for k in ("share", "comments", "side", "advert", "notice", "menu", "footer") if rng.random() < 0.45]
    if wrapper := rng.choice(WRAPPERS):
        article = _element(wrapper, "".join([*before[len(before) // 2:], article, *after[:len(after) // 2]]))
        before, after = before[:len(before) // 2], after[len(after) // 2:]
    return f"<html><head><title>x</title></head><body>{''.join([*before, article, *after])}</body></html>"
