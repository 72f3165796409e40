"""Labelled web pages for training, built from common page layouts.

The words are placeholders; what counts is the structure. data-content marks an element and all
inside it as content ("1") or not ("0").
"""

from __future__ import annotations

from itertools import cycle, islice

SENTENCE = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore."

#: Ways to hold the article.
ARTICLES = (
    '<article data-content="1">{}</article>',
    '<main><article data-content="1">{}</article></main>',
    '<div class="content" data-content="1">{}</div>',
    '<div id="main"><div class="post entry" data-content="1">{}</div></div>',
    '<section class="article body text" data-content="1">{}</section>',
    '<main data-content="1">{}</main>',
    '<div class="story" data-content="1">{}</div>',
)
#: What an article holds.
BODIES = (
    "<h1>{t}</h1><p>{s}</p><p>{s} {s}</p>",
    "<h1>{t}</h1><p><b>{s}</b><br><p>{s}<p>{s} {s}",
    "<h1>{t}</h1><p>{s} <a href='/x'>{t}</a> {s}</p><ul><li>{t}</li><li>{s}</li></ul>",
    "<h2>{t}</h2><p>{s}</p><blockquote>{s}</blockquote><table><tr><td>{t}</td><td>{t}</td></tr></table>",
    "<h1>{t}</h1><div>{s}</div><h2>{t}</h2><div><p>{s}</p><pre>{t}</pre></div><figure><figcaption>{t}</figcaption></figure>",
    "<p>{t}</p>",
    "<h1>{t}</h1>",
)
#: What stands before the article, in it or after it and is not part of it.
BEFORE = (
    "<nav><ul><li><a href='/a'>{t}</a></li><li><a href='/b'>{t}</a></li><li><a href='/c'>{t}</a></li></ul></nav>",
    "<header><h1>{t}</h1><p>{t}</p></header>",
    '<div class="menu navbar"><a href="/a">{t}</a> <a href="/b">{t}</a></div>',
    '<div class="header banner">{t}</div>',
    '<div class="cookie notice consent"><p>{s}</p><button>{t}</button></div>',
    '<div class="ad">{s}</div>',
    '<div class="breadcrumb"><a href="/a">{t}</a></div>',
)
INSIDE = (
    "",
    '<div class="ad advert" data-content="0">{s}</div>',
    '<aside data-content="0"><p>{s}</p></aside>',
    '<form data-content="0"><label>{t}</label><input><button>{t}</button></form>',
    '<div class="share social" data-content="0"><a href="/a">{t}</a></div>',
)
AFTER = (
    '<div class="comments" id="comments"><h2>{t}</h2><div class="comment"><p>{s}</p></div><div class="comment"><p>{s} {s}</p></div></div>',
    '<aside class="sidebar"><h3>{t}</h3><p>{s}</p></aside>',
    '<div class="sidebar widget"><ul><li><a href="/a">{t}</a></li><li>{t}</li></ul></div>',
    '<div class="related"><a href="/a">{t}</a><a href="/b">{t}</a></div>',
    '<form action="/s"><p>{s}</p><input><button>{t}</button></form>',
    '<section class="comments"><ol><li><p>{s}</p></li><li><p>{s}</p></li></ol></section>',
    '<div class="ads sponsored"><p>{s}</p></div>',
    '<div class="newsletter subscribe popup"><p>{s}</p></div>',
)
FOOTERS = ("<footer>{s}</footer>", "<footer><p>{t}</p><a href='/a'>{t}</a></footer>", '<div class="footer copyright" id="footer">{s}</div>')


def labelled_pages(n: int = 140) -> list[str]:
    """n different pages: the lists above are gone through in step, and their lengths do not match."""
    parts = zip(*(cycle(p) for p in (ARTICLES, BODIES[::-1] + BODIES[:1], BEFORE + BEFORE[:2], INSIDE, AFTER + AFTER[:3], FOOTERS, BEFORE[::-1] + BEFORE[2:6])), strict=False)
    pages = []
    for article, body, before, inside, after, footer, second in islice(parts, n):
        page = f"<html><head><title>{{t}}</title></head><body data-content='0'>{before}{second}{article.format(body + inside)}{after}{footer}</body></html>"
        pages.append(page.replace("{t}", SENTENCE[:22]).replace("{s}", SENTENCE))
    return pages
