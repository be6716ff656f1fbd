"""Main texts of made-up pages with many kinds of surroundings."""

import time

import pytest

from strata.llm.html_text import main_text

ONE = "The first paragraph of the article is long enough to look like prose, and it ends with a full stop."
TWO = "A second paragraph follows, with a few more words about the same matter than anybody would need."
TEXT = f"<h1>A title</h1><p>{ONE}</p><p>{TWO}</p>"
WANT = f"A title\n\n{ONE}\n\n{TWO}"
MENU = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul>"

PAGES = {
    "wrapper with a sidebar": f'<div class="layout has-sidebar"><article>{TEXT}</article><aside>{MENU}</aside></div>',
    "content without a sidebar": f'<div class="content no-sidebar">{TEXT}</div><footer>Imprint</footer>',
    "article that can be shared": f'<header>{MENU}</header><div class="article share-enabled">{TEXT}</div>',
    "unknown name around the article": f'<div class="sidebar-left-page"><article>{TEXT}</article></div><nav>{MENU}</nav>',
    "comments": f'<main>{TEXT}<section class="comments"><article class="comment"><p>{TWO} I agree.</p></article></section></main>',
    "comments below": f'<article>{TEXT}</article><div id="comments"><article><p>{TWO} So do I.</p></article></div>',
    "related articles": f'<main><article>{TEXT}</article></main><div class="related"><article><a href=/c>{ONE}</a></article></div>',
    "plain divs": f'<div id="nav">{MENU}</div><div>{TEXT}</div><div class="site-footer">All rights reserved. {TWO}</div>',
    "notices and adverts": f'<div class="cookie-notice"><p>{ONE} Cookies.</p></div><article><h1>A title</h1><p>{ONE}</p><div class="ad-slot">{TWO} Buy.</div><p>{TWO}</p></article>',
    "forms and scripts": f'<article>{TEXT}<form><p>Subscribe to our letter, it is free of charge and very good.</p></form><script>if (a < b) {{ "<p>" }}</script></article>',
    "no end tags": f"<nav>{MENU}</nav><main><h1>A title</h1><p>{ONE}<p>{TWO}</main>",
}


@pytest.mark.parametrize("kind", PAGES)
def test_article_stays_and_surroundings_go(kind):
    assert main_text(f"<!doctype html><html><head><title>Title</title></head><body>{PAGES[kind]}</body></html>") == WANT


def test_very_long_pages_take_seconds():
    start = time.process_time()
    assert main_text("<main>" + f"<p>{ONE}</p>" * 40_000 + "</main>").count(ONE) == 40_000
    main_text("<div><b>Short</b></div>" * 20_000 + f"<nav>{MENU}</nav>" * 5_000)  # many weak blocks
    assert time.process_time() - start < 30
