"""Main text is whole and free of the page's other parts."""

from __future__ import annotations

import pytest

from adpulse.llm.main_text import extracted, main_text

LONG = "It was the end of the day and the old boat came back to the harbour with all of its crew."
OTHER = f"""<header>Site of the year</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">{LONG}</div>"""


def test_article_without_other_parts():
    page = f"""<!DOCTYPE html><title>T</title><script>var a = "</p><p>{LONG}";</script><body>{OTHER}<div class="ad">Buy</div>
      <article><header><h1>A &amp; B</h1></header><p>{LONG}<p>Yes.<br>No.</p><aside>{LONG}</aside><p>x &lt; <b>y</b>z&nbsp; 1</p>
      <form><label>Name</label></form></article><div id="comments"><article>{LONG}</article></div><footer>{LONG}</footer>"""
    assert main_text(page) == f"A & B\n\n{LONG}\n\nYes. No.\n\nx < yz 1"


def test_blocks_without_an_article_element():
    links = "<div><a href=a>The news of the day and more</a> <a href=b>All of the weather</a></div>"
    page = f"<body>{links}<div>Title</div><div>{LONG}</div><div>{LONG}</div><div>Short.</div>{links}<div>(c) 2020</div></body>"
    assert main_text(page) == f"Title\n\n{LONG}\n\n{LONG}\n\nShort."


def test_odd_pages(spark):
    odd = [None, "", "<", "<p", "<![if x]>", "<![odd[x]]>", "<!-- open", "<script>x", "</p></div>", "&#xfffffff;", "<div/>" * 3000,
           "<div>" * 3000 + "x", f"<article>{LONG * 3000}"]
    rows = spark.createDataFrame([(k, None, page, "x") for k, page in enumerate(odd)], "page_id long, url string, html string, text string")
    got = {row.page_id: row.text for row in extracted(rows).collect()}
    assert len(got) == len(odd) and got[0] == got[1] == "" and got[12] == LONG * 3000
    assert extracted(rows.limit(0)).count() == 0


RUSSIAN = "Старый корабль вернулся в гавань поздно вечером, и весь экипаж сошёл на берег, где его давно ждали родные и друзья. " * 3


@pytest.mark.parametrize(("page", "expected"), [
    (f'<div class="site has-sidebar"><nav>Home</nav><article><h1>Title</h1><p>{LONG}</article><div class="sidebar">{LONG}</div></div>', f"Title\n\n{LONG}"),
    (f'<div class="layout share-enabled"><h1>Title</h1><div>{LONG}</div><div class="share">{LONG}</div></div>', f"Title\n\n{LONG}"),
    (f'<div class="page comments-open"><p>{LONG}</p><p>{LONG}</p></div><div class="promo">{LONG}</div>', f"{LONG}\n\n{LONG}"),
    (f'<h1>Title</h1><p>{LONG}</p><div class="comments"><p>{LONG}<p>{LONG}<p>{LONG}</div>', f"Title\n\n{LONG}"),
    (f"<div><a href=/>Дом</a></div><div>{RUSSIAN}</div>", RUSSIAN.strip()),
    (f"<article><p>{LONG}</p><p><a href=x>{LONG}</a> So.</p><ul><li><a href=y>{LONG}</a></ul></article>", f"{LONG}\n\n{LONG} So."),
    (f'<article><p>{LONG}<p class="advert">{LONG}<p>{LONG}<ul><li class="share">{LONG}</ul></article>', f"{LONG}\n\n{LONG}"),
    (f'<div class="header">{LONG}</div><article><div class="entry-header">Title</div><p>{LONG}</p></article>', f"Title\n\n{LONG}"),
    (f"<title>{LONG}</title><p>{LONG}</p>", LONG),
])
def test_ordinary_layouts(page, expected):
    assert main_text(page) == expected
