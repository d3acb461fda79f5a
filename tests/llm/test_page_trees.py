"""Main text of pages whose article is not marked, or marked in unusual ways.

All pages here are made up for the tests.
"""

import time

import pytest

from brisa.llm.html_text import main_text

TEXT = [f"Sentence {i} of the article has a comma, and then some more words to read." for i in range(6)]
SIDE = "<nav><a href='/'>Home</a></nav><div class='sidebar'><p>Read this, it is new.</p></div>"
FOOT = "<div class='footer'><p>All rights reserved, of course.</p></div>"


def p(*texts: str) -> str:
    return "".join(f"<p>{t}</p>" for t in texts)


@pytest.mark.parametrize("name", ["widget Blog", "menu-recipes", "header", "share"])
def test_no_name_cuts_out_most_of_a_page(name):
    page = f"<body>{SIDE}<div class='{name}'><div>{p(*TEXT)}</div></div><div class='widget Popular'><p>Other, older posts.</p></div>{FOOT}</body>"
    assert main_text(page) == "\n".join(TEXT)


def test_text_in_rows_of_plain_divs():
    rows = "".join(f"<div class='row'><div>{a}</div><div>{b}</div></div>" for a, b in zip(TEXT[::2], TEXT[1::2]))
    assert main_text(f"<body>{SIDE}<div class='grid'>{rows}</div>{FOOT}</body>") == "\n".join(TEXT)


def test_headline_and_lead_outside_the_inner_article():
    page = f"<body>{SIDE}<main><h1>Headline</h1><p>{TEXT[0]}</p><article>{p(*TEXT[1:])}</article></main>{FOOT}</body>"
    assert main_text(page) == "\n".join(["Headline", *TEXT])


@pytest.mark.parametrize("tag", ["main", "div"])
def test_several_articles(tag):
    posts = f"<article>{p(*TEXT[:2])}</article><article>{p(*TEXT[2:])}</article>"
    comments = "<article class='comment'><p>First, and glad of it.</p></article>"
    assert main_text(f"<body>{SIDE}<{tag}>{posts}{comments}</{tag}>{FOOT}</body>") == "\n".join(TEXT)


def test_title_in_the_articles_own_header():
    page = f"<body><div class='site-header'>Our site</div><article><div class='article-header'><h1>Title</h1></div>{p(*TEXT)}</article></body>"
    assert main_text(page) == "\n".join(["Title", *TEXT])


def test_adverts_go_wherever_they_stand():
    page = f"<article><p>{TEXT[0]} <span class='ad'>Buy <b>now</b>!</span></p><div class='advert'>{p(*TEXT, *TEXT)}</div></article>"
    assert main_text(page) == TEXT[0]


def test_long_comments_stay_out():
    page = f"<body><div>{p(TEXT[0], TEXT[1])}</div><div id='comments'>{p(*TEXT, *TEXT)}</div></body>"
    assert main_text(page) == "\n".join(TEXT[:2])


@pytest.mark.parametrize("page", ["<div>" * 50_000, "<div></x>" * 50_000 + "<ul><li>" * 10_000,
                                  "<div class='menu'>" * 50_000, "<span>" * 50_000])
def test_deep_nesting_takes_seconds(page):
    start = time.monotonic()
    assert main_text(f"{page}<p>{TEXT[0]}</p>") == TEXT[0]
    assert time.monotonic() - start < 20
