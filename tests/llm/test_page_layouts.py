"""Main text of pages whose layout could mislead, all made up for the test."""

import time

import pytest

from starmart.llm.html import main_text

TEXT = " ".join(["some words, and more of them."] * 12)


@pytest.mark.parametrize("page, expected", [
    (f"<div class='no-sidebar'><nav>Menu</nav><h1>Title</h1><p>{TEXT}<p>{TEXT}</div>", f"Title {TEXT} {TEXT}"),
    (f"<div class='layout-sidebar-right'><article><h1>Title</h1><p>{TEXT}</article><div class=sidebar>side, bar</div></div>", f"Title {TEXT}"),
    (f"<article><h1>Title</h1><a name=top><p>{TEXT}<p>{TEXT}</article>", f"Title {TEXT} {TEXT}"),
    (f"<article><h1>Title</h1><p>{TEXT}</article><article class=reply><p>Nice, very, nice</p></article>", f"Title {TEXT}"),
    (f"<article><h1>Title</h1><p>{TEXT}</article><div class=related><article>{TEXT} {TEXT} {TEXT}</article></div>", f"Title {TEXT}"),
    (f"<div><button>Go<p>{TEXT}<p>{TEXT}</div>", f"Go {TEXT} {TEXT}"),
], ids=["named wrapper", "article in wrapper", "open anchor", "replies", "related articles", "open button"])
def test_article_stays_and_surroundings_go(page, expected):
    assert main_text(page) == expected


def test_deep_nesting_takes_seconds():
    start = time.process_time()
    assert main_text("<div>" * 100_000 + f"<p>{TEXT}") == TEXT
    assert time.process_time() - start < 20
