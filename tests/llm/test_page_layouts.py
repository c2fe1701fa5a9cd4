"""Main text is found whatever the names around it say. Pages are built from made-up sentences."""

from __future__ import annotations

import random

import pytest

from repotide.llm.main_text import extract, fit_model, main_texts

choose = random.Random(8)
WORDS = ["".join(choose.choices("aeioulnrst", k=choose.randint(2, 9))) for _ in range(500)]


def _text(words=60):
    return " ".join(choose.choices(WORDS, k=words)).capitalize() + "."


BODY = [_text() for _ in range(5)]
MENU = "".join(f'<li><a href="/{i}">{word}</a></li>' for i, word in enumerate(WORDS[:7]))
MAIN = "<article><h1>Title</h1>" + "".join(f"<p>{text}</p>" for text in BODY) + "</article>"
EXPECTED = "\n".join(["Title", *BODY])
PAGES = {
    "plain": f"<body><ul class='menu'>{MENU}</ul>{MAIN}</body>",
    "body-has-sidebar": f"<body class='has-sidebar'><ul class='menu'>{MENU}</ul>{MAIN}</body>",
    "body-no-sidebar": f"<body class='no-sidebar'>{MAIN}</body>",
    "body-header-fixed": f"<body class='header-fixed'><nav>{MENU}</nav>{MAIN}<footer>Footer words</footer></body>",
    "wrapper-no-comments": f"<body><div class='no-comments'>{MAIN}</div></body>",
    "wrapper-header-fixed": f"<body><div class='header-fixed'><nav>{MENU}</nav>{MAIN}</div></body>",
    "wrapper-with-sidebar": f"<body><div id='withSidebar'>{MAIN}<div class='sidebar'><p>{_text(15)}</p></div></div></body>",
    "upper-case": f"<body><DIV CLASS='SIDEBAR'><p>{_text(20)}</p></DIV>{MAIN}</body>",
    "menu-in-table": f"<body><table>{MENU.replace('li>', 'td>')}</table>{MAIN}</body>",
    "menu-without-names": f"<body><ul>{MENU}</ul>{MAIN}</body>",
    "comments": f"<body>{MAIN}<section class='comments'><p>{_text(30)}</p><p>{_text(30)}</p></section></body>",
}


@pytest.fixture(scope="module")
def model():
    return fit_model([_text(300) for _ in range(200)])


@pytest.mark.parametrize("name", PAGES)
def test_layouts(model, name):
    assert extract([f"<html>{PAGES[name]}</html>"], model) == [EXPECTED]


def test_line_breaks_separate_words(model):
    page = "<body><p>First line<br>second line<BR/>third</p></body>"
    assert extract([page], model) == ["First line second line third"]


def test_whole_table_with_clashing_columns_and_an_empty_one(spark, tmp_path):
    rows = [(i, name, page, "x", 0) for i, (name, page) in enumerate(PAGES.items())] + [(None, None, None, None, None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars long")
    found = main_texts(pages).collect()
    assert sorted(r["text"] for r in found) == ["", ""] + [EXPECTED] * len(PAGES)
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    pages.limit(0).write.parquet(f"{tmp_path}/pages")
    assert main_texts(spark.read.parquet(f"{tmp_path}/pages")).count() == 0
