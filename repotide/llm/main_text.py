"""Extract the main text of web pages with boosted trees over the pages' elements.

Each element is scored by the text below it, its links, its place among its siblings and the words in its attributes. The
choice is then made for the page as a whole: an element can only stay if all around it stay, so a subtree is kept when its
own score and the best choice below it add up to a gain.

The model is fitted on layouts filled with the texts of up to `SAMPLE_PAGES` pages, where it is known which parts are main
text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.boosted_trees import BoostedTrees
from repotide.llm.page_tree import SIDE_TOKENS, PageTree

SAMPLE_PAGES = 200
#: The layouts are filled with so many passages of each page, spread over its whole text, of so many words.
PASSAGES, PASSAGE_WORDS = 8, 300
LAYOUTS = 700
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_SIDE_TAGS = ("nav", "header", "footer", "aside", "form")
_MAIN_PARTS = ('<article>', '<main>', '<div class="content">', '<div class="post-body">', '<section id="story">', '<div>')


def _layout(texts: list[str], draw: random.Random) -> str:
    """A page of known make-up: parts beside the main text are marked with data-part.

    Now and then the whole page, or the main text, is in an element with a name that would suit a part beside it.
    """
    side_tokens = sorted(SIDE_TOKENS)

    def text() -> str:
        words = draw.choice(texts).split(" ")
        start = draw.randrange(len(words))
        return escape(" ".join(words[start:start + draw.choice((1, 5, 20, 80, 300))]))

    def plain_menu() -> str:
        links = [f'<a href="/">{text()}</a>' for _ in range(draw.randrange(3, 9))]
        kind, each = draw.choice((("ul", "<li>{}</li>"), ("table", "<tr><td>{}</td></tr>"), ("div", "{} | ")))
        return f'<{kind} data-part="side">{"".join(each.format(link) for link in links)}</{kind}>'

    def side() -> str:
        if draw.random() < 0.15:
            return plain_menu()
        token = draw.choice(side_tokens)
        tag, name = draw.choice(((draw.choice(_SIDE_TAGS), ""), ("div", token), ("section", f"{token}-box"), ("ul", token)))
        links = "".join(f'<li><a href="/">{text()}</a></li>' for _ in range(draw.randrange(1, 9)))
        inner = draw.choice((f"<ul>{links}</ul>", f"<p>{text()}</p>", text(), f"<div><p>{text()}<p>{text()}</div>"))
        return f'<{tag} class="{name}" data-part="side">{inner}</{tag}>'

    def main() -> str:
        kind = draw.choice(("p", "p", "p", "p", "h2", "blockquote", "pre", "li", "td"))
        inner = draw.choice((text(), text(), f'{text()} <a href="/">{text()}</a> {text()}', f"<b>{text()}</b>"))
        around = {"li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>"}.get(kind, "{}")
        return around.format(f"<{kind}>{inner}</{kind}>")

    start = draw.choice(_MAIN_PARTS)
    body = [f"<h1>{text()}</h1>", *(main() for _ in range(draw.choice((1, 2, 5, 12))))]
    if draw.random() < 0.3:
        body.insert(draw.randrange(len(body)), side())
    before, after = ("".join(side() for _ in range(draw.randrange(4))) for _ in range(2))
    main_text = f"{start}{''.join(body)}</{re.match('<([a-z]+)', start)[1]}>"
    if draw.random() < 0.15:
        main_text = f'<div class="{draw.choice(side_tokens)}-layout">{main_text}</div>'
    page = f"{before}{main_text}{after}"
    if draw.random() < 0.25:
        page = f'<div class="{draw.choice(side_tokens)}-page">{page}</div>'
    return f"<html><body>{page}</body></html>"


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages from the whole text of each page."""
    for batch in batches:
        rows, found = [], []
        for row, page in enumerate(batch.column(1).to_pylist()):
            words = _SPACE.sub(" ", " ".join(piece[2] for piece in PageTree(page or "").pieces)).split()
            step = max(len(words) // PASSAGES, PASSAGE_WORDS)
            passages = [" ".join(words[i:i + PASSAGE_WORDS]) for i in range(0, len(words), step)]
            rows += [row] * len(passages)
            found += passages
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.string())],
                                         ["page_id", "passage"])


def fit_model(passages: list[str]) -> BoostedTrees:
    """A model of which elements hold main text, from layouts filled with passages of some pages."""
    draw, rows, labels = random.Random(1), [], []
    for _ in range(LAYOUTS):
        tree = PageTree(_layout(passages or ["text"], draw))
        beside = []
        for up, mark in zip(tree.parent, tree.marks, strict=True):
            beside.append(mark == "side" or (up >= 0 and beside[up]))
        rows += tree.features()[1:]
        labels += [not b for b in beside[1:]]
    return BoostedTrees(np.array(rows, float), np.array(labels, float))


def _kept(tree: PageTree, scores: list[float]) -> list[bool]:
    """The choice of elements with the greatest sum of log-odds in which every kept element's surroundings are kept."""
    gain = list(scores)
    for n in range(len(gain) - 1, 0, -1):
        if gain[n] > 0:
            gain[tree.parent[n]] += gain[n]
    kept = [True]
    for n in range(1, len(gain)):
        kept.append(kept[tree.parent[n]] and (gain[n] >= 0 or tree.tags[n] in ("html", "body")))
    return kept


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page, one line per block."""
    trees = [PageTree(page or "") for page in pages]
    features = [tree.features() for tree in trees]
    scores = model.log_odds(np.array([row for rows in features for row in rows], float)).tolist() if trees else []
    texts, first = [], 0
    for tree, rows in zip(trees, features, strict=True):
        kept = _kept(tree, scores[first:first + len(rows)])
        first += len(rows)
        blocks: dict[int, list[str]] = {}
        for element, block, piece in tree.pieces:
            if kept[element]:
                blocks.setdefault(block, []).append(piece)
        lines = (_SPACE.sub(" ", "".join(pieces)).strip(" ") for pieces in blocks.values())
        texts.append("\n".join(line for line in lines if line))
    return texts


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Takes `page_id`, `url` and `html`; other columns are ignored. Returns per input row: page_id, url, text and n_chars (code
    points). Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out.
    Character references are decoded; white space within a block becomes one space. A page that is null, empty or without main
    text has an empty text.
    """
    order = F.xxhash64("page_id"), F.col("page_id")
    chosen = pages.select("page_id").distinct().orderBy(*order).limit(SAMPLE_PAGES)  # ids first: every task sends its own
    id_type = pages.schema["page_id"].dataType.simpleString()
    sample = (pages.join(F.broadcast(chosen), "page_id", "left_semi").select("page_id", "html")
              .mapInArrow(_passages, f"page_id {id_type}, passage string").distinct().orderBy(*order, "passage")
              .limit(SAMPLE_PAGES * (PASSAGES + 1)).collect())
    model = pages.sparkSession.sparkContext.broadcast(fit_model([row["passage"] for row in sample]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = extract(batch.column(2).to_pylist(), model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {id_type}, url string, text string, n_chars long")
