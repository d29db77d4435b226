"""Tests that article extraction generalizes beyond its training pages. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbline.llm import queries
from ebbline.llm.html_dom import ParsedPages
from ebbline.llm.html_examples import generate_synthetic_pages
from ebbline.llm.html_extraction import default_extractor
from ebbline.sources.tables import create_literal_table
from tests.llm.corpus import get_physical_plan, make_prose

ONE, TWO, THREE, OTHER = (" ".join(make_prose(seed, 45).split()) for seed in range(4))
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
ARTICLE = f"Tides & times\n{ONE}\n{TWO}\n{THREE}"
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>Tides &amp; times</h1></header><p>{ONE}<aside>{OTHER}</aside><p>{TWO}
        <div class="ad-slot">{OTHER}</div><p>{THREE}<footer>Filed under sea</footer></article>
        <section id="comments"><article><p>{OTHER}</p></article><p>{OTHER}</p></section></main>
        <footer>{OTHER}</footer>""",
    "named": f"""<div id="cookieNotice"><p>{OTHER}</p><button>OK</button></div>
        <div class="page has-sidebar"><div class="menu"><ul>{LINKS}</ul></div><div class="post">
        <h1>Tides &#38; times</h1><div class="entry-content"><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>
        </div></div><div class="comment"><p>{OTHER}</p><p>{OTHER}</p><p>{OTHER}</p></div>
        <div class="sidebar"><p>{OTHER}</p></div></div>""",
    "bare": f"""<div><ul>{LINKS}</ul></div><div><h1>Tides &amp;\n times</h1><p>{ONE}</p><p>{TWO}</p>
        <p>{THREE}</p></div><div>All rights reserved. <a href="/terms">Terms</a></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>Tides &amp; times</h1><p>{ONE}<p>{TWO}
        <p>{THREE}<tr><td><a href="/contact">Contact</a></table>""",
    "unmarked extras": f"""<main><article><h1>Tides &amp; times</h1><p>{ONE}<p>{TWO}<p>{THREE}
        </article><div><article><h2><a href="/next">Next</a></h2><p>{OTHER}</article></div>
        <section><h2>2 comments</h2><p>{OTHER} {OTHER}<p>{OTHER} {OTHER}</section></main>""",
    "interrupted": f"""<ul>{LINKS}</ul><div class="story"><h2>Tides &amp; times</h2><p>{ONE}<p>{TWO}
        </div><div class="promo">{OTHER}</div><div class="story"><p>{THREE}</div>""",
    "in a form": f"""<form><nav><ul>{LINKS}</ul></nav><div id="content"><h1>Tides &amp; times</h1>
        <p>{ONE}</p><blockquote>{TWO}</blockquote><ul><li>{THREE}</ul></div></form>""",
}


def extract(spark, html_pages: list) -> list[str]:
    pages = create_literal_table(
        spark, enumerate(html_pages), {"page_id": "bigint", "html": "string"}
    )
    extracted = default_extractor(spark).extract(pages.withColumn("text", F.lit(1)))
    return [row.text for row in extracted.orderBy("page_id").collect()]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(spark, layout):
    assert extract(spark, [f"<html><body>{LAYOUTS[layout]}</body></html>"]) == [ARTICLE]


def test_block_precision_and_recall_on_unseen_synthetic_pages(spark):
    pages = generate_synthetic_pages(300, seed=1)
    actual = Counter("\n".join(extract(spark, [page for page, _ in pages])).split("\n"))
    expected = Counter("\n".join(text for _, text in pages).split("\n"))
    assert (actual & expected).total() > 0.98 * max(actual.total(), expected.total())


def test_page_texts_matches_article_element(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").collect()
    result = queries.page_texts(spark, medium_dir)
    expected = [
        (
            p.page_id,
            p.url,
            extract_article_text(p.html),
            len(extract_article_text(p.html)),
        )
        for p in pages
    ]
    assert sorted(result.collect()) == sorted(
        expected
    ) and "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav><ul>{LINKS}</ul></nav><div class=ad>{OTHER}</div><article></article>": "",
        "<article><p>a<b>b</b>c<br>d&nbsp;&lt;e&gt;<script>'</p>'</script><!-- f -->": "abc d <e>",
        f"<article></i></div><p>{ONE}<p hidden>no</p><![if x]><p>{TWO}<a hre": f"{ONE}\n{TWO}",
        "<div>" * 20_000 + f"<article><p>{ONE}": ONE,
        "<article>" + f"<p>{ONE}" * 5000: "\n".join([ONE] * 5000),
    }
    assert extract(spark, [*cases, *cases]) == [*cases.values()] * 2
    assert extract(spark, []) == []


def test_decode_selects_highest_scoring_rooted_subtree():
    pages = ParsedPages(["<div><p>a<p>b</div><div><div>c</div>d</div>"])
    num_nodes = len(pages.parent)
    masks = (np.arange(2**num_nodes)[:, None] >> np.arange(num_nodes) & 1).astype(bool)
    valid_masks = masks[(masks[:, 1:] <= masks[:, pages.parent[1:]]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(50, num_nodes)):
        assert (
            pages.decode(log_odds) == valid_masks[(valid_masks @ log_odds).argmax()]
        ).all()
