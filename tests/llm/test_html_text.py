"""Tests for main-text extraction on pages outside the classifier's training set."""

import html
import re

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted, read_sample_table
from tests.support.session import get_sample_folder
from tiffin.llm import decision_tree, html_text, queries
from tiffin.llm.html_blocks import FEATURES, extract_text_blocks

SAMPLE_PARAGRAPH = "The river rose all night and by morning it stood a hand below the top of the stone wall."

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "<nav><a href='/'>Only a menu</a></nav>": "",
    "<form><div class=sidebar-layout><main><p>Kept</main><p>Dropped</div></form>": "Kept",
    "Bare text &amp; nothing else": "Bare text & nothing else",
    f"""<header><h1>Site</h1></header><div class="cookieBanner">{SAMPLE_PARAGRAPH}</div>
    <main><article><h1>Flood</h1><p>{SAMPLE_PARAGRAPH}<div class=advert>{SAMPLE_PARAGRAPH}</div><p>No.
    <p>Read <a href=x>this</a> too.<form><p>{SAMPLE_PARAGRAPH}</form><ul><li>One<li>Two</ul></article>
    <div id=comments><article><p>{SAMPLE_PARAGRAPH}</article></div></main><aside>{SAMPLE_PARAGRAPH}</aside>
    <footer>{SAMPLE_PARAGRAPH}</footer>""": f"Flood\n\n{SAMPLE_PARAGRAPH}\n\nNo.\n\nRead this too.\n\nOne\n\nTwo",
    f"""<div><a href=a>Home</a> | <a href=b>News</a></div><h1>Flood</h1><p>{SAMPLE_PARAGRAPH}<p>It held.
    <p>{SAMPLE_PARAGRAPH}<div><a href=c>Older stories</a></div><div>© 2020 Us</div>""": (
        f"Flood\n\n{SAMPLE_PARAGRAPH}\n\nIt held.\n\n{SAMPLE_PARAGRAPH}"
    ),
    "<article>"
    + "<div><b>" * 20_000
    + f"<p>{SAMPLE_PARAGRAPH}" * 15_000: "\n\n".join([SAMPLE_PARAGRAPH] * 15_000),
}


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> \n c<br>d<br> <br>e", ["ab c d", "e"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy 1 < 2",
            ["<p> &amp; éé © 1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>x'</script>a<!-- <p>b -->c<style>p{}</style>",
            ["ac"],
        ),
        (
            "<P hidden>a<P>b</span></div><div style='display: none'><p>c</div>d",
            ["b", "d"],
        ),
        ("<p title='a>b'>c<svg><text>d</text></svg><p>e<a href='", ["c", "e"]),
    ],
)
def test_extracts_text_blocks(page, expected):
    assert [block.text for block in extract_text_blocks(page)] == expected


def test_extracts_main_text_and_overwrites_existing_text_column(spark):
    tree = html_text.fit_block_tree(
        html_text.build_labelled_blocks(html_text.load_example_pages())
    )
    rows = [
        (n, page, "old")
        for n, page in enumerate([*EXPECTED_TEXT_BY_HTML, *EXPECTED_TEXT_BY_HTML])
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, html string, text string"
    ).coalesce(2)
    actual = collect_sorted(html_text.extract_main_text(pages_df, tree), "page_id")
    assert [row.text for row in actual] == [*EXPECTED_TEXT_BY_HTML.values()] * 2


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_text(page):
        blocks = re.split(
            "<(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_sorted(read_sample_table(spark, "pages", "sf0.1"), "page_id")
    expected = [extract_article_text(page.html) for page in pages]
    rows = collect_sorted(
        queries.page_texts(spark, get_sample_folder("sf0.1")), "page_id"
    )
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]


def test_leave_one_page_out_accuracy():
    pages = html_text.load_example_pages()
    correct = []
    for page in pages:
        tree = html_text.fit_block_tree(
            html_text.build_labelled_blocks(set(pages) - {page})
        )
        blocks = html_text.build_labelled_blocks([page])
        features = np.column_stack([blocks[name].to_numpy() for name in FEATURES])
        correct += list(
            decision_tree.predict(tree, features) == blocks["is_content"].to_numpy()
        )
    assert np.mean(correct) >= 0.9


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(1).integers(10, size=(400, 3)).astype(float)
    labels = (features[:, 0] > 3) & (features[:, 2] < 7)
    tree = decision_tree.fit_tree(features[:300], labels[:300], depth=2)
    assert (decision_tree.predict(tree, features[300:]) == labels[300:]).all()
