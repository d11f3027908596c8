"""Tests for HTML main-text extraction. All inline pages are synthetic."""

import html
import re

import pytest

from shelfwatch.llm.html_blocks import extract_blocks
from shelfwatch.llm.html_extraction import extract_main_text, train_block_tree
from shelfwatch.llm.html_layouts import generate_labelled_pages
from shelfwatch.llm.tables import read_table
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

TITLE = generate_text("title", 7)
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
THIRD = generate_text(3, 90)
BODY_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>Yes.</p><p>{THIRD}</p>"
ARTICLE_TEXT = "\n\n".join((TITLE, FIRST, "Part two", SECOND, "Yes.", THIRD))
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About us")
)
COMMENT_HTML = f"<p>{generate_text('chatter', 40)}</p>"
LAYOUTS = [
    f"""<header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{BODY_HTML}
    <footer>Filed under things</footer></article><section id="comments"><article>{COMMENT_HTML * 9}
    </article></section></main><aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>""",
    f"""<div id="cookieBanner">{COMMENT_HTML}</div><div class="top-menu"><ul>{NAV_LINKS_HTML}</ul></div>
    <div class="wrap has-sidebar"><div class="entry-content">{BODY_HTML}<div class="ad-slot">{COMMENT_HTML}
    </div><form>{COMMENT_HTML}<button>Send</button></form></div><div class="sidebar">{COMMENT_HTML}</div>""",
    f"""<form id="everything"><table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{BODY_HTML}</table>
    <div>Copyright 2020 <a href="/terms">Terms of use</a></div></form>""",
    f"""<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="x2">{BODY_HTML}</div>
    <div class="x3"><h3>About</h3>{COMMENT_HTML}<ul>{NAV_LINKS_HTML}</ul></div><div>All rights reserved</div>""",
]
HEADING = f"<h1>{TITLE}</h1>"
PARAGRAPHS = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
STORY_HTML = HEADING + PARAGRAPHS
ADVERSARIAL_LAYOUTS = {
    "comments under a heading": f"<div>{STORY_HTML}<h3>2 Comments</h3><div>{COMMENT_HTML * 2}</div></div>",
    "comments that outweigh it": f"<div>{STORY_HTML}</div><div><h3>Comments</h3>{COMMENT_HTML * 20}</div>",
    "comments inside it": f'<article>{STORY_HTML}<ol class="commentlist"><li>{COMMENT_HTML}</ol></article>',
    "topics as class names": f"""<article class="post tag-social category-search">{STORY_HTML}</article>
        <div id="comments">{COMMENT_HTML * 12}</div>""",
    "negated class name": f'{HEADING}<div class="text no-ads">{PARAGRAPHS}</div>',
    "advert within a line": f"""<article>{HEADING}<p>{FIRST}<span class="ad">Buy now</span>
        <p>{SECOND}</p><ins class="adsbygoogle">{COMMENT_HTML}</ins><p>{THIRD}</article>""",
    "wrapped paragraphs": f"""<div>{HEADING}<div><p>{FIRST}</div><div><p>{SECOND}</div>
        <div><p>{THIRD}</div></div><div>All rights reserved</div>""",
    "site name as a title": f"<header><h1>Site</h1></header><dialog>{COMMENT_HTML}</dialog><div>{STORY_HTML}",
    "title in a sidebar": f"<article>{STORY_HTML}</article><aside><h1>About me</h1>{COMMENT_HTML}</aside>",
    "linked title": f'<article><h1><a href="/">{TITLE}</a></h1>{PARAGRAPHS}</article>',
    "title above a byline": f"<header>{HEADING}<div>By us</div></header><div>{PARAGRAPHS}</div>",
    "teaser of the same class": f"""<article class="card">{STORY_HTML}</article>
        <article class="card"><h2><a href="/">Next</a></h2>{COMMENT_HTML}</article>""",
    "decoration": f'<article>{STORY_HTML}<div aria-hidden="true">{COMMENT_HTML}</div></article>',
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def extract_texts(spark, tree, pages):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    )
    return [
        text
        for _, text in to_sorted_tuples(
            extract_main_text(pages_df, tree), "page_id", "text"
        )
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, tree, large_tables):
    expected = []
    for page_id, page in sorted(
        read_table_rows(large_tables, "pages", "page_id", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    result_df = extract_main_text(read_table(spark, large_tables, "pages"), tree)
    mismatches = set(to_sorted_tuples(result_df, "page_id", "text", "n_chars")) ^ set(
        expected
    )
    assert sorted({page_id for page_id, *_ in mismatches}) == []


def test_extracts_same_article_across_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_extracts_exact_article_text_from_adversarial_layouts(spark, tree):
    text_by_layout = dict(
        zip(
            ADVERSARIAL_LAYOUTS,
            extract_texts(spark, tree, ADVERSARIAL_LAYOUTS.values()),
        )
    )
    expected = "\n\n".join((TITLE, FIRST, SECOND, THIRD))
    assert [name for name, text in text_by_layout.items() if text != expected] == []


def test_keeps_short_articles_and_paragraphs_with_long_links(spark, tree):
    short_page = (
        f"<article><h1>Closed</h1><p>Back soon</p></article><div>{COMMENT_HTML}</div>"
    )
    long_link_page = (
        f'<article>{HEADING}<p><a href="/">{FIRST}</a> {FIRST}<p>{THIRD}</article>'
    )
    expected = ["Closed\n\nBack soon", f"{TITLE}\n\n{FIRST} {FIRST}\n\n{THIRD}"]
    assert extract_texts(spark, tree, [short_page, long_link_page]) == expected


def test_precision_and_recall_on_held_out_layouts(spark, tree):
    num_extracted = num_expected = true_positives = 0
    for row in extract_main_text(
        generate_labelled_pages(spark, seed=1), tree
    ).collect():
        extracted = set(row.text.split())
        expected = set(row.main_text.split())
        num_extracted = num_extracted + len(extracted)
        num_expected = num_expected + len(expected)
        true_positives = true_positives + len(extracted & expected)
    assert (
        true_positives / num_extracted > 0.95 and true_positives / num_expected > 0.97
    )


def test_tree_learns_from_previous_block_link_density(spark):
    link_template = '<p><a href="/">{}</a></p>'
    text_template = "<p>{}</p>"

    def make_labelled_page(seed):
        """Return ``(html, main_text)`` where content is identifiable only by a preceding link."""
        texts = [generate_text(f"{seed}/{i}", 8) for i in range(12)]
        link_indices = range(seed % 3, 11, 3 + seed % 2)
        markup = (
            (link_template if i in link_indices else text_template).format(text)
            for i, text in enumerate(texts)
        )
        return "".join(markup), "\n\n".join(texts[i + 1] for i in link_indices)

    training_rows = [*map(make_labelled_page, range(12)), ("<p>unlabelled</p>", None)]
    trained_tree = train_block_tree(
        spark.createDataFrame(training_rows, "html string, main_text string")
    )
    assert trained_tree.feature == "previous_link_density"
    assert extract_texts(spark, trained_tree, [make_labelled_page(100)[0]]) == [
        make_labelled_page(100)[1]
    ]


def test_extracts_text_from_edge_case_pages(spark, tree):
    long_text = generate_text("long", 60_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "<"),
        (3, "<script>if (a<b) {"),
        (4, f"<article><p>{long_text}"),
    ]
    rows += [
        (5, "<div>" * 20_000 + FIRST),
        (6, f"<p>🙂 {FIRST}"),
        (6, f"<p>🙂 {FIRST}"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "blocks", "text"
    )
    result_df = extract_main_text(pages_df, tree)
    expected_texts = ["", "", "", "", long_text, FIRST, f"🙂 {FIRST}", f"🙂 {FIRST}"]
    assert [
        row[1:] for row in to_sorted_tuples(result_df, "page_id", "text", "n_chars")
    ] == [(text, len(text)) for text in expected_texts]
    assert_columns_preserved(result_df, "blocks")


def test_tree_keeps_all_blocks_without_training_data(spark):
    untrained_tree = train_block_tree(
        spark.createDataFrame([], "html string, main_text string")
    )
    assert extract_texts(spark, untrained_tree, ["<nav>a</nav>b"]) == ["a\n\nb"]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F642; &amp;amp;&nbsp;c",
            ["a&b <i> é🙂 &amp; c"],
        ),
        ("<p> in<b>line</b>\n\t<i>and</i>  so <p>next", ["inline and so", "next"]),
        ("a<br>b<br/> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p hidden>h<p style="display: none">h</p><noscript><p>h</p></noscript>a',
            ["a"],
        ),
        ("<p>a<noscript><p>h</p></noscript>b</p>", ["ab"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></b>e", ["a", "b", "c", "d", "e"]),
        ("<![if gte mso 9]>a<![endif]><![strange[x]]> b", ["a b"]),
        ('<p>cut off <a href="/somewh', ["cut off"]),
        ("<p>cut off <!-- in a comm", ["cut off"]),
        ("<p>1 < 2 and R&D", ["1 < 2 and R&D"]),
        (f"<p>&#{'9' * 5000};", ["�"]),
    ],
)
def test_parses_markup_into_blocks(markup, blocks):
    assert [block.text for block in extract_blocks(markup)] == blocks
