"""Tests for main-text extraction on pages with known article text. The pages built here are synthetic."""

import html
import random
import re
import time
from collections import Counter
from dataclasses import astuple
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import queries
from rentlens.llm.extraction import (
    Extractor,
    find_max_subarray,
    fit_extractor,
    build_weak_labels,
)
from rentlens.llm.html_blocks import parse_blocks
from rentlens.operators.lookups import create_local_table
from rentlens.sources.tables import (
    read_input_table,
    read_json_document,
    write_json_document,
)
from tests.llm.corpus import to_sorted_tuples, generate_text, with_conflicting_columns

# Opening tags of the header, menu, notice, article, sidebar, comment section and footer in three site layouts.
LAYOUTS = {
    "semantic": (
        "header",
        "nav",
        "div role=dialog",
        "article",
        "aside",
        "section id=comments",
        "footer",
    ),
    "named": [
        f"div class='{x}'"
        for x in "siteHeader menu cookie-bar post-body sidebar comment-list footer".split()
    ],
    "bare": ["div"] * 7,
}


def generate_html_page(seed: int, layout: str) -> tuple[str, str]:
    rng = random.Random(seed)

    def generate_sentence(min_words: int, max_words: int) -> str:
        return (
            generate_text(rng.getrandbits(32), rng.randint(min_words, max_words)) + "."
        )

    links = (
        "<ul>"
        + "".join(f"<li><a href='/{i}'>{generate_text(i, 2)}</a>" for i in range(6))
        + "</ul>"
    )
    lines = [
        generate_sentence(3, 8)[:-1],
        *(generate_sentence(3, 90) for _ in range(rng.randint(3, 8))),
    ]
    advert = (
        ""
        if layout == "bare"
        else f"<div class=ad><a href=x><img src=y></a><p>{generate_sentence(5, 30)}</div>"
    )
    article = (
        f"<h1>{lines[0]}</h1>"
        + "".join(f"<p>{line}</p>" for line in lines[1:-1])
        + f"{advert}<p>{lines[-1]}"
    )
    comments = "".join(
        f"<div><div><a href=u>user</a> wrote</div><p>{generate_sentence(5, 50)}</p></div>"
        for _ in range(3)
    )
    parts = [generate_sentence(2, 6), links, f"<p>{generate_sentence(15, 30)}", article]
    parts += [links + generate_sentence(9, 20), comments, generate_sentence(4, 12)]
    body = "\n".join(
        f"<{tag}>{part}</{tag.split()[0]}>"
        for tag, part in zip(LAYOUTS[layout], parts, strict=True)
    )
    return (
        f"<!DOCTYPE html><html><head><title>{lines[0]}</title></head><body>{body}</body></html>",
        "\n".join(lines),
    )


def compute_word_f1(extractor, pages: list[tuple[str, str]]) -> float:
    word_counts = [
        (Counter(extractor.main_text(page).split()), Counter(text.split()))
        for page, text in pages
    ]
    return (
        2
        * sum((predicted & expected).total() for predicted, expected in word_counts)
        / sum((a + b).total() for a, b in word_counts)
    )


def _create_labelled_pages_df(spark, pages):
    return create_local_table(spark, pages, "html string, text string")


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(
        build_weak_labels(
            _create_labelled_pages_df(
                spark, [generate_html_page(seed, "semantic") for seed in range(200)]
            )
        )
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    regions = [(0, 0), *combinations(range(len(scores) + 1), 2)]
    start, stop = max(
        regions, key=lambda region: (sum(scores[slice(*region)]), -region[1], region[0])
    )
    assert find_max_subarray(scores) == slice(start, stop)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d</p>e<br>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;&bogus; &#0000000065;",
            ["<p> &amp; ééé &bogus; A"],
        ),
        (
            '<script>x="</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no -->yes<!-->!',
            ["yes!"],
        ),
        ("<a title='a > b' href=it's>1 < 2</a> <3", ["1 < 2 <3"]),
        (
            "<p>seen <span hidden>unseen</span><button>Buy</button>too<p class='cut",
            ["seen too"],
        ),
        ("kept<script>never closed", ["kept"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_parse_blocks_handles_markup_edge_cases(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<div>a", "<b>a", "</i>a", "<a href='", "<!--", "<", "<p><b>a<br>", "<li><ul>a"],
)
def test_extraction_takes_linear_time_on_adversarial_pages(extractor, piece):
    start_time = time.process_time()
    extractor.main_text(piece * 50_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "piece", ["<div class='ad post'><h1>a</h1>b", "<div><h2>2 comments</h2>a"]
)
def test_cue_correction_takes_linear_time_on_adversarial_pages(extractor, piece):
    start_time = time.process_time()
    extractor.main_text(piece * 15_000)
    assert time.process_time() - start_time < 10


def test_word_scores_are_positive_and_tag_scores_negative(extractor):
    assert (extractor.word_scores > 0).all() and (extractor.tag_scores < 0).all()


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_held_out_pages_with_cues_are_extracted_exactly(extractor, layout):
    pages = [generate_html_page(seed, layout) for seed in range(1000, 1100)]
    assert [extractor.main_text(page) for page, _ in pages] == [
        text for _, text in pages
    ]


def test_weak_supervision_generalizes_to_pages_without_cues(spark, extractor):
    held_out = [generate_html_page(seed, "bare") for seed in range(1000, 1100)]
    assert compute_word_f1(extractor, held_out) > max(
        0.99,
        compute_word_f1(fit_extractor(_create_labelled_pages_df(spark, [])), held_out)
        - 1e-9,
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h2>More</h2><p>{other}</article><article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</article>",
        "<div><h1>{0}</h1><div><p>{1}<p>{2}</div><div><p>{3}<p>{4}</div></div><div>{links}<p>{other}</div>",
        "<div><h1>{0}</h1><div><p>{1}</div><div><p>{2}</div><div><p>{3}</div><div><p>{4}</div></div>{links}{other}",
        "<table><tr><td>{links}<td><b>{0}</b><br>{1}<br><br>{2}<br>{3}<br>{4}<td>{links}{other}</table>",
        "<form>{links}<main><h1>{0}</h1><p>{1}<p>{2}<form>{other}</form><p>{3}<p>{4}</main></form>",
        "<header><h1>Site</h1></header><h1>{0}</h1><article><p>{1}<p>{2}<ul><li>{3}<li>{4}</ul></article><p>{other}",
    ],
    ids=[
        "teasers",
        "sections",
        "wrapped paragraphs",
        "table",
        "in a form",
        "headline outside",
    ],
)
def test_generalizes_to_unseen_layouts(extractor, layout):
    lines = [
        generate_text(1, 5),
        *(f"{generate_text(seed, 30)}." for seed in range(2, 6)),
    ]
    links = "".join(
        f"<div><a href=x>{generate_text(seed, 2)}</a></div>" for seed in range(5)
    )
    assert extractor.main_text(
        links + layout.format(*lines, links=links, other=generate_text(9, 25))
    ) == "\n".join(lines)


_ARTICLE_LINES = [
    generate_text(1, 5),
    *(f"{generate_text(seed, 30)}." for seed in range(2, 5)),
]
_HTML_FRAGMENTS = {
    "article": "<h1>{}</h1><p>{}<p>{}<p>{}</p>".format(*_ARTICLE_LINES),
    "other": f"<p>{generate_text(9, 40)}.</p>",
    "links": "".join(
        f"<div><a href=x>{generate_text(seed, 2)}</a></div>" for seed in range(5)
    ),
}


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content-sidebar-wrap><article>{article}</article><div class=sidebar>{other}</div></div>",
        "<main><article class='post comments-open'>{article}<div class=share>{other}</div></article></main>",
        "<div class=right-sidebar><div class=entry>{article}</div><div id=comments>{other}{other}{other}</div></div>",
        "<article>{article}<h2>3 Comments</h2>{other}<div><h3>Leave a reply</h3>{other}</div>{other}</article>",
        "<main>{article}<section><h2>Kommentare</h2><div><h4>reader</h4>{other}</div></section></main>",
        "<div>{article}</div><div><h3>Comments (30)</h3>" + "{other}" * 30 + "</div>",
        "<article><h1>{0}</h1><p>{1}<div>- Advertisement -</div><p>{2}<p>{3}</article>",
    ],
    ids=[
        "wrapper",
        "state",
        "layout class",
        "comments within",
        "comment section",
        "many comments",
        "advert label",
    ],
)
def test_handles_misleading_or_missing_markup_cues(extractor, layout):
    assert extractor.main_text(
        _HTML_FRAGMENTS["links"] + layout.format(*_ARTICLE_LINES, **_HTML_FRAGMENTS)
    ) == "\n".join(_ARTICLE_LINES)


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{article}<h2>Comments</h2>{other}<h2>Strings</h2>{other}</article>",
        "<article><h1>Title</h1><h4>3 comments</h4>{other}</article>",
        "<article><h1>Comments</h1>{other}<h2>Advertisement</h2>{other}</article>",
    ],
    ids=["chapter", "byline", "subject"],
)
def test_keeps_full_article_containing_boilerplate_keywords(extractor, layout):
    page = layout.format(**_HTML_FRAGMENTS)
    assert extractor.main_text(page) == "\n".join(
        block.text for block in parse_blocks(page)
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=modal><div class=modal-content><h1>Your privacy</h1>{other}</div></div>",
        "<div class=masthead><div class=content><h1>Site</h1><p>All the news.</div></div>",
        "<main><section id=comments><h1>Comments</h1>{other}{other}</section></main>",
        "<aside><article>{article}</article></aside>",
    ],
    ids=["notice", "site name", "comments", "teaser"],
)
def test_boilerplate_with_headline_is_not_extracted(extractor, layout):
    assert (
        extractor.main_text(_HTML_FRAGMENTS["links"] + layout.format(**_HTML_FRAGMENTS))
        == ""
    )


def test_prefers_cjk_article_over_short_notice(extractor):
    lines = ["天地玄黄宇宙洪荒", *["日月盈昃辰宿列张，寒来暑往秋收冬藏。" * 4] * 3]
    page = "{links}<div><h1>{}</h1><p>{}<p>{}<p>{}</div>{links}<div>{other}<p>2031</div>".format(
        *lines, **_HTML_FRAGMENTS
    )
    assert extractor.main_text(page) == "\n".join(lines)


def test_save_and_load_round_trips_and_rejects_feature_mismatch(
    spark, extractor, tmp_path
):
    extractor.save(spark, path := str(tmp_path))
    np.testing.assert_array_equal(
        astuple(Extractor.load(spark, path)), astuple(extractor)
    )
    write_json_document(spark, path, read_json_document(spark, path) | {"features": []})
    with pytest.raises(ValueError, match="fit them again"):
        Extractor.load(spark, path)


def test_explicit_labels_override_prior(spark):
    def generate_directory_page(seed: int) -> tuple[str, str]:
        lines = [
            generate_text(seed, 30),
            *(generate_text(seed + i, 3) for i in range(1, 9)),
        ]
        return f"<p>{lines[0]}</p>" + "".join(
            f"<li><a href=x>{line}</a></li>" for line in lines[1:]
        ), "\n".join(lines)

    page, text = generate_directory_page(999)
    assert (
        fit_extractor(_create_labelled_pages_df(spark, [])).main_text(page)
        == text.split("\n")[0]
    )
    assert (
        fit_extractor(
            _create_labelled_pages_df(
                spark, [*map(generate_directory_page, range(20)), (None, "a"), ("", "")]
            )
        ).main_text(page)
        == text
    )


def test_weak_label_sample_is_bounded_and_deduplicated(spark):
    pages = [
        generate_html_page(seed, layout)
        for seed in [*range(9), *[0] * 20]
        for layout in ("semantic", "bare")
    ]
    assert build_weak_labels(_create_labelled_pages_df(spark, pages), 4).count() == 4
    assert to_sorted_tuples(
        build_weak_labels(_create_labelled_pages_df(spark, pages))
    ) == to_sorted_tuples(set(pages[::2]))


def test_main_texts_query_extracts_expected_articles(spark, large_tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(x.replace("<b>", "")).split()) for x in blocks),
            )
        )

    pages = read_input_table(spark, large_tables, "pages").collect()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert to_sorted_tuples(
        queries.main_texts(spark, large_tables)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("count", [0, 7])
def test_main_texts_query_handles_edge_cases_and_empty_input(spark, tmp_path, count):
    long_text = generate_text(1, 300_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<nav>Home</nav>", ""),
        (None, "just text 😀", "just text 😀"),
    ]
    cases += [
        (5, f"<main><p>{long_text}", long_text),
        *[(6, "<article>twice</article>", "twice")] * 2,
    ]
    rows = [(page_id, None, page) for page_id, page, _ in cases[:count]]
    pages = create_local_table(spark, rows, "page_id long, url string, html string")
    with_conflicting_columns(pages, "text", "n_chars", "ticket").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [(page_id, None, text, len(text)) for page_id, _, text in cases[:count]]
    assert to_sorted_tuples(
        queries.main_texts(spark, str(tmp_path))
    ) == to_sorted_tuples(expected)
