"""Tests for main-text extraction on hand-written pages that are not in the training set. All content is synthetic."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from pressgauge.llm.extraction.dom import Forest
from pressgauge.llm.extraction.features import node_features
from pressgauge.llm.extraction.layouts import generate_labelled_pages
from pressgauge.llm.extraction.main_text import (
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    generate_training_pages,
)
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import collect_dicts, make_text, table, sort_rows
from tests.llm.made_up_sites import SITES

BLOCKS = [make_text(2 + seed % 90, seed) for seed in range(300)]
ARTICLE_BLOCKS = ["A made-up title", make_text(60, 901), "Short.", make_text(35, 902)]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p>".format(*ARTICLE_BLOCKS)
LINKS_HTML = "<ul>" + "<li><a href='/x'>Some page</a></li>" * 5 + "</ul>"
COMMENTS_HTML = f"<div><b>reader</b><p>{make_text(150, 903)}</p></div>" * 4
ASIDE_HTML = f"<p>{make_text(30, 904)}</p>"
PAGES = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{ASIDE_HTML}</aside><footer>{ASIDE_HTML}</footer>",
    "named": f"<div class='cookie-bar'>{ASIDE_HTML}</div><div id=menu>{LINKS_HTML}</div><div class='post-body'>{ARTICLE_HTML}</div>"
    f"<div id='comments'>{COMMENTS_HTML}</div><div class='siteFooter'>{ASIDE_HTML}</div>",
    "unnamed": f"<div class=a>{LINKS_HTML}</div><div><div class=b>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div><div>© Site</div>",
    "nested": f"<div class='has-sidebar'><article>{ARTICLE_HTML}<div class=ad>{ASIDE_HTML}</div><div>{LINKS_HTML}</div>"
    f"<form>{ASIDE_HTML}</form><section class=comments>{COMMENTS_HTML}</section></article></div>",
    "unnamed comments": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>Replies</h3>{COMMENTS_HTML}</div></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>© Site</table>",
    "bare": ARTICLE_HTML,
    "lesser title": "<header><h1>Site</h1></header><div class='has-sidebar'><article><h2>{}</h2><p>{}<p>{}<p>{}"
    "</article><aside>{}</aside></div>".format(*ARTICLE_BLOCKS, LINKS_HTML),
    "in a form": f"<form id=page><div class=menu>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>© Site</div></form>",
    "review": "<article><h1>{}</h1><div class='review-body'><p>{}<p>{}<p>{}</div></article>".format(
        *ARTICLE_BLOCKS
    ),
    "paywall": "<article><h1>{}</h1><p>{}</p><div class='paywall'><p>{}<p>{}</div></article>".format(
        *ARTICLE_BLOCKS
    ),
    "linked title": "<nav>{}</nav><article><h1><a href='/x'>{}</a></h1><p>{}<p>{}<p>{}</article>".format(
        LINKS_HTML, *ARTICLE_BLOCKS
    ),
    "linked title in a post": "<div class=post><h1><a href='/x'>{}</a></h1><p>{}<p>{}<p>{}</div>".format(
        *ARTICLE_BLOCKS
    ),
    "section": "<article><h1>{}</h1><div>{}</div><section><h3>{}</h3><div>{}</div></section></article>".format(
        *ARTICLE_BLOCKS
    ),
    "inline adverts": "<article><h1>{}</h1><p>{} <span class=ad>Buy made-up shoes</span></p><p>{}</p>"
    "<ins class=advert>Cheap made-up flights today</ins><p>{}</article>".format(
        *ARTICLE_BLOCKS
    ),
    "custom element": f"<article>{ARTICLE_HTML}<cookie-banner>This made-up site uses cookies.</cookie-banner></article>",
    "title apart": "<main><div class=hero><h1>{}</h1></div><div class=x><div><p>{}</div><blockquote>{}</blockquote>"
    "<div><p>{}</div></div></main>".format(*ARTICLE_BLOCKS),
    "styled words": "<article><h1><span class=big>A</span> made-<i class=x>up</i> title</h1>"
    "<p><span class=lead>{}</span><p><span class=cap>S</span>hort.<p>{}</article>".format(
        ARTICLE_BLOCKS[1], ARTICLE_BLOCKS[3]
    ),
}


@pytest.fixture(scope="module")
def model():
    return fit_extractor(generate_labelled_pages(BLOCKS, 1500, seed=0))


def make_pages_df(spark, rows):
    return table(
        spark,
        rows,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        text=pa.string(),
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n &amp;&nbsp;&#x41;&lt;p&gt;<p>d<br>e</p>",
            ["a bc & A<p>", "d", "e"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style>x<!-- <p>y -->z",
            ["xz"],
        ),
        (
            "<DIV title='a > b'>1 < 2<ul><li>x<li>y</ul>tail</div></div></span>",
            ["1 < 2", "x", "y", "tail"],
        ),
        (
            "<p>a<button>b</button><span hidden>c</span><svg/>d</p><div style='display: none'><p>e</div>f",
            ["ad", "f"],
        ),
        ("<p>open <a href='x", ["open"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
        (
            "a<b id=x>b</b> <i id=y> </i><x-y>c<p>d</p></x-y>e<span id=z hidden><br></span>f",
            ["ab c", "d", "ef"],
        ),
    ],
    ids=["inline", "raw", "broken", "hidden", "cut off", "huge reference", "named"],
)
def test_parses_html_into_text_blocks(page, blocks):
    forest = Forest.of([page])
    assert forest.joined([True] * len(forest.tags)) == ["\n".join(blocks)]


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(model, name):
    assert predict_main_texts([PAGES[name]], model)[0].split("\n") == ARTICLE_BLOCKS


def test_precision_and_recall_on_held_out_layouts(model):
    held_out_pages = generate_labelled_pages(
        [make_text(2 + seed % 70, -seed) for seed in range(500, 2500)], 150, seed=1
    )
    matched_chars = predicted_chars = expected_chars = 0
    for page, text in zip(held_out_pages, predict_main_texts(held_out_pages, model)):
        forest = Forest.of([page])
        predicted = set(text.split("\n"))
        expected = set(forest.joined(forest.marked)[0].split("\n"))
        matched_chars += sum(map(len, predicted & expected))
        predicted_chars += sum(map(len, predicted))
        expected_chars += sum(map(len, expected))
    assert (
        matched_chars / predicted_chars > 0.97 and matched_chars / expected_chars > 0.97
    )


def test_precision_and_recall_on_out_of_distribution_sites(model):
    matched_chars = predicted_chars = expected_chars = 0
    for page in SITES.values():
        forest = Forest.of([page])
        predicted, expected = (
            set(texts[0].split("\n"))
            for texts in (
                predict_main_texts([page], model),
                forest.joined(forest.marked),
            )
        )
        matched_chars += sum(map(len, predicted & expected))
        predicted_chars += sum(map(len, predicted))
        expected_chars += sum(map(len, expected))
    assert (
        matched_chars / predicted_chars > 0.9 and matched_chars / expected_chars > 0.9
    )


def test_learns_site_specific_class_names_from_labelled_pages():
    def make_page(seed: int) -> str:
        class_labels = [("zork", 0), ("plugh", 1)][:: (-1) ** seed]
        return "".join(
            f"<p class={name} data-main={label}>{make_text(9, seed)} {label}</p>"
            for name, label in class_labels
        )

    site_model = fit_extractor([make_page(seed) for seed in range(100)], rounds=20)
    assert predict_main_texts([make_page(100), make_page(101)], site_model) == [
        f"{make_text(9, seed)} 1" for seed in (100, 101)
    ]


def test_subtree_and_sibling_features_match_recursive_reference_regardless_of_batching():
    forest = Forest.of(list(PAGES.values()))
    children = [
        [c for c, parent in enumerate(forest.parents) if parent == n]
        for n in range(len(forest.parents))
    ]

    def get_subtree(node: int) -> list[int]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def count_chars(node: int) -> int:
        return sum(len(forest.texts[descendant]) for descendant in get_subtree(node))

    def find_root(node: int) -> int:
        return node if forest.parents[node] < 0 else find_root(forest.parents[node])

    def reference_features(node: int) -> list[float]:
        num_chars = count_chars(node)
        parent = node if forest.parents[node] < 0 else forest.parents[node]
        num_blocks, link_chars = (
            sum(metric(n) for n in get_subtree(node))
            for metric in (lambda n: bool(forest.texts[n]), get_link_chars)
        )
        paragraph_chars = sum(
            count_chars(child)
            for child in children[node]
            if forest.tags[child] in ("p", "blockquote")
        )
        densities = [
            num_chars / max(num_blocks, 1),
            num_chars / len(get_subtree(node)),
            link_chars / max(num_chars, 1),
            num_chars / count_chars(find_root(node)),
        ]
        structure_features = [
            len(children[node]),
            paragraph_chars / max(num_chars, 1),
            len(children[parent]),
            num_chars / max(count_chars(parent), 1),
        ]
        return [num_chars, num_blocks, *densities, *structure_features]

    get_link_chars = forest.link_chars.__getitem__
    features = node_features(forest)
    expected = [reference_features(node) for node in range(len(features))]
    np.testing.assert_allclose(features[:, [*range(8), 9, 10]], expected, rtol=1e-6)
    np.testing.assert_array_equal(
        features,
        np.vstack([node_features(Forest.of([page])) for page in PAGES.values()]),
    )


def test_training_page_generation_handles_edge_case_rows_and_skips_oversized_blocks(
    spark,
):
    rows = [
        (1, None, None, ""),
        (None, "u", "", ""),
        *[(2, "u", f"<p>{'long ' * 50_000}<p>brief words", "")] * 2,
    ]
    texts = Forest.of(
        generate_training_pages(make_pages_df(spark, rows), count=5)
    ).texts
    assert "brief words" in texts and not any("long" in text for text in texts)


def test_decode_finds_optimal_consistent_labelling():
    rng = np.random.default_rng(0)
    for _ in range(40):
        parents, log_odds = [
            -1,
            *(int(rng.integers(node)) for node in range(1, 9)),
        ], rng.normal(size=9)

        def is_consistent(labels, parents=parents):
            return all(
                labels[node] == any(labels[c] for c in range(9) if parents[c] == node)
                for node in set(parents[1:])
            )

        best_labels = max(
            filter(is_consistent, itertools.product([False, True], repeat=9)),
            key=log_odds.dot,
        )
        assert tuple(decode(parents, log_odds)) == best_labels


def test_handles_edge_case_rows_deep_nesting_and_long_pages(spark, model):
    article_text = "\n".join(ARTICLE_BLOCKS)
    extra_blocks = [make_text(20, seed) for seed in range(5_000)]
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{LINKS_HTML}</nav>", ""),
        (4, "u", "<div>" * 20_000, ""),
    ]
    cases += [(None, "u", PAGES["semantic"], article_text)] * 2
    cases += [
        (
            5,
            "u",
            f"<article>{ARTICLE_HTML}<p>{'<p>'.join(extra_blocks)}",
            "\n".join(ARTICLE_BLOCKS + extra_blocks),
        )
    ]
    assert collect_sorted_tuples(
        extract_main_text(make_pages_df(spark, cases), model)
    ) == sort_rows((*case[:2], case[3]) for case in cases)


def test_empty_input_fits_model_and_returns_no_rows(spark):
    empty_df = make_pages_df(spark, [])
    assert (
        collect_dicts(
            extract_main_text(
                empty_df,
                fit_extractor(generate_training_pages(empty_df, count=5), rounds=1),
            )
        )
        == []
    )
