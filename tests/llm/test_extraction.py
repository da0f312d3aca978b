"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from pulselake.llm.block_features import extract_features
from pulselake.llm.block_labeller import BlockLabeller
from pulselake.llm.extraction import extract_main_text, fit_labeller
from pulselake.llm.html_blocks import leaf_blocks
from pulselake.llm.page_layouts import SyntheticPageGenerator, infer_labels_from_markup
from pulselake.llm.queries import read_table
from tests.llm.support import (
    sort_rows,
    random_text,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_DDL = "page_id long, html string"
TITLE, FIRST, SECOND, THIRD = random_text(1, 6), *(
    f"{random_text(seed, 45)}." for seed in (2, 3, 4)
)
ARTICLE_TEXT = f"{TITLE} {FIRST} {SECOND} Short. {THIRD}"
BODY_TEMPLATE = (
    f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>{{}}<p>Short.</p><p>{THIRD}</p>"
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{random_text(n, 2)}</a></li>' for n in range(10, 16)
)
COMMENT_HTML = f'<div class="comment"><b>ann</b><p>{random_text(7, 40)}.</p></div>'
LAYOUTS = {
    "tags": f"<header><h1>Site</h1><nav><ul>{LINKS_HTML}</ul></nav></header><main><article>{BODY_TEMPLATE.format('')}</article>"
    f'<section id="comments"><h2>Comments</h2>{COMMENT_HTML * 3}</section></main><aside><p>{random_text(8, 30)}.</p></aside>'
    f"<footer><p>{random_text(9, 12)}.</p></footer>",
    "names": f'<div class="cookie-banner">{random_text(8, 25)}. <button>OK</button></div><div id="topMenu"><ul>{LINKS_HTML}</ul>'
    f'</div><div class="post-body">{BODY_TEMPLATE.format(f"<div class=advert>{random_text(9, 14)}.</div>")}</div>'
    f'<div class="comments">{COMMENT_HTML * 2}</div><form><p>{random_text(5, 9)}</p><input name=q></form>'
    f'<div class="site-footer">{random_text(6, 15)}.</div>',
    "bare": f"<div><ul>{LINKS_HTML}</ul></div><div>{BODY_TEMPLATE.format('')}</div><div><ul>{LINKS_HTML}</ul></div><div>© A Site</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_TEMPLATE.format('')}<tr><td>© 2020 Site</table>",
    "nested": f"<nav><ul>{LINKS_HTML}</ul></nav><article>{BODY_TEMPLATE.format(f'<aside><ul>{LINKS_HTML}</ul></aside>')}"
    f'<footer>{random_text(5, 6)}</footer><section class="comments">{COMMENT_HTML}</section></article>',
}


@pytest.fixture(scope="module")
def labeller(spark, tiny) -> BlockLabeller:
    return fit_labeller(read_table(spark, tiny, "pages"))


def extract_block_texts(page: str) -> list[str]:
    return [" ".join(block.words) for block in leaf_blocks(page)]


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<P>a<B>b</b>\n c<br>d<p>e &amp;lt; &#x1F600;&nbsp;&copy;",
            ["ab c d", "e &lt; 😀 ©"],
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</STYLE >a<!-- <p>x</p> -->b',
            ["ab"],
        ),
        ("<div title='a>b' x=\"<p>\">1 < 2 > 0</div></p></div>z", ["1 < 2 > 0", "z"]),
        ("<!DOCTYPE html><svg/>a<div", ["a"]),
        ("a<script>never closed", ["a"]),
        ("", []),
    ],
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert extract_block_texts(page) == texts


def test_parses_pathological_html_in_linear_time():
    assert (
        len(
            extract_block_texts(
                "".join(f'<div class="c{n}">x</i></nav>' for n in range(30_000))
            )
        )
        == 30_000
    )
    assert (
        extract_block_texts('<a b="' * 100_000)
        == extract_block_texts("<!--" * 100_000)
        == extract_block_texts("<script " * 100_000)
        == []
    )


@pytest.mark.parametrize(
    "wrapper", ['<div class="{}"><div class="{}">', '<div class="{} {}">']
)
def test_long_element_path_retains_trailing_class_names(wrapper):
    def make_blocks(class_name: str) -> list:
        wrapper_html = wrapper.format(" ".join(f"c{n}" for n in range(300)), class_name)
        return leaf_blocks(
            f"<article><p>{FIRST}</p>{wrapper_html}<div><div><p>{SECOND}"
        )

    assert infer_labels_from_markup(make_blocks("comments")) == [
        True,
        False,
    ] and infer_labels_from_markup(make_blocks("inner")) == [True, True]
    model = BlockLabeller()
    model.weights["paths"] += np.random.default_rng(0).normal(
        0, 0.05, model.weights["paths"].shape
    )
    comments_logit, inner_logit = (
        model.logits(extract_features([make_blocks(class_name)]))[1]
        for class_name in ("comments", "inner")
    )
    assert comments_logit != pytest.approx(inner_logit)


def test_full_paths_of_pathological_html_use_linear_space():
    class_names = [f"c{n}" for n in range(5000)]
    deep_html = "".join(f'<div class="{name}">x' for name in class_names)
    wide_html = f'<div class="{" ".join(class_names)}">' + "<div>x</div>" * len(
        class_names
    )
    for blocks in map(leaf_blocks, (deep_html, wide_html)):
        assert sorted(blocks[-1].element.path) == sorted(["<div>", *class_names])
        bags, spans = extract_features([blocks]).paths
        assert len(bags.buckets) + len(spans) < 10 * len(class_names)


def test_backpropagation_matches_finite_differences():
    generator = SyntheticPageGenerator(random_text(0, 200).split(), 0)
    model = BlockLabeller()
    pages, labels = zip(*(generator.page() for _ in range(3)))
    features, labels, rng = (
        extract_features(pages),
        np.concatenate(labels),
        np.random.default_rng(0),
    )
    model.weights = {
        name: rng.normal(0, 0.3, values.shape) for name, values in model.weights.items()
    }

    def compute_loss() -> float:
        logits = model.logits(features)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, (gradient, *row_indices) in model.gradients(features, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name][*row_indices] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_logits_use_bidirectional_context_within_page_only(labeller):
    def get_middle_logit(first_text: str, last_text: str, *other_pages: str) -> float:
        pages = [
            f"<div>{first_text}</div><div>a</div><div>b</div><div>c</div><div>{last_text}</div>",
            *other_pages,
        ]
        return labeller.logits(extract_features([leaf_blocks(page) for page in pages]))[
            2
        ]

    assert (
        len(
            {
                get_middle_logit("x", "y"),
                get_middle_logit("x.", "y"),
                get_middle_logit("x", "y."),
            }
        )
        == 3
    )
    assert get_middle_logit("x", "y", "", *LAYOUTS.values()) == pytest.approx(
        get_middle_logit("x", "y"), abs=1e-4
    )


def test_extracts_article_from_handwritten_layouts(spark, labeller):
    extracted_df = extract_main_text(
        table(spark, "layout string, html string", list(LAYOUTS.items())), labeller
    )
    assert dict(collect_sorted_tuples(extracted_df, "layout", "text")) == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def test_held_out_accuracy_on_synthetic_pages(labeller):
    generator = SyntheticPageGenerator(random_text(0, 5000).split(), seed=99)
    pages, labels = zip(*(generator.page() for _ in range(300)))
    assert (
        np.mean(
            (labeller.logits(extract_features(pages)) > 0) == np.concatenate(labels)
        )
        > 0.97
    )


def test_extracts_exact_article_from_held_out_corpus_pages(spark, small, labeller):
    def get_article_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = sort_rows(
        (page["page_id"], get_article_text(page["html"]))
        for page in read_parquet_rows(small, "pages")
    )
    assert (
        collect_sorted_tuples(
            extract_main_text(read_table(spark, small, "pages"), labeller),
            "page_id",
            "text",
        )
        == expected
    )


def test_handles_edge_case_rows(spark, labeller):
    paragraphs = [f"{random_text(seed, 20)} 😀." for seed in range(5000)]
    long_page = f"<nav><ul>{LINKS_HTML}</ul></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End</footer>"
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, "<p> </p>", ""),
        (4, long_page, " ".join(paragraphs)),
    ]
    rows += [(None, LAYOUTS["tags"], ARTICLE_TEXT)] * 2
    pages_df = with_conflicting_columns(
        table(spark, f"{PAGES_DDL}, text string", [(*row[:2], "old") for row in rows])
    )
    expected = sort_rows((page_id, text, len(text)) for page_id, _, text in rows)
    assert (
        collect_sorted_tuples(
            extract_main_text(pages_df, labeller), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_handles_empty_input(spark):
    pages_df = table(spark, PAGES_DDL, [])
    assert (
        extract_main_text(
            pages_df, fit_labeller(pages_df, composed_pages=10, steps=2)
        ).count()
        == 0
    )
