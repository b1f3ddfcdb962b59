"""Test HTML parsing and main content extraction. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from linernotes.llm.html_extraction import (
    ContentModel,
    _build_labelled_forest,
    train_content_model,
)
from linernotes.llm.html_features import LAYOUT_FEATURES
from linernotes.llm.html_tree import join_runs, parse_page
from linernotes.llm.tree_crf import BEGIN, DROP, KEEP, NARROW, edge_marginals
from tests.llm.support import (
    with_conflicting_columns,
    random_text,
    table,
    collect_values,
)

LABELLED_SCHEMA = "html string, main_text string"
SMALL_PAGE = "<nav>menu</nav>" + "<div>" * 6 + "<p>one</p><aside>two</aside>three</div>"


def make_labelled_page(seed):
    rng = random.Random(seed)

    def make_paragraphs(max_paragraphs):
        return [
            random_text(rng.randint(2, 60), rng.random())
            for _ in range(rng.randint(1, max_paragraphs))
        ]

    def maybe_boilerplate(template, max_paragraphs=1):
        return template.format(
            "".join(f"<p>{text}</p>" for text in make_paragraphs(max_paragraphs))
        ) * (rng.random() < 0.6)

    title = random_text(4, seed)
    main_paragraphs = make_paragraphs(8)
    opening_tags = rng.choice(["<p>", "<p>", "<blockquote><p>"])
    article = f"<article><h1>{title}</h1>{maybe_boilerplate('<div class=ad>{}</div>')}<p>{opening_tags.join(main_paragraphs)}</article>"
    content = (
        "<div>" * rng.randrange(3)
        + article
        + maybe_boilerplate("<div id=comments>{}</div>", 12)
    )
    page = f"<body>{maybe_boilerplate('<nav><a href=/>{}</a></nav>')}{content}{maybe_boilerplate('<footer>{}</footer>')}"
    return page, "\n".join([title, *main_paragraphs])


def enumerate_edge_sets(forest, node, state):
    """Return every valid set of (kind, child) edges below a node in the "frame" or "content" state."""
    children = [
        child
        for child in range(1, len(forest.parents))
        if forest.parents[child] == node
    ]
    if state == "frame":
        return [
            edges
            for child in children
            for edges in enumerate_entry_edge_sets(forest, child)
        ]
    options = [
        [
            [(DROP, c)],
            *(
                [(KEEP, c), *subtree_edges]
                for subtree_edges in enumerate_edge_sets(forest, c, "content")
            ),
        ]
        for c in children
    ]
    return [sum(choice, []) for choice in product(*options)]


def enumerate_entry_edge_sets(forest, node):
    states = (NARROW, "frame"), (BEGIN, "content")
    return [
        [(kind, node), *subtree_edges]
        for kind, state in states
        for subtree_edges in enumerate_edge_sets(forest, node, state)
    ]


def brute_force_marginals(forest, potentials):
    """Compute the marginals and the log partition function by enumerating every labelling."""
    marginals = np.zeros(potentials.shape)
    normalizer = 1
    for edges in enumerate_entry_edge_sets(forest, 0):
        weight = np.exp(potentials[tuple(zip(*edges))].sum())
        marginals[tuple(zip(*edges))] += weight
        normalizer += weight
    return marginals / normalizer, np.log(normalizer)


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_labelled_page(seed) for seed in range(150)]
    return train_content_model(
        with_conflicting_columns(
            table(
                spark,
                LABELLED_SCHEMA,
                [*rows, *rows, (None, None), ("<nav>a</nav>", "")],
            )
        )
    )


def extract_main_texts(spark, model, pages):
    return collect_values(
        with_conflicting_columns(
            table(spark, "html string", [(page,) for page in pages])
        ),
        model.main_text("html"),
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>e &amp;lt; f&#x21;&nbsp; g",
            [("p", "ab c d"), ("p", "e &lt; f! g")],
        ),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT >y<!-- <p>z -->w<style>p{}',
            [("#root", "yw")],
        ),
        (
            "<div title='a>b'>1 < 2<hr>3</p>4",
            [("div", "1 < 2"), ("div", "3"), ("div", "4")],
        ),
        ("<div>1</span></div>2<a href='", [("div", "1"), ("#root", "2")]),
        (
            "<ul><li>a<li><p>b<li>c</ul><td>d<tr><th>e",
            [("li", "a"), ("p", "b"), ("li", "c"), ("td", "d"), ("th", "e")],
        ),
        ("<p>a <span hidden>b</span> c", [("p", "a"), ("span", "b"), ("p", "c")]),
    ],
)
def test_parses_text_blocks_with_parent_tags(page, blocks):
    nodes = parse_page(page)
    assert [
        (nodes[node.parent].tag, node.text) for node in nodes if node.text
    ] == blocks


def test_inline_elements_with_class_or_id_become_nodes_without_adding_whitespace():
    nodes = parse_page(
        "<p>un<b class=x>bro<i id=y></i>k</b>en <a class=z> line</a>.<p><em class=x>next<p>last</em>!"
    )
    runs = [(node.text, node.joint) for node in nodes if node.text]
    assert [nodes[node.parent].tag for node in nodes if node.text] == [
        "p",
        "b",
        "b",
        "p",
        "a",
        "p",
        "em",
        "p",
    ]
    assert join_runs(runs) == "unbroken line. next last!"
    assert (
        join_runs(
            (text * (text not in ("bro", "line")), separator)
            for text, separator in runs
        )
        == "unken . next last!"
    )


def test_decodes_numeric_character_references_of_any_length():
    zeros = "0" * 5000
    nodes = parse_page(
        f"<p>&#{zeros}65;&#x{zeros}42; &#1{zeros};&#{zeros};&#001114112;"
    )
    assert nodes[-1].text == "AB " + "\N{REPLACEMENT CHARACTER}" * 3


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    forest, gold_edges = _build_labelled_forest([SMALL_PAGE], ["one\nthree"], {}.get)
    weights, step = (
        rng.normal(0, scale, (5, LAYOUT_FEATURES)) for scale in (0.2, 1e-7)
    )
    potentials, perturbed_potentials = (
        ContentModel({}, values)._potentials(forest)[0]
        for values in (weights, weights + step)
    )
    marginals, log_partition = brute_force_marginals(forest, potentials)
    assert edge_marginals(forest.parents, forest.levels, potentials) == pytest.approx(
        marginals
    )
    loss_delta = (
        brute_force_marginals(forest, perturbed_potentials)[1]
        - log_partition
        - ((perturbed_potentials - potentials) * gold_edges).sum()
    )
    assert (
        ContentModel({}, weights)._gradient(forest, gold_edges) * step
    ).sum() == pytest.approx(loss_delta, rel=1e-3)


def test_extracts_main_text_from_held_out_pages(spark, model):
    pages, expected_texts = zip(
        *(make_labelled_page(seed) for seed in range(1000, 1300))
    )
    assert extract_main_texts(spark, model, pages) == [
        text.replace("\n", " ") for text in expected_texts
    ]


def test_identical_paragraphs_are_classified_by_context(spark, model):
    text = random_text(30, 0)
    page = f"<body><article><h1>T</h1><p>{text}</article><div id=comments>{f'<p>{text}' * 500}</div>"
    (blocks,) = collect_values(
        table(spark, "html string", [(page,)]), model.blocks("html")
    )
    assert [round(block["content"]) for block in blocks] == [1, 1] + [0] * 500


def test_edge_case_rows(spark, model):
    page, text = make_labelled_page(2000)
    paragraphs = [random_text(20, seed) for seed in range(20_000)]
    pages = [
        None,
        "",
        "<",
        "<div><p> </p></div>",
        "<a " * 100_000,
        "<!--" * 100_000,
        page,
        page,
    ]
    pages += ["<div><section>" * 5000 + page]
    pages += [
        f"<body><article><h1>T</h1><p>{'<p>'.join(paragraphs)}</article><footer>f</footer>"
    ]
    pages += [
        f"<body><article><h1>T</h1><p>{'<blockquote><p>'.join(paragraphs)}</article><footer>f</footer>"
    ]
    actual = extract_main_texts(spark, model, pages)
    assert actual[:2] == [""] * 2 and actual[3:6] == [""] * 3 and actual[2] in ("", "<")
    assert (
        actual[6:] == [text.replace("\n", " ")] * 3 + [" ".join(["T", *paragraphs])] * 2
    )
    assert extract_main_texts(spark, model, []) == []


def test_empty_training_set_yields_zero_weights(spark):
    assert not train_content_model(table(spark, LABELLED_SCHEMA, [])).weights.any()
