"""Test the content model trained on synthetic pages against the sample pages and hand-written cases."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linernotes.llm.queries import main_text_report
from tests.support import collect_sorted_tuples

SENTENCE = "The river rose overnight and by morning the lower meadows were under water, though nobody was hurt"
BODY = f"<h1>Flood</h1><p>{SENTENCE}.</p><p>Really.</p><p>{SENTENCE} <a href='/m'>in the end</a>.</p>"
LINKS = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul>"
COMMENT_HTML = f"<p>I must say that {SENTENCE}, and {SENTENCE}!</p>"
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article><aside>{COMMENT_HTML}</aside></main>",
    f"<div id=top>{LINKS}</div><div class='post hentry'>{BODY}</div><div id=comments>{COMMENT_HTML * 30}</div>",
    f"<div class=cookieNotice>{COMMENT_HTML}</div><article>{BODY}<div class='ad'>{SENTENCE}</div></article><footer>c</footer>",
    f"<article>{BODY}<section class=comments><h2>Comments</h2>{f'<article>{COMMENT_HTML}</article>' * 5}</section></article>",
    f"<div class=x1>{LINKS}</div><div class=x2><div class=x3>{BODY}</div><div class=x4>{LINKS}</div></div><div>c</div>",
    f"<table><tr><td>{LINKS}</td><td>{BODY}</td></tr><tr><td colspan=2>&copy; Site</td></tr></table>",
    f"<form id=aspnetForm><div class=menu>{LINKS}</div><div id=content>{BODY}</div><div id=footer>c</div></form>",
    f"<nav>{LINKS}</nav>{BODY}<form><p>Get our letter</p><button>Join</button></form><footer>{COMMENT_HTML}</footer>",
    f"<div role=navigation>{LINKS}</div><div role=main>{BODY}<p style='display: none'>{SENTENCE}</p></div>",
    f"{'<div>' * 2000}{BODY}",
    BODY,
]
EXPECTED_TEXT = f"Flood {SENTENCE}. Really. {SENTENCE} in the end."
TOPICS = "population football cooking community adventure discovery formula sidewalk headache shareholders navy"
INLINE_BOILERPLATE = [
    *(
        '<span class="ad">Buy shoes now</span>',
        '<ins class="adsbygoogle">Buy shoes</ins>',
        "<span hidden>x</span>",
    ),
    *(
        "<button>Share this</button>",
        "<select><option>One<option>Two</select>",
        "<svg><desc>An icon</desc></svg>",
    ),
]
INLINE_TAGS = [
    "span class=c1",
    "a class=redirect href=/x",
    "code class=comment",
    "span id=population",
    "em class=footer",
]


def make_page(article):
    return f"<body><nav>{LINKS}</nav><article>{article}</article><footer>c</footer>"


def make_nested_cases(opening_tags, depth):
    blocks = [f"{SENTENCE}, part {i}." for i in range(depth)]
    markup = "".join(opening_tags + block for block in blocks)
    return [
        (make_page(f"<h1>Flood</h1>{markup}"), " ".join(["Flood", *blocks])),
        (markup, " ".join(blocks)),
    ]


CASES = {
    "layouts": [(page, EXPECTED_TEXT) for page in LAYOUTS],
    "no article": [(None, ""), (f"<nav>{LINKS}</nav><footer>c</footer>", "")],
    "little else": [(SENTENCE, SENTENCE), ("<article><p>Hi</p></article>", "Hi")],
    "topics": [
        (
            make_page(
                f"{BODY}<section id={topic}><h2>More</h2><p>{SENTENCE}!</section>"
            ),
            f"{EXPECTED_TEXT} More {SENTENCE}!",
        )
        for topic in TOPICS.split()
    ],
    "deep": [
        case
        for opening_tags in ("<div>", "<div><p>")
        for depth in (60, 100, 3000)
        for case in make_nested_cases(opening_tags, depth)
    ],
    "interruptions": [
        (make_page(article), EXPECTED_TEXT)
        for boilerplate in INLINE_BOILERPLATE
        for article in (
            BODY + boilerplate,
            BODY.replace("Really.", f"Real{boilerplate}ly. {boilerplate}"),
        )
    ],
    "markings": [
        (make_page(article), EXPECTED_TEXT)
        for tag in INLINE_TAGS
        for article in (
            BODY.replace("Really", f"Re<{tag}>al</{tag.split()[0]}>ly"),
            BODY.replace("<p>", f"<p><{tag}>"),
        )
    ],
}


@pytest.fixture(scope="module")
def extracted(spark, sample, tmp_path_factory):
    """Map each page's HTML to its extracted (text, n_chars)."""
    pages = pq.read_table(f"{sample}/pages.parquet")["html"].to_pylist()
    pages += [page for cases in CASES.values() for page, _ in cases]
    data_dir = tmp_path_factory.mktemp("pages")
    columns = {
        "page_id": range(len(pages)),
        "url": pa.nulls(len(pages), pa.string()),
        "html": pages,
    }
    pq.write_table(pa.table(columns), data_dir / "pages.parquet")
    return dict(
        zip(
            pages,
            (
                row[2:]
                for row in collect_sorted_tuples(main_text_report(spark, str(data_dir)))
            ),
            strict=True,
        )
    )


def test_extracts_article_text_from_sample_pages(extracted, sample):
    for page in pq.read_table(f"{sample}/pages.parquet")["html"].to_pylist():
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        assert extracted[page][0] == " ".join(html.unescape(article).split())


@pytest.mark.parametrize("kind", CASES)
def test_extracts_main_text_from_hand_written_pages(extracted, kind):
    assert [
        i
        for i, (page, text) in enumerate(CASES[kind])
        if extracted[page] != (text, len(text))
    ] == []
