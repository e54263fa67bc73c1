import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.arrays import Ragged, SparseRows
from quayside.llm.html_blocks import read_blocks
from quayside.llm.html_extraction import BlockLabeller, extract_main_text
from quayside.llm.lstm import BiLstm, Sequences
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text, read_stored_rows, table

PAGES_SCHEMA = "page_id long, html string, text string"
TITLE, FIRST, SECOND, ASIDE = (
    " ".join(generate_text(seed, num_words).split())
    for seed, num_words in enumerate((6, 70, 45, 30))
)
FRAGMENTS = [*"<>/=\"' x&#;", "<p", "<b>", "</b>", "<li>", "</p>", "<!--", "&#1;"]
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "About")
)
# Hand-written layouts that are not in the labeller's training data.
LAYOUTS = [
    f"""<body class="has-sidebar"><header><h1>Daily Site</h1><nav><ul>{LINKS}</ul></nav></header>
    <main><article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class="ad-slot">{ASIDE}</div>
    <p>{SECOND}<section id=comments><article><p>{ASIDE}</article></section></article>
    <aside><p>{ASIDE}</aside></main><footer>© Site</footer>""",
    f"""<DIV ID="cookieBanner"><P>{ASIDE}</DIV><div id="wrap"><ul class="top-menu">{LINKS}</ul>
    <div class="post hentry"><h2>{TITLE}</h2><div class="entry-content"><p>{FIRST}</p>
    <form><label>Your email</label><input></form><p>{SECOND}</p></div></div>
    <div class="comment-list"><p>{ASIDE}</p><p>{ASIDE}</p></div></div>""",
    f"""<body><div class="x1"><ul>{LINKS}</ul></div><div class="x2"><h1>{TITLE}</h1><p>{FIRST}</p>
    <p>{SECOND}</p></div><div class="x3"><h3>More</h3><ul>{LINKS}</ul></div>
    <div>© Site. All rights reserved.</div>""",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return BlockLabeller.fit(
        queries.read_table(spark, sample_dir, "pages"), max_pages=60
    )


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(fragment).split())
        for fragment in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b> \n c<p>d<br>e", ["ab c", "d", "e"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#x41;&eacute;&nbsp;&am 1 < 2",
            ["<i> &amp; Aé &am 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script>a<!-- <p> -->b<STYLE>p{}</STYLE>',
            ["ab"],
        ),
        (
            '<p title="a>b">c<span hidden>d</span><i style="display: none">e</i><button>f',
            ["c"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        (f"a&#{'9' * 5000};<p class='cut", ["a�"]),
    ],
    ids=range(6),
)
def test_read_blocks_handles_edge_case_markup(page, texts):
    assert [block.text for block in read_blocks(page)] == texts


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_read_blocks_returns_trimmed_nonempty_text_for_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in read_blocks("".join(fragments))
    )


def test_gradients_match_finite_differences_and_context_is_bidirectional():
    rng = np.random.default_rng(0)
    shapes = (param.shape for param in vars(BiLstm.initial(6, 4, 3, 0)).values())
    network = BiLstm(*(rng.normal(size=shape) for shape in shapes))
    features = SparseRows(
        Ragged(rng.integers(0, 6, 16), np.arange(9) * 2), rng.random(16)
    )
    sequences = Sequences(features, np.array([0, 3, 3, 7, 8]))
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1])

    def compute_loss():
        margins = network.margins(sequences)
        return np.nansum(np.logaddexp(0, margins) - labels * margins)

    gradients = network.gradients(sequences, labels)
    baseline_loss = compute_loss()
    for param, gradient in zip(vars(network).values(), vars(gradients).values()):
        for index in np.ndindex(param.shape):
            param[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7

    baseline_margins = network.margins(sequences)
    features.weights[8] += 1
    assert np.flatnonzero(network.margins(sequences) != baseline_margins).tolist() == [
        3,
        4,
        5,
        6,
    ]


def test_labeller_generalizes_to_unseen_pages_and_layouts(labeller, larger_dir):
    pages = [page for (page,) in read_stored_rows(larger_dir, "pages", "html")]
    assert labeller.extract(pa.array(pages))["text"] == [
        extract_article_text(page) for page in pages
    ]
    layouts = pa.array(
        [*LAYOUTS, f'<form><div class="with-sidebar">{LAYOUTS[0]}</div></form>']
    )
    assert labeller.extract(layouts)["text"] == [f"{TITLE}\n{FIRST}\n{SECOND}"] * 4


def test_extract_main_text_handles_edge_case_pages(spark, labeller):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav><ul>{LINKS}</ul></nav><footer>{ASIDE}</footer>", ""),
        (4, FIRST, FIRST),
        (4, FIRST, FIRST),
        (None, f"<article>{f'<p>{SECOND}' * 5000}", "\n".join([SECOND] * 5000)),
        (5, f"<article>{'<div>' * 5000}{FIRST}", FIRST),
    ]
    pages = table(
        spark, [(page_id, page, "clash") for page_id, page, _ in cases], PAGES_SCHEMA
    )
    assert_same_rows(extract_main_text(pages, labeller), cases)
    empty_df = table(spark, [], PAGES_SCHEMA)
    assert extract_main_text(empty_df, BlockLabeller.fit(empty_df)).collect() == []


def test_main_texts_query_extracts_every_article(spark, sample_dir):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.main_texts(spark, sample_dir), expected)
