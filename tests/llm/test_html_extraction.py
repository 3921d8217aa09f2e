import html
import re
import time

import numpy as np
import pytest

from crosstown.llm import queries
from crosstown.llm.html_blocks import extract_leaf_blocks
from crosstown.llm.html_extraction import extract_main_text, fit_block_labeller
from crosstown.llm.lstm import BiLstm, fit_lstm
from tests.helpers import assert_rows, table
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns

# These pages, including their comments and adverts, are synthetic.
FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs, and the first boats were out before dawn."
SECOND_PARAGRAPH = "Crews said that the new wall had already held against two storms, though work on the pier goes on."
ARTICLE = f"Harbour reopens {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
PAGES = [
    f"""<title>Daily</title><div id="cookieBanner"><p>This site stores cookies to improve your visit.</p></div>
    <header><h1>The Daily</h1><nav>{MENU}</nav></header><main><article><h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}
    <div class="ad-slot">Try our boats, now with ten percent off.</div><p>{SECOND_PARAGRAPH}</p>
    <section class="comments"><h2>Comments</h2><article><p>I have waited so long for this.</p></article></section>
    </article><aside><p>Read our guide to the coast.</p></aside></main>
    <form><label>Email</label><textarea>Write here</textarea><button>Send</button></form>
    <footer>&copy; Daily</footer>""",
    f"""<body class="has-sidebar"><div class="menu">{MENU}</div><div class="post"><h1>Harbour reopens</h1>
    <div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div class="comment"><div>{FIRST_PARAGRAPH}</div></div>""",
    f"""<div>{MENU}</div><div><h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
    <div><div><a href=/p>Privacy</a> | <a href=/t>Terms</a></div><div>© Daily</div></div>""",
]


def texts(page):
    return [block.text for block in extract_leaf_blocks(page)]


def test_extracts_blocks_from_malformed_html():
    page = """<!DOCTYPE html><SCRIPT>if (a<b) x="</p>"</SCRIPT><style>p{}</style><!-- <p>no -->
    <p title="a>b">un<b>bro</b>ken<br>line &amp;amp; &lt;i&gt;\n &#x41;&#66; 1 < 2<p>next</span>one</p>
    <div hidden>no</div><svg><text>no</text></svg><table><td>a<td>b</table>tail<hr>end<a href="cut"""
    assert texts(page) == [
        "unbroken line &amp; <i> AB 1 < 2",
        "nextone",
        "a",
        "b",
        "tail",
        "end",
    ]
    assert texts(None) == texts("<p> </p>") == []
    assert texts("&#" + "9" * 5000 + ";") == ["�"]


@pytest.mark.parametrize(
    "junk",
    [
        "<",
        "<a ",
        "<!--",
        "<div>",
        "</p>",
        "<script>",
        '<a b="',
        "<p><b>",
        "&#",
        "<a b= ",
    ],
)
def test_parses_malformed_html_in_linear_time(junk):
    start = time.process_time()
    extract_leaf_blocks(junk * 50_000)
    assert time.process_time() - start < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        **{
            name: value.astype(float)
            for name, value in vars(BiLstm.random(5, 3, rng)).items()
        }
    )
    sequences = [
        rng.integers(256, size=(length, 5), dtype=np.uint8) for length in (6, 1, 4)
    ]
    labels = [rng.integers(2, size=len(sequence)) for sequence in sequences]

    def compute_loss():
        logits = np.concatenate(model.logits(sequences))
        return np.mean(np.logaddexp(0, logits) - np.concatenate(labels) * logits)

    for name, gradient in model.gradients(sequences, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        getattr(model, name)[...] += step
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )


def test_lstm_learns_bidirectional_context():
    """Time steps between two markers are positive and cannot be identified from their own features."""
    rng = np.random.default_rng(0)
    sequences = []
    labels = []
    for _ in range(300):
        steps = np.arange(rng.integers(4, 16))
        low, high = rng.choice(steps, 2)
        sequences.append(
            255 * np.column_stack([steps == low, steps == high]).astype(np.uint8)
        )
        labels.append((low < steps) & (steps < high))
    logits = fit_lstm(sequences[:250], labels[:250], width=8, steps=300).logits(
        sequences[250:]
    )
    assert np.mean((np.concatenate(logits) > 0) == np.concatenate(labels[250:])) > 0.99


def test_extracts_main_text_from_unseen_layouts_and_edge_cases(spark):
    schema = "page_id long, html string, text string"
    labeller = fit_block_labeller(spark.createDataFrame([], schema))
    long_page = f"<nav>{MENU}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 12_000}<p>End.</article><footer>Imprint</footer>"
    cases = [
        *((page, ARTICLE) for page in PAGES),
        (long_page, f"{FIRST_PARAGRAPH} " * 12_000 + "End."),
    ]
    cases += [(None, ""), (None, ""), ("", ""), (f"<nav>{MENU}</nav>", "")]
    pages_df = spark.createDataFrame(
        [(None, page, "stale") for page, _ in cases], schema
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df), labeller)
    assert_rows(extracted_df, [(None, *CONFLICTING_COLUMNS, text) for _, text in cases])
    assert extract_main_text(pages_df.limit(0), labeller).count() == 0


def test_main_texts_query_returns_article_text(spark, data_dir):
    expected = []
    for page in table(data_dir, "pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.main_texts(spark, data_dir), expected)
