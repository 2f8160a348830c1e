"""Test HTML block splitting, labeller gradients and text extraction on held-out synthetic pages."""

import re
from html import unescape
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from daybook.llm.html.blocks import split_page
from daybook.llm.html.extraction import extract_main_text, fit_labeller, main_texts
from daybook.llm.html.features import extract_page_features
from daybook.llm.html.labeller import BlockLabeller
from daybook.llm.html.layouts import generate_synthetic_page
from daybook.llm.inputs import read_corpus
from daybook.session import create_small_df
from tests.llm.support import prose
from tests.support import to_multiset, rows

TITLE = "How tides work"
PARAGRAPHS = [
    "The moon pulls on the oceans, and the water heaps up on the side of the earth that faces it.",
    "A second bulge forms on the far side, which is why most coasts see two high tides every day.",
    "Not all do.",
    "The shape of a bay can raise the tide to many metres, or cancel it out almost completely.",
]
PARTS = {
    "story": f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "links": '<ul><li><a href="/">Start</a><li><a href="s">Science</a><li><a href="t">Sea</a></ul>',
    "opinion": "I never knew that, thank you for explaining it so well to all of us.",
}
LAYOUTS = [
    """<header><h1>Daily Sea</h1><nav>{links}</nav></header><div id="cookieBar">We store data.</div>
    <main><article>{story}<div class="ad-slot">Buy a boat today and save.</div></article>
    <section id="comments"><article><p>{opinion}</p></article></section></main>
    <aside><p>Our team writes about the sea every week.</p></aside><footer>© Daily Sea</footer>""",
    """<div class="page has-sidebar"><div class="top-menu">{links}</div>
    <div class="post-body">{story}</div><div class="user-comments"><p>{opinion}</p></div>
    <form><label>Your address</label><button>Send</button></form></div>""",
    """<div class="x1">{links}</div><div class="x2">{story}</div>
    <div class="x3"><h3>What readers think</h3><div><b>sailor9</b><p>{opinion}</p></div>
    <div><b>gull</b><p>{opinion}</p></div></div><div class="x4">© 2024 Daily Sea</div>""",
    "<table><tr><td>{links}<td>{story}</table><div>Daily Sea, Harbour Road 1</div>",
    "{story}",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_root):
    return fit_labeller(read_corpus(spark, str(sample_root / "sf0.001"), "pages"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;</p>e<br>f<P>g", ["a bc d", "e", "f", "g"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2 &",
            ["<b> &amp; ééé 1 < 2 &"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<div title="a > b" data-x=it\'s>a</div></div></span>b', ["a", "b"]),
        ("<p>a<button><b>no</b></button>b<svg/><svg><text>no</text></svg>c", ["abc"]),
        (
            '<div hidden><p>no</div><p>a<span style="display: none">n<span>o</span>o</span>b',
            ["ab"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("a<script>never closed", ["a"]),
        ("a<p class='never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_split_page_returns_visible_text_blocks(html, blocks):
    assert [block.text for block in split_page(html).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BlockLabeller(rng)
    model.weights = {k: rng.normal(0, 0.3, v.shape) for k, v in model.weights.items()}
    features = extract_page_features(
        [split_page(html.format(**PARTS)) for html in ["", *LAYOUTS]]
    )
    labels = rng.random(len(features.paths)) < 0.5

    def compute_loss():
        return np.logaddexp(0, np.where(labels, -1, 1) * model.logits(features)).mean()

    for name, gradient in model.gradients(features, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_block_logit_uses_bidirectional_context_from_its_own_page_only(labeller):
    def get_middle_logit(first, last, *other_pages):
        html_pages = [f"<p>{first}<p>middle<p>{last}", *other_pages]
        return labeller.logits(
            extract_page_features([split_page(html) for html in html_pages])
        )[1]

    assert get_middle_logit("the", "the") not in (
        get_middle_logit("and", "the"),
        get_middle_logit("the", "and"),
    )
    assert get_middle_logit("the", "the", "<p>a" * 9, "") == pytest.approx(
        get_middle_logit("the", "the"), rel=1e-5
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_with_or_without_semantic_markup(labeller, layout):
    [text] = main_texts(labeller, pa.array([layout.format(**PARTS)])).to_pylist()
    assert text.split("\n") == [TITLE, *PARAGRAPHS]


def test_labeller_generalises_to_held_out_layouts_in_another_language(labeller):
    rng = Random(99)
    paragraphs = [prose(rng, rng.randint(2, 90)) + "." for _ in range(300)]
    pages, labels = zip(*(generate_synthetic_page(paragraphs, rng) for _ in range(300)))
    assert (
        np.mean(
            (labeller.logits(extract_page_features(pages)) > 0)
            == np.concatenate(labels)
        )
        > 0.985
    )


def test_extracts_exact_article_text_from_held_out_sample_pages(
    spark, large_sample_dir, labeller
):
    def get_article_text(html):
        article_html = re.sub(
            "</?b>", "", html.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    extracted_df = extract_main_text(
        read_corpus(spark, large_sample_dir, "pages"), labeller
    )
    is_exact = [
        get_article_text(html) == text
        for html, text in rows(extracted_df.select("html", "text"))
    ]
    assert np.mean(is_exact) > 0.995


def test_handles_edge_case_pages(spark, labeller):
    long_page = f"<article><h1>{TITLE}</h1>" + f"<p>{PARAGRAPHS[0]}" * 8000
    nested_page = "<div>" * 20_000 + PARTS["story"]
    article_text = "\n".join([TITLE, *PARAGRAPHS])
    cases = [(None, ""), ("", ""), ("<a " * 50_000, ""), (f"<nav>{PARTS['links']}", "")]
    cases += [(nested_page, article_text)] * 2 + [
        (long_page, "\n".join([TITLE, *PARAGRAPHS[:1] * 8000]))
    ]
    pages_df = create_small_df(spark, "html string, expected string", cases).withColumn(
        "text", lit(1)
    )
    assert to_multiset(
        extract_main_text(pages_df, labeller).select("html", "text")
    ) == to_multiset(cases)


def test_fit_labeller_handles_empty_input(spark):
    pages_df = create_small_df(spark, "html string")
    assert extract_main_text(
        pages_df, fit_labeller(pages_df, layouts=20, steps=2)
    ).isEmpty()
