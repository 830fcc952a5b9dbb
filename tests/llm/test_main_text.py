"""Tests for main text extraction. All pages and user comments in this module are synthetic."""

import html
import re

import numpy as np
import pytest

from ledger_marts.llm.bilstm import BiLstm
from ledger_marts.llm.html_blocks import Page
from ledger_marts.llm.main_text import train_block_labeller
from ledger_marts.llm.queries import page_main_text, read_table
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import evaluate_expression, prose, with_clashing_columns

TITLE = prose(1, 6)
PARAGRAPHS = [
    f"{prose(seed, num_words)}."
    for seed, num_words in enumerate([70, 45, 4, 90, 60], 2)
]
ARTICLE = " ".join([TITLE, *PARAGRAPHS])
PARTS = {
    "title": TITLE,
    "body": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "loose": "<br>".join([TITLE, *PARAGRAPHS]),
    "links": "<ul>"
    + "".join(f"<li><a href=/>{prose(seed, 1)}</a>" for seed in range(5))
    + "</ul>",
    "blurb": f"{prose(20, 18)}.",
    "remarks": f"<div><div>{prose(21, 2)}</div><p>{prose(22, 25)}.</p></div>" * 3,
}
# None of these layouts appears in the training data. The last four have no semantic section
# tags or descriptive class names.
LAYOUTS = [
    """<header><h1>Site</h1>{links}</header><div class=cookie-notice><p>{blurb}</p></div><main>
    <article><header><h1>{title}</h1></header>{body}<div class=share>{blurb}</div></article>
    <section id=comments><article>{remarks}</article></section></main><aside>{body}</aside>""",
    """<form><div class="page with-sidebar"><div id=topMenu>{links}</div><div class=post>
    <h1>{title}</h1><span class=sponsored>{blurb}</span><div class=entry>{body}</div></div>
    <div class=sidebar><p>{blurb}</div></div></form>""",
    """<nav>{links}</nav><main><div><h1>{title}</h1>{body}</div><div>{remarks}</div></main>""",
    """<nav>{links}</nav><article>{loose}</article><footer>{blurb}</footer>""",
    """<body><h1>{title}</h1>{body}</body>""",
    """<div>{links}</div><div>{loose}</div><div>{blurb}</div>""",
    """<div><div>{links}</div><div><h1>{title}</h1>{body}</div><div><h3>Said</h3>{remarks}</div>
    </div><div><p>{blurb}</p>{links}</div>""",
    """<div class=k1>{blurb}</div><table><tr><td>{links}<td><div class=k2><h2>{title}</h2>{body}
    </div></table><div class=k3>{blurb}</div>""",
]


@pytest.fixture(scope="module")
def labeller(spark, corpus):
    return train_block_labeller(read_table(spark, corpus, "pages"), max_pages=60)


def extract_article_text(source: str) -> str:
    article_html = source.partition("<article>")[2].partition("</article>")[0]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


def test_extracts_article_from_every_corpus_page(spark, corpus):
    pages = collect_rows(
        read_table(spark, corpus, "pages").select("page_id", "url", "html")
    )
    expected = [
        (page_id, url, text := extract_article_text(source), len(text))
        for page_id, url, source in pages
    ]
    assert sorted(collect_rows(page_main_text(spark, corpus))) == sorted(expected)


def test_extracts_article_from_unseen_layouts(spark, labeller):
    pages = [layout.format(**PARTS) for layout in LAYOUTS]
    assert evaluate_expression(spark, pages, labeller.main_text("text")) == [
        ARTICLE
    ] * len(pages)


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [f"{prose(seed, 12)}." for seed in range(12_000)]
    boilerplate = "<nav>{links}</nav><footer>{blurb}</footer>".format(**PARTS)
    cases = [
        (None, ""),
        ("", ""),
        ("<script>x", ""),
        (boilerplate, ""),
        (boilerplate, ""),
    ]
    cases += [
        (layout.format("Hi there"), "Hi there")
        for layout in ("{}", "<p>{}", "<article>{}")
    ]
    cases.append(
        (
            f"{boilerplate}<article><p>{'<p>'.join(paragraphs)}</article>",
            " ".join(paragraphs),
        )
    )
    cases.append(
        ("<div>" * 5000 + "<article><h1>{title}</h1>{body}".format(**PARTS), ARTICLE)
    )
    actual = evaluate_expression(
        spark, [source for source, _ in cases], labeller.main_text("text")
    )
    assert actual == [text for _, text in cases]


@pytest.mark.parametrize("rows", [[], [(None,), ("",), ("",), ("<br>",)]])
def test_training_handles_input_without_text(spark, rows):
    pages_df = with_clashing_columns(create_df(spark, {"html": "string"}, rows))
    texts_df = pages_df.select(train_block_labeller(pages_df).main_text("html"))
    assert collect_rows(texts_df) == [("",)] * len(rows)


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#233;",
            ["ab c d", "<e> &amp; é"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style>a<!-- b -->c',
            ["ac"],
        ),
        (
            "<div>a<p>b</div></p></i>c<svg><text>d</text></svg><![odd[e]]>",
            ["a", "b", "c"],
        ),
        ("<p>1 < 2 &amp <a href='cut", ["1 < 2 &"]),
        ("<p>a<!-- <b>never closed", ["a"]),
    ],
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    model = BiLstm(width=5, hidden=3)
    model.weights = {
        name: rng.normal(size=w.shape) for name, w in model.weights.items()
    }
    features = rng.normal(size=(9, 5))
    lengths = [2, 0, 6, 1]
    labels = rng.integers(2, size=9)

    def loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * model.logits(features, lengths)
        ).mean()

    for name, gradient in model.gradients(features, lengths, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        base_loss = loss()
        model.weights[name] += delta
        assert loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


def test_bilstm_uses_bidirectional_context():
    """Non-marker inputs are identical, so labelling them requires seeing markers on both sides."""
    rng = np.random.default_rng(9)
    sequences = []
    labels = []
    for _ in range(220):
        first, last = np.sort(rng.choice(20, 2, replace=False))
        sequences.append(
            np.isin(np.arange(20), [first, last]).astype(np.float32)[:, None] * 4
        )
        labels.append((np.arange(20) >= first) & (np.arange(20) <= last))
    model = BiLstm(width=1).fit(sequences[20:], labels[20:], steps=200)
    predictions = model.logits(np.concatenate(sequences[:20]), [20] * 20) > 0
    assert (predictions == np.concatenate(labels[:20])).mean() > 0.98
