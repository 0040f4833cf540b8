"""Tests for main text extraction from HTML. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from pricecast.llm import main_text
from pricecast.llm.crf import Chain, Crf, compute_pairwise_marginals
from pricecast.llm.html_blocks import parse_page
from tests.llm.corpus import collect_sorted_by_id, generate_text


def labelled_page(seed):
    rng = random.Random(seed)

    def random_text():
        return generate_text(rng.getrandbits(32), rng.choice([1, 4, 15, 60]))

    def random_boilerplate():
        templates = [
            "<nav><a href='/'>{}</a></nav>",
            "<footer>{}</footer>",
            "<aside><p>{}</p></aside>",
            "<form>{}</form>",
        ]
        templates += [
            "<div class='ad'>{}</div>",
            "<section id='comments'><p>{}</p></section>",
        ]
        return "".join(
            template.format(random_text())
            for template in rng.sample(templates, rng.randint(0, 3))
        )

    lines = [random_text() for _ in range(rng.randint(2, 6))]
    tag = rng.choice(["article", "main", "div"])
    body = f"<h1>{lines[0]}</h1>{random_boilerplate()}" + "".join(
        f"<p>{line}" for line in lines[1:]
    )
    return (
        f"{random_boilerplate()}<{tag}>{body}</{tag}>{random_boilerplate()}",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    pages_df = spark.createDataFrame(
        [*map(labelled_page, range(150)), (None, "x")], "html string, main_text string"
    )
    return Crf.from_json(main_text.train(pages_df, max_pages=120).to_json())


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a \n\t<b>b</b>c<br>d &amp;lt; &#233;&copy; </p>", ["a bc d &lt; é©"]),
        (
            "<title>t</title><script>x = '</p>'</script><STYLE>p {}</STYLE><!-- <p>c</p> -->a",
            ["a"],
        ),
        (
            "<ul><li>a<li>b</ul></div><p title='1 > 0'>c < d<p>e",
            ["a", "b", "c < d", "e"],
        ),
        ("<div>a<p>b</p>c</div><script>never closed", ["a", "b", "c"]),
        ("a &#" + "9" * 5000 + "; <p class='cut", ["a \ufffd"]),
    ],
    ids=["inline", "unseen", "implied ends", "mixed", "broken"],
)
def test_parses_pages_into_normalized_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        emissions = rng.normal(size=6)
        transitions = rng.normal(size=(3, 2, 2))
        transition_types = rng.integers(3, size=6)
        scores = transitions[transition_types] + emissions[:, None, None] * [0, 1]
        path_scores = {
            labels: scores[range(6), (0, *labels[:-1]), labels].sum()
            for labels in product((0, 1), repeat=6)
        }
        crf = Crf(dict(zip("abcdef", emissions.tolist())), transitions.tolist())
        assert tuple(crf.decode(Chain("abcdef", transition_types))) == max(
            path_scores, key=path_scores.get
        )
        expected = np.average(
            list(path_scores), axis=0, weights=np.exp(list(path_scores.values()))
        )
        np.testing.assert_allclose(
            compute_pairwise_marginals(scores, list(np.arange(6)[:, None]))[
                :, :, 1
            ].sum(axis=1),
            expected,
        )


def test_extracts_exact_text_from_held_out_pages(spark, model):
    pages_df = spark.createDataFrame(
        map(labelled_page, range(1000, 1100)), "html string, main_text string"
    )
    assert (
        main_text.extract_main_text(pages_df, model).filter("text = main_text").count()
        >= 98
    )


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    lines = [generate_text(seed, 30) for seed in range(5000)]
    long_page = f"<article><p>{'<p>'.join(lines)}</article>"
    nested_page = "<div>" * 20_000 + f"<p>{lines[0]}"
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Home</a></nav>", ""),
        (long_page, "\n".join(lines)),
    ]
    cases += [(nested_page, lines[0])] * 2
    pages_df = spark.createDataFrame(
        [(page_id, html, 7) for page_id, (html, _) in enumerate(cases)],
        "page_id long, html string, text int",
    )
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            main_text.extract_main_text(pages_df, model), "page_id"
        )
    ] == [text for _, text in cases]
    assert main_text.extract_main_text(pages_df.limit(0), model).collect() == []
