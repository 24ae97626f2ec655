"""Test main-text extraction on synthetic sites with known article text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import pages, prose
from tillhouse.llm import templates
from tillhouse.llm.markup import Page
from tillhouse.llm.templates import infer_templates, extract_main_text

BOILERPLATE_TEXT = (
    "This long paragraph about the site stands on every one of its pages. " * 9
)

LAYOUTS = {
    "semantic": """<!DOCTYPE html><head><title>{title}</title><script>x = "</p>"</script></head>
        <header><h1>The site</h1></header><nav>{links}</nav><div class="ad-slot">{noise}</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside>
        <p>Sign up for more stories.</p></article>
        <section id="comments">{comments}</section></main><footer>{noise}</footer>""",
    "unmarked": f"""<div><div>{{links}}</div><div><p>{BOILERPLATE_TEXT}</p></div></div>
        <div><div><h2>{{title}}</h2>{{body}}<div>Printed on recycled bits.</div></div>
        <div><h3>Quote of the day</h3>{{noise}}</div></div><div>{{noise}}</div>""",
    "talkative": """<div class=k><div class=q><h1>{title}</h1><div class=z>{body}</div></div>
        <div class=j>{comments}{comments}</div></div>""",
    "appended": """<div><h1>{title}</h1>{body}<div><div><div>Ann wrote</div><p>{noise}</div>
        <div><div>Bo wrote</div><p>{noise}</div></div></div>""",
    "tables": """<form><table><tr><td colspan=2>Welcome<tr><td>{links}<td><h1>{title}</h1>{body}
        <tr><td>{noise}<td><input value="a > b"><button>Send</button></table></form>""",
}


def generate_site_pages(rng, layout, num_pages):
    """Yield the URL, HTML and expected article text of each page."""

    def generate_sentence(min_words, max_words):
        return " ".join(prose(rng, rng.randint(min_words, max_words), 10**6))

    for page_number in range(num_pages):
        title = generate_sentence(3, 6)
        paragraphs = [generate_sentence(20, 60) for _ in range(rng.randint(2, 5))]
        if page_number % 3 == 1:
            paragraphs.append("A line that many articles happen to quote.")
        if page_number == 5:
            paragraphs = ["Short.", "Very."]
        html = LAYOUTS[layout].format(
            title=title,
            body="".join(
                f"<p>{text}" + rng.choice(["", "</p>"]) for text in paragraphs
            ),
            links="".join(
                f"<a href=/{n}>{generate_sentence(1, 2)}</a> "
                for n in range(rng.randint(3, 7))
            ),
            noise=generate_sentence(5, 12),
            comments="".join(
                f"<article>{generate_sentence(90, 99)}</article>"
                for _ in range(page_number % 4)
            ),
        )
        yield f"https://{layout}.example.org/{page_number}", html, "\n\n".join(
            [title, *paragraphs]
        )


def alone(html):
    return templates._extract_page_text(Page(html), [], [])


def test_extracts_articles_from_templated_pages(spark):
    rng = random.Random(1)
    cases = [
        page for layout in LAYOUTS for page in generate_site_pages(rng, layout, 30)
    ]
    long_article = [f"paragraph {i}" for i in range(30_000)]
    cases += [
        ("//copies.example.org/", "<nav>Home</nav><h1>Same</h1><p>Text", "Same\n\nText")
    ] * 4
    cases += [
        (None, "<p>" + "<p>".join(long_article), "\n\n".join(long_article)),
        ("no address", "plain", "plain"),
    ]
    cases += [
        ("https://tables.example.org/x", None, ""),
        (None, "", ""),
        (None, "<p> </p>", ""),
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(cases)]
    rows += [rows[0], (None, *cases[40])]
    result_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


def test_inferred_templates_handle_unseen_page_where_markup_heuristics_fail(spark):
    *training_pages, (url, html, article) = generate_site_pages(
        random.Random(2), "unmarked", 6
    )
    inferred_templates = infer_templates(
        pages(spark, [(n, *page[:2]) for n, page in enumerate(training_pages)])
    )
    assert (
        extract_main_text(pages(spark, [(9, url, html)]), inferred_templates)
        .first()
        .text
        == article
    )
    assert alone(html) != article


def test_only_ordered_and_nested_equivalence_classes_are_valid():
    outer = [1, 2, 3]
    inner = [4, 5]
    crossing = [6, 7]
    unordered = [8, 9]
    tokens = [1, 4, 5, 4, 5, 6, 2, 7, 8, 9, 9, 8, 3]
    class_by_token = templates._index_valid_classes(
        tokens, [outer, inner, crossing, unordered]
    )
    assert class_by_token == {1: 0, 2: 0, 3: 0, 4: 1, 5: 1}


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;amp; b&#33; &lt;i&gt; &#x1F600;&copy;", "a &amp; b! <i> 😀©"),
        (
            "<P>one\n\t <B>tw</B>o<BR>three<p>four</p>five",
            "one two three\n\nfour\n\nfive",
        ),
        ("1 < 2 <!-- <p>gone --> and <a title='>' href=x>3</a> > 2", "1 < 2 and 3 > 2"),
        ("<ul><li>one<ul><li>inner</ul><li>two</ul>", "one\n\ninner\n\ntwo"),
        (
            "<p>seen<span hidden>un<span>se</span>en</span><svg><text>x</text></svg>!",
            "seen!",
        ),
        ("<p>kept</p></div><style>p {}</style><script>if (a < b) {", "kept"),
        (
            "<div class='cookieNotice'>Agree</div><div class='has-sidebar'>Body</div>",
            "Body",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:12],
)
def test_handles_malformed_and_edge_case_html(html, text):
    assert alone(html) == text


@given(
    st.lists(
        st.sampled_from('< > / ! - = " p a div article svg script td & # x'.split())
    )
)
@settings(database=None, deadline=None, max_examples=300)
def test_arbitrary_markup_does_not_raise(fragments):
    text = alone("".join(fragments))
    assert text == text.strip()


def test_empty_input(spark):
    assert collect_rows(extract_main_text(pages(spark, []))) == []
