import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creelhouse.llm.html_lines import extract_text_lines
from creelhouse.llm.page_differencing import find_lcs_indices, extract_main_text
from creelhouse.llm.queries import page_texts
from tests.llm.corpora import read_stored_rows, with_clashing_columns

LINES = st.lists(st.integers(0, 4), max_size=14)
FRAGMENTS = (
    "< > </ <p> </p> <li> <td> <article> <script> <!-- <![ &# &amp ; a ' = 9".split()
)


def make_page_without_hints(section, *paragraphs):
    """Build a synthetic page whose markup does not distinguish boilerplate from content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>Welcome</div><div>All about {section}</div>{body}<div>Imprint</div>"


def extract_page_texts(spark, rows, **kwargs):
    df = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")
    extracted = extract_main_text(with_clashing_columns(df), **kwargs).collect()
    assert all(row.n_chars == len(row.text) for row in extracted)
    return [row.text for row in sorted(extracted, key=lambda row: row.page_id or 0)]


@settings(database=None, deadline=None, max_examples=300)
@given(LINES, LINES)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        matched = lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1])
        return max(matched, lcs_length(i - 1, j), lcs_length(i, j - 1))

    indices = find_lcs_indices(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in remaining for index in indices
    )
    assert len(indices) == lcs_length(len(left), len(right))


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a \n <b>b</b>c&nbsp;&amp;lt; &#233;<br>d<p> </p>e",
            ["a bc &lt; é", "d", "e"],
        ),
        ("<title>t</title><style>p{}</style><script>'</p>'</script><!-- c -->x", ["x"]),
        (
            "<header>h</header><nav>n</nav>x<aside>s</aside><form>f</form><footer>f</footer>",
            ["x"],
        ),
        (
            "<p class='top-ad'>buy<p>x<div id=readerComments><p>first</div><p hidden>h",
            ["x"],
        ),
        (
            "<div class='has-sidebar shadow'>x</div><p><a href=/>Home</a> | <a href=/a>A</a>",
            ["x"],
        ),
        (
            "<h1>Site</h1>y<article><header><h1>T</h1></header><a href=/>x</a></article>",
            ["T", "x"],
        ),
        ("<h1>T</h1><form><main>y<article>x</article></main></form>", ["T", "x"]),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A�"]),
    ],
    ids=[
        "text",
        "code",
        "elements",
        "classes",
        "links",
        "article",
        "headline",
        "references",
    ],
)
def test_extracts_text_lines_from_markup(page, expected):
    assert [line.text for line in extract_text_lines(page)] == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<form><nav>n</nav><article><h1>T</h1>x<form>f</form></article></form>",
            ["T", "x"],
        ),
        (
            "<div class=sidebar-layout><article><h1>T</h1>x</article><p class=sidebar>s",
            ["T", "x"],
        ),
        (
            "<article>x</article><div class=related><article><h1>Other</h1></article></div>",
            ["x"],
        ),
        ("<aside><article><h1>Other</h1></article></aside><p>x", ["x"]),
        ("<div hidden><article><h1>Draft</h1></article></div><p>x", ["x"]),
    ],
    ids=["form", "layout", "teaser", "aside", "hidden"],
)
def test_boilerplate_wrapper_does_not_drop_main_article(page, expected):
    assert [line.text for line in extract_text_lines(page)] == expected


def test_content_class_hint_applies_only_if_element_holds_most_text():
    valid_hint_page = (
        "<h1>T</h1><p>9 views<div class='wide post_body'>The whole story</div><p>Nice!"
    )
    assert [line.text for line in extract_text_lines(valid_hint_page)] == [
        "T",
        "The whole story",
    ]
    misleading_hint_page = "<p>The whole story<div class=content>Sunny</div>"
    assert [line.text for line in extract_text_lines(misleading_hint_page)] == [
        "The whole story",
        "Sunny",
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)))
def test_malformed_markup_yields_normalised_non_empty_lines(fragments):
    for line in extract_text_lines("".join(fragments)):
        assert line.text == " ".join(line.text.split()) != ""


@pytest.mark.parametrize("block_pages", [512, 2])
def test_differencing_removes_per_section_boilerplate(spark, block_pages):
    sections = ["boats"] * 20 + ["nets"] * 9
    rows = [
        (
            i,
            f"http{'s' * (i % 2)}://Site.test/{section}/{i}",
            make_page_without_hints(section, f"a{i}", f"b{i}"),
        )
        for i, section in enumerate(sections)
    ]
    rows += [
        (50 + i, f"http://pair.test/{i}", make_page_without_hints("us", f"c{i}"))
        for i in range(2)
    ]
    expected = [f"a{i}\nb{i}" for i in range(len(sections))] + ["c0", "c1"]
    assert extract_page_texts(spark, rows, block_pages=block_pages) == expected


def test_article_lines_are_removed_only_if_shared_by_all_neighbours(spark):
    articles = [
        f"The long story of page number {i}" for i in (0, 1, 1, 2, 3, 4, 5, 6, 7)
    ]
    articles = [
        article + "\nA quote" * (i in (4, 5, 6)) for i, article in enumerate(articles)
    ]
    bodies = [article.replace("\n", "<p>") for article in articles]
    rows = [
        (i, f"http://site.test/{i}", f"<article><p>{body}<p>Like us</article>")
        for i, body in enumerate(bodies)
    ]
    assert extract_page_texts(spark, rows) == articles


def test_edge_case_rows(spark):
    long_page_lines = [f"line {i}" for i in range(40_000)]
    rows = [
        (None, "http://alone.test/", "<p>no id"),
        (1, "http://site.test/1", None),
        (2, "http://site.test/2", ""),
        (3, None, "<p>same<p>three"),
        (4, None, "<p>same<p>four"),
        (5, "http://twice.test/", "<p>twice"),
        (5, "http://twice.test/", "<p>twice"),
        (6, "http://twice.test/copy", "<p>twice"),
        (7, "http://long.test/a", make_page_without_hints("x", *long_page_lines)),
        (8, "http://long.test/a", make_page_without_hints("x", "short")),
        (9, "::[ %", "<div>" * 20_000 + "deep"),
    ]
    expected = ["no id", "", "", "same\nthree", "same\nfour", *["twice"] * 3]
    assert extract_page_texts(spark, rows) == [
        *expected,
        "\n".join(long_page_lines),
        "short",
        "deep",
    ]


def test_empty_input(spark):
    assert extract_page_texts(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, sample):
    expected = {}
    for page_id, page in read_stored_rows(sample, "pages", "page_id", "html"):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected[page_id] = "\n".join(filter(None, lines))
    assert (
        dict(page_texts(spark, sample).select("page_id", "text").collect()) == expected
    )
