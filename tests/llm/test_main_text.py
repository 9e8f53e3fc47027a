import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretally.llm.dom import Page
from caretally.llm.main_text import extract_main_text, select_main_blocks
from caretally.llm.style_tree import build_site_style_trees
from tests.llm.support import LONG_TEXT, pages, make_text
from tests.support import assert_same_rows, collect_by_key, collect_rows

TAG_SOUP = [
    *"< > </ <p> </p> <div> </div> <li> <td> <hr> <h1> <article> <main> <nav> </nav> </a>".split(),
    *"<!-- --> <script> <svg> </svg> ' = &# x".split(),
    *["<a href=x>", "<div hidden>", " "],
]


def extract_text_by_markup(source):
    return [block.text for block in select_main_blocks(Page(source), {}, 0.5)]


def article(n):
    return [
        make_text(f"title {n}", 5),
        make_text(n),
        "A line that many articles have.",
        make_text(-n, 30),
    ]


def make_page_without_semantic_markup(n):
    """Build an HTML page whose markup does not distinguish boilerplate from content."""
    title, *paragraphs = article(n)
    return f"""<body><div>
        <div>Welcome to the best site about everything</div>
        <div><h2>{title}</h2>{"".join(f"<p>{text}" for text in paragraphs)}</div>
        <div><p>{make_text(f"offer {n % 2}", 20)}</p></div>
        <div><p>{make_text("terms", 40)}</p><div>Rendered in {n} ms</div></div>
    </div></body>"""


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a &amp; b&#33; &eacute;&nbsp;\n <i>x</i>y<br>z<p>1 < 2",
            ["a & b! é xy z", "1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->text",
            ["text"],
        ),
        (
            "<div title='a>b'>before<p>in</div>after<hr>rule",
            ["before", "in", "after", "rule"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            [*"abcdef"],
        ),
        (
            "<p>a<span hidden>x</span><button>x</button></p><div style='display: none'><p>x",
            ["a"],
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><div class=ad>a</div><footer>f</footer>",
            [],
        ),
        (
            "<p>story<div class='cookie-notice'>c</div><form>f</form><aside>s</aside>",
            ["story"],
        ),
        ("<p>story<ul><li><a href=1>one</a><li><a href=2>two</a></ul>", ["story"]),
        (
            "<p>See <a href=1>a long link</a> and <a href=2>this</a>.",
            ["See a long link and this."],
        ),
        (
            f"<article><p>ok</article><div id=comments><article>{make_text(1)}</article></div>",
            ["ok"],
        ),
        ("<p>story<div><h3>2 Comments</h3><div><p>mine</div></div>", ["story"]),
        (
            "<div><p>On code<h2>Comments</h2><p>help</div>",
            ["On code", "Comments", "help"],
        ),
        (
            "<div>intro</div><article><header><h1>T</h1></header><p>x<footer>f</footer>",
            ["T", "x"],
        ),
        (
            "<form><div class='page-sidebar'><main>story</main><nav>n</nav></div></form>",
            ["story"],
        ),
        (
            f"<div>{make_text(1)}</div><article>teaser</article>",
            [make_text(1), "teaser"],
        ),
    ],
)
def test_extracts_main_text_using_only_markup(source, blocks):
    assert extract_text_by_markup(source) == blocks


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TAG_SOUP)).map("".join))
def test_malformed_html_yields_non_empty_trimmed_blocks(source):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_text_by_markup(source)
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "<", "</i>", "<svg>", "&#9", "9"]
)
def test_parser_avoids_quadratic_time_and_deep_recursion_on_pathological_input(piece):
    assert extract_text_by_markup("<p>text</p>&#" + piece * 50_000)[0] == "text"


def test_style_tree_removes_boilerplate_without_semantic_markup(spark, either_size):
    base_urls = ["https://Example.org:8080/", "http://user@example.org/"]
    rows = [
        (n, f"{base_urls[n % 2]}{n}", make_page_without_semantic_markup(n))
        for n in range(1, 31)
    ]
    other_host_row = (
        99,
        "https://other.example.org/",
        make_page_without_semantic_markup(99),
    )
    texts = collect_by_key(
        extract_main_text(pages(spark, [*rows, other_host_row])), "page_id", "text"
    )
    assert texts.pop(99).startswith("Welcome")
    assert texts == {n: "\n\n".join(article(n)) for n in range(1, 31)}


def test_removes_boilerplate_from_rare_layouts(spark, either_size):
    def make_page_row(n, css_class):
        return (
            n,
            "//example.org",
            f"<div class={css_class}>{make_page_without_semantic_markup(n)}</div>",
        )

    pages_df = pages(
        spark,
        [make_page_row(n, "sport" if n <= 30 else "news") for n in range(1, 1601)],
    )
    trees_df = build_site_style_trees(pages_df).localCheckpoint()
    texts = collect_by_key(extract_main_text(pages_df, trees_df), "page_id", "text")
    assert [n for n in range(1, 1601) if texts[n] != "\n\n".join(article(n))] == []
    new_pages_df = pages(spark, [make_page_row(7777, "sport")] * 2)
    assert (
        collect_rows(extract_main_text(new_pages_df, trees_df), "text")
        == [("\n\n".join(article(7777)),)] * 2
    )


def test_removes_boilerplate_from_many_equally_common_layouts(spark):
    def make_html(n):
        return f"<div class={'x' * (n % 60 + 1)}>{make_page_without_semantic_markup(n // 60 + 100 * (n % 60))}</div>"

    pages_df = pages(
        spark, [(n, "//example.org", make_html(n)) for n in range(60, 1860)]
    )
    texts = collect_by_key(extract_main_text(pages_df), "page_id", "text")
    expected = {
        n: "\n\n".join(article(n // 60 + 100 * (n % 60))) for n in range(60, 1860)
    }
    assert [n for n in expected if texts[n] != expected[n]] == []


def test_style_tree_has_bounded_size_and_applies_to_new_pages(spark):
    def make_html_with_unique_class(n):
        return f"{make_page_without_semantic_markup(n)}<div class={'x' * n}></div>" * 2

    pages_df = pages(
        spark,
        [
            (n, "//example.org", make_html_with_unique_class(n // 2 + 1))
            for n in range(240)
        ],
    )
    trees_df = build_site_style_trees(pages_df)
    ((page_count, paths),) = collect_rows(trees_df, "pages", "paths")
    assert page_count == 240 and len(paths) < 30
    new_pages_df = pages(
        spark, [(1, "https://example.org/new", make_page_without_semantic_markup(777))]
    )
    assert collect_rows(extract_main_text(new_pages_df, trees_df), "text") == [
        ("\n\n".join(article(777)),)
    ]


def test_removes_article_blocks_only_if_repeated_in_every_article(spark):
    def make_html(n):
        return f"<article><h1>Daily {n % 3}</h1><p>{make_text(n)}<div>Pass this on!</div></article>"

    extracted_df = extract_main_text(
        pages(spark, [(n, "//example.org", make_html(n)) for n in range(24)])
    )
    expected = {n: f"Daily {n % 3}\n\n{make_text(n)}" for n in range(24)}
    assert collect_by_key(extracted_df, "page_id", "text") == expected


def test_main_text_extraction_handles_edge_cases(spark):
    rows = [
        (1, None, "<p>no address", "no address"),
        (2, "not an address", None, ""),
        (None, "//a.example", "", ""),
        (3, "//a.example", f"<p>{LONG_TEXT}", LONG_TEXT),
        *[(4, "//b.example", "<h1>Same</h1><div><p>all over</div>", "Same\n\nall over")]
        * 30,
    ]
    extracted_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert_same_rows(
        collect_rows(extracted_df), [(n, url, text) for n, url, _, text in rows]
    )
    assert collect_rows(extract_main_text(pages(spark, []))) == []
