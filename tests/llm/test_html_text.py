"""Tests for main content extraction, with and without semantic markup. Pages are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.html_text import main_text, extract_page_text
from tests.compare import row_multiset, make_dataframe, rows
from tests.llm import corpus
from tests.llm.corpus import generate_prose

FIRST, SECOND, OTHER = (
    generate_prose(60, seed) for seed in ("first", "second", "other")
)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
ARTICLE_HTML = f"""<h1>Title</h1><p>Lead.<p>{FIRST}
    <h2>Part</h2><p>Short.<p>{SECOND}<ul><li>One<li>Two</ul><p>End."""
ARTICLE_TEXT = "\n\n".join(
    ["Title", "Lead.", FIRST, "Part", "Short.", SECOND, "One", "Two", "End."]
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><p>{OTHER}</p>",
        f"<main>{ARTICLE_HTML}<aside>{OTHER}</aside><div id=comments><article>{OTHER}</article></main>",
        f"<div class=cookieNotice>{OTHER}</div><div>{ARTICLE_HTML}</div><form><p>{OTHER}</form>",
        f"<div>Site</div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© Us</div>",
        f"<div><div>Buy now</div><div>{ARTICLE_HTML}</div><div><p>Imprint</p></div></div>",
        f"{NAV_LINKS_HTML}<div>Buy now</div>{ARTICLE_HTML}<div>© Us</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather: fine<tr><td>© Us</table>",
        f"<body class=sidebar><form><div class=content-sidebar-wrap>{ARTICLE_HTML}</div>{NAV_LINKS_HTML}</form>",
        f"<nav>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article><a href='cut off",
        f"<main><p>{OTHER}<article>{ARTICLE_HTML}<article>{OTHER}</article></article><article>{OTHER}",
        f"<div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<article>Read this one too</article></div>",
        f"<article><p hidden>{OTHER}{ARTICLE_HTML}<noscript><p>{OTHER}</p></noscript></article>",
        f"<div role=banner>{OTHER}</div><article class='post has-comments tag-cookies'>{ARTICLE_HTML}",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>{OTHER}</div><p hidden>{OTHER}</p>{NAV_LINKS_HTML}</article>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "part",
    [
        f"<section id=side-effects><h2>Side effects</h2><p>{SECOND}</section>",
        f"<h2 id=side-effects>Side effects</h2><p>{SECOND}",
        f"<h2><span id=Side_effects>Side effects</span></h2><p>{SECOND}",
        f"<h2 class=section-header>Side effects</h2><p>{SECOND}",
        f"<section><header><h2>Side effects</h2></header><p>{SECOND}</section>",
        f"<h2>Side effects</h2><p id=4ad2><span class=css-ad3f>{SECOND}</span>",
    ],
    ids=[
        "section id",
        "heading id",
        "span id",
        "heading class",
        "header",
        "generated names",
    ],
)
def test_keeps_content_with_boilerplate_like_names(part):
    page = f"<article><h1>Title</h1><p>{FIRST}</p>{part}</article>"
    assert extract_page_text(page) == f"Title\n\n{FIRST}\n\nSide effects\n\n{SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<article><header><div><hgroup><h1>Title</h1></hgroup><p>Date</div></header><p>{story}",
        "<article><h1 class=article-header>Title</h1><p>{story}",
        "<h1>Title</h1><div class=content-sidebar-wrap><p>{story}<div class=sidebar>{other}",
        "<form id=page><div><h2>Title</h2><p>{story}</div></form>",
        "<div class=layout-sidebar><article><h2>Title</h2><p>{story}</article><aside>{other}",
        "<div class='post comments-open'><h1>Title</h1><p>{story}</div><aside>{other}{other}",
    ],
)
def test_extracts_title_and_body_inside_wrapper_elements(layout):
    assert (
        extract_page_text(layout.format(story=FIRST, other=OTHER))
        == f"Title\n\n{FIRST}"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        "<span class=advert>Buy now</span>",
        "<ins class=adsbygoogle>Buy now</ins>",
        "<a href=#top aria-hidden=true>#</a>",
        "<div itemprop=comment><p>{other}</div>",
        "<ol class=commentlist><li>{other}</ol><div id=disqus_thread>{other}</div>",
        "<div><h3>3 Comments</h3><div><p>{other}</div></div>",
        "<div id=comments><h1>Comments</h1><p>{other}</div>",
        "<section id=cookie-notice><h2>Cookie notice</h2><p>{other}</section>",
        "<section id=sponsored-content><h2>Sponsored content</h2><p>{other}</section>",
        "<section id=side-effects class=sidebar><h2>Side effects</h2><p>{other}</section>",
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    page = f"<article><h1>Title</h1><p>{FIRST}{furniture.format(other=OTHER)}<p>{SECOND}</article>"
    assert extract_page_text(page) == f"Title\n\n{FIRST}\n\n{SECOND}"


def test_boilerplate_only_page_returns_empty_text():
    for prefix in (
        "<form>",
        "<div class=sidebar><h2>About</h2>",
        "<div><h2>Comments</h2>",
    ):
        assert extract_page_text(f"{prefix}<p>{OTHER}") == ""


def test_short_blocks_are_classified_by_adjacent_blocks():
    page = f"{NAV_LINKS_HTML}<p>Between menus</p>{NAV_LINKS_HTML}<p>{FIRST}<div>Between prose</div><p>{SECOND}"
    assert extract_page_text(page) == f"{FIRST}\n\nBetween prose\n\n{SECOND}"


def test_stop_words_distinguish_prose_from_keyword_lists():
    keywords = " ".join(word for word in OTHER.split() if len(word) > 3)
    assert (
        extract_page_text(f"<div>{keywords}</div>{NAV_LINKS_HTML}<div>{FIRST}</div>")
        == FIRST
    )


def test_keeps_headline_and_text_after_inline_ad():
    page = """<article><header><h1><a href="/">Title</a></h1><p>By a writer</p></header>
        <p>One.<div class="advert">Buy</div><p>Two.<footer>Tags</footer></article>"""
    assert extract_page_text(page) == "Title\n\nOne.\n\nTwo."


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<title>x</title><script>a="</p><p>b"</script><style>p{}</style><article><!-- <p>c -->
        <p> &lt;b&gt; caf&eacute;&nbsp;&#x1F600; &amp;amp;\n\tun<b>broken</b> <a href=x>link</a>
        <br>next 1 < 2<br> <br>after<svg><text>d</text></svg><button>e</button></article>"""
    assert (
        extract_page_text(page) == "<b> café 😀 &amp; unbroken link next 1 < 2\n\nafter"
    )


def test_falls_back_to_length_for_languages_without_stop_word_list():
    text = "漢字" * 100
    assert extract_page_text(f"{NAV_LINKS_HTML}<p>{text}</p>{NAV_LINKS_HTML}") == text


def test_handles_malformed_and_deeply_nested_html():
    rng = random.Random(0)
    fragments = (
        "<p> </p> <div <a href=x> </a> <li> <td> </tr> </html> <b hidden> <br/>".split()
    )
    fragments += ["<![x", "<!--", "<?", "&#", '"', "word"]
    for _ in range(3_000):
        extract_page_text(
            " ".join(rng.choices([*fragments, "<header>", "<h1>", "<article>"], k=12))
        )
        extract_page_text(
            " ".join(
                rng.choices([*fragments, "<section id=side>", "<h2>", "side"], k=12)
            )
        )
    assert extract_page_text(f"<article>&#{'9' * 5_000};") == "\ufffd"
    assert extract_page_text("<div><b>" * 50_000 + FIRST + "</i>" * 50_000) == FIRST
    for unterminated_tag in ("<a ", "<!--", "<![", "</", "<?"):
        assert extract_page_text(f"<p>{FIRST}" + unterminated_tag * 50_000) == FIRST


def test_main_text_handles_null_empty_duplicate_and_large_pages(spark):
    pages = [
        None,
        "",
        NAV_LINKS_HTML,
        ARTICLE_HTML,
        ARTICLE_HTML,
        f"<p>{FIRST}" * 5_000,
    ]
    pages_df = corpus.add_placeholder_columns(
        make_dataframe(spark, "html string", zip(pages)), "text"
    )
    expected = ["", "", "", ARTICLE_TEXT, ARTICLE_TEXT, "\n\n".join([FIRST] * 5_000)]
    assert rows(pages_df.select(main_text(F.col("html")))) == list(zip(expected))


def test_sample_page_text_matches_article_element(spark, tables):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        block_words = (
            html.unescape(re.sub("<.*?>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    data_dir = str(tables / "sf0.01")
    pages = corpus.read_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert row_multiset(queries.page_texts(spark, data_dir)) == row_multiset(expected)
