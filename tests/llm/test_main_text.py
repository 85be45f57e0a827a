"""Tests for main text extraction from HTML. All pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from tabulearn.llm import wrappers
from tabulearn.llm.content_slots import extract_site_texts
from tabulearn.llm.dom import parse
from tabulearn.llm.main_text import extract_main_text
from tabulearn.llm.wrappers import induce_wrapper, assign_shape_hashes, tree_match_score
from tests.compare import assert_same_rows
from tests.llm.samples import generate_prose

PAGES_SCHEMA = "page_id bigint, url string, html string"


def _make_line(seed, num_words):
    return " ".join(generate_prose(seed, num_words).split())


LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{varying}</header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{varying}</div>
        <footer>{varying}</footer><section id="comments">{comments}</section>
        <article><p>{varying}</article></article></main>
        <aside><article>{comments}</article></aside><form>{varying}<button>Go</button></form>""",
    "named boxes": """<div id="cookieBanner">{notice}</div><div class="page with-sidebar">
        <div class="post"><h1>{title}</h1>{body}<div class="share">{varying}</div></div>
        <div class="sidebar"><p>{varying}</div></div><div class="comment-list">{comments}</div>""",
    "nameless boxes": """<div>{links}</div><div><p>{notice}</p><p>{notice}</p></div>
        <div class=c1><div class=c2><h1>{title}</h1>{body}<div class=c3>Print this page</div>
        <ul><li>{links}</ul></div><div class=c4>{comments}</div></div><div>{varying}</div>""",
    "title apart": """<div><div class=t><h1>{title}</h1></div><div class=b>{body}</div>
        <div class=s>{links}</div></div><div>{notice}</div>""",
    "no h1": "<div><p>{notice}</div><div><h2>{title}</h2>{body}</div><div class=x>{varying}</div>",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{links}<td><h1>{title}</h1>{body}
        <tr><td>{varying}</table>""",
    "posts below the text": "<div>{links}</div><div><h1>{title}</h1>{body}<div>{posts}</div></div>",
    "long thread, no h1": """<div><div><h2>{title}</h2>{body}</div><div><h3>{varying}</h3>{posts}
        {posts}</div><div><h4>About</h4><p>{varying}<ul><li>{links}</ul></div></div>""",
    "boxes as paragraphs": "<div>{links}</div><div><h1>{title}</h1>{boxes}</div><p>{varying}",
    "sections": "<div>{varying}</div><div><h1>{title}</h1>{sections}</div><div>{notice}</div>",
    "line breaks": "<table><tr><td>{links}<td><b>{title}</b><br>{lines}<td>{varying}</table>",
    "framed by a form": "<form><div>{links}</div><div><h1>{title}</h1>{body}</div></form>",
    "a form, no h1": "<form><nav>{links}</nav><div><h2>{title}</h2>{body}</div></form>",
    "topics as classes": """<article class="post category-social tag-ads comments-open">
        <h2>{title}</h2>{body}</article><div id=comments>{comments}</div>""",
    "states as classes": """<div class="layout has-sidebar"><div><h2>{title}</h2>{body}</div>
        <div class="sidebar sidebar-open"><p>{notice}</div></div>""",
    "inline inserts": """<article><h1>{title}</h1><ins class=adsbygoogle>{varying}</ins>
        <cookie-banner><p>{notice}</p></cookie-banner>{body}<span class=advert>{varying}</span>""",
}
NON_SEMANTIC_TEMPLATES = {"no h1", "nameless boxes", "title apart"}


def _make_page(layout, seed):
    title = _make_line(seed, 6)
    paragraphs = [_make_line(10 * seed + n, 50) for n in range(2 + seed % 4)]
    body_html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        boxes="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        sections="".join(
            f"<section><p>{paragraph}</section>" for paragraph in paragraphs
        ),
        lines="<br><br>".join(paragraphs),
        posts="".join(
            f"<div><b>Al, {n} May</b><p>{_make_line(seed + n, 70)}</div>"
            for n in (1, 2)
        ),
        links=" | ".join(
            f"<a href='/{n}'>{_make_line(seed + n, 3)}</a>" for n in range(5)
        ),
        notice=_make_line(999, 400),
        varying=_make_line(seed + 500, 12),
        comments="".join(
            f"<div><p>{_make_line(seed + 700 + n, 60)}</div>" for n in range(seed % 7)
        ),
    )
    article = "\n".join([title, *paragraphs])
    return f"<html><head><title>{title}</title></head><body>{body_html}", article


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_every_layout(layout):
    html_pages, articles = zip(
        *(_make_page(layout, seed) for seed in range(1, 8)), strict=True
    )
    assert [text for text, _ in extract_site_texts(html_pages)] == list(articles)


@pytest.mark.parametrize(
    "layout", [name for name in LAYOUTS if name not in NON_SEMANTIC_TEMPLATES]
)
def test_extracts_article_from_single_page_using_markup_cues(layout):
    html, article = _make_page(layout, 6)
    assert extract_site_texts([html]) == [(article, 0)]


def test_extracts_posts_when_page_has_no_other_content():
    posts = [(f"Al, {day} May", _make_line(day, 30)) for day in (1, 2, 3)]
    html = "<div>" + "".join(
        f"<div><b>{byline}</b><p>{text}</div>" for byline, text in posts
    )
    assert extract_site_texts([html])[0][0] == "\n".join(map("\n".join, posts))


def test_detecting_long_unmarked_boilerplate_requires_multiple_pages():
    (html, article), (other_html, _) = _make_page("no h1", 4), _make_page("no h1", 5)
    assert (
        extract_site_texts([html])[0] != (article, 0)
        and extract_site_texts([html])[0][1] == 0
    )
    assert extract_site_texts([html, other_html])[0] == (article, 1)


def test_preserves_duplicate_content_but_removes_site_wide_boilerplate():
    def make_html(*lines):
        return "<article>" + "".join(f"<p>{line}</p>" for line in lines)

    assert [text for text, _ in extract_site_texts([make_html("a", "b")] * 20)] == [
        "a\nb"
    ] * 20
    near_duplicates = [
        make_html("a", "b", "c"),
        make_html("a", "b", "d"),
        make_html("a", "b"),
    ]
    assert [text for text, _ in extract_site_texts(near_duplicates)] == [
        "a\nb\nc",
        "a\nb\nd",
        "a\nb",
    ]
    with_boilerplate = [make_html("Follow us", f"story {i}") for i in range(10)]
    assert extract_site_texts(with_boilerplate) == [
        (f"story {i}", 1) for i in range(10)
    ]


@pytest.mark.parametrize("layout", ["semantic", "table", "long thread, no h1"])
@pytest.mark.parametrize("others", [0, 20])
def test_preserves_article_shared_by_many_near_duplicates(layout, others):
    html, article = _make_page(layout, 3)
    last_line = article.splitlines()[-1]
    near_duplicates = [
        [text.replace(last_line, f"{last_line} edit {i}") for text in (html, article)]
        for i in range(15)
    ]
    html_pages, articles = zip(
        *near_duplicates, *(_make_page(layout, 4 * seed) for seed in range(1, others))
    )
    assert [text for text, _ in extract_site_texts(html_pages)] == list(articles)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        (
            "<p> a \n<b>b</b>c&nbsp;&#x41;&#66;&lt;p&gt;&amp;lt; <P>d<br>e",
            "a bc AB<p>&lt;\nd\ne",
        ),
        (
            "<p>a<script>x='</p><p>no'</script>b<!-- <p>no -->c<style>p{}</STYLE >d",
            "abcd",
        ),
        ("<p title='a>b' x=it's>1 < 2 > 0</p></div></p>", "1 < 2 > 0"),
        (
            "<p>a<span hidden>no<span>no</span>no</span>b<svg><text>no</text></svg>c",
            "abc",
        ),
        (
            "<p>a</p><div style='display: none'><p>no</div><p>b<button>no</p><p>c",
            "a\nb\nc",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre>e  f",
            "a\nb\nc\nd\ne f",
        ),
        ("<p>a<!-- never closed <p>b", "a"),
        ("<p>a&#" + "9" * 5000 + ";b", "a\ufffdb"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>end", "deep\nend"),
        ("<p>a" + "<a b='" * 20_000, "a"),
        ("<p>a<!-->b<!--->c<!-- no --!>d", "abcd"),
        ("<p>a<script src=x://y/>no</script>b<script src='z'/>c<svg/>d", "abcd"),
        (
            "<p id=4ad2>a <a class=sponsored href=/>b</a> c d e<p class=css-1nav>f",
            "a b c d e\nf",
        ),
        ("<p class='" + "a-" * 50_000 + "'>a", "a"),
    ],
    ids=range(16),
)
def test_html_parsing_matches_browser_behaviour(source, text):
    assert extract_site_texts([source, "<div><div>" * 70 + "<p>other"])[0][0] == text


def test_heading_anchor_ids_are_not_boilerplate_markers():
    html = """<article><h1>Trees</h1><p>a<h2 id=related-work>Related work</h2><p>b
        <section id=binary-search><h2>2. Binary search</h2><p>c</section>
        <section id=related-posts><h2>Related posts</h2><p><a href=/>no</a></section>
        <section id=reader-comments><h2>Reader comments</h2><p>no</section>
        <section id=cookie-notice><h2>Cookie notice</h2><p>no</section>"""
    assert (
        extract_site_texts([html])[0][0]
        == "Trees\na\nRelated work\nb\n2. Binary search\nc"
    )


def test_boilerplate_only_page_returns_empty_text():
    html = "<nav>Home</nav><form><h2>Log in</h2><p>Your name</form><div id=comments><p>First"
    assert extract_site_texts([html]) == [("", 0)]


def test_tree_matching_respects_sibling_order_and_depth():
    def count_matched_nodes(left_html, right_html):
        trees = parse(left_html), parse(right_html)
        for tree in trees:
            assign_shape_hashes(tree)
        return tree_match_score(*trees, {}) // 2

    assert count_matched_nodes("<h1>a</h1><p>b", "<h1>c</h1><p>d") == 5
    assert count_matched_nodes("<h1>a</h1><p>b", "<p>b</p><h1>a</h1>") == 3
    assert count_matched_nodes("<div><p>a</div>", "<p>a") == 1
    assert (
        count_matched_nodes(
            "<ul><li>a</ul><ol><li>a<li>b</ol>",
            "<ol><li>a<li>b<li>c</ol><ul><li>a</ul>",
        )
        == 6
    )


def test_optional_elements_do_not_affect_slot_alignment():
    base_tree = parse("<div><h2>a</h2><p>b</div><div>end</div>")
    extended_tree = parse("<div>extra</div><div><h2>c</h2><p>d<p>e</div><div>end</div>")
    induce_wrapper([base_tree, extended_tree], [True, True])
    assert [dict(leaf.slot.texts) for leaf in base_tree.leaves()] == [
        {"a": 1, "c": 1},
        {"b": 1, "d": 1},
        {"end": 2},
    ]


@pytest.mark.parametrize("lengths", [(5, 100), (100, 5), (3, 700, 60, 4)])
@pytest.mark.parametrize("is_table_held", [True, False])
def test_removes_boilerplate_after_articles_of_any_length(
    monkeypatch, lengths, is_table_held
):
    if not is_table_held:
        monkeypatch.setattr(wrappers, "_TABLE_CELLS", 1)
    articles = [
        [f"story {length}, line {n}" for n in range(length)] for length in lengths
    ]
    html_pages = [
        f"<article><p>{'<p>'.join(lines)}<div class=c3>Print this page</div>"
        f"<ul class=comments>{'<li>Nice' * num_comments}</ul>"
        for num_comments, lines in enumerate(articles, 1)
    ]
    assert [text for text, _ in extract_site_texts(html_pages)] == list(
        map("\n".join, articles)
    )


def test_very_long_pages_are_not_truncated():
    lines = [f"line {i}" for i in range(6000)]
    html_pages = [
        "".join(
            f"<{tags[n % 3]}>{line}{suffix}</{tags[n % 3]}>"
            for n, line in enumerate(lines)
        )
        for tags, suffix in [(("p", "h2", "pre"), ""), (("h2", "p", "p"), "!")]
    ]
    assert extract_site_texts(html_pages)[0][0] == "\n".join(lines)


def test_extracts_text_for_every_row_regardless_of_partitioning(spark):
    page_specs = [("busy", "no h1", seed) for seed in range(90)]
    # Each layout has three distinct articles, and two of the layouts share a host.
    page_specs += [
        (layout[:4], layout, seed) for seed, layout in enumerate([*LAYOUTS] * 3, 1)
    ]
    rows = [
        (page_id, f"https://{host}.example/{seed}", *_make_page(layout, seed))
        for page_id, (host, layout, seed) in enumerate(page_specs)
    ]
    rows += [
        rows[0],
        (None, None, "<p>a", "a"),
        (None, "nowhere", None, ""),
        (7, "x://y", "", ""),
    ]
    pages_df = spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        {"text": F.lit(1), "site": F.lit("mine"), "part": F.lit(2)}
    )
    for num_partitions in (1, 5):
        extracted_df = extract_main_text(
            pages_df.repartition(num_partitions), cohort_pages=8
        )
        assert extracted_df.columns == [
            "page_id",
            "url",
            "site",
            "part",
            "text",
            "n_template_blocks",
        ]
        expected = [(page_id, url, "mine", 2, text) for page_id, url, _, text in rows]
        assert_same_rows(extracted_df.drop("n_template_blocks").collect(), expected)


@pytest.mark.parametrize("cohort_pages", [64, 6])
def test_boilerplate_detection_is_consistent_across_pages_of_a_host(
    spark, cohort_pages
):
    rows = []
    for num_pages in (65, 70, 129):
        for n in range(num_pages):
            html = f"<article><p>Follow us<p>story {n}"
            rows.append((f"x://signed{num_pages}.example/{n}", html, f"story {n}", 1))
            rows.append(
                (f"x://notice{num_pages}.example/{n}", *_make_page("no h1", n), 1)
            )
    # A line that appears on only half of a host's pages is retained, even if those pages come first.
    for n in range(128):
        line = "Sport" if n < 64 else f"topic {n}"
        page = f"<article><p>{line}<p>story {n}", f"{line}\nstory {n}", int(n < 64)
        rows.append((f"x://half.example/{n:03}", *page))
    pages_df = spark.createDataFrame(
        [row[:2] for row in rows], "url string, html string"
    ).coalesce(2)
    extracted_df = extract_main_text(pages_df, cohort_pages=cohort_pages)
    assert_same_rows(
        extracted_df.collect(), [(url, *expected) for url, _, *expected in rows]
    )


def test_duplicate_pages_do_not_cause_partition_skew(spark, as_if_large):
    duplicates_df = spark.range(3000).selectExpr(
        "id AS `page.id`",
        "'x://a.example/' AS url",
        "'<p>a' AS html",
        "map(1, 2) AS extra",
    )
    extracted_df = extract_main_text(duplicates_df, cohort_pages=8).where("text = 'a'")
    partition_sizes = (
        extracted_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.sum() == 3000 and partition_sizes.max() < 750


def test_preserves_passthrough_columns_of_any_name_and_type(spark):
    extra_columns = [
        "1 AS twice",
        "2 AS twice",
        "3 AS `a``b.c`",
        "parse_json('[4]') AS headers",
    ]
    pages_df = spark.range(1).selectExpr(
        "'x://a/' AS url", "'<p>a' AS html", *extra_columns
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [
        *pages_df.drop("html").columns,
        "text",
        "n_template_blocks",
    ]
    assert list(map(str, extracted_df.first())) == [
        "x://a/",
        "1",
        "2",
        "3",
        "[4]",
        "a",
        "0",
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
