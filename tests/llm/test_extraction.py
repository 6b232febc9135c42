"""Test wrapper induction on synthetic sites with known article text."""

import html
import re

import pytest
from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.alignment import SubtreeShape, TemplateSlot, match_trees
from barwright.llm.extraction import SiteWrapper, extract_main_text
from tests.llm.corpus import to_multiset, prose

PAGES_SCHEMA = "page_id long, url string, html string"
LEGAL_BOILERPLATE = "All of the content here is ours, and none of it is advice. " * 30
MENU_HTML = "".join(
    f'<a href="/{name}">{name}</a> ' for name in ("Home", "News", "About", "Shop")
)

LAYOUTS = {
    "semantic": f"""<html><head><title>{{title}}</title><script>var x = "</p>";</script></head>
        <body><header><h1>The Site</h1></header><nav>{MENU_HTML}</nav>
        <div class="cookie-notice">We use cookies.</div>
        <main><article><header><h1>{{title}}</h1></header>{{body}}<div class="ad">{{advert}}</div>
        <form><label>Your name</label><input></form></article>
        <section id="comments"><article><p>{{comment}}</p></article></section></main>
        <aside><p>{{advert}}</p></aside><footer>{LEGAL_BOILERPLATE}</footer></body></html>""",
    "meaningless classes": f"""<div class="q"><div class="k">The Site</div>{MENU_HTML}</div>
        <div class="w"><div class="c"><h1>{{title}}</h1><div class="b">{{body}}
        <div class="s">Tell your friends</div></div></div>
        <div class="r"><h3>Elsewhere</h3><p>{{advert}}</p></div></div>
        <div class="z"><div class="i"><div class="n">A reader</div><p>{{comment}}</p></div></div>
        <div class="l"><p>{LEGAL_BOILERPLATE}</p></div>""",
    "no classes": f"""<div><p>Welcome to the site</p></div>
        <div><h1>{{title}}</h1>{{body}}<p>Thanks for reading</p></div>
        <div>{{advert}}</div><div><h4>Terms</h4><p>{LEGAL_BOILERPLATE}</p></div>""",
    "tables": f"""<table><tr><td>{MENU_HTML}<td><h2>{{title}}</h2>{{body}}<td>{{advert}}
        <tr><td colspan=3>{LEGAL_BOILERPLATE}</table>""",
    "one big form": f"""<form id="page"><div class="layout has-sidebar"><div class="post">
        <div class="post-header"><h1>{{title}}</h1></div><section>{{body}}</section></div>
        <div class="sidebar"><p>{{advert}}</p></div></div><div>{LEGAL_BOILERPLATE}</div></form>""",
}


def make_article(seed):
    lengths = [5] + [30] * (1 + seed % 5)
    return [
        " ".join(prose(100 * seed + k, n_words).split())
        for k, n_words in enumerate(lengths)
    ]


def render_page(layout, blocks, seed=0):
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    extras = {"advert": prose(-seed, 10), "comment": prose(-seed - 1000, 40)}
    return LAYOUTS[layout].format(title=blocks[0], body=body, **extras)


def extract_text_blocks(pages):
    wrapper = SiteWrapper(pages)
    return [wrapper.main_text(markup).split("\n") for markup in pages]


def test_simple_tree_matching_preserves_order_and_depth():
    slot = TemplateSlot(
        "a",
        [
            TemplateSlot("b", [TemplateSlot("x"), TemplateSlot("y")]),
            TemplateSlot("c"),
            TemplateSlot("d", [TemplateSlot("z")]),
        ],
    )
    x, y, z, c = (SubtreeShape(label, ()) for label in "xyzc")
    b = SubtreeShape("b", (x, y))
    size, pairs = match_trees(slot, SubtreeShape("a", (c, b, z)), {})
    assert size == 4 and pairs == {b: slot.children[0]}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("pages", [3, 40])
def test_extracts_articles_from_single_layout_site(layout, pages):
    articles = [make_article(seed) for seed in range(pages)]
    assert (
        extract_text_blocks(
            [render_page(layout, blocks, k) for k, blocks in enumerate(articles)]
        )
        == articles
    )


def test_extracts_articles_from_host_with_multiple_layouts():
    articles = [make_article(seed) for seed in range(30)]
    pages = [
        render_page(list(LAYOUTS)[k // 6], blocks, k)
        for k, blocks in enumerate(articles)
    ]
    assert extract_text_blocks(pages) == articles


def test_removing_unmarked_boilerplate_requires_alignment():
    pages = [render_page("no classes", make_article(seed), seed) for seed in range(3)]
    assert LEGAL_BOILERPLATE.strip() in extract_text_blocks(pages[:1])[0]
    assert extract_text_blocks(pages)[0] == make_article(0)


def test_duplicate_and_revised_articles_are_not_treated_as_template():
    versions = [[*make_article(4), f"Updated {k} times."] for k in range(10)]
    for articles in (
        versions[:1],
        versions[:1] * 5,
        versions,
        [*versions, make_article(1)],
    ):
        pages = [
            render_page("semantic", blocks, k) for k, blocks in enumerate(articles)
        ]
        assert extract_text_blocks(pages) == articles


def test_keeps_line_shared_by_some_articles():
    articles = [
        make_article(seed) + ["A shared licence line."] * (seed % 2)
        for seed in range(12)
    ]
    assert (
        extract_text_blocks(
            [render_page("semantic", blocks, k) for k, blocks in enumerate(articles)]
        )
        == articles
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;amp; b &#233;&#x41; &lt;p&gt;</p>", "a &amp; b éA <p>"),
        ("<p> one\n\t two </p><p></p><p>th<b>re</b>e", "one two\nthree"),
        ("<p><b>open<br><p>next</i></span></p>tail", "open\nnext\ntail"),
        (
            "<article><ul><li>a<li>b<ul><li>c</ul></ul><p>d</p><p>d</p></article>",
            "a\nb\nc\nd\nd",
        ),
        (
            "<p>se<script>1 < 2</script>en<!-- no --><i hidden>no</i></p><style>p{}</style>",
            "seen",
        ),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav>", ""),
        ("<![bogus[ x ]]><p>after</p><div", "after"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>line" * 20_000, "\n".join(["line"] * 20_000)),
        ("<p title='>'>a < b &#" + "9" * 5000 + ";", "a < b \ufffd"),
        ("unfinished" + "<a " * 200_000, "unfinished"),
    ],
    ids=range(12),
)
def test_extracts_text_from_single_page(markup, text):
    assert SiteWrapper([markup]).main_text(markup) == text


@pytest.mark.parametrize("layout", ["semantic", "no classes"])
@pytest.mark.parametrize("depth", [130, 3000])
def test_extracts_articles_nested_in_many_unclosed_elements(layout, depth):
    articles = [make_article(seed) for seed in range(3)]
    pages = [
        "<div>" * depth + render_page(layout, blocks, k)
        for k, blocks in enumerate(articles)
    ]
    pages[0] += "<nav>A menu that only this page has</nav>"
    assert extract_text_blocks(pages) == articles


def test_splits_large_host_and_preserves_edge_case_rows(spark):
    url = "https://u@Site.example:80/"
    site_rows = [
        (k, f"{url}{k}", render_page("tables", make_article(k), k)) for k in range(200)
    ]
    edge_case_rows = [
        (None, None, "<p>a</p>"),
        (201, "::", None),
        (202, "site.example", ""),
        site_rows[0],
    ]
    pages = spark.createDataFrame(site_rows + edge_case_rows, PAGES_SCHEMA)
    pages = pages.withColumns({"host": F.lit(1), "text": F.lit(2)})
    rows = extract_main_text(pages, group_pages=25).collect()
    expected = [(k, "\n".join(make_article(k))) for k in [*range(200), 0]]
    expected += [(None, "a"), (201, ""), (202, "")]
    assert to_multiset((row.page_id, row.text) for row in rows) == to_multiset(expected)
    assert all(row.n_chars == len(row.text) for row in rows)
    assert all(
        row.aligned_pages == (1 if row.page_id in (None, 201) else 201) for row in rows
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_aligns_pages_with_rare_unmarked_layout_when_host_is_split(spark):
    layouts = ["no classes"] * 4 + ["semantic"] * 116
    site_rows = [
        (k, f"//site.example/{k}", render_page(name, make_article(k), k))
        for k, name in enumerate(layouts)
    ]
    pages = spark.createDataFrame(site_rows, PAGES_SCHEMA)
    split_rows = extract_main_text(pages, group_pages=4).collect()
    texts = {row.page_id: row.text.split("\n") for row in split_rows}
    assert texts == {k: make_article(k) for k in range(120)}
    assert to_multiset(split_rows) == to_multiset(
        extract_main_text(pages, group_pages=120)
    )


def test_split_matches_unsplit_for_duplicates_revisions_and_shared_lines(spark):
    rows = []
    for k in range(240):
        blocks = (
            make_article(k % 31)
            + ["A shared line."] * (k % 4)
            + [f"Update {k}."] * (k % 7 == 0)
        )
        markup = render_page(list(LAYOUTS)[k % 5], blocks, k % 11)
        rows += [
            (k, f"//site{k % 3}.example/{copy}", markup) for copy in range(1 + k % 2)
        ]
        rows.append((k, f"//versions.example/{k}", render_page("semantic", blocks, k)))
    pages = spark.createDataFrame(rows + rows[:9], PAGES_SCHEMA)
    unsplit_df = extract_main_text(pages, group_pages=len(rows))
    assert to_multiset(extract_main_text(pages, group_pages=4)) == to_multiset(
        unsplit_df
    )


def test_extracts_sample_pages_with_and_without_semantic_markup(spark, sample_dir):
    def extract_article_text(markup):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>", article_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = queries.read_table(spark, sample_dir, "pages")
    expected = {row.page_id: extract_article_text(row.html) for row in pages.collect()}
    texts = queries.page_texts(spark, sample_dir).select("page_id", "text")
    assert dict(texts.collect()) == expected

    unmarked_html = F.regexp_replace(
        "html", '<(/?)(?:nav|article|footer|div class="ad")>', "<$1div>"
    )
    extracted_df = extract_main_text(pages.withColumn("html", unmarked_html))
    aligned_rows = extracted_df.filter("aligned_pages > 2").collect()
    assert len(aligned_rows) > 100 and all(
        row.text == expected[row.page_id] for row in aligned_rows
    )


@pytest.mark.parametrize(
    ("page_id", "url"), [(9, "https://one.example/9"), (None, None)]
)
def test_duplicate_rows_are_aligned_once_and_all_returned(spark, page_id, url):
    def make_page(seed):
        return f"<nav>{MENU_HTML}</nav><div><p>{prose(seed)}</p></div><footer>{LEGAL_BOILERPLATE}</footer>"

    distinct_rows = [(k, f"https://one.example/{k}", make_page(k)) for k in range(4)]
    distinct_rows += [(page_id, url, make_page(4)), (page_id, url, make_page(5))]
    baseline = to_multiset(
        extract_main_text(
            spark.createDataFrame(distinct_rows, PAGES_SCHEMA), group_pages=8
        )
    )
    duplicated_df = spark.createDataFrame(
        distinct_rows + distinct_rows[-1:] * 500, PAGES_SCHEMA
    )
    (duplicate_row,) = (row for row in baseline if row[2] == " ".join(prose(5).split()))
    assert to_multiset(
        extract_main_text(duplicated_df, group_pages=8)
    ) == baseline + to_multiset([duplicate_row] * 500)
