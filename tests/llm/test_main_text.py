"""Test that induced wrappers match their training pages and extract the article text.

All pages are synthetic, except those from the sample table.
"""

import html
import random
import re
from functools import reduce

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwatch.llm import main_text, queries, wrappers
from lotwatch.llm.html_tokens import OpenToken, tokens
from lotwatch.llm.tables import PAGES
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.llm.sites import STYLES, make_site_page
from tests.rows import arrow, make_df, load

MENU = "<ul><li><a href=/>Home</a><li><a href=/n>{0}</a><li><a href=/c>Contact</a></ul>"
LEGAL_BOILERPLATE = "Use of this site means that you accept its terms. " * 30
TEMPLATES = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{{article}}
        <form><p>Your address</p></form><footer>Filed under {{0}}</footer></article>
        <section id=comments><article><p>{{1}}</article></section></main><aside>{{1}}</aside>""",
    "named": f"""<form><div class="page has-sidebar"><div class=top-menu>{MENU}</div>
        <div class=cookie-notice>{{0}}</div><div class=post>{{article}}<div class=ad>{{0}}</div>
        </div><div class=comment-list><p>{{1}}</div><div id=footer>{LEGAL_BOILERPLATE}</div></div></form>""",
    "nameless": f"""<div>{MENU}</div><div><div>{{article}}<div>Tell a friend</div></div>
        <div><h3>Elsewhere</h3>{MENU}</div></div><div><p>{LEGAL_BOILERPLATE}</p></div>""",
    "obscure": f"""<div class=q7><h1>Site</h1>{MENU}</div><div class=z2>{{article}}</div>
        <div class=k9><div class=k1><b>Ann</b><p>{{1}}</div><div class=k1><b>Bo</b><p>{{0}}</div>
        </div><div class=m4>{LEGAL_BOILERPLATE}</div>""",
    "flat": f"""<div><h1>Site</h1>{MENU}</div>{{article}}<div><h3>What you say</h3>
        <div><i>{{0}}</i><p>{{1}}</div><div><i>Bo</i><p>{{0}}</div></div><div>{LEGAL_BOILERPLATE}</div>""",
    "teaser": "<div>{article}</div><div><article><p>{0}</p></article></div>",
    "table": f"<table><tr><td>{MENU}<td>{{article}}<td>{{0}}<tr><td colspan=3>{LEGAL_BOILERPLATE}</table>",
}


def page(template, number):
    """Return the HTML of a synthetic page and its expected article text."""
    tags = ["h1", "p", *["h2", "p", "blockquote", "p"][: number % 5]]
    texts = [
        generate_text(100 * number + n, 4 if tag[0] == "h" else 50)
        for n, tag in enumerate(tags)
    ]
    article = "".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, texts))
    noise = generate_text(-1 - number, 3), generate_text(-100 - number, 90)
    return TEMPLATES[template].format(*noise, article=article), "\n".join(texts)


def induce_wrapper(pages):
    return reduce(
        wrappers.generalise, (wrappers.page_expression(markup)[0] for markup in pages)
    )


def as_pattern(term):
    if term.tag == wrappers.TEXT:
        return "T" + "?" * term.optional
    parts = list(map(as_pattern, term.parts))
    for first, last in term.loops:
        parts[first] = "(?:" + parts[first]
        parts[last] += ")+"
    return f"(?:<{term.tag}>{''.join(parts)}/)" + "?" * term.optional


def test_mismatches_generalise_to_text_fields_optionals_and_loops():
    wrapper = induce_wrapper(
        [
            "<h1>Books</h1><h2>Ann</h2><dl><dt>a<dd>b</dl>",
            "<h1>Books</h1><h2>Bo</h2><p>New!</p><dl><dt>c<dd>d<dt>e<dd>f</dl>",
        ]
    )
    expected = (
        "<body><h1>#FIXED</h1> <h2>#TEXT</h2> <p>#FIXED</p>? "
        "<dl>(<dt>#TEXT</dt> <dd>#TEXT</dd>)+</dl></body>"
    )
    assert str(wrapper) == str(wrappers.loads(wrappers.dumps(wrapper))) == expected


TREES = st.recursive(
    st.sampled_from(["a", "b"]),
    lambda children: st.builds(
        lambda tag, parts: f"<{tag}>{''.join(parts)}</{tag}>",
        st.sampled_from(["div", "section", "blockquote", "ul"]),
        st.lists(children, min_size=1, max_size=4),
    ),
    max_leaves=7,
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(TREES, max_size=3).map("".join), min_size=1, max_size=4))
def test_wrapper_matches_all_training_pages(pages):
    partial_wrappers = [
        induce_wrapper(subset) for subset in (pages[::2], pages[1::2]) if subset
    ]
    pattern = as_pattern(reduce(wrappers.generalise, partial_wrappers))
    for markup in pages:
        stream = (
            f"<{t.tag}>" if isinstance(t, OpenToken) else "T" if t else "/"
            for t in tokens(markup)
        )
        assert re.fullmatch(pattern, f"<body>{''.join(stream)}/")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <div> </div> <a <!-- > = ' x &# <script>".split()
        )
    )
)
def test_arbitrary_markup_yields_balanced_token_stream(fragments):
    stream = list(tokens("".join(fragments)))
    assert stream.count(None) == sum(isinstance(token, OpenToken) for token in stream)
    assert isinstance(main_text.main_text("".join(fragments).encode(), None), str)


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_article_without_boilerplate(template):
    pages = [page(template, number) for number in range(9)]
    wrapper = induce_wrapper(markup for markup, _ in pages[:6])
    for markup, article in pages:
        assert main_text.main_text(markup.encode(), wrapper) == article


@pytest.mark.parametrize("style", STYLES)
def test_extracts_article_from_random_layouts(style):
    for site in range(60):
        pages = [make_site_page(style, site, number) for number in range(3 + site % 9)]
        wrapper = induce_wrapper(markup for markup, _ in pages)
        for markup, article in pages:
            assert main_text.main_text(markup.encode(), wrapper) == article


def test_keeps_unseen_text_in_fixed_wrapper_node():
    def make_quote_page(number, quote):
        return f"<article><p>{generate_text(number, 30)}<blockquote>{quote}</article>"

    wrapper = induce_wrapper(make_quote_page(number, "motto") for number in range(4))
    assert main_text.main_text(
        make_quote_page(5, "motto").encode(), wrapper
    ) == generate_text(5, 30)
    assert (
        main_text.main_text(make_quote_page(5, "news").encode(), wrapper)
        == f"{generate_text(5, 30)}\nnews"
    )


def test_keeps_heading_shared_by_few_articles():
    pages = [
        f"<article><p>{generate_text(n, 30)}{'<h2>Summary' * (n < 3)}</article>"
        for n in range(20)
    ]
    assert (
        main_text.main_text(pages[0].encode(), induce_wrapper(pages))
        == f"{generate_text(0, 30)}\nSummary"
    )


def test_removes_multilingual_boilerplate():
    translations = ["Tell a friend", "Weitersagen", "Partager"] * 2
    pages = [
        f"<h1>{n}</h1><p>{generate_text(n, 30)}</p><div>{text}</div>"
        for n, text in enumerate(translations)
    ]
    assert (
        main_text.main_text(pages[1].encode(), induce_wrapper(pages))
        == f"1\n{generate_text(1, 30)}"
    )


def test_removes_fixed_heading_with_its_boilerplate_block():
    boilerplate = "<h4>Share this</h4><div class=share>Now</div><h3>Our motto</h3><div>Onward</div>"
    pages = [
        f"<article><h1>{n}</h1><p>{generate_text(n, 30)}</p>{boilerplate}</article>"
        for n in range(2)
    ]
    assert (
        main_text.main_text(pages[0].encode(), induce_wrapper(pages))
        == f"0\n{generate_text(0, 30)}"
    )


def test_large_wrapper_counts_all_pages_and_learns_new_layout():
    nested_markup = "text"
    for _ in range(3):
        nested_markup = "".join(
            f"<section class=k{n}>{nested_markup}</section>" for n in range(22)
        )
    large_wrapper = induce_wrapper([f"<p>same</p>{nested_markup}"] * 4)
    assert len(list(large_wrapper.walk())) > 20_000
    wrapper = wrappers.generalise(
        large_wrapper, induce_wrapper(["<h1>new</h1><p>other"])
    )
    assert list(map(str, wrapper.parts[:-22])) == ["<h1>#FIXED</h1>?", "<p>#TEXT</p>"]
    assert wrapper.parts[1].parts[0].pages == 5

    pages = [page("nameless", number) for number in range(6)]
    wrapper = wrappers.generalise(
        wrapper, induce_wrapper(markup for markup, _ in pages)
    )
    for markup, article in pages:
        assert main_text.main_text(markup.encode(), wrapper) == article


@pytest.mark.parametrize("boxes", [60, 600])
@pytest.mark.parametrize(
    "name", ["k{box}x", "k{box}x{page}"], ids=["shared names", "own names"]
)
def test_removes_boilerplate_among_many_distinct_content_blocks(boxes, name):
    def make_block_page(number):
        texts = [generate_text(1000 * number + n, 8) for n in range(boxes + 7 * number)]
        block_ids = (name.format(box=n, page=number) for n in range(len(texts)))
        blocks = [
            f"<div id={block_id}>{text}</div>"
            for block_id, text in zip(block_ids, texts)
        ]
        blocks.insert(boxes // 2, "<div class=z>Tell a friend</div>")
        return f"<article>{''.join(blocks)}</article>", "\n".join(texts)

    pages = [make_block_page(number) for number in range(4)]
    wrapper = induce_wrapper(markup for markup, _ in pages)
    for markup, article in pages:
        assert main_text.main_text(markup.encode(), wrapper) == article


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{post}</article><section><article><p>{0}</article><article><p>{1}</section>",
        "<main><article>{post}</article><div><article><p>{0}</article><article><p>{1}</div></main>",
        "<article>{post}<section><article><p>{0}</article><article><p>{1}</section></article>",
    ],
    ids=["beside", "beside in main", "nested"],
)
def test_excludes_unlabelled_comments_longer_than_tagged_article(layout):
    markup = layout.format(
        generate_text(1, 200),
        generate_text(2, 200),
        post=f"<h1>Title</h1><p>{generate_text(3, 40)}",
    )
    assert (
        main_text.main_text(markup.encode(), None) == f"Title\n{generate_text(3, 40)}"
    )


@pytest.mark.parametrize("comments", [1, 2, 48, 49, 600])
@pytest.mark.parametrize(
    "layout, own_id",
    [
        ("{post}<div>{remarks}</div>", "k{number}x"),
        ("{post}<div><h3>Responses</h3>{remarks}</div>", "{letters}"),
        ("{post}{remarks}", "c{number}"),
        ("<article>{post}<section>{remarks}</section></article>", "c-{number}"),
    ],
)
def test_excludes_any_number_of_comments_with_unique_ids(comments, layout, own_id):
    ids = (own_id.format(number=n, letters="q" * (n + 1)) for n in range(comments))
    comments_html = "".join(
        f"<div id={i}><b>Ann</b><p>{generate_text(n, 20)}</div>"
        for n, i in enumerate(ids)
    )
    markup = layout.format(
        post=f"<h1>Title</h1><p>{generate_text(999, 40)}</p>", remarks=comments_html
    )
    assert (
        main_text.main_text(markup.encode(), None) == f"Title\n{generate_text(999, 40)}"
    )


# (HTML template, expected "|"-separated lines), with placeholders for title t and texts a, b and c.
FULL_ARTICLE_CASES = {
    "social post": (
        "<article class='post social'><h2>{t}</h2><p>{a}</article>",
        "{t}|{a}",
    ),
    "only social": (
        "<div class=social><h2>{t}</h2><p>{a}</div><div class=ad>{b}</div>",
        "{t}|{a}",
    ),
    "in a form": (
        "<form><div><h2>{t}</h2><p>{a}</div><div class=ad>{b}</div></form>",
        "{t}|{a}",
    ),
    "untitled in a form": ("<form><p>{a}<p>{b}</form>", "{a}|{b}"),
    "comments open": (
        "<h1>{t}</h1><div class='post-body comments-open'><p>{a}</div>",
        "{t}|{a}",
    ),
    "related work": (
        "<article><h1>{t}</h1><p>{a}<section id=related-work><h2>Related work</h2><p>{b}</section>"
        "<div class=related-posts><p>{c}</div></article>",
        "{t}|{a}|Related work|{b}",
    ),
    "in a sentence": (
        "<h1>{t}</h1><p>{a} <span class=share-price>$5</span> <i class=menu>File</i> {b}",
        "{t}|{a} $5 File {b}",
    ),
    "shared headings": (
        "<div><h1>{t}</h1><p>{a}<h2>Ingredients</h2><ul><li>{b}</ul><h3>Method</h3><p>{c}</div>",
        "{t}|{a}|Ingredients|{b}|Method|{c}",
    ),
    "shared labels": (
        "<article><h1>{t}</h1><p>{a}<table><tr><th>Name<tr><td>{b}</table><dl><dt>Note<dd>{c}</dl>",
        "{t}|{a}|Name|{b}|Note|{c}",
    ),
    "references": (
        "<div><h1>{t}</h1><p>{a}<h2>Sources</h2><ol><li><a href=/>{b}</a><li><a href=/>{c}</a>",
        "{t}|{a}|Sources|{b}|{c}",
    ),
    "title before the mark": (
        "<main><h1>{t}</h1><article><p>{a}</article></main>",
        "{t}|{a}",
    ),
    "linked title": (
        "<article><header><h2><a href=/>{t}</a></header><p>{a}</article>",
        "{t}|{a}",
    ),
    "body named social": (
        "<h1>{t}</h1><div class=social><p>{a}<p>{b}</div>",
        "{t}|{a}|{b}",
    ),
    "section on a menu": (
        "<h1>{t}</h1><p>{a}<section id=menu><h2>The menu</h2><p>{b}</section><p>{c}",
        "{t}|{a}|The menu|{b}|{c}",
    ),
    "boxed heading": (
        "<article><h1>{t}</h1><p>{a}<div><h2>Ingredients</h2></div><ul><li>{b}</ul></article>",
        "{t}|{a}|Ingredients|{b}",
    ),
    "short lead": (
        "<h1>{t}</h1><p>{a}</p><div><div><p class=lead>{t}<p>{b}<p>{c}</div></div>",
        "{t}|{a}|{t}|{b}|{c}",
    ),
    "lead box": (
        "<div><h1>{t}</h1><p>{a}</div><div><p>{b}<p>{c}</div>",
        "{t}|{a}|{b}|{c}",
    ),
    "title alone": (
        "<article><h1>{t}</h1></article><div class=comments><p>{a}</div>",
        "{t}",
    ),
    "nested list": (
        "<h1>{t}</h1><p>{a}</p><div><ul><li>{t}<ul><li>{b}</ul></ul></div>",
        "{t}|{a}|{t}|{b}",
    ),
    "section of references": (
        "<article><h1>{t}</h1><p>{a}<section><h2>Sources</h2><ul><li><a href=/>{b}</a></section>",
        "{t}|{a}|Sources|{b}",
    ),
}


@pytest.mark.parametrize("host_pages", [1, 2, 3, 6])
@pytest.mark.parametrize(
    "markup, lines", FULL_ARTICLE_CASES.values(), ids=FULL_ARTICLE_CASES
)
def test_keeps_article_content_that_resembles_boilerplate(markup, lines, host_pages):
    page_fields = [
        {
            name: generate_text(10 * n + i, 40 if i else 4)
            for i, name in enumerate("tabc")
        }
        for n in range(host_pages)
    ]
    pages = [
        f"<nav>{MENU.format('News')}</nav>{markup.format(**fields)}"
        for fields in page_fields
    ]
    for page_html, fields in zip(pages, page_fields):
        extracted = main_text.main_text(page_html.encode(), induce_wrapper(pages))
        assert extracted == lines.format(**fields).replace("|", "\n")


@pytest.mark.parametrize("copies", [2, 3, 9])
@pytest.mark.parametrize("others", [0, 1])
@pytest.mark.parametrize("words", [3, 40])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_article_shared_by_near_duplicate_pages(copies, others, words, tag):
    def make_snapshot(number, crawl_id):
        lines = [
            generate_text(number, 4),
            generate_text(number + 1, 60),
            generate_text(number + 2, 30),
        ][: 3 - number // 10]
        blocks = "".join(
            f"<{t}>{line}</{t}>" for t, line in zip(["h1", "p", "blockquote"], lines)
        )
        return (
            f"<{tag}>{blocks}</{tag}><div>{generate_text(-crawl_id, words)}</div>",
            "\n".join(lines),
        )

    pages = [make_snapshot(10 * (i >= copies), i + 50) for i in range(copies + others)]
    wrapper = induce_wrapper(markup for markup, _ in pages)
    for markup, article in pages:
        assert main_text.main_text(markup.encode(), wrapper) == article


def test_interview_in_tagged_article_is_not_classified_as_comments():
    turns = "<div><div><b>Ann</b><p>Why?</div><div><b>Bo</b><p>Because.</div></div>"
    markup = f"<article><h1>Title</h1><p>Lead</p>{turns}</article>"
    assert (
        main_text.main_text(markup.encode(), None)
        == "Title\nLead\nAnn\nWhy?\nBo\nBecause."
    )


def test_unlabelled_boilerplate_is_misclassified_without_wrapper():
    assert (
        main_text.main_text(page("nameless", 0)[0].encode(), None)
        != page("nameless", 0)[1]
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p> a&amp;lt;\n\t<B>b</b>c&#233;&nbsp;<br>d < e<p title='>'>f",
            "a&lt; bcé\nd < e\nf",
        ),
        ("<title>t</title><script>'</p><p>x'</script><!-- <p>y --><p>z<style>p{}", "z"),
        (
            "<p>a <span class=ad>b <span>c</span> d</span>e<p hidden>f<p>g<button>h",
            "a e\ng",
        ),
        ("<nav>menu</nav><article></article><footer>foot</footer>", ""),
        (
            "<article><header><h1>a</h1></header><table><tr><td>b<td>c</table>",
            "a\nb\nc",
        ),
        ("<article><p>first</article><article class=b><p>other</article>", "first"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article class='tag-social'><h2 id=related-work>a</h2><p>b</article>",
            "a\nb",
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
    ],
    ids=[
        "text",
        "unseen",
        "hidden",
        "no article",
        "own header",
        "tie",
        "deep",
        "topic",
        "number",
    ],
)
def test_extracts_single_page_without_wrapper(markup, text):
    assert main_text.main_text(markup.encode(), None) == text


@pytest.mark.parametrize("depth", [64, 5000])
@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_article_from_deeply_nested_markup(template, depth):
    pages = [page(template, number) for number in range(6)]
    pages = [("<div>" * depth + markup, article) for markup, article in pages]
    wrapper = wrappers.loads(
        wrappers.dumps(induce_wrapper(markup for markup, _ in pages))
    )
    for markup, article in pages:
        assert main_text.main_text(markup.encode(), wrapper) == article


@pytest.mark.parametrize(
    "layout",
    [
        "<nav>{deep}{links}</nav>{post}<p hidden>unseen",
        "{links}{deep}{post}{deep}",
        "{post}<section class=comments>{deep}<p>A remark</section>",
        "<form>{deep}{post}<aside>{deep}<p>Elsewhere</aside></form>",
        "<p>Before<article>{post}{deep}<article>{deep}<p>A remark</article></article><p>After",
    ],
    ids=["menu", "unnamed menu", "comments", "page in a form", "marked article"],
)
def test_deep_nesting_preserves_element_roles(layout):
    parts = dict(
        links="<a href=/>Section</a> " * 200,
        post=f"<h1>Title</h1><p>{generate_text(3, 40)}</p>",
    )
    markup = ("{deep}" + layout).format(deep="<div>" * 500, **parts)
    assert (
        main_text.main_text(markup.encode(), None) == f"Title\n{generate_text(3, 40)}"
    )


def test_infers_wrapper_per_host_and_handles_edge_case_pages(spark, at_scale):
    paragraphs = [generate_text(number, 20) for number in range(5000)]
    cases = [
        *(
            (f"HTTP://u@{t}.example:80/{n}", *page(t, n))
            for t in TEMPLATES
            for n in range(8)
        ),
        *[("http://copies.example", *page("semantic", 3))] * 4,
        *(
            (None, None, ""),
            ("no url", "", ""),
            (None, "<p>".join(["", *paragraphs]), "\n".join(paragraphs)),
        ),
    ]
    rows = (dict(url=url, html=markup) for url, markup, _ in cases)
    pages = with_colliding_columns(make_df(spark, PAGES, *rows)).withColumn(
        "text", F.lit(1)
    )
    inferred = main_text.infer_wrappers(pages)
    assert inferred.count() == len(TEMPLATES) + 2
    extracted = main_text.extract_main_text(pages, inferred)
    assert_rows(
        extracted.select("url", "text"), [(url, text) for url, _, text in cases]
    )
    assert_colliding_columns_preserved(extracted)


def test_multi_layout_host_extraction_is_independent_of_partitioning(
    spark, monkeypatch
):
    cases = [
        (
            f"http://{style}{site // 3}.example/{site}/{number}",
            *make_site_page(style, site, number),
        )
        for style in ("opaque", "bare")
        for site in range(100, 130)
        for number in range(6)
    ]
    inferred = []
    for num_partitions, open_shapes in ((1, 512), (5, 3)):
        monkeypatch.setattr(main_text, "_OPEN_SHAPES", open_shapes)
        shuffled = random.Random(num_partitions).sample(cases, len(cases))
        pages = make_df(
            spark, PAGES, *(dict(url=url, html=markup) for url, markup, _ in shuffled)
        )
        extracted = main_text.extract_main_text(pages.repartition(num_partitions))
        assert_rows(
            extracted.select("url", "text"), [(url, text) for url, _, text in cases]
        )
        inferred.append(main_text.infer_wrappers(pages.repartition(num_partitions)))
    assert_rows(*inferred)


def test_query_uses_wrappers_to_remove_boilerplate(spark, at_scale, tmp_path, capsys):
    cases = [(f"http://a.example/{n}", *page("nameless", n)) for n in range(3)]
    rows = [dict(url=url, html=markup) for url, markup, _ in cases]
    pq.write_table(arrow(PAGES, rows), tmp_path / "pages.parquet")
    result = queries.page_main_text(spark, str(tmp_path))
    result.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any("html#" in columns for columns in shuffle_inputs)
    assert_rows(result.select("url", "text"), [(url, text) for url, _, text in cases])

    pages = make_df(spark, PAGES, *rows)
    empty_wrappers = main_text.infer_wrappers(PAGES.empty(spark))
    baseline = main_text.extract_main_text(pages, empty_wrappers)
    assert not {row.text for row in baseline.collect()} & {text for *_, text in cases}


def test_query_extracts_article_blocks_from_sample_pages(spark, large_dir):
    def build_expected_row(row):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        blocks = re.split("</?(?:h1|p|br)>", article)
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return row["page_id"], row["url"], text, len(text)

    assert_rows(
        queries.page_main_text(spark, large_dir),
        map(build_expected_row, load(large_dir, PAGES)),
    )


def test_empty_pages_table(spark):
    assert main_text.extract_main_text(PAGES.empty(spark)).collect() == []
