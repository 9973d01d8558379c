"""Tests for main text extraction, using synthetic pages with known article text."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelloom.llm.extraction import extract_main_text, extract_article_text
from parcelloom.llm.queries import page_texts
from tests.llm.corpus import (
    generate_text,
    query_corpus,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import executed_plan, collect_sorted_rows


def generate_sentences(seed, count=3):
    return " ".join(
        f"{generate_text((seed, n), 6)}, {generate_text((n, seed), 7)}."
        for n in range(count)
    )


def wrap_in_tags(*texts, tag="p"):
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


STORY = [generate_sentences(n) for n in range(4)]
BODY = wrap_in_tags(*STORY)
TITLE = "<h1>The title</h1>"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
BLURB = generate_sentences("blurb", 1)
REMARKS = [generate_sentences(("remark", n), 4) for n in range(6)]

LAYOUTS = {
    "semantic tags": f"""
        <header><h1>Site</h1>{MENU}</header><main><article><header>{TITLE}<p>By Ann</p></header>
        {BODY}<footer>{BLURB}</footer></article><section id="comments">
        {wrap_in_tags(*REMARKS, tag="article")}</section></main><aside><p>{BLURB}</p></aside>
        <form><p>{BLURB}</p><button>Send</button></form><footer>{BLURB}</footer>""",
    "named divisions": f"""
        <div class="cookieNotice"><p>{BLURB}</p></div><div class="page has-sidebar">
        <div class="post">{TITLE}{wrap_in_tags(*STORY[:2])}<div class="ad-slot"><p>{BLURB}</p></div>
        {wrap_in_tags(*STORY[2:])}<div class="comment-list">{wrap_in_tags(*REMARKS)}</div></div>
        <div id="sidebar">{wrap_in_tags(*REMARKS)}</div></div>""",
    "meaningless names": f"""
        <div class="k1">{MENU}</div><div class="k2">{BLURB}</div><div class="k3">
        <div class="k4">{TITLE}</div><div class="k5">{BODY}<div class="k2">{BLURB}</div>{MENU}</div>
        <div class="k6">{wrap_in_tags(*REMARKS, tag='div class="k7"')}</div>
        <div class="k8"><h3>More</h3><p>{BLURB}</p></div></div>""",
    "divisions as paragraphs": f"""
        <div class="k1">{BLURB}</div>
        <div class="k2">{TITLE}{wrap_in_tags(*STORY, tag="div")}</div>""",
    "nameless divisions": f"""
        <div><p>{BLURB}</p></div><div>{TITLE}{BODY}</div><div>{wrap_in_tags(*REMARKS)}</div>""",
    "a lead of its own and the site's name on top": f"""
        <title>The title - Site</title><div class="k1"><h1>Site</h1>{wrap_in_tags(*[BLURB] * 3)}</div>
        <div class="k2"><h2>The title</h2><div class="k3">{STORY[0]}</div>{wrap_in_tags(*STORY[1:])}
        </div><div class="k4">{wrap_in_tags(*REMARKS, tag="article")}</div>""",
    "sections with anchors": f"""
        <div id="k1"><section id="a">{TITLE}<p>{STORY[0]}<section id="b"><p>{STORY[1]}</section>
        </section><section id="c">{wrap_in_tags(*STORY[2:])}</section></div><div id="k2">{BLURB}""",
    "layout table": f"""
        <table><tr><td class="a">{MENU}{BLURB}<td class="b">{TITLE}{"<br><br>".join(STORY)}
        <tr><td class="c">{BLURB}</table>""",
    "a form around the page": f"<form>{MENU}<div>{TITLE}{BODY}</div></form><div id=x>{BLURB}</div>",
    "a form around a page without a top heading": f"""
        <form><div id="menu">{MENU}</div><div class="post"><h2>The title</h2>{BODY}</div></form>""",
    "a wrapper named after its sidebar": f"""
        <div class="layout sidebar-right"><article>{TITLE}{BODY}</article><aside>{BLURB}</aside>
        </div><div id="comments"><h3>Comments</h3>{wrap_in_tags(*REMARKS)}</div>""",
    "a sidebar that outweighs the article": f"""
        <div class="post"><h2>The title</h2>{BODY}</div>
        <div class="sidebar"><h2>More</h2>{wrap_in_tags(*REMARKS)}</div>""",
    "a state in the article's class": f"""
        <article class="post comments-open">{TITLE}{BODY}</article>
        <div id="comments">{wrap_in_tags(*REMARKS)}</div>""",
    "no end tags": f"<nav>{MENU}</nav><div>{TITLE}<p><b>{'<p><i>'.join(STORY)}",
    "unseen text": f"""
        <title>{BLURB}</title><style>p {{}}</style><div>{TITLE}<script>a = "<p>{BLURB}</p>"</script>
        <!-- <p>{BLURB}</p> --><p hidden>{BLURB}<p style="display: none">{BLURB}</p>{BODY}
        <noscript><p>{BLURB}</p></noscript><select><option>{BLURB}</select></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == " ".join(["The title", *STORY])


def random_page(seed):
    """Return a page with random class names and prose boilerplate, and its article text."""
    rng = random.Random(seed)

    def prose(max_sentences):
        return generate_sentences(rng.random(), rng.randint(1, max_sentences))

    def div(*parts):
        return f'<div class="c{rng.randrange(10**6)}">{"".join(parts)}</div>'

    paragraphs = [prose(5) for _ in range(rng.choice((1, 2, 4, 12)))]
    body = [
        wrap_in_tags(text, tag=rng.choice(["p"] * 6 + ["blockquote"]))
        for text in paragraphs
    ]
    body.insert(rng.randint(0, len(body)), rng.choice(["", div(prose(1)), div(MENU)]))
    article = rng.choice([div(TITLE, *body), div(div(TITLE), div(*body))])
    comment_template = '<div class="r"><div class="w">{}</div><p>{}</p></div>'
    comments = div(
        *[
            comment_template.format(generate_text(n, 2), prose(4))
            for n in range(rng.randrange(9))
        ]
    )
    columns = [
        div(article, comments),
        div("<h3>More</h3>", MENU, wrap_in_tags(prose(2), prose(2))),
    ]
    rng.shuffle(columns)
    page = (
        div(MENU)
        + div(wrap_in_tags(prose(2)))
        + div(*columns)
        + div(wrap_in_tags(prose(2)))
    )
    return page, " ".join(["The title", *paragraphs])


def test_word_f1_on_pages_without_semantic_hints():
    f1_scores = []
    for page, article in map(random_page, range(300)):
        actual = Counter(extract_article_text(page).split())
        expected = Counter(article.split())
        f1_scores.append(
            2 * (actual & expected).total() / (actual.total() + expected.total())
        )
    assert sum(f1_scores) / len(f1_scores) > 0.95


def test_keeps_short_article_elements():
    elements = (
        "<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>Said</p></blockquote><p>End"
    )
    page = f"<div class=a>{BLURB}</div><div class=b>{BODY}<table><tr><td>x<td>y</table>{elements}"
    assert extract_article_text(page) == " ".join([*STORY, "x y Part one two Said End"])


@pytest.mark.parametrize("first, second", [(2, 2), (40, 40), (40, 1), (1, 200)])
@pytest.mark.parametrize(
    "opening", [f"{TITLE}<div class=part1>", f"<div class=part1>{TITLE}"]
)
def test_extracts_full_article_split_across_containers(opening, first, second):
    paragraphs = [generate_sentences(n) for n in range(first + second)] + [
        generate_sentences("end", 1)
    ]
    page = f"""
        <article>{opening}{wrap_in_tags(*paragraphs[:first])}</div>
        <div class=part2>{wrap_in_tags(*paragraphs[first:-1])}</div><div class=part3><p>{paragraphs[-1]}</div>
        </article><div class=k2><p>{BLURB}</p></div>"""
    assert extract_article_text(page) == " ".join(["The title", *paragraphs])


def test_does_not_merge_nested_or_sibling_articles():
    paragraphs = [generate_sentences(n) for n in range(80)]
    page = f"""
        <article>{TITLE}<div class=part1>{wrap_in_tags(*paragraphs[:40])}</div>
        <div class=part2>{wrap_in_tags(*paragraphs[40:])}</div>
        <div class=k1>{wrap_in_tags(*REMARKS, tag="article")}</div></article>
        <article class=k2>{wrap_in_tags(*REMARKS)}</article>"""
    assert extract_article_text(page) == " ".join(["The title", *paragraphs])


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p>\n Caf&eacute; &amp;amp;\t&#x1F600;&nbsp;un<b>bro</b>ken, <a href=x>a&lt;b</a><br>c "
    assert extract_article_text(page) == "Café &amp; 😀 unbroken, a<b c"


def test_handles_boilerplate_only_and_plain_text_pages():
    assert (
        extract_article_text(f"<nav>{MENU}</nav>{MENU}<footer>{BLURB}</footer>") == ""
    )
    assert extract_article_text("just text") == "just text"


def test_keeps_both_dom_paths_when_scores_tie():
    page = "<div class=a>One, two.</div><div class=b>Six, ten.</div>"
    assert extract_article_text(page) == "One, two. Six, ten."


def test_handles_deeply_nested_and_unbalanced_markup():
    assert (
        extract_article_text("<div><b>" * 30_000 + "Deep." + "</i></b>" * 30_000)
        == "Deep."
    )
    assert (
        extract_article_text(f"<p title='&#{'9' * 5000};'>&#{'9' * 5000};<![odd[") != ""
    )


@pytest.mark.parametrize("unclosed", ["<a ", "<!--", "<![", "<script>", "<a b=' "])
def test_parses_unclosed_markup_in_linear_time(unclosed):
    assert extract_article_text("<p>Before. " + unclosed * 300_000) == "Before."


def test_attribute_values_and_self_closing_tags_do_not_hide_text():
    page = """<TITLE>Open<P title='a>b' lang="<p hidden>">One <svg/>two <a href=/x/>3</a> < 4."""
    assert extract_article_text(page) == "One two 3 < 4."


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&;![]-?\"'= x", "<p>", "</p>", "<td>", "</b>", "<b>", "&#"]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_text(parts):
    text = extract_article_text("".join(parts))
    assert text == " ".join(text.split())


def test_page_texts_matches_article_elements_in_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, page in query_corpus(
        sample_dir, "SELECT page_id, url, html FROM pages ORDER BY 1"
    ):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    texts_df = page_texts(spark, sample_dir)
    assert collect_sorted_rows(texts_df) == expected
    assert len(re.findall("Exchange|EvalPython", executed_plan(texts_df))) == 1


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p>Go on.</p>" * 50_000)]
    rows += [(None, "u", "😀")] * 2
    data_dir = write_corpus(tmp_path, pages=rows)
    assert collect_sorted_rows(page_texts(spark, data_dir).drop("text")) == [
        *[(None, "u", 1)] * 2,
        (1, None, 0),
        (2, "u", 0),
        (3, "u", 349_999),
    ]
    pages_df = with_conflicting_columns(spark.read.parquet(f"{data_dir}/pages.parquet"))
    pages_df = pages_df.withColumn("text", F.lit(0))
    empty_text_df = extract_main_text(pages_df.filter("page_id = 1"))
    assert collect_sorted_rows(empty_text_df.select("text", "key")) == [("", "kept")]
    assert extract_main_text(pages_df.filter("page_id = 9")).collect() == []
