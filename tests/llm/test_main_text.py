"""Test main text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursecast.llm.html_blocks import split_blocks
from coursecast.llm.main_text import (
    BlockRules,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from tests.llm.made_up import make_df_with_conflicting_columns
from tests.support import sort_records, rows

SENTENCE = (
    "The river rose in the night and by morning it had covered the road to the mill."
)
PROSE = " ".join([SENTENCE] * 3)
OTHER_PROSE = " ".join(
    ["We use cookies so that you can have the best of this site."] * 5
)
KEYWORDS = " ".join(["cheap flights hotels deals"] * 8)
LINKS = (
    '<ul><li><a href="/">Home</a><li><a href="/news">All the news of the day</a></ul>'
)


@pytest.mark.parametrize(
    ("html", "label"),
    [
        (PROSE, "good"),
        (SENTENCE, "plausible"),
        ("Read on.", "short"),
        (KEYWORDS, "bad"),
        (f'<a href="/">{PROSE}</a> {PROSE}', "bad"),
    ],
)
def test_classifies_blocks_by_length_stop_words_and_links(html, label):
    (block,) = split_blocks(html)
    assert classify_block(block, BlockRules(), in_article=False) == label


def test_short_blocks_inherit_neighbour_labels_without_semantic_markup():
    page = f"""<div>Daily Paper</div>{LINKS}<div>Monday</div>{LINKS}
        <div><h2>Flood</h2><p>{PROSE}<p>Nobody was hurt.<p>{PROSE}<p>{SENTENCE}<p>More soon.</div>
        <div><p>Printed at noon</div><h3>See also</h3>{LINKS}<p>{SENTENCE}</p><p>{KEYWORDS}</p>"""
    assert (
        extract_page_text(page)
        == f"Flood {PROSE} Nobody was hurt. {PROSE} {SENTENCE} More soon."
    )


@pytest.mark.parametrize("wrapper", ["div", "article"])
@pytest.mark.parametrize(
    "furniture",
    [
        "nav",
        "aside",
        "footer",
        "form",
        "script",
        "style",
        'div class="cookie-notice"',
        'section id="readerComments"',
        'p class="ad"',
        'div style="display: none"',
    ],
)
def test_removes_boilerplate_that_resembles_prose(wrapper, furniture):
    boilerplate = f"<{furniture}>{OTHER_PROSE}</{furniture.split()[0]}>"
    body = f"<header>{OTHER_PROSE}</header>{boilerplate}<{wrapper}><p>{PROSE}</p>{boilerplate}</{wrapper}>"
    assert (
        extract_page_text(
            f'<title>T</title><body class="ad"><div class="has-sidebar">{body}'
        )
        == PROSE
    )


@pytest.mark.parametrize(
    "wrapper",
    ["form", 'div class="content-sidebar-wrap"', 'article class="post comments-open"'],
)
def test_keeps_article_inside_wrapper_with_boilerplate_name(wrapper):
    comments = f'<div class="comments"><article><p>{OTHER_PROSE}</article></div>'
    page = f"<nav>{LINKS}</nav><{wrapper}><h1>Flood</h1><p>{PROSE}</p>{comments}"
    assert extract_page_text(page) == f"Flood {PROSE}"


@pytest.mark.parametrize("header", ["header", 'div id="masthead"'])
def test_boilerplate_only_page_returns_empty_text(header):
    header_html = (
        f"<{header}><h1>Daily Paper</h1><p>{OTHER_PROSE}</{header.split()[0]}>"
    )
    assert (
        extract_page_text(f"<form>{header_html}<footer>{OTHER_PROSE}</footer></form>")
        == ""
    )


def test_article_tag_keeps_short_and_non_prose_blocks_but_drops_link_lists():
    page = f"<p>{OTHER_PROSE}<article><h1>Fares</h1><p>{KEYWORDS}<p>End.<h2>More</h2>{LINKS}"
    assert extract_page_text(page) == f"Fares {KEYWORDS} End."


@pytest.mark.parametrize("wrapper", ["div", "article"])
@pytest.mark.parametrize(
    "title", ["2 Replies to Flood", "Reader comments", "Kommentare (12)"]
)
def test_detects_untagged_comment_sections_by_heading(wrapper, title):
    comments = f"<h2>{title}</h2><p>{OTHER_PROSE}<h3>A visitor</h3><p>{OTHER_PROSE}"
    page = f"<{wrapper}><h1>Flood</h1><p>{PROSE}{comments}<h2>Update</h2><p>{PROSE}"
    assert extract_page_text(page) == f"Flood {PROSE} Update {PROSE}"


def test_keeps_text_after_leading_comment_count_and_in_section_about_comments():
    page = f"<article><h1>Syntax</h1><h4>3 comments</h4><p>{PROSE}<h2>Comments</h2><p>{PROSE}"
    assert extract_page_text(page) == f"Syntax 3 comments {PROSE} Comments {PROSE}"


def test_teaser_in_article_tag_does_not_replace_main_text():
    assert (
        extract_page_text(f"<div><p>{PROSE}</div>{LINKS}<article>Next: fares</article>")
        == PROSE
    )


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("between", ["", LINKS])
def test_applies_block_rules_to_body_outside_tagged_headline_and_lead(tag, between):
    body = (
        f"<div><p>{PROSE}<p>Nobody was hurt.<p>{SENTENCE}</div><p>{KEYWORDS}</p>{LINKS}"
    )
    page = f"<{tag}><h1>Flood</h1><p>{SENTENCE}</{tag}>{between}{body}"
    assert (
        extract_page_text(page)
        == f"Flood {SENTENCE} {PROSE} Nobody was hurt. {SENTENCE}"
    )
    strict_rules = BlockRules(low_stop_density=0.9, high_stop_density=0.9)
    assert extract_page_text(page, strict_rules) == f"Flood {SENTENCE}"


def test_keeps_body_above_tagged_headline():
    page = f"{LINKS}<div><p>{PROSE}<p>{PROSE}</div><article><h1>Update</h1><p>{SENTENCE}</article>"
    assert extract_page_text(page) == f"{PROSE} {PROSE} Update {SENTENCE}"


def test_normalises_html_entities_whitespace_and_inline_markup():
    page = "<main> Fi<b>sh</b>&nbsp;&amp;\n chips<br>&#8364;5 <!-- <p> -->"
    assert (
        extract_page_text(f"{page}<script>'</p>'</script>&lt;") == "Fish & chips €5 <"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <!-- & &# p div a h1 main ' = x \0".split(" ")
        )
    )
)
@settings(deadline=None)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_page_text("<article>" + "".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_extra_columns(spark):
    schema = "page_id long, html string, text int"
    long_page = f"<p>{PROSE}" * 5_000
    nested_page = "<div>" * 20_000 + "<article>😀"
    pages = [
        (1, None, 0),
        (2, "", 0),
        (3, long_page, 0),
        (None, nested_page, 0),
        (5, LINKS, 0),
        (5, LINKS, 0),
    ]
    texts = ["", "", " ".join([PROSE] * 5_000), "😀", "", ""]
    result_df = extract_main_text(
        make_df_with_conflicting_columns(spark, pages, schema)
    )
    expected = [(page[0], text, len(text), "extra") for page, text in zip(pages, texts)]
    assert rows(result_df, "page_id", "text", "n_chars", "key") == sort_records(
        expected
    )
    assert extract_main_text(
        make_df_with_conflicting_columns(spark, [], schema)
    ).isEmpty()
