import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfsift.llm.main_text import BlockRules, extract_main_text, extract_page_text
from shelfsift.llm.queries import page_texts
from tests.llm.corpora import (
    get_executed_plan,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# The pages below are synthetic test data.
ONE = (
    "The river rose in the night and by the morning it was over the road to the mill. "
    * 3
    + "End one."
)
SECOND_PARAGRAPH = (
    "It was the first time that the people of the town had to leave for the hills. " * 3
    + "End two."
)
RUSSIAN = (
    "Река поднялась в ночи, и к утру вода стояла на дороге и в саду у мельницы. " * 3
    + "Всё."
)
CHINESE = (
    "夜里河水上涨，到了早晨已经漫过了通往磨坊的道路，镇上的居民第一次不得不撤往山上。"
    * 2
)
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)
BOILERPLATE = (
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><div id=cookieNotice><p>{SECOND_PARAGRAPH}</div><aside><p>{SECOND_PARAGRAPH}</aside>"
    f"<form><p>{SECOND_PARAGRAPH}</p><button>Go</button></form><section class='user-comments'><article><p>{SECOND_PARAGRAPH}</article></section>"
    f"<p hidden>{SECOND_PARAGRAPH}<div style='display: none'>{SECOND_PARAGRAPH}</div><footer>{SECOND_PARAGRAPH}</footer>"
)

HTML_FRAGMENTS = [
    " ",
    *"< > </ <! <![ <!-- <? & &# ; ' = p li a br svg script article nav hidden x".split(),
]

CASES = {
    "furniture": (
        f"{BOILERPLATE}<h1>Flood</h1><p>{ONE}</p>{BOILERPLATE}",
        ["Flood", ONE],
    ),
    "no names at all": (
        f"<div>Welcome</div>{LINKS}<div>Buy now</div><div><div>{ONE}</div><div>Short.</div><div>{SECOND_PARAGRAPH}</div>"
        f"<div>Last word.</div></div>{LINKS}<div>Short too.</div><div>© Made Up</div>",
        [ONE, "Short.", SECOND_PARAGRAPH, "Last word."],
    ),
    "a headline and lead in a wrapper of their own": (
        f"<div><h1>Flood</h1><p>{ONE}</p></div><div><p>{SECOND_PARAGRAPH}</p><p>{ONE}</p><p>Last word.</div><div>Buy now</div>",
        ["Flood", ONE, SECOND_PARAGRAPH, ONE, "Last word."],
    ),
    "an opening that is longer than the sections after it": (
        f"<div><h1>Flood</h1><p>{ONE}<p>{ONE}<p>{ONE}</div><section><h2>Later</h2><p>{SECOND_PARAGRAPH}{LINKS}<p>{SECOND_PARAGRAPH}</section>"
        f"{LINKS}<div><p>{ONE}</div>",
        ["Flood", ONE, ONE, ONE, "Later", SECOND_PARAGRAPH, SECOND_PARAGRAPH, ONE],
    ),
    "links between the lead and the body": (
        f"<div><h1>Flood</h1><p>{ONE}</div>{LINKS}<div><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
        ["Flood", ONE, SECOND_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "a body that ends in a list": (
        f"<div><h1>Flood</h1><p>{ONE}</div><div><p>{SECOND_PARAGRAPH}<ul><li>Boots<li>Boats</ul><p>Last word.</div><p>Buy now",
        ["Flood", ONE, SECOND_PARAGRAPH, "Boots", "Boats", "Last word."],
    ),
    "teasers that are articles too": (
        f"<article><p>Weather</p><div><h1>Flood</h1><p>{ONE}</div><p>{ONE}</article><article><p>{SECOND_PARAGRAPH}</article>",
        ["Weather", "Flood", ONE, ONE],
    ),
    "a story ahead of a teaser that is the only article": (
        f"<div><h1>Flood</h1><p>{ONE}<p>{ONE}</div><article><h2>Drought</h2><p>{SECOND_PARAGRAPH}</article>",
        ["Flood", ONE, ONE],
    ),
    "a main part between comments that are articles": (
        f"<article><p>{SECOND_PARAGRAPH}</article><main><h1>Flood</h1><p>{ONE}<p>Last word.</main><article><p>{SECOND_PARAGRAPH}</article>",
        ["Flood", ONE, "Last word."],
    ),
    "a lead ahead of the article element": (
        f"<div><h1>Flood</h1><p>{ONE}</div><article><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>Last word.</article>{LINKS}",
        ["Flood", ONE, SECOND_PARAGRAPH, SECOND_PARAGRAPH, "Last word."],
    ),
    "an article of short lines after its lead": (
        f"<div><h1>Flood</h1><p>{ONE}</div><article><p>Rain falls.<p>Rivers rise.</article>",
        ["Flood", ONE, "Rain falls.", "Rivers rise."],
    ),
    "a body after the article element": (
        f"<article><h1>Flood</h1><p>{ONE}</article><div><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
        ["Flood", ONE, SECOND_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "keywords are no prose": (
        f"<div><p>{'cheap fans lamps desks ' * 20}</div>{LINKS}<p>{ONE}",
        [ONE],
    ),
    "a short article": (
        f"<p>{SECOND_PARAGRAPH}<article><header><h1>Note</h1></header><p>Yes.<div class=ad>Buy</div><p>No.{LINKS}</article>",
        ["Note", "Yes.", "No."],
    ),
    "a wrapper with a misleading name": (
        f"<form><div class=has-sidebar><h1>Flood</h1><p>{ONE}</div></form>",
        ["Flood", ONE],
    ),
    "an article with a misleading name and longer comments": (
        f"<article class='post comments-open'><header><h1>Flood</h1></header><p>{ONE}</article>"
        f"<div id=comments><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}<article class=comment><h1>Re</h1></article></div>"
        f"<article class=related><h1>Drought</h1></article>",
        ["Flood", ONE],
    ),
    "the header of the main part": (
        f"{BOILERPLATE}<main><header><h1>Flood</h1></header><p>{ONE}</main>",
        ["Flood", ONE],
    ),
    "a site's header within the main part": (
        f"<main><header class=site-header><p>Made Up News</header><h1>Flood</h1><p>{ONE}</main>",
        ["Flood", ONE],
    ),
    "the header of a post": (
        f"{BOILERPLATE}<div><header class=entry-header><h1>Flood</h1></header><div><p>{ONE}</div></div>",
        ["Flood", ONE],
    ),
    "classes that tell a topic or a state": (
        f"<div class='page no-sidebar'><article class='tag-social category-search has-comments'><h2>Flood</h2>"
        f"<p>{ONE}</article><div class='comments has-replies'><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div>",
        ["Flood", ONE],
    ),
    "prompts and embedded threads": (
        f"<article><p>{ONE}<div class=paywall><p>{SECOND_PARAGRAPH}</div><div class=gdpr><p>{SECOND_PARAGRAPH}</div>"
        f"<div id=respond><p>{SECOND_PARAGRAPH}</div><div role=alertdialog><p>{SECOND_PARAGRAPH}</div></article>",
        [ONE],
    ),
    "a section named after its heading": (
        f"<article><p>{ONE}<h2 id=the-search-goes-on>The search goes on</h2><p>{SECOND_PARAGRAPH}</article>",
        [ONE, "The search goes on", SECOND_PARAGRAPH],
    ),
    "a linked headline": (
        f"<article><h1><a href=/flood>Flood</a></h1><p>{ONE}{LINKS}</article>",
        ["Flood", ONE],
    ),
    "numbered and inline adverts": (
        f"<article><p>{ONE} <span class=inlineAd>Buy</span><div id=ad2>{SECOND_PARAGRAPH}</div><ins class=ads>Buy</ins>"
        "<p>Say <span class=comment>why</span>.</article>",
        [ONE, "Say why."],
    ),
    "markup and references": (
        "<title>T</title><script>x = '</p><p>no'</script><main><P>a&amp;b &lt;c&gt;&nbsp;&#233;\n <b>bo<i>ld</b>"
        "<!-- no --> x<br>y<br> <br>z<style>p{}</style></main>",
        ["a&b <c> é bold x y", "z"],
    ),
    "a language without listed stop words": (
        f"{LINKS}<div><p>{RUSSIAN}<p>Конец.</div>{LINKS}",
        [RUSSIAN, "Конец."],
    ),
    "a script without spaces": (
        f"{LINKS}<div>{CHINESE}</div>{LINKS}<div>{CHINESE}</div>",
        [CHINESE, CHINESE],
    ),
    "a page builder's wrapper": (
        f"<article><h1>Flood</h1><div class=elementor-widget-container><p>{ONE}<p>Short.</div></article>",
        ["Flood", ONE, "Short."],
    ),
    "sections with everyday words in their names": (
        f"<article><h1>Flood</h1><section id=related-work><h2>Work</h2><p>{ONE}</section><section id=binary-search>"
        f"<p>Short.</section><div class='article-body paywall'><p>{SECOND_PARAGRAPH}</div><div class=related-posts>{SECOND_PARAGRAPH}</div>",
        ["Flood", "Work", ONE, "Short.", SECOND_PARAGRAPH],
    ),
    "a second-level headline in a misnamed wrapper": (
        f"<div class=content-sidebar-wrap><div><h2>Flood</h2><p>{ONE}<p>Short.</div><div class=sidebar>{SECOND_PARAGRAPH}</div>",
        ["Flood", ONE, "Short."],
    ),
    "a form around a page without a headline": (
        f"<form>{LINKS}<div><p>{ONE}<p>Short.</div></form>",
        [ONE, "Short."],
    ),
    "a form that is all there is": ("<form><h2>Sign in</h2><p>Your name</form>", []),
    "a sentence that is mostly a link": (
        f"<p>{ONE}<p>See <a href=/r>the full report of the council</a>.</p><p>{SECOND_PARAGRAPH}",
        [ONE, "See the full report of the council.", SECOND_PARAGRAPH],
    ),
    "comments as articles within the article": (
        f"<article><h1>Flood</h1><p>{ONE}<h2>2 Comments</h2>{f'<article><p>Ann<p>{SECOND_PARAGRAPH}</article>' * 2}</article>",
        ["Flood", ONE],
    ),
    "a section about comments": (
        f"<article><h1>Code</h1><p>{ONE}<h2>Comments</h2><p>{SECOND_PARAGRAPH}</article>",
        ["Code", ONE, "Comments", SECOND_PARAGRAPH],
    ),
    "unnamed comments that are longer than the article": (
        f"<main><article><h1>Flood</h1><p>{ONE}<p>{ONE}</article><div id=discussion>{f'<p>{SECOND_PARAGRAPH}' * 3}</div></main>",
        ["Flood", ONE, ONE],
    ),
    "short lines around the story in a whole document": (
        f"<html><body><div>Welcome</div><div><h1>Flood</h1><p>{ONE}</div><div>Buy now</div>",
        ["Flood", ONE],
    ),
    "only furniture": (BOILERPLATE.replace("<form>", "<form class=login>"), []),
    "only links": (LINKS, []),
    "deep nesting": ("<div>" * 20_000 + ONE, [ONE]),
}


@pytest.mark.parametrize("page, blocks", CASES.values(), ids=CASES)
def test_extracts_expected_blocks(page, blocks):
    assert extract_page_text(page, BlockRules()) == "\n".join(blocks)


@pytest.mark.parametrize(
    "page",
    [
        f"<div><p>{ONE}<p>{ONE}</div><article><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
        f"<div><p>{ONE}<p>{ONE}</div><article><h1>Drought</h1><p>{SECOND_PARAGRAPH}</article>",
        f"<article><h1>Drought</h1><p>{SECOND_PARAGRAPH}</article><div><h1>Flood</h1><p>{ONE}<p>{ONE}</div>",
        f"<article><p>{ONE}<p>{ONE}</article><div><h1>About us</h1><p>{SECOND_PARAGRAPH}</div>",
        f"<div>{SECOND_PARAGRAPH}</div><div><div><h1>Flood</h1></div><div><p>Hello.<p>{ONE}<p>{ONE}</div></div><div><p>{SECOND_PARAGRAPH}</div>",
        f"<div><h1>Made Up News</h1><p>Daily</div><article><h2>Flood</h2><p>{ONE}<p>{ONE}</article>",
    ],
    ids=[
        "no headline",
        "only the teaser has one",
        "both have one",
        "only a box has one",
        "no marks",
        "a site name",
    ],
)
def test_ambiguous_pages_keep_main_content(page):
    assert f"{ONE}\n{ONE}" in extract_page_text(page, BlockRules())


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert "  " not in extract_page_text("".join(fragments), BlockRules())


def extract_article(page):
    blocks = re.split(
        r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_extracts_corpus_articles_without_shuffle(spark, corpus):
    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in table(corpus, "pages")
    ]
    result_df = page_texts(spark, corpus)
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_sorted_tuples(result_df) == sorted(
        (*row, len(row[2])) for row in expected
    )


@pytest.mark.parametrize(
    "switched_off",
    [
        {},
        {"short_length": 0, "long_length": 0},
        {"least_stop_density": 0},
        {"most_link_density": 1},
    ],
)
def test_all_block_rules_are_required_without_semantic_markup(corpus, switched_off):
    # Each synthetic boilerplate block is rejected by exactly one rule.
    boilerplate_blocks = [
        "This is the end of the page",
        "cheap fans lamps desks " * 20,
        f"<a href=/>{SECOND_PARAGRAPH}</a>",
    ]
    trailing_html = "".join(
        f"<footer>-</footer><div>{block}</div>" for block in boilerplate_blocks
    )
    for row in table(corpus, "pages"):
        page = (
            row["html"]
            .replace("</article>", f"</div>{trailing_html}")
            .replace("<article>", "<div>")
        )
        page = re.sub("(</?)nav>", r"\1div>", page)
        assert (
            extract_page_text(page, BlockRules(**switched_off))
            == extract_article(row["html"])
        ) == (not switched_off)


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, f"<p>{ONE}" * 20_000), (3, ONE), (3, ONE)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string").selectExpr(
            "*", "1 AS text"
        )
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == [
        "",
        "",
        "\n".join([ONE] * 20_000),
        ONE,
        ONE,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
