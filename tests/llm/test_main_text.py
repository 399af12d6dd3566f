"""Test that the full article is extracted without boilerplate from synthetic pages with various layouts."""

import pytest

from tallyhouse.llm.main_text import extract_main_text
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import table

FIRST_PARAGRAPH = "The first paragraph has a subject, a verb, and enough words to count as prose on any page."
SECOND_PARAGRAPH = "The second one goes on, as second paragraphs do, for a little while longer than it has to."
ASIDE = "Some other text, with commas, that is long, wordy, and no part of the article at all."
BOTH = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = (
    "<ul>"
    + "<li><a href='/x'>A link to one more page, with a long title</a></li>" * 6
    + "</ul>"
)

LAYOUTS = {
    "landmarks": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>{BODY}"
        f"<footer>{ASIDE}</footer></article></main><aside><p>{ASIDE * 9}</p></aside><footer>{ASIDE}</footer>",
        f"Title {BOTH}",
    ),
    "class names": (
        f"<div id=cookieNotice>{ASIDE}</div><div class='post-body'>{BODY}</div><div class=sidebar><p>{ASIDE}</p></div>"
        f"<section id=comments>{f'<article><p>{ASIDE}</p></article>' * 20}</section>",
        BOTH,
    ),
    "no hints": (
        f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>{LINKS}<p>{ASIDE}</p></div><div>©</div>",
        BOTH,
    ),
    "table": (
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        BOTH,
    ),
    "divs as paragraphs": (
        f"<div>{LINKS}</div><div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div>Imprint</div>",
        BOTH,
    ),
    "siblings": (
        f"<h1>Title</h1><div class=part>{BODY * 3}</div><div>Buy now</div><div class=part><p>End.</p></div>",
        f"Title {BOTH} {BOTH} {BOTH} End.",
    ),
    "cousins": (
        f"<div>{LINKS}</div><div>{f'<div><h2>Part</h2><div>{BODY}</div></div>' * 3}</div><div>Imprint</div>",
        f"Part {BOTH} Part {BOTH} Part {BOTH}",
    ),
    "sections": (
        f"<article><section><div>{BODY * 2}</div></section><div><h2>More</h2><ul><li>a<li>b</ul></div></article>",
        f"{BOTH} {BOTH} More a b",
    ),
    "furniture inside": (
        f"<article><p>{FIRST_PARAGRAPH}</p><div class='ad slot'>{ASIDE}</div><form><p>{ASIDE}</p></form><p hidden>{ASIDE}</p>"
        f"<p>{SECOND_PARAGRAPH}<span style='display: none'>x</span><button>Like</button></p>{LINKS}</article>",
        BOTH,
    ),
    "wrappers": (
        f"<body class=nav-open><form><div class=has-sidebar><article>{BODY}</article></div></form>",
        BOTH,
    ),
    "misleading names": (
        f"<article class='post tag-social'><h1>Title</h1><section><header><h2 id=related-work>Work</h2></header>"
        f"<pre><span class=comment># one</span></pre></section></article><div id=comments><p>{ASIDE}</p></div>",
        "Title Work # one",
    ),
    "inline markup": (
        "<article><p>un<b>break</b>able <a href=x title='a > b'>link</a>\n\t &lt;p&gt; &amp;amp; &#233;&nbsp;1 < 2",
        "unbreakable link <p> &amp; é 1 < 2",
    ),
    "raw text": (
        f"<title>{ASIDE}</title><script>if (a<b) s = '<p>{ASIDE}</p>'</script><!-- <p>{ASIDE}</p> -->{BODY}<style>p{{",
        BOTH,
    ),
    "unclosed tags": (
        f"<article></span><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</div></article><footer>{ASIDE}<a href='x",
        BOTH,
    ),
    "short article": (
        f"<div class=ad>{ASIDE}</div><article><p>Hi.</p></article><footer>{ASIDE}</footer>",
        "Hi.",
    ),
    "plain text": (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "only furniture": (f"<nav>{ASIDE}</nav>{LINKS}<article></article>", ""),
    "huge reference": (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
    "deep": ("<div>" * 30_000 + BODY, BOTH),
    "long": (f"<article>{BODY * 5_000}</article>", " ".join([BOTH] * 5_000)),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages = table(
        spark,
        "url string, html string, text int",
        ((name, html) for name, (html, _) in LAYOUTS.items()),
    )
    return dict(to_sorted_tuples(extract_main_text(pages), "url", "text"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(extracted, layout):
    assert extracted[layout] == LAYOUTS[layout][1]
