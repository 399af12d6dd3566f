"""A lenient HTML parser that produces elements and text runs in linear time and memory."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Open blocks that each start tag implicitly closes. Every block start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""
      < (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?  # a tag
    | <!(?=--) .*? (?: --!?> | \Z )                                                        # a comment
    | <[!?/] [^>]*+ >?                                                                     # a declaration
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits. Truncated to eight, they still exceed the Unicode range.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. `parent` and `block` index the element list; `block` is the innermost block, possibly itself."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int


class TextRun(NamedTuple):
    """Decoded text inside an `element`. Runs with the same `line` have no block boundary or line break between them."""

    element: int
    line: int
    text: str


def parse(html: str) -> tuple[list[Element], list[TextRun]]:
    """Parse HTML into elements and text runs in document order. Element 0 is the document root.

    End tags close any unclosed descendants, unmatched end tags are ignored, and truncated input is accepted.
    Comments, scripts, styles and other raw text are skipped.
    """
    elements, runs = [Element("", {}, 0, 0)], []
    current, line, position, open_tags = 0, 0, 0, Counter()

    def close_tag(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = elements[current].tag, elements[current].parent
            open_tags[closed_tag] -= 1

    while position < len(html):
        markup = _MARKUP.search(html, position)
        if text := html[position : markup.start() if markup else None]:
            runs.append(
                TextRun(
                    current,
                    line,
                    (
                        unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                )
            )
        if not markup:
            break
        position, tag = markup.end(), (markup[2] or "").lower()
        line += tag in _BLOCK_TAGS or tag == "br"
        if not tag or tag in _VOID_TAGS:
            continue
        if markup[1]:
            if open_tags[tag] and tag not in ("body", "html"):
                line += tag not in _BLOCK_TAGS and elements[current].tag in _BLOCK_TAGS
                close_tag(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        elif tag in _BLOCK_TAGS or tag == "a" or not markup[3].endswith("/"):
            tags_to_close = (
                ("p", *_IMPLIED_END_TAGS.get(tag, ())) if tag in _BLOCK_TAGS else ()
            )
            while (block_tag := elements[elements[current].block].tag) in tags_to_close:
                close_tag(block_tag)
            if tag == "a" and open_tags[tag]:
                close_tag(tag)
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(markup[3])
            }
            block = len(elements) if tag in _BLOCK_TAGS else elements[current].block
            elements.append(Element(tag, attributes, current, block))
            current = len(elements) - 1
            open_tags[tag] += 1
    return elements, runs
