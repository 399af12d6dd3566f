"""Extract the main content of web pages by scoring their DOM trees.

Elements marked up as boilerplate, such as menus, ads and comments, are excluded. Each remaining paragraph is scored
by length and comma count, and its score propagates to its ancestors with decreasing weights. A container's score is
discounted by its link density. The article is the highest-scoring container plus any siblings that appear to
continue it. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import sanitize_text, with_computed_columns
from tallyhouse.llm.page_tree import HEADINGS, Element, TextRun, parse

# Tags, ARIA roles, and id or class keywords that commonly identify boilerplate and content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer disqus foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_TAGS = ("article", "main")
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset("has layout no with without".split())
_ROOT_TAGS = ("", "html", "body")
_PROSE_TAGS = HEADINGS | frozenset("blockquote dl figure ol p pre table ul".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMAS = ",，、،"

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 2.0
# Score threshold for including a sibling, clamped between these ratios of the best score.
_MIN_SIBLING_SCORE = 10
_SIBLING_SCORE_RATIOS = (0.2, 0.75)
_MAX_PROSE_LINK_DENSITY = 0.25
_LINK_LIST_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the article's text blocks extracted from the full `html`, in document order.

    Character references are decoded and whitespace is collapsed to single spaces. A null page, or one with only
    boilerplate and links, yields an empty string. Ties between containers go to the first one.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [
            [_ScoredPage(*parse(html)).article() for html in html_batch.to_pylist()]
        ]

    return with_computed_columns(
        pages, sanitize_text("html"), extract_batch, "text string"
    )


class _ScoredPage:
    """A page's non-boilerplate paragraphs, with per-element character counts (`chars`, `linked`) and `scores`."""

    def __init__(self, elements: list[Element], runs: list[TextRun]):
        self.elements = elements
        self.names = [_extract_name_words(element) for element in elements]
        in_boilerplate = self._inherited(self._furniture(runs))
        in_link = self._inherited(
            [
                element.tag == "a" and "href" in element.attributes
                for element in elements
            ]
        )
        runs = [run for run in runs if not in_boilerplate[run.element]]
        self.chars = self._chars_within(runs)
        self.linked = self._chars_within([run for run in runs if in_link[run.element]])
        self.paragraphs: list[tuple[int, str]] = []
        for _, line in groupby(runs, attrgetter("line")):
            line = list(line)
            if text := " ".join("".join(run.text for run in line).split()):
                self.paragraphs.append((elements[line[0].element].block, text))
        self.scores = self._score()

    def article(self) -> str:
        best = max(range(len(self.elements)), key=self.scores.__getitem__)
        if not self.scores[best]:
            return ""
        container = self._widen(best)
        selected = [
            idx == container or self._continues(idx, container, best)
            for idx in range(len(self.elements))
        ]
        in_article = self._inherited(selected)
        link_lists = [
            inside and idx != container and self._is_link_list(idx)
            for idx, inside in enumerate(in_article)
        ]
        excluded = self._inherited(link_lists)
        return " ".join(
            text
            for block, text in self.paragraphs
            if in_article[block] and not excluded[block]
        )

    def _score(self) -> list[float]:
        raw_scores = [0.0] * len(self.elements)
        h1_parents = {
            self.elements[block].parent
            for block, _ in self.paragraphs
            if self.elements[block].tag == "h1"
        }
        h1_parents = {
            idx for idx in h1_parents if self.elements[idx].tag not in _ROOT_TAGS
        }
        for block, text in self.paragraphs:
            paragraph_score = (
                1 + sum(map(text.count, _COMMAS)) + min(len(text) // 100, 3)
            )
            paragraph_score *= min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
            # A block with no other text is the paragraph itself, so score propagation starts at its parent.
            is_paragraph = self.elements[block].tag in _PROSE_TAGS or self.chars[
                block
            ] <= len(text)
            container = (
                self.elements[block].parent
                if is_paragraph and not self._is_content(block)
                else block
            )
            for weight, ancestor in zip(_ANCESTOR_WEIGHTS, self._path_up(container)):
                raw_scores[ancestor] += paragraph_score * weight
        return [
            score
            * (1 - self._link_density(idx))
            * _CONTENT_BONUS ** (self._is_content(idx) + (idx in h1_parents))
            for idx, score in enumerate(raw_scores)
        ]

    def _widen(self, best: int) -> int:
        """Expand the highest-scoring container to the element that holds the full article.

        This is the enclosing `article`, or the grandparent if a cousin with the same tag and class scores nearly as
        high, or otherwise the outermost element that adds no text.
        """
        path = list(self._path_up(best))
        for idx in path:
            if self.elements[idx].tag == "article":
                return idx
        for idx, element in enumerate(self.elements):
            grandparent = self.elements[element.parent].parent
            is_cousin = path[2:3] == [grandparent] and element.parent != path[1]
            has_high_score = (
                self.scores[idx] >= max(_SIBLING_SCORE_RATIOS) * self.scores[best]
            )
            if is_cousin and has_high_score and self._kind(idx) == self._kind(best):
                if self.elements[grandparent].tag not in _ROOT_TAGS:
                    return grandparent
        return [idx for idx in path if self.chars[idx] == self.chars[best]][-1]

    def _continues(self, idx: int, container: int, best: int) -> bool:
        """Return whether an element is a sibling of `container` with a high score, the same tag and class, or prose."""
        element = self.elements[idx]
        article = self.elements[container]
        if (
            not idx
            or element.parent != article.parent
            or self._link_density(idx) > _MAX_PROSE_LINK_DENSITY
        ):
            return False
        if article.tag == "article":
            return element.tag == "h1"
        same_kind = self._kind(idx) == self._kind(container) and (
            "class" in article.attributes or article.tag == "section"
        )
        lower_bound, upper_bound = (
            ratio * self.scores[best] for ratio in _SIBLING_SCORE_RATIOS
        )
        has_high_score = self.scores[idx] >= min(
            max(_MIN_SIBLING_SCORE, lower_bound), upper_bound
        )
        return bool(has_high_score or same_kind or element.tag in _PROSE_TAGS)

    def _furniture(self, runs: list[TextRun]) -> list[bool]:
        """Flag boilerplate elements.

        Keyword matches and forms count as boilerplate unless they wrap the article, as in `class="with-sidebar"`.
        Headers inside an article are kept, and keywords inside code blocks are ignored as syntax highlighting.
        """
        chars = self._chars_within(runs)
        tags = [element.tag for element in self.elements]
        mains, titles, articles = (
            self._summed([tag == kind for tag in tags])
            for kind in ("main", "h1", "article")
        )
        in_article, in_code = (
            self._inherited([tag in kinds for tag in tags])
            for kinds in (_CONTENT_TAGS, ["pre"])
        )
        flags = []
        for idx, (element, names) in enumerate(zip(self.elements, self.names)):
            is_article = element.tag == "article" and titles[idx]
            contains_article = (
                titles[idx]
                or articles[idx] == articles[0] == 1
                or names & _LAYOUT_WORDS
            )
            is_wrapper = (
                element.tag in _ROOT_TAGS
                or is_article
                or (contains_article and 2 * chars[idx] > chars[0])
            )
            is_header = element.tag == "header" or (
                "header" in names and element.tag == "div"
            )
            has_keyword = names & _BOILERPLATE_WORDS and not in_code[idx]
            is_suspect = (
                element.tag == "form"
                or has_keyword
                or (is_header and not in_article[idx])
            )
            flags.append(
                not mains[idx]
                and bool(
                    _is_explicit_boilerplate(element) or (is_suspect and not is_wrapper)
                )
            )
        return flags

    def _kind(self, idx: int) -> tuple[str, str | None]:
        return self.elements[idx].tag, self.elements[idx].attributes.get("class")

    def _is_content(self, idx: int) -> bool:
        return self.elements[idx].tag in _CONTENT_TAGS or bool(
            self.names[idx] & _CONTENT_WORDS
        )

    def _is_link_list(self, idx: int) -> bool:
        is_container = self.elements[idx].tag in (
            "div",
            "dl",
            "ol",
            "section",
            "table",
            "ul",
        )
        return is_container and self._link_density(idx) > _LINK_LIST_DENSITY

    def _link_density(self, idx: int) -> float:
        return self.linked[idx] / max(self.chars[idx], 1)

    def _path_up(self, idx: int) -> Iterator[int]:
        yield idx
        while idx:
            idx = self.elements[idx].parent
            yield idx

    def _chars_within(self, runs: list[TextRun]) -> list[int]:
        """Count the non-whitespace characters in each element's subtree."""
        direct_counts = [0] * len(self.elements)
        for run in runs:
            direct_counts[run.element] += len("".join(run.text.split()))
        return self._summed(direct_counts)

    def _summed(self, values: list[int]) -> list[int]:
        """Compute subtree sums in place. Relies on ancestors preceding their descendants."""
        for idx in range(len(values) - 1, 0, -1):
            values[self.elements[idx].parent] += values[idx]
        return values

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each element's flag to its descendants in place."""
        for idx, element in enumerate(self.elements):
            flags[idx] = flags[idx] or flags[element.parent]
        return flags


def _extract_name_words(element: Element) -> set[str]:
    """Tokenize an element's naming attributes. Headings use only `class`, as their id just repeats their text."""
    name_attributes = (
        ("class",) if element.tag in HEADINGS else ("id", "class", "role", "itemprop")
    )
    names = " ".join(
        value for name, value in element.attributes.items() if name in name_attributes
    )
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _is_explicit_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
