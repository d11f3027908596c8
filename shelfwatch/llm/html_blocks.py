"""Flatten an HTML page into text blocks with shallow features. Runs on executors."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MINOR_HEADINGS = _HEADINGS - {"h1", "h2"}
_PROSE_TAGS = frozenset("p blockquote pre li dd dt figcaption caption td th".split())
# Elements that delimit a text block.
_BLOCK_TAGS = (
    _HEADINGS
    | _PROSE_TAGS
    | frozenset(
        "address article aside body center details dialog div dl fieldset figure footer form header "
        "hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, roles and class name tokens that identify boilerplate or article content.
_ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer form "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup recommended related replies reply respond search share sharing side sidebar "
    "signup social subscribe tags teaser toolbar topbar trending widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAIN_NAMES = _ARTICLE_NAMES | {"content", "main"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-social" do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_A-Z]\S*"
)
# Headings that start a section after the article, such as comments or related posts.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|comentarios|commentaires|kommentare)(?: \(\d+\))?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{20,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Characters per word, used to estimate word counts for languages written without spaces.
_MAX_MEAN_WORD_LENGTH = 10
# Blocks to search before the article for its title: the title itself, a byline and a date.
_MAX_TITLE_DISTANCE = 3


class Block(NamedTuple):
    """A run of text between block-level tags. Every field except ``text`` is a feature."""

    text: str
    words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    # Whether the block is the top-level heading at the start of the densest container.
    is_title: float
    is_heading: float
    is_prose: float
    # Whether an enclosing element is marked as boilerplate, such as a menu, advert or comment.
    in_furniture: float
    # 1 inside an element marked as main content, -1 outside, and 0 if the page has none.
    in_main: float
    # Whether the block is in the container whose paragraphs have the most non-link words.
    in_densest: float


FEATURES = Block._fields[1:]


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    style_class: str = ""
    is_unread: bool = False
    is_hidden: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_main: bool = False
    is_article: bool = False
    is_densest: bool = False
    holds_title: bool = False
    has_own_title: bool = False
    words: int = 0

    def __post_init__(self) -> None:
        self.block = (
            self if self.tag in _BLOCK_TAGS or not self.parent else self.parent.block
        )
        is_groupable = self.tag == "section" or (
            self.style_class and self.tag != "article"
        )
        self.part = (self.parent, self.tag, self.style_class) if is_groupable else self


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element | None


_EMPTY_RUN = _TextRun("", 0, 0.0, None)


def extract_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _TextRunParser()
    parser.read(html)
    runs = parser.runs
    _mark_trailing_sections(parser.elements, runs)
    _propagate_flags(parser.elements, runs)
    _mark_densest_container(parser.elements, runs)
    title = _title(runs)
    has_main = any(run.element.is_main and not run.element.is_furniture for run in runs)
    return [
        Block(
            run.text,
            run.words,
            run.link_density,
            prev_run.words,
            prev_run.link_density,
            next_run.words,
            next_run.link_density,
            float(run.element is title),
            float(run.element.tag in _HEADINGS),
            float(run.element.tag in _PROSE_TAGS),
            float(run.element.is_furniture),
            1.0 if run.element.is_main else -float(has_main),
            float(run.element.is_densest),
        )
        for prev_run, run, next_run in zip(
            [_EMPTY_RUN, *runs], runs, [*runs[1:], _EMPTY_RUN]
        )
    ]


class _TextRunParser(HTMLParser):
    """Collects text runs and their enclosing elements, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        super().__init__()
        self.runs: list[_TextRun] = []
        self.elements = [_Element("", None)]
        self._current = self.elements[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_characters = 0
        self._after_break = False

    def read(self, html: str) -> None:
        """Parse a full page as a browser would, including markup that makes HTMLParser raise."""
        html = html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").replace("<![", "<! [")
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        # close() would emit a truncated tag or comment as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS and not self._current.is_unread:
            self._end_block()
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._current.block.tag)
        elif tag == "a" and self._current.is_link:
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._current = _create_element(tag, dict(attrs), self._current)
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._current.is_unread:
            self._end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._current.is_link:
                self._link_characters += len(data.strip())

    def _end_block(self) -> None:
        """Flush the buffered text into a run."""
        if words := "".join(self._parts).split():
            text = " ".join(words)
            word_count = max(len(words), len(text) // _MAX_MEAN_WORD_LENGTH)
            link_density = min(self._link_characters / len(text), 1.0)
            self.runs.append(
                _TextRun(text, word_count, link_density, self._current.block)
            )
        self._parts, self._link_characters, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat one ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        while True:
            element = self._current
            if element.tag in _BLOCK_TAGS and not element.is_unread:
                self._end_block()
            self._current = element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    element = _Element(tag, parent, attributes.get("class") or "")
    element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    element.is_unread = parent.is_unread or tag in _SKIPPED_TAGS
    element.is_hidden = (
        parent.is_hidden
        or element.is_unread
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
    if tag not in _BLOCK_TAGS:
        # Hide inline adverts here, since they have no block of their own to classify.
        if element.style_class and tag in ("a", "ins", "span"):
            element.is_hidden |= not _tokenize_names(element.style_class).isdisjoint(
                _ADVERT_NAMES
            )
    elif tag not in ("html", "body"):
        # A heading's id is usually a slug of its text and does not indicate its role.
        keys = ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
        names = {tag}
        if attributes:
            names |= _tokenize_names(
                " ".join(attributes.get(key) or "" for key in keys)
            )
        is_aria_hidden = attributes.get("aria-hidden") == "true"
        element.is_furniture = is_aria_hidden or not names.isdisjoint(
            _BOILERPLATE_NAMES
        )
        element.is_main = not names.isdisjoint(_MAIN_NAMES)
        element.is_article = not names.isdisjoint(_ARTICLE_NAMES)
        element.holds_title = tag in ("h1", "main")
    return element


def _tokenize_names(names: str) -> set[str]:
    return set(
        map(str.lower, _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names)))
    )


def _mark_trailing_sections(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Mark subheadings such as "3 Comments" and their following siblings as boilerplate."""
    subheadings = (
        run for run in runs if run.element.tag in _HEADINGS and run.element.tag != "h1"
    )
    section_starts = {
        run.element
        for run in subheadings
        if _TRAILING_SECTION_PATTERN.fullmatch(run.text)
    }
    active_parents = set()
    for element in elements if section_starts else ():
        if element in section_starts:
            active_parents.add(element.parent)
        elif element.holds_title:
            active_parents.discard(element.parent)
        element.is_furniture |= element.parent in active_parents


def _propagate_flags(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Aggregate word counts and title flags up the tree, then propagate content flags down."""
    for run in runs:
        run.element.words += run.words
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.holds_title |= element.holds_title
        element.parent.has_own_title |= element.tag == "h1"
    for element in descendants:
        # An element with the title and most of the text wraps the article, regardless of its name.
        is_wrapper = element.holds_title and 2 * element.words > root.words
        element.is_furniture &= not is_wrapper
        element.is_furniture |= element.parent.is_furniture
        element.is_main |= element.parent.is_main


def _mark_densest_container(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Mark the container with the highest weighted count of non-link words.

    Words have weight 2 next to the title and 0.5 under a minor heading, which is typical of teasers
    and widgets. A container is the element enclosing a paragraph, plus siblings with the same tag
    and class and the enclosing article, if one is marked. If an ``article`` tag contains a title
    and a paragraph, only content inside such tags is considered, however short it is.
    """
    content_runs = [run for run in runs if not run.element.is_furniture]
    article_elements = set()
    for element in elements:
        if (
            element.tag == "article" and element.holds_title
        ) or element.parent in article_elements:
            article_elements.add(element)
    if any(
        run.element.tag == "p" and run.element in article_elements
        for run in content_runs
    ):
        content_runs = [run for run in content_runs if run.element in article_elements]
    containers_after_title = {
        _find_container(run).part
        for prev_run, run in pairwise(runs)
        if prev_run.element.tag == "h1"
    }
    scores = Counter()
    containers = {}
    heading_tag = None
    for run in content_runs:
        container = _find_container(run)
        containers[container.part] = container
        heading_tag = run.element.tag if run.element.tag in _HEADINGS else heading_tag
        if container.holds_title or container.part in containers_after_title:
            weight = 2
        else:
            weight = 0.5 if heading_tag in _MINOR_HEADINGS else 1
        scores[container.part] += run.words * (1 - run.link_density) * weight
    if not scores:
        return
    [(densest_key, _)] = scores.most_common(1)
    article = containers[densest_key]
    while article and not article.is_article:
        article = article.parent
    for element in elements:
        in_densest = bool(element.parent and element.parent.is_densest)
        element.is_densest = (
            in_densest or element is article or element.part == densest_key
        )


def _find_container(run: _TextRun) -> _Element:
    """Return a paragraph's container, skipping a single-paragraph wrapper next to the title."""
    if run.element.words != run.words or not run.element.parent:
        return run.element
    parent = run.element.parent
    is_wrapper = (
        parent.tag == "div" and parent.words == run.words and not parent.is_main
    )
    grandparent = parent.parent
    return (
        grandparent
        if is_wrapper and grandparent.tag != "body" and grandparent.has_own_title
        else parent
    )


def _title(runs: list[_TextRun]) -> _Element | None:
    """Find the ``h1`` that starts the densest container, or precedes it if it has no heading."""
    blocks = [run.element for run in runs]
    body_indices = (
        i
        for i, block in enumerate(blocks)
        if block.is_densest and not block.is_furniture
    )
    body_start = next(body_indices, None)
    if body_start is None:
        return None
    for block in reversed(
        blocks[max(body_start - _MAX_TITLE_DISTANCE, 0) : body_start + 1]
    ):
        if block.tag == "h1" and (
            block.is_densest or blocks[body_start].tag not in _HEADINGS
        ):
            return block
    return None
