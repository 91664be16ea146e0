"""Parse HTML into text lines with tag counts using the standard library's event-based parser.

A line is the text between two block boundaries, so the result does not depend on how the source
was wrapped or minified. No DOM tree is built: each block only records the line range it spans.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")

# Elements that contain text, and elements that group it into lists, tables and quotations.
TEXT_TAGS = HEADINGS | _word_set(
    "address caption dd dt figcaption legend li p pre summary td th"
)
LIST_TAGS = _word_set("blockquote dl figure hgroup ol table tbody tfoot thead tr ul")

_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav search")
_BLOCK_TAGS = TEXT_TAGS | LIST_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= _word_set("article body center details div fieldset html main section")
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)

# Elements whose content is not readable text.
_IGNORED_TAGS = _word_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg"
    " template textarea title video"
)

# Maps a start tag to the open elements it implicitly closes (their end tags are optional in HTML).
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie"
    " cookies copyright dialog disqus footer gdpr header masthead menu menubar modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply respond"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar"
)
# Keywords may also have a position prefix or a layout suffix, as in 'topmenu' and 'commentbox'.
_POSITION_PREFIXES = _word_set("bottom left main right site top")
_LAYOUT_SUFFIXES = _word_set(
    "area banner bar block box container form links list menu notice section slot unit wrap wrapper"
)
# These words mark a header as part of the article, as in 'entry-header'.
_ARTICLE_WORDS = _word_set("article entry post story")
# These words indicate a state or topic, not boilerplate, as in 'has-sidebar' and 'tag-cookies'.
_QUALIFIERS = _word_set("category has no tag with without")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_PATTERN = re.compile(
    "(?:{})?({})(?:{})?".format(
        *(
            "|".join(sorted(words))
            for words in (_POSITION_PREFIXES, _BOILERPLATE_WORDS, _LAYOUT_SUFFIXES)
        )
    )
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")


@dataclass
class Block:
    """A block element spanning lines ``first`` (inclusive) to ``stop`` (exclusive).

    Attributes:
        tag: The tag name, or 'main' or 'article' if the element has that ARIA role.
        style: The class attribute, used to match blocks of the same kind.
        parent: The index of the parent block. Block 0 is the document root.
        is_furniture: Whether its tag or attributes mark it as boilerplate (menu, ad, comment etc.).
    """

    tag: str
    style: str
    parent: int
    is_furniture: bool
    first: int
    stop: int = 0


class Line(NamedTuple):
    """A line's text, non-link character count, tag count since the last line, and block index."""

    text: str
    prose: int
    tags: int
    block: int


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state that its content inherits.

    ``within`` is the nearest enclosing 'article' or 'main'. ``header`` is the block index of the
    main element's header, if the content is inside one.
    """

    tag: str
    block: int
    is_block: bool = False
    is_mute: bool = False
    is_link: bool = False
    within: str = ""
    header: int = 0


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and blocks in document order. Accepts any string."""
    parser = _LineParser()
    # Truncate long references: Python limits int conversion, and eight digits exceed Unicode anyway.
    parser.feed(
        _LONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("", "", 0, False, 0)]
        self._open = [_OpenElement("", 0, is_block=True)]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._texts: list[str] = []
        self._linked: list[str] = []
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._open[-1].is_mute:
            self._end_line()
        if tag not in _VOID_TAGS:
            self._close_implied(tag)
            self._push(tag, {name: value or "" for name, value in attrs})
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += tag not in _VOID_TAGS
        if self._is_in_reach(tag):
            self._close(tag)
        elif tag in ("br", "p") and not self._open[-1].is_mute:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_mute:
            self._texts.append(data)
            if element.is_link:
                self._linked.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse '<![' as a comment, as browsers do, because the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._open[-1]
        is_ignored = parent.is_mute or tag in _IGNORED_TAGS or _is_hidden(tag, attrs)
        markers = self._furniture_marks(tag, attrs)
        semantic_tag = _landmark(attrs) or tag
        is_block = not is_ignored and (tag in _BLOCK_TAGS or bool(markers))
        if is_block:
            self._end_line()
            classes = attrs.get("class", "")
            self.blocks.append(
                Block(
                    semantic_tag, classes, parent.block, bool(markers), len(self.lines)
                )
            )
        if is_block and tag == "h1":
            self.blocks[parent.header].is_furniture = False
        block = len(self.blocks) - 1 if is_block else parent.block
        is_link = parent.is_link or (tag == "a" and "href" in attrs)
        landmark = (
            semantic_tag if semantic_tag in ("article", "main") else parent.within
        )
        header = (
            block if landmark == "main" and markers == {"header"} else parent.header
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, block, is_block, is_ignored, is_link, landmark, header)
        )

    def _furniture_marks(self, tag: str, attrs: dict[str, str]) -> set[str]:
        """Return boilerplate markers, exempting article headers, inline text and code."""
        if (
            not attrs
            and tag not in _BOILERPLATE_TAGS
            or tag in ("html", "body", "main", "h1")
        ):
            return set()
        in_text = self._innermost() in TEXT_TAGS or self._depths["code"]
        if self._depths["pre"] or (in_text and tag not in _BLOCK_TAGS):
            return set()
        # Ignore heading ids, which are usually derived from the heading text.
        attr_keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        names = " ".join(attrs.get(key, "") for key in attr_keys).split()
        markers = ({tag} & _BOILERPLATE_TAGS).union(
            *map(_find_boilerplate_words, names)
        )
        return markers - {"header"} if self._open[-1].within == "article" else markers

    def _is_in_reach(self, tag: str) -> bool:
        """Return whether an end tag matches an open element in scope.

        As in a browser, the body stays open until the end of the document, a block cannot be
        closed from inside a table it contains, and inline tags such as span cannot close a block.
        """
        if not self._depths[tag] or tag in ("html", "body"):
            return False
        depth = self._depths[tag][-1]
        table_depths = self._depths["table"]
        element = self._open[depth]
        if element.is_block:
            return tag == "form" or not table_depths or table_depths[-1] <= depth
        return tag == "a" or element.block == self._open[-1].block

    def _innermost(self) -> str:
        return self.blocks[self._open[-1].block].tag

    def _close_implied(self, tag: str) -> None:
        if tag == "a" and self._open[-1].tag == "a":
            self._pop()
        elif tag in _BLOCK_TAGS and not self._open[-1].is_mute:
            while (innermost := self._innermost()) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(innermost)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with the given tag, along with its descendants."""
        depth = self._depths[tag][-1]
        while len(self._open) > depth:
            self._pop()

    def _pop(self) -> None:
        element = self._open[-1]
        if element.is_block:
            self._end_line()
            self.blocks[element.block].stop = len(self.lines)
        self._depths[self._open.pop().tag].pop()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_chars = len(" ".join(" ".join(self._linked).split()))
            prose_chars = max(len(text) - link_chars, 0)
            self.lines.append(Line(text, prose_chars, self._tags, self._open[-1].block))
            self._tags = 0
        self._texts, self._linked = [], []


def _find_boilerplate_words(name: str) -> set[str]:
    """Return the boilerplate keywords in a single class, id or role."""
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    if not words.isdisjoint(_QUALIFIERS):
        return set()
    keywords = {
        match[1] for match in map(_BOILERPLATE_PATTERN.fullmatch, words) if match
    }
    return keywords if words.isdisjoint(_ARTICLE_WORDS) else keywords - {"header"}


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    """Return whether an element is hidden, exempting html and body, which scripts show on load."""
    if not attrs or tag in ("html", "body"):
        return False
    return "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))


def _landmark(attrs: dict[str, str]) -> str | None:
    if attrs.get("role") in ("main", "article"):
        return attrs["role"]
    return None
