"""Parse possibly malformed HTML into text blocks linked to their nodes in the element tree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import takewhile


class Zone(IntEnum):
    """An element's content category, inferred from its tag and attributes."""

    BOILERPLATE = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tags grouped by parsing behaviour.
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _parse_name_set(
    "iframe noscript script style svg template textarea title"
)
_HIDDEN_TAGS = _parse_name_set("audio canvas datalist noembed noframes object video")
_BLOCK_TAGS = HEADING_TAGS | _parse_name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html li main menu nav ol p pre search section"
    " summary table tbody td tfoot th thead tr ul"
)
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that indicate boilerplate or content.
_BOILERPLATE_TAGS = _parse_name_set(
    "aside button dialog footer form header label menu nav search select"
)
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie"
    " cookies copyright dialog disclaimer disqus foot footer gdpr login masthead menu menubar modal"
    " nav navbar navigation newsletter notice notices notification pagination paywall popup promo"
    " recommended related replies reply respond share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget"
)
# These keywords can also describe the page layout, as in "right-sidebar".
_LAYOUT_WORDS = _parse_name_set("side sidebar widget")
_HEADER_WORDS = _parse_name_set("head header")
_CONTENT_WORDS = _parse_name_set("article content entry main post story")
# Words that introduce a state modifier in a class name, as in "content-with-sidebar".
_STATE_WORDS = _parse_name_set("category has is no tag with without")
# Suffixes that make the whole class name a state modifier, as in "comments-open".
_STATE_SUFFIXES = _parse_name_set("closed disabled enabled free open")
# Headings that start a boilerplate container.
_BOILERPLATE_HEADING = re.compile(
    r"((\d+ |reader )?(comments?|replies)( \(\d+\))?|leave a (comment|reply)|advertisement"
    r"|related (articles|posts|stories)|share this|sponsored( links)?|you may also like):?",
    re.IGNORECASE,
)
# The subset of those headings that marks a comment section even without a container.
_COMMENTS_HEADING = re.compile(
    r"((\d+|reader) (comments?|replies)|(comments|replies) \(\d+\)|leave a (comment|reply)):?",
    re.IGNORECASE,
)
# Bylines and dates are shorter than this.
_MIN_BODY_CHARS = 80

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?:^|["'\s])/\Z""")
_LINE_BREAK = "\u2028"
_BLANK_LINE = re.compile(rf"{_LINE_BREAK}\s*{_LINE_BREAK}")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SKIPPED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An element tree node. ``holder`` is its nearest block-level ancestor, or the node itself."""

    tag: str
    parent: "Element | None"
    depth: int
    zone: Zone
    is_link: bool
    is_mute: bool = False
    may_wrap_page: bool = False
    first_block: int = 0
    holder: "Element | None" = None
    plain_chars: int = 0
    content_marks: int = 0
    has_landmark: bool = False
    comments_follow: bool = False


@dataclass(slots=True)
class TextBlock:
    """Text between two block-level tags, with entities decoded and whitespace collapsed.

    ``has_paragraphs`` is true if it contained double line breaks, as on pages without ``p`` tags.
    """

    text: str
    plain_chars: int
    has_paragraphs: bool
    element: Element

    @property
    def link_share(self) -> float:
        """Link density: the fraction of text inside links. ``plain_chars`` counts the rest."""
        return 1 - self.plain_chars / len(self.text)


def parse_blocks(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return a page's text blocks and elements in document order; the first element is the root.

    Three fields are aggregated over each element's subtree: ``plain_chars`` counts non-link
    characters, ``content_marks`` counts elements classified as content, and ``has_landmark`` is
    true if it contains an ``h1`` or ``main`` element. Hidden inline text is excluded.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif not _SELF_CLOSING.search(attributes):
            position = _SKIPPED_END_TAG_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_block()
    for element in reversed(builder.elements[1:]):
        element.parent.plain_chars += element.plain_chars
        element.parent.content_marks += element.content_marks
        element.parent.has_landmark |= element.has_landmark
    return builder.blocks, builder.elements


class _TreeBuilder:
    def __init__(self) -> None:
        root = Element("", None, 0, Zone.UNMARKED, is_link=False)
        root.holder = root
        self.blocks: list[TextBlock] = []
        self.elements = [root]
        self._current = root
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._last_body_block = -1

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._current.is_mute:
            self._parts.append(_decode_entities(raw_text))
            if self._current.is_link:
                self._link_chars += len(self._parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.holder.tag == implied_end_tag:
                    self._close(self._current.holder)
        if tag in _VOID_TAGS:
            self.add_text(_LINE_BREAK if tag == "br" else "")
            return
        element = self._new_element(tag, attributes)
        if tag in _BLOCK_TAGS or (
            element.zone is Zone.BOILERPLATE and not element.is_mute
        ):
            self.end_block()
            element.holder = element
        element.first_block = len(self.blocks)
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element. An inline tag cannot close a nested block."""
        if self._open[tag]:
            element = self._open[tag][-1]
            if element.holder is element:
                self.end_block()
                self._close(element)
            elif element.holder is self._current.holder:
                self._close(element)
        elif tag in ("p", "br"):
            self.end_block()

    def end_block(self) -> None:
        if not self._parts:
            return
        buffered_text = "".join(self._parts)
        if text := " ".join(buffered_text.split()):
            plain_chars = max(len(text) - self._link_chars, 0)
            block_element = self._current.holder
            block_element.plain_chars += plain_chars
            if block_element.tag in HEADING_TAGS and _BOILERPLATE_HEADING.fullmatch(
                text
            ):
                self._mark_box(block_element, text)
            if block_element.tag not in HEADING_TAGS and plain_chars >= _MIN_BODY_CHARS:
                self._last_body_block = len(self.blocks)
            has_paragraphs = bool(_BLANK_LINE.search(buffered_text))
            self.blocks.append(
                TextBlock(text, plain_chars, has_paragraphs, block_element)
            )
        self._parts, self._link_chars = [], 0

    def _new_element(self, tag: str, attributes: str) -> Element:
        parent = self._current
        # In code blocks, classes such as "comment" are only used for syntax highlighting.
        is_code = tag == "span" and (self._open["pre"] or self._open["code"])
        zone, is_hidden, may_wrap_page = _classify_element(
            tag, "" if is_code else attributes
        )
        # "3 Comments" may also be a numbered section title, so reset the flag at the next heading.
        parent.comments_follow &= tag not in HEADING_TAGS and tag not in (
            "article",
            "main",
        )
        zone = Zone.BOILERPLATE if parent.comments_follow else zone
        return Element(
            tag,
            parent,
            parent.depth + 1,
            zone,
            is_link="href" in attributes.lower() if tag == "a" else parent.is_link,
            is_mute=parent.is_mute or (is_hidden and tag not in _BLOCK_TAGS),
            may_wrap_page=may_wrap_page,
            holder=parent.holder,
            content_marks=int(zone > Zone.UNMARKED),
            has_landmark=tag in ("h1", "main"),
        )

    def _mark_box(self, heading: Element, text: str) -> None:
        """Classify an unmarked container as boilerplate if ``heading`` is its first block.

        Without such a container, elements after a comments heading are treated as comments if body
        text precedes the heading. Directly under a title, the heading is only a comment count.
        """
        container = heading.parent
        is_unmarked = container.zone is Zone.UNMARKED and container.tag in (
            "div",
            "section",
        )
        if is_unmarked and container.first_block == len(self.blocks):
            container.zone = Zone.BOILERPLATE
        elif _COMMENTS_HEADING.fullmatch(text):
            heading.zone = Zone.BOILERPLATE
            container.comments_follow = self._last_body_block >= container.first_block

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Numbers with thousands of digits exceed Python's int parsing limit and are not valid
        # code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", raw_text))


@lru_cache(maxsize=512)
def _classify_element(tag: str, attributes: str) -> tuple[Zone, bool, bool]:
    """Return an element's own zone, whether it is hidden, and whether it may wrap a whole page."""
    if tag in ("html", "body"):
        return Zone.UNMARKED, False, True
    attr_map = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    words = _extract_attribute_words(tag, attr_map)
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
    )
    is_page_header = (
        words & _HEADER_WORDS and not words & _CONTENT_WORDS and tag not in HEADING_TAGS
    )
    if (
        is_hidden
        or is_page_header
        or tag in _BOILERPLATE_TAGS
        or attr_map.get("role") == "search"
    ):
        return Zone.BOILERPLATE, is_hidden, tag == "form"
    if matched_words := words & _BOILERPLATE_WORDS:
        return Zone.BOILERPLATE, False, matched_words <= _LAYOUT_WORDS
    if tag == "article" or attr_map.get("itemprop") == "articleBody":
        return Zone.ARTICLE, False, True
    return (
        Zone.MAIN if tag == "main" or words & _CONTENT_WORDS else Zone.UNMARKED,
        False,
        True,
    )


def _extract_attribute_words(tag: str, attr_map: dict[str, str]) -> set[str]:
    """Extract class, id and role keywords. Skip heading ids, which only repeat the heading text."""
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    words: set[str] = set()
    for name in " ".join(attr_map.get(key, "") for key in keys).split():
        tokens = [word.lower() for word in _WORD.findall(name)]
        if _STATE_SUFFIXES.isdisjoint(tokens[-1:]):
            words.update(takewhile(lambda word: word not in _STATE_WORDS, tokens))
    return words
