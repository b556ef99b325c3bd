"""A graph of a page's text blocks, whose minimum cut separates content from boilerplate.

Scores are log-odds in favour of content. A block's terminal capacity is the classifier score for
its shape features plus a score for the surrounding markup. Edges connect it to the next block and
to the next one under the same parent, so ambiguous blocks take the label of their neighbours.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np

from claimlens.llm.html_blocks import (
    HEADING_TAGS,
    Element,
    TextBlock,
    Zone,
    parse_blocks,
)
from claimlens.llm.min_cut import solve_min_cut

# Classifier features and their weights before training.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "log_words": 0.5,
    "link_share": -4.0,
    "ends_sentence": 0.5,
    "is_prose_element": 1.0,
    "family_share_of_page": 3.0,
}

_PROSE_ELEMENTS = HEADING_TAGS | {"p", "blockquote", "pre"}
_SENTENCE_TERMINATORS = '.!?…。"”'
_MAX_SHAPE_SCORE = 3.0
# Extra weight for a block with all of a page's text, so that two small blocks cannot outweigh it.
_TEXT_SIZE_WEIGHT = 2.0
_BOILERPLATE_SCORE = -12.0
_CONTENT_SCORE = 4.0
_CONTENT_LINK_SCORE = -3.0
_OUTSIDE_CONTENT_SCORES = {Zone.UNMARKED: -4.0, Zone.MAIN: -2.0}
_ADJACENT_EDGE_WEIGHT = 3.0
_SIBLING_EDGE_WEIGHT = 0.5
_CONTRAST_DAMPING = 0.5
_MAX_TREE_DISTANCE = 8
_COST_SCALE = 20


class PageGraph:
    """The text blocks of one page, each assigned to a zone."""

    def __init__(self, html: str):
        self.blocks, elements = parse_blocks(html)
        self._plain_chars = max(elements[0].plain_chars, 1)
        _propagate_zones(elements)
        _demote_secondary_articles(elements, self.blocks)
        self._content_zone = self._find_content_zone()

    def main_text(self, weights: np.ndarray) -> str:
        """Concatenate the blocks on the content side of the minimum cut."""
        shape_scores = np.clip(
            self.features() @ weights, -_MAX_SHAPE_SCORE, _MAX_SHAPE_SCORE
        )
        block_chars = np.array([block.plain_chars for block in self.blocks])
        shape_scores *= 1 + _TEXT_SIZE_WEIGHT * block_chars / self._plain_chars
        scores = shape_scores + [self._markup_cost(block) for block in self.blocks]
        capacities = np.rint(scores * _COST_SCALE).astype(int).tolist()
        content_mask = solve_min_cut(capacities, self._smoothness_edges())
        return " ".join(
            block.text
            for block, is_content in zip(self.blocks, content_mask)
            if is_content
        )

    def features(self) -> np.ndarray:
        """Return one feature row per block, in ``PRIOR_WEIGHTS`` order. No feature uses zones."""
        # Count the text directly inside each container or one of its immediate children.
        container_chars = Counter()
        for block in self.blocks:
            container_chars[block.element] += block.plain_chars
            container_chars[block.element.parent] += block.plain_chars
        rows = [
            (
                1.0,
                math.log(min(block.text.count(" ") + 1, 100)),
                block.link_share,
                block.text[-1] in _SENTENCE_TERMINATORS,
                block.element.tag in _PROSE_ELEMENTS or block.has_paragraphs,
                container_chars[_get_container(block.element)] / self._plain_chars,
            )
            for block in self.blocks
        ]
        return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))

    def labels(self) -> list[bool | None]:
        """Return whether each block is content based on markup alone, or None if undetermined."""
        zone_labels = {Zone.BOILERPLATE: False, Zone.ARTICLE: True}
        if self._content_zone is Zone.MAIN:
            zone_labels[Zone.MAIN] = True
        return [zone_labels.get(block.element.zone) for block in self.blocks]

    def _find_content_zone(self) -> Zone:
        """Return the most specific zone with an ``h1`` or over 25% of the non-boilerplate text."""
        zone_chars, titled_zones = Counter(), set()
        for block in self.blocks:
            zone_chars[block.element.zone] += block.plain_chars
            if block.element.tag == "h1":
                titled_zones.add(block.element.zone)
        candidate_chars = zone_chars.total() - zone_chars[Zone.BOILERPLATE]
        eligible_zones = (
            z
            for z in (Zone.ARTICLE, Zone.MAIN)
            if z in titled_zones or 4 * zone_chars[z] > candidate_chars
        )
        return next(eligible_zones, Zone.UNMARKED)

    def _markup_cost(self, block: TextBlock) -> float:
        zone = block.element.zone
        if zone is Zone.BOILERPLATE:
            return _BOILERPLATE_SCORE
        if zone < self._content_zone:
            return _OUTSIDE_CONTENT_SCORES[zone]
        return (
            0.0
            if zone is Zone.UNMARKED
            else _CONTENT_SCORE + _CONTENT_LINK_SCORE * block.link_share
        )

    def _smoothness_edges(self) -> Iterator[tuple[int, int, int]]:
        """Yield edges between blocks in the same zone, so cuts at zone boundaries cost nothing."""
        last_sibling: dict[tuple[Element, Zone], int] = {}
        for index, block in enumerate(self.blocks):
            element = block.element
            previous = self.blocks[index - 1].element
            if index and previous.zone is element.zone:
                weight = _ADJACENT_EDGE_WEIGHT / (
                    2
                    + _tree_distance(_get_container(previous), _get_container(element))
                )
                yield self._edge(index - 1, index, weight)
            sibling_key = _get_container(element), element.zone
            if sibling_key in last_sibling:
                yield self._edge(last_sibling[sibling_key], index, _SIBLING_EDGE_WEIGHT)
            last_sibling[sibling_key] = index

    def _edge(self, a: int, b: int, weight: float) -> tuple[int, int, int]:
        """Build an edge, damped in unmarked zones where a link density change suggests a boundary."""
        if self.blocks[a].element.zone is Zone.UNMARKED:
            contrast = abs(self.blocks[a].link_share - self.blocks[b].link_share)
            weight *= 1 - _CONTRAST_DAMPING * contrast
        return a, b, round(weight * _COST_SCALE)


def _propagate_zones(elements: list[Element]) -> None:
    """Propagate zones from parents to children.

    Boilerplate is not inherited from page wrappers or by headings in the content's own header.
    """
    root = elements[0]
    has_content_article = _has_content_article(elements)
    heading_zones: dict[Element, Zone] = {}
    for element in elements[1:]:
        own_zone = element.zone
        inherited_zone = element.parent.zone
        if element.tag == "header":
            if inherited_zone is Zone.ARTICLE or element.parent.tag in (
                "main",
                "section",
            ):
                heading_zones[element] = inherited_zone
        elif own_zone is Zone.BOILERPLATE:
            own_zone = (
                Zone.UNMARKED
                if _is_page_wrapper(element, root, has_content_article)
                else own_zone
            )
        elif element.parent in heading_zones:
            heading_zones[element] = heading_zones[element.parent]
            inherited_zone = (
                heading_zones[element]
                if element.tag in HEADING_TAGS
                else inherited_zone
            )
        element.zone = (
            Zone.BOILERPLATE
            if Zone.BOILERPLATE in (own_zone, inherited_zone)
            else max(own_zone, inherited_zone)
        )


def _has_content_article(elements: list[Element]) -> bool:
    """Return whether a non-empty article exists outside all boilerplate elements."""
    non_boilerplate = {elements[0]}
    for element in elements[1:]:
        if element.parent in non_boilerplate and element.zone is not Zone.BOILERPLATE:
            non_boilerplate.add(element)
    return any(
        element.zone is Zone.ARTICLE and element.plain_chars
        for element in non_boilerplate
    )


def _is_page_wrapper(
    element: Element, root: Element, has_content_article: bool
) -> bool:
    """Return whether an element contains most of the text, plus a landmark or all marked content.

    If the page has a content article, a comment section or similar element remains boilerplate
    even if it contains an ``h1``.
    """
    has_all_content = (
        element.may_wrap_page and element.content_marks == root.content_marks > 0
    )
    has_landmark = element.has_landmark and (
        element.may_wrap_page or not has_content_article
    )
    has_most_text = 3 * element.plain_chars > 2 * root.plain_chars
    return has_most_text and (has_landmark or has_all_content)


def _demote_secondary_articles(
    elements: list[Element], blocks: list[TextBlock]
) -> None:
    """Mark untitled articles as boilerplate if exactly one article has a title and it has a body.

    These are assumed to be teasers or comments. An article with over two thirds of the body text
    is kept, since it may be the main body following a separate title and byline.
    """
    article_by_element: dict[Element, Element | None] = {}
    for element in elements:
        is_article = element.tag == "article"
        article_by_element[element] = (
            element if is_article else article_by_element.get(element.parent)
        )
    titled_articles, body_chars = set(), Counter()
    for block in blocks:
        if block.element.zone is Zone.ARTICLE and (
            article := article_by_element[block.element]
        ):
            if block.element.tag == "h1":
                titled_articles.add(article)
            body_chars[article] += (
                0 if block.element.tag in HEADING_TAGS else block.plain_chars
            )
    if len(titled_articles) != 1 or not any(
        body_chars[article] for article in titled_articles
    ):
        return
    total_chars = body_chars.total()
    secondary_articles = {
        article for article, chars in body_chars.items() if 3 * chars <= 2 * total_chars
    } - titled_articles
    for element, article in article_by_element.items():
        if article in secondary_articles:
            element.zone = Zone.BOILERPLATE


def _get_container(element: Element) -> Element:
    """Return the parent, or the element itself for a table cell or top-level non-prose element."""
    parent = element.parent
    is_top_level = parent is None or parent.tag in ("", "html", "body")
    is_container = element.tag == "td" or (
        is_top_level and element.tag not in _PROSE_ELEMENTS
    )
    return element if is_container else parent


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
