"""Extract article text from pages aligned with their induced wrapper.

Constant slots belong to the template. Varying slots are not always content, since menus, ads and
comments also change between pages. These are detected by their markup or structure, and by their
position outside the element that contains the headline and body text.
"""

import re
from collections.abc import Iterator
from itertools import takewhile

from tabulearn.llm.dom import HEADING_TAGS, TEXT_TAG, Node, parse
from tabulearn.llm.furniture import remove_boilerplate
from tabulearn.llm.wrappers import Slot, induce_wrapper

# Elements that make up the text flow, as opposed to layout containers.
FLOW_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
}
CONTAINER_TAGS = frozenset({"center", "div", "header", "section"})

# Minimum number and fraction of pages on which a line inside an article must repeat to be template.
FIXED_PAGES, FIXED_SHARE = 8, 0.9
# Fractions of the prose above which an element is dominant and below which it is negligible.
BULK_SHARE, MINOR_SHARE = 2 / 3, 0.2
# A line of up to this many characters may be a name, a date or a label rather than a sentence.
MAX_SHORT_LINE_CHARS = 50
_DIGIT = re.compile("[0-9]")
_TITLE = re.compile("<title[^<>]*>([^<]+)", re.IGNORECASE)


def extract_site_texts(html_pages: list[str]) -> list[tuple[str, int]]:
    """Return the article text and template leaf count for each page of a single site."""
    pages = [parse(html) for html in html_pages]
    cleaned_pages = [remove_boilerplate(page) for page in pages]
    # Deduplicate versions of an article before voting, or its text would look constant.
    first_index_by_key = {}
    for index, (html, cleaned) in enumerate(
        zip(html_pages, cleaned_pages, strict=True)
    ):
        first_index_by_key.setdefault(identity(html, cleaned), index)
    voter_indices = set(first_index_by_key.values())
    induce_wrapper(pages, [index in voter_indices for index in range(len(pages))])
    return [
        _extract_text_and_template_count(page, cleaned, len(voter_indices))
        for page, cleaned in zip(pages, cleaned_pages, strict=True)
    ]


def extract_page_text(
    html: str, template_votes: dict[int, int], num_voters: int
) -> tuple[str, int]:
    """Return the article text and template leaf count for a single page.

    ``template_votes`` maps the index of each constant leaf to its vote count.
    """
    page = parse(html)
    for index, leaf in enumerate(page.leaves()):
        leaf.slot = Slot(leaf)
        leaf.slot.texts[leaf.text] = template_votes.get(index, 0)
    return _extract_text_and_template_count(page, remove_boilerplate(page), num_voters)


def _extract_text_and_template_count(
    page: Node, cleaned_page: Node, num_voters: int
) -> tuple[str, int]:
    min_template_votes = max(FIXED_PAGES, FIXED_SHARE * num_voters)
    return "\n".join(_extract_article_lines(cleaned_page, min_template_votes)), sum(
        map(_is_constant, page.leaves())
    )


def identity(html: str, cleaned_page: Node) -> tuple[str, ...]:
    """Return a deduplication key: the title and headings if both exist, otherwise all the text."""
    title = _TITLE.search(html)
    headings = [
        element for element in cleaned_page.elements() if element.tag in HEADING_TAGS
    ]
    if title and headings:
        return title[1], *(
            leaf.text for heading in headings for leaf in heading.leaves()
        )
    return tuple(leaf.text for leaf in cleaned_page.leaves())


def _get_vote_count(leaf: Node) -> int:
    return leaf.slot.texts[leaf.text]


def _is_constant(leaf: Node) -> bool:
    return (
        _get_vote_count(leaf) >= 2
        and 2 * _get_vote_count(leaf) >= leaf.slot.texts.total()
    )


def _extract_article_lines(page: Node, min_template_votes: float) -> list[str]:
    prose_chars: dict[Node, int] = {}
    _drop_comment_threads(page, has_text_before=False)
    if not _count_prose_chars(page, prose_chars, _is_constant):
        # No prose varies, so the other pages are near-duplicates and weak evidence of a template.
        _count_prose_chars(
            page, prose_chars, lambda leaf: _get_vote_count(leaf) >= min_template_votes
        )
    headlines = {
        node
        for node in page.elements()
        if node.tag == "h1" and not all(map(_is_constant, node.leaves()))
    }
    region = _find_article_element(page, prose_chars, headlines) or _find_prose_region(
        page, prose_chars, headlines
    )
    parts = [region]
    if not any(element.tag == "h1" for element in region.elements()):
        preceding = takewhile(lambda element: element is not region, page.elements())
        parts[:0] = [element for element in preceding if element in headlines][-1:]
    leaves = [
        leaf for part in parts for leaf in _iter_content_leaves(part, prose_chars)
    ]
    varying = [leaf for leaf in leaves if _get_vote_count(leaf) < min_template_votes]
    # If most lines appear on nearly every page, the pages are near-duplicates, so keep all lines.
    return [
        leaf.text for leaf in (varying if 2 * len(varying) >= len(leaves) else leaves)
    ]


def _drop_comment_threads(node: Node, has_text_before: bool) -> bool:
    """Remove comment threads that follow body text. On a posts-only page, they are the content."""
    retained_children = []
    for child in node.children:
        if child.tag in ("p", TEXT_TAG):
            leaves = child.leaves()
            has_text_before |= any(
                _is_long_line(leaf) and not _is_constant(leaf) for leaf in leaves
            )
        elif has_text_before and _is_comment_thread(child):
            continue
        else:
            has_text_before = _drop_comment_threads(child, has_text_before)
        if child.text or child.children:
            retained_children.append(child)
    node.children = retained_children
    return has_text_before


def _is_comment_thread(container: Node) -> bool:
    """Return whether a container holds posts, each with a short date, link or label line."""

    def is_post(node: Node) -> bool:
        has_subheading = any(
            element.tag in ("h1", "h2", "h3") for element in node.elements()
        )
        if has_subheading or node.tag not in ("article", "div", "li"):
            return False
        leaves = node.leaves()
        return len(leaves) > 1 and any(
            not _is_long_line(leaf)
            and (leaf.linked or _is_constant(leaf) or _DIGIT.search(leaf.text))
            for leaf in (leaves[0], leaves[-1])
        )

    entries = [child for child in container.children if child.tag not in HEADING_TAGS]
    if not entries or any(child.tag == "h1" for child in container.children):
        return False
    has_template_heading = container.children[0].tag in HEADING_TAGS and _is_constant(
        container.children[0].leaves()[0]
    )
    return (len(entries) > 1 or has_template_heading) and all(map(is_post, entries))


def _is_long_line(leaf: Node) -> bool:
    return len(leaf.text) - leaf.linked > MAX_SHORT_LINE_CHARS


def _count_prose_chars(node: Node, prose_chars: dict[Node, int], is_template) -> int:
    """Record each subtree's character count, excluding template, link and heading text."""
    if node.text:
        char_count = 0 if is_template(node) else max(len(node.text) - node.linked, 0)
    else:
        char_count = sum(
            [
                _count_prose_chars(child, prose_chars, is_template)
                for child in node.children
            ]
        )
    prose_chars[node] = 0 if node.tag in HEADING_TAGS else char_count
    return prose_chars[node]


def _find_article_element(
    page: Node, prose_chars: dict[Node, int], headlines: set[Node]
) -> Node | None:
    """Return the ``article`` element with the headline or the most prose, ignoring teasers."""
    scores = {
        element: (not headlines.isdisjoint(element.elements()), prose_chars[element])
        for element in page.elements()
        if element.tag == "article"
    }
    best = max(scores, key=scores.get, default=None)
    return (
        best
        if best and scores[best] > (False, MINOR_SHARE * prose_chars[page])
        else None
    )


def _find_prose_region(
    node: Node, prose_chars: dict[Node, int], headlines: set[Node]
) -> Node:
    """Descend to the headline's body text, falling back to the longest contiguous prose block."""

    def count_flow_chars(container: Node) -> int:
        return sum(
            prose_chars[child]
            for child in container.children
            if _is_flow_content(child)
        )

    node = next((element for element in node.elements() if element.tag == "main"), node)
    while containers := [
        child
        for child in node.children
        if prose_chars[child] and not _is_flow_content(child)
    ]:
        headline_container = next(
            (
                child
                for child in containers
                if not headlines.isdisjoint(child.elements())
            ),
            None,
        )
        best = max(
            containers, key=lambda child: max(map(count_flow_chars, child.elements()))
        )
        has_headline = not headlines.isdisjoint(node.children)
        has_direct_content = count_flow_chars(node) > (
            0 if has_headline else prose_chars[best] / 2
        )
        if headline_container and (
            prose_chars[headline_container] >= MINOR_SHARE * prose_chars[node]
            or _is_text_container(headline_container)
        ):
            node = headline_container
        elif has_direct_content or _is_section(best, containers, prose_chars):
            break
        else:
            node = best
    return node


def _is_flow_content(node: Node) -> bool:
    """Return whether a node is in the text flow. A ``div`` with only one text node counts too."""
    return node.tag in FLOW_TAGS or (
        node.tag,
        *[child.tag for child in node.children],
    ) == ("div", TEXT_TAG)


def _is_text_container(container: Node) -> bool:
    """Return whether a container has multiple plain paragraphs, unlike a title and byline block."""
    return sum(node.tag == "p" and not node.names for node in container.elements()) > 1


def _is_section(
    container: Node, siblings: list[Node], prose_chars: dict[Node, int]
) -> bool:
    """Return whether a container is one of several sections of the same article.

    Unnamed containers require a closer structural match.
    """

    def get_child_tags(node: Node) -> set[str]:
        return {child.tag for child in node.children}

    matches = [
        sibling
        for sibling in siblings
        if (sibling.tag, sibling.names) == (container.tag, container.names)
    ]
    if container.names or container.tag == "section":
        return len(matches) > 1
    total_chars = sum(
        prose_chars[sibling]
        for sibling in matches
        if get_child_tags(sibling) == get_child_tags(container)
    )
    return prose_chars[container] < BULK_SHARE * total_chars


def _iter_content_leaves(node: Node, prose_chars: dict[Node, int]) -> Iterator[Node]:
    """Yield a node's leaves, skipping template containers and link-heavy containers or lists."""
    content_signatures = {
        (child.tag, child.names) for child in node.children if prose_chars[child]
    }
    for child in node.children:
        if child.text:
            yield child
            continue
        if child.tag in CONTAINER_TAGS or child.tag in ("ol", "ul"):
            leaves = child.leaves()
            link_chars = sum(leaf.linked for leaf in leaves)
            if link_chars > 4 * prose_chars[child] and not any(
                element.tag == "h1" for element in child.elements()
            ):
                continue
            is_standalone = (
                child.tag in CONTAINER_TAGS
                and (child.tag, child.names) not in content_signatures
            )
            if is_standalone and all(map(_is_constant, leaves)):
                continue
        yield from _iter_content_leaves(child, prose_chars)
