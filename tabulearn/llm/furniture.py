"""Remove page boilerplate, such as menus, ads and comments, using markup heuristics."""

import re
from itertools import takewhile

from tabulearn.llm.dom import HEADING_TAGS, AD_AND_CONSENT_NAMES, Node

# Tags and attribute keywords that commonly identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
MENU_NAMES = frozenset({"menu", "nav", "navbar", "navigation"})
COMMENT_NAMES = frozenset(
    {"comment", "commentlist", "comments", "disqus", "replies", "reply"}
)
OTHER_BOILERPLATE_NAMES = frozenset(
    """alert banner breadcrumb breadcrumbs complementary contentinfo copyright dialog disclaimer
    discussion footer masthead modal newsletter notice overlay pager pagination popup recommended
    related search share sharing sidebar signup social subscribe tags toolbar topbar
    widget""".split()
)
BOILERPLATE_NAMES = (
    AD_AND_CONSENT_NAMES | MENU_NAMES | COMMENT_NAMES | OTHER_BOILERPLATE_NAMES
)
_LETTERS = re.compile("[a-z]+")


def remove_boilerplate(page: Node) -> Node:
    """Copy the tree without hidden or boilerplate elements. Leaves are shared with the original."""
    return _prune_tree(page, _find_content_ancestors(page), in_article=False)


def _find_content_ancestors(page: Node) -> set[Node]:
    """Find the path to the first ``main``, and a unique headline's ancestors that have paragraphs.

    A form or a container named "sidebar-layout" may wrap the whole article, in which case it is
    not boilerplate. The same applies to a top-level form that contains the site menu.
    """
    main_paths, headline_paths = [], []

    def visit(node: Node, path: tuple[Node, ...]) -> None:
        if node.tag == "main":
            main_paths.append(path)
        elif node.tag == "h1":
            outside_articles = takewhile(
                lambda ancestor: ancestor.tag != "article", path
            )
            if not any(map(_is_site_level_element, outside_articles)):
                headline_paths.append(path)
        for child in node.children:
            if not child.text:
                visit(child, (*path, child))

    visit(page, ())
    h1_path = headline_paths[0] if len(headline_paths) == 1 else ()
    ancestors = {
        elem for elem in h1_path if any(node.tag == "p" for node in elem.elements())
    }
    return ancestors.union(*main_paths[:1], filter(_is_page_form, page.children))


def _is_page_form(node: Node) -> bool:
    return node.tag == "form" and any(
        descendant.tag == "nav" or not descendant.names.isdisjoint(MENU_NAMES)
        for child in node.children
        for descendant in child.elements()
    )


def _is_site_level_element(node: Node) -> bool:
    """Return whether an element may contain a non-article headline, such as the site name."""
    return node.tag in ("aside", "footer", "nav") or _is_site_header(node)


def _is_site_header(node: Node) -> bool:
    is_header = node.tag == "header" or not node.names.isdisjoint(
        ("banner", "header", "masthead")
    )
    return is_header and node.names.isdisjoint(("article", "entry", "post", "story"))


def _prune_tree(node: Node, content_ancestors: set[Node], in_article: bool) -> Node:
    pruned = Node(node.tag, node.names)
    in_article = in_article or node.tag in ("article", "main")
    for index, child in enumerate(node.children):
        if child.text:
            pruned.children.append(child)
        elif "hidden" not in child.names and (
            child in content_ancestors
            or not (_is_boilerplate(child, in_article) or _is_reply(child, node))
            or _is_section_anchor(node.children[index : index + 2])
        ):
            pruned_child = _prune_tree(child, content_ancestors, in_article)
            if pruned_child.children:
                pruned.children.append(pruned_child)
    return pruned


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    has_marker = node.tag in BOILERPLATE_TAGS or not node.names.isdisjoint(
        BOILERPLATE_NAMES
    )
    return has_marker or (not in_article and _is_site_header(node))


def _is_section_anchor(siblings: list[Node]) -> bool:
    """Return whether the first sibling starts a content section and is named after its heading.

    Names such as "related-work" or "binary-search" are anchors, not boilerplate markers.
    """
    names = siblings[0].names
    section_nodes = siblings[0].children if siblings[0].tag == "section" else siblings
    if (
        len(section_nodes) < 2
        or names <= BOILERPLATE_NAMES
        or not names.isdisjoint(COMMENT_NAMES)
    ):
        return False
    heading, paragraph = section_nodes[:2]
    if heading.tag not in HEADING_TAGS or paragraph.tag != "p":
        return False
    words = {
        word
        for leaf in heading.leaves()
        for word in _LETTERS.findall(leaf.text.lower())
    }
    return names == words and any(
        2 * leaf.linked < len(leaf.text) for leaf in paragraph.leaves()
    )


def _is_reply(node: Node, parent: Node) -> bool:
    """Detect an article nested beside another's paragraphs, the HTML convention for a comment."""
    return node.tag == parent.tag == "article" and any(
        elem.tag == "p" for elem in parent.children
    )
