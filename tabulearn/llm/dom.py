"""Parse HTML into a tree of block elements, with one leaf per run of inline text."""

import html
import re
from collections import Counter
from collections.abc import Iterator


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


TEXT_TAG = "#text"
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
# HTML elements that start a new line of text.
BLOCK_TAGS = HEADING_TAGS | _name_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul"
)
# Elements with no readable text content, and void elements.
IGNORED_TAGS = _name_set(
    "iframe noembed noframes noscript script style template textarea title"
)
CONTROL_TAGS = _name_set("audio button canvas datalist object select svg video")
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Keywords that identify ads and consent notices, which can also appear as inline elements.
AD_AND_CONSENT_NAMES = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts consent cookie cookies gdpr promo "
    "sponsor sponsored"
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_ENDS = {
    "li": (_name_set("li"), _name_set("ul ol menu")),
    "dd": (_name_set("dd dt"), _name_set("dl")),
    "dt": (_name_set("dd dt"), _name_set("dl")),
    "td": (_name_set("td th"), _name_set("tr table")),
    "th": (_name_set("td th"), _name_set("tr table")),
    "tr": (_name_set("tr"), _name_set("table")),
}
# As in browsers, deeper elements are flattened into their ancestor. No text is lost.
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Ignore topic and state classes ("tag-ads", "has-sidebar", "comments-open") and generated
# identifiers ("4ad2"), since they do not describe an element's role.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|topic|with|without)[-_]\S*+"
    r"|\S*[-_](?:closed|disabled|enabled|open)(?!\S))|[0-9][0-9A-Za-z]*+"
)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in IGNORED_TAGS
}


class Node:
    """An element or a text leaf. ``linked`` counts the characters of ``text`` inside links.

    ``names`` holds the words from an element's class, id, role and itemprop attributes.
    """

    __slots__ = ("children", "linked", "names", "shape", "slot", "tag", "text")

    def __init__(
        self, tag: str, names: frozenset[str] = frozenset(), text="", linked=0
    ):
        self.tag = tag
        self.names = names
        self.text = text
        self.linked = linked
        self.children: list[Node] = []
        self.shape = self.slot = None

    def leaves(self) -> list["Node"]:
        return (
            [self]
            if self.text
            else [leaf for child in self.children for leaf in child.leaves()]
        )

    def elements(self) -> Iterator["Node"]:
        """Yield this node and its descendant elements in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += [child for child in reversed(node.children) if not child.text]


def parse(page: str) -> Node:
    """Parse HTML in one pass, tolerating malformed markup and dropping elements without text.

    Character references are decoded, and whitespace within a leaf is collapsed to single spaces.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            builder.end(tag)
        elif tag not in IGNORED_TAGS:
            builder.start(tag, attributes)
        elif not _is_self_closing(attributes):
            position = _END_TAG_PATTERNS[tag].search(page, position).start()
    builder.add_text(page[position:])
    builder.close(1)
    return builder.path[0]


class _TreeBuilder:
    def __init__(self):
        self.path = [Node("body")]
        self._too_deep = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        # Tag, nesting count and tree depth of the inline element being skipped.
        self._skipped = None
        self._nesting = 0
        self._skip_depth = 0

    def add_text(self, raw: str) -> None:
        if self._skipped:
            return
        text = (
            html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        self._parts.append(text)
        if self._in_link:
            self._linked += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if self._skipped:
            self._nesting += tag == self._skipped
        if tag in BLOCK_TAGS:
            self.close(len(self.path) - (self.path[-1].tag == "p"))
            if tag in IMPLIED_ENDS:
                self._close_nearest(*IMPLIED_ENDS[tag])
            if len(self.path) < MAX_DEPTH:
                self.path.append(Node(tag, _extract_element_names(attributes)))
            else:
                self._too_deep[tag] += 1
        elif tag in ("br", "hr"):
            self.close(len(self.path))
        elif not (self._skipped or tag in VOID_TAGS or tag in ("html", "body")):
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if _is_skipped(tag, attributes) and not _is_self_closing(attributes):
                self._skipped, self._nesting, self._skip_depth = tag, 1, len(self.path)

    def end(self, tag: str) -> None:
        if tag == self._skipped:
            self._nesting -= 1
            self._skipped = tag if self._nesting else None
        if tag == "a":
            self._in_link = False
        elif self._too_deep[tag]:
            self._too_deep[tag] -= 1
            self.close(len(self.path))
        elif tag in BLOCK_TAGS:
            self.close(len(self.path))
            self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())

    def close(self, depth: int) -> None:
        """Flush buffered text and close all open elements except the outermost ``depth``."""
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.path[-1].children.append(
                    Node(TEXT_TAG, text=text, linked=self._linked)
                )
            self._parts, self._linked = [], 0
        while len(self.path) > depth:
            node = self.path.pop()
            if node.children:
                self.path[-1].children.append(node)
            self._in_link = self._in_link and node.tag not in ("p", "li", "td", "nav")
        if depth < self._skip_depth:
            self._skipped = None

    def _close_nearest(self, tags, boundary_tags) -> None:
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag in tags:
                self.close(depth)
                return
            if self.path[depth].tag in boundary_tags:
                return


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted value."""
    if not attributes.endswith("/"):
        return False
    last_token = attributes.rsplit(maxsplit=1)[-1]
    return "=" not in last_token or last_token.endswith(('"/', "'/"))


def _is_skipped(tag: str, attributes: str) -> bool:
    """Return whether an inline element is hidden, a control, or a non-link ad or consent notice."""
    if tag in CONTROL_TAGS or not AD_AND_CONSENT_NAMES.isdisjoint(tag.split("-")):
        return True
    if tag == "a":
        may_be_hidden = "hidden" in attributes or "none" in attributes
        return may_be_hidden and "hidden" in _extract_element_names(attributes)
    names = _extract_element_names(attributes)
    return "hidden" in names or not names.isdisjoint(AD_AND_CONSENT_NAMES)


def _extract_element_names(attributes: str) -> frozenset[str]:
    """Extract lowercase words from the class, id, role and itemprop attributes.

    The result includes ``hidden`` only if the element is actually hidden.
    """
    if not attributes:
        return frozenset()
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = frozenset(
        map(str.lower, _NAME_PART.findall(_IGNORED_NAME_PATTERN.sub(" ", raw_names)))
    )
    is_hidden = (
        "hidden" in values
        or "hidden" in raw_names.split()
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return names | {"hidden"} if is_hidden else names - {"hidden"}
