"""Parse possibly malformed HTML into elements and text lines without recursion."""

import re
from collections import Counter
from html import unescape

# Block elements break the text flow; void elements have no end tag.
BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps each element with an optional end tag to the open elements its start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>])(?![^<>]*/>)
        .*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*>?
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | (?P<text><?[^<]*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Element:
    """A DOM node. Counts cover its whole subtree; only ``all_chars`` includes boilerplate."""

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", number: int
    ) -> None:
        self.tag, self.parent = tag, parent
        self.attributes = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
        }
        self.first = self.last = number
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.in_link = tag == "a" or parent is not None and parent.in_link
        self.article = self if tag == "article" else parent and parent.article
        # DOM path hash, shared by elements with the same tags and classes from the body down.
        self.path = hash((parent and parent.path, tag, self.attributes.get("class")))
        self.is_furniture = self.is_content = False
        self.has_title = tag in ("h1", "main")
        self.all_chars = self.chars = self.link_chars = self.tags = self.links = 0
        self.density = self.density_sum = 0.0
        self.densest = self

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.first <= other.first <= self.last


Line = list[tuple[Element, str]]
"""Text fragments between two block boundaries, each paired with its containing element."""


def parse(html: str) -> tuple[list[Element], list[Line]]:
    """Parse HTML into elements (in document order, starting with the body) and text lines."""
    current = Element("body", "", None, 0)
    elements, lines, open_tags = [current], [[]], Counter()

    def close_element(element: Element) -> None:
        nonlocal current
        if element.first <= current.block.first:
            lines.append([])
        while current is not element.parent:
            open_tags[current.tag] -= 1
            current = current.parent

    for _, end_slash, tag, attributes, text in _MARKUP.findall(
        html.removeprefix("\ufeff")
    ):
        tag = tag.lower()
        if text:
            lines[-1].append((current, unescape(text)))
            current.all_chars += len(text.strip())
        elif tag in ("", "html", "head", "body"):
            continue
        elif end_slash and open_tags[tag]:
            to_close = current
            while to_close.tag != tag:
                to_close = to_close.parent
            close_element(to_close)
        elif tag in BLOCK_TAGS:
            lines.append([])
            while (
                current.block.tag == "p"
                or not end_slash
                and current.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                close_element(current.block)
        if (
            tag
            and not end_slash
            and tag not in VOID_TAGS
            and not _is_self_closing(attributes)
        ):
            current = Element(tag, attributes, current, len(elements))
            elements.append(current)
            open_tags[tag] += 1

    for element in reversed(elements[1:]):
        element.parent.all_chars += element.all_chars
        element.parent.has_title |= element.has_title
        element.parent.last = max(element.parent.last, element.last)
    return elements, list(filter(None, lines))


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))
