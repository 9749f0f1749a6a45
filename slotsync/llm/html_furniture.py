"""Remove HTML boilerplate that text density alone cannot distinguish from the main content.

Cookie notices and user comments are as dense as article paragraphs. They are detected by tag,
class, id or role, or by their position relative to the title on pages without such labels.
"""

import re
from collections import Counter

from slotsync.llm.html_tree import Element, Line

# HTML tags for non-article content, generic containers and headings.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
WRAPPER_TAGS = frozenset(["article", "div", "section"])
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# Keywords in a class, id or role that identify menus and boilerplate in general.
MENU_WORDS = frozenset(["menu", "nav", "navbar", "navigation"])
BOILERPLATE_WORDS = MENU_WORDS | frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead modal newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored
    subscribe""".split()
)
# Keywords that distinguish article headers from site-wide headers.
ARTICLE_WORDS = frozenset(["article", "content", "entry", "post", "story"])
SITE_WORDS = BOILERPLATE_WORDS | {"site"}

# Maximum length of a byline (author or date). Longer lines are treated as body text.
BYLINE_CHARS = 60
# Text longer than this multiple of the story element's length may be the actual article.
STORY_LENGTH_RATIO = 3

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-comments" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[-_A-Z][\w-]*"
)


def remove_boilerplate(
    elements: list[Element], lines: list[Line]
) -> tuple[list[Element], list[Line]]:
    """Filter out boilerplate and return the candidate article elements and lines."""
    _mark_explicit_boilerplate(elements)
    elements, lines = _drop_marked_boilerplate(elements, lines)
    if story := _find_story_element(lines):
        _mark_preamble(elements, lines, story)
        _mark_comments(lines, story)
    return _drop_marked_boilerplate(elements, lines)


def _drop_marked_boilerplate(
    elements: list[Element], lines: list[Line]
) -> tuple[list[Element], list[Line]]:
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture
    lines = (
        [fragment for fragment in line if not fragment[0].is_furniture]
        for line in lines
    )
    return (
        [element for element in elements if not element.is_furniture],
        [line for line in lines if any(text.strip() for _, text in line)],
    )


def _mark_explicit_boilerplate(elements: list[Element]) -> None:
    """Mark boilerplate by tag or attribute, unless it contains the title and most of the text."""
    body = elements[0]
    label_words = {element: _get_label_words(element) for element in elements}
    menu_ancestors = {body}
    for element in reversed(elements[1:]):
        if (
            element in menu_ancestors
            or element.tag == "nav"
            or label_words[element] & MENU_WORDS
        ):
            menu_ancestors.add(element.parent)

    def is_article_header(header: Element) -> bool:
        if (
            header.article
            or header.parent.tag == "main"
            or label_words[header] & ARTICLE_WORDS
        ):
            return True
        is_site_wide = (
            header.parent in menu_ancestors or label_words[header] & SITE_WORDS
        )
        return header.has_title and not is_site_wide

    for element in elements[1:]:
        if element.tag in BOILERPLATE_TAGS or _is_hidden(element):
            is_boilerplate = True
        elif element.tag != "header" and label_words[element] & BOILERPLATE_WORDS:
            is_boilerplate = True
        else:
            is_boilerplate = "header" in {
                element.tag,
                *label_words[element],
            } and not is_article_header(element)
        is_page_wrapper = element.has_title and 2 * element.all_chars > body.all_chars
        element.is_furniture = is_boilerplate and not is_page_wrapper


def _get_label_words(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    labels = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    return {
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", labels))
    }


def _is_hidden(element: Element) -> bool:
    style = "".join(element.attributes.get("style", "").lower().split())
    return (
        "hidden" in element.attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _find_story_element(lines: list[Line]) -> Element | None:
    """Find the lowest common ancestor of a title and the first body text that follows it.

    Returns the enclosing article element instead, if there is one.
    """
    title = None
    for line in lines:
        block = line[0][0].block
        char_count = _count_non_link_chars(line)
        if block.tag == "h1" and char_count:
            title = block
        elif title and block.tag not in HEADING_TAGS and char_count > BYLINE_CHARS:
            while not block.holds(title):
                block = block.parent
            return block.article or block
    return None


def _mark_preamble(elements: list[Element], lines: list[Line], story: Element) -> None:
    """Mark content before ``story`` as boilerplate, unless it is long enough to be the article."""
    preamble_chars = sum(
        _count_non_link_chars(line) for line in lines if line[0][0].last < story.first
    )
    if not _is_much_longer_than_story(preamble_chars, story):
        for element in elements:
            element.is_furniture = element.last < story.first


def _mark_comments(lines: list[Line], story: Element) -> None:
    """Mark likely comments: wrappers after ``story`` that have a byline and no heading.

    A wrapper is kept if no other candidate shares its path and it is much longer than ``story``,
    since it may be the article body.
    """
    first_lines = _get_first_lines(lines, story)
    first_headings = _get_first_lines(
        [line for line in lines if line[0][0].block.tag in HEADING_TAGS], story
    )
    candidates = [
        wrapper
        for wrapper, line in first_lines.items()
        if wrapper not in first_headings and _has_byline(wrapper, line)
    ]
    path_counts = Counter(element.path for element in candidates)
    for element in candidates:
        element.is_furniture = path_counts[
            element.path
        ] > 1 or not _is_much_longer_than_story(element.all_chars, story)


def _get_first_lines(lines: list[Line], story: Element) -> dict[Element, Line]:
    """Map each element after ``story`` to the first of ``lines`` it contains, if any."""
    first_lines = {}
    for line in lines:
        element = line[0][0].block
        while element.first > story.last and element not in first_lines:
            first_lines[element] = line
            element = element.parent
    return first_lines


def _has_byline(element: Element, first_line: Line) -> bool:
    """Check whether a wrapper's first line is short and is neither a heading nor a paragraph."""
    char_count = sum(len(text.strip()) for _, text in first_line)
    if char_count > BYLINE_CHARS or 2 * char_count > element.all_chars:
        return False
    block = first_line[0][0].block
    is_bare_text = block is element or block.tag in WRAPPER_TAGS
    return is_bare_text and (element.tag in WRAPPER_TAGS or element.tag == "li")


def _is_much_longer_than_story(char_count: int, story: Element) -> bool:
    return char_count > STORY_LENGTH_RATIO * story.all_chars


def _count_non_link_chars(line: Line) -> int:
    return sum(len(text.strip()) for element, text in line if not element.in_link)
