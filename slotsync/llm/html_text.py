"""Extract the main text of a web page using composite text density.

Follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Boilerplate
that is as dense as an article is removed first, then density locates the article in what remains.
Pages are processed independently, in a single pass with no shuffle.
"""

from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.llm.corpus import repartition_if_small
from slotsync.llm.html_furniture import WRAPPER_TAGS, remove_boilerplate
from slotsync.llm.html_tree import Element, Line, parse

# Minimum density sum, relative to the densest subtree, for another subtree to count as content.
MIN_SHARE = 0.3
# Link character ratio above which a wrapper or list is treated as a menu or advertisement.
MENU_LINK_SHARE = 0.75


def with_main_text(
    pages_df: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add a column with each page's main text, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. A line break
    element starts a new block. Null, empty and contentless pages yield an empty string. Malformed
    HTML is parsed leniently, with no length or depth limit. Density ties go to the first subtree.
    Rows are independent and duplicates are allowed. An existing ``output_col`` is overwritten.
    """

    @F.arrow_udf("string")
    def extract_text_udf(column: pa.Array) -> pa.Array:
        texts = [
            extract_main_text((page.as_py() or b"").decode(errors="replace"))
            for page in column
        ]
        return pa.array(texts, pa.string())

    return repartition_if_small(pages_df).withColumn(
        output_col, extract_text_udf(F.col(html_col).cast("binary"))
    )


def extract_main_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    elements, lines = remove_boilerplate(*parse(html))
    _compute_densities(elements, lines)
    _mark_content(elements)
    content_lines = (line for line in lines if line[0][0].block.is_content)
    texts = (
        " ".join("".join(text for _, text in line).split()) for line in content_lines
    )
    return "\n".join(filter(None, texts))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalized by the proportion of link characters and link tags."""
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    links = max(links, 1)
    base = log(chars / non_link_chars * link_chars + page_link_ratio * chars + e)
    return chars / tags * log(chars / link_chars * tags / links, base)


def _compute_densities(elements: list[Element], lines: list[Line]) -> None:
    """Set each element's density, and its density sum over its children and its own text lines.

    Formatting tags are not counted, so emphasis does not lower a paragraph's density.
    """
    line_stats = []
    for line in lines:
        chars = sum(len(text.strip()) for _, text in line)
        link_chars = sum(
            len(text.strip()) for container, text in line if container.in_link
        )
        line_stats.append((line[0][0].block, chars, link_chars))
    link_ratio = sum(stats[2] for stats in line_stats) / max(
        sum(stats[1] for stats in line_stats), 1
    )
    for block, chars, link_chars in line_stats:
        block.chars += chars
        block.link_chars += link_chars
        block.density_sum += composite_density(chars, 1, link_chars, 1, link_ratio)

    for element in reversed(elements):
        element.density = composite_density(
            element.chars, element.tags, element.link_chars, element.links, link_ratio
        )
        if element.density_sum >= element.densest.density_sum:
            element.densest = element
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + (
                element.block is element or element.tag == "a"
            )
            parent.links += element.links + (element.tag == "a")
            parent.density_sum += element.density
            if parent.densest is parent or (
                element.densest.density_sum >= parent.densest.density_sum
            ):
                parent.densest = element.densest


def _find_titled_ancestor(titles: list[Element], densest: Element) -> Element | None:
    """Find the element enclosing ``densest`` with a title as a direct child or in its header."""
    for title in reversed(titles):
        container = title.parent
        while container.tag in ("header", "hgroup"):
            container = container.parent
        if title.first <= densest.last and container.holds(densest):
            return container
    return None


def _find_dense_subtrees(
    elements: list[Element], titles: list[Element]
) -> list[Element]:
    """Find the subtree with the highest density sum under each element that meets the threshold.

    The threshold, which ancestors must also meet, is the minimum density on the path from the
    page's densest subtree to the body. Later subtrees within the titled ancestor need no further
    check. Outside it, a sidebar can be as dense as the article, so later subtrees must also have a
    large density sum and the same DOM path as the densest subtree.
    """
    body = elements[0]
    densest = ancestor = body.densest
    threshold = densest.density
    while ancestor := ancestor.parent:
        threshold = min(threshold, ancestor.density)
    reachable = {body}
    for element in elements[1:]:
        if element.parent in reachable and element.density >= threshold:
            reachable.add(element)
    titled_ancestor = _find_titled_ancestor(titles, densest)
    return [
        subtree
        for subtree in {element.densest for element in reachable}
        if (titled_ancestor and densest.first <= subtree.first <= titled_ancestor.last)
        or (
            subtree.density_sum >= MIN_SHARE * densest.density_sum
            and (subtree.first < densest.first or subtree.path == densest.path)
        )
    ]


def _mark_content(elements: list[Element]) -> None:
    """Mark elements from the title through the last dense subtree as content, excluding menus.

    Dense subtrees inside an ``article`` expand to the whole element to retain its short sections.
    """
    densest = elements[0].densest
    # A heading with only link text is a logo or a teaser.
    titles = [
        node for node in elements if node.tag == "h1" and node.link_chars < node.chars
    ]
    subtrees = _find_dense_subtrees(elements, titles)
    titled_articles = (title.article for title in titles if title.article)
    if article := next(titled_articles, densest.article):
        dense_articles = [
            subtree.article
            for subtree in subtrees
            if subtree.article and subtree.article.has_title
        ]
        subtrees = dense_articles or [article]
    first, last = min(subtree.first for subtree in subtrees), max(
        subtree.last for subtree in subtrees
    )
    if not article and not any(first <= title.first <= last for title in titles):
        first = max(
            (title.first for title in titles if title.first < first), default=first
        )

    menus = set()
    for element in elements:
        if element.parent in menus or _is_menu(element) and not element.holds(densest):
            menus.add(element)
        element.is_content = first <= element.first <= last and element not in menus


def _is_menu(element: Element) -> bool:
    if element.tag == "p" or element.link_chars <= MENU_LINK_SHARE * element.chars:
        return False
    return element.links > 1 or element.tag in WRAPPER_TAGS and not element.has_title
