"""Synthetic web pages with varied layouts, each paired with its expected article blocks."""

import random

from tests.llm.corpora import random_text

# How page sections are labeled: semantic tags and classes, descriptive classes, opaque classes, or not at all.
STYLES = ("semantic", "named", "coded", "bare")


class _PageGenerator:
    def __init__(self, seed, style):
        self.draw = random.Random(f"{style} {seed}")
        self.style = style
        self.blocks = []

    def words(self, min_words, max_words):
        return random_text(self.draw.random(), self.draw.randint(min_words, max_words))

    def maybe(self, html, fallback=""):
        return html if self.draw.random() < 0.4 else fallback

    def several(self, min_count, max_count, make_fragment):
        return "".join(
            make_fragment() for _ in range(self.draw.randint(min_count, max_count))
        )

    def box(self, tag, class_name, *children):
        tag = tag if self.style == "semantic" else "div"
        class_name = (
            f"c{sum(map(ord, class_name))}" if self.style == "coded" else class_name
        )
        class_attr = "" if self.style == "bare" else f' class="{class_name}"'
        return f"<{tag}{class_attr}>{''.join(children)}</{tag}>"

    def links(self, max_words=2):
        items = self.several(
            3, 8, lambda: f"<li><a href=/x>{self.words(1, max_words)}</a>"
        )
        return f"<ul>{items}</ul>"

    def block(self, tag, min_words, max_words):
        self.blocks.append(self.words(min_words, max_words))
        return f"<{tag}>{self.blocks[-1]}</{tag}>"

    def paragraph(self, tag="p"):
        prefix = self.words(10, 50)
        inline_text = self.words(1, 3)
        suffix = self.words(10, 50)
        self.blocks.append(f"{prefix} {inline_text} {suffix}")
        inline_tag = self.draw.choice(["a", "b", "em"])
        return f"<{tag}>{prefix} <{inline_tag}>{inline_text}</{inline_tag}> {suffix}</{tag}>"

    def passage(self):
        tag = self.draw.choice(["p"] * 5 + ["h2", "ul", "blockquote"])
        if tag == "ul":
            return f"<ul>{self.several(2, 4, lambda: self.block('li', 2, 9))}</ul>"
        return self.block(tag, 2, 5) if tag == "h2" else self.paragraph(tag)

    def article(self):
        title = self.block("h1", 3, 9)
        advert = self.box("div", "ad", f"<a href=/buy>{self.words(5, 10)}</a>")
        body = self.paragraph() + self.maybe(advert) + self.several(0, 8, self.passage)
        return self.box(
            "article",
            self.maybe("post has-comments", "post"),
            self.maybe(f"<header>{title}</header>", title),
            self.maybe(self.box("div", "entry-body", body), body),
        )

    def comment(self):
        author = f"<a href=/user>{self.words(1, 1)}</a>"
        return self.box("div", "comment", author, f"<p>{self.words(10, 70)}</p>")

    def html(self):
        box = self.box
        maybe = self.maybe
        words = self.words
        logo = f"<a href=/>{words(1, 2)}</a>"
        menu = box("nav", "menu", self.links())
        comments = maybe("<h3>Comments</h3>") + self.several(1, 12, self.comment)
        trailing_sections = maybe(box("aside", "related", self.links(8)))
        trailing_sections += maybe(box("section", "comments", comments))
        return (
            box("header", "site-header", logo, menu)
            + maybe(
                box(
                    "div", "cookie-notice", f"<p>{words(15, 35)}</p><button>OK</button>"
                )
            )
            + maybe(box("div", "ad", words(4, 12)))
            + box("main", "wrap", self.article(), trailing_sections)
            + maybe(
                box(
                    "aside",
                    "sidebar",
                    f"<h3>About</h3><p>{words(15, 40)}",
                    self.links(),
                )
            )
            + box("footer", "footer", f"<p>{words(8, 25)}</p>", self.links())
        )


def random_page(seed, style):
    """Return a random page's HTML and its article blocks in document order."""
    generator = _PageGenerator(seed, style)
    return generator.html(), generator.blocks
