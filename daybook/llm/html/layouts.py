"""Synthetic labelled training pages, built by placing corpus paragraphs in random HTML layouts.

Pages with explicit article markup teach the labeller little about pages without it. Generated
pages therefore have menus, sidebars and comments that are marked by semantic tags, by descriptive
class names, or not at all. Boilerplate uses the same kind of text as articles, so the labeller
must rely on structure and context.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random
from string import ascii_lowercase

from daybook.llm.html.blocks import Page, split_page
from daybook.llm.html.regions import CONTENT_NAMES, BOILERPLATE_NAMES

# Semantic tags (where one exists) and common phrases for each boilerplate role.
SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
}
PHRASES = {
    "header": ["Welcome to", "Sign in", "Skip to content"],
    "menu": ["Home", "About", "Contact", "News", "Next", "Previous"],
    "notice": [
        "We use cookies.",
        "Accept all",
        "This site uses cookies.",
        "Enable JavaScript",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now"],
    "sidebar": ["Related", "Most read", "See also", "Archives", "Read more"],
    "form": ["Subscribe to our newsletter", "Your email", "Search", "Leave a reply"],
    "comments": ["Comments", "says:", "wrote:", "Reply", "days ago"],
    "extras": ["Share", "Tags:", "Posted by", "Print"],
    "footer": ["All rights reserved.", "Privacy policy", "Terms of use"],
}

# A private-use character marks main text until the page has been split.
_MAIN_TEXT_MARKER = "\ue000"


class _PageGenerator:
    """Generates one page. ``telling`` is the probability that a section has descriptive markup."""

    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self.paragraphs, self.random = paragraphs, rng
        self.telling = rng.choice([0.0, 0.0, 0.6, 1.0])
        self.is_semantic = rng.random() < 0.5
        self.paragraph_tag = rng.choice(["p", "p", "p", "div"])

    def chance(self, probability: float) -> bool:
        """Return True with the given probability."""
        return self.random.random() < probability

    def several(
        self,
        generate: Callable[[], str],
        min_count: int,
        max_count: int,
        separator: str = "",
    ) -> str:
        """Call ``generate`` a random number of times and join the results."""
        return separator.join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def text(self, max_words: int | None = None) -> str:
        """Return a random HTML-escaped paragraph, optionally truncated to at most ``max_words``."""
        paragraph = self.random.choice(self.paragraphs).replace(_MAIN_TEXT_MARKER, "")
        if max_words:
            count = self.random.randint(1 + max_words // 3, max_words)
            paragraph = " ".join(paragraph.split(maxsplit=count)[:count])
        return escape(paragraph)

    def remark(self, role: str, max_words: int) -> str:
        """Generate boilerplate text, sometimes prefixed with a common phrase for ``role``."""
        phrase = self.random.choice(PHRASES[role]) if self.chance(0.3) else ""
        return f"{phrase} {self.text(max_words)}"

    def box(self, inner_html: str, tag: str = "div") -> str:
        """Wrap ``inner_html`` in an element, usually with a random class name."""
        class_name = "".join(self.random.choices(ascii_lowercase, k=5))
        attributes = f' class="{class_name}"' if self.chance(0.7) else ""
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def part(self, role: str, inner_html: str, *, is_marked: bool = False) -> str:
        """Wrap boilerplate in an element. ``is_marked`` forces markup that identifies its role."""
        if not (is_marked or self.chance(self.telling)):
            return self.box(
                inner_html, self.random.choice(["div", "div", "div", "section"])
            )
        if self.is_semantic and role in SEMANTIC_TAGS:
            return self.box(inner_html, SEMANTIC_TAGS[role])
        tag = self.random.choice(["div", "div", "section"])
        class_name = self.random.choice(BOILERPLATE_NAMES[role].split())
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def links(self, role: str, max_words: int) -> str:
        """Generate a list, row or column of links."""

        def generate_link() -> str:
            return f'<a href="/">{self.remark(role, max_words)}</a>'

        if self.chance(0.6):
            return (
                f"<ul>{self.several(lambda: f'<li>{generate_link()}</li>', 2, 7)}</ul>"
            )
        return self.several(
            generate_link, 2, 6, self.random.choice([" ", " | ", "<br>"])
        )

    def heading(self, role: str) -> str:
        """Randomly return either a boilerplate heading or an empty string."""
        tag = self.random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self.remark(role, 3)}</{tag}>" if self.chance(0.6) else ""

    def blurb(self, role: str) -> str:
        """Generate a short boilerplate snippet, sometimes with a link."""
        text = self.remark(role, self.random.choice([10, 20, 40]))
        text += f' <a href="/">{self.text(3)}</a>' if self.chance(0.4) else ""
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def comments(self) -> str:
        """Generate reader comments that all use the same template."""
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.is_semantic else "div"]
        )
        template = self.random.choice(
            [
                "<div>{author}</div><p>{text}</p>",
                "<b>{author}</b><p>{text}</p>",
                '<a href="/">{author}</a><div>{text}</div>',
                '<h4>{author}</h4><div><p>{text}</p></div><a href="/">Reply</a>',
                "<p><b>{author}</b> {text}</p>",
                "<p>{text}</p>",
            ]
        )

        def generate_comment() -> str:
            text = self.text(self.random.choice([15, 40, None]))
            return self.box(
                template.format(author=self.remark("comments", 2), text=text), tag
            )

        comments_html = self.several(generate_comment, 1, 6)
        return self.heading("comments") + (
            f"<ol>{comments_html}</ol>" if tag == "li" else comments_html
        )

    def furnishing(self, role: str) -> str:
        """Generate typical inner HTML for a boilerplate role."""
        match role:
            case "header":
                site_name = self.box(
                    self.text(3), self.random.choice(["div", "div", "a", "h1", "h2"])
                )
                return site_name + (self.furniture("menu") if self.chance(0.5) else "")
            case "menu" | "extras":
                return self.links(role, 2)
            case "sidebar":
                blurbs = self.several(lambda: self.blurb(role), 0, 2)
                return self.heading(role) + self.links(role, 8) + blurbs
            case "form":
                return f"<form>{self.blurb(role)}<label>{self.text(2)}</label><input></form>"
            case "comments":
                return self.comments()
            case "footer":
                notice = f"© {self.text(15)}" if self.chance(0.5) else self.blurb(role)
                return (self.links(role, 2) if self.chance(0.4) else "") + notice
            case _:
                return self.blurb(role)

    def furniture(self, role: str, *, is_marked: bool = False) -> str:
        """Generate one boilerplate section, wrapped in its own element."""
        return self.part(role, self.furnishing(role), is_marked=is_marked)

    def some_furniture(self, **role_probs: float) -> str:
        """Generate boilerplate sections, including each role with its given probability."""
        return "".join(
            self.furniture(role)
            for role, prob in role_probs.items()
            if self.chance(prob)
        )

    def main(self, tag: str, max_words: int | None = None) -> str:
        """Generate one block marked as main text."""
        link = (
            f' <a href="/">{self.text(3)}</a> {self.text(9)}'
            if self.chance(0.1)
            else ""
        )
        return f"<{tag}>{_MAIN_TEXT_MARKER}{self.text(max_words)}{link}</{tag}>"

    def passage(self) -> str:
        """Generate a paragraph or another in-article element, such as a list, table or advert."""

        def generate_row() -> str:
            return f"<tr>{self.several(lambda: self.main('td', 4), 2, 3)}</tr>"

        alternatives = [
            lambda: self.main(self.random.choice(["h2", "h3"]), 8)
            + self.main(self.paragraph_tag),
            lambda: self.box(self.several(lambda: self.main("li", 15), 2, 4), "ul"),
            lambda: self.box(self.several(lambda: self.main("li"), 1, 3), "ol"),
            lambda: self.box(self.main("p"), "blockquote"),
            lambda: self.main(self.random.choice(["pre", "blockquote"])),
            lambda: self.box(self.main("figcaption", 12), "figure"),
            lambda: self.box(self.several(generate_row, 1, 3), "table"),
            lambda: f"<p>{self.several(lambda: _MAIN_TEXT_MARKER + self.text(), 2, 3, '<br>')}</p>",
            lambda: self.furniture(
                self.random.choice(["advert", "sidebar"]), is_marked=True
            ),
            lambda: self.furniture(self.random.choice(["extras", "form"])),
        ]
        return (
            self.random.choice(alternatives)()
            if self.chance(0.25)
            else self.main(self.paragraph_tag)
        )

    def article(self, bare_share: float = 0.2) -> str:
        """Generate an article, sometimes without a title or a wrapper element."""
        title = (
            self.main(self.random.choice(["h1"] * 5 + ["h2"]), 10)
            if self.chance(0.85)
            else ""
        )
        max_passages = self.random.choice([1, 5, 16])
        if self.chance(0.1):
            body = self.several(
                lambda: _MAIN_TEXT_MARKER + self.text(), 1, max_passages, "<br>"
            )
        elif self.chance(0.15):
            tag = self.random.choice(["section", "div"])
            body = self.several(
                lambda: self.box(self.several(self.passage, 2, 5), tag), 1, 3
            )
        else:
            body = self.main(self.paragraph_tag) + self.several(
                self.passage, 0, max_passages
            )
        body = self.box(body) if self.chance(0.3) else body
        if self.chance(0.2):
            body += self.furniture(
                self.random.choice(list(PHRASES)[1:]), is_marked=True
            )
        body += self.some_furniture(extras=0.2, comments=0.1)
        if not self.chance(self.telling):
            return title + body if self.chance(bare_share) else self.box(title + body)
        if self.is_semantic:
            title = (
                self.box(title, "header")
                if "h1" in title[:3] and self.chance(0.3)
                else title
            )
            return self.box(
                title + body, self.random.choice(["article", "article", "main"])
            )
        return f'<div class="{self.random.choice(sorted(CONTENT_NAMES))}">{title}{body}</div>'

    def page(self) -> str:
        """Generate a full page, occasionally without boilerplate or without an article."""
        if self.chance(0.06):
            return self.article() if self.chance(0.5) else self.bare_text()
        if self.chance(0.12):
            return self.table_page()
        if self.chance(0.1):
            return self.flat_page()
        main_column = self.some_furniture(menu=0.2, advert=0.3)
        main_column += self.article() if self.chance(0.96) else ""
        main_column += self.some_furniture(
            extras=0.2, advert=0.2, sidebar=0.2, comments=0.5, form=0.2
        )
        columns = [main_column, self.some_furniture(sidebar=0.6, advert=0.2)]
        if self.chance(0.5):
            columns[0] = self.box(
                main_column, "main" if self.chance(self.telling / 2) else "div"
            )
        self.random.shuffle(columns)
        columns_html = "".join(columns)
        page = self.some_furniture(notice=0.2, header=0.7, menu=0.6)
        page += self.box(columns_html) if self.chance(0.5) else columns_html
        page += self.some_furniture(form=0.1, footer=0.9, notice=0.2)
        return self.box(page) if self.chance(0.3) else page

    def table_page(self) -> str:
        """Generate a page with a table layout, with one section per cell."""

        def generate_cells(*roles: str) -> list[str]:
            return [self.furnishing(role) for role in roles if self.chance(0.6)]

        article_row = [
            self.article(bare_share=0.8),
            *generate_cells("menu", "sidebar", "advert"),
        ]
        self.random.shuffle(article_row)
        rows = [
            generate_cells("header", "menu", "advert"),
            article_row,
            generate_cells("comments"),
            generate_cells("footer"),
        ]
        table = "".join(f"<tr><td>{'<td>'.join(row)}" for row in rows if row)
        return f"<table>{table}</table>{self.some_furniture(footer=0.3)}"

    def flat_page(self) -> str:
        """Generate a page whose boilerplate and article paragraphs are sibling elements."""
        article = self.main("h1", 10) + self.several(lambda: self.main("p"), 1, 12)
        top_boilerplate = self.some_furniture(notice=0.3, menu=0.8, advert=0.3)
        page = (
            top_boilerplate
            + article
            + self.some_furniture(advert=0.3, comments=0.3, footer=0.9)
        )
        return self.box(page) if self.chance(0.3) else page

    def bare_text(self) -> str:
        """Generate an HTML fragment containing only main text."""
        if self.chance(0.3):
            return self.several(lambda: _MAIN_TEXT_MARKER + self.text(), 1, 3, "<br>")
        return self.several(lambda: self.main(self.paragraph_tag), 1, 4)


def generate_synthetic_page(
    paragraphs: Sequence[str], rng: Random
) -> tuple[Page, list[bool]]:
    """Return a page with a random layout and a label per block (True for main text)."""
    page = split_page(_PageGenerator(paragraphs, rng).page())
    labels = [block.text.startswith(_MAIN_TEXT_MARKER) for block in page.blocks]
    blocks = [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, " "))
        for block in page.blocks
    ]
    return page._replace(blocks=blocks), labels
