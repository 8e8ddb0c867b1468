"""Generate synthetic labelled training pages by placing text from an unlabelled crawl in random layouts.

A layout identifies its sections with semantic tags, descriptive classes, or neither. Layouts with neither force the
model to learn from text density and position, which are the only signals available on many real sites.
"""

import html
import random
from collections.abc import Callable, Sequence
from functools import partial

from pressgauge.llm.extraction.dom import LABEL_ATTRIBUTE
from pressgauge.llm.extraction.features import NAME_GROUPS

MAIN = f' {LABEL_ATTRIBUTE}="1"'
OTHER = f' {LABEL_ATTRIBUTE}="0"'
PARAGRAPH_TEMPLATES = (
    ["<p>{}</p>"] * 6 + ["<div>{}</div>", "<div><p>{}</p></div>"] * 2 + ["{}<br>"]
)


def generate_labelled_pages(blocks: Sequence[str], count: int, seed: int) -> list[str]:
    """Generate ``count`` pages, sampling both article and boilerplate text from the same ``blocks``."""
    tokenized_blocks = [html.escape(block).split() for block in blocks]
    return [
        _LayoutGenerator(tokenized_blocks, random.Random(f"{seed}/{index}")).page()
        for index in range(count)
    ]


class _LayoutGenerator:
    def __init__(self, blocks: Sequence[list[str]], rng: random.Random):
        self.blocks, self.draw = blocks, rng
        self.tagged = rng.choice((0, 0, 0.6, 1, 1))
        self.named = rng.choice((0, 0.7, 1, 1))

    def page(self) -> str:
        boilerplate_rate = self.draw.choice((0.15, 0.5, 1, 1, 1))

        def boilerplate(probability: float, render: Callable[[], str]) -> str:
            return self._maybe(boilerplate_rate * probability, render)

        comments = boilerplate(0.7, self._comments)
        nest_comments = self._chance(0.25)
        column = boilerplate(0.3, self._notice) + self._article(
            comments * nest_comments
        )
        column += (
            boilerplate(0.3, self._sidebar)
            + comments * (not nest_comments)
            + boilerplate(0.2, self._form)
        )
        if self._chance(0.5):
            column = self._part("main", "content", column)
        middle = "".join(self.draw.sample([column, boilerplate(0.6, self._sidebar)], 2))
        if self._chance(0.1):
            middle = f"<table><tr><td>{self._menu()}</td><td>{middle}</td></tr></table>"
        render_notice = partial(self._notice, told=self._chance(0.7))
        top = (
            boilerplate(0.4, render_notice)
            + boilerplate(0.7, self._header)
            + boilerplate(0.8, self._menu)
        )
        bottom = boilerplate(1, self._footer) + boilerplate(0.25, render_notice)
        return self._wrapped(top + self._wrapped(middle) + bottom)

    def _article(self, comments: str) -> str:
        level = self.draw.choice((1, 1, 1, 1, 2))
        title_template = self.draw.choice(("{}", "{}", "{}", "<a>{}</a>"))
        title = self._maybe(
            0.88,
            lambda: f"<h{level}{MAIN}>{title_template.format(self._words(1, 14))}</h{level}>",
        )
        if title and self._chance(0.2):
            title = self._part("header", "header", title)
        template, sections = self.draw.choice(PARAGRAPH_TEMPLATES), []
        for section_index in range(self.draw.choice((1, 1, 1, 2, 3))):
            template = (
                self.draw.choice(PARAGRAPH_TEMPLATES) if self._chance(0.3) else template
            )
            parts = [
                self._article_block(template)
                for _ in range(self.draw.choice((1, 1, 2, 2, 3, 3, 5, 8, 20)))
            ]
            parts[0] = (
                self._maybe(0.6 if section_index else 0.15, self._subheading) + parts[0]
            )
            for render in (self._notice, self._sidebar, self._menu, self._form):
                parts.insert(
                    self.draw.randint(1, len(parts)), self._maybe(0.12, render)
                )
            sections.append("".join(parts))
        if len(sections) > 1 and self._chance(0.25):
            sections[-1] = self._part("div", "either", sections[-1], told=True)
        body = "".join(
            map(
                self.draw.choice(
                    ("{}", "{}", "<section>{}</section>", "<div>{}</div>")
                ).format,
                sections,
            )
        )
        if self._chance(0.4):
            body = self._part(
                "div", self.draw.choice(("content", "content", "either")), body
            )
        body += self._maybe(0.15 * self.tagged, self._footer) + comments
        if self._chance(0.08):
            return (
                title
                + self._several(1, 9, lambda: f"<p{MAIN}>{self._block()}</p>")
                + comments
            )
        if self._chance(0.15):
            detached_title = self.draw.choice(("{}", "<div>{}</div>")).format(title)
            return detached_title + self._part("article", "content", body, MAIN)
        return self._part("article", "content", title + body, MAIN)

    def _article_block(self, template: str) -> str:
        renderers = (
            self._subheading,
            lambda: f"<ul>{self._several(2, 5, lambda: f'<li>{self._words(1, 40)}</li>')}</ul>",
            lambda: f"<blockquote><p>{self._block()}</p></blockquote>",
            lambda: f"<pre>{self._block()}</pre>",
            lambda: f"<table>{self._several(1, 3, self._table_row)}</table>",
            lambda: template.format(
                f"{self._words(4, 30)} {self._link(3)} {self._words(4, 30)}"
            ),
        )
        if self._chance(0.1):
            surrounding_text = [
                self._maybe(0.8, lambda: self._words(1, 40)) for _ in range(2)
            ]
            return template.format(f" {self._inline()} ".join(surrounding_text))
        return (
            self.draw.choice(renderers)()
            if self._chance(0.15)
            else template.format(self._block())
        )

    def _subheading(self) -> str:
        return self.draw.choice(("<h2>{}</h2>", "<h3>{}</h3>")).format(
            self._words(1, 8)
        )

    def _inline(self) -> str:
        """Render an inline element with a class: usually styled or linked text, occasionally an ad."""
        if self._chance(0.25):
            return f'<span class="{self._name("notice")}"{OTHER}>{self._words(1, 20)}</span>'
        tag = self.draw.choice(("span", "a"))
        return f'<{tag} class="{self._meaningless()}">{self._words(1, 4 if tag == "a" else 40)}</{tag}>'

    def _table_row(self) -> str:
        return f"<tr><td>{self._words(1, 4)}<td>{self._words(1, 9)}"

    def _comments(self) -> str:
        tag = self.draw.choice(("div", "div", "li", "article"))
        author_template = self.draw.choice(
            ("<div>{}</div>", "<h4>{}</h4>", "<b>{}</b>", "<a>{}</a>")
        )

        def render_comment() -> str:
            body = self._several(1, 2, lambda: f"<p>{self._block()}</p>")
            return self._part(
                tag,
                "comments",
                author_template.format(self._words(1, 3))
                + body
                + self._maybe(0.3, self._link),
            )

        heading = self._maybe(0.6, lambda: f"<h3>{self._words(1, 3)}</h3>")
        thread = (
            heading + self._several(1, 6, render_comment) + self._maybe(0.3, self._form)
        )
        return self._part("section", "comments", thread, OTHER)

    def _sidebar(self) -> str:
        widgets = (
            lambda: f"<h3>{self._words(1, 3)}</h3><ul>{self._several(2, 6, lambda: f'<li>{self._link(9)}</li>')}</ul>",
            lambda: f"<div><h4>{self._link(8)}</h4><p>{self._words(5, 40)}</p></div>",
            lambda: f"<h3>{self._words(1, 3)}</h3><p>{self._block()}</p>{self._link()}",
        )
        if self._chance(0.3):
            return self._part(
                "aside",
                "side",
                self._several(1, 3, lambda: f"<p>{self._block()}</p>"),
                OTHER,
                told=True,
            )
        return self._part(
            "aside",
            "side",
            self._several(1, 3, lambda: self.draw.choice(widgets)()),
            OTHER,
        )

    def _menu(self) -> str:
        if self._chance(0.3):
            return self._part(
                "nav",
                "navigation",
                self._several(2, 8, lambda: f"{self._link()} | "),
                OTHER,
            )
        return self._part(
            "nav",
            "navigation",
            f"<ul>{self._several(1, 7, lambda: f'<li>{self._link()}')}</ul>",
            OTHER,
        )

    def _header(self) -> str:
        brand_template = self.draw.choice(
            ("<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>", "{}")
        )
        tagline = self._maybe(0.4, lambda: f"<p>{self._words(3, 20)}</p>")
        content = (
            brand_template.format(self._words(1, 4))
            + tagline
            + self._maybe(0.6, self._menu)
        )
        return self._part("header", "header", content, OTHER)

    def _footer(self) -> str:
        legal = self.draw.choice(("{}", "<p>{}</p>")).format(
            self._maybe(0.7, lambda: "&copy; ") + self._words(2, 40)
        )
        return self._part(
            "footer", "navigation", self._maybe(0.4, self._menu) + legal, OTHER
        )

    def _notice(self, told: bool = True) -> str:
        """Render a notice or ad.

        ``told`` forces identifying markup. It is always set inside an article, where the notice would otherwise be
        indistinguishable from a paragraph.
        """
        message = self.draw.choice(("{}", "<p>{}</p>")).format(
            self._words(1, 50) + self._maybe(0.4, self._link)
        )
        if self._chance(0.2):
            return f'<span class="{self._name("notice")}"{OTHER}>{message}</span>'
        if self._chance(0.05):
            return f'<div class="{self._name("either")}"{OTHER}>{self._words(1, 12)}{self._link()}</div>'
        return self._part(
            self.draw.choice(("div", "div", "aside")),
            "notice",
            message,
            OTHER,
            told=told,
        )

    def _form(self) -> str:
        return f"<form{OTHER}>{self._several(1, 2, lambda: f'<p>{self._words(2, 25)}</p>')}<input></form>"

    def _part(
        self, tag: str, group: str, content: str, label: str = "", told: bool = False
    ) -> str:
        """Wrap ``content`` in an element that may get the semantic ``tag`` and a class name from ``group``.

        ``told`` guarantees at least one of the two.
        """
        tag = tag if self._chance(self.tagged) else "div"
        has_class = self._chance(
            self.named * (1 if tag in ("div", "section") else 0.4)
        ) or (told and tag == "div")
        class_name = (
            self._name(group) + self._maybe(0.2, lambda: f"-{self._name('content')}")
            if has_class
            else ""
        )
        return f'<{tag} class="{class_name} {self._maybe(0.4, self._meaningless)}"{label}>{content}</{tag}>'

    def _name(self, group: str) -> str:
        return self.draw.choice(NAME_GROUPS[group].split())

    def _meaningless(self) -> str:
        """Generate random style-only class names, so the model does not treat unknown names as a signal."""
        return self._several(
            1, 3, lambda: "".join(self.draw.choices("bcdfgkqvxz", k=5)) + " "
        )

    def _wrapped(self, content: str) -> str:
        for _ in range(self.draw.choice((0, 0, 0, 1, 1, 3))):
            class_name = self.draw.choice(
                (
                    "",
                    "",
                    "",
                    "content",
                    "main",
                    "has-sidebar",
                    "menu-closed",
                    "with-ads",
                )
            )
            tag = self.draw.choice(["div"] * 8 + ["form", "page-frame"])
            content = f'<{tag} class="{class_name}">{content}</{tag}>'
        return content

    def _block(self) -> str:
        return " ".join(self.draw.choice(self.blocks))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.draw.choice(self.blocks)[: self.draw.randint(min_words, max_words)]
        )

    def _link(self, max_words: int = 2) -> str:
        return f" <a>{self._words(1, max_words)}</a>"

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(render() for _ in range(self.draw.randint(min_count, max_count)))

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self.draw.random() < probability
