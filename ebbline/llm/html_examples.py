"""Synthetic pages with known main text, for training an extractor without labelled data.

Real sites identify their sections with semantic tags, descriptive class names or neither; these
pages mix all three. The words are random, so a model learns only language-independent structure.
"""

import random

from ebbline.llm.html_dom import WORD_HINTS

_CHROME_NAMES = WORD_HINTS["chrome"].split()
_COMMENT_NAMES = WORD_HINTS["comments"].split()
_ARTICLE_NAMES = (
    "post",
    "entry-content",
    "article-body",
    "story",
    "mainContent",
    "text",
)
_WRAPPER_NAMES = ("page", "container", "row", "site-content", "has-sidebar", "layout")
_LAYOUTS = (
    "{}{}",
    "{}{}",
    "<div>{}{}</div>",
    "<table><tr><td>{}</td><td>{}</td></tr></table>",
)


class _PageGenerator:
    """Generates one page and records its article's text blocks in document order."""

    def __init__(self, rng: random.Random) -> None:
        self.draw, self.blocks = rng, []
        self.semantic, self.named = rng.choice(
            [(1, 0), (1, 0.8), (0.5, 1), (0, 1), (0, 0)]
        )
        self.scale = (
            rng.choice([0.1, 0.3, 1, 1, 2]) if self.semantic or self.named else 1
        )
        self.wrapping = rng.choice(
            ["{}"] * 8 + ["<div>{}</div>", "<div><div>{}</div></div>"]
        )

    def maybe(self, probability: float) -> bool:
        return self.draw.random() < probability

    def words(self, max_words: float) -> str:
        lengths = self.draw.choices(
            range(2, 9), k=self.draw.randint(1, max(1, int(max_words)))
        )
        return " ".join(
            "".join(self.draw.choices("aeioudhlnrst", k=length)) for length in lengths
        )

    def some(self, factory, max_count: int, min_count: int = 1) -> str:
        return "".join(
            factory() for _ in range(self.draw.randint(min_count, max_count))
        )

    def part(self, tag: str, classes, inner: str) -> str:
        """Generate an element with a semantic tag, a descriptive class, both or neither."""
        tag = tag if self.maybe(self.semantic) else "div"
        use_hint = self.maybe(self.named) or (tag == "div" and self.semantic)
        name = (
            self.draw.choice(classes)
            if use_hint
            else self.draw.choice(["", "c7", "col", "box"])
        )
        return f'<{tag} class="{name}">{inner}</{tag}>'

    def loose(self, max_words: float) -> str:
        tag = self.draw.choice(["p", "p", "div", "span", "span"])
        return f"<{tag}>{self.words(max_words)}</{tag}>"

    def links(self, max_words: int) -> str:
        outer, item = self.draw.choice(
            [("ul", "li"), ("ul", "li"), ("div", "p"), ("div", "span")]
        )

        def make_link() -> str:
            return f'<{item}><a href="/">{self.words(max_words)}</a> </{item}>'

        return f"<{outer}>{self.some(make_link, 7, 2)}</{outer}>"

    def notice(self) -> str:
        inner = self.some(
            lambda: self.loose(40), 2
        ) + '<a href="/">more</a>' * self.maybe(0.3)
        return self.part(
            self.draw.choice(["div", "div", "aside"]), _CHROME_NAMES, inner
        )

    def menu(self) -> str:
        return self.part("nav", ("menu", "navbar", "breadcrumbs"), self.links(2))

    def teasers(self) -> str:
        inner = f"<h3>{self.words(3)}</h3>" * self.maybe(0.6) + self.links(9)
        return self.part("aside", ("related", "share-bar", "recommended"), inner)

    def cards(self) -> str:
        tag = "article" if self.maybe(self.semantic) else "div"

        def make_card() -> str:
            return f'<{tag}><h2><a href="/">{self.words(8)}</a></h2>{self.loose(30)}</{tag}>'

        return self.unmarked_at_times(("related", "teaser"), self.some(make_card, 4))

    def unmarked_at_times(self, classes, inner: str) -> str:
        tag = self.draw.choice(["div", "section"])
        return (
            f"<{tag}>{inner}</{tag}>"
            if self.maybe(0.35)
            else self.part("div", classes, inner)
        )

    def form(self) -> str:
        return f"<form>{self.loose(20)}<label>{self.words(2)}</label><input></form>"

    def masthead(self) -> str:
        tag = self.draw.choice(["h1", "div", "p"])
        site_name = self.draw.choice(["{}", '<a href="/">{}</a>']).format(self.words(3))
        inner = f"<{tag}>{site_name}</{tag}>" + self.loose(10) * self.maybe(0.4)
        if self.maybe(0.2):
            return f"<div>{inner}</div>"
        return self.part(
            "header", ("site-header", "masthead"), inner + self.some(self.menu, 1, 0)
        )

    def sidebar(self) -> str:
        inner = self.some(lambda: self.loose(50), 2, 0) + self.some(
            self.teasers, 2, not self.named
        )
        return self.part("aside", ("sidebar", "widget-area"), inner)

    def footer(self) -> str:
        inner = self.loose(30) + self.links(2) * self.maybe(0.4)
        return self.part("footer", ("footer", "copyright"), inner)

    def comments(self, apart: bool = True) -> str:
        tag = "article" if self.maybe(self.semantic / 3) else "div"

        def make_comment() -> str:
            author = author_template.format(self.words(2))
            return f"<{tag}>{author}{self.some(lambda: f'<p>{self.words(60)}</p>', 2)}</{tag}>"

        author_template = self.draw.choice(
            ["", "<b>{}</b>", '<div><a href="/">{}</a></div>']
        )
        title = self.draw.choice(["", f"<h3>{self.words(2)}</h3>", "<h2>Comments</h2>"])
        inner = title + self.some(make_comment, 6)
        if apart:
            return self.unmarked_at_times(_COMMENT_NAMES, inner)
        return self.part("div", _COMMENT_NAMES, inner)

    def block(self, tag: str, max_words: float) -> str:
        first = self.words(max_words / 2)
        last = self.words(max_words / 2)
        middle = self.words(min(4, max_words / 8))
        inline = self.draw.choice(["b", "i", "em", "a"])
        self.blocks.append(f"{first} {middle} {last}" if self.maybe(0.8) else middle)
        if self.blocks[-1] == middle:
            return f"<{tag}>{middle}</{tag}>"
        return f'<{tag}>{first} <{inline} href="/">{middle}</{inline}> {last}</{tag}>'

    def passage(self, paragraph_tag: str) -> str:
        def make_row() -> str:
            return f"<tr>{self.some(lambda: self.block('td', 4), 2, 2)}</tr>"

        notice_weight = 2 * bool(self.semantic or self.named)
        factory_weights = {
            lambda: self.wrapping.format(
                self.block(paragraph_tag, 90 * self.scale)
            ): 36,
            lambda: self.block(self.draw.choice(["h2", "h3"]), 6): 3,
            lambda: self.block("pre", 30): 1,
            lambda: f"<ul>{self.some(lambda: self.block('li', 14), 4, 2)}</ul>": 2,
            lambda: f"<blockquote>{self.block('p', 40)}</blockquote>": 1,
            lambda: f"<table>{self.some(make_row, 3)}</table>": 1,
            lambda: f"<section>{self.some(lambda: self.passage(paragraph_tag), 4)}</section>": 2,
            self.notice: notice_weight,
            self.teasers: 1,
            self.form: 0.5,
        }
        return self.draw.choices(list(factory_weights), list(factory_weights.values()))[
            0
        ]()

    def interrupted(self, title: str, first: str, second: str) -> str:
        """Generate an article split across two same-class containers, separated by a notice."""
        start_tag = f'<div class="{self.draw.choice(_ARTICLE_NAMES)}">'
        opening = self.draw.choice([title + start_tag, start_tag + title])
        html = f"{opening}{first}</div>{self.notice()}{start_tag}{second}</div>"
        return self.draw.choice([html, f"<div>{html}</div>"])

    def article(self) -> str:
        has_hints = self.semantic or self.named
        title = (
            self.block(self.draw.choice(["h1"] * 4 + ["h2"]), 10)
            if self.maybe(0.9)
            else ""
        )
        if self.maybe(0.3):
            title = self.part("header", ("entry-header", "headline"), title)
        paragraph_tag = self.draw.choice(["p", "p", "p", "div"])
        count = self.draw.choice(
            [0, 1, 1] * bool(has_hints) + [2, 2, 4, 4, 8, 8, 14, 40]
        )
        body = self.some(lambda: self.passage(paragraph_tag), count, count)
        if self.named and self.maybe(0.2):
            return self.interrupted(
                title, body, self.some(lambda: self.passage(paragraph_tag), 8)
            )
        if self.maybe(0.4):
            body = self.part("div", _ARTICLE_NAMES, body)
        for factory in (self.footer, lambda: self.comments(apart=False)):
            body += factory() if has_hints and self.maybe(0.15) else ""
        if self.maybe(0.15):
            inner = title + self.part("div", _ARTICLE_NAMES, body)
            return self.part(
                self.draw.choice(["main", "div"]), ("main", "column"), inner
            )
        return self.part(
            self.draw.choice(["article"] * 4 + ["main"]), _ARTICLE_NAMES, title + body
        )

    def optional(self, *factories) -> str:
        return "".join(factory() for factory in factories if self.maybe(0.5))

    def page(self) -> str:
        related_factories = [self.teasers, self.cards]
        column = self.article() + self.optional(
            self.draw.choice(related_factories), self.comments
        )
        if self.maybe(0.4):
            column = self.part(
                "main", ("main", "content"), self.optional(self.notice) + column
            )
        columns = [column, self.optional(self.sidebar)]
        self.draw.shuffle(columns)
        body = (
            self.optional(self.notice, self.masthead, self.menu, self.notice)
            + self.draw.choice(_LAYOUTS).format(*columns)
            + self.optional(self.form, self.footer, self.footer)
        )
        for _ in range(self.draw.choice([0, 0, 1, 2])):
            boilerplate = f"<div>{self.loose(50)}</div>"
            body = self.draw.choice([body + boilerplate, boilerplate + body])
        for _ in range(self.draw.choice([0, 0, 1, 2])):
            body = self.part("div", _WRAPPER_NAMES, body)
        return f"<html><head><title>{self.words(6)}</title></head><body>{body}</body></html>"


def generate_synthetic_pages(num_pages: int, seed: int) -> list[tuple[str, str]]:
    """Generate ``num_pages`` pairs of page HTML and expected main text."""
    rng = random.Random(seed)
    generators = (_PageGenerator(rng) for _ in range(num_pages))
    return [(generator.page(), "\n".join(generator.blocks)) for generator in generators]
