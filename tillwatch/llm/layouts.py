"""Synthetic pages with known main text, for training an extractor without labelled data.

Random articles are rendered in varied layouts. Each page section has a semantic tag, a descriptive
CSS class or neither, so the model has to learn from density features as well as from names.
"""

import random
import re
from collections.abc import Callable
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.batches import Columns, map_batches

# The semantic tag and typical CSS classes for each page section.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "header": ("header", "site-header masthead topbar"),
    "footer": ("footer", "footer site-footer legal footer-content"),
    "sidebar": ("aside", "sidebar widget related-posts right-rail"),
    "notice": ("div", "cookie-notice consent alert modal"),
    "advert": ("div", "ad advert sponsored-content promo banner share"),
    "comments": ("section", "comments discussion responses"),
    "comment": ("article", "comment comment-body reply"),
    "article": ("article", "article post entry story content"),
    "body": ("div", "entry-content article-body text prose"),
    "main": ("main", "main content main-content"),
}
_STYLES = ("tags", "classes", "bare")
_NEUTRAL_CLASSES = ("", "", "row", "col", "wrap", "container", "box", "c1", "x7f")


def generate_example_pages(
    spark: SparkSession, n_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate `n_pages` rows of `html` and `main_text`, each determined only by its seed."""

    def generate_batch(batch: pa.RecordBatch) -> Columns:
        pages = [_PageGenerator(seed) for seed in batch["id"].to_pylist()]
        main_texts = ["\n".join(page.main) for page in pages]
        return {"html": [page.html for page in pages], "main_text": main_texts}

    seeds = spark.range(first_seed, first_seed + n_pages)
    return map_batches(seeds, generate_batch, "html string, main_text string")


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.choose = random.Random(seed)
        self.style = self.choose.choice(
            ("tags", "tags", "classes", "classes", "mixed", "bare")
        )
        self.is_plain = self.style in ("bare", "mixed")
        self.main: list[str] = []
        main_column = (
            self.maybe(self.menu, 0.15)
            + self.article()
            + self.maybe(self.comments, 0.45)
        )
        main_column += self.maybe(self.advert, 0.15) + self.maybe(self.sidebar, 0.15)
        middle = [self.part("main", main_column) if self.chance(0.5) else main_column]
        middle += [self.maybe(self.sidebar, 0.45), self.maybe(self.form, 0.2)]
        middle.append(self.maybe(self.advert, 0.45))
        self.choose.shuffle(middle)
        top = self.maybe(self.notice, 0.2) + self.maybe(self.header, 0.6)
        rows = [
            [top],
            [self.maybe(self.menu, 0.7)],
            middle,
            [self.maybe(self.footer, 0.9)],
        ]
        if self.chance(0.15):
            body = self.grid(rows)
        else:
            body = "".join(self.wrapped("".join(row)) for row in rows)
        body += self.maybe(self.notice, 0.2)
        self.html = f"<html><body>{self.wrapped(body)}</body></html>"

    def chance(self, probability: float) -> bool:
        return self.choose.random() < probability

    def maybe(self, render: Callable[[], str], probability: float) -> str:
        return render() if self.chance(probability) else ""

    def some(self, render: Callable[[], str], least: int, most: int) -> str:
        return "".join(render() for _ in range(self.choose.randint(least, most)))

    def words(self, least: int, most: int, period_probability: float = 0.0) -> str:
        n_words = round(least * (most / least) ** self.choose.random())
        lengths = self.choose.choices(range(2, 10), k=n_words)
        text = " ".join(
            "".join(self.choose.choices(ascii_lowercase, k=n)) for n in lengths
        )
        return text + "." * self.chance(period_probability)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def part(self, section: str, content: str) -> str:
        tag, classes = _PAGE_SECTIONS[section]
        style = self.choose.choice(_STYLES) if self.style == "mixed" else self.style
        use_semantic_class = style == "classes" or (
            style == "tags" and tag in ("div", "section")
        )
        css_class = self.choose.choice(
            classes.split() if use_semantic_class else _NEUTRAL_CLASSES
        )
        tag = tag if style == "tags" else "div"
        return f'<{tag} class="{css_class}">{content}</{tag}>'

    def wrapped(self, content: str) -> str:
        """Nest content in random wrapper elements, occasionally with a misleading class or tag."""
        while self.chance(0.4):
            tag = "form" if self.chance(0.04) else "div"
            css_class = self.choose.choice(
                (*_NEUTRAL_CLASSES, "has-sidebar", "page-body")
            )
            content = f'<{tag} class="{css_class}">{content}</{tag}>'
        return content

    def grid(self, rows: list[list[str]]) -> str:
        """Render a layout table, unwrapping cells that consist of a single text-only `<div>`."""
        cells = (
            (re.sub("^<div[^>]*>([^<]*)</div>$", r"\1", cell) for cell in row)
            for row in rows
        )
        table_rows = (
            "".join(f"<td>{cell}</td>" for cell in row if cell) for row in cells
        )
        return f"<table><tr>{'</tr><tr>'.join(table_rows)}</tr></table>"

    def kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        words = text.split(" ")
        for i in range(1, len(words) - 2, 4):
            if self.chance(0.12):
                inline_tag = self.choose.choice(("a", "a", "b", "em"))
                words[i] = f"<{inline_tag}{' href=/' * (inline_tag == 'a')}>{words[i]}"
                words[i + 1] += f"</{inline_tag}>"
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words) + "<br><br>"
        )

    def title(self) -> str:
        return self.kept("h1" if self.chance(0.9) else "h2", self.words(1, 14, 0.2))

    def article(self) -> str:
        title = self.maybe(self.title, 0.92)
        tag = self.choose.choice(("p", "p", "p", "p", "div", ""))
        max_words = self.choose.choice(
            (80, 200) if self.is_plain else (3, 20, 80, 200, 600)
        )
        n_blocks = self.choose.choice(
            (2, 4, 7, 14) if self.is_plain else (0, 1, 2, 4, 7, 14)
        )
        blocks = [self.kept(tag, self.words(max(1, max_words // 4), max_words, 0.85))]
        blocks += [self.article_block(tag, max_words) for _ in range(n_blocks)]
        body = "".join(blocks)
        if self.chance(0.4):
            split_index = (
                self.choose.randint(1, len(blocks)) if self.chance(0.4) else len(blocks)
            )
            segments = "".join(blocks[:split_index]), "".join(blocks[split_index:])
            containers = (self.part("body", segment) for segment in segments if segment)
            body = self.maybe(self.advert, 0 if self.is_plain else 0.5).join(containers)
        if self.style == "tags" and self.chance(0.2):
            title = f"<header>{title}</header>"
        if not self.is_plain:
            body += self.maybe(self.footer, 0.1) + self.maybe(self.comments, 0.12)
        if title and self.chance(0.08):
            return title + body
        return self.wrapped(self.part("article", title + body))

    def article_block(self, tag: str, max_words: int) -> str:
        block_type = self.choose.choices("phlqtsx", (30, 3, 2, 1, 1, 2, 3))[0]
        if block_type == "h":
            return self.kept("h2", self.words(1, 9))
        if block_type == "l":
            return f"<ul>{self.some(lambda: self.kept('li', self.words(1, 25, 0.4)), 2, 6)}</ul>"
        if block_type == "q":
            return f"<blockquote>{self.kept('p', self.words(4, 50, 0.8))}</blockquote>"
        if block_type == "t":
            rows = (
                self.some(lambda: self.kept("td", self.words(1, 5)), 3, 3)
                for _ in range(3)
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if block_type == "s":
            return f"<section>{self.some(lambda: self.article_block(tag, max_words), 2, 5)}</section>"
        if block_type == "x":
            semantic_sections = (
                () if self.is_plain else (self.advert, self.sidebar, self.notice)
            )
            return self.choose.choice((self.form, self.menu, *semantic_sections))()
        return self.kept(
            tag, self.words(self.choose.choice((1, max_words // 3)), max_words, 0.85)
        )

    def menu(self) -> str:
        if self.chance(0.3):
            return self.part("menu", self.some(self.link, 2, 8))
        return self.part(
            "menu", f"<ul>{self.some(lambda: f'<li>{self.link()}', 1, 8)}</ul>"
        )

    def header(self) -> str:
        tag = self.choose.choice(("h1", "h2", "div", "div"))
        site_name = (
            f"<{tag}>{self.link() if self.chance(0.6) else self.words(1, 4)}</{tag}>"
        )
        tagline = self.maybe(lambda: f"<p>{self.words(3, 14, 0.5)}</p>", 0.4)
        controls = self.maybe(self.menu, 0.5) + self.maybe(self.form, 0.1)
        return self.part("header", site_name + tagline + controls)

    def footer(self) -> str:
        legal_text = self.choose.choice(("{}", "<p>{}</p>")).format(
            self.words(2, 50, 0.7)
        )
        content = self.maybe(self.menu, 0.4) + legal_text + self.maybe(self.link, 0.3)
        return self.part("footer", content)

    def sidebar(self) -> str:
        def render_widget() -> str:
            teasers = f"<ul>{self.some(lambda: f'<li>{self.link(12)}</li>', 2, 6)}</ul>"
            about = f"<p>{self.words(8, 70, 0.9)} {self.maybe(self.link, 0.5)}</p>"
            return (
                f"<h3>{self.words(1, 3)}</h3>{teasers if self.chance(0.65) else about}"
            )

        return self.part(
            "sidebar", self.some(lambda: self.wrapped(render_widget()), 1, 3)
        )

    def notice(self) -> str:
        text = f"<p>{self.words(8, 60, 0.9)} {self.maybe(self.link, 0.5)}</p>"
        if self.chance(0.2):
            return f"<div hidden>{text}</div>"
        return self.part(
            "notice", text + self.maybe(lambda: "<button>OK</button>", 0.6)
        )

    def advert(self) -> str:
        text = self.link(15) if self.chance(0.35) else self.words(1, 60, 0.8)
        return self.part(
            "advert", self.choose.choice(("{}", "{}", "<p>{}</p>")).format(text)
        )

    def form(self) -> str:
        intro = self.maybe(
            lambda: f"<h3>{self.words(1, 5)}</h3><p>{self.words(5, 40, 0.8)}", 0.5
        )
        fields = self.some(lambda: f"<label>{self.words(1, 3)}</label><input>", 0, 3)
        return f"<form>{intro}{fields}<button>{self.words(1, 2)}</button></form>"

    def comments(self) -> str:
        def render_comment() -> str:
            author = (
                f"<div>{self.link(2)}{self.words(1, 4)}</div>" if has_author else ""
            )
            text = self.some(lambda: f"<p>{self.words(3, 90, 0.8)}</p>", 1, 2)
            return self.part(
                "comment", author + (self.part("body", text) if wrap_body else text)
            )

        has_author = self.is_plain or self.chance(0.6)
        wrap_body = self.chance(0.3)
        heading = self.maybe(lambda: f"<h3>{self.words(1, 3)}</h3>", 0.7)
        thread = heading + self.some(render_comment, 1, 7) + self.maybe(self.form, 0.4)
        return self.part("comments", thread)
