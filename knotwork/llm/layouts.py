"""Generate synthetic pages with known main text, to train an extractor when no labelled data is available.

Each page surrounds an article with typical boilerplate, marked up with semantic tags, class names or neither.
Words are random letters because the extractor uses only structure and text length, not the words themselves.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from knotwork.llm.dom import AMBIGUOUS_HINT_WORDS, HINT_WORDS, QUALIFIERS

BOILERPLATE_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Class names for wrapper elements. Some are uninformative and others are misleading.
WRAPPER_NAMES = (
    "page",
    "container",
    "row",
    "wrap",
    "main-wrap",
    "site-content",
    "has-sidebar",
    "with-ads",
)
# Sentinels that delimit the main text during generation and are stripped from the final HTML.
OPEN, CLOSE = "\x02", "\x03"


def generate_labelled_layouts(
    spark: SparkSession, num_pages: int, seed: int = 0
) -> DataFrame:
    """Generate `num_pages` synthetic `(html, main_text)` rows, deterministically for a given seed."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                PageGenerator(f"{seed}/{page_id}").page()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                list(map(list, zip(*pages, strict=True))), names=["html", "main_text"]
            )

    return spark.range(num_pages).mapInArrow(
        generate_pages, "html string, main_text string"
    )


class PageGenerator:
    """Generates one random page from a seed."""

    def __init__(self, seed: str):
        self._draw = random.Random(seed)
        self._uses_tags, self._uses_names = self._draw.choice(
            [(1, 1), (1, 1), (0.5, 0.8), (0, 1), (0, 0.5), (0, 0)]
        )
        self._clutter = self._draw.choice([0, 0.3, 0.5, 0.5, 0.8])
        self._wordiness = self._draw.choice([4, 15, 40, 40, 120])

    def page(self) -> tuple[str, str]:
        """Return the page's HTML and its main text."""
        content = self._article() if self._chance(0.96) or self._uses_names < 1 else ""
        content = (
            self._some("menu", "advert")
            + content
            + self._some("sidebar", "comment", "form")
        )
        if self._chance(0.4 * self._uses_tags):
            content = f"<main>{content}</main>"
        content = self._wrapped(
            self._some("sidebar")
            + self._wrapped(content)
            + self._some("sidebar", "comment")
        )
        header = self._some("notice", "header", "menu", "advert")
        footer = self._some("advert", "footer", "notice")
        body = self._wrapped(header + content + footer)
        if "<h1>" + OPEN in body and self._chance(0.04):
            body = f'<form method="post">{body}</form>'
        main_html = " ".join(re.findall(f"{OPEN}(.*?){CLOSE}", body))
        return re.sub(
            f"[{OPEN}{CLOSE}]", "", f"<html><body>{body}</body></html>"
        ), re.sub("<.*?>", "", main_html)

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _several(self, make_fragment, max_count: int, least: int = 1) -> str:
        return "".join(
            make_fragment() for _ in range(self._draw.randint(least, max_count))
        )

    def _words(self, max_words: int) -> str:
        word = "".join(
            self._draw.choices(string.ascii_lowercase, k=self._draw.randint(2, 9))
        )
        return " ".join([word] * self._draw.randint(1, max_words))

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _sentence(self, max_words: int, link_share: float = 0.15) -> str:
        link = f" {self._link()}" if self._chance(link_share) else ""
        return self._words(max_words) + link + ("." if self._chance(0.8) else "")

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(lambda: self._link(max_words) + " | ", 8, least=2)
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 8, least=2)}</ul>"

    def _wrapped(self, inner_html: str) -> str:
        class_names = (
            WRAPPER_NAMES if "<h1>" + OPEN in inner_html else WRAPPER_NAMES[:4]
        )
        class_name = (
            self._draw.choice(class_names) if self._chance(self._uses_names) else "x"
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self._chance(0.25)
            else inner_html
        )

    def _name(self, hint: str) -> str:
        return self._draw.choice(HINT_WORDS[hint].split())

    def _misleading(self, probability: float = 0.3) -> str:
        """With the given probability, return a topic or style attribute that makes content look like boilerplate."""
        word, qualifier = (
            self._draw.choice(sorted(words))
            for words in (AMBIGUOUS_HINT_WORDS, QUALIFIERS)
        )
        attributes = [
            f'id="{word}"',
            f'id="{word}-other"',
            f'class="other-{word}"',
            f'class="{qualifier}-{word}"',
        ]
        return f" {self._draw.choice(attributes)}" if self._chance(probability) else ""

    def _some(self, *hints: str) -> str:
        return "".join(
            self._furniture(hint) for hint in hints if self._chance(self._clutter)
        )

    def _furniture(self, hint: str, is_in_article: bool = False) -> str:
        inner_html = self._filling(hint)
        if hint in BOILERPLATE_TAGS and self._chance(
            max(self._uses_tags, hint == "form")
        ):
            return f"<{BOILERPLATE_TAGS[hint]}>{inner_html}</{BOILERPLATE_TAGS[hint]}>"
        if not is_in_article and not self._chance(self._uses_names):
            return f"<div>{inner_html}</div>"
        tag = self._draw.choice(
            ["div", "div", "section", *(() if "<" in inner_html else ("p", "span"))]
        )
        prefix = f"{self._name('content')}-" if self._chance(0.15) else ""
        is_obvious_boilerplate = not is_in_article or (
            "<li><a" in inner_html and "<p>" not in inner_html
        )
        use_ambiguous_name = is_obvious_boilerplate and self._chance(0.4)
        attr_template = (
            self._draw.choice(['id="{}"', 'class="other-{}"'])
            if use_ambiguous_name
            else 'class="{}"'
        )
        return f"<{tag} {attr_template.format(prefix + self._name(hint))}>{inner_html}</{tag}>"

    def _link_box(self) -> str:
        """Generate boilerplate with an ambiguous id or class, distinguishable from content only by its links."""
        heading = f"<h3>{self._words(3)}</h3>" if self._chance(0.7) else ""
        return f"<div{self._misleading(1)}>{heading}{self._links(self._draw.choice([1, 4, 8]))}</div>"

    def _filling(self, hint: str) -> str:
        heading = f"<h3>{self._words(3)}</h3>" if self._chance(0.4) else ""
        blurb = self._sentence(self._draw.choice([8, 20, 60]), link_share=0.3)
        blurb = f"<p>{blurb}</p>" if self._chance(0.5) else blurb
        match hint:
            case "menu":
                return self._links(2) if self._chance(0.9) else self._words(6)
            case "header":
                tag = self._draw.choice(["h1", "h2", "div", "p"])
                brand = self._link() if self._chance(0.5) else self._words(4)
                return f"<{tag}>{brand}</{tag}>{self._some('menu', 'form')}{blurb if self._chance(0.3) else ''}"
            case "sidebar" | "footer":
                return heading + self._draw.choice(
                    [blurb, self._links(8), blurb + self._links(4), self._posts("")]
                )
            case "form":
                controls = f"<label>{self._words(3)}</label><input><button>{self._words(2)}</button>"
                return heading + (blurb if self._chance(0.4) else "") + controls
            case "comment":
                return heading + self._posts(
                    "comment" if self._chance(0.6 * self._uses_names) else ""
                )
        return blurb

    def _posts(self, class_name: str) -> str:
        """Generate user comments or teasers, which may use article markup and be longer than the main article."""
        tag = (
            "article"
            if self._chance(0.4 * self._uses_tags * (self._uses_names == 1))
            else "div"
        )
        body_class = "content" if self._chance(0.2 * self._uses_names) else ""

        def make_post() -> str:
            text = self._several(lambda: f"<p>{self._sentence(70)}</p>", 2)
            return f'<{tag} class="{class_name}"><div>{self._link(2)}</div><div class="{body_class}">{text}</div></{tag}>'

        return self._several(
            make_post if self._chance(0.7) else lambda: f"<p>{self._sentence(70)}</p>",
            4,
        )

    def _article(self) -> str:
        tag = self._draw.choice(["h1", "h1", "h1", "h1", "h2"])
        title = (
            f"<{tag}>{OPEN}{self._sentence(12, link_share=0.05)}{CLOSE}</{tag}>"
            if self._chance(0.88)
            else ""
        )
        body = self._several(
            self._block,
            self._draw.choice([1, 4, 10, 25]),
            least=int(not title or self._chance(0.9)),
        )
        if self._chance(0.25):
            body = f'<div class="{self._name("content") if self._chance(self._uses_names) else "x"}">{body}</div>'
        if self._chance(self._uses_tags):
            if tag == "h1" and self._chance(0.2):
                return f"{title}<article{self._misleading()}>{body}</article>"
            title = f"<header>{title}</header>" if self._chance(0.2) else title
            tag = self._draw.choice(["article", "article", "article", "main"])
            return f"<{tag}{self._misleading()}>{title}{body}</{tag}>"
        if self._uses_names == 1 and self._chance(0.3):
            return title + body
        if not self._chance(self._uses_names):
            return self._draw.choice(
                ["<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
            ).format(title + body)
        title = (
            f'<div class="entry-header">{title}</div>' if self._chance(0.1) else title
        )
        return f'<div class="{self._name("content")}"{self._misleading()}>{title}{body}</div>'

    def _block(self) -> str:
        def make_element(tag: str, max_words: int) -> str:
            words = self._link(8) if self._chance(0.03) else self._sentence(max_words)
            return f"<{tag}{self._misleading(0.05)}>{OPEN}{words}{CLOSE}</{tag}>"

        if self._chance(0.2 * self._clutter):
            hints = [
                "advert",
                "sidebar",
                "notice",
                "form",
                "comment",
                "menu",
                "footer",
                "hidden",
            ]
            return self._furniture(self._draw.choice(hints), is_in_article=True)
        if self._chance(0.03):
            return self._link_box()
        if self._chance(0.7):
            return make_element("p", self._wordiness * self._draw.choice([1, 2, 6]))
        block_factories = [
            lambda: make_element("h2", 8),
            lambda: make_element("pre", 30),
            lambda: make_element("div", 2 * self._wordiness),
            lambda: f" {OPEN}{self._sentence(2 * self._wordiness)}{CLOSE} ",
            lambda: f"<blockquote>{make_element('p', 40)}</blockquote>",
            lambda: f"<figure><img>{make_element('figcaption', 12)}</figure>",
            lambda: f"<ul>{self._several(lambda: make_element('li', 10), 5)}</ul>",
            lambda: f"<table>{self._several(lambda: '<tr>' + make_element('td', 2) + make_element('td', 4) + '</tr>', 3)}</table>",
            lambda: f"<section{self._misleading(0.6)}>{make_element('h2', 8)}{self._several(self._block, 4)}</section>",
            lambda: f"<div{self._misleading(0.6)}>{self._several(self._block, 3)}</div>",
        ]
        return self._draw.choice(block_factories)()
