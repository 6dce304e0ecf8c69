"""Parse HTML into a tree of block elements and text runs. Accepts any input and nesting depth, in linear time."""

import html
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

# Maps each hint about a node's purpose to the words that indicate it in a class, id or role attribute.
HINT_WORDS = {
    "content": "article content main post entry story prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar topnav skip",
    "header": "header masthead logo",
    "footer": "footer foot contentinfo copyright colophon",
    "sidebar": "sidebar side aside complementary widget widgets related recommended trending share sharing social",
    "notice": "notice notices cookie cookies consent gdpr alert popup modal overlay dialog disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner",
    "form": "form search login signup subscribe newsletter",
    "comment": "comment comments commentlist reply replies respond responses discussion",
    "hidden": "hidden",
}
# Hint words that are also common English words, so they may refer to a topic or style instead.
AMBIGUOUS_HINT_WORDS = frozenset(
    """navigation menu skip logo foot copyright side related recommended trending share sharing social notice notices
    cookie cookies consent alert dialog overlay advertising promotion form search reply responses discussion hidden
    """.split()
)
# Words that describe an element's position or shape rather than its purpose.
LAYOUT_WORDS = frozenset(
    """site page top bottom left right primary secondary global mobile inner outer area bar block box buttons
    container icons item items links list panel posts articles section slot unit wrap wrapper""".split()
)
# Prefixes of names that describe an element's topic or state.
QUALIFIERS = frozenset("tag category topic has no with without".split())
# Tags that imply a hint on their own.
HINT_TAGS = {
    "content": "article main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form button select label fieldset search",
}
# Block-level tags, grouped by node kind.
BLOCK_TAGS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd option",
    "table": "table caption thead tbody tfoot tr td th",
    "inset": "pre blockquote figure figcaption details summary",
    "article": "article",
    "main": "main",
    "box": "div section center hgroup address nav header footer aside dialog form fieldset legend search",
}
NODE_KINDS = ("text", "inline", *BLOCK_TAGS)
# Elements whose content is not rendered as text.
NON_RENDERED_TAGS = (
    "script style title textarea noscript template iframe svg noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLICIT_END_TAGS = {
    "li": ("li",),
    "option": ("option",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

HINT_BIT = {hint: 1 << position for position, hint in enumerate(HINT_WORDS)}
BOILERPLATE_MASK = sum(HINT_BIT.values()) - HINT_BIT["content"]
# Weak hints use separate bits, shifted left by this amount.
WEAK_HINT_SHIFT = len(HINT_WORDS)
WORD_HINT = {
    word: HINT_BIT[hint] for hint, words in HINT_WORDS.items() for word in words.split()
}
TAG_HINT = {
    tag: HINT_BIT[hint] for hint, tags in HINT_TAGS.items() for tag in tags.split()
}
TAG_KIND = {
    tag: NODE_KINDS.index(kind)
    for kind, tags in BLOCK_TAGS.items()
    for tag in tags.split()
}
TEXT, INLINE, BOX = map(NODE_KINDS.index, ("text", "inline", "box"))

MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"
    r"""|(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.S,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in NON_RENDERED_TAGS
}
# Truncates long references: int() rejects thousands of digits, and eight already exceed the Unicode range.
NUMERIC_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def parse_attribute_hints(attributes: str) -> int:
    hints = 0
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for token in value.split():
                hints |= _parse_name_hints(token, is_id=name == "id")
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value)
        ):
            hints |= HINT_BIT["hidden"]
    return hints


def _parse_name_hints(name: str, is_id: bool) -> int:
    """Return the hint bitmask for a class, id or role name.

    An ambiguous word is a strong hint only if the name consists entirely of hint and layout words. An id must also
    have more than one word, because ids are often generated from headings.
    """
    words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
    is_structural = all(
        word in WORD_HINT or word in LAYOUT_WORDS for word in words
    ) and (len(words) > 1 or not is_id)
    hints = 0
    for word in filter(WORD_HINT.__contains__, words):
        is_weak = words[0] in QUALIFIERS or (
            word in AMBIGUOUS_HINT_WORDS and not is_structural
        )
        hints |= WORD_HINT[word] << WEAK_HINT_SHIFT * is_weak
    return hints


class DomForest:
    """The DOM trees of multiple pages, stored as per-node arrays in document order.

    The subtree of node i is the index range `[i, end[i])`, and each page's root is its own parent. Inline elements
    are flattened into the surrounding text unless they have a boilerplate hint. `texts` maps each text node to its
    decoded text, with whitespace at block boundaries.
    """

    def __init__(self, pages: Iterable[str]):
        builder = _DomBuilder()
        for page in pages:
            builder.add_page(page)
        self.texts = builder.texts
        columns = np.array(builder.nodes, np.int64).reshape(-1, 7).T.copy()
        (
            self.end,
            self.parent,
            self.depth,
            self.kind,
            self.hints,
            self.chars,
            self.link_chars,
        ) = columns
        self.roots = np.flatnonzero(self.depth == 0)

    def is_kind(self, kind: str) -> np.ndarray:
        return self.kind == NODE_KINDS.index(kind)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        return np.cumsum(
            flags - np.bincount(self.end[flags], minlength=len(flags) + 1)[:-1]
        )

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor, including the node itself, or its root if there is none."""
        ancestors = np.where(flags, np.arange(len(flags)), self.parent)
        while (ancestors != (next_ancestors := ancestors[ancestors])).any():
            ancestors = next_ancestors
        return ancestors


class _DomBuilder:
    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: dict[int, str] = {}
        self._open: list[tuple[str, int]] = []
        self._open_tags = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        # Depth of the open-element stack when the current link started; 0 outside links.
        self._link_depth = 0

    def add_page(self, page: str) -> None:
        self._begin("", BOX, 0)
        position = 0
        while markup := MARKUP_PATTERN.search(page, position):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if not tag or tag in DOCUMENT_TAGS:
                continue
            if tag in VOID_TAGS:
                self._run.append(" " if tag in ("br", "hr") else "")
            elif is_end_tag:
                self._end_tag(tag)
            elif tag not in CLOSING_TAG_PATTERNS:
                self._start_tag(tag, attributes)
            elif not attributes.endswith("/"):
                position = CLOSING_TAG_PATTERNS[tag].search(page, position).end()
        self._add_text(page[position:])
        self._end_run(" ")
        self._end_through("")

    def _start_tag(self, tag: str, attributes: str) -> None:
        hints = TAG_HINT.get(tag, 0) | (
            parse_attribute_hints(attributes) if attributes else 0
        )
        if tag in TAG_KIND:
            self._end_run(" ")
            if self._open_tags["p"] and tag != "option":
                self._end_through("p")
            while self._open[-1][0] in IMPLICIT_END_TAGS.get(tag, ()):
                self._end_through(self._open[-1][0])
            self._begin(tag, TAG_KIND[tag], hints)
            return
        # Ignore hints inside <pre>: syntax highlighters put class names such as "comment" on real content.
        hints = 0 if self._open_tags["pre"] else hints
        if hints & BOILERPLATE_MASK or self._open_tags[tag]:
            self._end_run("")
            self._begin(tag, INLINE, hints)
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag in TAG_KIND or self._open_tags[tag]:
            self._end_run(" " if tag in TAG_KIND else "")
        if self._open_tags[tag]:
            self._end_through(tag)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._run.append(text)
        if self._link_depth:
            self._link_chars += len(text.strip())

    def _end_run(self, separator: str) -> None:
        text = "".join(self._run) + separator
        if chars := len(text.strip()):
            self.texts[len(self.nodes)] = text
            self._add_node(TEXT, 0, chars, self._link_chars)
        self._run, self._link_chars = [separator if chars else text[:1]], 0

    def _add_node(
        self, kind: int, hints: int, chars: int = 0, link_chars: int = 0
    ) -> None:
        parent = self._open[-1][1] if self._open else len(self.nodes)
        self.nodes.append(
            [
                len(self.nodes) + 1,
                parent,
                len(self._open),
                kind,
                hints,
                chars,
                link_chars,
            ]
        )

    def _begin(self, tag: str, kind: int, hints: int) -> None:
        self._add_node(kind, hints)
        self._open.append((tag, len(self.nodes) - 1))
        self._open_tags[tag] += 1

    def _end_through(self, tag: str) -> None:
        """Close the innermost open `tag` element and all elements still open inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self.nodes[node][0] = len(self.nodes)
        if self._link_depth > len(self._open):
            self._link_depth = 0
