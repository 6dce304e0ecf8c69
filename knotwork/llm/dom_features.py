"""Per-node features for the decision trees that extract a page's main content."""

import numpy as np

from knotwork.llm.dom import (
    WEAK_HINT_SHIFT,
    BOILERPLATE_MASK,
    HINT_BIT,
    NODE_KINDS,
    DomForest,
)

SENTENCE_TERMINATORS = tuple(".!?。")


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node. Features never depend on other pages."""
    parent = forest.parent
    nodes = np.arange(len(forest.parent))
    root = forest.nearest(forest.depth == 0)
    is_text, is_title, is_article, is_main = map(
        forest.is_kind, ("text", "title", "article", "main")
    )
    has_hint = {hint: forest.hints & bit > 0 for hint, bit in HINT_BIT.items()}
    n_chars, n_titles, n_paragraphs = map(
        forest.below, (forest.chars, is_title, forest.is_kind("paragraph"))
    )
    page_share = _safe_ratio(n_chars, n_chars[root])
    link_density = _safe_ratio(forest.below(forest.link_chars), n_chars)

    # A name such as "has-sidebar" can appear on boilerplate or on a wrapper around the title and article.
    has_boilerplate_hint = forest.hints & BOILERPLATE_MASK > 0
    looks_like_wrapper = (n_titles > 0) & (forest.below(has_hint["content"]) > 0) | (
        forest.below(is_main) > 0
    )
    is_outside_boilerplate = (
        forest.above(has_boilerplate_hint & ~looks_like_wrapper) == 0
    )
    boilerplate_ancestor = forest.nearest(has_boilerplate_hint)
    n_prose_chars = forest.below(
        (forest.chars - forest.link_chars) * is_outside_boilerplate
    )
    prose_share = _safe_ratio(n_prose_chars, n_prose_chars[root])

    ends_sentence = np.zeros(len(nodes), bool)
    ends_sentence[is_text] = [
        text.rstrip().endswith(SENTENCE_TERMINATORS) for text in forest.texts.values()
    ]
    landmarks = [
        flags & is_outside_boilerplate
        for flags in (is_article, is_main, has_hint["content"], is_title)
    ]
    title_container = forest.nearest(forest.below(landmarks[-1]) > 0)
    prose_container = forest.nearest((prose_share > 0.5) & (forest.below(is_text) > 1))
    n_siblings = np.bincount(parent[forest.depth > 0], minlength=len(nodes))[parent]
    max_child_chars = np.zeros_like(n_chars)
    np.maximum.at(max_child_chars, parent, n_chars * (forest.depth > 0))

    def sum_preceding(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[starts]

    markup_features = [
        *map(forest.is_kind, NODE_KINDS),
        *(
            forest.above(forest.is_kind(kind))
            for kind in ("paragraph", "title", "heading", "item", "article", "main")
        ),
    ]
    hint_features = [
        *has_hint.values(),
        *map(forest.above, has_hint.values()),
        is_outside_boilerplate,
        forest.above(has_boilerplate_hint),
        has_hint["header"][boilerplate_ancestor],
        *(
            values[boilerplate_ancestor] * has_boilerplate_hint[boilerplate_ancestor]
            for values in (page_share, n_titles, forest.below(has_boilerplate_hint))
        ),
    ]
    has_weak_hint = forest.hints >> WEAK_HINT_SHIFT & BOILERPLATE_MASK > 0
    weak_hint_ancestor = forest.nearest(has_weak_hint)
    n_form_controls = forest.below(has_hint["form"])
    weak_hint_features = [
        has_weak_hint,
        forest.above(has_weak_hint),
        *(
            values[weak_hint_ancestor] * has_weak_hint[weak_hint_ancestor]
            for values in (link_density, prose_share, n_paragraphs, n_form_controls)
        ),
    ]
    subtree_features = [
        n_chars,
        n_paragraphs,
        n_titles,
        page_share,
        prose_share,
        link_density,
        _safe_ratio(n_chars, forest.end - nodes),
        _safe_ratio(forest.below(ends_sentence), forest.below(is_text)),
    ]
    position_features = [
        forest.depth,
        _safe_ratio(sum_preceding(forest.chars, root), n_chars[root]),
        sum_preceding(landmarks[-1], root),
        # 0 if the page has no such landmark, 1 if the node is inside or contains one, and -1 otherwise.
        *(
            (forest.below(flags)[root] > 0)
            * np.where(forest.above(flags) + forest.below(flags) > 0, 1, -1)
            for flags in landmarks
        ),
        *(
            forest.below(container == nodes)[container]
            for container in (title_container, prose_container)
        ),
        *(
            forest.depth - forest.depth[container]
            for container in (title_container, prose_container)
        ),
    ]
    context_features = [
        n_siblings,
        nodes == parent + 1,
        forest.end == forest.end[parent],
        _safe_ratio(n_chars, n_chars[parent]),
        _safe_ratio(n_chars, max_child_chars[parent]),
        *(
            values[ancestor]
            for ancestor in (parent, parent[parent])
            for values in (link_density, prose_share, n_paragraphs)
        ),
    ]
    return np.array(
        [
            *markup_features,
            *hint_features,
            *weak_hint_features,
            *subtree_features,
            *position_features,
            *context_features,
        ],
        np.float32,
    )
