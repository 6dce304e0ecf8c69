"""Content extraction tests. All HTML pages in this file are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from knotwork.llm.boosting import BoostedTrees
from knotwork.llm.dom import DomForest
from knotwork.llm.extraction import decode

FIRST_PARAGRAPH = "The ferry left the harbour an hour late, because fog had closed the strait since the early morning."
SECOND_PARAGRAPH = "Most passengers took it calmly, and the kitchen sold more soup than on any other day of the year."
STORY = f"<h1>Fog at sea</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TOLD = f"Fog at sea {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "News", "Sport", "About")
    )
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>I was on that boat and I must say that nobody told us anything at all, for hours and hours.</p>"
    * 6
)
PAGES = {
    "elements": f"<header><h1>Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{STORY}</article>"
    f"<aside>{COMMENTS_HTML}</aside></main><footer>All rights reserved.</footer>",
    "names": f'<div id="topMenu">{NAV_LINKS_HTML}</div><div class="cookie-bar"><p>We use cookies to improve this site.</p></div>'
    f'<div class="post">{STORY}</div><div id="comments">{COMMENTS_HTML}</div><div class="site-footer">Imprint</div>',
    "no names": f"<div>{NAV_LINKS_HTML}</div><div><div>{STORY}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div><div>© Daily</div>",
    "tables": f"<table><tr><td>{NAV_LINKS_HTML}<td>{STORY}<tr><td><a href=/>Imprint</a></table>",
    "furniture in the article": f'<article><h1>Fog at sea</h1><p>{FIRST_PARAGRAPH}</p><div class="ad">Buy boots today.</div>'
    f"<form><p>Get our letter every week.</p><button>Send</button></form><p>{SECOND_PARAGRAPH}</p><p hidden>Unseen.</p>"
    f'<section class="comments"><article>{COMMENTS_HTML}</article></section><footer>Filed under sea</footer></article>',
    "odd wrappers": f'<form><div class="has-sidebar"><article>{STORY}</article><aside>{NAV_LINKS_HTML}</aside></div></form>',
    "no wrapper": f"<nav>{NAV_LINKS_HTML}</nav>{STORY}<footer>All rights reserved.</footer>",
    "no furniture": STORY,
    "an empty comment": f"<!--><article>{STORY}<!---></article><!-- x --!>",
    "a topic as class": f'<nav>{NAV_LINKS_HTML}</nav><article class="post tag-cookies">{STORY.replace("h1", "h2")}</article>',
    "a category below the title": STORY.replace(
        "</h1>", '</h1><article class="post category-social">'
    )
    + "</article>",
    "vaguely named links": f'<article>{STORY}<div class="acme-related"><h3>More</h3>{NAV_LINKS_HTML}</div></article>',
}
PAGES |= {
    start_tag: f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Fog at sea</h1><p>{FIRST_PARAGRAPH}</p><{start_tag}><p>{SECOND_PARAGRAPH}</p></article>"
    for start_tag in (
        'section id="discussion"',
        'section id="related-work"',
        'section id="binary-search"',
        'div class="overflow-hidden"',
    )
}


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(1).normal(size=(5, 4000))
    labels = (features[0] > 0.3) ^ (features[3] > -0.5)
    model = BoostedTrees.fit(features[:, :3000], labels[:3000])
    assert np.mean((model.logits(features[:, 3000:]) > 0) == labels[3000:]) > 0.95


def test_decode_returns_highest_scoring_consistent_labeling():
    forest = DomForest(
        ["<div><p>a</p><ul><li>b<li>c</ul><p></p></div>d", "", "<p>e<p>f"]
    )
    labelings = []
    for text_labels in product([0, 1], repeat=len(forest.texts)):
        is_content = np.zeros(len(forest.parent), int)
        is_content[list(forest.texts)] = text_labels
        labelings.append(forest.below(is_content) > 0)
    for logits in np.random.default_rng(2).normal(size=(200, len(forest.parent))):
        assert (
            decode(forest, logits).tolist()
            == labelings[np.argmax(np.array(labelings) @ logits)].tolist()
        )
