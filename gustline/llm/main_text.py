"""Article extraction from web pages based on text density.

Follows Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010). Each line gets a
text-to-tag ratio that excludes link text and boilerplate. The ratios are smoothed and clustered,
and the dense cluster locates the article. That region is then expanded to the surrounding headings
and short paragraphs, up to the bounds of its containing element.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from gustline.llm.frames import columns_except
from gustline.llm.furniture import flag_boilerplate_lines
from gustline.llm.html_lines import (
    HEADINGS,
    LAYOUT_TAGS,
    PAGE_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    iter_self_and_ancestors,
    parse_lines,
    build_range_sum,
)
from gustline.llm.words import iter_strings

# An element with a headline and _ANCHOR_SHARE of the dense text contains the article, regardless of
# the rest of the page. The core is its innermost element with _ARTICLE_SHARE of its dense text.
_ANCHOR_SHARE = 0.1
_ARTICLE_SHARE = 2 / 3
_BODY_CLASS_PATTERN = re.compile(
    "(article|entry|post|story)[-_]*(body|content|text)", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Apply ``extract_article_text`` to each full ``html`` page, adding ``text`` and ``n_chars``.

    Null, empty and boilerplate-only pages yield empty text. No shuffle is needed, and duplicate
    rows get the same result.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article_text(html, smoothing)
                for html in iter_strings(html_batch)
            ],
            pa.string(),
        )

    text = extract.asNondeterministic()(col("html").cast("string"))
    extracted = pages.select(
        *columns_except(pages, ["text", "n_chars"]), text.alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str, smoothing: float = 1.0) -> str:
    """Return the article text, one block per line, with entities decoded and whitespace collapsed.

    ``smoothing`` is the standard deviation of the Gaussian kernel, in lines. Unclosed and unmatched
    tags are handled much as a browser handles them.
    """
    lines, blocks = parse_lines(html)
    is_boilerplate = flag_boilerplate_lines(lines, blocks)
    char_counts = np.array([line.unlinked_chars for line in lines]) * ~is_boilerplate
    if not char_counts.any():
        return ""
    dense_mask = flag_dense_lines(
        char_counts / [max(line.n_tags, 1) for line in lines], smoothing
    )
    article = _find_article_element(
        lines, blocks, char_counts * dense_mask, is_boilerplate
    )
    line_indices = [
        i for i in range(article.first, article.end) if not is_boilerplate[i]
    ]
    content_lines = _select_content_lines(
        [lines[i] for i in line_indices], dense_mask[line_indices], article
    )
    return "\n".join(line.text for line in content_lines)


def flag_dense_lines(ratios: np.ndarray, smoothing: float) -> np.ndarray:
    """Split the smoothed ratios into two clusters and flag the lines in the upper one (at least one).

    The lower centroid is fixed at zero so that an article-only page is not split in half. A line
    with almost no text of its own is not flagged just because its neighbours are dense.
    """
    radius = int(np.ceil(3 * smoothing))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(smoothing, 1e-9)) ** 2)
    smoothed = np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]
    threshold = 0.0
    while (boundary := smoothed[smoothed >= threshold].mean() / 2) > threshold:
        threshold = boundary
    dense_mask = (smoothed >= threshold) & (ratios >= threshold / 2)
    dense_mask[ratios.argmax()] |= not dense_mask.any()
    return dense_mask


def _find_article_element(
    lines: list[Line],
    blocks: list[Element],
    dense_chars: np.ndarray,
    is_boilerplate: np.ndarray,
) -> Element:
    """Find the element containing the dense lines, expanded to their headline and sibling sections."""
    count_chars = build_range_sum(dense_chars)
    count_headlines = build_range_sum(
        ~is_boilerplate & [line.block.tag == "h1" for line in lines]
    )
    candidates = (
        block
        for block in blocks
        if count_headlines(block) or block.tag in ("article", "main")
    )
    anchors = [
        block
        for block in candidates
        if count_chars(block) >= _ANCHOR_SHARE * count_chars(blocks[0])
    ]
    outer_anchors = set()
    for block in anchors:
        outer_anchors |= set(
            takewhile(
                lambda e: e not in outer_anchors, iter_self_and_ancestors(block.parent)
            )
        )
    innermost = (block for block in anchors if block not in outer_anchors)
    anchor = max(
        innermost,
        key=lambda block: (count_headlines(block), count_chars(block)),
        default=blocks[0],
    )
    nested_blocks = (
        block
        for block in blocks
        if anchor.first <= block.first <= block.end <= anchor.end
    )
    *_, core = (
        block
        for block in nested_blocks
        if count_chars(block) >= _ARTICLE_SHARE * count_chars(anchor)
    )
    if core.tag == "div" and [line.block for line in lines[core.first : core.end]] == [
        core
    ]:
        core = core.parent  # This div acts as a paragraph, not a container.
    containers = [
        block for block in iter_self_and_ancestors(core) if block.tag in LAYOUT_TAGS
    ]
    if article_elements := [block for block in containers if block.tag == "article"]:
        return article_elements[0]
    article = containers[0]
    sibling_counts = Counter((block.parent, block.kind) for block in blocks)
    if anchor.tag not in PAGE_TAGS and _has_lead(anchor, lines):
        article, containers = anchor, [
            block
            for block in iter_self_and_ancestors(anchor)
            if block.tag in LAYOUT_TAGS
        ]
    if (
        continuation := _find_continuation_sibling(article, lines, is_boilerplate)
    ) and count_chars(continuation):
        return article.parent
    for ancestor in containers[1:]:
        if article.tag == "main" or (
            ancestor.tag in PAGE_TAGS and article.tag != "section"
        ):
            break
        is_fragment = count_headlines(ancestor) or (
            article.css_class and sibling_counts[ancestor, article.kind] > 1
        )
        has_title = (
            count_headlines(article) or lines[article.first].block.tag in HEADINGS
        )
        if article.tag != "section" and (has_title or not is_fragment):
            break
        article = ancestor
    return article


def _has_lead(element: Element, lines: list[Line]) -> bool:
    """Check whether a headline and the paragraph after it are both direct children of ``element``."""
    return any(
        (block.tag, next_block.tag) == ("h1", "p")
        and block.parent is next_block.parent is element
        for block, next_block in pairwise(
            line.block for line in lines[element.first : element.end]
        )
    )


def _find_continuation_sibling(
    element: Element, lines: list[Line], is_boilerplate: np.ndarray
) -> Element | None:
    """Return the sibling element in which the article's paragraphs continue, if any.

    A sibling qualifies if its CSS class marks it as the article body, if it is of the same kind and
    separated only by boilerplate, or if it has several paragraphs and ``element`` is just a lead.
    """
    next_index = next(
        (i for i in range(element.end, len(lines)) if not is_boilerplate[i]), None
    )
    if next_index is None or lines[next_index].block.tag != "p":
        return None
    sibling = lines[next_index].block.parent
    is_split_section = (
        next_index > element.end and element.css_class and sibling.kind == element.kind
    )
    count_paragraphs = build_range_sum(
        ~is_boilerplate & [line.block.tag == "p" for line in lines]
    )
    is_lead = (
        element.tag != "main"
        and count_paragraphs(element) == 1
        and _has_lead(element, lines)
    )
    follows_lead = is_lead and count_paragraphs(sibling) > 1
    is_continuation = (
        is_split_section
        or follows_lead
        or _BODY_CLASS_PATTERN.search(sibling.css_class)
    )
    return sibling if is_continuation and sibling.parent is element.parent else None


def _select_content_lines(
    lines: list[Line], dense_mask: np.ndarray, article: Element
) -> list[Line]:
    """Select the span from the first to the last dense line, plus adjacent prose on both sides."""
    first, last = np.flatnonzero(dense_mask)[[0, -1]]
    dense_kinds = {
        line.block.kind for line, is_dense in zip(lines, dense_mask) if is_dense
    }

    def is_content(line: Line) -> bool:
        return (
            article.tag == "article"
            or line.block.tag in PROSE_TAGS
            or line.block.kind in dense_kinds
        )

    before = [*takewhile(is_content, reversed(lines[:first]))][::-1]
    within = lines[first : last + 1]
    after = takewhile(is_content, lines[last + 1 :])
    return [
        *(line for line in before if not line.navigates),
        *(
            line
            for line in within
            if line.block.tag in PROSE_TAGS or not line.navigates
        ),
        *(line for line in after if not line.navigates),
    ]
