"""Boilerplate detection for the lines of a page: menus, notices, adverts, forms and comments.

Most pages mark boilerplate by tag, role or class. However, a marker may also appear on a wrapper
around the whole article, and unmarked boilerplate can only be detected from its structure.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from gustline.llm.html_lines import (
    HEADINGS,
    PAGE_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    iter_self_and_ancestors,
    build_range_sum,
)

_CONTAINER_TAGS = ("div", "section", "ul", "ol")
_HEADER_MARKERS = frozenset({"header", "masthead", "banner"})
_ARTICLE_CLASS_PATTERN = re.compile("article|entry|post|story", re.IGNORECASE)
# Titles of comment threads and adverts, in English, German, French and Spanish.
_BOILERPLATE_TITLE_PATTERN = re.compile(
    r"[\W\d]*((reader |user )?comments?|leave a (comment|reply)|kommentare|commentaires|comentarios"
    r"|advertisement|anzeige|publicité|publicidad)[\W\d]*",
    re.IGNORECASE,
)

_MIN_WRAPPED_CHARS = 200
_MAX_LABEL_CHARS = 60
# Maximum number of lines in a notice or teaser.
_MAX_BLURB_LINES = 3


def flag_boilerplate_lines(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Return a boolean mask of boilerplate lines, excluding headings in an article's own header."""
    boilerplate_blocks = _find_unmarked_boilerplate(lines, blocks).union(
        block for block in blocks if block.marks
    )
    boilerplate_blocks -= _find_article_wrappers(lines, blocks)
    # For each element: whether it is boilerplate, and whether its headings belong to the article.
    states = {None: (False, False)}
    for block in blocks:
        in_boilerplate, in_article = states[block.parent]
        if block in boilerplate_blocks:
            in_article |= not in_boilerplate and _is_article_header(block, lines)
            in_boilerplate, in_article = True, in_article and "header" in block.marks
        states[block] = in_boilerplate, in_article or (
            block.tag in ("article", "main") and not in_boilerplate
        )
    flags = ((*states[line.block], line.block.tag in HEADINGS) for line in lines)
    return np.array(
        [
            in_boilerplate and not (in_article and is_heading)
            for in_boilerplate, in_article, is_heading in flags
        ],
        bool,
    )


def _is_article_header(header: Element, lines: list[Line]) -> bool:
    """Check if the header has an article class, or is nested and followed by a sibling paragraph."""
    if _ARTICLE_CLASS_PATTERN.search(header.css_class):
        return True
    return header.parent.tag not in PAGE_TAGS and any(
        line.block.tag == "p" and line.block.parent is header.parent
        for line in lines[header.end : header.end + 1]
    )


def _find_article_wrappers(lines: list[Line], blocks: list[Element]) -> set[Element]:
    """Find the elements that wrap the article, even if they have boilerplate markers.

    A marked element qualifies if it contains the headline and either most of the page's text or,
    when no title lies outside marked elements, more text of its own than all unmarked content.
    """
    main = next((block for block in blocks if block.tag == "main"), None)
    known_wrappers = {
        *iter_self_and_ancestors(main),
        *(block for block in blocks if block.tag in PAGE_TAGS),
    }
    nearest_marked = {None: None}
    own_chars = Counter()
    for block in blocks:
        nearest_marked[block] = (
            block
            if block.marks and block not in known_wrappers
            else nearest_marked[block.parent]
        )
    for line in lines:
        own_chars[nearest_marked[line.block]] += line.unlinked_chars
    count_chars = build_range_sum(len(line.text) for line in lines)
    count_headlines = build_range_sum(line.block.tag == "h1" for line in lines)
    count_titles = build_range_sum(map(_is_title, lines))
    has_unmarked_title = any(
        _is_title(line) and not nearest_marked[line.block] for line in lines
    )
    sidebars = [block for block in blocks if "sidebar" in block.marks]
    sidebar_wrappers = {
        nearest_marked[block.parent] for block in sidebars
    }.intersection(sidebars)

    def wraps_article(block: Element) -> bool:
        if count_headlines(block) and 2 * count_chars(block) > count_chars(blocks[0]):
            return True
        if has_unmarked_title or block.marks & _HEADER_MARKERS:
            return False
        is_layout_container = (
            block.tag in ("form", "article") or block in sidebar_wrappers
        )
        n_titles = (
            count_titles(block) if is_layout_container else count_headlines(block)
        )
        return n_titles and own_chars[block] > max(own_chars[None], _MIN_WRAPPED_CHARS)

    return known_wrappers.union(
        block for block in blocks if block.marks and wraps_article(block)
    )


def _find_unmarked_boilerplate(
    lines: list[Line], blocks: list[Element]
) -> set[Element]:
    """Find titled link lists, short notices with form controls, and comment or teaser threads."""
    count_titles = build_range_sum(map(_is_title, lines))
    count_nav_lines = build_range_sum(line.navigates for line in lines)
    count_structured_lines = build_range_sum(
        line.block.tag in ("pre", "td", "figcaption") for line in lines
    )
    count_prose_lines = build_range_sum(
        not (line.navigates or line.block.tag in HEADINGS or _is_byline(line))
        for line in lines
    )
    children = defaultdict(list)
    for block in blocks:
        children[block.parent].append(block)

    def is_post(block: Element) -> bool:
        if block.n_lines < 2 or count_titles(block) or not count_prose_lines(block):
            return False
        first = lines[block.first]
        last = lines[block.end - 1]
        if first.block.tag in HEADINGS:
            return first.link_share == 1 and block.n_lines <= _MAX_BLURB_LINES
        return _is_byline(first) or _is_byline(last)

    def is_thread(block: Element) -> bool:
        """Check for repeated posts with nothing else but boilerplate and an optional label on top."""
        posts = {
            child for child in children[block] if not child.marks and is_post(child)
        }
        if len({post.kind for post in posts}) == len(posts):
            return False
        items = [child for child in children[block] if child.marks or child in posts]
        has_label = (
            items[0].first > block.first
            and len(lines[block.first].text) <= _MAX_LABEL_CHARS
        )
        return block.n_lines == has_label + sum(item.n_lines for item in items)

    def is_boilerplate(block: Element) -> bool:
        first = lines[block.first]
        if first.block.tag == "h1" or count_titles(block) > _is_title(first):
            return False
        if first.block.tag in HEADINGS and first.block.parent is block:
            if (
                _BOILERPLATE_TITLE_PATTERN.fullmatch(first.text)
                or 0 < count_nav_lines(block) == block.n_lines - 1
            ):
                return True
        if block.first and lines[block.first - 1].block.tag == "h1":
            return False
        if (
            block.has_controls
            and block.n_lines <= _MAX_BLURB_LINES
            and not count_structured_lines(block)
        ):
            return count_prose_lines(block) < count_prose_lines(
                blocks[0]
            ) and not count_titles(block)
        return is_thread(block)

    return {
        block
        for block in blocks
        if block.tag in _CONTAINER_TAGS and block.n_lines and is_boilerplate(block)
    }


def _is_title(line: Line) -> bool:
    return line.block.tag == "h1" or (line.block.tag == "h2" and line.link_share < 1)


def _is_byline(line: Line) -> bool:
    """Check for a short, non-sentence line with inline markup, such as an author and date."""
    is_label = len(line.text) <= _MAX_LABEL_CHARS and line.text[-1] not in ".!?"
    return is_label and (
        line.link_share > 0 if line.block.tag in PROSE_TAGS else line.styled
    )
