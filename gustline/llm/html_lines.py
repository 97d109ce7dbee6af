"""Split HTML into one line per text block using the standard library's event-based parser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate


def _parse_names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by purpose.
HEADINGS = _parse_names("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADINGS | _parse_names(
    "p pre blockquote li dt dd th td caption figcaption address summary"
)
PAGE_TAGS = _parse_names("html body")
LAYOUT_TAGS = PAGE_TAGS | _parse_names("main article section div center td form")
_BOILERPLATE_TAGS = _parse_names("nav aside footer header menu dialog form search")
_BLOCK_TAGS = (
    PROSE_TAGS
    | LAYOUT_TAGS
    | _BOILERPLATE_TAGS
    | _parse_names(
        "ul ol dl table thead tbody tfoot tr figure details fieldset legend hgroup br hr"
    )
)
_SKIPPED_TAGS = _parse_names(
    "script style title template noscript noframes svg iframe object canvas audio video"
    " button select textarea label"
)
_CONTROL_TAGS = _parse_names("button input select textarea")
_VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)

# Start tag -> (open tags it implicitly closes, tags that limit the scope of that closing).
_IMPLIED_END_TAGS = {
    "li": (_parse_names("li"), _parse_names("ul ol menu")),
    "dt": (_parse_names("dt dd"), _parse_names("dl")),
    "dd": (_parse_names("dt dd"), _parse_names("dl")),
    "td": (_parse_names("td th"), _parse_names("table")),
    "th": (_parse_names("td th"), _parse_names("table")),
    "tr": (_parse_names("tr"), _parse_names("table")),
    "a": (_parse_names("a"), _parse_names("")),
}

# ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_ROLES = _parse_names(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form"
)
_BOILERPLATE_WORDS = _parse_names("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead footer copyright sidebar aside widget related recommended share sharing social
    ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner
    notice cookie cookies consent gdpr popup modal newsletter subscribe signup login
    comment comments reply replies discussion
    """)
# Class prefixes that denote a state or topic, not boilerplate, as in "has-sidebar" or "tag-social".
_STATE_WORDS = _parse_names("has with without no tag category")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MAX_LINK_DENSITY = 0.5


@dataclass(eq=False)
class Element:
    """A block element spanning lines ``first:end``. ``marks`` holds its boilerplate markers."""

    tag: str
    css_class: str = ""
    parent: Element | None = None
    marks: frozenset[str] = frozenset()
    first: int = 0
    end: int = 0
    has_controls: bool = False

    @property
    def kind(self) -> tuple[str, str]:
        return self.tag, self.css_class

    @property
    def n_lines(self) -> int:
        return self.end - self.first


@dataclass(frozen=True)
class Line:
    """A text block with its link density, tag count since the previous line, and enclosing element.

    A ``styled`` line has inline markup.
    """

    text: str
    link_share: float
    n_tags: int
    block: Element
    styled: bool

    @property
    def unlinked_chars(self) -> float:
        return len(self.text) * (1 - self.link_share)

    @property
    def navigates(self) -> bool:
        """Whether the line is navigation: mostly link text, and not a paragraph or heading."""
        return self.link_share > _MAX_LINK_DENSITY and self.block.tag not in (
            "p",
            *HEADINGS,
        )


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return visible lines and block elements in document order. The first element is the root."""
    parser = _LineParser()
    # Browsers treat "<![" sections as comments, but some versions of HTMLParser fail on them.
    parser.feed(html.replace("<![", "<! [").lstrip("\ufeff"))
    parser.close()
    return parser.lines, parser.blocks


def iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def build_range_sum(values: Iterable[float]) -> Callable[[Element], float]:
    """Return a function that sums the per-line ``values`` over an element's line range."""
    prefix_sums = list(accumulate(values, initial=0))
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


@dataclass(frozen=True)
class _OpenTag:
    """An open tag, its nearest block (possibly itself), and whether its text is skipped or linked."""

    tag: str
    block: Element
    unread: bool
    linked: bool


class _LineParser(HTMLParser):
    """Line parser that takes constant time per event, even on deeply nested or unbalanced markup."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Element("html")]
        self._open = [_OpenTag("", self.blocks[0], False, False)]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._counts: Counter[str] = Counter()
        self._styled = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._close_from(self._depth("p"))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close_from(close_depth if close_depth > scope_depth else 0)
        self._counts["tags"] += 1
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        if (
            tag in _CONTROL_TAGS
            and not parent.unread
            and attributes.get("type") != "hidden"
        ):
            parent.block.has_controls = True
        if tag in _VOID_TAGS:
            return
        block = parent.block
        skip_text = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        markers = _get_boilerplate_markers(tag, attributes)
        if tag in _BLOCK_TAGS:
            effective_tag = (
                attributes["role"]
                if attributes.get("role") in ("main", "article")
                else tag
            )
            block = Element(
                effective_tag,
                attributes.get("class", ""),
                block,
                markers,
                len(self.lines),
            )
            self.blocks.append(block)
        else:
            self._styled = True
            skip_text |= bool(markers) and not (
                self._depth("pre") or self._depth("code")
            )
        # A fragment link in a heading is a permalink, so it does not count as link text.
        is_link = "href" in attributes and not (
            block.tag in HEADINGS and attributes["href"].startswith("#")
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(_OpenTag(tag, block, skip_text, parent.linked or is_link))

    def handle_endtag(self, tag: str) -> None:
        self._counts["tags"] += 1
        self._close_from(
            max(map(self._depth, HEADINGS)) if tag in HEADINGS else self._depth(tag)
        )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            if self._open[-1].linked:
                self._counts["linked"] += sum(map(len, data.split()))

    def close(self) -> None:
        super().close()
        self._end_line()
        self._close_from(1)
        self.blocks[0].end = len(self.lines)

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open ``tag``, or 0 if none is open."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
                self._open[-1].block.end = len(self.lines)
            self._depths[self._open.pop().tag].pop()

    def _end_line(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._counts["linked"] / (len(text) - len(words) + 1)
            block = self._open[-1].block
            self.lines.append(
                Line(text, link_density, self._counts["tags"], block, self._styled)
            )
            self._counts.clear()
        self._parts.clear()
        self._styled = False


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    markers = _BOILERPLATE_TAGS & {tag}
    if not attributes:
        return markers
    # Ignore heading ids, which are slugs of the heading text.
    element_id = "" if tag in HEADINGS else attributes.get("id", "")
    for name in (*attributes.get("class", "").split(), element_id):
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _STATE_WORDS.isdisjoint(words[:1]):
            markers |= _BOILERPLATE_WORDS.intersection(words)
    return markers | _BOILERPLATE_ROLES & {attributes.get("role", "").lower()}
