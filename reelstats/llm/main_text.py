"""Main text extraction from web pages using the line-block distribution function (Chen, 2010).

Stripping the markup yields one line per text block, with blank lines at layout boundaries and in
place of menus. The sliding-window sum of line lengths rises sharply at the start of the article
and drops to zero at its end. The text between those points is extracted.

HTML is often minified to a single line, so lines are split on block tags rather than newlines.
Elements whose tag or attributes mark them as boilerplate are removed along with the markup.
"""

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.columns import map_slices, to_valid_utf8
from reelstats.llm.markup import parse_attributes, iter_tags, unescape

# HTML tags, grouped by their role in the page.
_PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_ITEM_TAGS = set("li dt dd tr td th".split())
_LAYOUT_TAGS = set("div section article main center body".split())
_CONTAINER_TAGS = _LAYOUT_TAGS | {"td"}
_BOILERPLATE_BLOCK_TAGS = set("nav menu header footer aside form dialog".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | set(
    "button select svg template object video audio".split()
)
_OTHER_BLOCK_TAGS = set(
    "ul ol dl table caption figure figcaption details summary address hr".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _ITEM_TAGS
    | _LAYOUT_TAGS
    | _BOILERPLATE_BLOCK_TAGS
    | _OTHER_BLOCK_TAGS
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Class, id or role keywords that mark boilerplate, and modifiers that cancel a match ("has-sidebar").
_BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager search toolbar
    header masthead topbar footer contentinfo copyright sidebar aside complementary widget related
    notice alert alertdialog dialog modal popup cookie cookies consent gdpr newsletter subscribe
    ad ads adsense advert adverts advertisement advertising banner promo sponsor sponsored
    signup login share sharing social comment comments reply replies disqus""".split()
)
_MODIFIER_KEYWORDS = set(
    "has with no without open closed enabled disabled tag category".split()
)
_MENU_KEYWORDS = set("nav navbar navigation menu menubar".split())
# Keywords that mark a container as a page-level wrapper.
_PAGE_KEYWORDS = set("content main page layout site".split())
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Score multipliers for text that is inside a content landmark or includes a headline.
_LANDMARK_WEIGHTS = {"main": 5, "article": 25}
_HEADLINE_WEIGHT = 5
_MENU_LINK_DENSITY = 0.7


@dataclass(eq=False)
class _Box:
    """A layout container with its line range and preceding menu count. The root has no parent."""

    parent: "_Box | None" = None
    kind: str = ""
    label: str = ""
    menus: int = 0
    start: int = 0
    stop: int = sys.maxsize


class Line(NamedTuple):
    """A block's text (empty for a blank line), with its layout context and preceding menu count."""

    text: str = ""
    weight: int = 1
    box_name: str = ""
    is_headline: bool = False
    box: _Box | None = None
    menus: int = 0


class _TextRegion:
    """The non-blank lines in a run of nonzero sliding-window sums, with the run's peak sum."""

    def __init__(self, lines: list[Line], span: slice, peak: int) -> None:
        self.lines = [line for line in lines[span] if line.text]
        self.start, self.peak = span.start, peak
        self.size = sum(len(line.text) for line in self.lines)
        self.has_headline = any(line.is_headline for line in self.lines)
        longest = max(self.lines, key=lambda line: len(line.text))
        self.box = longest.box
        self.weight = longest.weight
        self.menus = longest.menus
        self.place = longest.weight, longest.box_name
        self.in_article = longest.weight == _LANDMARK_WEIGHTS["article"]

    def heaviness(self) -> int:
        return self.size * self.weight * (_HEADLINE_WEIGHT if self.has_headline else 1)


def extract_main_text(
    pages: DataFrame, window: int = 3, min_peak: int = 80, min_ratio: float = 0.3
) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each row's full ``html``.

    See ``main_text`` for the parameters. Null HTML and boilerplate-only pages yield an empty
    string. Produces one output row per input row, including duplicates, without a shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [
            main_text(page.as_py(), window, min_peak, min_ratio) for page in html_batch
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", map_slices(extract_batch, to_valid_utf8("html"), "string")
    )


def main_text(
    page: str, window: int = 3, min_peak: int = 80, min_ratio: float = 0.3
) -> str:
    """Return the article text, one block per line, with entities decoded and whitespace collapsed.

    The highest-scoring text region is always included, however short. Any other region in which
    ``window`` lines total at least ``min_peak`` characters is included, regardless of its relative
    length, if it is inside the article's container or has the same landmark type and container
    label. A headline or lead is joined to the body that follows it.

    The minimum length of ``min_ratio`` times the article's length applies only to text outside the
    container that looks unrelated: another ``<article>``, a container shorter than the preceding
    lead, or a note under ``window * min_peak`` characters that is separated by a menu at the top
    or bottom of the page.
    """
    lines = _LineExtractor(window).read(page)
    lengths = [len(line.text) for line in lines]
    regions = [
        _TextRegion(lines, span, peak)
        for span, peak in find_text_regions(lengths, window)
    ]
    if not regions:
        return ""
    article = max(regions, key=_TextRegion.heaviness)
    candidates = [
        region for region in regions if region is article or region.peak >= min_peak
    ]
    lead = _find_lead_region(article, regions, candidates)
    container_range = _find_container_range(lead, article, candidates)
    body = _find_body_after_lead(
        article, container_range, candidates, min_peak, min_ratio
    )
    container_range = range(
        container_range.start,
        max(container_range.stop, _find_container_range(lead, body, candidates).stop),
    )

    def is_main_content(region: _TextRegion) -> bool:
        if region.start in container_range and not region.in_article:
            return True
        if region.place not in (article.place, body.place):
            return False
        is_separated = region.menus != body.menus and region.menus in (
            regions[0].menus,
            regions[-1].menus,
        )
        is_note = (
            is_separated and not region.box.label and region.size < window * min_peak
        )
        return (
            not (region.in_article or is_note)
            or region.size >= min_ratio * article.size
        )

    selected = {lead, article, body, *filter(is_main_content, candidates)}
    return "\n".join(
        line.text for region in regions if region in selected for line in region.lines
    )


def find_text_regions(
    lengths: Sequence[int], window: int
) -> Iterator[tuple[slice, int]]:
    """Yield the line slice and peak value of each run of nonzero sliding-window sums."""
    prefix_sums = [*[0] * window, *accumulate(lengths)]
    window_sums = [
        right - left for left, right in zip(prefix_sums, prefix_sums[window:])
    ]
    start = 0
    for has_text, run in groupby(window_sums, bool):
        run_sums = list(run)
        if has_text:
            yield slice(start, start + len(run_sums)), max(run_sums)
        start += len(run_sums)


def _find_lead_region(
    article: _TextRegion, regions: list[_TextRegion], candidates: list[_TextRegion]
) -> _TextRegion:
    """Return the region containing the article's headline, falling back to ``article``.

    A headline separated from the article by a menu is treated as the site title, unless its region
    is the last candidate before the article.
    """
    headline_regions = [
        region
        for region in regions
        if region.has_headline and region.start <= article.start
    ]
    if not headline_regions or headline_regions[-1].in_article:
        return article
    lead = headline_regions[-1]
    preceding = candidates[: candidates.index(article)]
    return lead if lead.menus == article.menus or lead in preceding[-1:] else article


def _find_container_range(
    lead: _TextRegion, body: _TextRegion, candidates: list[_TextRegion]
) -> range:
    """Return the line range from ``lead`` to the end of the outermost article-only container.

    A container with a menu before the article, or other text before the headline, is treated as
    page layout.
    """
    preceding_starts = [
        region.start
        for region in candidates
        if lead.has_headline and region.start < lead.start
    ]
    box = body.box
    last_preceding_start = max(preceding_starts, default=-1)
    if not box.parent:
        return range(lead.start, body.start + 1)
    while box.parent.parent and box.kind not in _LANDMARK_WEIGHTS:
        if (
            box.parent.start <= last_preceding_start
            or box.parent.menus < lead.lines[0].menus
        ):
            break
        box = box.parent
    return range(min(lead.start, box.start), box.stop)


def _find_body_after_lead(
    article: _TextRegion,
    container_range: range,
    candidates: list[_TextRegion],
    min_peak: int,
    min_ratio: float,
) -> _TextRegion:
    """Return a later container's main region if ``container_range`` is its lead, else ``article``.

    A lead contains the headline and is either a single paragraph or shorter than its body. A
    discussion thread (containers with the same label and several lines each) is never treated as
    the body of a multi-paragraph lead.
    """
    lead_lines = [
        line
        for region in candidates
        if region.start in container_range
        for line in region.lines
    ]
    following = [
        region
        for region in candidates
        if region.start >= container_range.stop and region.weight >= article.weight
    ]
    if (
        article.in_article
        or not following
        or not any(line.is_headline for line in lead_lines)
    ):
        return article
    body = max(
        (region for region in following if region.menus == following[0].menus),
        key=lambda region: region.size,
    )
    box = body.box
    while box.parent and box.parent.start >= container_range.stop:
        box = box.parent
    body_regions = [
        region
        for region in following
        if region is body or box.start <= region.start < box.stop
    ]
    length_ratio = sum(region.size for region in body_regions) / sum(
        len(line.text) for line in lead_lines
    )
    if (
        sum(len(line.text) >= min_peak for line in lead_lines if not line.is_headline)
        <= 1
    ):
        return body if length_ratio >= min_ratio else article
    boxes = (line.box for region in body_regions for line in region.lines)
    lines_per_post = Counter(
        box for box in boxes if box.label == body.box.label and box.kind != "section"
    )
    is_thread = len(lines_per_post) > 1 and min(lines_per_post.values()) > 1
    return body if length_ratio > 1 and not is_thread else article


class _Element(NamedTuple):
    """An open element and its inherited state; ``block`` is the nearest block element's depth."""

    name: str = ""
    label: str = ""
    block: int = 0
    weight: int = 1
    box_name: str = ""
    in_furniture: bool = False
    in_link: bool = False
    box: _Box | None = None


class _LineExtractor:
    """Converts one page's HTML to text lines, tolerating unclosed tags and extra closing tags."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._lines: list[Line] = []
        self._parts: list[str] = []
        self._linked = self._links = 0
        self._open = [_Element(box=_Box())]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._last_label = ""
        self._met_headline = False
        self._menus = 0

    def read(self, page: str) -> list[Line]:
        for text, is_closing, name, raw_attributes in iter_tags(page):
            if text and not self._open[-1].in_furniture:
                self._parts.append(unescape(text))
                self._linked += self._open[-1].in_link and len(self._parts[-1].strip())
            if name == "br" and not self._open[-1].in_furniture:
                self._end_line()
            elif is_closing:
                self._close(name)
            elif name:
                self._start(name, raw_attributes)
        self._end_line()
        return self._lines

    def _start(self, name: str, raw_attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
            for unclosed in ("p", name) if name in _ITEM_TAGS else ("p",):
                if self._open[self._open[-1].block].name == unclosed:
                    self._close(unclosed)
        if name in _VOID_TAGS or (
            raw_attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"
        ):
            return
        if name == "h1" and not self._met_headline:
            self._clear_wrappers()
        parent = self._open[-1]
        depth = len(self._open)
        attributes = parse_attributes(raw_attributes)
        kind = (
            attributes.get("role")
            if attributes.get("role") in _LANDMARK_WEIGHTS
            else name
        )
        label = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        in_article = parent.weight == _LANDMARK_WEIGHTS["article"]
        is_boilerplate = parent.in_furniture or _is_boilerplate(
            name, label, attributes, in_article
        )
        if is_boilerplate and not in_article:
            self._menus += bool(_MENU_KEYWORDS & {name, *_tokenize_label(label)})
        self._links += name == "a" and not is_boilerplate
        box = parent.box
        if kind in _CONTAINER_TAGS and kind != "body":
            box = _Box(box, kind, label, self._menus, len(self._lines))
        element = _Element(
            name,
            label,
            depth if name in _BLOCK_TAGS else parent.block,
            max(parent.weight, _LANDMARK_WEIGHTS.get(kind, 1)),
            label if label and name in _CONTAINER_TAGS else parent.box_name,
            is_boilerplate and kind not in ("html", "body", "main"),
            parent.in_link or (name == "a" and "href" in attributes),
            box,
        )
        if not label or label != self._last_label:
            self._leave_gap(element, parent)
        self._depths[name].append(depth)
        self._open.append(element)

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on a form or layout wrapping the first article with a headline.

        Layout wrappers are often named after boilerplate they contain, e.g. ``content-sidebar-wrap``.
        """
        in_article = bool(self._depths["article"])
        in_boilerplate = self._open[-1].in_furniture
        self._met_headline = in_article or not in_boilerplate
        if in_article and in_boilerplate:
            wrapper = next(element for element in self._open if element.in_furniture)
            if (
                wrapper.name == "form"
                or _tokenize_label(wrapper.label) & _PAGE_KEYWORDS
            ):
                self._open = [
                    element._replace(in_furniture=False) for element in self._open
                ]

    def _close(self, name: str) -> None:
        if not self._depths[name]:
            return
        depth = self._depths[name][-1]
        if depth <= self._open[-1].block:
            self._end_line()
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.name].pop()
            if element.box is not self._open[-1].box:
                element.box.stop = len(self._lines)
            self._leave_gap(element, self._open[-1])
            self._last_label = element.label

    def _leave_gap(self, element: _Element, parent: _Element) -> None:
        """Insert blank lines at an element boundary.

        A landmark adds a full window, a labelled container two lines and an unlabelled one a single
        line. Containers add none directly after a headline, so it stays with the text below it.
        """
        if element.weight > parent.weight:
            self._lines += [Line()] * self._window
        elif element.in_furniture or (self._lines and self._lines[-1].is_headline):
            return
        elif element.name in (_CONTAINER_TAGS if element.label else _LAYOUT_TAGS):
            self._add_blanks(2 if element.label else 1)

    def _add_blanks(self, count: int) -> None:
        if self._open[-1].weight < _LANDMARK_WEIGHTS["article"]:
            self._lines += [Line()] * count

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            block_tag = self._open[element.block].name
            if (
                self._linked > _MENU_LINK_DENSITY * len(text)
                and block_tag not in _PROSE_TAGS
            ):
                self._add_blanks(1)
                self._menus += block_tag == "li" or self._links > 1
            else:
                context = (
                    element.weight,
                    element.box_name,
                    block_tag == "h1",
                    element.box,
                    self._menus,
                )
                self._lines.append(Line(text, *context))
        self._parts, self._linked, self._links = [], 0, 0


def _tokenize_label(label: str) -> set[str]:
    return {word.lower() for word in _WORD_PATTERN.findall(label)}


def _is_boilerplate(
    name: str, label: str, attributes: dict[str, str], in_article: bool
) -> bool:
    """Return whether an element is hidden or marked as boilerplate by its tag or label.

    Only page-level headers count, because an article's own header contains its headline.
    """
    matches = {name} & _BOILERPLATE_TAGS
    for token in label.split():
        words = _tokenize_label(token)
        if not words & _MODIFIER_KEYWORDS:
            matches |= words & _BOILERPLATE_KEYWORDS
    if in_article:
        matches.discard("header")
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return bool(matches or is_hidden)
