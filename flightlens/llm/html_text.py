"""Main-content extraction from web pages using text-to-tag ratios.

An event-based parser splits a page into lines, one per text block, without building a DOM tree. Each line is scored
by its characters per tag, excluding link text and boilerplate. The ratios are Gaussian-smoothed and split into two
clusters, and the high-density cluster identifies the content. The element enclosing that cluster is used as the
content region, so an article's headings and short paragraphs are retained along with its long paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.corpus import text_or_empty

# HTML tags grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CODE_TAGS = frozenset("code pre".split())
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
# Keywords that mark an element as content, or a name as only mentioning boilerplate ("has-sidebar", "tag-social").
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())

_ATTRIBUTE_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKED_CONTENT_FRACTION = 0.15
_REGION_TEXT_FRACTION = 0.8
_MIN_WRAPPER_CHARS = 400


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace ``html`` with ``text``, the page's main content with one block per line, and its length ``n_chars``.

    ``sigma`` is the standard deviation of the smoothing kernel, in lines. Null, empty and boilerplate-only pages
    produce empty text; malformed markup is parsed on a best-effort basis. Each page is processed independently and
    in full. Other columns are preserved, but existing ``text`` and ``n_chars`` columns are overwritten.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(page.as_py(), sigma) for page in html], pa.string()
        )

    extracted_df = pages.withColumn(
        "text", extract_text_udf(text_or_empty("html"))
    ).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def html_to_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    parser = _LineParser()
    # Older parsers reject marked sections that browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    lines = parser.lines
    _unmark_page_wrappers(lines)
    ratios = np.array([line.ratio for line in lines])
    if not ratios.any():
        return ""
    # If enough of the text is explicitly marked up as content, zero the ratios of all other lines.
    char_counts, content_mask = np.array(
        [(line.plain_chars, line.element.in_content) for line in lines]
    ).T * (ratios > 0)
    if char_counts @ content_mask >= _MARKED_CONTENT_FRACTION * char_counts.sum():
        ratios *= content_mask
    dense_mask = otsu_threshold_mask(gaussian_smooth(np.log1p(ratios), sigma)) & (
        ratios > 0
    )
    dense_mask[ratios.argmax()] = True
    container = _find_enclosing_container(
        [line for line, is_dense in zip(lines, dense_mask) if is_dense]
    )
    return "\n".join(
        line.text
        for line in lines[container.first_line : container.end_line]
        if line.reads_as_content
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    center_slice = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[center_slice]
        / np.convolve(np.ones(len(values)), kernel)[center_slice]
    )


def otsu_threshold_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values above the Otsu threshold, which minimizes the within-class variance."""
    sorted_values = np.sort(values)
    if sorted_values[-1] - sorted_values[0] < 1e-9:
        return np.ones(len(values), bool)
    lower_counts = np.arange(1, len(values))
    between_class_variance = np.cumsum(sorted_values - sorted_values.mean())[
        :-1
    ] ** 2 / (lower_counts * lower_counts[::-1])
    return values > sorted_values[between_class_variance.argmax()]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    first_line: int
    end_line: int | None = None
    depth: int = 0
    unseen: bool = False
    furniture: _Element | None = None
    link: bool = False
    heading: str | None = None
    listing: bool = False
    article: _Element | None = None
    in_content: bool = False


@dataclass(slots=True)
class _Line:
    text: str
    plain_chars: int
    link_chars: int
    tags: int
    element: _Element

    @property
    def ratio(self) -> float:
        return 0.0 if self.element.furniture else self.plain_chars / max(self.tags, 1)

    @property
    def reads_as_content(self) -> bool:
        return not self.element.furniture and (
            bool(self.element.heading) or 4 * self.plain_chars >= self.link_chars
        )


class _LineParser(HTMLParser):
    """Parses a page into text lines, implicitly closing elements whose end tags are optional in HTML."""

    def __init__(self) -> None:
        HTMLParser.__init__(self, convert_charrefs=True)
        self.lines: list[_Line] = []
        self._current = self._owner = _Element("", None, 0)
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._plain_chars = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self._end_line()
            if tag != "br":
                self._close("p")
            if tag in _SIBLING_CLOSED_TAGS and self._current.tag == tag:
                self._close(tag)
        elif tag == "a":
            self._close(tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open[tag] += 1
            self._current = _create_child_element(
                self._current, tag, dict(attrs), len(self.lines)
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self._end_line()
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.unseen:
            return
        self._pieces.append(data)
        if num_chars := len(data.strip()):
            self._owner = element
            if element.link:
                self._link_chars += num_chars
            else:
                self._plain_chars += num_chars

    def close(self) -> None:
        HTMLParser.close(self)
        self._end_line()

    def _close(self, tag: str) -> None:
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            self._current.end_line = len(self.lines)
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_line(self) -> None:
        if self._plain_chars or self._link_chars:
            text = " ".join("".join(self._pieces).split())
            self.lines.append(
                _Line(
                    text, self._plain_chars, self._link_chars, self._tags, self._owner
                )
            )
            self._tags = self._plain_chars = self._link_chars = 0
        self._pieces.clear()


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None], first_line: int
) -> _Element:
    """Create an element for a start tag and classify it by its tag, attributes and ancestors."""
    # Ignore heading ids, which repeat the heading text, and names inside code blocks, which are syntax highlighting.
    use_attributes = attributes and tag not in ("html", "body") and not parent.listing
    tokens = (
        _tokenize_attributes(
            attributes | {"id": None} if tag in _HEADING_TAGS else attributes
        )
        if use_attributes
        else set()
    )
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    if tag == "header" or "header" in tokens:
        is_boilerplate = not (parent.in_content or tokens & _CONTENT_KEYWORDS) or bool(
            tokens & _BOILERPLATE_KEYWORDS
        )
    else:
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(
            tokens & _BOILERPLATE_KEYWORDS
        )
    # Some sites wrap the whole page in a form or in a layout named after its sidebar.
    is_main = (
        tag == "main"
        or attributes.get("role") == "main"
        or (tag == "article" and parent.tag == "form")
    )
    element = _Element(
        tag,
        parent,
        first_line,
        depth=parent.depth + 1,
        unseen=parent.unseen
        or is_hidden
        or tag in _NON_TEXT_TAGS
        or (is_boilerplate and tag not in _BLOCK_TAGS),
        furniture=None if is_main else parent.furniture,
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=tag if tag in _HEADING_TAGS else parent.heading,
        listing=parent.listing or tag in _CODE_TAGS,
        article=parent.article,
        in_content=parent.in_content
        or tag in ("article", "main")
        or bool(tokens & _CONTENT_KEYWORDS),
    )
    if tag == "article":
        element.article = element
    if is_boilerplate and not is_main:
        element.furniture = element
    return element


def _unmark_page_wrappers(lines: list[_Line]) -> None:
    """Clear the boilerplate marker of a form or container that holds an ``h1`` and most of the page's text."""
    char_counts: Counter[_Element | None] = Counter()
    for line in lines:
        char_counts[line.element.furniture] += (
            0 if line.element.heading else line.plain_chars
        )
    boilerplate_with_h1 = {
        line.element.furniture for line in lines if line.element.heading == "h1"
    } - {None}
    # A banner can also contain an h1, so require very little non-boilerplate text outside the wrapper.
    min_chars = max(
        char_counts.total() / 2,
        char_counts[None] / _MARKED_CONTENT_FRACTION,
        _MIN_WRAPPER_CHARS,
    )
    wrappers = {
        element
        for element in boilerplate_with_h1
        if element.tag in _CONTAINER_TAGS and char_counts[element] > min_chars
    }
    for line in lines:
        if line.element.furniture in wrappers:
            line.element.furniture = None


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    token_sets = (
        {token.lower() for token in _ATTRIBUTE_TOKEN_PATTERN.findall(name)}
        for name in names
    )
    return set().union(
        *(tokens for tokens in token_sets if not tokens & _LAYOUT_KEYWORDS)
    )


def _find_enclosing_container(lines: list[_Line]) -> _Element:
    """Return the innermost container holding most of the text in ``lines``, or its enclosing article if any."""
    chars_by_depth: dict[int, Counter[_Element]] = {}
    for line in lines:
        chars_by_depth.setdefault(line.element.depth, Counter())[
            line.element
        ] += line.plain_chars
    min_chars = _REGION_TEXT_FRACTION * sum(line.plain_chars for line in lines)
    for depth in range(max(chars_by_depth), 0, -1):
        for element, num_chars in chars_by_depth[depth].items():
            is_single_line = (
                element.end_line == element.first_line + 1 and element.tag != "article"
            )
            if (
                num_chars >= min_chars
                and element.tag in _CONTAINER_TAGS
                and not is_single_line
            ):
                return element.article or element
            chars_by_depth.setdefault(depth - 1, Counter())[element.parent] += num_chars
    return next(iter(chars_by_depth[0]))
