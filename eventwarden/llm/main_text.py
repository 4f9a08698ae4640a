"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.llm.arrays import make_text_udf
from eventwarden.llm.page_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    PageLines,
)

ROOT_TAGS = frozenset({"html", "body"})
MAIN_CONTENT_TAGS = frozenset({"article", "main"})
WRAPPER_TAGS = MAIN_CONTENT_TAGS | {"div", "form", "section"}
PROSE_TAGS = HEADING_TAGS | {"p", "blockquote"}

MAX_LINK_DENSITY = 0.7
MIN_ARTICLE_CHARS = 400
MIN_SIBLING_SHARE = 0.25


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of the values."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (weighted / weights)[radius:-radius]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Split the values with exact 2-means and return a boolean mask of the upper cluster.

    The lower centroid is fixed at 0, the ratio of markup without text, so that a page containing
    only content is not split in two.
    """
    descending = np.sort(values)[::-1]
    explained = descending.cumsum() ** 2 / np.arange(1, len(values) + 1)
    return (values >= descending[explained.argmax()]) & (values > 0)


def _is_article_candidate(element: Element, page_chars: int) -> bool:
    """Return whether the element is a container with the page title and enough body text."""
    if (
        element.tag not in CONTAINER_TAGS - ROOT_TAGS
        or not element.has_title
        or element.lines < 2
    ):
        return False
    return element.chars >= MIN_ARTICLE_CHARS or 4 * element.chars > page_chars


def _find_innermost_candidates(page: PageLines) -> set[Element]:
    candidates, ancestors = set(), set()
    for element in reversed(page.elements):
        if element not in ancestors and _is_article_candidate(
            element, page.elements[0].chars
        ):
            candidates.add(element)
        if element in ancestors or element in candidates:
            ancestors.add(element.parent)
    return candidates


def _is_boilerplate(element: Element, page_chars: int) -> bool:
    """Return whether the element is flagged as boilerplate.

    The flag is ignored for wrappers that contain the title and most of the page's text.
    """
    if not element.is_furniture:
        return False
    may_be_wrapper = element.tag in WRAPPER_TAGS and _is_article_candidate(
        element, page_chars
    )
    return not (may_be_wrapper and 2 * element.chars > page_chars)


def _assign_regions(
    page: PageLines, candidates: set[Element]
) -> dict[Element, Element | None]:
    """Map each element to the region containing its text, or to ``None`` for boilerplate.

    In order of preference, a region is the outermost article, an article candidate or the nearest
    multi-line container. A small article nested in another is treated as a reader comment.
    Headings in a region's own header belong to that region.
    """
    root = page.elements[0]
    regions: dict[Element, Element | None] = {root: root}
    for element in page.elements[1:]:
        region = regions[element.parent]
        if _is_boilerplate(element, root.chars):
            region = None
        elif region is None:
            outer = regions.get(element.parent.parent)
            is_headline = element.tag in HEADING_TAGS and element.parent.tag == "header"
            if (
                (is_headline or element.tag == "h1")
                and outer
                and outer.tag in MAIN_CONTENT_TAGS
            ):
                region = outer
        elif region.tag == "article":
            if element.tag == "article" and 2 * element.chars < region.chars:
                region = None
        elif element.tag in MAIN_CONTENT_TAGS or element in candidates:
            region = element
        elif (
            element.tag in CONTAINER_TAGS
            and element.lines > 1
            and region not in candidates
        ):
            region = element
        regions[element] = region
    return regions


def _is_prose(lines: list[Line]) -> Iterator[bool]:
    """Yield whether each line is prose rather than navigation.

    A link-heavy line is navigation unless it is the title or an isolated paragraph or heading
    with a single link.
    """
    link_heavy = [
        False,
        *(line.link_chars > MAX_LINK_DENSITY * len(line.text) for line in lines),
        False,
    ]
    for line, before, current, after in zip(
        lines, link_heavy, link_heavy[1:], link_heavy[2:], strict=False
    ):
        is_isolated = (
            line.links == 1 and line.element.tag in PROSE_TAGS and not (before or after)
        )
        yield not current or is_isolated or line.element.tag == "h1"


def _eligible_regions(page: PageLines) -> list[Element | None]:
    """Return each line's region, or ``None`` if the line cannot be main content.

    Navigation is excluded, and only the highest-priority regions are eligible: articles with the
    title, then large articles and article candidates, then all others. This is needed because a
    comment thread can be denser and longer than its article.
    """
    candidates = _find_innermost_candidates(page)
    by_element = _assign_regions(page, candidates)

    def get_priority(region: Element | None) -> int:
        if region is None:
            return 0
        if region.tag == "article" and region.has_title:
            return 3
        is_large_article = (
            region.tag == "article" and 4 * region.chars > page.elements[0].chars
        )
        return 2 if is_large_article or region in candidates else 1

    flagged_lines = zip(page.lines, _is_prose(page.lines), strict=True)
    regions = [
        by_element[line.element] if is_prose else None
        for line, is_prose in flagged_lines
    ]
    priorities = {region: get_priority(region) for region in set(regions)}
    max_priority = max(priorities.values(), default=0)
    return [
        region if priorities[region] == max_priority else None for region in regions
    ]


def _find_dense_lines(
    lines: list[Line], regions: list[Element | None], sigma: float
) -> np.ndarray:
    """Return the indices of lines whose smoothed text-to-tag ratio is in the upper cluster."""
    eligible = np.array([region is not None for region in regions])
    chars = np.array([max(len(line.text) - line.link_chars, 1) for line in lines])
    ratios = np.log1p(eligible * chars / [max(line.tags, 1) for line in lines])
    return np.flatnonzero(upper_cluster_mask(eligible * gaussian_smooth(ratios, sigma)))


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return a page's main text, one block per line, or an empty string if there is none.

    Each line's character count, excluding links and boilerplate, is divided by its tag count. The
    ratios are smoothed over ``sigma`` lines and clustered. The region with the most text in the
    upper cluster is selected, along with sibling sections of comparable weight. Regions are kept
    whole to preserve headings and short paragraphs. A page without such structure is trimmed to
    the range spanned by its upper cluster. A title directly above the content is included.
    """
    page = PageLines(html)
    lines = page.lines
    regions = _eligible_regions(page)
    if not any(regions):
        return ""
    dense_indices = _find_dense_lines(lines, regions, sigma)
    weights = Counter()
    for index in dense_indices:
        weights[regions[index]] += len(lines[index].text)
    main, max_weight = weights.most_common(1)[0]

    def is_content(region: Element) -> bool:
        is_sibling = (
            region.tag in ("article", "section") and region.parent is main.parent
        )
        return (
            region is main
            or is_sibling
            and weights[region] >= MIN_SIBLING_SHARE * max_weight
        )

    selected = [
        index for index, region in enumerate(regions) if region and is_content(region)
    ]
    if main.tag in ROOT_TAGS:
        selected = [
            index
            for index in selected
            if dense_indices[0] <= index <= dense_indices[-1]
        ]
    title_index = selected[0] - 1
    if (
        title_index >= 0
        and regions[title_index]
        and lines[title_index].element.tag == "h1"
    ):
        selected.insert(0, title_index)
    return "\n".join(lines[index].text for index in selected)


def main_texts(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for each row.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML produces an empty text. Null and duplicate ids are kept, and other columns are
    ignored. No shuffle is required.
    """

    def extract(documents: pa.Array) -> pa.Array:
        texts = [extract_main_text(html, sigma) for html in documents.to_pylist()]
        return pa.array(texts, pa.string())

    text = make_text_udf(extract, "string")("html").alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )
