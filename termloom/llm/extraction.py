"""Main content extraction from web pages using tag-path ratios.

The paragraphs of an article share a tag path from the root, and that path has high text and
punctuation counts, both in total and per block (based on Wu et al., "Web News Extraction via Path
Ratios", 2013). These four features are fused into one score per path, smoothed so that headings and
short lines are classified with the surrounding text, and thresholded at a fraction of the page's
best score. The headline is retained, as are short blocks between it and the last selected block.
Scores are also weighted by markup signals: links, semantic tags and class names.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from termloom.llm.html_blocks import HEADING_TAGS, TEXT_STRUCTURE_TAGS, Element, Page
from termloom.llm.texts import map_texts
from termloom.operators.skew import repartition_across_cores

THRESHOLD = 0.35

# Tags, and words in class names and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar"
    " header masthead footer contentinfo copyright"
    " sidebar side aside complementary widget related recommended popular trending"
    " notice cookie cookies consent gdpr disclaimer alert modal popup dialog"
    " ad ads advert adverts advertisement advertising banner promo sponsor sponsored"
    " form search login signup subscribe newsletter share sharing social"
    " comment comments reply replies respond discussion disqus".split()
)
# An id often names a section's topic, e.g. "side-effects", so it is only used as a signal if it
# consists entirely of layout and boilerplate words. "discussion" is too common a topic to include.
_ID_WORDS = (_BOILERPLATE_WORDS - {"discussion"}) | frozenset(
    "top bottom left right main primary secondary global site page post article user content"
    " bar box block panel area column col section container wrap wrapper inner outer slot"
    " list links items posts buttons icons media thread".split()
)
# Class names such as "has-sidebar" describe a state or a topic, not the element.
_STATE_NAME = re.compile(r"(?<!\S)(?:has|no|with|without|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")

# Gaussian weights of a block's neighbours, keyed by offset.
_SMOOTHING_KERNEL = {
    offset: math.exp(-(offset**2) / 8) for offset in (-3, -2, -1, 1, 2, 3)
}
# Weight of a neighbour whose container is neither the same nor closely related.
_DISTANT_CONTAINER_WEIGHT = 0.1
# Weight of text outside the element enclosing the headline. The second applies to an <article>.
_OUTSIDE_STORY, _OUTSIDE_ARTICLE = 0.1, 0.001
# Weight multiplier applied once for each enclosing boilerplate element.
_BOILERPLATE_WEIGHT = 0.05
# Floor for the best score (the score of one plain letter), so boilerplate alone misses the cutoff.
_MIN_BEST_SCORE = 1.0


@dataclass(slots=True, eq=False)
class TagPath:
    """Aggregated statistics for blocks that share a path of tags and class names.

    ``container`` is the path without trailing text structure tags such as paragraphs and lists.
    ``weight`` is reduced for boilerplate, and is 0 for controls and hidden text.
    """

    parent: "TagPath | None" = None
    container: "TagPath | None" = None
    weight: float = 1.0
    in_article: bool = False
    children: dict = field(default_factory=dict)
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    @property
    def is_container(self) -> bool:
        return self.container is self

    def fused_score(self) -> float:
        """Return the geometric mean of the total and per-block text and punctuation counts."""
        return math.sqrt(
            (self.chars - self.link_chars) * (self.marks + 1) / self.blocks
        )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each page's ``page_id``, ``url``, :func:`main_text` and text length ``n_chars``.

    Produces one row per input row, including duplicates and null ids. Other columns are ignored.
    """
    pages = repartition_across_cores(pages.select("page_id", "url", "html"))
    extracted = pages.select(
        "page_id", "url", main_text("html", threshold).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Extract the blocks scoring at least ``threshold`` times the page's best, joined by spaces.

    Character references are decoded and whitespace is collapsed. Pages are parsed in full at any
    length or depth, and tied blocks are treated equally. Returns an empty string for null or empty
    HTML, and for pages containing only boilerplate such as links, menus and short notices.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        pages = (Page(markup.lstrip("\ufeff")) for markup in batch.to_pylist())
        return pa.array(
            [" ".join(_select_content_blocks(page, threshold)) for page in pages],
            pa.string(),
        )

    return map_texts(html, extract_batch, "STRING")


def _select_content_blocks(page: Page, threshold: float) -> list[str]:
    paths = _measure_paths(page)
    eligible = {
        index: path
        for index, (block, path) in enumerate(zip(page.blocks, paths, strict=True))
        if path.weight and 2 * path.link_chars <= path.chars
    }
    if not eligible:
        return []
    scores = {
        index: path.weight * path.fused_score() for index, path in eligible.items()
    }
    article, headline = _find_article_element(page, eligible, scores)
    outside_weight = _OUTSIDE_ARTICLE if article.tag == "article" else _OUTSIDE_STORY

    # Group blocks into regions by container, article membership and weight. Each region takes the
    # score of its best path.
    article_range = range(article.first, article.end)
    regions = {
        index: (path.container, index in article_range, path.weight)
        for index, path in eligible.items()
    }
    region_scores = defaultdict(float)
    for index, region in regions.items():
        region_scores[region] = max(
            region_scores[region], scores[index] * (1 if region[1] else outside_weight)
        )
    cutoff = threshold * max(_MIN_BEST_SCORE, *region_scores.values())

    def meets_cutoff(index: int) -> bool:
        # Within an article, paragraphs and similar blocks may continue in a sibling container.
        include_siblings = (
            bool(article.parent)
            and index in article_range
            and not eligible[index].is_container
        )
        return (
            region_scores[regions[index]] >= cutoff
            or _smooth_score(index, regions, region_scores, include_siblings) >= cutoff
        )

    selected = set(filter(meets_cutoff, regions))
    if article.parent and (article_indices := selected.intersection(article_range)):
        max_weight = max(eligible[index].weight for index in article_indices)
        first = min(
            article_indices if headline is None else article_indices | {headline}
        )
        candidates = (
            index for index in range(first, max(article_indices)) if index in eligible
        )
        selected.update(
            i for i in candidates if i == headline or eligible[i].weight == max_weight
        )
    return [page.blocks[index].text for index in sorted(selected)]


def _smooth_score(
    index: int, regions: dict, scores: dict, include_siblings: bool
) -> float:
    """Average the region scores of a block and its neighbours, weighted by page and DOM distance."""
    container, in_article, path_weight = regions[index]
    weighted_sum = scores[regions[index]]
    total_weight = 1.0
    for offset, weight in _SMOOTHING_KERNEL.items():
        if (region := regions.get(index + offset)) and region[2] == path_weight:
            other, other_in_article, _ = region
            is_nested = container is _parent_container(
                other
            ) or other is _parent_container(container)
            is_sibling = container is not other and _parent_container(
                container
            ) is _parent_container(other)
            if (
                not (is_nested or (include_siblings and is_sibling))
                or in_article != other_in_article
            ):
                weight *= _DISTANT_CONTAINER_WEIGHT
            weighted_sum = weighted_sum + weight * scores[region]
            total_weight = total_weight + weight
    return weighted_sum / total_weight


def _parent_container(container: TagPath) -> TagPath | None:
    return container.parent and container.parent.container


def _measure_paths(page: Page) -> list[TagPath]:
    """Return each block's tag path, with text and punctuation counts aggregated per path."""
    root = TagPath()
    root.container = root
    paths = {page.elements[0]: root}
    is_wrapper = _make_wrapper_predicate(page)
    for element in page.elements[1:]:
        paths[element] = _extend_path(
            paths[element.parent], element, is_wrapper(element)
        )
    for block in page.blocks:
        path = paths[block.element]
        path.blocks += 1
        path.chars += len(block.text)
        # Headlines often link to their own page.
        path.link_chars += 0 if block.element.tag == "h1" else block.link_chars
        path.marks += len(_PUNCTUATION.findall(block.text))
    return [paths[block.element] for block in page.blocks]


def _make_wrapper_predicate(page: Page) -> Callable[[Element], bool]:
    """Build a predicate for page wrappers, which are never treated as boilerplate.

    A wrapper contains a headline and most of the text. The page's first <article> can substitute
    for the headline if it contains most of the text itself.
    """
    cumulative_chars = [0, *accumulate(len(block.text) for block in page.blocks)]
    headline_flags = [block.element.tag == "h1" for block in page.blocks]
    cumulative_headlines = [0, *accumulate(headline_flags)]
    cumulative_prose = [0]
    for block, is_headline in zip(page.blocks, headline_flags, strict=True):
        cumulative_prose.append(
            cumulative_prose[-1]
            + (0 if is_headline else len(block.text) - block.link_chars)
        )

    def has_most_text(element: Element) -> bool:
        return (
            2 * (cumulative_prose[element.end] - cumulative_prose[element.first])
            > cumulative_chars[-1]
        )

    article = next(
        (element for element in page.elements if element.tag == "article"), None
    )

    def is_wrapper(element: Element) -> bool:
        first, end = element.first, element.end
        if (
            article
            and first <= article.first
            and article.end <= end
            and has_most_text(article)
        ):
            return True
        return cumulative_headlines[end] > cumulative_headlines[
            first
        ] and has_most_text(element)

    return is_wrapper


def _extend_path(parent: TagPath, element: Element, is_wrapper: bool) -> TagPath:
    """Get or create the child path, ignoring digits in names as they only number similar elements."""
    words = _words(element.names)
    id_words = _words(element.id)
    is_anchor = element.tag in HEADING_TAGS or not id_words <= _ID_WORDS
    signal_words = words if is_anchor else words | id_words
    boilerplate_signals = (signal_words & _BOILERPLATE_WORDS) | (
        {element.tag} & _BOILERPLATE_TAGS
    )
    if parent.in_article:
        boilerplate_signals -= {"header"}
    weight = 0.0 if element.inert else parent.weight
    if boilerplate_signals and not is_wrapper:
        weight *= _BOILERPLATE_WEIGHT
    key = element.tag, words | id_words, weight
    if key not in parent.children:
        in_article = parent.in_article or element.tag == "article"
        path = parent.children[key] = TagPath(
            parent, parent.container, weight, in_article
        )
        if element.tag not in TEXT_STRUCTURE_TAGS:
            path.container = path
    return parent.children[key]


def _words(names: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD.findall(_STATE_NAME.sub("", names))))


def _find_article_element(
    page: Page, paths: dict[int, TagPath], scores: dict[int, float]
) -> tuple[Element, int | None]:
    """Find the smallest element enclosing the headline that is an <article> or has substantial text.

    Without a headline, falls back to the <article> with the best-scoring text, then to the whole
    page. Returns the element and the headline's block index, which is None if there is no headline.
    """

    def prominence(index: int) -> tuple:
        block = page.blocks[index]
        is_headline = block.element.tag == "h1"
        in_title = block.element.tag in HEADING_TAGS and block.text in page.title
        tiebreaker = len(block.text) if is_headline or in_title else scores[index]
        signal_score = paths[index].in_article + 2 * is_headline + 2 * in_title
        return paths[index].weight * signal_score, tiebreaker

    best_path_weight = paths[max(scores, key=scores.get)].weight
    start = max(
        (index for index in paths if paths[index].weight >= best_path_weight),
        key=prominence,
    )
    if not prominence(start)[0]:
        return page.elements[0], None
    min_prose_score = _OUTSIDE_STORY * max(scores.values())
    is_prose = (
        scores.get(index, 0) >= min_prose_score
        and block.element.tag not in HEADING_TAGS
        for index, block in enumerate(page.blocks)
    )
    cumulative_prose = [0, *accumulate(is_prose)]
    element = page.blocks[start].element
    while element.parent and element.tag != "article":
        if (
            not paths[start].in_article
            and cumulative_prose[element.end] > cumulative_prose[element.first]
        ):
            break
        element = element.parent
    return element, start if page.blocks[start].element.tag in HEADING_TAGS else None
