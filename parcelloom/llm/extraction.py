"""Extract the main text of web pages using tag-path ratios.

Article blocks share a few tag paths with long, punctuated text, while boilerplate such as menus has
other paths with short fragments. Length and punctuation are aggregated per path, combined into one
score, smoothed across related paths and compared with the page's top score (based on Wu et al.,
"Web News Extraction via Path Ratios", 2013). Pages are processed independently, with no shuffle.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelloom.llm.html_blocks import (
    HEADINGS,
    TEXT_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)
from parcelloom.llm.workers import map_texts

_PUNCTUATION = ".,;:!?。，、！？"

# Tags and class/id/role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "header footer nav aside menu form dialog address".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager "
    "header masthead footer contentinfo copyright sidebar side aside complementary widget related "
    "notice alert cookie cookies consent popup modal dialog newsletter subscribe share social "
    "comment comments reply replies".split()
)
# Keywords indicating that a name describes a state or topic, as in `has-sidebar` or `tag-social`.
_MODIFIER_KEYWORDS = frozenset(
    "has no with without open closed enabled tag category".split()
)
# Boilerplate markers that frameworks and themes also use on whole-page wrappers.
_WRAPPER_MARKERS = frozenset({"form", "sidebar", "side"})
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Classes on these tags are only for styling, so they do not create separate paths.
_PLAIN_TAGS = HEADINGS | {"p", "li"}
# An id on these tags identifies a page section. On other tags it is only an anchor.
_CONTAINER_TAGS = ("div", "td")

# Weights with which a path inherits its container's score: for a continuation of the text, a
# container within the text, and a container after it.
_CONTINUING = 0.95
_ENCLOSED = 0.45
_TRAILING = 0.25
# Penalty factors based on a path's position on the page.
_OUTSIDE_ARTICLE_WEIGHT = 0.2
_BEFORE_HEADLINE_WEIGHT = 0.3
_DISTANCE_DECAY = 0.5
# Number of characters between the headline and a path that halves the path's score.
_HALF_LIFE_CHARS = 300
# Length of the title prefix that is searched for the headline.
_MAX_TITLE_CHARS = 1000


@dataclass(eq=False)
class TagPath:
    """A group of page elements with the same sequence of tags and names from the root."""

    parent: "TagPath | None"
    tag: str
    names: tuple[str, ...]
    regions: frozenset[str]  # the `article` and `main` tags on this path
    blocks: list[Block] = field(default_factory=list)
    score: float = 0.0

    @cached_property
    def ratios(self) -> tuple[float, float]:
        """The geometric mean of text length and punctuation count, per block and per container."""
        length = sum(map(_non_link_length, self.blocks))
        punctuation = sum(
            map("".join(block.text for block in self.blocks).count, _PUNCTUATION)
        )
        blocks = len(self.blocks)
        containers = len({block.element.parent for block in self.blocks})
        return tuple(
            math.sqrt(length / n * (punctuation / n + 1)) for n in (blocks, containers)
        )

    def fused_ratios(self) -> float:
        return math.sqrt(math.prod(self.ratios))

    def is_chapter(self) -> bool:
        """Return whether this path's elements only divide the enclosing text into sections."""
        return not self.names and (
            self.tag == "section" or "article" in self.parent.regions
        )

    def is_link_list(self) -> bool:
        link_chars = sum(block.linked for block in self.blocks)
        return self.tag not in HEADINGS and link_chars > 2 * sum(
            map(_non_link_length, self.blocks)
        )


def _non_link_length(block: Block) -> int:
    return len(block.text) - block.linked


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


@lru_cache(maxsize=4096)
def _get_boilerplate_markers(tag: str, names: tuple[str, ...]) -> frozenset[str]:
    """Return any tag or name keywords that identify an element as boilerplate."""
    markers = {tag} & _BOILERPLATE_TAGS
    for name in names:
        tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
        if not tokens & _MODIFIER_KEYWORDS:
            markers |= tokens & _BOILERPLATE_KEYWORDS
    return frozenset(markers)


def _get_content_blocks(page: Page) -> list[Block]:
    """Return the blocks that are not inside a boilerplate element.

    Markers are ignored on a wrapper that contains both a top-level heading and most of the text.
    For a form or sidebar either condition is enough, provided it also contains every landmark (all
    articles and all of the page's highest-level headings). Headings in an article's header are kept.
    """
    lengths = dict.fromkeys(page.elements, 0)
    main_ancestors = set()
    for block in page.blocks:
        lengths[block.element] += _non_link_length(block)
    top_heading = min(
        HEADINGS.intersection(element.tag for element in page.elements), default="h1"
    )
    landmarks = dict.fromkeys(page.elements, 0)
    for element in reversed(page.elements[1:]):
        lengths[element.parent] += lengths[element]
        landmarks[element.parent] += landmarks[element] + (
            element.tag in (top_heading, "article")
        )
        if element.tag in ("h1", "main") or element in main_ancestors:
            main_ancestors.add(element.parent)
    root = page.elements[0]
    in_article = set()
    markers = {None: frozenset()}
    for element in page.elements:
        # Ids with many words are heading slugs and may contain arbitrary keywords.
        element_id = element.id if element.id.count("-") < 2 else ""
        own_markers = _get_boilerplate_markers(
            element.tag, (*element.kinds, element_id)
        )
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        wrapper_signals = (
            element in main_ancestors,
            2 * lengths[element] > lengths[root],
        )
        if own_markers == {"header"}:
            own_markers = (
                frozenset({"article header"}) if element in in_article else own_markers
            )
        elif all(wrapper_signals):
            own_markers = frozenset()
        elif any(wrapper_signals) and landmarks[element] == landmarks[root] > 0:
            own_markers -= _WRAPPER_MARKERS
        markers[element] = markers[element.parent] | own_markers
    return [
        block
        for block in page.blocks
        if markers[block.element]
        <= ({"article header"} if block.element.tag in HEADINGS else set())
    ]


def _find_headline(blocks: list[Block], title: str) -> Block | None:
    """Return the longest heading found in the page title, falling back to the longest `h1`."""
    headings = [block for block in blocks if block.element.tag in HEADINGS]
    candidates = [
        block for block in headings if block.element.tag == "h1" or block.text in title
    ]
    return max(
        candidates,
        key=lambda block: (block.text in title, len(block.text)),
        default=None,
    )


def _build_tag_paths(page: Page, headline: Block | None) -> dict[Element, TagPath]:
    """Map each element to its tag path.

    Outside an article, an unnamed container that holds the headline gets a separate path from its
    unnamed siblings, since those are other sections of the page.
    """
    headline_ancestors = set(_iter_self_and_ancestors(headline and headline.element))
    paths, paths_by_key = {}, {}
    for element in page.elements:
        parent = paths.get(element.parent)
        tag = element.tag
        names = () if tag in _PLAIN_TAGS else element.kinds
        if tag in _CONTAINER_TAGS and element.id and not names:
            names = (element.id,)
        regions = frozenset({tag} & {"article", "main"}).union(
            parent.regions if parent else ()
        )
        is_wrapper = tag in _CONTAINER_TAGS and not names and "article" not in regions
        if (
            key := (parent, tag, names, is_wrapper and element in headline_ancestors)
        ) not in paths_by_key:
            paths_by_key[key] = TagPath(parent, tag, names, regions)
        paths[element] = paths_by_key[key]
    return paths


def _compute_headline_distances(
    page: Page, blocks: list[Block], headline: Block | None
) -> dict[Element, int]:
    """Map each element to the number of tree levels to ascend before it is enclosed.

    Levels are counted from the lowest common ancestor of the headline and the sentence after it.
    """
    if headline is None:
        return dict.fromkeys(page.elements, 0)
    following = blocks[blocks.index(headline) + 1 :]
    lead_block = next(
        (block for block in following if block.text[-1] in _PUNCTUATION), headline
    )
    lead_ancestors = set(_iter_self_and_ancestors(lead_block.element))
    common = (
        node
        for node in _iter_self_and_ancestors(headline.element)
        if node in lead_ancestors
    )
    distances = {element: distance for distance, element in enumerate(common)}
    for element in page.elements[1:]:
        distances.setdefault(element, distances[element.parent])
    return distances


def _score_paths(
    page: Page, block_paths: list[tuple[Block, TagPath]], headline: Block | None
) -> None:
    """Score paths by their ratios, penalizing those far from the headline or outside its article."""
    headline_regions = [
        path.regions for block, path in block_paths if block is headline
    ]
    regions = max(
        headline_regions or (path.regions for _, path in block_paths), key=len
    )
    levels = _compute_headline_distances(
        page, [block for block, _ in block_paths], headline
    )
    char_distance = None
    for block, path in block_paths:
        if block is path.blocks[0]:
            path.score = path.fused_ratios() * (
                1 if path.regions >= regions else _OUTSIDE_ARTICLE_WEIGHT
            )
            path.score *= _DISTANCE_DECAY ** min(levels[block.element], 2)
            if char_distance is None:
                path.score *= _BEFORE_HEADLINE_WEIGHT
            else:
                path.score /= 1 + char_distance / _HALF_LIFE_CHARS
        if char_distance is not None:
            char_distance += _non_link_length(block)
        elif block is headline:
            char_distance = 0


def _find_article_parts(
    page: Page, block_paths: list[tuple[Block, TagPath]], headline: Block | None
) -> list[TagPath]:
    """Return the paths from the headline to the end of its `article`, excluding nested articles."""
    ancestors = _iter_self_and_ancestors(headline and headline.element)
    if not (
        article := next(
            (element for element in ancestors if element.tag == "article"), None
        )
    ):
        return []
    subtree = {article}
    for element in page.elements:
        if element.parent in subtree and element.tag != "article":
            subtree.add(element)
    following = set(page.blocks[page.blocks.index(headline) :])
    return [
        path
        for block, path in block_paths
        if block.element in subtree and block in following
    ]


def _boost_article_parts(parts: list[TagPath]) -> None:
    """Boost article parts by their similarity to the top-scoring part, regardless of position.

    Scores never decrease or exceed the top score, so boosting one part cannot exclude another.
    """
    best = max(parts, key=lambda path: path.score, default=None)
    if best and best.score:
        for path in set(parts):
            similarity = max(
                ratio / baseline for ratio, baseline in zip(path.ratios, best.ratios)
            )
            path.score = max(path.score, best.score * min(similarity, 1))


def _smooth_scores(
    paths: list[TagPath], sequence: list[TagPath], parts: list[TagPath]
) -> None:
    """Propagate paragraph scores to short article parts such as headings and lists.

    Each path's score propagates up to the container of its blocks, or to the whole article element,
    and then down to the other paths. A heading scores at least as high as the content after it.
    `paths` lists parents first, `sequence` holds each block's path in document order, and `parts`
    are exempt from the trailing penalty.
    """
    best = max(reversed(sequence), key=lambda path: path.score)
    trailing = set(sequence[len(sequence) - sequence[::-1].index(best) :]).difference(
        parts
    )
    for path in reversed(paths[1:]):
        if (
            path.tag in TEXT_TAGS - {"td"}
            or path.is_chapter()
            or "article" in path.parent.regions
        ):
            path.parent.score = max(path.parent.score, path.score)
        if path in trailing:
            trailing.add(path.parent)
    for path in paths[1:]:
        if path.tag in TEXT_TAGS or path.is_chapter():
            weight = _CONTINUING
        else:
            weight = _TRAILING if path in trailing else _ENCLOSED
        path.score += weight * max(path.parent.score - path.score, 0)
    for i, path in reversed(list(enumerate(sequence))):
        if path.tag in HEADINGS:
            # A byline and a date may appear between an `h1` and its body text.
            lookahead = sequence[i : i + (4 if path.tag == "h1" else 2)]
            path.score = max(other.score for other in lookahead)


def extract_article_text(html: str, threshold: float = 0.55) -> str:
    """Join with spaces the blocks whose path scores at least `threshold` times the top score."""
    page = parse_page(html)
    blocks = _get_content_blocks(page)
    headline = _find_headline(blocks, page.title[:_MAX_TITLE_CHARS])
    path_map = _build_tag_paths(page, headline)
    paths = list(dict.fromkeys(path_map.values()))
    for block in blocks:
        path_map[block.element].blocks.append(block)
    menus = set(filter(TagPath.is_link_list, paths))
    block_paths = [
        (block, path)
        for block in blocks
        if (path := path_map[block.element]) not in menus
    ]
    if not block_paths:
        return ""
    _score_paths(page, block_paths, headline)
    parts = _find_article_parts(page, block_paths, headline)
    _boost_article_parts(parts)
    _smooth_scores(paths, [path for _, path in block_paths], parts)
    min_score = threshold * max(path.score for path in paths)
    return " ".join(
        block.text for block, path in block_paths if path.score >= min_score > 0
    )


def extract_main_text(
    pages_df: DataFrame, *, html: str = "html", threshold: float = 0.55
) -> DataFrame:
    """Add a `text` column by applying `extract_article_text` to each full page.

    The text is empty if the HTML is null, empty or has no article. Tied paths are all included and
    malformed markup is parsed on a best-effort basis. All rows are preserved, including duplicates.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page, threshold) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages_df.withColumn("text", map_texts(extract_batch, "string", html))
