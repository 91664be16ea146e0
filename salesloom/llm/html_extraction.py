"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Compute each line's ratio of non-link characters to tags. Lines that the page's markup excludes
   from the article get a ratio of zero.
2. Smooth the ratios with a Gaussian kernel, so a short line among long ones gets a similar score.
3. Threshold the smoothed ratios into two clusters and classify the upper one as content.
4. Expand the content region to the block containing most of it, which recovers the headline and
   short closing lines. Runs of links in that block are kept only if classified as content.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, lit

from salesloom.llm.frames import unwrap_columns, wrap_columns
from salesloom.llm.html_lines import (
    HEADINGS,
    LIST_TAGS,
    TEXT_TAGS,
    Block,
    Line,
    parse_lines,
)
from salesloom.llm.text import or_empty

# The standard deviation of the smoothing kernel, in lines.
SIGMA = 1.0

# The fraction of a container's content score that propagates to its parent.
INHERITED_SHARE = 0.5

# The score multiplier for a container that starts at the page's headline.
HEADLINE_WEIGHT = 4


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Replace each page's ``html`` with its main ``text`` and the text length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. No shuffle is required. Pages are parsed in full regardless of
    length or nesting depth, and malformed markup is handled much as in a browser.

    All rows are preserved, including duplicates. Other columns pass through unless an output
    column has the same name. Null or empty pages, and pages without an article, yield an empty
    string. If two blocks have the same score, the first is selected as the article.
    """
    if sigma <= 0:
        raise ValueError("sigma must be above 0")

    @arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), sigma) for html in html_batch), pa.string()
        )

    html = or_empty(col("html"))
    # Clear the HTML in the row struct so the JVM need not buffer a copy while the UDF runs.
    wrapped = wrap_columns(pages, html=html).withColumn(
        "row", col("row").withField("html", lit(""))
    )
    extracted = wrapped.select("row", extract_text("html").alias("text"))
    return unwrap_columns(
        extracted, text=col("text"), n_chars=length("text").cast("long")
    ).drop("html")


def main_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the main text from a single page."""
    lines, blocks = parse_lines(html)
    eligible = _eligible_line_mask(lines, blocks)
    prose_chars = np.array([line.prose for line in lines]) * eligible
    if not prose_chars.any():
        return ""
    ratios = gaussian_smooth(
        prose_chars / np.array([max(line.tags, 1) for line in lines]), sigma
    )
    # Use a log scale so that one very long paragraph does not dominate the others.
    log_ratios = np.log1p(ratios)
    is_content = log_ratios >= min(
        cluster_threshold(log_ratios), log_ratios[prose_chars > 0].max()
    )
    region = _block_line_mask(
        len(lines),
        _select_article_blocks(lines, blocks, prose_chars * is_content, eligible),
    )
    selected = []
    for is_link, run in groupby(
        np.flatnonzero(region & eligible), lambda i: _is_link(lines[i])
    ):
        indices = list(run)
        is_menu = is_link and not is_content[indices].all()
        selected += [
            i for i in indices if not is_menu or blocks[lines[i].block].tag == "h1"
        ]
    return "\n".join(lines[index].text for index in selected)


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian filter, truncated at three sigma and renormalized at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    sums, weights = (
        np.convolve(signal, kernel) for signal in (ratios, np.ones(len(ratios)))
    )
    return sums[radius:-radius] / weights[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split that minimizes squared error."""
    ordered = np.sort(values)
    if len(ordered) == 1:
        return ordered[0]
    lower_sizes = np.arange(1, len(ordered))
    cumulative_deviation = np.cumsum(ordered - ordered.mean())[:-1]
    return ordered[
        1 + np.argmax(cumulative_deviation**2 / (lower_sizes * lower_sizes[::-1]))
    ]


def _is_link(line: Line) -> bool:
    return 4 * line.prose < len(line.text)


def _block_line_mask(num_lines: int, blocks: Iterable[Block]) -> np.ndarray:
    """Return a mask of the lines covered by any of the given blocks."""
    deltas = np.zeros(num_lines + 1, np.int64)
    for block in blocks:
        deltas[block.first] += 1
        deltas[block.stop] -= 1
    return deltas.cumsum()[:-1] > 0


class _PrefixSums:
    """Prefix sums of per-line values. Indexing by a block returns the sum over its lines."""

    def __init__(self, values: Iterable[int]) -> None:
        self._before = np.cumsum([0, *values]).tolist()

    def __getitem__(self, block: Block) -> int:
        return self._before[block.stop] - self._before[block.first]


def _contains_tags(blocks: Sequence[Block], *tags: str) -> list[bool]:
    """Return, for each block, whether it or any descendant has one of the given tags."""
    contains_tag = [block.tag in tags for block in blocks]
    for index in range(len(blocks) - 1, 0, -1):
        contains_tag[blocks[index].parent] |= contains_tag[index]
    return contains_tag


def _non_boilerplate_mask(lines: Sequence[Line], blocks: Sequence[Block]) -> np.ndarray:
    """Return a mask of the lines outside all boilerplate blocks.

    Some pages are wrapped entirely in a form or never close their menu. A boilerplate block is
    therefore ambiguous if it contains a headline or the main element, or is a form containing an
    article. It is kept if it has most of the prose left after removing definite boilerplate, so
    long comment sections do not affect the decision.
    """
    definite, ambiguous = [], []
    block_flags = zip(
        blocks, _contains_tags(blocks, "h1", "main"), _contains_tags(blocks, "article")
    )
    for block, has_landmark, has_article in block_flags:
        if block.is_furniture:
            is_ambiguous = has_landmark or (has_article and block.tag == "form")
            (ambiguous if is_ambiguous else definite).append(block)
    keep_mask = ~_block_line_mask(len(lines), definite)
    if not ambiguous:
        return keep_mask
    body_chars = [
        line.prose * (blocks[line.block].tag not in HEADINGS) for line in lines
    ]
    prose_sums = _PrefixSums(keep_mask * body_chars)
    rejected = (
        block for block in ambiguous if 2 * prose_sums[block] <= prose_sums[blocks[0]]
    )
    return keep_mask & ~_block_line_mask(len(lines), rejected)


def _eligible_line_mask(lines: Sequence[Line], blocks: Sequence[Block]) -> np.ndarray:
    """Return a mask of non-boilerplate lines, limited to the article if the markup declares one."""
    keep_mask = _non_boilerplate_mask(lines, blocks)
    is_headline = np.array([blocks[line.block].tag == "h1" for line in lines], bool)
    line_counts = _PrefixSums(keep_mask)
    headline_counts = _PrefixSums(keep_mask & is_headline)
    articles = [
        block for block in blocks if block.tag == "article" and line_counts[block]
    ]
    content_roots = (
        [block for block in articles if headline_counts[block]]
        or [block for block in blocks if block.tag == "main" and line_counts[block]]
        or (
            articles
            if len(articles) == 1 and not headline_counts[blocks[0]]
            else blocks[:1]
        )
    )
    return keep_mask & _block_line_mask(len(lines), content_roots)


def _select_article_blocks(
    lines: Sequence[Line],
    blocks: Sequence[Block],
    content_chars: np.ndarray,
    eligible: np.ndarray,
) -> list[Block]:
    """Return the top-scoring container, its continuation blocks and the preceding headline."""
    content_scores = [0.0] * len(blocks)
    for line, num_chars in zip(lines, content_chars.tolist()):
        content_scores[line.block] += num_chars
    for index in range(len(blocks) - 1, 0, -1):
        weight = INHERITED_SHARE if _is_container(blocks[index]) else 1
        content_scores[blocks[index].parent] += weight * content_scores[index]

    # Positions count only eligible lines, so boilerplate cannot separate a headline from its text.
    positions = np.cumsum([0, *eligible]).tolist()
    h1_blocks = (block for block in blocks if block.tag == "h1")
    headlines = {
        positions[h.first]: h
        for h in h1_blocks
        if positions[h.first] < positions[h.stop]
    }
    heading_starts = {block.first for block in blocks if block.tag in HEADINGS}

    def find_headline(block: Block) -> Block | None:
        """Find the headline, skipping a site name (a linked h1 before the block's own heading)."""
        preceding = headlines.get(positions[block.first] - 1)
        is_site_name = (
            preceding
            and _is_link(lines[preceding.first])
            and block.first in heading_starts
        )
        return headlines.get(positions[block.first]) or (
            None if is_site_name else preceding
        )

    def score_block(index: int) -> float:
        has_headline = find_headline(blocks[index]) and blocks[index].tag not in (
            "",
            "html",
            "body",
        )
        return content_scores[index] * (HEADLINE_WEIGHT if has_headline else 1)

    best_index = max(
        (i for i, block in enumerate(blocks) if _is_container(block)), key=score_block
    )
    article_blocks = _with_continuations(blocks, best_index, content_scores)
    return [*article_blocks, find_headline(article_blocks[0]) or article_blocks[0]]


def _is_container(block: Block) -> bool:
    """Return whether a block is a layout container. Multi-line table cells count as columns."""
    is_column = block.tag == "td" and block.stop - block.first > 1
    return is_column or not (block.tag in TEXT_TAGS or block.tag in LIST_TAGS)


def _with_continuations(
    blocks: Sequence[Block], best_index: int, scores: Sequence[float]
) -> list[Block]:
    """Expand a block to its enclosing article or section group, or else to matching siblings."""
    ancestor = best_index
    while ancestor and blocks[ancestor].tag != "article":
        ancestor = blocks[ancestor].parent
    if ancestor:
        return [blocks[ancestor]]
    while blocks[best_index].tag == "section" and not blocks[best_index].style:
        best_index = blocks[best_index].parent
    sibling_key = (
        blocks[best_index].parent,
        blocks[best_index].tag,
        blocks[best_index].style,
    )
    return [
        block
        for index, block in enumerate(blocks)
        if index == best_index
        or (
            scores[index]
            and block.style
            and (block.parent, block.tag, block.style) == sibling_key
        )
    ]
