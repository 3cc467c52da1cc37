"""Extract the main text of web pages using their line-block distribution.

After stripping markup, a page is a sequence of lines, many of them blank or short. Text density is
measured by summing line lengths over a sliding window. An article starts where the density rises
sharply and ends where it drops to zero. The text between those two points is kept.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import map_slices, sanitize_text
from tillwise.llm.html_lines import Line, strip_markup


def extract_main_text(
    pages: DataFrame, html: str = "html", window: int = 3, min_chars: int = 120
) -> DataFrame:
    """Add a ``text`` column by applying :func:`main_text` to each page's full HTML.

    Pages that are null, empty or have no article yield an empty string, and malformed markup is
    parsed on a best-effort basis. Rows are processed independently, without a shuffle, so
    duplicates are preserved.
    """
    if window < 1:
        raise ValueError("The window must span at least one line")

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = [
            main_text(page_html, window, min_chars) for page_html in batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", map_slices(sanitize_text(html), lambda: extract_batch, "string")
    )


def main_text(html: str, window: int = 3, min_chars: int = 120) -> str:
    """Return a page's article text, one block per line.

    A span qualifies if it has ``min_chars`` characters within ``window`` lines or, if none does,
    reaches the page's peak density. Qualifying spans at least half as long as the longest are kept.
    So are the title and other spans in the same containers, which an ad may have split off.
    """
    lines = _isolate_article(_extract_content_lines(html, min_chars), min_chars)
    lengths = [_effective_length(line) for line in lines]
    block_sums = line_block_sums(lengths, window)
    threshold = min(min_chars, max(block_sums, default=0))
    spans = list(find_candidate_spans(block_sums))
    sizes = [
        sum(lengths[span]) if max(block_sums[span]) >= threshold else 0
        for span in spans
    ]
    min_size = max(sizes, default=0) / 2
    main_segments = (
        lines[span] for span, size in zip(spans, sizes, strict=True) if size >= min_size
    )
    containers = {
        max(segment, key=_effective_length).container for segment in main_segments
    }

    segments = ([*filter(_effective_length, lines[span])] for span in spans)
    return "\n".join(
        line.text
        for segment in segments
        if any(line.container in containers or line.is_title for line in segment)
        for line in segment
    )


def line_block_sums(lengths: list[int], window: int) -> list[int]:
    """Return the total length of the ``window`` lines starting at each line."""
    prefix_sums = [0, *accumulate(lengths + [0] * (window - 1))]
    return [prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths))]


def find_candidate_spans(block_sums: list[int]) -> Iterator[slice]:
    """Yield a slice for each run of consecutive nonzero block sums."""
    start = 0
    for has_text, run in groupby(block_sums, bool):
        stop = start + len(list(run))
        if has_text:
            yield slice(start, stop)
        start = stop


def _extract_content_lines(html: str, min_chars: int) -> list[Line]:
    """Strip the markup, falling back to titled articles inside wrappers if little text remains."""
    lines = strip_markup(html)
    has_article = any(line.text and (line.article or line.in_main) for line in lines)
    if has_article or sum(map(_effective_length, lines)) >= min_chars:
        return lines
    unwrapped = strip_markup(html, unwrap=True)
    titled_articles = {
        line.article for line in unwrapped if line.is_title and line.article
    }
    fallback_lines = [
        line if line.article in titled_articles else Line() for line in unwrapped
    ]
    return (
        fallback_lines
        if sum(map(_effective_length, fallback_lines)) >= min_chars
        else lines
    )


def _isolate_article(lines: list[Line], min_chars: int) -> list[Line]:
    """If the page has an ``<article>``, drop blank lines inside it and blank out all other lines.

    Articles less than half as long as the longest are treated as teasers. All of them count as
    teasers if none reaches ``min_chars`` while the remaining text far exceeds it. If the page has
    ``<main>`` content, non-article lines outside it are also blanked out.
    """
    if any(line.in_main and _effective_length(line) for line in lines):
        lines = [line if line.in_main or line.article else Line() for line in lines]
    article_sizes = Counter()
    for line in lines:
        article_sizes[line.article] += _effective_length(line)
    non_article_size = article_sizes.pop(0, 0)
    max_size = max(article_sizes.values(), default=0)
    if not max_size or max_size < min_chars < non_article_size / 4:
        return lines
    main_articles = {
        article for article, size in article_sizes.items() if 2 * size >= max_size
    }
    masked_lines = (line if line.article in main_articles else Line() for line in lines)
    return [line for line in masked_lines if line.text or not line.article]


def _effective_length(line: Line) -> int:
    """Return a line's length, or 0 if it is outside an article and has high link density."""
    return (
        0 if not line.article and line.linked > 0.7 * len(line.text) else len(line.text)
    )
