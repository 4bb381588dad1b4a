"""Extract the main text of web pages by diffing each page against its neighbours on the same site.

Pages that are adjacent in URL path order usually share a template. Aligning their lines by longest
common subsequence (LCS) identifies the template regardless of its markup, and the shared lines are
removed.

All visible lines are aligned. Markup provides a secondary signal where alignment alone would be
wrong: two articles may share a paragraph, and a neighbour may lack some boilerplate, such as reader
comments.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from basketcast.llm.batches import Batches, Columns, map_batches, with_computed_columns
from basketcast.llm.html_lines import FURNITURE, PROSE_OF_ARTICLE, extract_visible_lines
from basketcast.llm.scratch import scratch_tables
from basketcast.operators.running import with_previous_values
from basketcast.operators.skew import salted_join
from basketcast.sources.workspace import materialize

HOST_AND_PATH_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row, with lines joined by blank lines.

    Each page is compared with the previous and next page on its host, or only with the one that
    shares more leading path directories. Lines shared with every compared neighbour are removed,
    unless they are article prose, and counted in ``n_shared``. Remaining lines that the markup
    identifies as boilerplate are then removed and counted in ``n_marked``.

    Duplicate pages count as one, and a neighbour that contains all of a page's content is ignored.
    Pages without a neighbour or a usable URL are filtered by markup alone. Null or empty ``html``
    produces empty text. Pages are read twice, the first time only for their line hashes, so the text
    is never materialized and is shuffled only once.
    """
    parsed = _parse_pages(pages)
    with scratch_tables(pages.sparkSession) as store:
        first_page = F.min(struct("path", "url", "host", "keys")).alias("first")
        layouts = parsed.groupBy("layout").agg(first_page, count("*").alias("copies"))
        layouts = store(layouts.select("layout", "copies", "first.*"))
        shared_by_layout = layouts.select("layout", "copies").join(
            _find_shared_lines(layouts), "layout", "left"
        )
        shared_by_layout = materialize(shared_by_layout)

    def filter_by_label(
        indices: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return F.filter(indices, lambda i: predicate(col("evidence")[i]))

    joined = salted_join(
        parsed,
        shared_by_layout,
        ["layout"],
        census=shared_by_layout,
        weight=col("copies"),
    )
    template_indices = filter_by_label(
        coalesce("shared", array()), lambda label: label != PROSE_OF_ARTICLE
    )
    remaining_indices = array_except(
        transform("evidence", lambda _, i: i), template_indices
    )
    content_indices = filter_by_label(
        remaining_indices, lambda label: label != FURNITURE
    )
    return joined.select(
        "page_id",
        "url",
        array_join(transform(content_indices, lambda i: col("texts")[i]), "\n\n").alias(
            "text"
        ),
        size(template_indices).alias("n_shared"),
        (size(remaining_indices) - size(content_indices)).alias("n_marked"),
    )


def longest_common_subsequence(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the (left, right) index pairs of a longest common subsequence (Hirschberg, 1975)."""
    common_keys = set(left) & set(right)
    left_indices, right_indices = (
        [idx for idx, key in enumerate(keys) if key in common_keys]
        for keys in (left, right)
    )
    pairs = _hirschberg_align(
        [left[idx] for idx in left_indices], [right[idx] for idx in right_indices], 0, 0
    )
    return [(left_indices[i], right_indices[j]) for i, j in sorted(pairs)]


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Extract each page's lines, host and path, plus a ``layout`` hash that identifies duplicates."""

    def parse_html(documents: pa.Array) -> Columns:
        page_lines = [extract_visible_lines(html) for html in documents.to_pylist()]
        return [
            [[line[field] for line in page] for page in page_lines]
            for field in range(3)
        ]

    url = col("url").cast("string")
    html = col("html").cast("string")
    schema = "texts array<string>, keys array<long>, evidence array<tinyint>"
    return (
        with_computed_columns(
            pages.select("page_id", url.alias("url"), "html"),
            parse_html,
            schema,
            source=html,
        )
        .drop("html")
        .withColumn("host", lower(regexp_extract("url", HOST_AND_PATH_PATTERN, 1)))
        .withColumn("path", regexp_extract("url", HOST_AND_PATH_PATTERN, 2))
        .withColumn("layout", xxhash64("host", "keys"))
    )


def _find_shared_lines(layouts: DataFrame) -> DataFrame:
    """For each ``layout`` with a neighbour, return the line indices ``shared`` with the nearest ones.

    Hosts are sorted in evenly sized ranges, so even the largest host is spread across many tasks.
    """
    valid_layouts = layouts.filter((col("host") != "") & (size("keys") > 0))
    page = struct("layout", "path", "keys")
    pairs = with_previous_values(
        valid_layouts, ["host"], ["path", "url", "layout"], before=page
    )
    pairs = pairs.filter(col("before").isNotNull()).select(page.alias("page"), "before")

    def compare_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            page_pairs = zip(batch["page"].to_pylist(), batch["before"].to_pylist())
            if rows := [row for pair in page_pairs for row in _compare_pages(*pair)]:
                yield list(zip(*rows))

    comparisons = map_batches(
        pairs, compare_batches, "layout long, nearness int, shared array<int>"
    )
    neighbours = sort_array(collect_list(struct("nearness", "shared")), asc=False)
    nearer = neighbours[0]
    farther = get(neighbours, 1)
    shared_with_both = array_intersect(nearer["shared"], farther["shared"])
    is_tie = nearer["nearness"] == farther["nearness"]
    shared = when(is_tie, shared_with_both).otherwise(nearer["shared"])
    return comparisons.groupBy("layout").agg(shared.alias("shared"))


def _compare_pages(left: dict, right: dict) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (layout, common path depth, shared line indices) for each page with unshared content."""
    directory_pairs = zip(left["path"].split("/")[:-1], right["path"].split("/")[:-1])
    common_depth = [*(a == b for a, b in directory_pairs), False].index(False)
    pairs = longest_common_subsequence(left["keys"], right["keys"])
    for side, page in enumerate((left, right)):
        shared_indices = {pair[side] for pair in pairs}
        if any(
            key >= 0 and i not in shared_indices for i, key in enumerate(page["keys"])
        ):
            yield page["layout"], common_depth, sorted(shared_indices)


def _hirschberg_align(
    left: list[int], right: list[int], i: int, j: int
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of an LCS, offset by ``i`` and ``j``, using linear memory."""
    if left == right:
        yield from ((i + k, j + k) for k in range(len(left)))
    elif len(left) == 1 and left[0] in right:
        yield i, j + right.index(left[0])
    elif len(left) > 1 and right:
        mid = len(left) // 2
        split_scores = (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[: mid - 1 : -1], right[::-1])[::-1]
        )
        split = int(split_scores.argmax())
        yield from _hirschberg_align(left[:mid], right[:split], i, j)
        yield from _hirschberg_align(left[mid:], right[split:], i + mid, j + split)


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_keys = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for key in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_keys == key))
        )
    return row
