"""Benchmark contamination detection in training documents using winnowing.

Winnowing keeps only the minimum of each window of consecutive n-gram hashes as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Two texts that share a span as long as the window select
the same fingerprint inside it. Joining on fingerprints and extending each match word by word
therefore finds every such span. The extension compares the actual words, so there are no false
positives.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    zip_with,
)

from basketcast.llm.arrays import make_list_array, concat_ranges, make_struct_array
from basketcast.llm.batches import Columns, collect_arrays, with_computed_columns
from basketcast.llm.corpus import DOC_KEY, bind_once, join_results, select_keyed_docs
from basketcast.llm.words import ALPHANUMERIC, TokenizedTexts, ngram_hashes, split_words
from basketcast.operators.skew import balanced_join
from basketcast.sources.workspace import materialize

# A Bloom filter drops non-matching document fingerprints before the join. It is capped at 32 MB;
# a larger benchmark raises its false positive rate, which costs time but does not change results.
FILTER_BITS_PER_KEY = 512
MAX_FILTER_BITS = 2**28

# ``before`` holds the words preceding a fingerprint, nearest first; ``onward`` holds the words
# starting at its position.
FINGERPRINTS = """n_words long, fingerprints array<struct<
    fingerprint: long, span: int, position: long, before: array<string>, onward: array<string>>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 7
) -> DataFrame:
    """Find where each document shares ``span`` consecutive words with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``span`` words must match in full. ``gram``, the number of words in a fingerprint,
    only affects performance.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (disjoint,
    end-exclusive word ranges) and the sorted ``item_ids``. Null and empty texts never match, on
    either side. Duplicate items are listed once, and an item with a null ID contributes spans but
    is not listed.
    """
    scanned_docs, matches = _scan(docs, benchmark, span, gram)
    matches_by_doc = matches.groupBy("row").agg(
        _merge_spans(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    coalesced_cols = [
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    ]
    return scanned_docs.join(matches_by_doc, "row", "left").select(
        *DOC_KEY, "n_words", *coalesced_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 7
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` finds no span."""
    _, matches = _scan(docs, benchmark, span, gram)
    contaminated_keys = materialize(matches.select(*DOC_KEY).distinct())
    return join_results(docs, contaminated_keys, "left_anti")[0]


def winnow(hashes: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, the rightmost on a tie."""
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int32)
    for offset in range(1, window_size):
        np.copyto(
            min_offsets[:-offset], offset, where=hashes[offset:] <= min_hashes[:-offset]
        )
        np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
    selected = np.zeros(len(hashes), bool)
    selected[starts + min_offsets[starts]] = True
    return np.flatnonzero(selected)


def _scan(
    docs: DataFrame, benchmark: DataFrame, span: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents with a unique ``row`` ID, and the full-length matches."""
    if span < 1 or gram < 1:
        raise ValueError("span and gram must be at least one word")

    def fingerprint_items(texts: pa.Array) -> Columns:
        words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
        span_lengths = np.minimum(words.counts(), span)[words.owners()]
        is_valid_start = words.remaining() >= span_lengths
        return _compute_fingerprints(
            words,
            {
                int(n): is_valid_start & (span_lengths == n)
                for n in np.unique(span_lengths)
            },
            gram,
        )

    items = with_computed_columns(
        benchmark.select("item_id", "text"), fingerprint_items, FINGERPRINTS
    )
    items = (
        items.select("item_id", inline_outer("fingerprints"))
        .drop("position")
        .distinct()
    )
    items = materialize(items).filter(col("span").isNotNull())
    counts_by_span = dict(items.groupBy("span").count().collect())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, sum(counts_by_span.values()))
    )

    def fingerprint_docs(texts: pa.Array) -> Columns:
        words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
        remaining = words.remaining()
        return _compute_fingerprints(
            words, {n: remaining >= n for n in counts_by_span}, gram, bloom_filter.value
        )

    scanned_docs = with_computed_columns(
        select_keyed_docs(docs), fingerprint_docs, FINGERPRINTS
    ).drop("text")
    scanned_docs = materialize(
        scanned_docs.withColumn("row", monotonically_increasing_id())
    )
    return scanned_docs, _extend_matches(
        scanned_docs.select("row", *DOC_KEY, inline("fingerprints")), items
    )


def _compute_fingerprints(
    words: TokenizedTexts,
    windows: dict[int, np.ndarray],
    gram: int,
    bloom_filter: np.ndarray | None = None,
) -> Columns:
    """Compute the ``FINGERPRINTS`` columns. ``windows`` maps span length to a mask of starts."""
    word_hashes = words.hashes()
    records = [np.empty((3, 0), np.int64)]
    for span, start_mask in windows.items():
        gram_size = min(gram, span)
        gram_hashes = ngram_hashes(word_hashes, gram_size).view(np.int64)
        selected = winnow(gram_hashes, np.flatnonzero(start_mask), span - gram_size + 1)
        if bloom_filter is not None:
            for shift in (0, 32):
                bit = (gram_hashes[selected] >> shift) & (64 * len(bloom_filter) - 1)
                selected = selected[(bloom_filter[bit >> 6] >> (bit & 63)) & 1 == 1]
        records.append([selected, gram_hashes[selected], np.full(len(selected), span)])
    records = np.hstack(records)
    word_indices, fingerprint, span = records[:, np.argsort(records[0], kind="stable")]

    text_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
    position = word_indices - words.bounds[text_indices]
    num_before = np.minimum(position, np.maximum(span - gram, 0))
    num_onward = np.minimum(words.bounds[text_indices + 1] - word_indices, span)
    entries = make_struct_array(
        fingerprint=fingerprint,
        span=span,
        position=position,
        before=make_list_array(
            num_before,
            words.take(
                np.repeat(word_indices, num_before) - concat_ranges(1, num_before)
            ),
        ),
        onward=make_list_array(
            num_onward, words.take(concat_ranges(word_indices, num_onward))
        ),
    )
    word_counts = words.counts()
    return word_counts, make_list_array(
        np.bincount(text_indices, minlength=len(word_counts)), entries
    )


def _build_bloom_filter(items: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter in 64-bit blocks, setting one bit per 32-bit half of a fingerprint."""
    num_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_KEY << count.bit_length())
    bit_indices = [
        shiftright("fingerprint", shift).bitwiseAND(num_bits - 1) for shift in (0, 32)
    ]
    bits = items.select(explode(array(*bit_indices)).alias("bit"))
    blocks = bits.groupBy(shiftright("bit", 6)).agg(
        expr("bit_or(shiftleft(1L, int(bit & 63)))")
    )
    block_indices, bitmasks = collect_arrays(blocks)
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[block_indices] = bitmasks
    return bloom_filter


def _extend_matches(fingerprints: DataFrame, items: DataFrame) -> DataFrame:
    """Join on fingerprints, extend matches both ways, and keep those of at least ``span`` words."""
    items = items.withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    candidates = balanced_join(fingerprints, items, ["fingerprint", "span"], "inner")
    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + _common_prefix_length("onward", "item_onward")
    return candidates.filter(end - start >= col("span")).withColumns(
        {"start": start, "end": end}
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever an end is less than the next
    start.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        last_index = size(ends) - 1
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (end < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    sorted_bounds = array(sort_array(spans["start"]), sort_array(spans["end"]))
    return bind_once(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))
