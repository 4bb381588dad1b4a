"""Quality filtering with two fixed rules and a decision list learned from labels.

Statistics and rules are row-level built-in Spark expressions, so filtering needs no Python on the
executors and no shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from basketcast.llm.corpus import WORD_PATTERN, bind_once, text_column, extract_words
from basketcast.llm.decision_list import Rule, first_matching_rule, learn_rules
from basketcast.llm.labels import sample_labelled_docs

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Ratio features as (numerator, denominator) columns. Rules may test these and the word count.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "sign_share": ("n_signs", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}
FEATURES = (*RATIOS, "n_words")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each full text, and the ``RATIOS`` derived from them.

    Words are split on ASCII whitespace, and lines without a word are ignored. ``n_dup_lines``
    counts duplicates of an earlier line, and ``n_repeat_words`` counts words covered by a trigram
    that occurs more than once in the text. All statistics are 0 for a null or empty text.
    """
    text = coalesce(text_column(), lit(""))

    def count_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def pair_with_size(
        metric: Callable[[Column], Column],
    ) -> Callable[[Column], Column]:
        return lambda items: array(size(items), metric(items))

    word_stats = bind_once(extract_words(text), pair_with_size(_count_repeated_words))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    lines = bind_once(
        lines, pair_with_size(lambda items: size(items) - size(array_distinct(items)))
    )
    counts = {
        "n_words": word_stats[0],
        "word_chars": length(text) - count_chars(r"[\x20\x09-\x0D]"),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_letters": count_chars(r"\p{L}+"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_signs": count_chars(r"\p{Punct}"),
        "n_lines": lines[0],
        "n_dup_lines": lines[1],
        "n_repeat_words": word_stats[1],
    }
    counts_df = docs.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    ratios = {
        name: col(num) / greatest(denom, lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return counts_df.withColumns(ratios)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that identify low-quality documents, where ``labels.quality`` is 0.

    The rules are fitted on the statistics of at most ``max_examples`` labelled documents. Returns
    no rules unless both classes are present.
    """
    examples = sample_labelled_docs(
        docs.select("doc_id", "text"), labels, "quality", max_examples
    )
    rows = with_text_statistics(examples).select("label", *FEATURES).distinct()
    rows = rows.orderBy(xxhash64(*rows.columns)).limit(max_examples).collect()
    label, *feature_values = np.array(rows, float).reshape(-1, len(FEATURES) + 1).T
    return learn_rules(dict(zip(FEATURES, feature_values)), label == 0)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics and the ``base_failed``, ``rule`` and ``kept`` columns.

    ``base_failed`` is true if the text has fewer than 50 words (including null or empty text) or
    if more than half of its words are repeated. ``rule`` is the first learned rule that rejects
    the text, if any. ``kept`` is true if neither applies.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    rule = first_matching_rule(rules)
    result_columns = {
        "base_failed": base_failed,
        "rule": rule,
        "kept": ~base_failed & rule.isNull(),
    }
    return with_text_statistics(docs).withColumns(result_columns)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, in O(n log n).

    N-grams are first sorted as longs that pack their hash and start index. Only those with a
    duplicate hash are then sorted and compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(start)).cast("long"), 32).bitwiseOR(start)

    def to_ngram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        return array(acc[0] + end - greatest(start, acc[1]), end)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    candidates = _filter_duplicate_entries(
        transform(starts, pack_hash_and_start), lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, to_ngram_struct), lambda entry: entry.words
    )
    n_covered = aggregate(
        sort_array(duplicates["start"]), array(lit(0), lit(0)), accumulate_coverage
    )[0]
    return when(size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key = key(get(sorted_entries, i - 1))
            next_key = key(get(sorted_entries, i + 1))
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return bind_once(sort_array(entries), keep_adjacent_duplicates)
