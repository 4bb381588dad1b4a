"""Compact line signatures that let the similarity join run without the line text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketcast.llm.arrays import (
    make_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from basketcast.llm.batches import (
    SLOTS,
    Batches,
    Columns,
    count_keys_by_slot,
    map_batches,
    split_text_batches,
)
from basketcast.llm.shingle_sets import prefix_length
from basketcast.llm.words import TokenizedTexts, mix_hash64, split_words

SIGNATURE_SCHEMA = """doc_id long, text_hash long, line int,
    set_id long, size int, low_bits long, high_bits long, prefix array<long>"""


def compute_line_signatures(docs: DataFrame, percent: int) -> DataFrame:
    """Return one signature row per non-blank line of the keyed ``docs``.

    ``set_id`` is a hash of the line's token set. ``prefix`` holds the hashes of its rarest tokens;
    any line that is ``percent`` similar must contain at least one of them. ``low_bits`` and
    ``high_bits`` form a bitmap in which each token flips one bit, so the Hamming distance between
    two bitmaps is a lower bound on the number of differing tokens (Sandes, Teodoro and Melo, 2020).
    """
    frequency_levels = docs.sparkSession.sparkContext.broadcast(
        _token_frequency_levels(docs)
    )

    def compute_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            doc_idx, *columns = _build_signature_columns(
                _tokenize(batch["text"]), frequency_levels.value, percent
            )
            yield batch["doc_id"].take(doc_idx), batch["text_hash"].take(
                doc_idx
            ), *columns

    return map_batches(docs, compute_signatures, SIGNATURE_SCHEMA)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _token_frequency_levels(docs: DataFrame) -> np.ndarray:
    """Return the log-scaled corpus frequency of each token hash slot, quantized to one byte.

    Hash collisions overestimate token frequency, but the join is exact under any consistent order.
    """

    def hash_tokens(batches: Batches) -> Iterator[np.ndarray]:
        return (
            _tokenize(batch["text"]).hashes() for batch in split_text_batches(batches)
        )

    return (
        4 * np.log2(1 + count_keys_by_slot(docs.select("text"), hash_tokens))
    ).astype(np.uint8)


def _build_signature_columns(
    words: TokenizedTexts, frequency_levels: np.ndarray, percent: int
) -> Columns:
    newline_offsets = np.flatnonzero(words.data == ord("\n"))
    word_line_idx = parent_indices(
        np.diff(np.searchsorted(words.starts, newline_offsets), prepend=0)
    )

    encoded = pa.array(words.hashes()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    frequency_order = np.lexsort(
        (vocabulary, frequency_levels[vocabulary & (SLOTS - 1)])
    )
    rank = np.empty_like(frequency_order)
    rank[frequency_order] = np.arange(len(rank))
    line_token_keys = sorted_distinct(
        word_line_idx << 32 | rank.take(encoded.indices.to_numpy())
    )
    tokens = vocabulary[frequency_order].take(line_token_keys & 0xFFFFFFFF)
    set_offsets = run_offsets(line_token_keys >> 32)
    set_starts = set_offsets[:-1]
    sizes = np.diff(set_offsets)

    token_bits = np.uint64(1) << (tokens >> 58)
    high_bits = np.bitwise_xor.reduceat(token_bits * ((tokens >> 57) & 1), set_starts)
    low_bits = np.bitwise_xor.reduceat(token_bits, set_starts) ^ high_bits
    set_ids = mix_hash64(np.add.reduceat(tokens, set_starts))
    prefix_lengths = prefix_length(sizes, percent)
    prefixes = make_list_array(
        prefix_lengths, tokens[concat_ranges(set_starts, prefix_lengths)].view(np.int64)
    )

    line_idx = line_token_keys[set_starts] >> 32
    doc_line_offsets = np.searchsorted(newline_offsets, words.offsets)
    doc_idx = np.searchsorted(doc_line_offsets, line_idx, "right") - 1
    set_ids, low_bits, high_bits = (
        values.view(np.int64) for values in (set_ids, low_bits, high_bits)
    )
    return (
        doc_idx,
        line_idx - doc_line_offsets[doc_idx],
        set_ids,
        sizes,
        low_bits,
        high_bits,
        prefixes,
    )
