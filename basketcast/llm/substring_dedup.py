"""Cross-document substring deduplication using relative Lempel-Ziv (RLZ) parsing.

Each document block is greedily factorized into the longest word sequences found in its reference
blocks (Kuruppu, Puglisi and Zobel, 2010). The window index selects those references from all blocks
of all earlier documents. A factor at least one window long is a duplicate span. A duplicate window
can also straddle two factors, so every factor boundary is checked as well. Hashes are only used to
find candidates; the parse compares the actual words.
"""

from collections.abc import Iterator
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from basketcast.llm.batches import Batches, Columns, map_batches, split_text_batches
from basketcast.llm.corpus import DOC_KEY, select_keyed_docs
from basketcast.llm.joins import MAX_FILTER_KEYS, prefilter
from basketcast.llm.scratch import scratch_tables
from basketcast.llm.window_index import BLOCK_WINDOWS, REFERENCE, reference_routes
from basketcast.llm.words import TokenizedTexts, split_words
from basketcast.operators.skew import salted_join
from basketcast.sources.workspace import materialize

Span = tuple[int, int]

TEXT_KEY = ("doc_id", "variant")

# The parse encodes each distinct word of a block as one character. All other words map to this one.
UNKNOWN_SYMBOL = "\0"


def deduplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the
    original input. Returns one row per input row with ``doc_id``, ``n_words``, ``spans`` (the
    removed word ranges, end-exclusive) and the remaining ``text``, with its whitespace preserved.

    Duplicates within a document or across rows with the same id are kept. Rows with a null id have
    no ordering relative to other rows, so they are left unchanged. Null texts remain null.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def deduplicate_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words, texts = (
                split_words(batch["text"]),
                batch["text"].cast(pa.binary()).to_pylist(),
            )
            spans = [[] for _ in texts]
            for row, references in enumerate(batch["references"]):
                if references.is_valid:
                    spans[row] = _find_document_spans(
                        words, row, references.values, window
                    )
                if spans[row]:
                    texts[row] = _remove_spans(words, row, spans[row])
            yield batch["doc_id"], words.counts(), spans, pa.array(texts, pa.binary())

    schema = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, text string"
    return map_batches(with_references(docs, window), deduplicate_batches, schema)


def with_references(docs: DataFrame, window: int) -> DataFrame:
    """Return each row's id and text with the ``references`` for its blocks (null if none)."""
    keyed_docs = _with_variants(select_keyed_docs(docs))
    docs_with_id = keyed_docs.filter(col("doc_id").isNotNull())
    with scratch_tables(docs.sparkSession) as write_scratch:
        # Sort so that a retried task produces the same chunks regardless of input row order.
        routes = write_scratch(
            reference_routes(docs_with_id.sortWithinPartitions(*DOC_KEY), window)
        )
        blocks = _fetch_reference_blocks(docs_with_id, routes, window)
        references = salted_join(routes, blocks, list(REFERENCE), "inner")
        references_agg = collect_list(struct("block", "reference")).alias("references")
        references = materialize(references.groupBy(*TEXT_KEY).agg(references_agg))
    return salted_join(keyed_docs.drop("text_hash"), references, TEXT_KEY)


def factorize(text: str, reference: str) -> list[int]:
    """Return the greedy factor boundaries, from 0 to the end. Unknown symbols are single factors."""
    boundaries = [0]
    while (start := boundaries[-1]) < len(text):
        end, match_pos = start + 1, 0
        while (
            end < len(text)
            and (match_pos := reference.find(text[start : end + 1], match_pos)) >= 0
        ):
            end, step = end + 1, 1
            # Extend this match as far as possible, then search for a longer one further on.
            while step:
                chunk = text[end : end + step]
                if chunk and reference.startswith(chunk, match_pos + end - start):
                    end, step = end + len(chunk), 2 * step
                else:
                    step //= 2
        boundaries.append(end)
    return boundaries


def find_duplicate_spans(text: str, reference: str, window: int) -> Iterator[Span]:
    """Yield spans that together cover exactly the windows of ``text`` found in ``reference``.

    A matching window overlaps at most two factors; otherwise the greedy parse would have made the
    second one longer.
    """
    boundaries = factorize(text, reference)
    for start, end in pairwise(boundaries):
        if end - start >= window and text[start] in reference:
            yield start, end
    for start, boundary, end in zip(boundaries, boundaries[1:], boundaries[2:]):
        if end - start > window > min(boundary - start, end - boundary):
            for pos in range(
                max(start, boundary - window) + 1, min(boundary, end - window + 1)
            ):
                if text[pos : pos + window] in reference:
                    yield pos, pos + window


def _with_variants(docs: DataFrame) -> DataFrame:
    """Add a ``variant`` column so that texts with the same id do not all share their references.

    The variant is 0, which compresses well in a shuffle, unless the id hashes to the same bucket as
    a duplicate id.
    """
    bucket = pmod(xxhash64("doc_id"), lit(MAX_FILTER_KEYS))
    duplicate_ids = docs.groupBy("doc_id").count().filter(col("count") > 1)
    duplicate_buckets = materialize(
        duplicate_ids.select(bucket.alias("slot")).distinct()
    )
    variant = when(col("slot").isNull(), 0).otherwise(F.hash("text"))
    joined = docs.join(broadcast(duplicate_buckets), bucket == col("slot"), "left")
    return joined.select(*docs.columns, variant.alias("variant"))


def _fetch_reference_blocks(
    docs: DataFrame, routes: DataFrame, window: int
) -> DataFrame:
    """Return the bytes of each block referenced by ``routes`` in a ``reference`` column."""
    block_keys = routes.select(*REFERENCE).toDF(*TEXT_KEY, "block")
    source_docs = prefilter(docs.select(*TEXT_KEY, "text"), block_keys, TEXT_KEY)
    block_keys = block_keys.groupBy(*TEXT_KEY).agg(collect_set("block").alias("blocks"))

    def extract_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            rows = np.repeat(np.arange(len(batch)), batch["blocks"].value_lengths())
            blocks = batch["blocks"].flatten()
            texts = [
                _block_bytes(words, *location, window)
                for location in zip(rows.tolist(), blocks.to_pylist())
            ]
            yield batch["doc_id"].take(rows), batch["variant"].take(rows), blocks, texts

    schema = "ref_id long, ref_variant int, ref_block int, reference binary"
    return map_batches(
        salted_join(source_docs, block_keys, TEXT_KEY, "inner"), extract_blocks, schema
    ).distinct()


def _block_bytes(words: TokenizedTexts, row: int, block: int, window: int) -> bytes:
    first = words.bounds[row] + block * BLOCK_WINDOWS
    last = min(first + BLOCK_WINDOWS + window - 1, words.bounds[row + 1]) - 1
    return (
        words.data[words.starts[first] : words.ends[last]].tobytes()
        if first <= last
        else b""
    )


def _find_document_spans(
    words: TokenizedTexts, row: int, references: pa.StructArray, window: int
) -> list[Span]:
    """Find the duplicate spans in each block that has references, and merge them."""
    references_by_block = {}
    for block, reference in zip(*(field.to_pylist() for field in references.flatten())):
        references_by_block.setdefault(block, []).append(reference)

    doc_spans = []
    for block, texts in references_by_block.items():
        block_words = _block_bytes(words, row, block, window).split()
        symbols = dict(zip(block_words, map(chr, count(1))))
        encoded_refs = (
            "".join(map(symbols.get, text.split(), repeat(UNKNOWN_SYMBOL)))
            for text in texts
        )
        spans = find_duplicate_spans(
            "".join(map(symbols.get, block_words)),
            UNKNOWN_SYMBOL.join(encoded_refs),
            window,
        )
        doc_spans += [
            (block * BLOCK_WINDOWS + a, block * BLOCK_WINDOWS + b) for a, b in spans
        ]

    merged = []
    for start, end in sorted(doc_spans):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _remove_spans(words: TokenizedTexts, row: int, spans: list[Span]) -> bytes:
    """Return a row's text without the words in ``spans`` and their trailing whitespace."""
    word_start, word_end = words.bounds[row : row + 2]
    text_end = words.offsets[row + 1] - 1
    starts = np.append(words.starts[word_start:word_end], text_end)
    keep_offsets = [words.offsets[row], *starts[np.ravel(spans)], text_end]
    return b"".join(
        words.data[a:b].tobytes() for a, b in zip(keep_offsets[::2], keep_offsets[1::2])
    )
