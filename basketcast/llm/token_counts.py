"""Counting the tokens of a byte-level BPE tokenizer by rank-synchronous array merging.

The distinct pre-tokens of a batch are held as one ragged array of symbols. In every round each of
them merges its own lowest-ranking pair, wherever that occurs in it, and all do so at once. One that
has no pair left to merge retires with the number of its surviving symbols.
"""

import base64
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from basketcast.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_offsets,
    unpack_binary,
)
from basketcast.llm.batches import Columns, broadcast_with_code, with_computed_columns
from basketcast.llm.corpus import text_column
from basketcast.llm.pretokens import PreTokenizer

SLICE_BYTES = 2 * 2**20
NO_MERGE = np.iinfo(np.int32).max

# Bytes that a vocabulary file stores unescaped. The others map to U+0100 onwards, in order.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

Merge = tuple[bytes, bytes]


@dataclass(frozen=True)
class MergeTable:
    """BPE merge lookup table. Symbols 0 to 255 are bytes; merge ``rank`` produces ``256 + rank``.

    ``pairs`` is a sorted array with each merge's two symbols packed into one integer, and ``ranks``
    holds the corresponding ranks. ``bridged`` indicates, for each pair of bytes, whether any merge
    crosses the boundary between them.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    bridged: np.ndarray
    special_tokens: tuple[str, ...]

    @classmethod
    def from_file(cls, tokenizer_file: str) -> "MergeTable":
        """Load a ``tokenizers`` file, or a rank file if the name ends in ``.tiktoken``.

        A rank file has no special tokens and is assumed to split text like ``PreTokenizer``.
        Raises ``ValueError`` for anything other than plain byte-level BPE.
        """
        path = Path(tokenizer_file)
        if path.suffix == ".tiktoken":
            lines = map(bytes.split, path.read_bytes().splitlines())
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, lines)
            }
            return cls.from_merges(_infer_merges_from_ranks(ranks))
        config = json.loads(path.read_text(encoding="utf-8"))
        _require_plain_byte_bpe(config)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        return cls.from_merges(_parse_merges(config["model"]["merges"]), special_tokens)

    @classmethod
    def from_merges(
        cls, merges: Iterable[Merge], special_tokens: Iterable[str] = ()
    ) -> "MergeTable":
        """Build a table from pairs of byte strings in ascending rank order."""
        symbols = {bytes([byte]): byte for byte in range(256)}
        pairs, bridged = [], np.zeros((256, 256), bool)
        for left, right in merges:
            # Without this constraint, merging one occurrence of a pair could pre-empt the next.
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            pairs.append(symbols[left] << 32 | symbols[right])
            bridged[left[-1], right[0]] = True
            symbols[left + right] = len(symbols)

        # A sentinel larger than any real pair avoids a bounds check on lookup.
        pairs = np.array([*pairs, np.iinfo(np.int64).max])
        order = np.argsort(pairs).astype(np.int32)
        return cls(
            pairs[order],
            order,
            bridged,
            tuple(sorted(special_tokens, key=len, reverse=True)),
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or ``NO_MERGE`` if it has none."""
        encoded_pairs = pa.array(
            left.astype(np.int64) << 32 | right
        ).dictionary_encode()
        distinct_pairs = encoded_pairs.dictionary.to_numpy()
        indices = self.pairs.searchsorted(distinct_pairs)
        ranks = np.where(
            self.pairs[indices] == distinct_pairs, self.ranks[indices], NO_MERGE
        )
        return ranks.take(encoded_pairs.indices.to_numpy())


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the length of each fully tokenized text.

    No tokens are added, and no padding or truncation is applied. A special token that appears in a
    text counts as one token. Null and empty texts count as 0. Overlapping identical pairs merge
    leftmost first. Invalid UTF-8 bytes are tokenized as U+FFFD. Each row is counted independently,
    including duplicates, and no shuffle is required.
    """
    table = MergeTable.from_file(tokenizer_file)
    tokenizer_bc = broadcast_with_code(docs.sparkSession, (table, PreTokenizer()))

    def count_batch(texts: pa.Array) -> Columns:
        return [tokens_per_text(texts, *tokenizer_bc.value)]

    text = coalesce(text_column(), lit(""))
    docs_with_size = docs.withColumn("n_bytes", octet_length(text).cast("long"))
    return with_computed_columns(
        docs_with_size, count_batch, "n_tokens long", SLICE_BYTES, make_valid_utf8(text)
    )


def tokens_per_text(
    texts: pa.Array, table: MergeTable, pre_tokenizer: PreTokenizer
) -> np.ndarray:
    """Return the token count of each text. Texts must be non-null."""
    segments, text_offsets = _split_on_special_tokens(texts, table.special_tokens)
    data, segment_offsets, is_boundary = pre_tokenizer.split(segments)
    boundaries = np.flatnonzero(is_boundary)
    pretokens = pack_binary(data, boundaries).dictionary_encode()
    counts = _tokens_per_pretoken(pretokens.dictionary, table).take(
        pretokens.indices.to_numpy()
    )
    return (
        _segment_sums(counts, boundaries.searchsorted(segment_offsets[text_offsets]))
        + np.diff(text_offsets)
        - 1
    )


def count_symbols_after_merges(
    data: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Return each byte sequence's symbol count after all merges. Sequences must be non-empty."""
    counts = lengths.copy()
    active = np.arange(len(lengths))
    symbols = data.astype(np.int32)
    offsets = lengths_to_offsets(lengths)
    ranks = table.rank_of(symbols, np.roll(symbols, -1))
    while len(active):
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        can_merge = min_ranks != NO_MERGE
        merge_idx = _select_non_overlapping(
            np.flatnonzero(ranks == np.where(can_merge, min_ranks, -1).repeat(lengths))
        )

        symbols[merge_idx], ranks[merge_idx] = 256 + ranks[merge_idx], -1
        keep_mask = can_merge.repeat(lengths)
        keep_mask[merge_idx + 1] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        active = active[can_merge]
        counts[active] = lengths = (lengths - np.diff(merge_idx.searchsorted(offsets)))[
            can_merge
        ]
        offsets = lengths_to_offsets(lengths)

        # Only the pairs on either side of a new symbol have changed.
        new_idx = np.flatnonzero(ranks < 0)
        changed_idx = np.concatenate([new_idx - 1, new_idx])
        ranks[changed_idx] = table.rank_of(
            symbols[changed_idx], symbols.take(changed_idx + 1, mode="clip")
        )
    return counts


def _tokens_per_pretoken(pretokens: pa.Array, table: MergeTable) -> np.ndarray:
    """Return the token count of each pre-token.

    Splitting at boundaries that no merge can cross saves most iterations on very long pre-tokens.
    """
    data, offsets = unpack_binary(pretokens, np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~table.bridged[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _segment_sums(
        count_symbols_after_merges(data, np.diff(boundaries), table),
        boundaries.searchsorted(offsets),
    )


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Select alternate pairs from each overlapping run (e.g. ``aaaa``), starting with the first."""
    offsets = run_offsets(positions - np.arange(len(positions)))
    return positions[concat_ranges(0, np.diff(offsets)) & 1 == 0]


def _split_on_special_tokens(
    texts: pa.Array, special_tokens: tuple[str, ...]
) -> tuple[pa.Array, np.ndarray]:
    """Return the segments between special tokens and the offsets that group them by text."""
    if not special_tokens:
        return texts, np.arange(len(texts) + 1)
    segments = pc.split_pattern_regex(texts, "|".join(map(re.escape, special_tokens)))
    return segments.values, segments.offsets.to_numpy()


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _parse_merges(merges: list[str | list[str]]) -> Iterator[Merge]:
    escaped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
    byte_decoder = dict(enumerate(escaped_bytes, 256))
    for merge in merges:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        yield left.translate(byte_decoder).encode("latin-1"), right.translate(
            byte_decoder
        ).encode("latin-1")


def _infer_merges_from_ranks(ranks: dict[bytes, int]) -> Iterator[Merge]:
    """Recover each token's merge by applying lower-ranked merges until two parts remain.

    Those two parts are the only pair that can produce the token.
    """
    for token in sorted((token for token in ranks if len(token) > 1), key=ranks.get):
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, NO_MERGE)
                for left, right in zip(parts, parts[1:])
            ]
            if min(pair_ranks) >= ranks[token]:
                raise ValueError(f"{token!r} is not made of two tokens of lower rank")
            idx = pair_ranks.index(min(pair_ranks))
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        yield parts[0], parts[1]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": config["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{name: model.get(name) for name in model_options},
        **{
            name: any(token[name] for token in config["added_tokens"])
            for name in token_options
        },
    }
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"only plain byte-level BPE can be counted, not {', '.join(violations)}"
        )
