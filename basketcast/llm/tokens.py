"""Document tokenization and chunking with a pretrained tokenizer."""

import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from basketcast.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    parent_indices,
    pack_binary,
    concat_ranges,
)
from basketcast.llm.batches import (
    Batches,
    Columns,
    map_batches,
    broadcast_per_worker,
    slice_by_bytes,
    split_text_batches,
)
from basketcast.llm.corpus import select_keyed_docs

BATCH_BYTES = 4 * 2**20
CACHE_BYTES = 24 * 2**20
ENCODE_BYTES = 2**19

SIGNS = string.punctuation.replace("_", "")
PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{re.escape(SIGNS)}]*$"
BARE_WORD = "^[a-zß-öø-ÿ]+$"
LETTERS = "".join(chr(code) for code in range(256) if re.match(BARE_WORD, chr(code)))
PROBE = "  It's ONE  word,\tor 2\n\nUncommonest words ? Émile, of the Straße.\r\n"


class Encoder:
    """Encodes batches of texts as token ids, without adding special tokens.

    Some tokenizers ignore case and whitespace and split punctuation from words. For these, each
    distinct word is encoded once and cached, which is several times faster. Support for this fast
    path is detected using probe strings and the special tokens; otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spellings = {ord(letter): self._spelling(letter) for letter in LETTERS}
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [PROBE, LETTERS, *(f"word{sign}{sign}" for sign in SIGNS), *added_tokens]
        )
        self.by_word = self._by_word(probes) == self._whole(probes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce an empty list."""
        texts = texts.cast(pa.string()).fill_null("")
        return self._by_word(texts) if self.by_word else self._whole(texts)

    def _spelling(self, letter: str) -> str:
        """Return a letter after normalization and pre-tokenization, e.g. one character per byte."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self.tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, self.ids.type)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_distinct_word(
            texts,
            lambda words: _encode_by_distinct_word(
                _normalize_words(words), self._look_up
            ),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        # Build the hash table from the batch's words, which are far fewer than the cached words.
        batch_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        hits = np.flatnonzero(batch_idx >= 0)
        cache_idx[batch_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        is_bare = np.asarray(pc.match_substring_regex(words.take(misses), BARE_WORD))
        word_arrays, id_arrays = [self.words], [self.ids]
        for indices, encode in (
            (misses[is_bare], self._bare),
            (misses[~is_bare], self._mixed),
        ):
            cache_idx[indices] = sum(map(len, word_arrays)) + np.arange(len(indices))
            word_arrays.append(new_words := words.take(indices))
            id_arrays += [
                encode(new_words[part].to_pylist())
                for part in slice_by_bytes(new_words, ENCODE_BYTES)
            ]
        ids = pa.concat_arrays(id_arrays)
        if ids.nbytes + sum(part.nbytes for part in word_arrays) <= CACHE_BYTES:
            self.words, self.ids = pa.concat_arrays(word_arrays), ids
        return ids.take(cache_idx)

    def _bare(self, words: list[str]) -> pa.ListArray:
        """Encode lowercase Latin words directly with the model, since they need no splitting."""
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            ids += [token.id for token in tokenize(word.translate(self.spellings))]
            offsets.append(len(ids))
        return make_list_array(np.diff(offsets), np.array(ids, np.uint32))

    def _mixed(self, words: list[str]) -> pa.ListArray:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return make_list_array(lengths, np.array(encoded.ids, np.uint32))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the result into pieces of ``max_tokens``.

    The last piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian uint32). A null or empty text
    produces only ``eos_id``.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = broadcast_per_worker(docs.sparkSession, Encoder, tokenizer_json)

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            encoded = encoder.value.encode(batch["text"])
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            row = parent_indices(piece_counts)
            piece = concat_ranges(0, piece_counts)
            start = piece * max_tokens
            length = np.minimum(doc_lengths[row] - start, max_tokens)
            yield batch["doc_id"].take(row), piece, start, length, pack_binary(
                ids, lengths_to_offsets(length)
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_keyed_docs(docs).select("doc_id", "text"), tokenize_batches, schema
    )


def _encode_by_distinct_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Apply ``encode`` to the distinct words and reassemble the token ids of each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ``PLAIN_WORD`` matches and split off their trailing punctuation; keep the rest."""
    lowercased = pc.utf8_lower(words)
    parts = pc.ascii_rtrim(lowercased, SIGNS), pc.utf8_ltrim(lowercased, LETTERS)
    normalized = pc.ascii_rtrim(pc.binary_join_element_wise(*parts, " "), " ")
    return pc.if_else(pc.match_substring_regex(words, PLAIN_WORD), normalized, words)
