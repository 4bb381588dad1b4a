"""Vectorised tokenisation and 64-bit hashing of text batches, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basketcast.llm.arrays import parent_indices, unpack_binary

# Lookup tables marking which byte values can be part of a word.
NON_BLANK = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenised texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    Each text in ``data`` starts at its entry in ``offsets`` and is terminated by a line feed.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def take(self, positions: np.ndarray) -> pa.Array:
        """Return the words at ``positions`` as strings."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return gaps_and_words.take(2 * positions + 1)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def read_uint64(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            mask = LOW_BYTE_MASKS.take(lengths[indices] - offset, mode="clip")
            return uint64_view[self.starts[indices] + offset] & mask

        hashes = mix_hash64(
            read_uint64(slice(None), 0) + lengths.view(np.uint64) * GOLDEN
        )
        long_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            hashes[long_indices] = mix_hash64(
                hashes[long_indices] ^ read_uint64(long_indices, offset)
            )
            long_indices = long_indices[lengths[long_indices] > offset + 8]
        for index, start in zip(long_indices, self.starts[long_indices]):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[index]]
            )
        return hashes


def split_words(texts: pa.Array, alphabet: bytes = NON_BLANK) -> TokenizedTexts:
    """Tokenise each text into maximal runs of the bytes allowed by ``alphabet``."""
    data, offsets = concat_with_terminator(texts, b"\n")
    is_word_byte = np.frombuffer(data.tobytes().translate(alphabet), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def concat_with_terminator(
    texts: pa.Array, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by ``terminator``, and their offsets."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    return unpack_binary(pc.binary_join_element_wise(raw, terminator, b""), np.uint8)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= FIRST_MIXER
    values ^= values >> 27
    values *= SECOND_MIXER
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, ignoring text boundaries."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    ngrams, width = padded, 1
    for bit in f"{size:b}"[1:]:
        ngrams = ngrams[:-width] * pow(GOLDEN, width, 2**64) + ngrams[width:]
        width *= 2
        if bit == "1":
            ngrams = ngrams[:-1] * GOLDEN + padded[width:]
            width += 1
    return mix_hash64(ngrams[: len(hashes)])


def shingle_hashes(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles in text order, and the count per text.

    A non-empty text with fewer than ``size`` words produces a single shingle.
    """
    hashes, counts = words.hashes(), words.counts()
    ngrams = ngram_hashes(hashes, size)
    is_shingle = words.remaining() >= size
    for text_index in np.flatnonzero((counts > 0) & (counts < size)):
        start, end = words.bounds[text_index : text_index + 2]
        ngrams[start], is_shingle[start] = (
            xxhash.xxh3_64_intdigest(hashes[start:end]),
            True,
        )
    return ngrams[is_shingle], np.maximum(counts - size + 1, counts > 0)
