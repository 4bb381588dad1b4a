"""Cutting a batch of texts into the pre-tokens of a byte-level BPE tokenizer, as arrays.

A pre-token is a run of letters, of numbers or of other signs, with the one space before it; an
English contraction; or a run of white space, less its last character if anything follows.
"""

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from basketcast.llm.arrays import unpack_binary

UNKNOWN, LETTER, NUMBER, SIGN, BLANK = range(5)
# One sample per character class. A character is in that class if the pair forms one pre-token.
SAMPLE_CHARS = {LETTER: "a", NUMBER: "1", SIGN: "!"}
# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
NUM_CODE_POINTS = 0x110000


class PreTokenizer:
    """Finds pre-token boundaries and caches the character class of each code point it sees.

    Classes come from the ``tokenizers`` library, whose Unicode version may differ from Python's.
    """

    def __init__(self):
        self.kinds = np.zeros(NUM_CODE_POINTS, np.uint8)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated bytes, the text offsets and a per-byte mask of pre-token starts.

        The mask has one extra element, always true, that marks the end of the data.
        """
        data, offsets = unpack_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        is_boundary[is_char_start] = self._starts(
            code_points, is_boundary[is_char_start]
        )
        return data, offsets, is_boundary

    def _starts(self, code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        classes = self._kinds_of(code_points)
        is_token_start = is_text_start.copy()
        is_token_start[1:-1] |= classes[1:] != classes[:-1]

        is_last_whitespace = (
            (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_text_start[1:-1]
        )
        is_token_start[:-2] |= is_last_whitespace
        is_token_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_token_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self.kinds.take(code_points)
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[classes == UNKNOWN]).tolist():
            matches = (
                char_class
                for char_class, sample in SAMPLE_CHARS.items()
                if len(pre_tokenize(sample + chr(code))) == 1
            )
            self.kinds[code] = next(matches, BLANK)
        return self.kinds.take(code_points)
