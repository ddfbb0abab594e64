r"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

Boundaries are computed for a whole batch from character classes and match the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tallyhouse.llm.texts import TextBytes

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_UTF_32 = "utf-32-le"


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Each Unicode version adds letters, so the classes come from `tokenizers`, the library that the
    vocabulary files target.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    # Process in chunks, since `tokenizers` uses over 100 bytes of memory per character.
    for chunk in np.array_split(code_points, 128):
        characters = chunk.tobytes().decode(_UTF_32)
        for char_class, negated_pattern in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            kinds[
                _code_points(
                    Replace(Regex(negated_pattern), "").normalize_str(characters)
                )
            ] = char_class
    return kinds


def find_pretoken_boundaries(texts: TextBytes, kinds: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token, plus a final True for the end of data."""
    char_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)
    code_points = _code_points(texts.data.tobytes().decode())
    boundaries = np.zeros(len(texts.data) + 1, bool)
    boundaries[texts.offsets] = True
    is_text_start = boundaries[char_offsets]
    classes = kinds.take(code_points)

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    before_word = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:]
    )
    starts = np.append(is_text_start, True)
    starts[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        before_word & (code_points[:-1] == ord(" "))
    )
    starts[:-2] |= before_word

    apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        starts[matches + 1], starts[matches + len(suffix) + 1] = False, True

    boundaries[char_offsets] = starts[:-1]
    return boundaries


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(_UTF_32), "<u4")
