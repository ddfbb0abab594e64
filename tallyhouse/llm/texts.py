"""Vectorized extraction of words, shingles and byte windows from batches of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
    combine_chunks,
)

# Sentinel for the start or end of a text. UTF-8 never uses this byte.
BOUNDARY = 0xFF
# Word byte masks. NOT_SPACE excludes ASCII whitespace; ALPHANUMERIC, all non-alphanumeric ASCII.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)])
# Intermediate arrays use tens of bytes per input byte. At this size they fit in the CPU cache.
SLICE_BYTES = 2**18

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Byte spans of all words in a batch, with offsets delimiting each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def stems(self, length: int) -> "Words":
        """Return the `length`-byte prefix of every word longer than `length` bytes."""
        long_words = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[long_words]
        return Words(starts, starts + length, np.searchsorted(long_words, self.offsets))


class TextBytes(NamedTuple):
    """Concatenated UTF-8 bytes of a batch of texts, with offsets delimiting each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def framed(self, before: int, after: int) -> "TextBytes":
        """Pad each text with `before` leading and `after` trailing `BOUNDARY` bytes."""
        prefix, suffix, separator = (
            pa.scalar(bytes([BOUNDARY]) * count, pa.large_binary())
            for count in (before, after, 0)
        )
        return TextBytes.of(
            pc.binary_join_element_wise(prefix, self.to_arrow(), suffix, separator)
        )

    def windows(self, byte_order: str = "<") -> np.ndarray:
        """Return the 8-byte sliding window starting at each position as a uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), f"{byte_order}u8", padded, strides=(1,))

    def words(self, word_byte_mask: np.ndarray) -> Words:
        """Tokenize each text into maximal runs of bytes for which `word_byte_mask` is true."""
        in_word = word_byte_mask.take(self.data)
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(in_word[boundaries[:-1]])
        starts = boundaries[word_runs]
        return Words(
            starts, boundaries[word_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def hashes(self, words: Words) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        windows = self.windows()
        lengths = words.ends - words.starts
        hashes = mix64(windows[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        num_extra = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), num_extra)
        chunks = windows[words.starts[word_idx] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        np.add.at(hashes, word_idx, mix64(chunks ^ mix64(chunk_offsets)))
        return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO)


def split_batch(
    texts: pa.Array | pa.ChunkedArray,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 4096,
) -> Iterator[pa.Array]:
    """Split a batch of texts or lists into slices. A row over `max_bytes` gets its own slice."""
    texts = combine_chunks(texts)
    lengths = (
        texts.value_lengths()
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        num_rows = int(np.clip(rows_within_limit, 1, max_rows))
        yield texts.slice(start, num_rows)
        start += num_rows


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case and ASCII punctuation."""
    lowercased = TextBytes.of(pc.utf8_lower(texts))
    words = lowercased.words(ALPHANUMERIC)
    return lowercased.hashes(words), words.offsets


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of `width`-word shingles. A shorter, non-empty text yields one."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padded = np.zeros(len(word_hashes) + width * len(offsets), np.uint64)
    padded[np.arange(len(word_hashes)) + width * offsets_to_row_indices(offsets)] = (
        mix64(word_hashes)
    )
    hashes = padded[:-width].copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO
        hashes += padded[step : step - width]
    text_starts = offsets[:-1] + width * np.arange(len(lengths))
    return mix64(hashes[concat_ranges(text_starts, counts)]), lengths_to_offsets(counts)
