"""Split a batch of texts into words and hash word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starmart.llm.kernels.arrays import (
    binary_array,
    lengths_to_offsets,
    bytes_and_offsets,
    concat_ranges,
    splitmix64_hash,
)

# Sets of ASCII bytes that separate words.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE = bytes(range(256)).lower()
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, with ASCII letters lowercased.

    Attributes:
        distinct: The unique words, as bytes.
        codes: The index into ``distinct`` of every word in the batch, in order.
        bounds: Offsets into ``codes`` that delimit each text.
        starts: The byte offset of each word in the concatenated texts.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in ``codes`` to the index of its text."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split each text into non-empty words on any byte in ``separators``."""
    data, text_offsets = bytes_and_offsets(texts)
    content = data.tobytes()
    in_word = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = text_offsets[text_offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]

    word_bytes = np.frombuffer(content.translate(_LOWER_CASE, separators), np.uint8)
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    starts = np.flatnonzero(is_start)
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
    )


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``width``-word shingle, and the per-text offsets into the hashes.

    A text with fewer than ``width`` words produces one shingle of all its words. A text with no words produces none.
    """
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    padding = np.maximum(width - words.counts, 0)
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], padding), 0)

    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    n_shingles = np.where(words.counts > 0, words.counts + padding - width + 1, 0)
    return splitmix64_hash(
        hashes[
            concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], n_shingles)
        ]
    ), lengths_to_offsets(n_shingles)
