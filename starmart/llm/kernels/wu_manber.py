"""Wu-Manber multi-pattern search ("A fast algorithm for multi-pattern searching", 1994) over word IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.kernels.arrays import (
    list_array,
    concat_ranges,
    run_offsets,
    sorted_distinct,
    struct_array,
)
from starmart.llm.kernels.words import NON_ALPHANUMERIC, Words, split_words

_BLOCK_WORDS = 3

# The scan is vectorized across cursors, each covering its own segment of this many words.
_SCAN_SEGMENT_LENGTH = 256

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class PatternTable:
    """Shift table and suffix buckets for equal-length patterns located at ``starts`` in ``symbols``.

    Patterns are deduplicated; ``pattern_of`` maps each input pattern to its deduplicated index.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.symbols = symbols
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        self.bits = int(np.clip(len(starts).bit_length() + 4, 12, 25))

        default_shift = length - self.block + 1
        self.shifts = np.full(
            1 << self.bits, default_shift, np.min_scalar_type(default_shift)
        )
        for shift in reversed(range(default_shift)):
            self.shifts[self._block_hash(symbols, starts + length - shift)] = shift

        keys = self._bucket_keys(symbols, starts)
        order = np.argsort(keys, kind="stable")
        is_new = np.append(
            True, ~self._equal(symbols, starts[order[1:]], starts[order[:-1]])
        )
        self.keys = keys[order[is_new]]
        self.starts = starts[order[is_new]]
        self.pattern_of = np.empty(len(starts), np.int32)
        self.pattern_of[order] = np.cumsum(is_new) - 1

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start positions and pattern indices for all matches in ``text``."""
        starts = self._candidates(text)
        keys = self._bucket_keys(text, starts)
        patterns = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, side="right")
        while (active := patterns < bucket_ends).any():
            starts = starts[active]
            patterns = patterns[active]
            bucket_ends = bucket_ends[active]
            is_match = self._equal(text, starts, self.starts[patterns])
            yield starts[is_match], patterns[is_match]
            patterns = patterns + 1

    def _candidates(self, text: np.ndarray) -> np.ndarray:
        """Use the shift table to find the starts of windows whose suffix hash matches that of a pattern."""
        ends = np.arange(self.length, len(text) + 1, _SCAN_SEGMENT_LENGTH)
        limits = np.minimum(ends + _SCAN_SEGMENT_LENGTH, len(text) + 1)
        candidate_ends = [np.empty(0, np.int64)]
        while len(ends):
            shifts = self.shifts[self._block_hash(text, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            active = ends < limits
            ends, limits = ends[active], limits[active]
        return np.concatenate(candidate_ends) - self.length

    def _block_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash(symbols, ends - self.block, self.block) >> (64 - self.bits)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that sort by suffix hash, then prefix hash, so large buckets can be binary searched."""
        suffix = self._block_hash(symbols, starts + self.length)
        prefix = _hash(symbols, starts, self.length - self.block)
        return suffix << (64 - self.bits) | prefix >> self.bits

    def _equal(
        self, text: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        equal = np.ones(len(starts), bool)
        for offset in range(self.length):
            equal &= text[starts + offset] == self.symbols[pattern_starts + offset]
        return equal


def _hash(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes += symbols[starts + offset]
        hashes *= _ODD_MULTIPLIER
    return hashes


class WindowIndex:
    """Index of all ``window``-word n-grams in a set of items. A shorter item has one n-gram, or none if it has no words.

    Each n-gram length has its own table, so a short item does not reduce the shift distance for all patterns.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words = split_words(texts, NON_ALPHANUMERIC)
        self.item_ids = item_ids
        self.vocabulary = words.distinct
        symbols = words.codes.astype(np.uint32) + 1
        lengths = np.minimum(words.counts, window)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[items] - length + 1
            table = PatternTable(
                symbols, concat_ranges(words.bounds[items], ngram_counts), length
            )
            patterns, items = _distinct_pairs(
                table.pattern_of, np.repeat(items, ngram_counts)
            )
            self.tables.append((table, items, run_offsets(patterns)))

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, the positions of words in matching n-grams, and the matched item IDs."""
        words = split_words(texts, NON_ALPHANUMERIC)
        is_hit = np.zeros(len(words.codes), bool)
        matches = [np.empty((2, 0), np.int64)]
        for starts, length, rows, items in self._occurrences(words):
            for offset in range(length):
                is_hit[starts + offset] = True
            matches.append(np.stack([rows, items]))

        hits = np.flatnonzero(is_hit)
        rows, items = _distinct_pairs(*np.hstack(matches))
        return struct_array(
            n_words=words.counts,
            hit_words=list_array(
                hits - words.bounds[words.text_of(hits)],
                np.searchsorted(hits, words.bounds),
            ),
            item_ids=list_array(
                self.item_ids.take(items),
                np.searchsorted(rows, np.arange(len(texts) + 1)),
            ),
        )

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        # Out-of-vocabulary words map to symbol 0.
        vocab_indices = (
            pc.index_in(words.distinct, self.vocabulary).fill_null(-1).to_numpy()
        )
        symbols = (vocab_indices + 1).astype(np.uint32)[words.codes]
        for table, items, item_offsets in self.tables:
            for starts, patterns in table.find(symbols):
                rows = words.text_of(starts)
                in_bounds = starts + table.length <= words.bounds[rows + 1]
                rows, patterns = _distinct_pairs(rows[in_bounds], patterns[in_bounds])
                offsets = item_offsets[patterns]
                n_items = item_offsets[patterns + 1] - item_offsets[patterns]
                yield starts[in_bounds], table.length, np.repeat(rows, n_items), items[
                    concat_ranges(offsets, n_items)
                ]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_distinct(first.astype(np.int64) << 32 | second), 1 << 32)
