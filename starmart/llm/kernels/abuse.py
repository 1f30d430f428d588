"""Score abusive terms in text using fuzzy lexicon matching and the surrounding context."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.kernels.arrays import (
    binary_array,
    lengths_to_offsets,
    bytes_and_offsets,
    list_array,
    concat_ranges,
    struct_array,
)
from starmart.llm.kernels.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from starmart.llm.kernels.words import NON_ALPHANUMERIC, WHITE_SPACE, Words, split_words

# Context window sizes, in words, for cue words, enclosing quotation marks and bursts of terms.
CUE_WINDOW = 4
QUOTE_WINDOW = 24
BURST_WINDOW = 64

# English, German, French and Spanish cue words for reported or discussed speech, and for direct address.
REPORTING_WORDS = """
    said says wrote called quoted quote shouted word term insult slur
    sagte schrieb nannte zitierte wort begriff beleidigung
    dit écrit traité cité mot terme insulte
    dijo escribió llamó citó palabra término insulto
""".split()
ADDRESSING_WORDS = """
    you your yourself du dich dir dein deine euch tu toi vous votre tú eres usted ustedes vosotros
""".split()

# Score multiplier for a term that is directed at someone.
DIRECT_ADDRESS_WEIGHT = 1.5

FEATURES = ("abuse", "density", "burst", "mentions")
FINDINGS_SCHEMA = """array<struct<
    place: bigint, spelling: string, term: string, edits: bigint, evidence: double, is_mention: boolean
>>"""

_QUOTATION_MARKS = "[“”„‟«»‹›]"
_OTHER_SPACES = r"[\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}]"
_OTHER_PUNCTUATION = r"[\x{a0}¡¿\x{2000}-\x{206f}]"

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))


@dataclass(frozen=True)
class WordRuns:
    """Runs of words separated only by symbols. Each may be a single obfuscated word, and runs can overlap.

    Attributes:
        distinct: The distinct spellings, lowercased and including their symbols.
        codes: The index of each run in ``distinct``.
        first: The index of each run's first word.
        last: The index of each run's last word.
    """

    distinct: pa.Array
    codes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def tokenize_texts(
    texts: pa.Array, max_symbols: int
) -> tuple[Words, WordRuns, np.ndarray]:
    """Return the words as lowercase strings, their runs with up to ``max_symbols`` symbols, and the quote positions.

    A quote's position is the index of the next word. Quotes within a text alternate between opening and closing; an
    unpaired final quote is dropped. Other typographic punctuation is normalized to an apostrophe.
    """
    for pattern, replacement in (
        (_QUOTATION_MARKS, '"'),
        (_OTHER_SPACES, " "),
        (_OTHER_PUNCTUATION, "'"),
    ):
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = split_words(texts, NON_ALPHANUMERIC)
    lowercased = pc.utf8_lower(words.distinct.cast(pa.string())).dictionary_encode()

    data, offsets = bytes_and_offsets(texts)
    quotes = np.flatnonzero(data == ord('"'))
    quote_offsets = np.searchsorted(quotes, offsets)
    quotes = np.delete(quotes, quote_offsets[1:][np.diff(quote_offsets) % 2 == 1] - 1)
    codes = lowercased.indices.to_numpy()[words.codes]
    runs = _find_word_runs(words, data, max_symbols)
    return (
        Words(lowercased.dictionary, codes, words.bounds, words.starts),
        runs,
        np.searchsorted(words.starts, quotes),
    )


def _find_word_runs(words: Words, data: np.ndarray, max_symbols: int) -> WordRuns:
    lengths = pc.binary_length(words.distinct).to_numpy()
    candidates = np.flatnonzero(~_IS_SPACE[data[words.starts[1:] - 1]])
    candidates = candidates[~np.isin(candidates + 1, words.bounds)]
    gap_starts = words.starts[candidates] + lengths[words.codes[candidates]]
    gaps = np.minimum(words.starts[candidates + 1] - gap_starts, max_symbols + 1)
    for offset in range(max_symbols):
        gaps[
            (offset < gaps) & _IS_SPACE[data.take(gap_starts + offset, mode="clip")]
        ] = (max_symbols + 1)
    # Whitespace and the end of a text count as exceeding the symbol limit, so they terminate a run.
    symbols_after = np.full(len(words.codes), max_symbols + 1, np.int16)
    symbols_after[candidates] = gaps

    spans = [np.empty((2, 0), np.int64)]
    num_symbols = np.zeros(len(candidates), np.int16)
    for step in range(max_symbols):
        num_symbols = num_symbols + symbols_after[candidates + step]
        candidates = candidates[num_symbols <= max_symbols]
        num_symbols = num_symbols[num_symbols <= max_symbols]
        spans.append(np.stack([candidates, candidates + step + 1]))
    first, last = np.hstack(spans)
    run_lengths = words.starts[last] + lengths[words.codes[last]] - words.starts[first]
    spellings = binary_array(
        data[concat_ranges(words.starts[first], run_lengths)],
        lengths_to_offsets(run_lengths),
    )
    lowercased = pc.utf8_lower(spellings.cast(pa.string())).dictionary_encode()
    return WordRuns(lowercased.dictionary, lowercased.indices.to_numpy(), first, last)


@dataclass(frozen=True)
class AbuseScorer:
    """Scores texts against a lexicon of abusive terms.

    Attributes:
        lexicon: The terms to match.
        weights: The evidence score of each term, from 0 to 1.
        trust: The factor applied to each term's weight per edit in a fuzzy match.
        harmless: Allowlist of ordinary words that resemble misspelled terms.
    """

    lexicon: FuzzyLexicon
    weights: np.ndarray
    trust: np.ndarray
    harmless: pa.Array

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one row of ``FEATURES`` per text.

        The features are the total evidence excluding mentions, that evidence per hundred words (smoothed), its
        maximum over a sliding window, and the total evidence of mentions (quoted or reported terms).
        """
        words, hits, evidence, is_mention = self._hits(texts)
        rows = words.text_of(hits)
        abuse_evidence = evidence * ~is_mention

        prefix_sums = np.append(0, np.cumsum(abuse_evidence))
        window_ends = np.searchsorted(
            hits, np.minimum(hits + BURST_WINDOW, words.bounds[rows + 1])
        )
        burst = np.zeros(len(texts))
        np.maximum.at(burst, rows, prefix_sums[window_ends] - prefix_sums[:-1])
        abuse, mentions = (
            np.bincount(rows, scores, len(texts))
            for scores in (abuse_evidence, evidence * is_mention)
        )
        return np.column_stack(
            [
                abuse,
                100 * abuse / (words.counts + BURST_WINDOW),
                burst.round(6),
                mentions,
            ]
        )

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches in word order, conforming to ``FINDINGS_SCHEMA``."""
        words, hits, evidence, is_mention = self._hits(texts)
        spellings = words.distinct.take(words.codes[hits])
        term_ids, edits = self.lexicon.match(spellings)
        matches = struct_array(
            place=hits - words.bounds[words.text_of(hits)],
            spelling=spellings,
            term=self.lexicon.terms.take(term_ids),
            edits=edits,
            evidence=evidence,
            is_mention=is_mention,
        )
        return list_array(matches, np.searchsorted(hits, words.bounds))

    def _hits(
        self, texts: pa.Array
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, the indices of the matches, their context-adjusted evidence, and a mask of mentions."""
        words, word_evidence, quotes = self._read(texts)
        hits = np.flatnonzero((word_evidence > 0)[words.codes])

        is_addressed = _has_cue(
            words, hits, ADDRESSING_WORDS, range(-CUE_WINDOW, CUE_WINDOW + 1)
        )
        is_reported = _has_cue(words, hits, REPORTING_WORDS, range(-CUE_WINDOW, 0))
        is_mention = _is_quoted(quotes, hits) | (is_reported & ~is_addressed)
        evidence = word_evidence[words.codes[hits]] * np.where(
            is_addressed & ~is_mention, DIRECT_ADDRESS_WEIGHT, 1
        )
        return words, hits, evidence, is_mention

    def _read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Tokenize texts and return the words, the evidence of each distinct word, and the quote positions.

        A run is merged into one word if it outscores the sum of its words. Overlaps are resolved by highest score.
        """
        # Each symbol costs one edit, so a run with more than max_edits symbols cannot match a term.
        words, runs, quotes = tokenize_texts(texts, self.lexicon.max_edits)
        vocabulary = pa.concat_arrays([words.distinct, runs.distinct])
        evidence = self._evidence(vocabulary)
        run_codes = runs.codes + len(words.distinct)
        matched_runs = np.flatnonzero(evidence[run_codes] > 0)
        if not len(matched_runs):
            return words, evidence[: len(words.distinct)], quotes

        codes = words.codes.copy()
        is_merged = np.zeros(len(words.codes), bool)
        keep_mask = np.ones(len(words.codes), bool)
        for run in matched_runs[
            np.argsort(-evidence[run_codes[matched_runs]], kind="stable")
        ]:
            start, end = runs.first[run], runs.last[run] + 1
            if (
                not is_merged[start:end].any()
                and evidence[run_codes[run]] > evidence[codes[start:end]].sum()
            ):
                codes[start], is_merged[start:end], keep_mask[start + 1 : end] = (
                    run_codes[run],
                    True,
                    False,
                )
        dropped = np.flatnonzero(~keep_mask)
        offsets, quotes = (
            indices - np.searchsorted(dropped, indices)
            for indices in (words.bounds, quotes)
        )
        return (
            Words(vocabulary, codes[keep_mask], offsets, words.starts[keep_mask]),
            evidence,
            quotes,
        )

    def _evidence(self, vocabulary: pa.Array) -> np.ndarray:
        term_ids, edits = self.lexicon.match(vocabulary)
        matched = np.flatnonzero(term_ids != NO_TERM)
        is_allowlisted = pc.is_in(vocabulary.take(matched), self.harmless).to_numpy(
            zero_copy_only=False
        )
        discount = np.where(
            edits[matched] == 0,
            1,
            self.trust[term_ids[matched]] ** edits[matched] * ~is_allowlisted,
        )
        evidence = np.zeros(len(vocabulary))
        evidence[matched] = self.weights[term_ids[matched]] * discount
        return evidence


def _has_cue(
    words: Words, hits: np.ndarray, cues: list[str], window: range
) -> np.ndarray:
    is_cue = pc.is_in(words.distinct, pa.array(cues)).to_numpy(zero_copy_only=False)
    rows = words.text_of(hits)
    has_cue = np.zeros(len(hits), bool)
    for offset in window:
        has_cue |= is_cue[
            words.codes[
                np.clip(hits + offset, words.bounds[rows], words.bounds[rows + 1] - 1)
            ]
        ]
    return has_cue


def _is_quoted(quotes: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Return a mask of hits enclosed by opening and closing quotes that are both within ``QUOTE_WINDOW`` words."""
    quotes_before = np.searchsorted(quotes, hits, side="right")
    is_quoted = quotes_before % 2 == 1
    enclosed = hits[is_quoted]
    closing = quotes_before[is_quoted]
    is_quoted[is_quoted] = (
        np.maximum(enclosed - quotes[closing - 1], quotes[closing] - enclosed)
        <= QUOTE_WINDOW
    )
    return is_quoted
