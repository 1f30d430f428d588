"""Bitwise logistic context mixing (after Mahoney, "Adaptive weighing of context models", 2005).

Each bit of a byte is predicted from six contexts: the previous zero to five bytes. A hash table stores the counts of
zeros and ones that followed each context. A gate selects a weight set based on the longest observed context, its count
and the bit position. The weighted sum of the contexts' log-odds is then refined by an adaptive probability map (APM).

These steps depend only on the *n-gram* (a byte plus its history), so they run once per distinct n-gram in a block.
A final mixer is trained online for each text. It starts with all weight on the refined prediction and learns how to
combine it with the order-1 prediction, which uses only the previous byte.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.kernels.arrays import (
    lengths_to_offsets,
    bytes_and_offsets,
    concat_ranges,
    splitmix64_hash,
)

HISTORY_BYTES = 5
NUM_CONTEXTS = HISTORY_BYTES + 1

# Each context has one bucket for the high nibble, plus one low-nibble bucket per high-nibble value. Slots 1 to 15 are
# the nodes of the binary tree over the nibble's bits, and each stores its zero and one counts as two bytes.
BUCKET_SIZE = 16
_MAX_COUNT = 255

# Sentinel byte that never occurs in UTF-8. It pads the start of each text and serves as the end-of-text symbol.
_BOUNDARY = b"\xff"

_ZEROS, _ONES = np.divmod(np.arange(1 << 16), 256)
_LOG_ODDS = np.log((_ONES + 0.3) / (_ZEROS + 0.3)).astype(np.float32)
_CONFIDENCE_STEPS = [1, 2, 3, 5, 9, 17, 49, _MAX_COUNT]
_CONFIDENCE = np.searchsorted(_CONFIDENCE_STEPS, _ZEROS + _ONES, side="right").astype(
    np.uint8
)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_STEPS) + 1
_NUM_WEIGHT_SETS = NUM_CONTEXTS * _NUM_CONFIDENCE_LEVELS * 8

# For each bit prefix of the current byte, the APM has a knot at every integer log-odds value within this limit.
_LOGIT_LIMIT = 12
_NUM_KNOTS = 2 * _LOGIT_LIMIT + 2

_BIT_POSITIONS = np.arange(8, dtype=np.int32)[:, None]
_LEARNING_STEP, _LEARNING_RATE = 512, 0.06
_SCORING_BATCH_SIZE = 2048

# Bytes between updates of the per-text mixer. Updates are damped until accumulated gradients exceed _READING_INERTIA.
READ_BATCH_SIZE = 128
_READING_RATE, _READING_INERTIA = 0.1, 200.0


def split_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct lowercased n-grams, the n-gram index of each byte and end symbol, and per-text offsets."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    data, offsets = bytes_and_offsets(
        pc.binary_join_element_wise(
            _BOUNDARY * HISTORY_BYTES, lowercased, _BOUNDARY, b""
        )
    )
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[
        concat_ranges(offsets[1:] - HISTORY_BYTES, np.full(len(texts), HISTORY_BYTES))
    ] = False
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))[
        is_valid_start
    ].byteswap(inplace=True)
    windows >>= 64 - 8 * NUM_CONTEXTS
    codes, ngrams = pd.factorize(windows, size_hint=len(windows) // 8)
    return (
        ngrams,
        codes.astype(np.int32),
        offsets - HISTORY_BYTES * np.arange(len(offsets)),
    )


def cell_counts(
    ngrams: np.ndarray, counts: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate n-gram counts by cell, a (bucket, nibble) pair, and return the distinct cells and their totals."""
    cells = (_buckets(ngrams, bucket_bits) + _split_nibbles(ngrams)).ravel()
    distinct_cells, cell_codes = np.unique(cells, return_inverse=True)
    return distinct_cells, np.bincount(
        cell_codes, np.tile(counts, 2 * NUM_CONTEXTS)
    ).astype(np.int64)


def bit_states(counts: np.ndarray) -> np.ndarray:
    """Pack the cell counts of complete buckets into slots. Counts that overflow a byte are scaled proportionally."""
    level = counts.reshape(-1, BUCKET_SIZE).astype(np.float64)
    states = np.zeros(level.shape, np.uint16)
    while (num_nodes := level.shape[1] // 2) >= 1:
        pairs = level.reshape(-1, num_nodes, 2)
        scaled = np.rint(
            pairs
            * (_MAX_COUNT / np.maximum(pairs.max(axis=2, keepdims=True), _MAX_COUNT))
        ).astype(np.uint16)
        states[:, num_nodes : 2 * num_nodes] = scaled[:, :, 0] << 8 | scaled[:, :, 1]
        level = pairs.sum(axis=2)
    return states.ravel()


def _split_nibbles(ngrams: np.ndarray) -> np.ndarray:
    return np.stack([ngrams >> 4 & 15, ngrams & 15]).astype(np.int32)


def _buckets(ngrams: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Return the start offset of the hash bucket for each context, nibble and n-gram."""
    orders = np.arange(NUM_CONTEXTS, dtype=np.uint64)[:, None]
    contexts = (ngrams >> 8) & ((1 << 8 * orders) - 1) | (orders + 1) << 56
    keys = np.stack([contexts, contexts | (16 + (ngrams >> 4 & 15)) << 48], axis=1)
    return (splitmix64_hash(keys) >> (64 - bucket_bits)).astype(np.int32) * BUCKET_SIZE


@dataclass(frozen=True)
class _ForwardPass:
    """Intermediate prediction values for a batch of n-grams. Arrays have one row per bit and one column per n-gram."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    beyond_knot: np.ndarray
    refined: np.ndarray


def initial_parameters() -> np.ndarray:
    """Return mixer parameters with uniform context weights and an identity APM."""
    return np.append(
        np.full(NUM_CONTEXTS * _NUM_WEIGHT_SETS, 1.2 / NUM_CONTEXTS),
        np.zeros(256 * _NUM_KNOTS),
    ).astype(np.float32)


class Mixer:
    """Predicts bits from the count table ``states``. ``parameters`` holds the weight sets followed by the APM."""

    def __init__(self, states: np.ndarray, parameters: np.ndarray) -> None:
        self.states, self.parameters = states, parameters
        self.bucket_bits = (len(states) // BUCKET_SIZE).bit_length() - 1
        weights, self.refinements = np.split(
            parameters, [NUM_CONTEXTS * _NUM_WEIGHT_SETS]
        )
        self.weights = weights.reshape(NUM_CONTEXTS, _NUM_WEIGHT_SETS)

    def learn(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        """Run one epoch of mini-batch training on n-grams that are already counted in the table.

        Predictions use leave-one-out counts, so the context weights generalize to unseen text. Each parameter has
        an adaptive learning rate (AdaGrad).
        """
        grad_sq_sum = np.ones(len(self.parameters))
        for start in range(0, len(ngrams), _LEARNING_STEP):
            batch = slice(start, start + _LEARNING_STEP)
            gradient = self._gradient(
                self._predict(ngrams[batch], leave_out=True), counts[batch]
            )
            grad_sq_sum += np.square(gradient)
            self.parameters += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)

    def opinions(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the refined and order-1 log-odds of the eight observed bits in each n-gram's last byte."""
        logits = np.empty((2, len(ngrams), 8), np.float32)
        for start in range(0, len(ngrams), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            prediction = self._predict(ngrams[batch], leave_out=False)
            signs = prediction.bits * np.float32(2) - 1
            logits[0, batch], logits[1, batch] = (prediction.refined * signs).T, (
                prediction.inputs[1] * signs
            ).T
        return logits

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of bits needed to encode each text, including its end symbol.

        All texts are processed in lockstep. Each batch is scored before it is used to update its text's weights.
        """
        ngrams, codes, offsets = split_grams(texts)
        # Pad texts to whole batches with a zero-logit n-gram. Each one costs eight bits, which are subtracted below.
        logits = self.opinions(np.append(ngrams, np.uint64(0)))
        pad_lengths = -np.diff(offsets) % READ_BATCH_SIZE
        logits[:, -1] = 0
        batches = np.insert(
            codes, np.repeat(offsets[1:], pad_lengths), len(ngrams)
        ).reshape(-1, READ_BATCH_SIZE)
        batch_offsets = lengths_to_offsets(
            (np.diff(offsets) + pad_lengths) // READ_BATCH_SIZE
        )

        weights = np.zeros((2, len(texts)), np.float32)
        weights[0] = 1
        total_bits = -8.0 * pad_lengths
        grad_sq_sum = np.full(weights.shape, _READING_INERTIA**2)
        active = np.arange(len(texts))
        positions = batch_offsets[:-1]
        while len(active):
            inputs = logits.take(batches[positions], axis=1).reshape(2, len(active), -1)
            odds_against = np.exp(
                np.einsum("ktb,kt->tb", inputs, -weights[:, active]).clip(
                    max=4 * _LOGIT_LIMIT
                )
            )
            inverse_probs = odds_against + 1
            total_bits[active] += np.log2(inverse_probs).sum(axis=1)
            gradient = np.einsum("ktb,tb->kt", inputs, odds_against / inverse_probs)
            grad_sq_sum[:, active] += np.square(gradient)
            weights[:, active] += (
                _READING_RATE * gradient / np.sqrt(grad_sq_sum[:, active])
            )
            has_next = positions + 1 < batch_offsets[active + 1]
            active = active[has_next]
            positions = positions[has_next] + 1
        return total_bits

    def _predict(self, ngrams: np.ndarray, leave_out: bool) -> _ForwardPass:
        tagged_bytes = (ngrams & 255).astype(np.int32) | 256
        bits = (tagged_bytes >> (7 - _BIT_POSITIONS) & 1).astype(bool)
        prefixes = tagged_bytes >> (8 - _BIT_POSITIONS)
        nodes = (_split_nibbles(ngrams) | BUCKET_SIZE)[:, None] >> (
            4 - _BIT_POSITIONS[:4]
        )
        states = self.states.take(
            _buckets(ngrams, self.bucket_bits)[:, :, None] + nodes
        ).reshape(NUM_CONTEXTS, 8, -1)
        if leave_out:
            target_counts = np.where(bits, states & 255, states >> 8)
            states = states - (
                (target_counts > 0) & (target_counts < _MAX_COUNT)
            ) * np.where(bits, 1, 256)

        confidence = _CONFIDENCE.take(states)
        orders = np.arange(NUM_CONTEXTS, dtype=np.uint8)[:, None, None]
        gates = ((confidence + orders * _NUM_CONFIDENCE_LEVELS) * (confidence > 0)).max(
            axis=0
        ).astype(np.intp) * 8 + _BIT_POSITIONS
        inputs = _LOG_ODDS.take(states)
        mixed = (
            (inputs * self.weights.take(gates, axis=1))
            .sum(axis=0)
            .clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
        )

        floored = np.floor(mixed)
        knots = prefixes * _NUM_KNOTS + floored.astype(np.intp) + _LOGIT_LIMIT
        fraction = mixed - floored
        lower = self.refinements.take(knots)
        upper = self.refinements.take(knots + 1)
        refined = mixed + lower + (upper - lower) * fraction
        return _ForwardPass(bits, inputs, gates, mixed, knots, fraction, refined)

    def _gradient(self, prediction: _ForwardPass, counts: np.ndarray) -> np.ndarray:
        def compute_error(logits: np.ndarray) -> np.ndarray:
            return ((prediction.bits - 1 / (1 + np.exp(-logits))) * counts).ravel()

        mixer_error = compute_error(prediction.mixed)
        apm_error = compute_error(prediction.refined)
        gates = prediction.gates.ravel()
        knots = prediction.knots.ravel()
        fraction = prediction.beyond_knot.ravel()
        weight_grads = [
            np.bincount(gates, mixer_error * inputs.ravel(), _NUM_WEIGHT_SETS)
            for inputs in prediction.inputs
        ]
        lower_grad = np.bincount(
            knots, apm_error * (1 - fraction), len(self.refinements)
        )
        upper_grad = np.bincount(knots + 1, apm_error * fraction, len(self.refinements))
        return np.concatenate([*weight_grads, lower_grad + upper_grad])
