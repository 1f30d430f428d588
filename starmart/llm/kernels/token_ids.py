"""Encode text batches with a ``tokenizers`` model, deduplicating words and caching their token IDs."""

import json
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.kernels.arrays import (
    binary_array,
    lengths_to_offsets,
    bytes_and_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Cache size limit. When it is exceeded, the newer half is evicted, since frequent words tend to appear early.
_MEMORY_BYTES = 40 << 20
_WORDS_PER_CALL = 2048

# Normalizers and pre-tokenizers for which tokens never span a word boundary or depend on context beyond it.
_WORD_BY_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_BY_WORD_PRE_TOKENIZERS = [
    [{**_BYTE_LEVEL, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL, "use_regex": False},
    ],
]


def _byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_LETTER = _byte_class(string.ascii_letters)
_IS_SPACE_OR_NEWLINE = _byte_class(" \n")
_MAY_END_WORD = (_IS_SPACE_OR_NEWLINE | _byte_class(string.punctuation)).tobytes()

# Lookup table, indexed by a text's last two bytes, of whether the text may end in whitespace.
_ENDS_WITH_WHITE_SPACE = np.zeros((256, 256), bool)
_ENDS_WITH_WHITE_SPACE[:, : ord(" ") + 1] = True
for _blank in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _ENDS_WITH_WHITE_SPACE[tuple(_blank.encode()[-2:])] = True


class TokenEncoder:
    """Caching encoder whose output matches tokenizing each full text without adding special tokens.

    Special token strings in the input are treated as ordinary text. Texts are split into words only if the
    tokenizer's ``definition`` guarantees identical output; otherwise they are tokenized unsplit.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.word_by_word = _supports_per_word_encoding(json.loads(definition))
        self._memory = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and the per-text offsets."""
        data, text_offsets = bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.word_by_word:
            is_boundary[_find_word_ends(data)] = True
        split_offsets = np.flatnonzero(is_boundary)

        ids, id_offsets = bytes_and_offsets(
            self._look_up(binary_array(data, split_offsets))
        )
        offsets = (
            id_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            ids.view(TOKEN_ID_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs. The cache is the probe side, so only the batch needs a hash table."""
        while self._memory.nbytes > _MEMORY_BYTES:
            self._memory = self._memory[: len(self._memory) // 2]
        encoded = words.dictionary_encode()
        indices = pc.index_in(self._memory["word"], encoded.dictionary)
        hits = indices.drop_null().to_numpy()
        ids = self._memory["ids"].filter(indices.is_valid()).combine_chunks()

        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        if len(new_words := encoded.dictionary.take(misses)):
            chunks = (
                new_words.slice(start, _WORDS_PER_CALL)
                for start in range(0, len(new_words), _WORDS_PER_CALL)
            )
            new_ids = pa.concat_arrays(list(map(self._tokenize, chunks)))
            self._memory = pa.concat_tables(
                [self._memory, pa.table({"word": new_words, "ids": new_ids})]
            )
            ids = pa.concat_arrays([ids, new_ids])
        return ids.take(np.argsort(np.append(hits, misses))).take(encoded.indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return binary_array(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            lengths_to_offsets(list(map(len, ids))),
        )


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    return (
        all(
            step in _WORD_BY_WORD_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _WORD_BY_WORD_PRE_TOKENIZERS
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of punctuation after an ASCII letter, and of spaces or newlines after non-whitespace."""
    candidates = (
        np.flatnonzero(np.frombuffer(data[2:].tobytes().translate(_MAY_END_WORD), bool))
        + 2
    )
    ends_word = _IS_LETTER[data[candidates - 1]]
    others = candidates[~ends_word]
    ends_word[~ends_word] = (
        _IS_SPACE_OR_NEWLINE[data[others]]
        & ~_ENDS_WITH_WHITE_SPACE[data[others - 2], data[others - 1]]
    )
    return candidates[ends_word]
