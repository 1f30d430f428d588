"""Pack tokenized documents into fixed-capacity sequences using Karmarkar-Karp multiway differencing."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.kernels.arrays import binary_array, lengths_to_offsets, owners
from starmart.llm.kernels.differencing import pack_windows
from starmart.llm.kernels.token_ids import TOKEN_ID_DTYPE
from starmart.llm.tasks import with_stable_row_ids, map_partitions
from starmart.llm.tokenization import Encode, broadcast_tokenizer

# Pieces are packed in independent pools of this size to limit memory use per task.
POOL_PIECES = 4096

# Maximum length of a filler piece, as a fraction of sequence capacity.
_FILLER_FRACTION = 1 / 64

_PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint
"""


class _Piece(NamedTuple):
    row: int
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    filler_every: int | None = 32,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack the result into sequences of at most ``capacity`` tokens.

    Documents are split every ``capacity`` tokens, and each full-length piece becomes its own sequence. Remainders
    are packed into sequences of near-equal length by differencing. Balancing requires some short pieces, so one in
    every ``filler_every`` documents has its remainder split into small filler pieces. Pass None to disable these
    extra splits, at the cost of a few percent of padding.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (unsigned
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` (unique but not consecutive) and ``offset`` (token
    offset in the sequence). Each partition is packed independently, without a shuffle.

    Null or empty text encodes to just ``end_id``. Every row is packed, including those with null or duplicate IDs.
    Other columns are ignored, and empty input produces empty output.
    """
    encode = broadcast_tokenizer(docs.sparkSession, tokenizer_file, end_id)
    return map_partitions(
        with_stable_row_ids(docs),
        partial(_pack_partition, encode, capacity, filler_every),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the pieces of each sequence and pad it to ``capacity`` unless its length is a power of two.

    Returns ``sequence_id``, the unpadded ``length``, ``ids``, and the pieces' ``doc_ids`` and ``offsets``, which a
    trainer can use to mask cross-document attention.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("length") == 1, F.col("length"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.rpad(
            ids,
            padded_length * TOKEN_ID_DTYPE.itemsize,
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_partition(
    encode: Encode,
    capacity: int,
    filler_every: int | None,
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pieces = (
        piece
        for batch in blocks
        for piece in _split_into_pieces(encode, capacity, filler_every, batch)
    )
    next_sequence_id = None
    while pool := list(islice(pieces, POOL_PIECES)):
        # Row IDs leave gaps of billions between partitions, so sequence IDs that start from them do not collide.
        next_sequence_id = pool[0].row if next_sequence_id is None else next_sequence_id
        short_pieces = [piece for piece in pool if len(piece.ids) < capacity]
        sequences = [[piece] for piece in pool if len(piece.ids) == capacity]
        for piece_indices in pack_windows(
            [len(piece.ids) for piece in short_pieces], capacity
        ):
            sequences.append([short_pieces[index] for index in sorted(piece_indices)])
        yield _build_piece_batch(sequences, next_sequence_id)
        next_sequence_id += len(sequences)


def _split_into_pieces(
    encode: Encode, capacity: int, filler_every: int | None, batch: pa.RecordBatch
) -> Iterator[_Piece]:
    ids, offsets = encode(batch["text"])
    for row_id, doc_id, tokens in zip(
        batch["row"].to_pylist(),
        batch["doc_id"].to_pylist(),
        np.split(ids, offsets[1:-1]),
    ):
        starts = list(range(0, len(tokens), capacity))
        if filler_every and row_id % filler_every == filler_every - 1:
            starts[-1:] = range(
                starts[-1], len(tokens), max(int(capacity * _FILLER_FRACTION), 1)
            )
        for start, end in pairwise([*starts, len(tokens)]):
            yield _Piece(row_id, doc_id, start, len(tokens), tokens[start:end])


def _build_piece_batch(
    sequences: list[list[_Piece]], first_sequence_id: int
) -> pa.RecordBatch:
    _, doc_ids, starts, doc_tokens, ids = zip(
        *(piece for sequence in sequences for piece in sequence)
    )
    id_offsets = lengths_to_offsets(list(map(len, ids)))
    sequence_offsets = lengths_to_offsets(list(map(len, sequences)))
    sequence_indices = owners(sequence_offsets)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": starts,
            "length": np.diff(id_offsets),
            "ids": binary_array(np.concatenate(ids), id_offsets),
            "doc_tokens": doc_tokens,
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": id_offsets[:-1] - id_offsets[sequence_offsets[sequence_indices]],
        }
    )
