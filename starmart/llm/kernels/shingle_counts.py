"""Compute shingle document frequencies by exchanging messages between document blocks and hash-range buckets.

A corpus has about as many shingles as words, and most occur once, so each is shuffled as a packed 64-bit *entry*:
a hash in the high 52 bits and the document's position within its block in the low 12. A block requests each distinct
shingle once, however many of its documents contain it, and receives responses only for shared shingles.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.kernels.arrays import (
    binary_array,
    list_array,
    owners,
    run_offsets,
    sorted_distinct,
    unpack_binary_array,
)
from starmart.llm.kernels.words import WHITE_SPACE, hash_shingles, split_words

POSITION_BITS = 12
HASH_BITS = 64 - POSITION_BITS

# A shingle's frequency class is this factor times the log2 of its document frequency.
CLASSES_PER_DOUBLING = 2

MESSAGE_SCHEMA = """
    block bigint, bucket bigint, entries binary, counts binary,
    docs array<struct<doc_id: bigint, text_hash: bigint, n_shingles: bigint>>
"""
SET_SCHEMA = "row bigint, doc_id bigint, text_hash bigint, n_shingles bigint, shared array<bigint>"

_DOCS_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64(), "n_shingles": pa.int64()})
)
_POSITION_MASK = (1 << POSITION_BITS) - 1


def ask(width: int, buckets: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Build a block's per-bucket requests, plus a metadata row with its ``docs`` and duplicate-shingle entries."""
    hashes, offsets = hash_shingles(split_words(block["text"], WHITE_SPACE), width)
    entries = sorted_distinct(
        hashes >> POSITION_BITS << POSITION_BITS | owners(offsets).view(np.uint64)
    )
    runs = run_offsets(entries >> POSITION_BITS)
    request_entries = entries[runs[:-1]]
    block_id = block["row"][0].as_py()

    bucket = ((request_entries >> 32) * buckets >> 32).view(np.int64)
    bucket_offsets = run_offsets(bucket)
    counts = np.diff(runs).astype(np.uint16)
    requests = _build_messages(
        np.full(len(bucket_offsets) - 1, block_id),
        bucket[bucket_offsets[:-1]],
        request_entries,
        counts,
        bucket_offsets,
    )

    duplicates = np.delete(entries, runs[:-1])
    set_sizes = np.bincount(_extract_positions(entries), minlength=len(block))
    docs = pa.StructArray.from_arrays(
        [block["doc_id"], block["text_hash"], set_sizes], type=_DOCS_TYPE.value_type
    )
    metadata = _build_messages(
        [block_id],
        [block_id % buckets],
        duplicates,
        np.zeros(len(duplicates), np.uint8),
        [0, len(duplicates)],
    )
    return pa.concat_batches(
        [requests, metadata.set_column(4, "docs", list_array(docs, [0, len(docs)]))]
    )


def answer(bucket: pa.Table) -> pa.Table:
    """Build each block's response with the frequency classes of its shared shingles. Metadata rows pass through."""
    requests, metadata = _split_requests_and_metadata(bucket)
    (entries, offsets), (counts, _) = unpack_binary_array(
        requests["entries"], np.uint64
    ), unpack_binary_array(requests["counts"], np.uint16)
    order = np.argsort(entries)
    runs = run_offsets(entries[order] >> POSITION_BITS)
    doc_freqs = np.empty(len(entries), np.int64)
    doc_freqs[order] = np.repeat(
        np.add.reduceat(counts[order], runs[:-1], dtype=np.int64), np.diff(runs)
    )

    shared = np.flatnonzero(doc_freqs > 1)
    freq_classes = (CLASSES_PER_DOUBLING * np.log2(doc_freqs[shared])).astype(np.uint8)
    shared_offsets = np.searchsorted(shared, offsets)
    responses = _build_messages(
        requests["block"].to_numpy(),
        requests["bucket"].to_numpy(),
        entries[shared],
        freq_classes,
        shared_offsets,
    )
    return pa.concat_tables(
        [
            pa.table(responses.filter(np.diff(shared_offsets) > 0)),
            metadata.cast(responses.schema),
        ]
    )


def gather_shared_shingles(min_shared_ratio: float, block: pa.Table) -> pa.Table:
    """Return a block's documents with their ``shared`` shingles, packed as (frequency class, hash), rarest first.

    A document with less than ``min_shared_ratio`` of its shingles shared cannot match another, so its list is empty.
    """
    responses, metadata = _split_requests_and_metadata(block)
    docs = metadata["docs"].combine_chunks().flatten()
    entries = unpack_binary_array(responses["entries"], np.uint64)[0]
    freq_classes = unpack_binary_array(responses["counts"], np.uint8)[0]
    duplicates = unpack_binary_array(metadata["entries"], np.uint64)[0]
    order = np.argsort(entries)
    # A duplicate entry sorts immediately after the request entry for the same shingle.
    freq_classes = np.append(
        freq_classes,
        freq_classes[order[np.searchsorted(entries[order], duplicates) - 1]],
    )
    entries = np.append(entries, duplicates)

    positions = _extract_positions(entries)
    set_sizes = docs.field("n_shingles").to_numpy()
    is_candidate = (
        np.bincount(positions, minlength=len(docs))
        >= np.floor(min_shared_ratio * set_sizes)
    )[positions]
    positions = positions[is_candidate].astype(np.uint16)
    shingles = freq_classes[is_candidate].astype(np.int64) << HASH_BITS | (
        entries[is_candidate] >> POSITION_BITS
    ).view(np.int64)
    order = np.argsort(shingles)
    order = order[np.argsort(positions[order], kind="stable")]
    return pa.table(
        {
            "row": metadata["block"][0].as_py() + np.arange(len(docs)),
            "doc_id": docs.field("doc_id"),
            "text_hash": docs.field("text_hash"),
            "n_shingles": set_sizes,
            "shared": list_array(
                shingles[order],
                np.searchsorted(positions[order], np.arange(len(docs) + 1)),
            ),
        }
    )


def _extract_positions(entries: np.ndarray) -> np.ndarray:
    return (entries & _POSITION_MASK).view(np.int64)


def _split_requests_and_metadata(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_metadata = pc.is_valid(messages["docs"])
    return messages.filter(pc.invert(is_metadata)), messages.filter(is_metadata)


def _build_messages(
    blocks: np.ndarray,
    buckets: np.ndarray,
    entries: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array(blocks, pa.int64()),
            "bucket": pa.array(buckets, pa.int64()),
            "entries": binary_array(entries, np.asarray(offsets)),
            "counts": binary_array(counts, np.asarray(offsets)),
            "docs": pa.nulls(len(blocks), _DOCS_TYPE),
        }
    )
