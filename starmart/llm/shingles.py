"""Convert documents to sets of word shingles, ordered by corpus-wide document frequency."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.kernels import shingle_counts as counting
from starmart.llm.tasks import with_stable_row_ids, map_blocks

# Target bytes of input text per shingle hash bucket.
_BUCKET_TEXT_BYTES = 6 << 20


def build_shingle_sets(
    docs: DataFrame, width: int, min_shared_fraction: float
) -> DataFrame:
    """Return a unique ``row`` id, ``doc_id``, ``text_hash``, ``n_shingles`` and the ``shared`` shingles for each row.

    ``shared`` lists the shingles that also occur in another row, rarest first, and is populated only if they make up
    at least ``min_shared_fraction`` of the row's shingles. The text is never shuffled, and each shingle adds one entry
    to its bucket per block of documents, regardless of its frequency.
    """
    text_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 1
    )
    build_count_requests = partial(
        counting.ask, width, math.ceil(text_bytes / _BUCKET_TEXT_BYTES)
    )
    rows = with_stable_row_ids(docs).withColumn("text_hash", F.xxhash64("text"))

    def gather_shingles(block):
        return counting.gather_shared_shingles(min_shared_fraction, block)

    return (
        map_blocks(rows, build_count_requests, counting.MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(counting.answer, counting.MESSAGE_SCHEMA)
        .groupBy("block")
        .applyInArrow(gather_shingles, counting.SET_SCHEMA)
    )
