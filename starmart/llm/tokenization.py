"""Locate tokenizer files and broadcast them to executors."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from starmart.llm.kernels.token_ids import TokenEncoder

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Encode:
    """Return an executor-side function that encodes texts as token ids and offsets, appending ``end_id`` to each text.

    Only the driver needs the file. The broadcast size is fixed by the vocabulary, and each worker reuses its word
    cache across tasks.
    """
    encoder = spark.sparkContext.broadcast(
        TokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return encoder.value.encode(texts, end_id)

    return encode
