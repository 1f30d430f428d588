"""Jobs that run each operator over the full tables in a data directory, using production parameters."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.context_mixing import ContextMixingModel
from starmart.llm.decontamination import find_contamination
from starmart.llm.embedding_dedup import find_near_duplicate_vectors
from starmart.llm.kernels.token_ids import TOKEN_ID_DTYPE
from starmart.llm.license_catalog import known_licenses, read_licenses
from starmart.llm.licenses import scan_licenses
from starmart.llm.packing import pack_documents
from starmart.llm.revisits import resolve_revisits
from starmart.llm.sharding import ShardTable, read_shards, write_shards
from starmart.llm.tables import read_documents, read_table
from starmart.llm.text_dedup import find_near_duplicate_groups
from starmart.llm.token_store import read_tokens, write_tokens
from starmart.llm.tokenization import tokenizer_path
from starmart.llm.toxicity import ToxicityModel
from starmart.llm.unigram import UnigramModel
from starmart.llm.warc import read_records
from starmart.sources.layers import output_path


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), width=4, threshold=0.85
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9, and flag one per group to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    matches = find_contamination(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2,048 byte-level BPE tokens, with an ``ids_crc32`` checksum per piece."""
    pieces = pack_documents(
        docs,
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=1,
        capacity=2048,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token IDs to ORC, then read them back and return each document's position and checksum."""
    path = output_path(spark, out_dir, "tokens")
    tokenizer = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype(TOKEN_ID_DTYPE)
        offsets = ids.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write documents to evenly sized shards, then read them back and return their shard assignments and checksums."""
    path = output_path(spark, out_dir, "shards")
    table = ShardTable.even(shards)
    write_shards(read_table(spark, data_dir, "documents"), path, table)
    slot = table.slot_of("doc_id").alias("slot")
    checksum = F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    return read_shards(spark, path).select("doc_id", slot, "shard", checksum)


def document_licenses(
    spark: SparkSession, data_dir: str, licenses_dir: str | None = None
) -> DataFrame:
    """Detect known license texts and notices that match all or part of each document."""
    catalog = (
        known_licenses(spark).union(read_licenses(spark, licenses_dir))
        if licenses_dir
        else None
    )
    return scan_licenses(read_documents(spark, data_dir), catalog)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models, both trained on six of seven folds."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    train_docs = docs.filter("NOT held_out")
    model = ContextMixingModel.fit(train_docs)
    baseline = UnigramModel.fit(train_docs)
    scored = baseline.score(model.score(docs)).withColumn(
        "train_tokens", F.lit(baseline.tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents in ``data_dir``, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return ToxicityModel.fit(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out fold."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        "predicted",
        "abuse",
        "mentions",
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the headers and payload of every not-modified revisit in a directory of WARC files."""
    return resolve_revisits(read_records(spark, data_dir))


JOBS = {
    job.__name__: job
    for job in (
        text_duplicate_groups,
        embedding_duplicate_groups,
        benchmark_contamination,
        packed_sequences,
        archive_revisits,
        token_files,
        document_shards,
        document_licenses,
        language_model_scores,
        toxicity_scores,
    )
}
