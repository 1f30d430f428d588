"""Tests for ORC token file round trips and metadata-based data skipping."""

import random
import zlib
from itertools import accumulate

import numpy as np
from pyarrow import orc
from xxhash import xxh64_digest

from starmart.llm import queries
from starmart.llm.token_store import ROW_INDEX_STRIDE, read_tokens, write_tokens
from starmart.llm.tokenization import tokenizer_path
from tests.llm import plain
from tests.support import assert_same_rows, setting

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def text_hash(text):
    return int.from_bytes(xxh64_digest(text.encode(), seed=42), signed=True)


def build_expected_rows(sorted_rows):
    token_ids = plain.tokenize_texts(
        WORD_LEVEL_TOKENIZER, [text for _, text in sorted_rows], 2
    )
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(sorted_rows, starts, token_ids)
    ]


def test_round_trip_preserves_token_ids_and_document_order_across_files(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [
        *plain.EDGE_CASE_TEXTS,
        plain.generate_text(rng, 100_000),
        *(plain.generate_text(rng, length) for length in range(200)),
    ]
    sorted_rows = [
        (None, "no id"),
        *((-5, text) for text in sorted("aabcd", key=text_hash)),
        *enumerate(texts),
    ]
    docs = plain.create_documents_df(
        spark, rng.sample(sorted_rows, len(sorted_rows))
    ).selectExpr("*", "1 AS part", "2 AS ids")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_tokens(
            docs, str(tmp_path), tokenizer_path(WORD_LEVEL_TOKENIZER), end_id=2
        )

    assert_same_rows(
        read_tokens(spark, str(tmp_path)), build_expected_rows(sorted_rows)
    )
    files = sorted(tmp_path.rglob("*.orc"))
    assert len(files) > 1
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == [doc_id for doc_id, _ in sorted_rows]


def test_skewed_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    docs = spark.range(4000, numPartitions=8).selectExpr(
        "7 AS doc_id", "'the same' AS text"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_tokens(
            docs, str(tmp_path), tokenizer_path(WORD_LEVEL_TOKENIZER), end_id=2
        )

    assert_same_rows(
        read_tokens(spark, str(tmp_path)), build_expected_rows([(7, "the same")] * 4000)
    )
    assert max(orc.ORCFile(file).nrows for file in tmp_path.rglob("*.orc")) <= 1000


def test_point_lookup_scans_one_row_group_and_none_for_missing_id(spark, tmp_path):
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_tokens(
        docs,
        str(tmp_path),
        tokenizer_path(WORD_LEVEL_TOKENIZER),
        end_id=2,
        stripe_bytes=1 << 16,
    )
    assert max(orc.ORCFile(file).nstripes for file in tmp_path.rglob("*.orc")) > 1

    def count_matched_and_scanned_rows(doc_id):
        filtered_df = read_tokens(spark, str(tmp_path)).filter(f"doc_id = {doc_id}")
        rows = filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(rows), scan.metrics().apply("numOutputRows").value()

    n_matched, n_scanned = count_matched_and_scanned_rows(20_500)
    assert n_matched == 1 and n_scanned <= ROW_INDEX_STRIDE
    assert count_matched_and_scanned_rows(20_501) == (0, 0)


def test_empty_corpus_overwrites_existing_store(spark, tmp_path):
    for rows in ([(1, "one")], []):
        write_tokens(
            plain.create_documents_df(spark, rows),
            str(tmp_path),
            tokenizer_path(WORD_LEVEL_TOKENIZER),
            end_id=2,
        )
        assert len(read_tokens(spark, str(tmp_path)).collect()) == len(rows)


def test_job_returns_token_offsets_and_checksums_for_sample_data(spark, sample_dir):
    expected = build_expected_rows(
        sorted(plain.table(sample_dir, "documents", "doc_id", "text"))
    )
    result_df = queries.token_files(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )
    assert_same_rows(
        result_df,
        [(*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected],
    )
