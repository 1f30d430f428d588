"""Tests for the filtering behavior of each corpus pipeline stage."""

import random

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.support import assert_same_rows, create_df

# Includes extra columns whose names collide with the operators' output columns.
SCHEMA = "doc_id bigint, text string, score string, contaminated string, doc string"


def build_stage_test_rows(sample_dir):
    """Return rows that pass every stage, and a mapping from each filter stage to the rows it should drop."""
    rng = random.Random(1)
    clean_texts = [plain.generate_text(rng, 200) for _ in range(5)]
    benchmark_text = plain.table(sample_dir, "benchmark", "text")[0][0]
    # The toxic text is synthetic test data.
    dropped_by_stage = {
        "toxicity": [
            (
                100,
                f"{plain.generate_text(rng, 30)} stupid worthless idiot, pathetic loser",
            )
        ],
        "near_duplicates": [
            (101, clean_texts[0]),
            (102, plain.replace_random_words(rng, clean_texts[1], 2)),
            (2, clean_texts[2]),
        ],
        "decontamination": [
            (103, f"{plain.generate_text(rng, 100)}\n{benchmark_text}")
        ],
    }
    return [
        *enumerate([*clean_texts, None, "", plain.generate_text(rng, 50_000)]),
        (None, "no id"),
    ], dropped_by_stage


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, sample_dir):
    valid_rows, dropped_by_stage = build_stage_test_rows(sample_dir)

    def to_df(rows):
        return create_df(spark, [(*row, "a", None, "c") for row in rows], SCHEMA)

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = to_df(valid_rows + sum(dropped_by_stage.values(), []))
        del dropped_by_stage[name]
        filtered_df = stage(spark, docs, sample_dir)
        assert filtered_df.dtypes == docs.dtypes
        assert_same_rows(
            filtered_df, to_df(valid_rows + sum(dropped_by_stage.values(), []))
        )

    chunks = corpus_pipeline.pack(spark, to_df(valid_rows), sample_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == {doc_id for doc_id, _ in valid_rows}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, sample_dir, stage):
    assert stage(spark, create_df(spark, [], SCHEMA), sample_dir).collect() == []


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, sample_dir):
    packed_counts = dict(
        corpus_pipeline.run(spark, sample_dir).groupBy("doc_id").sum("length").collect()
    )
    rows = plain.table(sample_dir, "documents", "doc_id", "text")
    retained_rows = [row for row in rows if row[0] in packed_counts]

    assert 0.6 * len(rows) < len(retained_rows) < len(rows)
    assert all(
        doc_id == component_id
        for doc_id, _, component_id in plain.group_by_jaccard_similarity(
            retained_rows, 5, "0.8"
        )
    )
    benchmark_rows = plain.table(sample_dir, "benchmark", "item_id", "text")
    assert not any(
        hit for _, _, hit, _ in plain.contamination(retained_rows, benchmark_rows, 10)
    )
    lengths = map(
        len,
        plain.tokenize_texts(
            "byte_bpe_50k.json", [text for _, text in retained_rows], 1
        ),
    )
    assert [packed_counts[doc_id] for doc_id, _ in retained_rows] == list(lengths)
