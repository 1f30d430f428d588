"""Tests for model accuracy on held-out sample rows and model behaviour on edge-case and empty tables."""

import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import learning
from starmart.plans.learning.amounts import estimate_amounts
from starmart.plans.learning.classification import predict_codes
from starmart.plans.learning.examples import load_examples
from starmart.plans.learning.forecast import forecast_year
from tests.support import assert_same_rows, create_df, run_duckdb_query, write_tables


def test_classifier_held_out_accuracy_is_at_least_75_percent(spark, sample_dir):
    rows = (
        learning.classification_prediction(spark, sample_dir)
        .filter("held_out AND known_code IS NOT NULL")
        .collect()
    )
    assert len(rows) >= 500
    assert np.mean([row.predicted_code == row.known_code for row in rows]) >= 0.75


def test_classifier_excludes_held_out_rows_from_training(spark):
    df = create_df(
        spark,
        [
            ("ponte", "z2", False),
            ("corso", "", False),
            ("corso", "", False),
            (None, None, False),
        ]
        + [("PONTE", "z9", True)] * 5,
        "subject string, id_classificazione_incarico string, held_out boolean",
    )
    predictions = predict_codes(df).select("subject", "predicted_code").distinct()
    assert_same_rows(
        predictions, [("ponte", "z2"), ("PONTE", "z2"), ("corso", ""), (None, "")]
    )
    assert_same_rows(
        predict_codes(df.filter("held_out")).select("predicted_code"), [(None,)] * 5
    )


def test_amount_estimates_beat_median_baseline(spark, sample_dir):
    rows = (
        learning.missing_amount_estimate(spark, sample_dir)
        .filter("importo > 0")
        .collect()
    )
    median = np.median([float(row.importo) for row in rows if not row.held_out])
    amounts, estimates = np.log(
        [(float(row.importo), row.estimated_importo) for row in rows if row.held_out]
    ).T
    assert (
        np.abs(estimates - amounts).mean()
        <= 0.7 * np.abs(np.log(median) - amounts).mean()
    )


def test_estimates_every_row_without_leaking_held_out_amounts(spark, awkward_dir):
    examples = load_examples(spark, awkward_dir)
    masked = examples.withColumn(
        "importo", F.when(~F.col("held_out"), F.col("importo"))
    )
    actual, expected = (
        sorted(row.estimated_importo for row in estimate_amounts(df).collect())
        for df in (examples, masked)
    )
    assert all(0 < estimate < math.inf for estimate in actual)
    assert actual == pytest.approx(expected)
    assert (
        estimate_amounts(examples.filter("held_out"))
        .filter("estimated_importo IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize("amount", [1, 250])
def test_models_handle_single_training_example(spark, tmp_path, amount):
    row = {
        "id": 1,
        "importo": Decimal(amount),
        "classificazione_incarichi": "z2",
        "oggetto": "ponte",
    }
    data_dir = write_tables(
        tmp_path, collaborazione=[row | {"ragione_sociale": "ditta"}]
    )
    assert (
        learning.classification_prediction(spark, data_dir).first().predicted_code
        == "z2"
    )
    assert learning.missing_amount_estimate(
        spark, data_dir
    ).first().estimated_importo == pytest.approx(amount)
    assert learning.contractor_segments(spark, data_dir).first().segment == 0
    assert learning.subject_themes(spark, data_dir).first().keywords == "ponte"


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    rows = learning.contractor_segments(spark, sample_dir).collect()
    features = np.log1p(
        [(row.assignments, float(row.importo), row.units) for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (features**2).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    query = "SELECT nome_struttura, month(giorno_inizio) FROM fact_rows WHERE year(giorno_inizio) = 2023"
    prior_year = Counter(run_duckdb_query(sample_dir, query))
    rows = learning.unit_awards_forecast(spark, sample_dir).collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    baseline_sse = sum(
        (prior_year[row.nome_struttura, row.month_start.month] - row.assignments) ** 2
        for row in rows
    )
    assert (
        sum((row.forecast - row.assignments) ** 2 for row in rows) <= 0.8 * baseline_sse
    )


def test_forecast_extrapolates_trend_without_leaking_target_year(spark):
    history = [
        ("unit", date(year, 3, 1), n)
        for year, n in {2021: 10, 2022: 20, 2023: 30, 2024: 999}.items()
    ]
    monthly = create_df(
        spark, history, "nome_struttura string, month_start date, assignments bigint"
    )
    expected = [
        ("unit", date(2024, month, 1), 40.0 if month == 3 else 0.0)
        for month in range(1, 13)
    ]
    assert_same_rows(forecast_year(monthly, 2024), expected)


def test_theme_totals_match_fact_totals(spark, data_dir):
    totals = learning.subject_themes(spark, data_dir).agg(
        F.zeroifnull(F.sum("assignments")), F.sum("importo")
    )
    assert_same_rows(
        totals,
        run_duckdb_query(data_dir, "SELECT count(*), sum(importo) FROM fact_rows"),
    )


def test_unsupervised_themes_subdivide_classification_codes(spark, sample_dir):
    themes = learning.subject_themes(spark, sample_dir).filter("theme >= 0").collect()
    assert len(themes) >= 2 * len({row.main_code for row in themes})
    assert (
        np.average(
            [row.main_code_share for row in themes],
            weights=[row.assignments for row in themes],
        )
        >= 0.6
    )


def test_clustering_recovers_many_small_themes(spark, tmp_path):
    rng = random.Random(1)

    def random_word():
        return "".join(rng.choices("bcdfglmnprstvz", k=9))

    vocabularies = {
        f"code {number}": [random_word() for _ in range(6)] for number in range(150)
    }
    subjects = [
        (code, " di ".join(rng.sample(words, 3)))
        for code, words in vocabularies.items()
        for _ in range(30)
    ]
    subjects += [("wordless", "Incarico di lotto 3"), ("wordless", None)]
    rows = [
        {"importo": Decimal(1), "classificazione_incarichi": code, "oggetto": text}
        for code, text in subjects
    ]
    themes = learning.subject_themes(
        spark, write_tables(tmp_path, collaborazione=rows), themes=150
    ).collect()

    assert [(row.main_code, row.assignments) for row in themes if row.theme < 0] == [
        ("wordless", 2)
    ]
    assert (
        len(
            {
                row.main_code
                for row in themes
                if row.theme >= 0 and row.main_code_share == 1
            }
        )
        >= 135
    )


def test_classifier_respects_max_codes(spark):
    examples = (
        [("ponte", "z2", False)] * 3
        + [("corso", "z3", False)] * 2
        + [("corso serale", "z3 ", False)]
    )
    df = create_df(
        spark,
        examples,
        "subject string, id_classificazione_incarico string, held_out boolean",
    )
    assert Counter(
        row.predicted_code for row in predict_codes(df, max_codes=2).collect()
    ) == {"z2": 3, "z3": 3}
