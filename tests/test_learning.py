"""Tests for the ML models: holdout accuracy, temporal data leakage and exact fits."""

import json
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from hallscope import Tables, plans
from hallscope.defaults import HOLDOUT_START
from hallscope.operators.clustering import with_clusters
from tests.helpers import (
    assert_same_rows,
    parse_date,
    make_df,
    with_row_ids,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def read_quality_report(model_dir: Path) -> dict:
    (path,) = model_dir.glob("*/quality/*.json")
    return json.loads(path.read_text())


def test_classifier_detects_high_settings_on_holdout(spark, medium_data, tmp_path):
    predictions = plans.setting_classifier(
        spark, medium_data, out_dir=tmp_path
    ).toPandas()
    assert (
        predictions.p_high.between(0, 1).all()
        and predictions.predicted_setting.between(1, 6).all()
    )
    labelled = predictions.dropna()
    is_high = labelled.known_setting >= 5
    assert len(labelled) >= 500
    assert roc_auc(is_high, labelled.p_high) >= 0.85
    assert labelled.p_high.mean() == pytest.approx(is_high.mean(), abs=0.03)
    metrics = read_quality_report(tmp_path / "setting_classifier")
    assert metrics["roc_auc"] == pytest.approx(
        roc_auc(is_high, labelled.p_high), abs=1e-3
    )
    assert (tmp_path / "setting_classifier" / "000001" / "model" / "metadata").is_dir()


def test_holdout_labels_do_not_leak_into_classifier(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    relabelled = when(col("play_date") >= HOLDOUT_START, 6).otherwise(col("setting_no"))
    modified_tables = tables.replace(
        setting_labels=tables["setting_labels"].withColumn("setting_no", relabelled)
    )
    predictions = (
        plans.setting_classifier(spark, data) for data in (tables, modified_tables)
    )
    assert_same_rows(*(df.drop("known_setting").collect() for df in predictions))


def test_classifier_trained_on_single_class_predicts_that_class(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    single_class_tables = tables.replace(
        setting_labels=tables["setting_labels"].withColumn("setting_no", lit(1))
    )
    assert set(
        collect_sorted_tuples(
            plans.setting_classifier(spark, single_class_tables),
            "predicted_setting",
            "p_high",
        )
    ) == {(1, 0.0)}


def test_forecast_beats_random_baseline_on_holdout(spark, medium_data, tmp_path):
    forecasts = (
        plans.next_day_hit_forecast(spark, medium_data, out_dir=tmp_path)
        .toPandas()
        .sort_values("result_id")
    )
    hit_expr = "coalesce(game >= 5000 AND 20 * medals >= 3 * game, false)"
    labels_query = f"SELECT {hit_expr} FROM results WHERE play_date >= '2026-03-01'"
    assert (
        forecasts.hit.tolist()
        == run_sql(medium_data, f"{labels_query} ORDER BY result_id")[0].to_pylist()
    )
    assert forecasts.p_hit.between(0, 1).all()
    assert roc_auc(forecasts.hit, forecasts.p_hit) >= 0.62
    assert forecasts.p_hit.mean() == pytest.approx(forecasts.hit.mean(), abs=0.02)
    assert read_quality_report(tmp_path / "hit_forecast")["n_rows"] == len(forecasts)


@pytest.mark.parametrize("cut", [HOLDOUT_START, parse_date("2026-03-10")])
def test_same_day_and_future_results_do_not_leak_into_forecast(
    spark, awkward_data, cut
):
    tables = Tables(spark, awkward_data)
    forced_hit_cols = {
        name: when(col("play_date") >= cut, 9000).otherwise(col(name))
        for name in ("game", "medals")
    }
    modified_tables = tables.replace(
        results=tables["results"].withColumns(forced_hit_cols)
    )
    cutoff_filter = col("play_date") <= cut
    forecasts = (
        plans.next_day_hit_forecast(spark, data).where(cutoff_filter)
        for data in (tables, modified_tables)
    )
    assert_same_rows(*(df.drop("hit").collect() for df in forecasts))


def test_payout_constants_match_numpy_least_squares(spark, medium_data):
    valid_results = run_sql(
        medium_data,
        "FROM results WHERE game BETWEEN 1 AND 20000 AND bb >= 0 AND rb >= 0 "
        "AND medals <> 0 AND abs(medals) <= 3 * game",
    ).to_pandas()
    expected = []
    for model_id, group in valid_results.groupby("model_id"):
        features = group[["bb", "rb", "game"]].to_numpy(float)
        payouts = (group.medals + 3 * group.game).to_numpy(float)
        coefficients = np.linalg.lstsq(features, payouts)[0]
        fit = (
            *coefficients,
            np.sqrt(np.mean((payouts - features @ coefficients) ** 2)),
        )
        gram_matrix = features.T @ features
        is_fitted = (
            len(group) >= 30
            and np.linalg.det(gram_matrix) > 1e-6 * gram_matrix.diagonal().prod()
        )
        expected.append(
            (model_id, len(group), is_fitted, *(fit if is_fitted else [None] * 4))
        )
    assert_same_rows(plans.payout_constants_fit(spark, medium_data).collect(), expected)


def test_payout_fit_recovers_exact_coefficients_and_skips_small_or_singular_inputs(
    spark, tmp_path
):
    rng, rows = random.Random(6), []
    for model_id, n_rows, max_rb in [(1, 30, 9), (2, 29, 9), (3, 50, 0)]:
        for unit in range(n_rows):
            game = rng.randrange(2001, 9000, 2)
            bb = rng.randint(0, 9)
            rb = rng.randint(0, max_rb)
            rows.append(
                (
                    1,
                    model_id,
                    unit,
                    parse_date("2026-03-01"),
                    game,
                    bb,
                    rb,
                    240 * bb + 96 * rb - game,
                )
            )
    exact_fit, small_sample_fit, singular_fit = collect_sorted_tuples(
        plans.payout_constants_fit(
            spark, write_tables(tmp_path, results=with_row_ids(rows))
        )
    )
    assert exact_fit[2] and exact_fit[3:] == pytest.approx((240, 96, 2, 0), abs=1e-8)
    assert small_sample_fit[2:] == singular_fit[2:] == (False, *[None] * 4)


def test_halls_are_assigned_to_nearest_centroid(spark, setting, medium_data):
    query = "SELECT *, day(play_date) % 10 AS digit FROM results WHERE game > 0 AND medals IS NOT NULL"
    results = run_sql(medium_data, query)
    sums = results.to_pandas().pivot_table(
        ["medals", "game"], "hall_id", "digit", "sum"
    )
    profiles = (
        (sums.medals / sums.game).sub(
            sums.medals.sum(axis=1) / sums.game.sum(axis=1), axis=0
        )
        / 3
    ).fillna(0)
    clusters = (
        plans.hall_profile_clusters(spark, medium_data)
        .toPandas()
        .set_index("hall_id")
        .sort_index()
    )
    centroids = profiles.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert clusters.cluster_no.tolist() == distances.argmin(axis=1).tolist()
    assert clusters.distance.tolist() == pytest.approx(distances.min(axis=1))
    assert clusters.best_digit.tolist() == profiles.idxmax(axis=1).tolist()
    assert clusters.best_lift.tolist() == pytest.approx(profiles.max(axis=1).tolist())

    setting("spark.sql.adaptive.enabled", False)
    clusters_without_aqe = collect_sorted_tuples(
        plans.hall_profile_clusters(spark, medium_data), "hall_id", "cluster_no"
    )
    assert clusters_without_aqe == list(clusters.cluster_no.items())


@pytest.mark.parametrize(("distinct", "expected"), [(1, 1), (3, 3), (9, 4)])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct, expected):
    points_df = make_df(
        spark,
        [(0, [0.1 * (n % distinct), 0.1]) for n in range(27)],
        "seed BIGINT, point ARRAY<DOUBLE>",
    )
    clustered_df = with_clusters(points_df, "point", 2, "seed", k=4)
    assert collect_sorted_tuples(clustered_df.select("cluster_no").distinct()) == [
        (cluster_no,) for cluster_no in range(expected)
    ]
    assert clustered_df.select("point", "cluster_no").distinct().count() == distinct
