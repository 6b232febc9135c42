"""Validate the models against brute-force results, known parameters and held-out sessions."""

import math
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwright.models import analogs, forecasts, garch, states
from barwright.models.change_points import find_optimal_segmentation
from barwright.models.factors import compute_pca_factors
from barwright.operators.reads import filter_closed_sessions
from barwright.operators.series import sum_over_batches
from barwright.operators.sessions import aggregate_daily_sessions
from barwright.plans import models, models_sql
from barwright.plans.snapshot import AS_OF, TEST_PERIOD
from barwright.settings import HOUR
from barwright.sources.inputs import DataFolder
from tests.building import (
    START,
    bar,
    make_df,
    parse_epoch_ms,
    make_bars_with_ranges,
    parse_utc,
    values,
)
from tests.comparing import assert_same_rows, run_sql


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_analogs_match_brute_force(sessions_df, actual):
    patterns = []
    for symbol, history in (
        to_pandas(sessions_df).sort_values("open_time").groupby("symbol")
    ):
        ranges = [*history["range"], math.nan]
        times = history["open_time"].tolist()
        for end in range(10, len(ranges)):
            window = np.array(ranges[end - 10 : end])
            if window.mean() > 0:
                mean_range = window.mean()
                patterns.append(
                    (
                        symbol,
                        times[end - 1],
                        window / mean_range,
                        ranges[end] / mean_range,
                    )
                )
    patterns = pd.DataFrame(patterns, columns=["symbol", "time", "vector", "ratio"])
    queries = patterns.groupby("symbol")["vector"].last()
    actual = to_pandas(actual).sort_values("position")
    assert set(actual["symbol"]) == set(queries.index)
    for symbol, matches in actual.groupby("symbol"):
        candidates = (
            patterns[patterns["symbol"] != symbol]
            .dropna()
            .set_index(["symbol", "time"])
        )
        candidates["distance"] = np.linalg.norm(
            np.stack(candidates["vector"]) - queries[symbol], axis=1
        )
        neighbors = candidates.loc[
            list(zip(matches["match_symbol"], matches["match_time"]))
        ]
        assert neighbors.index.is_unique
        assert list(matches["distance"]) == pytest.approx(
            sorted(candidates["distance"])[:5]
        )
        assert list(matches["distance"]) == pytest.approx(list(neighbors["distance"]))
        assert list(matches["next_ratio"]) == pytest.approx(list(neighbors["ratio"]))


def test_analogs_are_exact_nearest_neighbors_with_one_or_many_cells(spark, data_dir):
    sessions_df = filter_closed_sessions(
        aggregate_daily_sessions(DataFolder(spark, data_dir).bars()), AS_OF
    )
    assert_analogs_match_brute_force(
        sessions_df, models.analog_sessions(spark, data_dir)
    )
    assert_analogs_match_brute_force(
        sessions_df, analogs.find_analogs(sessions_df, cell_candidates=8)
    )


def test_analogs_match_brute_force_with_duplicate_patterns(spark):
    ranges = {f"flat{i}": [1] * 30 for i in range(6)}
    ranges |= {"rising": range(1, 14), "just ten": range(10, 0, -1), "still": [0] * 20}
    sessions_df = aggregate_daily_sessions(
        make_df(spark, make_bars_with_ranges(ranges))
    )
    assert_analogs_match_brute_force(
        sessions_df, analogs.find_analogs(sessions_df, cell_candidates=4)
    )


def segmentation_cost(xs, bounds):
    return sum(xs[a:b].var() * (b - a) + 2 for a, b in pairwise(bounds))


def min_segmentation_cost(xs):
    min_costs = {0: 0.0}
    for end in range(5, len(xs) + 1):
        starts = [start for start in min_costs if end - start >= 5]
        min_costs[end] = min(
            min_costs[start] + segmentation_cost(xs, [start, end]) for start in starts
        )
    return min_costs.get(len(xs), segmentation_cost(xs, [0, len(xs)]))


@pytest.mark.parametrize("size", [1, 4, 5, 9, 10, 11, 23, 60])
def test_pruning_preserves_optimal_segmentation(size):
    for seed in range(25):
        rng = np.random.default_rng(seed)
        noise = rng.normal(size=size) * rng.choice([0.1, 1, 3])
        xs = noise + rng.normal(size=size).cumsum()
        bounds = find_optimal_segmentation(xs, 5, 2.0)
        assert min(np.diff(bounds)) >= min(5, size)
        assert segmentation_cost(xs, bounds) == pytest.approx(min_segmentation_cost(xs))


def test_segments_cover_all_sessions_at_minimum_cost(spark, data_dir):
    segments = to_pandas(models.range_change_points(spark, data_dir)).sort_values(
        "segment_no"
    )
    for symbol, history in (
        run_sql(models_sql.LOG_RANGES, data_dir).to_pandas().groupby("symbol")
    ):
        symbol_segments, xs = (
            segments[segments["symbol"] == symbol],
            history["x"].to_numpy(),
        )
        bounds = np.array([0, *symbol_segments["sessions"].cumsum()])
        assert bounds[-1] == len(xs)
        assert list(symbol_segments["start_time"]) == list(
            history["open_time"].iloc[bounds[:-1]]
        )
        assert list(symbol_segments["end_time"]) == list(
            history["open_time"].iloc[bounds[1:] - 1]
        )
        geometric_means = [np.exp(xs[a:b].mean()) for a, b in pairwise(bounds)]
        assert list(symbol_segments["typical_range"]) == pytest.approx(geometric_means)
        assert segmentation_cost(xs, bounds) == pytest.approx(
            min_segmentation_cost(xs), rel=1e-9
        )


def garch_loss(squared_returns, alpha, beta):
    mean = variance = sum(squared_returns) / len(squared_returns)
    total = 0.0
    for squared_return in squared_returns:
        total += math.log(variance) + squared_return / variance
        variance = mean * (1 - alpha - beta) + alpha * squared_return + beta * variance
    return total / len(squared_returns), variance


def test_garch_loss_matches_reference_and_beats_grid_search(spark, data_dir):
    returns_table = run_sql(models_sql.SQUARED_MOVES, data_dir)
    series = {row["symbol"]: row["squares"] for row in returns_table.to_pylist()}
    fits = models.garch_per_symbol(spark, data_dir).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(series)
    for fit in fits:
        squared_returns = series[fit.symbol]
        assert (fit.bars, fit.mean_square) == pytest.approx(
            (len(squared_returns), np.mean(squared_returns))
        )
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        expected = garch_loss(squared_returns, fit.alpha, fit.beta)
        assert (fit.loss, fit.next_variance) == pytest.approx(expected, rel=1e-9, abs=0)
        grid = product((0.02, 0.05, 0.1, 0.2), (0.5, 0.8, 0.9, 0.95, 0.99))
        assert (
            fit.loss
            <= min(
                garch_loss(squared_returns, alpha, persistence - alpha)[0]
                for alpha, persistence in grid
            )
            + 1e-9
        )


def test_chunked_garch_fit_matches_full_fit_and_recovers_parameters(spark):
    variance, rows = 1e-4, []
    for hour, shock in enumerate(np.random.default_rng(0).normal(size=70_000)):
        log_return = shock * math.sqrt(variance)
        rows.append(bar(hour * HOUR, (1, 2, 0.5, math.exp(log_return))))
        variance = 1e-4 * 0.03 + 0.07 * log_return**2 + 0.9 * variance
    bars_df = make_df(spark, rows)
    full_fit = garch.fit_garch(bars_df).toArrow()
    assert_same_rows(garch.fit_garch(bars_df, piece_bars=30_000), full_fit)
    (fit,) = full_fit.to_pylist()
    assert (fit["alpha"], fit["beta"]) == pytest.approx((0.07, 0.9), abs=0.015)


def held_out(predictions_df, data_dir, condition="true"):
    """Join predictions to the held-out cases, asserting a one-to-one match."""
    period_filter = f"open_time BETWEEN {parse_epoch_ms('2024-01-05 08:00')} AND {parse_epoch_ms('2024-01-29 08:00')}"
    cases_sql = (
        f"FROM ({models_sql.FORECAST_CASES}) WHERE {period_filter} AND {condition}"
    )
    cases = run_sql(cases_sql, data_dir).to_pandas()
    joined = cases.merge(
        to_pandas(predictions_df), "outer", ["symbol", "open_time"], validate="1:1"
    )
    assert not joined.isna().any(axis=None)
    return joined


@pytest.fixture
def forecast(spark, sample_dir, tmp_path):
    """Provide a function that runs a forecast query and returns its predictions and saved scores."""

    def run(query):
        path = str(tmp_path / "scores")
        return (
            query(spark, sample_dir, scores_path=path),
            spark.read.parquet(path).first(),
        )

    return run


def test_range_forecast_beats_last_session_baseline(forecast, sample_dir):
    predictions_df, scores = forecast(models.range_forecast)
    cases = held_out(predictions_df, sample_dir)
    assert list(cases["actual"]) == pytest.approx(list(cases["y"]))
    assert list(cases["baseline"]) == pytest.approx(
        [history[-1] for history in cases["earlier"]]
    )
    mae, baseline_mae = (
        (cases[column] - cases["y"]).abs().mean()
        for column in ("predicted", "baseline")
    )
    assert mae < 0.95 * baseline_mae
    assert list(scores) == pytest.approx([len(cases), mae, baseline_mae])


def test_forecast_bands_cover_most_sessions_and_beat_rolling_percentiles(
    forecast, sample_dir
):
    predictions_df, scores = forecast(models.range_band_forecast)
    cases = held_out(predictions_df, sample_dir)
    quantiles = np.array([0.1, 0.5, 0.9])
    actual = cases[["y"]].to_numpy()

    def pinball_loss(bands):
        return np.maximum(
            quantiles * (actual - bands), (quantiles - 1) * (actual - bands)
        ).sum()

    bands = cases[["p10", "p50", "p90"]].to_numpy()
    assert (bands >= 0).all() and (np.diff(bands) >= 0).all()
    coverage = cases["y"].between(cases["p10"], cases["p90"]).mean()
    losses = pinball_loss(bands), pinball_loss(
        np.quantile(np.stack(cases["earlier"]), quantiles, axis=1).T
    )
    assert 0.68 <= coverage <= 0.93 and losses[0] < losses[1]
    assert scores.coverage == pytest.approx(coverage)
    assert (scores.loss, scores.baseline_loss) == pytest.approx(losses)


def test_breakout_classifier_auc_and_brier_score_on_held_out_sessions(
    forecast, sample_dir
):
    predictions_df, scores = forecast(models.breakout_classifier)
    cases = held_out(predictions_df, sample_dir, "has_early_bar")
    threshold = np.quantile(np.stack(cases["earlier"]), 0.75, axis=1)
    assert list(cases["breakout"]) == list(cases["y"] > threshold * (1 + 1e-9))
    positives, negatives = (
        cases["probability"][cases["breakout"] == label].to_numpy()
        for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() > 0.7
    brier_score = ((cases["probability"] - cases["breakout"]) ** 2).mean()
    assert (
        pytest.approx(brier_score)
        == scores.mean_squared_error
        < scores.baseline_mean_squared_error
    )


@pytest.mark.parametrize(
    ("learn", "visible_hours", "column"),
    [
        (forecasts.forecast_ranges, 0, "predicted"),
        (forecasts.forecast_bands, 0, "p90"),
        (forecasts.forecast_breakouts, 6, "probability"),
    ],
)
def test_forecasts_have_no_lookahead_bias(
    spark, rough_dir, learn, visible_hours, column
):
    session_open = parse_epoch_ms("2024-01-05 08:00")
    bars_df = DataFolder(spark, rough_dir).bars()
    is_future = F.col("open_time") >= session_open + visible_hours * HOUR
    perturbed_df = bars_df.withColumn(
        "high_price", F.col("high_price") * F.when(is_future, 1.5).otherwise(1)
    )
    is_first_day = F.col("open_time") == session_open
    original, perturbed = (
        values(learn(df, TEST_PERIOD).predictions.where(is_first_day), "symbol", column)
        for df in (bars_df, perturbed_df)
    )
    assert original == perturbed and all(
        0 <= prediction < math.inf for _, prediction in original
    )
    assert len(original) > 3


@pytest.mark.parametrize("training_days", [0, 1, 5])
def test_forecasts_handle_little_or_no_training_data(spark, training_days):
    bars_df = make_df(
        spark, make_bars_with_ranges({"steady": [0.5] * 25, "still": [0] * 25})
    )
    hold_out = forecasts.HoldOut(
        parse_utc(f"2024-01-{15 + training_days} 08:00"), parse_utc("2024-03-01")
    )
    expected = pytest.approx([0] * (11 - training_days) + [0.5] * (11 - training_days))
    assert (
        values(forecasts.forecast_ranges(bars_df, hold_out).predictions, "predicted")
        == expected
    )
    assert (
        values(forecasts.forecast_bands(bars_df, hold_out).predictions, "p50")
        == expected
    )
    probabilities = values(
        forecasts.forecast_breakouts(bars_df, hold_out).predictions, "probability"
    )
    assert all(0 <= probability <= 0.5 for probability in probabilities)


def test_clusters_converge_without_increasing_initial_inertia(
    spark, data_dir, tmp_path
):
    reference = run_sql(models_sql.HOURLY_MEDIANS, data_dir).to_pandas()
    assignments = to_pandas(
        models.intraday_clusters(spark, data_dir, str(tmp_path / "clusters"))
    )
    assignments = assignments.sort_values("symbol", ignore_index=True)
    medians = np.stack(reference["medians"])
    points = pd.DataFrame(medians / medians.mean(axis=1, keepdims=True))
    assert list(assignments["symbol"]) == list(reference["symbol"])
    assert list(assignments["peak_hour"]) == list(medians.argmax(axis=1))

    def centroid_distances(labels):
        return np.linalg.norm(points - points.groupby(labels).transform("mean"), axis=1)

    centroids = points.groupby(assignments["cluster_id"]).mean().to_numpy()
    min_distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2).min(
        axis=1
    )
    assert list(assignments["distance"]) == pytest.approx(
        centroid_distances(assignments["cluster_id"])
    )
    assert list(assignments["distance"]) == pytest.approx(min_distances)
    assert (min_distances**2).sum() <= (
        centroid_distances(assignments["peak_hour"] // 6) ** 2
    ).sum() + 1e-12
    saved_clusters = to_pandas(
        spark.read.parquet(str(tmp_path / "clusters"))
    ).sort_values("cluster_id")
    assert np.stack(saved_clusters["mean_profile"]) == pytest.approx(centroids)
    assert list(saved_clusters["symbols"]) == list(
        assignments.groupby("cluster_id").size()
    )


def test_pca_factors_match_full_svd(spark, data_dir):
    sessions = run_sql(models_sql.LOG_RANGES, data_dir).to_pandas()
    matrix = sessions.pivot(index="symbol", columns="open_time", values="x")
    matrix = matrix[matrix.count(axis=1) >= 30].dropna(axis=1, how="all")
    centred = matrix.sub(matrix.mean(axis=1), axis=0).fillna(0).to_numpy()
    actual = to_pandas(models.volatility_factors(spark, data_dir))
    weights = actual.pivot(index="open_time", columns="factor_no", values="weight")
    variance_ratios = actual.groupby("factor_no")["explained_share"].first().to_numpy()
    sum_of_squares = (centred**2).sum()
    assert list(weights.index) == list(matrix.columns)
    assert weights.to_numpy().T @ weights.to_numpy() == pytest.approx(
        np.eye(3), abs=1e-9
    )
    assert variance_ratios == pytest.approx(
        ((centred @ weights.to_numpy()) ** 2).sum(axis=0) / sum_of_squares
    )
    assert variance_ratios == pytest.approx(
        np.linalg.svd(centred)[1][:3] ** 2 / sum_of_squares, rel=1e-4
    )


@pytest.mark.parametrize(("ranges", "factors"), [([0.1] * 30, []), (range(1, 31), [1])])
def test_pca_drops_factors_with_zero_explained_variance(spark, ranges, factors):
    sessions_df = aggregate_daily_sessions(
        make_df(spark, make_bars_with_ranges({"A": ranges, "B": ranges}))
    )
    assert (
        values(
            compute_pca_factors(sessions_df).select("factor_no").distinct(), "factor_no"
        )
        == factors
    )


def test_hmm_recovers_hidden_states_and_transition_probabilities(spark):
    rng = np.random.default_rng(0)
    switch_probs = (0.04, 0.15)
    true_states, ranges = [], {}
    for i in range(20):
        path = [0]
        for _ in range(249):
            path.append(path[-1] ^ (rng.random() < switch_probs[path[-1]]))
        true_states += path
        ranges[f"S{i:02d}"] = np.exp(rng.normal(np.array(path), 0.3) - 2 - i / 5)
    model, states_df = states.fit_hmm(
        aggregate_daily_sessions(make_df(spark, make_bars_with_ranges(ranges)))
    )
    labelled = to_pandas(states_df).sort_values(["symbol", "open_time"])
    assert 1 - model.transitions.diagonal() == pytest.approx(switch_probs, rel=0.25)
    assert (
        (labelled["state"] == "turbulent") == np.array(true_states, bool)
    ).mean() > 0.95


def test_hmm_posteriors_match_brute_force_path_enumeration(spark):
    ranges = {
        "A": [0.1, 0.12, 0.5, 0.3, 0.6, 0.1],
        "B": [0.2],
        "C": [0.3, 0.1, 0.2, 0.15],
    }
    sessions_df = aggregate_daily_sessions(
        make_df(spark, make_bars_with_ranges(ranges))
    )
    model, states_df = states.fit_hmm(sessions_df, tolerance=math.inf)
    for symbol, symbol_ranges in ranges.items():
        xs = np.log(symbol_ranges) - np.log(symbol_ranges).mean()
        paths = np.array(list(product((0, 1), repeat=len(xs))))
        transition_probs = model.transitions[paths[:, :-1], paths[:, 1:]]
        weights = model.initial[paths[:, 0]] * transition_probs.prod(1)
        weights *= np.exp(
            -((xs - model.means[paths]) ** 2) / (2 * model.variance)
        ).prod(1)
        posteriors = values(
            states_df.where(F.col("symbol") == symbol), "open_time", "p_turbulent"
        )
        assert [p for _, p in posteriors] == pytest.approx(
            weights @ paths / weights.sum()
        )


def test_every_nonzero_range_session_has_state_probabilities(spark, data_dir):
    actual = to_pandas(models.hidden_volatility_states(spark, data_dir))
    assert len(actual) == run_sql(models_sql.LOG_RANGES, data_dir).num_rows
    assert list(actual["p_calm"] + actual["p_turbulent"]) == pytest.approx(
        [1] * len(actual)
    )
    median_range = actual.groupby("symbol")["relative_range"].transform("median")
    normalized_range = actual["relative_range"] / median_range
    assert normalized_range.groupby(actual["state"]).median().is_monotonic_increasing


def test_state_probabilities_sum_to_one_with_extreme_outlier(spark):
    rows = make_bars_with_ranges(
        {symbol: [0.1, 0.2, 0.5, 0.3] * 5 for symbol in "ABCDEFGH"}
    )
    rows.append(bar(START - HOUR, (1e-300, 1e300, 1e-300, 1)))
    _, states_df = states.fit_hmm(aggregate_daily_sessions(make_df(spark, rows)))
    assert states_df.where(
        "p_calm + p_turbulent BETWEEN 0.999 AND 1.001"
    ).count() == len(rows)


def test_fit_hmm_raises_when_not_converged(spark):
    sessions_df = aggregate_daily_sessions(
        make_df(spark, make_bars_with_ranges({"A": [0.1, 0.2, 0.5]}))
    )
    with pytest.raises(ArithmeticError, match="settle"):
        states.fit_hmm(sessions_df, max_passes=1)


def test_sum_over_batches_raises_on_nan_partial_sum(spark):
    with pytest.raises(ArithmeticError, match="finite"):
        sum_over_batches(
            spark.range(100), lambda batch: np.where(batch.id, 1, np.nan).sum(), (1,)
        )
