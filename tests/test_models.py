from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from fundgauge import api
from fundgauge.models import forecasts, styles
from fundgauge.plans.monthly import TURNOVER_COLUMN, load_monthly
from fundgauge.settings import AS_OF
from tests.support import (
    assert_same_rows,
    day,
    query_definition_rows,
    make_quote,
    rows,
    collect_as_strings,
    write_tables,
)


@pytest.fixture(scope="module")
def monthly(large_dir):
    return pd.DataFrame(
        query_definition_rows("monthly_performance", large_dir)
    ).sort_values("report_month")


@pytest.fixture(scope="module")
def profiles(monthly):
    trailing_year = monthly[
        monthly["report_month"].between(day("2023-06-01"), day("2024-05-01"))
    ]
    returns = trailing_year.pivot(
        index="fund_ticker", columns="report_month", values="nominal_return"
    )
    returns = returns[returns.nunique(axis=1) > 1].dropna().astype(float)
    return returns.sub(returns.mean(axis=1), axis=0).div(
        returns.std(axis=1, ddof=0), axis=0
    )


def profiles_of(spark, returns_by_ticker):
    months = [
        day(f"{2023 + month // 12}-{month % 12 + 1:02d}-01") for month in range(5, 17)
    ]
    records = [
        (ticker, month, Decimal(bps) / 10_000)
        for ticker, returns in returns_by_ticker.items()
        for month, bps in zip(months, returns)
    ]
    schema = "fund_ticker string, report_month date, nominal_return decimal(18,4)"
    return styles.build_return_profiles(spark.createDataFrame(records, schema), AS_OF)


def test_similar_funds_have_exact_correlations_and_high_recall(
    spark, large_dir, profiles
):
    actual = (
        api.similar_funds(spark, large_dir)
        .toPandas()
        .sort_values(["fund_ticker", "place"])
    )
    correlations = np.corrcoef(profiles) - 9 * np.eye(len(profiles))
    fund_idx, peer_idx = (
        profiles.index.get_indexer(actual[name])
        for name in ("fund_ticker", "peer_ticker")
    )
    assert actual["place"].tolist() == [1, 2, 3, 4, 5] * len(profiles)
    assert np.allclose(actual["correlation"], correlations[fund_idx, peer_idx])
    assert (actual.groupby("fund_ticker")["correlation"].diff().dropna() <= 0).all()
    assert (
        actual["correlation"] >= np.sort(correlations)[fund_idx, -5] - 0.01
    ).mean() >= 0.97


def compute_min_squared_error(points, num_restarts=60):
    rng, errors = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), 6, replace=False)]
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        errors.append(squared_distances.min(axis=1).sum())
    return min(errors)


def test_clusters_converge_with_low_squared_error(spark, large_dir, profiles):
    actual = (
        api.fund_clusters(spark, large_dir)
        .toPandas()
        .set_index("fund_ticker")
        .sort_index()
    )
    assert actual.index.tolist() == profiles.index.tolist()
    assert set(actual["cluster_id"]) == set(range(6))
    centroids = profiles.groupby(actual["cluster_id"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        actual["distance"], distances[np.arange(len(actual)), actual["cluster_id"]]
    )
    assert (distances.argmin(axis=1) == actual["cluster_id"]).mean() >= 0.99
    assert (actual["distance"] ** 2).sum() <= 1.1 * compute_min_squared_error(
        profiles.to_numpy()
    )


@pytest.mark.parametrize("shapes", [1, 2, 6, 7])
def test_style_models_handle_few_distinct_profiles(spark, shapes):
    returns_by_ticker = {"FLAT": [5] * 12, "SHORT": range(11)}
    for shape in range(shapes):
        base_returns = [(month * 7 + month * month * shape) % 13 for month in range(12)]
        returns_by_ticker |= {
            f"A{shape}": base_returns,
            f"B{shape}": [3 * bps + 17 for bps in base_returns],
        }
    profiles = profiles_of(spark, returns_by_ticker)
    clusters = dict(
        collect_as_strings(
            styles.cluster_profiles(profiles), "fund_ticker", "cluster_id"
        )
    )
    assert set(clusters.values()) == {
        str(cluster_id) for cluster_id in range(min(shapes, 6))
    }
    assert all(
        clusters[f"A{shape}"] == clusters[f"B{shape}"] for shape in range(shapes)
    )
    assert styles.find_nearest_peers(profiles).count() == 2 * shapes * min(
        5, 2 * shapes - 1
    )
    assert styles.compute_principal_components(profiles, AS_OF).count() == 12 * min(
        shapes - 1, 3
    )


def test_return_factors_match_principal_components(spark, large_dir, profiles):
    actual = api.return_factors(spark, large_dir).toPandas()
    _, singular_values, components = np.linalg.svd(
        profiles - profiles.mean(), full_matrices=False
    )
    expected = [row * np.sign(row[np.abs(row).argmax()]) for row in components[:3]]
    loadings = actual.pivot(index="factor_no", columns="report_month", values="loading")
    assert loadings.columns.tolist() == profiles.columns.tolist()
    assert np.allclose(loadings, expected)
    variance_shares = actual.groupby("factor_no")["variance_share"].first()
    assert np.allclose(
        variance_shares, (singular_values**2 / (singular_values**2).sum())[:3]
    )


def test_inflation_model_beats_base_rate_on_held_out_months(spark, large_dir, monthly):
    valid_returns = monthly.dropna(subset="real_return")
    samples = valid_returns[valid_returns.groupby("fund_ticker").cumcount() >= 3]
    samples = samples.assign(beat_inflation=samples["real_return"] > 0)
    is_training = samples["report_month"] < day("2023-07-01")
    predictions = api.beat_inflation_model(spark, large_dir).toPandas()
    columns = ["fund_ticker", "report_month", "beat_inflation"]
    assert_same_rows(
        predictions[columns].to_dict("records"),
        samples[~is_training][columns].to_dict("records"),
    )

    labels = predictions["beat_inflation"]
    probabilities = predictions["probability"]
    assert (
        probabilities[labels].to_numpy()[:, None] > probabilities[~labels].to_numpy()
    ).mean() > 0.62
    base_rate = samples[is_training]["beat_inflation"].mean()
    assert ((probabilities - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()


def test_turnover_forecast_beats_naive_baseline(spark, large_dir, monthly, tmp_path):
    traded_months = {
        (row.fund_ticker, row.report_month.year * 12 + row.report_month.month): row
        for row in monthly.rename(columns={TURNOVER_COLUMN: "turnover"}).itertuples()
        if row.turnover and row.turnover > 0
    }
    expected = [
        (
            ticker,
            row.report_month,
            row.turnover,
            traded_months[ticker, month - 1].turnover,
        )
        for (ticker, month), row in traded_months.items()
        if day("2024-01-01") <= row.report_month < day("2024-06-01")
        and all((ticker, month - lag) in traded_months for lag in (1, 2, 3))
    ]
    forecast_df = api.turnover_forecast(spark, large_dir, str(tmp_path))
    assert sorted(map(tuple, forecast_df.drop("forecast").collect())) == sorted(
        expected
    )
    metrics = forecasts.evaluate_forecasts(forecast_df)
    assert metrics["error"] < 0.9 * metrics["baseline_error"]
    entry = api.journal(spark, str(tmp_path)).first()
    assert entry["figures"] == pytest.approx(metrics) and not entry["needs_attention"]


def test_forecasts_have_no_leakage_from_target_or_later_months(spark, sample_dir):
    original_df = load_monthly(spark, sample_dir).checkpoint()
    is_on_or_after_cutoff = col("report_month") >= day("2024-03-01")
    scale_factors = {"real_return": -1, "nominal_return": -1, TURNOVER_COLUMN: 7}
    perturbed_df = original_df.withColumns(
        {
            name: col(name) * when(is_on_or_after_cutoff, factor).otherwise(1)
            for name, factor in scale_factors.items()
        }
    )
    predict_fns = [
        lambda df: forecasts.predict_beating_inflation(df, day("2023-07-01")),
        lambda df: forecasts.predict_turnover(df, day("2024-01-01"), AS_OF),
    ]
    for predict in predict_fns:
        prediction_dfs = (
            predict(df).rows.where("report_month <= '2024-03-01'")
            for df in (original_df, perturbed_df)
        )
        assert_same_rows(
            *(df.drop("beat_inflation", "actual_turnover") for df in prediction_dfs)
        )


def test_forecasts_handle_little_or_no_training_data(spark, awkward_dir):
    monthly_df = load_monthly(spark, awkward_dir).checkpoint()
    untrained_predictions = rows(
        forecasts.predict_beating_inflation(monthly_df, day("2000-01-01")).rows
    )
    assert {row["probability"] for row in untrained_predictions} == {0.5}
    naive_forecasts = rows(
        forecasts.predict_turnover(monthly_df, day("2000-01-01"), AS_OF).rows
    )
    assert naive_forecasts and all(
        row["forecast"] == float(row["previous_turnover"]) for row in naive_forecasts
    )

    constant_return_df = monthly_df.where("fund_ticker = 'F00'").withColumn(
        "real_return", lit(Decimal("0.01"))
    )
    single_class_predictions = rows(
        forecasts.predict_beating_inflation(constant_return_df, day("2023-07-01")).rows
    )
    assert single_class_predictions and all(
        0.9 < row["probability"] <= 1 for row in single_class_predictions
    )
    single_fund_forecasts = rows(
        forecasts.predict_turnover(constant_return_df, day("2021-05-01"), AS_OF).rows
    )
    assert single_fund_forecasts and all(
        0 < row["forecast"] < 100 for row in single_fund_forecasts
    )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Synthetic index-tracking funds; all but CALM have one event injected on 2023-03-31."""
    rng = np.random.default_rng(1)
    trade_dates = [day("2023-01-01") + timedelta(offset) for offset in range(180)]
    event_idx = trade_dates.index(day("2023-03-31"))
    log_returns = rng.normal(0, 0.01, len(trade_dates))
    log_returns[40] = -0.12
    index_levels = 1000 * np.exp(log_returns.cumsum())
    base_prices = index_levels / 10 * np.exp(rng.normal(0, 0.002, len(trade_dates)))
    # Each event is (price multiplier, volume multiplier, duration in days).
    events = {
        "CALM": (1, 1, 0),
        "SPLIT": (0.1, 10, 999),
        "HALVED": (0.5, 2, 999),
        "MERGED": (5, 0.2, 999),
        "CRASH": (0.5, 1, 999),
        "SLIP": (10, 1, 1),
        "NUDGE": (1.06, 1, 1),
        "ZERO": (0, 1, 1),
        "FLOOD": (1, 10**4, 1),
    }
    prices = []
    for ticker, (price_scale, volume_scale, duration) in events.items():
        for i, trade_date in enumerate(trade_dates):
            in_event_window = event_idx <= i < event_idx + duration
            close = round(base_prices[i] * (price_scale if in_event_window else 1), 4)
            volume = round(
                1000 * rng.lognormal(0, 0.3) * (volume_scale if in_event_window else 1)
            )
            prices.append(
                make_quote(
                    ticker, trade_date, close, round(close * volume, 2), volume=volume
                )
            )
    index_prices = [
        make_quote("IDX", trade_date, round(level, 2))
        for trade_date, level in zip(trade_dates, index_levels)
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        raw_fund_prices=prices,
        raw_index_prices=index_prices,
    )


def test_distinguishes_splits_from_crashes_and_bad_ticks(spark, planted_dir):
    splits = collect_as_strings(
        api.unit_splits(spark, planted_dir), "fund_ticker", "trade_date", "split_ratio"
    )
    assert sorted(splits) == [
        ("HALVED", "2023-03-31", "2.0"),
        ("MERGED", "2023-03-31", "0.2"),
        ("SPLIT", "2023-03-31", "10.0"),
    ]
    adjusted_returns = (
        api.split_adjusted_returns(spark, planted_dir).toPandas().dropna()
    )
    returns_by_ticker = adjusted_returns.pivot(
        index="report_month", columns="fund_ticker", values="adjusted_return"
    )
    for ticker in ("SPLIT", "HALVED", "MERGED"):
        assert (
            returns_by_ticker[ticker] - returns_by_ticker["CALM"]
        ).abs().max() <= Decimal("0.0001")
    no_split_returns = adjusted_returns[adjusted_returns["split_count"] == 0]
    assert no_split_returns["adjusted_return"].equals(
        no_split_returns["nominal_return"]
    )


def test_flags_only_anomalous_quotes_for_review(spark, planted_dir):
    flagged_df = api.quote_anomaly_scores(spark, planted_dir).where("needs_review")
    assert set(collect_as_strings(flagged_df, "trade_date", "is_month_end")) == {
        ("2023-03-31", "True")
    }
    assert dict(collect_as_strings(flagged_df, "fund_ticker", "reason")) == {
        **dict.fromkeys(
            ["SPLIT", "HALVED", "MERGED", "CRASH", "SLIP", "NUDGE"], "price"
        ),
        "ZERO": "no_positive_close",
        "FLOOD": "turnover",
    }
