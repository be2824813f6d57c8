"""Public API. Each report and job takes a SparkSession and a data folder and returns a DataFrame.

Jobs that write also take an ``output_dir``: pass the data folder to update it in place, or omit it
for a dry run in a scratch folder.
"""

from fundgauge.jobs.fetch import fetch_index, fetch_listing, fetch_macro, fetch_prices
from fundgauge.jobs.ingest import (
    ingest_fund_prices,
    ingest_index_prices,
    ingest_macro,
    ingest_registry,
)
from fundgauge.jobs.journal import journal
from fundgauge.jobs.maintenance import (
    cast_rejects,
    compact_raw_prices,
    obsolete_folders,
)
from fundgauge.jobs.merge import mart_incremental_merge, staged_prices_upsert
from fundgauge.jobs.publish import (
    monthly_performance,
    quality_report,
    stg_fund_info,
    stg_fund_prices,
    stg_index_prices,
    stg_macro,
)
from fundgauge.jobs.refresh import daily_refresh
from fundgauge.jobs.reload import reload_price_ranges
from fundgauge.jobs.sync import sync_prices
from fundgauge.models.anomalies import quote_anomaly_scores
from fundgauge.models.forecasts import beat_inflation_model, turnover_forecast
from fundgauge.models.splits import split_adjusted_returns, unit_splits
from fundgauge.models.styles import fund_clusters, return_factors, similar_funds
from fundgauge.plans.calculator import (
    calculator_vs_benchmark,
    fund_fact_sheets,
    investment_calculator,
    savings_plan,
    savings_plan_yield,
)
from fundgauge.plans.charts import (
    basket_curves,
    benchmark_series,
    comparison_curves,
    fund_performance,
    leader_curves,
    pair_correlations,
)
from fundgauge.plans.distortions import stale_funds, survivorship_bias, twin_funds
from fundgauge.plans.estimates import (
    approx_active_funds,
    approx_heavy_tickers,
    approx_return_quantiles,
)
from fundgauge.plans.feeds import (
    feed_health,
    feed_reconciliation,
    json_block_rows,
    paged_scan,
    sync_plan,
)
from fundgauge.plans.lineage import lineage_returns
from fundgauge.plans.market import market_breadth, rank_transitions, turnover_rollup
from fundgauge.plans.monthly import fund_month_end, index_month_end
from fundgauge.plans.periods import (
    calendar_year_returns,
    fund_growth_curve,
    holding_period_outcomes,
    return_reconciliation,
    rolling_year_returns,
)
from fundgauge.plans.prices import (
    daily_price_grid,
    daily_returns,
    fund_liquidity,
    monthly_price_bars,
    price_gaps,
    price_jumps,
)
from fundgauge.plans.quality import (
    check_not_null,
    check_relationships,
    check_unique,
    quote_consistency,
)
from fundgauge.plans.rankings import (
    compound_by_fund,
    leader_follow_through,
    ranking_history,
    ranking_tables,
    top_funds,
    top_funds_by_request,
)
from fundgauge.plans.registry import (
    classify_funds,
    list_funds,
    registry_changes,
    search_funds,
    ticker_lineage,
)
from fundgauge.plans.requests import parse_ticker_list, refused_requests
from fundgauge.plans.revisions import (
    macro_revision_history,
    mart_as_known_at,
    price_revision_history,
)
from fundgauge.plans.risk import (
    capture_ratios,
    ewma_volatility,
    fund_beta,
    fund_risk,
    max_drawdown,
)
from fundgauge.plans.single import benchmark, calculate, curves, search, series
from fundgauge.streaming.calculator import stream_calculator
from fundgauge.streaming.ingest import (
    incremental_checks,
    incremental_refresh,
    stream_ingest_prices,
)
from fundgauge.streaming.prices import (
    stream_latest_quotes,
    stream_load_monitor,
    stream_monthly_performance,
)

__all__ = [
    "approx_active_funds",
    "approx_heavy_tickers",
    "approx_return_quantiles",
    "basket_curves",
    "beat_inflation_model",
    "benchmark",
    "benchmark_series",
    "calculate",
    "calculator_vs_benchmark",
    "calendar_year_returns",
    "capture_ratios",
    "cast_rejects",
    "check_not_null",
    "check_relationships",
    "check_unique",
    "classify_funds",
    "compact_raw_prices",
    "comparison_curves",
    "compound_by_fund",
    "curves",
    "daily_price_grid",
    "daily_refresh",
    "daily_returns",
    "ewma_volatility",
    "feed_health",
    "feed_reconciliation",
    "fetch_index",
    "fetch_listing",
    "fetch_macro",
    "fetch_prices",
    "fund_beta",
    "fund_clusters",
    "fund_fact_sheets",
    "fund_growth_curve",
    "fund_liquidity",
    "fund_month_end",
    "fund_performance",
    "fund_risk",
    "holding_period_outcomes",
    "incremental_checks",
    "incremental_refresh",
    "index_month_end",
    "ingest_fund_prices",
    "ingest_index_prices",
    "ingest_macro",
    "ingest_registry",
    "investment_calculator",
    "journal",
    "json_block_rows",
    "leader_curves",
    "leader_follow_through",
    "lineage_returns",
    "list_funds",
    "macro_revision_history",
    "market_breadth",
    "mart_as_known_at",
    "mart_incremental_merge",
    "max_drawdown",
    "monthly_performance",
    "monthly_price_bars",
    "obsolete_folders",
    "paged_scan",
    "pair_correlations",
    "parse_ticker_list",
    "price_gaps",
    "price_jumps",
    "price_revision_history",
    "quality_report",
    "quote_anomaly_scores",
    "quote_consistency",
    "rank_transitions",
    "ranking_history",
    "ranking_tables",
    "refused_requests",
    "registry_changes",
    "reload_price_ranges",
    "return_factors",
    "return_reconciliation",
    "rolling_year_returns",
    "savings_plan",
    "savings_plan_yield",
    "search",
    "search_funds",
    "series",
    "similar_funds",
    "split_adjusted_returns",
    "staged_prices_upsert",
    "stale_funds",
    "stg_fund_info",
    "stg_fund_prices",
    "stg_index_prices",
    "stg_macro",
    "stream_calculator",
    "stream_ingest_prices",
    "stream_latest_quotes",
    "stream_load_monitor",
    "stream_monthly_performance",
    "survivorship_bias",
    "sync_plan",
    "sync_prices",
    "ticker_lineage",
    "top_funds",
    "top_funds_by_request",
    "turnover_forecast",
    "turnover_rollup",
    "twin_funds",
    "unit_splits",
]
