"""Fund registry reports: fund list, search and listing change history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    upper,
    when,
)

from fundgauge.functions.text import is_non_empty, normalize_input, normalize_ticker
from fundgauge.operators.components import find_connected_components
from fundgauge.operators.latest import latest_per_key
from fundgauge.operators.skew import salted_join, repartition_small_scan
from fundgauge.operators.substrings import find_substring_matches
from fundgauge.plans.staging import FUND_INFO
from fundgauge.session import checkpoint_dataframe, written
from fundgauge.sources import listings
from fundgauge.sources.warehouse import read_table

MAX_SEARCH_RESULTS = 8

# Each name explodes into hundreds of substrings, so a few kilobytes are enough for one task.
_NAME_BYTES_PER_TASK = 2**11


def process_search_requests(requests: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the first funds, in ticker order, whose ticker or name contains each search term.

    Matching is case-insensitive and has no wildcards. Search terms are deduplicated first.
    """
    searches = requests.select(
        "request_id", normalize_input("search_text").alias("needle")
    ).filter(is_non_empty("needle"))
    names = written(funds.select(col("fund_ticker").alias("key"), "fund_name_ru"))
    texts = repartition_small_scan(names, _NAME_BYTES_PER_TASK).select(
        "key",
        explode(array_distinct(array("key", upper("fund_name_ru")))).alias("text"),
    )
    search_terms = searches.select("needle").distinct()
    matches = find_substring_matches(search_terms, texts, MAX_SEARCH_RESULTS).join(
        names, "key"
    )
    return salted_join(searches, matches, ["needle"], spread_by=["request_id"]).select(
        "request_id",
        "place",
        col("key").alias("fund_ticker"),
        col("fund_name_ru").alias("fund_name"),
    )


def diff_listings(listed_funds: DataFrame) -> DataFrame:
    """Diff consecutive listings of raw registry rows to find added, removed and changed funds."""
    keys = ["fetched_at", "fund_ticker"]
    typed = FUND_INFO.typed(listed_funds).withColumnRenamed("ingested_at", "fetched_at")
    staged = latest_per_key(typed, keys, FUND_INFO.tie_break, "is_usable")
    current = checkpoint_dataframe(
        staged.select(*keys, struct(*FUND_INFO.tie_break).alias("now"))
    )
    # The unpartitioned window sorts one timestamp per listing job run, regardless of listing size.
    next_fetches = (
        current.select("fetched_at")
        .distinct()
        .withColumn("successor", lead("fetched_at").over(Window.orderBy("fetched_at")))
        .filter(isnotnull("successor"))
    )
    previous = salted_join(
        current, next_fetches, ["fetched_at"], spread_by=["fund_ticker"]
    ).select(
        col("successor").alias("fetched_at"), "fund_ticker", col("now").alias("before")
    )
    change_kind = (
        when(isnull("before"), "added")
        .when(isnull("now"), "removed")
        .when(col("now") != col("before"), "changed")
    )
    return (
        current.join(previous, keys, "full")
        .select(
            *keys,
            change_kind.alias("change_kind"),
            coalesce("now", "before").alias("shown"),
        )
        .filter(isnotnull("change_kind"))
        .select(*keys, "change_kind", "shown.*")
    )


def build_ticker_families(registry_rows: DataFrame) -> DataFrame:
    """Group the tickers in raw registry rows into connected components linked by shared ISINs."""
    ticker_isins = checkpoint_dataframe(
        registry_rows.select(
            normalize_ticker("secid").alias("fund_ticker"),
            normalize_ticker("isin").alias("code"),
        ).distinct()
    )
    # Link each ticker to the smallest one with the same ISIN to avoid generating every pair.
    non_empty_isins = ticker_isins.filter(is_non_empty("code"))
    min_tickers = non_empty_isins.groupBy("code").agg(
        F.min("fund_ticker").alias("owner")
    )
    edges = checkpoint_dataframe(
        salted_join(ticker_isins, min_tickers, ["code"], ["fund_ticker"], "left")
    )
    components = find_connected_components(
        edges.select("fund_ticker", "owner").dropna()
    )

    members = checkpoint_dataframe(
        edges.groupBy("fund_ticker")
        .agg(count_if(col("owner") == col("fund_ticker")).alias("codes_owned"))
        .join(
            components.withColumnRenamed("node", "fund_ticker"), "fund_ticker", "left"
        )
        .withColumn("family_ticker", coalesce("root", "fund_ticker"))
    )
    families = members.groupBy("family_ticker").agg(
        count("*").alias("family_size"), F.sum("codes_owned").alias("isin_count")
    )
    return salted_join(members, families, ["family_ticker"], ["fund_ticker"]).select(
        "fund_ticker", "family_ticker", "family_size", "isin_count"
    )


def list_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all registered funds in ticker order, with name, ISIN and listing level.

    Funds without prices are included.
    """
    funds = FUND_INFO.load(spark, data_dir).withColumnRenamed(
        "fund_name_ru", "fund_name"
    )
    return funds.select("fund_ticker", "fund_name", "isin", "list_level").orderBy(
        "fund_ticker"
    )


def search_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to eight funds per search request by substring match on ticker or name.

    One row per request and match, in ticker order. Case and surrounding whitespace are ignored, and
    a blank search term returns no matches.
    """
    requests = read_table(spark, data_dir, "search_requests")
    return process_search_requests(requests, FUND_INFO.load(spark, data_dir))


def classify_funds(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = listings.FUND_KEYWORDS
) -> DataFrame:
    """Flag whether each listed security is a fund, and report the matching keyword.

    One row per listing and ticker. Keywords can match inside a word, so use this report to debug
    stocks that were misclassified as funds.
    """
    securities = listings.extract_securities(
        read_table(spark, data_dir, "registry_responses")
    )
    first_match_index = F.min(listings.first_keyword_index(keywords))
    return securities.groupBy(
        "fetched_at", normalize_ticker("secid").alias("ticker")
    ).agg(
        count("*").alias("record_count"),
        first_match_index.isNotNull().alias("is_fund"),
        get(lit(list(keywords)), first_match_index).alias("keyword"),
    )


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which funds were added, removed or changed between consecutive listings.

    The registry keeps only the latest listing; this is its change history. Removed funds show their
    last known values, and listings with no funds are skipped.
    """
    return diff_listings(
        listings.extract_fund_rows(read_table(spark, data_dir, "registry_responses"))
    )


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link tickers that belong to the same fund, following ticker and ISIN changes transitively.

    One row per ticker ever listed as a fund. Each family is identified by its smallest ticker.
    """
    listed = listings.extract_fund_rows(
        read_table(spark, data_dir, "registry_responses")
    )
    return build_ticker_families(
        read_table(spark, data_dir, "raw_fund_info").unionByName(listed)
    )
