"""Stage raw string tables as typed tables, deduplicated by key.

Raw tables are append-only, so a key appears once for every load that contained it. Deduplication
keeps the entire row from the latest load, with deterministic tie-breakers so the result does not
depend on row order. Unparseable rows are quarantined so one bad quote does not block every fund.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trim

from fundgauge.functions import text
from fundgauge.operators.latest import repartition_candidates, latest_per_key
from fundgauge.operators.skew import repartition_for_two_sorts, repartition_small_scan
from fundgauge.sources.bookmarks import Bookmark
from fundgauge.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FieldMapping:
    """A staged column, its raw source column and the function that parses it."""

    name: str
    source: str
    read: Callable[[str], Column]
    can_fail: bool = True

    @property
    def is_unreadable(self) -> str:
        """SQL predicate on typed rows: the raw value is non-null but failed to parse."""
        return f"(raw_{self.source} IS NOT NULL AND {self.name} IS NULL)"


@dataclass(frozen=True)
class StagingSpec:
    """Parsing and deduplication rules for staging one raw table."""

    name: str
    raw_table: str
    fields: tuple[FieldMapping, ...]
    keys: tuple[str, ...]
    tie_break: tuple[str, ...]
    required: str | None = None
    compacted_table: str | None = None

    @property
    def columns(self) -> list[str]:
        """Column names of the staged table."""
        return [field.name for field in self.fields]

    @property
    def precedence(self) -> tuple[str, ...]:
        """Ordering columns for deduplication; the row with the greatest values is kept."""
        return ("ingested_at", *self.tie_break)

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Add the staged columns to every raw row, keeping its strings as ``raw_<column>``.

        ``is_usable`` flags deduplication candidates and ``is_unreadable`` flags rows to quarantine.
        Both are false if the ``required`` raw column is null. Also supports streaming DataFrames.
        """
        has_required = f"raw_{self.required} IS NOT NULL" if self.required else "true"
        has_parse_error = " OR ".join(field.is_unreadable for field in self._fallible)
        return (
            raw_df.toDF(*map(_typed_column_name, raw_df.columns))
            .withColumns(
                {field.name: field.read(f"raw_{field.source}") for field in self.fields}
            )
            .selectExpr(
                "*",
                f"{has_required} AND ({has_parse_error}) AS is_unreadable",
                f"{has_required} AND NOT ({has_parse_error}) AS is_usable",
            )
        )

    def winners(self, typed_df: DataFrame) -> DataFrame:
        """Return the latest usable row per key, with the staged columns and ``ingested_at``."""
        return self._chosen(typed_df).select(*self.columns, "ingested_at")

    def staged(self, typed_df: DataFrame) -> DataFrame:
        """Deduplicate typed rows and select the staged columns."""
        return self._chosen(typed_df).select(*self.columns)

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Parse and deduplicate raw rows to build the staged table."""
        return self.staged(self.typed(raw_df))

    def set_aside(self, raw_df: DataFrame) -> DataFrame:
        """Return unparseable raw rows, with each invalid column and its value in ``faults``."""
        errors_sql = ", ".join(
            f"CASE WHEN {field.is_unreadable} "
            f"THEN struct('{field.source}' AS column_name, raw_{field.source} AS bad_text) END"
            for field in self._fallible
        )
        invalid_df = self.typed(raw_df).filter("is_unreadable")
        return invalid_df.selectExpr(
            *raw_select_exprs(raw_df), f"array_compact(array({errors_sql})) AS faults"
        )

    def read_typed(self, warehouse: Warehouse) -> DataFrame:
        """Read the raw table from the warehouse and parse it into typed rows."""
        return self.typed(repartition_small_scan(warehouse.read(self.raw_table)))

    def read_contenders(self, warehouse: Warehouse) -> DataFrame:
        """Like :meth:`read_typed`, but skip superseded rows removed by compaction."""
        if not (self.compacted_table and warehouse.table(self.compacted_table).tags()):
            return self.read_typed(warehouse)
        new_rows_df = Bookmark(warehouse, self.raw_table, self.compacted_table).rows
        return self.typed(warehouse.read(self.compacted_table).unionByName(new_rows_df))

    def source_tag(self, warehouse: Warehouse) -> str:
        """Return the tag prefix for a staged table built from the current raw table version."""
        return f"raw-{warehouse.table(self.raw_table).version()}-"

    def is_published(self, warehouse: Warehouse) -> bool:
        """Return whether the staged table is materialized and up to date with the raw table."""
        tags = warehouse.table(self.name).tags()
        return bool(tags) and tags[-1].startswith(self.source_tag(warehouse))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the published staged table if it is up to date; otherwise derive it."""
        if self.is_published(warehouse):
            return warehouse.read(self.name)
        return self.staged(self.read_contenders(warehouse))

    def load_typed(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Call :meth:`read_typed` on the warehouse in ``data_dir``."""
        return self.read_typed(Warehouse.at(spark, data_dir))

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Call :meth:`read` on the warehouse in ``data_dir``."""
        return self.read(Warehouse.at(spark, data_dir))

    @property
    def _fallible(self) -> list[FieldMapping]:
        return [field for field in self.fields if field.can_fail]

    def _chosen(self, typed_df: DataFrame) -> DataFrame:
        return latest_per_key(typed_df, self.keys, self.precedence, "is_usable")


class KeyPartitionedStagingSpec(StagingSpec):
    """Stages the same rows, partitioned by the first key so later steps can reuse the shuffle."""

    def staged(self, typed_df: DataFrame) -> DataFrame:
        """Build the staged table from a scan of typed rows, partitioned by its first key."""
        candidates_df = repartition_candidates(
            typed_df, self.keys, self.precedence, "is_usable"
        )
        return super().staged(repartition_for_two_sorts(candidates_df, self.keys[0]))


def raw_select_exprs(raw_df: DataFrame) -> list[str]:
    """Return SQL expressions that project typed rows back to the schema of ``raw_df``."""
    return [f"{_typed_column_name(name)} AS {name}" for name in raw_df.columns]


def _typed_column_name(raw_column: str) -> str:
    return raw_column if raw_column == "ingested_at" else f"raw_{raw_column}"


# volume_rub is monetary turnover, which the feed calls "value"; its "volume" counts units.
_QUOTE_FIELDS = (
    FieldMapping("trade_date", "tradedate", text.read_date),
    FieldMapping("close_price", "close", text.read_price),
    FieldMapping("volume_rub", "value", text.read_money),
)

FUND_INFO = StagingSpec(
    name="stg_fund_info",
    raw_table="raw_fund_info",
    fields=(
        FieldMapping("fund_ticker", "secid", text.normalize_ticker, can_fail=False),
        FieldMapping("fund_name_ru", "secname", trim, can_fail=False),
        FieldMapping("fund_short_name", "shortname", trim, can_fail=False),
        FieldMapping("isin", "isin", trim, can_fail=False),
        FieldMapping("list_level", "listlevel", text.read_int),
    ),
    keys=("fund_ticker",),
    tie_break=("fund_name_ru", "fund_short_name", "isin", "list_level"),
)

# A fund may trade on two boards in one day: keep the row with higher turnover instead of summing.
# A null close means there were no trades that day and never overwrites an existing price.
FUND_PRICES = StagingSpec(
    name="stg_fund_prices",
    raw_table="raw_fund_prices",
    fields=(
        FieldMapping("fund_ticker", "secid", text.normalize_ticker, can_fail=False),
        *_QUOTE_FIELDS,
    ),
    keys=("fund_ticker", "trade_date"),
    tie_break=("volume_rub", "close_price"),
    required="close",
    compacted_table="compacted_fund_prices",
)

FUND_PRICES_BY_TICKER = KeyPartitionedStagingSpec(**vars(FUND_PRICES))

# For an index, a null close is a retraction, so it does overwrite an earlier value.
INDEX_PRICES = StagingSpec(
    name="stg_index_prices",
    raw_table="raw_index_prices",
    fields=(
        FieldMapping("index_ticker", "secid", text.normalize_ticker, can_fail=False),
        *_QUOTE_FIELDS,
    ),
    keys=("index_ticker", "trade_date"),
    tie_break=("volume_rub", "close_price"),
)

MACRO = StagingSpec(
    name="stg_macro",
    raw_table="raw_macro",
    fields=(
        FieldMapping("report_month", "period", text.read_date),
        FieldMapping("inflation_rate", "inflation_yoy", text.read_rate),
        FieldMapping("key_rate", "key_rate", text.read_rate),
        FieldMapping("target_inflation", "target_inflation", text.read_rate),
    ),
    keys=("report_month",),
    tie_break=("inflation_rate", "key_rate", "target_inflation"),
)

STAGING_SPECS = (FUND_INFO, FUND_PRICES, INDEX_PRICES, MACRO)
