"""Detect value changes in each key's history, including keys with very long histories."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, lit, row_number

from fundgauge.operators.ordering import with_running_weight
from fundgauge.operators.skew import salted_join
from fundgauge.session import checkpoint_dataframe

# Maximum number of rows per key to sort in a single task.
MAX_WINDOW_ROWS = 20_000


def detect_value_changes(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return each key's first row and every row where ``value_col`` differs from the previous row.

    Adds ``change_no``, starting at 1, and ``until``, the ``time`` of the next change. Keys must
    not be null, and times must be unique within a key. Keys with up to ``max_window_rows`` rows
    use a window; larger keys use an equivalent self-join that distributes each across many tasks.
    """

    def find_changes(
        df: DataFrame, with_adjacent: Callable[..., DataFrame]
    ) -> DataFrame:
        lagged = with_adjacent(df, keys, time, value_col, -1)
        is_change = (col("_no") == 1) | ~col(value_col).eqNullSafe(col("_adjacent"))
        changed = lagged.filter(is_change).select(*rows.columns)
        return with_adjacent(changed, keys, time, time, 1).selectExpr(
            *rows.columns, "bigint(_no) AS change_no", "_adjacent AS until"
        )

    rows = checkpoint_dataframe(rows)
    counts = rows.groupBy(*keys).count()
    hot_keys = checkpoint_dataframe(
        counts.filter(col("count") > max_window_rows).select(*keys)
    )
    if hot_keys.isEmpty():
        return find_changes(rows, _adjacent_by_window)
    cold = find_changes(
        salted_join(rows, hot_keys, keys, [time], "left_anti"), _adjacent_by_window
    )
    hot = find_changes(
        salted_join(rows, hot_keys, keys, [time], "left_semi"), _adjacent_by_join
    )
    return cold.unionByName(hot)


def _adjacent_by_window(
    rows: DataFrame, keys: Sequence[str], time: str, column: str, step: int
) -> DataFrame:
    """Add the per-key row number as ``_no`` and ``column`` at offset ``step`` as ``_adjacent``."""
    window = Window.partitionBy(*keys).orderBy(time)
    return rows.withColumns(
        {"_no": row_number().over(window), "_adjacent": lead(column, step).over(window)}
    )


def _adjacent_by_join(
    rows: DataFrame, keys: Sequence[str], time: str, column: str, step: int
) -> DataFrame:
    """Like :func:`_adjacent_by_window`, using range-partitioned row numbering and a self-join."""
    running_counts = with_running_weight(rows, keys, [time], lit(1))
    numbered = running_counts.selectExpr(*rows.columns, "weight_before + 1 AS _no")
    shifted = numbered.selectExpr(
        *keys, f"_no - ({step}) AS _no", f"{column} AS _adjacent"
    )
    return numbered.join(shifted, [*keys, "_no"], "left")
