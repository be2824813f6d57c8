"""Calculations for a savings plan with a monthly contribution of one currency unit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, log, pandas_udf

_MAX_NEWTON_STEPS = 100

# Convergence is quadratic, so the error left after a step this small is negligible.
_NEWTON_TOLERANCE = 1e-10


def plan_balance(factors: str) -> Column:
    """Compute the final balance from monthly growth factors in date order."""
    return expr(
        f"aggregate({factors}, 0D, (balance, factor) -> (balance + 1) * factor)"
    )


def solve_log_growth_rate(ages: str, balance: str) -> Column:
    """Solve ``sum(exp(age * x)) = balance`` for x; null unless ``balance`` is positive.

    ``ages`` are the instalments' ages in months, oldest first and ending in 1. The logarithm of
    the sum is convex in x with a slope of at least 1, so Newton's method converges from any initial
    guess without bracketing. The iteration is vectorized across all plans in an Arrow batch.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    @pandas_udf("double")
    def solve(plan_ages: pd.Series, log_balances: pd.Series) -> pd.Series:
        sizes = plan_ages.map(len).to_numpy()
        offsets = sizes.cumsum() - sizes
        flat_ages = np.concatenate(plan_ages.to_list())
        target = log_balances.to_numpy(float)
        x = np.zeros(len(plan_ages))
        for _ in range(_MAX_NEWTON_STEPS):
            # Log-sum-exp trick: subtract the largest exponent to avoid overflow.
            max_exponent = np.maximum(flat_ages[offsets] * x, x)
            terms = np.exp(flat_ages * x.repeat(sizes) - max_exponent.repeat(sizes))
            total = np.add.reduceat(terms, offsets)
            mean_age = np.add.reduceat(terms * flat_ages, offsets) / total
            step = (max_exponent + np.log(total) - target) / mean_age
            x -= step
            if not (np.abs(step) > _NEWTON_TOLERANCE).any():
                break
        return pd.Series(x)

    return solve(ages, log(balance))
