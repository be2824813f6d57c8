"""One-month-ahead fund forecasts.

Features use only prior months and models are trained on data before a cutoff, so months from the
cutoff onwards form a leakage-free test set. The test error is logged to the journal alongside that
of a naive baseline.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    percentile,
    stddev_pop,
    tanh,
)

from fundgauge.functions.dates import month_start
from fundgauge.jobs.journal import record_step
from fundgauge.plans.monthly import (
    MONTH_KEY,
    TURNOVER_COLUMN,
    month_window,
    load_monthly,
    load_returns,
)
from fundgauge.session import checkpoint_dataframe
from fundgauge.settings import AS_OF, INFLATION_MODEL_CUTOFF, TURNOVER_MODEL_CUTOFF
from fundgauge.sources.warehouse import Warehouse

MIN_HISTORY_MONTHS = 3
LOOKBACK_MONTHS = 12

# Clip returns to this magnitude so that one mistyped price does not dominate the features.
RETURN_CLIP = 0.15

# Added to a fund's volatility so that a constant series has a finite mean-to-volatility ratio.
SPREAD_FLOOR = 0.001

# Maximum absolute natural-log change between last month's turnover and the forecast.
MAX_LOG_CHANGE = 30.0


@dataclass(frozen=True)
class Forecast:
    """Test set predictions and their metrics, including ``error`` and ``baseline_error``."""

    rows: DataFrame
    quality: dict[str, float | None]

    @property
    def beats_baseline(self) -> bool:
        """Whether the test set is non-empty and the model's error is below the baseline's."""
        metrics = self.quality
        return metrics["cases"] > 0 and metrics["error"] < metrics["baseline_error"]


def build_inflation_features(monthly: DataFrame) -> DataFrame:
    """Build the ``beat_inflation`` label and ``signals`` for fund months with enough history.

    The features are the share of prior months that beat inflation, smoothed towards 0.5 for short
    histories, and the mean-to-volatility ratio and log volatility of recent real returns.
    """
    history_window = month_window().rowsBetween(Window.unboundedPreceding, -1)
    lookback_window = month_window().rowsBetween(-LOOKBACK_MONTHS, -1)
    beat_inflation = col("real_return") > 0
    clipped_return = _clip(col("real_return").cast("double"), RETURN_CLIP)
    history_months = count("*").over(history_window)
    volatility = stddev_pop(clipped_return).over(lookback_window) + SPREAD_FLOOR
    features = array(
        (count_if(beat_inflation).over(history_window) + 2) / (history_months + 4),
        tanh(avg(clipped_return).over(lookback_window) / volatility),
        log(volatility),
    )
    return (
        monthly.filter(isnotnull("real_return"))
        .withColumns(
            {
                "beat_inflation": beat_inflation,
                "signals": features,
                "seen": history_months,
            }
        )
        .filter(col("seen") >= MIN_HISTORY_MONTHS)
        .select(*MONTH_KEY, "beat_inflation", "signals")
    )


def predict_beating_inflation(monthly: DataFrame, cutoff: date) -> Forecast:
    """Fit a logistic regression before ``cutoff`` and predict ``probability`` on the test set."""
    train_df, test_df = _train_test_split(build_inflation_features(monthly), cutoff)
    if train_df.isEmpty():
        scored = test_df.withColumn("probability", lit(0.5))
    else:
        labelled = train_df.withColumn("label", col("beat_inflation").cast("double"))
        model = LogisticRegression(regParam=0.01).fit(labelled)
        scored = test_df.withColumn("probability", 1 / (1 + exp(-_linear_score(model))))
    result = scored.select(*MONTH_KEY, "beat_inflation", "probability")
    base_rate = train_df.agg(avg(col("beat_inflation").cast("double"))).first()[0]
    return Forecast(
        result, evaluate_probabilities(result, 0.5 if base_rate is None else base_rate)
    )


def evaluate_probabilities(
    scored: DataFrame, base_rate: float
) -> dict[str, float | None]:
    """Compute the model's ROC AUC and Brier score, and the Brier score of ``base_rate``."""
    labelled = scored.withColumn("label", col("beat_inflation").cast("double"))
    metrics = labelled.agg(
        count("*").alias("cases"),
        avg((col("label") - col("probability")) ** 2).alias("error"),
        avg((col("label") - base_rate) ** 2).alias("baseline_error"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return {
        **metrics.asDict(),
        "roc_area": evaluator.evaluate(labelled) if metrics.cases else None,
    }


def build_turnover_features(monthly: DataFrame, today: date) -> DataFrame:
    """Build ``signals`` for completed fund months with turnover in that month and the prior three.

    The features are the log turnover at lags 2 and 3 and its rolling median, each relative to last
    month, because turnover tends to be mean-reverting.
    """
    log_turnover = log(col(TURNOVER_COLUMN).cast("double"))
    prev_log_turnover = lag(log_turnover).over(month_window())
    rolling_median = percentile(log_turnover, 0.5).over(
        month_window().rowsBetween(-LOOKBACK_MONTHS, -1)
    )
    features = array(
        lag(log_turnover, 2).over(month_window()) - prev_log_turnover,
        lag(log_turnover, 3).over(month_window()) - prev_log_turnover,
        rolling_median - prev_log_turnover,
    )
    run_start = lag("report_month", MIN_HISTORY_MONTHS).over(month_window())
    return (
        monthly.filter(
            (col(TURNOVER_COLUMN) > 0) & (col("report_month") < month_start(lit(today)))
        )
        .select(
            *MONTH_KEY,
            col(TURNOVER_COLUMN).alias("actual_turnover"),
            lag(TURNOVER_COLUMN).over(month_window()).alias("previous_turnover"),
            features.alias("signals"),
            run_start.alias("run_start"),
        )
        .filter(col("run_start") == add_months("report_month", -MIN_HISTORY_MONTHS))
        .drop("run_start")
    )


def predict_turnover(monthly: DataFrame, cutoff: date, today: date) -> Forecast:
    """Fit the change in log turnover before ``cutoff`` and predict ``forecast`` on the test set."""
    train_df, test_df = _train_test_split(
        build_turnover_features(monthly, today), cutoff
    )
    forecast = col("previous_turnover").cast("double")
    if not train_df.isEmpty():
        labelled = train_df.withColumn(
            "label", _log_ratio("actual_turnover", "previous_turnover")
        )
        model = LinearRegression(regParam=0.001, solver="normal").fit(labelled)
        forecast *= exp(_clip(_linear_score(model), MAX_LOG_CHANGE))
    result = test_df.select(
        *MONTH_KEY, "actual_turnover", "previous_turnover", forecast.alias("forecast")
    )
    return Forecast(result, evaluate_forecasts(result))


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute log error of turnover forecasts and of a last-month baseline."""
    metrics = forecasts.agg(
        count("*").alias("cases"),
        avg(F.abs(_log_ratio("forecast", "actual_turnover"))).alias("error"),
        avg(F.abs(_log_ratio("previous_turnover", "actual_turnover"))).alias(
            "baseline_error"
        ),
    )
    return metrics.first().asDict()


def beat_inflation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = INFLATION_MODEL_CUTOFF,
) -> DataFrame:
    """Predict the probability that a fund beats inflation, training on months before ``cutoff``.

    Returns one row per fund and test month, with the outcome and the predicted ``probability``.
    Logs the ROC AUC and Brier score to the journal, along with the base rate's Brier score.
    """
    forecast = predict_beating_inflation(load_returns(spark, data_dir), cutoff)
    _record_evaluation(
        Warehouse.for_job(spark, data_dir, output_dir), "beat_inflation_model", forecast
    )
    return forecast.rows


def turnover_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TURNOVER_MODEL_CUTOFF,
    today: date = AS_OF,
) -> DataFrame:
    """Forecast each fund's monthly turnover, training on months before ``cutoff``.

    Returns one row per fund and completed test month. Logs the mean absolute log error to the
    journal, along with that of a naive baseline that repeats the previous month.
    """
    forecast = predict_turnover(load_monthly(spark, data_dir), cutoff, today)
    _record_evaluation(
        Warehouse.for_job(spark, data_dir, output_dir), "turnover_forecast", forecast
    )
    return forecast.rows


def _record_evaluation(warehouse: Warehouse, name: str, forecast: Forecast) -> None:
    record_step(
        warehouse, "evaluate", name, not forecast.beats_baseline, **forecast.quality
    )


def _train_test_split(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    df = checkpoint_dataframe(df).withColumn("features", array_to_vector("signals"))
    is_training = col("report_month") < cutoff
    return df.filter(is_training), df.filter(~is_training)


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor as a native expression, so it compiles and ships no model."""
    terms = (
        col("signals")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _clip(value: Column, bound: float) -> Column:
    return greatest(lit(-bound), least(lit(bound), value))


def _log_ratio(numerator: str, denominator: str) -> Column:
    return log(numerator) - log(denominator)
