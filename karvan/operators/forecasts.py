"""Monthly demand forecasts per pair. Unlike in the moving averages, a month without sales counts as zero."""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.operators.calendar import (
    JalaliMonth,
    join_calendar,
    with_month_start,
    with_months_back,
)
from karvan.schemas import PAIR_KEYS

LAGS = 6
BASELINE_MONTHS = 3

_MAX_MONTH_DAYS = 31


def sales_history(
    sales: DataFrame, calendar: DataFrame, month: JalaliMonth, num_months: int
) -> DataFrame:
    """Pivot monthly sales to one row per pair with sales in the ``num_months`` complete months before ``month``.

    ``back_1`` holds the latest month's sales, ``back_2`` the month before, and so on. ``oldest`` is the
    offset, in months, of the pair's earliest sale in the window.
    """
    earliest = month.start - timedelta(num_months * _MAX_MONTH_DAYS)
    recent = sales.filter(
        F.col("as_of_datetime").between(earliest, month.start - timedelta(1))
    )
    days = with_months_back(with_month_start(calendar), month).filter(
        f"months_back between 1 and {num_months}"
    )
    monthly_sums = (
        F.expr(f"sum(if(months_back = {n}, sales_qty, 0)) as back_{n}")
        for n in range(1, num_months + 1)
    )
    joined = join_calendar(recent, "as_of_datetime", days)
    return joined.groupBy(*PAIR_KEYS).agg(
        F.max("months_back").alias("oldest"), *monthly_sums
    )


def trend_forecast(
    sales: DataFrame, calendar: DataFrame, month: JalaliMonth, num_months: int = 6
) -> DataFrame:
    """Compute each pair's least-squares ``slope`` over the last ``num_months`` and its ``forecast`` for ``month``.

    Months are evenly spaced, so both reduce to a fixed integer-weighted sum of monthly sales and a single division.
    """
    if num_months < 2:
        raise ConfigurationError("A trend needs at least two months")
    lags = range(1, num_months + 1)
    total = " + ".join(f"back_{lag}" for lag in lags)
    moment = " + ".join(f"{num_months + 1 - 2 * lag} * back_{lag}" for lag in lags)
    return sales_history(sales, calendar, month, num_months).selectExpr(
        *PAIR_KEYS,
        f"6 * ({moment}) / {num_months * (num_months**2 - 1)} as slope",
        f"greatest(({num_months - 1} * ({total}) + 3 * ({moment})) / {num_months * (num_months - 1)}, 0d) as forecast",
    )


@dataclass(frozen=True)
class DemandModel:
    """Autoregressive model of next month's sales, with one set of lag weights shared by all pairs."""

    weights: tuple[float, ...]

    def formula(self, offset: int) -> str:
        """Build SQL over ``sales_history`` that forecasts the month ``offset`` months ago; 0 is the current month."""
        terms = (
            f"{weight!r}d * back_{offset + lag}"
            for lag, weight in enumerate(self.weights, 1)
        )
        return f"greatest({' + '.join(terms)}, 0d)"


def fit_demand_model(
    history: DataFrame, target_offsets: range, num_iterations: int = 4
) -> DemandModel:
    """Fit weights to predict the months at ``target_offsets`` in a materialized ``sales_history``.

    Bulk orders would dominate a squared error, so the absolute error is minimised by iteratively reweighted least
    squares, starting from the three-month mean. Each iteration runs one aggregation to build a 6x6 linear system.
    """
    examples = ", ".join(
        f"struct({offset} < oldest as selling, "
        + ", ".join(
            f"double(back_{offset + lag}) as back_{lag}" for lag in range(LAGS + 1)
        )
        + ")"
        for offset in target_offsets
    )
    train_df = history.selectExpr(f"inline(array({examples}))").filter("selling")
    indices = [(row, column) for row in range(1, LAGS + 1) for column in range(row + 1)]

    prior = np.array(
        [1 / BASELINE_MONTHS if lag < BASELINE_MONTHS else 0 for lag in range(LAGS)]
    )
    model = DemandModel(tuple(prior.tolist()))
    for _ in range(num_iterations):
        weighted = train_df.selectExpr(
            "*", f"1 / greatest(abs(back_0 - {model.formula(0)}), 1) as weight"
        )
        sums = weighted.selectExpr(
            *(f"zeroifnull(sum(weight * back_{a} * back_{b}))" for a, b in indices)
        ).first()
        moments = np.zeros((LAGS + 1, LAGS + 1))
        for (row, column), value in zip(indices, sums):
            moments[row, column] = moments[column, row] = value
        # Light L2 regularization toward the prior keeps the system solvable when there is little history.
        weights = np.linalg.lstsq(
            moments[1:, 1:] + np.eye(LAGS), moments[1:, 0] + prior, rcond=None
        )[0]
        model = DemandModel(tuple(weights.round(6).tolist()))
    return model


def hold_out_last_month(
    history: DataFrame, num_months: int
) -> tuple[DemandModel, DataFrame]:
    """Train on all but the latest month. Return the model and its holdout predictions with a moving-average baseline."""
    if num_months < LAGS + 2:
        raise ConfigurationError(
            f"Learning and testing a model takes at least {LAGS + 2} months"
        )
    eligible_pairs = history.filter("oldest > 1")
    model = fit_demand_model(eligible_pairs, range(2, num_months - LAGS + 1))
    baseline_sum = " + ".join(
        f"back_{1 + lag}" for lag in range(1, BASELINE_MONTHS + 1)
    )
    return model, eligible_pairs.selectExpr(
        *PAIR_KEYS,
        "back_1 as actual",
        f"({baseline_sum}) / {BASELINE_MONTHS} as baseline",
        f"{model.formula(1)} as predicted",
    )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of the moving-average baseline."""
    return predictions.selectExpr(
        "count(*) as pairs",
        "sum(abs(predicted - actual)) as model_error",
        "sum(abs(baseline - actual)) as baseline_error",
    )
