"""Monthly demand model and forecast per store.

Expected sales are chain-wide sales scaled by the store's level, trend and annual seasonality. The trend and seasonal
coefficients are shrunk toward zero, so a small store with noisy sales follows the chain-wide pattern.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log,
    median,
    nullifzero,
    sin,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from claimtally.functions.dates import month_ordinal, month_start, shift_month
from claimtally.functions.rules import has_valid_date
from claimtally.operators.calendar import fill_months
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.sources.storage import materialise

# Prior standard deviations of a store's annual growth and seasonal amplitude, relative to the chain.
_TREND_PRIOR_STDDEV = 0.1
_SEASON_PRIOR_STDDEV = 0.2

# A run of zero-sales months with this many expected sales is a closure (about 1 in 3,000 by chance).
_CLOSURE_SALES_THRESHOLD = 8.0

# Lower bound on each trend or seasonal multiplier applied to the store's level.
_MIN_ADJUSTMENT_FACTOR = 0.05

# Relative standard deviation of monthly sales around their baseline, in addition to sampling noise.
_MONTH_PRIOR_STDDEV = 0.3

# Only variation above this multiple of a store's noise is attributed to store-specific seasonality.
_NOISE_MARGIN = 2


def _weighted_mean(value: Column, weight: Column, window: WindowSpec) -> Column:
    return try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))


def _with_trading_flag(calendar: DataFrame) -> DataFrame:
    """Add ``trading``: false before a store's first sale, during a closure, and where sales are null."""
    store_window = Window.partitionBy("store_id")
    sales = col("sales")
    chain_sales = col("chain_sales")
    active_month = when(sales > 0, col("month"))
    in_lifetime = col("month").between(
        F.min(active_month).over(store_window), F.max(active_month).over(store_window)
    )
    approx_level = try_divide(
        F.sum(sales).over(store_window),
        F.sum(when(col("in_lifetime"), chain_sales)).over(store_window),
    )
    expected_gap_sales = approx_level * F.sum(when(sales == 0, chain_sales)).over(
        Window.partitionBy("store_id", "last_active")
    )
    open_without_sales = (
        (sales == 0)
        & col("last_active").isNotNull()
        & (expected_gap_sales < _CLOSURE_SALES_THRESHOLD)
    )
    return (
        calendar.withColumns(
            {
                "in_lifetime": in_lifetime,
                "last_active": F.max(active_month).over(store_window.orderBy("month")),
            }
        )
        .withColumn("trading", ((sales > 0) | open_without_sales).eqNullSafe(True))
        .drop("in_lifetime", "last_active")
    )


def with_expected_sales(calendar: DataFrame) -> DataFrame:
    """Add ``trading`` and ``expected_sales``, the store's predicted monthly sales assuming it is open.

    ``calendar`` must have consecutive months per store, with columns ``store_id``, ``month``, ``sales`` (null to
    exclude the month from the fit) and ``chain_sales``. Closed months do not lower the store's estimated level.
    """
    store_window = Window.partitionBy("store_id")
    years = month_ordinal("month") / 12
    regressors = {
        "trend": (years, _TREND_PRIOR_STDDEV),
        "sine": (sin(2 * math.pi * years), _SEASON_PRIOR_STDDEV),
        "cosine": (cos(2 * math.pi * years), _SEASON_PRIOR_STDDEV),
    }
    exposure = when(col("trading"), col("chain_sales"))
    centred = {
        name: regressor - _weighted_mean(regressor, exposure, store_window)
        for name, (regressor, _) in regressors.items()
    }
    level = try_divide(
        F.sum("sales").over(store_window), F.sum(exposure).over(store_window)
    )

    def fit_adjustment(name: str, prior_stddev: float) -> Column:
        """Fit a regressor's multiplier with one Fisher scoring step of a Poisson regression under a normal prior."""
        regressor = col(name)
        information = F.sum(col("level") * exposure * regressor * regressor).over(
            store_window
        )
        coefficient = F.sum(col("sales") * regressor).over(store_window) / (
            information + prior_stddev**-2
        )
        return greatest(1 + coefficient * regressor, lit(_MIN_ADJUSTMENT_FACTOR))

    adjustment = math.prod(
        fit_adjustment(name, prior_stddev)
        for name, (_, prior_stddev) in regressors.items()
    )
    return (
        _with_trading_flag(calendar)
        .withColumns({"level": level, **centred})
        .withColumn(
            "expected_sales", zeroifnull(col("level") * col("chain_sales") * adjustment)
        )
        .drop("level", *regressors)
    )


def _downweight_outliers(
    calendar: DataFrame, first_month: date, z_threshold: float
) -> DataFrame:
    """Downweight one-off spikes, such as a backlog booked on one day, that would bias the chain forecast for years.

    The baseline uses medians for robustness: the store's median sales for that year times a seasonal index. The index
    is the median for that calendar month across the store's years, or across all stores if it has only one year.
    """
    sales = col("sales")
    ratio = col("ratio")
    baseline = col("usual")
    years_back = floor(
        (month_ordinal(lit(first_month)) - 1 - month_ordinal("month")) / 12
    )
    store_season_window = Window.partitionBy("store_id", F.month("month"))
    chain_season_window = Window.partitionBy(F.month("month"))
    lower_median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ratio)")
    chain_index = lower_median.over(chain_season_window)
    seasonal_index = when(
        count(ratio).over(store_season_window) > 1,
        lower_median.over(store_season_window),
    ).otherwise(chain_index)
    residual = (sales - baseline) / sqrt(
        baseline + (_MONTH_PRIOR_STDDEV * baseline) ** 2
    )
    damped_sales = baseline + (z_threshold / residual) ** 2 * (sales - baseline)
    return (
        calendar.withColumn(
            "level",
            median(nullifzero(sales)).over(Window.partitionBy("store_id", years_back)),
        )
        .withColumn("ratio", nullifzero(sales) / col("level"))
        .withColumn("usual", col("level") * greatest(seasonal_index, lit(1)))
        .withColumn(
            "sales", when(residual > z_threshold, damped_sales).otherwise(sales)
        )
        .select(calendar.columns)
    )


def _with_store_seasonality(fitted: DataFrame) -> DataFrame:
    """Adjust ``expected_sales`` for store-specific month-of-year effects that exceed sampling noise.

    The sinusoidal terms cannot capture a sharp peak, such as a local fair. Most stores have none and are unchanged.
    """
    store_window = Window.partitionBy("store_id")
    season_window = Window.partitionBy("store_id", F.month("month"))
    expected = col("season_expected")
    excess = col("season_excess")

    def when_trading(value: Column) -> Column:
        return when(col("trading"), value)

    seasonal_fit = col("expected_sales") * (1 + try_divide(excess, expected))
    squared_residual = when_trading(
        try_divide((col("sales") - seasonal_fit) ** 2, seasonal_fit)
    )
    # The monthly effects use 12 degrees of freedom. Add them back assuming pure Poisson noise.
    dispersion = (F.sum(squared_residual).over(store_window) + 12) / greatest(
        count(squared_residual).over(store_window), lit(12)
    )
    excess_variation = F.sum(
        when_trading(excess**2 - _NOISE_MARGIN * col("noise") * expected)
    ).over(store_window)
    variance = greatest(
        try_divide(
            excess_variation, F.sum(when_trading(expected**2)).over(store_window)
        ),
        lit(0.0),
    )
    correction = zeroifnull(variance * excess / (variance * expected + col("noise")))
    season_totals = {
        "season_expected": F.sum(when_trading(col("expected_sales"))).over(
            season_window
        ),
        "season_excess": F.sum(when_trading(col("sales") - col("expected_sales"))).over(
            season_window
        ),
    }
    return (
        fitted.withColumns(season_totals)
        .withColumn("noise", dispersion)
        .withColumn("expected_sales", col("expected_sales") * (1 + correction))
        .select(fitted.columns)
    )


def _forecast_chain_sales(calendar: DataFrame) -> DataFrame:
    """Forecast monthly chain sales with constant growth and fixed seasonality, and add the median units per sale.

    Fits log sales on time and month of year by weighted least squares, using one row per month.
    """
    global_window = Window.partitionBy()
    season_window = Window.partitionBy(F.month("month"))
    sales = col("sales")
    time = month_ordinal("month")

    def seasonal_mean(value: Column) -> Column:
        return coalesce(
            _weighted_mean(value, sales, season_window),
            _weighted_mean(value, sales, global_window),
        )

    centred_time = col("months_later")
    centred_log_sales = log(sales) - col("typical_log")
    growth = try_divide(
        F.sum(sales * centred_time * centred_log_sales).over(global_window),
        F.sum(sales * centred_time**2).over(global_window),
    )
    return (
        calendar.groupBy("month")
        .agg(
            F.sum(sales).alias("sales"),
            try_divide(F.sum("units"), F.sum(sales)).alias("units_per_sale"),
        )
        .withColumns(
            {
                "months_later": time - seasonal_mean(time),
                "typical_log": seasonal_mean(log(sales)),
            }
        )
        .select(
            "month",
            exp(col("typical_log") + zeroifnull(growth) * centred_time).alias(
                "chain_sales"
            ),
            # Use the median across months so that bulk orders and outliers do not inflate every forecast.
            median("units_per_sale").over(global_window).alias("units_per_sale"),
        )
    )


def store_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = date(2025, 4, 1),
    horizon_months: int = 6,
    one_off_deviations: float = 4.0,
) -> DataFrame:
    """Return forecast and actual monthly units per store, training on all sales before ``first_month``.

    Months more than ``one_off_deviations`` standard deviations above the store's seasonal baseline are progressively
    downweighted; peaks that recur every year keep their full weight.
    Stores that are closed at the end of the training period are assumed to stay closed. Sales with the placeholder
    date keep a store in the output but do not contribute to its demand estimate.
    """
    portfolio = Portfolio.of(spark, source)
    first_month = shift_month(first_month, 0)
    last_month = shift_month(first_month, horizon_months - 1)
    is_valid_date = has_valid_date("sale_date")
    last_train_month = shift_month(first_month, -1)
    monthly_sales = (
        portfolio.volume("store_id", "sale_date", "quantity")
        .filter((col("quantity") > 0) & (col("sale_date") < shift_month(last_month, 1)))
        .join(portfolio.stores, "store_id", "left_semi")
        .groupBy(
            "store_id",
            when(is_valid_date, month_start("sale_date"))
            .otherwise(last_train_month)
            .alias("month"),
        )
        .agg(
            F.sum(when(is_valid_date, col("sales_exposure"))).alias("sales"),
            F.sum(when(is_valid_date, col("units_sold"))).alias("units"),
        )
    )
    month = col("month")
    calendar = fill_months(monthly_sales, "store_id", "month", last_month)
    calendar = calendar.withColumn("sales", when(month < first_month, col("sales")))
    calendar = materialise(
        _downweight_outliers(calendar, first_month, one_off_deviations), "store-months"
    )
    # Null for a store whose first sale falls within the forecast horizon.
    was_open = F.max(when(month == last_train_month, col("trading")))
    forecast = when(
        col("was_open"), col("expected_sales") * col("units_per_sale")
    ).otherwise(0.0)
    return (
        _with_store_seasonality(
            with_expected_sales(calendar.join(_forecast_chain_sales(calendar), "month"))
        )
        .withColumn("was_open", was_open.over(Window.partitionBy("store_id")))
        .filter((month >= first_month) & col("was_open").isNotNull())
        .select(
            "store_id",
            month.alias("forecast_month"),
            col("units").alias("actual_units"),
            forecast.alias("forecast_units"),
        )
    )
