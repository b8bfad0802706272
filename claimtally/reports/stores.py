"""Sales rankings, growth and seasonality by store and country.

Sales from unknown stores are excluded. A total is null when all of its quantities are null, and null totals
rank first so that missing data is visible. All window functions run on aggregates, not individual sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    lag,
    month,
    rank,
    struct,
    when,
    year,
)

from claimtally.defaults import AS_OF, TRADING_START
from claimtally.functions.dates import month_start
from claimtally.functions.ratios import (
    growth_percent,
    rounded_growth_percent,
    rounded_ratio,
)
from claimtally.operators.calendar import fill_months
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import totals


def _aggregate_store_sales(portfolio: Portfolio, *group_cols: str) -> DataFrame:
    return portfolio.volume("store_id", *group_cols).join(portfolio.stores, "store_id")


def _aggregate_by_country_month(portfolio: Portfolio) -> DataFrame:
    return totals(
        _aggregate_store_sales(portfolio, "sale_month"),
        "country",
        col("sale_month").alias("month"),
    )


def store_rank_by_country(
    spark: SparkSession, source: Source, *, top: int | None = None
) -> DataFrame:
    """Rank stores by units sold within each country, optionally up to rank ``top``. Ties share a rank."""
    portfolio = Portfolio.of(spark, source)
    rank_window = Window.partitionBy("country").orderBy(desc_nulls_first("units_sold"))
    ranked = (
        totals(portfolio.volume("store_id"), "store_id")
        .join(portfolio.stores, "store_id")
        .select(
            "country",
            "store_id",
            "store_name",
            col("units_sold").alias("total_units_sold"),
            rank().over(rank_window).alias("sales_rank"),
        )
    )
    if top is not None:
        ranked = ranked.filter(col("sales_rank") <= top)
    return ranked.orderBy(asc_nulls_last("country"), "sales_rank", "store_id")


def store_yearly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each store's yearly units to its previous year with sales. Undated sales sort last."""
    sales = _aggregate_store_sales(Portfolio.of(spark, source), "sale_year")
    store_window = Window.partitionBy("store_id").orderBy(asc_nulls_last("sales_year"))
    return (
        totals(sales, "store_id", "store_name", col("sale_year").alias("sales_year"))
        .select("store_id", "store_name", "sales_year", "units_sold")
        .withColumn("previous_year_units", lag("units_sold").over(store_window))
        .withColumn(
            "yoy_growth_percentage",
            rounded_growth_percent("units_sold", "previous_year_units"),
        )
        .orderBy("store_id", asc_nulls_last("sales_year"))
    )


def store_monthly_trend(
    spark: SparkSession, source: Source, *, years: int = 4
) -> DataFrame:
    """Return monthly units, running total and growth per store for the ``years`` up to the latest sale.

    Months without sales have no row, so growth can span gaps; :func:`store_monthly_calendar` fills them.
    """
    portfolio = Portfolio.of(spark, source)
    cutoff = (
        portfolio.stored_volume("sale_date")
        .agg(add_months(F.max("sale_date"), -12 * years))
        .scalar()
    )
    recent_sales = _aggregate_store_sales(portfolio, "sale_date").filter(
        col("sale_date") >= cutoff
    )
    store_window = Window.partitionBy("store_id").orderBy("sales_month")
    return (
        totals(
            recent_sales,
            "store_id",
            "store_name",
            month_start("sale_date").alias("sales_month"),
        )
        .select(
            "store_id",
            "store_name",
            "sales_month",
            col("units_sold").alias("monthly_units"),
            F.sum("units_sold").over(store_window).alias("running_total_units"),
            lag("units_sold").over(store_window).alias("previous_month_units"),
        )
        .withColumn(
            "mom_growth_percentage",
            rounded_growth_percent("monthly_units", "previous_month_units"),
        )
        .orderBy("store_id", "sales_month")
    )


def store_monthly_calendar(
    spark: SparkSession,
    source: Source,
    *,
    start: date = TRADING_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return monthly units per store, from its first month with a sale to ``as_of``.

    Missing months are filled so that growth and the rolling 12-month total use consecutive calendar months.
    """
    sales = _aggregate_store_sales(Portfolio.of(spark, source), "sale_date").filter(
        col("sale_date").between(start, as_of)
    )
    monthly = sales.groupBy(
        "store_id", month_start("sale_date").alias("sales_month")
    ).agg(F.sum("units_sold").alias("monthly_units"))
    store_window = Window.partitionBy("store_id").orderBy("sales_month")
    return fill_months(monthly, "store_id", "sales_month", as_of).withColumns(
        {
            "rolling_12_month_units": F.sum("monthly_units").over(
                store_window.rowsBetween(-11, 0)
            ),
            "mom_growth_pct": growth_percent(
                "monthly_units", lag("monthly_units", 1).over(store_window)
            ),
            "yoy_growth_pct": growth_percent(
                "monthly_units", lag("monthly_units", 12).over(store_window)
            ),
        }
    )


def best_and_worst_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months with the most and fewest units sold per country and year, including ties.

    A month that is both best and worst is listed once, as the best.
    """
    monthly = _aggregate_by_country_month(Portfolio.of(spark, source)).select(
        "country",
        year("month").alias("sales_year"),
        month("month").alias("sales_month"),
        "units_sold",
    )
    sort_key = struct(col("units_sold").isNull(), "units_sold")
    country_year_window = Window.partitionBy("country", "sales_year")
    performance = when(
        sort_key == F.max(sort_key).over(country_year_window), "Best Month"
    ).when(sort_key == F.min(sort_key).over(country_year_window), "Worst Month")
    return (
        monthly.withColumn("month_performance", performance)
        .dropna(subset="month_performance")
        .orderBy(
            asc_nulls_last("country"),
            asc_nulls_last("sales_year"),
            "month_performance",
            "sales_month",
        )
    )


def above_average_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months (1-12) whose average units across years exceed the country's monthly average."""
    monthly = _aggregate_by_country_month(Portfolio.of(spark, source)).dropna(
        subset=["country", "units_sold"]
    )
    window = Window.partitionBy("country")
    return (
        monthly.groupBy("country", month("month").alias("month_number"))
        .agg(F.sum("units_sold").alias("units"), count("*").alias("months"))
        .withColumns(
            {
                "all_units": F.sum("units").over(window),
                "all_months": F.sum("months").over(window),
            }
        )
        .filter(col("units") / col("months") > col("all_units") / col("all_months"))
        .select(
            "country",
            "month_number",
            rounded_ratio("units", "months").alias("avg_monthly_units"),
            rounded_ratio("all_units", "all_months").alias("country_avg_monthly_sales"),
        )
        .orderBy("country", desc("avg_monthly_units"), "month_number")
    )
