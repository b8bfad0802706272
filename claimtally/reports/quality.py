"""Data quality checks. Each check returns the failing rows, so an empty result means it passed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from claimtally.defaults import AS_OF
from claimtally.functions import rules
from claimtally.functions.text import normal_form
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import union_by_name, with_revenue
from claimtally.schema import CATEGORIES, PRODUCTS, SALES, STORES, WARRANTY, Table

# Text columns used as grouping keys in reports.
_LABEL_COLUMNS = (
    (STORES, "country"),
    (STORES, "city"),
    (PRODUCTS, "product_name"),
    (CATEGORIES, "category_name"),
    (WARRANTY, "repair_status"),
)


def repeated_ids(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Return the duplicate keys in ``table`` with their ``row_count``."""
    raw_rows = Portfolio.of(spark, source).stored(table)
    return (
        raw_rows.groupBy(table.key)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate sale and claim IDs."""
    portfolio = Portfolio.of(spark, source)
    return union_by_name(
        repeated_ids(spark, portfolio, table).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("key_value"),
            "row_count",
        )
        for table in (SALES, WARRANTY)
    )


def orphan_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw sale rows with no matching store or product, flagging which is missing."""
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.with_product(portfolio.with_store(portfolio.stored(SALES)))
    return sales.select(
        *SALES.columns,
        (~col("known_store")).alias("missing_store"),
        (~col("known_product")).alias("missing_product"),
    ).filter(col("missing_store") | col("missing_product"))


def claims_without_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw claim rows with no matching sale, including those with a placeholder or null sale ID."""
    portfolio = Portfolio.of(spark, source)
    sale_ids = portfolio.claimed_sales.select("sale_id")
    return portfolio.join_claims(
        portfolio.stored(WARRANTY), sale_ids, "left_anti"
    ).select(WARRANTY.columns)


def invalid_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw sale rows with a null, zero or negative quantity."""
    return Portfolio.of(spark, source).stored(SALES).filter(rules.invalid_quantity())


def invalid_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return products with a null, zero or negative price."""
    return Portfolio.of(spark, source).products.filter(rules.invalid_price())


def products_without_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return products with no category ID."""
    return Portfolio.of(spark, source).products.filter(rules.missing_category())


def stores_without_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return stores with a missing country or city."""
    return Portfolio.of(spark, source).stores.filter(rules.missing_location())


def dimension_defects(spark: SparkSession, source: Source) -> DataFrame:
    """Return invalid product and store records with the number of sales each affects, to prioritise fixes."""
    portfolio = Portfolio.of(spark, source)

    def with_affected_sales(
        join_key: str, name_column: str, **check_results: DataFrame
    ) -> DataFrame:
        defects = union_by_name(
            df.withColumn("check_name", lit(check))
            for check, df in check_results.items()
        )
        sale_counts = (
            portfolio.distinct(SALES, join_key)
            .join(defects, join_key, "left_semi")
            .groupBy(join_key)
            .count()
        )
        return defects.join(sale_counts, join_key, "left").select(
            "check_name",
            col(join_key).alias("record_id"),
            col(name_column).alias("record_name"),
            coalesce("count", lit(0)).alias("affected_sales"),
        )

    product_defects = with_affected_sales(
        "product_id",
        "product_name",
        invalid_price=invalid_prices(spark, portfolio),
        product_missing_category=products_without_category(spark, portfolio),
    )
    store_defects = with_affected_sales(
        "store_id",
        "store_name",
        store_missing_location=stores_without_location(spark, portfolio),
    )
    return product_defects.unionByName(store_defects)


def claims_before_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Return claims dated strictly before their sale date."""
    portfolio = Portfolio.of(spark, source)
    claims = portfolio.distinct(WARRANTY, "claim_date", "sale_id")
    return (
        portfolio.join_claims(claims, portfolio.claimed_sales)
        .filter(rules.claimed_before_sale())
        .select("claim_id", "claim_date", "sale_id", "sale_date")
    )


def sales_before_launch(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw sale rows dated strictly before the product's launch date."""
    portfolio = Portfolio.of(spark, source)
    return (
        portfolio.stored(SALES)
        .join(portfolio.products, "product_id")
        .filter(rules.sold_before_launch())
        .select("sale_id", "sale_date", "product_id", "launch_date")
    )


def sale_date_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest sale date. Implausible dates are included so they can be detected."""
    sales = Portfolio.of(spark, source).stored_volume("sale_date")
    return sales.agg(
        F.min("sale_date").alias("earliest_sale"),
        F.max("sale_date").alias("latest_sale"),
    )


def future_sales(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return raw sale rows dated after ``as_of``."""
    return Portfolio.of(spark, source).stored(SALES).filter(rules.sold_after(as_of))


def inconsistent_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return labels with inconsistent spellings, which split one report group into several.

    Each variant includes its raw row count and the most common spelling of the same label.
    """
    portfolio = Portfolio.of(spark, source)
    labels = union_by_name(
        portfolio.stored(table).select(
            lit(column_name).alias("column_name"), col(column_name).alias("spelling")
        )
        for table, column_name in _LABEL_COLUMNS
    )
    spelling_counts = (
        labels.dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    label_window = Window.partitionBy("column_name", "normal_form")
    preferred_spelling = min_by("spelling", struct(-col("row_count"), "spelling")).over(
        label_window
    )
    return (
        spelling_counts.withColumn("normal_form", normal_form(col("spelling")))
        .withColumns(
            {
                "preferred_spelling": preferred_spelling,
                "spellings": count("*").over(label_window),
            }
        )
        .filter(col("spellings") > 1)
        .select(
            "column_name", "spelling", "normal_form", "row_count", "preferred_spelling"
        )
    )


def cleaning_impact(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare exposure, revenue and claims per category before and after excluding rows that fail the checks."""
    portfolio = Portfolio.of(spark, source)
    sales = portfolio.experience(
        "store_id", "product_id", "sale_date", "quantity", "claim_date"
    )
    sales = with_revenue(portfolio.with_catalog(portfolio.with_store(sales)))
    is_valid_sale = ~(
        rules.has_any_violation(rules.sale_violations(as_of)) | rules.invalid_price()
    )
    is_valid_claim = is_valid_sale & ~rules.claimed_before_sale()
    measures = {
        "sales_exposure": col("sales_exposure"),
        "revenue": col("revenue"),
        "claims": col("claims"),
        "clean_sales": when(is_valid_sale, col("sales_exposure")),
        "clean_revenue": when(is_valid_sale, col("revenue")),
        "clean_claims": when(is_valid_claim, col("claims")),
    }
    agg_exprs = [
        zeroifnull(F.sum(measure)).alias(name) for name, measure in measures.items()
    ]
    return sales.groupBy("category_name").agg(*agg_exprs)
