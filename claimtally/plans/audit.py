"""Data quality jobs that report rule violations or quarantine invalid records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from claimtally.concurrency import JobPool
from claimtally.defaults import AS_OF
from claimtally.functions import rules
from claimtally.operators.copies import SortDeduplicator
from claimtally.operators.portfolio import Portfolio, Source
from claimtally.operators.totals import union_by_name
from claimtally.reports import quality
from claimtally.schema import PRODUCTS, SALES, STORES, WARRANTY, Table
from claimtally.sources.editions import OutputFolder, use_sorted_buckets
from claimtally.sources.storage import (
    cached,
    job_scope,
    materialise,
    materialise_partitioned,
)


def _with_violation_reasons(
    portfolio: Portfolio, sales: DataFrame, as_of: date
) -> DataFrame:
    enriched = portfolio.with_product(portfolio.with_store(sales))
    return enriched.select(
        *SALES.columns,
        rules.format_violations(rules.sale_violations(as_of)).alias("reasons"),
    )


def _flag_invalid_sales(
    portfolio: Portfolio, sales: DataFrame, as_of: date
) -> DataFrame:
    enriched = portfolio.with_product(portfolio.with_store(sales))
    return enriched.select(
        *sales.columns,
        rules.has_any_violation(rules.sale_violations(as_of)).alias("faulty"),
    )


def _flag_claimed_sales(portfolio: Portfolio, sales: DataFrame) -> DataFrame:
    claimed_ids = (
        portfolio.stored(WARRANTY)
        .select("sale_id")
        .distinct()
        .withColumn("claimed", lit(True))
    )
    return sales.join(claimed_ids, "sale_id", "left")


def _get_invalid_sales(
    portfolio: Portfolio, as_of: date, flagged: DataFrame | None = None
) -> DataFrame:
    """Return the raw sales rows that violate any validation rule."""
    if flagged is None:
        flagged = _flag_invalid_sales(portfolio, portfolio.stored(SALES), as_of)
    return flagged.filter("faulty").select(SALES.columns)


def _with_unit_row_count(sales: DataFrame) -> DataFrame:
    return sales.withColumn("row_count", lit(1).cast("long"))


def _count_rows_per_sale(sales: DataFrame) -> DataFrame:
    row_count = zeroifnull(F.sum("row_count")).alias("row_count")
    return sales.groupBy("sale_id").agg(
        F.min("sale_date").alias("sale_date"), row_count
    )


def _get_duplicate_or_claimed_sales(
    portfolio: Portfolio, flagged: DataFrame | None = None
) -> DataFrame:
    """Return the id, date, ``row_count`` and ``claimed`` flag of each sale that is duplicated or has a claim."""
    if flagged is None:
        sales = _with_unit_row_count(
            portfolio.stored(SALES).select("sale_id", "sale_date")
        )
        flagged = _flag_claimed_sales(
            portfolio, portfolio.copies(SALES).merge(sales, _count_rows_per_sale)
        )
    candidate_sales = flagged.filter((col("row_count") > 1) | col("claimed"))
    return candidate_sales.select("sale_id", "sale_date", "row_count", "claimed")


def _select_sales_to_audit(
    spark: SparkSession, portfolio: Portfolio, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the invalid sales and the duplicate or claimed sales. If sale ids are unique, one scan flags both."""
    if portfolio.may_have_copies(SALES):
        with JobPool(spark) as pool:
            subsets = (
                _get_invalid_sales(portfolio, as_of),
                _get_duplicate_or_claimed_sales(portfolio),
            )
            return tuple(
                pool.map(materialise, subsets, ("faulty-sales", "notable-sales"))
            )
    flagged = _flag_invalid_sales(
        portfolio, _flag_claimed_sales(portfolio, portfolio.stored(SALES)), as_of
    )
    with use_sorted_buckets(spark):
        flagged = materialise_partitioned(
            flagged.filter(col("faulty") | col("claimed")),
            "marked-sales",
            "faulty",
            "claimed",
        )
    return _get_invalid_sales(
        portfolio, as_of, flagged
    ), _get_duplicate_or_claimed_sales(portfolio, _with_unit_row_count(flagged))


def _build_checks(
    spark: SparkSession, portfolio: Portfolio, as_of: date
) -> dict[str, DataFrame]:
    """Return the failing rows for each check, keyed by check name."""
    invalid_sales, candidate_sales = _select_sales_to_audit(spark, portfolio, as_of)
    invalid_portfolio = portfolio.replacing_sales(invalid_sales)
    candidate_portfolio = portfolio.replacing_sales(candidate_sales)

    def find_orphan_sales(dimension: Table) -> DataFrame:
        return invalid_sales.join(
            portfolio.stored(dimension), dimension.key, "left_anti"
        ).select(SALES.columns)

    return {
        "duplicate_sale_id": candidate_sales.filter(col("row_count") > 1).drop(
            "sale_date"
        ),
        "duplicate_claim_id": quality.repeated_ids(spark, portfolio, WARRANTY),
        "sale_without_store": find_orphan_sales(STORES),
        "sale_without_product": find_orphan_sales(PRODUCTS),
        "claim_without_sale": quality.claims_without_sale(spark, candidate_portfolio),
        "invalid_quantity": quality.invalid_quantities(spark, invalid_portfolio),
        "invalid_price": quality.invalid_prices(spark, portfolio),
        "claim_before_sale": quality.claims_before_sale(spark, candidate_portfolio),
        "sale_before_launch": quality.sales_before_launch(spark, invalid_portfolio),
        "store_missing_location": quality.stores_without_location(spark, portfolio),
        "product_missing_category": quality.products_without_category(spark, portfolio),
        "future_sale": quality.future_sales(spark, invalid_portfolio, as_of=as_of),
    }


def data_quality_audit(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run every integrity check and return the violation count per check. Violations never fail the job.

    Publishes a table of failing rows named after each check, plus ``sale_date_range`` and ``summary``. Sales are
    first filtered to the relevant rows, in at most two scans and one shuffle, and the checks run on that subset.
    """
    portfolio = Portfolio.of(spark, source)
    with job_scope(spark), OutputFolder(spark, output_dir).publish(
        as_of=as_of.isoformat()
    ) as edition:
        checks = _build_checks(spark, portfolio, as_of)
        written = edition.write_all(
            checks | {"sale_date_range": quality.sale_date_range(spark, portfolio)}
        )
        violations = union_by_name(
            written[name].select(lit(name).alias("check")) for name in checks
        )
        counts = violations.agg(
            *[count_if(col("check") == name).alias(name) for name in checks]
        )
        edition.write(
            "summary", counts.unpivot([], list(checks), "check_name", "violations")
        )
    return edition.read("summary")


def quarantine_bad_records(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Split sales and claims into clean and quarantine tables, and return the quarantined ids with their reasons.

    Publishes deduplicated ``clean_sales``, ``clean_claims``, ``quarantined_sales`` and ``quarantined_claims``.
    Claims on a quarantined sale are also quarantined, so every clean claim references a clean sale.
    """
    portfolio = Portfolio.of(spark, source)
    # Duplicates get the same validation result, so validate first and deduplicate only what each output needs.
    sales = _with_violation_reasons(portfolio, portfolio.stored(SALES), as_of)
    is_valid = col("reasons").isNull()
    # Size partitions from the raw table: Spark estimates the validated sales as the product of the join input sizes.
    deduplicator = SortDeduplicator(portfolio.stored(SALES), SALES.key)
    flagged_sales = sales.select("sale_id", "sale_date", (~is_valid).alias("bad_sale"))
    flagged_portfolio = portfolio.replacing_sales(flagged_sales).merging_sales_by(
        deduplicator
    )
    claim_violations = {
        "unknown_sale": col("bad_sale").isNull(),
        "before_sale": rules.claimed_before_sale(),
        "sale_quarantined": col("bad_sale").eqNullSafe(True),
    }
    claims = portfolio.join_claims(
        portfolio.distinct(WARRANTY), flagged_portfolio.claimed_sales, "left"
    ).select(
        *WARRANTY.columns, rules.format_violations(claim_violations).alias("reasons")
    )
    with OutputFolder(spark, output_dir).publish(
        as_of=as_of.isoformat()
    ) as edition, cached(claims):
        written = edition.write_all(
            {
                "clean_sales": deduplicator.distinct(
                    sales.filter(is_valid).drop("reasons")
                ),
                "clean_claims": claims.filter(is_valid).drop("reasons"),
                "quarantined_sales": deduplicator.distinct(sales.filter(~is_valid)),
                "quarantined_claims": claims.filter(~is_valid),
            }
        )
    return union_by_name(
        written[f"quarantined_{record_type}s"].select(
            lit(record_type).alias("record_type"),
            col(f"{record_type}_id").alias("record_id"),
            "reasons",
        )
        for record_type in ("sale", "claim")
    )
