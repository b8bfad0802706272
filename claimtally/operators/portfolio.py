"""The five source tables and the deduplicated facts that every report is computed from.

Three design decisions let the library scale:

* Sales are shuffled once, into bounded-size partitions for deduplication. The claims join reuses that partitioning.
* Claims are aggregated per sale before the join. This avoids join fan-out and distinct counts, and reduces
  a hot key, such as a placeholder receipt with a third of all claims, to a single row.
* Stores, products and categories are joined without hints. Spark broadcasts them if they are small
  enough, and otherwise falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
    year,
    zeroifnull,
)

from claimtally.functions.bands import exact_age_band
from claimtally.functions.dates import month_start
from claimtally.operators.copies import Deduplicator
from claimtally.operators.skew import find_hot_keys, lookup_join, is_broadcastable
from claimtally.operators.totals import MEASURES, measure_sums, totals
from claimtally.schema import CATEGORIES, PRODUCTS, SALES, STORES, WARRANTY, Table
from claimtally.sources.editions import OutputFolder
from claimtally.sources.storage import materialise_partitioned
from claimtally.sources.tables import read_table

# Maps each derived attribute to its expression builder and the sales columns it depends on.
_DERIVED_COLUMNS: dict[str, tuple[Callable[[], Column], tuple[str, ...]]] = {
    "sale_month": (lambda: month_start("sale_date"), ("sale_date",)),
    "sale_year": (lambda: year("sale_date"), ("sale_date",)),
    "age_band": (exact_age_band, ("sale_date", "product_id")),
    "country": (lambda: col("country"), ("store_id",)),
    "days_to_claim": (lambda: datediff("claim_date", "sale_date"), ("sale_date",)),
}
_CLAIM_ATTRIBUTES = {"claim_date", "days_to_claim"}


class Portfolio:
    """Sales, claims and their dimension tables, each loaded lazily on first use.

    Rows that share a ``sale_id`` or a ``claim_id`` are duplicates and are counted once.
    ``unique_keys`` names the tables known to have no duplicates, which skip deduplication.
    """

    def __init__(
        self,
        open_table: Callable[[Table], DataFrame],
        *,
        unique_keys: Collection[str] = (),
        summaries: Mapping[frozenset[str], DataFrame] | None = None,
    ):
        self._open_table = open_table
        self._unique_keys = unique_keys
        self._summaries = dict(summaries or {})
        self._opened: dict[str, DataFrame] = {}
        self._mergers: dict[str, Deduplicator] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Portfolio:
        """Create a portfolio from a folder path, or return an existing portfolio unchanged.

        Each table is read from the folder's latest published edition, falling back to ``<table>.parquet``.
        """
        if isinstance(source, cls):
            return source
        edition = OutputFolder(spark, source).current()

        def open_table(table: Table) -> DataFrame:
            if table.name in edition.table_names:
                return edition.read(table.name).select(table.columns)
            return read_table(spark, source, table)

        return cls(open_table, unique_keys=edition.table_names)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Portfolio:
        """Create a portfolio from DataFrames, such as catalog tables, keyed by the five table names."""
        return cls(lambda table: frames[table.name].select(table.columns))

    def stored(self, table: Table) -> DataFrame:
        """Return the raw table, including duplicates."""
        if table.name not in self._opened:
            self._opened[table.name] = self._open_table(table)
        return self._opened[table.name]

    def may_have_copies(self, table: Table) -> bool:
        return table.name not in self._unique_keys

    def copies(self, table: Table) -> Deduplicator:
        """Return the table's deduplicator, creating it on first use."""
        if table.name not in self._mergers:
            self._mergers[table.name] = Deduplicator(self.stored(table), table.key)
        return self._mergers[table.name]

    def merging_sales_by(self, deduplicator: Deduplicator) -> Portfolio:
        """Return a portfolio over the same tables that uses ``deduplicator`` for sales."""
        portfolio = Portfolio(
            self.stored, unique_keys=self._unique_keys, summaries=self._summaries
        )
        portfolio._mergers[SALES.name] = deduplicator
        return portfolio

    def replacing_sales(self, raw_sales: DataFrame) -> Portfolio:
        """Return a portfolio with its sales replaced by ``raw_sales``, which may omit unused columns."""
        return Portfolio(
            lambda table: raw_sales if table is SALES else self.stored(table),
            unique_keys=self._unique_keys,
        )

    def where_sales(self, condition: Column | str) -> Portfolio:
        """Return a portfolio with sales filtered by ``condition``, which is applied at the scan."""
        return self.replacing_sales(self.stored(SALES).filter(condition))

    def distinct(self, table: Table, *columns: str) -> DataFrame:
        """Return one row per key, with the key and the given columns, or all columns if none are given."""
        selected_cols = [
            name
            for name in table.columns
            if not columns or name == table.key or name in columns
        ]
        rows = self.stored(table).select(selected_cols)
        return (
            self.copies(table).merge(rows, lambda df: df.distinct())
            if self.may_have_copies(table)
            else rows
        )

    @property
    def stores(self) -> DataFrame:
        return self.stored(STORES)

    @property
    def products(self) -> DataFrame:
        return self.stored(PRODUCTS)

    @property
    def categories(self) -> DataFrame:
        return self.stored(CATEGORIES)

    @property
    def sales(self) -> DataFrame:
        """One row per sale, partitioned by ``sale_id`` only, so the claims join does not reshuffle sales."""
        raw_sales = self.stored(SALES)
        return (
            self.copies(SALES).one_per_key(raw_sales)
            if self.may_have_copies(SALES)
            else raw_sales
        )

    @property
    def claimed_sales(self) -> DataFrame:
        """The sales side of a claims join: every sale with a claim, and possibly others.

        If the claimed sale ids can be broadcast, a semi join drops unclaimed sales before the shuffle. Otherwise
        the filter is skipped, as it would only repeat the downstream join.
        """
        claimed_ids = self.stored(WARRANTY).select("sale_id").distinct()
        return (
            self.sales.join(claimed_ids, "sale_id", "left_semi")
            if is_broadcastable(claimed_ids)
            else self.sales
        )

    @property
    def sales_with_first_claim(self) -> DataFrame:
        """One row per sale, with ``first_claim_date``: its earliest claim on or after the sale date."""
        # Each window partition has one row per claim date, regardless of how many claims the sale has.
        previous_date = lag("claim_date").over(
            Window.partitionBy("sale_id").orderBy("claim_date")
        )
        claim_dates = (
            self.stored(WARRANTY).select("sale_id", "claim_date").dropna().distinct()
        )
        claim_dates = claim_dates.select(
            col("sale_id").alias("claimed_id"),
            "claim_date",
            previous_date.alias("before"),
        )
        sale_date = col("sale_date")
        is_first = (col("claim_date") >= sale_date) & (
            col("before").isNull() | (col("before") < sale_date)
        )
        joined = self.sales.join(
            claim_dates, (col("sale_id") == col("claimed_id")) & is_first, "left"
        )
        return joined.select(
            *SALES.columns, col("claim_date").alias("first_claim_date")
        )

    @cached_property
    def hot_sale_ids(self) -> list[str | None]:
        """The sale ids with too many claims for a single task, whether or not the sale exists."""
        return find_hot_keys(self.stored(WARRANTY), "sale_id")

    def join_claims(
        self, claims: DataFrame, sales: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join claims to deduplicated sales, handling skew on ``sale_id``."""
        return lookup_join(claims, sales, "sale_id", how, self.hot_sale_ids)

    def with_store(self, rows: DataFrame) -> DataFrame:
        """Left join the store dimension and add a ``known_store`` match flag."""
        return _join_dimension(rows, self.stores, "store_id", "known_store")

    def with_product(self, rows: DataFrame) -> DataFrame:
        """Left join the product dimension and add a ``known_product`` match flag."""
        return _join_dimension(rows, self.products, "product_id", "known_product")

    def with_catalog(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`with_product`, but also add ``category_name`` and ``known_category``."""
        return _join_dimension(
            self.with_product(rows), self.categories, "category_id", "known_category"
        )

    def fold_unknown_stores(self, rows: DataFrame) -> DataFrame:
        """Set unknown store ids to null, limiting the group count to the number of stores plus one."""
        store_id = when(col("known_store"), col("store_id"))
        return (
            self.with_store(rows).withColumn("store_id", store_id).select(rows.columns)
        )

    def fold_unknown_products(self, rows: DataFrame) -> DataFrame:
        """Set unknown product ids to null."""
        product_id = when(col("known_product"), col("product_id"))
        return (
            self.with_product(rows)
            .withColumn("product_id", product_id)
            .select(rows.columns)
        )

    def volume(self, *attributes: str) -> DataFrame:
        """Return the given sale attributes with the additive measures that do not depend on claims.

        An attribute is a sales column, or ``sale_month``, ``sale_year``, ``age_band`` or ``country``. The
        measures are ``sales_exposure``, ``sales_with_quantity`` and ``units_sold``. Rows may be pre-aggregated,
        so always sum the measures.
        """
        summary = self._summary_covering(attributes)
        if summary is not None:
            return summary
        inputs = [
            column
            for name in attributes
            if name in _DERIVED_COLUMNS
            for column in _DERIVED_COLUMNS[name][1]
        ]
        return self._measured(
            self.distinct(SALES, "quantity", *attributes, *inputs),
            attributes,
            _sale_measures(),
        )

    def stored_volume(self, *attributes: str) -> DataFrame:
        """Like :meth:`volume`, but without deduplicating sales."""
        if self.may_have_copies(SALES):
            return self._measured(self.stored(SALES), attributes, _sale_measures())
        return self.volume(*attributes)

    def experience(self, *attributes: str) -> DataFrame:
        """Like :meth:`volume`, but also include the ``claims`` and ``sales_with_claim`` measures.

        The attributes may include ``claim_date`` and ``days_to_claim``. Each sale then has one row per
        claim date, and its sale-level measures are set on only one of them to avoid double counting.
        """
        summary = self._summary_covering(attributes)
        if summary is not None:
            return summary
        if _CLAIM_ATTRIBUTES.isdisjoint(attributes):
            rows = self.sales.join(self._claim_counts(), "sale_id", "left")
            is_first_row = lit(True)
        else:
            day_number = row_number().over(
                Window.partitionBy("sale_id").orderBy("claim_date")
            )
            daily_claims = self._claim_counts("claim_date").withColumn(
                "day_number", day_number
            )
            rows = self.sales.join(daily_claims, "sale_id", "left")
            is_first_row = coalesce("day_number", lit(1)) == 1
        claim_measures = {
            "claims": coalesce("claims", lit(0)),
            "sales_with_claim": (is_first_row & col("claims").isNotNull()).cast("long"),
        }
        return self._measured(
            rows, attributes, _sale_measures(is_first_row) | claim_measures
        )

    def delays(self, *attributes: str) -> DataFrame:
        """Return the given attributes with ``days_to_claim`` and the number of ``claims`` with that delay.

        Excludes claims with no matching sale and claims with a null or negative delay.
        """
        rows = self._summary_covering((*attributes, "days_to_claim"))
        if rows is None:
            daily_claims = self.claimed_sales.join(
                self._claim_counts("claim_date"), "sale_id"
            )
            rows = self._measured(
                daily_claims, (*attributes, "days_to_claim"), {"claims": col("claims")}
            )
        return rows.filter(col("days_to_claim") >= 0).select(
            *attributes, "days_to_claim", "claims"
        )

    def store_experience(self) -> DataFrame:
        """Return totals and attributes for each store with sales. Unknown stores are grouped under a null id."""
        return self.with_store(
            totals(self.fold_unknown_stores(self.experience("store_id")), "store_id")
        )

    def product_experience(self) -> DataFrame:
        """Return totals and attributes for each product with sales. Unknown products are grouped under a null id."""
        sales = self.fold_unknown_products(self.experience("product_id"))
        return self.with_product(totals(sales, "product_id"))

    def grand_total(self) -> DataFrame:
        """Return a single row with ``total_sales`` and the ``total_claims`` on those sales."""
        return self.experience().agg(
            zeroifnull(F.sum("sales_exposure")).alias("total_sales"),
            zeroifnull(F.sum("claims")).alias("total_claims"),
        )

    def summarised(self, *grains: Sequence[str]) -> Portfolio:
        """Pre-aggregate the facts at each grain in one pass, and return a portfolio that reuses them where possible.

        A job with many reports then shuffles sales only once. The summary's size depends on the number of
        stores, products and days rather than the number of sales, and each report reads only its own grain.
        """
        missing_grains = [
            frozenset(grain)
            for grain in grains
            if self._summary_covering(grain) is None
        ]
        if not missing_grains:
            return self
        attributes = sorted(frozenset.union(*missing_grains))
        rows = self.experience(*attributes)
        grouped = rows.groupingSets(
            [sorted(grain) for grain in missing_grains], *attributes
        )
        summary = materialise_partitioned(
            grouped.agg(grouping_id().alias("grain"), *measure_sums(rows)),
            "summary",
            "grain",
        )
        new_summaries = {
            grain: summary.filter(col("grain") == _grouping_id(grain, attributes))
            for grain in missing_grains
        }
        return Portfolio(
            self.stored,
            unique_keys=self._unique_keys,
            summaries=self._summaries | new_summaries,
        )

    def _summary_covering(self, attributes: Sequence[str]) -> DataFrame | None:
        for grain, summary in self._summaries.items():
            if grain.issuperset(attributes):
                return summary.select(
                    *attributes, *[name for name in summary.columns if name in MEASURES]
                )
        return None

    def _measured(
        self, rows: DataFrame, attributes: Sequence[str], measures: Mapping[str, Column]
    ) -> DataFrame:
        if "age_band" in attributes:
            rows = self.with_product(rows)
        if "country" in attributes:
            rows = self.with_store(rows)
        columns = {
            name: _DERIVED_COLUMNS[name][0]() if name in _DERIVED_COLUMNS else col(name)
            for name in attributes
        }
        return rows.select(
            [column.alias(name) for name, column in (columns | dict(measures)).items()]
        )

    def _claim_counts(self, *columns: str) -> DataFrame:
        claims = self.distinct(WARRANTY, "sale_id", *columns)
        return claims.groupBy("sale_id", *columns).agg(count("*").alias("claims"))


Source = str | Portfolio


def _join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, flag_col: str
) -> DataFrame:
    joined = rows.join(dimension.withColumn(flag_col, lit(True)), key, "left")
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def _sale_measures(should_count: Column | None = None) -> dict[str, Column]:
    """Build the sale-level measure expressions, counting only rows where ``should_count`` is true."""
    should_count = lit(True) if should_count is None else should_count
    return {
        "sales_exposure": should_count.cast("long"),
        "sales_with_quantity": (should_count & col("quantity").isNotNull()).cast(
            "long"
        ),
        "units_sold": when(should_count, col("quantity").cast("long")),
    }


def _grouping_id(grain: frozenset[str], attributes: Sequence[str]) -> int:
    """Compute Spark's ``grouping_id`` for a grouping set: one bit per attribute, set if it is not in the grain."""
    return sum(
        1 << bit for bit, name in enumerate(reversed(attributes)) if name not in grain
    )
