"""Data quality rules shared by the audit, the quarantine and the streaming monitor.

Rules evaluate to true or false, never null. A null date is not a violation, and empty strings do not count as missing.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when

from claimtally.defaults import PLACEHOLDER_DATE


def _is_null_or_non_positive(col_name: str) -> Column:
    return col(col_name).isNull() | (col(col_name) <= 0)


def _strictly_before(earlier_col: str, later_col: str) -> Column:
    return (col(earlier_col) < col(later_col)).eqNullSafe(True)


def invalid_quantity() -> Column:
    return _is_null_or_non_positive("quantity")


def invalid_price() -> Column:
    return _is_null_or_non_positive("price")


def missing_category() -> Column:
    return col("category_id").isNull()


def missing_location() -> Column:
    return col("country").isNull() | col("city").isNull()


def has_valid_date(col_name: str, min_date: date | None = None) -> Column:
    """Check that a date is not null, not the placeholder, and on or after ``min_date`` if given."""
    is_known = col(col_name).isNotNull() & (col(col_name) != PLACEHOLDER_DATE)
    return is_known & (col(col_name) >= min_date) if min_date else is_known


def sold_before_launch() -> Column:
    return _strictly_before("sale_date", "launch_date")


def sold_after(as_of: date) -> Column:
    return col("sale_date").isNotNull() & (col("sale_date") > as_of)


def claimed_before_sale() -> Column:
    return _strictly_before("claim_date", "sale_date")


def sale_violations(as_of: date) -> dict[str, Column]:
    """Return the violation conditions, keyed by rule name, for a sale joined to its store and product."""
    return {
        "unknown_store": ~col("known_store"),
        "unknown_product": ~col("known_product"),
        "invalid_quantity": invalid_quantity(),
        "before_launch": sold_before_launch(),
        "future_date": sold_after(as_of),
    }


def has_any_violation(violations: Mapping[str, Column]) -> Column:
    return reduce(or_, violations.values())


def format_violations(violations: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the violated rules, or null if there are none."""
    rule_names = concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in violations.items()]
    )
    return when(has_any_violation(violations), rule_names)
