"""Strict parsing of CSV lines and field values.

Spark's CSV reader silently repairs malformed quoting and pads short lines. Ingestion must detect these cases
to account for every line, so lines are split with built-in string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers avoid backtracking and stack overflows on very long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Accepted formats: yyyy-MM-dd, dd-MM-yyyy and dd/MM/yyyy for dates; an optional minus and digits for integers.
_YEAR_FIRST_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_DATE = r"\A\d\d([-/])\d\d\1(?!0000)\d{4}\z"
_INTEGER = r"\A-?\d+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed.

    Nearly all lines contain no quotes and take a fast path that skips regex matching.
    """
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote a field, preserving whitespace. Return null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_date(text: Column) -> Column:
    """Parse a date in one of the three accepted formats, returning null if it is invalid."""
    reordered = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    iso_date = when(text.rlike(_YEAR_FIRST_DATE), text).when(
        text.rlike(_DAY_FIRST_DATE), reordered
    )
    return iso_date.try_cast("date")


def parse_value(text: Column, dtype: DataType) -> Column:
    """Parse text as ``dtype``, returning null if it is invalid, ambiguous or would need rounding."""
    if isinstance(dtype, DateType):
        return parse_date(text)
    if isinstance(dtype, IntegerType):
        return when(text.rlike(_INTEGER), text.try_cast(dtype))
    if isinstance(dtype, DecimalType):
        pattern = (
            rf"\A-?\d{{1,{dtype.precision - dtype.scale}}}(\.\d{{1,{dtype.scale}}})?\z"
        )
        return when(text.rlike(pattern), text.try_cast(dtype))
    return text


def parse_header(line: Column) -> Column:
    """Parse a header line into normalised column names, or an empty array if the quoting is malformed."""

    def normalise_name(field: Column) -> Column:
        trimmed = regexp_replace(
            coalesce(field_text(field), lit("")), r"(?U)\A\s+|\s+\z", ""
        )
        return translate(lower(trimmed), " ", "_")

    return coalesce(transform(split_fields(line), normalise_name), array())


def format_field(text: Column) -> Column:
    """Format text as a CSV field, quoting it if needed. This is the inverse of :func:`field_text`."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.contains(",") | text.contains('"'), quoted).otherwise(
        coalesce(text, lit(""))
    )


def normalise_header(line: Column) -> Column:
    """Trim and lowercase each column name in a header line, and replace its spaces with underscores."""
    trimmed = regexp_replace(line, r"(?U)\s*(\A|,|\z)\s*", "$1")
    return translate(lower(trimmed), " ", "_")
