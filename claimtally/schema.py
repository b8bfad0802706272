"""Schemas for the five tables: columns, types, maximum lengths, and primary and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the declared length of a string column, in characters."""

    name: str
    dtype: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key.

    Foreign keys share the name of the parent's primary key, so ``parents`` is enough to derive join keys.
    ``file_stems`` lists the accepted CSV file names without extension, with the default first.
    ``is_fact`` marks fact tables, which grow with business volume; the others are small dimension tables.
    """

    name: str
    fields: tuple[Field, ...]
    file_stems: tuple[str, ...]
    parents: tuple[Table, ...] = ()
    is_fact: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return self.columns[1:]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    @property
    def delivery_name(self) -> str:
        return f"{self.file_stems[0]}_csv"


def _text(name: str, max_length: int) -> Field:
    return Field(name, StringType(), max_length)


STORES = Table(
    "stores",
    (
        _text("store_id", 10),
        _text("store_name", 30),
        _text("city", 30),
        _text("country", 30),
    ),
    file_stems=("stores",),
)

CATEGORIES = Table(
    "categories",
    (_text("category_id", 10), _text("category_name", 30)),
    file_stems=("categories", "category"),
)

PRODUCTS = Table(
    "products",
    (
        _text("product_id", 10),
        _text("product_name", 35),
        _text("category_id", 10),
        Field("launch_date", DateType()),
        Field("price", DecimalType(10, 2)),
    ),
    file_stems=("products",),
    parents=(CATEGORIES,),
)

SALES = Table(
    "store_sales",
    (
        _text("sale_id", 10),
        Field("sale_date", DateType()),
        _text("store_id", 10),
        _text("product_id", 10),
        Field("quantity", IntegerType()),
    ),
    file_stems=("sales",),
    parents=(STORES, PRODUCTS),
    is_fact=True,
)

WARRANTY = Table(
    "warranty",
    (
        _text("claim_id", 10),
        Field("claim_date", DateType()),
        _text("sale_id", 10),
        _text("repair_status", 20),
    ),
    file_stems=("warranty",),
    parents=(SALES,),
    is_fact=True,
)

# Dependency order: parent tables come before their children.
TABLES = (STORES, CATEGORIES, PRODUCTS, SALES, WARRANTY)

MONEY = DecimalType(38, 2)
