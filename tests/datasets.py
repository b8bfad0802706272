"""Builders for small test datasets. All names, ids and malformed lines are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimtally.schema import TABLES, Table
from claimtally.sources.deliveries import LINE_SCHEMA

_serial = count(1)


def day(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def store(store_id="S1", name="Harbour", city="Portby", country="Norland"):
    return (store_id, name, city, country)


def product(
    product_id="P1",
    name="Widget",
    category_id="C1",
    launch="2020-01-01",
    price="100.00",
):
    return (product_id, name, category_id, day(launch), price and Decimal(price))


def sale(sale_id=None, on="2022-06-15", store_id="S1", product_id="P1", quantity=1):
    return (sale_id or f"R{next(_serial):07d}", day(on), store_id, product_id, quantity)


def claim(sale_id, on="2022-07-15", status="Repaired", claim_id=None):
    return (claim_id or f"W{next(_serial):07d}", day(on), sale_id, status)


def make_sales_and_claims(
    n_sales: int, n_claims: int, **attributes
) -> tuple[list, list]:
    """Build ``n_sales`` sales with the same attributes and ``n_claims`` claims assigned to them round-robin."""
    sales = [sale(**attributes) for _ in range(n_sales)]
    return sales, [claim(sales[index % n_sales][0]) for index in range(n_claims)]


def combine_sales_and_claims(*groups: tuple[list, list]) -> dict[str, list]:
    """Combine ``(sales, claims)`` pairs into keyword arguments for :func:`write_dataset`."""
    return {
        "store_sales": [row for sales, _ in groups for row in sales],
        "warranty": [row for _, claims in groups for row in claims],
    }


def arrow_table(schema, table_rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet(path: Path, schema, table_rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, table_rows), path)


def write_dataset(folder: Path, **contents) -> str:
    """Write the five tables from rows, and the five line archives from ``{file name: lines}``.

    Omitted tables and archives are written empty.
    """
    for table in TABLES:
        write_parquet(
            folder / f"{table.name}.parquet", table.struct, contents.pop(table.name, [])
        )
        files = contents.pop(table.delivery_name, {})
        lines = [
            (name, line_no, text)
            for name in files
            for line_no, text in enumerate(files[name], 1)
        ]
        random.Random(0).shuffle(lines)
        write_parquet(folder / f"{table.delivery_name}.parquet", LINE_SCHEMA, lines)
    assert not contents
    return str(folder)


def write_files(folder: Path, files: dict[str, list[str]], line_end: str = "\n") -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


def read_archived_files(folder: str, *tables: Table) -> dict[str, list[str]]:
    """Read a dataset's line archives into ``{file name: lines}``."""
    files: dict[str, list[str]] = {}
    for table in tables or TABLES:
        archive = pq.read_table(f"{folder}/{table.delivery_name}.parquet")
        for line in archive.sort_by(
            [("file_name", "ascending"), ("line_no", "ascending")]
        ).to_pylist():
            files.setdefault(line["file_name"], []).append(line["line_text"])
    return files


def stored_rows(folder: str, table: Table) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
    ]


def header(table: Table) -> str:
    return ",".join(table.columns)


def write_minimal_delivery(folder: Path, *sale_lines: str) -> str:
    lines = {
        "stores": ["S1,Harbour,Portby,Norland"],
        "categories": ["C1,Phones"],
        "products": ["P1,Widget,C1,01-01-2020,10"],
        "store_sales": sale_lines,
        "warranty": ["W1,2021-03-01,R1,Repaired"],
    }
    return write_files(
        folder, {f"{t.file_stems[0]}.csv": [header(t), *lines[t.name]] for t in TABLES}
    )


def _csv_line(rng: random.Random, row: tuple) -> str:
    def format_field(value) -> str:
        if isinstance(value, date):
            value = value.strftime(rng.choice(["%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y"]))
        text = "" if value is None else str(value)
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, row))


def _corrupt_line(rng: random.Random, line: str) -> str:
    fields = line.split(",")
    fields[rng.randrange(len(fields))] = rng.choice(
        [
            "",
            '""',
            "31-02-2021",
            "1.505",
            "+3",
            " 4",
            "2147483648",
            'a"b',
            '"open',
            '"a"b',
            "x" * 40,
            "1-1-2021",
        ]
    )
    return rng.choice(
        [",".join(fields)] * 4
        + ["", " ", line[:7], line + ",more", line.replace(",", ";")]
    )


def _delivered(
    rng: random.Random, table: Table, table_rows: list[tuple], n_files: int
) -> dict[str, list[str]]:
    """Render the rows as CSV files, mixed with malformed lines and duplicate keys with conflicting values."""
    conflicting_rows = [
        (rng.choice(table_rows)[0], *rng.choice(table_rows)[1:])
        for _ in table_rows[::8]
    ]
    lines = [_csv_line(rng, row) for row in table_rows + conflicting_rows]
    lines += [_corrupt_line(rng, line) for line in lines[::6]]
    rng.shuffle(lines)
    headers = [
        header(table),
        f" {header(table).upper().replace('_', ' ')}\t",
        "wrong,header",
    ]
    return {
        f"{table.file_stems[0]}_{n}.csv": [headers[n], *lines[n::n_files]]
        for n in range(n_files)
    }


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Write a low-cardinality dataset in which nulls, ties, zero totals and boundary values often coincide.

    The data is skewed: one hot sale id accounts for a third of the sale rows and a third of the claims.
    """
    rng = random.Random(seed)
    stores = [
        store("S1", "Harbour", "Portby", "Norland"),
        store("S2", "Harbour", " portby", "Norland"),
        store("S3", 'The "Hub", East', None, "Norland"),
        store("S4", None, "", None),
        store("S5", "Kiosk", "Ville", "Cor\u00e9a"),
        store("S6", " Padded ", "Ville", "Core\u0301a"),
        store("S7", "Never counts units", "Portby", "Norland"),
        store("S8", "Never opened", "Far  Out", None),
    ]
    categories = [
        ("C1", "Phones"),
        ("C2", "Phones"),
        ("C3", None),
        ("C4", "Unused"),
        ("C5", "phones "),
    ]
    products = [
        product("P1", "Alpha", "C1", "2020-08-31", "499.99"),
        product("P2", "Alpha", "C2", "2020-02-29", "500.00"),
        product("P3", None, "C3", None, "1000.00"),
        product("P4", 'Beta 14", matte', None, "2021-01-31", "1500.00"),
        product("P5", "", "C9", "2019-01-01", None),
        product("P6", " alpha", "C5", "2026-01-01", "-5.00"),
        product("P7", "Gamma \U0001f4f1", "C1", "2021-06-15", "0.00"),
        product("P8", "Unsold", None, "2022-01-01", None),
    ]
    edge_dates = [
        "2020-07-31",
        "2020-08-30",
        "2020-08-31",
        "2021-02-27",
        "2021-02-28",
        "2021-12-30",
        "2021-12-31",
    ]
    edge_dates += [
        "2022-02-28",
        "2023-01-01",
        "2023-10-01",
        "2024-01-01",
        "2025-10-15",
        "2025-10-16",
        "2025-12-31",
    ]

    def random_date() -> str | None:
        typical_date = (date(2020, 1, 1) + timedelta(rng.randrange(2115))).isoformat()
        return rng.choice(
            [typical_date] * 6
            + [rng.choice(edge_dates)] * 3
            + [rng.choice([None, "1900-01-01"])]
        )

    def random_sale() -> tuple:
        store_id = rng.choice(
            ["S1"] * 4
            + ["S2", "S3", "S4", "S5", "S6", "S7"] * 2
            + ["s1", "S1 ", "", None]
        )
        product_id = rng.choice(
            ["P1"] * 6 + ["P2", "P3", "P4", "P5", "P6", "P7"] * 2 + ["P0", None]
        )
        quantity = (
            None
            if store_id == "S7"
            else rng.choice([1, 1, 1, 2, 2, 3, 0, -1, -2, None])
        )
        return sale(None, random_date(), store_id, product_id, quantity)

    def random_claim(sale_row: tuple) -> tuple:
        delay = rng.choice(
            [-1, 0, 0, 30, 31, 90, 91, 180, 181, 365, 366, rng.randrange(900)]
        )
        claim_date = (sale_row[1] or date(2023, 5, 5)) + timedelta(delay)
        status = rng.choice(
            ["Repaired"] * 3
            + ["REPAIRED", "On  Bench", "on bench", "Declined", "", None]
        )
        return claim(
            sale_row[0], None if rng.random() < 0.05 else claim_date.isoformat(), status
        )

    bulk_sale = sale("BULK", "2022-03-03", "S1", "P1", 2500)
    sales = [random_sale() for _ in range(2000)]
    claims = [random_claim(rng.choice(sales[:900])) for _ in range(400)] + [
        random_claim(bulk_sale) for _ in range(250)
    ]
    claims += [
        claim(rng.choice(["NO-RECEIPT", None, "bulk"]), random_date())
        for _ in range(100)
    ]
    sales += sales[:60] + [bulk_sale] * 1000
    claims += claims[::15] + [claims[0]] * 40
    contents = dict(zip(TABLES, [stores, categories, products, sales, claims]))
    for table_rows in contents.values():
        rng.shuffle(table_rows)
    return write_dataset(
        folder,
        **{table.name: table_rows for table, table_rows in contents.items()},
        **{
            table.delivery_name: _delivered(
                rng, table, table_rows, 3 if table.is_fact else 1
            )
            for table, table_rows in contents.items()
        },
    )
