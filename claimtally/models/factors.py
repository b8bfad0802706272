"""Multiplicative rating model: claims per sale equal a base rate times one factor per attribute.

Factors are fitted with Bailey's method of marginal totals. For each attribute in turn, every level's
factor is updated so that its expected claims equal its observed claims. At convergence, this is the
maximum-likelihood fit of a Poisson model.

Rating cells stay on the executors and each iteration runs one aggregation over them. Only per-level values
are collected to the driver, and the number of levels is validated first.

Cells contain the attribute columns, ``sales_exposure`` and ``claims``; null is treated as its own level. A fit returns
one row per ``attribute`` and ``level``, with its totals and ``factor``, and one row for the base rate.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    zeroifnull,
)

from claimtally.operators.totals import totals
from claimtally.sources.storage import cached

BASE_RATE = "base_rate"
_FACTOR_SCHEMA = pa.schema(
    {
        "attribute": pa.string(),
        "level": pa.string(),
        "sales_exposure": pa.int64(),
        "claims": pa.int64(),
        "factor": pa.float64(),
    }
)

# Well above any realistic store or product count. Higher cardinality indicates an ID, not a rating factor.
_MAX_LEVELS = 1_000_000

# Minimum denominator when computing the relative error of a level with few claims.
_SMALL_LEVEL_CLAIMS = 20


def fit_in_sweeps(
    cells: DataFrame,
    attributes: Sequence[str],
    sweeps: int,
    prior_claims: Mapping[str, float] | None = None,
) -> DataFrame:
    """Fit factors with ``sweeps`` passes over the attributes in the given order, starting from factors of 1.

    ``prior_claims`` shrinks an attribute's factors toward 1 by adding a pseudo-count to each level's
    observed and expected claims.
    """
    return _fit(
        cells, attributes, lambda solver: solver.sweep(sweeps, prior_claims or {})
    )


def fit_to_tolerance(
    cells: DataFrame, attributes: Sequence[str], tolerance: float, max_steps: int
) -> DataFrame:
    """Update the worst-fitting attribute until every level's relative error is within ``tolerance``."""
    return _fit(cells, attributes, lambda solver: solver.converge(tolerance, max_steps))


def _fit(
    cells: DataFrame,
    attributes: Sequence[str],
    run_solver: Callable[[_FactorSolver], None],
) -> DataFrame:
    spark = cells.sparkSession
    string_columns = [col(name).cast("string").alias(name) for name in attributes]
    with cached(cells.select(*string_columns, "sales_exposure", "claims")) as cells:
        unpivoted = cells.unpivot(
            ["sales_exposure", "claims"], list(attributes), "attribute", "level"
        )
        levels = (
            totals(unpivoted, "attribute", "level").limit(_MAX_LEVELS + 1).toArrow()
        )
        if levels.num_rows > _MAX_LEVELS:
            raise ValueError(
                f"{attributes} have more than {_MAX_LEVELS:,} levels together."
            )
        if levels.num_rows == 0:
            return spark.createDataFrame(_FACTOR_SCHEMA.empty_table())
        indexed_levels = spark.createDataFrame(
            levels.append_column("slot", [np.arange(len(levels), dtype="int32")])
        )
        indexed_cells = _join_level_values(
            cells, indexed_levels, attributes, "slot"
        ).drop(*attributes)
        with cached(indexed_cells):
            solver = _FactorSolver(indexed_cells, levels, attributes)
            run_solver(solver)
    return spark.createDataFrame(solver.factor_table())


def with_rate(
    rows: DataFrame, factors: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add ``rate``, the predicted claims per sale. Unseen levels default to a factor of 1."""
    base_rate = (
        factors.filter(col("attribute") == BASE_RATE).agg(F.max("factor")).scalar()
    )
    factor_columns = [f"{name}_factor" for name in attributes]
    rate = zeroifnull(base_rate) * math.prod(
        coalesce(name, lit(1.0)) for name in factor_columns
    )
    return (
        _join_level_values(rows, factors, attributes, "factor")
        .withColumn("rate", rate)
        .drop(*factor_columns)
    )


def _join_level_values(
    rows: DataFrame, levels: DataFrame, attributes: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``<attribute>_<value_column>`` for each attribute from a lookup table keyed by attribute and level."""
    for name in attributes:
        lookup = levels.filter(col("attribute") == name).select(
            "level", col(value_column).alias(f"{name}_{value_column}")
        )
        rows = rows.join(
            lookup, col(name).cast("string").eqNullSafe(col("level")), "left"
        ).drop("level")
    return rows


class _FactorSolver:
    """Iterative solver that stores all factors in one vector, indexed by each cell's ``<attribute>_slot`` columns."""

    def __init__(self, cells: DataFrame, levels: pa.Table, attributes: Sequence[str]):
        self._cells = cells
        self._levels = levels
        self._attributes = list(attributes)
        self._attribute_of = np.array(levels["attribute"].to_pylist())
        self._claims = levels["claims"].to_numpy()
        is_first_attribute = self._attribute_of == attributes[0]
        self._all_sales = int(
            levels["sales_exposure"].to_numpy()[is_first_attribute].sum()
        )
        self._all_claims = int(self._claims[is_first_attribute].sum())
        self._base_rate = self._all_claims / self._all_sales
        self._factors = np.ones(len(levels))

    def sweep(self, sweeps: int, prior_claims: Mapping[str, float]) -> None:
        for name in self._attributes * sweeps:
            self._rebalance(
                name, self._expected_claims([name]), prior_claims.get(name, 0.0)
            )

    def converge(self, tolerance: float, max_steps: int) -> None:
        for _ in range(max_steps):
            expected = self._expected_claims(self._attributes)
            relative_error = np.abs(expected - self._claims) / np.maximum(
                self._claims, _SMALL_LEVEL_CLAIMS
            )
            if relative_error.max() <= tolerance:
                return
            self._rebalance(self._attribute_of[relative_error.argmax()], expected)
        raise ArithmeticError(
            f"The factors did not balance to within {tolerance} in {max_steps} steps."
        )

    def factor_table(self) -> pa.Table:
        base_row = (BASE_RATE, None, self._all_sales, self._all_claims, self._base_rate)
        fitted = self._levels.append_column("factor", [self._factors]).cast(
            _FACTOR_SCHEMA
        )
        return pa.concat_tables(
            [pa.table([[value] for value in base_row], schema=_FACTOR_SCHEMA), fitted]
        )

    def _expected_claims(self, attributes: Sequence[str]) -> np.ndarray:
        """Compute expected claims for every level of the given attributes using the current factors."""
        factors = _array_literal(self._factors)
        weight = math.prod(get(factors, f"{name}_slot") for name in self._attributes)
        level_index = explode(array(*[f"{name}_slot" for name in attributes]))
        weighted_sales = self._cells.select(
            level_index.alias("slot"), (col("sales_exposure") * weight).alias("sales")
        )
        level_totals = (
            weighted_sales.groupBy("slot").agg(F.sum("sales").alias("sales")).toArrow()
        )
        expected = np.zeros(len(self._factors))
        expected[level_totals["slot"].to_numpy()] = (
            self._base_rate * level_totals["sales"].to_numpy()
        )
        return expected

    def _rebalance(
        self, attribute: str, expected: np.ndarray, prior: float = 0.0
    ) -> None:
        # Skip levels with no claims whose factor has already reached 0.
        mask = (self._attribute_of == attribute) & (self._factors > 0)
        target = self._claims[mask] + prior
        base_expected = expected[mask] / self._factors[mask] + prior
        self._factors[mask] = np.divide(
            target, base_expected, out=np.zeros(len(target)), where=target > 0
        )


def _array_literal(values: np.ndarray) -> Column:
    """Send an array to Spark as one JSON string rather than per element; the optimiser constant-folds it."""
    return from_json(lit(json.dumps(values.tolist())), "array<double>")
