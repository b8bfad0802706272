"""Statistical formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log, log1p, sqrt, when

# Stirling's series is accurate to about 1e-12 for arguments at or above this value.
_STIRLING_THRESHOLD = 10


def wilson_limits(successes: Column, trials: Column, z: float) -> tuple[Column, Column]:
    """Return the Wilson score interval. The lower bound is exactly 0 at p = 0, and the upper exactly 1 at p = 1."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    upper = when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return lower, upper


def _stirling_tail(x: Column) -> Column:
    inverse_square = 1 / (x * x)
    return (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / x


def log_rising_factorial(start: Column, steps: Column) -> Column:
    """Compute ``log(gamma(start + steps) / gamma(start))`` for a positive ``start``.

    Computing the difference directly avoids catastrophic cancellation between large, nearly equal log-gamma values.
    """
    shifted = start + _STIRLING_THRESHOLD
    shifted_log_ratio = (
        (shifted + steps - 0.5) * log1p(steps / shifted)
        + steps * (log(shifted) - 1)
        + _stirling_tail(shifted + steps)
        - _stirling_tail(shifted)
    )
    return shifted_log_ratio - sum(
        log1p(steps / (start + offset)) for offset in range(_STIRLING_THRESHOLD)
    )


def poisson_deviance(observed: Column, expected: Column) -> Column:
    """Compute the Poisson unit deviance of an ``observed`` count given the ``expected`` mean."""
    log_term = when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
    return greatest(2 * (log_term - observed + expected), lit(0.0))
