"""Retail sales and warranty-experience analytics on Apache Spark.

A sale is one unit of exposure and a warranty claim is one event. The library loads and audits the five
source tables, builds sales reports, and compares the claim frequency of each segment with that
of the whole portfolio.
"""

from claimtally.operators.portfolio import Portfolio
from claimtally.session import build_session
from claimtally.sources.editions import OutputFolder

__all__ = ["OutputFolder", "Portfolio", "build_session"]
