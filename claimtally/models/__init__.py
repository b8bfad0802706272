"""Statistical models of claims and demand.

Each model aggregates sales to sufficient statistics before fitting. Their size depends on the number of stores,
products and months rather than the number of sales, so sales are scanned once regardless of the iteration count.
"""
