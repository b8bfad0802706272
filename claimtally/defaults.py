"""Default business settings shared by several jobs. Each job accepts them as arguments."""

from datetime import date

# Reporting cutoff date. Results never depend on the system clock.
AS_OF = date(2025, 10, 15)

# First month of the stores' gap-free calendar (date spine).
TRADING_START = date(2020, 1, 1)

# Sentinel that the point-of-sale system records for an unknown date.
PLACEHOLDER_DATE = date(1900, 1, 1)

# Segments with fewer sales than this have claim rates too noisy to act on.
MIN_EXPOSURE = 100

# Length of a sale's first year, in days after the sale date (inclusive).
FIRST_YEAR_DAYS = 365

# Claim growth assumed by the stress scenarios, in percent.
GROWTH_SCENARIOS = (10, 20, 30)
