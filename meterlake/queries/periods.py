"""Date ranges used by the predefined queries."""

import datetime as dt

from meterlake.functions.dates import Span

# The year that the lake's jobs process, and the months of that year to ingest.
YEAR = 2024
MONTHS = range(1, 9)

# The years covered by the dashboards. Pickups outside this range are treated as misdated.
HISTORY = Span.of_years(2023, 2024)

# Models are trained on data before these dates and evaluated on data from these dates onwards.
DEMAND_HOLDOUT_START = dt.date(2024, 12, 1)
FARE_HOLDOUT_START = dt.date(2024, 10, 1)
