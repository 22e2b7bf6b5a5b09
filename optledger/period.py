"""Default reporting period for the built-in jobs.

No job reads the wall clock, so every result is reproducible.
"""

from datetime import datetime

YEAR_START = datetime(2026, 1, 1)
QUARTER_START = datetime(2026, 4, 1)
PERIOD_END = datetime(2026, 7, 1)
