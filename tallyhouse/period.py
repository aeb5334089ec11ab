"""Default reporting period for the named reports."""

from datetime import UTC, date, datetime

FIRST_DAY = date(2026, 4, 27)
LAST_DAY = date(2026, 5, 31)

# Reference date for promo code expiry checks.
AS_OF = date(2026, 5, 25)

# Models are trained on data before this timestamp and evaluated on data after it.
TRAINING_CUTOFF = datetime(2026, 5, 18, tzinfo=UTC)

# Load timestamp assigned to files loaded at period close.
CLOSING_TIME = datetime(2026, 6, 1, tzinfo=UTC)
