"""Default timestamps for the predefined queries."""

from datetime import UTC, datetime

from barwright.models.forecasts import HoldOut

# Reference time that jobs and reads treat as the current time.
AS_OF = datetime(2024, 1, 30, 15, 30, tzinfo=UTC)

# Time of the previous daily aggregation run, used by the incremental queries.
EARLIER_RUN = datetime(2024, 1, 20, 8, 5, tzinfo=UTC)

# First hour not yet loaded into the database at its previous run.
DATABASE_CUTOFF = datetime(2024, 1, 20, 14, tzinfo=UTC)

# Lower bound of the range scan: 40 days before the session that is open at AS_OF.
SCAN_START = datetime(2023, 12, 21, 8, tzinfo=UTC)

# Holdout period for forecast evaluation.
TEST_PERIOD = HoldOut(
    datetime(2024, 1, 5, 8, tzinfo=UTC), datetime(2024, 1, 30, 8, tzinfo=UTC)
)
