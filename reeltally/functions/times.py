"""UTC date expressions for `rated_at` (epoch seconds), independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Timestamps at or above this value (year 2096) are assumed to be in milliseconds or corrupt.
MAX_EPOCH_SECONDS = 4_000_000_000

# How far a feed row's event time may lag or lead its arrival time and still count as on time.
MAX_LATENESS_SECONDS = 3 * SECONDS_PER_DAY
MAX_CLOCK_SKEW_SECONDS = SECONDS_PER_HOUR


def has_valid_timestamp() -> Column:
    """Check that `rated_at` is in the valid epoch range. False, never null, if it is missing."""
    rated_at = F.col("rated_at")
    return rated_at.isNotNull() & (rated_at > 0) & (rated_at < MAX_EPOCH_SECONDS)


def is_within_arrival_tolerance() -> Column:
    """Check that `rated_at` is within tolerance of `received_at`. False if `rated_at` is null."""
    rated_at = F.col("rated_at")
    received_at = F.col("received_at")
    in_tolerance = rated_at.between(
        received_at - MAX_LATENESS_SECONDS, received_at + MAX_CLOCK_SKEW_SECONDS
    )
    return rated_at.isNotNull() & in_tolerance


def utc_day(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    )


def rated_day() -> Column:
    """Return the UTC date of the rating, or null if its timestamp is invalid."""
    return F.when(has_valid_timestamp(), utc_day(F.col("rated_at")))


def rated_week() -> Column:
    """Truncate the rating date to the start of the week (Monday)."""
    return F.trunc(rated_day(), "week")


def rated_month() -> Column:
    """Truncate the rating date to the first day of the month."""
    return F.trunc(rated_day(), "month")
