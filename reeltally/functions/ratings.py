"""Rating validation expressions and thresholds for top-rated movies."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
MIN_LIKE_RATING = 4.0


@dataclass(frozen=True)
class Thresholds:
    """Exclusive lower bounds on the review count and average rating of a top-rated movie."""

    count_above: int = 10
    average_above: float = 4.0

    def enough_reviews(self, count_col: str = "review_count") -> Column:
        return F.col(count_col) > self.count_above

    def high_average(self, avg_col: str = "avg_rating") -> Column:
        return F.col(avg_col).isNotNull() & (F.col(avg_col) > self.average_above)

    def passed(
        self, count_col: str = "review_count", avg_col: str = "avg_rating"
    ) -> Column:
        """Check that both thresholds are exceeded. False, never null, if the average is null."""
        return self.enough_reviews(count_col) & self.high_average(avg_col)


TOP_RATED_THRESHOLDS = Thresholds()


def has_movie_id() -> Column:
    return F.col("movie_id").isNotNull()


def has_user_id() -> Column:
    return F.col("user_id").isNotNull()


def has_both_ids() -> Column:
    return has_user_id() & has_movie_id()


def is_rating_in_range() -> Column:
    """Check that `rating` is between 0.5 and 5.0 inclusive; null if `rating` is null."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def is_half_star() -> Column:
    """Check that `rating` is in range and a multiple of 0.5."""
    return is_rating_in_range() & (F.col("rating") % 0.5 == 0)


def is_like() -> Column:
    """Check that `rating` is in range and high enough to count as a like."""
    return F.col("rating").between(MIN_LIKE_RATING, MAX_RATING)


def clip_to_scale(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def mean_rating(
    sum_col: str | Column = "rating_sum", count_col: str | Column = "score_count"
) -> Column:
    """Compute the unrounded `avg_rating` from a sum and a count; null if the count is zero."""
    return F.try_divide(sum_col, count_col).alias("avg_rating")


def coalesce_zero(count_col: str) -> Column:
    """Replace a null count (from an outer join or empty sum) with 0, keeping the column name."""
    return F.coalesce(count_col, F.lit(0)).alias(count_col)
