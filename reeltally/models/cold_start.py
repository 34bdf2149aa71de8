"""Ridge regression on genres to estimate the average rating of movies with few reviews."""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import (
    TOP_RATED_THRESHOLDS,
    Thresholds,
    is_rating_in_range,
    coalesce_zero,
)
from reeltally.operators.catalog import genre_lists, distinct_movie_ids
from reeltally.operators.totals import aggregate_by_movie
from reeltally.sources.scratch import materialize

_ALL_GENRES = 2**31 - 1


def cold_start_scores(
    movies: DataFrame,
    ratings: DataFrame,
    l2_penalty: float = 1.0,
    thresholds: Thresholds = TOP_RATED_THRESHOLDS,
) -> DataFrame:
    """Return a `predicted` average rating for each catalog movie with too few ratings.

    The remaining movies form the training set; predictions are null if it is empty. The model fits
    an intercept and one weight per genre, minimizing the sum of squared errors plus `l2_penalty`
    times the sum of squared weights.
    """
    catalog = materialize(
        distinct_movie_ids(movies)
        .join(genre_lists(movies), "movie_id", "left")
        .join(
            aggregate_by_movie(ratings.filter(is_rating_in_range())), "movie_id", "left"
        )
        .withColumn("genres", F.coalesce("genres", F.array()))
        .select("movie_id", coalesce_zero("score_count"), "avg_rating", "genres")
    )
    has_enough_reviews = thresholds.enough_reviews("score_count")
    predictions = _predict(
        catalog.filter(has_enough_reviews),
        catalog.filter(~has_enough_reviews),
        l2_penalty,
    )
    return predictions.select("movie_id", "score_count", "predicted")


def _predict(
    train_df: DataFrame, inference_df: DataFrame, l2_penalty: float
) -> DataFrame:
    num_examples, label_mean, label_stddev = train_df.agg(
        F.count("*"), F.avg("avg_rating"), F.stddev_pop("avg_rating")
    ).first()
    intercept_only = inference_df.withColumn(
        "predicted", F.lit(label_mean).cast("double")
    )
    if not label_stddev:
        return intercept_only

    # A genre present in every example is collinear with the intercept, so its optimal weight is 0.
    encoder = CountVectorizer(
        inputCol="genres",
        outputCol="features",
        maxDF=num_examples - 1,
        vocabSize=_ALL_GENRES,
    ).fit(train_df)
    if not encoder.vocabulary:
        return intercept_only

    # Spark averages the errors and divides regParam by the label standard deviation; undo both.
    ridge = LinearRegression(
        labelCol="avg_rating",
        predictionCol="predicted",
        regParam=l2_penalty * label_stddev / num_examples,
        standardization=False,
        tol=1e-12,
    )
    return ridge.fit(encoder.transform(train_df)).transform(
        encoder.transform(inference_df)
    )
