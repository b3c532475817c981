"""Predict whether a user will like a movie when neither has any rating history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.attributes import split_genres
from reelstats.functions.dates import utc_year
from reelstats.functions.stars import is_like
from reelstats.operators.dimensions import get_current_movies, get_current_users
from reelstats.operators.lookups import lookup, salted_lookup
from reelstats.operators.totals import USER_MOVIE_KEY, aggregate, filter_valid_ratings
from reelstats.runtime.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

USER_ATTRIBUTES = ("gender", "age_band", "occupation_id")
NUM_HASH_FEATURES = 2**14
REGULARIZATION = 0.05


@frees_scratch
def cold_start_like_model(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, test_year: int = 2024
) -> DataFrame:
    """Score ratings from ``test_year`` onwards with a logistic regression trained on earlier ones.

    Ratings with identical attributes are first aggregated into weighted examples, so training cost
    depends on the number of distinct attribute combinations rather than the number of ratings.
    """
    valid_ratings = filter_valid_ratings(ratings, dated=True).withColumn(
        "liked", is_like("rating")
    )
    current_users = materialize(get_current_users(users, *USER_ATTRIBUTES), "raters")
    current_movies = materialize(get_current_movies(movies, "genres"), "listed")
    is_train = utc_year("ts") < test_year

    # Use two canonical ids in place of the attributes to keep the training shuffle small.
    encoded = _join_attributes(
        valid_ratings.filter(is_train),
        _get_canonical_ids(current_movies),
        _get_canonical_ids(current_users),
    )
    weighted = aggregate(
        encoded, "first_user_id", "first_movie_id", "liked", weight=F.count("*")
    )
    weighted = lookup(
        weighted.toDF(*USER_MOVIE_KEY, "liked", "weight"), current_users, "user_id"
    )
    examples, train_metrics = materialize_with_metrics(
        lookup(weighted, current_movies, "movie_id").drop(*USER_MOVIE_KEY),
        "examples",
        liked_share=F.expr("coalesce(sum(if(liked, weight, 0)) / sum(weight), 0.5D)"),
        has_both=F.bool_or("liked") & ~F.bool_and("liked"),
    )
    # Ratings are stored in time order, so without a rebalance a few tasks would score the test set.
    test_set = _join_attributes(
        valid_ratings.filter(~is_train), current_movies, current_users
    ).hint("rebalance")
    if train_metrics["has_both"]:
        regression = LogisticRegression(
            weightCol="weight", regParam=REGULARIZATION, maxIter=20
        )
        model = regression.fit(
            _with_hashed_features(examples.selectExpr("*", "double(liked) AS label"))
        )
        test_set = model.transform(_with_hashed_features(test_set))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit(train_metrics["liked_share"])
    return test_set.select(
        *USER_MOVIE_KEY, "ts", "liked", probability.alias("like_probability")
    )


def _join_attributes(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    ratings_with_movies = salted_lookup(ratings, movies, "movie_id")
    return salted_lookup(ratings_with_movies, users, "user_id", census=ratings)


def _get_canonical_ids(df: DataFrame) -> DataFrame:
    """Map each id in the first column to the smallest id with the same attribute values."""
    key, *attributes = df.columns
    keyed = df.select(key, F.to_json(F.struct(*attributes)).alias("attributes"))
    canonical_ids = aggregate(keyed, "attributes", **{f"first_{key}": F.min(key)})
    return materialize(
        lookup(keyed, canonical_ids, "attributes").drop("attributes"), "stand-ins"
    )


def _with_hashed_features(df: DataFrame) -> DataFrame:
    """Add hashed features for genres, user attributes and attribute-genre crosses.

    Feature hashing needs no vocabulary, so null and unseen values need no special handling.
    """
    genres = split_genres("genres")

    def build_attribute_terms(name: str) -> Column:
        attribute_term = F.concat_ws("=", F.lit(name), name)
        genre_crosses = F.transform(
            genres, lambda genre: F.concat_ws("|", attribute_term, genre)
        )
        return F.array_append(genre_crosses, attribute_term)

    terms = F.concat(genres, *(build_attribute_terms(name) for name in USER_ATTRIBUTES))
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("terms", terms))
