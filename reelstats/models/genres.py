"""Cluster users and infer movie genres from the distribution of genres that users rate.

Genres are free text with unbounded cardinality, so they are kept in long format throughout.
"""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.vectors import sparse_vector
from reelstats.graph.links import HIGH_DEGREE_THRESHOLD, links
from reelstats.graph.packed import PackedLinks
from reelstats.models.genre_kernels import compute_genre_evidence
from reelstats.operators.dimensions import explode_genres, get_movie_genres
from reelstats.operators.lookups import lookup
from reelstats.operators.ordering import with_rank
from reelstats.operators.spread import spread
from reelstats.operators.totals import (
    MIN_RATINGS,
    USER_MOVIE_KEY,
    aggregate,
    filter_valid_ratings,
)
from reelstats.runtime.scratch import frees_scratch, materialize

# A rater's weight is this divided by their movie count. Integer weights keep subtraction exact.
_RATER_WEIGHT_SCALE = 10_000
# Use smaller blocks than usual because each one outputs a row per movie and genre.
_LINKS_PER_BLOCK = 1_000_000


@frees_scratch
def taste_clusters(
    ratings: DataFrame,
    movies: DataFrame,
    clusters: int = 8,
    min_movies: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster users with k-means on each genre's share of the movies they rated."""
    rated_movies = spread(
        lookup(_links(ratings), get_movie_genres(movies, once=True), "movie_id"),
        "user_id",
    )
    genre_counts = aggregate(
        rated_movies.select(
            "user_id", F.posexplode("genre_list").alias("place", "genre")
        ),
        "user_id",
        "genre",
        movies=F.count("*"),
        listed_first=F.count_if(F.col("place") == 0),
    )
    genre_counts = materialize(genre_counts, "tastes")
    genre_index = with_rank(
        genre_counts.select("genre").distinct(), ["genre"], sql_type="int"
    )
    indexed_counts = lookup(
        genre_counts, genre_index.selectExpr("genre", "rank_no - 1 AS axis"), "genre"
    )
    profiles = aggregate(
        spread(indexed_counts, "user_id", fan_out=2),
        "user_id",
        movie_count=F.sum("listed_first"),
        total=F.sum("movies"),
        counts=F.sort_array(F.collect_list(F.struct("axis", "movies"))),
    ).filter(F.col("movie_count") >= min_movies)
    shares = F.transform("counts.movies", lambda count: count / F.col("total"))
    features = sparse_vector(genre_index.count(), F.col("counts.axis"), shares).alias(
        "features"
    )
    user_features = materialize(
        profiles.select("user_id", "movie_count", features), "profiles"
    )
    if user_features.isEmpty():
        return user_features.selectExpr("user_id", "movie_count", "0 AS cluster_id")
    model = KMeans(k=clusters, maxIter=30, tol=1e-3, solver="row", seed=seed).fit(
        user_features
    )
    return model.transform(user_features).selectExpr(
        "user_id", "movie_count", "prediction AS cluster_id"
    )


@frees_scratch
def infer_movie_genres(
    ratings: DataFrame,
    movies: DataFrame,
    min_raters: int = MIN_RATINGS,
    max_links: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Predict each movie's genre from the other movies that its raters rated.

    Each rater contributes evidence for the genres of their other movies, weighted inversely to
    their movie count. Evidence is discounted for popular genres. A movie's own labels are
    subtracted from all counts, so the prediction is independent of them and can be used to validate
    them. A movie with no evidence falls back to the most common label among the other movies, or
    null if they are all unlabelled.
    """
    labels = F.array_remove("genre_list", "")
    catalogue = get_movie_genres(movies, once=True).withColumn("genre_list", labels)
    rated_movies = materialize(lookup(_links(ratings), catalogue, "movie_id"), "links")
    user_weights = aggregate(
        spread(rated_movies, "user_id"),
        "user_id",
        say=F.ceil(_RATER_WEIGHT_SCALE / F.count("*")),
    )
    weighted_links = lookup(rated_movies, user_weights, "user_id")
    movie_stats = aggregate(
        weighted_links, "movie_id", raters=F.count("*"), own_say=F.sum("say")
    )
    catalogue = materialize(
        catalogue.join(movie_stats, "movie_id", "left").fillna(0), "audiences"
    )
    target_movies = catalogue.filter(F.col("raters") >= min_raters)

    genre_stats = aggregate(
        explode_genres(catalogue),
        "genre",
        movies=F.count("*"),
        exposure=F.sum("raters"),
    )
    genre_stats = with_rank(genre_stats, [F.desc("movies"), "genre"])
    with PackedLinks(
        rated_movies.select(*USER_MOVIE_KEY), _LINKS_PER_BLOCK, max_links
    ) as blocks:
        movie_attributes = catalogue.selectExpr(
            "movie_id", "genre_list", f"raters >= {min_raters} AS is_asked"
        )
        partial_evidence = blocks.apply(
            lambda block: compute_genre_evidence(block, _RATER_WEIGHT_SCALE),
            "movie_id long, genre string, evidence long",
            movie_attributes,
        )
        partial_evidence = materialize(partial_evidence, "evidence")
    if blocks.has_busy:
        high_degree_links = lookup(weighted_links, blocks.busy, "user_id", "left_semi")
        user_evidence = aggregate(
            explode_genres(high_degree_links), "user_id", "genre", evidence=F.sum("say")
        )
        high_degree_evidence = lookup(
            lookup(high_degree_links, target_movies, "movie_id", "left_semi"),
            user_evidence,
            "user_id",
        )
        partial_evidence = partial_evidence.union(
            high_degree_evidence.select(partial_evidence.columns)
        )
    # For a movie with n labels, the most common label among other movies is in the overall top n + 1.
    fallback_ranks = target_movies.selectExpr(
        "movie_id", "explode(sequence(1L, size(genre_list) + 1)) AS rank_no"
    )
    fallbacks = lookup(fallback_ranks, genre_stats, "rank_no").selectExpr(
        "movie_id", "genre", "0L AS evidence"
    )
    all_evidence = spread(partial_evidence.union(fallbacks), "movie_id", fan_out=2)
    candidates = aggregate(
        all_evidence, "movie_id", "genre", evidence=F.sum("evidence")
    )

    is_own_label = F.array_contains("genre_list", F.col("genre")).cast("int")
    evidence = F.col("evidence") - is_own_label * F.col("own_say")
    score = evidence / F.sqrt(F.col("exposure") - is_own_label * F.col("raters") + 1)
    other_movie_count = F.col("movies") - is_own_label
    sort_key = F.when(
        other_movie_count > 0, F.struct(-score, -other_movie_count, "genre")
    )
    return aggregate(
        lookup(lookup(candidates, genre_stats, "genre"), target_movies, "movie_id"),
        "movie_id",
        (F.size("genre_list") > 0).alias("is_labelled"),
        predicted_genre=F.min(sort_key)["genre"],
    )


def _links(ratings: DataFrame) -> DataFrame:
    return links(
        spread(filter_valid_ratings(ratings, *USER_MOVIE_KEY), *USER_MOVIE_KEY)
    )
