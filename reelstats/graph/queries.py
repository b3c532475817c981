"""Entry points that run the graph analyses with default settings on a data directory's ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.graph import (
    bundles,
    communities,
    components,
    dense_core,
    scores,
    similarity,
)
from reelstats.sources.tables import read_table


def movie_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each movie pair with at least five common raters."""
    return similarity.movie_pair_similarity(read_table(spark, data_dir, "ratings"))


def also_liked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unseen movies per user by item-based collaborative filtering."""
    return similarity.also_liked_recommendations(read_table(spark, data_dir, "ratings"))


def lookalike_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who rated nearly the same movies."""
    return similarity.lookalike_raters(read_table(spark, data_dir, "ratings"))


def frequent_liked_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of movies liked by the same users."""
    return bundles.frequent_liked_sets(read_table(spark, data_dir, "ratings"))


def leniency_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean movie ratings adjusted for user bias."""
    return scores.leniency_adjusted_means(read_table(spark, data_dir, "ratings"))


def trust_weighted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores that downweight users who deviate from the consensus."""
    return scores.trust_weighted_movie_scores(read_table(spark, data_dir, "ratings"))


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank on the user-movie graph of likes."""
    return scores.movie_walk_rank(read_table(spark, data_dir, "ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph."""
    return components.rating_graph_components(read_table(spark, data_dir, "ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies in the k-core of the rating graph, with k = 5."""
    return dense_core.dense_rating_core(read_table(spark, data_dir, "ratings"))


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities of users and movies."""
    return communities.audience_communities(read_table(spark, data_dir, "ratings"))
