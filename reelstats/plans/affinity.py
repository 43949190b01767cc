"""Movie similarity, association rules and recommendations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat_ws,
    explode,
    monotonically_increasing_id,
    sort_array,
    when,
    zeroifnull,
)

from reelstats.operators.aggregates import stats_by_key
from reelstats.operators.cooccurrence import count_cooccurrences
from reelstats.operators.filters import MIN_RATINGS, filter_min_support, filter_not_null
from reelstats.operators.ordering import ranking_order, number_rows, top_k_per_group
from reelstats.operators.reshape import explode_symmetric_pair
from reelstats.operators.sets import union_shards
from reelstats.operators.skew import (
    Skew,
    join_many_to_many,
    join_dimension,
    aggregate_by_key,
)
from reelstats.operators.unseen import top_k_unseen
from reelstats.plans import inputs
from reelstats.sources.scratch import materialize


def similar_movies(ratings: DataFrame, k: int = 10, min_common: int = 5) -> DataFrame:
    """Return each movie's ``k`` nearest neighbors by Jaccard similarity of their full user sets."""
    movies, edges = _find_frequent_movies(inputs.rating_links(ratings), min_common)
    union_size = col("n_users_a") + col("n_users_b") - col("n_common")
    neighbors = _find_frequent_pairs(movies, edges, min_common).select(
        explode_symmetric_pair("item_a", "item_b").alias("movie", "other"),
        "n_common",
        (col("n_common") / union_size).alias("similarity"),
    )
    nearest = materialize(
        top_k_per_group(neighbors, ["movie"], ranking_order("similarity", "other"), k)
    )
    id_lookup = movies.select("movie", "movie_id")
    with_ids = join_dimension(
        nearest, id_lookup.toDF("other", "other_movie_id"), "other"
    ).join(id_lookup, "movie")
    return with_ids.select(
        "movie_id", "rank", "other_movie_id", "n_common", "similarity"
    )


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 5,
    support_divisor: int = 1000,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules with one or two liked movies as antecedent and one as consequent.

    A rule must be supported by at least ``min_users`` users and by at least
    ``1 / support_divisor`` of the users who like any movie.
    """
    likes = materialize(inputs.get_like_edges(ratings))
    n_users_with_likes = likes.select("user_id").distinct().count()
    min_support = max(min_users, math.ceil(n_users_with_likes / support_divisor))
    movies, likes = _find_frequent_movies(likes, min_support)
    movie_support = movies.select("movie_id", "n_users")
    pairs = materialize(_find_frequent_pairs(movies, likes, min_support))
    for side in "ab":
        id_lookup = movies.select("movie", "movie_id").toDF(
            f"item_{side}", f"id_{side}"
        )
        pairs = materialize(join_dimension(pairs, id_lookup, f"item_{side}"))

    itemsets = union_shards(
        movie_support.select(array("movie_id").alias("movies"), "n_users"),
        pairs.select(
            array("id_a", "id_b").alias("movies"), pairs.n_common.alias("n_users")
        ),
    )
    candidates = (
        union_shards(itemsets, _find_frequent_triples(likes, pairs, min_support))
        .withColumn("then_liked", explode("movies"))
        .withColumn("if_liked", array_except("movies", array("then_liked")))
        .join(itemsets.toDF("if_liked", "n_if"), "if_liked")
        .join(movie_support.toDF("then_liked", "n_then"), "then_liked")
    )
    confidence = col("n_users") / col("n_if")
    return candidates.filter(confidence >= min_confidence).select(
        "if_liked",
        "then_liked",
        "n_users",
        confidence.alias("confidence"),
        (confidence / (col("n_then") / n_users_with_likes)).alias("lift"),
    )


def unseen_segment_picks(
    ratings: DataFrame, users: DataFrame, k: int = 5, min_count: int = MIN_RATINGS
) -> DataFrame:
    """Recommend each user the ``k`` unseen movies rated highest by their gender and age segment."""
    segment = concat_ws(" ", "gender", "age_group").alias("segment")
    user_segments = materialize(
        inputs.get_user_segments(users).select("user_id", segment)
    )
    edges = filter_not_null(ratings, "user_id", "movie_id").select(
        "user_id", "movie_id", "rating"
    )
    skew = Skew.sampled(edges)
    seen = materialize(join_dimension(edges, user_segments, "user_id", skew=skew))
    stats = stats_by_key(inputs.filter_finite_ratings(seen), "segment", "movie_id")
    scores = filter_min_support(stats, min_count).select(
        "segment", "movie_id", col("avg_rating").alias("score")
    )
    recommendations = top_k_unseen(
        user_segments, materialize(scores), seen, k, skew=skew
    )
    return recommendations.withColumnRenamed("score", "segment_avg")


def _find_frequent_movies(
    edges: DataFrame, min_users: int
) -> tuple[DataFrame, DataFrame]:
    """Return the movies with at least ``min_users`` distinct users, and the user-movie edges.

    Movies get ``n_users`` and a numeric index, ``movie``, assigned in id order. The edges are
    deduplicated, but still include movies that reach ``min_users`` only through duplicates.
    They are sorted by user within each partition so that they shuffle compactly.
    """
    skew = Skew.sampled(edges)
    candidates = materialize(
        edges.groupBy("movie_id").count().filter(col("count") >= min_users)
    )
    id_lookup, n_movies = number_rows(
        candidates.select("movie_id").orderBy("movie_id"), "movie"
    )
    id_lookup = id_lookup.withColumn(
        "movie", col("movie").cast("int" if n_movies < 2**31 else "bigint")
    )
    indexed_edges = join_dimension(edges, id_lookup, "movie_id", skew=skew).drop(
        "movie_id"
    )
    (n_edges,) = candidates.agg(zeroifnull(F.sum("count"))).first()
    distinct_edges = aggregate_by_key(
        indexed_edges, skew.hot_keys("user_id"), lambda df: df.distinct(), n_edges
    )
    distinct_edges = materialize(distinct_edges.sortWithinPartitions("user_id"))
    movie_support = materialize(distinct_edges.groupBy("movie").count())
    frequent = movie_support.filter(col("count") >= min_users).withColumnRenamed(
        "count", "n_users"
    )
    return materialize(id_lookup.join(frequent, "movie")), distinct_edges


def _find_frequent_pairs(
    movies: DataFrame, edges: DataFrame, min_users: int
) -> DataFrame:
    """Return movie index pairs sharing at least ``min_users`` users, with each movie's support."""
    pairs = count_cooccurrences(edges, ["user_id"], "movie", min_users)
    movie_support = movies.select("movie", "n_users")
    skew = Skew.counted(
        {key: movie_support.toDF(key, "count") for key in ("item_a", "item_b")}
    )
    for side in "ab":
        side_support = movie_support.toDF(f"item_{side}", f"n_users_{side}")
        pairs = join_dimension(pairs, side_support, f"item_{side}", skew=skew)
    return pairs


def _find_frequent_triples(
    likes: DataFrame, pairs: DataFrame, min_users: int
) -> DataFrame:
    """Count each triple as two frequent pairs anchored at its lowest-support movie.

    Anchoring at the lower-support movie limits join fan-out: the more users like a movie, the
    fewer movies have higher support.
    """

    def order_by_support(
        prefix: str, anchor_alias: str, other_alias: str
    ) -> tuple[Column, Column]:
        a, b = col(f"{prefix}_a"), col(f"{prefix}_b")
        a_is_anchor = col("n_users_a") <= col("n_users_b")
        anchor = when(a_is_anchor, a).otherwise(b)
        other = when(a_is_anchor, b).otherwise(a)
        return anchor.alias(anchor_alias), other.alias(other_alias)

    directed_pairs = pairs.select(
        *order_by_support("item", "anchor", "movie"),
        *order_by_support("id", "first", "second"),
    )
    directed_pairs = materialize(
        directed_pairs.withColumn("step", monotonically_increasing_id())
    )
    anchor_likes = likes.select("user_id", col("movie").alias("anchor"))
    candidate_pairs = join_many_to_many(
        anchor_likes, directed_pairs.select("anchor", "movie", "step"), "anchor"
    )
    liked_pairs = materialize(
        candidate_pairs.join(likes, ["user_id", "movie"], "semi").drop("movie")
    )
    triples = (
        count_cooccurrences(liked_pairs, ["user_id", "anchor"], "step", min_users)
        .join(
            directed_pairs.select(col("step").alias("item_a"), "first", "second"),
            "item_a",
        )
        .join(directed_pairs.select("step", "second").toDF("item_b", "third"), "item_b")
    )
    itemset = sort_array(array("first", "second", "third"))
    return triples.select(itemset.alias("movies"), col("n_common").alias("n_users"))
