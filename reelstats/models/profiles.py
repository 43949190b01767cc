"""Per-user genre profiles that cover every genre, regardless of cardinality or frequency."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
)

from reelstats.operators.ordering import number_rows
from reelstats.operators.skew import join_dimension
from reelstats.sources.scratch import materialize, new_scratch_path

# Sentinel genre index added to every movie, so that one groupBy also yields overall aggregates.
ANY_GENRE = 0


def index_genres(genre_sets: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return each ``genre`` with its 1-based ``number``, each movie's ``numbers``, and the genre count.

    Movies without a genre are dropped.
    """
    exploded = genre_sets.select("movie_id", explode("genres").alias("genre"))
    genre_index, n_genres = number_rows(
        exploded.select("genre").distinct().orderBy("genre"), "number"
    )
    genre_index = genre_index.withColumn("number", col("number").cast("int"))
    by_movie = join_dimension(exploded, genre_index, "genre").groupBy("movie_id")
    return (
        genre_index,
        materialize(by_movie.agg(collect_list("number").alias("numbers"))),
        n_genres,
    )


def genre_profiles(rated: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each user's count ``n`` and extra ``aggregates``, both ``overall`` and by ``genres``.

    ``rated`` must have ``user_id`` and ``numbers``, the movie's genre indices (null if it has none).
    """
    genre_indices = array_append(
        coalesce("numbers", array().cast("array<int>")), ANY_GENRE
    )
    by_genre = rated.withColumn("number", explode(genre_indices)).groupBy(
        "user_id", "number"
    )
    genre_stats = by_genre.agg(count("*").alias("n"), *aggregates)
    sorted_stats = sort_array(collect_list(struct(*genre_stats.columns[1:]))).alias(
        "cells"
    )
    return (
        genre_stats.groupBy("user_id")
        .agg(sorted_stats)
        .select(
            "user_id",
            col("cells")[0].alias("overall"),
            F.slice("cells", 2, F.size("cells")).alias("genres"),
        )
    )


def with_sparse_features(
    df: DataFrame, size: int, indices: Column, values: Column
) -> DataFrame:
    """Materialize ``df`` with a sparse vector column ``features``. ``indices`` must be ascending.

    Spark has no JVM function that builds a sparse vector, so the underlying struct is written to
    Parquet and read back as a ``VectorUDT``.
    """
    vector_type = VectorUDT()
    vector_struct = struct(lit(0), lit(size), indices, values).cast(
        vector_type.sqlType().simpleString()
    )
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "features")
    df.withColumn("features", vector_struct).write.parquet(path)
    return spark.read.schema(df.schema[:].add("features", vector_type)).parquet(path)
