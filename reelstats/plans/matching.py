"""Entity resolution for movies listed under multiple ids and title spellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    bit_xor,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from reelstats.functions.catalogue import genre_set, normalize_title, release_year
from reelstats.operators.aggregates import stats_by_key
from reelstats.operators.components import connected_components
from reelstats.operators.filters import filter_not_null
from reelstats.operators.joins import dedupe_dimension
from reelstats.operators.sets import union_shards
from reelstats.operators.skew import join_dimension
from reelstats.plans import inputs
from reelstats.sources.scratch import materialize

# Words eligible for fuzzy matching: five or more letters, excluding numbers and Roman numerals.
_FUZZY_WORD_PATTERN = r"^(?![ivxlc]+\z)\p{L}{5,}\z"

_KEY_COLUMNS = ["high", "low"]
_NO_YEAR = -1
# Match distance of a key: exact name or one typo. Dropping a required genre adds _ANY_GENRE.
_SAME_NAME, _SLIP, _ANY_GENRE = 0, 1, 2


def match_duplicate_movies(
    movies: DataFrame, ratings: DataFrame, part_namesakes: bool = False
) -> DataFrame:
    """Return one row per entry that has a duplicate, with its group's pooled rating statistics.

    Matching is transitive. Two entries match if either of these holds:

    * they have the same year and the same ``normalize_title`` result;
    * they share their year and a genre, and their names differ by one typo in a long word.

    Sequels and remakes are not merged. With ``part_namesakes``, exact matches need a shared genre too.

    A missing year is imputed from the entry's matches if they agree on one. An entry without
    genres joins the group that matches its name and year if there is exactly one. In both cases
    exact matches take precedence over fuzzy ones, and unresolved entries match only each other.
    The entry with the most ratings is the group's canonical record.
    """
    deduped_movies = dedupe_dimension(movies, "movie_id", "title", "genres")
    entries = materialize(
        deduped_movies.select(
            "movie_id",
            "title",
            normalize_title(col("title")).alias("name"),
            release_year(col("title")).alias("year"),
            genre_set(lower("genres")).alias("genres"),
        )
    ).filter(col("name") != "")
    keys = _impute_from_nearest(
        _find_shared_match_keys(entries, part_namesakes), "year", _KEY_COLUMNS
    )
    groups = _cluster_duplicates(keys.fillna(_NO_YEAR, "year"))

    movie_stats = stats_by_key(inputs.filter_finite_ratings(ratings), "movie_id")
    members = entries.join(groups, "movie_id").join(movie_stats, "movie_id", "left")
    members = materialize(members.fillna(0, "n_ratings"))
    group_stats = members.groupBy("group").agg(
        F.min(struct(-col("n_ratings"), "movie_id", "title")).alias("canonical"),
        count("*").alias("n_entries"),
        F.sum("n_ratings").alias("pooled_ratings"),
        try_divide(F.sum("sum_rating"), F.sum("n_ratings")).alias("pooled_avg"),
    )
    return join_dimension(members, group_stats, "group").select(
        "movie_id",
        "title",
        "n_ratings",
        "avg_rating",
        col("canonical.movie_id").alias("canonical_id"),
        col("canonical.title").alias("canonical_title"),
        "n_entries",
        "pooled_ratings",
        "pooled_avg",
    )


def _find_shared_match_keys(entries: DataFrame, part_namesakes: bool) -> DataFrame:
    """Return the year-independent match keys shared by multiple entries, with their ``distance``.

    Fallback keys that drop a required genre are kept only if an entry without genres has them.
    """
    genres = coalesce("genres", array().cast("array<string>"))
    entries = entries.withColumns({"genres": genres, "has_genres": size(genres) > 0})
    spellings = _prune_spellings(
        union_shards(_build_name_keys(entries), _build_typo_keys(entries))
    )
    spellings = spellings.join(entries.drop("title", "name"), "movie_id")
    keys = spellings.withColumn("genre", explode(array_append("genres", "")))
    needs_genre = (col("distance") == _SLIP) | part_namesakes
    is_wildcard = col("genre") == ""
    distance = col("distance") + when(needs_genre & is_wildcard, _ANY_GENRE).otherwise(
        0
    )
    keys = keys.filter(needs_genre | is_wildcard).withColumn("distance", distance)
    key_cols = _hash_key("distance", *_KEY_COLUMNS, "genre")
    keys = materialize(
        keys.select("movie_id", "year", "has_genres", "distance", *key_cols)
    )
    is_needed = bool_or((col("distance") < _ANY_GENRE) | ~col("has_genres"))
    is_shared = F.min("movie_id") != F.max("movie_id")
    shared_keys = (
        keys.groupBy(*_KEY_COLUMNS)
        .agg((is_needed & is_shared).alias("kept"))
        .filter("kept")
    )
    return materialize(
        join_dimension(keys, materialize(shared_keys), _KEY_COLUMNS, "semi")
    )


def _prune_spellings(spellings: DataFrame) -> DataFrame:
    """Keep the spellings that can produce a match, deduplicated by the set of entries they link.

    A spelling cannot produce a match if its entries' years are all non-null and distinct.
    """
    movie_hash = xxhash64("movie_id")
    n_entries = col("n_entries")
    year_bit = call_function("shiftleft", lit(1).cast("long"), pmod("year", 64))
    key_stats = spellings.groupBy("distance", "high").agg(
        count("*").alias("n_entries"),
        F.min(movie_hash).alias("first"),
        bit_xor(movie_hash).alias("members"),
        bool_or(isnull("year")).alias("undated"),
        bit_count(bit_or(year_bit)).alias("min_years"),
    )
    can_match = (n_entries > 1) & (col("undated") | (col("min_years") < n_entries))
    by_entry_set = key_stats.filter(can_match).groupBy(
        "distance", "n_entries", "first", "members"
    )
    deduped_keys = materialize(
        by_entry_set.agg(F.min("high").alias("high")).select("high")
    )
    return join_dimension(spellings.drop("year"), deduped_keys, "high", "semi")


def _build_name_keys(entries: DataFrame) -> DataFrame:
    """Build an exact-match key from each entry's name with spaces removed."""
    return _build_spelling_keys(
        entries, _SAME_NAME, lit(0).cast("long"), replace("name", lit(" "))
    )


def _build_typo_keys(entries: DataFrame) -> DataFrame:
    """Build keys for each long word and its one-letter deletions, hashed with the other words.

    Names that differ by one insertion, deletion, substitution or transposition share a key.
    """
    words = entries.withColumn("words", split("name", " "))
    words = words.select("*", posexplode("words").alias("place", "word"))
    word_pos = col("place")
    word = col("word")
    delete_pos = col("cut")
    other_words = (
        F.slice("words", 1, word_pos),
        F.slice("words", word_pos + 2, size("words")),
    )
    words = words.filter(word.rlike(_FUZZY_WORD_PATTERN)).withColumn(
        "context", xxhash64(word_pos, *other_words)
    )
    deletions = words.withColumn("cut", explode(sequence(lit(0), length(word))))
    # Deleting either of two identical adjacent letters gives the same key, which must be unique per entry.
    char, prev_char = (
        substr(word, pos, lit(1)) for pos in (delete_pos + 1, delete_pos)
    )
    deletions = deletions.filter((delete_pos == 0) | (char != prev_char))
    variant = concat(left(word, delete_pos), substr(word, delete_pos + 2))
    return _build_spelling_keys(deletions, _SLIP, col("context"), variant)


def _build_spelling_keys(
    entries: DataFrame, distance: int, context: Column, spelling: Column
) -> DataFrame:
    key_parts = {"distance": lit(distance), "context": context, "spelling": spelling}
    return entries.withColumns(key_parts).select(
        "movie_id", "year", "distance", *_hash_key(*key_parts)
    )


def _hash_key(*parts: str | Column) -> list[Column]:
    """Return a 128-bit hash as two columns, wide enough to make collisions negligible."""
    return [
        xxhash64(lit(col_name), *parts).alias(col_name) for col_name in _KEY_COLUMNS
    ]


def _cluster_duplicates(keys: DataFrame) -> DataFrame:
    """Assign a ``group`` to each entry with a duplicate. Entries without genres never merge groups."""
    join_keys = [*_KEY_COLUMNS, "year"]
    groups = _linked(keys.filter(col("distance") < _ANY_GENRE), join_keys).toDF(
        "movie_id", "group"
    )
    initial_group = when(col("has_genres"), coalesce("group", "movie_id"))
    keys = materialize(
        keys.join(groups, "movie_id", "left").withColumn("group", initial_group)
    )
    assigned = _impute_from_nearest(keys, "group", join_keys).withColumn(
        "group", coalesce("group", "circle")
    )
    groups = materialize(assigned.select("movie_id", "group").distinct())
    duplicate_groups = groups.groupBy("group").count().filter(col("count") > 1)
    return join_dimension(groups, duplicate_groups, "group", "semi")


def _impute_from_nearest(
    keys: DataFrame, column: str, join_keys: list[str]
) -> DataFrame:
    """Fill nulls in ``column`` from the nearest entries with the same ``join_keys``, if they agree.

    Entries that remain null are grouped into connected components (``circle``), and the
    imputation is repeated per component.
    """

    def impute(keys: DataFrame, group_col: str) -> DataFrame:
        bounds = F.min(column).alias("least"), F.max(column).alias("greatest")
        key_bounds = filter_not_null(keys, column).groupBy(*join_keys).agg(*bounds)
        candidates = join_dimension(keys.filter(isnull(column)), key_bounds, join_keys)
        min_value = F.min(struct("distance", "least"))["least"]
        max_value = F.max(struct(-col("distance"), "greatest"))["greatest"]
        imputed = candidates.groupBy(group_col).agg(
            when(min_value == max_value, min_value).alias("agreed")
        )
        keys = join_dimension(keys, imputed, group_col, "left")
        return materialize(
            keys.withColumn(column, coalesce(column, "agreed")).drop("agreed")
        )

    keys = impute(keys.drop("circle"), "movie_id")
    components = _linked(keys.filter(isnull(column)), join_keys).toDF(
        "movie_id", "circle"
    )
    keys = keys.join(components, "movie_id", "left")
    return impute(keys.withColumn("circle", coalesce("circle", "movie_id")), "circle")


def _linked(keys: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the connected components of entries that share ``join_keys``.

    Each entry is linked only to its key's smallest id, to avoid generating all pairs.
    """
    min_ids = keys.groupBy(*join_keys).agg(F.min("movie_id").alias("b"))
    edges = join_dimension(keys, min_ids, join_keys).withColumnRenamed("movie_id", "a")
    return connected_components(
        edges.filter(col("a") != col("b")).select("a", "b").distinct()
    )
