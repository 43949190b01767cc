"""Jobs that validate a delivery's text files and load them into typed tables.

Each job overwrites ``output_dir`` with its output table, plus a ``quarantine`` table for jobs that
can reject lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
)

from reelstats.functions.catalogue import genre_entries
from reelstats.functions.numbers import parse_decimal, parse_integer
from reelstats.functions.text import field_at, is_quoted_record, quoted_field
from reelstats.operators.reshape import bucketize
from reelstats.sources.delivery import (
    MIN_FIELDS,
    MOVIE_FIELDS,
    MOVIE_FILE,
    RATING_FIELDS,
    USER_FIELDS,
    USER_FILE,
    Delivery,
    filter_valid_rows,
    filter_rejected_rows,
)
from reelstats.sources.files import exists, join_path, move, published, resolve_path
from reelstats.sources.outputs import publish_tables
from reelstats.sources.scratch import materialize


def load_ratings(
    delivery: Delivery, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load all rating files into ``ratings``, one row per valid line, without deduplicating.

    Lines are parsed and written in a single pass. Invalid lines go to a separate partition, with
    the raw line stored in ``ts``, and only that partition is rewritten as the quarantine table.
    """
    delivery.refuse_to_replace(output_dir)
    spark = delivery.spark
    parsed = delivery.ratings(strict)
    schema = filter_valid_rows(parsed).schema
    is_invalid = col("bad_line").isNotNull()
    flagged = parsed.withColumns({"ts": coalesce("bad_line", "ts"), "bad": is_invalid})
    flagged = flagged.drop("bad_line")
    with published(spark, output_dir, overwrite=True) as staging_dir:
        partitioned_dir = join_path(staging_dir, "sorted")
        table_dir = join_path(staging_dir, "ratings")
        flagged.write.parquet(partitioned_dir, partitionBy="bad")
        invalid_rows = (
            spark.read.schema(flagged.schema).parquet(partitioned_dir).filter("bad")
        )
        quarantine = invalid_rows.select("file_name", col("ts").alias("line"))
        quarantine.write.parquet(join_path(staging_dir, "quarantine"))
        if exists(spark, valid_dir := join_path(partitioned_dir, "bad=false")):
            move(spark, valid_dir, table_dir)
        else:
            filter_valid_rows(parsed).limit(0).write.parquet(table_dir)
        fs, partitioned_path = resolve_path(spark, partitioned_dir)
        fs.delete(partitioned_path, True)
    return spark.read.schema(schema).parquet(join_path(output_dir, "ratings"))


def load_movies(
    delivery: Delivery, output_dir: str, min_fields: int = MIN_FIELDS
) -> DataFrame:
    """Load the movie file into ``movies``, deduplicated by id, with genres as an array."""
    delivery.refuse_to_replace(output_dir)
    movies = _dedupe_by_id(delivery.movies(min_fields), "movie_id", "title", "genres")
    movies = movies.withColumn("genres", genre_entries(col("genres")))
    return publish_tables(output_dir, movies=movies)["movies"]


def load_users(delivery: Delivery, output_dir: str, strict: bool = False) -> DataFrame:
    """Load the user file into ``users``, deduplicated by id, with age and age group."""
    delivery.refuse_to_replace(output_dir)
    parsed = delivery.users(strict)
    users = bucketize(
        _dedupe_by_id(filter_valid_rows(parsed), "user_id", "gender", "age"), "age"
    )
    users = users.select("user_id", "gender", "age", "age_group", "n_lines")
    return publish_tables(
        output_dir, users=users, quarantine=filter_rejected_rows(parsed)
    )["users"]


def load_quoted_movies(delivery: Delivery, output_dir: str) -> DataFrame:
    """Load the movie file into ``movies`` as quoted CSV, preserving commas in titles."""
    delivery.refuse_to_replace(output_dir)
    lines = delivery.records(MOVIE_FILE).select("file_name", "line")
    well_formed = is_quoted_record(col("line"), MIN_FIELDS)
    fields = [
        quoted_field(col("line"), index).alias(name)
        for name, index in MOVIE_FIELDS.items()
    ]
    movies = lines.filter(well_formed).select(*fields)
    return publish_tables(
        output_dir, movies=movies, quarantine=lines.filter(~well_formed)
    )["movies"]


def validate_input_files(delivery: Delivery, output_dir: str) -> DataFrame:
    """Write line counts per file and verdict to ``summary``, and non-``ok`` lines to ``findings``.

    Reports silently skip ``short`` lines, only the movie report uses ``title_only`` lines,
    and a ``bad_number`` line fails a strict run.
    """
    delivery.refuse_to_replace(output_dir)
    file_name = col("file_name")
    n_fields = size("fields")
    age = parse_integer(field_at(col("fields"), USER_FIELDS["age"]))
    rating = parse_decimal(field_at(col("fields"), RATING_FIELDS["rating"]))
    verdict = (
        when((n_fields == 2) & (file_name == MOVIE_FILE), "title_only")
        .when(n_fields < MIN_FIELDS, "short")
        .when((file_name == USER_FILE) & age.isNull(), "bad_number")
        .when(file_name.isin(*delivery.rating_files) & rating.isNull(), "bad_number")
        .otherwise("ok")
    )
    records = delivery.records(MOVIE_FILE, USER_FILE, *delivery.rating_files)
    classified = records.select("file_name", verdict.alias("verdict"), "line")
    # Build both outputs in one scan by giving each distinct invalid line its own group.
    # Also group by partition id so that duplicate lines stay distributed.
    invalid_line = when(col("verdict") != "ok", col("line"))
    groups = classified.groupBy(
        "file_name", "verdict", invalid_line.alias("line"), spark_partition_id()
    )
    groups = groups.agg(count("*").alias("n_lines"), F.min("line").alias("example"))
    groups = materialize(groups.select(*classified.columns, "n_lines", "example"))
    summary = groups.groupBy("file_name", "verdict").agg(
        F.sum("n_lines").alias("n_lines"), F.min("example").alias("example")
    )
    repeat_index = explode(sequence(lit(1), "n_lines"))
    findings = (
        groups.filter(col("verdict") != "ok")
        .select("*", repeat_index)
        .select(*classified.columns)
    )
    return publish_tables(output_dir, summary=summary, findings=findings)["summary"]


def _dedupe_by_id(df: DataFrame, key: str, *attributes: str) -> DataFrame:
    deduped = df.groupBy(key).agg(
        F.max(struct(*attributes)).alias("greatest"), count("*").alias("n_lines")
    )
    return deduped.select(key, "greatest.*", "n_lines")
