"""Jobs that build sorted text reports from a directory of text files.

Regardless of how many reports are requested, ratings are joined to users at most once and
aggregated once, into tallies per movie and segment. Reports and quarantined rows are derived from
those tallies. Sums are exact, so the output is byte-identical for any input order or partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reelstats.functions.exact import (
    sum_totals,
    to_exact_total,
    exact_mean,
    mean_in_cents,
)
from reelstats.operators.filters import filter_not_null
from reelstats.operators.sets import append_footer
from reelstats.operators.skew import Skew, join_dimension
from reelstats.plans import core, inputs, reports
from reelstats.session import run_concurrently
from reelstats.sources.delivery import Delivery, filter_valid_rows, filter_rejected_rows
from reelstats.sources.files import join_path, raise_if_exists
from reelstats.sources.outputs import publish_tables
from reelstats.sources.report_files import export_merged, write_report
from reelstats.sources.scratch import materialize, materialize_all

STAGED_FOLDER = "staged"


@dataclass(frozen=True)
class ReportSpec:
    """A report's render function over tallies and movies, and the user segment it requires."""

    render: Callable[[DataFrame, DataFrame], DataFrame]
    segment: str | None = None


def _render_movies(tallies: DataFrame, movies: DataFrame) -> DataFrame:
    totals = core.join_titles(_aggregate_totals(tallies, "movie_id"), movies)
    footer = reports.format_top_movie_report(
        core.select_top_movie(_with_mean(totals, exact_mean))
    )
    return append_footer(reports.format_movie_report(_with_mean(totals)), footer)


def _render_genres(tallies: DataFrame, movies: DataFrame) -> DataFrame:
    genres = inputs.get_movie_genre_entries(_filter_three_field_movies(movies))
    movie_genre_totals = _aggregate_totals(tallies, "movie_id").join(genres, "movie_id")
    return reports.format_genre_report(
        _with_mean(_aggregate_totals(movie_genre_totals, "genre"))
    )


def _render_genders(tallies: DataFrame, movies: DataFrame) -> DataFrame:
    means = _segment_means(tallies, "gender", core.GENDER_COLUMNS)
    return reports.format_gender_report(
        core.join_titles_with_fallback(means, _filter_three_field_movies(movies))
    )


def _render_ages(tallies: DataFrame, movies: DataFrame) -> DataFrame:
    means = _segment_means(tallies, "age_group", core.AGE_COLUMNS)
    return reports.age_report(
        core.join_titles_with_fallback(means, _filter_three_field_movies(movies))
    )


def _aggregate_totals(tallies: DataFrame, *keys: str) -> DataFrame:
    total = sum_totals(col("total")).alias("total")
    return tallies.groupBy(*keys).agg(total, F.sum("n_ratings").alias("n_ratings"))


def _with_mean(
    totals: DataFrame, mean_func: Callable[[Column, Column], Column] = mean_in_cents
) -> DataFrame:
    return totals.withColumn(
        "avg_rating", mean_func(col("total"), col("n_ratings"))
    ).drop("total")


def _segment_means(
    tallies: DataFrame, segment: str, columns: Mapping[str, str]
) -> DataFrame:
    # Each movie has only a few rows here, so both aggregations can share one shuffle on movie_id.
    filtered_df = tallies.filter(col(segment).isin(*columns)).repartition("movie_id")
    means_df = _with_mean(_aggregate_totals(filtered_df, "movie_id", segment))
    pivot_exprs = (
        F.max(when(col(segment) == value, col("avg_rating"))).alias(name)
        for value, name in columns.items()
    )
    return means_df.groupBy("movie_id").agg(*pivot_exprs)


def _filter_three_field_movies(movies: DataFrame) -> DataFrame:
    """Drop movies without a genres field, which only the movie report accepts."""
    return filter_not_null(movies, "genres")


REPORTS = {
    "movie": ReportSpec(_render_movies),
    "genre": ReportSpec(_render_genres),
    "gender": ReportSpec(_render_genders, "gender"),
    "age": ReportSpec(_render_ages, "age_group"),
}


def run_report(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    strict: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Publish one report to ``output_dir`` and return its rows.

    In strict mode, a malformed number in a field the report depends on fails the run. Otherwise,
    such lines are written to ``output_dir/_quarantine`` with their occurrence counts. A failed run
    publishes nothing.
    """
    spec = _get_report_spec(name)
    delivery = Delivery(spark, input_dir)
    delivery.refuse_to_replace(output_dir)
    if not overwrite:
        raise_if_exists(spark, output_dir)
    segments = _required_segments([spec])
    tables = _parse_inputs(delivery, segments, strict)
    if segments:
        tables["users"] = materialize(tables["users"])
    tallies = _aggregate_ratings(tables, segments, delivery.rater_skew())
    tallies, tables["movies"] = materialize_all(tallies, tables["movies"])
    return _publish_report(spec, tallies, tables, output_dir, overwrite)


def run_reports(
    spark: SparkSession,
    names: Sequence[str],
    input_dir: str,
    output_dir: str,
    strict: bool = False,
) -> dict[str, str]:
    """Publish the named reports, overwriting earlier output, and return their file paths by name.

    The input files are staged as typed tables in ``output_dir/staged``. Each report is published
    as the directory ``output_dir/<name>`` and as the single file ``output_dir/<name>.txt``. Each
    output is published atomically, so an interrupted run can be completed by rerunning it.
    """
    specs = {name: _get_report_spec(name) for name in names}
    delivery = Delivery(spark, input_dir)
    staged_dir = join_path(output_dir, STAGED_FOLDER)
    delivery.refuse_to_replace(
        staged_dir, *(join_path(output_dir, name) for name in specs)
    )
    segments = _required_segments(list(specs.values()))
    staged_tables = publish_tables(
        staged_dir, **_parse_inputs(delivery, segments, strict)
    )
    tallies = materialize(_aggregate_ratings(staged_tables, segments))

    def publish_and_export(name: str) -> str:
        parts_dir = join_path(output_dir, name)
        merged_path = join_path(output_dir, f"{name}.txt")
        report_df = _publish_report(
            specs[name], tallies, staged_tables, parts_dir, overwrite=True
        )
        export_merged(report_df, merged_path, overwrite=True, parts=parts_dir)
        return merged_path

    return dict(
        zip(
            specs,
            run_concurrently(
                spark, *(partial(publish_and_export, name) for name in specs)
            ),
        )
    )


def _get_report_spec(name: str) -> ReportSpec:
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return REPORTS[name]


def _required_segments(specs: Sequence[ReportSpec]) -> list[str]:
    return [spec.segment for spec in specs if spec.segment]


def _parse_inputs(
    delivery: Delivery, segments: Sequence[str], strict: bool
) -> dict[str, DataFrame]:
    """Parse the input tables, reading users only if a segment is required.

    A malformed age fails a strict run only if ``age_group`` is one of the segments.
    """
    tables = {
        "ratings": delivery.ratings(strict, spelled=True).drop("ts"),
        "movies": delivery.movies(min_fields=2),
    }
    if segments:
        tables["users"] = delivery.users(strict and "age_group" in segments)
    return tables


def _aggregate_ratings(
    tables: Mapping[str, DataFrame], segments: Sequence[str], skew: Skew | None = None
) -> DataFrame:
    """Sum ratings per movie and segment. Each distinct malformed line forms its own group."""
    ratings = tables["ratings"]
    if segments:
        user_segments = inputs.get_user_attributes(tables["users"]).select(
            "user_id", *segments
        )
        ratings = join_dimension(ratings, user_segments, "user_id", "left", skew)
    bad_line_file = when(col("bad_line").isNotNull(), col("file_name")).alias(
        "file_name"
    )
    ratings = ratings.withColumn(
        "total", to_exact_total(col("rating"), col("rating_text"))
    )
    return ratings.groupBy("movie_id", *segments, bad_line_file, "bad_line").agg(
        sum_totals(col("total")).alias("total"), count("*").alias("n_ratings")
    )


def _publish_report(
    spec: ReportSpec,
    tallies: DataFrame,
    tables: Mapping[str, DataFrame],
    path: str,
    overwrite: bool,
) -> DataFrame:
    report_df = materialize(spec.render(filter_valid_rows(tallies), tables["movies"]))
    rejected_df = filter_rejected_rows(tallies, "n_ratings")
    if spec.segment == "age_group":
        rejected_df = rejected_df.union(
            filter_rejected_rows(tables["users"]).groupBy("file_name", "line").count()
        )
    write_report(
        report_df,
        path,
        overwrite,
        quarantine=rejected_df.toDF("file_name", "line", "n_lines"),
    )
    return report_df
