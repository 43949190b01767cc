"""The command line: ``python -m reelstats --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from reelstats.catalog import MODELS, QUERIES, STREAMS
from reelstats.jobs import ingest
from reelstats.jobs.reports import REPORTS, run_report, run_reports
from reelstats.session import build_session
from reelstats.sources.delivery import MIN_FIELDS, Delivery
from reelstats.sources.files import published, refuse_to_replace
from reelstats.sources.tables import SCHEMAS, Tables
from reelstats.streaming.sources import read_parquet_stream, read_text_stream

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 for success, 1 for a failed job."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("reelstats").setLevel(logging.INFO)
    try:
        args.run(build_session(f"reelstats {args.command}"), args)
    except (
        OSError,
        ValueError,
        RuntimeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        print(f"reelstats: {error}", file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    run_report(
        spark, args.name, args.input, args.output, not args.lenient, args.overwrite
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    files = run_reports(
        spark, args.only or list(REPORTS), args.input, args.output, args.strict
    )
    print(*files.values(), sep="\n")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    delivery = Delivery(spark, args.input)
    if args.name == "ratings":
        ingest.load_ratings(delivery, args.output, args.strict)
    elif args.name == "users":
        ingest.load_users(delivery, args.output, args.strict)
    elif args.name == "movies":
        ingest.load_movies(delivery, args.output, args.min_fields)
    else:
        ingest.load_quoted_movies(delivery, args.output)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    summary = ingest.validate_input_files(Delivery(spark, args.input), args.output)
    summary.orderBy("file_name", "verdict").show(truncate=60)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    refuse_to_replace(spark, args.input, args.output)
    with published(spark, args.output, args.overwrite) as pending:
        QUERIES[args.name](spark, args.input).write.parquet(pending)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    refuse_to_replace(spark, args.input, args.output)
    train, tables = MODELS[args.name]
    train(*map(Tables(spark, args.input).read, tables), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_type, arriving, static = STREAMS[args.name]
    if static and not args.tables:
        raise ValueError(
            f"{args.name} needs --tables, a folder with {static[0]}.parquet"
        )
    job = job_type(spark, args.output, *map(Tables(spark, args.tables).read, static))
    if arriving == "rating_lines":
        stream = read_text_stream(spark, args.input, args.files_per_batch)
    else:
        stream = read_parquet_stream(
            spark, args.input, SCHEMAS[arriving], args.files_per_batch
        )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(stream, **trigger).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelstats", description="Movie rating analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Command, purpose: str, source: str, names=None
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=purpose, description=purpose
        )
        if names:
            command.add_argument(
                "name", choices=names, metavar="name", help="one of %(choices)s"
            )
        command.add_argument("input", help=f"the folder of {source}")
        command.add_argument("output", help="the folder to write")
        command.set_defaults(run=run)
        return command

    report = add(
        _report, "write one report as sorted part files", "text files", REPORTS
    )
    report.add_argument(
        "--lenient", action="store_true", help="quarantine lines with bad numbers"
    )
    report.add_argument(
        "--overwrite", action="store_true", help="replace earlier output"
    )

    reports = add(_reports, "deliver the reports as one file each", "text files")
    reports.add_argument(
        "--only", action="append", choices=REPORTS, help="may be repeated"
    )
    reports.add_argument("--strict", action="store_true", help="fail on a bad number")

    loads = ["ratings", "movies", "quoted-movies", "users"]
    load = add(_load, "load text files into a typed Parquet table", "text files", loads)
    load.add_argument("--strict", action="store_true", help="fail on a bad number")
    load.add_argument(
        "--min-fields", type=int, default=MIN_FIELDS, help="for movie lines"
    )

    add(_validate, "count usable, skipped and fatal lines", "text files")

    commands.add_parser("queries", help="list the named queries")
    query = add(
        _query,
        "write the result of a named query as Parquet",
        "Parquet tables",
        QUERIES,
    )
    query.add_argument(
        "--overwrite", action="store_true", help="replace earlier output"
    )

    add(
        _train,
        "train a model and write its results and evaluation",
        "Parquet tables",
        MODELS,
    )

    stream = add(_stream, "start or resume a streaming job", "arriving files", STREAMS)
    stream.add_argument("--tables", help="the folder of the static movie or user table")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    return parser
