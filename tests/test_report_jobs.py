"""End-to-end tests for the report and load jobs, from text input to published output."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from reelstats import cli
from reelstats.jobs import ingest, reports
from reelstats.jobs.reports import REPORTS, run_report, run_reports
from reelstats.sources import report_files
from reelstats.sources.delivery import Delivery
from reelstats.sources.files import supports_native_concat
from tests.comparing import assert_rows_equal, to_rows
from tests.conftest import settings

# Synthetic input files with deliberately malformed lines.
INPUT_FILES = {
    "movies.txt": [
        *(
            "1, Alpha (2001), Action|Drama",
            "2,Beta (2002),Drama",
            "10,Gamma (2003),Comedy| Drama",
        ),
        *(
            "3,Twin (2004),Action|Action",
            "20,Twin (2004),Comedy|",
            '4,"Comma, The (2005)",Drama',
        ),
        *(
            "5,Two Fields (2006)",
            "6,,Horror",
            "7,Unrated (2007),War",
            "8,Other Only (2008),Drama",
        ),
        *("F,Id Clash (2009),Western", "junk"),
    ],
    "users.txt": [
        "1,M,18,4,1",
        "2,F,19",
        "3,M,35",
        "4,F,36",
        "5,M,50",
        "6,F,51",
        "7,m,-1",
        "8,F",
    ],
    "ratings_1.txt": [
        *(
            "1,2,4.0,1000",
            "2,2,5.0,1001",
            "3,2,4.0,1002",
            "4,2,4.5,1003",
            "5,2,3.5,1004",
        ),
        *(
            "1,1,4.0,1005",
            "2,1,4.0,1006",
            "3,1,4.5,1007",
            "3,3,2.0,1008",
            "1,4,3.0,1009",
        ),
        *("2,5,2.5", "1,1,,"),
    ],
    "ratings_2.txt": [
        *(
            "2,10,4.0,2000",
            "3,10,4.0,2001",
            "4,10,4.0,2002",
            "5,10,4.5,2003",
            "6,10,4.5,2004",
        ),
        *(
            "1,1,4.0,1005",
            "4,20,5.0,2005",
            "5,6,1.0,2006",
            "7,8,3.5,2007",
            "6,99,1.5,2008",
        ),
        "8,4,5.0,2009",
    ],
}

EXPECTED_REPORTS = {
    "movie": [
        '"Comma\tAverage rating: 4.00 (Total ratings: 2)',
        "Alpha (2001)\tAverage rating: 4.13 (Total ratings: 4)",
        "Beta (2002)\tAverage rating: 4.20 (Total ratings: 5)",
        "Gamma (2003)\tAverage rating: 4.20 (Total ratings: 5)",
        "Other Only (2008)\tAverage rating: 3.50 (Total ratings: 1)",
        "Twin (2004)\tAverage rating: 2.00 (Total ratings: 1)",
        "Two Fields (2006)\tAverage rating: 2.50 (Total ratings: 1)",
        "RESULT\tGamma (2003) is the highest rated movie with an average rating of 4.2 "
        "among movies with at least 5 ratings.",
    ],
    "genre": [
        "Action\tAvg: 3.42, Count: 6",
        "Comedy\tAvg: 4.33, Count: 6",
        "Drama\tAvg: 4.13, Count: 15",
        "Horror\tAvg: 1.00, Count: 1",
        'The (2005)"\tAvg: 4.00, Count: 2',
    ],
    "gender": [
        "\tMale: 1.00, Female: 0.00",
        '"Comma\tMale: 3.00, Female: 0.00',
        "5\tMale: 0.00, Female: 2.50",
        "99\tMale: 0.00, Female: 1.50",
        "Alpha (2001)\tMale: 4.17, Female: 4.00",
        "Beta (2002)\tMale: 3.83, Female: 4.75",
        "Gamma (2003)\tMale: 4.25, Female: 4.17",
        "Twin (2004)\tMale: 2.00, Female: 0.00",
    ],
    "age": [
        "\t0-18: NA, 18-35: NA, 35-50: 1.00, 50+: NA, ",
        '"Comma\t0-18: 3.00, 18-35: NA, 35-50: NA, 50+: NA, ',
        "5\t0-18: NA, 18-35: 2.50, 35-50: NA, 50+: NA, ",
        "99\t0-18: NA, 18-35: NA, 35-50: NA, 50+: 1.50, ",
        "Alpha (2001)\t0-18: 4.00, 18-35: 4.25, 35-50: NA, 50+: NA, ",
        "Beta (2002)\t0-18: 4.00, 18-35: 4.50, 35-50: 4.00, 50+: NA, ",
        "Gamma (2003)\t0-18: NA, 18-35: 4.00, 35-50: 4.25, 50+: 4.50, ",
        "Other Only (2008)\t0-18: 3.50, 18-35: NA, 35-50: NA, 50+: NA, ",
        "Twin (2004)\t0-18: NA, 18-35: 2.00, 35-50: NA, 50+: NA, ",
    ],
}


def encode_lines(lines: list[str], line_ending: str = "\n") -> bytes:
    return "".join(line + line_ending for line in lines).encode()


def read_part_files(directory: Path) -> bytes:
    return b"".join(part.read_bytes() for part in sorted(directory.glob("part-*")))


def append_line(file: Path, line: str) -> None:
    file.write_bytes(file.read_bytes() + encode_lines([line]))


@pytest.fixture
def source(tmp_path) -> Path:
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, lines in INPUT_FILES.items():
        (input_dir / name).write_bytes(encode_lines(lines))
    return input_dir


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_expected_bytes(spark, source, out, name):
    run_report(spark, name, str(source), str(out))
    assert read_part_files(out) == encode_lines(EXPECTED_REPORTS[name])


def test_output_is_independent_of_line_order_and_line_endings(spark, source, out):
    for name, lines in INPUT_FILES.items():
        (source / name).write_bytes(encode_lines(lines[::-1], "\r\n"))
    files = run_reports(spark, list(REPORTS), str(source), str(out))
    for name, path in files.items():
        assert (
            Path(path).read_bytes()
            == read_part_files(out / name)
            == encode_lines(EXPECTED_REPORTS[name])
        )


def test_strict_run_fails_on_invalid_rating_even_from_unknown_user(spark, source, out):
    append_line(source / "ratings_2.txt", "404,2,abc,0")
    with pytest.raises(Exception, match="bad rating: 'abc'"):
        run_report(spark, "gender", str(source), str(out))
    assert os.listdir(out.parent) == ["in"]


def test_invalid_age_fails_only_age_report(spark, source, out):
    append_line(source / "users.txt", "9,M,25.0")
    with pytest.raises(Exception, match="bad age: '25.0'"):
        run_report(spark, "age", str(source), str(out))
    run_report(spark, "gender", str(source), str(out))
    assert read_part_files(out) == encode_lines(EXPECTED_REPORTS["gender"])


def test_lenient_run_quarantines_invalid_lines(spark, source, out):
    append_line(source / "ratings_1.txt", "1,2,,0")
    append_line(source / "ratings_1.txt", "1,2,,0")
    append_line(source / "users.txt", "1,M,old")
    run_report(spark, "age", str(source), str(out), strict=False)
    assert read_part_files(out) == encode_lines(EXPECTED_REPORTS["age"])
    quarantine_df = spark.read.parquet(str(out / "_quarantine"))
    assert_rows_equal(
        quarantine_df, [("ratings_1.txt", "1,2,,0", 2), ("users.txt", "1,M,old", 1)]
    )
    assert report_files.read_report(spark, str(out)).count() == len(
        EXPECTED_REPORTS["age"]
    )


def test_missing_input_file_fails_only_dependent_reports(spark, source, out):
    (source / "users.txt").unlink()
    with pytest.raises(FileNotFoundError, match="users.txt"):
        run_reports(spark, ["genre", "age"], str(source), str(out))
    assert not out.exists()
    run_report(spark, "genre", str(source), str(out))


def test_existing_output_requires_overwrite_and_is_backed_up(spark, source, out):
    out.mkdir()
    (out / "part-old").write_text("earlier\n")
    with pytest.raises(FileExistsError):
        run_report(spark, "genre", str(source), str(out))
    run_report(spark, "genre", str(source), str(out), overwrite=True)
    assert read_part_files(out) == encode_lines(EXPECTED_REPORTS["genre"])
    assert [
        read_part_files(backup) for backup in (out.parent / "_replaced").iterdir()
    ] == [b"earlier\n"]


def test_failed_write_preserves_existing_report(frame, out):
    report = frame("key string, value string", [("a", "1")])
    report_files.write_report(report, str(out))
    failing_df = report.repartition(2).selectExpr(
        "key", "string(raise_error('disk')) AS value"
    )
    with pytest.raises(Exception, match="disk"):
        report_files.write_report(failing_df, str(out), overwrite=True)
    assert read_part_files(out) == b"a\t1\n" and os.listdir(out.parent) == ["out"]


def test_output_can_be_nested_in_input_but_cannot_overwrite_it(spark, source):
    with pytest.raises(ValueError, match="would replace the input"):
        run_report(spark, "genre", str(source), str(source.parent), overwrite=True)
    run_report(spark, "genre", str(source), str(source / "output"))


def test_rerun_completes_interrupted_run(spark, source, out, monkeypatch):
    def fail_export(*args, **kwargs):
        raise OSError("stopped")

    run_reports(spark, ["movie"], str(source), str(out))
    for name in ("ratings_1.txt", "ratings_2.txt"):
        (source / name).write_bytes(b"")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(reports, "export_merged", fail_export)
        run_reports(spark, ["movie"], str(source), str(out))
    assert (out / "movie.txt").read_bytes() == encode_lines(EXPECTED_REPORTS["movie"])
    run_reports(spark, ["movie"], str(source), str(out))
    assert (out / "movie.txt").read_bytes() == read_part_files(out / "movie") == b""


def test_footer_is_omitted_when_top_mean_is_zero(spark, source, out):
    (source / "ratings_1.txt").write_bytes(encode_lines(["1,2,0"] * 5))
    (source / "ratings_2.txt").write_bytes(b"")
    run_report(spark, "movie", str(source), str(out))
    assert (
        read_part_files(out)
        == b"Beta (2002)\tAverage rating: 0.00 (Total ratings: 5)\n"
    )


@pytest.fixture(params=["LocalFileSystem", "RawLocalFileSystem"])
def either_store(request, spark, out):
    """Run the test on local Hadoop filesystems with and without native concat support."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.file.impl", f"org.apache.hadoop.fs.{request.param}")
    hadoop_conf.set("fs.file.impl.disable.cache", "true")
    assert supports_native_concat(spark, str(out)) == request.param.startswith("Raw")
    yield
    hadoop_conf.unset("fs.file.impl")
    hadoop_conf.unset("fs.file.impl.disable.cache")


def test_empty_report_exports_empty_file(frame, out, either_store):
    report_files.export_merged(frame("key string, value string", []), str(out))
    assert out.read_bytes() == b"" and list(out.parent.glob("[!.]*")) == [out]


def test_part_files_merge_in_utf16_order_and_read_with_line_numbers(
    spark, frame, out, either_store
):
    keys = [
        f"{prefix}{n}"
        for prefix in ("", "Z", "a", "\uff5e", "\U0001f3ac")
        for n in range(300)
    ]
    lines = [
        f"{key}\tv" for key in sorted(keys, key=lambda key: key.encode("utf-16-be"))
    ]
    merged_path = f"{out}.txt"
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    with settings(spark, small_partitions_conf):
        report = frame("key string, value string", [(key, "v") for key in keys])
        report_files.write_report(report, str(out))
        report_files.export_merged(report, merged_path)
        numbered_df = report_files.read_numbered_lines(spark, [merged_path]).drop(
            "file_name"
        )
        assert_rows_equal(numbered_df, enumerate(lines, 1))
    assert len(list(out.glob("part-*"))) > 4 and Path(
        merged_path
    ).read_bytes() == encode_lines(lines)


def test_read_movie_report_parses_types_and_skips_footer(spark, tmp_path):
    file = tmp_path / "report.txt"
    file.write_bytes(
        encode_lines(
            [*EXPECTED_REPORTS["movie"][-2:], "a\t" + EXPECTED_REPORTS["movie"][0], ""]
        )
    )
    assert_rows_equal(
        report_files.read_movie_report(spark, str(file)),
        [("Two Fields (2006)", 2.5, 1)],
    )


def test_load_overwrites_previous_output_and_quarantines_invalid_lines(
    spark, source, out
):
    delivery = Delivery(spark, str(source))
    ingest.load_ratings(delivery, str(out), strict=True)
    append_line(source / "ratings_2.txt", "7,9,,5")
    with pytest.raises(Exception, match="bad rating"):
        ingest.load_ratings(delivery, str(out), strict=True)
    assert ingest.load_ratings(delivery, str(out)).count() == 22
    assert_rows_equal(
        spark.read.parquet(str(out / "quarantine")), [("ratings_2.txt", "7,9,,5")]
    )


def test_invalid_age_fails_strict_load_and_is_otherwise_quarantined(spark, source, out):
    append_line(source / "users.txt", "9,M,25.0")
    with pytest.raises(Exception, match="bad age"):
        ingest.load_users(Delivery(spark, str(source)), str(out), strict=True)
    assert ingest.load_users(Delivery(spark, str(source)), str(out)).count() == 7
    assert_rows_equal(
        spark.read.parquet(str(out / "quarantine")), [("users.txt", "9,M,25.0")]
    )


def test_movie_loaders_differ_on_quoted_and_missing_fields(spark, source, out):
    delivery = Delivery(spark, str(source))
    plain_rows = to_rows(ingest.load_movies(delivery, str(out), min_fields=2))
    assert ("4", '"Comma', ['The (2005)"'], 1) in plain_rows
    assert ("5", "Two Fields (2006)", None, 1) in plain_rows
    quoted_rows = to_rows(ingest.load_quoted_movies(delivery, str(out)))
    assert ("4", "Comma, The (2005)", "Drama") in quoted_rows
    malformed_df = spark.read.parquet(str(out / "quarantine")).select("line")
    assert_rows_equal(malformed_df, [("5,Two Fields (2006)",), ("junk",)])


def test_validation_reports_all_malformed_lines(spark, source, out):
    ingest.validate_input_files(Delivery(spark, str(source)), str(out))
    expected = [
        ("movies.txt", "title_only", "5,Two Fields (2006)"),
        ("movies.txt", "short", "junk"),
        ("users.txt", "short", "8,F"),
        ("ratings_1.txt", "short", "1,1,,"),
    ]
    assert_rows_equal(spark.read.parquet(str(out / "findings")), expected)


@pytest.mark.parametrize(
    "command, product",
    [
        (["report", "genre"], "part-*"),
        (["reports", "--only", "genre"], "genre.txt"),
        (["load", "ratings"], "ratings/part-*"),
        (["load", "users"], "users/part-*"),
        (["load", "movies"], "movies/part-*"),
        (["load", "quoted-movies"], "quarantine/part-*"),
        (["validate"], "summary/part-*"),
    ],
)
def test_cli_commands_write_output(spark, source, out, command, product):
    assert cli.main([*command, str(source), str(out)]) == 0
    assert list(out.glob(product))


def test_cli_lists_and_writes_named_query_without_overwriting(
    spark, awkward, out, capsys
):
    assert cli.main(["queries"]) == 0 and "top_rated_movie" in capsys.readouterr().out
    command = ["query", "top_rated_movie", awkward.folder, str(out)]
    assert [cli.main(command), cli.main(command)] == [0, 1]
    assert spark.read.parquet(str(out)).first().movie_id == "100"


def test_failed_run_exits_non_zero(source, out):
    append_line(source / "ratings_1.txt", "user,movie,rating")
    command = [
        sys.executable,
        "-m",
        "reelstats",
        "report",
        "movie",
        str(source),
        str(out),
    ]
    root = Path(cli.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=300
    )
    assert (
        result.returncode == 1
        and "bad rating: 'rating'" in result.stderr
        and not out.exists()
    )
