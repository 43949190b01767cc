"""Small synthetic test tables with edge-case rows, ties and hot keys."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelstats.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_START = datetime(2023, 8, 20, tzinfo=timezone.utc)

_EDGE_CASE_IDS = ["", " 1", "01", "L7", "é", "\uff5e", "\U0001f3ac", "900000000007"]
_TITLES = [
    *(
        None,
        "",
        " ",
        "Twin (2004)",
        "Twin (2004)",
        "twin (2004)",
        "Tab\there (1999)",
        "RESULT",
    ),
    *(
        "Padded (1987) \t",
        "No year",
        "(20x4)",
        "\uff5e (2001)",
        "\U0001f3ac (2001)",
        "100% (0007)",
    ),
]
_GENRES = [
    *(
        None,
        "",
        "|",
        "||",
        " ",
        "|Noir",
        "Noir|",
        "Noir||Saga",
        "Noir|Noir",
        " Noir |\tSaga",
    ),
    *("noir", "Saga| ", "Farce|Saga|Noir", "Farce", "\u00a0Farce", "A.B|`x`"),
]
_GENDERS = ["M", "F"] * 6 + [None, "", "m", "X", "Female"]
_AGES = [None, -1, 0, 18, 19, 25, 25, 35, 36, 50, 51, 999]
_RATINGS = (
    [half_stars / 2 for half_stars in range(1, 11)] * 6
    + [4.0, 5.0] * 15
    + [None, -1.0, 0.0, 3.75]
)
_RATING_TEXTS = [
    *(["4", "3.5", "5.0", "0.5", "2"] * 8),
    *(
        "+4.5",
        "3.5e+00",
        ".25",
        "4.",
        "04.0",
        " 3\t",
        "\x013",
        "",
        "n/a",
        "4 stars",
        "NaN",
        "inf",
    ),
    *(
        "Infinity",
        "1e999",
        "4d",
        "4f",
        "0x1p2",
        "\uff14",
        "\u00a04",
        '"4"',
        "-",
        ".",
        "1_0",
        "1e",
    ),
]
_AGE_TEXTS = [
    *(["18", "19", "35", "36", "50", "51"] * 3),
    *("+025", "-3", " 7 ", "25.0", "", "unknown", "2147483647", "2147483648", "\uff12"),
]
_TITLE_TEXTS = [
    *(title for title in _TITLES if title is not None),
    *(
        '"Comma, The (2005)"',
        ' " Spaced " ',
        '"""Quoted"" Again"',
        '"Open',
        '"Shut" late',
        'a"b',
    ),
]
_MALFORMED_LINES = [
    "",
    " ",
    ",",
    ",,,",
    "1",
    "1,2",
    "1,2,,",
    ",,3",
    "1;2;3",
    "id,id,rating",
    ", , ",
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> Path:
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return data_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table. One user and one movie each have a third of the ratings."""
    rng = random.Random(seed)
    movie_ids = [str(n) for n in range(2, 50)] + _EDGE_CASE_IDS
    user_ids = [str(n) for n in range(2, 300)] + _EDGE_CASE_IDS

    def skewed_id(ids: list) -> str | None:
        return "1" if rng.random() < 1 / 3 else rng.choice(ids)

    def random_timestamp() -> datetime:
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        if rng.random() < 0.01:
            return datetime(1970, 1, 1, tzinfo=timezone.utc) + jitter
        return _START + timedelta(minutes=30 * rng.randrange(3000)) + jitter

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def sample_ids(ids: list[str]) -> list:
        return [
            "1",
            *rng.sample(ids, len(ids) * 9 // 10),
            *rng.sample(ids, len(ids) // 5),
        ]

    def generate_changes(
        ids: list[str], count: int, *column_choices: list
    ) -> list[tuple]:
        rows = []
        for change_id in rng.sample(range(10 * count), count):
            op = rng.choice(["upsert", "upsert", "delete"])
            values = [
                rng.choice(options) if op == "upsert" else None
                for options in column_choices
            ]
            rows.append(
                (
                    change_id,
                    skewed_id(ids[::2] + ["new"]),
                    op,
                    *values,
                    random_timestamp(),
                )
            )
        return add_duplicates(rows)

    def generate_lines(file_names: list[str], records: list[tuple]) -> list[tuple]:
        suffixes = ["", "", "", ",", ",,", ",1700000000", ", 17 ,tv", ",,x", ',"x']
        lines = [
            rng.choice([",", ",", " ,\t"]).join(r) + rng.choice(suffixes)
            for r in records
        ]
        return add_duplicates(
            [(line, rng.choice(file_names)) for line in lines + _MALFORMED_LINES]
        )

    ratings = [
        (
            skewed_id([*user_ids, None]),
            skewed_id([*movie_ids, None]),
            rng.choice(_RATINGS),
            random_timestamp(),
        )
        for _ in range(9000)
    ]
    ratings += [
        (skewed_id(user_ids), skewed_id(movie_ids), rng.choice(_RATINGS), None)
        for _ in range(100)
    ]
    ratings += [("2", "2", math.nan, _START)] * 2 + [("3", "3", -math.inf, _START)]
    ratings += [("4", "4", 0.0, _START), ("4", "4", -0.0, _START)] + [
        (None, None, None, None)
    ] * 2
    ratings += [(user, "5", 0.5, _START + timedelta(days=70)) for user in user_ids[:30]]
    ratings += [
        (user, movie, 4.5, _START) for user in user_ids[:60] for movie in ("60", "100")
    ]
    ratings += [("loner", "alone", 3.0, _START)]
    titles = [*_TITLES, *(f"Film {n} ({1960 + 3 * n})" for n in range(20))]
    return {
        "ratings": [(*row, rng.choice([1, 2])) for row in add_duplicates(ratings)],
        "movies": add_duplicates(
            [
                (m, rng.choice(titles), rng.choice(_GENRES))
                for m in [None, *sample_ids(movie_ids)]
            ]
            + [
                ("60", "Tie A", "Saga"),
                ("100", "Tie B", "Saga"),
                ("idle", "Unrated", "X|Y"),
            ]
        ),
        "users": add_duplicates(
            [
                (u, rng.choice(_GENDERS), rng.choice(_AGES))
                for u in [None, *sample_ids(user_ids)]
            ]
            + [("idle", "F", 30)]
        ),
        "movie_changes": generate_changes(movie_ids, 100, titles, _GENRES),
        "user_changes": generate_changes(
            user_ids, 9000, ["M", "M", None], [None, 18, 19, 20]
        ),
        "rating_lines": generate_lines(
            ["ratings_1.txt", "ratings_2.txt"],
            [
                (skewed_id(user_ids), skewed_id(movie_ids), rng.choice(_RATING_TEXTS))
                for _ in range(2000)
            ],
        ),
        "movie_lines": generate_lines(
            ["movies.txt"],
            [
                (m, rng.choice(_TITLE_TEXTS), rng.choice(_GENRES[1:]))
                for m in sample_ids(movie_ids)
            ],
        ),
        "user_lines": generate_lines(
            ["users.txt"],
            [
                (u, rng.choice(_GENDERS) or "", rng.choice(_AGE_TEXTS))
                for u in sample_ids(user_ids)
            ],
        ),
    }
