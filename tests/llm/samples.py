"""Synthetic texts and small tables for the tests."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row range run place head content kept score merit label fingerprint bucket".split()
)
COLLIDING_DOCS_SCHEMA = ", ".join(
    [DOCS_SCHEMA, *(f"{name} string" for name in COLLIDING_COLUMNS), "`a.b` string"]
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "one",
        "One  TWO\tthree",
        "\x00",
        "it's I'LL 12345 ?!",
    ),
    *(
        "İstanbul ΟΔΟΣ Éa",
        "e\u0301 \u0301x",
        "no\u00a0break\u2003here\x85\x1f",
        "日本語の文 🙂🙂 𝒳",
    ),
    *("a <|endoftext|> b", "ends with spaces   ", "x" * 5000),
]
INSULTS = ["nitwit", "dolt", "buffoon", "wretch"]

_SYLLABLES = "ka lo mi ren tu sha vel or in ep".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudo-words; different seeds share no long n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(seed).split()
    with_symbols = [f"{word}$$$" for word in words]
    corrupted_variants = [
        with_symbols,
        map(str.upper, words[:8] * 15),
        sorted(words[:4] * 30),
    ]
    return " ".join(corrupted_variants[seed % 3])


def abusive(seed: int, n_words: int = 120) -> str:
    """Generate prose with four insults inserted at random positions."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for insult in rng.choices(INSULTS, k=4):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def with_colliding_columns(rows: list[tuple]) -> list[tuple]:
    """Extend ``DOCS_SCHEMA`` rows to match ``COLLIDING_DOCS_SCHEMA``."""
    return [(*row, *COLLIDING_COLUMNS, None) for row in rows]
