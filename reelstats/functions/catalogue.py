"""Column expressions for parsing movie titles and genre lists."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    transform,
    translate,
    trim,
)

from reelstats.functions.text import split_fields, trim_blanks

_YEAR_SUFFIX = r"\(([0-9]{4})\)\z"
_EDITION_SUFFIX = (
    r"\s\(?(?:recut|remastered|extended (?:cut|edition)|director'?s cut)\)?\s*\z"
)
_COMBINING_ACCENT = r"[\u0300-\u036f]"
_ARTICLE = r"^(?:the|an?)\s|,\s*(?:the|an?)\s*\z"

# Map accented Latin letters to ASCII. Stroked letters have no NFD decomposition, so list them here.
_ACCENT_FOLDING_MAP = {"ø": "o", "đ": "d", "ł": "l"} | {
    letter: base
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def genre_entries(genres: Column) -> Column:
    """Split and trim a pipe-separated list, keeping duplicates and non-trailing empty entries."""
    return transform(split_fields(genres, "|"), trim_blanks)


def genre_set(genres: Column) -> Column:
    """Return the sorted, distinct, non-empty entries of a pipe-separated list."""
    return sort_array(array_distinct(array_remove(genre_entries(genres), "")))


def release_year(title: Column) -> Column:
    """Extract the parenthesized year from the end of a title, or null if there is none."""
    return regexp_extract(trim_blanks(title), _YEAR_SUFFIX, 1).try_cast("int")


def normalize_title(title: Column) -> Column:
    """Lowercase a title and strip its year, edition, article, accents and punctuation."""
    name = lower(regexp_replace(trim_blanks(title), _YEAR_SUFFIX, ""))
    name = translate(
        name, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    name = regexp_replace(name, _COMBINING_ACCENT, "")
    name = regexp_replace(regexp_replace(name, _EDITION_SUFFIX, ""), _ARTICLE, "")
    name = replace(name, lit("&"), lit(" and "))
    return trim(regexp_replace(name, r"[\p{P}\p{Z}\p{Cc}]+", " "))
