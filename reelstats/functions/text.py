"""Column expressions for splitting, trimming and sorting text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    encode,
    get,
    length,
    lit,
    regexp_extract,
    replace,
    rtrim,
    split,
    substring,
    when,
)

# Space and all control characters below it (U+0000 to U+0020). No-break spaces are not trimmed.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# One CSV field, quoted or unquoted. Possessive quantifiers keep matching linear on long lines.
_CSV_FIELD_PATTERN = r'[\x00-\x20]*+(?:"[^"]*+(?:""[^"]*+)*+"[\x00-\x20]*+|(?!")[^,]*+)'


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing ``TRIM_CHARS``."""
    return btrim(text, lit(TRIM_CHARS))


def split_fields(text: Column, sep: str) -> Column:
    """Split on every ``sep`` character and drop trailing empty fields.

    An empty string yields one empty field; a string of only separators yields an empty array.
    """
    if len(sep) != 1:
        raise ValueError(f"the separator must be one character, not {sep!r}")
    stripped = when(text.endswith(sep), rtrim(text, lit(sep))).otherwise(text)
    only_separators = text.startswith(sep) & (stripped == "")
    return when(only_separators, array()).otherwise(split(stripped, re.escape(sep)))


def field_at(fields: Column, index: int) -> Column:
    """Return the trimmed field at ``index``, or null if the index is out of bounds."""
    field = get(fields, index)
    # Checking the first and last characters is far cheaper than trimming; few fields are padded.
    is_trimmed = (field >= "!") & (substring(field, -1, 1) >= "!")
    return when(is_trimmed, field).otherwise(trim_blanks(field))


def is_quoted_record(line: Column, min_fields: int) -> Column:
    """Check that a CSV line has at least ``min_fields`` fields and well-formed quoting."""
    return line.rlike(
        rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{min_fields - 1},}}+\z"
    )


def quoted_field(line: Column, index: int) -> Column:
    """Extract, unquote and trim the field at ``index``. The line must pass ``is_quoted_record``."""
    field = trim_blanks(
        regexp_extract(
            line, rf"^(?:{_CSV_FIELD_PATTERN},){{{index}}}({_CSV_FIELD_PATTERN})", 1
        )
    )
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), trim_blanks(unquoted)).otherwise(field)


def utf16_sort_key(text: Column) -> Column:
    """Return a sort key that orders text by UTF-16 code units instead of UTF-8 bytes."""
    return encode(text, "UTF-16BE")
