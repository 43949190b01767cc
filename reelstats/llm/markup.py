"""A linear-time tokenizer for real-world, possibly malformed HTML."""

import html
import re
from collections.abc import Iterator
from itertools import batched

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def iter_tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_raw_text, is_closing, name, raw_attributes)`` for each tag.

    The name is empty at the end of the page and for non-rendered markup: comments, declarations,
    and entire script, style and title elements.
    """
    for text, _, slash, name, raw_attributes in batched(
        [*_MARKUP_PATTERN.split(page), *[None] * 4], 5
    ):
        yield text, bool(slash), (name or "").lower(), raw_attributes or ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first duplicate."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {name.lower(): unescape("".join(values)) for name, *values in matches}


def unescape(text: str) -> str:
    """Decode character references. Out-of-range code points of any length become U+FFFD."""
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
