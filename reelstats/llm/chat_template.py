"""A grammar-based chat template with a renderer, a strict parser and round-trip validation."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product
from typing import NamedTuple

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` locate its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


def unescape(text: str) -> str:
    """Replace each backslash escape with the character that follows the backslash."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opener``, role title, ``separator``, text, ``closer`` and a newline.

    Roles missing from ``titles`` use the role name. An unescaped opener or closer anywhere else is
    a parse error, so message text cannot end its turn early or impersonate another role.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"
    titles: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )

    def __post_init__(self) -> None:
        if any(
            not marker or "\\" in marker
            for marker in (self.opener, self.separator, self.closer)
        ):
            raise ValueError("markers must not be empty or hold a backslash")

    def render(self, role: str, text: str) -> tuple[str, Turn]:
        """Return the least-escaped rendering that round-trips, together with its parsed turn.

        The parser keeps no state between turns, so turns that round-trip individually also
        round-trip when concatenated in any order.
        """
        for text_level, role_level in product(
            range(len(self._text_conflicts)), repeat=2
        ):
            title = self._role_conflicts[role_level].sub(r"\\\g<0>", role)
            title = title if role_level else self.titles.get(role, role)
            body = (
                self._text_conflicts[text_level].sub(r"\\\g<0>", text)
                if text_level
                else text
            )
            rendered = f"{self.opener}{title}{self.separator}{body}{self.closer}\n"
            match = self._grammar.fullmatch(rendered)
            if match and (turn := self._turn(match))[:2] == (role, text):
                return rendered, turn
        raise ValueError("the template cannot express this turn")

    def parse(self, rendered: str) -> Iterator[Turn]:
        """Yield the turns in ``rendered``, raising ``ValueError`` at the first malformed one."""
        pos = 0
        while pos < len(rendered):
            if not (match := self._grammar.match(rendered, pos)):
                raise ValueError(f"no well-formed turn at character {pos}")
            yield self._turn(match)
            pos = match.end()

    def _turn(self, match: re.Match) -> Turn:
        roles = (role for role, title in self.titles.items() if title == match[1])
        return Turn(next(roles, unescape(match[1])), unescape(match[2]), *match.span(2))

    @cached_property
    def _grammar(self) -> re.Pattern:
        title_pattern = _content_pattern(self.opener, self.closer, self.separator)
        text_pattern = _content_pattern(self.opener, self.closer)
        opener, separator, closer = map(
            re.escape, (self.opener, self.separator, self.closer)
        )
        return re.compile(
            f"{opener}({title_pattern}){separator}({text_pattern}){closer}\n", re.DOTALL
        )

    @cached_property
    def _role_conflicts(self) -> list[re.Pattern]:
        return _escape_pattern_candidates(self.opener, self.closer, self.separator)

    @cached_property
    def _text_conflicts(self) -> list[re.Pattern]:
        return _escape_pattern_candidates(self.opener, self.closer)


def _content_pattern(*markers: str) -> str:
    """Return a regex that matches everything up to the first unescaped marker."""
    first_chars = re.escape("".join(marker[0] for marker in markers))
    return (
        rf"(?:[^\\{first_chars}]++|\\.|(?!{'|'.join(map(re.escape, markers))})[^\\])*+"
    )


def _escape_pattern_candidates(*markers: str) -> list[re.Pattern]:
    """Return increasingly broad escape patterns: nothing, marker starts, marker characters, all."""
    marker_starts = rf"\\|(?={'|'.join(map(re.escape, markers))})."
    marker_chars = rf"[\\{re.escape(''.join(markers))}]"
    return [
        re.compile(pattern, re.DOTALL)
        for pattern in ("(?!)", marker_starts, marker_chars, ".")
    ]
