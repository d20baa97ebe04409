"""A plain-text chat template whose output can be parsed back losslessly.

Each turn is `### role: text</turn>` followed by a newline. Roles and texts are escaped by inserting
a backslash after the first character of every delimiter and doubling existing backslashes. This
prevents a text from closing its own turn or injecting another, and unescaping restores it exactly.
"""

import re
from collections.abc import Iterator, Sequence

Turn = tuple[str, str]

_TEXT_ESCAPE_PATTERN = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_ROLE_ESCAPE_PATTERN = re.compile(rf"{_TEXT_ESCAPE_PATTERN.pattern}|:(?= )")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### (.*?): (.*?)</turn>\n", re.DOTALL)


def escape(turn: Turn) -> Turn:
    """Escape delimiters and backslashes in a turn's role and text."""
    role, text = turn
    return _ROLE_ESCAPE_PATTERN.sub(r"\g<0>\\", role), _TEXT_ESCAPE_PATTERN.sub(
        r"\g<0>\\", text
    )


def unescape(escaped: str) -> str:
    """Reverse `escape` for a single role or text."""
    return _ESCAPED.sub(r"\1", escaped)


def render(turns: Sequence[Turn]) -> str:
    """Render already escaped turns as a single string."""
    return "".join(f"### {role}: {text}</turn>\n" for role, text in turns)


def parse(formatted: str) -> Iterator[Turn]:
    """Parse rendered text and yield the original, unescaped turns."""
    offset = 0
    while offset < len(formatted):
        match = _TURN.match(formatted, offset)
        if not match:
            raise ValueError(f"no turn starts at character {offset}")
        yield unescape(match[1]), unescape(match[2])
        offset = match.end()
