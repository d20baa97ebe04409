"""Evaluate licence expressions such as `(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND ISC`.

An expression evaluates to a score from 0 to 1 for how much it restricts reuse. `OR` offers a choice
and so takes the lower score, `AND` takes the higher, and a `WITH` exception downgrades strong
copyleft to weak. `WITH` has the highest precedence and `OR` the lowest.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.5
UNKNOWN = 0.6
STRONG_COPYLEFT = 0.7
LIMITED_USE = 0.9
CLOSED = 1.0

# Restriction score by licence family. Identifiers map to families by longest prefix match, so
# `CC-BY-NC-SA-4.0` maps to `cc-by-nc`.
RESTRICTION = {
    **dict.fromkeys(("cc0", "public-domain", "unlicense", "0bsd"), PUBLIC_DOMAIN),
    **dict.fromkeys(
        ("apache", "bsd", "bsl", "cc-by", "isc", "mit", "zlib"), PERMISSIVE
    ),
    **dict.fromkeys(("cddl", "epl", "lgpl", "mpl"), WEAK_COPYLEFT),
    "other": UNKNOWN,
    **dict.fromkeys(
        ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"), STRONG_COPYLEFT
    ),
    **dict.fromkeys(("busl", "cc-by-nc", "cc-by-nd", "sspl"), LIMITED_USE),
    **dict.fromkeys(("proprietary", "reserved"), CLOSED),
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(
    r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.ASCII | re.IGNORECASE
)
_FAMILIES_LONGEST_FIRST = sorted(RESTRICTION, key=len, reverse=True)
_FAMILY = re.compile(f"(?:{'|'.join(_FAMILIES_LONGEST_FIRST)})(?=v?[0-9]|[^a-z]|$)")


class Expression(NamedTuple):
    """A parsed expression's end offset, licence families and score (None if malformed)."""

    end: int
    families: list[str]
    restriction: float | None


class _Operand(NamedTuple):
    families: frozenset[str]
    restriction: float
    is_identifier: bool


def parse_expression(text: str, start: int = 0) -> Expression:
    """Evaluate the expression at `start`, up to the end of the line or an unexpected token."""
    tokens, end = [], start
    while match := _TOKEN.match(text, end):
        token = match[1].lower()
        after_operand = bool(tokens) and tokens[-1] not in (*_PRECEDENCE, "(")
        if after_operand != (token in (*_PRECEDENCE, ")")):
            break
        tokens.append(token)
        end = match.end()
    try:
        value = _evaluate(_to_postfix(tokens))
    except ValueError:
        return Expression(end, [], None)
    return Expression(end, sorted(value.families), value.restriction)


def _to_postfix(tokens: Sequence[str]) -> Iterator[str]:
    """Convert infix tokens to postfix using Dijkstra's shunting-yard algorithm."""
    operator_stack: list[str] = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                yield operator_stack.pop()
            if not operator_stack:
                raise ValueError("a parenthesis was never opened")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    if "(" in operator_stack:
        raise ValueError("a parenthesis was never closed")
    yield from reversed(operator_stack)


def _evaluate(postfix: Iterator[str]) -> _Operand:
    stack: list[_Operand] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            family = match[0] if (match := _FAMILY.match(token)) else "other"
            stack.append(_Operand(frozenset([family]), RESTRICTION[family], True))
        elif len(stack) >= 2:
            stack[-2:] = [_apply_operator(token, *stack[-2:])]
        else:
            raise ValueError(f"{token} lacks an operand")
    if len(stack) != 1:
        raise ValueError("not one expression")
    return stack[0]


def _apply_operator(operator: str, left: _Operand, right: _Operand) -> _Operand:
    if operator != "with":
        combine = min if operator == "or" else max
        restriction = combine(left.restriction, right.restriction)
        return _Operand(left.families | right.families, restriction, False)
    if not (left.is_identifier and right.is_identifier):
        raise ValueError("WITH joins one licence and one exception")
    adjusted_score = (
        WEAK_COPYLEFT if left.restriction == STRONG_COPYLEFT else left.restriction
    )
    return _Operand(left.families, adjusted_score, False)
