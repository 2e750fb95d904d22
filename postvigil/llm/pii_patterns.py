"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]+", "", match)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return 14 <= len(_extract_digits(match)) <= 19 and passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# Regex and validator for each PII kind. If a regex has an optional group, a match counts only when that group matched.
# Otherwise the regex just consumes characters that can't start a match, which keeps the search linear in text length.
_MATCHERS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        bool,
    ),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9]+)+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_MATCHERS)


def find_matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield ``(span, is_valid)`` for each kind's leftmost non-overlapping matches. Invalid matches are not retried."""
    has_digit = any(digit in text for digit in "0123456789")
    for kind, (pattern, validator) in _MATCHERS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if all(match.groups()):
                    yield Span(kind, *match.span()), validator(match[0])
