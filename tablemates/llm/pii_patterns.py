"""Regex patterns and validation rules for high-confidence PII: email and IP addresses, card and phone numbers."""

import re
from itertools import accumulate
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# Valid card number lengths, most common first.
CARD_DIGITS = (16, 15, 19, 14, 13, 18, 17)


class Span(NamedTuple):
    """A labelled text range with 0-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


# Group 1 captures the match. The second alternative, where present, consumes a run of characters in which
# no match can start, which keeps the search linear in the length of the text.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++"),
    "card": re.compile(r"([0-9](?:[\x20-]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
}
_DIGITS_PATTERN = re.compile("(?<![0-9])[0-9]++")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind, then by start."""
    kinds = KINDS if "@" in text else KINDS[1:]
    return [
        Span(kind, *match.span())
        for kind in kinds
        for match in _PATTERNS[kind].finditer(text)
        if match.lastindex and _is_valid_match(kind, match.group())
    ]


def find_valid_cards(text: str, span: Span) -> list[Span]:
    """Split a span into card numbers: consecutive complete digit groups that pass the Luhn check."""
    groups = [
        group
        for group in _DIGITS_PATTERN.finditer(text, span.start, span.end + 1)
        if group.end() <= span.end
    ]
    cards, first = [], 0
    while first < len(groups):
        candidates = accumulate(
            group.group() for group in groups[first : first + max(CARD_DIGITS)]
        )
        last_by_length = {
            len(digits): last
            for last, digits in enumerate(candidates, first)
            if passes_luhn(digits)
        }
        last = next(
            (
                last_by_length[length]
                for length in CARD_DIGITS
                if length in last_by_length
            ),
            None,
        )
        cards += (
            []
            if last is None
            else [Span(span.kind, groups[first].start(), groups[last].end())]
        )
        first = (first if last is None else last) + 1
    return cards


def passes_luhn(digits: str) -> bool:
    """Return whether the digits end with a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_match(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(
            len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
        )
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15
