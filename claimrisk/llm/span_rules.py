"""Rule-based detection of personal data (PII) using regular expressions and validators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at the first digit of a run finds the same matches in linear time.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_AT_SIGN = re.compile(r"\w ?(?:@|[\[({<]at[\])}>]) ?\w", re.IGNORECASE)


class Span(NamedTuple):
    """A detected span covering ``[start, end)``, with offsets in code points."""

    kind: str
    start: int
    end: int
    by_rule: bool = True


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from each @; trying every start is quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(found: str, fewest_digits: int = 16) -> bool:
    digits = _NOT_DIGITS.sub("", found)
    if not fewest_digits <= len(digits) <= 19:
        return False
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return sum(luhn_terms) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_NOT_DIGITS.sub("", found)) <= 15


_NUMERIC_RULES = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def is_plausible(kind: str, found: str) -> bool:
    """Return whether the matched text passes validation for ``kind``, regardless of formatting."""
    if kind == "email":
        return _AT_SIGN.search(found) is not None
    if any(map(str.isalpha, found)):
        return False
    if kind == "ip":
        octets = _NOT_DIGITS.sub(" ", found).split()
        return len(octets) == 4 and _is_ip(".".join(octets))
    return _is_card(found, fewest_digits=13) if kind == "card" else _is_phone(found)


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in _NUMERIC_RULES:
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans
