"""Rule-based detection of PII with a recognizable format, and of candidate identifiers.

Every search runs in linear time in the text length, regardless of the input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_IDENTIFIER_LENGTH = 6

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_IDENTIFIER_CHARACTERS = string.ascii_letters + "-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind is only an optimization: it avoids retrying a failed match at each later digit.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Matches from the first digit, at sign or underscore, including inner punctuation and digit groups.
_IDENTIFIER_REST = re.compile(
    r"[0-9@_](?:\w|[-./@](?=\w)|(?<=[0-9])(?:\) ?| \(?)(?=[0-9]))*+", re.ASCII
)
_NOT_A_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points and an exclusive `end`."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find email and IP addresses and card and phone numbers, ordered by `BASE_KINDS`, then start.

    Each kind is searched independently, with leftmost, non-overlapping matches. A match that fails
    validation is discarded, and its substrings are not retried.
    """
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in rules:
        spans += (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )
    return spans


def find_identifier_spans(
    text: str, excluded_spans: list[Span]
) -> Iterator[tuple[int, int]]:
    """Yield the offsets of candidate identifiers that do not overlap `excluded_spans`.

    A candidate contains at least two digits, an at sign or an underscore.
    """
    remaining = sorted(excluded_spans, key=lambda span: span.start, reverse=True)
    previous_end = 0
    for match in _IDENTIFIER_REST.finditer(text):
        prefix = _scan_backwards(
            text, previous_end, match.start(), _IDENTIFIER_CHARACTERS
        ).lstrip("-")
        start = match.start() - len(prefix)
        previous_end = match.end()
        while remaining and remaining[-1].end <= start:
            remaining.pop()
        if not (remaining and remaining[-1].start < match.end()) and _is_identifier(
            prefix + match[0]
        ):
            yield start, match.end()


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from the at sign to avoid quadratic time on long letter runs."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        local_part = _scan_backwards(
            text, min_start, domain.start(), _MAILBOX_CHARACTERS
        )
        if local_part:
            yield Span("email", domain.start() - len(local_part), domain.end())
        min_start = domain.end() if local_part else domain.start()


def _scan_backwards(text: str, min_start: int, end: int, allowed_chars: str) -> str:
    """Return the longest suffix of `text[min_start:end]` that contains only `allowed_chars`."""
    segment = text[min_start:end]
    return segment[len(segment.rstrip(allowed_chars)) :]


def _extract_digits(value: str) -> str:
    return _NOT_A_DIGIT.sub("", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    if not 16 <= len(digits) <= 19:
        return False
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_identifier(value: str) -> bool:
    is_username = ("@" in value or "_" in value) and any(map(str.isalpha, value))
    return len(value) >= MIN_IDENTIFIER_LENGTH and (
        is_username or len(_extract_digits(value)) >= 2
    )
