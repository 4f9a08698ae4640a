"""Pattern-based PII detection for emails, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A match in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


PATTERN_KINDS = ("email", "ip", "card", "phone")

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Prefilter: every IP address and card number lies within a match, so only these are searched.
NUMERIC_SEQUENCE = re.compile(r"[0-9][ .0-9-]{6,}+")


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each ``@``, which stays linear on long runs of letters."""
    last_end = at_index = 0
    for domain in MAIL_DOMAIN.finditer(text):
        min_start = max(last_end, at_index)
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(MAILBOX_CHARACTERS))
        if start < at_index:
            last_end = domain.end()
            yield Span("email", start, last_end)


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character.isdigit()]


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start, then kind.

    IP octets must be at most 255, card numbers need 14 to 19 digits and a valid Luhn checksum, and
    phone numbers need 10 to 15 digits. Substrings of an invalid match are not retried.
    """
    spans = list(_find_emails(text))
    numeric_ranges = [match.span() for match in NUMERIC_SEQUENCE.finditer(text)]
    for kind, pattern, is_valid in (("ip", IP, _is_ip), ("card", CARD, _is_card)):
        matches = (
            match
            for bounds in numeric_ranges
            for match in pattern.finditer(text, *bounds)
        )
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    phones = (
        match
        for match in PHONE.finditer(text)
        if 10 <= len(_extract_digits(match[0])) <= 15
    )
    spans += [Span("phone", *match.span()) for match in phones]
    return sorted(spans, key=lambda span: span.start)
