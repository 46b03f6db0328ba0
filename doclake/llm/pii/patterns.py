"""Regex-based PII detection. Every search runs in linear time on any input."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@(?P<domain>[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")

# Digit sum of each doubled digit, for the Luhn checksum.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A code point range ``start:end`` that contains PII of the given ``kind``."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


def pattern_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, card numbers and international phone numbers.

    Spans are sorted by start offset. Matches of the same kind are leftmost and non-overlapping. A
    match that fails validation is dropped, and its substrings are not retried.
    """
    spans = [Span("email", *span, True) for span in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        detectors = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text)
            spans += (
                Span(kind, *match.span(), True)
                for match in matches
                if is_valid(match[0])
            )
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, matching the domain first and then the local part to avoid rescanning."""
    scan_start = 0
    for match in _DOMAIN_PATTERN.finditer(text):
        at_index = match.start()
        start = scan_start + len(
            text[scan_start:at_index].rstrip(_LOCAL_PART_CHARACTERS)
        )
        scan_start = at_index + 1
        if match["domain"] and start < at_index:
            scan_start = match.end()
            yield start, match.end()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(_LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT_PATTERN.findall(match)) <= 15
