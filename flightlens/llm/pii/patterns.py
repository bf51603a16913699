"""Regex-based detection of PII in standard formats. Every search runs in time linear in the text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]*")
_NUMBER_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9+-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span of one kind, from ``start`` (inclusive) to ``end`` (exclusive) in code points."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation, sorted by kind and start."""
    spans = list(_find_emails(text))
    rules = (
        ("ip", _IP_PATTERN, _is_valid_ipv4),
        ("card", _CARD_PATTERN, _is_valid_card),
        ("phone", _PHONE_PATTERN, _is_valid_phone),
    )
    for run in _NUMBER_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in rules:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, *run.span())
                if is_valid(match[0])
            ]
    return sort_spans(spans)


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by kind, in ``PII_KINDS`` order, and then by position."""
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first, then scan left for the local part without overlapping the previous address."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        local_part_length = _EMAIL_LOCAL_PART_PATTERN.match(
            text[min_start : domain.start()][::-1]
        ).end()
        if local_part_length:
            yield Span("email", domain.start() - local_part_length, domain.end())
        min_start = domain.end() if local_part_length else domain.start()


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_valid_ipv4(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_valid_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0


def _is_valid_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15
