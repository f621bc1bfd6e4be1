"""Regex-based detection of PII that is identifiable by format alone. Each search is linear in the text length."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) spans ordered by kind and start.

    Within each kind, matches are leftmost and non-overlapping. Matches that fail validation are dropped.
    """
    return [
        *(("email", *span) for span in _find_emails(text)),
        *(
            ("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        *(
            ("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        *(
            ("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from `@`, which avoids retrying a match at every letter of a word."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_card(digits: list[int]) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
