"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A PII entity of type `kind`, located at `text[start:end]`."""

    kind: str
    start: int
    end: int


class _Pattern(NamedTuple):
    hint: str
    form: re.Pattern
    is_valid: Callable[[re.Match], bool]


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


# The email and IP suffix groups are optional only for performance: a long run with no suffix is
# consumed in one match instead of being rescanned from every character.
_PATTERNS = {
    "email": _Pattern(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: bool(match[1]),
    ),
    "ip": _Pattern(
        r"[0-9]\.[0-9]", re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _is_ip_address
    ),
    "card": _Pattern(
        r"([0-9][ -]?){12}", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number
    ),
    "phone": _Pattern(
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the validated matches in each text, leftmost and non-overlapping within each kind.

    IP addresses need four octets of at most 255, card numbers need 12 to 19 digits that pass the
    Luhn check, and phone numbers need a leading plus and 9 to 15 digits. Substrings of an invalid
    match are not retried.
    """
    spans = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, "[@0-9]"))
    texts = texts.take(candidate_rows)
    for kind, (prefilter, regex, is_valid) in _PATTERNS.items():
        mask = pc.match_substring_regex(texts, prefilter)
        for row, text in zip(
            candidate_rows.filter(mask).to_pylist(), texts.filter(mask).to_pylist()
        ):
            matches = filter(is_valid, regex.finditer(text))
            spans[row] += (Span(kind, *match.span()) for match in matches)
    return spans
