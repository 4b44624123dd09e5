"""Candidate span generation and feature extraction for PII detection."""

import ipaddress
from collections.abc import Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth_date")

# Patterns whose matches are always PII if they pass validation. The lookbehinds do not affect the
# matches; they only avoid retrying at every position in a long run of characters.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"

# Entries are (kind, prefilter, pattern); a pattern only needs to run on texts that match its
# prefilter. Patterns are tried at every position, so their spans can overlap.
LOOSE_PATTERNS = (
    (
        "email",
        r"@|(?i:[\[({]at[\])}]|[ \[({]dot[ \])}]| at [^ .]+\.[^ .])",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_DOT_PATTERN}\w{{1,32}}+)?{_AT_PATTERN}"
        rf"(?:[\w-]{{1,63}}+{_DOT_PATTERN}){{1,4}}[A-Za-z]{{2,12}}\b",
    ),
    ("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    (
        "ip",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    ("card", r"[0-9]{13}", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    (
        "card",
        r"[0-9]{4}[ .-][0-9]{4}",
        r"(?<![0-9])[0-9]{4}(?:[ .-][0-9]{4}){3}(?![0-9])",
    ),
    (
        "card",
        r"[0-9]{4}[ .-][0-9]{6}",
        r"(?<![0-9])[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}(?![0-9])",
    ),
    (
        "phone",
        r"[0-9]{4}",
        r"(?<![0-9(])(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    ("phone", r"0[0-9]", r"(?<![0-9])0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])"),
    ("ssn", r"[0-9]{4}", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    (
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    (
        "birth_date",
        r"[./-][0-9]",
        r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])",
    ),
)

# Context keywords that indicate each PII kind, followed by those that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "tarjeta", "carte", "karte"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "teléfono",
        "téléphone",
        "telefon",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "cuenta", "compte", "konto"),
    "birth_date": (
        "born",
        "birth",
        "dob",
        "birthday",
        "nacimiento",
        "naissance",
        "geboren",
    ),
}
NON_PII_KEYWORDS = tuple(
    "order invoice isbn version build serial sku ticket ref total part released updated".split()
)

_CONTEXT_CHARS = 40
_STRICT_REGEXES = {
    kind: regex.compile(pattern) for kind, pattern in STRICT_PATTERNS.items()
}
_LOOSE_REGEXES = [(kind, regex.compile(pattern)) for kind, _, pattern in LOOSE_PATTERNS]
_DIGITS = regex.compile("[0-9]+")
_WORDS = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    """A PII kind and its ``[start, end)`` range in code points."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping strict matches, skipping invalid values."""
    valid_digit_counts = {"card": range(16, 20), "phone": range(8, 16)}
    for kind, pattern in _STRICT_REGEXES.items():
        for match in pattern.finditer(text) if kind != "email" or "@" in text else ():
            num_digits = sum(map(len, _DIGITS.findall(match[0])))
            if num_digits in valid_digit_counts.get(kind, [num_digits]) and is_valid(
                kind, match[0]
            ):
                yield Span(kind, *match.span())


def find_loose_spans(
    text: str, pattern_mask: Iterable[bool] | None = None
) -> list[Span]:
    """Return the spans matched by all loose patterns, or by those enabled in ``pattern_mask``."""
    patterns = (
        _LOOSE_REGEXES
        if pattern_mask is None
        else compress(_LOOSE_REGEXES, pattern_mask)
    )
    matches_by_pattern = (
        (kind, pattern.finditer(text, overlapped=True)) for kind, pattern in patterns
    )
    return sorted(
        {
            Span(kind, *match.span())
            for kind, matches in matches_by_pattern
            for match in matches
        }
    )


def luhn_remainder(digits: str) -> int:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def is_valid(kind: str, value: str) -> bool:
    """Return whether the value passes its kind's checksum or range check, if there is one."""
    digit_groups = _DIGITS.findall(value)
    digits = "".join(digit_groups)
    match kind:
        case "ip" if ":" in value:
            try:
                return ipaddress.IPv6Address(value) is not None
            except ValueError:
                return False
        case "ip":
            return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in digit_groups)
        case "card":
            return luhn_remainder(digits) == 0
        case "ssn":
            area = int(digits[:3])
            group = int(digits[3:5])
            serial = int(digits[5:])
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "birth_date":
            low, middle, year = sorted(map(int, digit_groups))
            return 0 < low <= 12 and middle <= 31 and 1900 <= year < 2100
    return True


def features(text: str, span: Span) -> list[int]:
    """Return counts and flags describing the span's format, followed by its context features."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start].rjust(2)
    after = text[end : end + 2].ljust(2)
    digit_groups = _DIGITS.findall(value) or [""]
    separators = [char for char in value if not char.isalnum()]
    preceding_words = _WORDS.findall(before.lower())[::-1]
    span_words = _WORDS.findall(value.lower())

    def score_keyword_proximity(keywords: tuple[str, ...]) -> int:
        return max(
            (
                4 - distance
                for distance, word in enumerate(preceding_words[:4])
                if word in keywords
            ),
            default=0,
        )

    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        is_valid(kind, value),
        len(value),
        sum(map(len, digit_groups)),
        len(set("".join(digit_groups))),
        int(digit_groups[0][:1] or 0),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        len(separators),
        len(set(separators)),
        *(value.count(separator) for separator in " .-:@"),
        sum(separator in "([{" for separator in separators),
        span_words.count("dot"),
        before[-1].isalnum() or after[0].isalnum(),
        any(
            adjacent_char in ".-/:" and outer_char.isdigit()
            for adjacent_char, outer_char in (before[:-3:-1], after)
        ),
        before[-2].isdigit() or after[1].isdigit(),
        score_keyword_proximity(CONTEXT_KEYWORDS[kind]),
        score_keyword_proximity(NON_PII_KEYWORDS),
    ]
