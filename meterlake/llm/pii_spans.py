"""PII span extraction: strict rules, candidate patterns and classifier features.

Offsets are in code points, with exclusive ends. All searches run in time linear in the text length.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate patterns are tuned for recall only, and their matches may overlap across kinds.
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = {
    "email": rf"(?<![\w.%+-])[\w.%+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,8}}",
    "ip": r"(?<![\w:.])(?:[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}|(?:[0-9A-Fa-f]{0,4}:){2,7}\w{1,4})",
    "card": r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,18}(?![0-9])",
    "phone": r"(?<![0-9])\+?\(?[0-9](?:[ ().\/-]{0,2}[0-9]){6,14}(?![0-9])",
    "ssn": r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"(?<![\w+/-])[A-Za-z0-9_+/-]{16,}={0,2}",
}
_CANDIDATE_PATTERNS = {
    kind: re.compile(pattern) for kind, pattern in _CANDIDATE_PATTERNS.items()
}

# Every candidate match also matches its kind's prefilter, so texts that don't can skip that pattern.
_PREFILTER_PATTERNS = dict.fromkeys(PII_KINDS, "[0-9]") | {
    "email": r"@|[\[(]at[\])]",
    "ip": "[0-9]|:[A-Fa-f]{0,4}:",
    "secret": "[A-Za-z0-9_+/-]{16}",
}
COMBINED_PREFILTER_PATTERN = "|".join(dict.fromkeys(_PREFILTER_PATTERNS.values()))

# Keywords preceding a span that indicate either a PII kind or a non-sensitive value.
_CONTEXT_PATTERNS = [
    re.compile(rf"\b(?:{keywords})")
    for keywords in (
        "e-?mail|mail|write|contact|correo|courriel",
        "ip|host|server|address|login|client",
        "card|visa|mastercard|amex|karte|carte|tarjeta|account|payment",
        "phone|tel|tél|call|mobile|cell|fax|handy|móvil",
        "ssn|social|taxpayer",
        "iban|bank|transfer|konto",
        "token|secret|key|passw|bearer|auth",
        "order|invoice|tracking|ticket|serial|sku|isbn|ref|part|item|doi",
        "version|release|build|section|chapter|install",
        "commit|sha|md5|checksum|hash|uuid|digest|revision",
        "total|price|cost|population|sum|about|time|date|since",
    )
]
_CONTEXT_WINDOW_CHARS = 24
_DATE = re.compile(
    r"(?:19|20)\d\d[./-]?[01]\d[./-]?[0-3]\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d"
)
_YEARS = re.compile(r"(?:(?:19|20)\d\d[ -]*)+")
_KEY_PREFIX = re.compile(r"(?:sk|pk|gh[a-z]|xox[a-z])[_-]|A[KS]IA|AIza|eyJ")


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_octet(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def _find_strict_emails(text: str) -> Iterator[Span]:
    """Yield the leftmost email matches, scanning back from each @ to avoid trying every offset."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def find_strict_spans(text: str) -> list[Span]:
    """Return spans identified by format alone. Matches are leftmost and non-overlapping per kind."""
    rules = (
        ("ip", _DOTTED_QUAD, lambda value: all(map(_is_octet, value.split(".")))),
        (
            "card",
            _DIGIT_RUN,
            lambda v: 13 <= len(d := extract_digits(v)) <= 19 and passes_luhn(d),
        ),
        (
            "phone",
            _INTERNATIONAL_PHONE,
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    spans = list(_find_strict_emails(text))
    for kind, pattern, is_valid in rules:
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Return all matches of the candidate patterns in the text."""
    matched_prefilters = {
        prefilter
        for prefilter in set(_PREFILTER_PATTERNS.values())
        if re.search(prefilter, text)
    }
    return [
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS.items()
        if _PREFILTER_PATTERNS[kind] in matched_prefilters
        for match in pattern.finditer(text)
    ]


def _format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    groups = re.findall(r"[^\W_]+", value) or [""]
    lengths = [len(group) for group in groups]
    alnum = "".join(groups)
    char_freqs = [count / len(value) for count in Counter(value).values()]
    is_iban_candidate = alnum.isascii() and 12 <= len(alnum) <= 34
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(char in string.hexdigits for char in value) / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        len(re.findall(r"[0-9][A-Za-z]|[a-z][A-Z]", value)) / len(value),
        sum(char in "aeiou" for char in value) / len(value),
        sum(map(len, re.findall("[a-z]{3,}", value))) / len(value),
        len(groups),
        lengths[0],
        lengths[-1],
        min(lengths),
        max(lengths),
        groups[-1].isalpha(),
        *(value.count(char) for char in " -.:(/+_"),
        value.count(".") + value.count("dot"),
        "::" in value,
        int(digits[:1] or -1),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        is_iban_candidate and iban_remainder(alnum) == 1,
        all(
            group.isascii() and group.isdigit() and _is_octet(group) for group in groups
        ),
        bool(_DATE.match(value)),
        bool(_YEARS.fullmatch(value)),
        bool(_KEY_PREFIX.match(value)),
    ]


def _neighbour_features(chars: str) -> list[float]:
    """Return features of the two characters on one side of a span, passed nearest first."""
    near, far = chars[:1], chars[1:]
    is_joined = near in tuple("./:,-_") and far.isalnum()
    return [
        near.isalnum(),
        is_joined,
        near in tuple("\"'="),
        near in tuple("#$€£/"),
        far.isdigit(),
    ]


def features(text: str, span: Span) -> list[float]:
    left_context = text[max(span.start - _CONTEXT_WINDOW_CHARS, 0) : span.start].lower()
    return [
        *(span.kind == kind for kind in PII_KINDS),
        *_format_features(text[span.start : span.end]),
        *_neighbour_features(left_context[:-3:-1]),
        *_neighbour_features(text[span.end : span.end + 2]),
        *(bool(pattern.search(left_context)) for pattern in _CONTEXT_PATTERNS),
    ]
