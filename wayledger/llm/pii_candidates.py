"""Extraction of candidate PII spans from text. Every search runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

# Kinds that are identified as PII by format alone.
HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
# Kinds that must be confirmed by the labelers and the classifier.
AMBIGUOUS_KINDS = (
    "mailbox",
    "iban",
    "ssn",
    "birthdate",
    "telephone",
    "account",
    "address",
    "name",
)
KINDS = HIGH_CONFIDENCE_KINDS + AMBIGUOUS_KINDS

_LOCAL_PART = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_CAPITALISED = r"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]{1,24}+(?!\w)"
# Each pattern has a cheap prefilter that must match the text before the full pattern is run.
_AMBIGUOUS_PATTERNS = {
    kind: (re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in (
        (
            "mailbox",
            r"at[\])]",
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        ),
        (
            "iban",
            "[0-9]",
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        ),
        ("ssn", "[0-9]", r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        (
            "birthdate",
            "[0-9]",
            r"[0-9](?<![\w./-].)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})\b",
        ),
        (
            "telephone",
            "[0-9]",
            r"[0-9(](?<![\w.+-].)\d{2,4}\)?[ ./-]\d{3,4}[ .-]\d{3,5}(?![\w-])",
        ),
        ("account", "[0-9]", r"[0-9](?<![\w.-].)(?:[ -]?[0-9]){7,22}+(?!\w)"),
        (
            "address",
            "[0-9]",
            rf"[0-9](?<![\w.,-].)[0-9]{{0,4}}(?: {_CAPITALISED}){{2,4}}",
        ),
        ("name", "", rf"{_CAPITALISED}(?: [A-Z]\.)?(?: {_CAPITALISED})++"),
    )
}
_TITLE = re.compile(r"(?:(?:Mrs?|Ms|Miss|Dr|Prof|Dear|Herr|Frau|Mme|Sra?)\b ?)*+")


class Span(NamedTuple):
    """A span of code points with an exclusive end. `kind` is an index into `KINDS`."""

    start: int
    kind: int
    end: int

    @property
    def is_certain(self) -> bool:
        """Whether the span is identified as PII by format alone."""
        return self.kind < len(HIGH_CONFIDENCE_KINDS)


def find_candidate_spans(text: str) -> list[Span]:
    """Return high-confidence spans and non-overlapping ambiguous ones, sorted by start and kind."""
    prefilter_matches = {"[0-9]": _DIGIT.search(text)}
    spans = list(_find_emails(text))
    if prefilter_matches["[0-9]"]:
        spans += _numbers(text)

    covered_mask = bytearray(len(text))
    for start, _, end in spans:
        covered_mask[start:end] = b"\1" * (end - start)
    for kind, (prefilter, pattern) in _AMBIGUOUS_PATTERNS.items():
        if prefilter.pattern not in prefilter_matches:
            prefilter_matches[prefilter.pattern] = prefilter.search(text)
        for match in (
            pattern.finditer(text) if prefilter_matches[prefilter.pattern] else ()
        ):
            start, end = match.span()
            if kind == "name":
                start = _TITLE.match(text, start, end).end()
            if start < end and covered_mask.find(1, start, end) < 0:
                covered_mask[start:end] = b"\1" * (end - start)
                spans.append(Span(start, KINDS.index(kind), end))
    return sorted(spans)


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in `value` as integers."""
    return [int(digit) for digit in _DIGIT.findall(value)]


def passes_luhn(card_digits: list[int]) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Match each `@domain` and scan back for the local part, to avoid trying every position."""
    cursor = 0
    for domain_match in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain_match.start()].rstrip(_LOCAL_PART))
        cursor = domain_match.start() + 1
        if start < domain_match.start():
            cursor = domain_match.end()
            yield Span(start, KINDS.index("email"), domain_match.end())


def _numbers(text: str) -> Iterator[Span]:
    checks = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in checks:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(match.start(), KINDS.index(kind), match.end())


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    card_digits = extract_digits(value)
    return 14 <= len(card_digits) <= 19 and passes_luhn(card_digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15
